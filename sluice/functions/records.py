"""Product-record text and the offline trigram embedder, as Spark expressions."""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight product attributes, in the order they are joined into a record's text.
ATTRIBUTES = ["product_name", "brand", "category", "pack_size", "abv", "list_price", "upc", "country"]
SEPARATOR = " | "


def record_text(attrs: list[str] | None = None) -> Column:
    """Attributes joined with `` | ``; a null attribute contributes an empty string
    (so positions never shift)."""
    cols = [F.coalesce(F.col(a).cast("string"), F.lit("")) for a in (attrs or ATTRIBUTES)]
    return F.concat_ws(SEPARATOR, *cols)


def attrs_struct(attrs: list[str] | None = None) -> Column:
    return F.struct(*[F.col(a).cast("string").alias(a) for a in (attrs or ATTRIBUTES)])


def normalized_text(attrs: list[str] | None = None) -> Column:
    """Record text lower-cased, trimmed, with runs of white space collapsed."""
    t = F.lower(record_text(attrs))
    return F.regexp_replace(F.regexp_replace(t, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")


def normalized_upc(c: Column) -> Column:
    """Digits only, leading zeros dropped; null when nothing is left."""
    digits = F.regexp_replace(F.regexp_replace(c, "[^0-9]", ""), "^0+", "")
    return F.when(digits != "", digits)


@lru_cache(1 << 20)
def trigram_bucket(trigram: str, buckets: int) -> int:
    return int(hashlib.md5(trigram.encode("utf-8")).hexdigest()[:8], 16) % buckets


def trigram_vectors(texts: list[str], buckets: int = 256) -> list[np.ndarray]:
    """Hashed character-trigram vectors of unit length, one per text.

    Lower-case the text, pad it with one space at each end, take every run of
    three code points; each trigram adds one to bucket
    ``int(md5(trigram)[:8], 16) % buckets``; divide by the Euclidean norm.
    Text too short for a trigram gives a zero vector.
    """
    out = []
    for text in texts:
        t = f" {(text or '').lower()} "
        idx = [trigram_bucket(t[i : i + 3], buckets) for i in range(len(t) - 2)]
        counts = np.bincount(np.asarray(idx, dtype=np.int64), minlength=buckets).astype(np.float64)
        norm = np.sqrt((counts * counts).sum())
        out.append((counts / norm if norm > 0 else counts).astype(np.float32))
    return out
