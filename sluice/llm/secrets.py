"""Secret scan that tells copied examples from live credentials by who else has them.

Patterns find candidate credentials with their places in the text. A hash of
every candidate is counted over the whole corpus by distinct repositories and
owners, each distinct text once: a value that many owners put into many
repositories is a documentation example, one that few have and that looks
random is likely live. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.tables import read_table, stored

#: Kind, pattern, group that holds the value, least length of that group. The order breaks ties between spans.
BASE_KINDS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
#: Long mixed tokens without a telling name; they count only if they are live.
OPAQUE = ("opaque", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])[A-Za-z0-9_-]{24,}", 0, 24)
PLACEHOLDER = r"(?i)example|change.?me|placeholder|your|dummy|x{4}|12345|(.)\1{5}"
#: A value counts as widely copied if more owners and more repositories than these have it.
MAX_OWNERS, MAX_REPOS = 5, 5

_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,hash:string,random:boolean>>"


def _spans(text: Column, kind: str, pattern: str, group: int, least: int, rank: int) -> Column:
    """Spans of one kind: the lengths of the text between matches give their places."""
    pieces, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    rows = F.arrays_zip(pieces.alias("gap"), found.alias("match"), values.alias("value"))
    none = F.array().cast(_SPANS)

    def step(state: Column, row: Column) -> Column:
        start = state["at"] + F.char_length(row["gap"])
        end = start + F.coalesce(F.char_length(row["match"]), F.lit(0))
        random = ~row["value"].rlike(PLACEHOLDER) & (F.size(F.array_distinct(F.split(row["value"], ""))) >= 8)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        F.sha2(row["value"].cast("binary"), 256).alias("hash"), random.alias("random"))
        kept = F.when(F.char_length(row["value"]) >= least, F.array(span).cast(_SPANS)).otherwise(none)
        return F.struct(end.alias("at"), F.concat(state["spans"], kept).alias("spans")).cast(f"struct<at:int,spans:{_SPANS}>")

    start = F.struct(F.lit(0).alias("at"), none.alias("spans")).cast(f"struct<at:int,spans:{_SPANS}>")
    return F.when(text.rlike(pattern), F.aggregate(rows, start, step, lambda s: s["spans"])).otherwise(none)


def ownership(candidates: DataFrame) -> DataFrame:
    """``hash``, ``n_repos``, ``n_owners`` from rows of ``hash``, ``text_hash``, ``owner`` and ``repo`` (a repository belongs to an owner).

    Copies of a text say nothing about who uses its values, so each distinct text counts for one of its repositories only.
    """
    texts = candidates.groupBy("hash", "text_hash").agg(F.min(F.struct("owner", "repo")).alias("first")).select("hash", "first.*")
    return (texts.groupBy("hash", "owner", "repo").agg(F.lit(1).alias("one"))
            .groupBy("hash", "owner").agg(F.count("*").alias("repos"))
            .groupBy("hash").agg(F.sum("repos").alias("n_repos"), F.count("*").alias("n_owners")))


def find_secrets(docs: DataFrame, owner_col: str, repo_col: str, id_col: str = "doc_id", text_col: str = "text",
                 max_owners: int = MAX_OWNERS, max_repos: int = MAX_REPOS) -> DataFrame:
    """``id_col``, ``text_hash`` and ``secrets`` for every row of ``docs``, in no particular order.

    ``secrets`` lists spans (code points from 0, end exclusive) by place: kind,
    repositories and owners that have the value in a text of their own, and
    ``live``: at most ``max_owners`` owners or ``max_repos`` repositories have
    it and it looks random. Opaque tokens are listed only if live. Null and empty texts have none; a null owner or repository
    counts as one of its own; repeated rows each give a row.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    own = docs.select(F.col(id_col).alias("id"), F.col(owner_col).alias("owner"), F.col(repo_col).alias("repo"), text.alias("text"))
    kinds = [*BASE_KINDS, OPAQUE]
    marked = own.select("id", "owner", "repo", F.xxhash64("text").alias("text_hash"),
                        *(_spans(F.col("text"), *kind, rank).alias(kind[0]) for rank, kind in enumerate(kinds)))
    marked = stored(marked.select("id", "owner", "repo", "text_hash", F.monotonically_increasing_id().alias("row"),
                                  F.concat(*(F.col(k[0]) for k in kinds)).alias("spans")), "secret_candidates")
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,n_repos:bigint,n_owners:bigint,live:boolean>>")
    clean = marked.where(F.size("spans") == 0).select("id", "text_hash", none.alias("secrets"))
    each = marked.where(F.size("spans") > 0).select("id", "text_hash", "owner", "repo", "row", F.explode("spans").alias("span"))
    each = each.withColumn("hash", F.col("span.hash"))
    counts = stored(ownership(each), "secret_ownership")
    live = ((F.col("n_owners") <= max_owners) | (F.col("n_repos") <= max_repos)) & F.col("span.random")
    judged = each.join(counts, "hash").withColumn("live", live).where(F.col("live") | (F.col("span.kind") != OPAQUE[0]))
    span = F.struct("span.start", "span.rank", "span.end", "span.kind", "n_repos", "n_owners", "live")
    found = judged.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("secrets"))
    rest = marked.where(F.size("spans") > 0).select("id", "text_hash", "row").join(found, "row", "left")
    return clean.unionByName(rest.select("id", "text_hash", F.coalesce("secrets", none).alias("secrets"))).withColumnRenamed("id", id_col)


def mask_live(docs: DataFrame, secrets: DataFrame, id_col: str = "doc_id", text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with the live values of ``secrets`` (from :func:`find_secrets`) replaced by ``mask``; overlaps are masked once."""
    live = secrets.select(F.col(id_col).alias("id"), "text_hash", F.filter("secrets", lambda s: s["live"]).alias("live"))
    live = live.where(F.size("live") > 0).dropDuplicates(["id", "text_hash"])
    # The documents travel as one column, so their names clash with none of these.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    text = F.col("doc")[text_col]

    def step(state: Column, span: Column) -> Column:
        gap = F.when(span["start"] >= state["at"], F.concat(F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(mask)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["text"], F.coalesce(gap, F.lit(""))).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    masked = F.aggregate("live", start, step, lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.char_length(text))))
    joined = rows.join(live, F.col("doc")[id_col].eqNullSafe(F.col("id")) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("text_hash")), "left")
    return joined.select(*(F.when(F.col("live").isNotNull(), masked).otherwise(text).alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind, places, and how many are live or widely copied.

    The source of a document is the owner and the document the repository.
    """
    found = find_secrets(read_table(spark, base_dir, "documents"), owner_col="source", repo_col="doc_id")
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    base = F.filter("secrets", lambda s: s["kind"] != OPAQUE[0])
    number = lambda test: F.size(F.filter("secrets", test)).cast("long")
    kind_is = lambda kind: lambda s: s["kind"] == kind
    return found.select("doc_id", *(number(kind_is(k[0])).alias(f"n_{k[0]}") for k in BASE_KINDS),
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
                        number(lambda s: s["live"]).alias("n_live"), number(lambda s: ~s["live"]).alias("n_copied"))
