"""Strict, typed reads of JSON text through Spark's VARIANT type.

``from_json`` is lenient: it accepts single-quoted JSON, turns a number into
text for a string field and reads the text ``"NaN"`` as a double.  Change
messages need the stricter reading below, where a value that does not fit its
declared type is null:

* bigint: a JSON integer that fits in 64 bits (no fraction or exponent);
* double: any JSON number;
* string: a JSON string;
* JSON null always fits (and reads as null).

Everything stays inside JVM expressions (``try_parse_json``, ``variant_get``,
``schema_of_variant``), so it runs in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BIGINT = "bigint"
DOUBLE = "double"
STRING = "string"


def parse(text: Column) -> Column:
    """Standard JSON text to VARIANT; null for anything that does not parse."""
    return F.try_parse_json(text)


def only_value(text: Column, ddl: str) -> Column:
    """Text that holds exactly one JSON value, read as type ``ddl``; null for anything else.

    ``from_json`` ignores what follows the first value, so the text is read as
    the sole element of an array inside an object that has to end properly.
    """
    whole = F.from_json(F.concat(F.lit('{"only":['), text, F.lit('],"end":true}')), f"only ARRAY<{ddl}>, end BOOLEAN", STRICT_JSON)
    return F.when(whole.getField("end") & (F.size(whole.getField("only")) == 1), F.get(whole.getField("only"), F.lit(0)))


def member(v: Column, name: str) -> Column:
    """Object member ``name`` (exact case) as VARIANT, null if absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def kind(v: Column) -> Column:
    """Type name of a VARIANT value: OBJECT<...>, ARRAY<...>, BIGINT, DECIMAL(p,s),
    DOUBLE, STRING, BOOLEAN, VOID (JSON null) or null when absent."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def fits(v: Column, dtype: str) -> Column:
    """True when the VARIANT value has the declared type (JSON null fits)."""
    k = kind(v)
    if dtype == BIGINT:
        ok = k.isin("BIGINT", "VOID")
    elif dtype == DOUBLE:
        ok = k.isin("BIGINT", "DOUBLE", "FLOAT", "VOID") | k.startswith("DECIMAL")
    elif dtype == STRING:
        ok = k.isin("STRING", "VOID")
    else:
        raise ValueError(f"unsupported type {dtype}")
    return F.coalesce(ok, F.lit(True))


def typed(v: Column, name: str, dtype: str) -> Column:
    """Member ``name`` of object ``v`` read strictly as ``dtype``."""
    x = member(v, name)
    k = kind(x)
    if dtype == BIGINT:
        good = k == "BIGINT"
    elif dtype == DOUBLE:
        good = k.isin("BIGINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL")
    elif dtype == STRING:
        good = k == "STRING"
    else:
        raise ValueError(f"unsupported type {dtype}")
    return F.when(good, F.try_variant_get(x, "$", dtype))


def leaf(x: Column, dtype: str) -> Column:
    """A VARIANT leaf read strictly as ``dtype`` (null when it does not fit)."""
    k = kind(x)
    if dtype == BIGINT:
        good = k == "BIGINT"
    elif dtype == DOUBLE:
        good = k.isin("BIGINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL")
    elif dtype == STRING:
        good = k == "STRING"
    else:
        raise ValueError(f"unsupported type {dtype}")
    return F.when(good, F.try_variant_get(x, "$", dtype))


def reading_type(dtype: str) -> str:
    """How ``from_json`` reads a declared leaf so that a strict value can be recovered.

    Spark's JSON reader is already strict for bigint (a fraction, exponent,
    text or boolean fails) and reads any number as a double; only a string
    leaf accepts every token, so string leaves are read as VARIANT and checked.
    """
    return "VARIANT" if dtype == STRING else dtype.upper()


def leaves_ddl(fields: list[tuple[str, str]]) -> str:
    return "STRUCT<" + ", ".join(f"`{n}`: {reading_type(t)}" for n, t in fields) + ">"


def strict_leaf(x: Column, dtype: str) -> Column:
    """A leaf read with :func:`reading_type`, made strict."""
    if dtype == STRING:
        return leaf(x, STRING)
    if dtype == DOUBLE:
        # Standard JSON numbers are finite; NaN or infinity can only come from text.
        return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)
    return x


def leaves_struct(c: Column, fields: list[tuple[str, str]]) -> Column:
    """A struct read with :func:`leaves_ddl` to strictly typed fields."""
    return F.when(c.isNotNull(), F.struct(*[strict_leaf(c.getField(n), t).alias(n) for n, t in fields]))


# Options making Spark's JSON reader accept standard JSON only.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


