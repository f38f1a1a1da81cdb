"""Change-data-capture operators: parse, flatten, events and keyed state.

A change message is one JSON text ``{"payload": {before, after, source, op,
ts_ms}}``.  The operators here are plain ``DataFrame -> DataFrame`` functions,
so the same code runs on batch tables and on streams wherever Spark allows.

Ordering of changes to one key follows the source's log: ``updated_ts`` first,
then ``source.commit_lsn``, ``source.change_lsn`` (compared as text) and
``source.event_serial_no``; the highest wins.  Keyed reductions use
``groupBy(...).agg(max_by(...))`` rather than a ranking window, so Spark
combines partial results map-side and a hot key never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import jsonfit as J
from sluice.functions.times import utc_date

# The 29 fields of a point image, in declared (alphabetical) order.
IMAGE_FIELDS: list[tuple[str, str]] = [
    ("blnChangeThresh", J.BIGINT),
    ("blnDropNonPrint", J.BIGINT),
    ("blnEnabled", J.BIGINT),
    ("blnIgnoreBlank", J.BIGINT),
    ("blnTrim", J.BIGINT),
    ("intColor", J.BIGINT),
    ("intLastTime", J.BIGINT),
    ("intLineStyle", J.BIGINT),
    ("intPlottingMethod", J.BIGINT),
    ("intPointType", J.BIGINT),
    ("intTimeThresh", J.BIGINT),
    ("nvcLastWriteValue", J.STRING),
    ("reaLastWriteValue", J.DOUBLE),
    ("reaLimitHi", J.STRING),
    ("reaLimitLo", J.STRING),
    ("reaOffset", J.BIGINT),
    ("reaSlope", J.BIGINT),
    ("reaValThresh", J.BIGINT),
    ("sinAnalogID", J.BIGINT),
    ("sinAnalogOrder", J.BIGINT),
    ("sinDataType", J.BIGINT),
    ("sinLineID", J.BIGINT),
    ("sinMachID", J.BIGINT),
    ("txtComments", J.STRING),
    ("vchAddress", J.STRING),
    ("vchAnalogName", J.STRING),
    ("vchServer", J.STRING),
    ("vchTopic", J.STRING),
    ("vchUnits", J.STRING),
]
IMAGE_NAMES = [n for n, _ in IMAGE_FIELDS]

# The 11 fields of ``payload.source``.
SOURCE_FIELDS: list[tuple[str, str]] = [
    ("change_lsn", J.STRING),
    ("commit_lsn", J.STRING),
    ("connector", J.STRING),
    ("db", J.STRING),
    ("event_serial_no", J.BIGINT),
    ("name", J.STRING),
    ("schema", J.STRING),
    ("snapshot", J.STRING),
    ("table", J.STRING),
    ("ts_ms", J.BIGINT),
    ("version", J.STRING),
]

_IMAGE_DDL = ", ".join(f"{n}: {t.upper()}" for n, t in IMAGE_FIELDS)
_SOURCE_DDL = ", ".join(f"`{n}`: {t.upper()}" for n, t in SOURCE_FIELDS)
# The declared envelope as DDL, for readers that take a schema (Kafka, files).
PAYLOAD_DDL = (
    f"STRUCT<payload: STRUCT<after: STRUCT<{_IMAGE_DDL}>, before: STRUCT<{_IMAGE_DDL}>, "
    f"op: STRING, source: STRUCT<{_SOURCE_DDL}>, ts_ms: BIGINT>>"
)

SILVER_COLUMNS = ["name", "db", "schema", "table", *IMAGE_NAMES, "processed_ts", "updated_ts"]
LOG_POSITION = ["commit_lsn", "change_lsn", "event_serial_no"]
KEY = ["sinMachID", "sinAnalogID"]
CHANGE_OPS = ["c", "u", "r", "d"]
UPSERT_OPS = ["c", "u", "r"]


def envelope_leaves_ddl() -> str:
    """The envelope as read in one pass: text leaves as VARIANT (to check their
    JSON type), numeric leaves typed by the reader."""
    img = J.leaves_ddl(IMAGE_FIELDS)
    src = J.leaves_ddl(SOURCE_FIELDS)
    return f"STRUCT<payload: STRUCT<after: {img}, before: {img}, op: VARIANT, source: {src}, ts_ms: BIGINT>>"


_ENVELOPE_LEAVES = envelope_leaves_ddl()


def parse_changes(df: DataFrame, value_col: str = "value", keep: list[str] | None = None,
                  with_payload_flag: bool = False) -> DataFrame:
    """Parse message text against the declared envelope (one row out per row in).

    Output columns: ``after``, ``before``, ``op``, ``source``, ``ts_ms`` plus the
    columns named in ``keep``.  Names match exactly; a value not of its declared
    type is null; unknown members are ignored; text that is not a JSON object
    with a ``payload`` object gives all-null payload columns.

    One JSON pass reads the envelope; text leaves are read as VARIANT so their
    JSON type can be checked, numeric leaves are typed by the reader (which is
    strict for integers), and NaN or infinity from quoted text become null.
    """
    parsed = df.select(
        *(keep or []),
        J.only_value(F.col(value_col), _ENVELOPE_LEAVES).getField("payload").alias("_p"),
    )
    p = F.col("_p")
    flag = [p.isNotNull().alias("_payload_object")] if with_payload_flag else []
    return parsed.select(
        *(keep or []),
        *flag,
        J.leaves_struct(p.getField("after"), IMAGE_FIELDS).alias("after"),
        J.leaves_struct(p.getField("before"), IMAGE_FIELDS).alias("before"),
        J.leaf(p.getField("op"), J.STRING).alias("op"),
        J.leaves_struct(p.getField("source"), SOURCE_FIELDS).alias("source"),
        p.getField("ts_ms").alias("ts_ms"),
    )


def stamp_ingest(df: DataFrame, now: Column | None = None) -> DataFrame:
    """Add ``processed_ts`` and ``processed_dt`` (processing time, injectable)."""
    ts = now if now is not None else F.current_timestamp()
    return df.withColumns({"processed_ts": ts, "processed_dt": utc_date(ts)})


def flatten_changes(bronze: DataFrame, with_log_position: bool = False) -> DataFrame:
    """Bronze to silver: four source fields, the 29 ``after`` fields, ``processed_ts``
    and ``updated_ts`` (``payload.ts_ms`` as exact milliseconds).

    ``with_log_position`` also keeps ``commit_lsn``, ``change_lsn`` and
    ``event_serial_no`` for ordering ties between changes of one key.
    """
    cols = [
        F.col("source.name").alias("name"),
        F.col("source.db").alias("db"),
        F.col("source.schema").alias("schema"),
        F.col("source.table").alias("table"),
        *[F.col(f"after.{n}").alias(n) for n in IMAGE_NAMES],
        F.col("processed_ts"),
        F.timestamp_millis(F.col("ts_ms")).alias("updated_ts"),
    ]
    if with_log_position:
        cols += [F.col(f"source.{n}").alias(n) for n in LOG_POSITION]
    return bronze.select(*cols)


def order_key(prefix: str = "") -> Column:
    """The change order as one comparable struct (highest = latest)."""
    return F.struct(
        F.col(f"{prefix}updated_ts").alias("updated_ts"),
        *[F.col(f"{prefix}{n}").alias(n) for n in LOG_POSITION],
    )


def latest_per_key(df: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """Latest row per key by :func:`order_key` (SCD type 1 as a batch reduction).

    Rows with a null key part are skipped.  Uses ``max_by`` so partial
    aggregates are combined before the shuffle.
    """
    kept = df
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    row = F.struct(*[F.col(c) for c in value_cols])
    best = kept.groupBy(*keys).agg(F.max_by(row, order_key()).alias("_w"))
    return best.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in value_cols if c not in keys])


def change_events(parsed: DataFrame, ops: list[str] | None = None, extra: list | None = None, replays: bool = False) -> DataFrame:
    """Keyed change events from parsed messages, replays counted once.

    The key (sinMachID, sinAnalogID) comes from ``after``, or from ``before``
    for a delete; keyless events are skipped.  Two events equal in key,
    ``updated_ts`` and log position are one event.  Output: key, op,
    ``updated_ts``, log position, ``after`` and ``before`` plus ``extra``.
    ``replays`` keeps repeated events, which saves a shuffle where only the
    latest event of a key matters.
    """
    key_image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    ev = parsed.select(
        key_image.getField("sinMachID").alias("sinMachID"),
        key_image.getField("sinAnalogID").alias("sinAnalogID"),
        F.col("op"),
        F.timestamp_millis(F.col("ts_ms")).alias("updated_ts"),
        *[F.col(f"source.{n}").alias(n) for n in LOG_POSITION],
        F.col("after"),
        F.col("before"),
        *(extra or []),
    ).where(F.col("sinMachID").isNotNull() & F.col("sinAnalogID").isNotNull())
    if ops is not None:
        ev = ev.where(F.col("op").isin(*ops))
    return ev if replays else ev.dropDuplicates([*KEY, "updated_ts", *LOG_POSITION])


def next_in_order(df: DataFrame, keys: list[str], value: str, out: str, bucket: Column) -> DataFrame:
    """For every row, ``value`` of the key's next row in change order (null if last).

    Equivalent to ``lead(value) OVER (PARTITION BY keys ORDER BY order_key)``
    but skew safe: rows are first ordered inside (key, bucket) slices, and only
    the first row of each slice crosses slices through a small per-slice table.
    ``bucket`` must be monotone in the change order (for example the minute of
    ``updated_ts``).
    """
    b = df.withColumn("_bucket", bucket)
    order = [F.col("updated_ts").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in LOG_POSITION]]
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    b = b.withColumn("_next_in", F.lead(F.struct(value)).over(within))
    firsts = b.groupBy(*keys, "_bucket").agg(F.min_by(F.struct(value), order_key()).alias("_first"))
    across = Window.partitionBy(*keys).orderBy(F.col("_bucket").asc_nulls_first())
    firsts = firsts.withColumn("_next_bucket_first", F.lead("_first").over(across)).drop("_first")
    firsts = firsts.select(*[F.col(k).alias(f"_f_{k}") for k in keys], F.col("_bucket").alias("_f_bucket"),
                           "_next_bucket_first")
    # Null-safe on the bucket: the null bucket holds rows without a timestamp.
    cond = [b[k] == firsts[f"_f_{k}"] for k in keys] + [b["_bucket"].eqNullSafe(firsts["_f_bucket"])]
    joined = b.join(firsts, on=cond, how="left").drop(*[f"_f_{k}" for k in keys], "_f_bucket")
    # Structs tell "no next row" from a next row whose value is null.
    return joined.withColumn(out, F.coalesce("_next_in", "_next_bucket_first").getField(value)).drop(
        "_bucket", "_next_in", "_next_bucket_first"
    )


def time_bucket(ts: str = "updated_ts", unit: str = "minute") -> Column:
    """Slice of the change order used by :func:`next_in_order`.

    Per key, the slice table has at most one row per ``unit`` in the time range
    (a month has 43,200 minutes), however many changes the key has, while a
    burst of changes to one key is spread over as many slices as minutes.
    """
    return F.date_trunc(unit, F.col(ts))
