"""CDC jobs over the ``change_feed`` message table.

``change_feed`` holds one row per message as it reached the topic or a landed
``*.jsonl`` file: ``msg_offset``, ``arrival_ts``, ``msg_key`` and the JSON text
``value``.  Each function takes ``(spark, base_dir)`` and returns a DataFrame;
the streaming jobs (bronze, silver, streaming upsert, full refresh) live in
:mod:`sluice.streaming.cdc_stream`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import jsonfit as J
from sluice.functions.times import utc_date, utc_instant
from sluice.functions.text import as_decimal_number, is_blank, strip_ws
from sluice.operators import cdc
from sluice.tables import checkpointed, read_table

FEED = "change_feed"


def parsed_feed(spark: SparkSession, base_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Every message parsed against the declared envelope."""
    return cdc.parse_changes(read_table(spark, base_dir, FEED), keep=keep)


def silver_rows(spark: SparkSession, base_dir: str, with_log_position: bool = True) -> DataFrame:
    """Silver rows computed in batch: one per message (processing time = now)."""
    return cdc.flatten_changes(cdc.stamp_ingest(parsed_feed(spark, base_dir)), with_log_position)


def events(spark: SparkSession, base_dir: str, ops: list[str] | None = None, replays: bool = False) -> DataFrame:
    return cdc.change_events(parsed_feed(spark, base_dir), ops=ops, replays=replays)


# --------------------------------------------------------------------------- state


def machine_latest_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """SCD type 1 keyed on sinMachID alone: the latest silver row per machine.

    Deletes are not applied; rows without sinMachID are skipped.
    """
    silver = silver_rows(spark, base_dir)
    value_cols = [*cdc.SILVER_COLUMNS, *cdc.LOG_POSITION]
    return cdc.latest_per_key(silver, ["sinMachID"], value_cols).select(*cdc.SILVER_COLUMNS)


def point_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest change per analog point (sinMachID, sinAnalogID); deletes not applied."""
    silver = silver_rows(spark, base_dir)
    value_cols = [*cdc.IMAGE_NAMES, "updated_ts", *cdc.LOG_POSITION]
    return cdc.latest_per_key(silver, cdc.KEY, value_cols).select(*cdc.IMAGE_NAMES, "updated_ts")


def _winner(ev: DataFrame) -> DataFrame:
    """Per key, the winning event (op, after, updated_ts) over all its events."""
    row = F.struct("op", "after", "updated_ts")
    return ev.groupBy(*cdc.KEY).agg(F.max_by(row, cdc.order_key()).alias("w"))


def point_current_state_with_deletes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delete-aware current state: a key whose latest event is a delete has no row,
    and older late updates cannot revive it."""
    win = _winner(events(spark, base_dir, cdc.CHANGE_OPS, replays=True)).where(F.col("w.op") != "d")
    return win.select(*[F.col(f"w.after.{n}").alias(n) for n in cdc.IMAGE_NAMES], F.col("w.updated_ts"))


def point_state_as_of(spark: SparkSession, base_dir: str, instant: str = "2026-03-16 00:00:00") -> DataFrame:
    """Each point as it stood at ``instant`` (UTC): the winning event at or before it."""
    t = utc_instant(instant)
    ev = events(spark, base_dir, cdc.CHANGE_OPS, replays=True).where(F.col("updated_ts") <= t)
    win = _winner(ev).where(F.col("w.op") != "d")
    return win.select(
        *cdc.KEY,
        F.col("w.after.reaLastWriteValue").alias("reaLastWriteValue"),
        F.col("w.after.nvcLastWriteValue").alias("nvcLastWriteValue"),
        F.col("w.after.vchAnalogName").alias("vchAnalogName"),
        F.col("w.updated_ts").alias("updated_ts"),
    )


def point_history_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """SCD type 2: one row per non-delete version with [valid_from, valid_to)."""
    ev = checkpointed(events(spark, base_dir, cdc.CHANGE_OPS))
    nxt = cdc.next_in_order(ev, cdc.KEY, "updated_ts", "valid_to", cdc.time_bucket())
    return nxt.where(F.col("op") != "d").select(
        *[F.col(f"after.{n}").alias(n) for n in cdc.IMAGE_NAMES],
        F.col("updated_ts").alias("valid_from"),
        F.col("valid_to"),
        F.col("valid_to").isNull().alias("is_current"),
    )


def point_daily_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """End-of-day state of every live point, for each UTC day of the feed.

    Reduces events to one row per (key, day) first, so the per-key ordering
    runs over days, not events; days without changes repeat the last state.
    """
    ev = events(spark, base_dir, cdc.CHANGE_OPS, replays=True).where(F.col("updated_ts").isNotNull())
    ev = ev.withColumn("day", utc_date(F.col("updated_ts")))
    row = F.struct(
        "op",
        F.col("after.reaLastWriteValue").alias("reaLastWriteValue"),
        F.col("after.vchAnalogName").alias("vchAnalogName"),
        "updated_ts",
    )
    daily = checkpointed(ev.groupBy(*cdc.KEY, "day").agg(F.max_by(row, cdc.order_key()).alias("w")))
    last_day = daily.agg(F.max("day")).first()[0]
    if last_day is None:
        return daily.select(
            F.col("day").alias("snapshot_date"), *cdc.KEY,
            F.col("w.reaLastWriteValue"), F.col("w.vchAnalogName"), F.col("w.updated_ts"),
        )
    from pyspark.sql import Window

    per_key = Window.partitionBy(*cdc.KEY).orderBy("day")
    spans = daily.withColumn("_until", F.coalesce(F.date_sub(F.lead("day").over(per_key), 1), F.lit(last_day)))
    spans = spans.where(F.col("w.op") != "d")
    return spans.select(
        F.explode(F.sequence(F.col("day"), F.col("_until"))).alias("snapshot_date"),
        *cdc.KEY,
        F.col("w.reaLastWriteValue").alias("reaLastWriteValue"),
        F.col("w.vchAnalogName").alias("vchAnalogName"),
        F.col("w.updated_ts").alias("updated_ts"),
    )


def machine_point_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per machine: live and deleted points (by each point's last event) and last change."""
    ev = events(spark, base_dir, cdc.CHANGE_OPS, replays=True)
    per_key = ev.groupBy(*cdc.KEY).agg(
        F.max_by(F.col("op"), cdc.order_key()).alias("last_op"),
        F.max("updated_ts").alias("last_ts"),
    )
    return per_key.groupBy("sinMachID").agg(
        F.count_if(F.col("last_op") != "d").cast("bigint").alias("live_points"),
        F.count_if(F.col("last_op") == "d").cast("bigint").alias("deleted_points"),
        F.max("last_ts").alias("last_change"),
    )


# --------------------------------------------------------------------------- reports


def cdc_replay_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop replayed messages (byte-identical value text), keeping the first arrival.

    Tombstones (null value) are never replays and are all kept.  Should one
    offset appear twice, the copy carrying a key is kept.
    """
    feed = read_table(spark, base_dir, FEED).select("msg_offset", "msg_key", "value")
    firsts = (
        feed.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.min(F.struct("msg_offset", F.col("msg_key").isNull().alias("no_key"), "msg_key")).alias("m"))
        .select(F.col("m.msg_offset").alias("msg_offset"), F.col("m.msg_key").alias("msg_key"), "value")
    )
    return firsts.unionByName(feed.where(F.col("value").isNull()))


def message_reason(parsed_value: str = "value") -> F.Column:
    """The first defect of a raw change message, or null when it is fine.

    Expects the columns of :func:`sluice.operators.cdc.parse_changes` (with the
    raw ``value`` kept): the envelope is parsed once; only the "is it one
    standard JSON object" test reads the text again.
    """
    text = F.col(parsed_value)
    standard_object = J.only_value(text, "MAP<STRING, STRING>").isNotNull()
    op = F.col("op")
    image = F.when(op == "d", F.col("before")).otherwise(F.col("after"))
    keyed = image.isNotNull() & image.getField("sinMachID").isNotNull() & image.getField("sinAnalogID").isNotNull()
    return (
        F.when(text.isNull(), F.lit("tombstone"))
        .when(is_blank(text), F.lit("blank"))
        .when(~standard_object, F.lit("not_json"))
        .when(~F.col("_payload_object"), F.lit("no_payload"))
        .when(~F.coalesce(op.isin(*cdc.CHANGE_OPS), F.lit(False)), F.lit("bad_op"))
        .when(~keyed, F.lit("no_key"))
    )


def classify_messages(feed: DataFrame, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Parsed messages with their raw ``value``, the ``keep`` columns and ``reason`` (null when fine)."""
    parsed = cdc.parse_changes(feed, keep=[*keep, "value"], with_payload_flag=True)
    return parsed.withColumn("reason", message_reason()).drop("_payload_object")


# Image members read with their JSON type kept, for drift checks.
_IMAGE_MEMBERS = "STRUCT<payload: STRUCT<before: MAP<STRING, VARIANT>, after: MAP<STRING, VARIANT>>>"


def cdc_field_type_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Schema drift: image members with unknown names or values not fitting their type."""
    feed = read_table(spark, base_dir, FEED)
    p = J.only_value(F.col("value"), _IMAGE_MEMBERS).getField("payload")
    staged = feed.select(p.alias("p")).where(F.col("p").isNotNull())
    members = staged.select(
        F.inline(F.array(*[F.struct(F.lit(img).alias("image"), F.col("p").getField(img).alias("m")) for img in ("before", "after")]))
    ).select("image", F.explode("m").alias("field", "x"))
    declared = F.create_map(*[x for n, t in cdc.IMAGE_FIELDS for x in (F.lit(n), F.lit(t))])
    dtype = declared[F.col("field")]
    k = J.kind(F.col("x"))
    fit = (
        F.when(F.col("x").isNull() | (k == "VOID"), True)
        .when(dtype == "bigint", k == "BIGINT")
        .when(dtype == "double", k.isin("BIGINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL"))
        .otherwise(k == "STRING")
    )
    status = F.when(dtype.isNull(), F.lit("unknown")).when(~fit, F.lit("mismatch"))
    return (
        members.select("image", "field", status.alias("status"))
        .where(F.col("status").isNotNull())
        .groupBy("image", "field", "status")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def cdc_late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC event date: messages, those over an hour late, and the worst lag."""
    rows = parsed_feed(spark, base_dir, keep=["arrival_ts"]).where(F.col("ts_ms").isNotNull())
    lag_us = F.unix_micros(F.col("arrival_ts")) - F.col("ts_ms") * F.lit(1000)
    rows = rows.select(utc_date(F.timestamp_millis("ts_ms")).alias("event_date"), lag_us.alias("lag_us"))
    per_day = rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("lag_us") > F.lit(3_600_000_000)).cast("bigint").alias("late_messages"),
        F.max("lag_us").alias("max_lag_us"),
    )
    us = F.lit(1_000_000)
    floor_seconds = ((F.col("max_lag_us") - F.pmod(F.col("max_lag_us"), us)) / us).cast("bigint")
    return per_day.select("event_date", "messages", "late_messages", floor_seconds.alias("max_lag_seconds"))


def cdc_change_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct change events per machine, UTC day and operation."""
    ev = events(spark, base_dir, cdc.CHANGE_OPS)
    return ev.groupBy("sinMachID", utc_date(F.col("updated_ts")).alias("event_date"), "op").agg(
        F.count(F.lit(1)).alias("changes")
    )


def point_limit_breaches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes whose new value lies above reaLimitHi or below reaLimitLo."""
    ev = events(spark, base_dir, cdc.UPSERT_OPS).where(F.col("after.reaLastWriteValue").isNotNull())
    lo = as_decimal_number(strip_ws(F.col("after.reaLimitLo")))
    hi = as_decimal_number(strip_ws(F.col("after.reaLimitHi")))
    rows = ev.select(
        *cdc.KEY, "updated_ts", F.col("after.reaLastWriteValue").alias("value"), lo.alias("limit_lo"), hi.alias("limit_hi")
    )
    breach = F.when(F.col("value") > F.col("limit_hi"), F.lit("high")).when(F.col("value") < F.col("limit_lo"), F.lit("low"))
    return rows.withColumn("breach", breach).where(F.col("breach").isNotNull())


def limit_state(value: F.Column, lo: F.Column, hi: F.Column) -> F.Column:
    """'high', 'low' or 'ok' for a written value against its limits (null without a value)."""
    return F.when(value.isNull(), None).when(value > hi, "high").when(value < lo, "low").otherwise("ok")


def point_flapping_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per point and UTC day: how often the limit state (high / low / ok) of the
    written value changed from one change to the next, and how many changes were
    out of limits — frequent flips point at limits that need tuning.

    Uses changes with op c, u or r and a written value, in change order; a
    flip is counted on the day of the change that flips the state.
    """
    ev = events(spark, base_dir, cdc.UPSERT_OPS).where(F.col("after.reaLastWriteValue").isNotNull())
    lo = as_decimal_number(strip_ws(F.col("after.reaLimitLo")))
    hi = as_decimal_number(strip_ws(F.col("after.reaLimitHi")))
    states = ev.select(
        *cdc.KEY, "updated_ts", *cdc.LOG_POSITION,
        limit_state(F.col("after.reaLastWriteValue"), lo, hi).alias("state"),
    ).withColumn("this", F.struct("state", "updated_ts"))
    paired = cdc.next_in_order(states, cdc.KEY, "this", "next", cdc.time_bucket())
    flips = paired.where(F.col("next").isNotNull() & (F.col("next.state") != F.col("state"))).select(
        *cdc.KEY, utc_date(F.col("next.updated_ts")).alias("event_date"), F.lit(1).alias("flip"), F.lit(0).alias("out")
    )
    outs = states.select(
        *cdc.KEY, utc_date(F.col("updated_ts")).alias("event_date"), F.lit(0).alias("flip"),
        (F.col("state") != "ok").cast("int").alias("out"),
    )
    return flips.unionByName(outs).groupBy(*cdc.KEY, "event_date").agg(
        F.sum("flip").cast("bigint").alias("state_changes"),
        F.sum("out").cast("bigint").alias("out_of_limit_changes"),
    )


def point_value_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per point: distinct changes, valued changes, min/max/mean value, first and last time."""
    ev = events(spark, base_dir, cdc.UPSERT_OPS)
    val = F.col("after.reaLastWriteValue")
    return ev.groupBy(*cdc.KEY).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(val).alias("valued"),
        F.min(val).alias("min_value"),
        F.max(val).alias("max_value"),
        F.avg(val).alias("avg_value"),
        F.min("updated_ts").alias("first_ts"),
        F.max("updated_ts").alias("last_ts"),
    )


def cdc_distinct_points_approx(spark: SparkSession, base_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct points changed per UTC day, from mergeable HLL sketches.

    The sketch keeps exact coupons while a day has few keys and switches to
    HLL (relative error about 1.04 / sqrt(2^lg_config_k)) beyond that, so a
    day's sketch can be stored and merged with later days' sketches.
    """
    ev = cdc.change_events(parsed_feed(spark, base_dir))
    point = F.concat_ws(":", F.col("sinMachID").cast("string"), F.col("sinAnalogID").cast("string"))
    daily = ev.groupBy(utc_date(F.col("updated_ts")).alias("event_date")).agg(
        F.hll_sketch_agg(point, lg_config_k).alias("sketch")
    )
    return daily.select("event_date", F.hll_sketch_estimate("sketch").alias("distinct_points"))


def point_value_quantiles_approx(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of written values per point."""
    ev = events(spark, base_dir, cdc.UPSERT_OPS).where(F.col("after.reaLastWriteValue").isNotNull())
    q = F.percentile_approx(F.col("after.reaLastWriteValue"), [0.5, 0.95], accuracy)
    agg = ev.groupBy(*cdc.KEY).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(*cdc.KEY, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


# The 26 configuration fields compared by point_config_changes (every image
# field except the written value and its time).
CONFIG_FIELDS = [n for n in cdc.IMAGE_NAMES if n not in ("reaLastWriteValue", "nvcLastWriteValue", "intLastTime")]


def point_config_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every update with both images, the sorted names of changed settings."""
    ev = events(spark, base_dir, ["u"]).where(F.col("before").isNotNull() & F.col("after").isNotNull())
    changed = F.array(
        *[F.when(~F.col(f"before.{n}").eqNullSafe(F.col(f"after.{n}")), F.lit(n)) for n in CONFIG_FIELDS]
    )
    fields = F.array_sort(F.filter(changed, lambda x: x.isNotNull()))
    return ev.select(*cdc.KEY, "updated_ts", fields.alias("changed_fields")).where(F.size("changed_fields") > 0)




# Plain SQL statement of the replay filter, used by the tests to check the plan
# against an independent engine over the same table.
FIRST_ARRIVALS_SQL = """
SELECT msg_offset, msg_key, value FROM change_feed WHERE value IS NULL
UNION ALL
SELECT msg_offset, msg_key, value FROM (
  SELECT msg_offset, msg_key, value,
         row_number() OVER (PARTITION BY value ORDER BY msg_offset, msg_key NULLS LAST) AS rn
  FROM change_feed WHERE value IS NOT NULL)
WHERE rn = 1
"""
