"""What the chain of a point's change events tells: lost changes, how long values held, alarms, and net changes for export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.text import as_decimal_number, strip_ws
from sluice.functions.times import utc_instant, utc_micros
from sluice.operators import cdc
from sluice.plans.cdc_jobs import FEED, events, limit_state, parsed_feed
from sluice.streaming.common import read_json, write_json
from sluice.tables import read_table, stored, work_dir

DAY = 86_400_000_000  # microseconds
OPS = ["c", "u", "r", "d"]


def cdc_lost_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events that do not continue the state which the point's previous event left.

    Each event is set against its predecessor, wherever the two arrived: a point
    must be created before it changes (``missing_create``), deleted before it is
    created again (``missing_delete``), and change from the values that it had
    (``missing_change``, with the names of the fields that differ).
    """
    ev = events(spark, base_dir, OPS).where(F.col("updated_ts").isNotNull())
    ev = ev.withColumn("self", F.struct("op", "updated_ts", "before"))
    pairs = cdc.next_in_order(ev, cdc.KEY, "self", "next", cdc.time_bucket())
    first = ev.groupBy(*cdc.KEY).agg(F.min_by(F.struct("op", "updated_ts"), cdc.order_key()).alias("e"))
    first = first.where(F.col("e.op").isin("u", "d")).select(
        *cdc.KEY, "e.updated_ts", F.lit(None).cast("timestamp").alias("previous_ts"), F.lit("missing_create").alias("problem"), F.lit(None).cast("array<string>").alias("differing_fields"))
    op, before = F.col("next.op"), F.col("next.before")
    differing = F.filter(F.array(*(F.when(~before[n].eqNullSafe(F.col("after")[n]), F.lit(n)) for n in sorted(cdc.IMAGE_NAMES))), lambda n: n.isNotNull())
    changes, deleted = op.isin("u", "d"), F.col("op") == "d"
    problem = (F.when(changes & deleted, "missing_create").when((op == "c") & ~deleted, "missing_delete")
               .when(changes & before.isNotNull() & (F.size(differing) > 0), "missing_change"))
    later = pairs.where(F.col("next").isNotNull()).select(
        *cdc.KEY, F.col("next.updated_ts").alias("updated_ts"), F.col("updated_ts").alias("previous_ts"), problem.alias("problem"),
        F.when(problem == "missing_change", differing).alias("differing_fields"))
    return first.unionByName(later.where(F.col("problem").isNotNull()))


def point_daily_time_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean value of each point and UTC day, every value weighted by how long it held.

    A value holds until the point's next event, the last one until the newest
    event of the feed. It is split at midnight, so days without events count too.
    """
    ev = events(spark, base_dir, OPS).where(F.col("updated_ts").isNotNull()).select(
        *cdc.KEY, "updated_ts", *cdc.LOG_POSITION, F.when(F.col("op") != "d", F.col("after.reaLastWriteValue")).alias("value"))
    ev = stored(ev, "point_values")
    newest = ev.agg(F.max(F.unix_micros("updated_ts"))).first()[0]
    held = cdc.next_in_order(ev, cdc.KEY, "updated_ts", "next_ts", cdc.time_bucket()).where("value IS NOT NULL").select(
        *cdc.KEY, "value", F.unix_micros("updated_ts").alias("start"), F.coalesce(F.unix_micros("next_ts"), F.lit(newest)).alias("end")).where("end > start")
    day_of = lambda micros: F.floor(micros / DAY)
    days = held.withColumn("n", F.explode(F.sequence(day_of(F.col("start")), day_of(F.col("end") - 1))))
    # Whole microseconds, so that a full day is never more than one.
    within = F.least("end", (F.col("n") + 1) * DAY) - F.greatest("start", F.col("n") * DAY)
    return days.withColumn("held", within).groupBy(*cdc.KEY, F.date_from_unix_date(F.col("n").cast("int")).alias("day")).agg(
        (F.sum("held") / 1e6).alias("held_seconds"), (F.sum(F.col("value") * F.col("held")) / F.sum("held")).alias("avg_value"))


def point_alarm_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each unbroken period in which a point's readings broke the same limit.

    An alarm ends with the point's next event that is within limits, breaks the
    other limit, has no value or deletes the point; without one it is still open.
    Events are first drawn together to runs inside one minute. Only the first and
    last run of a minute can continue elsewhere, so a point with a third of all
    events still needs few rows in one place.
    """
    value = F.col("after.reaLastWriteValue")
    lo, hi = (as_decimal_number(strip_ws(F.col(f"after.{n}"))) for n in ("reaLimitLo", "reaLimitHi"))
    state = F.when(F.col("op") != "d", limit_state(value, lo, hi))
    ev = cdc.change_events(parsed_feed(spark, base_dir), OPS, extra=[F.coalesce(state, F.lit("ok")).alias("breach"), value.alias("value")])
    ev = ev.where(F.col("updated_ts").isNotNull()).select(*cdc.KEY, "updated_ts", *cdc.LOG_POSITION, "breach", "value", cdc.time_bucket().alias("slice"))

    changed = lambda w: (~F.col("breach").eqNullSafe(F.lag("breach").over(w))).cast("int")
    in_slice = Window.partitionBy(*cdc.KEY, "slice").orderBy("updated_ts", *cdc.LOG_POSITION)
    runs = ev.withColumn("changed", changed(in_slice)).withColumn("run", F.sum("changed").over(in_slice))
    runs = runs.groupBy(*cdc.KEY, "slice", "run", "breach").agg(
        F.min("updated_ts").alias("start"), F.count("*").alias("readings"), F.max("value").alias("most"), F.min("value").alias("least"))
    runs = runs.withColumn("next", F.lead("start").over(Window.partitionBy(*cdc.KEY, "slice").orderBy("run")))

    # A run between two others of its minute is complete and gets a partition of its own.
    runs = runs.withColumn("alone", F.when((F.col("run") > 1) & F.col("next").isNotNull(), F.struct("slice", "run")))
    across = Window.partitionBy(*cdc.KEY, "alone").orderBy("slice", "run")
    runs = runs.withColumn("begins", F.when(F.col("run") > 1, 1).otherwise(changed(across))).select(
        "*", F.sum("begins").over(across).alias("alarm"), F.coalesce("next", F.lead("start").over(across)).alias("end"))
    return runs.where("breach != 'ok'").groupBy(*cdc.KEY, "alone", "alarm", "breach").agg(
        F.min("start").alias("started_at"), F.max_by("end", F.struct("slice", "run")).alias("ended_at"), F.sum("readings").alias("readings"),
        F.when(F.col("breach") == "high", F.max("most")).otherwise(F.min("least")).alias("peak_value")).drop("alone", "alarm")


def net_changes(feed: DataFrame, since: str, until: str) -> DataFrame:
    """What turns the points known at ``since`` into those known at ``until``.

    A point is known by the messages that had arrived, so a change that came late
    is part of the interval in which it arrived. One row for each point that
    differs, with its fields at ``until`` (null once deleted).
    """
    parsed = cdc.parse_changes(feed.where(F.col("arrival_ts") <= utc_instant(until)), keep=["arrival_ts"])
    ev = cdc.change_events(parsed, OPS, extra=["arrival_ts"], replays=True)
    last = F.struct("op", "after")
    both = ev.groupBy(*cdc.KEY).agg(
        F.max_by(last, F.when(F.col("arrival_ts") <= utc_instant(since), cdc.order_key())).alias("old"), F.max_by(last, cdc.order_key()).alias("new"))
    both = both.select(*cdc.KEY, *(F.when(F.col(f"{n}.op") != "d", F.col(f"{n}.after")).alias(n) for n in ("old", "new")))
    old, new = F.col("old"), F.col("new")
    change = F.when(old.isNull() & new.isNotNull(), "insert").when(old.isNotNull() & new.isNull(), "delete").when(~old.eqNullSafe(new), "update")
    return both.withColumn("change", change).where("change IS NOT NULL").select(*cdc.KEY, "change", *(f"new.{n}" for n in cdc.IMAGE_NAMES if n not in cdc.KEY))


def point_delta_export(spark: SparkSession, base_dir: str, since: str = "2026-03-15", until: str = "2026-03-22", root: str | None = None) -> DataFrame:
    """Net inserts, updates and deletes of points since the previous export.

    The first export on ``root`` starts at ``since``, every later one where the
    last one ended. The end is stored after the rows, so an export that failed is
    done again in full; one that is repeated gives the stored rows.
    """
    root = root or work_dir(spark, "point_exports")
    done = read_json(spark, f"{root}/exported.json") or {"until": since}
    rows = f"{root}/until={utc_micros(until)}"
    if utc_micros(until) < utc_micros(done["until"]):
        raise ValueError(f"changes until {done['until']} have been exported already")
    if "rows" not in done or done["until"] != until:
        net_changes(read_table(spark, base_dir, FEED), done["until"], until).write.mode("overwrite").parquet(rows)
        write_json(spark, f"{root}/exported.json", {"until": until, "rows": rows})
    return spark.read.parquet(rows)
