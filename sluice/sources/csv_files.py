"""CSV files that land in a folder, each loaded once, with a schema that is inferred once and saved.

New files are taken up in two steps. A file stream first copies their lines
into a table (``lines``), which fixes the number of every line for good, also
in files that several tasks read. Records are then typed with the saved schema
of the dataset that the file belongs to: header names bind to the schema's
columns ignoring case, in any order and per file. Both steps write one folder
per micro-batch and replace it when the batch is repeated.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.functions.text import as_decimal_number, as_integer
from sluice.sources import landing
from sluice.streaming.common import batch_ids, read_json, read_text, run_to_end, write_json, write_text

LINES = "file_path string, landed_at timestamp, split bigint, place bigint, line string"


def _relative(spark: SparkSession, folder: str) -> Column:
    """Path of a row's file below ``folder``."""
    inside = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath()
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.substring(path, F.instr(path, F.lit(f"{inside}/")) + len(inside) + 1, F.length(path))


def land_new_files(spark: SparkSession, folder: str, root: str, max_files_per_trigger: int | None = None) -> None:
    """Copy the lines of all files below ``folder`` that no earlier call copied to ``root``/lines."""
    reader = spark.readStream.option("recursiveFileLookup", True).option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.text(folder).select(
        _relative(spark, folder).alias("file_path"), F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("line"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("place", F.monotonically_increasing_id()).write.mode("overwrite").parquet(f"{root}/lines/batch_id={batch_id}")

    run_to_end(lines.writeStream.option("checkpointLocation", f"{root}/_checkpoints/lines").foreachBatch(handle).trigger(availableNow=True).start())


def landed_lines(spark: SparkSession, root: str, after: int = -1) -> DataFrame:
    """``batch_id, file_path, landed_at, line_no, line`` of the files landed in micro-batches later than ``after``."""
    found = [i for i in batch_ids(spark, f"{root}/lines") if i > after]
    if not found:
        return spark.createDataFrame([], "batch_id int, file_path string, landed_at timestamp, line_no bigint, line string")
    lines = spark.read.schema(f"{LINES}, batch_id int").option("basePath", f"{root}/lines").parquet(*(f"{root}/lines/batch_id={i}" for i in found))
    # One task reads a split from end to end, so its places follow each other.
    splits = lines.groupBy("file_path", "split").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("file_path").orderBy("split")) - F.col("n")
    numbered = lines.join(splits.select("file_path", "split", (before - F.col("first") + 1).alias("shift")), ["file_path", "split"])
    return numbered.select("batch_id", "file_path", "landed_at", (F.col("place") + F.col("shift")).alias("line_no"), "line")


@dataclass
class NewLines:
    """Lines that a dataset has not loaded yet; ``done`` notes that it has."""

    lines: DataFrame
    done: Callable[[], None]


def new_lines(spark: SparkSession, root: str, name: str) -> NewLines | None:
    """What has landed since the dataset ``name`` last called ``done``; None if nothing has."""
    mark, newest = f"{root}/loaded/{name}.json", max(batch_ids(spark, f"{root}/lines"), default=-1)
    loaded = (read_json(spark, mark) or {"through": -1})["through"]
    return NewLines(landed_lines(spark, root, loaded), lambda: write_json(spark, mark, {"through": newest})) if loaded < newest else None


def write_batches(rows: DataFrame, table: str) -> None:
    """Store ``rows`` in one folder per ``batch_id``, in place of what an interrupted run left there."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table)


def saved_schema(spark: SparkSession, root: str, name: str) -> StructType | None:
    ddl = read_text(spark, f"{root}/schemas/{name}.ddl")
    return StructType.fromDDL(ddl) if ddl else None


def typed_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """``batch_id, source_file``, the columns of ``schema``, ``_surplus`` and ``_rescued`` for every record of ``lines``.

    Empty values are null. ``_surplus`` holds the texts beyond the header's last
    name; ``_rescued`` maps names to texts that do not fit their column's type
    or stand under a name that the schema does not have (null if there are none).
    """
    known = F.array(*(F.lit(f.name.lower()) for f in schema)).cast("array<string>")
    names = landing.headers(lines).select("file_path", F.transform("header", F.lower).alias("_names"), "header")
    records = landing.records(lines, carry=("batch_id",)).join(names, "file_path").withColumn("_f", F.transform("_f", landing.unquote))
    filled = lambda c: F.when(c != "", c)
    texts = records.withColumns({f"_t{i}": filled(F.get("_f", F.array_position("_names", f.name.lower()).cast("int") - 1)) for i, f in enumerate(schema)})
    typed = {"bigint": as_integer, "double": as_decimal_number, "string": lambda c: c}
    values = [typed[f.dataType.simpleString()](F.col(f"_t{i}")).alias(f.name) for i, f in enumerate(schema)]
    misfits = [F.when(F.col(f"_t{i}").isNotNull() & v.isNull(), F.struct(F.lit(f.name).alias("name"), F.col(f"_t{i}").alias("text")))
               for i, (f, v) in enumerate(zip(schema, values)) if f.dataType.simpleString() != "string"]
    unknown = F.transform("header", lambda name, i: F.when(
        ~F.array_contains(known, F.lower(name)) & (F.array_position("_names", F.lower(name)) == i + 1),
        F.struct(name.alias("name"), filled(F.get("_f", i)).alias("text"))))
    rescued = F.filter(F.concat(F.array(*misfits).cast("array<struct<name:string,text:string>>"), unknown), lambda e: e.text.isNotNull())
    width = F.size("header")
    return texts.select(
        "batch_id", F.col("file_path").alias("source_file"), *values,
        F.when(F.size("_f") > width, F.slice("_f", width + 1, F.size("_f"))).alias("_surplus"),
        F.when(F.size(rescued) > 0, F.map_from_entries(rescued)).alias("_rescued"))


def load_datasets(spark: SparkSession, folder: str, root: str, datasets: dict[str, str], max_files_per_trigger: int | None = None) -> dict[str, DataFrame]:
    """The table of each dataset that has files, with all files loaded so far.

    ``datasets`` maps names to path prefixes below ``folder``. A dataset's
    schema is inferred from the files that its first load finds, saved as DDL
    text in ``root``/schemas and only read from there afterwards. A file is
    known by its path: one that is written again under the same path stays as
    it was loaded.
    """
    land_new_files(spark, folder, root, max_files_per_trigger)
    out = {}
    for name, prefix in datasets.items():
        table = f"{root}/tables/{name}"
        if new := new_lines(spark, root, name):
            lines = new.lines.where(F.col("file_path").startswith(prefix))
            schema = saved_schema(spark, root, name)
            if schema is None:
                columns = landing.inferred_columns(lines.withColumn("dataset", F.lit(name)), "dataset")
                if not (ddl := landing.schema_ddl(columns, "dataset").first()):
                    continue
                write_text(spark, f"{root}/schemas/{name}.ddl", ddl.ddl)
                schema = saved_schema(spark, root, name)
            write_batches(typed_records(lines, schema), table)
            new.done()
        if batch_ids(spark, table):
            out[name] = spark.read.parquet(table).drop("batch_id")
    return out
