"""CSV files are loaded once each, with the schema that their first load saved."""

from __future__ import annotations

import os

from sluice.sources import csv_files


def put(folder, path, data):
    os.makedirs(os.path.dirname(f"{folder}/{path}"), exist_ok=True)
    with open(f"{folder}/{path}", "wb") as out:
        out.write(data.encode())


def rows(table):
    return sorted((tuple(r) for r in table.collect()), key=repr)


def test_lines_of_a_file_in_several_splits_are_numbered(spark, scratch):
    lines = [f"{i},{'x' * (i % 90)}" for i in range(5000)]
    put(f"{scratch}/in", "big.csv", "\n".join(["id,text", *lines]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        csv_files.land_new_files(spark, f"{scratch}/in", f"{scratch}/work")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = csv_files.landed_lines(spark, f"{scratch}/work")
    assert got.select("line").orderBy("line_no").toPandas()["line"].tolist() == ["id,text", *lines]
    assert got.agg({"line_no": "max"}).first()[0] == 5001
    assert spark.read.parquet(f"{scratch}/work/lines").select("split").distinct().count() > 5
