"""Landed CSV parsing: header binding, quoting, rescue of misfit values."""

from __future__ import annotations

import datetime as dt
import json


def lines_frame(spark, files):
    rows = []
    for path, text_lines in files.items():
        for i, line in enumerate(text_lines, 1):
            rows.append((path, i, dt.datetime(2026, 3, 1), line))
    return spark.createDataFrame(rows, "file_path string, line_no int, landed_at timestamp, line string")


def test_records_from_csv_keep_text(spark, scratch):
    import os

    from sluice.plans import entity_jobs

    folder = os.path.join(scratch, "records")
    os.makedirs(folder)
    # Made-up product records for the test.
    with open(os.path.join(folder, "r.csv"), "w") as fh:
        fh.write("record_id,product_name,brand,category,pack_size,abv,list_price,upc,country\n"
                 '7,"Oak, Reserve",Acme,,750ML,40%,019.50,0012,\n')
    row = entity_jobs.read_records_csv(spark, folder, "resolved").collect()[0]
    assert row.text == "Oak, Reserve | Acme |  | 750ML | 40% | 019.50 | 0012 | "
    assert row.attrs.upc == "0012" and row.attrs.category is None
