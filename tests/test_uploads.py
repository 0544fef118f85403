"""CSV upload parsing, and restartable ingest on small made-up uploads."""

from __future__ import annotations

import datetime as dt

from demandplan.sources import uploads
from demandplan.streaming.ingest import UploadIngest
from demandplan.streaming.state import new_run_id

# Uploads made up for the tests, with the usual defects.
LINES = [
    (1, 0, "week, Units ,SALES,product"),
    (1, 1, "2024-01-03,12.0,\"1,234.50\", 7000123.0 "),
    (1, 2, "2024-01-08,nan,5,K1"),
    (1, 3, ""),
    (1, 4, "2024/01/08,3,5,K1"),
    (1, 5, "2024-01-08,4,5\r"),
    (1, 6, "2024-02-30,4,5,K1"),
    (1, 7, "2024-01-15,\"7\",abc,\"K,2\"\r"),
    (1, 8, "2024-01-15,\"7\",abc,\"K,2\"\r"),
    (2, 0, "WEEK,PRODUCT,UNITS"),
    (2, 1, "2024-01-01,K1,3"),
    (3, 0, "UNITS,WEEK,SALES"),
    (3, 1, "2,2024-01-01,"),
]


def lines(spark):
    return spark.createDataFrame(LINES, "upload_id long, line_no int, line string")


def test_headers(spark):
    h = {r["upload_id"]: r for r in uploads.headers(lines(spark)).collect()}
    assert h[1]["valid"] and h[1]["missing"] == [] and h[1]["n_columns"] == 4
    assert not h[2]["valid"] and h[2]["missing"] == ["SALES"]
    assert h[3]["valid"] and h[3]["n_columns"] == 3


def test_rows_and_quarantine(spark):
    parts = uploads.ingest_uploads(lines(spark))
    sales = {(r["upload_id"], r["line_no"]): r for r in parts["sales"].collect()}
    assert set(sales) == {(1, 1), (1, 7), (1, 8), (3, 1)}
    assert sales[(1, 1)]["week"] == dt.date(2024, 1, 1)
    assert sales[(1, 1)]["product"] == "7000123"
    assert sales[(1, 1)]["units"] == 12.0 and sales[(1, 1)]["sales"] == 1234.5
    assert sales[(1, 7)]["product"] == "K,2" and sales[(1, 7)]["sales"] is None
    assert sales[(3, 1)]["product"] is None and sales[(3, 1)]["units"] == 2.0
    quarantine = {(r["upload_id"], r["line_no"]): r["reason"] for r in parts["quarantine"].collect()}
    assert quarantine == {(1, 2): "bad_units", (1, 4): "bad_week", (1, 5): "field_count", (1, 6): "bad_week"}
    rejected = parts["rejected"].collect()
    assert [(r["upload_id"], r["missing"]) for r in rejected] == [(2, ["SALES"])]


def test_restartable_ingest_matches_single_pass(spark, scratch_dir):
    df = lines(spark)
    once = sorted(tuple(r) for r in uploads.ingest_uploads(df)["sales"].collect())
    job = UploadIngest(spark, f"{scratch_dir}/state")
    first = df.filter("upload_id = 1")
    assert job.run(first) == 1
    assert job.run(first) == 0
    job.write_outputs(job.pending(df.filter("upload_id = 3")), new_run_id())  # stopped before its record
    assert sorted(tuple(r) for r in job.table("sales").collect()) == \
        sorted(r for r in once if r[0] == 1)
    job.run(df)
    job.run(df)
    assert sorted(tuple(r) for r in job.table("sales").collect()) == once
    assert job.table("rejected").count() == 1
    assert job.table("quarantine").count() == 4
