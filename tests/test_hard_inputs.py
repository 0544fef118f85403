"""Inputs that are malformed, oversized or out of order. All of them are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from demandplan.operators import reports, text
from demandplan.plans import ingest
from demandplan.sources import uploads
from demandplan.streaming import weekly_sales


def values(spark, response):
    df = spark.createDataFrame([(1, response)], "reply_id long, response string")
    return [r.value for r in text.extract_table_forecasts(df).orderBy("step").collect()]


def test_odd_tables_do_not_stop_the_job(spark):
    assert values(spark, "| P | a | b |\n|---|---|---|\n| x | 3 |") == [3, 0]
    assert values(spark, "| P | a |") == [0]
    assert values(spark, "|---|---|") == []
    assert values(spark, "| P | a | b |\n| x | 99999999999999999999 | 2.5 |") == [0, 2]


def test_long_numbers_in_prose(spark):
    df = spark.createDataFrame([(1, "about " + "9" * 23 + " and " + "9" * 45 + " or 3.49999996")], "reply_id long, response string")
    got = [r.value for r in text.extract_number_forecasts(df, 3).orderBy("step").collect()]
    assert got == [2**63 - 1, 2**63 - 1, 3]


def test_table_without_week_columns_keeps_its_lines(spark):
    df = spark.createDataFrame([(1, "| P |\n|---|\n| x |\nfine")], "reply_id long, response string")
    none = spark.createDataFrame([], "reply_id long, step int, week_label string, clamped long, label string")
    row = text.reply_reports(df, none).first()
    assert len(row.table_text.split("\n")) == 3 and row.table_text.endswith("| x |") and row.insights == "fine"


def test_upload_lines(spark):
    rows = [(1, 0, "UNITS,SALES,WEEK"), (1, 1, "1,2"), (1, 2, ",".join(['"a,b"'] * 4000)), (1, 3, "1e3,1,2024-01-01"),
            (1, 4, "9" * 400 + ",1,2024-01-01")]
    df = spark.createDataFrame(rows, "upload_id long, line_no int, line string")
    got = {r.line_no: r for r in uploads.parse_rows(df, uploads.headers(df)).collect()}
    assert [got[k].reason for k in (1, 2, 3, 4)] == ["field_count", "field_count", None, "bad_units"]
    assert got[3].units == 1000.0
    assert df.where("line_no = 2").select(F.size(uploads.csv_fields(F.col("line")))).first()[0] == 4000


def test_three_thirds_round_up_to_the_whole(spark):
    df = spark.createDataFrame([("p", dt.date(2024, 1, d), 20 / 3) for d in (1, 8, 15)], "product string, week date, adjusted_forecast double")
    assert reports.rollup_by_horizon(df, 30).first().value == 20.0


def test_model_calls_spread_over_tasks(spark):
    df = spark.createDataFrame([("m", f"prompt {i}") for i in range(40)] * 2, "model string, prompt string")

    def client(model, prompt):
        from pyspark import TaskContext
        return str(TaskContext.get().partitionId())

    got = text.complete_prompts(df, client, parallel_calls=8).collect()
    assert len(got) == 40 and len({r.response for r in got}) > 3


def test_stream_counts_lines_in_any_order(spark, scratch_dir):
    def line(i, week, loaded):
        return (i, dt.date(2024, 1, week), "p", 1.0, 2.0, dt.datetime(2024, 1, loaded))

    schema = "line_id long, week date, product string, units double, sales double, loaded_at timestamp"
    source, out, state = (f"{scratch_dir}/{n}" for n in ("in", "out", "state"))
    batches = [[line(1, 22, 30), line(2, 1, 29)], [line(3, 1, 10), line(1, 22, 30)], [line(3, 1, 10), line(4, 8, 12)]]
    for rows in batches:  # each file arrives alone, the second over two weeks out of order
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        weekly_sales.start_weekly_sales(spark.readStream.schema(schema).parquet(source), out, state).awaitTermination()
    got = {r.week.day: r.n_lines for r in weekly_sales.read_weekly_sales(spark, out).collect()}
    assert got == {1: 2, 8: 1, 22: 1}


def test_short_upload_line_counts_as_an_empty_week(spark, scratch_dir):
    rows = [(1, 0, "UNITS,SALES,WEEK"), (1, 1, "1,2"), (1, 2, "1,2,2024-01-01")]
    spark.createDataFrame(rows, "upload_id long, line_no int, line string").write.parquet(f"{scratch_dir}/upload_lines.parquet")
    row = ingest.week_parse_strict(spark, scratch_dir).first()
    assert (row.n_lines, row.n_empty_week, row.n_bad, row.ok) == (2, 1, 0, True)
