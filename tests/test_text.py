"""Reply parsing and prompt layout on small made-up replies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from demandplan.operators import text
from demandplan.functions.text import compact_number

# The replies below are made up for the tests.
TABLE_REPLY = "\n".join([
    "Here is the forecast:",
    "",
    "| Product ID | Units(DF) | 06-01-2025 | 13-01-2025 | 20-01-2025 | 27-01-2025 |",
    "|:---|:---|:---|:---|:---|:---|",
    "| P1 | 139 | 12.5 | 13.5 | n/a | 99 |\r",
    "",
    "Demand is steady.",
    "  Watch week 3.  ",
])
PROSE_REPLY = "Week 1: 12.5, then -7"
EMPTY_REPLY = "No numbers here at all."


def replies(spark):
    return spark.createDataFrame(
        [(1, "P1", TABLE_REPLY), (2, "P1", PROSE_REPLY), (3, "P2", EMPTY_REPLY), (4, "P1", "")],
        "reply_id long, product string, response string")


def test_table_parse(spark):
    out = text.extract_table_forecasts(replies(spark)).orderBy("step").collect()
    assert [r["value"] for r in out] == [12, 14, 0, 99]
    assert [r["week_label"] for r in out] == ["06-01-2025", "13-01-2025", "20-01-2025", "27-01-2025"]
    assert {r["reply_id"] for r in out} == {1} and out[0]["label"] == "P1"


def test_number_parse(spark):
    out = text.extract_number_forecasts(replies(spark)).orderBy("reply_id", "step").collect()
    prose = [r["value"] for r in out if r["reply_id"] == 2]
    assert prose == [1, 12] + [7] * 10
    none = [r for r in out if r["reply_id"] == 3]
    assert len(none) == 1 and none[0]["kind"] == "none" and none[0]["step"] is None
    assert {r["reply_id"] for r in out} == {2, 3, 4}


def test_clamp_and_report(spark):
    vals = text.extract_table_forecasts(replies(spark)).withColumn("product", F.lit("P1"))
    bounds = spark.createDataFrame([("P1", 1, 29)], "product string, lo long, hi long")
    clamped = text.clip_to_history(vals, bounds).orderBy("step").collect()
    assert [r["clamped"] for r in clamped] == [12, 14, 1, 29]
    rep = text.reply_reports(replies(spark), text.clip_to_history(vals, bounds)).orderBy("reply_id").collect()
    assert rep[0]["table_text"].splitlines() == [
        "| Product ID | 06-01-2025 | 13-01-2025 | 20-01-2025 | 27-01-2025 |",
        "|" + "-----------|" * 5,
        "| P1 | 12 | 14 | 1 | 29 |"]
    assert rep[0]["insights"] == "Demand is steady.\n  Watch week 3."
    assert rep[1]["table_text"] == "" and rep[1]["insights"] == ""
    unclamped = text.clip_to_history(vals.withColumn("product", F.lit("P9")), bounds).collect()
    assert all(r["clamped"] == r["value"] for r in unclamped)


def test_compact_number(spark):
    df = spark.createDataFrame([(120.0,), (12.5,), (33.849,), (-3.0,), (0.004,)], "v double")
    out = [r[0] for r in df.select(compact_number("v")).collect()]
    assert out == ["120", "12.5", "33.85", "-3", "0"]


def test_forecast_prompt_layout(spark):
    rows = [("P1", dt.date(2024, 12, 16), 3.0), ("P1", dt.date(2024, 12, 23), 4.0)]
    dense = spark.createDataFrame(rows, "product string, week date, units double")
    out = text.forecast_prompts(dense, history=52, horizon=2).first()
    assert out["history_text"] == "2024-12-16: 3 units\n2024-12-23: 4 units"
    assert out["future_weeks"] == [dt.date(2024, 12, 30), dt.date(2025, 1, 6)]
    assert out["table_header"] == "| Product ID | 30-12-2024 | 06-01-2025 |"
    assert out["table_row"] == "| P1 | [unit] | [unit] |"


def test_complete_prompts_uses_cache_and_keeps_errors(spark):
    calls = []

    def client(model, prompt):
        calls.append(prompt)
        if prompt == "bad":
            raise ValueError("refused")
        return prompt.upper()

    prompts = spark.createDataFrame([("m", "a"), ("m", "a"), ("m", "b"), ("m", "bad")], "model string, prompt string")
    cache = spark.createDataFrame([("m", "a", "cached")], "model string, prompt string, response string")
    out = {r["prompt"]: r for r in text.complete_prompts(prompts, client, cache).collect()}
    assert out["a"]["response"] == "cached" and out["a"]["source"] == "cache"
    assert out["b"]["response"] == "B" and out["b"]["error"] is None
    assert out["bad"]["response"] is None and "refused" in out["bad"]["error"]
    assert len(out) == 3
