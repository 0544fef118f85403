"""Worked examples for calendars, supply adjustments and reports."""

from __future__ import annotations

import datetime as dt

import pytest

from demandplan.operators import calendar, features, inventory, reports, supply

D = dt.date


def forecast(spark, values, start=D(2025, 1, 12), product="P1"):
    rows = [(product, start + dt.timedelta(days=7 * i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "product string, week date, forecast double")


def test_accuracy_example(spark):
    df = spark.createDataFrame([(10.0, 12.0), (0.0, 1.0), (20.0, 15.0)], "actual double, forecast double")
    r = reports.accuracy(df).first()
    assert r["mae"] == pytest.approx(2.6667, abs=1e-4)
    assert r["rmse"] == pytest.approx(3.1623, abs=1e-4)
    assert r["mape"] == pytest.approx(22.5)
    zero = spark.createDataFrame([(0.0, 1.0)], "actual double, forecast double")
    assert reports.accuracy(zero).first()["mape"] is None


def test_calendar_and_price_ratio(spark):
    df = spark.createDataFrame([(D(2024, 12, 30), 8.0, 10.0), (D(2024, 12, 30), 0.0, 0.0),
                                (D(2024, 12, 30), 8.0, 0.0)], "week date, price double, base_price double")
    out = features.add_price_ratio(features.add_calendar(df)).collect()
    assert (out[0]["week_number"], out[0]["month"], out[0]["quarter"]) == (1, 12, 4)
    assert [r["price_ratio"] for r in out] == [0.8, 1.0, 1.0]


def test_gap_fill(spark):
    rows = [("A", D(2024, 1, 1), 3.0), ("A", D(2024, 1, 15), 4.0), ("B", D(2024, 1, 8), 7.0)]
    out = calendar.fill_calendar(spark.createDataFrame(rows, "product string, week date, units double"))
    got = {}
    for r in out.orderBy("product", "week").collect():
        got.setdefault(r["product"], []).append(r["units"])
    assert got == {"A": [3.0, 0.0, 4.0], "B": [0.0, 7.0, 0.0]}


def test_future_calendar_anchors(spark):
    rows = [("A", D(2024, 12, 30), 1.0), ("B", D(2024, 12, 29), 1.0), ("C", D(2024, 12, 23), 1.0)]
    out = calendar.future_calendar(spark.createDataFrame(rows, "product string, week date, units double"))
    first = {r["product"]: r for r in out.filter("step = 1").collect()}
    assert first["A"]["sunday_week"] == D(2025, 1, 12)
    assert first["B"]["sunday_week"] == D(2025, 1, 5)
    assert first["C"]["sunday_week"] == D(2025, 1, 5)
    assert first["A"]["monday_week"] == D(2025, 1, 6)


def test_shift_and_safety_stock(spark):
    f = supply.shift_lead_time(forecast(spark, [10, 20, 30, 40]), 1)
    adj = supply.add_safety_stock(f, 10.0).orderBy("week").collect()
    assert [r["adjusted_forecast"] for r in adj] == pytest.approx([11, 22, 33, 44])
    assert adj[0]["week"] == D(2025, 1, 19) and adj[0]["type"] == "Adjusted"
    buf = supply.add_safety_stock(f, 10.0, 2.0).orderBy("week").collect()
    assert [r["adjusted_forecast"] for r in buf] == pytest.approx([13, 24, 35, 46])


def test_impact_and_comparison(spark):
    orig = forecast(spark, [10, 20, 30, 40])
    adj = supply.add_safety_stock(supply.shift_lead_time(orig, 1), 10.0)
    imp = {r["product"]: r for r in reports.impact_summary(orig, adj).collect()}
    assert imp["P1"]["original_total"] == 100 and imp["P1"]["adjusted_total"] == pytest.approx(110)
    assert imp["P1"]["pct_change"] == pytest.approx(10) and imp[None]["pct_change"] == pytest.approx(10)
    comp = reports.compare_forecasts(orig, adj).orderBy("week").collect()
    assert [r["difference"] for r in comp] == [-10, -9, -8, -7, 44]
    assert [r["pct_change"] for r in comp][:4] == [-100, -45, -27, -18]
    assert comp[4]["pct_change"] is None


def test_rollup_rounds_up_after_sum(spark):
    df = spark.createDataFrame([("P", D(2025, 1, 6), 1.2), ("P", D(2025, 1, 13), 1.2)],
                               "product string, week date, adjusted_forecast double")
    out = reports.rollup_by_horizon(df, 13).collect()
    assert [(r["period_start"], r["value"]) for r in out] == [(D(2025, 1, 1), 3.0)]
    assert reports.rollup_by_horizon(df, 12).count() == 2


def test_plan_grid_fills_gaps(spark):
    a = forecast(spark, [1, 2, 3, 4], D(2025, 1, 12), "A").withColumnRenamed("forecast", "adjusted_forecast")
    b = forecast(spark, [1, 2, 3, 4], D(2025, 1, 12), "B").withColumnRenamed("forecast", "adjusted_forecast")
    c = forecast(spark, [1, 2, 3, 4], D(2025, 1, 5), "C").withColumnRenamed("forecast", "adjusted_forecast")
    grid = inventory.complete_grid(a.unionByName(b).unionByName(c))
    rows = grid.collect()
    assert len(rows) == 15
    assert sum(r["base_demand"] == 0 for r in rows) == 3


def test_value_envelope(spark):
    df = spark.createDataFrame([("P", 1.5), ("P", 7.2), ("Q", 3.0)], "product string, value double")
    out = {r["product"]: (r["lo"], r["hi"]) for r in reports.value_envelope(df).collect()}
    assert out == {"P": (1, 8), "Q": (3, 4)}


def test_safety_breakdown(spark):
    adj = supply.add_safety_stock(forecast(spark, [10, 20]), 10.0)
    out = {r["component"]: r["total"] for r in reports.safety_breakdown(adj).collect()}
    assert out == pytest.approx({"Base": 30.0, "Safety Stock": 3.0, "Adjusted": 33.0})
