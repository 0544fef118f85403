"""Worked examples for lags, rolling means, splits, inventory runs and consolidation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from demandplan.operators import features, inventory


def weeks(n, start=dt.date(2024, 1, 1)):
    return [start + dt.timedelta(days=7 * i) for i in range(n)]


def series(spark, values, product="P1", start=dt.date(2024, 1, 1)):
    rows = [(product, w, float(v)) for w, v in zip(weeks(len(values), start), values)]
    return spark.createDataFrame(rows, "product string, week date, units double")


def test_lags_and_rolling_means(spark):
    df = series(spark, range(1, 22))
    out = features.add_rolling_means(features.add_lags(df, ["product"]), ["product"])
    rows = out.orderBy("week").collect()
    assert rows[7]["units_lag_8"] is None
    assert rows[8]["units_lag_8"] == 1.0
    assert rows[2]["units_rolling_4"] is None
    assert rows[3]["units_rolling_4"] == 2.5
    assert rows[10]["units_rolling_12"] is None
    assert rows[11]["units_rolling_12"] == 6.5


def test_lags_do_not_cross_series(spark):
    a = series(spark, [1, 2, 3], "A")
    b = series(spark, [10, 20, 30], "B")
    out = features.add_lags(a.unionByName(b), ["product"], lags=(1,)).orderBy("product", "week").collect()
    assert [r["units_lag_1"] for r in out] == [None, 1.0, 2.0, None, 10.0, 20.0]


def test_split_and_eligibility(spark):
    out = features.split_rows(series(spark, range(1, 22))).orderBy("week").collect()
    assert len(out) == 10
    assert sum(r["is_train"] for r in out) == 8
    assert out[0]["pos"] == 1 and out[0]["n"] == 10
    assert features.split_rows(series(spark, range(1, 21))).count() == 0
    elig = features.eligible_series(series(spark, range(1, 21))).first()
    assert (elig["n_weeks"], elig["n_complete"], elig["eligible"], elig["n_train"]) == (20, 9, False, 0)


def plan_rows(spark, demand, lead_time=0, product="P1"):
    rows = [(product, w, float(d), lead_time) for w, d in zip(weeks(len(demand)), demand)]
    return spark.createDataFrame(rows, "product string, week date, base_demand double, lead_time_weeks int")


def test_inventory_projection(spark):
    out = inventory.project_inventory(plan_rows(spark, [10, 4, 6, 3, 7]), opening=5.0)
    assert [r["inventory"] for r in out.orderBy("week").collect()] == [5, 1, -5, -8, -15]


def test_reprojection_restarts_at_override(spark):
    p = plan_rows(spark, [10, 4, 6, 3, 7]).withColumn("new_demand", F.col("base_demand"))
    w3 = weeks(5)[2]
    p = p.withColumn("inventory_override", F.when(F.col("week") == F.lit(w3), F.lit(50.0)))
    out = inventory.reproject_inventory(p, opening=5.0).orderBy("week").collect()
    assert [r["new_inventory"] for r in out] == [5, 1, 50, 47, 40]


def test_reprojection_with_demand_edit_and_no_overrides(spark):
    p = plan_rows(spark, [10, 4, 6, 3, 7])
    w2 = weeks(5)[1]
    p = p.withColumn("new_demand", F.when(F.col("week") == F.lit(w2), 0.0).otherwise(F.col("base_demand")))
    p = p.withColumn("inventory_override", F.lit(None).cast("double"))
    out = inventory.reproject_inventory(p, opening=5.0).orderBy("week").collect()
    assert [r["new_inventory"] for r in out] == [5, 5, -1, -4, -11]
    base = plan_rows(spark, [10, 4, 6, 3, 7]).withColumn("new_demand", F.col("base_demand")) \
        .withColumn("inventory_override", F.lit(None).cast("double"))
    same = inventory.reproject_inventory(base, opening=5.0).orderBy("week").collect()
    assert [r["new_inventory"] for r in same] == [5, 1, -5, -8, -15]


def test_consolidation(spark):
    for lt, expected in [(3, [0, 0, 20, 3, 7]), (5, [0, 0, 0, 0, 30]), (0, [10, 4, 6, 3, 7]),
                         (1, [10, 4, 6, 3, 7]), (6, [10, 4, 6, 3, 7])]:
        out = inventory.consolidate_demand(plan_rows(spark, [10, 4, 6, 3, 7], lt)).orderBy("week").collect()
        assert [r["consolidated_demand"] for r in out] == expected, lt


def test_scenario_comparison_without_edits(spark):
    p = inventory.project_inventory(plan_rows(spark, [10, 4, 6, 3, 7], 3), opening=5.0)
    scen = p.withColumn("new_demand", F.col("base_demand")).withColumn("new_inventory", F.col("inventory"))
    out = inventory.compare_scenario(p, scen).orderBy("week").collect()
    assert [r["demand_diff"] for r in out] == [10, 4, -14, 0, 0]
    assert [r["inventory_diff"] for r in out] == [0, 0, 0, 0, 0]
    none = inventory.compare_scenario(p, None).orderBy("week").collect()
    assert all(r["demand_diff"] is None for r in none)


def test_inventory_matrix_blanks_after_gap(spark):
    d = plan_rows(spark, [10, 4, 6, 3, 7]).withColumnRenamed("base_demand", "adjusted_forecast")
    other = plan_rows(spark, [1, 1, 1, 1, 1], product="P2").withColumnRenamed("base_demand", "adjusted_forecast")
    w3 = weeks(5)[2]
    d = d.filter(F.col("week") != F.lit(w3)).unionByName(other)
    out = inventory.inventory_matrix(d, opening=5.0).filter("product = 'P1'").orderBy("week").collect()
    assert [r["inventory"] for r in out] == [5, 1, None, None, None]
