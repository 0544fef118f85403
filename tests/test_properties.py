"""Properties on random series, many series per Spark job, checked against plain loops."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from demandplan.operators import calendar, inventory

START = dt.date(2025, 1, 6)

series_st = st.lists(
    st.tuples(st.lists(st.integers(0, 50), min_size=1, max_size=12),     # demand per week
              st.lists(st.one_of(st.none(), st.integers(-20, 200)), min_size=12, max_size=12),  # overrides
              st.integers(0, 14),                                           # lead time
              st.integers(0, 30)),                                          # opening stock
    min_size=1, max_size=8)


def rows_of(series):
    rows = []
    for i, (demand, overrides, lt, opening) in enumerate(series):
        for t, d in enumerate(demand):
            o = overrides[t]
            rows.append((f"S{i}", START + dt.timedelta(days=7 * t), float(d), float(d),
                         None if o is None else float(o), lt, float(opening)))
    return rows


SCHEMA = ("product string, week date, base_demand double, new_demand double, inventory_override double, "
          "lead_time_weeks int, opening_stock double")


def loop_reprojection(demand, overrides, opening):
    out = []
    for t, d in enumerate(demand):
        if overrides[t] is not None:
            v = overrides[t]
        elif t == 0:
            v = opening
        else:
            v = out[-1] - d
        out.append(float(v))
    return out


@settings(max_examples=12, deadline=None)
@given(series_st)
def test_reprojection_equals_loop(spark, series):
    df = spark.createDataFrame(rows_of(series), SCHEMA).repartition(3)
    got = {}
    for r in inventory.reproject_inventory(df, opening="opening_stock").orderBy("product", "week").collect():
        got.setdefault(r["product"], []).append(r["new_inventory"])
    for i, (demand, overrides, _, opening) in enumerate(series):
        assert got[f"S{i}"] == loop_reprojection(demand, overrides[:len(demand)], opening)


@settings(max_examples=12, deadline=None)
@given(series_st)
def test_consolidation_conserves_totals(spark, series):
    df = spark.createDataFrame(rows_of(series), SCHEMA)
    out = inventory.consolidate_demand(df).groupBy("product").agg(
        F.sum("base_demand").alias("a"), F.sum("consolidated_demand").alias("b")).collect()
    assert all(r["a"] == r["b"] for r in out)


@settings(max_examples=12, deadline=None)
@given(series_st, st.integers(1, 5))
def test_gap_fill_conserves_totals_and_ignores_partitioning(spark, series, parts):
    rows = [(p, w, d) for (p, w, d, *_rest) in rows_of(series) if int(d) % 3 != 0]   # leave gaps
    if not rows:
        return
    df = spark.createDataFrame(rows, "product string, week date, units double")
    a = calendar.fill_calendar(df).orderBy("product", "week").collect()
    b = calendar.fill_calendar(df.repartition(parts)).orderBy("product", "week").collect()
    assert a == b
    totals = {}
    for r in a:
        totals[r["product"]] = totals.get(r["product"], 0.0) + r["units"]
    for p in totals:
        assert totals[p] == sum(d for q, _, d in rows if q == p)
    weeks = {r["week"] for r in a}
    assert len(a) == len(totals) * len(weeks)
