"""The store-level plan on a tiny made-up data folder."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from demandplan.plans import end_to_end


def test_store_product_plan(spark, scratch_dir):
    # Made-up sales: two stores sell P1, one store sells P2 (without settings or inventory records).
    weeks = [dt.date(2024, 12, 2) + dt.timedelta(days=7 * i) for i in range(4)]
    rows = []
    lid = 1
    for store, units, inv in (("S1", [4, 4, 4, 4], [30, 28, 26, 20]), ("S2", [1, 2, 3, 2], [9, 8, None, None])):
        for w, u, i in zip(weeks, units, inv):
            rows.append((lid, w, store, "Express", "P1", "Cat", float(u), None, None, None, i, None, 0, 0,
                         pd.Timestamp(w) + pd.Timedelta(days=8)))
            lid += 1
    for w in weeks:
        rows.append((lid, w, "S1", "Express", "P2", "Cat", 10.0, None, None, None, None, None, 0, 0,
                     pd.Timestamp(w) + pd.Timedelta(days=8)))
        lid += 1
    rows.append(rows[0])  # a line delivered twice
    cols = ["line_id", "week", "store", "store_type", "product", "category", "units", "sales", "base_price",
            "price", "inventory", "visits", "display", "feature", "loaded_at"]
    sales = pd.DataFrame(rows, columns=cols)
    sales["loaded_at"] = pd.to_datetime(sales["loaded_at"]).dt.tz_localize("UTC").astype("datetime64[us, UTC]")
    sales.to_parquet(f"{scratch_dir}/store_week_sales.parquet")
    settings = pd.DataFrame([("P1", 1, 10.0, None, 5.0, pd.Timestamp("2024-01-01", tz="UTC"))],
                            columns=["product", "lead_time_weeks", "safety_pct", "safety_qty", "opening_stock",
                                     "updated_at"])
    settings["updated_at"] = settings["updated_at"].astype("datetime64[us, UTC]")
    settings.to_parquet(f"{scratch_dir}/supply_settings.parquet")

    out = end_to_end.store_product_plan(spark, scratch_dir).toPandas()
    plan = {k: g.sort_values("week") for k, g in out.groupby(["store", "product"])}
    assert set(plan) == {("S1", "P1"), ("S2", "P1"), ("S1", "P2")}
    # every series covers the same weeks: P1 shifted by one week, P2 not shifted
    assert all(len(g) == 13 for g in plan.values())
    s1 = plan[("S1", "P1")]
    assert s1["inventory"].iloc[0] == 20.0                       # last recorded inventory
    assert s1["base_demand"].tolist()[:2] == [0.0, 4.0]           # 4 * 1.1 rounds to 4, one week later
    assert s1["inventory"].tolist()[:3] == [20.0, 16.0, 12.0]
    s2 = plan[("S2", "P1")]
    assert s2["inventory"].iloc[0] == 8.0                        # nulls count as 0, last recorded week wins
    p2 = plan[("S1", "P2")]
    assert p2["inventory"].iloc[0] == 5.0 and p2["lead_time_weeks"].iloc[0] == 0   # default opening stock
    assert p2["base_demand"].tolist()[-1] == 0.0 and p2["base_demand"].iloc[0] == 10.0
