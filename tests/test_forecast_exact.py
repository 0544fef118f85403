"""Per-series linear forecasts and approximate aggregates against direct computation."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from demandplan.plans import features, forecasting, quality


def test_per_series_linear_matches_numpy(spark, sf001):
    rows = features.model_rows(spark, sf001).toPandas().sort_values(["product", "week"])
    fut = {(r.product, r.step): r for r in features.future_feature_rows(spark, sf001).toPandas().itertuples()}
    got = {(r.product, r.step): r.forecast for r in forecasting.per_series_linear_forecast(spark, sf001).collect()}
    cols = forecasting.UNIT_FEATURES
    expected = {}
    for product, g in rows.groupby("product"):
        n = max(len(g) - 11, 0)
        if n < 10:
            continue
        complete = g.iloc[11:]
        train = complete.iloc[: int(np.floor(0.8 * n))]
        X, y = train[cols].to_numpy(float), train["units"].to_numpy(float)
        m, s = X.mean(axis=0), X.std(axis=0)
        s[s == 0] = 1
        beta = np.linalg.lstsq(np.column_stack([np.ones(len(X)), (X - m) / s]), y, rcond=None)[0]
        for step in range(1, 13):
            f = fut[(product, step)]
            x = np.array([getattr(f, c) for c in cols], dtype=float)
            expected[(product, step)] = max(0.0, float(np.concatenate([[1.0], (x - m) / s]) @ beta))
    assert set(got) == set(expected)
    for k in expected:
        assert got[k] == pytest.approx(expected[k], rel=1e-6, abs=1e-6), k


def test_approx_aggregates_within_tolerance(spark, sf001):
    w = pd.read_parquet(os.path.join(sf001, "store_week_sales.parquet"))
    got = {r["category"]: r for r in quality.approx_units_quantiles(spark, sf001).collect()}
    from demandplan.plans import inputs
    units = inputs.weekly_units(spark, sf001).toPandas()
    cats = pd.read_parquet(os.path.join(sf001, "products.parquet"))[["product", "category"]]
    units = units.merge(cats, on="product", how="left").fillna({"category": "Unknown"})
    for cat, g in units.groupby("category"):
        vals = np.sort(g["units"].to_numpy())
        n = len(vals)
        assert got[cat]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = int(np.ceil(q * n))
            ranks = np.nonzero(vals == got[cat][col])[0] + 1
            assert ranks.size and np.min(np.abs(ranks - target)) <= 0.01 * n + 1e-9, (cat, col)
    lines = w[w["week"].notna()].copy()
    lines["category"] = lines["category"].fillna("Unknown")
    lines["year"] = pd.to_datetime(lines["week"]).dt.isocalendar().year.astype(int)
    exact = lines.groupby(["category", "year"])[["store", "product", "line_id"]].apply(
        lambda g: pd.Series({"pairs": len(set(zip(g["store"], g["product"]))), "ids": g["line_id"].nunique()}))
    got2 = {(r["category"], r["year"]): r for r in quality.approx_distinct_series(spark, sf001).collect()}
    assert len(got2) == len(exact)
    for (cat, year), e in exact.iterrows():
        r = got2[(cat, year)]
        assert r["n_lines"] == e["ids"]
        assert abs(r["n_series"] - e["pairs"]) <= 0.05 * e["pairs"]
