"""Model choice, backtest and lag-feature forecasts against direct computation on made-up sales."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from demandplan.operators import prepare
from demandplan.plans import forecasting

FIRST = dt.date(2023, 1, 2)
LAST = dt.date(2024, 12, 23)


@pytest.fixture(scope="module")
def sales_dir(tmp_path_factory):
    """Made-up sales of three products: a trend in price, a step that only a forest finds, and a short series."""
    folder = tmp_path_factory.mktemp("sales")
    rows = []
    for i in range((LAST - FIRST).days // 7 + 1):
        week = FIRST + dt.timedelta(days=7 * i)
        price = 10.0 + (i * 7) % 13
        rows.append((week, "line", 100 - 3 * price, price, 50.0))
        rows.append((week, "step", 80.0 if 14 <= price < 19 else 5.0, price, 50.0))
        if i > 90:
            rows.append((week, "short", 1.0, price, 50.0))
    t = pd.DataFrame(rows, columns=["week", "product", "units", "price", "inventory"])
    t["line_id"] = range(len(t))
    t["sales"] = t["units"] * 2
    t["base_price"] = 20.0
    t["visits"] = 7.0
    t["display"] = t["feature"] = 0
    t.to_parquet(folder / "store_week_sales.parquet")
    return str(folder)


def test_model_selection_takes_the_model_with_the_lower_error(spark, sales_dir):
    got = forecasting.model_selection(spark, sales_dir, n_trees=40).toPandas()
    assert got.groupby("product").size().to_dict() == {"line": 12, "step": 12}
    assert got["week"].min() == dt.date(2024, 12, 30) and got["week"].max() == dt.date(2025, 3, 17)
    model = got.groupby("product")["model"].first().to_dict()
    assert model == {"line": "linear", "step": "forest"}
    line = got[got["product"] == "line"]
    assert (line["linear_mae"] < 1e-6).all() and (line["forest_mae"] > 1e-3).all()
    last_price = 10.0 + ((LAST - FIRST).days // 7 * 7) % 13
    assert np.allclose(line["forecast"], 100 - 3 * last_price)


def test_backtest_scores_only_weeks_with_sales_and_knows_nothing_later(spark, sales_dir):
    got = forecasting.forecast_backtest(spark, sales_dir, n_trees=10).toPandas().set_index(["product", "step"])
    # The last cut-off's 12th week is the last week of the table; all four cut-offs have sales 12 weeks on.
    assert (got["n"] == 4).all() and len(got) == 24
    for step in (1, 12):
        errors = []
        for cutoff in forecasting.BACKTEST_CUTOFFS:
            price = [10.0 + ((d - FIRST).days // 7 * 7) % 13 for d in (cutoff, cutoff + dt.timedelta(days=7 * step))]
            errors.append(3 * abs(price[0] - price[1]))  # the forecast holds the price of the cut-off week
        assert got.loc[("line", step), "linear_mae"] == pytest.approx(np.mean(errors), abs=1e-6)
        assert got.loc[("line", step), "linear_rmse"] == pytest.approx(np.sqrt(np.mean(np.square(errors))), abs=1e-6)


def test_lag_feature_forecast_equals_least_squares(spark, sales_dir):
    got = forecasting.lag_feature_forecast(spark, sales_dir, n_trees=5).toPandas().set_index(["product", "target", "step"])
    assert len(got) == 48
    t = pd.read_parquet(f"{sales_dir}/store_week_sales.parquet")
    g = t[t["product"] == "step"].sort_values("week").reset_index(drop=True)

    def table(values, upto):
        """Features of row number `upto` from the rows before it."""
        past = values[:upto]
        return [past[-k] for k in (1, 2, 4, 8)] + [np.mean(past[-k:]) for k in (4, 8, 12)]

    def calendar(d):
        return [d.isocalendar()[1], d.month, (d.month + 2) // 3]

    for target in ("units", "sales"):
        y = g[target].to_numpy()
        fixed = g[["price", "base_price", "inventory", "visits", "display", "feature"]].to_numpy(float)
        ratio = (g["price"] / g["base_price"]).to_numpy()
        x = np.array([[*fixed[i], *calendar(g["week"][i]), ratio[i], *table(y, i)] for i in range(12, len(g))])
        n = int(0.8 * len(x))
        m, s = x[:n].mean(axis=0), x[:n].std(axis=0)
        s[s < 1e-9] = 1
        beta = np.linalg.lstsq(np.column_stack([np.ones(n), (x[:n] - m) / s]), y[12:12 + n], rcond=None)[0]
        for step in (1, 12):
            week = got.loc[("step", target.upper(), step), "week"]
            assert week == dt.date(2025, 1, 5) + dt.timedelta(days=7 * (step - 1))
            new = np.array([*fixed[-1], *calendar(week), ratio[-1], *table(y, len(y))])
            want = max(0.0, float(np.concatenate([[1.0], (new - m) / s]) @ beta))
            assert got.loc[("step", target.upper(), step), "linear_forecast"] == pytest.approx(want, rel=1e-6, abs=1e-6)


def test_latest_deliveries_can_be_taken_in_batches(spark):
    # Made-up deliveries: a correction, a tie in arrival decided by the id, and a repeated line.
    rows = [(1, "a", "p", 1, 5.0, 10), (2, "a", "p", 1, 7.0, 12), (3, "a", "p", 1, None, 12), (4, "b", "p", 1, 1.0, None), (2, "a", "p", 1, 7.0, 12)]
    lines = spark.createDataFrame(rows, "line_id long, store string, product string, week int, units double, loaded_at long")
    whole = sorted(prepare.latest_deliveries(lines).collect())
    assert [tuple(r) for r in whole] == [(3, "a", "p", 1, None, 12), (4, "b", "p", 1, 1.0, None)]
    first = prepare.latest_deliveries(lines.filter("line_id > 2"))
    assert sorted(prepare.latest_deliveries(first.unionByName(lines.filter("line_id <= 2"))).collect()) == whole
