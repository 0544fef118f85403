"""Values of the feature and model jobs, computed again with pandas and NumPy from the sales lines."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from demandplan.plans import end_to_end, features, forecasting, planning, prompts, quality

SUMS, MEANS, FLAGS = ["units", "inventory", "visits"], ["price", "base_price"], ["display", "feature"]
FEATURES = ["price", "base_price", "inventory", "visits", "display", "feature", "week_number", "month", "quarter", "price_ratio"]
HELD_OUT = ["mae", "rmse", "mape"]


def with_calendar(df):
    week = pd.to_datetime(df["week"])
    return df.assign(week_number=week.dt.isocalendar().week.astype(int), month=week.dt.month, quarter=week.dt.quarter)


@pytest.fixture(scope="module")
def lines(sf001):
    df = pd.read_parquet(os.path.join(sf001, "store_week_sales.parquet")).drop_duplicates("line_id")
    df = df[df["week"].notna()]
    week = pd.to_datetime(df["week"])
    df = df.assign(week=(week - pd.to_timedelta(week.dt.weekday, unit="D")).dt.date)
    return df.fillna(dict.fromkeys([*SUMS, *MEANS, *FLAGS], 0))


@pytest.fixture(scope="module")
def weekly(lines):
    how = {c: "sum" for c in SUMS} | {c: "mean" for c in MEANS} | {c: "max" for c in FLAGS}
    df = with_calendar(lines.groupby(["product", "week"], as_index=False).agg(how))
    return df.assign(price_ratio=np.where(df["base_price"] == 0, 1.0, df["price"] / df["base_price"].replace(0, 1)))


@pytest.fixture(scope="module")
def complete(weekly):
    """Rows from the 12th on of products with at least 10 of them, with the training flag."""
    pos = weekly.groupby("product").cumcount() - 10
    n = weekly.groupby("product")["week"].transform("size") - 11
    df = weekly.assign(pos=pos, n=n, is_train=pos <= np.floor(0.8 * n))
    return df[(pos >= 1) & (n >= 10)]


def same(got, want, keys, **close):
    """The rows of a job equal those expected, column by column of the job."""
    got = got.toPandas().sort_values(keys).reset_index(drop=True)
    want = want.sort_values(keys).reset_index(drop=True)[list(got.columns)]
    assert len(got) == len(want) and len(got)
    for c in got.columns:
        if pd.api.types.is_numeric_dtype(got[c]) and not pd.api.types.is_bool_dtype(got[c]):
            np.testing.assert_allclose(got[c].astype(float), want[c].astype(float), **({"rtol": 1e-8, "atol": 1e-8} | close), err_msg=c)
        else:
            assert got[c].tolist() == want[c].tolist(), c


def least_squares(x, y):
    mean, sd = x.mean(axis=0), x.std(axis=0)
    sd[sd <= 1e-9 * np.maximum(1, np.abs(mean))] = 1
    beta = np.linalg.lstsq(np.column_stack([np.ones(len(x)), (x - mean) / sd]), y, rcond=None)[0]
    return lambda new: beta[0] + (new - mean) / sd @ beta[1:]


def errors(df, keys):
    def one(g):
        gap, sold = g["forecast"] - g["actual"], g["actual"] != 0
        return pd.Series({"n": len(g), "mae": gap.abs().mean(), "rmse": np.sqrt((gap**2).mean()),
                          "mape": 100 * (gap.abs() / g["actual"].abs())[sold].mean()})
    return df.groupby(keys)[["forecast", "actual"]].apply(one).reset_index()


def test_features(spark, sf001, weekly, complete):
    def lagged(df, keys, lag, lags, mean, windows):
        units = df.groupby(keys)["units"]
        df = df.assign(**{f"{lag}{k}": units.shift(k) for k in lags})
        return df.assign(**{f"{mean}{k}": units.transform(lambda s, k=k: s.rolling(k).mean()) for k in windows})
    want = lagged(weekly, "product", "units_lag_", (1, 2, 4, 8), "units_rolling_", (4, 8, 12))
    same(features.forecast_features(spark, sf001), want, ["product", "week"])
    rows = weekly[weekly.groupby("product").cumcount() >= 11]
    same(features.training_rows(spark, sf001), rows, ["product", "week"])
    train = complete[complete["is_train"]]
    z = {f"z_{c}": (complete[c] - train[c].mean()) / (train[c].std(ddof=0) or 1) for c in ("price", "inventory", "visits", "price_ratio")}
    same(features.standardize_features(spark, sf001), complete.assign(**z), ["product", "week"])


def test_store_features(spark, sf001, lines):
    df = lines.groupby(["store", "product", "week"], as_index=False)["units"].sum()
    units = df.groupby(["store", "product"])["units"]
    want = df.assign(lag_1=units.shift(1), lag_4=units.shift(4), rolling_4=units.transform(lambda s: s.rolling(4).mean()))
    same(features.store_product_features(spark, sf001), want, ["store", "product", "week"])


def test_pooled_models(spark, sf001, weekly, complete):
    train = complete[complete["is_train"]]
    model = least_squares(train[FEATURES].to_numpy(float), train["units"].to_numpy(float))
    fitted = complete.assign(actual=complete["units"], forecast=model(complete[FEATURES].to_numpy(float)))
    same(forecasting.linear_fit_accuracy(spark, sf001), errors(fitted, ["is_train"]), ["is_train"], rtol=1e-5)

    last = weekly[weekly["product"].isin(complete["product"])].groupby("product", as_index=False).last()
    future = last.merge(pd.DataFrame({"step": range(1, 13)}), how="cross")
    future["week"] = [w + dt.timedelta(days=6 + 7 * s) for w, s in zip(future["week"], future["step"])]  # a Monday's next Sunday, a week on
    future = with_calendar(future)
    future = future.assign(forecast=np.maximum(0, model(future[FEATURES].to_numpy(float))), type="Original")
    same(forecasting.pooled_linear_future(spark, sf001), future, ["product", "step"], rtol=1e-5, atol=1e-4)

    own = ["units", *[c for c in FEATURES if c != "inventory"]]
    model = least_squares(train[own].to_numpy(float), train["inventory"].to_numpy(float))
    want = complete.assign(actual=complete["inventory"], forecast=model(complete[own].to_numpy(float)))
    same(forecasting.inventory_target_linear_fit(spark, sf001), want, ["product", "week"], rtol=1e-5, atol=1e-3)


def test_models_of_each_product(spark, sf001, weekly, complete):
    parts = []
    for _, g in complete.groupby("product"):
        train = g[g["is_train"]]
        model = least_squares(train[FEATURES].to_numpy(float), train["units"].to_numpy(float))
        parts.append(g.assign(actual=g["units"], forecast=model(g[FEATURES].to_numpy(float))))
    want = errors(pd.concat(parts), ["product", "is_train"])
    same(forecasting.per_series_linear_accuracy(spark, sf001), want, ["product", "is_train"], rtol=1e-4, atol=1e-4)
    before = weekly.groupby("product")["units"].shift(1).loc[complete.index]
    naive = errors(complete.assign(actual=complete["units"], forecast=before)[~complete["is_train"]], ["product"])
    value = want[~want["is_train"]].merge(naive[["product", "mae"]].rename(columns={"mae": "naive_mae"}), on="product")
    value = value.rename(columns={"n": "n_valid", "mae": "model_mae"})
    value["value_added"] = (1 - value["model_mae"] / value["naive_mae"]).where(value["naive_mae"] > 0)
    same(forecasting.forecast_value_added(spark, sf001), value, ["product"], rtol=1e-4, atol=1e-4)


def test_inventory_risk(spark, sf001, weekly):
    plan = planning.inventory_projection(spark, sf001).toPandas()
    weeks = pd.date_range(weekly["week"].min(), weekly["week"].max(), freq="7D").date
    dense = weekly.pivot(index="week", columns="product", values="units").reindex(weeks).fillna(0)
    sd = plan["product"].map(dense.std(ddof=1))
    plan["mean_recommended"] = plan["base_demand"] + 1.65 * sd * np.sqrt(plan["lead_time_weeks"].clip(lower=1))
    plan["weeks_below"] = plan["inventory"] < plan["mean_recommended"]
    plan["first_negative_week"] = plan["week"].where(plan["inventory"] < 0)
    want = plan.groupby("product", as_index=False).agg(
        {"weeks_below": "sum", "mean_recommended": "mean", "first_negative_week": lambda s: min(s.dropna(), default=None)})
    same(quality.inventory_risk(spark, sf001), want, ["product"])


def test_dataset_summary(spark, sf001):
    raw = pd.read_parquet(os.path.join(sf001, "store_week_sales.parquet"))
    rows = quality.dataset_summary(spark, sf001).collect()
    known = [c for c in raw.columns if c in {"week", "product", "category", "manufacturer", "brand", "subcategory", "size", "units", "inventory"}]
    assert [(r.column_name, r.position, r.n_rows, r.n_columns) for r in rows] == [
        (c, raw.columns.get_loc(c) + 1, len(raw), len(raw.columns)) for c in known]
    assert all(r.description.strip() for r in rows)


def test_commentary_prompts_hold_every_product_once(spark, sf001, weekly):
    own = {r.product: r.prompt for r in prompts.insight_prompts(spark, sf001).collect()}
    assert own.keys() == set(weekly["product"])
    for product, g in weekly.groupby("product"):
        level = g["units"].tail(4).mean()  # of the baseline forecast
        assert product in own[product] and str(int(np.round(level))) in own[product]
    master = pd.read_parquet(os.path.join(sf001, "products.parquet")).set_index("product")["category"].fillna("Unknown")
    joined = prompts.portfolio_prompts(spark, sf001, max_series=3).collect()
    for product in own:
        holding = [r for r in joined if f"{product}\n" in r.prompt]
        assert len(holding) == 1 and holding[0].category == master.get(product, "Unknown"), product


def test_promotion_planner(spark, sf001, weekly, complete):
    rows = []
    mondays = [dt.date(2024, 12, 30) + dt.timedelta(days=7 * k) for k in range(12)]
    for product, g in complete.groupby("product"):
        train, last = g[g["is_train"]], g.iloc[-1]
        model = least_squares(train[FEATURES].to_numpy(float), train["units"].to_numpy(float))
        for d in (0, 5, 10, 15, 20, 25, 30):
            price = last["base_price"] * (1 - d / 100)
            new = with_calendar(pd.DataFrame([last.to_dict() | {"price": price, "display": int(d > 0), "feature": int(d > 0), "week": w,
                                              "price_ratio": price / last["base_price"] if last["base_price"] else 1.0} for w in mondays]))
            units = np.maximum(0, model(new[FEATURES].to_numpy(float))).sum()
            rows.append((product, d, price, units, units * price))
    want = pd.DataFrame(rows, columns=["product", "discount", "price", "units", "sales_value"])
    got = forecasting.promotion_planner(spark, sf001)
    same(got.drop("best"), want, ["product", "discount"], rtol=1e-4, atol=1e-2)
    for _, g in got.toPandas().groupby("product"):
        assert g["best"].sum() == 1 and g.loc[g["best"], "discount"].item() == g.sort_values(["sales_value", "discount"], ascending=[False, True])["discount"].iloc[0]


def test_replenishment_orders(spark, sf001):
    raw = pd.read_parquet(os.path.join(sf001, "store_week_sales.parquet")).drop_duplicates("line_id").dropna(subset=["week"])
    week = pd.to_datetime(raw["week"])
    raw["week"] = week - pd.to_timedelta(week.dt.weekday, unit="D")
    settings = pd.read_parquet(os.path.join(sf001, "supply_settings.parquet")).sort_values("updated_at").groupby("product").tail(1)
    lead = settings.set_index("product")["lead_time_weeks"].fillna(0).astype(int).to_dict()
    rows = []
    for (store, product), g in raw.groupby(["store", "product"]):
        totals = g.groupby("week")["units"].sum()
        recorded = g.dropna(subset=["inventory"]).groupby("week")["inventory"].sum()
        demand, sd = max(0.0, totals.tail(4).mean()), totals.std(ddof=1) if len(totals) > 1 else 0.0
        wait = max(lead.get(product, 0), 0)
        stock, orders = recorded.iloc[-1] if len(recorded) else 5.0, []
        for k in range(12):
            target = demand * (wait + 1) + 1.65 * sd * np.sqrt(max(wait, 1))
            under_way = sum(orders[max(0, k - wait):])
            orders.append(max(0.0, np.ceil(target - stock - under_way - 1e-6)))
            received = orders[k - wait] if k >= wait else 0.0
            stock = stock + received - demand
            rows.append((store, product, dt.date(2024, 12, 30) + dt.timedelta(days=7 * k), demand, orders[-1], received, stock))
    want = pd.DataFrame(rows, columns=["store", "product", "week", "demand", "ordered", "received", "closing_stock"])
    same(end_to_end.replenishment_orders(spark, sf001), want, ["store", "product", "week"], atol=1e-6)


def smoothed(y):
    """One setting after the other, week by week, as the rules are written."""
    best = None
    for gamma in (None, 0.1, 0.3, 0.5):
        for alpha in (0.1, 0.3, 0.5, 0.7, 0.9):
            for beta in (0.0, 0.1, 0.3):
                start = sum(y[:52]) / 52
                level, trend, error = start, (sum(y[52:104]) / 52 - start) / 52, 0.0
                season = [0.0 if gamma is None else v - start for v in y[:52]]
                for t in range(52, len(y)):
                    error += (y[t] - level - trend - season[t - 52]) ** 2
                    before = level
                    level = alpha * (y[t] - season[t - 52]) + (1 - alpha) * (level + trend)
                    trend = beta * (level - before) + (1 - beta) * trend
                    season.append(0.0 if gamma is None else gamma * (y[t] - level) + (1 - gamma) * season[t - 52])
                if best is None or error < best[0] * (1 - 1e-12):
                    best = error, alpha, beta, gamma, [max(0.0, level + h * trend + season[len(y) - 53 + h]) for h in range(1, 13)]
    return best[1:]


def test_seasonal_smoothing(spark, sf001, weekly):
    weeks = pd.date_range(weekly["week"].min(), weekly["week"].max(), freq="7D").date
    dense = weekly.pivot(index="week", columns="product", values="units").reindex(weeks).fillna(0)
    rows = []
    for product in dense.columns:
        alpha, beta, gamma, values = smoothed(dense[product].tolist())
        rows += [(product, h, weeks[-1] + dt.timedelta(days=7 * h), alpha, beta, gamma, v) for h, v in enumerate(values, 1)]
    want = pd.DataFrame(rows, columns=["product", "step", "week", "alpha", "beta", "gamma", "forecast"])
    got = forecasting.seasonal_smoothing_forecast(spark, sf001)
    assert got.filter("gamma is null").count() == want["gamma"].isna().sum() > 0 and want["gamma"].notna().any()
    same(got, want, ["product", "step"], atol=1e-6)
    from demandplan.operators import models
    short = spark.createDataFrame([(weeks[k], "P", 1.0) for k in range(103)], "week date, product string, units double")
    assert models.smoothing_forecast(short).count() == 0
