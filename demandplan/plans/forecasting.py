"""Forecasting jobs: pooled and per-series models, accuracy and baselines."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandplan.operators import calendar, features, models, reports
from demandplan.plans import inputs
from demandplan.plans.features import FEATURE_COLUMNS, model_rows
from demandplan.session import materialize

# Features of the units model: everything but the target, the keys and the
# week. Lags and rolling means are left out, as in the planning pages.
UNIT_FEATURES = list(FEATURE_COLUMNS)
# Features of the inventory model: units replaces inventory.
INVENTORY_FEATURES = ["units", "price", "base_price", "visits", "display", "feature",
                      "week_number", "month", "quarter", "price_ratio"]
CALENDAR_FEATURES = ("week_number", "month", "quarter")
# Roles of a series' rows, see `history_and_future`.
HISTORY, FUTURE = ("train", "valid"), ("future",)
# Forecast step 1 is the first planning week.
BEFORE_PLANNING = inputs.PLANNING_START - dt.timedelta(days=7)
# Past weeks from which forecasts are tried out: the starts of a year's quarters.
BACKTEST_CUTOFFS = (dt.date(2024, 1, 1), dt.date(2024, 4, 1), dt.date(2024, 7, 1), dt.date(2024, 9, 30))


def weekly_rows(spark: SparkSession, data_dir: str, values=inputs.VALUE_COLUMNS) -> DataFrame:
    """Weekly rows with features, kept, so that a job scans the sales lines once."""
    return materialize(model_rows(spark, data_dir, values))


def split_table(spark: SparkSession, data_dir: str, keys=("product",)) -> DataFrame:
    """Complete rows of eligible series with features and the training flag."""
    return features.split_rows(weekly_rows(spark, data_dir), list(keys))


def future_of_eligible(rows: DataFrame, split: DataFrame, horizon: int = inputs.HORIZON) -> DataFrame:
    """Future feature rows of the products that have rows in `split`."""
    return calendar.future_features(rows.join(split.select("product").distinct(), ["product"], "left_semi"),
                                    horizon=horizon)


def history_and_future(rows: DataFrame, keys=("product",), target: str = "units",
                       feats=UNIT_FEATURES, horizon: int = inputs.HORIZON,
                       anchor: str | Column = "sunday", latest: DataFrame | None = None,
                       warmup: int = features.WARMUP_ROWS) -> DataFrame:
    """Per-series model input: complete rows (train/valid) and future rows.

    `rows` are weekly rows with features. Series with too few complete rows
    get no rows at all, so they are skipped by the per-series fit. Future rows
    copy each series' last row of `latest`, which is `rows` unless given.
    """
    keys = list(keys)
    split = features.split_rows(rows, keys, warmup=warmup)
    hist = split.select(*keys, "week", F.lit(None).cast("int").alias("step"),
                        F.when(F.col("is_train"), "train").otherwise("valid").alias("role"),
                        target, *feats)
    elig = split.select(*keys).distinct()
    fut = calendar.future_features((rows if latest is None else latest).join(elig, keys, "left_semi"), keys,
                                   horizon=horizon, carry=[f for f in feats if f not in CALENDAR_FEATURES],
                                   anchor=anchor)
    fut = fut.select(*keys, "week", "step", F.lit("future").alias("role"),
                     F.lit(None).cast("double").alias(target), *feats)
    return hist.unionByName(fut)


def _history_and_future(spark: SparkSession, data_dir: str, horizon: int = inputs.HORIZON) -> DataFrame:
    return history_and_future(weekly_rows(spark, data_dir), horizon=horizon)


def pooled_linear_fitted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and fitted units for every complete row under one pooled linear model."""
    rows = split_table(spark, data_dir)
    model = models.fit_linear(rows.filter("is_train"), UNIT_FEATURES, "units")
    out = models.predict(model, rows)
    return out.select("product", "week", F.col("units").alias("actual"), "forecast", "is_train",
                      F.lit("Historical").alias("type"))


def pooled_linear_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve future weeks per eligible product from the pooled linear model."""
    rows = weekly_rows(spark, data_dir)
    split = features.split_rows(rows)
    model = models.fit_linear(split.filter("is_train"), UNIT_FEATURES, "units")
    out = models.predict(model, future_of_eligible(rows, split), floor=True)
    return out.select("product", "step", "week", "forecast", F.lit("Original").alias("type"))


def linear_fit_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and MAPE of the pooled linear fit on training and validation rows."""
    return reports.accuracy(pooled_linear_fitted_history(spark, data_dir), ["is_train"])


def inventory_target_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled linear model with weekly inventory as the target."""
    rows = split_table(spark, data_dir)
    model = models.fit_linear(rows.filter("is_train"), INVENTORY_FEATURES, "inventory")
    out = models.predict(model, rows)
    return out.select("product", "week", F.col("inventory").alias("actual"), "forecast", "is_train")


def pooled_forest_forecast(spark: SparkSession, data_dir: str, num_trees: int = models.FOREST_TREES) -> DataFrame:
    """Twelve future weeks per eligible product from one pooled random forest."""
    rows = weekly_rows(spark, data_dir)
    split = features.split_rows(rows)
    model = models.fit_forest(split.filter("is_train"), UNIT_FEATURES, "units", num_trees=num_trees)
    out = models.predict(model, future_of_eligible(rows, split), floor=True)
    return out.select("product", "step", "week", "forecast", F.lit("Original").alias("type"))


def per_series_forecast(spark: SparkSession, data_dir: str, method: str,
                        n_trees: int = models.FOREST_TREES, wanted: Sequence[str] | None = None) -> DataFrame:
    """One model per eligible product; fitted history and future rows, or those of the `wanted` roles."""
    rows = _history_and_future(spark, data_dir)
    return models.forecast_by_series(rows, ["product"], UNIT_FEATURES, "units", method=method,
                                     n_trees=n_trees, wanted=wanted)


def per_series_linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve future weeks per eligible product from its own linear model."""
    out = per_series_forecast(spark, data_dir, "linear", wanted=FUTURE)
    return out.select("product", "step", "week", F.greatest(F.col("forecast"), F.lit(0.0)).alias("forecast"))


def per_series_forest_forecast(spark: SparkSession, data_dir: str,
                               n_trees: int = models.FOREST_TREES) -> DataFrame:
    """Future weeks per eligible product from its own random forest."""
    out = per_series_forecast(spark, data_dir, "forest", n_trees, FUTURE)
    return out.select("product", "step", "week", F.greatest(F.col("forecast"), F.lit(0.0)).alias("forecast"),
                      F.lit("Original").alias("type"))


def naive_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of a last-week forecast per product, split by training flag."""
    w = inputs.weekly_units(spark, data_dir)
    w = w.withColumn("forecast", F.lag("units").over(Window.partitionBy("product").orderBy("week")))
    scored = features.split_rows(w).filter(F.col("forecast").isNotNull())
    return reports.accuracy(scored.withColumnRenamed("units", "actual"), ["product", "is_train"])


# Reference SQL (DuckDB, tables as views) stating what the naive benchmark returns.

NAIVE_FORECAST_ACCURACY_SQL = """
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM store_week_sales),
wl AS (SELECT * REPLACE (CAST(date_trunc('week', week) AS DATE) AS week) FROM lines WHERE week IS NOT NULL),
wu AS (SELECT product, week, CAST(SUM(COALESCE(units, 0)) AS DOUBLE) AS units FROM wl GROUP BY product, week),
r AS (SELECT product, week, units AS a, lag(units) OVER w AS f, row_number() OVER w - 11 AS pos,
             GREATEST(count(*) OVER (PARTITION BY product) - 11, 0) AS n
      FROM wu WINDOW w AS (PARTITION BY product ORDER BY week)),
s AS (SELECT *, pos <= floor(0.8 * n) AS is_train FROM r WHERE pos >= 1 AND n >= 10 AND f IS NOT NULL)
SELECT product, is_train, COUNT(*) AS n, AVG(abs(f - a)) AS mae, sqrt(AVG((f - a) * (f - a))) AS rmse,
       100 * AVG(CASE WHEN a <> 0 THEN abs(f - a) / abs(a) END) AS mape
FROM s GROUP BY product, is_train
"""


def per_series_linear_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of each product's own linear model.

    MAE, RMSE and MAPE per product on its training rows and on its
    validation rows (the last 20% of complete rows, never fitted on), so a
    planner can see where the per-series model generalizes.
    """
    fit = per_series_forecast(spark, data_dir, "linear", wanted=HISTORY)
    return reports.accuracy(fit.withColumn("is_train", F.col("role") == "train"), ["product", "is_train"])


def forecast_value_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each product's own linear model beats the last-week forecast.

    On validation rows: the naive MAE (previous week's units), the model MAE
    and ``value_added = 1 - model_mae / naive_mae`` (NULL when the naive
    forecast is perfect). Positive values mean the model helps.
    """
    fit = per_series_forecast(spark, data_dir, "linear", wanted=("valid",))
    model = reports.accuracy(fit, ["product"]).select("product", F.col("n").alias("n_valid"),
                                                     F.col("mae").alias("model_mae"))
    naive = naive_forecast_accuracy(spark, data_dir).filter(~F.col("is_train")).select(
        "product", F.col("mae").alias("naive_mae"))
    j = model.join(naive, ["product"], "left")
    return j.withColumn("value_added", F.when(F.col("naive_mae") > 0,
                                              1 - F.col("model_mae") / F.col("naive_mae")))


def per_series_forest_accuracy(spark: SparkSession, data_dir: str,
                               n_trees: int = models.FOREST_TREES) -> DataFrame:
    """Held-out accuracy of each product's own random forest.

    MAE, RMSE and MAPE per product on its training rows and on its
    validation rows, to compare with `per_series_linear_accuracy`.
    """
    fit = per_series_forecast(spark, data_dir, "forest", n_trees, HISTORY)
    return reports.accuracy(fit.withColumn("is_train", F.col("role") == "train"), ["product", "is_train"])


MODELS = ("linear", "forest")


def model_selection(spark: SparkSession, data_dir: str, n_trees: int = models.FOREST_TREES) -> DataFrame:
    """Each product's forecast for the planning weeks from its better model.

    A linear model and a forest are fitted on the product's training rows. The
    one with the lower mean absolute error on its validation rows makes the
    forecast, the forest if both are equal. Both errors are returned.
    """
    rows = history_and_future(weekly_rows(spark, data_dir), anchor=F.lit(BEFORE_PLANNING))
    fitted = models.forecast_by_series(rows, ["product"], UNIT_FEATURES, "units", method=MODELS, n_trees=n_trees,
                                       wanted=("valid", "future"))
    series = Window.partitionBy("product")
    errors = {f"{m}_mae": F.avg(F.when(F.col("role") == "valid", F.abs(F.col(f"{m}_forecast") - F.col("actual")))).over(series)
              for m in MODELS}
    linear = F.col("linear_mae") < F.col("forest_mae")
    chosen = F.when(linear, F.col("linear_forecast")).otherwise(F.col("forest_forecast"))
    return fitted.withColumns(errors).filter(F.col("role") == "future").select(
        "product", "step", "week", F.when(linear, "linear").otherwise("forest").alias("model"), "linear_mae", "forest_mae",
        F.greatest(chosen, F.lit(0.0)).alias("forecast"))


def forecast_backtest(spark: SparkSession, data_dir: str, cutoffs: Sequence[dt.date] = BACKTEST_CUTOFFS,
                      horizon: int = inputs.HORIZON, n_trees: int = models.FOREST_TREES) -> DataFrame:
    """How well forecasts from past weeks would have met the units sold since.

    Each product is forecast from every cut-off with the rows up to that week
    only. Errors are taken per product and step over the cut-offs; weeks without
    sales lines are not scored.
    """
    rows = weekly_rows(spark, data_dir)
    keys = ["product", "cutoff"]
    past = rows.withColumn("cutoff", F.explode(F.array(*[F.lit(c) for c in cutoffs]))).filter("week <= cutoff")
    known = history_and_future(past, keys, horizon=horizon, anchor=F.col("cutoff")).filter("role <> 'valid'")
    fitted = models.forecast_by_series(known, keys, UNIT_FEATURES, "units", method=MODELS, n_trees=n_trees, wanted=FUTURE)
    forecast = fitted.select(
        "product", "step", "week", *[F.greatest(f"{m}_forecast", F.lit(0.0)).alias(m) for m in MODELS])
    scored = forecast.join(rows.select("product", "week", F.col("units").alias("actual")), ["product", "week"])
    return scored.groupBy("product", "step").agg(
        F.count(F.lit(1)).alias("n"), *[e for m in MODELS for e in reports.error_measures("actual", m, f"{m}_")])


def lag_feature_forecast(spark: SparkSession, data_dir: str, n_trees: int = models.FOREST_TREES) -> DataFrame:
    """Units and sales value of 12 future weeks, from features that include the target's own past.

    Besides the usual features a row has its target 1, 2, 4 and 8 rows earlier
    and the means of the 4, 8 and 12 rows before it, never the row's own target.
    Future rows hold these as they are right after the last weekly row.
    """
    keys = ["product", "target"]
    stacked = model_rows(spark, data_dir, (*inputs.VALUE_COLUMNS, "sales")).select(
        "product", "week", *FEATURE_COLUMNS, F.explode(F.array(*[
            F.struct(F.lit(c.upper()).alias("target"), F.col(c).alias("value")) for c in ("units", "sales")])).alias("t"))
    rows = stacked.select(*keys[:1], "t.*", "week", *FEATURE_COLUMNS)
    rows = features.add_lags(rows, keys, "value", prefix="lag_")
    rows = features.add_rolling_means(rows, keys, "value", prefix="mean_", include_current=False)
    # The same features as the row after this one will have them.
    rows = features.add_lags(rows, keys, "value", lags=[k - 1 for k in features.DEFAULT_LAGS], prefix="next_lag_")
    rows = materialize(features.add_rolling_means(rows, keys, "value", prefix="next_mean_"))
    own = {**{f"lag_{k}": f"next_lag_{k - 1}" for k in features.DEFAULT_LAGS},
           **{f"mean_{k}": f"next_mean_{k}" for k in features.DEFAULT_WINDOWS}}
    feats = [*UNIT_FEATURES, *own]
    latest = rows.withColumns({name: F.col(following) for name, following in own.items()})
    known = history_and_future(rows, keys, "value", feats, latest=latest, warmup=max(features.DEFAULT_WINDOWS))
    fitted = models.forecast_by_series(known.filter("role <> 'valid'"), keys, feats, "value", method=MODELS, n_trees=n_trees,
                                       wanted=FUTURE)
    return fitted.select(
        *keys, "step", "week", *[F.greatest(f"{m}_forecast", F.lit(0.0)).alias(f"{m}_forecast") for m in MODELS])


DISCOUNTS = (0, 5, 10, 15, 20, 25, 30)


def promotion_planner(spark: SparkSession, data_dir: str, discounts: Sequence[int] = DISCOUNTS) -> DataFrame:
    """Units and sales value of each product over the planning weeks at every discount, and which one earns most.

    The product's own linear model forecasts the weeks with the reduced price;
    any discount is displayed and featured. Ties go to the lower discount.
    """
    known = history_and_future(weekly_rows(spark, data_dir), anchor=F.lit(BEFORE_PLANNING))
    price = F.col("base_price") * (1 - F.col("discount") / 100)
    shown = (F.col("discount") > 0).cast("int")
    offers = known.filter("role = 'future'").withColumn("discount", F.explode(F.array(*[F.lit(d) for d in discounts])))
    offers = offers.withColumns({"price": price, "display": shown, "feature": shown, "step": F.col("discount")})
    offers = offers.withColumn("price_ratio", features.price_ratio_column())
    fitted = models.forecast_by_series(known.filter("role = 'train'").unionByName(offers.drop("discount")), ["product"], UNIT_FEATURES, "units",
                                       wanted=FUTURE)
    units = fitted.groupBy("product", F.col("step").alias("discount")).agg(
        F.sum(F.greatest("forecast", F.lit(0.0))).alias("units"))
    prices = offers.groupBy("product", "discount").agg(F.max("price").alias("price"))
    ranked = Window.partitionBy("product").orderBy(F.col("sales_value").desc(), "discount")
    return (units.join(prices, ["product", "discount"]).withColumn("sales_value", F.col("units") * F.col("price"))
            .select("product", "discount", "price", "units", "sales_value", (F.row_number().over(ranked) == 1).alias("best")))


def seasonal_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve future weeks per product by exponential smoothing with trend and, where it helps, a yearly season."""
    return models.smoothing_forecast(inputs.dense_units(spark, data_dir), horizon=inputs.HORIZON)
