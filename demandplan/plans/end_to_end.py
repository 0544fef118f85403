"""Whole planning runs: from sales lines to plans, scenarios and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandplan.operators import features, inventory, models, reports, supply
from demandplan.plans import inputs
from demandplan.plans.forecasting import FUTURE, UNIT_FEATURES, future_of_eligible, history_and_future, weekly_rows
from demandplan.session import materialize
from demandplan.sources import tables

STORE_SERIES = ["store", "product"]


def brand_plan_slice(spark: SparkSession, data_dir: str, horizon: int = 12, lead_time: int = 2,
                     safety_pct: float = 10.0, opening: float = 5.0) -> DataFrame:
    """Per brand: next weeks of demand with lead time and safety stock, and inventory.

    Sales are rolled up to brand and week (brand from the product master),
    a linear model is fitted per brand on its own weekly features, the
    forecast for the planning weeks is shifted by the lead time and raised by
    the safety percentage, laid on the plan grid and run down from the
    opening stock.
    """
    lines = inputs.sales_lines(spark, data_dir, ("line_id", "week", "product", *inputs.VALUE_COLUMNS))
    brands = tables.read_table(spark, data_dir, tables.PRODUCTS).select("product", "brand")
    lines = lines.join(brands, ["product"], "left").fillna("Unknown", subset=["brand"])
    weekly = features.weekly_aggregate(lines.drop("product"), ["brand"])
    rows = materialize(features.add_price_ratio(features.add_calendar(weekly)))
    fc = models.forecast_by_series(
        history_and_future(rows, ["brand"], horizon=horizon, anchor="monday"),
        ["brand"], UNIT_FEATURES, "units", method="linear", wanted=FUTURE)
    fc = materialize(fc.select(
        "brand", "week", F.greatest(F.col("forecast"), F.lit(0.0)).alias("forecast")))
    adj = supply.add_safety_stock(
        supply.shift_lead_time(fc.withColumn("lead_time_weeks", F.lit(lead_time)), "lead_time_weeks"),
        safety_pct)
    grid = inventory.complete_grid(adj, ["brand"])
    return inventory.project_inventory(grid, ["brand"], opening=opening).select(
        "brand", "week", "base_demand", "inventory", "lead_time_weeks")


def pooled_forecast_report(spark: SparkSession, data_dir: str, method: str = "linear",
                           horizon: int = 26, num_trees: int = models.FOREST_TREES) -> DataFrame:
    """One model over all products, adjusted for supply, with its reports.

    Fits the pooled model on the training rows, forecasts each eligible
    product's future weeks (floored at 0), shifts them by the product's lead
    time and adds safety stock, then reports in one long table:
    ``fitted`` and ``forecast`` and ``adjusted`` rows, the horizon roll-up
    (``period``), per-product and overall totals (``impact``) and the week
    by week comparison (``comparison``).
    """
    weekly = weekly_rows(spark, data_dir)
    rows = features.split_rows(weekly)
    train = rows.filter("is_train")
    if method == "forest":
        model = models.fit_forest(train, UNIT_FEATURES, "units", num_trees=num_trees)
    else:
        model = models.fit_linear(train, UNIT_FEATURES, "units")
    future = future_of_eligible(weekly, rows, horizon)
    forecast = materialize(models.predict(model, future, floor=True).select("product", "week", "forecast"))
    fitted = models.predict(model, rows).select("product", "week", "units", "forecast")
    adj = supply.add_safety_stock(
        supply.shift_lead_time(supply.with_settings(forecast, inputs.settings(spark, data_dir)),
                               "lead_time_weeks"), "safety_pct")

    def long(df, section, measures, week="week"):
        return df.select(F.lit(section).alias("section"), "product",
                         F.col(week).cast("date").alias("week"),
                         F.explode(F.array(*[F.struct(F.lit(m).alias("measure"),
                                                      F.col(m).cast("double").alias("value"))
                                             for m in measures])).alias("_m")) \
            .select("section", "product", "week", "_m.measure", "_m.value")

    period = reports.rollup_by_horizon(adj, horizon)
    impact = reports.impact_summary(forecast, adj)
    comp = reports.compare_forecasts(forecast, adj)
    return reports.stack_results(
        long(fitted, "fitted", ["units", "forecast"]),
        long(forecast, "forecast", ["forecast"]),
        long(adj, "adjusted", ["forecast", "safety_pct_adj", "adjusted_forecast"]),
        long(period, "period", ["value"], week="period_start"),
        long(impact.withColumn("week", F.lit(None).cast("date")), "impact",
             ["original_total", "adjusted_total", "pct_change"]),
        long(comp, "comparison", ["original", "adjusted", "difference", "pct_change"]))


def per_product_forecast_plan(spark: SparkSession, data_dir: str, n_trees: int = models.FOREST_TREES,
                              horizon: int = inputs.HORIZON, method: str = "forest") -> DataFrame:
    """Per-product forest forecasts through the plan, edits and scenario comparison.

    Each eligible product gets its own forest, fitted on its training rows
    and predicting the planning weeks (the Mondays after the history). The
    forecast is written once to the checkpoint folder, then shifted by each
    product's lead time with its safety stock, laid on the plan grid, run
    down from the opening stock, edited by the planners' latest overrides,
    re-projected and compared with the baseline.
    """
    rows = weekly_rows(spark, data_dir)
    fc = models.forecast_by_series(history_and_future(rows, horizon=horizon, anchor="monday"),
                                   ["product"], UNIT_FEATURES, "units", method=method, n_trees=n_trees, wanted=FUTURE)
    fc = materialize(fc.select(
        "product", "week", F.greatest(F.col("forecast"), F.lit(0.0)).alias("forecast")))
    adj = supply.add_safety_stock(
        supply.shift_lead_time(supply.with_settings(fc, inputs.settings(spark, data_dir)),
                               "lead_time_weeks"), "safety_pct")
    grid = inventory.complete_grid(adj, carry=("lead_time_weeks", "opening_stock"))
    grid = grid.fillna({"opening_stock": supply.SETTING_DEFAULTS["opening_stock"]})
    base = inventory.project_inventory(grid, opening="opening_stock")
    edited = inventory.apply_overrides(base, inputs.overrides(spark, data_dir))
    scen = inventory.reproject_inventory(edited, opening="opening_stock")
    return inventory.compare_scenario_rows(scen)


def store_product_plan(spark: SparkSession, data_dir: str, horizon: int = inputs.HORIZON) -> DataFrame:
    """The inventory plan per store and product, since stock is replenished per store.

    Each store-product series gets the baseline forecast (mean of its last 4
    weekly unit totals) on the planning weeks, shifted by the product's lead
    time with its safety stock, laid on the plan grid and run down from the
    store's last recorded inventory of the product (the product's opening
    stock setting, else 5, when the store never recorded any).
    """
    plan = _store_grid(spark, data_dir, horizon).withColumn(
        "opening", F.coalesce("last_inventory", "opening_stock", F.lit(supply.SETTING_DEFAULTS["opening_stock"])))
    return inventory.project_inventory(plan, STORE_SERIES, opening="opening").select(
        *STORE_SERIES, "week", "base_demand", "inventory", "lead_time_weeks")


def replenishment_orders(spark: SparkSession, data_dir: str, horizon: int = inputs.HORIZON) -> DataFrame:
    """Weekly orders of each store per product, from its recent demand and how much that varies.

    Demand is the mean of the pair's last 4 weekly totals. A pair opens with its
    last recorded inventory, else 5, and has nothing on order.
    """
    lines = inputs.sales_lines(spark, data_dir, ("line_id", "week", "store", "product", "units", "inventory"))
    weekly = lines.groupBy(*STORE_SERIES, "week").agg(
        F.sum(F.coalesce("units", F.lit(0.0))).alias("units"), F.sum("inventory").alias("recorded"))
    back = F.row_number().over(Window.partitionBy(*STORE_SERIES).orderBy(F.col("week").desc()))
    pairs = weekly.withColumn("_back", back).groupBy(*STORE_SERIES).agg(
        F.greatest(F.avg(F.when(F.col("_back") <= 4, F.col("units"))), F.lit(0.0)).alias("demand"),
        F.coalesce(F.stddev_samp("units"), F.lit(0.0)).alias("sd"),
        F.coalesce(F.max_by("recorded", F.when(F.col("recorded").isNotNull(), F.col("week"))),
                   F.lit(supply.SETTING_DEFAULTS["opening_stock"])).alias("opening"))
    known = supply.with_settings(pairs, inputs.settings(spark, data_dir).select("product", "lead_time_weeks"))
    return supply.order_plan(known, inputs.PLANNING_START, horizon).select(
        *STORE_SERIES, "week", "demand", "ordered", "received", "closing_stock")


def _store_grid(spark: SparkSession, data_dir: str, horizon: int) -> DataFrame:
    """Plan grid per store and product with each pair's last recorded inventory."""
    keys = STORE_SERIES
    lines = inputs.sales_lines(spark, data_dir, ("line_id", "week", "store", "product", "units", "inventory"))
    # Units count 0 when missing; inventory stays missing unless some line recorded it.
    weekly = lines.groupBy(*keys, "week").agg(
        F.sum(F.coalesce("units", F.lit(0.0))).alias("units"), F.sum("inventory").alias("recorded"))
    opening = weekly.groupBy(*keys).agg(
        F.max_by("recorded", F.when(F.col("recorded").isNotNull(), F.col("week"))).alias("last_inventory"))
    base = supply.stand_in_forecast(weekly, inputs.PLANNING_START, keys, horizon=horizon)
    adj = supply.with_settings(base, inputs.settings(spark, data_dir))
    adj = supply.add_safety_stock(supply.shift_lead_time(adj, "lead_time_weeks"), "safety_pct")
    grid = inventory.complete_grid(adj, keys, carry=("lead_time_weeks", "opening_stock"))
    return grid.join(opening, keys, "left")


def store_product_scenario(spark: SparkSession, data_dir: str, horizon: int = inputs.HORIZON) -> DataFrame:
    """Each store's plan with the edits made for that store, compared with the plan itself.

    A pair opens with its last recorded inventory, else 5. An edit without a
    product counts for every product of its store that week.
    """
    grid = _store_grid(spark, data_dir, horizon).withColumn(
        "opening", F.coalesce("last_inventory", F.lit(supply.SETTING_DEFAULTS["opening_stock"])))
    base = inventory.project_inventory(grid, STORE_SERIES, opening="opening")
    edits = inventory.normalize_overrides(tables.read_table(spark, data_dir, "store_overrides"), STORE_SERIES)
    edited = inventory.apply_overrides(base, edits, STORE_SERIES, within=["store"])
    edited = inventory.reproject_inventory(edited, STORE_SERIES, opening="opening")
    return inventory.compare_scenario_rows(edited, STORE_SERIES)


# Reference SQL (DuckDB, tables as views) stating what the store-level scenario returns.

STORE_PRODUCT_SCENARIO_SQL = """
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM store_week_sales),
wl AS (SELECT * REPLACE (CAST(date_trunc('week', week) AS DATE) AS week) FROM lines WHERE week IS NOT NULL),
wu AS (SELECT store, product, week, SUM(COALESCE(units, 0)) AS units, SUM(inventory) AS inv FROM wl GROUP BY ALL),
lvl AS (SELECT store, product, AVG(units) AS forecast
        FROM (SELECT *, row_number() OVER (PARTITION BY store, product ORDER BY week DESC) AS b FROM wu) WHERE b <= 4
        GROUP BY ALL),
o AS (SELECT store, product, COALESCE(arg_max(inv, week) FILTER (WHERE inv IS NOT NULL), 5) AS o FROM wu GROUP BY ALL),
st AS (SELECT product, COALESCE(lead_time_weeks, 0) AS L, COALESCE(safety_pct, 0) AS p
       FROM (SELECT *, row_number() OVER (PARTITION BY product ORDER BY updated_at DESC) AS r FROM supply_settings)
       WHERE r = 1),
adj AS (SELECT lvl.store, lvl.product, COALESCE(st.L, 0) AS L, CAST(CAST(d AS DATE) + 7 * COALESCE(st.L, 0) AS DATE) AS week,
               GREATEST(0, forecast + forecast * COALESCE(st.p, 0) / 100.0) AS f
        FROM lvl LEFT JOIN st USING (product), generate_series(DATE '2024-12-30', DATE '2025-03-17', INTERVAL 7 DAY) t(d)),
plan AS (SELECT s.store, s.product, s.L, o.o, w.week, COALESCE(round_even(a.f, 0), 0.0) AS base_demand
         FROM (SELECT DISTINCT store, product, L FROM adj) s JOIN o USING (store, product)
         CROSS JOIN (SELECT DISTINCT week FROM adj) w
         LEFT JOIN adj a ON a.store = s.store AND a.product = s.product AND a.week = w.week),
edits AS (SELECT seq, trim(store) AS store, NULLIF(trim(product), '') AS product, week, new_value,
                 lower(trim(value_type)) AS kind
          FROM store_overrides WHERE new_value IS NOT NULL),
win AS (SELECT p.store, p.product, p.week, arg_max(new_value, seq) FILTER (WHERE kind = 'unit') AS u,
               arg_max(new_value, seq) FILTER (WHERE kind = 'inventory') AS i
        FROM plan p JOIN edits e ON e.store = p.store AND e.week = p.week AND COALESCE(e.product, p.product) = p.product
        GROUP BY ALL),
s AS (SELECT p.*, COALESCE(u, base_demand) AS nd, i, row_number() OVER c AS rn, count(*) OVER (PARTITION BY p.store, p.product) AS n,
             SUM(base_demand) OVER c AS cb, FIRST_VALUE(base_demand) OVER c AS b1, SUM(COALESCE(u, base_demand)) OVER c AS cn
      FROM plan p LEFT JOIN win USING (store, product, week)
      WINDOW c AS (PARTITION BY p.store, p.product ORDER BY p.week ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
a AS (SELECT *, max(CASE WHEN i IS NOT NULL OR rn = 1 THEN rn END) OVER (
          PARTITION BY store, product ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS anchor FROM s),
r AS (SELECT a.store, a.product, a.week, a.base_demand, a.o - (a.cb - a.b1) AS inventory,
             CASE WHEN a.L > 1 AND a.n >= a.L AND a.rn < a.L THEN 0.0 WHEN a.L > 1 AND a.n >= a.L AND a.rn = a.L THEN a.cn
                  ELSE a.nd END AS new_demand,
             COALESCE(b.i, b.o) - (a.cn - b.cn) AS new_inventory
      FROM a JOIN s b ON b.store = a.store AND b.product = a.product AND b.rn = a.anchor)
SELECT *, round_even(base_demand - new_demand, 2) AS demand_diff, round_even(new_inventory - inventory, 2) AS inventory_diff FROM r
"""
