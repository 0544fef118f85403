"""Supply adjustments, plan grids, inventory and planner scenarios."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandplan.operators import inventory, reports, supply
from demandplan.plans import inputs


def lead_time_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline forecast weeks moved later by each product's lead time."""
    f = supply.with_settings(inputs.baseline_forecast(spark, data_dir), inputs.settings(spark, data_dir))
    f = supply.shift_lead_time(f, "lead_time_weeks", keep_original="original_week")
    return f.select("product", "original_week", "week", "lead_time_weeks", "forecast")


def safety_stock_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifted forecasts plus percentage safety stock, floored at 0."""
    return inputs.adjusted_forecast(spark, data_dir).select(
        "product", "week", "forecast", "safety_pct_adj", "adjusted_forecast", "type")


def safety_stock_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifted forecasts plus a percentage and a fixed-quantity buffer."""
    return inputs.adjusted_forecast(spark, data_dir, qty=True).select(
        "product", "week", "forecast", "total_buffer", "adjusted_forecast")


def forecast_detail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and week: lead time, base, safety and final, each rounded."""
    return supply.forecast_detail(inputs.adjusted_forecast(spark, data_dir))


def plan(spark: SparkSession, data_dir: str, which: str = "latest") -> DataFrame:
    """Plan grid with projected inventory; opening stock from the settings."""
    adj = inputs.adjusted_forecast(spark, data_dir, which)
    grid = inventory.complete_grid(adj, carry=("lead_time_weeks", "opening_stock"))
    grid = grid.fillna({"opening_stock": supply.SETTING_DEFAULTS["opening_stock"]})
    return inventory.project_inventory(grid, opening="opening_stock")


def plan_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product times every adjusted-forecast week, demand rounded, gaps 0."""
    grid = inventory.complete_grid(inputs.adjusted_forecast(spark, data_dir))
    return grid.select("product", "week", "base_demand", "lead_time_weeks")


def inventory_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory run down the plan from the opening stock."""
    return plan(spark, data_dir).select("product", "week", "base_demand", "inventory", "lead_time_weeks")


def scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plan with planner edits applied and inventory re-projected."""
    p = plan(spark, data_dir)
    s = inventory.apply_overrides(p, inputs.overrides(spark, data_dir))
    return inventory.reproject_inventory(s, opening="opening_stock")


def apply_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plan with the planners' latest edits applied."""
    p = plan(spark, data_dir)
    s = inventory.apply_overrides(p, inputs.overrides(spark, data_dir))
    return s.select("product", "week", "base_demand", "inventory", "new_demand",
                    "inventory_override", "new_inventory")


def inventory_reprojection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory re-run after edits, restarting at fixed closing stocks."""
    return scenario(spark, data_dir).select("product", "week", "new_demand", "inventory_override",
                                            "new_inventory")


def lead_time_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first L weeks of planned demand pulled into week L."""
    out = inventory.consolidate_demand(plan_grid(spark, data_dir))
    return out.select("product", "week", "base_demand", "consolidated_demand")


def scenario_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline plan against the edited scenario, week by week.

    The scenario is the plan with edits applied, row for row, so it already
    carries the baseline columns and no join back to the plan is needed.
    """
    return inventory.compare_scenario_rows(scenario(spark, data_dir))


def override_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit table of surviving edits with the values they replaced."""
    return inventory.override_history(inputs.overrides(spark, data_dir), plan(spark, data_dir))


def inventory_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory by product and week; a missing week blanks the rest."""
    adj = inputs.adjusted_forecast(spark, data_dir)
    return inventory.inventory_matrix(adj, opening="opening_stock").select("product", "week", "inventory")


def changed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose plan differs between their first and latest settings."""
    old = inventory.complete_grid(inputs.adjusted_forecast(spark, data_dir, "earliest"))
    new = inventory.complete_grid(inputs.adjusted_forecast(spark, data_dir, "latest"))
    return inventory.changed_series(old, new)


# Weeks reported by the inventory lookup: the last history week and the
# second planning week.
INVENTORY_CHECK_WEEKS = (dt.date(2024, 12, 23), dt.date(2025, 1, 6))


def inventory_at_week(spark: SparkSession, data_dir: str, weeks=INVENTORY_CHECK_WEEKS) -> DataFrame:
    """Inventory figure per product at chosen weeks: forecast, recorded or 0."""
    w = inputs.weekly(spark, data_dir, values=("inventory",))
    return inventory.inventory_at_week(w.select("product"), weeks,
                                       inputs.baseline_forecast(spark, data_dir), w)


def supply_settings_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current replenishment parameters per product, defaults filled."""
    return inputs.settings(spark, data_dir).select(
        "product", "lead_time_weeks", "safety_pct", "safety_qty", "opening_stock", "updated_at")


def horizon_rollup(spark: SparkSession, data_dir: str, horizon: int = 26) -> DataFrame:
    """Adjusted forecasts summed into the horizon's period, rounded up."""
    return reports.rollup_by_horizon(inputs.adjusted_forecast(spark, data_dir), horizon)


def scenario_rollup(spark: SparkSession, data_dir: str, horizon: int = 26) -> DataFrame:
    """Planned demand with and without planner edits, summed into the horizon's period."""
    edited = apply_overrides(spark, data_dir)
    return edited.groupBy("product", reports.period_start(horizon).alias("period_start")).agg(
        F.sum("base_demand").alias("base_demand"), F.sum(F.bround("new_demand", 0)).alias("new_demand"))


def impact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Original and adjusted totals per product and overall, with percent change."""
    return reports.impact_summary(inputs.baseline_forecast(spark, data_dir),
                                  inputs.adjusted_forecast(spark, data_dir))


def safety_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base, safety-stock and adjusted totals over all products."""
    return reports.safety_breakdown(inputs.adjusted_forecast(spark, data_dir))


def forecast_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Original against shifted adjusted forecasts week by week."""
    return reports.compare_forecasts(inputs.baseline_forecast(spark, data_dir),
                                     inputs.adjusted_forecast(spark, data_dir))


def stacked_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """History, baseline forecast and adjusted forecast in one tagged table."""
    hist = inputs.weekly_units(spark, data_dir).select(
        "product", "week", F.col("units").alias("value"), F.lit("Historical").alias("type"))
    orig = inputs.baseline_forecast(spark, data_dir).select(
        "product", "week", F.col("forecast").alias("value"), F.lit("Original").alias("type"))
    adj = inputs.adjusted_forecast(spark, data_dir).select(
        "product", "week", F.col("adjusted_forecast").alias("value"), F.lit("Adjusted").alias("type"))
    return reports.stack_results(hist, orig, adj)


def value_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-number range covering each product's history and forecasts."""
    return reports.value_envelope(stacked_results(spark, data_dir))


# Reference SQL (DuckDB, tables as views) stating what the planning jobs return.

_BASE_SQL = """
lines AS (SELECT DISTINCT ON (line_id) * FROM store_week_sales),
wl AS (SELECT * REPLACE (CAST(date_trunc('week', week) AS DATE) AS week) FROM lines WHERE week IS NOT NULL),
wu AS (SELECT product, week, CAST(SUM(COALESCE(units, 0)) AS DOUBLE) AS units FROM wl GROUP BY product, week),
lvl AS (SELECT product, AVG(units) AS forecast
        FROM (SELECT *, row_number() OVER (PARTITION BY product ORDER BY week DESC) AS b FROM wu) WHERE b <= 4
        GROUP BY product),
f AS (SELECT product, CAST(d AS DATE) AS week, forecast
      FROM lvl, generate_series(DATE '2024-12-30', DATE '2025-03-17', INTERVAL 7 DAY) t(d)),
st AS (SELECT product, COALESCE(lead_time_weeks, 0) AS L, COALESCE(safety_pct, 0) AS p,
              COALESCE(safety_qty, 0) AS q, COALESCE(opening_stock, 5) AS o
       FROM (SELECT *, row_number() OVER (PARTITION BY product ORDER BY updated_at DESC) AS r FROM supply_settings)
       WHERE r = 1),
adj AS (SELECT f.product, f.week AS original_week, CAST(f.week + 7 * GREATEST(COALESCE(st.L, 0), 0) AS DATE) AS week,
               CAST(COALESCE(st.L, 0) AS INTEGER) AS L, f.forecast,
               f.forecast * COALESCE(st.p, 0) / 100.0 AS safety_pct_adj,
               f.forecast * COALESCE(st.p, 0) / 100.0 + COALESCE(st.q, 0) AS total_buffer,
               COALESCE(st.o, 5) AS o
        FROM f LEFT JOIN st USING (product)),
grid AS (SELECT p.product, w.week, COALESCE(round_even(GREATEST(0, a.forecast + a.safety_pct_adj), 0), 0.0)
                AS base_demand,
                p.L AS lead_time_weeks, p.o
         FROM (SELECT DISTINCT product, L, o FROM adj) p
         CROSS JOIN (SELECT DISTINCT week FROM adj) w
         LEFT JOIN adj a ON a.product = p.product AND a.week = w.week),
plan AS (SELECT product, week, base_demand, lead_time_weeks,
                o - (SUM(base_demand) OVER c - FIRST_VALUE(base_demand) OVER c) AS inventory
         FROM grid WINDOW c AS (PARTITION BY product ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

LEAD_TIME_SHIFT_SQL = f"""
WITH {_BASE_SQL}
SELECT product, original_week, week, L AS lead_time_weeks, forecast FROM adj
"""

SAFETY_STOCK_PCT_SQL = f"""
WITH {_BASE_SQL}
SELECT product, week, forecast, safety_pct_adj, GREATEST(0, forecast + safety_pct_adj) AS adjusted_forecast,
       'Adjusted' AS type
FROM adj
"""

SAFETY_STOCK_BUFFER_SQL = f"""
WITH {_BASE_SQL}
SELECT product, week, forecast, total_buffer, GREATEST(0, forecast + total_buffer) AS adjusted_forecast FROM adj
"""

FORECAST_DETAIL_REPORT_SQL = f"""
WITH {_BASE_SQL}
SELECT strftime(week, '%Y-%m-%d') AS week_text, product, L AS lead_time_weeks,
       round_even(forecast, 0) AS base, round_even(safety_pct_adj, 0) AS safety,
       round_even(GREATEST(0, forecast + safety_pct_adj), 0) AS final
FROM adj
"""

PLAN_GRID_SQL = f"""
WITH {_BASE_SQL}
SELECT product, week, base_demand, lead_time_weeks FROM grid
"""

INVENTORY_PROJECTION_SQL = f"""
WITH {_BASE_SQL}
SELECT product, week, base_demand, inventory, lead_time_weeks FROM plan
"""

LEAD_TIME_CONSOLIDATION_SQL = f"""
WITH {_BASE_SQL},
n AS (SELECT *, row_number() OVER (PARTITION BY product ORDER BY week) AS rn,
             count(*) OVER (PARTITION BY product) AS cnt,
             SUM(base_demand) OVER (PARTITION BY product ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
      FROM grid)
SELECT product, week, base_demand,
       CASE WHEN lead_time_weeks > 1 AND cnt >= lead_time_weeks AND rn < lead_time_weeks THEN 0.0
            WHEN lead_time_weeks > 1 AND cnt >= lead_time_weeks AND rn = lead_time_weeks THEN cum
            ELSE base_demand END AS consolidated_demand
FROM n
"""

HORIZON_ROLLUP_SQL = f"""
WITH {_BASE_SQL}
SELECT product, CAST(date_trunc('month', week) AS DATE) AS period_start,
       CAST(ceil(round(SUM(CAST(GREATEST(0, forecast + safety_pct_adj) AS DECIMAL(38, 18))), 6)) AS DOUBLE) AS value
FROM adj GROUP BY 1, 2
"""

IMPACT_SUMMARY_SQL = f"""
WITH {_BASE_SQL},
t AS (SELECT product, SUM(forecast) AS original_total FROM f GROUP BY ROLLUP (product)),
a AS (SELECT product, SUM(GREATEST(0, forecast + safety_pct_adj)) AS adjusted_total FROM adj GROUP BY ROLLUP (product))
SELECT t.product, t.original_total, a.adjusted_total,
       CASE WHEN t.original_total > 0 THEN (a.adjusted_total - t.original_total) / t.original_total * 100 ELSE 0.0 END
         AS pct_change
FROM t JOIN a ON t.product IS NOT DISTINCT FROM a.product
"""

SAFETY_BREAKDOWN_SQL = f"""
WITH {_BASE_SQL}
SELECT 'Base' AS component, SUM(forecast) AS total FROM adj
UNION ALL SELECT 'Safety Stock', SUM(safety_pct_adj) FROM adj
UNION ALL SELECT 'Adjusted', SUM(GREATEST(0, forecast + safety_pct_adj)) FROM adj
"""

FORECAST_COMPARISON_SQL = f"""
WITH {_BASE_SQL},
j AS (SELECT COALESCE(f.product, a.product) AS product, COALESCE(f.week, a.week) AS week,
             COALESCE(f.forecast, 0.0) AS original,
             COALESCE(GREATEST(0, a.forecast + a.safety_pct_adj), 0.0) AS adjusted
      FROM f FULL OUTER JOIN adj a ON f.product = a.product AND f.week = a.week)
SELECT product, week, original, adjusted, round_even(adjusted - original, 0) AS difference,
       CASE WHEN original = 0 THEN NULL ELSE round_even((adjusted / original - 1) * 100, 0) END AS pct_change
FROM j
"""

STACKED_RESULTS_SQL = f"""
WITH {_BASE_SQL}
SELECT product, week, units AS value, 'Historical' AS type FROM wu
UNION ALL SELECT product, week, forecast, 'Original' FROM f
UNION ALL SELECT product, week, GREATEST(0, forecast + safety_pct_adj), 'Adjusted' FROM adj
"""

VALUE_ENVELOPE_SQL = f"""
WITH {_BASE_SQL},
v AS (SELECT product, units AS value FROM wu UNION ALL SELECT product, forecast FROM f
      UNION ALL SELECT product, GREATEST(0, forecast + safety_pct_adj) FROM adj),
g AS (SELECT product, CAST(floor(MIN(value)) AS BIGINT) AS lo, CAST(ceil(MAX(value)) AS BIGINT) AS hi
      FROM v GROUP BY product)
SELECT product, lo, CASE WHEN hi = lo THEN lo + 1 ELSE hi END AS hi FROM g
"""

INVENTORY_AT_WEEK_SQL = f"""
WITH {_BASE_SQL},
inv AS (SELECT product, week, CAST(SUM(COALESCE(inventory, 0)) AS DOUBLE) AS inventory FROM wl GROUP BY 1, 2),
g AS (SELECT p.product, w.week FROM (SELECT DISTINCT product FROM wu) p
      CROSS JOIN (VALUES (DATE '2024-12-23'), (DATE '2025-01-06')) w(week))
SELECT g.product, g.week,
       COALESCE(CAST(trunc(f.forecast) AS BIGINT), CAST(trunc(inv.inventory) AS BIGINT), 0) AS value,
       CASE WHEN f.forecast IS NOT NULL THEN 'forecast' WHEN inv.inventory IS NOT NULL THEN 'recorded'
            ELSE 'none' END AS source
FROM g LEFT JOIN f ON f.product = g.product AND f.week = g.week
LEFT JOIN inv ON inv.product = g.product AND inv.week = g.week
"""

_EDITS_SQL = """
edits AS (SELECT seq, week, new_value,
                 CASE lower(trim(value_type)) WHEN 'unit' THEN 'Unit' WHEN 'inventory' THEN 'Inventory' END AS value_type,
                 NULLIF(trim(product), '') AS product
          FROM plan_overrides WHERE new_value IS NOT NULL),
ok AS (SELECT * FROM edits WHERE value_type IS NOT NULL),
win AS (SELECT pl.product, pl.week, o.value_type, arg_max(o.new_value, o.seq) AS v
        FROM plan pl JOIN ok o ON o.week = pl.week AND (o.product = pl.product OR o.product IS NULL)
        GROUP BY pl.product, pl.week, o.value_type),
applied AS (SELECT pl.product, pl.week, pl.base_demand, pl.inventory,
                   COALESCE(u.v, pl.base_demand) AS new_demand, i.v AS inventory_override,
                   COALESCE(i.v, pl.inventory) AS new_inventory, pl.lead_time_weeks, st2.o
            FROM plan pl
            LEFT JOIN win u ON u.product = pl.product AND u.week = pl.week AND u.value_type = 'Unit'
            LEFT JOIN win i ON i.product = pl.product AND i.week = pl.week AND i.value_type = 'Inventory'
            LEFT JOIN (SELECT DISTINCT product, o FROM adj) st2 ON st2.product = pl.product),
marks AS (SELECT *, row_number() OVER (PARTITION BY product ORDER BY week) AS rn,
                 SUM(new_demand) OVER (PARTITION BY product ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
          FROM applied),
anch AS (SELECT *, max(CASE WHEN inventory_override IS NOT NULL OR rn = 1 THEN rn END)
                     OVER (PARTITION BY product ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a
         FROM marks),
re AS (SELECT x.*, CASE WHEN x.inventory_override IS NOT NULL THEN x.inventory_override
                        ELSE COALESCE(y.inventory_override, y.o) - (x.c - y.c) END AS re_inventory
       FROM anch x JOIN marks y ON y.product = x.product AND y.rn = x.a)
"""

SCENARIO_ROLLUP_SQL = f"""
WITH {_BASE_SQL}, {_EDITS_SQL}
SELECT product, CAST(date_trunc('month', week) AS DATE) AS period_start, SUM(base_demand) AS base_demand,
       SUM(round_even(new_demand, 0)) AS new_demand
FROM applied GROUP BY 1, 2
"""

APPLY_OVERRIDES_SQL = f"""
WITH {_BASE_SQL}, {_EDITS_SQL}
SELECT product, week, base_demand, inventory, new_demand, inventory_override, new_inventory FROM applied
"""

INVENTORY_REPROJECTION_SQL = f"""
WITH {_BASE_SQL}, {_EDITS_SQL}
SELECT product, week, new_demand, inventory_override, re_inventory AS new_inventory FROM re
"""

SCENARIO_COMPARISON_SQL = f"""
WITH {_BASE_SQL}, {_EDITS_SQL},
s AS (SELECT re.*, count(*) OVER (PARTITION BY product) AS cnt FROM re),
cons AS (SELECT *, CASE WHEN lead_time_weeks > 1 AND cnt >= lead_time_weeks AND rn < lead_time_weeks THEN 0.0
                        WHEN lead_time_weeks > 1 AND cnt >= lead_time_weeks AND rn = lead_time_weeks THEN c
                        ELSE new_demand END AS cd FROM s)
SELECT product, week, base_demand, inventory, cd AS new_demand, re_inventory AS new_inventory,
       round_even(base_demand - cd, 2) AS demand_diff, round_even(re_inventory - inventory, 2) AS inventory_diff
FROM cons
"""

OVERRIDE_HISTORY_SQL = f"""
WITH {_BASE_SQL}, {_EDITS_SQL},
cell AS (SELECT o.value_type, pl.product, pl.week, o.seq, o.new_value, pl.base_demand, pl.inventory
         FROM plan pl JOIN ok o ON o.week = pl.week AND (o.product = pl.product OR o.product IS NULL)),
r AS (SELECT *, row_number() OVER w AS k, lead(new_value) OVER w AS prev
      FROM cell WINDOW w AS (PARTITION BY value_type, product, week ORDER BY seq DESC))
SELECT value_type, product, week, seq,
       COALESCE(prev, CASE WHEN value_type = 'Unit' THEN base_demand ELSE inventory END) AS original_value, new_value
FROM r WHERE k = 1
"""

INVENTORY_MATRIX_SQL = f"""
WITH {_BASE_SQL},
g AS (SELECT p.product, p.o, w.week,
             CASE WHEN a.product IS NOT NULL THEN GREATEST(0, a.forecast + a.safety_pct_adj) END AS d
      FROM (SELECT DISTINCT product, o FROM adj) p CROSS JOIN (SELECT DISTINCT week FROM adj) w
      LEFT JOIN adj a ON a.product = p.product AND a.week = w.week)
SELECT product, week,
       CASE WHEN MAX(CASE WHEN d IS NULL THEN 1 ELSE 0 END) OVER c = 0
            THEN o - (SUM(d) OVER c - FIRST_VALUE(d) OVER c) END AS inventory
FROM g WINDOW c AS (PARTITION BY product ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def _plan_rows_sql(order: str) -> str:
    """SQL for plan grid rows built with the first (ASC) or latest (DESC) settings version."""
    return _BASE_SQL.replace("ORDER BY updated_at DESC", f"ORDER BY updated_at {order}")


CHANGED_SERIES_SQL = f"""
WITH old AS (WITH {_plan_rows_sql("ASC")} SELECT product, week, base_demand FROM grid),
new AS (WITH {_plan_rows_sql("DESC")} SELECT product, week, base_demand FROM grid),
o AS (SELECT product, COUNT(*) AS n_old, list(struct_pack(w := week, d := base_demand) ORDER BY week) AS s FROM old
      GROUP BY product),
n AS (SELECT product, COUNT(*) AS n_new, list(struct_pack(w := week, d := base_demand) ORDER BY week) AS s FROM new
      GROUP BY product)
SELECT COALESCE(o.product, n.product) AS product, COALESCE(n_old, 0) AS n_old, COALESCE(n_new, 0) AS n_new,
       o.s IS DISTINCT FROM n.s AS changed
FROM o FULL OUTER JOIN n ON o.product = n.product
"""
