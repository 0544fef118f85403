"""Diagnostics, data-quality reports and table summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandplan.operators import diagnostics, prepare, reports
from demandplan.plans import inputs, planning
from demandplan.sources import tables


def seasonality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly seasonal index per product with peak and trough months."""
    return diagnostics.seasonality(inputs.dense_units(spark, data_dir))


def inventory_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommended stock level against the projected plan, per product."""
    return diagnostics.inventory_risk(planning.plan(spark, data_dir), inputs.dense_units(spark, data_dir))


def outlier_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks outside each product's Tukey fences."""
    return diagnostics.outlier_weeks(inputs.weekly_units(spark, data_dir))


def trend_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly trend slope and class per product."""
    return diagnostics.trend(inputs.weekly_units(spark, data_dir), inputs.HISTORY_ORIGIN)


def demand_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth, erratic, intermittent or lumpy demand per product."""
    return diagnostics.demand_pattern(inputs.dense_units(spark, data_dir))


def approx_units_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of weekly product units per category."""
    w = inputs.weekly_units(spark, data_dir)
    cats = tables.read_table(spark, data_dir, tables.PRODUCTS).select("product", "category")
    j = w.join(cats, ["product"], "left").fillna("Unknown", subset=["category"])
    return diagnostics.approx_quantiles(j, ["category"], "units")


def approx_distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct store-product series per category and ISO week-year."""
    raw = tables.read_table(spark, data_dir, tables.SALES).select(
        "line_id", "week", "category", "store", "product")
    # Copies go first, so that lines are counted beside one sketch per category and year.
    lines = raw.filter(F.col("week").isNotNull()).distinct().fillna("Unknown", subset=["category"])
    year = F.extract(F.lit("YEAROFWEEK"), F.col("week")).cast("int")
    pair = F.concat_ws("\u0001", "store", "product")
    return (lines.groupBy("category", year.alias("year"))
            .agg(F.approx_count_distinct(pair, 0.01).alias("n_series"),
                 F.count(F.lit(1)).alias("n_lines")))


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week, lines that arrived too late for the weekly stream."""
    lines = inputs.sales_lines(spark, data_dir, ("line_id", "week", "units", "loaded_at"))
    return diagnostics.late_lines(lines)


def duplicate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-product-week cells sent more than once under different ids."""
    lines = inputs.sales_lines(spark, data_dir, ("line_id", "week", "store", "product", "units", "loaded_at"))
    return diagnostics.duplicate_cells(lines)


def store_type_category_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly units and sales by store type and category, from the masters."""
    lines = inputs.sales_lines(spark, data_dir, ("line_id", "week", "store", "product", "units", "sales"))
    stores = tables.read_table(spark, data_dir, tables.STORES).select("store", "store_type")
    prods = tables.read_table(spark, data_dir, tables.PRODUCTS).select("product", "category")
    j = (lines.join(stores, ["store"], "left").join(prods, ["product"], "left")
         .fillna("Unknown", subset=["store_type", "category"]))
    return j.groupBy("store_type", "category", "week").agg(
        F.coalesce(F.sum("units"), F.lit(0.0)).alias("units"),
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"),
        F.count_distinct("store").alias("n_stores"),
        F.count_distinct("product").alias("n_products"))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts and a description of each known sales column."""
    return reports.summarize_dataset(tables.read_table(spark, data_dir, tables.SALES))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales table with missing numbers as 0 and missing text as Unknown."""
    return prepare.fill_missing(tables.read_table(spark, data_dir, tables.SALES))


def drop_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines that have both a week and a units value."""
    raw = tables.read_table(spark, data_dir, tables.SALES)
    return prepare.drop_invalid(raw).select("line_id", "week", "store", "product", "units", "sales",
                                            "price", "base_price")


# Filter selections offered by the dimension filter job.
DIMENSION_SELECTIONS = {"category": ["Smartphone", "Laptop"], "manufacturer": ["Altura", "Zentrix"],
                        "store_type": []}


def dimension_filter(spark: SparkSession, data_dir: str, selections=None) -> DataFrame:
    """Sales lines whose product attributes match every non-empty IN-list."""
    sel = DIMENSION_SELECTIONS if selections is None else selections
    lines = tables.read_table(spark, data_dir, tables.SALES).select(
        "line_id", "week", "store", "product", "store_type", "units")
    prods = tables.read_table(spark, data_dir, tables.PRODUCTS).select("product", "category", "manufacturer")
    j = lines.join(prods, ["product"], "left")
    return prepare.filter_dimensions(j, sel).select(
        "line_id", "week", "store", "product", "category", "manufacturer", "units")


def product_selection(spark: SparkSession, data_dir: str, use_selection: bool = True) -> DataFrame:
    """Sales lines of the products planners asked about (a table selection)."""
    lines = tables.read_table(spark, data_dir, tables.SALES).select("line_id", "week", "store", "product", "units")
    sel = None
    if use_selection:
        sel = tables.read_table(spark, data_dir, tables.PLANNER_QUESTIONS).select("product")
    return prepare.filter_series(lines, sel)


# Date range of the week filter job (the 2023 trading year).
WEEK_RANGE = ("2023-01-02", "2023-12-25")


def week_range_filter(spark: SparkSession, data_dir: str, start=WEEK_RANGE[0], end=WEEK_RANGE[1]) -> DataFrame:
    """Sales lines with a stored week inside the range, both ends included."""
    lines = tables.read_table(spark, data_dir, tables.SALES).select("line_id", "week", "store", "product", "units")
    return prepare.filter_weeks(lines, start, end)


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct values of each product dimension."""
    prods = tables.read_table(spark, data_dir, tables.PRODUCTS)
    return reports.dimension_values(prods, ["category", "manufacturer", "brand", "subcategory", "size"])


def one_hot_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store type as indicator columns, the first value in sort order dropped."""
    from demandplan.operators.encoding import one_hot
    stores = tables.read_table(spark, data_dir, tables.STORES).select("store", "store_type")
    return one_hot(stores, "store_type", ["Express", "Hypermarket", "Online", "Supermarket"])


# Reference SQL (DuckDB, tables as views) stating what the quality jobs return.

_LINES_SQL = """
lines AS (SELECT DISTINCT ON (line_id) * FROM store_week_sales),
wl AS (SELECT * REPLACE (CAST(date_trunc('week', week) AS DATE) AS week) FROM lines WHERE week IS NOT NULL),
wu AS (SELECT product, week, CAST(SUM(COALESCE(units, 0)) AS DOUBLE) AS units FROM wl GROUP BY product, week),
b AS (SELECT MIN(week) AS lo, MAX(week) AS hi FROM wu),
cal AS (SELECT CAST(d AS DATE) AS week FROM b, generate_series(b.lo, b.hi, INTERVAL 7 DAY) t(d)),
dense AS (SELECT p.product, cal.week, COALESCE(wu.units, 0.0) AS units
          FROM (SELECT DISTINCT product FROM wu) p CROSS JOIN cal
          LEFT JOIN wu ON wu.product = p.product AND wu.week = cal.week)
"""

SEASONALITY_PROFILE_SQL = f"""
WITH {_LINES_SQL},
m AS (SELECT product, CAST(month(week) AS INTEGER) AS month, AVG(units) AS month_mean FROM dense GROUP BY 1, 2),
a AS (SELECT product, AVG(units) AS mean_all FROM dense GROUP BY 1),
i AS (SELECT m.*, CASE WHEN a.mean_all = 0 THEN NULL ELSE m.month_mean / a.mean_all END AS idx
      FROM m JOIN a USING (product))
SELECT product, month, month_mean, idx AS "index",
       idx IS NOT NULL AND row_number() OVER (PARTITION BY product ORDER BY idx DESC NULLS LAST, month) = 1 AS is_peak,
       idx IS NOT NULL AND row_number() OVER (PARTITION BY product ORDER BY idx ASC NULLS LAST, month) = 1 AS is_trough
FROM i
"""

OUTLIER_WEEKS_SQL = f"""
WITH {_LINES_SQL},
q AS (SELECT product, quantile_cont(units, 0.25) AS q1, quantile_cont(units, 0.75) AS q3, COUNT(*) AS n
      FROM wu GROUP BY product HAVING COUNT(*) >= 4)
SELECT wu.product, wu.week, wu.units, q.q1, q.q3,
       CASE WHEN wu.units < q.q1 - 1.5 * (q.q3 - q.q1) THEN 'low' ELSE 'high' END AS direction
FROM wu JOIN q USING (product)
WHERE wu.units < q.q1 - 1.5 * (q.q3 - q.q1) OR wu.units > q.q3 + 1.5 * (q.q3 - q.q1)
"""

TREND_CLASSIFICATION_SQL = f"""
WITH {_LINES_SQL},
g AS (SELECT product, COUNT(*) AS n_weeks, regr_slope(units, (week - DATE '2021-01-04') / 7.0) AS slope,
             AVG(units) AS mean, stddev_samp(units) AS sd FROM wu GROUP BY product)
SELECT product, n_weeks, CASE WHEN n_weeks >= 2 THEN slope END AS slope, mean,
       CASE WHEN n_weeks >= 2 AND mean > 0 THEN 100 * slope / mean END AS pct_slope,
       CASE WHEN n_weeks < 2 OR mean <= 0 THEN 'none'
            WHEN sd / mean > 0.5 THEN 'volatile'
            WHEN 100 * slope / mean > 0.1 THEN 'increasing'
            WHEN 100 * slope / mean < -0.1 THEN 'decreasing'
            ELSE 'stable' END AS class
FROM g
"""

DEMAND_PATTERN_SQL = f"""
WITH {_LINES_SQL},
g AS (SELECT product, COUNT(*) AS n_weeks, COUNT(*) FILTER (WHERE units > 0) AS demand_weeks,
             stddev_pop(units) FILTER (WHERE units > 0) AS sd, AVG(units) FILTER (WHERE units > 0) AS m
      FROM dense GROUP BY product),
c AS (SELECT product, n_weeks, demand_weeks,
             CASE WHEN demand_weeks > 0 THEN n_weeks / demand_weeks END AS adi,
             CASE WHEN demand_weeks > 0 THEN pow(sd / m, 2) END AS cv2 FROM g)
SELECT *, CASE WHEN demand_weeks = 0 THEN 'none'
               WHEN adi < 1.32 AND cv2 < 0.49 THEN 'smooth' WHEN adi < 1.32 THEN 'erratic'
               WHEN cv2 < 0.49 THEN 'intermittent' ELSE 'lumpy' END AS pattern
FROM c
"""

LATE_LINE_REPORT_SQL = f"""
WITH {_LINES_SQL},
d AS (SELECT week, units, epoch(loaded_at) - epoch(CAST(week + 7 AS TIMESTAMPTZ)) AS delay FROM wl)
SELECT week, COUNT(*) AS late_lines, CAST(COALESCE(SUM(units), 0) AS DOUBLE) AS late_units,
       CAST(floor(MAX(delay) / 86400) AS INTEGER) AS max_delay_days
FROM d WHERE delay > 28 * 86400 GROUP BY week
"""

DUPLICATE_CELLS_SQL = f"""
WITH {_LINES_SQL}
SELECT store, product, week, COUNT(*) AS n_lines, CAST(COALESCE(SUM(units), 0) AS DOUBLE) AS total_units,
       arg_max({{'id': line_id, 'u': units}}, (loaded_at, line_id)).id AS latest_line_id,
       arg_max({{'id': line_id, 'u': units}}, (loaded_at, line_id)).u AS latest_units
FROM wl GROUP BY store, product, week HAVING COUNT(*) >= 2
"""

STORE_TYPE_CATEGORY_WEEKLY_SQL = f"""
WITH {_LINES_SQL}
SELECT COALESCE(s.store_type, 'Unknown') AS store_type, COALESCE(p.category, 'Unknown') AS category, wl.week,
       CAST(COALESCE(SUM(wl.units), 0) AS DOUBLE) AS units, CAST(COALESCE(SUM(wl.sales), 0) AS DOUBLE) AS sales,
       COUNT(DISTINCT wl.store) AS n_stores, COUNT(DISTINCT wl.product) AS n_products
FROM wl LEFT JOIN stores s ON s.store = wl.store LEFT JOIN products p ON p.product = wl.product
GROUP BY 1, 2, 3
"""

FILL_MISSING_SQL = """
SELECT COALESCE(line_id, 0) AS line_id, week, COALESCE(store, 'Unknown') AS store,
       COALESCE(store_type, 'Unknown') AS store_type, COALESCE(product, 'Unknown') AS product,
       COALESCE(category, 'Unknown') AS category, COALESCE(units, 0) AS units, COALESCE(sales, 0) AS sales,
       COALESCE(base_price, 0) AS base_price, COALESCE(price, 0) AS price, COALESCE(inventory, 0) AS inventory,
       COALESCE(visits, 0) AS visits, COALESCE(display, 0) AS display, COALESCE(feature, 0) AS feature, loaded_at
FROM store_week_sales
"""

DROP_INVALID_ROWS_SQL = """
SELECT line_id, week, store, product, units, sales, price, base_price FROM store_week_sales
WHERE week IS NOT NULL AND units IS NOT NULL
"""

DIMENSION_FILTER_SQL = """
SELECT l.line_id, l.week, l.store, l.product, p.category, p.manufacturer, l.units
FROM store_week_sales l LEFT JOIN products p ON p.product = l.product
WHERE p.category IN ('Smartphone', 'Laptop') AND p.manufacturer IN ('Altura', 'Zentrix')
"""

PRODUCT_SELECTION_SQL = """
SELECT line_id, week, store, product, units FROM store_week_sales
WHERE product IN (SELECT product FROM planner_questions)
"""

WEEK_RANGE_FILTER_SQL = """
SELECT line_id, week, store, product, units FROM store_week_sales
WHERE week BETWEEN DATE '2023-01-02' AND DATE '2023-12-25'
"""

DIMENSION_VALUES_SQL = """
WITH v AS (
  SELECT DISTINCT 'category' AS dimension, COALESCE(category, 'Unknown') AS value FROM products
  UNION SELECT DISTINCT 'manufacturer', COALESCE(manufacturer, 'Unknown') FROM products
  UNION SELECT DISTINCT 'brand', COALESCE(brand, 'Unknown') FROM products
  UNION SELECT DISTINCT 'subcategory', COALESCE(subcategory, 'Unknown') FROM products
  UNION SELECT DISTINCT 'size', COALESCE(size, 'Unknown') FROM products)
SELECT dimension, value,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY CAST(value AS BLOB)) AS INTEGER) AS rank
FROM v
"""

ONE_HOT_STORE_TYPE_SQL = """
SELECT store, store_type,
       CAST(COALESCE(store_type = 'Hypermarket', false) AS INTEGER) AS is_hypermarket,
       CAST(COALESCE(store_type = 'Online', false) AS INTEGER) AS is_online,
       CAST(COALESCE(store_type = 'Supermarket', false) AS INTEGER) AS is_supermarket
FROM stores
"""


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: mean weekly units with and without display or feature promotion, and the lift."""
    w = inputs.weekly(spark, data_dir, values=("units", "display", "feature"))
    return diagnostics.promotion_lift(w).select("product", "promo_weeks", "base_weeks", "promo_mean",
                                                "base_mean", "lift")


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: log-log slope of weekly units on mean selling price."""
    return diagnostics.price_elasticity(inputs.weekly(spark, data_dir, values=("units", "price")))


PROMOTION_LIFT_SQL = f"""
WITH {_LINES_SQL},
w AS (SELECT product, week, CAST(SUM(COALESCE(units, 0)) AS DOUBLE) AS units,
             MAX(COALESCE(display, 0)) AS display, MAX(COALESCE(feature, 0)) AS feature
      FROM wl GROUP BY product, week),
g AS (SELECT product,
             COUNT(*) FILTER (WHERE display = 1 OR feature = 1) AS promo_weeks,
             COUNT(*) FILTER (WHERE NOT (display = 1 OR feature = 1)) AS base_weeks,
             AVG(units) FILTER (WHERE display = 1 OR feature = 1) AS promo_mean,
             AVG(units) FILTER (WHERE NOT (display = 1 OR feature = 1)) AS base_mean
      FROM w GROUP BY product)
SELECT *, CASE WHEN base_mean > 0 THEN promo_mean / base_mean - 1 END AS lift FROM g
"""

PRICE_ELASTICITY_SQL = f"""
WITH {_LINES_SQL},
w AS (SELECT product, week, CAST(SUM(COALESCE(units, 0)) AS DOUBLE) AS units, AVG(COALESCE(price, 0)) AS price
      FROM wl GROUP BY product, week),
g AS (SELECT product, COUNT(*) AS n_weeks, regr_slope(ln(units), ln(price)) AS e
      FROM w WHERE units > 0 AND price > 0 GROUP BY product)
SELECT product, n_weeks, CASE WHEN n_weeks >= 3 THEN e END AS elasticity FROM g
"""
