"""Jobs that build weekly series and model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandplan.operators import calendar, features, prepare
from demandplan.plans import inputs
from demandplan.sources import tables

FEATURE_COLUMNS = ("price", "base_price", "inventory", "visits", "display", "feature",
                   "week_number", "month", "quarter", "price_ratio")


def weekly_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product and week with sums, mean prices, flags and line count."""
    w = inputs.weekly(spark, data_dir, count_lines=True)
    return w.select("product", "week", "units", "inventory", "visits", "price", "base_price",
                    "display", "feature", "n_lines")


def weekly_units_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly units at the category level (missing category as Unknown)."""
    lines = inputs.sales_lines(spark, data_dir, ("line_id", "week", "category", "units"))
    return features.weekly_units(lines, "category")


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly units of each product 1, 2, 4 and 8 rows earlier."""
    w = inputs.weekly_units(spark, data_dir)
    return features.add_lags(w, ["product"], "units", prefix="lag_")


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 4, 8 and 12 row means of weekly units, current row included."""
    w = inputs.weekly_units(spark, data_dir)
    return features.add_rolling_means(w, ["product"], "units", prefix="rolling_")


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full weekly feature table per product."""
    w = inputs.weekly(spark, data_dir)
    out = features.forecast_features(w, ["product"], "units")
    return out.select("product", "week", "units", "inventory", "visits", "price", "base_price",
                      "display", "feature", "units_lag_1", "units_lag_2", "units_lag_4",
                      "units_lag_8", "units_rolling_4", "units_rolling_8", "units_rolling_12",
                      "week_number", "month", "quarter", "price_ratio")


def store_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lags and a rolling mean keyed by store and product."""
    keys = ["store", "product"]
    w = inputs.weekly_units(spark, data_dir, keys)
    out = features.add_lags(w, keys, "units", lags=(1, 4), prefix="lag_")
    return features.add_rolling_means(out, keys, "units", sizes=(4,), prefix="rolling_")


def calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO week number, month and quarter of each product's weeks."""
    raw = tables.read_table(spark, data_dir, tables.SALES).select("product", "week")
    w = prepare.snap_weeks(raw).distinct()
    return features.add_calendar(w)


def price_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price over mean base price per product and week."""
    w = inputs.weekly(spark, data_dir, values=("price", "base_price"))
    return features.add_price_ratio(w).select("product", "week", "price", "base_price", "price_ratio")


def model_rows(spark: SparkSession, data_dir: str, values=inputs.VALUE_COLUMNS) -> DataFrame:
    """Weekly rows with features; the common input of model jobs."""
    w = inputs.weekly(spark, data_dir, values=values)
    return features.add_price_ratio(features.add_calendar(w))


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows usable for training: each product's 12th weekly row onward."""
    rows = features.number_rows(model_rows(spark, data_dir), ["product"])
    return rows.filter(F.col("rn") > features.WARMUP_ROWS).select(
        "product", "week", "units", *FEATURE_COLUMNS)


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows of eligible products flagged training or validation."""
    w = inputs.weekly_units(spark, data_dir)
    return features.split_rows(w).select("product", "week", "pos", "n", "is_train")


def eligible_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products have enough history to forecast, and which are skipped."""
    return features.eligible_series(inputs.weekly_units(spark, data_dir))


def next_step_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag values for the first future week of each product."""
    return features.next_step_lags(inputs.weekly_units(spark, data_dir))


def future_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12 future weeks of each product on both anchors."""
    return calendar.future_calendar(inputs.weekly_units(spark, data_dir), horizon=inputs.HORIZON)


def future_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows for 12 future weeks of each eligible product."""
    rows = model_rows(spark, data_dir)
    elig = features.eligible_series(rows).filter("eligible").select("product")
    fut = calendar.future_features(rows.join(elig, ["product"], "left_semi"), horizon=inputs.HORIZON)
    return fut.select("product", "step", "week", "price", "base_price", "inventory", "visits",
                      "display", "feature", "price_ratio", "week_number", "month", "quarter")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled training features standardized with training-row statistics."""
    rows = features.split_rows(model_rows(spark, data_dir))
    cols = ["price", "inventory", "visits", "price_ratio"]
    out = features.standardize(rows, cols)
    return out.select("product", "week", "is_train", *[f"z_{c}" for c in cols])


def gap_fill_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product on every Monday of the table's range, 0 units in gaps."""
    return inputs.dense_units(spark, data_dir)


def series_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last week and unit range per product, plus an overall row."""
    return calendar.series_bounds(inputs.weekly_units(spark, data_dir))


def sorted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly units per product in product then week order."""
    return calendar.sort_series(inputs.weekly_units(spark, data_dir))


def last_n_weeks(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """The latest n rows of each product's gap-filled series."""
    out = calendar.last_n(inputs.dense_units(spark, data_dir), ["product"], n)
    return out.select("product", "week", "units", F.col("pos").cast("int").alias("pos"))


# Reference SQL (DuckDB, tables as views) stating what the feature jobs return.

_LINES_SQL = """
lines AS (SELECT DISTINCT ON (line_id) * FROM store_week_sales),
wl AS (SELECT * REPLACE (CAST(date_trunc('week', week) AS DATE) AS week) FROM lines WHERE week IS NOT NULL),
wu AS (SELECT product, week, CAST(SUM(COALESCE(units, 0)) AS DOUBLE) AS units FROM wl GROUP BY product, week)
"""

WEEKLY_AGGREGATE_SQL = f"""
WITH {_LINES_SQL}
SELECT product, week,
       CAST(SUM(COALESCE(units, 0)) AS DOUBLE) AS units,
       CAST(SUM(COALESCE(inventory, 0)) AS DOUBLE) AS inventory,
       CAST(SUM(COALESCE(visits, 0)) AS DOUBLE) AS visits,
       AVG(COALESCE(price, 0)) AS price,
       AVG(COALESCE(base_price, 0)) AS base_price,
       CAST(MAX(COALESCE(display, 0)) AS INTEGER) AS display,
       CAST(MAX(COALESCE(feature, 0)) AS INTEGER) AS feature,
       COUNT(*) AS n_lines
FROM wl GROUP BY product, week
"""

WEEKLY_UNITS_BY_CATEGORY_SQL = f"""
WITH {_LINES_SQL}
SELECT COALESCE(category, 'Unknown') AS category, week, CAST(SUM(COALESCE(units, 0)) AS DOUBLE) AS units
FROM wl GROUP BY 1, 2
"""

LAG_FEATURES_SQL = f"""
WITH {_LINES_SQL}
SELECT product, week, units,
       lag(units, 1) OVER w AS lag_1, lag(units, 2) OVER w AS lag_2,
       lag(units, 4) OVER w AS lag_4, lag(units, 8) OVER w AS lag_8
FROM wu WINDOW w AS (PARTITION BY product ORDER BY week)
"""

ROLLING_MEANS_SQL = f"""
WITH {_LINES_SQL}
SELECT product, week, units,
       CASE WHEN count(*) OVER w4 = 4 THEN avg(units) OVER w4 END AS rolling_4,
       CASE WHEN count(*) OVER w8 = 8 THEN avg(units) OVER w8 END AS rolling_8,
       CASE WHEN count(*) OVER w12 = 12 THEN avg(units) OVER w12 END AS rolling_12
FROM wu WINDOW
  w4 AS (PARTITION BY product ORDER BY week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW),
  w8 AS (PARTITION BY product ORDER BY week ROWS BETWEEN 7 PRECEDING AND CURRENT ROW),
  w12 AS (PARTITION BY product ORDER BY week ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
"""

CALENDAR_FIELDS_SQL = """
SELECT DISTINCT product, CAST(date_trunc('week', week) AS DATE) AS week,
       CAST(weekofyear(date_trunc('week', week)) AS INTEGER) AS week_number,
       CAST(month(date_trunc('week', week)) AS INTEGER) AS month,
       CAST(quarter(date_trunc('week', week)) AS INTEGER) AS quarter
FROM store_week_sales WHERE week IS NOT NULL
"""

PRICE_RATIO_SQL = f"""
WITH {_LINES_SQL}
SELECT product, week, AVG(COALESCE(price, 0)) AS price, AVG(COALESCE(base_price, 0)) AS base_price,
       CASE WHEN AVG(COALESCE(base_price, 0)) = 0 THEN 1.0
            ELSE AVG(COALESCE(price, 0)) / AVG(COALESCE(base_price, 0)) END AS price_ratio
FROM wl GROUP BY product, week
"""

TIME_SPLIT_SQL = f"""
WITH {_LINES_SQL},
numbered AS (SELECT product, week, row_number() OVER (PARTITION BY product ORDER BY week) - 11 AS pos,
                    GREATEST(count(*) OVER (PARTITION BY product) - 11, 0) AS n FROM wu)
SELECT product, week, CAST(pos AS INTEGER) AS pos, CAST(n AS INTEGER) AS n, pos <= floor(0.8 * n) AS is_train
FROM numbered WHERE pos >= 1 AND n >= 10
"""

ELIGIBLE_SERIES_SQL = f"""
WITH {_LINES_SQL},
c AS (SELECT product, COUNT(*) AS n_weeks FROM wu GROUP BY product)
SELECT product, n_weeks, GREATEST(n_weeks - 11, 0) AS n_complete, GREATEST(n_weeks - 11, 0) >= 10 AS eligible,
       CASE WHEN GREATEST(n_weeks - 11, 0) >= 10 THEN CAST(floor(0.8 * (n_weeks - 11)) AS BIGINT) ELSE 0 END AS n_train
FROM c
"""

NEXT_STEP_LAGS_SQL = f"""
WITH {_LINES_SQL},
complete AS (SELECT * FROM (SELECT product, week, units, row_number() OVER (PARTITION BY product ORDER BY week) AS rn FROM wu) WHERE rn >= 12),
back AS (SELECT product, units, row_number() OVER (PARTITION BY product ORDER BY week DESC) AS b FROM complete)
SELECT product,
       COALESCE(MAX(units) FILTER (WHERE b = 1), MAX(units) FILTER (WHERE b = 1)) AS next_lag_1,
       COALESCE(MAX(units) FILTER (WHERE b = 2), MAX(units) FILTER (WHERE b = 1)) AS next_lag_2,
       COALESCE(MAX(units) FILTER (WHERE b = 4), MAX(units) FILTER (WHERE b = 1)) AS next_lag_4,
       COALESCE(MAX(units) FILTER (WHERE b = 8), MAX(units) FILTER (WHERE b = 1)) AS next_lag_8
FROM back GROUP BY product
"""

FUTURE_CALENDAR_SQL = f"""
WITH {_LINES_SQL},
last AS (SELECT product, MAX(week) AS last_week FROM wu GROUP BY product),
tbl AS (SELECT MAX(week) AS hi FROM wu),
steps AS (SELECT CAST(s AS INTEGER) AS step FROM range(1, 13) t(s))
SELECT product, step,
       CAST(last_week + CAST(7 + ((7 - isodow(last_week + 7)) % 7) + 7 * (step - 1) AS INTEGER) AS DATE) AS sunday_week,
       CAST(hi + CAST(7 * step AS INTEGER) AS DATE) AS monday_week
FROM last, tbl, steps
"""

GAP_FILL_CALENDAR_SQL = f"""
WITH {_LINES_SQL},
b AS (SELECT MIN(week) AS lo, MAX(week) AS hi FROM wu),
cal AS (SELECT CAST(d AS DATE) AS week FROM b, generate_series(b.lo, b.hi, INTERVAL 7 DAY) t(d)),
p AS (SELECT DISTINCT product FROM wu)
SELECT p.product, cal.week, COALESCE(wu.units, 0.0) AS units
FROM p CROSS JOIN cal LEFT JOIN wu ON wu.product = p.product AND wu.week = cal.week
"""

SERIES_BOUNDS_SQL = f"""
WITH {_LINES_SQL}
SELECT product, MIN(week) AS first_week, MAX(week) AS last_week, MIN(units) AS min_units,
       MAX(units) AS max_units, COUNT(*) AS n_weeks
FROM wu GROUP BY ROLLUP (product)
"""

SORTED_SERIES_SQL = f"""
WITH {_LINES_SQL}
SELECT product, week, units FROM wu ORDER BY product, week
"""

LAST_N_WEEKS_SQL = f"""
WITH {_LINES_SQL},
b AS (SELECT MIN(week) AS lo, MAX(week) AS hi FROM wu),
cal AS (SELECT CAST(d AS DATE) AS week FROM b, generate_series(b.lo, b.hi, INTERVAL 7 DAY) t(d)),
p AS (SELECT DISTINCT product FROM wu),
g AS (SELECT p.product, cal.week, COALESCE(wu.units, 0.0) AS units
      FROM p CROSS JOIN cal LEFT JOIN wu ON wu.product = p.product AND wu.week = cal.week)
SELECT * FROM (SELECT product, week, units,
                      CAST(row_number() OVER (PARTITION BY product ORDER BY week DESC) AS INTEGER) AS pos FROM g)
WHERE pos <= 8
"""
