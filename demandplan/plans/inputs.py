"""Shared inputs of the jobs: cleaned lines, weekly series, settings, baselines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from demandplan.operators import calendar, features, prepare, supply
from demandplan.sources import tables

# First planning week of the data set: the Monday after the last week of
# history. Planning horizons count from here.
PLANNING_START = dt.date(2024, 12, 30)
HORIZON = 12
# Origin of the trend regressor: the first Monday of the history.
HISTORY_ORIGIN = dt.date(2021, 1, 4)

SALES_COLUMNS = ("line_id", "week", "product", "store", "units", "sales", "price", "base_price",
                 "inventory", "visits", "display", "feature")
# What weekly rows hold unless a job asks for less.
VALUE_COLUMNS = ("units", "price", "base_price", "inventory", "visits", "display", "feature")


def sales_lines(spark: SparkSession, data_dir: str, columns=SALES_COLUMNS) -> DataFrame:
    """Sales lines counted once per id, week moved to its Monday, null weeks dropped.

    Only the named columns are read; Parquet scans prune the rest.
    """
    raw = tables.read_table(spark, data_dir, tables.SALES).select(*columns)
    return prepare.clean_lines(raw)


def weekly(spark: SparkSession, data_dir: str, keys=("product",), count_lines: bool = False,
           values=VALUE_COLUMNS) -> DataFrame:
    """Weekly rows per series (sums, means and flag maxima; nulls as 0) of the named values."""
    cols = tuple(dict.fromkeys(("line_id", "week", *values, *keys)))
    return features.weekly_aggregate(sales_lines(spark, data_dir, cols), keys,
                                     count_lines=count_lines)


def weekly_units(spark: SparkSession, data_dir: str, keys=("product",)) -> DataFrame:
    """Weekly unit totals per series."""
    lines = sales_lines(spark, data_dir, ("line_id", "week", "units", *keys))
    return features.weekly_units(lines, list(keys), unknown=None)


def dense_units(spark: SparkSession, data_dir: str, keys=("product",)) -> DataFrame:
    """Gap-filled weekly units: every Monday of the table's range, 0 in gaps."""
    return calendar.fill_calendar(weekly_units(spark, data_dir, keys), keys)


def settings(spark: SparkSession, data_dir: str, which: str = "latest") -> DataFrame:
    """Current (or first) replenishment settings per product, defaults filled."""
    raw = tables.read_table(spark, data_dir, tables.SUPPLY_SETTINGS)
    if which == "earliest":
        return supply.earliest_settings(raw)
    return supply.current_settings(raw)


def baseline_forecast(spark: SparkSession, data_dir: str, start: dt.date = PLANNING_START,
                      horizon: int = HORIZON) -> DataFrame:
    """The baseline forecast: mean of each product's last 4 weekly unit totals."""
    return supply.stand_in_forecast(weekly_units(spark, data_dir), start, horizon=horizon)


def adjusted_forecast(spark: SparkSession, data_dir: str, which: str = "latest",
                      start: dt.date = PLANNING_START, qty: bool = False) -> DataFrame:
    """Baseline forecast shifted by lead time with safety stock added."""
    f = supply.with_settings(baseline_forecast(spark, data_dir, start),
                             settings(spark, data_dir, which))
    f = supply.shift_lead_time(f, "lead_time_weeks")
    return supply.add_safety_stock(f, "safety_pct", "safety_qty" if qty else None)


def overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The planner edit log in canonical form."""
    from demandplan.operators.inventory import normalize_overrides
    return normalize_overrides(tables.read_table(spark, data_dir, tables.PLAN_OVERRIDES))
