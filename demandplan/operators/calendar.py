"""Calendars: gap filling, future weeks, series bounds and recent rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandplan.functions.dates import (add_weeks, calendar_columns,
                                        first_sunday_on_or_after, week_sequence)

FORECAST_COLUMNS = ("price", "base_price", "inventory", "visits", "display",
                    "feature", "price_ratio")


def fill_calendar(weekly: DataFrame, keys: Sequence[str] = ("product",),
                  value: str = "units") -> DataFrame:
    """Every series gets each Monday between the table-wide first and last week.

    Gaps get 0. The bounds are one-row aggregates used as scalar subqueries,
    so the grid is generated by exploding a date sequence on each series row;
    no join against a calendar table is needed. Each series' own weeks are
    gathered as a map (one entry per observed week, so bounded by the
    calendar) and read back while exploding.
    """
    lo = weekly.select(F.min("week")).scalar()
    hi = weekly.select(F.max("week")).scalar()
    per_series = weekly.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("week", value))).alias("_m"))
    return (per_series
            .select(*keys, "_m", F.explode(week_sequence(lo, hi)).alias("week"))
            .select(*keys, "week",
                    F.coalesce(F.element_at("_m", F.col("week")), F.lit(0.0))
                    .cast("double").alias(value)))


def future_calendar(weekly: DataFrame, keys: Sequence[str] = ("product",),
                    horizon: int = 12) -> DataFrame:
    """Future weeks per series, on both anchors.

    ``sunday_week``: the step-th Sunday from the first Sunday on or after the
    series' last week + 7 days (where model forecasts fall).
    ``monday_week``: the table-wide last week + 7 * step days (where prompt
    forecasts fall).
    """
    table_last = weekly.select(F.max("week")).scalar()
    last = weekly.groupBy(*keys).agg(F.max("week").alias("_last"))
    start = first_sunday_on_or_after(F.date_add("_last", 7))
    return (last.select(*keys, F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"), "_last")
            .select(*keys, F.col("step").cast("int").alias("step"),
                    add_weeks(start, F.col("step") - 1).alias("sunday_week"),
                    add_weeks(table_last, F.col("step")).alias("monday_week")))


def future_features(weekly: DataFrame, keys: Sequence[str] = ("product",),
                    horizon: int = 12, carry: Sequence[str] = FORECAST_COLUMNS,
                    anchor: str | Column = "sunday") -> DataFrame:
    """Feature rows for future weeks.

    The series' last weekly row is copied to each future week; only the
    calendar fields are recomputed. The last row is picked with ``max_by`` in
    one aggregation per series. ``anchor="sunday"`` puts the weeks on the
    Sundays after the series' own last week (where model forecasts fall);
    ``anchor="monday"`` on the Mondays after the table-wide last week (the
    planning weeks shared by all series); a date column on the weeks after that
    date, one step each.
    """
    carry = [c for c in carry if c in weekly.columns]
    last = weekly.groupBy(*keys).agg(
        F.max("week").alias("_last"),
        F.max_by(F.struct(*carry), "week").alias("_row"))
    if isinstance(anchor, Column):
        week = add_weeks(anchor, F.col("step"))
    elif anchor == "monday":
        table_last = weekly.select(F.max("week")).scalar()
        week = add_weeks(table_last, F.col("step"))
    else:
        week = add_weeks(first_sunday_on_or_after(F.date_add("_last", 7)), F.col("step") - 1)
    out = last.select(*keys, F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
                      "_last", "_row")
    out = out.select(*keys, F.col("step").cast("int").alias("step"), week.alias("week"),
                     *[F.col(f"_row.{c}").alias(c) for c in carry])
    return out.withColumns(calendar_columns("week"))


def series_bounds(weekly: DataFrame, keys: Sequence[str] = ("product",),
                  value: str = "units", overall: bool = True) -> DataFrame:
    """First and last week, least and greatest value and week count per series.

    With ``overall`` a final row with NULL keys covers all series together
    (a grouping-set rollup, computed in the same aggregation).
    """
    aggs = [F.min("week").alias("first_week"), F.max("week").alias("last_week"),
            F.min(value).alias(f"min_{value}"), F.max(value).alias(f"max_{value}"),
            F.count(F.lit(1)).alias("n_weeks")]
    if not overall:
        return weekly.groupBy(*keys).agg(*aggs)
    out = weekly.rollup(*keys).agg(*aggs, F.grouping_id().alias("_g"))
    if len(keys) > 1:
        out = out.filter((F.col("_g") == 0) | (F.col("_g") == (1 << len(keys)) - 1))
    return out.drop("_g")


def last_n(df: DataFrame, keys: Sequence[str], n: int, order: str = "week",
           pos: str | None = "pos") -> DataFrame:
    """The latest n rows of each series, with their position from the end.

    Spark plans this as a per-partition group limit before the window, so
    only n rows per series and task travel.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    out = df.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") <= n)
    return out.withColumnRenamed("_pos", pos) if pos else out.drop("_pos")


def sort_series(df: DataFrame, keys: Sequence[str] = ("product",), order: str = "week") -> DataFrame:
    """Ascending by keys (as strings, binary order), then week."""
    return df.orderBy(*[F.col(k).cast("string") for k in keys], order)
