"""Replenishment settings, lead-time shifts and safety stock."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandplan.functions.dates import add_weeks, week_sequence

# Fallbacks for missing replenishment parameters.
SETTING_DEFAULTS = {"lead_time_weeks": 0, "safety_pct": 0.0, "safety_qty": 0.0,
                    "opening_stock": 5.0}
SETTING_COLUMNS = ("lead_time_weeks", "safety_pct", "safety_qty", "opening_stock")


def current_settings(settings: DataFrame, keys: Sequence[str] = ("product",),
                     version: str = "updated_at", fill: bool = True) -> DataFrame:
    """The latest version of each product's settings, nulls filled.

    ``max_by`` over a struct keeps the whole latest row in one partial
    aggregation per product (versions with the same time are copies).
    """
    cols = [c for c in SETTING_COLUMNS if c in settings.columns]
    latest = (settings.groupBy(*keys)
              .agg(F.max_by(F.struct(*cols, version), version).alias("_v"))
              .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in (*cols, version)]))
    return fill_settings(latest) if fill else latest


def earliest_settings(settings: DataFrame, keys: Sequence[str] = ("product",),
                      version: str = "updated_at") -> DataFrame:
    """The first version of each product's settings, nulls filled."""
    cols = [c for c in SETTING_COLUMNS if c in settings.columns]
    first = (settings.groupBy(*keys)
             .agg(F.min_by(F.struct(*cols, version), version).alias("_v"))
             .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in (*cols, version)]))
    return fill_settings(first)


def fill_settings(df: DataFrame) -> DataFrame:
    """Replace missing settings with their defaults."""
    fills = {c: v for c, v in SETTING_DEFAULTS.items() if c in df.columns}
    out = df.fillna(fills)
    if "lead_time_weeks" in out.columns:
        out = out.withColumn("lead_time_weeks", F.col("lead_time_weeks").cast("int"))
    return out


def with_settings(df: DataFrame, settings: DataFrame | None,
                  keys: Sequence[str] = ("product",)) -> DataFrame:
    """Attach each series' settings; series without settings get the defaults.

    ``settings`` must hold one row per series (see `current_settings`). The
    join is keyed by the series keys; adaptive execution turns it into a
    broadcast join when the settings turn out small at run time.
    """
    if settings is None:
        out = df
        for c, v in SETTING_DEFAULTS.items():
            out = out.withColumn(c, F.lit(v))
        return fill_settings(out)
    cols = [c for c in SETTING_COLUMNS if c in settings.columns]
    return fill_settings(df.join(settings.select(*keys, *cols), list(keys), "left"))


def stand_in_forecast(weekly: DataFrame, start: dt.date, keys: Sequence[str] = ("product",),
                      horizon: int = 12, window: int = 4, value: str = "units",
                      name: str = "forecast") -> DataFrame:
    """A simple baseline forecast: the mean of each series' last `window` weekly values.

    It is repeated on `horizon` weeks from `start` (a Monday). It stands in for
    a model forecast wherever the planning steps only need some forecast, and
    serves as a naive benchmark.
    """
    back = Window.partitionBy(*keys).orderBy(F.col("week").desc())
    level = (weekly.withColumn("_b", F.row_number().over(back))
             .filter(F.col("_b") <= window)
             .groupBy(*keys).agg(F.avg(value).alias(name)))
    first = F.lit(start).cast("date")
    weeks = week_sequence(first, add_weeks(first, horizon - 1))
    return level.select(*keys, F.explode(weeks).alias("week"), name)


def shift_lead_time(forecast: DataFrame, lead_time: Column | int | str = "lead_time_weeks",
                    week: str = "week", keep_original: str | None = None) -> DataFrame:
    """Move forecast weeks later by the lead time (negative counts as 0)."""
    lt = F.col(lead_time) if isinstance(lead_time, str) else (
        lead_time if isinstance(lead_time, Column) else F.lit(lead_time))
    out = forecast
    if keep_original:
        out = out.withColumn(keep_original, F.col(week))
    return out.withColumn(week, add_weeks(F.col(week), F.greatest(lt, F.lit(0))))


def add_safety_stock(forecast: DataFrame, pct: Column | float | str = "safety_pct",
                     qty: Column | float | str | None = None, value: str = "forecast",
                     tag: str | None = "Adjusted") -> DataFrame:
    """Safety stock as a percentage of the forecast, plus an optional fixed buffer.

    ``safety_pct_adj = forecast * pct / 100``; with `qty` the buffer is
    ``total_buffer = forecast * pct / 100 + qty``. ``adjusted_forecast`` is
    the forecast plus the buffer, floored at 0.
    """
    def as_col(x):
        if isinstance(x, Column):
            return x
        return F.col(x) if isinstance(x, str) else F.lit(float(x))

    pct_part = F.col(value) * as_col(pct) / 100.0
    if qty is None:
        return (forecast.withColumn("safety_pct_adj", pct_part)
                .withColumn("adjusted_forecast",
                            F.greatest(F.lit(0.0), F.col(value) + F.col("safety_pct_adj")))
                .withColumns({"type": F.lit(tag)} if tag else {}))
    return (forecast.withColumn("total_buffer", pct_part + as_col(qty))
            .withColumn("adjusted_forecast",
                        F.greatest(F.lit(0.0), F.col(value) + F.col("total_buffer"))))


def forecast_detail(adjusted: DataFrame, keys: Sequence[str] = ("product",)) -> DataFrame:
    """Report rows: week text, keys, lead time, base, safety and final values.

    Each figure is rounded half-even on its own, so they may not add up.
    """
    return adjusted.select(
        F.date_format("week", "yyyy-MM-dd").alias("week_text"), *keys,
        F.col("lead_time_weeks").cast("int").alias("lead_time_weeks"),
        F.bround("forecast", 0).alias("base"),
        F.bround("safety_pct_adj", 0).alias("safety"),
        F.bround("adjusted_forecast", 0).alias("final"))


def order_plan(series: DataFrame, start: dt.date, horizon: int = 12, service: float = 1.65) -> DataFrame:
    """Weekly orders that keep each series' stock above its lead time's demand and a safety stock.

    `series` has one row per series with ``demand`` (per week), ``sd`` (of weekly
    demand), ``lead_time_weeks`` and ``opening`` (stock); other columns are kept.
    Every week orders up to demand * (L + 1) + `service` * sd * sqrt(L), in whole
    units and counting what is under way; an order arrives L weeks later. Adds
    ``week``, ``ordered``, ``received`` and ``closing_stock``.
    """
    lead = F.greatest("lead_time_weeks", F.lit(0))
    target = F.col("demand") * (lead + 1) + service * F.col("sd") * F.sqrt(F.greatest(lead, F.lit(1)))
    none = F.array().cast("array<double>")

    def next_week(so_far, _):
        # Stock and open orders together fall by the demand and rise by each order, whenever it arrives.
        ordered = F.greatest(F.ceil(target - so_far.position - 1e-6).cast("double"), F.lit(0.0))
        return F.struct((so_far.position + ordered - F.col("demand")).alias("position"),
                        F.concat(so_far.orders, F.array(ordered)).alias("orders"))

    orders = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), F.struct(F.col("opening").cast("double").alias("position"), none.alias("orders")),
                         next_week, lambda end: end.orders)
    arrived = F.greatest(F.col("_k") + 1 - lead, F.lit(0)).cast("int")  # orders that have arrived by the end of the week
    return (series.withColumn("_orders", orders)
            .select("*", F.posexplode("_orders").alias("_k", "ordered"))
            .withColumns({
                "week": add_weeks(F.lit(start), F.col("_k")),
                "received": F.when(arrived > 0, F.get("_orders", arrived - 1)).otherwise(0.0),
                "closing_stock": F.col("opening") - F.col("demand") * (F.col("_k") + 1) + F.aggregate(
                    F.slice("_orders", F.lit(1), arrived), F.lit(0.0), lambda a, b: a + b)})
            .drop("_orders", "_k"))
