"""Weekly aggregation and time-series features.

Every window here is partitioned by the series keys and ordered by week, and
runs on weekly rows (one per series and week), so a partition holds at most
one row per week of a series however many sales lines it had.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandplan.functions.dates import calendar_columns
from demandplan.operators.prepare import fill_numbers

DEFAULT_LAGS = (1, 2, 4, 8)
DEFAULT_WINDOWS = (4, 8, 12)
# Rows before the first complete one: the longest window needs 11 earlier rows.
WARMUP_ROWS = 11
MIN_COMPLETE_ROWS = 10
TRAIN_FRACTION = 0.8

SUMMED = ("units", "sales", "inventory", "visits")
AVERAGED = ("price", "base_price")
FLAGS = ("display", "feature")


def series_window(keys: Sequence[str], order: str = "week") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def weekly_aggregate(lines: DataFrame, keys: Sequence[str] = ("product",),
                     target: str = "units", fill: bool = True,
                     count_lines: bool = False) -> DataFrame:
    """One row per series and week.

    The target, inventory and visits are summed, both prices are unweighted
    means over lines, and the promotion flags are maxima. Only the columns
    present are aggregated. With ``fill`` missing numbers count as 0 first.
    Spark combines partial aggregates before the shuffle, so a product with a
    great many lines sends only one partial row per week and task.
    """
    present = set(lines.columns)
    numeric = [c for c in (target, *SUMMED, *AVERAGED, *FLAGS) if c in present]
    numeric = list(dict.fromkeys(numeric))
    src = fill_numbers(lines, numeric) if fill else lines
    aggs = []
    for c in dict.fromkeys((target, *SUMMED)):
        if c in present:
            aggs.append(F.sum(c).cast("double").alias(c))
    for c in AVERAGED:
        if c in present:
            aggs.append(F.avg(c).alias(c))
    for c in FLAGS:
        if c in present:
            aggs.append(F.max(c).cast("int").alias(c))
    if count_lines:
        aggs.append(F.count(F.lit(1)).alias("n_lines"))
    return src.groupBy(*keys, "week").agg(*aggs)


def weekly_units(lines: DataFrame, level: str | Sequence[str] = "product",
                 unknown: str | None = "Unknown") -> DataFrame:
    """Units per week at any dimension (or list of dimensions)."""
    levels = [level] if isinstance(level, str) else list(level)
    src = lines
    if unknown is not None:
        src = src.fillna(unknown, subset=levels)
    return (src.fillna(0, subset=["units"])
            .groupBy(*levels, "week").agg(F.sum("units").cast("double").alias("units")))


def add_lags(df: DataFrame, keys: Sequence[str], target: str = "units",
             lags: Sequence[int] = DEFAULT_LAGS, prefix: str | None = None) -> DataFrame:
    """The target k rows earlier in its series (NULL for the first k rows)."""
    w = series_window(keys)
    p = f"{target}_lag_" if prefix is None else prefix
    return df.select("*", *[F.lag(target, k).over(w).alias(f"{p}{k}") for k in lags])


def add_rolling_means(df: DataFrame, keys: Sequence[str], target: str = "units",
                      sizes: Sequence[int] = DEFAULT_WINDOWS, prefix: str | None = None,
                      include_current: bool = True) -> DataFrame:
    """Trailing mean over k rows, NULL until k values exist.

    With ``include_current=False`` the frame ends at the previous row, which
    keeps the target out of its own feature.
    """
    w = series_window(keys)
    p = f"{target}_rolling_" if prefix is None else prefix
    end = 0 if include_current else -1
    cols = []
    for k in sizes:
        frame = w.rowsBetween(end - k + 1, end)
        cols.append(F.when(F.count(F.col(target)).over(frame) == k,
                           F.avg(target).over(frame)).alias(f"{p}{k}"))
    return df.select("*", *cols)


def add_calendar(df: DataFrame, week: str = "week") -> DataFrame:
    """ISO week number, month and quarter of each row's week."""
    return df.withColumns(calendar_columns(week))


def price_ratio_column(price: str = "price", base: str = "base_price") -> Column:
    """Price over base price; 1 when the base is zero or missing."""
    return F.coalesce(F.try_divide(F.col(price), F.col(base)), F.lit(1.0))


def add_price_ratio(df: DataFrame) -> DataFrame:
    """Mean price over mean base price (1 for a zero or missing base)."""
    if "price" in df.columns and "base_price" in df.columns:
        return df.withColumn("price_ratio", price_ratio_column())
    return df


def forecast_features(weekly: DataFrame, keys: Sequence[str] = ("product",),
                      target: str = "units") -> DataFrame:
    """Lags, rolling means, calendar fields and price ratio on weekly rows."""
    out = add_lags(weekly, keys, target)
    out = add_rolling_means(out, keys, target)
    return add_price_ratio(add_calendar(out))


def number_rows(weekly: DataFrame, keys: Sequence[str], name: str = "rn") -> DataFrame:
    """Position of each weekly row within its series, from 1, gaps skipped."""
    return weekly.withColumn(name, F.row_number().over(series_window(keys)))


def split_rows(weekly: DataFrame, keys: Sequence[str] = ("product",),
               warmup: int = WARMUP_ROWS, min_rows: int = MIN_COMPLETE_ROWS,
               fraction: float = TRAIN_FRACTION, keep_ineligible: bool = False) -> DataFrame:
    """Complete rows with their position, count and training flag.

    Rows after the first `warmup` of each series are complete. A series needs
    `min_rows` of them to be eligible. The first ``floor(fraction * n)``
    complete rows train and the rest validate. Adds ``pos``, ``n``,
    ``eligible`` and ``is_train``.
    """
    w = series_window(keys)
    whole = Window.partitionBy(*keys)
    out = (weekly
           .withColumn("pos", (F.row_number().over(w) - warmup).cast("int"))
           .withColumn("n", F.greatest(F.count(F.lit(1)).over(whole) - warmup, F.lit(0)).cast("int"))
           .filter(F.col("pos") >= 1)
           .withColumn("eligible", F.col("n") >= min_rows)
           .withColumn("is_train", F.col("pos") <= F.floor(F.col("n") * F.lit(fraction))))
    if not keep_ineligible:
        out = out.filter("eligible")
    return out


def eligible_series(weekly: DataFrame, keys: Sequence[str] = ("product",),
                    warmup: int = WARMUP_ROWS, min_rows: int = MIN_COMPLETE_ROWS,
                    fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Per series: weeks seen, complete rows, eligibility and training rows."""
    n_complete = F.greatest(F.col("n_weeks") - warmup, F.lit(0))
    return (weekly.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_weeks"))
            .withColumn("n_complete", n_complete.cast("long"))
            .withColumn("eligible", F.col("n_complete") >= min_rows)
            .withColumn("n_train", F.when(F.col("eligible"),
                                          F.floor(F.col("n_complete") * F.lit(fraction)))
                        .otherwise(F.lit(0)).cast("long")))


def next_step_lags(weekly: DataFrame, keys: Sequence[str] = ("product",),
                   target: str = "units", lags: Sequence[int] = DEFAULT_LAGS,
                   warmup: int = WARMUP_ROWS) -> DataFrame:
    """Lags for the first future week: the k-th complete value from the end.

    A series with fewer than k complete rows repeats its last one. The
    values are read from the end of each series with a descending row number,
    so only the last max(lags) rows of a series are kept.
    """
    w = series_window(keys)
    back = Window.partitionBy(*keys).orderBy(F.col("week").desc())
    kmax = max(lags)
    tail = (weekly.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") > warmup)
            .withColumn("_back", F.row_number().over(back))
            .filter(F.col("_back") <= kmax))
    picks = [F.coalesce(F.max(F.when(F.col("_back") == k, F.col(target))),
                        F.max(F.when(F.col("_back") == 1, F.col(target)))).alias(f"next_lag_{k}")
             for k in lags]
    return tail.groupBy(*keys).agg(*picks)


def standardize(df: DataFrame, cols: Sequence[str], train_flag: str = "is_train",
                prefix: str = "z_") -> DataFrame:
    """(x - mean) / population sd, both taken from training rows only.

    A column whose sd is 0 (or undefined) is divided by 1. The statistics are
    one row computed by a partial aggregation and attached as a scalar
    subquery, so no join is needed.
    """
    train = df.filter(F.col(train_flag))
    stats = train.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c in cols])
    out = df
    for c in cols:
        m = stats.select(F.col(f"m_{c}")).scalar()
        s = stats.select(F.col(f"s_{c}")).scalar()
        sd = F.when(s.isNull() | (s == 0), F.lit(1.0)).otherwise(s)
        out = out.withColumn(f"{prefix}{c}", (F.col(c) - m) / sd)
    return out
