"""Period roll-ups, totals, comparisons, stacked results and accuracy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def horizon_unit(horizon: int) -> str | None:
    """The period a forecast horizon is reported in.

    Up to 12 weeks and above 52 stay weekly; 13 to 51 go by month; 52 by
    quarter.
    """
    if 13 <= horizon <= 51:
        return "month"
    if horizon == 52:
        return "quarter"
    return None


def period_start(horizon: int) -> Column:
    """First day of the period that a row's week is reported in."""
    unit = horizon_unit(horizon)
    return F.trunc("week", unit) if unit else F.col("week")


def rollup_by_horizon(df: DataFrame, horizon: int, keys: Sequence[str] = ("product",),
                      value: str = "adjusted_forecast") -> DataFrame:
    """Sum into the horizon's period and round up after summing.

    A week belongs wholly to the period of its own date. Sums are taken as
    decimals so that the ceiling does not depend on the order of addition, and
    rounded to 6 places so that three thirds of 20 make 20.
    """
    summed = F.sum(F.col(value).cast("decimal(38,18)"))
    return (df.groupBy(*keys, period_start(horizon).alias("period_start"))
            .agg(F.ceil(F.round(summed, 6)).cast("double").alias("value")))


def impact_summary(original: DataFrame, adjusted: DataFrame, keys: Sequence[str] = ("product",),
                   overall: bool = True) -> DataFrame:
    """Original and adjusted totals and the percentage change.

    ``(adjusted - original) / original * 100`` when the original total is
    positive, else 0. With `overall` a row with NULL keys covers everything
    (a rollup over the union of both tables, one aggregation).
    """
    u = (original.select(*keys, F.col("forecast").alias("_o"), F.lit(None).cast("double").alias("_a"))
         .unionByName(adjusted.select(*keys, F.lit(None).cast("double").alias("_o"),
                                      F.col("adjusted_forecast").alias("_a"))))
    aggs = [F.coalesce(F.sum("_o"), F.lit(0.0)).alias("original_total"),
            F.coalesce(F.sum("_a"), F.lit(0.0)).alias("adjusted_total")]
    if overall:
        g = u.rollup(*keys).agg(*aggs, F.grouping_id().alias("_g"))
        g = g.filter((F.col("_g") == 0) | (F.col("_g") == (1 << len(keys)) - 1)).drop("_g")
    else:
        g = u.groupBy(*keys).agg(*aggs)
    pct = F.when(F.col("original_total") > 0,
                 (F.col("adjusted_total") - F.col("original_total")) / F.col("original_total") * 100
                 ).otherwise(F.lit(0.0))
    return g.withColumn("pct_change", pct)


def safety_breakdown(adjusted: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Three totals: base forecast, safety stock and adjusted forecast."""
    totals = adjusted.groupBy(*by).agg(
        F.sum("forecast").alias("Base"), F.sum("safety_pct_adj").alias("Safety Stock"),
        F.sum("adjusted_forecast").alias("Adjusted"))
    return totals.unpivot(list(by), ["Base", "Safety Stock", "Adjusted"], "component", "total")


def compare_forecasts(original: DataFrame, adjusted: DataFrame, keys: Sequence[str] = ("product",)) -> DataFrame:
    """Original against adjusted forecast per series and week (full outer join).

    A missing side is 0. ``difference = adjusted - original`` and
    ``pct_change = (adjusted / original - 1) * 100``, both rounded half-even
    to whole numbers; the percentage is NULL on a zero original.
    """
    o = original.select(*keys, "week", F.col("forecast").alias("original"))
    a = adjusted.select(*keys, "week", F.col("adjusted_forecast").alias("adjusted"))
    j = o.join(a, [*keys, "week"], "full").fillna(0.0, subset=["original", "adjusted"])
    return j.select(*keys, "week", "original", "adjusted",
                    F.bround(F.col("adjusted") - F.col("original"), 0).alias("difference"),
                    F.bround((F.try_divide(F.col("adjusted"), F.col("original")) - 1) * 100, 0)
                    .alias("pct_change"))


def stack_results(*frames: DataFrame) -> DataFrame:
    """Append result tables by column name, keeping every row and tag."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def value_envelope(values: DataFrame, keys: Sequence[str] = ("product",), value: str = "value") -> DataFrame:
    """Whole-number range covering every value of each series.

    Floor of the least, ceiling of the greatest; equal bounds widen by one;
    a series without values gets (0, 1).
    """
    g = values.groupBy(*keys).agg(F.floor(F.min(value)).alias("lo"), F.ceil(F.max(value)).alias("hi"))
    lo = F.coalesce(F.col("lo"), F.lit(0)).cast("long")
    hi = F.coalesce(F.col("hi"), F.lit(1)).cast("long")
    return g.select(*keys, lo.alias("lo"), F.when(hi == lo, lo + 1).otherwise(hi).alias("hi"))


def accuracy(scored: DataFrame, by: Sequence[str] = (), actual: str = "actual",
             forecast: str = "forecast") -> DataFrame:
    """Row count and the error measures of one forecast column."""
    return scored.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), *error_measures(actual, forecast))


def error_measures(actual: str, forecast: str, prefix: str = "") -> list[Column]:
    """Aggregates for MAE, RMSE and MAPE (percent, over non-zero actuals; NULL if none)."""
    e = F.col(forecast) - F.col(actual)
    ape = F.when(F.col(actual) != 0, F.abs(e) / F.abs(F.col(actual)))
    return [F.avg(F.abs(e)).alias(f"{prefix}mae"), F.sqrt(F.avg(e * e)).alias(f"{prefix}rmse"),
            (F.avg(ape) * 100).alias(f"{prefix}mape")]


def forecast_wide(forecast: DataFrame, labels: Sequence[str], keys: Sequence[str] = ("product",),
                  value: str = "value", fmt: str = "dd-MM-yyyy") -> DataFrame:
    """One row per series and one column per week, headed by the date text.

    The labels are passed in (the planning weeks are known), so the pivot
    needs no extra pass to find them.
    """
    return (forecast.withColumn("_label", F.date_format("week", fmt))
            .groupBy(*keys).pivot("_label", list(labels)).agg(F.max(value)))


def dimension_values(df: DataFrame, cols: Sequence[str], unknown: str = "Unknown") -> DataFrame:
    """Sorted distinct values of each dimension, with their rank.

    All dimensions come from one scan: the columns are unpivoted and the
    distinct pairs are range-partitioned by (dimension, value), so each task
    holds one contiguous slice of the sorted values. Ranks are the position
    within the slice plus the number of the dimension's values in earlier
    slices (a small per-slice count table), so no task ever holds a whole
    dimension, however many distinct values it has.
    """
    from pyspark.sql import Window
    long = df.select(*[F.coalesce(F.col(c).cast("string"), F.lit(unknown)).alias(c) for c in cols]) \
        .unpivot([], list(cols), "dimension", "value").distinct()
    n = df.sparkSession.sparkContext.defaultParallelism
    sliced = long.repartitionByRange(n, "dimension", "value").withColumn("_slice", F.spark_partition_id())
    local = sliced.withColumn("_pos", F.row_number().over(
        Window.partitionBy("_slice", "dimension").orderBy("value")))
    counts = local.groupBy("_slice", "dimension").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("dimension").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (local.join(offsets.select("_slice", "dimension", "_off"), ["_slice", "dimension"])
            .select("dimension", "value", (F.col("_off") + F.col("_pos")).cast("int").alias("rank")))


# Descriptions of the known sales columns, in our own words.
COLUMN_DESCRIPTIONS = {
    "week": "Week of sale, as the Monday that starts it",
    "product": "Product code identifying a series",
    "category": "Product category",
    "manufacturer": "Maker of the product",
    "brand": "Brand name of the product",
    "subcategory": "Product subcategory",
    "size": "Product size or capacity as free text",
    "units": "Units sold that week; negative values are returns",
    "inventory": "Units on hand at the store",
}


def summarize_dataset(df: DataFrame, descriptions: dict[str, str] = COLUMN_DESCRIPTIONS) -> DataFrame:
    """Row and column counts and a description of each known column present.

    One aggregation counts the rows; the column list comes from the schema.
    """
    spark = df.sparkSession
    present = [(c, i + 1, descriptions[c.lower()]) for i, c in enumerate(df.columns)
               if c.lower() in descriptions]
    meta = spark.createDataFrame(present, "column_name string, position int, description string")
    n_rows = df.select(F.count(F.lit(1))).scalar()
    return meta.select(F.lower("column_name").alias("column_name"), "position",
                       n_rows.alias("n_rows"), F.lit(len(df.columns)).cast("int").alias("n_columns"),
                       "description")
