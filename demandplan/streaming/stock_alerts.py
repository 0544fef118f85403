"""A live table of stores whose stock of a product won't last until an order could arrive.

Sales lines are read with Structured Streaming and count once per id, in any
order of arrival. Of each store's product only the weeks that still matter are
kept: the latest four, and the latest with a recorded inventory. Weeks are only
ever added, so one that has dropped out never matters again, and what is kept
doesn't grow with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandplan.functions.dates import monday
from demandplan.operators import supply
from demandplan.streaming.state import BucketedTable
from demandplan.streaming.weekly_sales import ID_STATE, start_with

PAIR = ("store", "product")
RECENT_WEEKS = 4


def _relevant_weeks(weeks: DataFrame) -> DataFrame:
    """Weekly sums of lines and earlier sums together, without the weeks that can't matter any more."""
    pair = Window.partitionBy(*PAIR)
    summed = weeks.groupBy(*PAIR, "week").agg(F.sum("units").alias("units"), F.sum("inventory").alias("inventory"), F.max("batch").alias("batch"))
    return (summed.withColumn("back", F.row_number().over(pair.orderBy(F.col("week").desc())))
            .withColumn("stocked", F.max(F.when(F.col("inventory").isNotNull(), F.col("week"))).over(pair))
            .filter((F.col("back") <= RECENT_WEEKS) | (F.col("week") == F.col("stocked"))).drop("back", "stocked"))


def stock_levels(weeks: DataFrame, settings: DataFrame) -> DataFrame:
    """Per store and product the latest recorded stock and the units needed over the lead time, at least a week's."""
    back = F.row_number().over(Window.partitionBy(*PAIR).orderBy(F.col("week").desc()))
    stocked = F.when(F.col("inventory").isNotNull(), F.col("week"))
    levels = weeks.withColumn("back", back).groupBy(*PAIR).agg(
        F.max(stocked).alias("stock_week"), F.max_by("inventory", stocked).alias("stock"),
        F.avg(F.when(F.col("back") <= RECENT_WEEKS, F.col("units"))).alias("level"), F.max("batch").alias("batch"))
    need = F.col("level") * F.greatest("lead_time_weeks", F.lit(1))
    return supply.with_settings(levels, settings).select(*PAIR, "stock_week", "stock", need.alias("need"), "batch")


def alerts_table(spark: SparkSession, out_dir: str, buckets: int = 64) -> BucketedTable:
    """The open alerts: store, product, stock_week, stock and need."""
    return BucketedTable(spark, f"{out_dir}/alerts", PAIR, buckets)


def start_stock_alerts(lines: DataFrame, settings: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                       buckets: int = 64) -> StreamingQuery:
    """Start the stream; the open alerts are kept in `alerts_table` of `out_dir`.

    `settings` has one row per product (see `supply.current_settings`). A pair is
    judged again whenever it has new lines, with the settings of that time. A
    batch that runs again after a stop finds its sums already kept and only
    judges its pairs again, so nothing is lost or counted twice.
    """
    spark = lines.sparkSession
    kept, alerts = BucketedTable(spark, f"{out_dir}/weeks", PAIR, buckets), alerts_table(spark, out_dir, buckets)
    counted = (lines.select("line_id", "week", *PAIR, "units", "inventory").filter("week is not null")
               .withColumn("week", monday("week")).dropDuplicates(["line_id"]))

    def update(batch: DataFrame, batch_id: int) -> None:
        weeks = kept.current()
        if weeks is None or weeks.filter(F.col("batch") >= batch_id).isEmpty():
            new = batch.fillna(0, ["units"]).groupBy(*PAIR, "week").agg(F.sum("units").alias("units"), F.sum("inventory").alias("inventory"))
            new = new.withColumn("batch", F.lit(batch_id).cast("long")).persist()  # a merge reads it twice
            weeks = kept.merge(new, _relevant_weeks)
            new.unpersist()
        changed = weeks.filter(F.col("batch") == batch_id).select(*PAIR).distinct()
        judged = stock_levels(weeks.join(changed, list(PAIR), "left_semi"), settings)

        def still_open(rows: DataFrame) -> DataFrame:
            latest = rows.groupBy(*PAIR).agg(F.max_by(F.struct("stock_week", "stock", "need", "batch"), "batch").alias("now"))
            return latest.select(*PAIR, "now.*").filter("stock < need")

        alerts.merge(judged, still_open)

    writer = counted.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with(spark, ID_STATE, writer.start)
