"""Weekly units and sales maintained from a stream of sales lines.

Lines are read with Structured Streaming in any order of arrival. A line
counts once per id. It is late, and ignored, when it arrives more than 28 days
after its week ended; that rule depends only on the line itself, so it is a
plain filter. Ids counted so far are the stream's state, kept in RocksDB on the
executors: a micro-batch looks up its own ids only, however long the stream has
run, and checkpoints just its changes. A batch writes weekly partial sums to a
new folder; of a batch that was run again after a stop one folder counts, so
nothing is lost or counted twice. Readers sum the partials.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandplan.functions.dates import monday
from demandplan.operators.diagnostics import LATE_AFTER_DAYS, is_late
from demandplan.streaming.state import VersionedTable, exists, list_dirs, new_run_id


def on_time_lines(lines: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Lines that count: week snapped to its Monday, late lines and those without a week removed."""
    snapped = lines.filter(F.col("week").isNotNull()).withColumn("week", monday("week"))
    return snapped.filter(~is_late("week", "loaded_at", late_after_days))


ID_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_weekly_sales(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream; partial weekly sums go to `out_dir`/partials.

    The state is cut into as many parts as the session has shuffle partitions
    when the stream first starts.
    """
    counted = on_time_lines(lines.select("line_id", "week", "product", "units", "sales", "loaded_at")).drop("loaded_at")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy("product", "week").agg(
            F.coalesce(F.sum("units"), F.lit(0.0)).alias("units"),
            F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"),
            F.count(F.lit(1)).alias("n_lines"))
        part.write.parquet(f"{out_dir}/partials/batch={batch_id}/{new_run_id()}")

    writer = counted.dropDuplicates(["line_id"]).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with(lines.sparkSession, ID_STATE, writer.start)


def start_with(spark: SparkSession, settings: dict[str, str], start: Callable[[], StreamingQuery]) -> StreamingQuery:
    """Start a stream under `settings`; the session's own settings are as before afterwards."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _partials(spark: SparkSession, out_dir: str, after: int) -> tuple[int, DataFrame | None]:
    """The newest finished batch, and the partial sums of those after `after`."""
    found = {}
    for name in list_dirs(spark, f"{out_dir}/partials"):
        batch = int(name.split("=")[1])
        runs = [r for r in list_dirs(spark, f"{out_dir}/partials/{name}") if exists(spark, f"{out_dir}/partials/{name}/{r}/_SUCCESS")
                ] if batch > after else []
        if runs:
            found[batch] = f"{out_dir}/partials/{name}/{runs[0]}"
    return max(found, default=after), spark.read.parquet(*found.values()) if found else None


def _sum_partials(df: DataFrame) -> DataFrame:
    return df.groupBy("product", "week").agg(
        F.sum("units").alias("units"), F.sum("sales").alias("sales"),
        F.sum("n_lines").cast("long").alias("n_lines"))


def _compacted(spark: SparkSession, out_dir: str):
    """The latest compacted table and the last batch it covers (or None, -1)."""
    table = VersionedTable(spark, f"{out_dir}/compacted")
    cur = table.current()
    if cur is None:
        return None, -1
    upto = cur.select(F.max("upto_batch")).first()[0]
    return cur.drop("upto_batch"), (-1 if upto is None else int(upto))


def compact_weekly_sales(spark: SparkSession, out_dir: str) -> int:
    """Fold the partial sums of finished batches into a new compacted version.

    Nothing is removed: the compacted table records the last batch it
    covers, and readers take later batches from their partial folders, so a
    long-running stream is read from one table plus a few recent batches.
    Returns the last batch covered.
    """
    cur, upto = _compacted(spark, out_dir)
    newest, parts = _partials(spark, out_dir, upto)
    if parts is None:
        return upto
    both = parts if cur is None else cur.unionByName(parts)
    VersionedTable(spark, f"{out_dir}/compacted").commit(
        _sum_partials(both).withColumn("upto_batch", F.lit(newest)))
    return newest


def read_weekly_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """The weekly table: the compacted sums plus the partial sums of later batches."""
    cur, upto = _compacted(spark, out_dir)
    tables = [df for df in (cur, _partials(spark, out_dir, upto)[1]) if df is not None]
    if not tables:
        return spark.createDataFrame([], "product string, week date, units double, sales double, n_lines long")
    return _sum_partials(reduce(DataFrame.unionByName, tables))
