"""Upsert jobs: current overrides, current settings and the reply cache.

Each keeps its table in buckets (see `state.BucketedTable`); a merge combines
new rows with the stored rows of their buckets by key. The combining rule
(highest sequence, latest time) is associative and commutative, so merging in
any batches, in any order, or twice gives the same table as one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandplan.operators.inventory import latest_overrides, normalize_overrides
from demandplan.operators.supply import SETTING_COLUMNS, fill_settings
from demandplan.streaming.state import BucketedTable



def overrides_table(spark: SparkSession, path: str, buckets: int = 64) -> BucketedTable:
    """The table of current planner edits, one row per product, week and value type."""
    return BucketedTable(spark, path, ("product", "week", "value_type"), buckets)


def settings_table(spark: SparkSession, path: str, buckets: int = 64) -> BucketedTable:
    """The table of current replenishment settings, one row per product."""
    return BucketedTable(spark, path, ("product",), buckets)


def merge_overrides(table: BucketedTable, edits: DataFrame) -> DataFrame:
    """Upsert raw planner edits into the current-overrides table.

    Edits are normalized (value type Unit or Inventory, trimmed product,
    blank meaning all products), then for each product, week and type the
    edit with the highest ``seq`` wins.
    """
    def latest(df):
        return latest_overrides(df, ["product"], extra=["planner"]).select("product", "week", "value_type", "new_value", "seq", "planner")

    return table.merge(latest(normalize_overrides(edits)), latest)


def merge_settings(table: BucketedTable, versions: DataFrame) -> DataFrame:
    """Upsert settings versions; the latest ``updated_at`` per product is kept raw."""
    cols = [c for c in SETTING_COLUMNS if c in versions.columns]

    def latest(df):
        return (df.groupBy("product").agg(F.max_by(F.struct(*cols, "updated_at"), "updated_at").alias("_v"))
                .select("product", *[F.col(f"_v.{c}").alias(c) for c in (*cols, "updated_at")]))

    return table.merge(latest(versions.select("product", *cols, "updated_at")), latest)


def current_settings_table(table: BucketedTable) -> DataFrame:
    """The current settings with missing values filled by their defaults."""
    return fill_settings(table.current())


class ReplyCache:
    """One stored reply per model and prompt, and which replies were merged."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.replies = BucketedTable(spark, f"{path}/cache", ("model", "prompt"), buckets)
        self.seen = BucketedTable(spark, f"{path}/seen", ("model", "prompt"), buckets)

    def merge(self, replies: DataFrame) -> DataFrame:
        """Upsert stored replies; returns the cache.

        The newest reply (ties to the higher id) wins. ``n_replies`` counts the
        distinct reply ids stored under the key. It is taken from the ids merged
        so far, which are committed first, so a batch merged again, also after a
        stop between the two commits, is not counted twice.
        """
        cols = ["reply_id", "product", "response", "created_at"]
        given = replies.select("model", "prompt", *cols).dropDuplicates(["reply_id"])
        self.seen.merge(given.select("model", "prompt", "reply_id"), lambda df: df.distinct())
        counts = self.seen.near(given).groupBy("model", "prompt").agg(F.count(F.lit(1)).alias("n_replies"))

        def newest(df):
            best = df.groupBy("model", "prompt").agg(F.max_by(F.struct(*cols), F.struct("created_at", "reply_id")).alias("_r"))
            return best.join(counts, ["model", "prompt"]).select(
                "model", "prompt", *[F.col(f"_r.{c}").alias(c) for c in cols], "n_replies")

        return self.replies.merge(given.withColumn("n_replies", F.lit(0).cast("long")), newest)
