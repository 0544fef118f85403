"""Session settings and shared-storage helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit the planning jobs: adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time, and splits skewed join
# partitions (one product can hold a large share of all sales lines).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "demandplan", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the planning defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    Jobs write restartable state and lineage-cutting tables below it. It is
    read from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    callers that run without one must set it first.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = path.get() if path.isDefined() else None
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write an expensive intermediate to the shared checkpoint folder.

    Later steps read it back instead of recomputing its lineage (table scans
    and model fits included), and a lost executor does not send them back.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def compute_partitions(spark: SparkSession) -> int:
    """Partitions for CPU-heavy per-series stages (model fits in Python).

    Eight tasks per core, so that the last wave of tasks is short however
    unevenly series hash; plus one so that it never equals the shuffle
    partition count: with an equal count the planner would drop the
    repartition as redundant and adaptive execution would then coalesce the
    (few bytes per series) shuffle into a handful of tasks.
    """
    cores = spark.sparkContext.defaultParallelism
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n = 8 * cores + 1
    return n + 1 if n == shuffle else n
