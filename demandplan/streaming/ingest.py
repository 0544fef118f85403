"""Incremental upload ingest that resumes after a stop.

Each run takes the uploads not yet recorded as done, writes their sales
rows, rejections and quarantined lines into folders named by the run, and
only then records the run's uploads as done. Readers join the outputs with
the done record, so output of a run that stopped before its record is
ignored, and its uploads are processed again by the next run. An upload
recorded as done is never written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandplan.sources.uploads import ingest_uploads
from demandplan.streaming.state import exists, new_run_id

TABLES = ("sales", "rejected", "quarantine")


class UploadIngest:
    """Restartable ingest of CSV uploads into `state_dir`."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.dir = state_dir.rstrip("/")

    def done(self) -> DataFrame | None:
        """The record of finished uploads (upload_id, run)."""
        path = f"{self.dir}/done"
        if not exists(self.spark, path):
            return None
        return self.spark.read.parquet(path)

    def pending(self, lines: DataFrame) -> DataFrame:
        done = self.done()
        if done is None:
            return lines
        return lines.join(done.select("upload_id"), ["upload_id"], "left_anti")

    def write_outputs(self, lines: DataFrame, run: str) -> list:
        """Write a run's three tables; returns the ids of the uploads it covered."""
        parts = ingest_uploads(lines)
        for name in TABLES:
            parts[name].write.mode("overwrite").parquet(f"{self.dir}/{name}/run={run}")
        return run

    def record(self, lines: DataFrame, run: str) -> None:
        """Mark the run's uploads done (after their output is written)."""
        ids = lines.select("upload_id").distinct().withColumn("run", F.lit(run))
        ids.write.mode("append").parquet(f"{self.dir}/done")

    def run(self, lines: DataFrame) -> int:
        """Process the uploads in `lines` that are not done yet; returns their count.

        The pending set is written to the run's own folder first, so the
        outputs and the record describe exactly the same uploads even if the
        input changes while the run is going.
        """
        run = new_run_id()
        staged_path = f"{self.dir}/staging/run={run}"
        self.pending(lines).write.mode("overwrite").parquet(staged_path)
        staged = self.spark.read.parquet(staged_path)
        n = staged.select("upload_id").distinct().count()
        if n == 0:
            return 0
        self.write_outputs(staged, run)
        self.record(staged, run)
        return n

    def table(self, name: str = "sales") -> DataFrame:
        """A committed output table: rows of runs that recorded their uploads."""
        path = f"{self.dir}/{name}"
        done = self.done()
        if done is None or not exists(self.spark, path):
            schema = {"sales": "upload_id bigint, line_no int, week date, product string, units double, sales double",
                      "rejected": "upload_id bigint, missing array<string>",
                      "quarantine": "upload_id bigint, line_no int, line string, reason string"}[name]
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.parquet(path)
        runs = done.select("run", "upload_id").distinct()
        return rows.join(runs, ["run", "upload_id"], "left_semi").drop("run")
