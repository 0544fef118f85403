"""Committed folders: write output first, then a commit record.

Readers only see output whose commit record exists, so a run that stops
half-way leaves nothing visible and is simply redone.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of `path` (none if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def new_run_id() -> str:
    return uuid.uuid4().hex


class VersionedTable:
    """A table kept as numbered full versions; the highest committed one is current.

    ``commit`` writes a complete new version; a version counts once Spark's
    job commit has marked it successful. Used for upsert-style tables whose
    every version is the merge of the previous one with new rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        out = []
        for name in list_dirs(self.spark, self.path):
            if name.startswith("v=") and exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
        return sorted(out)

    def current(self) -> DataFrame | None:
        vs = self.versions()
        if not vs:
            return None
        return self.spark.read.parquet(f"{self.path}/v={vs[-1]:08d}")

    def commit(self, df: DataFrame) -> DataFrame:
        vs = self.versions()
        nxt = (vs[-1] + 1) if vs else 1
        target = f"{self.path}/v={nxt:08d}"
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.parquet(target)


class BucketedTable:
    """An upsert table cut into buckets by key, so that a merge writes only the buckets it touches.

    Each merge writes the touched buckets to a new folder and then a new
    manifest, which names the folder of every bucket. The newest manifest is
    current; a merge that stops before it leaves the table as it was. Files are
    never changed or removed. The number of buckets is fixed when the table is
    first written; choose it so that a bucket is one task's work. One merge at a
    time may run: a second one that began with the same version fails.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int = 64):
        self.spark, self.path, self.keys, self.buckets = spark, path.rstrip("/"), list(keys), buckets

    def _versions(self) -> list[str]:
        return [n for n in list_dirs(self.spark, f"{self.path}/manifest") if exists(self.spark, f"{self.path}/manifest/{n}/_SUCCESS")]

    def _manifest(self) -> tuple[int, int, T.StructType | None, dict[int, str]]:
        """The version, the number of buckets, the rows' schema and the folder of each bucket."""
        names = self._versions()
        if not names:
            return 0, self.buckets, None, {}
        rows = self.spark.read.parquet(f"{self.path}/manifest/{names[-1]}").collect()  # a row per bucket
        return (int(names[-1][2:]), rows[0].buckets, T.StructType.fromJson(json.loads(rows[0].schema)),
                {r.bucket: r.run for r in rows if r.bucket is not None})

    def _read(self, schema: T.StructType, runs: dict[int, str]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/data/{run}/bucket={k}" for k, run in sorted(runs.items())])

    def current(self) -> DataFrame | None:
        """The whole table, or None before the first merge."""
        _, _, schema, runs = self._manifest()
        return None if schema is None else self._read(schema, runs)

    def _places(self, rows: DataFrame, buckets: int) -> tuple[Column, list[int]]:
        """The bucket of a row, and the buckets of `rows`: at most one entry per bucket."""
        place = F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int")
        return place, [r[0] for r in rows.select(place).distinct().collect()]

    def near(self, rows: DataFrame) -> DataFrame:
        """The stored rows of the buckets that `rows` belong to."""
        _, buckets, schema, runs = self._manifest()
        return self._read(schema, {k: runs[k] for k in self._places(rows, buckets)[1] if k in runs})

    def merge(self, new: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Put `new` rows together with the stored rows of their buckets through `combine`; returns the whole table.

        `combine` gets the rows of both and returns rows of the same columns, without repeats.
        """
        version, buckets, schema, runs = self._manifest()
        place, touched = self._places(new, buckets)
        if schema is not None:
            new = self._read(schema, {k: runs[k] for k in touched if k in runs}).unionByName(new)
        merged = combine(new)
        run = new_run_id()
        if touched:
            (merged.withColumn("bucket", place).hint("rebalance", "bucket")
             .write.partitionBy("bucket").parquet(f"{self.path}/data/{run}"))
        # A touched bucket without a folder has lost its last row.
        runs = ({k: r for k, r in runs.items() if k not in touched}
                | {k: run for k in touched if exists(self.spark, f"{self.path}/data/{run}/bucket={k}")})
        rows = [(k, r, buckets, merged.schema.json()) for k, r in [*runs.items(), (None, None)]]
        (self.spark.createDataFrame(rows, "bucket int, run string, buckets int, schema string").coalesce(1)
         .write.parquet(f"{self.path}/manifest/v={version + 1:08d}"))
        return self._read(merged.schema, runs)
