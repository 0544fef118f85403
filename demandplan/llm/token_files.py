"""Token ids of a corpus as Parquet files that can be read selectively.

Documents are range-partitioned by id, so every file holds a run of ids in
ascending order. Ids are a list column with dictionary encoding (under two
bytes a token); row groups and pages are kept small, and their indexes let a
filter on ``doc_id`` or a read of the counts alone skip the token pages.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandplan.llm.shipping import ship_package
from demandplan.llm.wordpieces import encoder

LAYOUT = {
    "compression": "zstd",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(4 << 20),
}


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole ``text``, append ``end_id`` and write (doc_id, shard, row, n_tokens, ids) to a new folder.

    Null and empty texts become the end id alone. Rows without a ``doc_id`` come first.
    """
    ship_package(documents.sparkSession)

    def encode(batches):
        shard, row = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [np.append(x, end_id).astype(np.int32) for x in encoder(tokenizer).encode_all(batch.column(1))]
            sizes = np.array([len(x) for x in ids], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(ids), shard), pa.int32()),
                 pa.array(np.arange(row, row + len(ids)), pa.int64()), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()),
                                          pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))],
                names=["doc_id", "shard", "row", "n_tokens", "ids"])
            row += len(ids)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, "doc_id long, shard int, row long, n_tokens long, ids array<int>")
     .write.options(**LAYOUT).parquet(path))


def token_starts(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, shard, row, start, n_tokens): where each document begins in the corpus, without reading any ids."""
    sizes = spark.read.parquet(path).select("doc_id", "shard", "row", "n_tokens")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    shards = sizes.groupBy("shard").agg(F.sum("n_tokens").alias("total")).select(
        "shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    return sizes.join(shards, "shard").select(
        "doc_id", "shard", "row", (F.col("first") + F.sum("n_tokens").over(within) - F.col("n_tokens")).alias("start"), "n_tokens")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """(shard, row, ids_crc32): checksum of each document's ids as little-endian unsigned 32-bit integers."""

    def check(batches):
        for batch in batches:
            sums = [zlib.crc32(x.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes()) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sums, pa.int64())],
                                             names=["shard", "row", "ids_crc32"])

    return spark.read.parquet(path).select("shard", "row", "ids").mapInArrow(check, "shard int, row long, ids_crc32 long")
