"""Repeated lines of a corpus: only the first document with a line keeps it.

Hashes of lines are dealt out in ranges, ordered by document and place within a
hash, so one pass over a range meets the first document of every line first.
Ranges also divide a single line that very many documents share. What comes
back is a compressed bitmap of the kept lines per document, not text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandplan.llm.shipping import ship_package
from demandplan.session import fresh_dir

LEAST_LENGTH = 10
_SPACE = b" \t\n\x0b\x0c\r"
_ORDER = ["high", "low", "unnamed", "owner", "text_id", "line"]


def text_id() -> Column:
    """Tells apart the texts of rows that share a ``doc_id``."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def line_key(line: bytes) -> bytes | None:
    """The UTF-8 line without outer white space, A-Z in lower case; None if it is shorter than 10 characters."""
    key = line.strip(_SPACE).lower()
    if len(key) < 4 * LEAST_LENGTH and (len(key) if key.isascii() else len(key.decode())) < LEAST_LENGTH:
        return None
    return key


def _hashed_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, places, hashes, ends = [], [], [], [0]
        for text in batch.column(2):
            lines = text.as_py().split(b"\n")
            for k, line in enumerate(lines):
                key = line_key(line)
                if key is not None:
                    places.append(k)
                    hashes.append(hashlib.blake2b(key, digest_size=16).digest())
            counts.append(len(lines))
            ends.append(len(places))
        halves = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
        lines = pa.StructArray.from_arrays(
            [pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(places, pa.int32())], names=["high", "low", "line"])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lines)],
            names=["doc_id", "text_id", "n_lines", "lines"])


def _later_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of a sorted range that an earlier document of the range holds too.

    The first hash of a range may have begun in the range before. Its lines are
    all returned, with their hash, and so is the first document (line -1) of the
    range's first and last hash; together they decide about those lines.
    """
    names = ["high", "low", "unnamed", "owner", "text_id", "line"]

    def rows(hashed, *columns):
        high, low = (pa.array(c, mask=np.full(len(c), not hashed)) for c in columns[:2])
        return pa.RecordBatch.from_arrays([high, low, *map(pa.array, columns[2:])], names=names)

    opening, group = None, None  # the first hash; the current hash with its first document
    for batch in batches:
        if not len(batch):
            continue
        high, low, unnamed, owner, text, line = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        new = np.concatenate([[group is None or (high[0], low[0]) != group[:2]], (high[1:] != high[:-1]) | (low[1:] != low[:-1])])
        begins = np.flatnonzero(new)
        which = np.cumsum(new) - 1  # -1: the hash of the batch before goes on
        first_unnamed, first_owner = unnamed[begins], owner[begins]
        if group is not None:
            first_unnamed, first_owner = np.append(first_unnamed, group[2]), np.append(first_owner, group[3])
        later = (unnamed != first_unnamed[which]) | (owner != first_owner[which])
        if opening is None:
            opening = (high[0], low[0])
            yield rows(True, high[:1], low[:1], unnamed[:1], owner[:1], text[:1], np.full(1, -1, np.int32))
        unsure = (high == opening[0]) & (low == opening[1])
        for hashed, chosen in ((True, unsure), (False, later & ~unsure)):
            if chosen.any():
                yield rows(hashed, *(c[chosen] for c in (high, low, unnamed, owner, text, line)))
        if len(begins):
            group = tuple(c[begins[-1]] for c in (high, low, unnamed, owner, text))
    if group is not None:
        yield rows(True, *(np.array([v]) for v in group), np.full(1, -1, np.int32))


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dropped, keep = [], []
        for n, lines in zip(batch.column(2).to_pylist(), batch.column(3), strict=True):
            bits = np.ones(n, bool)
            bits[lines.values.to_numpy(zero_copy_only=False)] = False
            dropped.append(n - int(bits.sum()))
            keep.append(zlib.compress(np.packbits(bits).tobytes()))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(dropped, pa.int64()), pa.array(keep, pa.binary())],
            names=["doc_id", "text_id", "n_lines", "n_dropped", "keep"])


def kept_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, text_id, n_lines, n_dropped, keep): which lines of each text stay, as a compressed bitmap.

    A line of at least 10 characters, compared without outer white space and
    without regard to the case of A-Z, stays in the document with the smallest
    ``doc_id`` that holds it, however often, and goes from all others.
    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Null
    and empty texts are one empty line. Repeated rows are one document and give
    one row; different texts under one id are one document with a row each
    (``text_id``). Texts without an id are documents of their own, after all
    others. An empty table gives no rows.
    """
    spark = ship_package(documents.sparkSession)
    base = fresh_dir(spark, "lines")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_id().alias("text_id"),
                             F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    texts.mapInArrow(_hashed_lines, "doc_id long, text_id long, n_lines long, lines array<struct<high: long, low: long, line: int>>"
                     ).write.parquet(f"{base}/hashes")
    hashes = spark.read.parquet(f"{base}/hashes")
    lines = hashes.select(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", "text_id").alias("owner"), "text_id",
                          F.explode("lines").alias("l")).select("l.high", "l.low", "unnamed", "owner", "text_id", "l.line")
    (lines.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER)
     .mapInArrow(_later_lines, lines.schema).write.parquet(f"{base}/later"))
    later = spark.read.parquet(f"{base}/later")
    # Two rows per range at most, so the broadcast stays small at any size of the corpus.
    first = later.where("line = -1").groupBy("high", "low").agg(F.min(F.struct("unnamed", "owner")).alias("first"))
    unsure = (later.where("line >= 0 and high is not null").join(F.broadcast(first), ["high", "low"])
              .where(F.struct("unnamed", "owner") != F.col("first")))
    gone = later.where("line >= 0 and high is null").select("unnamed", "owner", "text_id", "line").unionByName(
        unsure.select("unnamed", "owner", "text_id", "line"))
    counted = hashes.select("doc_id", "text_id", "n_lines", F.lit(None).cast("int").alias("line")).unionByName(gone.select(
        F.when(~F.col("unnamed"), F.col("owner")).alias("doc_id"), "text_id", F.lit(None).cast("long").alias("n_lines"), "line"))
    found = counted.groupBy("doc_id", "text_id").agg(F.max("n_lines").alias("n_lines"), F.collect_list("line").alias("lines"))
    return found.mapInArrow(_bitmaps, "doc_id long, text_id long, n_lines long, n_dropped long, keep binary")


def with_kept_text(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """(doc_id, n_lines, n_dropped, text): every row of ``documents`` with the lines that its bitmap keeps."""
    ship_package(documents.sparkSession)

    def chosen(batches):
        for batch in batches:
            texts = []
            for text, keep, n, dropped in zip(batch.column(3), batch.column(4), *(batch.column(k).to_pylist() for k in (1, 2)), strict=True):
                text = text.as_py()
                if dropped:
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep.as_py()), np.uint8), count=n)
                    text = b"\n".join([line for line, stays in zip(text.split(b"\n"), bits.tolist(), strict=True) if stays])
                texts.append(text)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(texts, pa.binary()).cast(pa.string())],
                                             names=["doc_id", "n_lines", "n_dropped", "text"])

    texts = documents.select(F.col("doc_id").cast("long").alias("id"), text_id().alias("own"),
                             F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    rows = texts.join(bitmaps, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("own") == F.col("text_id")))
    return rows.select("doc_id", "n_lines", "n_dropped", "text", "keep").mapInArrow(
        chosen, "doc_id long, n_lines long, n_dropped long, text string")
