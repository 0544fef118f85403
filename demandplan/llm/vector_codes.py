"""Short codes for vectors: every part of a vector is named by its nearest codebook entry, in whole numbers only.

The nearest entry is searched in the Walsh-Hadamard transform of parts and
entries. It keeps squared distances up to a fixed factor and gathers much of
them in its first (slowly changing) terms, so that most entries are out after a
few terms. Nothing is rounded: the result equals a search through all entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandplan.llm.shipping import ship_package
from demandplan.session import fresh_dir

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
_ROWS = 128  # vectors compared with all entries at a time, few enough for the processor's cache


def sequency_transform(size: int) -> np.ndarray:
    """The Walsh-Hadamard matrix for vectors of ``size``, zero-padded to a power of two; rows by number of sign changes."""
    h = np.ones((1, 1), np.int64)
    while len(h) < size:
        h = np.block([[h, h], [h, -h]])
    return h[np.argsort((h[:, 1:] != h[:, :-1]).sum(axis=1))][:, :size]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to the nearest entry of each part; the lower index wins a tie."""
    h = sequency_transform(parts.shape[1])
    limit = np.sqrt(2.0**63) / (2 * len(h))
    if max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0)) >= limit:
        raise OverflowError(f"vector components of {limit / SCALE:.0f} or more have distances beyond 64 bits")
    x, c = parts @ h.T, entries @ h.T
    found = [_search(x[k:k + _ROWS], c) for k in range(0, len(x), _ROWS)]
    none = np.zeros(0, np.int64)
    return (np.concatenate([none, *(i for i, _ in found)]), np.concatenate([none, *(d for _, d in found)]) // len(h))


def _search(x: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first = -(-x.shape[1] // 2)
    so_far, gap = np.zeros((len(x), len(c)), np.int64), np.empty((len(x), len(c)), np.int64)
    for term in range(first):
        np.subtract(x[:, term, None], c[None, :, term], out=gap)
        np.multiply(gap, gap, out=gap)
        so_far += gap
    # The whole distance of the entry ahead: whatever exceeds it already is out.
    bound = ((x - c[so_far.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.divmod(np.flatnonzero(so_far <= bound[:, None]), len(c))
    distance = so_far[row, entry]
    while first < x.shape[1]:
        terms = slice(first, first := first + -(-(x.shape[1] - first) // 2))
        rest = x[:, terms].take(row, axis=0) - c[:, terms].take(entry, axis=0)
        distance = distance + np.einsum("ij,ij->i", rest, rest)
        stays = distance <= bound[row]
        row, entry, distance = row[stays], entry[stays], distance[stays]
    starts = np.flatnonzero(np.diff(row, prepend=-1))
    least = np.minimum.reduceat(distance, starts)
    best = np.flatnonzero(distance == np.repeat(least, np.diff(starts, append=len(row))))
    return entry[best[np.flatnonzero(np.diff(row[best], prepend=-1))]], least


def _parts(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as an array (vector, part, position), with zeros after their end."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = flat
    return out.reshape(len(column), PARTS, size // PARTS)


def _sums(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    total, count = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
    for batch in batches:
        vectors = _parts(batch.column(0), books.shape[0] * books.shape[2])
        for part, entries in enumerate(books):
            chosen, _ = nearest_entries(vectors[:, part], entries)
            order = np.argsort(chosen, kind="stable")
            used, starts = np.unique(chosen[order], return_index=True)
            if len(used):
                total[part, used] += np.add.reduceat(vectors[order, part], starts, axis=0)
                count[part] += np.bincount(chosen, minlength=len(entries))
    part, entry = np.nonzero(count)
    places = np.arange(books.shape[2])
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(part * books.shape[1] + entry, len(places))), pa.array(np.tile(places, len(part))),
         pa.array(total[part, entry].ravel()), pa.array(np.repeat(count[part, entry], len(places)))],
        names=["entry", "place", "total", "n"])


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, x): vectors as floor(1024 * component); those that are null or hold null or endless components go.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    """
    number = F.col("embedding").cast("array<double>")
    return (vectors.select("vec_id", "label", number.alias("e"))
            .where("e is not null and forall(e, v -> v is not null and not isnan(v) and abs(v) < double('Infinity'))")
            .select("vec_id", "label", F.transform("e", lambda v: F.floor(v * SCALE)).alias("x")))


def train_codebooks(vectors: DataFrame) -> np.ndarray | None:
    """Codebooks (part, entry, position) learned from all integer vectors in four rounds; None without any vector.

    A codebook starts as the parts of the 256 smallest ``vec_id``s (of all, if
    there are fewer; a missing id comes last; the least vector speaks for a
    repeated id). Each round every task adds up its parts by nearest entry, and
    entries become the floor of their parts' mean; unused ones stay. Shorter
    vectors, and lengths that four doesn't divide, are filled up with zeros.
    Only sums and the codebooks, whose size is fixed, reach the driver.
    """
    ship_package(vectors.sparkSession)
    length = vectors.agg(F.max(F.size("x"))).first()[0]
    if length is None:
        return None
    size = max(1, -(-length // PARTS)) * PARTS
    ids = vectors.select(F.col("vec_id").alias("id")).distinct().orderBy(F.col("id").asc_nulls_last()).limit(ENTRIES)
    first = (vectors.join(F.broadcast(ids), F.col("vec_id").eqNullSafe(F.col("id")), "left_semi")
             .groupBy("vec_id").agg(F.min("x").alias("x")).orderBy(F.col("vec_id").asc_nulls_last()).collect())
    books = _parts(pa.array([r.x for r in first], pa.list_(pa.int64())), size).transpose(1, 0, 2).copy()
    for _ in range(ROUNDS):
        sums = vectors.select("x").mapInArrow(partial(_sums, books=books), "entry long, place long, total long, n long")
        rows = sums.groupBy("entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas()
        part, entry = np.divmod(rows["entry"].to_numpy(np.int64), books.shape[1])
        books = books.copy()
        books[part, entry, rows["place"].to_numpy(np.int64)] = rows["total"].to_numpy(np.int64) // rows["n"].to_numpy(np.int64)
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """(vec_id, label, code, error): one byte per part, and the squared distance between vector and code."""
    ship_package(vectors.sparkSession)

    def codes(batches):
        for batch in batches:
            parts = _parts(batch.column(2), books.shape[0] * books.shape[2])
            found = [nearest_entries(parts[:, k], entries) for k, entries in enumerate(books)]
            code = np.stack([i for i, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([row.tobytes() for row in code], pa.binary()),
                 pa.array(np.sum([d for _, d in found], axis=0))], names=["vec_id", "label", "code", "error"])

    rows = vectors.select("vec_id", "label", "x")
    schema = T.StructType([*rows.schema[:2], T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    return rows.mapInArrow(codes, schema)


def compress(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors (see ``encode``) and the codebooks to read them with.

    Vectors and codes are written to the shared folder, so that a lost executor
    repeats one pass at most. An empty table gives no codes and no entries.
    """
    spark = vectors.sparkSession
    base = fresh_dir(spark, "vectors")
    integer_vectors(vectors).write.parquet(f"{base}/whole")
    whole = spark.read.parquet(f"{base}/whole")
    books = train_codebooks(whole)
    if books is None:
        books = np.zeros((PARTS, 0, 1), np.int64)
    encode(whole, books).write.parquet(f"{base}/codes")
    return spark.read.parquet(f"{base}/codes"), books
