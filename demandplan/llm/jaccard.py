"""Exact Jaccard join of documents on word shingles, in the metric space of shingle sets.

The Jaccard distance is a metric, so a pivot document divides the others: two
documents within a distance r of each other differ by at most r in their
distance to any pivot. Most documents of a corpus have nothing in common with
a given pivot, so regions are found through shared shingles instead of
distances to all pivots:

1. Every set shows the first part of its shingles in one global (hash) order,
   enough for linked sets to have several shown shingles in common. The least
   set with a shingle is its pivot; sharing it puts a set into that pivot's
   Voronoi region.
2. A set leaves the regions that hold few of its shown shingles, as long as it
   leaves fewer than linked sets must share. Common passages alone therefore
   don't keep documents in a region, and no link is lost.
3. Regions are divided into bands of set size; sets at the border of a band
   also go to the next one. Regions too large for a task are cut by distance
   to the pivot, and only cuts within the triangle inequality's window meet.
4. Inside a region the join recurses over pivots: a pivot's distances settle
   every set that no unconnected set can be near to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandplan.llm.components import connected_components
from demandplan.llm.shipping import ship_package
from demandplan.session import fresh_dir

WORDS = 5
BROADCAST_IDS = 4_000_000  # 32 MB
_SEED = np.random.Generator(np.random.PCG64(20240607))
_BYTES = _SEED.integers(0, 2**64, 256, np.uint64, endpoint=False)
_PLACES = _SEED.integers(0, 2**64, WORDS + 1, np.uint64, endpoint=False) | np.uint64(1)
_BASE, _BLOCK = 0x9E3779B97F4A7C15 | 1, 1 << 16


def _powers(base: int) -> np.ndarray:
    out = np.full(_BLOCK * 2, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word: runs of anything but ASCII white space, with A-Z in lower case."""
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass") if text.isascii()
                         else text.encode("utf-8", "surrogatepass").lower(), np.uint8)
    inside = np.concatenate([[False], (data != 32) & ((data < 9) | (data > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    # A word's hash is a difference of running sums, shifted to its start; powers repeat from block to block.
    values = _BYTES[data]
    if len(data) <= len(_UP):
        sums = np.concatenate([[np.uint64(0)], np.cumsum(values * _UP[:len(data)], dtype=np.uint64)])
        return _mix((sums[ends] - sums[starts]) * _DOWN[starts])
    found = []
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _BLOCK)))
        a, b = int(starts[first]), int(ends[last - 1])
        if b - a <= len(_UP):
            sums = np.concatenate([[np.uint64(0)], np.cumsum(values[a:b] * _UP[:b - a], dtype=np.uint64)])
            found.append((sums[ends[first:last] - a] - sums[starts[first:last] - a]) * _DOWN[starts[first:last] - a])
        else:  # one very long word: fold it block by block
            total = np.uint64(0)
            for at in range(a, b, _BLOCK):
                part = values[at:min(at + _BLOCK, b)]
                total = _mix(np.array([total + (part * _UP[:len(part)]).sum(dtype=np.uint64)]))[0]
            found.append(np.array([total]))
        first = last
    return _mix(np.concatenate(found))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's 5-word shingles; the whole text if it has fewer words; else none."""
    words = _word_hashes(text) if text else np.zeros(0, np.uint64)
    if not len(words):
        return np.zeros(0, np.int64)
    if len(words) < WORDS:
        total = (words * _PLACES[:len(words)]).sum(dtype=np.uint64) + _PLACES[WORDS] * np.uint64(len(words))
        return _mix(np.array([total])).view(np.int64)
    total = np.zeros(len(words) - WORDS + 1, np.uint64)
    for k in range(WORDS):
        total += words[k:len(words) - WORDS + 1 + k] * _PLACES[k]
    return np.unique(_mix(total).view(np.int64))


def _set_id(shingles: np.ndarray) -> int:
    return int(_mix(np.array([_mix(shingles.view(np.uint64)).sum(dtype=np.uint64) + np.uint64(len(shingles))]))
               .view(np.int64)[0])


def _shown(n: int) -> int:
    """How many shingles a set of n shows: linked sets then share more than n/8 of them."""
    return min(n, n // 4 + 1 + -(-n // 8))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = ((len(s), _set_id(s)) for s in (shingle_set(text.as_py()) for text in batch.column(1)))
        sizes, ids = np.fromiter(sets, np.dtype((np.int64, 2)), len(batch)).T
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(ids)], names=["doc_id", "n", "set_id"])


def _keys(shingles: np.ndarray) -> np.ndarray:
    """What a set shows: the upper 40 bits of its first shingles, as they all go through a shuffle.

    Sets with a common shingle have its key in common. Keys that meet by chance
    only add a set to a region.
    """
    return np.unique(shingles >> 24)[:_shown(len(shingles))]


def _shown_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()  # copies within a task show their shingles once
    for batch in batches:
        ids, keys = [], []
        for text in batch.column(1):
            s = shingle_set(text.as_py())
            i = _set_id(s)
            if i not in seen:
                seen.add(i)
                ids.append(i)
                keys.append(_keys(s))
        offsets = np.cumsum([0, *map(len, keys)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()),
             pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *keys])))],
            names=["set_id", "keys"])


def linked(a: int, b: int, common: np.ndarray | int) -> np.ndarray | bool:
    """Whether sets of a and b shingles with so many in common have a similarity of 0.75 or more."""
    return 100 * common >= 75 * (a + b - common)


def join_region(ids: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Edges (id, root) that connect exactly those sets of one region that links connect."""
    order = np.argsort(ids)
    ids, sets = ids[order], [sets[i] for i in order]
    keep = np.concatenate([[True], ids[1:] != ids[:-1]])
    ids, sets = ids[keep], [s for s, k in zip(sets, keep, strict=True) if k]
    count = len(ids)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(count), sizes)
    values, where, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    by_value = owner[np.argsort(where, kind="stable")]
    first = np.concatenate([[0], np.cumsum(often)])
    begins = np.concatenate([[0], np.cumsum(sizes)])
    root = np.arange(count)
    settled = np.zeros(count, bool)
    for q in np.argsort(sizes, kind="stable"):
        if settled[q]:
            continue
        settled[q] = True
        own = where[begins[q]:begins[q + 1]]
        # Rarest first, a link shares one of these; without a near set outside the component there is nothing to find.
        rare = own[np.argsort(often[own], kind="stable")[:sizes[q] // 4 + 1]]
        near = np.concatenate([by_value[first[v]:first[v + 1]] for v in rare])
        near = near[root[near] != root[q]]
        if not np.any((4 * sizes[near] >= 3 * sizes[q]) & (3 * sizes[near] <= 4 * sizes[q])):
            continue
        common = np.bincount(np.concatenate([by_value[first[v]:first[v + 1]] for v in own]), minlength=count)
        close = linked(sizes[q], sizes, common)
        root[np.isin(root, root[close])] = root[close].min()
        distance = 1 - common / (sizes + sizes[q] - common)
        outside = distance[root != root[q]]
        # Triangle inequality: a set further than 0.25 from all outside sets, as seen from the pivot, has no link there.
        settled |= (root == root[q]) & (distance + 0.25 + 1e-9 < (outside.min() if len(outside) else np.inf))
    return [(int(ids[i]), int(ids[r])) for i, r in enumerate(root) if i != r]


def _join_groups(table: pa.Table) -> pa.Table:
    column = table.column("shingles").combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(np.diff(column.offsets.to_numpy()))
    found = join_region(table.column("set_id").to_numpy(), np.split(flat, ends[:-1]))
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def _regions(documents: DataFrame, signatures: DataFrame, path: str) -> DataFrame:
    """(set_id, n, pivot, band, size): the regions that each set has to be joined in.

    Shown shingles go from the texts straight into the shuffle: kept in a table
    they would take most of a corpus' own size. Only the sets' places in
    regions are written to ``path``.
    """
    shown = documents.mapInArrow(_shown_shingles, "set_id long, keys array<long>").select("set_id", F.explode("keys").alias("key"))
    sizes = signatures.select("set_id", "n").distinct()
    w = Window.partitionBy("key").orderBy("set_id")
    shares = (shown.select("set_id", F.first("set_id").over(w).alias("pivot"), F.lag("set_id").over(w).alias("before"))
              .where("set_id <> before")  # neither the pivot itself nor a copy of the set above
              .groupBy("set_id", "pivot").count().join(sizes, "set_id"))
    few = Window.partitionBy("set_id").orderBy("count", "pivot").rowsBetween(Window.unboundedPreceding, 0)
    shares.withColumn("left", F.sum("count").over(few)).where(F.col("left") > F.floor(F.col("n") * 3 / 56)).select(
        "set_id", "n", "pivot").write.parquet(path)
    stays = documents.sparkSession.read.parquet(path)
    pivots = stays.select(F.col("pivot").alias("set_id")).distinct().join(sizes, "set_id").withColumn("pivot", F.col("set_id"))
    members = stays.unionByName(pivots)
    # Linked sets differ by a factor of 4/3 at most; only sets that near to the next band also go there.
    own, last = (F.floor(F.log(n) / F.log(F.lit(2.4))) for n in (F.col("n"), F.col("n") * 1.34))
    banded = members.select("*", own.alias("own"), F.explode(F.sequence(own, last)).alias("band"))
    full = banded.groupBy("pivot", "band").agg(
        F.sum("n").alias("size"), F.count("*").alias("members"), F.max(F.col("own") == F.col("band")).alias("any"))
    return banded.join(full.where("members > 1 and any"), ["pivot", "band"]).select(
        "set_id", "n", "pivot", "band", "size")


def _with_sets(documents: DataFrame, regions: DataFrame, signatures: DataFrame, path: str) -> DataFrame:
    """A row with the shingle set for each set and region, made again from one document of each set.

    While the ids of those documents are few enough to broadcast, other texts
    are left out before the shuffle; beyond that the join leaves them out.
    """
    wanted = regions.groupBy("set_id").agg(F.collect_list(F.struct("pivot", "band", "size")).alias("regions"))
    signatures.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).join(wanted, "set_id").write.parquet(path)
    one = documents.sparkSession.read.parquet(path)
    if one.count() <= BROADCAST_IDS:
        documents = documents.join(F.broadcast(one.select("doc_id")), "doc_id", "left_semi")

    def remake(batches):
        for batch in batches:
            sets = [shingle_set(t.as_py()) for t in batch.column(2)]
            offsets = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int64), *sets])))],
                names=["set_id", "regions", "shingles"])

    rows = documents.join(one, "doc_id").select("set_id", "regions", "text")
    schema = rows.drop("text").schema.add("shingles", T.ArrayType(T.LongType()))
    return rows.mapInArrow(remake, schema).select("set_id", "shingles", F.explode("regions").alias("r")).select(
        "set_id", "shingles", "r.*")


def _cut_large(rows: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """Regions of more than ``limit`` shingles, cut by distance to the pivot into parts that meet in pairs.

    Also the links to the pivot; parts whose sets all have one are connected and need not meet.
    """
    w = Window.partitionBy("pivot", "band").orderBy("distance", "set_id")
    pivot = rows.where("set_id = pivot").select("pivot", F.col("shingles").alias("of_pivot")).dropDuplicates(["pivot"])
    common = F.size(F.array_intersect("shingles", "of_pivot"))
    union = F.size("shingles") + F.size("of_pivot") - common
    far = rows.join(pivot, "pivot", "left").select(
        "set_id", "pivot", "band", F.size("shingles").alias("n"),
        F.coalesce(1 - common / union, F.lit(1.0)).alias("distance"))
    links = far.where("distance <= 0.25 and set_id <> pivot").select(F.col("set_id").alias("a"), F.col("pivot").alias("b"))
    cut = far.withColumn("part", F.floor(F.sum("n").over(w) / F.lit(limit / 2))).drop("n", "distance")
    ranges = far.join(cut, ["set_id", "pivot", "band"]).groupBy("pivot", "band", "part").agg(
        F.min("distance").alias("low"), F.max("distance").alias("high"))
    other = ranges.select("pivot", "band", F.col("part").alias("part2"), F.col("low").alias("low2"), F.col("high").alias("high2"))
    meet = (ranges.join(other, ["pivot", "band"])
            .where("part <= part2 and low2 - high <= 0.25 + 1e-9 and (part = part2 or high2 > 0.25)")
            .select("pivot", "band", F.explode(F.array_distinct(F.array("part", "part2"))).alias("part"),
                    F.concat_ws("-", "part", "part2").alias("cut")))
    parts = (rows.join(cut, ["set_id", "pivot", "band"]).join(meet, ["pivot", "band", "part"])
             .select("set_id", "shingles", "pivot", "band", "cut"))
    return parts, links


def near_duplicate_classes(documents: DataFrame, region_limit: int = 1_000_000) -> DataFrame:
    """(doc_id, n_shingles, component_id) per document: exact classes of texts that share 5-word shingles.

    Two documents are linked when the similarity of their shingle sets is 0.75
    or more; a class holds everything that links connect and is named by its
    least ``doc_id``. ``documents`` has ``doc_id`` and ``text``; other columns
    are ignored. Null and empty texts have no shingles and stay alone. Rows
    without a ``doc_id`` are left out, and repeated rows count once.
    ``region_limit`` bounds the shingles that one task joins at a time.
    """
    spark = ship_package(documents.sparkSession)
    documents = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    base = fresh_dir(spark, "jaccard")
    documents.mapInArrow(_signatures, "doc_id long, n long, set_id long").write.parquet(f"{base}/sets")
    signatures = spark.read.parquet(f"{base}/sets")
    _regions(documents, signatures, f"{base}/places").write.parquet(f"{base}/regions")
    rows = _with_sets(documents, spark.read.parquet(f"{base}/regions"), signatures, f"{base}/wanted")
    small = rows.where(F.col("size") <= region_limit).select("set_id", "shingles", "pivot", "band", F.lit("").alias("cut"))
    edges = small.groupBy("pivot", "band", "cut").applyInArrow(_join_groups, "a long, b long")
    if spark.read.parquet(f"{base}/regions").where(F.col("size") > region_limit).limit(1).count():
        rows.where(F.col("size") > region_limit).write.parquet(f"{base}/large")
        parts, links = _cut_large(spark.read.parquet(f"{base}/large"), region_limit)
        edges = edges.unionByName(links).unionByName(
            parts.groupBy("pivot", "band", "cut").applyInArrow(_join_groups, "a long, b long"))
    roots = connected_components(edges).select(F.col("node").alias("set_id"), "root")
    found = (signatures.select("doc_id", "n", "set_id").dropDuplicates(["doc_id"]).join(roots, "set_id", "left")
             .withColumn("class", F.when(F.col("n") > 0, F.coalesce("root", "set_id"))))
    names = found.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return found.join(names, "class", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
