"""Prefix tree of conversations that take over the beginning of another one, for sharing computed prefixes.

A conversation that starts with the head of its family's base conversation is
never put together as text. Every turn is an element of a monoid, and so is
every sequence of turns: the fingerprint of a rebuilt beginning is the product
of the base's head and the conversation's own later turns. Equal fingerprints
make a node of the tree. That they stand for equal turns is checked, and each
node refers to the place in the table where its last turn stands.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandplan.llm.shipping import ship_package
from demandplan.session import fresh_dir

PRIME = 2**127 - 1
UNIT = (1, 0)
_LIST_BYTES = 1 << 20


def product(a: tuple[int, int], b: tuple[int, int]) -> tuple[int, int]:
    """Fingerprint of sequence ``a`` followed by ``b``; associative, with ``UNIT`` for no turns."""
    return a[0] * b[0] % PRIME, (a[1] * b[0] + b[1]) % PRIME


def turn_key(role: Column, text: Column, salt: int) -> Column:
    """A turn's content in 32 hexadecimal digits."""
    return F.substring(F.sha2(F.concat_ws(":", F.lit(salt), F.length(role), role, text).cast("binary"), 256), 1, 32)


_PATHS = ("conv_id long, depth long, node binary, parent binary, size long, last boolean, turn_conv_id long, turn_place long")


def _paths(batches: Iterator[pa.RecordBatch], salt: int) -> Iterator[pa.RecordBatch]:
    """A row for each beginning of each rebuilt conversation, the empty one included.

    Rows come sorted by family, base first. Only the base's first turns, as many
    as its family takes over, are held.
    """
    factor = int.from_bytes(hashlib.sha256(b"factor %d" % salt).digest()[:15]) | 1
    names = [part.split()[0] for part in _PATHS.split(", ")]
    family = conv = waiting = None
    shared: list[tuple] = []  # of the base: fingerprint, size and place of its first turns
    out: list[tuple] = []

    def flush(rows):
        columns = [list(c) for c in zip(*rows, strict=True)]
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    def step(depth, value, size, source, place):
        """Hold back the newest beginning until it is known whether another follows."""
        nonlocal waiting
        node = value.to_bytes(16)
        if waiting:
            out.append((*waiting[:5], depth == 0, *waiting[5:]))
        waiting = (conv, depth, node, waiting[2] if depth else None, size, source, place)

    for batch in batches:
        for own_family, own_conv, head, longest, key, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if own_family != family:
                family, shared = own_family, []
            if own_conv != conv:
                conv, place, depth, own = own_conv, 0, 0, UNIT
                step(0, 0, 0, None, None)
                start = UNIT
                if conv != family:
                    for start, *turn in shared[:head]:
                        depth += 1
                        step(depth, start[1], *turn)
            place += 1
            if conv == family or place > head:
                own = product(own, (factor, int(key, 16) % PRIME))
                depth += 1
                whole = product(start, own)
                step(depth, whole[1], size, conv, place)
                if conv == family and place <= longest:
                    shared.append((whole, size, conv, place))
        if out:
            yield flush(out)
            out.clear()
    if waiting:
        yield flush([(*waiting[:5], True, *waiting[5:])])


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Comma-joined ids of each node in sorted rows, in pieces of about a megabyte."""
    node, first, ids, size = None, 0, [], 0

    def piece():
        return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([first], pa.int64()), pa.array([",".join(ids)])],
                                          names=["node", "first", "ids"])

    for batch in batches:
        for own, conv in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if own != node or size > _LIST_BYTES:
                if ids:
                    yield piece()
                node, first, ids, size = own, conv, [], 0
            ids.append(str(conv))
            size += len(ids[-1]) + 1
    if ids:
        yield piece()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest, found = None, None, []
    for batch in batches:
        for own, _, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if own == node:
                digest.update(b",")
            else:
                if digest:
                    found.append((node, digest.hexdigest()))
                node, digest = own, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in found], pa.binary()), pa.array([d for _, d in found], pa.string())],
                                         names=["node", "ends_sha256"])
        found = []
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])


def id_list_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of each node's ids, ascending and comma-joined.

    Ids are joined range by range, so that a node with very many of them is one
    task's work only for the digest itself, which can't be divided.
    """
    return (ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
            .mapInArrow(_lists, "node binary, first long, ids string")
            .repartition("node").sortWithinPartitions("node", "first").mapInArrow(_digests, "node binary, ends_sha256 string"))


def _tree(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Sums over subtrees, gathered along each conversation and then by node, at any depth in one pass."""
    upwards = Window.partitionBy("conv_id").orderBy(F.col("depth").desc())
    so_far = upwards.rowsBetween(Window.unboundedPreceding, 0)
    first = F.col("conv_id") == F.col("least")  # each node counts once, with its smallest member
    along = paths.join(nodes, "node").select(
        "node", "conv_id", "depth", "turn_conv_id", "turn_place", first.alias("first"),
        F.sum(F.when(first, 0).otherwise(F.col("size"))).over(so_far).alias("saved"),
        F.sum((first & F.col("childless")).cast("long")).over(so_far).alias("leaves"),
        F.lag(first.cast("long"), 1, 0).over(upwards).alias("child"), F.lead("least").over(upwards).alias("above"))
    return along.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max(F.when(F.col("first"), F.col("above"))).alias("parent_conv_id"),
        F.count("*").alias("n_convs"), F.sum("child").alias("n_children"), F.sum("leaves").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"), F.max(F.when(F.col("first"), F.col("turn_conv_id"))).alias("turn_conv_id"),
        F.max(F.when(F.col("first"), F.col("turn_place"))).alias("turn_place"))


def prefix_tree(conversations: DataFrame, family: Column, head: Column) -> DataFrame:
    """One row per distinct beginning of the rebuilt conversations, from the empty one down.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored. ``family`` gives the id of the conversation whose first
    ``head`` turns replace the first ``head`` turns of each member; a base is
    its own family and stays as it is. Without the base, its turns are missing.

    Rows: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (of the
    beginning one turn shorter), ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (bytes of turns in the subtree that needn't be computed
    again), ``ends_sha256`` (ids of the conversations that end here), and
    ``turn_conv_id`` with ``turn_place`` (from 1), where the last turn stands.

    Turns are ordered by number, missing ones first, then by role and text, so
    repeated rows are repeated turns. A null role or text is empty. Rows without
    a ``conv_id`` are left out. An empty table gives no rows.
    """
    spark = ship_package(conversations.sparkSession)
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).select(
        "*", family.cast("long").alias("family"), head.cast("long").alias("head"))
    longest = turns.agg(F.max("head")).first()[0]
    order = ["family", F.col("conv_id") != F.col("family"), "conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    for salt in range(5):
        base = fresh_dir(spark, "prefixes")
        keyed = turns.withColumn("key", turn_key(F.col("role"), F.col("text"), salt))
        (keyed.repartition("family").sortWithinPartitions(*order)
         .select("family", "conv_id", "head", F.lit(longest or 0).alias("longest"), "key", F.octet_length("text").cast("long").alias("size"))
         .mapInArrow(partial(_paths, salt=salt), _PATHS).write.parquet(f"{base}/paths"))
        paths = spark.read.parquet(f"{base}/paths")
        paths.groupBy("node", "parent").agg(F.min("conv_id").alias("least"), F.min("last").alias("childless")).write.parquet(f"{base}/nodes")
        nodes = spark.read.parquet(f"{base}/nodes")
        # A fingerprint with one parent has one last turn; a key with one content makes that turn the same everywhere.
        mixed = nodes.groupBy("node").count().where("count > 1").limit(1).count()
        if not mixed and not keyed.select("key", "role", "text").distinct().groupBy("key").count().where("count > 1").limit(1).count():
            break
    else:
        raise RuntimeError("different conversations had equal fingerprints five times")
    digests = id_list_digests(paths.where("last"))
    nothing = F.lit(hashlib.sha256().hexdigest())
    return _tree(paths, nodes.drop("parent")).join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", nothing).alias("ends_sha256"), "turn_conv_id", "turn_place")
