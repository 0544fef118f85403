"""SimHash fingerprints and search by Hamming distance, in Spark SQL functions only.

The terms of a text are its pairs of neighbouring words. Each term's 64-bit
hash votes on every bit with the term's weight, its length in letters up to 16,
so that pairs of short function words count less. Counts of two bits share one
long, which halves the sums.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = (22, 21, 21)
# Copies that share three quarters of their five-word passages differ in 7 bits
# at the median and in at most 10 in nine of ten cases; unrelated texts seldom
# differ in fewer than 17.
RADIUS = 10


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``fingerprint`` (long) for every row of ``texts``; 0 without a word in ``text``."""
    words = F.split(F.translate(F.lower(F.coalesce("text", F.lit(""))), "\t\n\x0b\x0c\r", "     "), " ")
    terms = (texts.select(*keys, words.alias("w"))
             .select(*keys, F.explode(F.arrays_zip(F.col("w").alias("a"), F.expr("slice(w, 2, size(w))").alias("b"))).alias("t"))
             .select(*keys, F.xxhash64("t.a", F.coalesce("t.b", F.lit(""))).alias("h"),
                     F.when(F.col("t.a") == "", 0).otherwise(F.least(
                         F.length("t.a") + F.coalesce(F.length("t.b"), F.lit(0)), F.lit(16))).cast("long").alias("weight")))
    votes = [F.sum(F.expr(f"((h >> {k}) & 1L) * weight + (((h >> {k + 32}) & 1L) * weight << 32)")).alias(f"v{k}") for k in range(32)]
    bits = [F.expr(f"if(2 * (v{k} & 4294967295L) > total, 1L << {k}, 0L) | if(2 * (v{k} >> 32) > total, 1L << {k + 32}, 0L)")
            for k in range(32)]
    value = bits[0]
    for b in bits[1:]:
        value = value.bitwiseOR(b)
    return terms.groupBy(*keys).agg(F.sum("weight").alias("total"), *votes).select(*keys, value.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(fingerprint, other): all distinct ``fingerprint`` values of ``prints`` within ``radius`` of each query's.

    The bits are cut into three blocks with a table each, and the radius is
    shared out so that every match is near enough in some block. Each query is
    looked up there under all keys that near; ``prints`` has one row per table.
    A pair counts in the first table that finds it. The number of keys grows
    steeply with the radius: 3,378 per query at 10 bits.
    """
    if not 0 <= radius <= 64:
        raise ValueError("radius must be 0 to 64")
    spark = queries.sparkSession
    starts = [sum(BLOCKS[:k]) for k in range(len(BLOCKS))]
    masks = [F.lit(_signed(((1 << n) - 1) << at)).cast("long") for n, at in zip(BLOCKS, starts, strict=True)]
    # If every block differed in more than its share, the whole would differ in more than the radius.
    spare = radius + 1 - len(BLOCKS)
    shares = [(spare + k) // len(BLOCKS) for k in range(len(BLOCKS))]
    changes = [(k, _signed(sum(1 << (at + bit) for bit in flipped)))
               for k, (n, at, share) in enumerate(zip(BLOCKS, starts, shares, strict=True))
               for flips in range(share + 1) for flipped in combinations(range(n), flips)]
    flips = F.broadcast(spark.createDataFrame(changes, "table int, flip long"))

    def block(value: Column) -> Column:
        return F.element_at(F.array(*[value.bitwiseAND(m) for m in masks]), F.col("table") + 1)

    # A fixed number of tasks: the few bytes of the queries become many keys.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = (queries.select("fingerprint").where("fingerprint is not null").repartition(parts, "fingerprint").distinct()
            .crossJoin(flips).select("fingerprint", "table", block(F.col("fingerprint").bitwiseXOR(F.col("flip"))).alias("key")))
    tables = (prints.select(F.col("fingerprint").alias("other")).distinct()
              .select("other", F.explode(F.array(*map(F.lit, range(len(BLOCKS))))).alias("table"))
              .select("other", "table", block(F.col("other")).alias("key")))
    apart = F.col("fingerprint").bitwiseXOR(F.col("other"))
    first = F.coalesce(*[F.when(F.bit_count(apart.bitwiseAND(m)) <= share, k) for k, (m, share) in enumerate(zip(masks, shares, strict=True))])
    return (keys.join(tables, ["table", "key"]).where((F.bit_count(apart) <= radius) & (first == F.col("table")))
            .select("fingerprint", "other"))


def with_next_text(documents: DataFrame, ranges: int = 20_000) -> DataFrame:
    """(doc_id, text, next_id, next_text): the next document by id, the first after the last.

    Ids are cut into at most ``ranges`` even ranges, so no task orders the whole
    table; only the first document of every range is looked up from outside. The
    list of those ids is broadcast, being no longer than ``ranges``.
    """
    ends = documents.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).first()
    low, high = int(ends.low or 0), int(ends.high or 0)
    width = max(1024, (high - low) // (ranges - 1) + 1)
    rows = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
        F.floor((F.col("doc_id") - low) / width).alias("range"))
    firsts = rows.groupBy("range").agg(F.min("doc_id").alias("first"))
    order = Window.orderBy("range")  # one row per range of ids
    after = firsts.select("range", F.lead("first").over(order).alias("after"), F.min("first").over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("least")).select(
        "range", F.coalesce("after", "least").alias("after"))
    openings = (rows.join(F.broadcast(firsts.select("first")), F.col("doc_id") == F.col("first"), "left_semi").dropDuplicates(["doc_id"])
                .select(F.col("doc_id").alias("after"), F.col("text").alias("opening")))
    opening = after.join(openings, "after").select("range", "after", "opening")
    within = Window.partitionBy("range").orderBy("doc_id", "text")
    return (rows.withColumn("following", F.lead(F.struct("doc_id", "text")).over(within)).join(opening, "range").select(
        "doc_id", "text", F.coalesce("following.doc_id", "after").alias("next_id"),
        F.coalesce("following.text", "opening").alias("next_text")))


def edited(text: Column, following: Column) -> Column:
    """The text with its last quarter replaced by as many characters of the following one."""
    n = F.floor(F.length(text) / 4).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - n), F.substring(following, F.lit(1), n))
