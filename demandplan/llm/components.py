"""Connected components of a large graph, found by rewiring edges to ever smaller neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandplan.session import fresh_dir


def _written(edges: DataFrame, base: str, step: int) -> DataFrame:
    edges.write.parquet(f"{base}/{step}")
    return edges.sparkSession.read.parquet(f"{base}/{step}")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b), root being the least node that it is connected with.

    Each round links the larger neighbours of a node to its least one, then its
    smaller neighbours, until every node hangs on its root. Every round is
    written to the shared folder, so a lost executor costs one round at most.
    Null ends and loops are ignored; an empty graph gives no rows.
    """
    base = fresh_dir(edges.sparkSession, "components")
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links, before, step = _written(links, base, 0), None, 0
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        links = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        links = (links.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*").where("u <> v").distinct())
        step += 1
        links = _written(links, base, step)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("root"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
