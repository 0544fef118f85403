"""Language identification by rank order of n-grams.

A language's profile lists its most frequent letter n-grams (one to three
letters, word ends included) by rank. A text gets the language whose profile
its own ranking is least out of place with.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandplan.llm.shipping import ship_package

GRAMS = 1 << 16
TOP = 400


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """A small number for every letter, 0 for all other characters."""
    return np.array([1 + i % 251 if chr(i).isalpha() else 0 for i in range(0x110000)], np.int64)


def gram_counts(text: str | None) -> np.ndarray | None:
    """How often each n-gram (by hash) occurs in the whole text; none without letters."""
    if not text:
        return None
    c = _letters()[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
    if not c.any():
        return None
    c = np.concatenate([[0], c, [0]])
    c = c[np.concatenate([[True], (c[1:] != 0) | (c[:-1] != 0)])]
    two = c[:-1] * 256 + c[1:]
    three = two[:-1] * 256 + c[2:]
    grams = np.concatenate([c[c != 0], two[(c[:-1] != 0) | (c[1:] != 0)], three[c[1:-1] != 0]])
    return np.bincount((grams * 0x9E3779B1 >> 12) % GRAMS, minlength=GRAMS)


def ranking(counts: np.ndarray, top: int = TOP) -> np.ndarray:
    """The most frequent n-grams, most frequent first, ties by number."""
    there = np.flatnonzero(counts)
    return there[np.lexsort((there, -counts[there]))[:top]]


def language_profiles(labelled: DataFrame, top: int = TOP) -> list[tuple[str, list[int]]]:
    """(language, n-grams by rank), learned from the whole ``text`` of all rows with a ``lang``."""
    ship_package(labelled.sparkSession)

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                counts = gram_counts(text.as_py())
                if counts is not None:
                    totals[lang] = totals[lang] + counts if lang in totals else counts
        for lang, counts in totals.items():
            there = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(there), pa.string()), pa.array(there, pa.int64()),
                                              pa.array(counts[there], pa.int64())], names=["lang", "gram", "n"])

    counts = (labelled.where("lang is not null and text is not null").select(F.col("lang").cast("string"), "text")
              .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    w = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = (counts.withColumn("place", F.row_number().over(w)).where(F.col("place") <= top)
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "gram"))).alias("grams")).collect())
    return sorted((r.lang, [g.gram for g in r.grams]) for r in rows)


def place_table(profiles: list[tuple[str, list[int]]], top: int = TOP) -> np.ndarray:
    """For each language, the rank of every n-gram; ``top`` for those outside its profile."""
    table = np.full((len(profiles), GRAMS), top, np.int32)
    for k, (_, grams) in enumerate(profiles):
        table[k, grams] = np.arange(len(grams))
    return table


def guess(text: str | None, names: list[str], places: np.ndarray, top: int = TOP) -> tuple[str, float]:
    """The language least out of place and how clearly it wins: 0.5 a tie, 1 a perfect match."""
    counts = gram_counts(text) if names else None
    if counts is None:
        return "und", 0.0
    own = ranking(counts, top)
    distance = np.abs(places[:, own] - np.arange(len(own))).mean(axis=1) / top
    order = np.argsort(distance, kind="stable")
    best = float(distance[order[0]])
    other = float(distance[order[1]]) if len(order) > 1 else 1.0
    return names[order[0]], other / (best + other) if best + other else 0.5


def identify_language(rows: DataFrame, profiles: list[tuple[str, list[int]]], text: str = "text") -> DataFrame:
    """``rows`` without its text, plus ``lang_pred`` and ``score``, judged on whole texts.

    Null texts and texts without a letter are ``und`` with score 0. Columns named
    like the results are replaced; repeated rows stay repeated.
    """
    shared = ship_package(rows.sparkSession).sparkContext.broadcast(profiles)
    kept = [c for c in rows.columns if c not in (text, "lang_pred", "score")]

    def judge(batches):
        names, places = [n for n, _ in shared.value], place_table(shared.value)
        for batch in batches:
            found = [guess(t.as_py(), names, places) for t in batch.column(len(kept))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(kept)], pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], names=[*kept, "lang_pred", "score"])

    schema = rows.select(*kept).schema.add("lang_pred", "string").add("score", "double")
    return rows.select(*kept, text).mapInArrow(judge, schema)
