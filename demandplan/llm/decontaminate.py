"""Benchmark decontamination: a BM25 index of test items, queried with every passage.

The test items are the indexed documents and each passage of the corpus is a
query. An item counts as retrieved when the passage scores at least a share of
what the item's own text would. Postings are kept in blocks with the greatest
score that each term can add there; passages and blocks whose bounds cannot
reach the threshold are skipped without scoring, which loses nothing.
Retrieved items are then verified by the overlap of their question and answer
part with the text.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandplan.llm.shipping import ship_package

_WORD = re.compile(r"[^\W_]+")
PASSAGE = 64
K1, B = 1.2, 0.75


def words(text: str | None) -> list[str]:
    """Lower-case runs of letters and digits."""
    return _WORD.findall(text.lower()) if text else []


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """The item's words, the last sentence being taken as its answer; all are question if there is only one."""
    parts = [p for p in re.split(r"(?<=[.!?:])\s+|\n+", text) if words(p)]
    if len(parts) < 2:
        return words(text), []
    return words(" ".join(parts[:-1])), words(parts[-1])


class ItemIndex:
    """Block-max inverted index over (item id, text) pairs."""

    def __init__(self, items: list[tuple[int, str]], share: float = 0.5, block: int = 16):
        self.items = [(i, words(t), question_and_answer(t)) for i, t in items if words(t)]
        self.block = block
        count = len(self.items)
        lengths = [len(w) for _, w, _ in self.items]
        mean = sum(lengths) / max(count, 1)
        often = Counter(x for _, w, _ in self.items for x in set(w))
        idf = {x: math.log(1 + (count - n + 0.5) / (n + 0.5)) for x, n in often.items()}
        self.postings: dict[str, list[tuple[int, float]]] = defaultdict(list)
        own = []
        for k, (_, w, _) in enumerate(self.items):
            total = 0.0
            for x, n in Counter(w).items():
                s = idf[x] * n * (K1 + 1) / (n + K1 * (1 - B + B * lengths[k] / mean))
                self.postings[x].append((k, s))
                total += s
            own.append(total)
        # A passage holds at least half of a long item's words, so the bar is lowered for those.
        self.bars = [share * s * min(1.0, PASSAGE / n) for s, n in zip(own, lengths, strict=True)]
        self.blocks = {x: self._maxima(p) for x, p in self.postings.items()}
        # Frequent words cannot reach a bar without rarer ones: a passage is scored only if its rare words fill the gap.
        rare = sorted(x for x, p in self.postings.items() if len(p) <= max(2, count // 20))
        self.rare = {x: k + 1 for k, x in enumerate(rare)}
        sizes = [0, *(len(self.postings[x]) for x in rare)]
        self.sizes, self.starts = np.array(sizes), np.cumsum([0, *sizes[:-1]])
        entries = [e for x in rare for e in self.postings[x]]
        self.of_item = np.array([k for k, _ in entries], np.int64)
        self.adds = np.array([s for _, s in entries], np.float64)
        self.gaps = np.array(self.bars) - np.array(own) + np.bincount(self.of_item, self.adds, max(count, 1))[:count]
        self.block_bars = [min(self.bars[k:k + block]) for k in range(0, count, block)]

    def _maxima(self, postings: list[tuple[int, float]]) -> dict[int, float]:
        out: dict[int, float] = {}
        for k, s in postings:
            out[k // self.block] = max(out.get(k // self.block, 0.0), s)
        return out

    def retrieve(self, terms: set[str]) -> list[int]:
        """Positions of all items that these terms reach the bar of."""
        known = [x for x in terms if x in self.postings]
        bounds: dict[int, float] = defaultdict(float)
        for x in known:
            for b, s in self.blocks[x].items():
                bounds[b] += s
        live = {b for b, s in bounds.items() if s >= self.block_bars[b]}
        if not live:
            return []
        scores: dict[int, float] = defaultdict(float)
        for x in known:
            if live.isdisjoint(self.blocks[x]):
                continue
            for k, s in self.postings[x]:
                if k // self.block in live:
                    scores[k] += s
        return [k for k, s in scores.items() if s >= self.bars[k]]

    def candidates(self, tokens: list[str]) -> set[int]:
        """Items that some passage of the text retrieves; passages overlap by half."""
        half = PASSAGE // 2
        get = self.rare.get
        term = np.fromiter((get(x, 0) for x in tokens), np.int64, len(tokens))
        at = np.flatnonzero(term)
        sizes = self.sizes[term[at]]
        ends = np.cumsum(sizes)
        entry = np.repeat(self.starts[term[at]] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        pairs, where = np.unique(np.repeat(at // half, sizes) * len(self.items) + self.of_item[entry], return_inverse=True)
        sums = np.bincount(where, self.adds[entry], len(pairs))
        # One half of a passage that closes an item's gap closes at least half of it.
        able = np.unique(pairs[sums + 1e-9 >= self.gaps[pairs % len(self.items)] / 2] // len(self.items)) if len(pairs) else pairs
        if len(self.gaps) and self.gaps.min() <= 0:  # an item of frequent words only: score every passage
            able = np.arange(-(-len(tokens) // half))
        found: set[int] = set()
        for start in {int(h) * half for h in able} | {max(int(h) - 1, 0) * half for h in able}:
            found.update(self.retrieve(set(tokens[start:start + PASSAGE])))
        return found

    def leaks(self, text: str | None, overlap: float = 0.6) -> list[tuple[int, float]]:
        """(item id, overlap) of every item whose question and answer both appear in the text."""
        tokens = words(text)
        found = []
        for k in sorted(self.candidates(tokens)) if tokens and self.items else []:
            item, _, (question, answer) = self.items[k]
            shares = [_covered(part, tokens) for part in (question, answer) if part]
            if min(shares) >= overlap:
                found.append((item, float(min(shares))))
        return found


def _covered(part: list[str], tokens: list[str], n: int = 5) -> float:
    """Share of the part's n-word sequences that the text holds; short parts count as one sequence."""
    n = min(n, len(part))
    wanted = Counter(tuple(part[i:i + n]) for i in range(len(part) - n + 1))
    firsts = {x[0] for x in wanted}
    there = {tuple(tokens[i:i + n]) for i, x in enumerate(tokens) if x in firsts}
    return sum(c for x, c in wanted.items() if x in there) / sum(wanted.values())


@lru_cache(maxsize=2)
def _index(items: tuple[tuple[int, str], ...]) -> ItemIndex:
    return ItemIndex(list(items))


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, items_per_pass: int = 5000) -> DataFrame:
    """(doc_id, item_id, overlap): every test item that a document repeats.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. All texts are searched for all items,
    ``items_per_pass`` of them at a time, so that the broadcast index is bounded.
    Items or documents without text or id have no leaks; repeated rows count once.
    """
    spark = ship_package(documents.sparkSession)
    items = (benchmark.where("item_id is not null and text is not null")
             .select(F.col("item_id").cast("long").alias("item_id"), "text").distinct())
    rows = documents.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, item_id long, overlap double"
    found = spark.createDataFrame([], schema)
    passes = -(-items.count() // items_per_pass)
    for part in range(passes):
        chosen = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == part).orderBy("item_id", "text").collect()
        shared = spark.sparkContext.broadcast(tuple((r.item_id, r.text) for r in chosen))

        def search(batches, shared=shared):
            index = _index(shared.value)
            for batch in batches:
                hits = [(d.as_py(), *leak) for d, t in zip(batch.column(0), batch.column(1), strict=True)
                        for leak in index.leaks(t.as_py())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([h[k] for h in hits], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                    names=["doc_id", "item_id", "overlap"])

        found = found.unionByName(rows.mapInArrow(search, schema))
    return found.groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap"))
