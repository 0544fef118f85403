"""Packing of documents into training sequences, in order, by dynamic programming.

The token stream is cut where a document or, at a small price, a sentence
ends. The cuts minimise padding plus the prices of cutting documents. A cut's
best predecessor is the cheapest one within a sequence's length, which a
monotone queue keeps at hand. Sequences whose length is a power of two need no
padding; they are tried near the end, where a short rest would otherwise be padded.
"""

from __future__ import annotations

import zlib
from collections import deque
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandplan.llm.shipping import ship_package
from demandplan.llm.wordpieces import encoder

SENTENCE, ANYWHERE = 4, 24  # prices in tokens of padding for a cut at a sentence's end and elsewhere
STRIDE = 128  # the distance of cuts allowed within a long sentence


def best_cuts(ends: list[int], prices: list[int], length: int) -> list[int]:
    """Positions among ``ends`` (ascending, steps of at most ``length``) to cut at, the last included.

    Minimises the padding of all sequences from 0 on plus the prices of the cuts.
    """
    powers = [1 << k for k in range(length.bit_length()) if 1 << k < length]
    tail = (ends[-1] if ends else 0) - 2 * length
    at = {0: 0}
    points, cost, back = [0, *ends], [0], [0]
    queue: deque[int] = deque([0])  # ascending cost + position
    keys = [0]
    for j in range(1, len(points)):
        e = points[j]
        while points[queue[0]] < e - length:
            queue.popleft()
        i = queue[0]
        best, via = keys[i] + length - e, i
        if e > tail:
            for p in powers:
                i = at.get(e - p, -1)
                if i >= 0 and cost[i] < best:
                    best, via = cost[i], i
            at[e] = j
        best += prices[j - 1]
        cost.append(best)
        back.append(via)
        keys.append(best + e)
        while queue and keys[queue[-1]] >= best + e:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(points) - 1
    while j:
        cuts.append(points[j])
        j = back[j]
    return cuts[::-1]


@lru_cache(maxsize=1)
def _sentence_ends(tokenizer: str) -> np.ndarray:
    """Whether each id closes a sentence."""
    vocabulary = encoder(tokenizer).tokenizer.get_vocab()
    out = np.zeros(max(vocabulary.values()) + 1, bool)
    out[[i for t, i in vocabulary.items() if t.removesuffix("</w>")[-1:] in (".", "!", "?")]] = True
    return out


class Packer:
    """Packs a stream of documents block by block; the open end of a block moves into the next one."""

    def __init__(self, tokenizer: str, end_id: int, length: int, first_sequence: int, block: int = 1 << 18):
        self.tokenizer, self.end_id, self.length, self.block = tokenizer, end_id, length, block
        self.sequence = first_sequence
        self.documents: list[tuple[object, int, np.ndarray, int]] = []  # id, tokens before, ids, all tokens
        self.size = 0

    def add(self, doc_id, ids: np.ndarray) -> list[tuple]:
        """Take a document's ids; returns the pieces that are settled."""
        ids = np.append(ids, self.end_id).astype("<u4")
        self.documents.append((doc_id, 0, ids, len(ids)))
        self.size += len(ids)
        return self.pack() if self.size >= self.block else []

    def pack(self, last: bool = False) -> list[tuple]:
        """Cut what is there; unless it is the ``last``, the final sequence stays open."""
        if not self.documents:
            return []
        ids = np.concatenate([d[2] for d in self.documents])
        ends = np.cumsum([len(d[2]) for d in self.documents])
        closing = _sentence_ends(self.tokenizer)
        price = np.zeros(len(ids) + 1, np.int64)
        price[STRIDE::STRIDE] = ANYWHERE
        price[np.flatnonzero(closing[np.minimum(ids, len(closing) - 1)]) + 1] = SENTENCE
        allowed = price > 0
        price[ends], allowed[ends] = 0, True
        places = np.flatnonzero(allowed)
        cuts = np.array(best_cuts(places.tolist(), price[places].tolist(), self.length))
        if not last:
            cuts = cuts[:-1]
        done = int(cuts[-1]) if len(cuts) else 0
        pieces = self._pieces(ids, ends, cuts, done)
        self.sequence += len(cuts)
        left = []
        for (doc_id, before, own, total), end in zip(self.documents, ends, strict=True):
            if end > done:
                skip = max(0, done - (int(end) - len(own)))
                left.append((doc_id, before + skip, own[skip:], total))
        self.documents, self.size = left, len(ids) - done
        return pieces

    def _pieces(self, ids, ends, cuts, done) -> list[tuple]:
        edges = np.union1d(np.concatenate([[0], cuts]), ends[ends <= done])
        starts, stops = edges[:-1], edges[1:]
        owners = np.searchsorted(ends, starts, side="right")
        sequences = np.searchsorted(cuts, starts, side="right")
        opened = np.concatenate([[0], cuts])[sequences]
        out = []
        for a, b, d, s, o in zip(starts.tolist(), stops.tolist(), owners.tolist(), sequences.tolist(), opened.tolist(), strict=True):
            doc_id, before, own, total = self.documents[d]
            first = int(ends[d]) - len(own)
            out.append((doc_id, before + a - first, b - a, zlib.crc32(ids[a:b].tobytes()), total, self.sequence + s, a - o))
        return out


PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int, length: int = 2048) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``length`` tokens.

    Every whole ``text`` is encoded and closed with ``end_id``; each id is in
    exactly one piece. Documents are packed in the order in which their
    partition holds them, without a shuffle. Null and empty texts are the end id
    alone; repeated rows are packed repeatedly.
    """
    ship_package(documents.sparkSession)
    kinds = [pa.int64()] * 7
    names = [c.split()[0] for c in PIECE.split(", ")]

    def rows(pieces):
        columns = list(zip(*pieces, strict=True)) or [()] * 7
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    def pack(batches):
        packer = Packer(tokenizer, end_id, length, TaskContext.get().partitionId() << 36)
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder(tokenizer).encode_all(batch.column(1)), strict=True):
                pieces = packer.add(doc_id, ids)
                if pieces:
                    yield rows(pieces)
        yield rows(packer.pack(last=True))

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, PIECE)
