"""Exact token ids at a fraction of the tokenizer's cost, by caching words.

The word tokenizer folds case, splits a text into runs of letters, single
digits and runs of symbols, and encodes each piece on its own; no piece spans
white space. What stands between white space repeats far more often than texts,
and pieces repeat more often still. So the distinct words of a stretch of text are
split into pieces by Arrow, each piece is encoded once per Python worker and
looked up afterwards, and the ids are put together for all places of a word.
Texts with a character outside the plain ranges below, for which the split or
the case folding could differ, go through the tokenizer itself, and so do all
texts if the file has other rules.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PLAIN = "^[!-~\xc0-\u012f\u0131-\u024f\u0400-\u0481\u048a-\u04ff\u2010-\u2027]*$"
_LETTERS, _SYMBOLS = "a-zß-öø-ɏЀ-ҁҊ-ӿ", r"!-/:-@\[-`{-~×÷‐-‧"
_KNOWN = f"^[{_LETTERS}0-9{_SYMBOLS}]*$"  # after case folding
_PIECE = f"([{_LETTERS}]+|[0-9]|'(?:s|t|re|ve|m|ll|d)|[{_SYMBOLS}]+)"
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SLICE_BYTES = 4 << 20


def _byte_symbols() -> list[str]:
    """The printable symbol that byte-level vocabularies write for each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


class _Slots:
    """The ids of the pieces seen so far; arrays, as they take a fraction of a dictionary's memory."""

    def __init__(self, model):
        self.model, self.symbols = model, _byte_symbols()
        self.pieces = pa.array([""], pa.string())
        self.borders, self.flat = np.zeros(2, np.int64), np.zeros(0, np.uint32)

    def __len__(self) -> int:
        return len(self.pieces)

    def find(self, pieces: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each distinct piece begin in ``flat``, and their number; encodes the unknown ones."""
        at = pc.index_in(pieces, value_set=self.pieces)
        new = pieces.filter(at.is_null())
        at = at.fill_null(-1).to_numpy().astype(np.int64)
        if len(new):
            at[at < 0] = len(self) + np.arange(len(new))
            ids = [self._encode(p) for p in new.to_pylist()]
            self.pieces = pa.concat_arrays([self.pieces, new])
            self.borders = np.concatenate([self.borders, self.borders[-1] + np.cumsum([len(i) for i in ids])])
            self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(ids), np.uint32)])
        return self.borders[at], self.borders[at + 1] - self.borders[at]

    def _encode(self, piece: str) -> list[int]:
        written = piece if piece.isascii() else "".join([self.symbols[b] for b in piece.encode()])
        return [t.id for t in self.model.tokenize(written)]


def _joined(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of ``flat`` that begin at ``starts``, one after the other, and where each begins and the last ends."""
    borders = np.concatenate([[0], np.cumsum(sizes)])
    return flat[np.repeat(starts - borders[:-1], sizes) + np.arange(borders[-1])], borders


def _splits_into_words(tokenizer) -> bool:
    rules = json.loads(tokenizer.to_str())
    splits = (rules["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    steps = [n.get("type") for n in (rules["normalizer"] or {}).get("normalizers", [])]
    return (steps == ["NFC", "Replace", "Lowercase"] and splits[0].get("pattern") == {"Regex": _SPLIT}
            and rules["model"].get("end_of_word_suffix") == "</w>" and all(t["content"].startswith("<|") for t in rules["added_tokens"]))


class WordEncoder:
    """Encodes texts with one tokenizer file; starts its cache anew after ``cached_words`` pieces of words or 8 times as many ids.

    A full cache takes about 15 MB, which the worker holds on to between tasks.
    """

    def __init__(self, path: str, cached_words: int = 300_000):
        from tokenizers import Tokenizer
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.by_word = _splits_into_words(self.tokenizer)
        self.cached_words = cached_words
        self.slots = _Slots(self.tokenizer.model)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of one text (null: none) as unsigned 32-bit integers."""
        return next(self.encode_all(pa.array([text], pa.string())))

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text of an Arrow column, looked up together for about 4 MB of text at a time.

        Workers live on after a task, so Arrow's freed memory goes back to the system.
        """
        if not self.by_word:
            yield from (self._by_tokenizer(t.as_py()) for t in texts)
            return
        part = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // _SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        for a, b in zip(cuts, cuts[1:]):
            yield from self._by_word(texts.slice(a, b - a))
        pa.default_memory_pool().release_unused()

    def _by_tokenizer(self, text: str | None) -> np.ndarray:
        return np.array(self.tokenizer.encode(text or "", add_special_tokens=False).ids, np.uint32)

    def _by_word(self, texts: pa.Array) -> list[np.ndarray]:
        if not len(texts):
            return []
        if len(self.slots) > self.cached_words or len(self.slots.flat) > 8 * self.cached_words:
            self.slots = _Slots(self.tokenizer.model)
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        small = pc.utf8_lower(coded.dictionary)
        pieces = pc.ascii_split_whitespace(pc.replace_substring_regex(small, _PIECE, r"\1 "))
        parts = pieces.flatten().dictionary_encode()
        starts, sizes = self.slots.find(parts.dictionary)
        at = parts.indices.to_numpy()
        flat, borders = _joined(self.slots.flat, starts[at], sizes[at])
        borders = borders[pieces.offsets.to_numpy()]  # of each distinct word
        at = coded.indices.to_numpy()
        flat, ends = _joined(flat, borders[at], np.diff(borders)[at])
        places = words.offsets.to_numpy()
        found = np.split(flat, ends[places[1:-1]])
        plain = pc.and_(pc.match_substring_regex(coded.dictionary, _PLAIN), pc.match_substring_regex(small, _KNOWN))
        odd = pc.or_(pc.invert(plain), pc.match_substring(small, "<|")).to_numpy(zero_copy_only=False)
        for k in np.unique(np.searchsorted(places, np.flatnonzero(odd[at]), "right") - 1):
            found[k] = self._by_tokenizer(texts[int(k)].as_py())
        return found


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, kept from task to task."""
    return WordEncoder(path)
