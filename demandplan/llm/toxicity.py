"""Toxicity by compression distance.

Two zstandard dictionaries are compared, one for ordinary text and one for toxic
text. A toxic passage shrinks more with the second than with the first. Every
text is cut into short windows of whole words; each window's difference in
compressed length is its evidence, and the evidence per text is turned into a
score with cut-offs calibrated on the training rows.

The toxic dictionary is made of what sets toxic text apart (word beginnings
and words that toxic rows use several times as often) and carries the ordinary
dictionary as its tail, so that both price ordinary words alike and only toxic
wording makes a difference.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandplan.llm.shipping import ship_package

WINDOW = 16
LEVEL = 9
# zstandard looks for no match in the last bytes of its input; this tail keeps
# them clear of the text and costs the same with either dictionary.
_TAIL = b"\n" * 12


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionary contents, the least gain in bytes that counts as evidence, and the logistic calibration."""

    ordinary: bytes
    toxic: bytes
    least_gain: int = 1
    weights: tuple[float, float, float] = (-6.0, 0.0, 0.0)


def windows(text: str, size: int = WINDOW) -> Iterator[bytes]:
    """The lower-cased text in consecutive windows of about ``size`` characters, cut at spaces where there are any."""
    text = " " + text.lower().replace("\n", " ")
    at, end = 0, len(text)
    while at < end:
        cut = text.find(" ", at + size, at + 2 * size)
        cut = min(at + size, end) if cut < 0 else cut
        yield (text[at:cut] + " ").encode("utf-8", "replace") + _TAIL
        at = cut


def _compressor(content: bytes) -> zstd.ZstdCompressor:
    params = zstd.ZstdCompressionParameters.from_level(
        LEVEL, hash_log=15, chain_log=15, source_size=4 * WINDOW, dict_size=max(len(content), 8), min_match=6,
        write_content_size=0, write_checksum=0, write_dict_id=0)
    if len(content) < 8:
        return zstd.ZstdCompressor(compression_params=params)
    data = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(compression_params=params)
    return zstd.ZstdCompressor(dict_data=data, compression_params=params)


@lru_cache(maxsize=2)
def _pair(ordinary: bytes, toxic: bytes):
    return _compressor(ordinary).compress, _compressor(toxic).compress


def gains(model: ToxicityModel, text: str | None) -> np.ndarray:
    """Bytes that the toxic dictionary saves over the ordinary one, per window."""
    plain, toxic = _pair(model.ordinary, model.toxic)
    return np.array([len(plain(w)) - len(toxic(w)) for w in windows(text or "")], np.int64)


def _evidence(model: ToxicityModel, text: str | None) -> tuple[float, float]:
    """Evidence in all windows together, and per window, both on a log scale."""
    g = gains(model, text)
    total = float((g >= model.least_gain).sum())
    return math.log1p(total), math.log1p(100 * total / (len(g) + 20))


def score(model: ToxicityModel, text: str | None) -> float:
    """0 (ordinary) to 1 (toxic); null and empty texts get the score of no evidence."""
    a, b = _evidence(model, text)
    w = model.weights
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, w[0] + w[1] * a + w[2] * b))))


def _beginnings(text: str) -> set[str]:
    words = set(text.lower().split())
    return {" " + w[:k] for w in words for k in (4, 5, 6, 7, 8)} | {f" {w} " for w in words if len(w) < 12}


def _surprise(n: int, m: int, n_toxic: int, n_plain: int) -> float:
    """Log-likelihood ratio of ``n`` toxic and ``m`` ordinary rows with a term against equal shares of both."""
    share = (n + m) / (n_toxic + n_plain)
    cells = ((n, n_toxic * share), (m, n_plain * share), (n_toxic - n, n_toxic * (1 - share)), (n_plain - m, n_plain * (1 - share)))
    return 2 * sum(seen * math.log(seen / expected) for seen, expected in cells if seen)


def _distinctive(a: Counter, b: Counter, n_toxic: int, n_plain: int) -> list[str]:
    """Beginnings that are significantly likelier in toxic rows, the strongest last; of nested ones the best.

    The more beginnings are tried, the more of them stand out by chance, so the
    evidence asked for grows with the logarithm of their number.
    """
    found, least = [], 3 * math.log(max(len(a), 2))
    for x, n in a.items():
        odds = math.log((n + 0.5) * (n_plain + 1) / (n_toxic + 1) / (b[x] + 0.5))
        surprise = _surprise(n, b[x], n_toxic, n_plain)
        if odds > 1.2 and surprise > least:
            found.append((round(surprise, 6), len(x), x))
    chosen: list[str] = []
    for _, _, x in sorted(found, reverse=True):
        if not any(x in c or c in x for c in chosen):
            chosen.append(x)
    return chosen[::-1]


def _foils(chosen: list[str], plain: list[str], per_term: int = 12) -> bytes:
    """Ordinary words that share their spelling with toxic wording, so that it is not taken for evidence there."""
    words = Counter(w for t in plain for w in set(t.lower().split()))
    parts = {x[i:i + 5]: x for x in chosen for i in range(1, len(x) - 4)}
    found: dict[str, list[str]] = {}
    for w, _ in sorted(words.items(), key=lambda item: (-item[1], item[0])):
        for i in range(len(w) - 4):
            x = parts.get(w[i:i + 5])
            if x and x.strip() not in w[:len(x)] and len(found.setdefault(w[i:i + 5], [])) < per_term:
                found[w[i:i + 5]].append(f" {w} ")
    return "".join(w for group in found.values() for w in group).encode("utf-8", "replace")


def fit(rows: list[tuple[str, int]], dictionary_bytes: int = 6000) -> ToxicityModel:
    """Train both dictionaries and calibrate on (text, label) rows. Without both labels nothing counts as toxic."""
    rows = list(dict.fromkeys(rows))
    toxic = [t for t, y in rows if y == 1 and t]
    plain = [t for t, y in rows if y == 0 and t]
    if not toxic or not plain:
        return ToxicityModel(b"", b"")
    a, b = Counter(), Counter()
    for counts, texts in ((a, toxic), (b, plain)):
        for t in texts:
            counts.update(_beginnings(t))
    chosen = _distinctive(a, b, len(toxic), len(plain))
    samples = [w for t in plain for w in windows(t, 4 * WINDOW)]
    try:
        ordinary = zstd.train_dictionary(dictionary_bytes, samples).as_bytes()
    except zstd.ZstdError:  # too little text to train on: take it as it is
        ordinary = b"".join(samples)[-dictionary_bytes:]
    ordinary += _foils(chosen, plain)
    wording = "".join(chosen).encode("utf-8", "replace")
    model = ToxicityModel(ordinary + b"\x01" * len(wording), ordinary + wording)
    return _calibrate(model, rows)


def _calibrate(model: ToxicityModel, rows: list[tuple[str, int]], false_alarm: float = 3.0) -> ToxicityModel:
    """Logistic regression on the evidence of the training rows; an ordinary row weighs ``false_alarm`` toxic ones."""
    x = np.array([(1.0, *_evidence(model, t)) for t, _ in rows])
    y = np.array([float(v) for _, v in rows])
    cost = np.where(y == 1, 1.0, false_alarm)
    w = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        h = (x * (cost * p * (1 - p))[:, None]).T @ x + np.diag([1e-6, 1e-2, 1e-2])
        w += np.linalg.solve(h, x.T @ (cost * (y - p)) - np.array([0, 1e-2, 1e-2]) * w)
    return ToxicityModel(model.ordinary, model.toxic, model.least_gain, tuple(map(float, w)))


def training_rows(documents: DataFrame, labels: DataFrame, per_label: int = 2000) -> list[tuple[str, int]]:
    """A bounded sample to fit on: at most ``per_label`` rows of each label, the first by a hash of the text.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic``. Rows are chosen by id and hash alone; only the chosen texts, kept
    whole, reach the driver.
    """
    texts = documents.where("text is not null").select("doc_id", "text", F.xxhash64("text").alias("place"))
    keys = texts.select("doc_id", "place").join(labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")), "doc_id")
    first = [keys.where(F.col("toxic") == label).orderBy("place", "doc_id").limit(per_label) for label in (0, 1)]
    chosen = F.broadcast(first[0].unionByName(first[1]))
    rows = texts.join(chosen, ["doc_id", "place"]).select("toxic", "place", "text").collect()
    return [(r.text, r.toxic) for r in sorted(rows)]


def toxicity_scores(rows: DataFrame, model: ToxicityModel, text: str = "text", keep_text: bool = False) -> DataFrame:
    """``rows`` without its text, plus ``score``: every whole text judged by the model.

    With ``keep_text`` the text stays, before the score. Null and empty texts get the score of no evidence; repeated rows stay repeated.
    """
    shared = ship_package(rows.sparkSession).sparkContext.broadcast(model)
    kept = [c for c in rows.columns if c not in (text, "score")]

    def judge(batches):
        for batch in batches:
            scores = [score(shared.value, t.as_py()) for t in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(returned)], pa.array(scores, pa.float64())],
                                             names=[*returned, "score"])

    returned = [*kept, text] if keep_text else kept
    schema = rows.select(*returned).schema.add("score", "double")
    return rows.select(*kept, text).mapInArrow(judge, schema)
