"""Personal data by base patterns and bootstrapped contexts.

Emails, IP addresses, payment cards and phone numbers that fit a strict
pattern are the seeds. They and all other words and groups of words with digits
form a graph of instances (the written values) and lexical patterns (the word
before a value or after it, the value's shape, and both together). Patterns are
scored by how many of their instances are trusted, instances by their best
patterns, in turns. Values that a high-confidence pattern finds are added to
the seeds' spans.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandplan.llm.shipping import ship_package
from demandplan.session import fresh_dir

KINDS = ("email", "ip", "card", "phone", "secret")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SECRET = re.compile(r"""(?<==)\s*["']?([0-9a-f]{32,})(?![0-9a-z])""")
_DIGIT = re.compile(r"[0-9]")
_CANDIDATE = re.compile(r"[^\s0-9]{0,64}[0-9][^\s]*")
# Numbers written in groups, such as 555 123 4567.
_GROUPS = re.compile(r"(?<!\S)[+(]{0,2}[0-9][0-9().-]*+(?: \(?[0-9][0-9().-]*+(?![^\s,;:!?\"']))++")
_HEX = re.compile(r"(?=[0-9]*[A-Fa-f])[0-9A-Fa-f]{32,}")
_AFTER = re.compile(r"[^\w]{0,5}([^\W\d]+)")
# Letters and digits that a value needs at least to be taken for personal data by its context.
LEAST_SIZE = 6
_EDGE = re.compile(r"[A-Za-z0-9+](?:.*[A-Za-z0-9])?", re.DOTALL)
_RUN = re.compile(r"[0-9]+|[A-Za-z]+")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    last = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            yield "email", start, m.end()
            last = m.end()


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(d - 9 * (d > 9) for d in doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def base_spans(text: str | None) -> list[Span]:
    """(kind, start, end) of every email, ip, card and phone that fits its pattern, by start, then kind."""
    if not text:
        return []
    found = list(_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split("."))]
        for m in _CARD.finditer(text):
            digits = m.group().replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_DIGIT.findall(m.group())) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _brief(pattern: str) -> str:
    """A pattern as it is, or a digest of a very long one, so that different patterns stay apart."""
    return pattern if len(pattern) <= 64 else hashlib.blake2b(pattern.encode("utf-8", "replace"), digest_size=12).hexdigest()


def shape(value: str) -> str:
    """Runs of digits as their length, other runs of letters as ``a``: 10.0.0.1 has the shape 2.1.1.1. Long hexadecimal values are ``hex``."""
    if _HEX.fullmatch(value):
        return "hex"
    return _brief(_RUN.sub(lambda m: str(len(m.group())) if m.group()[0].isdigit() else "a", value))


def _neighbours(text: str, start: int, end: int) -> tuple[str, str]:
    """The word before a value, with an equals sign if one stands between, and the word after it; empty if there is none."""
    at = start
    while at and start - at <= 5 and not (text[at - 1].isalnum() or text[at - 1] == "_"):
        at -= 1
    first = at
    while first and (text[first - 1] == "_" or text[first - 1].isalnum() and not text[first - 1].isdecimal()):
        first -= 1
    after = _AFTER.match(text, end)
    return (_brief(text[first:at].lower()) + "=" * ("=" in text[at:start]) if first < at and start - at <= 5 else "",
            _brief(after[1].lower()) if after else "")


def _candidates(text: str, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Places of values with digits outside ``taken``: numbers in groups that are as long as a phone or card, and single words."""
    def free(places: Iterator[re.Match], used: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
        k = 0
        for m in places:
            inner = _EDGE.search(m.group())
            if inner is None:
                continue
            a, b = m.start() + inner.start(), m.start() + inner.end()
            while k < len(used) and used[k][1] <= a:
                k += 1
            if k == len(used) or used[k][0] >= b:
                yield a, b

    def one_number(m: re.Match) -> bool:
        sizes = [len(_DIGIT.findall(part)) for part in m.group().split()]
        return 7 <= sum(sizes) <= 19 and max(sizes) < 10  # a part of ten digits is a number of its own

    groups = list(free(filter(one_number, _GROUPS.finditer(text)), taken))
    yield from groups
    yield from free(_CANDIDATE.finditer(text), sorted([*taken, *groups]))


def mentions(text: str | None, base: list[Span]) -> list[dict]:
    """The base spans, secrets and all other values with digits, each with its shape and neighbouring words."""
    if not text or not _DIGIT.search(text):
        return []
    secrets = [("secret", m.start(1), m.end(1)) for m in _SECRET.finditer(text)] if "=" in text else []
    known = [*base, *secrets]
    free = [(None, a, b) for a, b in _candidates(text, sorted((a, b) for _, a, b in known))]
    out = []
    for kind, a, b in [*known, *free]:
        value = text[a:b]
        left, right = _neighbours(text, a, b)
        out.append({"kind": kind, "start": a, "end": b, "shape": shape(value), "left": left, "right": right,
                    "instance": hashlib.blake2b(value.encode("utf-8", "replace"), digest_size=12).hexdigest(),
                    "size": sum(map(str.isalnum, value))})
    return out


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
_MENTION = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("shape", pa.string()),
                      ("left", pa.string()), ("right", pa.string()), ("instance", pa.string()), ("size", pa.int64())])


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [base_spans(t.as_py()) for t in batch.column(2)]
        seen = [mentions(t.as_py(), s) for t, s in zip(batch.column(2), spans, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:2], pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in x] for x in spans], pa.list_(_SPAN)),
             pa.array(seen, pa.list_(_MENTION))], names=["doc_id", "text_id", "base", "mentions"])


def bootstrap(found: DataFrame, rounds: int = 2, trusted: float = 0.8, support: int = 5) -> DataFrame:
    """(row, kind, start, end) of the values that high-confidence patterns add to the seeds.

    ``found`` has one row per mention. A pattern counts with at least
    ``support`` distinct seeds; its confidence is the share of its instances
    that are trusted so far. Values of fewer than ``LEAST_SIZE`` letters and
    digits count against patterns but are never added.
    """
    graph = found.select("kind", "instance", F.explode(F.array(
        F.concat(F.lit("shape "), "shape"), F.concat(F.lit("both "), "left", F.lit(" "), "shape"),
        F.when(F.col("left") != "", F.concat(F.lit("after "), "left")),
        F.when(F.col("right") != "", F.concat(F.lit("before "), "right")))).alias("pattern")).where("pattern is not null").distinct()
    seeds = graph.where("kind is not null").groupBy("instance").agg(F.min("kind").alias("seed"))
    edges = graph.select("instance", "pattern").distinct().join(seeds, "instance", "left")
    belief = edges.withColumn("as", F.col("seed")).withColumn("score", F.when(F.col("seed").isNotNull(), 1.0).otherwise(0.0))
    for _ in range(rounds):
        total = belief.groupBy("pattern").agg(F.countDistinct("instance").alias("all"))
        patterns = (belief.where("as is not null").groupBy("pattern", "as")
                    .agg(F.sum("score").alias("sum"), F.count("seed").alias("seeds")).join(total, "pattern")
                    .select("pattern", F.col("as").alias("likely"), (F.col("sum") / F.col("all")).alias("confidence"), "seeds")
                    .where((F.col("confidence") >= trusted) & (F.col("seeds") >= support)))
        best = (edges.join(patterns, "pattern").groupBy("instance")
                .agg(F.max(F.struct("confidence", "likely")).alias("best")))
        belief = (edges.join(best, "instance", "left")
                  .withColumn("as", F.coalesce("seed", "best.likely"))
                  .withColumn("score", F.when(F.col("seed").isNotNull(), 1.0).otherwise(F.coalesce("best.confidence", F.lit(0.0))))
                  .drop("best"))
    accepted = belief.where("as is not null").select("instance", "as").distinct()
    return (found.where(f"kind = 'secret' or kind is null and size >= {LEAST_SIZE}").join(accepted, "instance")
            .select("row", F.coalesce("kind", "as").alias("kind"), "start", "end").distinct())


def _row() -> Column:
    """What spans belong to: a document's id with its text, as an id may repeat or be missing."""
    return F.struct(F.coalesce("doc_id", "text_id").alias("owner"), "text_id")


def private_spans(documents: DataFrame) -> DataFrame:
    """(doc_id, text_id, base, added) per row: lists of (kind, start, end) in code points, both by start.

    Every whole ``text`` is searched; null and empty ones have no spans.
    ``text_id`` is a hash that tells apart texts with the same ``doc_id`` or
    with none. Repeated rows stay repeated. Only values with digits and their
    neighbouring words are shuffled, never texts.
    """
    spark = ship_package(documents.sparkSession)
    path = fresh_dir(spark, "private")
    span = "struct<kind:string,start:long,end:long"
    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_id(), "text")
     .mapInArrow(_find, f"doc_id long, text_id long, base array<{span}>>, "
                        f"mentions array<{span},shape:string,left:string,right:string,instance:string,size:long>>")
     .write.parquet(path))
    rows = spark.read.parquet(path).withColumn("row", _row())
    added = (bootstrap(rows.select("row", F.explode("mentions").alias("m")).select("row", "m.*"))
             .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("more")))
    return rows.select("doc_id", "text_id", "base", "row").join(added, "row", "left").select(
        "doc_id", "text_id", "base",
        F.transform(F.coalesce("more", F.array()), lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"))).alias("added"))


def text_id() -> Column:
    """A hash of ``text``."""
    return F.xxhash64("text").alias("text_id")


def masked_text(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans the first and longest counts."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
            at = end
    return "".join([*out, text[at:]])


def masked(documents: DataFrame) -> DataFrame:
    """``documents`` with each private value in ``text`` replaced by its kind in brackets.

    All rows and columns are kept, rows without a ``doc_id`` and repeated ids
    included: every text is masked by its own spans.
    """
    spans = private_spans(documents).select(_row().alias("_row"), F.concat("base", "added").alias("_spans")).where(
        "size(_spans) > 0").dropDuplicates(["_row"])
    owner = F.struct(F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("owner"), text_id())
    joined = documents.withColumn("_row", owner).join(spans, "_row", "left").select(*documents.columns, "_spans")
    names, place = documents.columns, documents.columns.index("text")

    def mask(batches):
        for batch in batches:
            texts = [t.as_py() if not s.is_valid else masked_text(t.as_py(), [tuple(x.values()) for x in s.as_py()])
                     for t, s in zip(batch.column(place), batch.columns[-1], strict=True)]
            columns = [*batch.columns[:-1]]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return joined.mapInArrow(mask, documents.schema)
