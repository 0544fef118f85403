"""Line de-duplication, prefix trees and vector codes against brute force. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandplan.llm import line_dedup, prefix_trie, vector_codes

SPACE = " \t\n\x0b\x0c\r"


def lower_ascii(s):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in s)


def brute_force_lines(rows):
    """{doc_id: (lines, dropped, kept text)} for distinct ids."""
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[lower_ascii(line.strip(SPACE))].add(doc_id)
    out = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(k := lower_ascii(x.strip(SPACE))) < 10 or min(holders[k]) == doc_id]
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


@pytest.fixture(scope="module")
def lined_texts():
    r = random.Random(7)
    lines = ["short", "A common line", "  a COMMON line\t", "Ünïcode zeile", "ÜNÏCODE zeile", "ten chars.", "nine char", "", " \x0b ",
             " no-break space line", *(f"line number {k}" for k in range(40))]
    rows = [(k * 3, "\n".join(r.choices(lines, k=r.randint(0, 12)))) for k in range(300)]
    return [*rows, (1, None), (2, ""), (4, "\n\n"), (5, "A common line\nA common line\nlast"), (10**15, "ä" * 200_000 + "\nA common line\r")]


@pytest.mark.parametrize("partitions", [1, 8, 61])
def test_lines_equal_brute_force(spark, lined_texts, partitions):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        docs = spark.createDataFrame([(i, t, 1, "x") for i, t in lined_texts], "doc_id long, text string, line int, keep string").repartition(3)
        got = line_dedup.with_kept_text(docs, line_dedup.kept_lines(docs)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in got} == brute_force_lines(lined_texts)
    assert len(got) == len(lined_texts)


def test_lines_of_repeated_and_missing_ids(spark):
    rows = [(1, "the first line\nown line of one"), (1, "the first line\nown line of one"), (1, "the first line\nanother text"),
            (2, "the first line\nend"), (None, "the first line\nnobody's line"), (None, "nobody's line\nalone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = line_dedup.with_kept_text(docs, line_dedup.kept_lines(docs)).collect()
    texts = sorted((r.doc_id or 0, r.text) for r in got)
    assert texts[2:] == [(1, "the first line\nanother text"), (1, "the first line\nown line of one"), (1, "the first line\nown line of one"), (2, "end")]
    assert sorted(t.count("nobody") for _, t in texts[:2]) == [0, 1] and not any("first" in t for _, t in texts[:2])
    assert line_dedup.kept_lines(docs.limit(0)).count() == 0


def brute_force_tree(turns):
    """Rows per node, computed from the rebuilt conversations themselves."""
    own = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(v)] for c, v in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(own):
        h = zlib.crc32(str(c).encode()) % 9
        whole = own.get(c - c % 5, [])[:h] + own[c][h:]
        for d in range(len(whole) + 1):
            members[tuple(whole[:d])].append(c)
        ends[tuple(whole)].append(c)
    out = set()
    for node, convs in members.items():
        under = [n for n in members if n[:len(node)] == node]
        children = [n for n in under if len(n) == len(node) + 1]
        leaves = [n for n in under if not any(m[:len(n)] == n and len(m) > len(n) for m in under)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in under if n)
        out.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children), len(leaves), saved,
                 hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return out


@pytest.fixture(scope="module")
def turns():
    r = random.Random(11)
    out = [(c, t, r.choice(["user", "assistant", None]), r.choice(["", "hello", "grüße", None, "a longer turn"]))
           for c in r.sample(range(150), 110) for t in [*range(r.randint(1, 11))]]
    out += [(7, None, "user", "no number"), (7, None, "user", "no number"), (None, 0, "user", "no conversation")]
    return out + [(10**12, t, "user", f"turn {t % 3}") for t in range(60)]


def tree(spark, turns):
    rows = spark.createDataFrame([(*t, 5, 0) for t in turns], "conv_id long, turn long, role string, text string, depth int, node int")
    conv = F.col("conv_id")
    return prefix_trie.prefix_tree(rows.repartition(3), conv - conv % 5, F.crc32(conv.cast("string").cast("binary")) % 9)


def test_prefix_tree_equals_brute_force(spark, turns):
    found = tree(spark, turns).collect()
    assert {tuple(r)[:8] for r in found} == brute_force_tree(turns)
    assert len(found) == len({tuple(r)[:8] for r in found})
    by_number = {(c, t): (role or "", text or "") for c, t, role, text in turns if c == 10**12}
    assert {by_number[r.turn_conv_id, r.turn_place - 1] for r in found if r.turn_conv_id == 10**12} <= {("user", f"turn {k}") for k in range(3)}
    assert tree(spark, turns[:1]).count() <= 2
    assert prefix_trie.prefix_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string"), F.col("conv_id"), F.lit(1)).count() == 0


def test_equal_keys_of_different_turns_are_noticed(spark, turns, monkeypatch):
    key = prefix_trie.turn_key
    monkeypatch.setattr(prefix_trie, "turn_key", lambda role, text, salt: F.lit("1" * 32) if salt == 0 else key(role, text, salt))
    few = [t for t in turns if t[0] is not None and t[0] < 40]
    assert {tuple(r)[:8] for r in tree(spark, few).collect()} == brute_force_tree(few)


def test_long_id_lists_are_digested_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_LIST_BYTES", 10)
    r = prefix_trie._lists(iter([prefix_trie.pa.RecordBatch.from_pydict({"node": [b"a"] * 9 + [b"b"], "conv_id": [*range(95, 104), 5]})]))
    pieces = list(r)
    assert len(pieces) > 2
    got = {n: d for b in prefix_trie._digests(iter(pieces)) for n, d in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True)}
    assert got == {b"a": hashlib.sha256(b"95,96,97,98,99,100,101,102,103").hexdigest(), b"b": hashlib.sha256(b"5").hexdigest()}


def test_products_are_associative():
    a, b, c = (5, 9), (2**126 + 3, 17), (11, 2**100)
    p = prefix_trie.product
    assert p(p(a, b), c) == p(a, p(b, c)) and p(a, prefix_trie.UNIT) == a == p(prefix_trie.UNIT, a)


@pytest.mark.parametrize(("size", "wide"), [(1, 5), (3, 4), (16, 1000), (21, 50)])
def test_nearest_entry_equals_a_full_search(size, wide):
    r = np.random.default_rng(size)
    parts, entries = r.integers(-wide, wide, (3000, size)), r.integers(-wide, wide, (200, size))
    entries[50:60] = entries[0:10]
    index, distance = vector_codes.nearest_entries(parts, entries)
    full = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (index == full.argmin(axis=1)).all() and (distance == full.min(axis=1)).all()


def test_transform_is_orthogonal_and_ordered():
    h = vector_codes.sequency_transform(16)
    assert (h @ h.T == 16 * np.eye(16, dtype=int)).all()
    assert [(row[1:] != row[:-1]).sum() for row in h] == list(range(16))


def brute_force_codes(rows):
    kept = sorted((i, np.floor(np.array(v, np.float64) * 1024).astype(np.int64)) for i, v in rows
                  if v is not None and all(x is not None and np.isfinite(x) for x in v))
    x = np.stack([v for _, v in kept]).reshape(len(kept), 4, -1)
    books = x[:256].transpose(1, 0, 2).copy()

    def assign():
        d = ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
        return d.argmin(axis=2), d.min(axis=2).sum(axis=1)

    for _ in range(4):
        chosen, _ = assign()
        for p in range(4):
            for k in set(chosen[:, p].tolist()):
                own = x[chosen[:, p] == k, p]
                books[p, k] = own.sum(axis=0) // len(own)
    chosen, error = assign()
    return {i: (bytes(c.tolist()), int(e)) for (i, _), c, e in zip(kept, chosen, error, strict=True)}, books


@pytest.mark.parametrize("count", [40, 700])
def test_vector_codes_equal_brute_force(spark, count):
    r = np.random.default_rng(3)
    rows = [(int(i), (r.normal(0, 0.3, 12) + i % 7 * 0.2).astype(np.float32).tolist()) for i in r.permutation(count)]
    rows += [(-1, None), (-2, [None, *[0.5] * 11]), (-3, [float("nan"), *[0.5] * 11]), (-4, [float("-inf"), *[0.5] * 11])]
    table = spark.createDataFrame([(i, v, i % 3 if i % 4 else None, 1, "x") for i, v in rows],
                                  "vec_id long, embedding array<float>, label int, code int, entry string").repartition(5)
    codes, books = vector_codes.compress(table)
    want, want_books = brute_force_codes(rows)
    assert {x.vec_id: (bytes(x.code), x.error) for x in codes.collect()} == want
    assert (books == want_books).all()


def test_vectors_of_odd_lengths_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [0.5, 0.25, -0.5], 1), (1, [0.5], 1), (None, [], None), (3, [0.5, 0.25, -0.5, 0.0, 1.0], 2)],
                                  "vec_id long, embedding array<float>, label int")
    codes, books = vector_codes.compress(table)
    assert books.shape == (4, 3, 2) and codes.count() == 4
    for rows in (table.limit(0), table.limit(0).selectExpr("vec_id", "cast(null as array<float>) embedding", "label")):
        codes, books = vector_codes.compress(rows)
        assert codes.count() == 0 and books.size == 0
    huge = table.selectExpr("vec_id", "array(float(1e9)) embedding", "label")
    with pytest.raises(Exception, match="beyond 64 bits"):
        vector_codes.compress(huge)
