"""The corpus operators on small rows, odd ones included. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from demandplan.llm import decontaminate, jaccard, language, licenses, packing, private_data, queries, simhash, token_files, toxicity
from demandplan.llm.wordpieces import WordEncoder

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR has no word tokenizer")
SCHEMA = "doc_id long, text string, lang string, score double, spans string"  # with names that results use too


def prose(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choice(["ka", "lo", "mi", "ter", "un", "sa"]) for _ in range(r.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    base, other = prose(1, 300), prose(2, 200)
    near = [*base[:150], "changed", *base[151:]]
    far = [*base[:150], *prose(3, 150)]
    out = [" ".join(base), " ".join(near), " ".join(far), " ".join(other), " ".join(base), None, "", " \n", "one two", "ONE  two",
           " ".join(prose(4, 30_000))]
    out += [" ".join([*base[:60], *prose(k, 40)]) for k in range(10, 30)]  # a passage that many share
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(k, t, "en" if k % 2 else None, None, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def brute_force_classes(texts):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("limit", "broadcast"), [(1_000_000, 10), (1_000_000, 0), (100, 10_000)])
def test_near_duplicates_equal_brute_force(documents, texts, limit, broadcast, monkeypatch):
    monkeypatch.setattr(jaccard, "BROADCAST_IDS", broadcast)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicate_classes(documents, limit).collect()}
    assert got == brute_force_classes(texts)


def test_shown_shingles_are_not_written(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(jaccard, "fresh_dir", lambda session, name: f"{scratch_dir}/{name}")
    r = random.Random(8)
    texts = [" ".join(f"{r.randrange(16**5):05x}" for _ in range(1000)) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0]])), "doc_id long, text string")
    assert jaccard.near_duplicate_classes(docs).where("component_id <> doc_id").count() == 1
    written = sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(scratch_dir) for f in names)
    assert written < sum(map(len, texts)) / 5


def test_region_join_equals_brute_force():
    r = np.random.default_rng(5)
    sets = [np.unique(r.integers(0, 60, r.integers(5, 60))) for _ in range(200)]
    root = {i: i for i in range(200)}
    for a, b in jaccard.join_region(np.arange(200), sets):
        old, new = max(root[a], root[b]), min(root[a], root[b])
        root = {k: new if v == old else v for k, v in root.items()}
    want = list(range(200))
    for i in range(200):
        for j in range(i):
            common = len(np.intersect1d(sets[i], sets[j]))
            if 100 * common >= 75 * (len(sets[i]) + len(sets[j]) - common):
                want = [min(want[i], want[j]) if x in (want[i], want[j]) else x for x in want]
    assert [root[i] for i in range(200)] == want


@needs_tokenizer
def test_cached_words_encode_like_the_tokenizer():
    e, r = WordEncoder(TOKENIZER, cached_words=50), random.Random(3)
    parts = ["don't", " ", "\n", "É", "ß", "_", "12", "...", "²", "\x1c", "Ж", "İ", "́", "<|endoftext|>", "word", "'ll", "中"]
    for _ in range(2000):
        t = "".join(r.choices(parts, k=r.randint(0, 9)))
        assert e.encode(t).tolist() == e.tokenizer.encode(t, add_special_tokens=False).ids


@needs_tokenizer
def test_every_character_encodes_like_the_tokenizer():
    e = WordEncoder(TOKENIZER)
    texts = [f"a{chr(c)}b {chr(c)} X{chr(c)}" for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    want = e.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert all(got.tolist() == w.ids for got, w in zip(e.encode_all(pa.array(texts)), want, strict=True))


@needs_tokenizer
def test_long_columns_are_encoded_a_part_at_a_time():
    e = WordEncoder(TOKENIZER)
    texts = [" ".join(f"w{k}x{i}" for i in range(20_000)) for k in range(40)]
    found = e.encode_all(pa.array(texts))
    first = next(found)
    assert len(e.slots) < 40 * 20_000 / 4
    assert first.tolist() == e.tokenizer.encode(texts[0], add_special_tokens=False).ids
    assert len(list(found)) == 39


@needs_tokenizer
def test_rare_words_do_not_fill_the_worker():
    e = WordEncoder(TOKENIZER)
    words = ["".join(w) for w in itertools.islice(itertools.product("abcdefghij", repeat=6), 400_000)]
    for k in range(0, len(words), 20_000):
        e.encode(" ".join(words[k:k + 20_000]))
    assert len(e.slots) < 330_000


@needs_tokenizer
def test_words_that_differ_in_marks_and_case_are_encoded_once():
    e = WordEncoder(TOKENIZER)
    text = " ".join(f"{a}{w}{b}" for w in ("Thorn", "thorn", "THORN") for a in ("", "(", "'") for b in ("", ",", ".", "7", "'s"))
    assert e.encode(text).tolist() == e.tokenizer.encode(text, add_special_tokens=False).ids
    assert len(e.slots) < 12


def test_near_duplicates_show_short_keys_in_common():
    words = [f"w{i}" for i in range(400)]
    texts = pa.array([" ".join(words), " ".join(words[:350])])
    (batch,) = jaccard._shown_shingles([pa.RecordBatch.from_arrays([pa.array([1, 2]), texts], names=["doc_id", "text"])])
    a, b = (np.array(keys) for keys in batch.column("keys").to_pylist())
    assert max(np.abs(a).max(), np.abs(b).max()) <= 2**39
    assert len(np.intersect1d(a, b)) > 350 / 8


def test_toxicity_scores_can_keep_the_text(spark):
    docs = spark.createDataFrame([(1, "some words", "en"), (2, None, "de")], "doc_id long, text string, lang string")
    got = toxicity.toxicity_scores(docs, toxicity.ToxicityModel(b"", b""), keep_text=True)
    assert got.columns == ["doc_id", "lang", "text", "score"]
    assert sorted((r.doc_id, r.lang, r.text) for r in got.collect()) == [(1, "en", "some words"), (2, "de", None)]


def test_files_with_other_rules_encode_by_the_tokenizer():
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR has no byte-level tokenizer")
    e = WordEncoder(path)
    for text in ("Two  Words\n", "AZƏRBAYCAN", ""):
        assert e.encode(text).tolist() == e.tokenizer.encode(text, add_special_tokens=False).ids


@needs_tokenizer
def test_token_files_round_trip(spark, documents, texts, scratch_dir):
    path = f"{scratch_dir}/tokens"
    token_files.write_token_files(documents, path, TOKENIZER, 2)
    rows = token_files.token_starts(spark, path).join(token_files.token_checksums(spark, path), ["shard", "row"]).orderBy("doc_id").collect()
    start, e = 0, WordEncoder(TOKENIZER).tokenizer
    for r, t in zip(rows, texts, strict=True):
        ids = np.array([*e.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@needs_tokenizer
def test_every_token_is_packed_once_in_order(documents, texts):
    pieces = packing.pack_documents(documents, TOKENIZER, 1).toPandas()
    e, total = WordEncoder(TOKENIZER), 0
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.append(e.encode(texts[doc_id]), 1).astype("<u4")
        assert own.start.tolist() == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() == len(ids)
        assert all(zlib.crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32 for p in own.itertuples())
        total += len(ids)
    for _, s in pieces.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *np.cumsum(s.length)[:-1]] and s.length.sum() <= 2048
    assert pieces.length.sum() == total and pieces.doc_id.nunique() == len(texts)


def test_cuts_are_the_cheapest():
    r = random.Random(8)
    for _ in range(50):
        ends = sorted(r.sample(range(1, 40), 12))
        ends = [e for e in ends if e] + [40]
        if max(b - a for a, b in zip([0, *ends], ends)) > 16:
            continue
        prices = [r.randint(0, 5) for _ in ends]
        best = {0: 0}
        for e, p in zip(ends, prices):
            best[e] = p + min(best[s] + (0 if (e - s) & (e - s - 1) == 0 and e > 8 else 16 - e + s) for s in best if 0 < e - s <= 16)
        cuts = packing.best_cuts(ends, prices, 16)
        cost = sum(prices[ends.index(b)] + (0 if (b - a) & (b - a - 1) == 0 and b > 8 else 16 - b + a) for a, b in zip([0, *cuts], cuts))
        assert cost == best[40]


def test_private_data(spark):
    rows = ["mail a@b.co, b@c.d-e.f", "10.0.0.1 and 300.1.1.1", "card 4111 1111-1111 1111!", "call +1 (555) 010-9999", None, "", "7" * 5000 + ".1.1.1"]
    got = {r.doc_id: [s.kind for s in r.base] for r in private_data.private_spans(
        spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()}
    assert got == {0: ["email", "email"], 1: ["ip"], 2: ["card"], 3: ["phone"], 4: [], 5: [], 6: []}
    # A value behind the word that introduces many known ones is found without fitting a pattern itself.
    known = [(k, f"host 10.1.{k}.7 up", 1) for k in range(20, 40)] + [(99, "host 10.1.777.7 up", 1)]
    df = spark.createDataFrame(known, "doc_id long, text string, spans int")
    assert [s.kind for s in private_data.private_spans(df).where("doc_id = 99").first().added] == ["ip"]
    masked = {r.doc_id: r.text for r in private_data.masked(df).collect()}
    assert masked[20] == "host [IP] up" and len(masked) == 21


def test_every_row_is_masked_by_its_own_spans(spark):
    # Addresses made up for the test.
    rows = [(1, "nothing private stands in this row at all"), (1, "write to a.b@example.org today"), (None, "or to c@example.org"),
            (None, "nobody is named here"), (2, "or to c@example.org"), (2, "or to c@example.org"), (3, None), (None, None), (4, "")]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id int, text string, _spans2 string")
    got = private_data.masked(df)
    assert got.schema == df.schema
    want = [(i, t and re.sub(r"[a-c.]+@example.org", "[EMAIL]", t), "x") for i, t in rows]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))


def test_masking_takes_linear_time():
    def seconds(n):
        text = "a@b.co and " * n
        start = time.process_time()
        spans = private_data.base_spans(text)
        private_data.mentions(text, spans)
        assert private_data.masked_text(text, spans) == "[EMAIL] and " * n
        return time.process_time() - start
    seconds(1000)
    assert seconds(100_000) < 40 * max(seconds(10_000), 0.01)


def test_very_long_values_and_words_are_told_apart():
    long = "x1" * 3000
    assert [m["end"] - m["start"] for m in private_data.mentions(f"key {long}", [])] == [6000]
    a, b = (private_data.mentions(f"{'w' * 100}{c} {long}{c}9.", [])[0] for c in "pq")
    assert a["left"] != b["left"] and private_data.shape("1-2" * 40 + "3") != private_data.shape("1-2" * 40 + "33")


def test_private_data_in_known_contexts(spark):
    # Phones and keys made up for the test.
    key = "0123456789abcdef" * 2
    rows = [f"phone: +1 (555) 010-{k} or later" for k in range(1000, 1030)] + [f'token = "{k}{key}" set' for k in range(30)]
    odd = ["phone: 555-123-4567", "phone: 555 123 4567 or later", "phone 12", f'TOKEN = "{key.upper()}"', "room 555-123-4567 9", "+1 (555) 010-1000 4000 5000"]
    df = spark.createDataFrame(list(enumerate(odd + rows)), "doc_id long, text string")
    added = {r.doc_id: [(s.kind, odd[r.doc_id][s.start:s.end]) for s in r.added]
             for r in private_data.private_spans(df).where(f"doc_id < {len(odd)}").collect()}
    assert added == {0: [("phone", "555-123-4567")], 1: [("phone", "555 123 4567")], 2: [], 3: [("secret", key.upper())],
                     4: [("phone", "555-123-4567")], 5: []}


def test_languages(spark):
    def rows(letters, lang, n):
        r = random.Random(lang)
        return [(" ".join("".join(r.choices(letters, k=4)) for _ in range(40)), lang) for _ in range(n)]
    train = spark.createDataFrame(rows("aeioukl", "xx", 10) + rows("rstnmyz", "yy", 10) + [(None, "xx"), ("q", None)], "text string, lang string")
    profiles = language.language_profiles(train)
    test = spark.createDataFrame([(t, g, 1.0) for t, g in rows("aeioukl", "xx", 3) + rows("rstnmyz", "yy", 3)] + [("12 !", "und", 1.0), (None, "und", 1.0)], "text string, lang string, score double")
    assert all(r.lang_pred == r.lang for r in language.identify_language(test, profiles).collect())
    assert {r.lang_pred for r in language.identify_language(test, []).collect()} == {"und"}


def test_toxicity(spark):
    def text(k, toxic):
        words = prose(k, 80)
        if toxic:
            words[10::20] = ["grumblefluff", "snortwaddle", "grumblefluff", "snortwaddle"]
        return " ".join(words)
    model = toxicity.fit([(text(k, k % 4 == 0), int(k % 4 == 0)) for k in range(200)])
    got = toxicity.toxicity_scores(spark.createDataFrame([(k, text(k, k % 2 == 0), "x") for k in range(300, 340)] + [(-1, None, "x"), (-3, "", "x")], "id long, text string, score string"), model).collect()
    right = sum((r.score >= 0.7) == (r.id % 2 == 0) for r in got)
    assert right >= 38 and all(0 <= r.score <= 1 for r in got)
    assert toxicity.score(toxicity.fit([]), "anything") < 0.5


def test_rare_toxic_wording_is_learned():
    r = random.Random(6)
    rare = ["".join(r.choices("bcdfghjpqvwxyz", k=10)) for _ in range(45)]  # each in 2.2% of the toxic rows
    rows = [(" ".join([*prose(k, 10), *([rare[k // 2 % 45]] if k % 2 else []), *prose(-k, 10)]), k % 2) for k in range(2000)]
    model = toxicity.fit(rows)
    assert all(toxicity.gains(model, f"ka {w} lo").max() >= model.least_gain for w in rare)


def test_toxicity_is_learned_from_whole_texts(spark):
    long = "calm words " * 1000 + "grumblefluff"
    documents = spark.createDataFrame([(1, long), (2, "calm"), (3, None), (4, "no label"), (5, "odd label"), (None, long)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (5, None), (6, 0), (None, 1)], "doc_id long, toxic int")
    assert toxicity.training_rows(documents, labels) == [("calm", 0), (long, 1)]
    assert toxicity.training_rows(documents, labels.limit(0)) == []


def test_leaks(spark, texts):
    items = [(k, " ".join(prose(100 + k, 30)).capitalize() + ". " + " ".join(prose(200 + k, 6)) + ".") for k in range(40)] + [(77, None), (78, "")]
    docs = [(k, " ".join(prose(300 + k, 200)) + (" " + items[k][1] + " " if k < 5 else "") + " ".join(prose(400 + k, 90))) for k in range(20)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    frame = spark.createDataFrame([*docs, (50, None), (51, "")], "doc_id long, text string")
    for at_once in (5000, 7):
        got = decontaminate.benchmark_leaks(frame, bench, at_once).collect()
        assert sorted((r.doc_id, r.item_id) for r in got) == [(k, k) for k in range(5)]
    assert decontaminate.benchmark_leaks(frame, bench.where("false")).count() == 0


def test_licenses(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c.txt", "nothing here"), ("a/d.txt", "words\nLicensed under the Apache License, Version 2.0.\nmore"),
             ("x/y.txt", None), ("x/z.txt", "this is with or without licence"), (None, "Released under the MIT License.")]
    got = {r.path: (r.license, r.source) for r in licenses.license_scan(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c.txt": ("MIT", "a/LICENSE"), "a/d.txt": ("Apache-2.0", "a/d.txt"),
                   "x/y.txt": (None, None), "x/z.txt": (None, None)}


def test_real_notices_are_recognised(spark):
    """Notices as files carry them, with holders, comment marks and wording of their own."""
    gpl3 = ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software "
            "Foundation, Inc. <https://fsf.org/>\n Everyone is permitted to copy and distribute verbatim copies\n of this license document, but "
            "changing it is not allowed.\n\n                            Preamble\n\n  The GNU General Public License is a free, copyleft license "
            "for\nsoftware and other kinds of works.\n")
    apache = ("# Copyright 2021 The Example Authors\n#\n# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this "
              "file except in compliance with the License.\n# You may obtain a copy of the License at\n#\n#     https://www.apache.org/licenses/"
              "LICENSE-2.0\n#\nimport os\n")
    gpl2 = ("/* This file is part of Example.\n *\n * Example is free software; you can redistribute it and/or modify\n * it under the terms of the GNU "
            "General Public License as published by\n * the Free Software Foundation; either version 2 of the License, or\n * (at your option) any later "
            "version.\n */\nint main() { return 0; }\n")
    bsd = ("Copyright (c) 2019, Jane Example\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with or without\nmodification, are "
           "permitted provided that the following conditions are met:\n\n* Redistributions of source code must retain the above copyright notice, this\n  "
           "list of conditions and the following disclaimer.\n\n")
    names = ("* Neither the name of Example nor the names of its\n  contributors may be used to endorse or promote products derived from\n  this software "
             "without specific prior written permission.\n")
    files = {"a/x.c": ("MIT", "MIT License"), "b/x.c": ("MIT", "// SPDX-License-Identifier: MIT\nint a;"), "e/COPYING": ("GPL-3.0", gpl3), "e/y": ("GPL-3.0", "words"),
             "c/x.c": ("proprietary", "Copyright (c) 2024 Example Corp. All rights reserved."), "d/x.c": ("GPL", "GNU GENERAL PUBLIC LICENSE"),
             "f/x.py": ("Apache-2.0", apache), "g/x.c": ("GPL-2.0", gpl2), "h/LICENSE": ("BSD-2-Clause", bsd), "i/LICENSE": ("BSD-3-Clause", bsd + names),
             "j/x": (None, "Our driving license office is open, and general public transport gets you there."), "k/x": (None, "mit"),
             "l/x": ("AGPL-3.0", "SPDX-License-Identifier: AGPL-3.0-or-later")}
    rows = spark.createDataFrame([(path, text) for path, (_, text) in files.items()], "path string, text string")
    assert {r.path: r.license for r in licenses.license_scan(rows).collect()} == {path: name for path, (name, _) in files.items()}
    assert licenses.license_scan(rows.where("false")).count() == 0


def test_fingerprint_search_equals_brute_force(spark, documents):
    r = random.Random(4)
    prints = [r.getrandbits(64) - 2**63 for _ in range(150)]
    prints += [p ^ (1 << r.randrange(63)) ^ (1 << r.randrange(63)) for p in prints[:40]] + [0, 0]
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    got = {(x.fingerprint, x.other) for x in simhash.within_radius(df, df).collect()}
    assert got == {(a, b) for a in prints for b in prints if ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    far = prints + [p ^ sum(1 << b for b in r.sample(range(63), n)) for n in range(5, 13) for p in prints[40:60]]
    df = spark.createDataFrame([(p,) for p in far], "fingerprint long")
    for radius in (0, 1, 7, simhash.RADIUS):
        got = [(x.fingerprint, x.other) for x in simhash.within_radius(df, df, radius).collect()]
        assert len(got) == len(set(got))
        assert set(got) == {(a, b) for a in far for b in far if ((a ^ b) & (2**64 - 1)).bit_count() <= radius}
    own = {x.doc_id: x.fingerprint for x in simhash.fingerprints(documents, ["doc_id"]).collect()}
    assert own[0] == own[4] and own[5] == own[6] == 0 and ((own[0] ^ own[1]) & (2**64 - 1)).bit_count() < 12
    following = {x.doc_id: x.next_id for x in simhash.with_next_text(documents.where("doc_id in (0, 5, 30)")).collect()}
    assert following == {0: 5, 5: 30, 30: 0}


def test_search_lists_copies_with_changed_words(spark, scratch_dir):
    words = {k: prose(500 + k, 300) for k in range(0, 500, 50)}
    rows = [(k, " ".join(w)) for k, w in words.items()]
    rows += [(k + n, " ".join("changed" if i % 60 == n else x for i, x in enumerate(w))) for k, w in words.items() for n in (1, 2)]
    spark.createDataFrame([*rows, (501, rows[0][1])], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    got = {r.doc_id: (r.n_similar, r.similar_ids) for r in queries.document_fingerprints(spark, scratch_dir).collect()}
    want = {k: [k + 1, k + 2, *([501] if k == 0 else [])] for k in words}
    assert {k: v for k, v in got.items() if k % 50 == 0} == {k: (len(v), v) for k, v in want.items()}
    assert got[1][1] is None


def test_empty_tables(documents):
    none = documents.where(F.lit(False))
    assert jaccard.near_duplicate_classes(none).count() == 0
    assert private_data.masked(none).count() == 0
    assert simhash.with_next_text(none).count() == 0
