"""Reply parsing against a line-by-line Python reading of the same replies."""

from __future__ import annotations

import decimal
import os
import re

import pandas as pd
import pytest

from demandplan.plans import prompts

SEPARATOR = re.compile(r"[|\-: ]+")
NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)")
DIGITS = re.compile(r"[0-9]+(?:\.[0-9]+)?")


def half_even(text):
    return int(decimal.Decimal(text).quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_EVEN))


def lines_of(text):
    return [l[:-1] if l.endswith("\r") else l for l in text.split("\n")]


def table_bounds(lines):
    flags = [l.strip().startswith("|") and "|" in l.strip()[1:] for l in lines]
    if True not in flags:
        return None
    t0 = flags.index(True)
    t1 = t0
    while t1 + 1 < len(lines) and flags[t1 + 1]:
        t1 += 1
    return t0, t1


def cells(line):
    inner = re.sub(r"\|$", "", re.sub(r"^\|", "", line.strip()))
    return [c.strip() for c in inner.split("|")]


def parse_table(text):
    lines = lines_of(text)
    b = table_bounds(lines)
    if b is None:
        return None
    body = [l for l in lines[b[0]:b[1] + 1] if not SEPARATOR.fullmatch(l.strip())]
    head = cells(body[0])
    row = cells(body[1]) if len(body) > 1 else []
    out = []
    for i, h in enumerate(head):
        if i == 0 or h == "Units(DF)":
            continue
        cell = row[i] if i < len(row) else ""
        out.append((h, row[0] if row else None, half_even(cell) if NUMBER.fullmatch(cell) else 0))
    return out


def parse_numbers(text):
    nums = [half_even(n) for n in DIGITS.findall(text)[:12]]
    return nums + [nums[-1]] * (12 - len(nums)) if nums else []


def replies(data_dir):
    return pd.read_parquet(os.path.join(data_dir, "llm_replies.parquet"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table_and_number_parse(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    want_t, want_n = [], []
    for r in replies(d).itertuples():
        t = parse_table(r.response)
        if t is None:
            nums = parse_numbers(r.response)
            if nums:
                want_n += [(r.reply_id, "numbers", i + 1, v) for i, v in enumerate(nums)]
            else:
                want_n.append((r.reply_id, "none", None, None))
        else:
            want_t += [(r.reply_id, i + 1, h, label, v) for i, (h, label, v) in enumerate(t)]
    got_t = [tuple(x) for x in prompts.reply_table_parse(spark, d).collect()]
    got_n = [tuple(x) for x in prompts.reply_number_parse(spark, d).collect()]
    key = lambda x: tuple((v is None, str(v)) for v in x)
    assert sorted(got_t, key=key) == sorted(want_t, key=key)
    assert sorted(got_n, key=key) == sorted(want_n, key=key)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reply_reports(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = {r["reply_id"]: r for r in prompts.reply_reports(spark, d).collect()}
    clamped = {}
    for r in prompts.clamp_to_history(spark, d).collect():
        clamped.setdefault(r["reply_id"], []).append((r["step"], r["clamped"]))
    for r in replies(d).itertuples():
        lines = lines_of(r.response)
        b = table_bounds(lines)
        g = got[r.reply_id]
        if b is None:
            assert g["table_text"] == ""
            assert g["insights"] == "\n".join(lines[1:])
            continue
        parsed = parse_table(r.response)
        if not parsed:
            assert g["table_text"] == ""
            continue
        values = [str(v) for _, v in sorted(clamped.get(r.reply_id, []))]
        head = "| Product ID | " + " | ".join(h for h, _, _ in parsed) + " |"
        rule = "|" + "-----------|" * (1 + len(parsed))
        row = "| " + " | ".join([parsed[0][1] or ""] + values) + " |"
        assert g["table_text"] == "\n".join([head, rule, row])
        assert g["insights"] == "\n".join(lines[b[1] + 1:]).strip()
