"""Upload jobs against a plain-Python reading of the same upload lines.

The reference reads each upload with the standard csv module and parses
dates with datetime, one line at a time; the Spark jobs must agree exactly.
"""

from __future__ import annotations

import csv
import datetime as dt
import math
import os
import re

import pandas as pd
import pytest

from demandplan.plans import ingest

FORMATS = ("%Y-%m-%d", "%Y/%m/%d", "%d-%m-%Y")
SHAPES = (r"\d{4}-\d{2}-\d{2}", r"\d{4}/\d{2}/\d{2}", r"\d{2}-\d{2}-\d{4}")
NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)")


def parse_date(text, formats=FORMATS, shapes=SHAPES):
    for fmt, shape in zip(formats, shapes):
        if re.fullmatch(shape, text):
            try:
                return dt.datetime.strptime(text, fmt).date()
            except ValueError:
                pass
    return None


def fields(line):
    line = line[:-1] if line.endswith("\r") else line
    return next(csv.reader([line]))


def number(text):
    t = text.strip()
    return float(t) if NUMBER.fullmatch(t) else None


def uploads(data_dir):
    df = pd.read_parquet(os.path.join(data_dir, "upload_lines.parquet"))
    out = {}
    for (upload, line_no, line) in df[["upload_id", "line_no", "line"]].itertuples(index=False):
        out.setdefault(int(upload), {})[int(line_no)] = line
    return out


def expected_ingest(data_dir):
    rows = []
    for upload, lines in uploads(data_dir).items():
        names = [n.strip().upper() for n in fields(lines[0])]
        if not {"WEEK", "UNITS", "SALES"} <= set(names):
            continue
        for line_no, line in lines.items():
            if line_no == 0 or not line.rstrip("\r").strip():
                continue
            f = fields(line)
            if len(f) != len(names):
                continue
            rec = dict(zip(names, f))
            week_text = rec["WEEK"].strip()
            week = parse_date(week_text, FORMATS[:1], SHAPES[:1])
            units = number(rec["UNITS"])
            if week is None or units is None or math.isinf(units):
                continue
            product = rec.get("PRODUCT")
            if product is not None:
                product = re.sub(r"^(\d+)\.0+$", r"\1", product.strip())
            sales = number(rec["SALES"].replace(",", ""))
            rows.append((upload, line_no, week - dt.timedelta(days=week.weekday()), product, units, sales))
    return sorted(rows, key=lambda r: (r[0], r[1]))


def expected_week_checks(data_dir):
    out = []
    for upload, lines in uploads(data_dir).items():
        names = [n.strip().upper() for n in fields(lines[0])]
        if "WEEK" not in names:
            continue
        pos = names.index("WEEK")
        n = empty = bad = 0
        first = None
        for line_no in sorted(lines):
            line = lines[line_no]
            if line_no == 0 or not line.rstrip("\r").strip():
                continue
            n += 1
            f = fields(line)
            text = f[pos].strip() if pos < len(f) else ""
            if text == "":
                empty += 1
            elif parse_date(text) is None:
                bad += 1
                first = line_no if first is None else first
        out.append((upload, n, empty, bad, bad == 0, first))
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upload_ingest_matches_csv_module(spark, data_root, scratch_dir, folder):
    d = os.path.join(data_root, folder)
    got = ingest.upload_ingest(spark, d, f"{scratch_dir}/out").toPandas()
    got_rows = sorted(((int(r.upload_id), int(r.line_no), r.week, r.product, r.units,
                        None if pd.isna(r.sales) else r.sales) for r in got.itertuples()),
                      key=lambda r: (r[0], r[1]))
    want = expected_ingest(d)
    assert len(got_rows) == len(want)
    for g, w in zip(got_rows, want):
        assert g[:4] == w[:4] and g[4] == pytest.approx(w[4]), (g, w)
        assert (g[5] is None and w[5] is None) or g[5] == pytest.approx(w[5]), (g, w)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_week_parse_strict_matches_datetime(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = sorted((int(r.upload_id), int(r.n_lines), int(r.n_empty_week), int(r.n_bad), bool(r.ok),
                  None if pd.isna(r.first_bad_line) else int(r.first_bad_line))
                 for r in ingest.week_parse_strict(spark, d).toPandas().itertuples())
    assert got == expected_week_checks(d)
