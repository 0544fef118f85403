"""Uploaded sales files: typed columns, forecasts from each file alone, and the exported files. All lines are made up."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import math
import os
import random

import numpy as np
import pytest

from demandplan.plans import ingest, upload_forecasts
from demandplan.sources import tables, uploads

LINES = [
    (1, 0, " week,Units,SALES,product,Price,DISPLAY,feature,Colour,units,Store"),
    (1, 1, '2024-01-03,12.0,"1,234.50", 7000123.0 ,"1,000",1.0,0.5,red,99, S 1 '),
    (1, 2, "2024-01-08,3,nan,,,x,1,,,"),
    (1, 3, "2024-01-08,x,1,K1,1,1,1,a,1,b"),
    (1, 4, "2024-01-08,3,1"),
    (2, 0, "WEEK,PRODUCT,UNITS"),
    (2, 1, "2024-01-01,K1,3"),
]


def test_all_known_columns_are_typed(spark, scratch_dir):
    lines = spark.createDataFrame(LINES, "upload_id long, line_no int, line string")
    lines.write.parquet(f"{scratch_dir}/upload_lines.parquet")
    got = ingest.sales_file_load(spark, scratch_dir, f"{scratch_dir}/out")
    assert got.columns == ["upload_id", "line_no", *uploads.UPLOAD_COLUMNS]
    first, second = (r.asDict() for r in got.orderBy("line_no").collect())
    want = dict.fromkeys(got.columns) | {"upload_id": 1, "line_no": 1, "week": dt.date(2024, 1, 3), "units": 12.0, "sales": 1234.5,
                                         "product": "7000123", "price": 1000.0, "display": 1, "store": "S 1"}
    assert first == want
    assert second == dict.fromkeys(got.columns) | {"upload_id": 1, "line_no": 2, "week": dt.date(2024, 1, 8), "units": 3.0,
                                                   "product": "", "feature": 1}
    assert [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/out/rejected").collect()] == [(2, ["SALES"])]
    assert {r.line_no: r.reason for r in spark.read.parquet(f"{scratch_dir}/out/quarantine").collect()} == {3: "bad_units", 4: "field_count"}


def test_sales_csv_is_typed_like_uploads(spark, scratch_dir):
    with open(f"{scratch_dir}/sales.csv", "w") as f:
        f.write('Week,UNITS,Sales,PRODUCT,Display,Note\n01-02-2024,"1,200",7,55.0,1.0,hi\n,,x, K ,2.5,\n')
    rows = tables.read_sales_csv(spark, f"{scratch_dir}/sales.csv").collect()
    assert [tuple(r) for r in rows] == [(dt.date(2024, 2, 1), 1200.0, 7.0, "55", 1, "hi"), (None, None, None, "K", None, None)]
    with open(f"{scratch_dir}/bad.csv", "w") as f:
        f.write("WEEK,UNITS,SALES\nsoon,1,2\n")
    with pytest.raises(Exception, match="bad week"):
        tables.read_sales_csv(spark, f"{scratch_dir}/bad.csv").collect()
    with open(f"{scratch_dir}/short.csv", "w") as f:
        f.write("WEEK,UNITS\n")
    with pytest.raises(ValueError, match="SALES"):
        tables.read_sales_csv(spark, f"{scratch_dir}/short.csv")


NUMBERS = ("PRICE", "BASE_PRICE", "INVENTORY", "VISITS", "DISPLAY", "FEATURE")


def upload(seed, columns, products, weeks=40):
    """Records of one made-up file."""
    r = random.Random(seed)
    start = dt.date(2023, 1, 2) + dt.timedelta(days=7 * seed)
    out = []
    for p, product in enumerate(products):
        for w in range(weeks if p < len(products) - 1 else 20):
            for _ in range(r.randint(1, 2)):
                day = start + dt.timedelta(days=7 * (w + p) + r.choice([0, 0, 3]))
                full = {"WEEK": day.isoformat(), "UNITS": str(r.randint(0, 50)), "SALES": f"{r.randint(1, 9)},{r.randint(100, 999)}",
                        "PRODUCT": product, "PRICE": str(r.randint(5, 9)), "BASE_PRICE": r.choice(["10", "12", "", "0"]),
                        "INVENTORY": f"{r.randint(1, 3)},{r.randint(100, 999)}", "VISITS": str(r.randint(0, 99)),
                        "DISPLAY": r.choice("01"), "FEATURE": r.choice("01")}
                out.append({c: full[c] for c in columns})
    return out


def as_lines(upload_id, records, columns):
    def line(values):
        return ",".join(f'"{v}"' if "," in v else v for v in values)
    return [(upload_id, 0, line(columns))] + [(upload_id, k + 1, line([r[c] for c in columns])) for k, r in enumerate(records)]


def expected(records):
    """Forecasts of one file, fitted without the features that it lacks."""
    def number(text):
        try:
            return float(text.replace(",", ""))
        except ValueError:
            return 0.0
    cells = {}
    for r in records:
        day = dt.date.fromisoformat(r["WEEK"])
        cells.setdefault(r.get("PRODUCT"), {}).setdefault(day - dt.timedelta(days=day.weekday()), []).append(r)
    last = max(w for weeks in cells.values() for w in weeks)
    given = [c for c in NUMBERS if c in records[0]]
    ratio = {"PRICE", "BASE_PRICE"} <= set(given)
    combine = {"PRICE": np.mean, "BASE_PRICE": np.mean, "INVENTORY": sum, "VISITS": sum, "DISPLAY": max, "FEATURE": max}
    out = {}
    for product, weeks in cells.items():
        if len(weeks) < 21:
            continue
        own, y = [], []
        for _, lines in sorted(weeks.items()):
            v = {c: float(combine[c]([number(r[c]) for r in lines])) for c in given}
            own.append([*v.values(), *([v["PRICE"] / v["BASE_PRICE"] if v["BASE_PRICE"] else 1.0] if ratio else [])])
            y.append(sum(number(r["UNITS"]) for r in lines))

        def row(values, week):
            return [*values, week.isocalendar()[1], week.month, (week.month + 2) // 3]
        x = np.array([row(v, w) for v, w in zip(own, sorted(weeks))][11:], float)
        n = math.floor(0.8 * len(x))
        mean, sd = x[:n].mean(axis=0), x[:n].std(axis=0)
        sd[sd < 1e-9] = 1
        beta = np.linalg.lstsq(np.column_stack([np.ones(n), (x[:n] - mean) / sd]), np.array(y[11:11 + n]), rcond=None)[0]
        for step in range(1, 13):
            week = last + dt.timedelta(days=7 * step)
            z = (np.array(row(own[-1], week), float) - mean) / sd
            out[product, step] = (week, max(0.0, float(beta[0] + z @ beta[1:])))
    return out


def test_each_upload_is_forecast_from_its_own_columns(spark, scratch_dir):
    base = ["WEEK", "UNITS", "SALES", "PRODUCT"]
    headers = {1: [*base, *NUMBERS], 2: [*base, "PRICE", "VISITS"], 3: [*base, "BASE_PRICE"], 4: ["WEEK", "UNITS", "SALES", "INVENTORY"]}
    names = ["7001", 'K "x", 1', "short"]
    records = {k: upload(k, c, names if "PRODUCT" in c else [None, None]) for k, c in headers.items()}

    def run(folder, shuffled):
        r, rows = random.Random(9), []
        for k, columns in headers.items():
            own, order = list(records[k]), list(columns)
            if shuffled:
                r.shuffle(own)
                r.shuffle(order)
            quoted = [{c: v.replace('"', '""') if v else v for c, v in rec.items()} for rec in own]
            rows += as_lines(k, quoted, order)
        rows += [(9, 0, "WEEK,UNITS"), (9, 1, "2024-01-01,1"), (8, 0, "WEEK,UNITS,SALES"), (8, 1, "2024-01-01,1,1")]
        spark.createDataFrame(rows, "upload_id long, line_no int, line string").write.parquet(f"{folder}/upload_lines.parquet")
        return {(x.upload_id, x.product, x.step): (x.week, x.forecast)
                for x in upload_forecasts.upload_forecast_export(spark, folder, f"{folder}/out").collect()}

    got = run(f"{scratch_dir}/a", False)
    want = {(k, p, s): v for k, own in records.items() for (p, s), v in expected(own).items()}
    assert got.keys() == want.keys() and len(got) == 12 * 7
    for key, (week, value) in want.items():
        assert got[key] == (week, pytest.approx(value, abs=1e-6)), key
    other = run(f"{scratch_dir}/b", True)
    assert other.keys() == got.keys() and all(other[k] == (w, pytest.approx(v, abs=1e-6)) for k, (w, v) in got.items())

    for k in headers:
        [path] = glob.glob(f"{scratch_dir}/a/out/files/upload_id={k}/*.csv")
        with open(path, newline="") as f:
            lines = list(csv.reader(f))
        own = {p or "": [got[k, p, s][1] for s in range(1, 13)] for p in {p for u, p, _ in got if u == k}}
        weeks = [next(w for (u, _, t), (w, _) in got.items() if u == k and t == s) for s in range(1, 13)]
        assert lines[0] == ["Product ID", *(w.strftime("%d-%m-%Y") for w in weeks)]
        assert {x[0]: [float(v) for v in x[1:]] for x in lines[1:]} == own
    assert not os.path.exists(f"{scratch_dir}/a/out/files/upload_id=9")
