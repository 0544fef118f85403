"""Forecasts that add up, stored forecasts against sales, and stock alerts, each against a plain computation."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from demandplan.operators import supply
from demandplan.streaming import stock_alerts

WEEK = dt.date(2025, 1, 6)


def test_alerts_close_and_survive_any_order_and_restarts(spark, scratch_dir):
    r = random.Random(5)
    schema = "line_id long, week date, store string, product string, units double, inventory double"
    lines = [(k, None if k % 40 == 0 else WEEK - dt.timedelta(r.randrange(70)), f"s{r.randrange(3)}", f"p{r.randrange(3)}",
              r.choice([None, 5.0, 20.0, 40.0]), r.choice([None, None, 4.0, 30.0])) for k in range(300)]
    settings = supply.current_settings(spark.createDataFrame(
        [("p0", 3, dt.datetime(2024, 1, 1)), ("p1", None, dt.datetime(2024, 1, 1))], "product string, lead_time_weeks int, updated_at timestamp"))
    lead = {"p0": 3, "p1": 1, "p2": 1}

    def expected(seen):
        weeks = {}
        for _, week, store, product, units, inventory in {x[0]: x for x in seen if x[1]}.values():
            day = week - dt.timedelta(week.weekday())
            total = weeks.setdefault((store, product), {}).setdefault(day, [0.0, None])
            total[0] += units or 0
            if inventory is not None:
                total[1] = (total[1] or 0) + inventory
        out = set()
        for pair, totals in weeks.items():
            last = sorted(totals, reverse=True)[:4]
            need = sum(totals[w][0] for w in last) / len(last) * lead[pair[1]]
            stocked = [w for w in totals if totals[w][1] is not None]
            if stocked and totals[max(stocked)][1] < need:
                out.add((*pair, max(stocked), totals[max(stocked)][1], round(need, 6)))
        return out

    seen, sizes = [], []
    r.shuffle(lines)
    for part in (lines[:10], lines[10:40], lines[40:45] + lines[:20], lines[45:],
                 [(1000 + k, WEEK + dt.timedelta(7), f"s{k // 3}", f"p{k % 3}", 0.0, 9999.0) for k in range(9)]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/lines")
        stream = spark.readStream.schema(schema).parquet(f"{scratch_dir}/lines")
        stock_alerts.start_stock_alerts(stream, settings, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", buckets=4).awaitTermination()
        seen += part
        got = {(*x[:4], round(x.need, 6)) for x in stock_alerts.alerts_table(spark, f"{scratch_dir}/out").current().collect()}
        assert got == expected(seen)
        sizes.append(len(got))
    assert max(sizes) > 2 and sizes[-1] == 0
