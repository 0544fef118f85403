"""Upserts give one-pass results in any batching; the weekly stream resumes exactly."""

from __future__ import annotations

import datetime as dt


from demandplan.streaming import merges, weekly_sales

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def edits(spark):
    rows = [
        (1, "P1", dt.date(2025, 1, 6), "Unit", 10.0, "a", T0),
        (2, " P1 ", dt.date(2025, 1, 6), " unit ", 12.0, "b", T0),
        (3, "", dt.date(2025, 1, 6), "Inventory", 50.0, "c", T0),
        (4, None, dt.date(2025, 1, 6), "INVENTORY", None, "d", T0),
        (5, "P2", dt.date(2025, 1, 13), "Price", 1.0, "e", T0),
        (6, "P2", dt.date(2025, 1, 13), "Inventory", -3.0, "f", T0 - dt.timedelta(days=9)),
    ]
    return spark.createDataFrame(rows, "seq long, product string, week date, value_type string, "
                                       "new_value double, planner string, edited_at timestamp")


def table_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_override_merge_any_batching(spark, scratch_dir):
    log = edits(spark)
    one = table_rows(merges.merge_overrides(merges.overrides_table(spark, f"{scratch_dir}/a"), log))
    t = merges.overrides_table(spark, f"{scratch_dir}/b", buckets=5)
    merges.merge_overrides(t, log.filter("seq >= 4"))
    merges.merge_overrides(t, log.filter("seq < 4"))
    merges.merge_overrides(t, log)
    assert table_rows(t.current()) == one
    assert len(one) == 3
    assert (None, dt.date(2025, 1, 6), "Inventory", 50.0, 3, "c") in one


def test_a_merge_writes_only_the_buckets_it_touches(spark, scratch_dir):
    rows = [(k, f"P{k % 300}", dt.date(2025, 1, 6), "Unit", float(k), "a", T0) for k in range(600)]
    schema = edits(spark).schema
    t = merges.overrides_table(spark, f"{scratch_dir}/t", buckets=50)
    assert t.current() is None
    before = set(merges.merge_overrides(t, spark.createDataFrame(rows, schema)).inputFiles())
    few = [(1000 + k, f"P{k}", dt.date(2025, 1, 6), "Unit", -1.0, "b", T0) for k in range(10)]
    after = merges.merge_overrides(t, spark.createDataFrame(few, schema))
    kept = before & set(after.inputFiles())
    assert len(before) >= 48 and len(before) - 10 <= len(kept) < len(before)
    want = {f"P{k}": (float(k + 300), k + 300) for k in range(300)} | {f"P{k}": (-1.0, 1000 + k) for k in range(10)}
    assert {r["product"]: (r["new_value"], r["seq"]) for r in t.current().collect()} == want
    assert merges.merge_overrides(t, spark.createDataFrame([], schema)).count() == 300
    empty = merges.overrides_table(spark, f"{scratch_dir}/e")
    assert merges.merge_overrides(empty, spark.createDataFrame([], schema)).count() == 0 == empty.current().count()


def test_reply_cache_counts_each_reply_once(spark, scratch_dir):
    rows = [(1, "P", "m", "p1", "old", T0), (2, "P", "m", "p1", "new", T0 + dt.timedelta(hours=1)),
            (3, "P", "m", "p1", "tie", T0 + dt.timedelta(hours=1)), (4, "Q", "m", "p2", "x", T0)]
    replies = spark.createDataFrame(rows, "reply_id long, product string, model string, prompt string, "
                                          "response string, created_at timestamp")
    base = f"{scratch_dir}/cache"
    cache = merges.ReplyCache(spark, base, buckets=5)
    cache.merge(replies.filter("reply_id <= 2"))
    cache.merge(replies)
    cache.merge(replies.filter("reply_id = 3"))
    got = {r["prompt"]: r for r in cache.replies.current().collect()}
    assert got["p1"]["reply_id"] == 3 and got["p1"]["n_replies"] == 3
    assert got["p2"]["n_replies"] == 1


def test_settings_merge(spark, scratch_dir):
    rows = [("P", 2, None, None, 7.0, T0), ("P", None, 10.0, None, None, T0 + dt.timedelta(days=1)),
            ("Q", 14, 5.0, 1.0, 3.0, T0)]
    versions = spark.createDataFrame(rows, "product string, lead_time_weeks int, safety_pct double, "
                                           "safety_qty double, opening_stock double, updated_at timestamp")
    t = merges.settings_table(spark, f"{scratch_dir}/s", buckets=5)
    merges.merge_settings(t, versions.filter("updated_at > '2025-01-01 13:00:00'"))
    merges.merge_settings(t, versions)
    got = {r["product"]: r for r in merges.current_settings_table(t).collect()}
    assert (got["P"]["lead_time_weeks"], got["P"]["safety_pct"], got["P"]["opening_stock"]) == (0, 10.0, 5.0)
    assert got["Q"]["lead_time_weeks"] == 14


def test_weekly_stream_resumes_without_loss_or_double_count(spark, scratch_dir):
    wk = dt.date(2024, 1, 1)
    rows = [
        (1, wk, "P", 2.0, 20.0, dt.datetime(2024, 1, 9)),
        (1, wk, "P", 2.0, 20.0, dt.datetime(2024, 1, 9)),
        (2, wk + dt.timedelta(days=2), "P", None, 5.0, dt.datetime(2024, 1, 10)),
        (3, wk, "P", 9.0, 90.0, dt.datetime(2024, 3, 1)),
        (4, None, "P", 1.0, 1.0, dt.datetime(2024, 1, 9)),
        (5, wk + dt.timedelta(days=7), "Q", 1.0, 10.0, dt.datetime(2024, 1, 17)),
    ]
    schema = "line_id long, week date, product string, units double, sales double, loaded_at timestamp"
    src = f"{scratch_dir}/src"
    spark.createDataFrame(rows[:3], schema).write.parquet(f"{src}/part=1")
    stream = spark.readStream.schema(schema).parquet(src)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    weekly_sales.start_weekly_sales(stream, out, ckpt).awaitTermination()
    spark.createDataFrame(rows[3:], schema).write.parquet(f"{src}/part=2")
    stream = spark.readStream.schema(schema).parquet(src)
    weekly_sales.start_weekly_sales(stream, out, ckpt).awaitTermination()
    weekly_sales.start_weekly_sales(stream, out, ckpt).awaitTermination()
    want = {("P", wk): (2.0, 25.0, 2), ("Q", wk + dt.timedelta(days=7)): (1.0, 10.0, 1)}

    def read():
        return {(r["product"], r["week"]): (r["units"], r["sales"], r["n_lines"])
                for r in weekly_sales.read_weekly_sales(spark, out).collect()}

    assert read() == want
    upto = weekly_sales.compact_weekly_sales(spark, out)
    assert read() == want
    assert weekly_sales.compact_weekly_sales(spark, out) == upto
    later = wk + dt.timedelta(days=7)
    spark.createDataFrame([(6, later, "P", 1.0, 1.0, dt.datetime(2024, 1, 20))], schema).write.parquet(f"{src}/part=3")
    stream = spark.readStream.schema(schema).parquet(src)
    weekly_sales.start_weekly_sales(stream, out, ckpt).awaitTermination()
    want[("P", later)] = (1.0, 1.0, 1)
    assert read() == want
    weekly_sales.compact_weekly_sales(spark, out)
    assert read() == want


def test_a_batch_looks_up_its_own_lines_only(spark, scratch_dir):
    schema = "line_id long, week date, product string, units double, sales double, loaded_at timestamp"
    wk, out = dt.date(2024, 1, 1), f"{scratch_dir}/out"
    for k in range(12):  # every file repeats 5 lines of the one before
        rows = [(i, wk, f"P{i % 3}", 1.0, 2.0, dt.datetime(2024, 1, 9)) for i in range(20 * k - 5 * (k > 0), 20 * k + 20)]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch_dir}/src/part={k:02d}")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/src")
    q = weekly_sales.start_weekly_sales(stream, out, f"{scratch_dir}/ckpt")
    q.awaitTermination()
    states = [p.stateOperators[0] for p in q.recentProgress if p.numInputRows]
    assert len(states) == 12 and {s.numRowsUpdated for s in states} == {20} and states[-1].numRowsTotal == 240
    assert spark.conf.get("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "none") in ("none", "false")
    got = {r["product"]: (r["units"], r["n_lines"]) for r in weekly_sales.read_weekly_sales(spark, out).collect()}
    assert got == {f"P{k}": (80.0, 80) for k in range(3)}
