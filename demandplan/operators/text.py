"""Prompt building, batch completion and reply parsing as table jobs.

Prompts are assembled per series with string and array expressions; replies
are parsed with the same building blocks (split, filter, transform, regular
expressions), so every step except the call to the language model itself
stays inside Spark's JVM. The instruction wording around the data is the
library's own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandplan.functions.text import compact_number, ordered_lines, pipe_row, strip, whole_text
from demandplan.session import compute_partitions

# Header of the unit-total column some replies add to the forecast table.
TOTAL_COLUMN = "Units(DF)"
# Label of the key column in forecast tables.
KEY_HEADER = "Product ID"
# Placeholder cell of an empty forecast table.
UNIT_PLACEHOLDER = "[unit]"
# Separator cell of rebuilt tables.
RULE_CELL = "-----------|"

# Analysis topics asked for in commentary prompts.
INSIGHT_TOPICS = (
    "Seasonality: which weeks or months run above or below the usual level",
    "Inventory risk: weeks where planned stock may not cover demand",
    "Forecast accuracy: how the forecast compares with recent actuals",
    "Outliers: weeks that look unusual and why they might be",
    "Trend: whether demand is rising, falling or flat",
    "Demand pattern: how regular or intermittent the sales are",
)


# ---------------------------------------------------------------- prompts

def history_lines(dense: DataFrame, keys: Sequence[str], n: int, value: str = "units",
                  suffix: str = " units") -> DataFrame:
    """Per series: its last n weeks as ``yyyy-MM-dd: N units`` lines in date order."""
    w = Window.partitionBy(*keys).orderBy(F.col("week").desc())
    recent = dense.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n)
    line = F.concat(F.date_format("week", "yyyy-MM-dd"), F.lit(": "), whole_text(value), F.lit(suffix))
    return recent.groupBy(*keys).agg(ordered_lines("week", line).alias("history_text"))


def forecast_prompts(dense: DataFrame, keys: Sequence[str] = ("product",), history: int = 52,
                     horizon: int = 12) -> DataFrame:
    """Per series: dated history lines and an empty table for the next weeks.

    The future weeks are the Mondays after the table-wide last week. The
    table header lists them as ``dd-MM-yyyy``; the row holds the series key
    and a placeholder per week. ``prompt`` puts the parts together.
    """
    last = dense.select(F.max("week")).scalar()
    future = F.sequence(F.date_add(last, 7), F.date_add(last, 7 * horizon), F.expr("INTERVAL 7 DAYS"))
    key = F.concat_ws(" / ", *[F.col(k).cast("string") for k in keys])
    out = history_lines(dense, keys, history).withColumn("future_weeks", future)
    out = out.withColumn("table_header", pipe_row(F.concat(
        F.array(F.lit(KEY_HEADER)), F.transform("future_weeks", lambda d: F.date_format(d, "dd-MM-yyyy")))))
    out = out.withColumn("table_row", pipe_row(F.concat(
        F.array(key), F.array_repeat(F.lit(UNIT_PLACEHOLDER), horizon))))
    prompt = F.concat_ws("\n", F.concat(F.lit("Weekly unit history for item "), key, F.lit(":")),
                         F.col("history_text"), F.lit(""),
                         F.concat(F.lit(f"Forecast the next {horizon} weeks. Reply with one table "
                                        "row in exactly this layout:")),
                         F.col("table_header"), F.col("table_row"))
    return out.withColumn("prompt", prompt)


def insight_prompts(forecast: DataFrame, keys: Sequence[str] = ("product",),
                    actuals: DataFrame | None = None, history: DataFrame | None = None,
                    topics: Sequence[str] = INSIGHT_TOPICS) -> DataFrame:
    """Per series: a Markdown commentary prompt.

    A table of forecasts rounded half-even (and actuals for the same weeks
    when given), optional history lines, and the analysis topics.
    Output: keys, section (the data part) and prompt.
    """
    f = forecast.select(*keys, "week", F.col("forecast"))
    if actuals is not None:
        f = f.join(actuals.select(*keys, "week", F.col("units").alias("_act")), [*keys, "week"], "left")
    else:
        f = f.withColumn("_act", F.lit(None).cast("double"))
    row = F.concat(F.lit("| "), F.date_format("week", "yyyy-MM-dd"), F.lit(" | "),
                   F.bround("forecast", 0).cast("long").cast("string"), F.lit(" | "),
                   F.coalesce(F.bround("_act", 0).cast("long").cast("string"), F.lit("")), F.lit(" |"))
    table = f.groupBy(*keys).agg(ordered_lines("week", row).alias("_rows"))
    head = "| Week | Forecast | Actual |\n|------|----------|--------|\n"
    key = F.concat_ws(" / ", *[F.col(k).cast("string") for k in keys])
    out = table.withColumn("section", F.concat(F.lit("### "), key, F.lit("\n"), F.lit(head), F.col("_rows")))
    if history is not None:
        out = out.join(history.select(*keys, "history_text"), list(keys), "left").withColumn(
            "section", F.concat_ws("\n", "section", F.lit(""), F.lit("Recent weekly units:"),
                                   F.coalesce("history_text", F.lit("(none)"))))
    asks = "\n".join(f"{i + 1}. {t}" for i, t in enumerate(topics))
    prompt = F.concat(F.lit("You are reviewing a weekly demand forecast.\n\n"), F.col("section"),
                      F.lit("\n\nPlease comment on:\n" + asks))
    return out.select(*keys, "section", prompt.alias("prompt"))


def portfolio_prompts(sections: DataFrame, group: Sequence[str], keys: Sequence[str] = ("product",),
                      max_series: int = 25, topics: Sequence[str] = INSIGHT_TOPICS) -> DataFrame:
    """Per-series sections joined under headings into portfolio prompts.

    Each group's series are numbered in key order and split into parts of at
    most `max_series`, so every series lands in exactly one prompt and no
    prompt grows without bound. Only keys are numbered within a group; the
    texts join by key, so no task holds a whole group's text. `sections` is
    read twice. Output: group, part, n_series, prompt.
    """
    w = Window.partitionBy(*group).orderBy(*keys)
    places = sections.select(*keys, (F.row_number().over(w) - 1).alias("_i"))
    numbered = sections.join(places, list(keys)).withColumn(
        "part", (F.floor(F.col("_i") / max_series) + 1).cast("int"))
    g = numbered.groupBy(*group, "part").agg(
        F.count(F.lit(1)).alias("n_series"),
        ordered_lines(F.col("_i"), F.col("section"), "\n\n").alias("_body"))
    title = F.concat_ws(" / ", *[F.coalesce(F.col(c).cast("string"), F.lit("Unknown")) for c in group])
    asks = "\n".join(f"{i + 1}. {t}" for i, t in enumerate(topics))
    prompt = F.concat(F.lit("## Portfolio: "), title, F.lit("\n\n"), F.col("_body"),
                      F.lit("\n\nFor each product, and for the portfolio as a whole, comment on:\n" + asks))
    return g.select(*group, "part", "n_series", prompt.alias("prompt"))


def series_context(dense: DataFrame, forecast: DataFrame, keys: Sequence[str] = ("product",),
                   weeks: int = 8) -> DataFrame:
    """Per series: a context block for questions.

    A ``product P`` line, its last `weeks` weeks, then its forecast lines
    marked ``(forecast)``; values truncated to whole numbers.
    """
    hist = history_lines(dense, keys, weeks)
    fl = F.concat(F.date_format("week", "yyyy-MM-dd"), F.lit(": "), whole_text("forecast"),
                  F.lit(" units (forecast)"))
    fc = forecast.groupBy(*keys).agg(ordered_lines("week", fl).alias("_fc"))
    key = F.concat_ws(" / ", *[F.col(k).cast("string") for k in keys])
    j = hist.join(fc, list(keys), "full")
    return j.select(*keys, F.concat_ws("\n", F.concat(F.lit("product "), key),
                                       F.col("history_text"), F.col("_fc")).alias("block"))


def question_prompts(questions: DataFrame, context: DataFrame, keys: Sequence[str] = ("product",)) -> DataFrame:
    """Each question with the context of its products, in key order.

    Questions about several products have one row per product. A product
    without context gets only its ``product P`` line. Per-series context is
    built once and joined, not rebuilt per question.
    """
    q = questions.select("question_id", "question", *keys).dropDuplicates(["question_id", *keys])
    key = F.concat_ws(" / ", *[F.col(k).cast("string") for k in keys])
    j = q.join(context, list(keys), "left").withColumn(
        "block", F.coalesce("block", F.concat(F.lit("product "), key)))
    return j.groupBy("question_id").agg(
        F.min("question").alias("question"),
        F.count(F.lit(1)).cast("int").alias("n_products"),
        ordered_lines(key, F.col("block")).alias("context"))


def override_notes(edits: DataFrame, keys: Sequence[str] = ("product",)) -> DataFrame:
    """One note line per surviving keyed edit of each series, in edit order.

    Lines read ``Unit 2025-01-06: 120``; values print with at most two
    decimals. Blank edits (no product) are left out. `edits` are the
    latest edits per cell (see `inventory.latest_overrides`).
    """
    keyed = edits
    for k in keys:
        keyed = keyed.filter(F.col(k).isNotNull())
    line = F.concat(F.col("value_type"), F.lit(" "), F.date_format("week", "yyyy-MM-dd"), F.lit(": "),
                    compact_number("new_value", 2))
    return keyed.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("n_edits"),
                                    ordered_lines("seq", line).alias("notes"))


# ------------------------------------------------------------ completion

def complete_prompts(prompts: DataFrame, client: Callable[[str, str], str],
                     cache: DataFrame | None = None, parallel_calls: int | None = None) -> DataFrame:
    """Batch inference: one reply per distinct model and prompt.

    Prompts already answered in `cache` (columns model, prompt, response)
    are not sent again. The rest are sent once each through `client(model,
    prompt) -> reply`, called inside
    `parallel_calls` tasks (by default several per core); a failure is kept in ``error``
    instead of failing the job. The result holds every distinct request with
    its reply and ``source`` (``cache`` or ``model``). Because calls have side
    effects, callers should write the result once and read it back rather
    than run this plan twice. A task that is run again repeats its calls unless
    `client` records them (see ``functions.recorded_calls``).
    """
    req = prompts.select("model", "prompt").distinct()
    if cache is not None:
        cached = cache.select("model", "prompt", "response").dropDuplicates(["model", "prompt"])
        hits = req.join(cached, ["model", "prompt"], "inner").select(
            "model", "prompt", "response", F.lit(None).cast("string").alias("error"),
            F.lit("cache").alias("source"))
        todo = req.join(cached, ["model", "prompt"], "left_anti")
    else:
        hits = None
        todo = req
    schema = T.StructType([T.StructField("model", T.StringType()), T.StructField("prompt", T.StringType()),
                           T.StructField("response", T.StringType()), T.StructField("error", T.StringType()),
                           T.StructField("source", T.StringType())])

    def call(batches):
        for pdf in batches:
            responses, errors = [], []
            for m, p in zip(pdf["model"], pdf["prompt"]):
                try:
                    reply = client(m, p)
                    if reply is None:
                        raise ValueError("the model gave no reply")
                    responses.append(reply)
                    errors.append(None)
                except Exception as exc:  # the error text is kept as data
                    responses.append(None)
                    errors.append(str(exc) or type(exc).__name__)
            yield pd.DataFrame({"model": pdf["model"], "prompt": pdf["prompt"], "response": responses,
                                "error": errors, "source": "model"})

    # A fixed number of partitions: adaptive execution would merge a shuffle by key into one task.
    parts = parallel_calls or compute_partitions(prompts.sparkSession)
    sent = todo.repartition(parts).mapInPandas(call, schema)
    return sent if hits is None else hits.unionByName(sent)


# --------------------------------------------------------------- parsing

def _lines(text: Column) -> Column:
    return F.transform(F.split(text, "\n", -1), lambda l: F.regexp_replace(l, "\r$", ""))


def _is_table_line(l: Column) -> Column:
    t = strip(l)
    return t.startswith("|") & (F.locate("|", t, 2) > 0)


def _cells(l: Column) -> Column:
    inner = F.regexp_replace(F.regexp_replace(strip(l), r"^\|", ""), r"\|$", "")
    return F.transform(F.split(inner, r"\|", -1), lambda c: strip(c))


def _whole(cell: Column) -> Column:
    """A cell read as a decimal number rounded half-even, else 0 (also when it is too large for a whole number)."""
    ok = cell.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")
    value = F.bround(cell.try_cast("decimal(38,18)"), 0).try_cast("long")
    return F.when(ok, F.coalesce(value, F.lit(0).cast("long"))).otherwise(F.lit(0).cast("long"))


def locate_tables(replies: DataFrame, text: str = "response") -> DataFrame:
    """Adds the reply's lines and the bounds of its first Markdown table.

    The table is the first run of consecutive lines that, trimmed, start
    with a pipe and hold another. ``_t0`` and ``_t1`` are its first and last
    line (1-based), NULL when there is none.
    """
    lines = _lines(F.col(text))
    out = replies.withColumn("_lines", lines).withColumn(
        "_flags", F.transform("_lines", _is_table_line))
    t0 = F.array_position("_flags", True)
    out = out.withColumn("_t0", F.when(t0 > 0, t0.cast("int")))
    after = F.array_position(F.slice("_flags", F.coalesce(F.col("_t0"), F.lit(1)), F.size("_flags")), False)
    return out.withColumn("_t1", F.when(F.col("_t0").isNotNull(),
                                        F.when(after > 0, F.col("_t0") + after.cast("int") - 2)
                                        .otherwise(F.size("_lines"))))


def extract_table_forecasts(replies: DataFrame, key: str = "reply_id", text: str = "response") -> DataFrame:
    """Forecast values read from the first Markdown table of each reply.

    Separator lines (only pipes, dashes, colons and spaces) are skipped. The
    first table line is the header; a column headed ``Units(DF)`` is
    dropped. The first line after the header is the row; its first cell is
    the label. Cells that a short row lacks count as 0. One row per remaining header cell: step, week_label, label
    and value (decimal rounded half-even, 0 when not a number). Replies
    without a table give no rows.
    """
    t = locate_tables(replies.select(key, text), text).filter(F.col("_t0").isNotNull())
    run = F.slice("_lines", F.col("_t0"), F.col("_t1") - F.col("_t0") + 1)
    body = F.filter(run, lambda l: ~strip(l).rlike(r"^[|\-: ]+$"))
    t = t.withColumn("_body", body)
    head = _cells(F.get("_body", F.lit(0)))
    row = F.when(F.size("_body") >= 2, _cells(F.get("_body", F.lit(1)))).otherwise(F.array().cast("array<string>"))
    t = t.withColumn("_h", head).withColumn("_r", row)
    pairs = F.zip_with(F.col("_h"), F.sequence(F.lit(1), F.size("_h")),
                       lambda h, i: F.struct(h.alias("h"), F.get(F.col("_r"), i - 1).alias("c"),
                                             i.alias("i")))
    kept = F.filter(pairs, lambda p: (p["i"] > 1) & (p["h"] != TOTAL_COLUMN))
    t = t.select(key, F.get("_r", F.lit(0)).alias("label"), F.posexplode(kept).alias("_p", "_c"))
    return t.select(key, (F.col("_p") + 1).cast("int").alias("step"),
                    F.col("_c.h").alias("week_label"), "label",
                    _whole(F.coalesce(F.col("_c.c"), F.lit(""))).alias("value"))


def extract_number_forecasts(replies: DataFrame, horizon: int = 12, key: str = "reply_id",
                             text: str = "response") -> DataFrame:
    """For replies without a table: the first `horizon` unsigned numbers.

    A number is a run of ASCII digits, optionally with a point and more
    digits; signs are ignored and numbers too large for a long become the largest one. Values round half-even; fewer than `horizon`
    are padded by repeating the last. A reply without digits gives one row
    with ``kind = none`` and NULL step and value.
    """
    t = locate_tables(replies.select(key, text), text).filter(F.col("_t0").isNull())
    nums = F.slice(F.regexp_extract_all(F.col(text), F.lit(r"[0-9]+(?:\.[0-9]+)?"), 0), 1, horizon)
    vals = F.transform(nums, lambda s: F.coalesce(
        F.bround(s.try_cast("decimal(38,18)"), 0).try_cast("long"), F.lit(2**63 - 1)))
    t = t.withColumn("_v", vals)
    padded = F.concat("_v", F.array_repeat(F.element_at("_v", -1), F.lit(horizon) - F.size("_v")))
    has = F.size("_v") > 0
    out = t.select(key, F.when(has, padded).alias("_v"), has.alias("_has"))
    numbers = out.filter("_has").select(key, F.lit("numbers").alias("kind"),
                                        F.posexplode("_v").alias("_p", "value"))
    numbers = numbers.select(key, "kind", (F.col("_p") + 1).cast("int").alias("step"), "value")
    none = out.filter(~F.col("_has")).select(key, F.lit("none").alias("kind"),
                                             F.lit(None).cast("int").alias("step"),
                                             F.lit(None).cast("long").alias("value"))
    return numbers.unionByName(none)


def clip_to_history(values: DataFrame, bounds: DataFrame, keys: Sequence[str] = ("product",)) -> DataFrame:
    """Clamp values to each series' whole-number history range.

    `bounds` has keys, lo and hi; a series without bounds is not clamped.
    """
    j = values.join(bounds.select(*keys, "lo", "hi"), list(keys), "left")
    clamped = F.least(F.greatest(F.col("value"), F.coalesce("lo", "value")), F.coalesce("hi", "value"))
    return j.withColumn("clamped", clamped).drop("lo", "hi")


def reply_reports(replies: DataFrame, clamped: DataFrame, key: str = "reply_id",
                  text: str = "response") -> DataFrame:
    """Per reply: a clean table rebuilt from clamped values, and the commentary.

    With a table: the header (week labels), a rule line and the label row of
    clamped values; the commentary is the text after the table, trimmed.
    Without a table: empty table text, and all lines but the first.
    """
    t = locate_tables(replies, text)
    cl = clamped.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("step", "week_label", "clamped", "label"))).alias("_vals"))
    j = t.join(cl, [key], "left")
    # A table without week columns has no values, but still a label row.
    none = F.array().cast("array<string>")
    labels = F.coalesce(F.transform("_vals", lambda v: v["week_label"]), none)
    values = F.coalesce(F.transform("_vals", lambda v: v["clamped"].cast("string")), none)
    run = F.slice("_lines", F.coalesce("_t0", F.lit(1)), F.coalesce(F.col("_t1") - F.col("_t0") + 1, F.lit(0)))
    body = F.filter(run, lambda l: ~strip(l).rlike(r"^[|\-: ]+$"))
    label = F.get(_cells(F.get(body, F.lit(1))), F.lit(0))
    n = F.size(labels)
    header = pipe_row(F.concat(F.array(F.lit(KEY_HEADER)), labels))
    rule = F.concat(F.lit("|"), F.repeat(F.lit(RULE_CELL), n + 1))
    row = pipe_row(F.concat(F.array(F.coalesce(label, F.lit(""))), values))
    has = F.col("_t0").isNotNull()
    table = F.when(has, F.concat_ws("\n", header, rule, row)).otherwise(F.lit(""))
    after = F.array_join(F.slice("_lines", F.coalesce(F.col("_t1"), F.lit(0)) + 1, F.size("_lines")), "\n")
    after = F.when(F.col("_t1") < F.size("_lines"), after).otherwise(F.lit(""))
    rest = F.when(F.size("_lines") > 1, F.array_join(F.slice("_lines", 2, F.size("_lines")), "\n")).otherwise(F.lit(""))
    insights = F.when(has, strip(after)).otherwise(rest)
    return j.select(key, *[c for c in replies.columns if c not in (key, text)],
                    table.alias("table_text"), insights.alias("insights"))
