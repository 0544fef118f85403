"""Language-model jobs: prompts from the sales history, replies parsed back."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandplan.functions.recorded_calls import RecordedCalls
from demandplan.functions.text import ordered_lines
from demandplan.operators import inventory, reports, text
from demandplan.plans import inputs
from demandplan.session import materialize
from demandplan.sources import tables
from demandplan.streaming.state import new_run_id


def forecast_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: last 52 gap-filled weeks and an empty 12-week table."""
    out = text.forecast_prompts(inputs.dense_units(spark, data_dir))
    return out.select("product", "history_text", "future_weeks", "table_header", "table_row")


def _recent_history(spark: SparkSession, data_dir: str, weeks: int = 52) -> DataFrame:
    return text.history_lines(inputs.dense_units(spark, data_dir), ["product"], weeks)


def insight_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: a commentary prompt over its baseline forecast and history."""
    return text.insight_prompts(inputs.baseline_forecast(spark, data_dir),
                                history=_recent_history(spark, data_dir, 12)).select("product", "prompt")


def portfolio_prompts(spark: SparkSession, data_dir: str, max_series: int = 25) -> DataFrame:
    """Per category: product sections joined into portfolio prompts."""
    sections = text.insight_prompts(inputs.baseline_forecast(spark, data_dir),
                                    history=_recent_history(spark, data_dir, 12))
    cats = tables.read_table(spark, data_dir, tables.PRODUCTS).select("product", "category")
    sections = sections.join(cats, ["product"], "left").fillna("Unknown", subset=["category"])
    return text.portfolio_prompts(materialize(sections), ["category"], max_series=max_series)


def question_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each planner question with its products' recent weeks and forecast."""
    ctx = text.series_context(inputs.dense_units(spark, data_dir), inputs.baseline_forecast(spark, data_dir))
    q = tables.read_table(spark, data_dir, tables.PLANNER_QUESTIONS)
    return text.question_prompts(q, ctx)


def override_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, a note line per surviving planner edit."""
    return text.override_notes(inventory.latest_overrides(inputs.overrides(spark, data_dir)))


def question_answer_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each planner question as a prompt: its products' edits, the question, their history and forecast."""
    asked = tables.read_table(spark, data_dir, tables.PLANNER_QUESTIONS).select("question_id", "product").distinct()
    notes = asked.join(override_notes(spark, data_dir), ["product"]).groupBy("question_id").agg(
        ordered_lines("product", F.concat(F.lit("Edits of "), "product", F.lit(":\n"), "notes"), "\n\n").alias("notes"))
    prompt = F.concat_ws("\n\n", F.lit("Answer the planner's question from the figures given."), "notes",
                         "question", "context")
    return question_prompts(spark, data_dir).join(notes, ["question_id"], "left").select(
        "question_id", "question", "n_products", prompt.alias("prompt"))


def answered_prompts(prompts: DataFrame, client: Callable[[str, str], str], store_dir: str) -> DataFrame:
    """(model, prompt, reply, error) for each distinct model and prompt, sent to `client` once.

    Every reply is recorded in `store_dir` as it arrives. A task that fails
    half-way, or a job that is stopped and started again with the same
    `store_dir`, sends only prompts without a recorded reply. A failed call
    leaves its message in ``error`` and is sent again by the next run.
    """
    run = new_run_id()
    recorded = RecordedCalls(client, f"{store_dir}/calls", run)
    text.complete_prompts(prompts, recorded).select(
        "model", "prompt", F.col("response").alias("reply"), "error").write.parquet(f"{store_dir}/runs/{run}")
    return prompts.sparkSession.read.parquet(f"{store_dir}/runs/{run}")


def question_answer_batch(questions: DataFrame, client: Callable[[str, str], str], model: str,
                          store_dir: str) -> DataFrame:
    """Answers to all questions, stored by prompt in `store_dir` (see ``answered_prompts``).

    Questions with equal prompts share the reply.
    """
    asks = questions.withColumn("model", F.lit(model))
    return asks.join(answered_prompts(asks, client, store_dir), ["model", "prompt"]).select(
        "question_id", "question", "n_products", "prompt", F.col("reply").alias("answer"), "error")


def _replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.LLM_REPLIES)


def reply_table_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast values from the Markdown table of each stored reply."""
    return text.extract_table_forecasts(_replies(spark, data_dir))


def reply_number_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 12 numbers of each stored reply without a table."""
    return text.extract_number_forecasts(_replies(spark, data_dir))


def history_bounds(dense: DataFrame, keys=("product",)) -> DataFrame:
    """Whole-number range of each series' full (gap-filled) history."""
    return dense.groupBy(*keys).agg(F.min("units").cast("long").alias("lo"),
                                    F.max("units").cast("long").alias("hi"))


def parsed_values(replies: DataFrame) -> DataFrame:
    """Table values, else number values, of each reply (replies without numbers left out)."""
    t = text.extract_table_forecasts(replies).select("reply_id", "step", "week_label", "label", "value")
    n = (text.extract_number_forecasts(replies).filter(F.col("kind") == "numbers")
         .select("reply_id", "step", F.lit(None).cast("string").alias("week_label"),
                 F.lit(None).cast("string").alias("label"), "value"))
    return t.unionByName(n)


def clamped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    replies = _replies(spark, data_dir)
    vals = parsed_values(replies).join(replies.select("reply_id", "product"), ["reply_id"], "inner")
    bounds = history_bounds(inputs.dense_units(spark, data_dir))
    return text.clip_to_history(vals, bounds)


def clamp_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed reply forecasts clamped to the product's history range."""
    return clamped_values(spark, data_dir).select("reply_id", "step", "value", "clamped")


def reply_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reply: a clean table of clamped values and the commentary text."""
    replies = _replies(spark, data_dir).select("reply_id", "product", "response")
    return text.reply_reports(replies, clamped_values(spark, data_dir)).select(
        "reply_id", "product", "table_text", "insights")


def commentary_prompts(spark: SparkSession, data_dir: str, max_series: int = 25) -> DataFrame:
    """Per-product and per-category portfolio commentary prompts (scope, subject, prompt)."""
    per_product = insight_prompts(spark, data_dir).select(
        F.lit("product").alias("scope"), F.col("product").alias("subject"), "prompt")
    portfolio = portfolio_prompts(spark, data_dir, max_series).select(
        F.lit("portfolio").alias("scope"),
        F.concat_ws(" #", "category", F.col("part").cast("string")).alias("subject"), "prompt")
    return per_product.unionByName(portfolio)


def stored_replies(replies: DataFrame) -> DataFrame:
    """The newest stored reply per model and prompt (ties to the higher id)."""
    return replies.groupBy("model", "prompt").agg(
        F.max_by(F.struct("response", "reply_id"), F.struct("created_at", "reply_id")).alias("_r")
    ).select("model", "prompt", F.col("_r.response").alias("response"))


def commentary_batch(prompts: DataFrame, model: str, out_dir: str,
                     client: Callable[[str, str], str] | None = None,
                     cache: DataFrame | None = None) -> DataFrame:
    """Commentary for each prompt from one model, stored as a table.

    Each prompt (scope, subject, prompt) is answered from `cache` (model,
    prompt, response) where possible and otherwise sent once to `client`.
    The answers are written to `out_dir` before the commentary is taken out
    of them, so reading the result never calls the model again. Commentary
    is the reply without its forecast table; failures keep their error.
    """
    asks = prompts.withColumn("model", F.lit(model))
    if client is not None:
        answers = text.complete_prompts(asks, client, cache)
    elif cache is not None:
        answers = cache.select("model", "prompt", "response").withColumn(
            "error", F.lit(None).cast("string")).withColumn("source", F.lit("cache"))
    else:
        raise ValueError("commentary_batch needs a client or a cache of replies")
    got = asks.join(answers, ["model", "prompt"], "left")
    got.write.mode("overwrite").parquet(f"{out_dir}/answers")
    got = prompts.sparkSession.read.parquet(f"{out_dir}/answers")
    no_values = prompts.sparkSession.createDataFrame(
        [], "reply_id long, step int, week_label string, clamped long, label string")
    rep = text.reply_reports(got.withColumn("reply_id", F.lit(None).cast("long"))
                             .withColumn("response", F.coalesce("response", F.lit(""))), no_values)
    out = rep.select("scope", "subject", "model", "prompt",
                     F.when(F.col("source").isNotNull() & F.col("error").isNull(), F.col("insights"))
                     .alias("commentary"), "error")
    out.write.mode("overwrite").parquet(f"{out_dir}/commentary")
    return prompts.sparkSession.read.parquet(f"{out_dir}/commentary")


def llm_forecast_batch(dense: DataFrame, client: Callable[[str, str], str], model: str,
                       out_dir: str, cache: DataFrame | None = None) -> DataFrame:
    """Forecasts from a language model for every series, parsed, clamped and exported.

    Builds a 52-week prompt per series from the gap-filled units, sends each
    distinct prompt once (reusing `cache`), writes the raw replies to
    `out_dir`/replies before parsing (calls have side effects, so they are
    made once), parses the table or the numbers of each reply, clamps the
    values to the series' history and writes the wide forecast as CSV to
    `out_dir`/forecast_csv. Returns the long table of clamped forecasts.
    """
    prompts = text.forecast_prompts(dense).withColumn("model", F.lit(model))
    answers = text.complete_prompts(prompts, client, cache)
    replies = (prompts.select("product", "model", "prompt", "future_weeks")
               .join(answers, ["model", "prompt"], "left")
               .withColumn("reply_id", F.xxhash64("product", "model", "prompt")))
    replies.write.mode("overwrite").parquet(f"{out_dir}/replies")
    replies = dense.sparkSession.read.parquet(f"{out_dir}/replies")
    ok = replies.filter(F.col("response").isNotNull())
    vals = parsed_values(ok).join(ok.select("reply_id", "product", "model", "future_weeks"), ["reply_id"], "inner")
    # Table values go to the week that heads their column, whatever its place; plain numbers go by place.
    headed = F.transform("future_weeks", lambda d: F.date_format(d, "dd-MM-yyyy"))
    place = F.when(F.col("week_label").isNull(), F.col("step")).otherwise(F.array_position(headed, F.col("week_label")))
    vals = (vals.withColumn("step", place.cast("int")).withColumn("week", F.get("future_weeks", F.col("step") - 1))
            .filter(F.col("week").isNotNull()).dropDuplicates(["reply_id", "step"]))
    clamped = text.clip_to_history(vals, history_bounds(dense))
    out = clamped.select("product", "model", "step", "week", "value", "clamped")
    # The pivot labels are the planning weeks: one bounded scalar is read.
    last = dense.select(F.max("week")).first()[0]
    labels = [(last + dt.timedelta(days=7 * i)).strftime("%d-%m-%Y") for i in range(1, 13)]
    wide = reports.forecast_wide(out.withColumnRenamed("clamped", "v"), labels, ["product", "model"], "v")
    wide.write.mode("overwrite").option("header", True).csv(f"{out_dir}/forecast_csv")
    return out


# Reference SQL (DuckDB, tables as views) stating what the prompt jobs return.

_DENSE_SQL = """
lines AS (SELECT DISTINCT ON (line_id) * FROM store_week_sales),
wl AS (SELECT * REPLACE (CAST(date_trunc('week', week) AS DATE) AS week) FROM lines WHERE week IS NOT NULL),
wu AS (SELECT product, week, CAST(SUM(COALESCE(units, 0)) AS DOUBLE) AS units FROM wl GROUP BY product, week),
b AS (SELECT MIN(week) AS lo, MAX(week) AS hi FROM wu),
cal AS (SELECT CAST(d AS DATE) AS week FROM b, generate_series(b.lo, b.hi, INTERVAL 7 DAY) t(d)),
dense AS (SELECT p.product, cal.week, COALESCE(wu.units, 0.0) AS units
          FROM (SELECT DISTINCT product FROM wu) p CROSS JOIN cal
          LEFT JOIN wu ON wu.product = p.product AND wu.week = cal.week),
recent AS (SELECT *, row_number() OVER (PARTITION BY product ORDER BY week DESC) AS back FROM dense)
"""

FORECAST_PROMPTS_SQL = f"""
WITH {_DENSE_SQL},
h AS (SELECT product, string_agg(strftime(week, '%Y-%m-%d') || ': ' || CAST(CAST(trunc(units) AS BIGINT) AS VARCHAR)
                                 || ' units', chr(10) ORDER BY week) AS history_text
      FROM recent WHERE back <= 52 GROUP BY product),
fw AS (SELECT list(CAST(hi + CAST(7 * s AS INTEGER) AS DATE) ORDER BY s) AS future_weeks,
              '| Product ID | ' || string_agg(strftime(CAST(hi + CAST(7 * s AS INTEGER) AS DATE), '%d-%m-%Y'), ' | '
                                              ORDER BY s) || ' |' AS table_header
       FROM b, range(1, 13) t(s))
SELECT h.product, h.history_text, fw.future_weeks, fw.table_header,
       '| ' || h.product || ' |' || repeat(' [unit] |', 12) AS table_row
FROM h, fw
"""

QUESTION_PROMPTS_SQL = f"""
WITH {_DENSE_SQL},
lvl AS (SELECT product, AVG(units) AS forecast
        FROM (SELECT *, row_number() OVER (PARTITION BY product ORDER BY week DESC) AS r FROM wu) WHERE r <= 4
        GROUP BY product),
hist AS (SELECT product, string_agg(strftime(week, '%Y-%m-%d') || ': ' || CAST(CAST(trunc(units) AS BIGINT) AS VARCHAR)
                                    || ' units', chr(10) ORDER BY week) AS h
         FROM recent WHERE back <= 8 GROUP BY product),
fc AS (SELECT product, string_agg(strftime(CAST(d AS DATE), '%Y-%m-%d') || ': '
                                  || CAST(CAST(trunc(forecast) AS BIGINT) AS VARCHAR) || ' units (forecast)',
                                  chr(10) ORDER BY d) AS f
       FROM lvl, generate_series(DATE '2024-12-30', DATE '2025-03-17', INTERVAL 7 DAY) t(d) GROUP BY product),
ctx AS (SELECT hist.product, 'product ' || hist.product || chr(10) || hist.h || chr(10) || fc.f AS block
        FROM hist JOIN fc USING (product)),
q AS (SELECT DISTINCT question_id, product, question FROM planner_questions)
SELECT q.question_id, MIN(q.question) AS question, CAST(COUNT(DISTINCT q.product) AS INTEGER) AS n_products,
       string_agg(COALESCE(ctx.block, 'product ' || q.product), chr(10) ORDER BY q.product) AS context
FROM q LEFT JOIN ctx ON ctx.product = q.product
GROUP BY q.question_id
"""

OVERRIDE_NOTES_SQL = """
WITH e AS (SELECT seq, week, new_value,
                  CASE lower(trim(value_type)) WHEN 'unit' THEN 'Unit' WHEN 'inventory' THEN 'Inventory' END AS value_type,
                  NULLIF(trim(product), '') AS product
           FROM plan_overrides WHERE new_value IS NOT NULL),
w AS (SELECT product, week, value_type, arg_max(new_value, seq) AS v, MAX(seq) AS seq
      FROM e WHERE value_type IS NOT NULL AND product IS NOT NULL GROUP BY product, week, value_type),
t AS (SELECT *, regexp_replace(regexp_replace(printf('%.2f', round_even(v, 2)), '(\\.\\d*?)0+$', '\\1'), '\\.$', '') AS txt
      FROM w)
SELECT product, CAST(COUNT(*) AS INTEGER) AS n_edits,
       string_agg(value_type || ' ' || strftime(week, '%Y-%m-%d') || ': ' || CASE WHEN txt = '-0' THEN '0' ELSE txt END,
                  chr(10) ORDER BY seq) AS notes
FROM t GROUP BY product
"""
