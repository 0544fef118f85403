"""Ingest and table-maintenance jobs: uploads, upserts and the weekly stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandplan.functions.dates import parse_date
from demandplan.functions.text import strip
from demandplan.operators import prepare, supply
from demandplan.session import fresh_dir
from demandplan.sources import tables, uploads
from demandplan.streaming import merges, stock_alerts, weekly_sales


def _uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.UPLOAD_LINES)


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: header field count, whether WEEK, UNITS and SALES are there, and which miss."""
    return uploads.headers(_uploads(spark, data_dir)).select("upload_id", "n_columns", "valid", "missing")


def week_parse_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload with a WEEK column: how many week fields fail to parse, and the first.

    An upload is usable only when every non-empty week parses in one of the
    accepted layouts; one bad value fails the whole upload.
    """
    lines = _uploads(spark, data_dir)
    heads = uploads.headers(lines).filter(F.array_contains("names", "WEEK")).select("upload_id", "names")
    data = (lines.filter(F.col("line_no") > 0)
            .withColumn("_text", F.regexp_replace("line", "\r$", ""))
            .filter(strip(F.col("_text")) != "")
            .join(heads, ["upload_id"], "inner")
            .withColumn("fields", uploads.csv_fields(F.col("_text"))))
    pos = F.array_position("names", F.lit("WEEK")).cast("int")
    week = strip(F.coalesce(F.get("fields", pos - 1), F.lit("")))
    empty = week == ""
    bad = ~empty & parse_date(week).isNull()
    g = data.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(empty, 1)).alias("n_empty_week"),
        F.count(F.when(bad, 1)).alias("n_bad"),
        F.min(F.when(bad, F.col("line_no"))).cast("int").alias("first_bad_line"))
    # Uploads with a WEEK column but no data lines still get a row.
    g = heads.select("upload_id").join(g, ["upload_id"], "left").fillna(
        0, subset=["n_lines", "n_empty_week", "n_bad"])
    return g.select("upload_id", "n_lines", "n_empty_week", "n_bad", (F.col("n_bad") == 0).alias("ok"),
                    "first_bad_line")


def upload_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed sales rows from all uploads; rejections and quarantine written beside them."""
    out = out_dir or fresh_dir(spark, "upload_ingest")
    return uploads.write_tables(uploads.ingest_uploads(_uploads(spark, data_dir)), out)


def sales_file_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All uploaded sales files as one typed table with every known column, for features and filters.

    Rejected uploads with their missing columns and quarantined lines with a
    reason are written beside it.
    """
    out = out_dir or fresh_dir(spark, "sales_files")
    return uploads.write_tables(uploads.ingest_uploads(_uploads(spark, data_dir), uploads.parse_sales), out)


def override_log_merge(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The current-overrides table after upserting the planner edit log."""
    table = merges.overrides_table(spark, table_dir or fresh_dir(spark, "current_overrides"))
    log = tables.read_table(spark, data_dir, tables.PLAN_OVERRIDES)
    return merges.merge_overrides(table, log)


def supply_settings_current(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The current-settings table after upserting all settings versions, defaults filled."""
    table = merges.settings_table(spark, table_dir or fresh_dir(spark, "current_settings"))
    merges.merge_settings(table, tables.read_table(spark, data_dir, tables.SUPPLY_SETTINGS))
    return merges.current_settings_table(table).select(
        "product", "lead_time_weeks", "safety_pct", "safety_qty", "opening_stock", "updated_at")


def reply_cache_merge(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The reply cache (one reply per model and prompt) after upserting stored replies."""
    cache = merges.ReplyCache(spark, table_dir or fresh_dir(spark, "reply_cache"))
    out = cache.merge(tables.read_table(spark, data_dir, tables.LLM_REPLIES))
    return out.select("model", "prompt", "reply_id", "product", "response", "created_at", "n_replies")


def sales_stream(spark: SparkSession, data_dir: str, batch_bytes: int) -> DataFrame:
    """The sales lines read as a stream, in micro-batches of about `batch_bytes`."""
    schema = tables.read_table(spark, data_dir, tables.SALES).schema
    # The file source watches a folder; a glob naming the table's files lets
    # it follow the table whether it is one file or a folder of files.
    base = data_dir.rstrip("/")
    return (spark.readStream.schema(schema).option("basePath", base).option("maxBytesPerTrigger", batch_bytes)
            .parquet(f"{base}/{tables.SALES}.parquet*"))


def weekly_sales_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                        batch_bytes: int = 32 << 30) -> DataFrame:
    """Weekly units and sales from the sales lines read as a stream.

    Runs the stream over everything available and stops; run again with the
    same `state_dir` to pick up new files where it left off. A backlog is taken
    in micro-batches of about `batch_bytes`.
    """
    state = state_dir or fresh_dir(spark, "weekly_sales_stream")
    stream = sales_stream(spark, data_dir, batch_bytes)
    q = weekly_sales.start_weekly_sales(stream, f"{state}/out", f"{state}/checkpoint")
    q.awaitTermination()
    return weekly_sales.read_weekly_sales(spark, f"{state}/out")


def stock_alert_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None, batch_bytes: int = 32 << 30) -> DataFrame:
    """The stores whose stock of a product won't last until a new order could arrive, from the streamed sales lines.

    Runs over everything available and stops; run again with the same
    `state_dir` to go on from there.
    """
    state = state_dir or fresh_dir(spark, "stock_alert_stream")
    settings = supply.current_settings(tables.read_table(spark, data_dir, tables.SUPPLY_SETTINGS))
    stock_alerts.start_stock_alerts(sales_stream(spark, data_dir, batch_bytes), settings, f"{state}/out", f"{state}/checkpoint").awaitTermination()
    return stock_alerts.alerts_table(spark, f"{state}/out").current().drop("batch")


# Reference SQL (DuckDB, tables as views) stating what the maintained tables hold.

REQUIRED_COLUMNS_CHECK_SQL = """
WITH h AS (SELECT upload_id,
                  list_transform(string_split(regexp_replace(line, '\\r$', ''), ','),
                                 lambda x: upper(trim(trim(x), '"'))) AS names
           FROM upload_lines WHERE line_no = 0),
m AS (SELECT upload_id, len(names) AS n_columns,
             list_filter(['WEEK', 'UNITS', 'SALES'], lambda r: NOT list_contains(names, r)) AS missing FROM h)
SELECT upload_id, CAST(n_columns AS INTEGER) AS n_columns, len(missing) = 0 AS valid, missing FROM m
"""

OVERRIDE_LOG_MERGE_SQL = """
WITH e AS (SELECT seq, week, new_value, planner,
                  CASE lower(trim(value_type)) WHEN 'unit' THEN 'Unit' WHEN 'inventory' THEN 'Inventory' END AS value_type,
                  NULLIF(trim(product), '') AS product
           FROM plan_overrides WHERE new_value IS NOT NULL)
SELECT product, week, value_type, arg_max(new_value, seq) AS new_value, MAX(seq) AS seq,
       arg_max(planner, seq) AS planner
FROM e WHERE value_type IS NOT NULL GROUP BY product, week, value_type
"""

SUPPLY_SETTINGS_CURRENT_SQL = """
SELECT product, CAST(COALESCE(lead_time_weeks, 0) AS INTEGER) AS lead_time_weeks,
       COALESCE(safety_pct, 0.0) AS safety_pct, COALESCE(safety_qty, 0.0) AS safety_qty,
       COALESCE(opening_stock, 5.0) AS opening_stock, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY product ORDER BY updated_at DESC) AS r FROM supply_settings)
WHERE r = 1
"""

REPLY_CACHE_MERGE_SQL = """
SELECT model, prompt, arg_max(reply_id, (created_at, reply_id)) AS reply_id,
       arg_max(product, (created_at, reply_id)) AS product, arg_max(response, (created_at, reply_id)) AS response,
       MAX(created_at) AS created_at, COUNT(DISTINCT reply_id) AS n_replies
FROM llm_replies GROUP BY model, prompt
"""

WEEKLY_SALES_STREAM_SQL = """
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM store_week_sales),
wl AS (SELECT * REPLACE (CAST(date_trunc('week', week) AS DATE) AS week) FROM lines WHERE week IS NOT NULL)
SELECT product, week, CAST(COALESCE(SUM(units), 0) AS DOUBLE) AS units,
       CAST(COALESCE(SUM(sales), 0) AS DOUBLE) AS sales, COUNT(*) AS n_lines
FROM wl WHERE epoch(loaded_at) <= epoch(CAST(week + 35 AS TIMESTAMPTZ)) GROUP BY product, week
"""

STOCK_ALERT_STREAM_SQL = """
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM store_week_sales),
w AS (SELECT store, product, CAST(date_trunc('week', week) AS DATE) AS week, SUM(COALESCE(units, 0)) AS units, SUM(inventory) AS inventory
      FROM lines WHERE week IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY store, product ORDER BY week DESC) AS back FROM w),
p AS (SELECT store, product, MAX(week) FILTER (inventory IS NOT NULL) AS stock_week,
             arg_max(inventory, week) FILTER (inventory IS NOT NULL) AS stock, AVG(units) FILTER (back <= 4) AS mean FROM r GROUP BY ALL),
s AS (SELECT product, arg_max(COALESCE(lead_time_weeks, 0), updated_at) AS l FROM supply_settings GROUP BY product)
SELECT store, product, stock_week, stock, mean * GREATEST(COALESCE(l, 0), 1) AS need
FROM p LEFT JOIN s USING (product) WHERE stock < mean * GREATEST(COALESCE(l, 0), 1)
"""


PRODUCT_ATTRIBUTES = ("category", "manufacturer", "brand", "subcategory", "size")


def clean_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean weekly sales table for reports and forecasts, and return it.

    Lines without a week or units go to a quarantine table with the reason. Of
    the others the latest delivery of each store, product and week is kept
    whole, with the product master's attributes; missing numbers become 0 and
    missing text Unknown. Both tables are written side by side in a new folder.
    """
    path = fresh_dir(spark, "clean_sales")
    lines = tables.read_table(spark, data_dir, tables.SALES)
    reason = F.when(F.col("week").isNull(), "no week").when(F.col("units").isNull(), "no units")
    lines.withColumn("reason", reason).filter("reason is not null").distinct().write.parquet(f"{path}/quarantine")

    master = tables.read_table(spark, data_dir, tables.PRODUCTS).groupBy("product").agg(
        F.max(F.struct(*PRODUCT_ATTRIBUTES)).alias("master"))
    kept = prepare.latest_deliveries(prepare.snap_weeks(lines.filter("units is not null")))
    named = kept.join(master, ["product"], "left").withColumns(
        {c: F.coalesce(F.col(f"master.{c}"), F.col(c)) if c == "category" else F.col(f"master.{c}") for c in PRODUCT_ATTRIBUTES})
    prepare.fill_missing(named.select(
        "store", "product", "week", "line_id", "store_type", *PRODUCT_ATTRIBUTES, "units", "sales", "base_price", "price",
        "inventory", "visits", "display", "feature")).write.parquet(f"{path}/sales")
    return spark.read.parquet(f"{path}/sales")


# Reference SQL (DuckDB) stating what the clean sales table holds.

CLEAN_SALES_TABLE_SQL = """
WITH wl AS (SELECT * REPLACE (CAST(date_trunc('week', week) AS DATE) AS week) FROM store_week_sales
            WHERE week IS NOT NULL AND units IS NOT NULL),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY store, product, week
                                                  ORDER BY loaded_at DESC NULLS LAST, line_id DESC NULLS LAST) AS r FROM wl)
      WHERE r = 1),
m AS (SELECT DISTINCT product, category, manufacturer, brand, subcategory, size FROM products)
SELECT COALESCE(k.store, 'Unknown') AS store, COALESCE(k.product, 'Unknown') AS product, k.week, COALESCE(line_id, 0) AS line_id,
       COALESCE(store_type, 'Unknown') AS store_type, COALESCE(m.category, k.category, 'Unknown') AS category,
       COALESCE(m.manufacturer, 'Unknown') AS manufacturer, COALESCE(m.brand, 'Unknown') AS brand,
       COALESCE(m.subcategory, 'Unknown') AS subcategory, COALESCE(m.size, 'Unknown') AS size,
       COALESCE(units, 0) AS units, COALESCE(sales, 0) AS sales, COALESCE(k.base_price, 0) AS base_price,
       COALESCE(price, 0) AS price, COALESCE(inventory, 0) AS inventory, COALESCE(visits, 0) AS visits,
       COALESCE(display, 0) AS display, COALESCE(feature, 0) AS feature
FROM k LEFT JOIN m ON m.product = k.product
"""
