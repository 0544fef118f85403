"""Forecasts for uploaded sales files, each from its own lines and exported as a file of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandplan.functions.dates import add_weeks, monday
from demandplan.operators import features, models
from demandplan.plans.features import FEATURE_COLUMNS
from demandplan.plans.inputs import HORIZON
from demandplan.session import fresh_dir
from demandplan.sources import tables, uploads

CARRIED = ("price", "base_price", "inventory", "visits", "display", "feature")
SERIES = ["upload_id", "product"]


def _only_given(rows: DataFrame, heads: DataFrame) -> DataFrame:
    """Features of each upload's own header.

    A feature whose column is missing becomes constant, to which a
    minimum-norm fit gives no weight: the same as a fit without it.
    """
    def given(*names):
        out = F.lit(True)
        for name in names:
            out = out & F.array_contains("names", name.upper())
        return out

    values = {c: F.when(given(c), F.col(c)).otherwise(F.lit(0)).cast("double") for c in CARRIED}
    ratio = F.when(given("price", "base_price"), features.price_ratio_column()).otherwise(F.lit(1.0))
    return rows.join(heads.select("upload_id", "names"), ["upload_id"]).withColumns(values | {"price_ratio": ratio}).drop("names")


def forecast_uploads(sales: DataFrame, heads: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """(upload_id, product, step, week, forecast) for every product with enough history in its own upload.

    `sales` holds the typed lines of the uploads and `heads` their header
    names. Each product gets a linear model of its own; its future rows repeat
    its last weekly row, except for the calendar. Weeks are the Mondays after
    the upload's last week.
    """
    lines = sales.withColumn("week", monday("week"))
    ends = lines.groupBy("upload_id").agg(F.max("week").alias("_end"))
    rows = _only_given(features.weekly_aggregate(lines, SERIES), heads)
    split = features.split_rows(features.add_calendar(rows), SERIES)
    names = [*SERIES, "week", "step", "role", "units", *FEATURE_COLUMNS]
    past = split.filter("is_train").withColumns({"step": F.lit(None).cast("int"), "role": F.lit("train")}).select(*names)
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    future = (split.filter("pos = n").join(ends, ["upload_id"]).select("*", steps)
              .withColumns({"week": add_weeks("_end", F.col("step")), "role": F.lit("future")}))
    known = past.unionByName(features.add_calendar(future).select(*names))
    out = models.forecast_by_series(known, SERIES, FEATURE_COLUMNS, "units").filter("role = 'future'")
    return out.select(*SERIES, "step", "week", F.greatest("forecast", F.lit(0.0)).alias("forecast"))


def upload_forecast_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Twelve forecast weeks per uploaded file and product, written as one wide CSV file per upload.

    Below the new folder `out_dir` stand the sales lines read, the rejected
    uploads with the columns they lack, the quarantined lines with a reason, the
    forecasts as a table and, in ``files``, the CSV files.
    """
    out = out_dir or fresh_dir(spark, "upload_forecasts")
    lines = tables.read_table(spark, data_dir, tables.UPLOAD_LINES)
    sales = uploads.write_tables(uploads.ingest_uploads(lines, uploads.parse_sales), out)
    forecast_uploads(sales, uploads.headers(lines)).write.parquet(f"{out}/forecasts")
    forecasts = spark.read.parquet(f"{out}/forecasts")
    tables.write_forecast_csv(forecasts, f"{out}/files", "upload_id")
    return forecasts
