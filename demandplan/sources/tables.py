"""Table access and the sales-file reader."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandplan.functions.dates import parse_date

# Tables of the planning data set, stored as one Parquet file or folder each.
SALES = "store_week_sales"
PRODUCTS = "products"
STORES = "stores"
SUPPLY_SETTINGS = "supply_settings"
PLAN_OVERRIDES = "plan_overrides"
UPLOAD_LINES = "upload_lines"
LLM_REPLIES = "llm_replies"
PLANNER_QUESTIONS = "planner_questions"

# Columns every sales file must have.
REQUIRED_COLUMNS = ("WEEK", "UNITS", "SALES")

# Known sales columns and their types once read from text.
SALES_TYPES = {
    "week": "date",
    "product": "string", "store": "string", "store_type": "string",
    "category": "string", "manufacturer": "string", "brand": "string",
    "subcategory": "string", "size": "string",
    "units": "double", "sales": "double", "base_price": "double",
    "price": "double", "inventory": "double", "visits": "double",
    "display": "int", "feature": "int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def require_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Fail before any job runs when required columns are absent.

    Names are compared ignoring case; the error names what is missing.
    """
    present = {c.strip().upper() for c in df.columns}
    missing = [c for c in required if c.upper() not in present]
    if missing:
        raise ValueError("missing required columns: " + ", ".join(missing))
    return df


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """A sales CSV with a header, typed by column name.

    Header names are matched ignoring case and become lower snake case. Week
    text must parse as a date in one of the accepted layouts; a non-empty week
    that does not parse fails the load. Other columns are read as in uploaded
    files (see ``sources.uploads.typed``); unknown ones stay text.
    """
    from demandplan.sources.uploads import typed
    raw = require_columns(spark.read.option("header", True).option("escape", '"').csv(path))
    cols = []
    for c in raw.columns:
        name, value = c.strip().lower(), F.col(f"`{c}`")
        if name == "week":
            parsed = parse_date(value)
            value = F.when(value.isNotNull() & (F.trim(value) != "") & parsed.isNull(),
                           F.raise_error(F.concat(F.lit("bad week: "), value))).otherwise(parsed)
        elif name in SALES_TYPES:
            value = typed(name, value)
        cols.append(value.alias(name))
    return raw.select(*cols)


def write_forecast_csv(forecast: DataFrame, path: str, file_key: str, horizon: int = 12) -> None:
    """One CSV file per value of `file_key`, each in a folder of its own below the new folder `path`.

    `forecast` has `file_key`, ``product``, ``step`` (from 1), ``week`` and
    ``forecast``. A file has a line of headings, ``Product ID`` and its own weeks
    as dd-MM-yyyy, and then a line per product.
    """
    steps = [str(k) for k in range(1, horizon + 1)]

    def wide(value: Column) -> list[Column]:
        return [F.max(F.when(F.col("step") == int(k), value)).cast("string").alias(k) for k in steps]

    headings = forecast.groupBy(file_key).agg(*wide(F.date_format("week", "dd-MM-yyyy"))).select(
        file_key, F.lit(0).alias("_line"), F.lit("Product ID").alias("product"), *steps)
    lines = forecast.groupBy(file_key, "product").agg(*wide(F.col("forecast"))).select(file_key, F.lit(1).alias("_line"), "product", *steps)
    (headings.unionByName(lines).repartition(file_key).sortWithinPartitions(file_key, "_line", "product").drop("_line")
     .write.partitionBy(file_key).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("escape", '"').csv(path))
