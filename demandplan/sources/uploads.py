"""Raw CSV uploads, one row per text line, turned into typed sales rows.

Each upload is one CSV file whose first line (``line_no`` 0) is the header.
Fields are split with a quote-aware regular expression and typed with
built-in expressions, so parsing runs inside Spark for any number of uploads.
Headers are validated before any data line is parsed: lines of uploads that
lack a required column never reach the row parser.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandplan.functions.dates import monday, parse_date
from demandplan.functions.text import strip
from demandplan.sources.tables import SALES_TYPES

REQUIRED = ("WEEK", "UNITS", "SALES")
UPLOAD_COLUMNS = ("week", "store", "store_type", "product", "category", "manufacturer", "brand", "subcategory", "size",
                  "units", "sales", "base_price", "price", "inventory", "visits", "display", "feature")
_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
_LARGEST = 1.7976931348623157e308
# Stands for a separating comma while a line is split: a code point that no text uses.
_SEPARATOR = "\uffff"


def unquote(field: Column) -> Column:
    """An RFC 4180 field's value: outer quotes removed and doubled quotes undone."""
    quoted = field.rlike(r'^\s*".*"\s*$')
    inner = F.regexp_replace(F.regexp_extract(field, r'^\s*"(.*)"\s*$', 1), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line (trailing carriage return ignored)."""
    text = F.regexp_replace(line, "\r$", "")
    # Cut at quotes: a comma separates fields where an even number of quotes follows.
    parts = F.split(text, '"', -1)
    marked = F.transform(parts, lambda p, i: F.when(
        (F.size(parts) - 1 - i) % 2 == 0, F.translate(p, ",", _SEPARATOR)).otherwise(p))
    return F.transform(F.split(F.array_join(marked, '"'), _SEPARATOR, -1), unquote)


def finite_number(text: Column) -> Column:
    """A finite decimal number, also with an exponent, else NULL (``nan``, words, blanks and overflows give NULL)."""
    t = strip(text)
    value = F.when(t.rlike(_NUMBER), t.try_cast("double"))
    return F.when(F.abs(value) <= _LARGEST, value)


def headers(lines: DataFrame, required=REQUIRED) -> DataFrame:
    """Per upload: header names (trimmed, upper case), count, validity and missing names."""
    h = lines.filter(F.col("line_no") == 0).select(
        "upload_id", F.transform(csv_fields(F.col("line")), lambda c: F.upper(strip(c))).alias("names"))
    missing = F.filter(F.array(*[F.lit(r) for r in required]), lambda r: ~F.array_contains("names", r))
    return h.select("upload_id", "names", F.size("names").cast("int").alias("n_columns"),
                    (F.size(missing) == 0).alias("valid"), missing.alias("missing"))


def _field(name: str) -> Column:
    pos = F.array_position("names", F.lit(name))
    return F.when(pos > 0, F.get("fields", pos.cast("int") - 1))


def typed(name: str, text: Column) -> Column:
    """A known sales column's value from its text.

    Text is trimmed and NULL if empty; a product code written as ``7000123.0``
    loses the ``.0``. Numbers may have thousands commas; what is no finite
    number is NULL, and so is a promotion flag that is no whole number.
    """
    if name == "product":
        return F.regexp_replace(strip(text), r"^(\d+)\.0+$", "$1")
    if SALES_TYPES[name] == "string":
        return F.when(strip(text) != "", strip(text))
    number = finite_number(F.regexp_replace(text, ",", ""))
    return number if SALES_TYPES[name] == "double" else F.when(number % 1 == 0, number.try_cast("int"))


def read_lines(lines: DataFrame, heads: DataFrame) -> DataFrame:
    """Data lines of valid uploads, split into fields, with week, units and a rejection reason or NULL.

    Empty lines are skipped. A row is kept when it has as many fields as the
    header, its week parses as ``yyyy-MM-dd`` and its units are a finite number.
    """
    valid = heads.filter("valid").select("upload_id", "names")
    data = (lines.filter(F.col("line_no") > 0)
            .withColumn("_text", F.regexp_replace("line", "\r$", ""))
            .filter(strip(F.col("_text")) != "")
            .join(valid, ["upload_id"], "inner")
            .withColumn("fields", csv_fields(F.col("_text"))))
    week_text = strip(_field("WEEK"))
    week = F.when(week_text.rlike(r"^\d{4}-\d{2}-\d{2}$"), parse_date(week_text, ("yyyy-MM-dd",)))
    units = finite_number(_field("UNITS"))
    reason = (F.when(F.size("fields") != F.size("names"), "field_count")
              .when(week.isNull(), "bad_week")
              .when(units.isNull(), "bad_units"))
    return data.select("upload_id", "line_no", "line", "names", "fields", week.alias("week"), units.alias("units"),
                       reason.alias("reason"))


def parse_rows(lines: DataFrame, heads: DataFrame) -> DataFrame:
    """Weekly sales rows of the data lines, each with its line and a rejection reason or NULL; weeks move to their Monday."""
    return read_lines(lines, heads).select(
        "upload_id", "line_no", "line", "reason", monday("week").alias("week"), typed("product", _field("PRODUCT")).alias("product"),
        "units", typed("sales", _field("SALES")).alias("sales"))


def parse_sales(lines: DataFrame, heads: DataFrame) -> DataFrame:
    """Like ``parse_rows``, with all known sales columns and weeks as written.

    Columns are found by header name; one that a header lacks is NULL, of
    repeated ones the first counts, and unknown ones are ignored.
    """
    known = [F.col(c) if c in ("week", "units") else typed(c, _field(c.upper())).alias(c) for c in UPLOAD_COLUMNS]
    return read_lines(lines, heads).select("upload_id", "line_no", "line", "reason", *known)


def ingest_uploads(lines: DataFrame, parse: Callable[[DataFrame, DataFrame], DataFrame] = parse_rows) -> dict[str, DataFrame]:
    """Sales rows, rejected uploads and quarantined lines of a set of uploads.

    Returns lazy tables ``sales`` (upload_id, line_no and the columns of
    `parse`), ``rejected`` (upload_id, missing) and ``quarantine``
    (upload_id, line_no, line, reason).
    """
    heads = headers(lines)
    rows = parse(lines, heads)
    return {
        "sales": rows.filter(F.col("reason").isNull()).drop("line", "reason"),
        "rejected": heads.filter(~F.col("valid")).select("upload_id", "missing"),
        "quarantine": rows.filter(F.col("reason").isNotNull()).select("upload_id", "line_no", "line", "reason"),
    }


def write_tables(parts: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the tables of a set of uploads to new folders below `out_dir`; returns the sales table."""
    for name, df in parts.items():
        df.write.parquet(f"{out_dir}/{name}")
    return parts["sales"].sparkSession.read.parquet(f"{out_dir}/sales")
