"""Cleaning, filtering and selection of sales lines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandplan.functions.dates import monday

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                 T.FloatType, T.DoubleType, T.DecimalType)


def dedupe_lines(lines: DataFrame, key: str = "line_id") -> DataFrame:
    """Keep one copy of each delivered line.

    A line delivered twice repeats whole under the same id, so removing
    duplicate rows (with the id among the columns) keeps exactly one line per
    id. Distinct rows plan as a hash aggregation with a map-side pass that
    drops copies before the shuffle; the shuffle key includes the line id, so
    it spreads evenly however skewed products or stores are.
    """
    if key not in lines.columns:
        raise ValueError(f"dedupe_lines needs the {key} column")
    return lines.distinct()


def latest_deliveries(lines: DataFrame, keys: Sequence[str] = ("store", "product", "week")) -> DataFrame:
    """One whole line per cell: the one loaded last, of equals the one with the higher id.

    Corrections thus replace first deliveries. The result can take part in a
    later call together with new lines, in any order and repeatedly, and gives
    what one call on all lines gives.
    """
    others = [c for c in lines.columns if c not in keys]
    newest = F.max_by(F.struct(*others), F.struct("loaded_at", "line_id")).alias("_line")
    return lines.groupBy(*keys).agg(newest).select(*keys, "_line.*").select(*lines.columns)


def snap_weeks(lines: DataFrame, week: str = "week", snap: bool = True) -> DataFrame:
    """Drop lines without a week and move each week back to its Monday."""
    out = lines.filter(F.col(week).isNotNull())
    return out.withColumn(week, monday(week)) if snap else out


def clean_lines(lines: DataFrame, snap: bool = True) -> DataFrame:
    """Sales lines counted once, with a Monday week. The common first step."""
    return snap_weeks(dedupe_lines(lines), snap=snap)


def fill_missing(df: DataFrame, text_fill: str = "Unknown") -> DataFrame:
    """Missing numbers become 0 and missing text `text_fill`; dates stay."""
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, NUMERIC_TYPES):
            c = F.coalesce(c, F.lit(0).cast(field.dataType))
        elif isinstance(field.dataType, T.StringType):
            c = F.coalesce(c, F.lit(text_fill))
        out.append(c.alias(field.name))
    return df.select(*out)


def fill_numbers(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill NULL in the given numeric columns with 0, keeping their types."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.select(*[
        F.coalesce(F.col(c), F.lit(0).cast(types[c])).alias(c) if c in cols else F.col(c)
        for c in df.columns])


def drop_invalid(df: DataFrame, week: str = "week", units: str = "units") -> DataFrame:
    """Lenient cleaning: keep rows whose week and units are both present.

    Text columns are coerced first (week to a date, units to a number);
    values that do not convert count as missing, as does NaN.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    w, u = F.col(week), F.col(units)
    if isinstance(types[week], T.StringType):
        from demandplan.functions.dates import parse_date
        df = df.withColumn(week, parse_date(w))
    if isinstance(types[units], T.StringType):
        df = df.withColumn(units, F.trim(u).try_cast("double"))
    return df.filter(F.col(week).isNotNull() & F.col(units).isNotNull()
                     & ~F.isnan(F.col(units)))


def filter_dimensions(df: DataFrame, selections: Mapping[str, Sequence]) -> DataFrame:
    """AND of IN-lists, values compared as strings; an empty list means no filter.

    NULL never matches a non-empty list.
    """
    cond = F.lit(True)
    for name, values in selections.items():
        if not values:
            continue
        texts = [str(v) for v in values]
        cond = cond & F.coalesce(F.col(name).cast("string").isin(texts), F.lit(False))
    return df.filter(cond)


def filter_series(df: DataFrame, selection=None, keys: Sequence[str] = ("product",)) -> DataFrame:
    """Keep the rows of selected series.

    ``None`` keeps all; an empty list keeps none; a list keeps its values
    (single key); a DataFrame of key columns keeps matching rows through a
    semi join, so a large selection never reaches the Spark driver.
    """
    if selection is None:
        return df
    if isinstance(selection, DataFrame):
        return df.join(selection.select(*keys), list(keys), "left_semi").select(*df.columns)
    values = list(selection)
    if not values:
        return df.limit(0)
    return df.filter(F.col(keys[0]).isin(values))


def filter_weeks(df: DataFrame, start, end, week: str = "week") -> DataFrame:
    """Rows whose week lies within [start, end], both ends included."""
    return df.filter(F.col(week).between(F.lit(start).cast("date"), F.lit(end).cast("date")))
