"""Text expressions used by the prompt and report jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ordered_lines(order: Column | str, text: Column | str, sep: str = "\n") -> Column:
    """Aggregate expression: the group's texts joined in the order of `order`.

    The collected list holds one entry per row of the group, so use it only on
    groups whose size is bounded by the report (weeks of a series, edits of a
    product), never on raw sales lines.
    """
    o = F.col(order) if isinstance(order, str) else order
    t = F.col(text) if isinstance(text, str) else text
    pairs = F.array_sort(F.collect_list(F.struct(o.alias("o"), t.alias("t"))))
    return F.array_join(F.transform(pairs, lambda s: s["t"]), sep)


def compact_number(c: Column | str, decimals: int = 2) -> Column:
    """A number printed with at most `decimals` places, without trailing zeros.

    120.0 prints as 120 and 12.50 as 12.5. Rounding is half-even.
    """
    v = F.col(c) if isinstance(c, str) else c
    fixed = F.format_string(f"%.{decimals}f", F.bround(v, decimals))
    trimmed = F.regexp_replace(fixed, r"(\.\d*?)0+$", "$1")
    trimmed = F.regexp_replace(trimmed, r"\.$", "")
    return F.when(trimmed == "-0", "0").otherwise(trimmed)


def whole_text(c: Column | str) -> Column:
    """A number truncated toward zero and printed as a whole number."""
    v = F.col(c) if isinstance(c, str) else c
    return v.cast("long").cast("string")


def pipe_row(cells: Column) -> Column:
    """A Markdown table row from an array of cell texts: | a | b |."""
    return F.concat(F.lit("| "), F.array_join(cells, " | "), F.lit(" |"))


def strip(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (spaces, tabs, newlines)."""
    v = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(v, r"^\s+|\s+$", "")
