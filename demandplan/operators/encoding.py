"""Indicator encoding of small categorical domains."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def indicator_name(prefix: str, value: str) -> str:
    """Column name for one value: ``is_`` plus the value in lower snake case."""
    return prefix + re.sub(r"[^0-9a-z]+", "_", value.lower()).strip("_")


def one_hot(df: DataFrame, col: str, values: Sequence[str] | None = None, drop_first: bool = True,
            prefix: str = "is_") -> DataFrame:
    """An integer 0/1 column per value, dropping the first in sort order.

    With a given domain the encoding needs no pass over the data and is the
    same on every partition and every run; unknown and NULL values get 0
    everywhere. Without one, the sorted distinct non-NULL values are read
    first; use that only on small categorical domains, since each value
    becomes a column.
    """
    if values is None:
        values = [r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect()]
    kept = sorted(values)[1:] if drop_first else sorted(values)
    return df.withColumns({
        indicator_name(prefix, v): F.coalesce((F.col(col) == v).cast("int"), F.lit(0))
        for v in kept})
