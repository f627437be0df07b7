"""Plan helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """Pass every row through a one-row generator.

    Filters on the result stay above it: the optimizer cannot push them
    below a generator's output, so expensive parse expressions are computed
    once per row in the projection underneath instead of being inlined,
    repeatedly, into a join condition or filter further down.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
