"""Small helpers shared by the column-expression modules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col_of(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def is_number(c) -> Column:
    """True when the value is neither NULL nor NaN."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c)


def spread_by(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows out by ``keys`` over all shuffle partitions.

    The number is given, so adaptive execution does not put small partitions
    together: it goes by their compressed size, and rows with long repeated
    texts take many times that once a task keeps them in memory.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
