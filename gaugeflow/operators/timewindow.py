"""Skew-safe trailing windows over daily series.

A window partitioned by station or basin alone puts a whole station in one
task; one station may hold a third of all rows. These helpers split every
key's time axis into buckets of ``bucket_days`` days and give each bucket a
copy of the last ``lookback`` days of the bucket before it (its halo). A
trailing window of up to ``lookback`` days then runs inside
``(key, bucket)`` partitions, whose size is bounded by the bucket length,
and only the rows that belong to the bucket (``_home``) are kept.

The extra data is ``lookback / bucket_days`` of the input (under 5 % for a
14-day window with yearly buckets).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


BUCKET = "_bucket"
HOME = "_home"


def default_bucket_days(lookback: int) -> int:
    """A bucket at least a year long and eight look-backs long."""
    return max(366, 8 * int(lookback))


def with_halo_buckets(df: DataFrame, date_col: str, lookback: int, bucket_days: int | None = None) -> DataFrame:
    """Add ``_bucket`` and ``_home``; a row is repeated in each later bucket whose
    trailing window of ``lookback`` days reaches back to it."""
    if lookback < 0:
        raise ValueError("lookback must be >= 0")
    b = bucket_days or default_bucket_days(lookback)
    if b <= 0:
        raise ValueError("bucket_days must be positive")
    t = F.unix_date(F.col(date_col))
    home = F.floor(t / F.lit(b)).cast("long")
    last = F.floor((t + F.lit(lookback)) / F.lit(b)).cast("long")
    return (
        df.withColumn("_home_bucket", home)
        .withColumn(BUCKET, F.explode(F.sequence(home, last)))
        .withColumn(HOME, F.col(BUCKET) == F.col("_home_bucket"))
        .drop("_home_bucket")
    )


def bucket_window(keys: Sequence[str], date_col: str) -> Window:
    """Window spec over ``(keys, _bucket)`` ordered by date."""
    return Window.partitionBy(*keys, BUCKET).orderBy(F.col(date_col))


def day_range_window(keys: Sequence[str], date_col: str, days_back: int, days_forward: int = 0) -> Window:
    """Frame of calendar days ``date - days_back .. date + days_forward`` inside a bucket."""
    return (
        Window.partitionBy(*keys, BUCKET)
        .orderBy(F.unix_date(F.col(date_col)))
        .rangeBetween(-int(days_back), int(days_forward))
    )


def calendar_lags(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_cols: Sequence[str],
    n: int,
    per_day_aggs: Sequence[Column] | None = None,
    bucket_days: int | None = None,
    lag_name=lambda v, k: f"{v}_{k}",
) -> DataFrame:
    """Values of each of the ``n`` previous calendar days beside each day's values.

    Output: ``keys, date, value_cols`` and ``lag_name(v, k)`` for ``k = 1..n``,
    only for days whose ``n`` previous calendar days all have a row. A
    missing day breaks every window that contains it. Rows with a NULL key
    or date never match.

    Input must hold one row per key and day, unless ``per_day_aggs`` is
    given: then they are evaluated per key and day (inside the same
    partitioning, so the window adds no second shuffle) and must produce
    ``value_cols``.
    """
    if n < 1:
        raise ValueError("n must be >= 1")
    valid = df
    for k in list(keys) + [date_col]:
        valid = valid.where(F.col(k).isNotNull())
    tagged = with_halo_buckets(valid, date_col, n, bucket_days)
    tagged = tagged.repartition(*[F.col(k) for k in keys], F.col(BUCKET))
    if per_day_aggs is not None:
        tagged = tagged.groupBy(*keys, BUCKET, HOME, date_col).agg(*per_day_aggs)
    w = bucket_window(keys, date_col)
    lags = [F.lag(F.col(v), k).over(w).alias(lag_name(v, k)) for k in range(1, n + 1) for v in value_cols]
    first_day = F.lag(F.col(date_col), n).over(w)
    lagged = tagged.select(
        *keys, date_col, HOME, *value_cols, *lags, first_day.alias("_window_start")
    )
    complete = F.col(HOME) & (F.datediff(F.col(date_col), F.col("_window_start")) == n)
    ordered = [lag_name(v, k) for v in value_cols for k in range(1, n + 1)]
    return lagged.where(complete).select(*keys, date_col, *value_cols, *ordered)
