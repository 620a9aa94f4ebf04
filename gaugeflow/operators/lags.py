"""Calendar lag features of water levels.

``lag_features`` is the two-week table: each station reading beside the
levels of each of the 14 previous calendar days. It is written as one
windowed pass instead of 14 self-joins; see ``timewindow`` for how the window
stays balanced when one station holds most of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.timewindow import calendar_lags

TWO_WEEKS = 14


def lag_column_names(n: int = TWO_WEEKS, base: str = "water_level") -> list[str]:
    return [base] + [f"{base}_{k}" for k in range(1, n + 1)]


def lag_features(levels: DataFrame, n: int = TWO_WEEKS, assume_unique: bool = False, bucket_days: int | None = None) -> DataFrame:
    """Each reading with the levels of the ``n`` previous calendar days.

    Input: ``place, date, water_level``. For place ``p`` and date ``d`` let
    ``n_k`` be the number of rows of ``p`` dated ``d - k``. When every
    ``n_k`` (``k = 0..n``) is positive, the output holds one row per choice
    of one row on each of the ``n + 1`` days -- ``n_0 * ... * n_n`` rows --
    exactly what chained inner self-joins on ``place`` and ``date - k`` give.
    NaN levels are ordinary values. With ``assume_unique`` the input must
    hold one row per place and day and the per-day lists are skipped.
    """
    names = lag_column_names(n)
    if assume_unique:
        out = calendar_lags(levels, ["place"], "date", ["water_level"], n, bucket_days=bucket_days)
        return out.select("place", "date", *names)
    lists = calendar_lags(
        levels,
        ["place"],
        "date",
        ["levels"],
        n,
        per_day_aggs=[F.collect_list("water_level").alias("levels")],
        bucket_days=bucket_days,
    )
    lists = lists.withColumnRenamed("levels", "levels_0")
    # One generator per projection: each explode multiplies by that day's readings.
    out = lists
    for k in range(0, n + 1):
        keep = [c for c in out.columns if c != f"levels_{k}"]
        out = out.select(*keep, F.explode(f"levels_{k}").alias(names[k]))
    return out.select("place", "date", *names)


def daily_mean_lags(daily: DataFrame, n: int = TWO_WEEKS, bucket_days: int | None = None) -> DataFrame:
    """Lag table over one value per station-day (``mean_level``), as doubles.

    A day without a mean (no reading, or only NaN levels) breaks every
    window that contains it. Each place and date appears at most once.
    """
    days = daily.where(F.col("mean_level").isNotNull()).select(
        "place", "date", F.col("mean_level").alias("water_level")
    )
    out = calendar_lags(days, ["place"], "date", ["water_level"], n, bucket_days=bucket_days)
    return out.select("place", "date", *lag_column_names(n))


def offset_join(levels: DataFrame, days: int) -> DataFrame:
    """Pair each reading with every reading of the same station exactly ``days`` earlier.

    An inner equi-join on ``(place, date)`` after shifting the earlier side
    forward; repeated rows multiply and NULL keys never match.
    """
    if days < 1:
        raise ValueError("days must be >= 1")
    left = levels.where(F.col("place").isNotNull() & F.col("date").isNotNull()).select(
        "place", "date", "water_level"
    )
    right = left.select(
        "place", F.date_add("date", int(days)).alias("date"), F.col("water_level").alias("water_level_k")
    )
    return left.join(right, ["place", "date"], "inner").select("place", "date", "water_level", "water_level_k")


def distinct_places(levels: DataFrame) -> DataFrame:
    """Stations with at least one level, as a DataFrame (never collected)."""
    return levels.where(F.col("place").isNotNull()).select("place").distinct()
