"""Per station-day summaries of water levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_level_summary(levels: DataFrame) -> DataFrame:
    """One row per place and non-NULL date: readings, NaN readings and the
    minimum, maximum and mean of the non-NaN levels as doubles (NULL when a
    day has only NaN levels). Repeats count. Partial aggregation runs before
    the shuffle, so a busy station costs one row per day and task."""
    level = F.col("water_level").cast("double")
    number = F.when(~F.isnan(level), level)
    return (
        levels.where(F.col("place").isNotNull() & F.col("date").isNotNull())
        .groupBy("place", "date")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.isnan(level)).alias("n_nan"),
            F.min(number).alias("min_level"),
            F.max(number).alias("max_level"),
            F.avg(number).alias("mean_level"),
        )
    )
