"""Model-ready basin series: weather plus discharge, periods and coverage."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The configured model inputs (precipitation of three products and four
# daymet variables) and the target, under plain column names.
SERIES_INPUTS = (
    "prcp_nldas", "prcp_maurer", "prcp_daymet", "srad_daymet", "tmax_daymet", "tmin_daymet", "vp_daymet",
)
TARGET = "qobs"
SERIES_COLUMNS = ("basin", "date", *SERIES_INPUTS, TARGET)

# Names the run configurations use for the same inputs and target.
CONFIG_NAMES = {
    "PRCP(mm/day)_nldas": "prcp_nldas",
    "PRCP(mm/day)_maurer": "prcp_maurer",
    "prcp(mm/day)_daymet": "prcp_daymet",
    "srad(W/m2)_daymet": "srad_daymet",
    "tmax(C)_daymet": "tmax_daymet",
    "tmin(C)_daymet": "tmin_daymet",
    "vp(Pa)_daymet": "vp_daymet",
    "QObs(mm/d)": "qobs",
}

# Default experiment periods, both ends inclusive; training comes last in time.
DEFAULT_PERIODS: dict[str, tuple[dt.date, dt.date]] = {
    "validation": (dt.date(1980, 10, 1), dt.date(1989, 9, 30)),
    "test": (dt.date(1989, 10, 1), dt.date(1999, 9, 30)),
    "train": (dt.date(1999, 10, 1), dt.date(2008, 9, 30)),
}


def attach_target(merged: DataFrame, flow: DataFrame) -> DataFrame:
    """Add ``qobs`` to each basin-day of merged weather; days without it stay NULL.

    Both sides come out of aggregations on ``basin, date``, so the join
    reuses their partitioning instead of shuffling again.
    """
    return merged.join(flow.select("basin", "date", "qobs"), ["basin", "date"], "left")


def build_basin_series(attached: DataFrame, inputs: Sequence[str] = SERIES_INPUTS, target: str = TARGET) -> DataFrame:
    """Keep ``basin, date``, the configured inputs and the target; nothing is filled."""
    return attached.select("basin", "date", *inputs, target)


def period_label(date_col="date", periods: Mapping[str, tuple] = DEFAULT_PERIODS) -> Column:
    """``train``, ``validation`` or ``test`` by inclusive date ranges, else NULL."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    label = None
    for name, (start, end) in periods.items():
        cond = d.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return label


def split_periods(series: DataFrame, periods: Mapping[str, tuple] = DEFAULT_PERIODS) -> DataFrame:
    """``basin, date, period`` for every series row."""
    return series.select("basin", "date", period_label("date", periods).alias("period"))


def filter_period(df: DataFrame, name: str, periods: Mapping[str, tuple] = DEFAULT_PERIODS) -> DataFrame:
    start, end = periods[name]
    return df.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def record_coverage(series: DataFrame, columns: Sequence[str] = (*SERIES_INPUTS, TARGET)) -> DataFrame:
    """Per basin and value column: first and last date with a value, days
    with a value and days missing between. A column never present gives
    NULL dates and zero counts."""
    long = series.unpivot(["basin", "date"], list(columns), "column", "value")
    present = F.col("value").isNotNull()
    agg = long.groupBy("basin", "column").agg(
        F.min(F.when(present, F.col("date"))).alias("first_date"),
        F.max(F.when(present, F.col("date"))).alias("last_date"),
        F.count_if(present).alias("n_days"),
    )
    span = F.datediff("last_date", "first_date") + 1
    return agg.select(
        "basin", "column", "first_date", "last_date", F.col("n_days").cast("long"),
        F.coalesce(span - F.col("n_days"), F.lit(0)).cast("long").alias("n_missing"),
    )
