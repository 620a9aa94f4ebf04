"""Hydrological unit conversions and prediction post-processing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeflow.functions.util import col_of

# Cubic feet to cubic metres, seconds per day and millimetres per metre: the
# factors that turn a discharge in cubic feet per second over a catchment
# area in square metres into a depth in millimetres per day.
CUBIC_METRES_PER_CUBIC_FOOT = 0.028316846592
SECONDS_PER_DAY = 86400
MM_PER_METRE = 1000


def cfs_to_mm_per_day(flow_cfs, area_m2) -> Column:
    """Discharge in mm/day; NULL for a NULL or negative flow (-999 marks a
    missing day) or a missing or non-positive area."""
    flow, area = col_of(flow_cfs), col_of(area_m2)
    depth = flow * CUBIC_METRES_PER_CUBIC_FOOT * SECONDS_PER_DAY * MM_PER_METRE / area
    return F.when((flow >= 0) & (area > 0), depth)


def clip_at_zero(c) -> Column:
    """Negative values become 0; NULL stays NULL and NaN stays NaN."""
    c = col_of(c)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)
