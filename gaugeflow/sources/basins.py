"""Basin data readers: daily weather per product, observed discharge, attributes.

Basin ids are text with their leading zeros (``00000017``) and are never
turned into numbers. Every reader keys its rows by ``basin, date`` and drops
exact repeats with an aggregation on that key, so its output is already hash
partitioned the way the later joins on ``basin, date`` need it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.dates import date_from_parts
from gaugeflow.functions.hydro import cfs_to_mm_per_day

# The three daily weather products and the variables each one carries.
FORCING_PRODUCTS = ("daymet", "maurer", "nldas")
FORCING_VARIABLES = ("prcp", "srad", "swe", "tmax", "tmin", "vp", "dayl")

BASIN_ATTRIBUTE_COLUMNS = (
    "basin", "huc", "gauge_name", "gauge_lat", "gauge_lon", "elev_mean", "area_m2", "area_gages2",
    "p_mean", "pet_mean", "aridity", "frac_snow", "high_prec_freq", "forest_frac", "soil_depth_m",
)


def read_basin_forcings(forcings: DataFrame, product: str) -> DataFrame:
    """One product's daily weather: one row per basin and date, repeats once.

    Columns: ``basin, date, dayl, prcp, srad, swe, tmax, tmin, vp``. Missing
    days stay missing; rows whose year-month-day is not a date are dropped.
    """
    if product not in FORCING_PRODUCTS:
        raise ValueError(f"unknown forcing product {product!r}; expected one of {FORCING_PRODUCTS}")
    values = ["dayl", "prcp", "srad", "swe", "tmax", "tmin", "vp"]
    rows = forcings.where(F.col("product") == F.lit(product)).select(
        "basin", date_from_parts("year", "mnth", "day").alias("date"), *values
    )
    return (
        rows.where(F.col("date").isNotNull())
        .groupBy("basin", "date")
        .agg(*[F.first(v).alias(v) for v in values])
    )


def merge_forcings(forcings: DataFrame, products=FORCING_PRODUCTS, variables=FORCING_VARIABLES) -> DataFrame:
    """Align weather products by basin and day: ``<variable>_<product>`` columns.

    One row per basin and date present in at least one product; a product
    without a row that day gives NULLs. One aggregation on ``basin, date``
    aligns all products at once (a pivot by conditional aggregation), with
    partial aggregation before the shuffle.
    """
    dated = forcings.where(F.col("product").isin(list(products))).select(
        "basin", "product", date_from_parts("year", "mnth", "day").alias("date"), *variables
    )
    aggs = [
        F.first(F.when(F.col("product") == F.lit(p), F.col(v)), ignorenulls=True).alias(f"{v}_{p}")
        for p in products
        for v in variables
    ]
    return dated.where(F.col("date").isNotNull()).groupBy("basin", "date").agg(*aggs)


def read_streamflow(streamflow: DataFrame, basins: DataFrame) -> DataFrame:
    """Observed discharge per basin and day in mm/day, with its quality flag.

    ``qobs = flow_cfs * 0.028316846592 * 86400 * 1000 / area_m2``; NULL for
    a missing (-999) or negative flow or a basin without an area.
    """
    daily = (
        streamflow.select(
            "basin", date_from_parts("year", "mnth", "day").alias("date"), "flow_cfs", "flag"
        )
        .where(F.col("date").isNotNull())
        .groupBy("basin", "date")
        .agg(F.first("flow_cfs").alias("flow_cfs"), F.first("flag").alias("flag"))
    )
    areas = basins.select("basin", "area_m2")
    return daily.join(areas, "basin", "left").select(
        "basin", "date", cfs_to_mm_per_day("flow_cfs", "area_m2").alias("qobs"), "flag"
    )


def read_basin_attributes(basins: DataFrame) -> DataFrame:
    """Static attributes keyed by basin, every value unchanged."""
    return basins.select(*BASIN_ATTRIBUTE_COLUMNS)
