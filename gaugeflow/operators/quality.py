"""Data-quality reports for gauge files, weather records and run results.

Each report counts repeated rows as ``rows - distinct rows``. Distinct rows
come from a first aggregation on every column (NULL equals NULL and NaN
equals NaN there) that is partitioned by the report key plus the day, so a
large file, basin or run is spread over many tasks; the per-key totals are
then a small second aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.dates import date_from_parts
from gaugeflow.functions.text import landed_place
from gaugeflow.functions.util import is_number, spread_by


def gauge_file_report(lines: DataFrame, raw_with_path: DataFrame) -> DataFrame:
    """Per landed file: lines, raw rows, NULL dates and levels, NaN levels,
    repeated rows and the first and last date.

    ``raw_with_path`` holds the raw readings with the ``path`` they came from.
    """
    raw_cols = ["water_level", "cond_at_25_degc", "water_temp_degc", "date", "place"]
    distinct_rows = raw_with_path.groupBy("path", *raw_cols).agg(F.count(F.lit(1)).alias("c"))
    per_file = distinct_rows.groupBy("path").agg(
        F.sum("c").alias("data_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("date").isNull(), F.col("c")).otherwise(0)).alias("null_date"),
        F.sum(F.when(F.col("water_level").isNull(), F.col("c")).otherwise(0)).alias("null_level"),
        F.sum(F.when(F.isnan("water_level"), F.col("c")).otherwise(0)).alias("nan_level"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    line_counts = lines.groupBy("path").agg(F.count(F.lit(1)).alias("lines"))
    joined = line_counts.join(per_file, "path", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "path",
        landed_place("path").alias("place"),
        F.col("lines").cast("long"),
        F.coalesce("data_rows", zero).alias("data_rows"),
        F.coalesce("null_date", zero).alias("null_date"),
        F.coalesce("null_level", zero).alias("null_level"),
        F.coalesce("nan_level", zero).alias("nan_level"),
        (F.coalesce("data_rows", zero) - F.coalesce("distinct_rows", zero)).alias("repeated_rows"),
        "first_date",
        "last_date",
    )


FORCING_COLUMNS = ["basin", "product", "year", "mnth", "day", "hr", "dayl", "prcp", "srad", "swe", "tmax", "tmin", "vp"]


def forcing_quality(forcings: DataFrame) -> DataFrame:
    """Per basin and product: rows, repeated rows, first and last date, days
    missing between them, negative precipitation, ``tmin > tmax`` and rows
    whose hour is not 12. Repeats count everywhere except in missing days."""
    dated = forcings.select(*FORCING_COLUMNS, date_from_parts("year", "mnth", "day").alias("date"))
    # One shuffle on (basin, product, date) serves both finer aggregations.
    by_day = dated.repartition("basin", "product", "date")
    rows = by_day.groupBy(*FORCING_COLUMNS, "date").agg(F.count(F.lit(1)).alias("c"))
    days = rows.groupBy("basin", "product", "date").agg(
        F.sum("c").alias("n_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("prcp") < 0, F.col("c")).otherwise(0)).alias("negative_prcp"),
        F.sum(F.when(F.col("tmin") > F.col("tmax"), F.col("c")).otherwise(0)).alias("tmin_above_tmax"),
        F.sum(F.when(F.col("hr") != 12, F.col("c")).otherwise(0)).alias("bad_hr"),
    )
    report = days.groupBy("basin", "product").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("date").alias("n_dates"),
        F.sum("negative_prcp").alias("negative_prcp"),
        F.sum("tmin_above_tmax").alias("tmin_above_tmax"),
        F.sum("bad_hr").alias("bad_hr"),
    )
    span = F.datediff("last_date", "first_date") + 1
    return report.select(
        "basin",
        "product",
        F.col("n_rows").cast("long"),
        (F.col("n_rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
        "first_date",
        "last_date",
        F.coalesce(span - F.col("n_dates"), F.lit(0)).cast("long").alias("missing_days"),
        F.col("negative_prcp").cast("long"),
        F.col("tmin_above_tmax").cast("long"),
        F.col("bad_hr").cast("long"),
    )


RESULT_COLUMNS = ["run_id", "epoch", "period", "basin", "freq", "date", "time_step", "variable", "obs", "sim"]


def run_results_report(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run of ``runs``: result rows, repeated rows, missing observations,
    negative simulations, basins with test rows, listed basins without test
    rows, and the last epoch."""
    by_day = spread_by(results.select(*RESULT_COLUMNS), "run_id", "basin", "date")
    rows = by_day.groupBy(*RESULT_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    per_key = rows.groupBy("run_id", "basin", "date").agg(
        F.sum("c").alias("n_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(~is_number("obs"), F.col("c")).otherwise(0)).alias("nan_obs"),
        F.sum(F.when(F.col("sim") < 0, F.col("c")).otherwise(0)).alias("negative_sim"),
        F.max("epoch").alias("max_epoch"),
        F.max((F.col("period") == "test").cast("int")).alias("has_test"),
    )
    per_basin = per_key.groupBy("run_id", "basin").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.sum("nan_obs").alias("nan_obs"),
        F.sum("negative_sim").alias("negative_sim"),
        F.max("max_epoch").alias("max_epoch"),
        F.max("has_test").alias("has_test"),
    )
    per_run = per_basin.groupBy("run_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.sum("nan_obs").alias("nan_obs"),
        F.sum("negative_sim").alias("negative_sim"),
        F.count_if(F.col("has_test") == 1).alias("test_basins"),
        F.max("max_epoch").alias("max_epoch"),
    )
    listed = runs.select("run_id", F.explode(F.array_distinct("basin_list")).alias("basin")).distinct()
    tested = per_basin.where(F.col("has_test") == 1).select("run_id", "basin")
    missing = (
        listed.join(tested, ["run_id", "basin"], "left_anti")
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("missing_basins"))
    )
    zero = F.lit(0).cast("long")
    out = runs.select("run_id").join(per_run, "run_id", "left").join(missing, "run_id", "left")
    return out.select(
        "run_id",
        F.coalesce(F.col("n_rows").cast("long"), zero).alias("n_rows"),
        F.coalesce((F.col("n_rows") - F.col("distinct_rows")).cast("long"), zero).alias("repeated_rows"),
        F.coalesce(F.col("nan_obs").cast("long"), zero).alias("nan_obs"),
        F.coalesce(F.col("negative_sim").cast("long"), zero).alias("negative_sim"),
        F.coalesce(F.col("test_basins").cast("long"), zero).alias("test_basins"),
        F.coalesce(F.col("missing_basins").cast("long"), zero).alias("missing_basins"),
        F.col("max_epoch").cast("int"),
    )
