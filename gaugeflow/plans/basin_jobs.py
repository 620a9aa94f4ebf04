"""Basin jobs: from delivered weather and flow records to model-ready samples.

Functions named after a published result take ``(spark, data_dir)`` where
``data_dir`` holds the delivered Parquet tables (``forcings``, ``streamflow``,
``basins``, ...), and return that result.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.hydro import clip_at_zero
from gaugeflow.operators.quality import forcing_quality
from gaugeflow.operators.repair import fill_single_days
from gaugeflow.operators.samples import assign_batches, build_sequences, valid_samples
from gaugeflow.operators.scaling import fit_scaler, scaler_values, standardize
from gaugeflow.operators.series import (
    SERIES_COLUMNS,
    SERIES_INPUTS,
    attach_target,
    build_basin_series,
    record_coverage,
    split_periods,
)
from gaugeflow.plans.config import RunConfig
from gaugeflow.sources import basins as basin_sources
from gaugeflow.sources.tables import read_source, replace_table, scan_table
from gaugeflow.workspace import cut_lineage, shared_root

BASIN_SCHEMA = "basins"


def forcings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "forcings")


def streamflow(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "streamflow")


def basin_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "basins")


def basin_forcings(spark: SparkSession, data_dir: str, product: str = "daymet") -> DataFrame:
    """One product's daily weather for all basins."""
    return basin_sources.read_basin_forcings(forcings(spark, data_dir), product)


def observed_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed discharge in mm/day per basin and day."""
    return basin_sources.read_streamflow(streamflow(spark, data_dir), basin_table(spark, data_dir))


def basin_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Static basin attributes, ids kept as text."""
    return basin_sources.read_basin_attributes(basin_table(spark, data_dir))


def merged_forcings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three weather products aligned by basin and day."""
    return basin_sources.merge_forcings(forcings(spark, data_dir))


def weather_with_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged weather with observed discharge attached."""
    return attach_target(merged_forcings(spark, data_dir), observed_flow(spark, data_dir))


def basin_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model-ready daily series: seven inputs and discharge, unscaled."""
    return build_basin_series(weather_with_flow(spark, data_dir))


def filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily series with single missing weather days filled; discharge is never filled."""
    weather = merged_forcings(spark, data_dir).select("basin", "date", *SERIES_INPUTS)
    filled = attach_target(fill_single_days(weather, SERIES_INPUTS), observed_flow(spark, data_dir))
    return filled.select(*SERIES_COLUMNS, "n_filled")


def stored_basin_series(
    spark: SparkSession, data_dir: str, schema: str = BASIN_SCHEMA, root: str | None = None
) -> DataFrame:
    """Build the series and store it as ``basin_series`` partitioned by basin."""
    # One task writes a decade of a basin: few files a folder, however many tasks there are.
    series = basin_series(spark, data_dir).repartition("basin", F.floor(F.year("date") / 10))
    replace_table(series, schema, "basin_series", partition_by=["basin"], cluster_by=["date"], root=root)
    return scan_table(spark, schema, "basin_series", SERIES_COLUMNS)


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last date with a value, and missing days, per basin and column."""
    return record_coverage(basin_series(spark, data_dir))


def forcing_report(spark: SparkSession, data_dir: str, schema: str = BASIN_SCHEMA, root: str | None = None) -> DataFrame:
    """Weather record checks per basin and product, stored as a table."""
    replace_table(forcing_quality(forcings(spark, data_dir)), schema, "forcing_quality_report", root=root)
    return scan_table(spark, schema, "forcing_quality_report")


def series_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each basin-day labelled train, validation or test."""
    return split_periods(basin_series(spark, data_dir))


def training_scaler(
    spark: SparkSession, data_dir: str, config: RunConfig | None = None, root: str | None = None
) -> DataFrame:
    """Centre and scale of every input and the target over training rows,
    stored with the run (``<root>/runs/<run_id>/scaler``) and read back."""
    config = config or RunConfig(run_id="scaler")
    scaler = fit_scaler(basin_series(spark, data_dir), (*config.inputs, config.target), config.periods)
    path = f"{shared_root(spark, root)}/runs/{config.run_id}/scaler"
    scaler.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("variable", "n", "center", "scale")


def standardized_series(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    """The series scaled with the training centre and scale, in every period."""
    config = config or RunConfig()
    series = basin_series(spark, data_dir)
    scaler = scaler_values(fit_scaler(series, (*config.inputs, config.target), config.periods))
    return standardize(series, scaler, (*config.inputs, config.target))


def sample_days(spark: SparkSession, data_dir: str, seq_length: int = 365, require_target: bool = True) -> DataFrame:
    """Basin-days that end a complete input history of ``seq_length`` days."""
    return valid_samples(basin_series(spark, data_dir), seq_length=seq_length, require_target=require_target)


def input_sequences(spark: SparkSession, data_dir: str, seq_length: int = 30, predict_last_n: int = 1) -> DataFrame:
    """Unscaled input sequences and last targets of every valid sample."""
    seqs = build_sequences(basin_series(spark, data_dir), seq_length=seq_length, predict_last_n=predict_last_n)
    return seqs.select("basin", "date", "inputs", "targets")


def training_samples(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig | None = None,
    schema: str = BASIN_SCHEMA,
    root: str | None = None,
    write: bool = True,
) -> DataFrame:
    """Raw weather and flow to standardized samples in one job.

    Validity is judged on the unscaled series; the scaler comes from
    training rows only; each sample carries its period, its standardized
    input sequence and its standardized target. Samples are stored
    partitioned by period, and the scaler is stored with the run.
    """
    config = config or RunConfig(seq_length=30)
    series = basin_series(spark, data_dir)
    if write:
        # Read twice (scaler, then sequences); kept for the length of the job.
        series = series.persist(StorageLevel.MEMORY_AND_DISK)
    scaler_df = fit_scaler(series, (*config.inputs, config.target), config.periods)
    scaler = scaler_values(scaler_df)
    samples = scaled_samples(series, scaler, config).select(
        "basin", "date", "period", "inputs", F.col("targets")[0].alias("target")
    )
    if not write:
        return samples
    try:
        run_dir = f"{shared_root(spark, root)}/runs/{config.run_id}"
        scaler_df.write.mode("overwrite").parquet(f"{run_dir}/scaler")
        replace_table(samples, schema, "training_samples", partition_by=["period"], cluster_by=["basin", "date"], root=root)
    finally:
        series.unpersist()
    return scan_table(spark, schema, "training_samples", ["basin", "date", "period", "inputs", "target"])


def scaled_samples(series: DataFrame, scaler, config: RunConfig, require_target: bool = True) -> DataFrame:
    """Samples valid on the unscaled series, carrying standardized sequences.

    Standardized copies ride along in the same rows, so validity and
    sequences come out of one windowed pass.
    """
    variables = (*config.inputs, config.target)
    both = series.select("basin", "date", *variables, *[F.col(c).alias(f"z_{c}") for c in variables])
    both = standardize(both, {f"z_{k}": v for k, v in scaler.items() if k in variables})
    return build_sequences(
        both, config.inputs, config.target, config.seq_length, config.predict_last_n,
        require_target=require_target, periods=config.periods,
        value_inputs=[f"z_{c}" for c in config.inputs], value_target=f"z_{config.target}",
    )


def training_batches(spark: SparkSession, data_dir: str, shards: int = 4, seed: int = 42, batch_size: int = 256) -> DataFrame:
    """Training samples placed in repeatable shards and mini-batches."""
    config = RunConfig(seq_length=30)
    days = valid_samples(basin_series(spark, data_dir), config.inputs, config.target, config.seq_length, periods=config.periods)
    # Read by the counts and by the numbering: computed once.
    samples = cut_lineage(days.where(F.col("period") == "train").select("basin", "date"))
    return assign_batches(samples, shards, seed, batch_size)


def flow_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow-regime summary of every basin."""
    from gaugeflow.operators.signatures import flow_signatures as signatures

    # The daymet precipitation of the series is the daymet product itself; reading
    # only that product lets the product filter reach the scan.
    prcp = basin_forcings(spark, data_dir, "daymet").select("basin", "date", "prcp")
    return signatures(observed_flow(spark, data_dir), prcp)


def flow_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate flow duration curve of every basin, p = 1..99."""
    from gaugeflow.operators.signatures import flow_duration_curve as curve

    return curve(observed_flow(spark, data_dir))


# Ridge penalties of the configuration grid.
GRID_PENALTIES = (0.1, 1.0, 10.0)


def weekly_mean_features(series: DataFrame, inputs=None, days: int = 7) -> DataFrame:
    """Each day's means of the inputs over that day and the ``days - 1`` before,
    kept only where all those days have every input."""
    from gaugeflow.functions.util import is_number
    from gaugeflow.operators.series import SERIES_INPUTS
    from gaugeflow.operators.timewindow import HOME, day_range_window, with_halo_buckets

    inputs = list(inputs or SERIES_INPUTS)
    complete = F.lit(True)
    for c in inputs:
        complete = complete & is_number(c)
    tagged = with_halo_buckets(series, "date", days - 1).repartition("basin", "_bucket")
    w = day_range_window(["basin"], "date", days - 1)
    out = tagged.select(
        "basin", "date", "qobs", HOME,
        (F.count_if(complete).over(w) == days).alias("_full"),
        *[F.avg(c).over(w).alias(f"{c}_mean{days}") for c in inputs],
    )
    return out.where(F.col(HOME) & F.col("_full")).drop(HOME, "_full")


def run_config_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ridge model per basin and penalty on weekly-mean weather, fitted on
    the training period and scored by NSE on the test period."""
    from gaugeflow.functions.util import is_number
    from gaugeflow.operators.ridge import fit_ridge, score_ridge
    from gaugeflow.operators.series import SERIES_INPUTS, filter_period

    # Read by the fit and by the scoring: computed once.
    feats = cut_lineage(weekly_mean_features(basin_series(spark, data_dir)).where(is_number("qobs")))
    names = [f"{c}_mean7" for c in SERIES_INPUTS]
    models = fit_ridge(filter_period(feats, "train"), ["basin"], names, "qobs", GRID_PENALTIES)
    scores = score_ridge(filter_period(feats, "test"), models, ["basin"], names, "qobs")
    out = models.join(scores, ["basin", "lambda"], "left")
    return out.select(
        "basin", "lambda", "n_fit", F.coalesce("n_test", F.lit(0).cast("long")).alias("n_test"),
        F.col("nse").alias("nse_test"),
    )


def unseen_basin_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """NSE of one shared weather-to-discharge model in basins that it never saw.

    For every basin, a ridge regression of discharge on weekly-mean weather is
    fitted on the training days of all other basins and predicts the basin's
    own test days, negative flows clipped to 0. Returns ``basin, n_fit,
    n_test, nse_test`` for each basin of the series.
    """
    from gaugeflow.functions.util import is_number
    from gaugeflow.operators.ridge import fit_ridge_without_own, ridge_prediction
    from gaugeflow.operators.series import SERIES_INPUTS, filter_period

    series = basin_series(spark, data_dir)
    # Read by the fit and by the scoring: computed once.
    days = cut_lineage(weekly_mean_features(series).where(is_number("qobs")))
    names = [f"{c}_mean7" for c in SERIES_INPUTS]
    basins = series.select("basin").distinct()
    models = fit_ridge_without_own(filter_period(days, "train"), basins, "basin", names, "qobs", 1.0)
    tested = filter_period(days, "test").join(models, "basin")
    error = clip_at_zero(ridge_prediction(F.col("coef"), names)) - F.col("qobs")
    scores = tested.groupBy("basin").agg(
        F.count(F.lit(1)).alias("n_test"),
        (F.lit(1.0) - F.try_divide(F.avg(error * error), F.var_pop("qobs"))).alias("nse_test"),
    )
    out = models.join(scores, "basin", "left")
    return out.select("basin", "n_fit", F.coalesce("n_test", F.lit(0).cast("long")).alias("n_test"), "nse_test")
