"""Run jobs: scores, checks and storage of model-run results.

Functions named after a published result take ``(spark, data_dir)`` where
``data_dir`` holds the delivered ``runs`` and ``run_results`` tables (and the
basin tables where observations are needed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.functions.util import is_number
from gaugeflow.operators import metrics
from gaugeflow.operators.quality import run_results_report
from gaugeflow.operators.runs import filter_basins, pair_obs_sim, resolve_run_config, select_result
from gaugeflow.operators.samples import sample_basins
from gaugeflow.operators.series import filter_period
from gaugeflow.plans import basin_jobs
from gaugeflow.sources.tables import read_source, replace_table, scan_table
from gaugeflow.workspace import cut_lineage

RUN_SCHEMA = "runs"
SHOWCASE_BASIN = "00000017"


def run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "run_results")


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "runs")


def test_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.evaluation_pairs(run_results(spark, data_dir), "test")


def nse_per_basin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nash-Sutcliffe efficiency of every run on every test basin."""
    return metrics.moment_scores(test_pairs(spark, data_dir)).select("run_id", "basin", "n", "nse")


def error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE (the training loss) and RMSE of every run on every test basin."""
    return metrics.moment_scores(test_pairs(spark, data_dir)).select("run_id", "basin", "n", "mse", "rmse")


def kge_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kling-Gupta efficiency and its parts per run and test basin."""
    return metrics.moment_scores(test_pairs(spark, data_dir)).select(
        "run_id", "basin", "r", "alpha_nse", "beta_nse", "beta_kge", "kge"
    )


def flow_duration_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-flow, mid-slope and low-flow biases per run and test basin."""
    return metrics.flow_duration_scores(test_pairs(spark, data_dir))


def peak_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days between observed and simulated flood peaks per run and test basin."""
    return metrics.peak_timing(test_pairs(spark, data_dir))


def all_metrics(spark: SparkSession, data_dir: str, schema: str = RUN_SCHEMA, root: str | None = None) -> DataFrame:
    """Every score as long rows, stored as ``run_metrics`` partitioned by run."""
    # A run has twelve rows a basin: one task writes them as one file.
    long = metrics.all_metrics(test_pairs(spark, data_dir)).repartition("run_id")
    replace_table(long, schema, "run_metrics", partition_by=["run_id"], cluster_by=["basin"], root=root)
    return scan_table(spark, schema, "run_metrics", ["run_id", "basin", "metric", "value"])


def nse_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basin-averaged NSE loss of every run's test pairs."""
    flow = basin_jobs.observed_flow(spark, data_dir)
    train = filter_period(flow.where(is_number("qobs")), "train")
    basin_sd = train.groupBy("basin").agg(F.stddev_pop("qobs").alias("sd")).where(F.col("sd").isNotNull())
    return metrics.nse_loss(test_pairs(spark, data_dir), basin_sd)


def validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median NSE over validation basins of every checkpoint of every run."""
    pairs = metrics.evaluation_pairs(run_results(spark, data_dir), "validation")
    per_basin = metrics.moment_scores(pairs, ["run_id", "epoch", "basin"])
    return metrics.median_by(per_basin, ["run_id", "epoch"], "nse").select(
        "run_id", "epoch", "n_basins", "median_nse"
    )


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs ranked by the median of their basins' test NSE (ties share a rank)."""
    per_run = metrics.median_by(nse_per_basin(spark, data_dir), ["run_id"], "nse").where(F.col("n_basins") > 0)
    # One row per run: ranking all runs in one window is a small sort.
    order = Window.orderBy(F.col("median_nse").desc())
    return per_run.select("run_id", "n_basins", "median_nse", F.rank().over(order).alias("rank"))


def showcase_result(spark: SparkSession, data_dir: str, basin: str = SHOWCASE_BASIN) -> DataFrame:
    """One basin's observed and simulated test series from every run."""
    return select_result(run_results(spark, data_dir), basin)


def hydrograph_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's simulated discharge aligned with the observed record."""
    return pair_obs_sim(run_results(spark, data_dir), basin_jobs.observed_flow(spark, data_dir))


def run_basin_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series rows of the basins each run lists."""
    return filter_basins(basin_jobs.basin_series(spark, data_dir), runs(spark, data_dir))


def run_results_checks(spark: SparkSession, data_dir: str, schema: str = RUN_SCHEMA, root: str | None = None) -> DataFrame:
    """Per-run checks of stored results, stored as a table."""
    report = run_results_report(run_results(spark, data_dir), runs(spark, data_dir))
    replace_table(report, schema, "run_results_checks", root=root)
    return scan_table(spark, schema, "run_results_checks")


def run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's stored parameters as typed settings."""
    return resolve_run_config(runs(spark, data_dir))


def validation_basins(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """``n`` validation basins per run, chosen repeatably from the run's seed."""
    r = runs(spark, data_dir).select("run_id", "basin_list", F.col("params")["seed"].alias("seed"))
    return sample_basins(r, n)


def ensemble_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-period skill of the mean of all runs' simulations, beside that of single runs."""
    return metrics.ensemble_scores(cut_lineage(test_pairs(spark, data_dir)))  # read once for runs, once for days
