"""Stored runs: configuration, scaler, model and results, reloadable unchanged.

A single run lives in its own folder (``config``, ``scaler`` and ``model``
sub-folders, all written with Spark). Many runs share two catalog tables
partitioned by ``run_id`` -- their configurations and their result rows --
and saving a run replaces its partitions rather than appending, so saving
twice leaves one copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.plans.config import RunConfig
from gaugeflow.sources.tables import overwrite_partitions, qualified, replace_table, table_exists
from gaugeflow.workspace import ensure_schema


def save_run_folder(
    spark: SparkSession,
    run_dir: str,
    config: RunConfig,
    scaler: DataFrame,
    model: PipelineModel | None = None,
    basins: Sequence[str] = (),
    extra: dict[str, str] | None = None,
) -> str:
    """Write one run's configuration, scaler and model under ``run_dir``.

    ``extra`` settings (for example the data a run was fitted on) are kept
    with the configuration.
    """
    params = {**config.as_params(), **(extra or {})}
    row = [(config.run_id, params, list(basins))]
    spark.createDataFrame(row, "run_id string, params map<string,string>, basin_list array<string>").write.mode(
        "overwrite"
    ).parquet(f"{run_dir}/config")
    scaler.write.mode("overwrite").parquet(f"{run_dir}/scaler")
    if model is not None:
        model.write().overwrite().save(f"{run_dir}/model")
    return run_dir


def stored_run_params(spark: SparkSession, run_dir: str) -> dict[str, str] | None:
    """The settings stored with a run, or None when no run is stored there."""
    try:
        rows = spark.read.parquet(f"{run_dir}/config").select("params").collect()
    except Exception:  # no run stored under this folder yet
        return None
    return dict(rows[0]["params"]) if rows else None


def load_run_folder(spark: SparkSession, run_dir: str) -> tuple[RunConfig, dict, PipelineModel | None, list[str]]:
    """Configuration, scaler values, model and basin list of a stored run."""
    (row,) = spark.read.parquet(f"{run_dir}/config").collect()
    config = RunConfig.from_params(row["run_id"], row["params"])
    scaler = {r["variable"]: (r["center"], r["scale"]) for r in spark.read.parquet(f"{run_dir}/scaler").collect()}
    try:
        model = PipelineModel.load(f"{run_dir}/model")
    except Exception:  # a run stored without a model
        model = None
    return config, scaler, model, list(row["basin_list"] or [])


CONFIG_TABLE = "run_configs"
RESULTS_TABLE = "run_result_rows"


def save_runs(runs: DataFrame, results: DataFrame, schema: str, root: str | None = None) -> None:
    """Store runs (``run_id, params``) and their result rows, partitioned by run.

    Each saved run's partitions are replaced, never appended to, so saving
    again leaves one copy. A run saved without result rows has its stored
    results emptied.
    """
    spark = runs.sparkSession
    ensure_schema(spark, schema, root)
    configs = runs.select("params", "run_id")
    rows = results.select("epoch", "period", "basin", "freq", "date", "time_step", "variable", "obs", "sim", "run_id")
    for name, df in ((CONFIG_TABLE, configs), (RESULTS_TABLE, rows)):
        if not table_exists(spark, schema, name):
            replace_table(df.limit(0), schema, name, partition_by=["run_id"], root=root)
    overwrite_partitions(configs, schema, CONFIG_TABLE, ["run_id"])
    overwrite_partitions(rows, schema, RESULTS_TABLE, ["run_id"], cluster_by=["basin", "date"])
    # Runs without results: replace their (possibly stale) result partitions with nothing.
    empty = runs.select("run_id").join(rows.select("run_id").distinct(), "run_id", "left_anti")
    table_schema = spark.table(qualified(schema, RESULTS_TABLE)).schema
    nothing = ", ".join(
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in table_schema.fields if f.name != "run_id"
    )
    for r in empty.toLocalIterator():
        run_id = r["run_id"].replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"INSERT OVERWRITE TABLE {qualified(schema, RESULTS_TABLE)} PARTITION (run_id = '{run_id}') "
            f"SELECT {nothing} WHERE false"
        )


def stored_run_counts(spark: SparkSession, runs: DataFrame, schema: str) -> DataFrame:
    """``run_id, part, n_rows``: 1 for each stored configuration and the stored result rows per run."""
    config = spark.table(qualified(schema, CONFIG_TABLE)).groupBy("run_id").agg(F.count(F.lit(1)).alias("n_rows"))
    results = spark.table(qualified(schema, RESULTS_TABLE)).groupBy("run_id").agg(F.count(F.lit(1)).alias("n_rows"))
    ids = runs.select("run_id")
    zero = F.lit(0).cast("long")
    c = ids.join(config, "run_id", "left").select("run_id", F.lit("config").alias("part"), F.coalesce("n_rows", zero).alias("n_rows"))
    r = ids.join(results, "run_id", "left").select("run_id", F.lit("results").alias("part"), F.coalesce("n_rows", zero).alias("n_rows"))
    return c.unionByName(r)
