"""Streaming run metrics: per-run, per-basin test scores kept current as results arrive.

Result rows stream in from files in any order and may be delivered twice.
Every micro-batch stores its rows as a delivery of its own, named after the
stream and the batch, so a replayed batch replaces its own rows. The runs it
touches are then summed anew from all their stored rows, each result key
once, per run, basin and time step, and merged by key into a table. Nothing
is held in memory between batches, however many rows have arrived. Means and
variances are kept as such, not as sums of squares, so large steady flows lose
no digits. Scores are read off that table: the groups at each run's largest time step give
``n``, MSE and NSE exactly as the batch metrics define them.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeflow.functions.util import is_number, spread_by
from gaugeflow.operators.metrics import RESULT_KEY
from gaugeflow.sources.tables import merge_by_key, overwrite_partitions, qualified, replace_table, table_exists
from gaugeflow.streaming.gauge_stream import ANY_AGE, stored_stream_id
from gaugeflow.workspace import cut_lineage

RESULTS_SCHEMA = (
    "run_id string, epoch int, period string, basin string, freq string, date date, "
    "time_step int, variable string, obs double, sim double"
)
SUMS_TABLE = "run_metric_sums"
ROWS_TABLE = "run_metric_rows"


def result_sums(results: DataFrame) -> DataFrame:
    """Counts and means per ``run_id, basin, time_step``, each result key once."""
    rows = spread_by(results, "run_id", "basin", "date").dropDuplicates(RESULT_KEY)
    ok = is_number("obs") & is_number("sim")
    o = F.when(ok, F.col("obs"))
    e = F.when(ok, F.col("sim") - F.col("obs"))
    return rows.groupBy("run_id", "basin", "time_step").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(o).alias("n"),
        F.var_pop(o).alias("variance"),
        F.avg(e * e).alias("mse"),
    )


def scores_from_sums(sums: DataFrame) -> DataFrame:
    """``run_id, basin, n, mse, nse`` at each run's largest time step (basins with pairs)."""
    last = sums.where(F.col("n_rows") > 0).groupBy("run_id").agg(F.max("time_step").alias("_last"))
    at_last = sums.join(last, "run_id").where((F.col("time_step") == F.col("_last")) & (F.col("n") > 0))
    nse = F.lit(1.0) - F.try_divide("mse", "variance")
    return at_last.select("run_id", "basin", F.col("n").cast("long"), "mse", nse.alias("nse"))


def apply_result_batch(batch: DataFrame, delivery: str, schema: str, period: str = "test") -> None:
    """Store one micro-batch of result rows of ``period`` and bring the sums of its runs up to date.

    ``delivery`` names the batch, over all streams that feed the tables.
    """
    rows = batch.where(F.col("period") == F.lit(period)).select(*RESULT_KEY, "obs", "sim", F.lit(delivery).alias("delivery"))
    if not table_exists(batch.sparkSession, schema, ROWS_TABLE):
        replace_table(rows.limit(0), schema, ROWS_TABLE, partition_by=["delivery"])
    overwrite_partitions(rows, schema, ROWS_TABLE, ["delivery"], cluster_by=["run_id"])
    stored = batch.sparkSession.table(qualified(schema, ROWS_TABLE))
    # The runs of a batch are few; as literals they let Parquet skip the rows of others.
    touched = [r[0] for r in stored.where(F.col("delivery") == delivery).select("run_id").distinct().collect()]
    sums = result_sums(stored.where(F.col("run_id").isin(touched)))
    # Stored first: the merge reads it more than once, and each read would sum the rows anew.
    merge_by_key(cut_lineage(sums), schema, SUMS_TABLE, ["run_id", "basin", "time_step"], "run_id")


def start_run_metrics(
    spark: SparkSession, source: str, checkpoint: str, schema: str = "runs_stream", available_now: bool = True
) -> StreamingQuery:
    """Stream result files under ``source`` into per-group sums in ``schema``."""
    results = spark.readStream.schema(RESULTS_SCHEMA).option("recursiveFileLookup", True).option("maxFileAge", ANY_AGE).parquet(source)
    # Read with the first batch, when the stream has its id.
    stream_id = cache(lambda: stored_stream_id(spark, checkpoint))

    def apply(batch: DataFrame, number: int) -> None:
        apply_result_batch(batch, f"{stream_id()}-{number}", schema)

    writer = results.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_run_metrics(spark: SparkSession, schema: str = "runs_stream") -> DataFrame:
    return scores_from_sums(spark.table(qualified(schema, SUMS_TABLE)))
