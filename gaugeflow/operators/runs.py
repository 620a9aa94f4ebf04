"""Model runs: typed settings, basin lists and result series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.dates import dmy_date
from gaugeflow.functions.util import spread_by
from gaugeflow.operators.metrics import RESULT_KEY, last_step_rows
from gaugeflow.plans.config import (
    DEFAULT_BATCH_SIZE,
    DEFAULT_EPOCHS,
    DEFAULT_FORCINGS,
    DEFAULT_HIDDEN_SIZE,
    DEFAULT_PREDICT_LAST_N,
    DEFAULT_SEQ_LENGTH,
    DEFAULT_VALIDATE_EVERY,
)
from gaugeflow.operators.series import DEFAULT_PERIODS

INT_SETTINGS = {
    "seq_length": DEFAULT_SEQ_LENGTH,
    "predict_last_n": DEFAULT_PREDICT_LAST_N,
    "epochs": DEFAULT_EPOCHS,
    "batch_size": DEFAULT_BATCH_SIZE,
    "hidden_size": DEFAULT_HIDDEN_SIZE,
    "validate_every": DEFAULT_VALIDATE_EVERY,
}


def resolve_run_config(runs: DataFrame) -> DataFrame:
    """Typed settings per run, with defaults for missing keys.

    Integers are parsed after trimming spaces, period bounds as dd/MM/yyyy,
    forcings as a trimmed comma-separated list. ``valid`` is false when a
    present value does not parse or ``predict_last_n > seq_length``.
    """
    p = F.col("params")
    cols, parsed_ok = [], F.lit(True)
    for key, default in INT_SETTINGS.items():
        raw = F.trim(p[key])
        value = raw.try_cast("int")
        parsed_ok = parsed_ok & (p[key].isNull() | value.isNotNull())
        cols.append(F.when(p[key].isNull(), F.lit(default)).otherwise(value).alias(key))
    for name, (start, end) in DEFAULT_PERIODS.items():
        prefix = "train" if name == "train" else name
        for edge, default in (("start", start), ("end", end)):
            key = f"{prefix}_{edge}_date"
            value = dmy_date(p[key])
            parsed_ok = parsed_ok & (p[key].isNull() | value.isNotNull())
            cols.append(F.when(p[key].isNull(), F.lit(default).cast("date")).otherwise(value).alias(key.replace("_date", "")))
    listed = F.transform(F.split(p["forcings"], ","), lambda x: F.trim(x))
    forcings = F.when(p["forcings"].isNull(), F.array(*[F.lit(f) for f in DEFAULT_FORCINGS])).otherwise(listed)
    typed = runs.select("run_id", *cols, forcings.alias("forcings"), parsed_ok.alias("_parsed"))
    valid = F.col("_parsed") & F.coalesce(F.col("predict_last_n") <= F.col("seq_length"), F.lit(False))
    return typed.select(
        "run_id", *INT_SETTINGS.keys(),
        "train_start", "train_end", "validation_start", "validation_end", "test_start", "test_end",
        "forcings", valid.alias("valid"),
    )


def listed_basins(runs: DataFrame) -> DataFrame:
    """``run_id, basin`` for each distinct basin a run lists, ids as text."""
    return runs.select("run_id", F.explode(F.array_distinct("basin_list")).alias("basin")).where(
        F.col("basin").isNotNull()
    )


def filter_basins(series: DataFrame, runs: DataFrame) -> DataFrame:
    """``run_id, basin, date`` of every series row whose basin the run lists.

    The run-basin list is small and broadcast after a size check; a basin
    listed twice gives its rows once.
    """
    return series.select("basin", "date").join(listed_basins(runs), "basin").select(
        "run_id", "basin", "date"
    )


def select_result(results: DataFrame, basin: str, period: str = "test") -> DataFrame:
    """One basin's observed and simulated series from every run, at the last step of each day."""
    rows = results.where((F.col("period") == F.lit(period)) & (F.col("basin") == F.lit(basin)))
    rows = rows.dropDuplicates(RESULT_KEY)
    best = F.max_by(F.struct("obs", "sim"), "time_step")
    return rows.groupBy("run_id", "date").agg(best.alias("b")).select("run_id", "date", "b.obs", "b.sim")


def pair_obs_sim(results: DataFrame, flow: DataFrame, period: str = "test") -> DataFrame:
    """Each run's simulation beside the observed record for the same basin and day."""
    sims = last_step_rows(results, period).dropDuplicates(["run_id", "basin", "date"]).select("run_id", "basin", "date", "sim")
    # Dealt out first: a task then sorts its own share of days, not all that adaptive execution puts together.
    return spread_by(sims, "basin", "date").join(flow.select("basin", "date", "qobs"), ["basin", "date"], "left").select(
        "run_id", "basin", "date", F.col("qobs").alias("qobs_obs"), F.col("sim").alias("qobs_sim")
    )
