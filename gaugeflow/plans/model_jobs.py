"""Model jobs: per-station date lines, fourteen-day forecasts and stored-model scoring.

Functions named after a published result take ``(spark, data_dir)`` with the
delivered tables in ``data_dir``; models are stored under the shared root
(``root`` or the warehouse) and loaded back before scoring.
"""

from __future__ import annotations

import datetime as dt
import re
import hashlib
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators.lags import daily_mean_lags, lag_column_names
from gaugeflow.operators.level_forecast import fit_lag_models, forecast_errors, forecast_rows
from gaugeflow.operators.models import (
    date_line_model,
    fit_date_lines,
    forecast_calendar,
    forecast_per_place,
    linear_struct_model,
    load_model,
    save_model,
    score_model,
)
from gaugeflow.plans import basin_jobs, gauge_jobs
from gaugeflow.sources.tables import replace_table, scan_table
from gaugeflow.workspace import cut_lineage, shared_root

MODEL_SCHEMA = "models"
FORECAST_START = dt.date(2027, 1, 1)


def date_models(spark: SparkSession, data_dir: str, schema: str = MODEL_SCHEMA, root: str | None = None) -> DataFrame:
    """Fit each station's level-against-date line and store the lines as ``date_models``."""
    lines = fit_date_lines(gauge_jobs.silver_levels(spark, data_dir))
    replace_table(lines, schema, "date_models", root=root)
    return scan_table(spark, schema, "date_models", ["place", "n", "slope", "intercept"])


def busiest_station(levels: DataFrame) -> str | None:
    """The place with the most rows (ties: the smaller name); one row comes back."""
    top = (
        levels.where(F.col("place").isNotNull())
        .groupBy("place")
        .count()
        .orderBy(F.col("count").desc(), F.col("place"))
        .limit(1)
        .collect()
    )
    return top[0]["place"] if top else None


def store_station_model(spark: SparkSession, lines: DataFrame, place: str | None, root: str | None = None) -> str:
    """Save the date-only model of one station and return its path."""
    row = lines.where(F.col("place") == F.lit(place)).limit(1).collect() if place else []
    slope, intercept = (row[0]["slope"], row[0]["intercept"]) if row else (None, None)
    slug = re.sub(r"[^A-Za-z0-9_-]", "_", place or "none")
    return save_model(date_line_model(slope, intercept), f"{shared_root(spark, root)}/models/date_model_{slug}")


def forecast(
    spark: SparkSession,
    model_path: str,
    start: dt.date,
    days: int = 14,
    schema: str = MODEL_SCHEMA,
    table: str | None = None,
    root: str | None = None,
    place: str | None = None,
) -> DataFrame:
    """Score ``days`` days from ``start`` with a stored date-only model; replace the predictions table.

    The table is ``table``, else ``<station>_river_predictions`` for ``place``,
    else ``river_predictions``. The model is loaded once; rows are scored
    once, by the write, and the stored table is what comes back.
    """
    if table is None:
        table = f"{re.sub(r'[^a-z0-9_]', '_', place.lower())}_river_predictions" if place else "river_predictions"
    model = load_model(model_path)
    scored = score_model(forecast_calendar(spark, start, days), model)
    replace_table(scored.select("date", "predictions"), schema, table, root=root)
    return scan_table(spark, schema, table, ["date", "predictions"])


def forecast_fourteen_days(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = FORECAST_START,
    place: str | None = None,
    schema: str = MODEL_SCHEMA,
    root: str | None = None,
) -> DataFrame:
    """Fourteen-day forecast of one station (default: the one with most readings)."""
    lines = date_models(spark, data_dir, schema, root)
    place = place or busiest_station(gauge_jobs.silver_levels(spark, data_dir))
    path = store_station_model(spark, lines, place, root)
    return forecast(spark, path, start, 14, schema, root=root, place=place)


def forecast_all_stations(
    spark: SparkSession, data_dir: str, start: dt.date = FORECAST_START, schema: str = MODEL_SCHEMA, root: str | None = None
) -> DataFrame:
    """Fourteen days from ``start`` for every station with its own line, in one job."""
    lines = date_models(spark, data_dir, schema, root)
    preds = forecast_per_place(lines, start, 14)
    replace_table(preds, schema, "station_predictions", partition_by=["place"], cluster_by=["date"], root=root)
    return scan_table(spark, schema, "station_predictions", ["place", "date", "predictions"])


def forecast_levels_from_history(
    spark: SparkSession, data_dir: str, issued: str = "2026-12-31", schema: str = MODEL_SCHEMA, root: str | None = None
) -> DataFrame:
    """The next fourteen daily levels of every station, from a model of its own lag table.

    Only days up to ``issued`` (year-month-day text) count. The models are
    stored as ``level_models`` and the forecasts as ``level_predictions``.
    """
    last = F.lit(dt.datetime.strptime(issued, "%Y-%m-%d").date())
    # Read by the fit and for each station's latest row: computed once.
    lags = cut_lineage(gauge_jobs.two_week_daily_mean(spark, data_dir).where(F.col("date") <= last))
    replace_table(fit_lag_models(lags), schema, "level_models", root=root)
    latest = lags.groupBy("place").agg(F.max(F.struct("date", *lag_column_names())).alias("row")).select("place", "row.*")
    ahead = forecast_rows(latest, scan_table(spark, schema, "level_models"))
    columns = ["place", "from_date", "horizon", "date", "predictions"]
    replace_table(ahead.select(*columns), schema, "level_predictions", root=root)
    return scan_table(spark, schema, "level_predictions", columns)


def backtest_level_forecast(spark: SparkSession, data_dir: str, split: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """Errors of the fourteen-day level forecast by station and horizon.

    Models are fitted on days before ``split``; every later day issues a forecast.
    """
    daily = cut_lineage(gauge_jobs.daily_levels(spark, data_dir))
    lags = cut_lineage(daily_mean_lags(daily))
    models = fit_lag_models(lags.where(F.col("date") < F.lit(split)))
    return forecast_errors(forecast_rows(lags.where(F.col("date") >= F.lit(split)), models), daily)


def score_series_with_linear_model(
    spark: SparkSession, data_dir: str, coefficients: Mapping[str, float], intercept: float, root: str | None = None
) -> DataFrame:
    """Store a fixed-coefficient model, reload it and score the basin series with it."""
    path = save_model(linear_struct_model(coefficients, intercept), f"{shared_root(spark, root)}/models/linear_series_model")
    scored = score_model(basin_jobs.basin_series(spark, data_dir), path)
    return scored.select("basin", "date", "predictions")


# -- basin sequence regression ------------------------------------------------

SEQUENCE_RUN_ID = "sequence_regression"


def _listed_basins(spark: SparkSession, data_dir: str) -> list[str]:
    """Distinct basins named by the delivered runs (one row per basin comes back)."""
    from gaugeflow.operators.runs import listed_basins
    from gaugeflow.sources.tables import read_source

    rows = listed_basins(read_source(spark, data_dir, "runs")).select("basin").distinct().orderBy("basin").collect()
    return [r["basin"] for r in rows]


def fit_sequence_model(
    spark: SparkSession, data_dir: str, config=None, root: str | None = None, basins=None, schema: str = MODEL_SCHEMA
) -> DataFrame:
    """Fit one regression across all basins' training samples, store it as a
    run with its scaler, and predict the test samples that have an observation.

    Returns ``basin, date, qobs_obs, qobs_sim`` in mm/day.
    """
    from gaugeflow.functions.util import is_number
    from gaugeflow.operators.scaling import fit_scaler, scaler_values
    from gaugeflow.operators.sequence_model import feature_names, fit_regression, predict_mm, sample_features
    from gaugeflow.plans.config import RunConfig
    from gaugeflow.sources.runstore import save_run_folder

    config = config or RunConfig(run_id=SEQUENCE_RUN_ID)
    series = basin_jobs.basin_series(spark, data_dir)
    scaler_df = fit_scaler(series, (*config.inputs, config.target), config.periods)
    scaler = scaler_values(scaler_df)
    features = sample_features(series, scaler, config.inputs, config.target, config.seq_length, config.periods)
    # Store the features once: the fit (several passes) and the predictions read the table.
    replace_table(features, schema, f"{config.run_id}_samples", partition_by=["period"], root=root)
    samples = spark.table(f"{schema}.{config.run_id}_samples")
    names = feature_names(config.inputs, config.seq_length)
    model = fit_regression(samples.where(F.col("period") == "train"), names, config.ridge)
    run_dir = f"{shared_root(spark, root)}/runs/{config.run_id}"
    listed = basins if basins is not None else _listed_basins(spark, data_dir)
    save_run_folder(spark, run_dir, config, scaler_df, model, listed)
    test = samples.where((F.col("period") == "test") & is_number(config.target))
    scored = predict_mm(model, test, scaler, config.target)
    return scored.select("basin", "date", F.col(config.target).alias("qobs_obs"), F.col("prediction").alias("qobs_sim"))


def evaluate_run(
    spark: SparkSession, data_dir: str, run_dir: str, period: str = "test", schema: str = MODEL_SCHEMA, root: str | None = None
) -> DataFrame:
    """Predict ``period`` for the run's basins with the run's stored scaler and model.

    Returns every sample with a complete input history as ``basin, date,
    qobs_obs, qobs_sim`` (mm/day, clipped at 0; observation NULL where
    missing) and stores per-basin NSE as ``run_basin_nse``.
    """
    from gaugeflow.operators.metrics import moment_scores
    from gaugeflow.operators.sequence_model import predict_mm, sample_features
    from gaugeflow.sources.runstore import load_run_folder

    config, scaler, model, basins = load_run_folder(spark, run_dir)
    listed = spark.createDataFrame([(b,) for b in basins], "basin string")
    series = basin_jobs.basin_series(spark, data_dir).join(listed, "basin", "left_semi")
    samples = sample_features(series, scaler, config.inputs, config.target, config.seq_length, config.periods)
    scored = predict_mm(model, samples.where(F.col("period") == period), scaler, config.target)
    out = scored.select("basin", "date", F.col(config.target).alias("qobs_obs"), F.col("prediction").alias("qobs_sim"))
    pairs = out.where(F.col("qobs_obs").isNotNull() & ~F.isnan("qobs_obs")).select(
        F.lit(config.run_id).alias("run_id"), "basin", F.col("qobs_obs").alias("o"), F.col("qobs_sim").alias("s")
    )
    replace_table(moment_scores(pairs).select("run_id", "basin", "n", "nse"), schema, "run_basin_nse", root=root)
    return out


def evaluate_basin_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Fit and store the sequence regression, then reload the run and evaluate its test period."""
    fit_sequence_model(spark, data_dir, root=root).write.format("noop").mode("overwrite").save()
    return evaluate_run(spark, data_dir, f"{shared_root(spark, root)}/runs/{SEQUENCE_RUN_ID}", root=root)


def train_basin_model(spark: SparkSession, data_dir: str, config=None, schema: str = MODEL_SCHEMA, root: str | None = None) -> DataFrame:
    """Train the sequence regression epoch by epoch as a run.

    Each epoch is one full pass: the gradient of the mean squared error is
    one distributed aggregation over the stored training features, and the
    driver applies an Adam step to the weight vector (feature count plus
    one numbers) at the learning rate the schedule gives for that epoch.
    Every epoch writes a checkpoint -- weights, optimiser moments and the
    epoch's scores -- so a run whose driver stops resumes after its last
    complete epoch instead of starting over. Every ``validate_every`` epochs
    the median NSE over the run's validation basins is computed. Returns
    one row per epoch: ``run_id, epoch, learning_rate, train_mse,
    validation_nse``, read from the checkpoints.
    """
    import numpy as np

    from gaugeflow.functions.util import is_number
    from gaugeflow.operators.samples import sample_basins
    from gaugeflow.operators.scaling import fit_scaler, scaler_values
    from gaugeflow.operators.sequence_model import feature_names, sample_features
    from gaugeflow.plans.config import RunConfig
    from gaugeflow.sources.runstore import save_run_folder, stored_run_params

    config = config or RunConfig(run_id="sequence_training")
    run_dir = f"{shared_root(spark, root)}/runs/{config.run_id}"
    samples_table = f"{schema}.{config.run_id}_samples"
    names = feature_names(config.inputs, config.seq_length)
    listed = _listed_basins(spark, data_dir)
    # Resume only a run with the same settings and the same data; more epochs continue it.
    series = basin_jobs.basin_series(spark, data_dir)
    content = series.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*series.columns)).alias("digest")).first()
    settings = repr(sorted((k, str(v)) for k, v in vars(config).items() if k != "epochs"))
    basis = hashlib.sha256(f"{settings} {listed} {content['n']} {content['digest']}".encode()).hexdigest()
    stored_params = stored_run_params(spark, run_dir) or {}
    generation = stored_params.get("generation") if stored_params.get("basis") == basis else None
    done = _last_checkpoint(spark, f"{run_dir}/checkpoints/{generation}") if generation else None
    if done is None or not spark.catalog.tableExists(samples_table):
        generation = uuid.uuid4().hex
        scaler_df = fit_scaler(series, (*config.inputs, config.target), config.periods)
        scaler = scaler_values(scaler_df)
        samples = sample_features(series, scaler, config.inputs, config.target, config.seq_length, config.periods)
        # Store the features once: every epoch reads this table instead of recomputing the windows.
        replace_table(samples.where(is_number("target_z")), schema, f"{config.run_id}_samples", partition_by=["period"], root=root)
        save_run_folder(spark, run_dir, config, scaler_df, None, listed, {"basis": basis, "generation": generation})
        done = None
    checkpoints = f"{run_dir}/checkpoints/{generation}"
    stored = spark.table(samples_table)
    train = stored.where(F.col("period") == "train")
    chosen_runs = spark.createDataFrame([(config.run_id, str(config.seed), listed)], "run_id string, seed string, basin_list array<string>")
    val_basins = [r["basin"] for r in sample_basins(chosen_runs, 1).collect()]
    validation = stored.where((F.col("period") == "validation") & F.col("basin").isin(val_basins))

    k = len(names)
    if done is None:
        first, w, m, v = 1, np.zeros(k + 1), np.zeros(k + 1), np.zeros(k + 1)
    else:
        first = done["epoch"] + 1
        w, m, v = (np.array(done[c], dtype=float) for c in ("weights", "m", "v"))
    beta1, beta2, eps = 0.9, 0.999, 1e-8

    def prediction(weights):
        p = F.lit(float(weights[0]))
        for i, c in enumerate(names):
            p = p + F.lit(float(weights[i + 1])) * F.col(c)
        return p

    for epoch in range(first, config.epochs + 1):
        lr = config.lr_at(epoch - 1)
        resid = prediction(w) - F.col("target_z")
        sums = train.agg(
            F.avg(resid * resid).alias("mse"), F.avg(resid).alias("g0"),
            *[F.avg(resid * F.col(c)).alias(f"g{i + 1}") for i, c in enumerate(names)],
        ).collect()[0]
        grad = 2.0 * np.array([sums[f"g{i}"] or 0.0 for i in range(k + 1)], dtype=float)
        m = beta1 * m + (1 - beta1) * grad
        v = beta2 * v + (1 - beta2) * grad * grad
        w = w - lr * (m / (1 - beta1**epoch)) / (np.sqrt(v / (1 - beta2**epoch)) + eps)
        nse = None
        if epoch % config.validate_every == 0 and val_basins:
            err = validation.select("basin", (prediction(w) - F.col("target_z")).alias("e"), "target_z")
            per_basin = err.groupBy("basin").agg(
                (F.lit(1.0) - F.try_divide(F.avg(F.col("e") * F.col("e")), F.var_pop("target_z"))).alias("nse")
            )
            nse = per_basin.agg(F.median("nse").alias("m")).collect()[0]["m"]
        row = (config.run_id, epoch, float(lr), sums["mse"], nse, [float(x) for x in w], [float(x) for x in m], [float(x) for x in v])
        spark.createDataFrame([row], CHECKPOINT_SCHEMA).write.mode("overwrite").parquet(f"{checkpoints}/epoch_{epoch:04d}")
    history = spark.read.schema(CHECKPOINT_SCHEMA).option("recursiveFileLookup", True).parquet(checkpoints)
    return history.where(F.col("epoch") <= config.epochs).select("run_id", "epoch", "learning_rate", "train_mse", "validation_nse")


# One row per completed epoch: scores, weights and the optimiser's two moment vectors.
CHECKPOINT_SCHEMA = (
    "run_id string, epoch int, learning_rate double, train_mse double, validation_nse double, "
    "weights array<double>, m array<double>, v array<double>"
)


def _last_checkpoint(spark: SparkSession, checkpoints: str):
    """The newest complete epoch checkpoint of a run, or None."""
    from pyarrow import fs as pafs

    target = checkpoints if "://" in checkpoints else "file://" + (checkpoints[5:] if checkpoints.startswith("file:") else checkpoints)
    filesystem, path = pafs.FileSystem.from_uri(target.replace("s3a://", "s3://", 1))
    if filesystem.get_file_info(path).type != pafs.FileType.Directory:
        return None
    rows = (
        spark.read.schema(CHECKPOINT_SCHEMA).option("recursiveFileLookup", True).parquet(checkpoints)
        .orderBy(F.col("epoch").desc()).limit(1).collect()
    )
    return rows[0] if rows else None


def save_all_runs(spark: SparkSession, data_dir: str, schema: str = "run_store", root: str | None = None) -> DataFrame:
    """Save every delivered run's configuration and results twice, then report
    what the store holds: ``run_id, part, n_rows``."""
    from gaugeflow.sources.runstore import save_runs, stored_run_counts
    from gaugeflow.sources.tables import read_source

    runs = read_source(spark, data_dir, "runs")
    results = read_source(spark, data_dir, "run_results")
    save_runs(runs, results, schema, root)
    save_runs(runs, results, schema, root)
    return stored_run_counts(spark, runs, schema)
