"""A regression from weather history to discharge, fitted across all basins.

Each sample is a basin-day ending a complete history of ``seq_length``
days. Its features are trailing means of the standardized inputs over the
last 1, 7, 30, 90 and 365 days of that history (capped at the history
length), so they use only the sample's own input sequence. They are
running sums differenced ``k`` rows apart inside ``(basin, time bucket)``
partitions -- linear in the rows, and the same values as averaging slices
of the stored sequence, without materialising the sequences. The model is MLlib's linear
regression (normal equations aggregated across tasks) on standardized
discharge; predictions go back to mm/day with the training scaler and are
clipped at zero.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.util import is_number
from gaugeflow.operators.series import period_label
from gaugeflow.operators.timewindow import HOME, with_halo_buckets

# Lengths, in days, of the trailing means used as features.
TRAILING_DAYS = (1, 7, 30, 90, 365)


def feature_names(inputs: Sequence[str], seq_length: int) -> list[str]:
    spans = sorted({min(d, seq_length) for d in TRAILING_DAYS})
    return [f"{c}_mean{d}" for d in spans for c in inputs]


def sample_features(
    series: DataFrame,
    scaler: Mapping[str, tuple],
    inputs: Sequence[str],
    target: str,
    seq_length: int,
    periods: Mapping[str, tuple],
    bucket_days: int | None = None,
) -> DataFrame:
    """``basin, date, period, <target> (mm/day), target_z, features...`` per sample.

    A sample needs every input on each of its ``seq_length`` days (judged on
    the unscaled values); the target may be missing.
    """
    from pyspark.sql import Window

    from gaugeflow.operators.samples import with_validity
    from gaugeflow.operators.timewindow import BUCKET

    spans = sorted({min(d, seq_length) for d in TRAILING_DAYS})
    z = {c: (F.col(c) - F.lit(scaler[c][0]).cast("double")) / F.lit(scaler[c][1]) for c in (*inputs, target)}
    rows = series.where(F.col("basin").isNotNull() & F.col("date").isNotNull()).select(
        "basin", "date", *inputs, target, *[F.when(is_number(c), z[c]).alias(f"_z_{c}") for c in inputs], z[target].alias("target_z"),
    )
    # The halo reaches seq_length days back so the running sums before each window exist.
    tagged = with_halo_buckets(rows, "date", seq_length, bucket_days).repartition("basin", BUCKET)
    flagged = with_validity(tagged, inputs, target, seq_length, require_target=False)
    w = Window.partitionBy("basin", BUCKET).orderBy("date")
    running = flagged.select(
        "*",
        *[
            F.coalesce(F.sum(f"_z_{c}").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0.0)).alias(f"_s_{c}")
            for c in inputs
        ],
    )
    # Valid samples cover consecutive complete days, so k rows back is k days back.
    means = [
        ((F.col(f"_s_{c}") - F.coalesce(F.lag(f"_s_{c}", d).over(w), F.lit(0.0))) / F.lit(float(d))).alias(f"{c}_mean{d}")
        for d in spans
        for c in inputs
    ]
    out = running.select("basin", "date", HOME, "_ok", target, "target_z", *means)
    return out.where(F.col(HOME) & F.col("_ok")).select(
        "basin", "date", period_label("date", periods).alias("period"), target, "target_z",
        *feature_names(inputs, seq_length),
    )


def fit_regression(train: DataFrame, features: Sequence[str], ridge: float = 1e-3) -> PipelineModel:
    """Least squares (with a small ridge) of ``target_z`` on the features, intercept free."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    regression = LinearRegression(
        featuresCol="features", labelCol="target_z", predictionCol="prediction_z",
        regParam=float(ridge), elasticNetParam=0.0, solver="normal", standardization=True,
    )
    return Pipeline(stages=[assembler, regression]).fit(train.where(is_number("target_z")))


def predict_mm(model: PipelineModel, samples: DataFrame, scaler: Mapping[str, tuple], target: str) -> DataFrame:
    """Samples with ``prediction`` in mm/day: de-standardized with the stored scaler, clipped at 0."""
    center, scale = scaler[target]
    scored = model.transform(samples)
    mm = F.col("prediction_z") * F.lit(scale) + F.lit(center).cast("double")
    return scored.withColumn("prediction", F.when(mm < 0, F.lit(0.0)).otherwise(mm)).drop("features", "prediction_z")
