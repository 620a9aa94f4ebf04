"""Stored models and how rows are scored with them.

A stored model is a Spark ML ``PipelineModel``: it is saved and loaded with
Spark's own model I/O, loaded once on the driver, and applied with
``transform`` as part of the query plan. ``score_model`` packs the columns a
model reads into one struct column, the single argument the model receives,
and the model adds a ``double`` ``predictions`` column. Models given by
fixed coefficients are ``SQLTransformer`` stages, so scoring is a generated
expression rather than a Python call per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL_INPUT = "model_input"


def expression_model(expression: str) -> PipelineModel:
    """A model whose prediction is a SQL expression over ``model_input``."""
    statement = f"SELECT *, CAST({expression} AS DOUBLE) AS predictions FROM __THIS__"
    return PipelineModel(stages=[SQLTransformer(statement=statement)])


def linear_struct_model(coefficients: Mapping[str, float], intercept: float) -> PipelineModel:
    """``intercept + sum(c_k * field_k)`` of the input struct; NULL when a used field is NULL."""
    terms = [f"CAST({float(intercept)!r} AS DOUBLE)"]
    terms += [f"CAST({float(c)!r} AS DOUBLE) * `{MODEL_INPUT}`.`{name}`" for name, c in coefficients.items()]
    return expression_model(" + ".join(terms))


def date_line_model(slope: float | None, intercept: float | None) -> PipelineModel:
    """Straight line in days since 1970-01-01 of the input's ``date``; NULL without a slope."""
    if slope is None or intercept is None:
        return expression_model("CAST(NULL AS DOUBLE)")
    return expression_model(
        f"CAST({float(intercept)!r} AS DOUBLE) + CAST({float(slope)!r} AS DOUBLE) * unix_date(`{MODEL_INPUT}`.`date`)"
    )


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(model) -> PipelineModel:
    """A ``PipelineModel`` as given, or loaded once from its path."""
    return PipelineModel.load(model) if isinstance(model, str) else model


def score_model(df: DataFrame, model, cols: Sequence[str] | None = None) -> DataFrame:
    """Apply a stored model to every row, all (or ``cols``) columns packed as one struct.

    Returns ``df`` with a ``predictions`` double column; no row is added or
    dropped.
    """
    loaded = load_model(model)
    packed = df.withColumn(MODEL_INPUT, F.struct(*[F.col(c) for c in (cols or df.columns)]))
    scored = loaded.transform(packed)
    return scored.drop(MODEL_INPUT).withColumn("predictions", F.col("predictions").cast("double"))


def fit_date_lines(levels: DataFrame) -> DataFrame:
    """Per place, least-squares line of level against days since 1970-01-01.

    Rows with a NULL date or a NaN level are left out; repeats count.
    Returns ``place, n, slope, intercept`` (NULL slope and intercept when all
    days are equal). One aggregation with partial sums per task.
    """
    x = F.unix_date("date").cast("double")
    y = F.col("water_level").cast("double")
    usable = levels.where(F.col("place").isNotNull() & F.col("date").isNotNull() & ~F.isnan(y))
    return usable.groupBy("place").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
    )


def fit_date_model(levels: DataFrame) -> DataFrame:
    """The date-only model of every station (see ``fit_date_lines``)."""
    return fit_date_lines(levels)


def forecast_calendar(spark, start, days: int = 14) -> DataFrame:
    """One ``date`` row per day from ``start`` to ``start + days - 1``, start included."""
    return spark.range(int(days)).select(F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("date"))


def forecast_per_place(models: DataFrame, start, days: int = 14) -> DataFrame:
    """``place, date, predictions`` for ``days`` days from ``start`` with each place's line.

    The calendar is generated inside each model row, so no join is needed.
    """
    first = F.lit(start).cast("date")
    dates = F.sequence(first, F.date_add(first, int(days) - 1))
    rows = models.select("place", "slope", "intercept", F.explode(dates).alias("date"))
    return rows.select(
        "place", "date", (F.col("intercept") + F.col("slope") * F.unix_date("date").cast("double")).alias("predictions")
    )


def score_python_model(df: DataFrame, make_predict_fn, cols: Sequence[str], batch_size: int = 4096) -> DataFrame:
    """Score with a model that lives outside Spark (for example a network trained elsewhere).

    ``make_predict_fn()`` loads the model and returns a function taking one
    NumPy array per column of ``cols`` (a batch of rows) and returning one
    prediction per row. Spark calls the loader once per Python worker and
    feeds Arrow batches of ``batch_size`` rows, so the model is neither
    reloaded nor called per row. Adds a ``predictions`` double column.
    """
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql.types import DoubleType

    predict = predict_batch_udf(make_predict_fn, return_type=DoubleType(), batch_size=int(batch_size))
    return df.withColumn("predictions", predict(*[F.col(c).cast("double") for c in cols]))
