"""Forecasts of daily levels from a station's own last days.

A station's model is a linear regression of a day's level on the levels of
the days before. Several days ahead, it is applied step by step: each
forecast takes its place among the known levels of the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.lags import TWO_WEEKS, lag_column_names
from gaugeflow.operators.ridge import fit_ridge

#: Lag rows that a station needs for a model of its own: one more than a fortnight has days.
MIN_FIT_ROWS = TWO_WEEKS + 1


def fit_lag_models(lags: DataFrame, penalty: float = 1.0, min_rows: int = MIN_FIT_ROWS) -> DataFrame:
    """``place, n_fit, coef`` of every station with ``min_rows`` rows of the daily lag table."""
    today, *before = lag_column_names()
    models = fit_ridge(lags, ["place"], before, today, [penalty])
    return models.where(F.col("n_fit") >= min_rows).select("place", "n_fit", "coef")


def levels_ahead(coef: Column, days: int = TWO_WEEKS) -> Column:
    """Forecasts for the next ``days`` days, nearest first, as an array over a row of the lag table."""
    names = lag_column_names()

    def step(known: Column, _: Column) -> Column:
        level = coef[0]
        for k in range(1, len(names)):
            level = level + coef[k] * known[k - 1]
        return F.concat(F.array(level), known)

    known = F.array(*[F.col(c).cast("double") for c in names[:-1]])  # latest first
    return F.reverse(F.slice(F.aggregate(F.sequence(F.lit(1), F.lit(days)), known, step), 1, days))


def forecast_rows(rows: DataFrame, models: DataFrame, days: int = TWO_WEEKS) -> DataFrame:
    """``place, from_date, water_level, horizon, date, predictions`` from each lag row of a station with a model."""
    ahead = rows.join(models.select("place", "coef"), "place").select(
        "place", F.col("date").alias("from_date"), "water_level", F.posexplode(levels_ahead(F.col("coef"), days)).alias("at", "predictions")
    )
    horizon = F.col("at") + 1
    return ahead.select(
        "place", "from_date", "water_level", horizon.alias("horizon"), F.date_add("from_date", horizon).alias("date"), "predictions"
    )


def forecast_errors(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """``place, horizon, n, rmse_model, rmse_last`` against the daily means that came to be known.

    ``rmse_last`` is the error of repeating the last known level.
    """
    truth = daily.where(F.col("mean_level").isNotNull()).select("place", "date", "mean_level")
    known = forecasts.join(truth, ["place", "date"])

    def rmse(c: str) -> Column:
        return F.sqrt(F.avg((F.col(c) - F.col("mean_level")) ** 2))

    return known.groupBy("place", "horizon").agg(
        F.count(F.lit(1)).alias("n"), rmse("predictions").alias("rmse_model"), rmse("water_level").alias("rmse_last")
    )
