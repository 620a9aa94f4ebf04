"""Training statistics and standardisation of basin series.

A scaler has one centre and one scale per variable, pooled over all basins
and computed from training-period rows only. It is a handful of numbers, so
it is applied as literal arithmetic in the projection -- no join, and the
expression stays in generated code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.hydro import clip_at_zero
from gaugeflow.functions.util import is_number
from gaugeflow.operators.series import DEFAULT_PERIODS, SERIES_INPUTS, TARGET, filter_period

SCALER_SCHEMA = "variable string, n bigint, center double, scale double"


def fit_scaler(
    series: DataFrame,
    variables: Sequence[str] = (*SERIES_INPUTS, TARGET),
    periods: Mapping[str, tuple] = DEFAULT_PERIODS,
    period: str = "train",
) -> DataFrame:
    """Per variable: count of numbers, mean and population deviation over
    the training rows of all basins. A zero or undefined scale is 1; with no
    values the centre is NULL. One global aggregation, partial per task."""
    train = filter_period(series, period, periods)
    aggs = []
    for v in variables:
        x = F.when(is_number(v), F.col(v).cast("double"))
        aggs += [F.count(x).alias(f"n__{v}"), F.avg(x).alias(f"c__{v}"), F.stddev_pop(x).alias(f"s__{v}")]
    wide = train.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(v).alias("variable"),
                    F.col(f"n__{v}").alias("n"),
                    F.col(f"c__{v}").alias("center"),
                    F.col(f"s__{v}").alias("scale"),
                )
                for v in variables
            ]
        )
    )
    long = wide.select(rows.alias("r")).select("r.*")
    scale = F.when(F.col("scale").isNull() | (F.col("scale") == 0), F.lit(1.0)).otherwise(F.col("scale"))
    return long.select("variable", F.col("n").cast("long"), "center", scale.alias("scale"))


def scaler_values(scaler: DataFrame) -> dict[str, tuple[float | None, float]]:
    """The scaler as ``{variable: (center, scale)}``; one row per variable."""
    return {r["variable"]: (r["center"], r["scale"]) for r in scaler.collect()}


def standardize(df: DataFrame, scaler: Mapping[str, tuple], columns: Sequence[str] | None = None) -> DataFrame:
    """``(x - center) / scale`` for each scaled column; NULL and NaN stay."""
    cols = list(columns) if columns is not None else [c for c in df.columns if c in scaler]
    out = []
    for c in df.columns:
        if c in cols:
            center, scale = scaler[c]
            out.append(((F.col(c) - F.lit(center).cast("double")) / F.lit(scale)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def destandardize(col, scaler: Mapping[str, tuple], variable: str = TARGET):
    """Back to physical units: ``z * scale + center`` of ``variable``."""
    center, scale = scaler[variable]
    c = F.col(col) if isinstance(col, str) else col
    return c * F.lit(scale) + F.lit(center).cast("double")


def clip_to_zero(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Negative values of ``cols`` become 0 (after de-standardising); NULL and NaN stay."""
    return df.select(*[clip_at_zero(c).alias(c) if c in cols else F.col(c) for c in df.columns])
