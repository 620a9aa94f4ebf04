"""Level forecasts and left-out basins against NumPy; small table and column helpers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeflow.functions.dates import iso_date
from gaugeflow.operators.lags import daily_mean_lags, distinct_places
from gaugeflow.operators.level_forecast import fit_lag_models, forecast_errors, forecast_rows
from gaugeflow.operators.ridge import fit_ridge_without_own
from gaugeflow.plans import model_jobs
from gaugeflow.sources.gauge import filter_place, union_stations
from gaugeflow.sources.tables import append_table

FIRST = dt.date(2019, 11, 1)


def ridge(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Coefficients, the unpenalised constant first, from the augmented normal equations."""
    a = np.column_stack([np.ones(len(x)), x])
    return np.linalg.solve(a.T @ a + penalty * np.diag([0.0, *np.ones(x.shape[1])]), a.T @ y)


def lag_rows(levels: dict[int, float]) -> dict[int, np.ndarray]:
    """Per day with a complete fortnight before it: its level and the 14 before, latest first."""
    return {d: np.array([levels[d - k] for k in range(15)]) for d in levels if all(d - k in levels for k in range(15))}


def ahead(coef: np.ndarray, row: np.ndarray) -> list[float]:
    known = list(row[:14])
    for _ in range(14):
        known.insert(0, float(coef[0] + coef[1:] @ np.array(known[:14])))
    return known[13::-1]


@pytest.fixture(scope="module")
def stations():
    """Made-up daily levels: one long record with gaps, one too short for a model."""
    rng = np.random.default_rng(5)
    long = {d: float(np.sin(d / 9) + rng.normal(0, 0.1)) for d in range(150) if d not in (70, 110)}
    return {"a": long, "b": {d: 1.0 for d in range(20)}}


@pytest.fixture(scope="module")
def daily(spark, stations):
    rows = [(p, FIRST + dt.timedelta(days=d), v) for p, days in stations.items() for d, v in days.items()]
    return spark.createDataFrame(rows, "place string, date date, mean_level double")


def test_forecasts_and_their_errors(daily, stations):
    lags = daily_mean_lags(daily)
    split = 61  # 1 January 2020
    cut = F.lit(FIRST + dt.timedelta(days=split))
    models = fit_lag_models(lags.where(F.col("date") < cut))
    rows = lag_rows(stations["a"])
    fit = np.array([r for d, r in rows.items() if d < split])
    coef = ridge(fit[:, 1:], fit[:, 0])
    got = {r["place"]: r["coef"] for r in models.collect()}
    assert list(got) == ["a"] and np.allclose(got["a"], coef)

    forecasts = forecast_rows(lags.where(F.col("date") >= cut), models)
    errors = {h: [] for h in range(1, 15)}
    for d, row in rows.items():
        if d >= split:
            for h, p in enumerate(ahead(coef, row), 1):
                if d + h in stations["a"]:
                    truth = stations["a"][d + h]
                    errors[h].append(((p - truth) ** 2, (row[0] - truth) ** 2))
    found = forecast_errors(forecasts, daily).collect()
    assert len(found) == 14
    for r in found:
        expected = np.sqrt(np.mean(errors[r["horizon"]], axis=0))
        assert r["n"] == len(errors[r["horizon"]]) and np.allclose([r["rmse_model"], r["rmse_last"]], expected)


def test_forecast_rejects_an_impossible_date(spark, sf_small):
    with pytest.raises(ValueError):
        model_jobs.forecast_levels_from_history(spark, sf_small, "2026-02-30")


def test_model_of_all_other_groups(spark):
    rng = np.random.default_rng(7)
    rows = [(g, *map(float, rng.normal(100, 3, 3))) for g in "aaaaabbbbbbcccc"]
    df = spark.createDataFrame(rows, "g string, x double, z double, y double")
    groups = spark.createDataFrame([("a",), ("b",), ("c",), ("none",)], "g string")
    for r in fit_ridge_without_own(df, groups, "g", ["x", "z"], "y", 1.0).collect():
        others = np.array([row[1:] for row in rows if row[0] != r["g"]])
        assert r["n_fit"] == len(others) and np.allclose(r["coef"], ridge(others[:, :2], others[:, 2]))
    alone = fit_ridge_without_own(df.where("g = 'a'"), groups.where("g = 'a'"), "g", ["x", "z"], "y", 1.0).first()
    assert alone["n_fit"] == 0 and alone["coef"] is None


def test_station_helpers(spark):
    a = spark.createDataFrame([("o'hara", 1), ("o'hara", 1)], "place string, n int")
    b = spark.createDataFrame([(2, "weir"), (3, None)], "n int, place string")
    both = union_stations([a, b])
    assert sorted(r["n"] for r in both.collect()) == [1, 1, 2, 3]
    assert filter_place(both, "o'hara").count() == 2
    assert sorted(r["place"] for r in distinct_places(both).collect()) == ["o'hara", "weir"]
    for rows in (a, b, b):
        append_table(rows, "t_append", "readings")
    assert spark.table("t_append.readings").groupBy("place").count().where("place = 'weir'").first()["count"] == 2
    assert spark.table("t_append.readings").count() == 6


def test_iso_date(spark):
    texts = spark.createDataFrame([("2027-1-5",), ("2027-02-30",), (None,)], "t string")
    assert [r[0] for r in texts.select(iso_date("t")).collect()] == [dt.date(2027, 1, 5), None, None]
