"""As-of lookup, feature keys, sketches, flow signatures and grouped ridge models."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from compare import assert_same_rows, duckdb_rows
from pyspark.sql import functions as F

from gaugeflow.operators.joins import lookup_as_of
from gaugeflow.operators.ridge import fit_ridge
from gaugeflow.plans import basin_jobs, basin_sql, gauge_jobs, gauge_sql


def test_lookup_as_of_matches_reference(spark, sf_mid):
    assert_same_rows(gauge_jobs.levels_as_of(spark, sf_mid), duckdb_rows(sf_mid, gauge_sql.LOOKUP_LEVELS_AS_OF_SQL))


def test_lookup_as_of_golden(spark):
    feats = spark.createDataFrame(
        [("p", dt.date(2020, 1, 2), 10.0), ("p", dt.date(2020, 1, 5), None)], "place string, fdate date, v double"
    )
    reqs = spark.createDataFrame([("p", dt.date(2020, 1, d)) for d in (1, 2, 4, 6)], "place string, as_of date")
    for bucket in (1, 2, 366):
        got = {r["as_of"].day: (r["fdate"], r["v"]) for r in lookup_as_of(reqs, feats, ["place"], "as_of", "fdate", ["v"], bucket).collect()}
        assert got[1] == (None, None) and got[2] == (dt.date(2020, 1, 2), 10.0)
        assert got[4] == (dt.date(2020, 1, 2), 10.0) and got[6] == (dt.date(2020, 1, 5), None)


def test_feature_key_check(spark, sf_small):
    got = gauge_jobs.feature_key_check(spark, sf_small, schema="t_keys")
    assert_same_rows(got, duckdb_rows(sf_small, gauge_sql.KEY_REPEATS_SQL))
    stored = spark.catalog.tableExists("t_keys.water_level_features")
    assert stored == (got.count() == 0)


def _ranks_ok(values, value, p, n, ascending=True):
    vals = sorted(values) if ascending else sorted(values, reverse=True)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(vals) if v == value]
    return ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_level_quantiles_within_rank_error(spark, sf_mid):
    levels = gauge_jobs.silver_levels(spark, sf_mid).where(F.col("date").isNotNull() & ~F.isnan("water_level"))
    by_place = {}
    for r in levels.select("place", F.col("water_level").cast("double").alias("v")).collect():
        by_place.setdefault(r["place"], []).append(r["v"])
    for r in gauge_jobs.level_quantiles(spark, sf_mid).collect():
        vals = by_place[r["place"]]
        assert _ranks_ok(vals, r["level"], r["p"], len(vals))


def test_station_day_counts_close(spark, sf_mid):
    exact = {
        r["place"]: r["n"]
        for r in gauge_jobs.silver_levels(spark, sf_mid).where("date is not null").groupBy("place").agg(F.countDistinct("date").alias("n")).collect()
    }
    for r in gauge_jobs.station_days(spark, sf_mid).collect():
        assert abs(r["days"] - exact[r["place"]]) <= 0.02 * exact[r["place"]]


def test_flow_duration_curve_ranks(spark, sf_mid):
    flows = {}
    for r in basin_jobs.observed_flow(spark, sf_mid).where("qobs is not null").collect():
        flows.setdefault(r["basin"], []).append(r["qobs"])
    got = basin_jobs.flow_duration_curve(spark, sf_mid).collect()
    assert len(got) == 99 * len(flows)
    for r in got:
        vals = flows[r["basin"]]
        assert _ranks_ok(vals, r["flow"], r["p"] / 100, len(vals), ascending=False)


def test_flow_signatures_match_reference(spark, sf_mid):
    assert_same_rows(basin_jobs.flow_signatures(spark, sf_mid), duckdb_rows(sf_mid, basin_sql.FLOW_SIGNATURES_SQL))


def test_ridge_matches_numpy(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g in ("a", "b"):
        x = rng.normal(size=(60, 3)) + 5
        y = 1.5 + x @ np.array([0.3, -0.2, 0.8]) + rng.normal(0, 0.1, 60)
        rows += [(g, *map(float, xi), float(yi)) for xi, yi in zip(x, y, strict=True)]
    df = spark.createDataFrame(rows, "g string, x1 double, x2 double, x3 double, y double")
    got = {(r["g"], r["lambda"]): r["coef"] for r in fit_ridge(df, ["g"], ["x1", "x2", "x3"], "y", [0.1, 10.0]).collect()}
    for g in ("a", "b"):
        sub = np.array([r[1:] for r in rows if r[0] == g])
        x, y = sub[:, :3], sub[:, 3]
        for lam in (0.1, 10.0):
            design = np.hstack([np.ones((len(y), 1)), x])
            penalty = lam * np.diag([0.0, 1.0, 1.0, 1.0])
            want = np.linalg.solve(design.T @ design + penalty, design.T @ y)
            assert np.allclose(got[(g, lam)], want, rtol=1e-8, atol=1e-8)


def test_station_level_models_and_grid(spark, sf_mid):
    models = gauge_jobs.station_level_models(spark, sf_mid)
    rows = models.collect()
    assert rows and all(len(r["coef"]) == 15 and r["n_fit"] >= 15 for r in rows)
    assert {r["lambda"] for r in rows} == {0.1, 1.0, 10.0}
    grid = basin_jobs.run_config_grid(spark, sf_mid).collect()
    assert grid and {r["lambda"] for r in grid} == {0.1, 1.0, 10.0}
    assert all(r["n_fit"] > 0 for r in grid)


def _ridge_numpy(x, y, lam):
    design = np.hstack([np.ones((len(y), 1)), x])
    penalty = lam * np.diag([0.0] + [1.0] * x.shape[1])
    return np.linalg.solve(design.T @ design + penalty, design.T @ y)


def test_station_level_models_equal_numpy(spark, sf_mid):
    rows = gauge_jobs.two_week_daily_mean(spark, sf_mid).collect()
    got = {(r["place"], r["lambda"]): r for r in gauge_jobs.station_level_models(spark, sf_mid).collect()}
    lags = [f"water_level_{k}" for k in range(1, 15)]
    split = dt.date(2020, 1, 1)
    for place in {r["place"] for r in rows}:
        fit = [r for r in rows if r["place"] == place and r["date"] < split]
        test = [r for r in rows if r["place"] == place and r["date"] >= split]
        if len(fit) < 15:
            assert not any(k[0] == place for k in got)
            continue
        x = np.array([[r[c] for c in lags] for r in fit])
        y = np.array([r["water_level"] for r in fit])
        for lam in (0.1, 1.0, 10.0):
            coef = _ridge_numpy(x, y, lam)
            g = got[(place, lam)]
            assert g["n_fit"] == len(fit) and g["n_test"] == len(test)
            assert np.allclose(g["coef"], coef, rtol=1e-6, atol=1e-8)
            if test:
                xt = np.array([[r[c] for c in lags] for r in test])
                yt = np.array([r["water_level"] for r in test])
                rmse = float(np.sqrt(np.mean((coef[0] + xt @ coef[1:] - yt) ** 2)))
                assert g["rmse_test"] == pytest.approx(rmse, rel=1e-6)
            else:
                assert g["rmse_test"] is None
