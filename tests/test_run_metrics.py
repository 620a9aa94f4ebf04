"""Skill scores of model runs, checks of stored results and run settings."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from compare import assert_same_rows, duckdb_rows
from gaugeflow.operators.quality import run_results_report
from gaugeflow.operators.runs import pair_obs_sim
from gaugeflow.plans import run_jobs, run_sql


def test_moment_scores_match_reference(spark, sf_mid):
    assert_same_rows(run_jobs.nse_per_basin(spark, sf_mid), duckdb_rows(sf_mid, run_sql.NSE_PER_BASIN_SQL))
    assert_same_rows(run_jobs.error_metrics(spark, sf_mid), duckdb_rows(sf_mid, run_sql.ERROR_METRICS_SQL))
    assert_same_rows(run_jobs.kge_components(spark, sf_mid), duckdb_rows(sf_mid, run_sql.KGE_COMPONENTS_SQL))


def test_flow_duration_bias_matches_reference(spark, sf_mid):
    assert_same_rows(run_jobs.flow_duration_bias(spark, sf_mid), duckdb_rows(sf_mid, run_sql.FLOW_DURATION_BIAS_SQL))


def test_curves_ranks_and_checks(spark, sf_mid):
    assert_same_rows(run_jobs.validation_curve(spark, sf_mid), duckdb_rows(sf_mid, run_sql.VALIDATION_CURVE_SQL))
    assert_same_rows(run_jobs.compare_runs(spark, sf_mid), duckdb_rows(sf_mid, run_sql.COMPARE_RUNS_SQL))
    assert_same_rows(run_jobs.showcase_result(spark, sf_mid), duckdb_rows(sf_mid, run_sql.SELECT_RESULT_SQL))
    got = run_jobs.run_results_checks(spark, sf_mid, schema="t_runs")
    assert_same_rows(got, duckdb_rows(sf_mid, run_sql.RUN_RESULTS_CHECKS_SQL))


def _pairs(spark, o, s, key=("r", "b")):
    start = dt.date(1990, 1, 1)
    rows = [(key[0], key[1], start + dt.timedelta(days=i), float(a), float(b)) for i, (a, b) in enumerate(zip(o, s, strict=True))]
    return spark.createDataFrame(rows, "run_id string, basin string, date date, o double, s double")


def _brute_peaks(o, s):
    """Direct reading of the peak-timing rules, quadratic and loop-only."""
    n = len(o)
    sd = float(np.std(o))
    kept_cands = []
    for i in range(1, n - 1):
        if not (o[i] > o[i - 1] and o[i] >= o[i + 1]):
            continue
        j = i - 1
        while j >= 0 and o[j] <= o[i]:
            j -= 1
        left = min(o[j + 1 : i + 1])
        k = i + 1
        while k < n and o[k] <= o[i]:
            k += 1
        right = min(o[i:k])
        if o[i] - max(left, right) >= sd:
            kept_cands.append(i)
    kept = []
    for i in sorted(kept_cands, key=lambda i: (-o[i], i)):
        if all(abs(i - k) >= 100 for k in kept):
            kept.append(i)
    offs = []
    for t in kept:
        best = max(range(max(0, t - 3), min(n, t + 4)), key=lambda u: (s[u], -u))
        offs.append(abs(best - t))
    return len(offs), (sum(offs) / len(offs) if offs else None)


def test_resolve_run_config(spark):
    # Made-up run parameters: one clean, one with spaces and a bad value, one empty.
    rows = [
        ("a", {"seq_length": " 270", "predict_last_n": "2", "forcings": "daymet, nldas", "train_start_date": "01/10/1999"}),
        ("b", {"seq_length": "x", "test_end_date": "31/02/1999"}),
        ("c", {"seq_length": "3", "predict_last_n": "5"}),
        ("d", {}),
    ]
    runs = spark.createDataFrame(rows, "run_id string, params map<string,string>")
    from gaugeflow.operators.runs import resolve_run_config

    got = {r["run_id"]: r for r in resolve_run_config(runs).collect()}
    assert got["a"]["seq_length"] == 270 and got["a"]["predict_last_n"] == 2 and got["a"]["forcings"] == ["daymet", "nldas"]
    assert got["a"]["valid"] is True and got["a"]["train_start"] == dt.date(1999, 10, 1)
    assert got["b"]["valid"] is False and got["c"]["valid"] is False
    assert got["d"]["seq_length"] == 365 and got["d"]["epochs"] == 50 and got["d"]["forcings"] == ["maurer", "daymet", "nldas"]
    assert got["d"]["test_end"] == dt.date(1999, 9, 30) and got["d"]["valid"] is True


def test_hydrograph_is_joined_in_small_shares(spark):
    fields = "run_id string, epoch int, period string, basin string, freq string, date date, time_step int, variable string, obs double, sim double"
    days = [dt.date(1990, 1, 1) + dt.timedelta(days=d) for d in range(50)]
    results = spark.createDataFrame([("r", 3, "test", "b", "1D", day, 0, "q", 1.0, 2.0) for day in days], fields)
    flow = spark.createDataFrame([("b", day, 3.0) for day in days[1:]], "basin string, date date, qobs double")
    key = "spark.sql.autoBroadcastJoinThreshold"
    previous = spark.conf.get(key)
    spark.conf.set(key, "-1")  # as for a record too large to broadcast
    try:
        pairs = pair_obs_sim(results, flow)
        assert pairs.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert sorted((r["date"], r["qobs_obs"]) for r in pairs.collect()) == [(day, 3.0 if i else None) for i, day in enumerate(days)]
    finally:
        spark.conf.set(key, previous)


def test_result_checks_count_repeats_in_small_shares(spark):
    fields = "run_id string, epoch int, period string, basin string, freq string, date date, time_step int, variable string, obs double, sim double"
    rows = [("r", 3, "test", "b", "1D", dt.date(1990, 1, 1), 0, "q", 1.0, 2.0)] * 2
    runs = spark.createDataFrame([("r", ["b"])], "run_id string, basin_list array<string>")
    report = run_results_report(spark.createDataFrame(rows, fields), runs)
    assert report.first()["repeated_rows"] == 1
    assert "REPARTITION_BY_NUM" in report._jdf.queryExecution().toString()
