"""Basin readers, merged series, scaler, standardisation and samples."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_same_rows, duckdb_rows
from pyspark.sql import functions as F

from gaugeflow.operators.samples import assign_batches, build_sequences, sample_basins, valid_samples
from gaugeflow.operators.scaling import clip_to_zero, destandardize, fit_scaler, scaler_values, standardize
from gaugeflow.plans import basin_jobs, basin_sql
from gaugeflow.plans.config import RunConfig


@pytest.mark.parametrize("product", ["daymet", "maurer", "nldas"])
def test_read_basin_forcings(spark, sf_mid, product):
    got = basin_jobs.basin_forcings(spark, sf_mid, product)
    assert_same_rows(got, duckdb_rows(sf_mid, basin_sql.basin_forcings_sql(product)))


def test_streamflow_attributes_and_merge(spark, sf_mid):
    assert_same_rows(basin_jobs.observed_flow(spark, sf_mid), duckdb_rows(sf_mid, basin_sql.STREAMFLOW_SQL))
    assert_same_rows(basin_jobs.basin_attributes(spark, sf_mid), duckdb_rows(sf_mid, basin_sql.BASIN_ATTRIBUTES_SQL))
    assert_same_rows(basin_jobs.merged_forcings(spark, sf_mid), duckdb_rows(sf_mid, basin_sql.MERGE_FORCINGS_SQL))
    assert_same_rows(basin_jobs.weather_with_flow(spark, sf_mid), duckdb_rows(sf_mid, basin_sql.ATTACH_TARGET_SQL))


def test_series_periods_coverage_quality(spark, sf_mid):
    assert_same_rows(basin_jobs.basin_series(spark, sf_mid), duckdb_rows(sf_mid, basin_sql.BASIN_SERIES_SQL))
    assert_same_rows(basin_jobs.series_periods(spark, sf_mid), duckdb_rows(sf_mid, basin_sql.SPLIT_PERIODS_SQL))
    assert_same_rows(basin_jobs.series_coverage(spark, sf_mid), duckdb_rows(sf_mid, basin_sql.BASIN_RECORD_COVERAGE_SQL))
    got = basin_jobs.forcing_report(spark, sf_mid, schema="t_basin")
    assert_same_rows(got, duckdb_rows(sf_mid, basin_sql.FORCING_QUALITY_REPORT_SQL))


def test_scaler_and_standardize(spark, sf_mid):
    assert_same_rows(basin_jobs.training_scaler(spark, sf_mid), duckdb_rows(sf_mid, basin_sql.FIT_SCALER_SQL))
    assert_same_rows(
        basin_jobs.standardized_series(spark, sf_mid), duckdb_rows(sf_mid, basin_sql.STANDARDIZE_SERIES_SQL)
    )


def test_valid_samples(spark, sf_mid):
    assert_same_rows(basin_jobs.sample_days(spark, sf_mid, 365, True), duckdb_rows(sf_mid, basin_sql.VALID_SAMPLES_SQL))
    got = basin_jobs.sample_days(spark, sf_mid, 3, False)
    assert_same_rows(got, duckdb_rows(sf_mid, basin_sql.valid_samples_sql(3, False)))


def _series(spark, days, qobs_missing=(), input_missing=(), basin="00000017"):
    start = dt.date(1999, 9, 25)
    rows = []
    for d in days:
        x = [float(d + i) for i in range(7)]
        if d in input_missing:
            x[2] = float("nan")
        q = None if d in qobs_missing else float(d)
        rows.append((basin, start + dt.timedelta(days=d), *x, q))
    cols = "basin string, date date, prcp_nldas double, prcp_maurer double, prcp_daymet double, srad_daymet double, tmax_daymet double, tmin_daymet double, vp_daymet double, qobs double"
    return spark.createDataFrame(rows, cols)


def test_scaler_ignores_other_periods(spark):
    # Training values 1..5 and one test-period value of 1000.
    rows = [("b", dt.date(2000, 1, d), float(d)) for d in range(1, 6)] + [("b", dt.date(1990, 1, 1), 1000.0)]
    df = spark.createDataFrame(rows, "basin string, date date, qobs double")
    (row,) = fit_scaler(df, ["qobs"]).collect()
    assert row["center"] == pytest.approx(3.0) and row["scale"] == pytest.approx(1.414214, abs=1e-6)
    scaler = scaler_values(fit_scaler(df, ["qobs"]))
    back = standardize(df, scaler, ["qobs"]).select(destandardize("qobs", scaler).alias("q")).collect()
    assert sorted(r["q"] for r in back) == pytest.approx(sorted(r[2] for r in rows))


def test_clip_keeps_null_and_nan(spark):
    df = spark.createDataFrame([(-0.5,), (0.0,), (2.0,), (None,), (float("nan"),)], "v double")
    got = [r["v"] for r in clip_to_zero(df, ["v"]).collect()]
    assert got[:4] == [0.0, 0.0, 2.0, None] and got[4] != got[4]


def test_sequences_gaps_and_order(spark):
    days = [d for d in range(20) if d != 8]
    series = _series(spark, days, qobs_missing={15}, input_missing={17})
    seqs = {r["date"]: r for r in build_sequences(series, seq_length=3, predict_last_n=2).collect()}
    start = dt.date(1999, 9, 25)
    expected = {d for d in range(2, 20) if not ({d, d - 1, d - 2} & {8, 17}) and d != 15}
    assert {(k - start).days for k in seqs} == expected
    r = seqs[start + dt.timedelta(days=12)]
    assert [x[0] for x in r["inputs"]] == [10.0, 11.0, 12.0]
    assert r["targets"] == [11.0, 12.0]
    r16 = seqs[start + dt.timedelta(days=16)]
    assert r16["targets"] == [None, 16.0]
    valid = {r["date"] for r in valid_samples(series, seq_length=3).collect()}
    assert valid == set(seqs)
    with pytest.raises(ValueError):
        build_sequences(series, seq_length=3, predict_last_n=4)


def test_sequences_small_buckets(spark):
    series = _series(spark, [d for d in range(120) if d % 29 != 3])
    a = build_sequences(series, seq_length=10, bucket_days=7).orderBy("date").collect()
    b = build_sequences(series, seq_length=10).orderBy("date").collect()
    assert a == b


def test_assign_batches_sizes_and_repeatability(spark):
    series = _series(spark, range(700))
    samples = series.select("basin", "date")
    a = assign_batches(samples, 4, 7, batch_size=50)
    sizes = a.groupBy("shard", "batch").count().collect()
    by_shard = {}
    for r in sizes:
        by_shard.setdefault(r["shard"], {})[r["batch"]] = r["count"]
    for batches in by_shard.values():
        k = max(batches)
        assert sorted(batches) == list(range(k + 1))
        assert all(batches[b] == 50 for b in range(k)) and 1 <= batches[k] <= 50
    assert a.count() == 700
    b = assign_batches(samples.orderBy(F.rand(3)).repartition(7), 4, 7, batch_size=50)
    assert sorted(a.collect()) == sorted(b.collect())


def test_sample_basins_repeatable(spark):
    runs = spark.createDataFrame(
        [("r1", "11", ["a", "b", "c", "b"]), ("r2", "12", ["x"])], "run_id string, seed string, basin_list array<string>"
    )
    got = sample_basins(runs, 2).collect()
    assert len([r for r in got if r["run_id"] == "r1"]) == 2
    assert [r["basin"] for r in got if r["run_id"] == "r2"] == ["x"]
    again = sample_basins(runs.withColumn("basin_list", F.reverse("basin_list")), 2).collect()
    assert sorted(got) == sorted(again)


def test_training_samples_job(spark, sf_mid):
    cfg = RunConfig(run_id="t_samples", seq_length=30)
    got = basin_jobs.training_samples(spark, sf_mid, cfg, schema="t_basin")
    n = got.count()
    assert n == basin_jobs.sample_days(spark, sf_mid, 30, True).count() and n > 0
    row = got.where(F.col("period") == "test").limit(1).collect()[0]
    assert len(row["inputs"]) == 30 and len(row["inputs"][0]) == 7
