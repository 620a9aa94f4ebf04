"""Gauge refresh: parsing, silver, two-week table and the per-station split."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_same_rows, duckdb_rows
from pyspark.sql import functions as F

from gaugeflow.operators.lags import lag_features, offset_join
from gaugeflow.plans import gauge_jobs, gauge_sql
from gaugeflow.sources.gauge import parse_gauge_lines


def test_two_week_table_matches_chained_joins(spark, sf_mid):
    got = gauge_jobs.two_week_table(spark, sf_mid, schema="t_two_week")
    assert_same_rows(got, duckdb_rows(sf_mid, gauge_sql.TWO_WEEK_TABLE_SQL))


def test_raw_and_silver_match_reference(spark, sf_mid):
    raw = gauge_jobs.raw_river_data(spark, sf_mid, schema="t_raw")
    assert_same_rows(raw, duckdb_rows(sf_mid, gauge_sql.RAW_RIVER_DATA_SQL))
    silver = gauge_jobs.build_water_level_silver(spark, schema="t_raw")
    assert_same_rows(silver, duckdb_rows(sf_mid, gauge_sql.WATER_LEVEL_SILVER_SQL))


def test_daily_summary_and_daily_mean_lags(spark, sf_mid):
    assert_same_rows(gauge_jobs.daily_levels(spark, sf_mid), duckdb_rows(sf_mid, gauge_sql.DAILY_LEVEL_SUMMARY_SQL))
    assert_same_rows(
        gauge_jobs.two_week_daily_mean(spark, sf_mid), duckdb_rows(sf_mid, gauge_sql.TWO_WEEK_TABLE_DAILY_MEAN_SQL)
    )


def test_offset_join_one_day(spark, sf_mid):
    assert_same_rows(gauge_jobs.offset_pairs(spark, sf_mid, 1), duckdb_rows(sf_mid, gauge_sql.OFFSET_JOIN_ONE_DAY_SQL))


def test_ingest_quality(spark, sf_mid):
    got = gauge_jobs.ingest_quality(spark, sf_mid, schema="t_quality")
    assert_same_rows(got, duckdb_rows(sf_mid, gauge_sql.GAUGE_INGEST_QUALITY_SQL))


def test_split_and_rerun(spark, sf_small):
    report = gauge_jobs.station_feature_sets(spark, sf_small, schema="t_split")
    assert_same_rows(report, duckdb_rows(sf_small, gauge_sql.FEATURE_TABLE_NAMES_SQL))
    for row in report.collect():
        assert spark.table(f"t_split.{row['table_name']}").count() == row["n_rows"]
    counts = gauge_jobs.refresh_rerun_counts(spark, sf_small, schema="t_split")
    assert_same_rows(counts, duckdb_rows(sf_small, gauge_sql.GAUGE_TABLE_ROW_COUNTS_SQL))


def _levels(spark, days, start=dt.date(2020, 2, 20), place="p"):
    rows = [(place, start + dt.timedelta(days=d), float(d)) for d in days]
    return spark.createDataFrame(rows, "place string, date date, water_level float")


@pytest.mark.parametrize(
    ("days", "expected"),
    [
        (list(range(14)), 0),
        (list(range(15)), 1),
        (list(range(20)), 6),
        ([d for d in range(40) if d != 20], 11),
        (list(range(15)) + [7], 2),
        (list(range(15)) * 2, 32768),
    ],
)
def test_lag_golden_cases(spark, days, expected):
    out = lag_features(_levels(spark, days))
    assert out.count() == expected


def test_lag_values_cross_leap_day(spark):
    row = lag_features(_levels(spark, range(15))).collect()[0]
    assert row["date"] == dt.date(2020, 3, 5)
    assert row["water_level"] == 14.0 and row["water_level_1"] == 13.0 and row["water_level_14"] == 0.0


def test_lag_small_buckets_equal_default(spark):
    days = [d for d in range(300) if d % 37 != 5] + [3, 100, 101]
    levels = _levels(spark, days)
    a = lag_features(levels, bucket_days=20).orderBy("date", *[f"water_level_{k}" for k in range(1, 15)]).collect()
    b = lag_features(levels).orderBy("date", *[f"water_level_{k}" for k in range(1, 15)]).collect()
    assert a == b


def test_lag_equals_chained_offset_joins(spark):
    days = [d for d in range(60) if d not in (17, 40)] + [5, 30, 31]
    levels = _levels(spark, days).union(_levels(spark, range(20), place="q"))
    chained = levels.select("place", "date", "water_level")
    for k in range(1, 15):
        step = offset_join(levels, k).select("place", "date", F.col("water_level_k").alias(f"water_level_{k}"))
        chained = chained.join(step, ["place", "date"])
    lagged = lag_features(levels)
    assert lagged.exceptAll(chained.select(*lagged.columns)).count() == 0
    assert chained.select(*lagged.columns).exceptAll(lagged).count() == 0


def test_parse_dirty_lines(spark):
    # Made-up gauge file lines covering each kind of damage the parser must survive.
    lines = [
        (1, "Site Name: X"),
        (2, "Site Number: 1"),
        (3, "Parameters"),
        (4, "Date,Level,EC25,Temp"),
        (5, "08:00 28/02/2020,1.5,52.0,21.25"),
        (6, "08:00 29/02/2020,,53.0,21.5"),
        (7, "08:00 01/03/2020,bad,54.0,"),
        (8, "08:00 31/02/2020,1.75,55.0,22.0"),
        (9, "03/03/2020,2.0"),
        (10, "09:00 04/03/2020,NaN,1,2,3\r"),
        (11, "\r"),
        (12, "End of records"),
    ]
    df = spark.createDataFrame([("landing/x-y/1_historical.csv", n, t) for n, t in lines], "path string, line_no int, text string")
    rows = parse_gauge_lines(df).collect()
    assert len(rows) == 7
    assert rows[0]["date"] == dt.date(2020, 2, 28) and rows[0]["water_level"] == 1.5 and rows[0]["place"] == "x-y"
    assert rows[1]["water_level"] is None and rows[2]["water_level"] is None and rows[2]["cond_at_25_degc"] == 54.0
    assert rows[3]["date"] is None and rows[4]["date"] is None and rows[4]["water_level"] == 2.0
    assert rows[5]["water_level"] != rows[5]["water_level"] and rows[5]["water_temp_degc"] == 2.0
    assert rows[6]["date"] is None and rows[6]["water_level"] is None


def test_csv_reader_equals_line_parser(spark, sf_small, tmp_path):
    import pandas as pd

    from gaugeflow.sources.gauge import read_landed_gauge_files, skip_preamble, read_gauge_csv, tag_readings

    lines = pd.read_parquet(f"{sf_small}/gauge_lines.parquet").sort_values(["path", "line_no"])
    raw_dir, landed_dir = tmp_path / "raw", tmp_path / "landed"
    for path, group in lines.groupby("path"):
        slug, name = path.split("/")[1], path.split("/")[2]
        for base, rows in ((raw_dir, group), (landed_dir, group[group["line_no"] > 4])):
            (base / slug).mkdir(parents=True, exist_ok=True)
            (base / slug / name).write_text("".join(t + "\n" for t in rows["text"]), newline="")
    want = parse_gauge_lines(spark.read.parquet(f"{sf_small}/gauge_lines.parquet"))
    from_landed = read_landed_gauge_files(spark, str(landed_dir))
    from_raw = tag_readings(read_gauge_csv(spark, str(raw_dir), skip=4))
    for got in (from_landed, from_raw):
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert skip_preamble(spark, str(raw_dir)).where("line_no <= 4").count() == 0
