"""Station lists, features by name, repaired records, added stations and repeated fetches."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from compare import assert_same_rows, duckdb_rows
from pyspark.sql import functions as F

from gaugeflow.operators.joins import lookup_in_feature_table
from gaugeflow.operators.repair import fill_single_days, repair_levels
from gaugeflow.operators.stations import read_station_features
from gaugeflow.plans import basin_jobs, basin_sql, gauge_jobs, gauge_sql, landing_jobs
from gaugeflow.sources.gauge import lines_after_preamble
from gaugeflow.sources.tables import FeatureKeyError, replace_table, require_unique_keys, store_feature_table, table_exists

PREAMBLE = ["name", "number", "parameters", "header"]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (gauge_jobs.station_list, gauge_sql.LIST_STATIONS_SQL),
        (gauge_jobs.features_by_name, gauge_sql.STATION_FEATURES_SQL),
        (gauge_jobs.trusted_levels, gauge_sql.REPAIRED_LEVELS_SQL),
        (basin_jobs.filled_series, basin_sql.FILLED_SERIES_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_jobs_equal_their_reference_sql(spark, request, job, sql, folder):
    data = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data), duckdb_rows(data, sql))


def _lines(spark, files):
    rows = [(path, i + 1, text) for path, own in files.items() for i, text in enumerate(PREAMBLE + own)]
    return spark.createDataFrame(rows, "path string, line_no int, text string")


def test_corrections_and_date_forms(spark):
    # Made-up station files.
    files = {
        "landing/a/1.csv": [
            "09:00 01/02/2020,1.5", "09:00 02/02/2020,2.5", "2020-02-03,3.5", " 04/02/2020 ,4.5\r", "09:00 31/02/2020,9", "text,1",
            "09:00 01/02/2020,1.75", "09:00 02/02/2020,", "09:00 02/02/2020,NaN", "09:00 04/02/2020,4.50",
        ],
        "landing/a/2.csv": ["09:00 03/02/2020,30", "09:00 05/02/2020,50"],
        "landing/a/3.csv": ["09:00 01/02/2020,100"],
    }
    got = {r.date.day: (r.water_level, r.n_levels) for r in repair_levels(_lines(spark, files)).collect()}
    assert got == {1: (1.75, 3), 2: (2.5, 1), 3: (30.0, 2), 4: (4.5, 1), 5: (50.0, 1)}


def test_single_days_are_filled_and_longer_gaps_stay(spark):
    random.seed(3)
    start, values = dt.date(2020, 2, 20), {}
    for basin in ("a", "b"):
        for day in range(60):
            if random.random() < 0.8:
                values[basin, day] = [random.choice((None, math.nan, float(random.randint(0, 9)), 1.0, 2.0)) for _ in range(2)]
    rows = [(b, start + dt.timedelta(d), *v) for (b, d), v in values.items()]
    got = {(r.basin, (r.date - start).days): (r.x, r.y, r.n_filled) for r in fill_single_days(spark.createDataFrame(rows, "basin string, date date, x double, y double"), ["x", "y"]).collect()}

    def number(basin, day, i):
        v = values.get((basin, day), [None, None])[i]
        return None if v is None or math.isnan(v) else v

    want = {}
    for basin in ("a", "b"):
        for day in range(60):
            if (basin, day) in values or ((basin, day - 1) in values and (basin, day + 1) in values):
                out, filled = [], 0
                for i in range(2):
                    own, before, after = (number(basin, day + k, i) for k in (0, -1, 1))
                    if own is None and before is not None and after is not None:
                        own, filled = (before + after) / 2, filled + 1
                    out.append(own)
                want[basin, day] = (*out, filled)
    assert got == want


def test_text_that_is_no_date_is_rejected(spark):
    features = spark.createDataFrame([("emu-creek", dt.date(2020, 2, 3), 1.0)], "place string, date date, water_level float")
    ask = "site_id int, place string, first_day string, last_day string"
    good = spark.createDataFrame([(1, "Emu Creek", "2020-2-3", "2020-02-03"), (2, "Emu Creek ", "2020-1-1", "2021-1-1")], ask)
    assert [tuple(r) for r in read_station_features(features, good).collect()] == [(1, "emu-creek", dt.date(2020, 2, 3), 1.0)]
    for wrong in ("2020-2-30", "soon", None):
        with pytest.raises(Exception, match="not a date"):
            read_station_features(features, spark.createDataFrame([(1, "Emu Creek", "2020-1-1", wrong)], ask)).collect()


def test_added_stations_leave_the_others_alone(spark, monkeypatch):
    def days(n, level):
        start = dt.date(2020, 1, 1)
        return [f"09:00 {(start + dt.timedelta(d)).strftime('%d/%m/%Y')},{level}" for d in range(n)]

    first = {"landing/a/1.csv": days(20, 1)}
    more = {"landing/a/1.csv": days(30, 2), "landing/b/2.csv": days(16, 3) * 2, "landing/c/3.csv": ["09:00 01/01/2020,"]}
    gauge_jobs.add_new_stations(_lines(spark, first), "t_added")
    # A stop before the last table is written: the next run must not double what is there.
    write = gauge_jobs.overwrite_partitions
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(gauge_jobs, "overwrite_partitions", lambda df, schema, name, *a: write(df, schema, name, *a) if name != gauge_jobs.RAW_TABLE else (_ for _ in ()).throw(RuntimeError("stopped")))
        gauge_jobs.add_new_stations(_lines(spark, more), "t_added")
    for _ in range(2):
        raw = gauge_jobs.add_new_stations(_lines(spark, more), "t_added")
        assert {r["place"]: r["count"] for r in raw.groupBy("place").count().collect()} == {"a": 20, "b": 32, "c": 1}
        rows = {(r.table_name, r.place): r.n_rows for r in gauge_jobs.table_row_counts(spark, "t_added").collect()}
        assert rows["water_level_silver", "a"] == 20 and rows["water_level_silver", "b"] == 32
        assert rows["water_level_two_week_silver", "a"] == 6 and rows["water_level_two_week_silver", "b"] == 2 * 2**15
    assert spark.table("t_added.water_level_feature_b").count() == 2**16
    with pytest.raises(ValueError, match="two stations"):
        gauge_jobs.add_new_stations(_lines(spark, {"landing/x.y/1.csv": days(3, 1), "landing/x-y/1.csv": days(3, 1)}), "t_added")


def test_only_changed_files_are_fetched_again(spark, tmp_path):
    def source(name, lines, end="\n"):
        (tmp_path / name).write_bytes("\n".join(PREAMBLE + lines).encode() + end.encode())

    source("1.csv", ["x" * 3_000_000, "b\r"])
    source("2.csv", ["a"], end="")
    source("3.csv", [], end="")
    rows = [(i, f"Emu Creek {i}", f"file://{tmp_path}/{i}.csv") for i in (1, 2, 3, 4)] + [(5, "emu creek 2", f"file://{tmp_path}/2.csv")]
    manifest = spark.createDataFrame(rows, "site_id long, place string, url string")
    landing = tmp_path / "landing"

    def fetch():
        report = landing_jobs.refetch_changed_gauges(manifest, str(landing), "landing", "t_refetch")
        return {r.site_id: (r.status, r.lines) for r in report.collect()}

    assert fetch() == {1: ("fetched", 2), 2: ("fetched", 1), 3: ("fetched", 0), 4: ("failed", None), 5: ("fetched", 1)}
    assert (landing / "emu-creek-2" / "2.csv").read_text() == "a"
    written = os.stat(landing / "emu-creek-1" / "1.csv").st_mtime_ns
    os.utime(tmp_path / "1.csv", ns=(1, 1))  # looks changed, is not
    source("2.csv", ["a", "b"])
    (tmp_path / "3.csv").unlink()
    source("4.csv", ["new"])
    assert fetch() == {1: ("unchanged", 2), 2: ("fetched", 2), 3: ("failed", None), 4: ("fetched", 1), 5: ("fetched", 2)}
    assert os.stat(landing / "emu-creek-1" / "1.csv").st_mtime_ns == written
    assert (landing / "emu-creek-3" / "3.csv").exists()
    (landing / "emu-creek-4" / "4.csv").unlink()  # lost since
    assert {k: v[0] for k, v in fetch().items()} == {1: "unchanged", 2: "unchanged", 3: "failed", 4: "unchanged", 5: "unchanged"}
    assert (landing / "emu-creek-4" / "4.csv").read_text() == "new\n"
    assert not [f for f in os.listdir(landing / "emu-creek-1") if f.endswith(".part")]


def test_a_lone_basin_has_no_skill_from_others(spark, sf_mid, tmp_path):
    for name in ("forcings", "streamflow", "basins"):
        table = spark.read.parquet(f"{sf_mid}/{name}.parquet")
        table.where(F.col("basin") == "00000017").write.parquet(f"{tmp_path}/{name}.parquet")
    (row,) = basin_jobs.unseen_basin_skill(spark, str(tmp_path)).collect()
    assert row.n_fit == 0 and row.n_test > 0 and row.nse_test is None


def test_large_station_files_are_split(spark, tmp_path):
    for name, n in (("a", 20_000), ("b", 3), ("c", 0), ("d e+f", 5_000)):
        (tmp_path / name).mkdir()
        (tmp_path / name / "1.csv").write_text("\n".join(PREAMBLE + [f"09:00 01/01/2020,{i}.5,{name}" for i in range(n)]))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = lines_after_preamble(spark, str(tmp_path))
        parts = lines.where("path LIKE '%/a/1.csv'").select(F.spark_partition_id()).distinct().count()
        got = sorted((r.path.split("/")[-2], r.text) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert parts > 5
    assert got == sorted((name, f"09:00 01/01/2020,{i}.5,{name}") for name, n in (("a", 20_000), ("b", 3), ("d e+f", 5_000)) for i in range(n))


def test_feature_tables_know_their_keys(spark, sf_small):
    features = gauge_jobs.publish_daily_features(spark, sf_small, "t_features")
    asked = features.select("place").distinct().withColumn("asked", F.lit("2021-03-01").cast("date"))
    got = lookup_in_feature_table(asked, "t_features", "daily_level_features", "asked", ["water_level"])
    want = features.where("date <= '2021-03-01'").groupBy("place").agg(F.max("date").alias("date"))
    assert {(r.place, r.date) for r in got.collect() if r.date} == {(r.place, r.date) for r in want.collect()}
    repeated = spark.createDataFrame([("a", 1, 1.0), ("a", 1, 2.0)], "place string, date int, x double")
    with pytest.raises(FeatureKeyError, match="repeats"):
        require_unique_keys(store_feature_table(repeated, "t_features", "refused", ["place"], "date"))
    assert not table_exists(spark, "t_features", "refused")
    replace_table(repeated, "t_features", "plain")
    with pytest.raises(FeatureKeyError, match="no feature table"):
        lookup_in_feature_table(asked, "t_features", "plain", "asked", ["x"])
