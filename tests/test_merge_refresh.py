"""Keyed merges, incremental station refresh and the rerun of a stopped refresh."""

from __future__ import annotations

import contextlib
import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gaugeflow.plans import gauge_jobs
from gaugeflow.sources.tables import merge_by_key, merge_side_by_side, old_version_files, remove_old_versions, replace_table, scan_table, versions_folder


def _batch(spark, rows):
    return spark.createDataFrame(rows, "run string, k int, v double")


def test_merge_replaces_and_inserts(spark):
    spark.sql("DROP TABLE IF EXISTS t_merge.m")
    merge_by_key(_batch(spark, [("a", 1, 1.0), ("a", 2, 2.0), ("a", 2, 2.0)]), "t_merge", "m", ["run", "k"], "run")
    merge_by_key(_batch(spark, [("b", 1, 5.0)]), "t_merge", "m", ["run", "k"], "run")
    merge_by_key(_batch(spark, [("a", 2, 9.0), ("a", 3, 3.0)]), "t_merge", "m", ["run", "k"], "run")
    merge_by_key(_batch(spark, [("a", 2, 9.0), ("a", 3, 3.0)]), "t_merge", "m", ["run", "k"], "run")
    got = sorted((r["run"], r["k"], r["v"]) for r in spark.table("t_merge.m").collect())
    assert got == [("a", 1, 1.0), ("a", 2, 9.0), ("a", 3, 3.0), ("b", 1, 5.0)]


def test_batches_merged_side_by_side_keep_each_other(spark):
    spark.sql("DROP TABLE IF EXISTS t_merge.side")
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    for value in (1.0, 2.0):
        batches = [_batch(spark, [(f"r{i}", k, value + i) for k in range(2)]) for i in range(4)]
        merge_side_by_side(batches, "t_merge", "side", ["run", "k"], "run")
    got = sorted((r["run"], r["k"], r["v"]) for r in spark.table("t_merge.side").collect())
    assert got == sorted((f"r{i}", k, 2.0 + i) for i in range(4) for k in range(2))
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == mode


def _lines(spark, files):
    rows = []
    for path, days in files.items():
        rows += [(path, i + 1, t) for i, t in enumerate(["h1", "h2", "h3", "h4"])]
        start = dt.date(2020, 1, 1)
        rows += [(path, 5 + i, f"09:00 {(start + dt.timedelta(days=d)).strftime('%d/%m/%Y')},{d}.5,1,2") for i, d in enumerate(days)]
    return spark.createDataFrame(rows, "path string, line_no int, text string")


def test_incremental_refresh_equals_full_build(spark):
    full = {
        "landing/a/1.csv": list(range(40)),
        "landing/a/2.csv": [3, 5, 70],
        "landing/b/3.csv": list(range(10, 35)),
        "landing/c/4.csv": list(range(20)),
    }
    before = dict(full)
    before.pop("landing/a/2.csv")
    before["landing/c/4.csv"] = list(range(18))
    before["landing/d/5.csv"] = list(range(30))
    gauge_jobs.refresh_gauge_tables(spark, _lines(spark, before), "t_incr")
    untouched = spark.table("t_incr.water_level_two_week_silver").where("place = 'b'").inputFiles()
    gauge_jobs.refresh_changed_stations(_lines(spark, full), "t_incr")
    again = gauge_jobs.refresh_changed_stations(_lines(spark, full), "t_incr")
    gauge_jobs.refresh_gauge_tables(spark, _lines(spark, full), "t_full")
    want = spark.table("t_full.water_level_two_week_silver").select(*again.columns)
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0
    assert spark.table("t_incr.water_level_two_week_silver").where("place = 'b'").inputFiles() == untouched
    for name in ("raw_river_data", "water_level_silver"):
        a = spark.table(f"t_incr.{name}")
        b = spark.table(f"t_full.{name}").select(*a.columns)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rerun_after_partial_write(spark):
    files = {"landing/a/1.csv": list(range(30)), "landing/b/2.csv": list(range(25))}
    lines = _lines(spark, files)
    gauge_jobs.refresh_gauge_tables(spark, lines, "t_stop")
    clean = sorted(gauge_jobs.table_row_counts(spark, "t_stop").collect())
    # A stop part-way: one table holds only part of its rows, another extra copies.
    replace_table(spark.table("t_stop.water_level_silver").where(F.col("place") == "a").limit(3), "t_stop", "silver_part")
    spark.sql("INSERT OVERWRITE TABLE t_stop.water_level_silver SELECT * FROM t_stop.silver_part")
    replace_table(spark.table("t_stop.water_level_two_week_silver").limit(5), "t_stop", "extra_rows")
    spark.sql("INSERT INTO t_stop.water_level_two_week_silver SELECT * FROM t_stop.extra_rows")
    assert sorted(gauge_jobs.table_row_counts(spark, "t_stop").collect()) != clean
    gauge_jobs.refresh_gauge_tables(spark, lines, "t_stop")
    assert sorted(gauge_jobs.table_row_counts(spark, "t_stop").collect()) == clean


def _land(folder, files):
    for path, days in files.items():
        slug, name = path.split("/")[1], path.split("/")[2]
        (folder / slug).mkdir(parents=True, exist_ok=True)
        start = dt.date(2020, 1, 1)
        body = "".join(f"09:00 {(start + dt.timedelta(days=d)).strftime('%d/%m/%Y')},{d}.5,1,2\n" for d in days)
        (folder / slug / name).write_text(body)


def test_incremental_refresh_from_landing_folder(spark, tmp_path):
    landing = tmp_path / "landing"
    _land(landing, {"landing/a/1.csv": list(range(40)), "landing/b/3.csv": list(range(10, 35)), "landing/c/4.csv": list(range(18))})
    gauge_jobs.refresh_gauge_tables(spark, str(landing), "t_incr_files")
    untouched = spark.table("t_incr_files.water_level_two_week_silver").where("place = 'b'").inputFiles()
    _land(landing, {"landing/a/2.csv": [3, 5, 70], "landing/c/4.csv": list(range(25))})
    again = gauge_jobs.refresh_changed_stations(str(landing), "t_incr_files", spark=spark)
    gauge_jobs.refresh_gauge_tables(spark, str(landing), "t_full_files")
    want = spark.table("t_full_files.water_level_two_week_silver").select(*again.columns)
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0 and want.count() > 0
    assert spark.table("t_incr_files.water_level_two_week_silver").where("place = 'b'").inputFiles() == untouched


def test_replace_after_a_stopped_first_write(spark):
    # A write that stopped before its first commit leaves files where a managed table would go.
    folder = Path(spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")) / "t_first.db" / "m" / "_temporary" / "0"
    folder.mkdir(parents=True)
    replace_table(spark.range(3), "t_first", "m")
    assert spark.table("t_first.m").count() == 3


def test_stopped_overwrite_keeps_the_old_rows(spark):
    replace_table(spark.range(5).withColumn("p", F.col("id") % 2), "t_keep", "m", partition_by=["p"])
    broken = spark.range(9).select(F.when(F.col("id") > 7, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        replace_table(broken.withColumn("p", F.col("id") % 2), "t_keep", "m", partition_by=["p"])
    assert sorted(r["id"] for r in spark.table("t_keep.m").collect()) == [0, 1, 2, 3, 4]


def test_sessions_with_one_warehouse_do_not_meet(spark):
    from gaugeflow.sources.tables import append_table

    replace_table(spark.range(2), "t_shared", "m")
    mine = spark.table("t_shared.m").inputFiles()
    spark.sql("DROP TABLE t_shared.m")  # another session's catalog does not know the name
    append_table(spark.range(3), "t_shared", "m")
    append_table(spark.range(3), "t_shared", "m")
    assert spark.table("t_shared.m").count() == 6
    assert not set(mine) & set(spark.table("t_shared.m").inputFiles())


def test_file_that_lands_during_a_refresh_is_loaded_next_time(spark, tmp_path, monkeypatch):
    def land(station, name, level):
        folder = tmp_path / "landing" / station
        folder.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text("".join(f"09:00 {d:02d}/01/2020,{level},1,2\n" for d in range(1, 20)))

    land("a", "1.csv", 1.5)
    root = str(tmp_path / "landing")
    gauge_jobs.refresh_gauge_tables(spark, root, "t_mid")
    land("b c+d", "2.csv", 3.5)
    land("", "without_station.csv", 2.5)
    build = gauge_jobs.lag_features

    def slow(silver):
        land("late", "3.csv", 4.5)
        return build(silver)

    monkeypatch.setattr(gauge_jobs, "lag_features", slow)
    gauge_jobs.refresh_changed_stations(root, "t_mid", spark=spark)
    monkeypatch.undo()
    got = gauge_jobs.refresh_changed_stations(root, "t_mid", spark=spark)
    want = {"a": 5, "landing": 5, "b c+d": 5, "late": 5}
    assert {r["place"]: r["count"] for r in got.groupBy("place").count().collect()} == want


def test_stations_with_one_feature_name_stop_the_refresh_before_any_write(spark):
    lines = _lines(spark, {"landing/a-b/1.csv": [1, 2], "landing/a.b/2.csv": [1, 2]})
    with pytest.raises(ValueError, match="two stations"):
        gauge_jobs.refresh_gauge_tables(spark, lines, "t_clash")
    assert not spark.catalog.databaseExists("t_clash") or not spark.catalog.listTables("t_clash")


@pytest.mark.parametrize("stopped_at", range(1, 7))
def test_a_swap_stopped_at_any_step_leaves_whole_rows(spark, monkeypatch, stopped_at):
    schema = f"t_swap_{stopped_at}"
    rows = spark.range(6).withColumn("p", F.col("id") % 3)
    replace_table(rows, schema, "m", partition_by=["p"])
    steps, run = [], spark.sql

    def stopping(text):
        if text.startswith(("CREATE TABLE", "ALTER", "DROP")):
            steps.append(text)
            if len(steps) == stopped_at:
                raise KeyboardInterrupt
        return run(text)

    monkeypatch.setattr(spark, "sql", stopping)
    more = rows.unionByName(rows)
    with contextlib.suppress(KeyboardInterrupt):
        replace_table(more, schema, "m", partition_by=["p"])
    monkeypatch.undo()
    assert scan_table(spark, schema, "m").count() == (12 if stopped_at >= 5 else 6)
    replace_table(more, schema, "m", partition_by=["p"])
    assert scan_table(spark, schema, "m").count() == 12
    remove_old_versions(spark, schema, "m", 0)
    assert old_version_files(spark, schema, "m") == 0
    assert [t.name for t in spark.catalog.listTables(schema)] == ["m"]
    assert scan_table(spark, schema, "m").count() == 12


def test_old_versions_go_after_their_age_and_only_if_written_here(spark):
    replace_table(spark.range(3), "t_old", "m")
    reader = scan_table(spark, "t_old", "m")
    replace_table(spark.range(4), "t_old", "m")
    broken = spark.range(9).select(F.when(F.col("id") > 7, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        replace_table(broken, "t_old", "m")
    stranger = Path(versions_folder(spark, "t_old", "m").removeprefix("file:")) / "0123456789abcdef0123456789abcdef"
    stranger.mkdir()
    (stranger / "part-0.parquet").write_bytes(b"another process's")
    assert remove_old_versions(spark, "t_old", "m", 3600) == 0
    assert reader.count() == 3  # a reader of the replaced version is not cut off
    assert remove_old_versions(spark, "t_old", "m", 0) == 2
    assert remove_old_versions(spark, "t_old", "m", 0) == 0
    assert old_version_files(spark, "t_old", "m") == 1 and stranger.exists()
    assert scan_table(spark, "t_old", "m").count() == 4
