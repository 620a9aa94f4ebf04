"""Archive unpacking, file landing, date models, forecasts and stored-model scoring."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pandas as pd
import pytest
from compare import assert_same_rows, duckdb_rows
from pyspark.sql import functions as F

from gaugeflow.operators.models import date_line_model, linear_struct_model, save_model, score_model
from gaugeflow.plans import gauge_sql, landing_jobs, model_jobs
from gaugeflow.sources import archives as arch
from gaugeflow.sources.landing import fetch_manifest


def _members_by_python(sf_dir):
    """Every archive member listed with the standard zipfile module."""
    arcs = pd.read_parquet(os.path.join(sf_dir, "archives.parquet"))
    rows = []
    for path, blob in zip(arcs["path"], arcs["content"], strict=True):
        with zipfile.ZipFile(io.BytesIO(blob)) as zf:
            for info in zf.infolist():
                rows.append((path, info.filename, info.file_size, info.is_dir()))
    return rows


def _safe(name):
    return not (name.startswith("/") or name.startswith("\\") or name[1:2] == ":") and ".." not in name.replace("\\", "/").split("/")


def test_inventory_and_routing_match_zipfile(spark, sf_mid):
    members = _members_by_python(sf_mid)
    files = [m for m in members if not m[3] and _safe(m[1])]
    expected = {}
    for _, name, size, _ in files:
        rest = name[len(arch.DATASET_ROOT):] if name.startswith(arch.DATASET_ROOT) else name
        folder = rest.split("/")[0]
        n, b = expected.get(folder, (0, 0))
        expected[folder] = (n + 1, b + size)
    got = {r["folder"]: (r["files"], r["bytes"]) for r in landing_jobs.landed_inventory(spark, sf_mid).collect()}
    assert got == expected
    published = landing_jobs.published_members(spark, sf_mid, schema="t_landing")
    names = sorted(r["member"] for r in published.collect())
    want = sorted(
        m[1] for m in files if any(m[1].startswith(arch.DATASET_ROOT + s + "/") for s in arch.DEFAULT_SUBTREES)
    )
    assert names == want and not any(".." in n for n in names)


@pytest.mark.parametrize("product", ["daymet", "nldas"])
def test_find_forcing_files(spark, sf_mid, product):
    members = _members_by_python(sf_mid)
    want = sorted({m[1] for m in members if not m[3] and _safe(m[1]) and product in m[1]})[:10]
    got = sorted(r["path"] for r in landing_jobs.forcing_files(spark, sf_mid, product).collect())
    assert got == want


def test_archive_forcings_agree_with_table(spark, sf_mid):
    parsed = landing_jobs.archive_forcings(spark, sf_mid)
    assert parsed.count() > 0
    assert parsed.groupBy("basin", "product", "date").count().where("count > 1").count() == 0
    table = spark.read.parquet(os.path.join(sf_mid, "forcings.parquet")).select(
        "basin", "product", F.make_date("year", "mnth", "day").alias("date"), F.col("prcp").alias("prcp_t")
    ).distinct()
    joined = parsed.join(table, ["basin", "product", "date"])
    assert joined.count() > 0
    assert joined.where(F.abs(F.col("prcp") - F.col("prcp_t")) > 1e-6).count() == 0
    assert parsed.where(~F.col("basin").rlike("^[0-9]{8}$")).count() == 0


def test_fetch_manifest_lands_files(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    (src / "1_historical.csv").write_text("a\nb\nc\nd\n09:00 01/01/2020,1.0\r\n09:00 02/01/2020,2.0\r\n")
    # Made-up station manifest; the second URL does not exist.
    manifest = spark.createDataFrame(
        [(1, "Long Reach ", f"file://{src}/1_historical.csv"), (2, "Emu", f"file://{src}/2_historical.csv")],
        "site_id long, place string, url string",
    )
    got = {r["site_id"]: r for r in fetch_manifest(manifest, str(tmp_path / "landing"), "landing").collect()}
    assert got[1]["status"] == "landed" and got[1]["lines"] == 2
    assert got[1]["slug"] == "long-reach-" and got[1]["landing_path"] == "landing/long-reach-/1_historical.csv"
    assert (tmp_path / "landing" / "long-reach-" / "1_historical.csv").read_bytes().startswith(b"09:00 01/01/2020")
    assert got[2]["status"] == "failed" and got[2]["error"] and got[2]["lines"] is None


def test_date_models_and_forecasts(spark, sf_mid):
    assert_same_rows(model_jobs.date_models(spark, sf_mid, schema="t_models"), duckdb_rows(sf_mid, gauge_sql.DATE_MODEL_SQL))
    assert_same_rows(
        model_jobs.forecast_all_stations(spark, sf_mid, schema="t_models"), duckdb_rows(sf_mid, gauge_sql.FORECAST_ALL_STATIONS_SQL)
    )
    got = model_jobs.forecast_fourteen_days(spark, sf_mid, schema="t_models")
    assert_same_rows(got, duckdb_rows(sf_mid, gauge_sql.FORECAST_FOURTEEN_DAYS_SQL))


def test_stored_models_score_every_row(spark, tmp_path):
    df = spark.createDataFrame(
        [("a", dt.date(2020, 1, 1), 2.0, 10.0), ("b", dt.date(2020, 1, 2), None, 5.0)],
        "basin string, date date, prcp_daymet double, tmax_daymet double",
    )
    path = save_model(linear_struct_model({"prcp_daymet": 0.5, "tmax_daymet": 0.1}, 1.0), str(tmp_path / "m"))
    got = {r["basin"]: r["predictions"] for r in score_model(df, path).collect()}
    assert got == {"a": pytest.approx(3.0), "b": None}
    line = score_model(df.select("date"), date_line_model(2.0, 1.0)).collect()
    assert [r["predictions"] for r in line] == [1.0 + 2.0 * 18262, 1.0 + 2.0 * 18263]
    assert [r["predictions"] for r in score_model(df.select("date"), date_line_model(None, None)).collect()] == [None, None]


def test_python_model_scores_batches(spark):
    from gaugeflow.operators.models import score_python_model

    df = spark.createDataFrame([(float(i), float(2 * i)) for i in range(50)], "a double, b double")

    def make_predict_fn():
        weights = (0.5, 0.25)

        def predict(a, b):
            return weights[0] * a + weights[1] * b

        return predict

    got = sorted((r["a"], r["predictions"]) for r in score_python_model(df, make_predict_fn, ["a", "b"], 16).collect())
    assert got == [(float(i), 0.5 * i + 0.5 * i) for i in range(50)]


def test_archive_streamflow_agrees_with_table(spark, sf_mid):
    from gaugeflow.plans import basin_jobs

    parsed = landing_jobs.archive_streamflow(spark, sf_mid)
    assert parsed.count() > 0
    assert parsed.groupBy("basin", "date").count().where("count > 1").count() == 0
    table = basin_jobs.observed_flow(spark, sf_mid).select("basin", "date", F.col("qobs").alias("q_t"))
    joined = parsed.join(table, ["basin", "date"])
    assert joined.count() > 0
    assert joined.where(F.abs(F.col("qobs") - F.col("q_t")) > 1e-6 * F.abs(F.col("q_t")) + 1e-9).count() == 0


def test_archive_files_read_by_member_equal_listing(spark, tmp_path):
    folder = tmp_path / "arch"
    folder.mkdir()
    for k in range(2):
        with zipfile.ZipFile(folder / f"a{k}.zip", "w") as zf:
            zf.writestr(f"{arch.DATASET_ROOT}", "")
            for m in range(5):
                zf.writestr(f"{arch.DATASET_ROOT}basin_metadata/f{k}_{m}.txt", f"file {k} {m}\n" * (m + 1))
            zf.writestr("../outside/notes.txt", "made-up unsafe member for the test")
    by_member = arch.expand_archive_files(spark, str(folder), partitions=3)
    whole = arch.expand_archives(arch.read_archives(spark, str(folder)))
    assert sorted(by_member.collect()) == sorted(whole.collect())
    assert by_member.count() == 14


def test_large_members_are_published_in_parts(spark, tmp_path):
    folder = f"{arch.DATASET_ROOT}basin_metadata/"
    files = {f"{folder}large.bin": bytes(range(256)) * 14, f"{folder}even.bin": b"x" * 2000, f"{folder}empty.txt": b""}
    with zipfile.ZipFile(tmp_path / "a.zip", "w", zipfile.ZIP_DEFLATED) as zf:
        for name, content in files.items():
            zf.writestr(name, content)
    by_member = arch.expand_archive_files(spark, str(tmp_path), part_bytes=1000)
    whole = arch.expand_archives(arch.read_archives(spark, str(tmp_path)), part_bytes=1000)
    assert sorted(by_member.collect()) == sorted(whole.collect())
    rows = landing_jobs.publish_members(by_member, schema="t_parts").orderBy("member", "part").collect()
    assert {name: [r["part"] for r in rows if r["member"] == name] for name in files} == dict(zip(files, ([0, 1, 2, 3], [0, 1], [0]), strict=True))
    assert {name: b"".join(r["content"] for r in rows if r["member"] == name) for name in files} == files
    assert [tuple(r) for r in arch.file_inventory(by_member).collect()] == [("basin_metadata", 3, 5584)]
    with zipfile.ZipFile(tmp_path / "b.zip", "w") as zf:
        zf.writestr(f"{folder}gauge_information.txt", "gauge_id;huc_02;gauge_name;area_m2\n" * 50)
    with pytest.raises(Exception, match="too large to be parsed"):
        arch.read_archive_gauge_information(arch.expand_archive_files(spark, str(tmp_path), part_bytes=1000)).collect()


def test_land_archives_from_file_urls(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    with zipfile.ZipFile(src / "data.zip", "w") as zf:
        zf.writestr(f"{arch.DATASET_ROOT}basin_metadata/gauge_information.txt", "gauge_id;huc_02;gauge_name;area_m2\n")
        zf.writestr(f"{arch.DATASET_ROOT}README.txt", "made-up readme")
        zf.writestr("../outside/notes.txt", "made-up unsafe member for the test")
    urls = spark.createDataFrame([(f"file://{src}/data.zip",)], "url string")
    got = landing_jobs.land_archives_from_urls(spark, urls, str(tmp_path / "landing"), schema="t_arch_urls")
    assert [r["member"] for r in got.collect()] == [f"{arch.DATASET_ROOT}basin_metadata/gauge_information.txt"]


def test_landing_inventory_by_folder(spark, tmp_path):
    from gaugeflow.sources.landing import landing_inventory

    for folder, sizes in {"alpha": [3, 5], "beta": [7]}.items():
        (tmp_path / "land" / folder / "deep").mkdir(parents=True)
        for i, n in enumerate(sizes):
            (tmp_path / "land" / folder / "deep" / f"f{i}.txt").write_bytes(b"x" * n)
    got = {r["place"]: (r["files"], r["bytes"]) for r in landing_inventory(spark, str(tmp_path / "land")).collect()}
    assert got == {"alpha": (2, 8), "beta": (1, 7)}
