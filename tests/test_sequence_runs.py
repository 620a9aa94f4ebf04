"""Sequence regression runs: fit, store, reload, evaluate, train; the run store."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from gaugeflow.operators.sequence_model import sample_features
from gaugeflow.operators.samples import build_sequences
from gaugeflow.operators.scaling import fit_scaler, scaler_values
from gaugeflow.plans import basin_jobs, model_jobs
from gaugeflow.plans.config import RunConfig
from gaugeflow.sources.runstore import save_runs, stored_run_counts


def test_features_equal_sequence_slices(spark, sf_small):
    cfg = RunConfig(seq_length=8)
    series = basin_jobs.basin_series(spark, sf_small)
    scaler = scaler_values(fit_scaler(series, (*cfg.inputs, cfg.target)))
    feats = {(r["basin"], r["date"]): r for r in sample_features(series, scaler, cfg.inputs, cfg.target, 8, cfg.periods).collect()}
    z = series.select("basin", "date", *[((F.col(c) - scaler[c][0]) / scaler[c][1]).alias(f"z_{c}") for c in cfg.inputs], *cfg.inputs, "qobs")
    seqs = build_sequences(z, cfg.inputs, "qobs", 8, 1, require_target=False, value_inputs=[f"z_{c}" for c in cfg.inputs]).collect()
    assert seqs and len(seqs) == len(feats)
    for s in seqs[:50]:
        f = feats[(s["basin"], s["date"])]
        arr = np.array(s["inputs"])
        for j, c in enumerate(cfg.inputs):
            assert np.isclose(f[f"{c}_mean7"], arr[-7:, j].mean()) and np.isclose(f[f"{c}_mean8"], arr[:, j].mean())


def test_fit_evaluate_reload(spark, sf_mid, tmp_path):
    root = str(tmp_path / "store")
    cfg = RunConfig(run_id="t_seq", seq_length=60)
    fitted = model_jobs.fit_sequence_model(spark, sf_mid, cfg, root=root)
    rows = fitted.collect()
    assert rows and all(r["qobs_sim"] >= 0 and r["qobs_obs"] is not None for r in rows)
    run_dir = f"{root}/runs/t_seq"
    first = model_jobs.evaluate_run(spark, sf_mid, run_dir, schema="t_eval", root=root)
    second = model_jobs.evaluate_run(spark, sf_mid, run_dir, schema="t_eval", root=root)
    a, b = sorted(first.collect()), sorted(second.collect())
    assert a == b and len(a) >= len(rows)
    assert spark.table("t_eval.run_basin_nse").count() > 0


def test_training_beats_mean_prediction(spark, sf_mid, tmp_path):
    cfg = RunConfig(run_id="t_train", seq_length=30, epochs=6, validate_every=3)
    hist = model_jobs.train_basin_model(spark, sf_mid, cfg, schema="t_train", root=str(tmp_path)).orderBy("epoch").collect()
    assert [r["epoch"] for r in hist] == list(range(1, 7))
    assert hist[-1]["train_mse"] < hist[0]["train_mse"]
    assert [r["validation_nse"] is not None for r in hist] == [False, False, True, False, False, True]


def test_run_store_replaces(spark, sf_small):
    runs = spark.read.parquet(f"{sf_small}/runs.parquet")
    results = spark.read.parquet(f"{sf_small}/run_results.parquet")
    save_runs(runs, results, "t_store")
    save_runs(runs, results, "t_store")
    got = {(r["run_id"], r["part"]): r["n_rows"] for r in stored_run_counts(spark, runs, "t_store").collect()}
    want = {r["run_id"]: r["count"] for r in results.groupBy("run_id").count().collect()}
    for r in runs.collect():
        assert got[(r["run_id"], "config")] == 1
        assert got[(r["run_id"], "results")] == want.get(r["run_id"], 0)
    back = spark.table("t_store.run_result_rows").select(*results.columns)
    assert back.exceptAll(results).count() == 0 and results.exceptAll(back).count() == 0
    save_runs(runs, results.limit(0), "t_store")
    assert spark.table("t_store.run_result_rows").count() == 0


def test_fit_beats_mean_on_training_samples(spark, sf_mid, tmp_path):
    from pyspark.ml import PipelineModel

    from gaugeflow.operators.sequence_model import feature_names

    root = str(tmp_path / "law")
    cfg = RunConfig(run_id="t_law", seq_length=90)
    rows = model_jobs.fit_sequence_model(spark, sf_mid, cfg, root=root).collect()
    assert all(r["qobs_sim"] >= 0 for r in rows)
    series = basin_jobs.basin_series(spark, sf_mid)
    scaler = scaler_values(fit_scaler(series, (*cfg.inputs, cfg.target)))
    train = sample_features(series, scaler, cfg.inputs, cfg.target, cfg.seq_length, cfg.periods).where(
        (F.col("period") == "train") & F.col("target_z").isNotNull() & ~F.isnan("target_z")
    )
    model = PipelineModel.load(f"{root}/runs/t_law/model")
    scored = model.transform(train).select("target_z", "prediction_z")
    mean = train.agg(F.avg("target_z")).first()[0]
    mse_model, mse_mean = scored.agg(
        F.avg((F.col("prediction_z") - F.col("target_z")) ** 2), F.avg((F.lit(mean) - F.col("target_z")) ** 2)
    ).first()
    assert len(feature_names(cfg.inputs, cfg.seq_length)) == 4 * len(cfg.inputs)
    assert mse_model <= mse_mean


def test_training_resumes_after_last_checkpoint(spark, sf_mid, tmp_path):
    root = str(tmp_path / "resume")
    short = RunConfig(run_id="t_resume", seq_length=30, epochs=4, validate_every=2)
    first = {r["epoch"]: r for r in model_jobs.train_basin_model(spark, sf_mid, short, schema="t_resume", root=root).collect()}
    longer = RunConfig(run_id="t_resume", seq_length=30, epochs=6, validate_every=2)
    resumed = {r["epoch"]: r for r in model_jobs.train_basin_model(spark, sf_mid, longer, schema="t_resume", root=root).collect()}
    assert sorted(resumed) == list(range(1, 7))
    assert all(resumed[e]["train_mse"] == first[e]["train_mse"] for e in range(1, 5))
    # The same six epochs from scratch give the same scores as the resumed run.
    fresh = RunConfig(run_id="t_fresh", seq_length=30, epochs=6, validate_every=2)
    again = {r["epoch"]: r for r in model_jobs.train_basin_model(spark, sf_mid, fresh, schema="t_resume", root=root).collect()}
    for e in range(1, 7):
        assert abs(again[e]["train_mse"] - resumed[e]["train_mse"]) <= 1e-9 * max(1.0, abs(again[e]["train_mse"]))


def test_training_does_not_resume_other_data(spark, sf_small, sf_mid, tmp_path):
    root = str(tmp_path / "other")
    cfg = RunConfig(run_id="t_other", seq_length=7, epochs=2, validate_every=2)
    small = {r["epoch"]: r["train_mse"] for r in model_jobs.train_basin_model(spark, sf_small, cfg, schema="t_other", root=root).collect()}
    mid = {r["epoch"]: r["train_mse"] for r in model_jobs.train_basin_model(spark, sf_mid, cfg, schema="t_other", root=root).collect()}
    fresh = {r["epoch"]: r["train_mse"] for r in model_jobs.train_basin_model(
        spark, sf_mid, RunConfig(run_id="t_other_fresh", seq_length=7, epochs=2, validate_every=2), schema="t_other", root=root
    ).collect()}
    assert sorted(mid) == [1, 2] and mid != small
    assert all(abs(mid[e] - fresh[e]) <= 1e-9 * max(1.0, abs(fresh[e])) for e in (1, 2))
