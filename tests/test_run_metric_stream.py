"""Streamed run scores: late and repeated rows count once, with nothing kept in state stores."""

from __future__ import annotations

import datetime as dt

import pytest

from gaugeflow.streaming.metrics_stream import RESULTS_SCHEMA, current_run_metrics, start_run_metrics


def test_streamed_scores_need_no_state_store(spark, tmp_path):
    schema, source, checkpoint = "t_run_scores", tmp_path / "source", tmp_path / "checkpoint"

    def deliver(name, days, run="r"):
        # Made-up results: the simulation is one too high every day.
        rows = [(run, 1, p, "b", "1D", dt.date(2020, 1, d), 0, "q", float(d), d + 1.0) for d in days for p in ("test", "train")]
        spark.createDataFrame(rows, RESULTS_SCHEMA).write.parquet(str(source / name))
        start_run_metrics(spark, str(source), str(checkpoint), schema).awaitTermination()

    deliver("1", (1, 2))
    deliver("2", (2, 3, 4))
    deliver("3", (1, 3), run="other")
    got = {r["run_id"]: r for r in current_run_metrics(spark, schema).collect()}
    assert (got["r"]["n"], got["r"]["mse"], got["r"]["nse"]) == (4, 1.0, pytest.approx(1 - 1 / 1.25))
    assert (got["other"]["n"], got["other"]["nse"]) == (2, pytest.approx(0.0))
    assert not (checkpoint / "state").exists()
