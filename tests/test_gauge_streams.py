"""Streams over landed files: age does not matter, and a new checkpoint loses nothing."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from gaugeflow.functions.text import station_folder
from gaugeflow.operators.lags import lag_features


def _land(folder, name, first, days, level):
    folder.mkdir(parents=True, exist_ok=True)
    file = folder / name
    file.write_text("".join(f"09:00 {d:02d}/03/2020,{level}.{d},1,2\n" for d in range(first, first + days)))
    return file


def test_station_of_a_long_path_is_found_at_once(spark):
    paths = spark.range(200).select(F.concat(F.lit("file:/"), F.repeat(F.lit("x"), 20_000), F.lit("/a b/1.csv")).alias("path"))
    began = time.monotonic()
    assert paths.where(station_folder("path") == "a b").count() == 200
    assert time.monotonic() - began < 10
    odd = spark.createDataFrame([("a/b.csv",), ("/b.csv",), ("b.csv",), ("/a//b.csv",), ("/a\nb/c/d.csv",)], "path string")
    assert [r[0] for r in odd.select(station_folder("path")).collect()] == ["a", None, None, None, "c"]
