"""Gauge file readers.

Downloaded station files arrive in one of two shapes:

* as lines -- a ``(path, line_no, text)`` table with one row per physical line
  of each downloaded file, preamble included; or
* as landed files under ``<root>/<slug>/<stem>.csv`` with the preamble
  already removed, the way the landing job writes them.

Both go through the same line parser, so they give the same raw readings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.gauge import GAUGE_CSV_SCHEMA, RAW_COLUMNS, gauge_fields, is_data_line, raw_reading_columns
from gaugeflow.functions.text import landed_place, station_folder

# Lines before the data in a downloaded gauge file: name, number, parameters, header.
PREAMBLE_LINES = 4


def parse_gauge_lines(
    lines: DataFrame, preamble: int = PREAMBLE_LINES, landing_dir: str = "landing", keep_path: bool = False
) -> DataFrame:
    """Raw readings from a ``(path, line_no, text)`` table of downloaded files.

    Lines ``1..preamble`` of each path are skipped, as are empty lines; every
    other line gives one row ``water_level, cond_at_25_degc, water_temp_degc,
    date, place`` where place is the station folder after ``landing_dir/``.
    Repeated lines give repeated rows. This is a narrow transformation: no
    shuffle, and the line filter reaches the Parquet scan.
    """
    data = lines.where((F.col("line_no") > preamble) & is_data_line("text"))
    parsed = data.select("path", landed_place("path", landing_dir).alias("place"), *gauge_fields("text"))
    extra = ["path"] if keep_path else []
    return parsed.select(*extra, *raw_reading_columns())


def read_downloaded_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of raw downloaded files, preamble included, as ``(path, line_no, text)``.

    Each file is read whole (``wholetext``) so that line numbers restart per
    file; station files are small, one row per file. Line numbers start at 1.
    """
    files = (
        spark.read.option("recursiveFileLookup", True)
        .text(path, wholetext=True)
        .select(F.col("_metadata.file_path").alias("path"), "value")
    )
    lines = files.select("path", F.posexplode(F.split("value", "\n")).alias("pos", "text"))
    return lines.select("path", (F.col("pos") + 1).alias("line_no").cast("int"), "text")


def skip_preamble(spark: SparkSession, path: str, n: int = PREAMBLE_LINES) -> DataFrame:
    """Lines of each downloaded file after its first ``n`` physical lines."""
    return read_downloaded_files(spark, path).where(F.col("line_no") > n)


def lines_after_preamble(spark: SparkSession, path, n: int = PREAMBLE_LINES) -> DataFrame:
    """``path, text`` of every line but the first ``n`` of each file, however large the files are.

    Files are split between tasks as any text is; only the task with a file's
    first part has lines to skip. A file's first part must hold its preamble,
    which it does unless that is longer than ``spark.sql.files.maxPartitionBytes``.
    """
    rows = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path)
    rows = rows.select(file_path_column().alias("path"), F.col("_metadata.file_block_start").alias("part"), F.col("value").alias("text"))

    def skip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, left = None, 0
        for batch in batches:
            files, parts = batch.column(0).dictionary_encode(), batch.column(1).to_numpy()
            codes = files.indices.to_numpy()
            starts = np.flatnonzero(np.concatenate(([True], (codes[1:] != codes[:-1]) | (parts[1:] != parts[:-1])))) if len(codes) else []
            keep = np.ones(len(codes), bool)
            for start, end in zip(starts, [*starts[1:], len(codes)], strict=True):
                piece = (files.dictionary[int(codes[start])].as_py(), int(parts[start]))
                if piece != current:
                    current, left = piece, n if piece[1] == 0 else 0
                dropped = min(left, end - start)
                keep[start : start + dropped] = False
                left -= dropped
            yield batch.select(["path", "text"]).filter(pa.array(keep))

    return rows.mapInArrow(skip, "path string, text string")


def file_path_column() -> F.Column:
    """The path of the file a row was read from, as it is on disk: Spark reports it URL-encoded."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def read_gauge_csv(spark: SparkSession, path, skip: int = 0) -> DataFrame:
    """Headerless gauge CSV files under ``path`` (a folder, or a list of folders or files),
    read by position with the fixed schema.

    Returns ``path, date_txt, water_level, cond_at_25_degc, water_temp_degc``.
    With ``skip = 0`` (files landed without their preamble) Spark's CSV reader
    does the work: a field that is not a number is NULL on its own, missing
    fields are NULL, extra fields are dropped and CRLF line ends are handled.
    With ``skip > 0`` the first ``skip`` physical lines of each file are
    dropped first (``lines_after_preamble``) and the same rules apply line by line.
    """
    if skip == 0:
        rows = (
            spark.read.schema(GAUGE_CSV_SCHEMA)
            .option("header", False)
            .option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.csv")
            .csv(path)
        )
        return rows.select(file_path_column().alias("path"), *rows.columns)
    lines = lines_after_preamble(spark, path, skip).where(is_data_line("text"))
    return lines.select("path", *gauge_fields("text"))


def tag_readings(df: DataFrame, place: str | None = None) -> DataFrame:
    """Raw readings from parsed fields: the reading date, the station, ``date_txt`` dropped.

    The station is ``place`` when given, else the folder holding each file.
    """
    station = F.lit(place) if place is not None else station_folder("path")
    return df.select(*raw_reading_columns("date_txt", station))


def union_stations(frames) -> DataFrame:
    """All stations' readings as one frame (``UNION ALL`` by column name)."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_landed_gauge_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings from landed files ``<root>/<slug>/<stem>.csv`` (no preamble).

    One scan reads every station's files; the station is the folder holding
    the file.
    """
    return tag_readings(read_gauge_csv(spark, root))


def parse_landed_lines(lines: DataFrame) -> DataFrame:
    """Raw readings from ``(path, text)`` rows of landed files (no preamble)."""
    parsed = lines.where(is_data_line("text")).select(
        station_folder("path").alias("place"),
        *gauge_fields("text"),
    )
    return parsed.select(*raw_reading_columns())


def clean_levels(raw: DataFrame) -> DataFrame:
    """Silver levels: ``place, date, water_level`` of every raw reading with a level.

    NaN levels, NULL dates and repeated rows stay; nothing is deduplicated.
    """
    return raw.where(F.col("water_level").isNotNull()).select("place", "date", "water_level")


def filter_place(df: DataFrame, place: str) -> DataFrame:
    """Rows of one station, as a column predicate (never pasted into SQL text)."""
    return df.where(F.col("place") == F.lit(place))


__all__ = [
    "PREAMBLE_LINES",
    "RAW_COLUMNS",
    "clean_levels",
    "filter_place",
    "lines_after_preamble",
    "parse_gauge_lines",
    "parse_landed_lines",
    "read_downloaded_files",
    "read_gauge_csv",
    "read_landed_gauge_files",
    "skip_preamble",
    "tag_readings",
    "union_stations",
]
