"""Landed data-set archives: unpack, check, route and parse their members.

Archives arrive as a binary-file listing (``path, modification_time, length,
content``), the shape ``spark.read.format("binaryFile")`` gives. Each archive
is unpacked inside a task (``mapInPandas``) and yields one row per member, a
few members per Arrow batch, so a task holds one archive and a bounded
batch of members at a time. A member larger than a row can hold gives several
rows, numbered by ``part``. Everything after that is DataFrame expressions.

A member is *safe* when its path is not absolute and has no ``..``
segment; unsafe members are never published or written anywhere.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from io import BytesIO
from zipfile import ZipFile, ZipInfo

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.dates import date_from_parts

# Top folder of the basin data set inside its archives.
DATASET_ROOT = "basin_dataset_public_v1p2/"
# Subtrees published by default: forcing means, metadata, elevation-band and HRU forcings.
DEFAULT_SUBTREES = ("basin_mean_forcing", "basin_metadata", "elev_bands_forcing", "hru_forcing")
MEMBER_SCHEMA = "archive string, member string, size long, is_dir boolean, part int, content binary"
# Members per Arrow batch coming out of the unpacking task, and the bytes that end a batch early.
MEMBERS_PER_BATCH, BYTES_PER_BATCH = 64, 64 << 20
# Bytes of a member that one row holds; rows and Arrow batches end at 2 GiB.
PART_BYTES = 1 << 30


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Binary listing of the zip archives under ``path``."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").option("recursiveFileLookup", True).load(path)


def _member_parts(zf: ZipFile, info: ZipInfo, part_bytes: int) -> Iterator[tuple[int, bytes]]:
    """Number and bytes of every part of a member, at least one, without ever holding two."""
    if info.is_dir():
        yield 0, b""
        return
    with zf.open(info) as stream:
        part, content = 0, stream.read(part_bytes)
        while content or not part:
            yield part, content
            part, content = part + 1, stream.read(part_bytes)


def _member_batches(rows: Iterable[tuple], members_per_batch: int = MEMBERS_PER_BATCH) -> Iterator[pd.DataFrame]:
    """Member rows as data frames of bounded length and size."""
    names = [field.split()[0] for field in MEMBER_SCHEMA.split(", ")]
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or b"")
        if len(held) >= members_per_batch or size >= BYTES_PER_BATCH:
            yield pd.DataFrame(held, columns=names)
            held, size = [], 0
    if held:
        yield pd.DataFrame(held, columns=names)


def expand_archives(
    archives: DataFrame, members_per_batch: int = MEMBERS_PER_BATCH, contents: bool = True, part_bytes: int = PART_BYTES
) -> DataFrame:
    """One row per member of every zip: ``archive, member, size, is_dir, part, content``.

    ``size`` is the uncompressed length. Archives are spread one per task
    before unpacking. Without ``contents`` only the archives' directories
    are read, nothing is decompressed and ``content`` is NULL. A member of more
    than ``part_bytes`` has a row for each part, from ``part`` 0.
    """

    def unpack(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        def members() -> Iterator[tuple]:
            for batch in batches:
                for archive, blob in zip(batch["path"], batch["content"], strict=True):
                    with ZipFile(BytesIO(blob)) as zf:
                        for info in zf.infolist():
                            for part, content in _member_parts(zf, info, part_bytes) if contents else [(0, None)]:
                                yield archive, info.filename, info.file_size, info.is_dir(), part, content

        return _member_batches(members(), members_per_batch)

    spread = archives.select("path", "content").repartition(F.col("path"))
    return spread.mapInPandas(unpack, MEMBER_SCHEMA)


def is_safe_member(member) -> Column:
    """Not absolute (``/``, ``\\`` or a drive letter) and no ``..`` segment."""
    m = F.col(member) if isinstance(member, str) else member
    absolute = m.startswith("/") | m.startswith("\\") | m.rlike(r"^[A-Za-z]:")
    dotdot = F.array_contains(F.split(m, r"[/\\]"), "..")
    return ~absolute & ~dotdot


def safe_files(members: DataFrame) -> DataFrame:
    """File members (no directory entries) whose paths are safe."""
    return members.where(~F.col("is_dir") & is_safe_member("member"))


def route_members(members: DataFrame, subtrees: Sequence[str] = DEFAULT_SUBTREES, root: str = DATASET_ROOT) -> DataFrame:
    """Safe file members under ``<root><subtree>/`` with their ``subtree``."""
    subtree = F.regexp_extract("member", "^" + root.replace(".", r"\.") + r"([^/]+)/", 1)
    return (
        safe_files(members)
        .withColumn("subtree", subtree)
        .where(F.col("subtree").isin(list(subtrees)))
        .select("archive", "member", "subtree", "size", "part", "content")
    )


def member_folder(member) -> Column:
    """Top-level folder of a member: the segment after the data-set root for
    members under it, else the first segment; a file directly in a folder
    counts under its own name."""
    m = F.col(member) if isinstance(member, str) else member
    under_root = m.startswith(DATASET_ROOT)
    rest = F.when(under_root, F.substring(m, len(DATASET_ROOT) + 1, 1 << 30)).otherwise(m)
    return F.substring_index(rest, "/", 1)


def file_inventory(members: DataFrame) -> DataFrame:
    """``folder, files, bytes`` over every safe file member (a path in two archives counts twice)."""
    return (
        safe_files(members)
        .where("part = 0")
        .groupBy(member_folder("member").alias("folder"))
        .agg(F.count(F.lit(1)).alias("files"), F.sum("size").cast("long").alias("bytes"))
    )


def find_files(members: DataFrame, pattern: str, n: int = 10) -> DataFrame:
    """The ``n`` smallest distinct safe member paths that contain ``pattern`` (case-sensitive).

    A top-``n``: Spark keeps ``n`` rows per task and merges them, never
    sorting every path.
    """
    return (
        safe_files(members)
        .where(F.instr("member", pattern) > 0)
        .select(F.col("member").alias("path"))
        .distinct()
        .orderBy("path")
        .limit(n)
    )


def _text_lines() -> Column:
    """The lines of a member's text, which must lie in one row."""
    parted = F.raise_error(F.concat(F.col("member"), F.lit(" is too large to be parsed as text")))
    whole = F.when(F.octet_length("content") >= F.col("size"), F.col("content")).otherwise(parted.cast("binary"))
    return F.split(F.regexp_replace(F.decode(whole, "UTF-8"), "\r", ""), "\n")


FORCING_FILE = r"^" + DATASET_ROOT.replace(".", r"\.") + r"basin_mean_forcing/([^/]+)/[^/]+/(([^/_]+)_[^/]*_forcing_leap\.txt)$"
FORCING_VALUES = ("dayl", "prcp", "srad", "swe", "tmax", "tmin", "vp")


def read_archive_forcings(members: DataFrame) -> DataFrame:
    """Daily weather rows parsed from the forcing files inside archives.

    Line 1 is latitude, 2 elevation, 3 area in square metres, 4 a header;
    every later line holds ``Year Mnth Day Hr dayl prcp srad swe tmax tmin
    vp``. Basin is the file name before its first ``_`` (text, leading zeros
    kept); product is the folder. Identical rows from a file found in
    several archives count once.
    """
    files = safe_files(members).where(F.col("member").rlike(FORCING_FILE)).select(
        F.regexp_extract("member", FORCING_FILE, 1).alias("product"),
        F.regexp_extract("member", FORCING_FILE, 3).alias("basin"),
        _text_lines().alias("lines"),
    )
    files = files.withColumn("area_m2", F.trim(F.get("lines", 2)).try_cast("double"))
    lines = files.select("basin", "product", "area_m2", F.posexplode("lines").alias("i", "line")).where(
        (F.col("i") >= 4) & (F.trim("line") != "")
    )
    f = F.split(F.trim("line"), r"\s+")
    parsed = lines.select(
        "basin",
        "product",
        date_from_parts(F.get(f, 0).try_cast("int"), F.get(f, 1).try_cast("int"), F.get(f, 2).try_cast("int")).alias("date"),
        *[F.get(f, 4 + k).try_cast("double").alias(v) for k, v in enumerate(FORCING_VALUES)],
        "area_m2",
    )
    return parsed.where(F.col("date").isNotNull()).distinct()


GAUGE_INFO_FILE = r"^" + DATASET_ROOT.replace(".", r"\.") + r"basin_metadata/gauge_information\.txt$"
STREAMFLOW_FILE = r"^" + DATASET_ROOT.replace(".", r"\.") + r"usgs_streamflow/[^/]+/([^/_]+)_streamflow_qc\.txt$"


def _member_lines(members: DataFrame, pattern: str) -> DataFrame:
    """``member, i, line`` of the safe members whose path matches ``pattern`` (0-based ``i``)."""
    files = safe_files(members).where(F.col("member").rlike(pattern)).select("member", _text_lines().alias("lines"))
    return files.select("member", F.posexplode("lines").alias("i", "line")).where(F.trim("line") != "")


def read_archive_gauge_information(members: DataFrame) -> DataFrame:
    """``basin, huc, gauge_name, area_m2`` from the archives' gauge metadata (``;``-separated, one header line)."""
    lines = _member_lines(members, GAUGE_INFO_FILE).where(F.col("i") >= 1)
    f = F.split("line", ";")
    return lines.select(
        F.trim(F.get(f, 0)).alias("basin"),
        F.trim(F.get(f, 1)).alias("huc"),
        F.get(f, 2).alias("gauge_name"),
        F.trim(F.get(f, 3)).try_cast("double").alias("area_m2"),
    ).distinct()


def read_archive_streamflow(members: DataFrame, areas: DataFrame | None = None) -> DataFrame:
    """Observed discharge from the archives' streamflow files: ``basin, date, qobs, flag``.

    Each line holds ``basin year month day flow_cfs flag``; -999 marks a
    missing day. Flows become mm/day with the basin's area (from ``areas``,
    else the archives' gauge metadata). A day found in several archives
    counts once.
    """
    from gaugeflow.functions.hydro import cfs_to_mm_per_day

    f = F.split(F.trim("line"), r"\s+")
    rows = _member_lines(members, STREAMFLOW_FILE).select(
        F.regexp_extract("member", STREAMFLOW_FILE, 1).alias("basin"),
        date_from_parts(F.get(f, 1).try_cast("int"), F.get(f, 2).try_cast("int"), F.get(f, 3).try_cast("int")).alias("date"),
        F.get(f, 4).try_cast("double").alias("flow_cfs"),
        F.get(f, 5).alias("flag"),
    )
    daily = rows.where(F.col("date").isNotNull()).groupBy("basin", "date").agg(
        F.first("flow_cfs").alias("flow_cfs"), F.first("flag").alias("flag")
    )
    area = (areas if areas is not None else read_archive_gauge_information(members)).groupBy("basin").agg(
        F.max("area_m2").alias("area_m2")
    )
    return daily.join(area, "basin", "left").select(
        "basin", "date", cfs_to_mm_per_day("flow_cfs", "area_m2").alias("qobs"), "flag"
    )


def expand_archive_files(spark: SparkSession, path: str, partitions: int | None = None, part_bytes: int = PART_BYTES) -> DataFrame:
    """Members of the zip archives stored under ``path``, read in parallel by member.

    For archives too large to hold in one task. A first pass lists each
    archive's central directory (only ``path`` is read from the listing, so
    no archive bytes travel); the member rows are then spread over tasks,
    and each task opens the archives it needs through ``pyarrow.fs`` and
    seeks to its own members. Memory per task is bounded by ``part_bytes``,
    whatever the size of archives and members. Output as ``expand_archives``.
    """
    listing = read_archives(spark, path).select("path")

    def list_members(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        from pyarrow import fs as pafs

        for batch in batches:
            rows = []
            for archive in batch["path"]:
                filesystem, inner = pafs.FileSystem.from_uri(archive.replace("s3a://", "s3://", 1))
                with filesystem.open_input_file(inner) as handle, ZipFile(handle) as zf:
                    for i, info in enumerate(zf.infolist()):
                        rows.append((archive, info.filename, int(info.file_size), info.is_dir(), i))
            yield pd.DataFrame(rows, columns=["archive", "member", "size", "is_dir", "idx"])

    def read_members(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        from pyarrow import fs as pafs

        opened: dict = {}

        def members() -> Iterator[tuple]:
            for batch in batches:
                for archive, member, size, is_dir, idx in batch.itertuples(index=False, name=None):
                    if archive not in opened:
                        filesystem, inner = pafs.FileSystem.from_uri(archive.replace("s3a://", "s3://", 1))
                        handle = filesystem.open_input_file(inner)
                        opened[archive] = (handle, ZipFile(handle))
                    zf = opened[archive][1]
                    for part, content in _member_parts(zf, zf.infolist()[idx], part_bytes):
                        yield archive, member, size, is_dir, part, content

        try:
            yield from _member_batches(members())
        finally:
            for handle, zf in opened.values():
                zf.close()
                handle.close()

    directory = listing.repartition(F.col("path")).mapInPandas(
        list_members, "archive string, member string, size long, is_dir boolean, idx int"
    )
    n = int(partitions or spark.sparkContext.defaultParallelism)
    spread = directory.repartition(n, "archive", "member")
    return spread.mapInPandas(read_members, MEMBER_SCHEMA)
