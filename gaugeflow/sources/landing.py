"""Fetch source files into a landing zone, inside Spark tasks.

Each manifest row is fetched by a task (``mapInPandas`` over a manifest
spread across tasks), so downloads run in parallel and a failure only marks
its own row. Files are written through ``pyarrow.fs`` so the landing root
may be any file system Arrow can open (local, HDFS, S3, GCS); each file is
written under a temporary name and then moved into place, so a retried
task never leaves half a file behind.
"""

from __future__ import annotations

import hashlib
import os
import shutil
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.text import landing_path, place_slug

FETCH_SCHEMA = "site_id long, place string, slug string, landing_path string, status string, lines int, error string"
_CHUNK = 1 << 20


class Landed(NamedTuple):
    """What was landed from a source: its mark there, a digest of its contents, and the lines kept."""

    mark: str | None = None
    digest: str | None = None
    lines: int | None = None


def opened_folder(target: str):
    """The file system of a path or URI, and the path there."""
    target = target if target.startswith("file://") else target.removeprefix("file:")
    return pafs.FileSystem.from_uri(target.replace("s3a://", "s3://", 1) if "://" in target else os.path.abspath(target))


def _open_source(url: str, wait: float, mark: str | None):
    """A stream of the source's bytes and its mark; no stream if it still has the given mark."""
    if url.startswith("file:"):
        # A query has no meaning for a local file: open the path alone.
        local = urllib.request.url2pathname(urllib.parse.urlparse(url).path)
        state = os.stat(local)
        now = f"{state.st_mtime_ns} {state.st_size}"
        return (None if now == mark else open(local, "rb")), now
    tag, _, changed = (mark or "").partition("\n")
    asked = {k: v for k, v in (("If-None-Match", tag), ("If-Modified-Since", changed)) if v}
    try:
        stream = urllib.request.urlopen(urllib.request.Request(url, headers=asked), timeout=wait)
    except urllib.error.HTTPError as answer:
        if answer.code == 304 and asked:
            return None, mark
        raise
    now = f"{stream.headers.get('ETag') or ''}\n{stream.headers.get('Last-Modified') or ''}"
    return stream, now if now != "\n" else None


def land_file(url: str, target: str, skip: int, wait: float, before: Landed | None = None) -> Landed:
    """Copy a source to ``target`` without its first ``skip`` lines, a piece at a time.

    If the target still exists and the source is what ``before`` says, by its
    mark or its contents, the target stays as it is.
    """
    filesystem, path = opened_folder(target)
    if before is None or before.digest is None or filesystem.get_file_info(path).type != pafs.FileType.File:
        before = Landed()
    stream, mark = _open_source(url, wait, before.mark)
    if stream is None:
        return before
    folder = path.rsplit("/", 1)[0]
    filesystem.create_dir(folder, recursive=True)
    temp = f"{folder}/.{uuid.uuid4().hex}.part"
    digest, lines, left, end = hashlib.sha256(), 0, skip, b"\n"
    try:
        with stream, filesystem.open_output_stream(temp) as out:
            while piece := stream.read(_CHUNK):
                digest.update(piece)
                while left and piece:
                    _, found, piece = piece.partition(b"\n")
                    left -= len(found)
                if piece:
                    out.write(piece)
                    lines, end = lines + piece.count(b"\n"), piece[-1:]
        now = Landed(mark, digest.hexdigest(), lines + (end != b"\n"))
        if now.digest != before.digest:
            filesystem.move(temp, path)
        return now
    finally:
        if filesystem.get_file_info(temp).type == pafs.FileType.File:
            filesystem.delete_file(temp)


def fetch_manifest(
    manifest: DataFrame,
    landing_root: str,
    report_root: str | None = None,
    drop_lines: int = 4,
    timeout_s: float = 60.0,
) -> DataFrame:
    """Fetch every URL of ``site_id, place, url`` and land it without its first lines.

    The file lands at ``<landing_root>/<slug>/<stem>.csv``; ``landing_path``
    reports the same location under ``report_root`` (default the landing
    root). ``status`` is ``landed`` or ``failed`` (with ``error``); ``lines``
    counts the lines written. Stations whose slugs are equal share a folder.
    """
    report = report_root if report_root is not None else landing_root
    rows = manifest.select(
        F.col("site_id").cast("long"),
        "place",
        "url",
        place_slug("place").alias("slug"),
        landing_path(report, "place", "url").alias("landing_path"),
        landing_path(landing_root, "place", "url").alias("target_path"),
    )
    skip, wait = int(drop_lines), float(timeout_s)

    def fetch(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for batch in batches:
            out = []
            for rec in batch.itertuples(index=False):
                status, n_lines, error = "landed", None, None
                try:
                    n_lines = land_file(rec.url, rec.target_path, skip, wait).lines
                except Exception as exc:  # one bad URL must not stop the others
                    status, error = "failed", f"{type(exc).__name__}: {exc}"
                out.append((rec.site_id, rec.place, rec.slug, rec.landing_path, status, n_lines, error))
            yield pd.DataFrame(out, columns=["site_id", "place", "slug", "landing_path", "status", "lines", "error"]).astype(
                {"lines": "Int32"}
            )

    return rows.repartition(F.col("url")).mapInPandas(fetch, FETCH_SCHEMA)


def fetch_changed(files: DataFrame, drop_lines: int = 4, timeout_s: float = 60.0) -> DataFrame:
    """Land the files of ``url, target_path`` whose source differs from what was landed before.

    ``mark, digest, lines`` say what that was, as an earlier call returned
    them; all NULL for a new file. A source that still has its mark (entity
    tag, or time and size) is not downloaded, and one with equal contents is
    not written. Returns ``url, target_path, status, mark, digest, lines``;
    status is ``fetched``, ``unchanged`` or ``failed``, which keeps the earlier
    values and the file landed earlier.
    """
    skip, wait = int(drop_lines), float(timeout_s)
    columns = ["url", "target_path", "status", "mark", "digest", "lines"]

    def fetch(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for batch in batches:
            out = []
            for rec in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                before = Landed(rec.mark, rec.digest, None if rec.lines is None else int(rec.lines))
                try:
                    now = land_file(rec.url, rec.target_path, skip, wait, before)
                    status = "unchanged" if now.digest == before.digest else "fetched"
                except Exception:  # one bad URL must not stop the others
                    status, now = "failed", before
                out.append((rec.url, rec.target_path, status, *now))
            yield pd.DataFrame(out, columns=columns).astype({"lines": "Int32"})

    rows = files.select("url", "target_path", "mark", "digest", "lines").repartition(F.col("url"))
    return rows.mapInPandas(fetch, "url string, target_path string, status string, mark string, digest string, lines int")


def fetch_urls(urls: DataFrame, landing_root: str, timeout_s: float = 600.0) -> DataFrame:
    """Fetch each ``url`` byte for byte to ``<landing_root>/<last URL segment>``.

    Returns ``url, path, status, bytes, error``; a failed fetch marks its
    row and leaves the others going. Used to land data-set archives.
    """
    rows = urls.select(
        "url", F.concat(F.lit(landing_root.rstrip("/") + "/"), F.substring_index("url", "/", -1)).alias("path")
    )
    wait = float(timeout_s)

    def fetch(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for batch in batches:
            out = []
            for url, target in zip(batch["url"], batch["path"], strict=True):
                status, size, error = "landed", None, None
                try:
                    filesystem, path = opened_folder(target)
                    folder = path.rsplit("/", 1)[0]
                    filesystem.create_dir(folder, recursive=True)
                    temp = f"{folder}/.{uuid.uuid4().hex}.part"
                    with urllib.request.urlopen(url, timeout=wait) as resp, filesystem.open_output_stream(temp) as handle:
                        shutil.copyfileobj(resp, handle, _CHUNK)
                    filesystem.move(temp, path)
                    size = filesystem.get_file_info(path).size
                except Exception as exc:  # one bad URL must not stop the others
                    status, error = "failed", f"{type(exc).__name__}: {exc}"
                out.append((url, target, status, size, error))
            yield pd.DataFrame(out, columns=["url", "path", "status", "bytes", "error"]).astype({"bytes": "Int64"})

    return rows.repartition(F.col("url")).mapInPandas(fetch, "url string, path string, status string, bytes long, error string")


def landing_inventory(spark: SparkSession, root: str) -> DataFrame:
    """``place, files, bytes`` of every station folder directly under ``root`` that holds a file.

    Taken from the file listing alone: every file counts, at any depth, empty
    and hidden ones included. The folders are listed in tasks, side by side.
    """

    def count(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        filesystem, base = opened_folder(root)
        for batch in batches:
            rows = []
            for place in batch["place"]:
                found = filesystem.get_file_info(pafs.FileSelector(f"{base}/{place}", recursive=True))
                sizes = [f.size for f in found if f.type == pafs.FileType.File]
                if sizes:
                    rows.append((place, len(sizes), sum(sizes)))
            yield pd.DataFrame(rows, columns=["place", "files", "bytes"])

    filesystem, base = opened_folder(root)
    folders = [(f.base_name,) for f in filesystem.get_file_info(pafs.FileSelector(base)) if f.type == pafs.FileType.Directory]
    return spark.createDataFrame(folders, "place string").mapInPandas(count, "place string, files long, bytes long")
