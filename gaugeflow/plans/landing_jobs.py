"""Landing jobs: fetch station files and data-set archives, publish what landed.

Functions named after a published result take ``(spark, data_dir)`` where
``data_dir`` holds the delivered ``archives`` listing (the binary-file
listing of landed zip archives) and return that result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.text import landing_path
from gaugeflow.sources import archives as arch
from gaugeflow.sources.landing import fetch_changed, fetch_manifest, fetch_urls
from gaugeflow.sources.tables import read_source, replace_table, scan_table, table_exists
from gaugeflow.workspace import cut_lineage

LANDING_SCHEMA = "landing"
FETCHED_TABLE = "fetched_gauge_files"


def archive_members(spark: SparkSession, data_dir: str, contents: bool = True) -> DataFrame:
    """Every member of every delivered archive, with or without its contents."""
    return arch.expand_archives(read_source(spark, data_dir, "archives"), contents=contents)


def publish_archives(
    archives: DataFrame,
    subtrees: Sequence[str] = arch.DEFAULT_SUBTREES,
    schema: str = LANDING_SCHEMA,
    root: str | None = None,
) -> DataFrame:
    """Unpack archives (a binary listing) and store the safe members of ``subtrees`` by subtree."""
    return publish_members(arch.expand_archives(archives), subtrees, schema, root)


def publish_members(
    members: DataFrame,
    subtrees: Sequence[str] = arch.DEFAULT_SUBTREES,
    schema: str = LANDING_SCHEMA,
    root: str | None = None,
) -> DataFrame:
    """Store the safe members of ``subtrees`` partitioned by subtree; unsafe ones are never written.

    A member too large for one row has several, numbered by ``part``.
    """
    routed = arch.route_members(members, subtrees)
    replace_table(routed, schema, "archive_members", partition_by=["subtree"], cluster_by=["member"], root=root)
    return scan_table(spark_of(members), schema, "archive_members", ["archive", "member", "subtree", "size", "part", "content"])


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


def land_archives_from_urls(
    spark: SparkSession,
    urls: DataFrame,
    landing_root: str,
    subtrees: Sequence[str] = arch.DEFAULT_SUBTREES,
    schema: str = LANDING_SCHEMA,
) -> DataFrame:
    """Fetch archives given by ``url`` into the landing zone, then publish their members.

    Landed archives are read member by member from their files, so an
    archive larger than a task's memory is spread over many tasks.
    """
    fetched = fetch_urls(urls, landing_root)
    failed = fetched.where("status <> 'landed'").limit(1).collect()
    if failed:
        raise RuntimeError(f"archive fetch failed: {failed[0]['url']}: {failed[0]['error']}")
    return publish_members(arch.expand_archive_files(spark, landing_root), subtrees, schema)


def published_members(spark: SparkSession, data_dir: str, schema: str = LANDING_SCHEMA, root: str | None = None) -> DataFrame:
    """Members of the four default subtrees of every delivered archive, stored by subtree."""
    return publish_archives(read_source(spark, data_dir, "archives"), arch.DEFAULT_SUBTREES, schema, root).drop("part")


def landed_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and bytes landed from the archives, per top-level folder."""
    return arch.file_inventory(archive_members(spark, data_dir, contents=False))


def forcing_files(spark: SparkSession, data_dir: str, product: str = "daymet") -> DataFrame:
    """The first ten landed paths, in path order, that mention a forcing product."""
    return arch.find_files(archive_members(spark, data_dir, contents=False), product, 10)


def archive_forcings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather parsed from the forcing files inside the archives."""
    return arch.read_archive_forcings(archive_members(spark, data_dir))


def land_gauge_files(
    manifest: DataFrame, landing_root: str, report_root: str | None = None, schema: str = LANDING_SCHEMA, root: str | None = None
) -> DataFrame:
    """Fetch every station file of the manifest into the landing zone; one status row per site.

    The report is stored as ``gauge_fetch_report`` and read back, so that
    looking at it does not fetch anything again.
    """
    replace_table(fetch_manifest(manifest, landing_root, report_root), schema, "gauge_fetch_report", root=root)
    return scan_table(manifest.sparkSession, schema, "gauge_fetch_report")


def refetch_changed_gauges(
    manifest: DataFrame, landing_root: str, report_root: str | None = None, schema: str = LANDING_SCHEMA, root: str | None = None
) -> DataFrame:
    """Fetch the station files whose source changed since they were last landed.

    What was landed is remembered in table ``fetched_gauge_files``, stored
    after the fetch: a job stopped before that looks at the same files again.
    Returns ``site_id, place, landing_path, status, lines`` for every site.
    """
    spark = manifest.sparkSession
    paths = [landing_path(r, "place", "url") for r in (report_root or landing_root, landing_root)]
    sites = manifest.select("site_id", "place", "url", paths[0].alias("landing_path"), paths[1].alias("target_path"))
    asked = sites.select("url", "target_path").distinct()  # sites may share a file
    if table_exists(spark, schema, FETCHED_TABLE):
        known = scan_table(spark, schema, FETCHED_TABLE).drop("status")
        found = cut_lineage(fetch_changed(asked.join(known, ["url", "target_path"], "left")))
        ledger = found.unionByName(known.join(asked, ["url", "target_path"], "left_anti"), allowMissingColumns=True)
    else:
        unknown = [F.lit(None).cast(t).alias(c) for c, t in (("mark", "string"), ("digest", "string"), ("lines", "int"))]
        found = ledger = cut_lineage(fetch_changed(asked.select("url", "target_path", *unknown)))
    replace_table(ledger, schema, FETCHED_TABLE, root=root)
    lines = F.when(F.col("status") != "failed", F.col("lines")).alias("lines")
    return sites.join(found, ["url", "target_path"]).select("site_id", "place", "landing_path", "status", lines)


def archive_streamflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed discharge in mm/day parsed from the streamflow files inside the archives."""
    return arch.read_archive_streamflow(archive_members(spark, data_dir))
