"""Catalog tables: create a schema, replace, append and scan tables.

Tables are Parquet tables in a schema of the session catalog. A new version of
a table is written to a folder of its own under the shared root and registered
under a draft name, partitions included, before it takes the table's name. The
old version steps aside under a second name until then, and whoever looks for
the table after a stop between the two steps puts it back. So a stop at any
point leaves the rows of one whole version, nothing stands in the way of the
next run, and two sessions that share a warehouse never write to one folder.

Files of earlier versions stay for readers that still use them;
``remove_old_versions`` frees their storage.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.workspace import cut_lineage, ensure_schema, shared_root

#: Folders of table versions written by this process, and since when each one is of no use but to open readers.
_written: dict[str, float] = {}
#: The version that this process wrote last, by the folder of a table's versions.
_current: dict[str, str] = {}


def qualified(schema: str, name: str) -> str:
    return f"{schema}.{name}"


def _clustered_for_write(df: DataFrame, partition_by: Sequence[str], cluster_by: Sequence[str]) -> DataFrame:
    """Sort each task's rows by the partition keys, then ``cluster_by``, before a write.

    No shuffle: every job here writes the output of an aggregation, a
    window or a scan whose partitions are already balanced (a hot key is
    already split by day or bucket), so each task writes into few partition
    folders; the local sort keeps one open file per task and yields files
    ordered for range pruning.
    """
    keys = list(partition_by) + [c for c in cluster_by if c not in partition_by]
    return df.sortWithinPartitions(*[F.col(k) for k in keys]) if keys else df


def replace_table(
    df: DataFrame,
    schema: str,
    name: str,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    root: str | None = None,
) -> str:
    """Replace table ``schema.name`` with ``df``; create the schema if missing."""
    spark = df.sparkSession
    ensure_schema(spark, schema, root)
    writer_df = _clustered_for_write(df, partition_by, cluster_by)
    writer = writer_df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    table = qualified(schema, name)
    folder = f"{versions_folder(spark, schema, name, root)}/{uuid.uuid4().hex}"
    _written[folder] = time.time()
    writer.save(folder)
    draft, aside = f"{table}__draft_{folder[-12:]}", f"{table}__previous"
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in writer_df.schema.fields)
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {draft} ({fields}) USING parquet{parts} LOCATION '{folder}'")
    if partition_by:
        spark.catalog.recoverPartitions(draft)
    # Only names move and go here: the rows lie in folders of their own.
    if table_exists(spark, schema, name):
        spark.sql(f"DROP TABLE IF EXISTS {aside}")
        spark.sql(f"ALTER TABLE {table} RENAME TO {aside}")
    spark.sql(f"ALTER TABLE {draft} RENAME TO {table}")
    spark.sql(f"DROP TABLE IF EXISTS {aside}")
    replaced = _current.get(folder[:-32])
    if replaced in _written:
        _written[replaced] = time.time()
    _current[folder[:-32]] = folder
    return table


def versions_folder(spark: SparkSession, schema: str, name: str, root: str | None = None) -> str:
    """The folder that holds one folder for each version of a table."""
    return f"{shared_root(spark, root)}/tables/{schema}/{name}"


def _old_versions(spark: SparkSession, schema: str, name: str, root: str | None):
    """The file system of a table's versions, and the folder of every version but the current one."""
    path = spark._jvm.org.apache.hadoop.fs.Path(versions_folder(spark, schema, name, root))
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    current = ""
    if table_exists(spark, schema, name):
        details = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(schema, name)}").where("col_name = 'Location'").collect()
        current = details[0]["data_type"].rstrip("/").rsplit("/", 1)[-1]
    found = files.listStatus(path) if files.exists(path) else []
    return files, [f.getPath() for f in found if f.isDirectory() and f.getPath().getName() != current]


def remove_old_versions(spark: SparkSession, schema: str, name: str, min_age_s: float = 7 * 86400, root: str | None = None) -> int:
    """Delete the files of replaced and unfinished versions of a table; returns how many versions went.

    A version goes once ``min_age_s`` seconds have passed since it was
    replaced, or since its write began if it was never finished, so the age
    must exceed the longest read and the longest write. Only versions that
    this process wrote are deleted: what another one left may still be in its
    use, and ``old_version_files`` tells how much that is.
    """
    files, old = _old_versions(spark, schema, name, root)
    removed, base = 0, versions_folder(spark, schema, name, root)
    for path in old:
        folder = f"{base}/{path.getName()}"
        if folder in _written and time.time() - _written[folder] >= min_age_s:
            spark.sql(f"DROP TABLE IF EXISTS {qualified(schema, name)}__draft_{folder[-12:]}")
            files.delete(path, True)
            del _written[folder]
            removed += 1
    return removed


def old_version_files(spark: SparkSession, schema: str, name: str, root: str | None = None) -> int:
    """Number of data files that replaced and unfinished versions of a table still hold."""
    files, old = _old_versions(spark, schema, name, root)
    count = 0
    for path in old:
        listed = files.listFiles(path, True)
        while listed.hasNext():
            count += listed.next().getPath().getName().startswith("part-")
    return count


def append_table(df: DataFrame, schema: str, name: str, root: str | None = None) -> str:
    """Append ``df`` to ``schema.name``, creating it on first use; duplicates are kept.

    Columns are matched by name, and rows go to the table's own partitions.
    """
    if not table_exists(df.sparkSession, schema, name):
        return replace_table(df, schema, name, root=root)
    table = qualified(schema, name)
    df.select(*df.sparkSession.table(table).columns).write.insertInto(table)
    return table


def scan_table(spark: SparkSession, schema: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a named table; ``columns`` gives the order (partition columns come last on disk)."""
    table_exists(spark, schema, name)
    df = spark.table(qualified(schema, name))
    return df.select(*columns) if columns else df


def list_tables(spark: SparkSession, schema: str) -> DataFrame:
    """Tables and views of a schema, as ``SHOW TABLES`` lists them."""
    return spark.sql(f"SHOW TABLES IN {schema}")


def table_exists(spark: SparkSession, schema: str, name: str) -> bool:
    """Whether the table is there; one that a stopped replacement left aside is put back first."""
    table = qualified(schema, name)
    if spark.catalog.tableExists(table):
        return True
    if not spark.catalog.tableExists(f"{table}__previous"):
        return False
    spark.sql(f"ALTER TABLE {table}__previous RENAME TO {table}")
    return True


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<data_dir>/<name>.parquet`` as delivered."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def overwrite_partitions(df: DataFrame, schema: str, name: str, partition_by: Sequence[str], cluster_by: Sequence[str] = ()) -> str:
    """Replace only the partitions of ``schema.name`` that ``df`` holds rows for.

    Other partitions stay as they are, byte for byte. The table must exist
    with ``partition_by`` as its partition columns; ``df``'s columns are put
    in the table's order.
    """
    spark = df.sparkSession
    table = qualified(schema, name)
    order = spark.table(table).columns
    staged = _clustered_for_write(df.select(*order), partition_by, cluster_by)
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        staged.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, previous)
    return table


class FeatureKeyError(ValueError):
    """A feature table's primary key and time key repeat."""


def store_feature_table(
    df: DataFrame, schema: str, name: str, keys: Sequence[str], time_key: str, root: str | None = None
) -> DataFrame:
    """Store ``df`` as a feature table keyed by ``keys`` and ``time_key``.

    Returns the keys that occur more than once with their counts. When
    there are none, the table is written and records its primary and time
    keys as table properties; otherwise nothing is written.
    """
    key_cols = [*keys, time_key]
    repeats = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    if repeats.limit(1).count() == 0:
        replace_table(df, schema, name, root=root)
        spark = df.sparkSession
        spark.sql(
            f"ALTER TABLE {qualified(schema, name)} SET TBLPROPERTIES "
            f"('primary_key' = '{','.join(keys)}', 'time_key' = '{time_key}')"
        )
    return repeats


def feature_keys(spark: SparkSession, schema: str, name: str) -> tuple[list[str], str]:
    """Primary keys and time key that a feature table was stored with."""
    table_exists(spark, schema, name)
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {qualified(schema, name)}").collect()}
    if "primary_key" not in properties:
        raise FeatureKeyError(f"{qualified(schema, name)} is no feature table")
    return properties["primary_key"].split(","), properties["time_key"]


def require_unique_keys(repeats: DataFrame) -> None:
    """Fail a job whose feature table was refused because a key repeats."""
    first = repeats.limit(1).collect()
    if first:
        raise FeatureKeyError(f"feature key repeats, e.g. {first[0].asDict()}")


def empty_partitions(spark: SparkSession, schema: str, name: str, column: str, values: Sequence[str]) -> None:
    """Replace the given partitions of a table with nothing (their rows are gone).

    Uses a static-partition ``INSERT OVERWRITE`` of an empty query; the
    partition values are literals with quotes escaped.
    """
    if not values:
        return
    table = qualified(schema, name)
    fields = [f for f in spark.table(table).schema.fields if f.name != column]
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
    for v in values:
        literal = str(v).replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({column} = '{literal}') SELECT {nothing} WHERE false")


def merge_by_key(
    batch: DataFrame, schema: str, name: str, keys: Sequence[str], partition_by: str, root: str | None = None
) -> str:
    """Merge ``batch`` into ``schema.name``: a delivered row replaces the stored
    row of its key or is inserted; repeats of a key within the batch store once.

    Only the partitions the batch touches are rewritten. The merged rows of
    those partitions are first checkpointed (a lineage cut, so the table is
    never read and written by the same job), then swapped in with a dynamic
    partition overwrite; replaying a batch after a stop anywhere gives the
    same table.
    """
    spark = batch.sparkSession
    ensure_schema(spark, schema, root)
    fresh = batch.dropDuplicates(list(keys))
    if not table_exists(spark, schema, name):
        replace_table(fresh.limit(0), schema, name, partition_by=[partition_by], root=root)
    stored = spark.table(qualified(schema, name))
    columns = stored.columns
    # The partitions a batch touches are few; as literals they prune the scan statically.
    touched = [r[0] for r in fresh.select(partition_by).distinct().collect()]
    kept = stored.where(F.col(partition_by).isin(touched)).join(fresh.select(*keys), list(keys), "left_anti")
    merged = cut_lineage(kept.select(*columns).unionByName(fresh.select(*columns)))
    overwrite_partitions(merged, schema, name, [partition_by], cluster_by=list(keys))
    return qualified(schema, name)


def merge_side_by_side(
    batches: Sequence[DataFrame], schema: str, name: str, keys: Sequence[str], partition_by: str, at_once: int = 8
) -> str:
    """Merge each batch by key (``merge_by_key``), several at a time.

    No two batches may hold rows of one partition: each merge rewrites only
    the partitions of its own batch, so the order does not matter then. The
    first merge goes alone, as it may create the table.
    """
    if batches:
        spark = batches[0].sparkSession
        key = "spark.sql.sources.partitionOverwriteMode"
        previous = spark.conf.get(key)
        # Set for as long as merges run: one that ends must not change the mode under another.
        spark.conf.set(key, "dynamic")
        try:
            merge_by_key(batches[0], schema, name, keys, partition_by)
            with ThreadPool(at_once) as pool:
                pool.map(lambda batch: merge_by_key(batch, schema, name, keys, partition_by), batches[1:], chunksize=1)
        finally:
            spark.conf.set(key, previous)
    return qualified(schema, name)
