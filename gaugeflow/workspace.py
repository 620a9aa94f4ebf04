"""Where jobs keep the tables and files they write.

Jobs never pick a machine-local folder:

* tables are managed tables of the session catalog, stored under the
  warehouse (``spark.sql.warehouse.dir``), shared storage on a cluster;
* other files a job keeps -- stored models and scalers, landed files,
  streaming checkpoints -- go under a root the caller passes, or else a
  ``gaugeflow`` folder in the warehouse;
* lineage cuts use the session's ``spark.checkpoint.dir``, the shared folder
  a cluster names for them.

A job restarted on another machine therefore finds everything it wrote.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession, root: str | None = None) -> str:
    """Return ``root``, else the ``gaugeflow`` folder of the session's warehouse."""
    if root:
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/gaugeflow"


def ensure_schema(spark: SparkSession, schema: str, root: str | None = None) -> str:
    """Create ``schema`` in the session catalog if missing; return its name.

    Without ``root`` the schema lives in the warehouse like any other; with
    it, the schema's managed tables are placed under ``root``.
    """
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", schema):
        raise ValueError(f"invalid schema name: {schema!r}")
    if not spark.catalog.databaseExists(schema):
        location = f" LOCATION '{root.rstrip('/')}/catalog/{schema}.db'" if root else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}{location}")
    return schema


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``); when the
    session names none, a ``checkpoints`` folder beside the warehouse's
    tables, which is shared storage too."""
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return (configured or shared_root(spark) + "/checkpoints").rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and return it.

    Used where a plan must stop depending on its sources -- a merge that
    rewrites the table it read, a micro-batch whose state it replaces. The
    data lands on shared storage, so a lost executor does not lose it.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_folder(spark))
    return df.checkpoint(eager=True)
