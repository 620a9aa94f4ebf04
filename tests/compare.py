"""Compare a Spark result with an independent DuckDB statement as bags of rows."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_rows(data_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` with every ``<name>.parquet`` of ``data_dir`` as a view ``name``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return ("1nan",)
        return ("2num", round(float(v), 6))
    if isinstance(v, (np.integer,)):
        return ("2num", float(v))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("2num", float(v))
    if isinstance(v, (list, tuple, np.ndarray)):
        return ("3list", tuple(_norm(x) for x in v))
    if v is pd.NaT:
        return ("0null",)
    if isinstance(v, pd.Timestamp):
        return ("4txt", str(v.date()) if v == v.normalize() else str(v))
    return ("4txt", str(v))


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, (list, np.ndarray)) and pd.isna(v) and not isinstance(v, float)) else v) for v in rec))
    return sorted(out, key=repr)


def _close(a, b, tol) -> bool:
    if a == b:
        return True
    if a[0] == "2num" and b[0] == "2num":
        return math.isclose(a[1], b[1], rel_tol=tol, abs_tol=tol)
    if a[0] == "3list" and b[0] == "3list" and len(a[1]) == len(b[1]):
        return all(_close(x, y, tol) for x, y in zip(a[1], b[1], strict=True))
    return False


def assert_same_rows(spark_df, expected: pd.DataFrame, tol: float = 1e-6) -> None:
    """Bag equality of a Spark DataFrame and a pandas frame, floats within ``tol``."""
    columns = list(spark_df.columns)
    got = spark_df.toPandas()
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    g, e = rows_of(got, columns), rows_of(expected, columns)
    assert len(g) == len(e), f"row counts differ: spark {len(g)} vs reference {len(e)}"
    bad = [(x, y) for x, y in zip(g, e, strict=True) if not all(_close(p, q, tol) for p, q in zip(x, y, strict=True))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
