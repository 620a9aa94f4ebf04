"""Property checks: lag tables against a brute-force reading, independence
from row order and partitioning, and the shape of the physical plans."""

from __future__ import annotations

import datetime as dt
import io
import itertools
import contextlib
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gaugeflow.operators.lags import lag_features
from gaugeflow.operators.samples import valid_samples
from gaugeflow.sources.basins import merge_forcings

START = dt.date(2020, 2, 20)


def _brute_lags(rows):
    """Every choice of one reading per day for each complete fortnight, directly."""
    by_day = {}
    for place, day, level in rows:
        by_day.setdefault((place, day), []).append(level)
    out = []
    for (place, day), _ in by_day.items():
        lists = [by_day.get((place, day - k)) for k in range(15)]
        if all(lists):
            out.extend((place, day, *combo) for combo in itertools.product(*lists))
    return Counter(out)


readings = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 40), st.integers(0, 3).map(float)), max_size=120
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(rows=readings, bucket=st.sampled_from([16, 20, 366]))
def test_lag_features_equal_brute_force(spark, rows, bucket):
    df = spark.createDataFrame(
        [(p, START + dt.timedelta(days=d), v) for p, d, v in rows], "place string, date date, water_level float"
    )
    got = Counter(
        (r["place"], (r["date"] - START).days, *[r[c] for c in ["water_level"] + [f"water_level_{k}" for k in range(1, 15)]])
        for r in lag_features(df, bucket_days=bucket).collect()
    )
    assert got == _brute_lags(rows)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(days=st.sets(st.integers(0, 60), max_size=50), missing=st.sets(st.integers(0, 60), max_size=5), length=st.integers(1, 6))
def test_valid_samples_equal_brute_force(spark, days, missing, length):
    inputs = ["x1", "x2"]
    rows = [("b", START + dt.timedelta(days=d), None if d in missing else 1.0, 2.0, float(d)) for d in sorted(days)]
    df = spark.createDataFrame(rows, "basin string, date date, x1 double, x2 double, qobs double")
    got = {(r["date"] - START).days for r in valid_samples(df, inputs, "qobs", length, bucket_days=9).collect()}
    complete = {d for d in days if d not in missing}
    want = {d for d in complete if all(d - k in complete for k in range(length))}
    assert got == want


def test_row_order_and_partitions_change_nothing(spark):
    rows = [("p", START + dt.timedelta(days=d), float(d % 7)) for d in range(80) if d % 23 != 4] * 2
    df = spark.createDataFrame(rows, "place string, date date, water_level float")
    a = sorted(lag_features(df).collect())
    b = sorted(lag_features(df.repartition(7).orderBy("water_level")).collect())
    assert a == b and len(a) > 0


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue().split("\n\n")[0]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(
    feats=st.dictionaries(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 120)), st.integers(0, 9), max_size=40),
    reqs=st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 130)), max_size=25, unique=True),
    bucket=st.sampled_from([7, 30, 366]),
)
def test_lookup_as_of_equals_brute_force(spark, feats, reqs, bucket):
    from gaugeflow.operators.joins import lookup_as_of

    f = spark.createDataFrame(
        [(p, START + dt.timedelta(days=d), float(v)) for (p, d), v in feats.items()], "place string, fdate date, v double"
    )
    r = spark.createDataFrame([(p, START + dt.timedelta(days=d)) for p, d in reqs], "place string, as_of date")
    got = {
        (row["place"], (row["as_of"] - START).days): (None if row["fdate"] is None else (row["fdate"] - START).days, row["v"])
        for row in lookup_as_of(r, f, ["place"], "as_of", "fdate", ["v"], bucket).collect()
    }
    want = {}
    for p, d in reqs:
        earlier = [fd for (fp, fd) in feats if fp == p and fd <= d]
        best = max(earlier) if earlier else None
        want[(p, d)] = (best, None if best is None else float(feats[(p, best)]))
    assert got == want


def _fdc_numpy(o, s):
    """Flow-duration biases straight from sorted arrays."""
    import math

    import numpy as np

    n = len(o)
    od, sd = np.sort(o)[::-1], np.sort(s)[::-1]

    def q(a, p_num, p_den):
        return a[math.ceil(p_num * n / p_den) - 1]

    def ln(x):
        return math.log(max(x, 1e-6))

    k_hi = math.ceil(2 * n / 100)
    hi_o, hi_s = od[:k_hi].sum(), sd[:k_hi].sum()
    fhv = None if hi_o == 0 else 100 * (hi_s - hi_o) / hi_o
    m_o = ln(q(od, 1, 5)) - ln(q(od, 7, 10))
    m_s = ln(q(sd, 1, 5)) - ln(q(sd, 7, 10))
    fms = None if m_o == 0 else 100 * (m_s - m_o) / m_o
    k_lo = math.ceil(3 * n / 10)
    lo_o, lo_s = od[n - k_lo:], sd[n - k_lo:]
    v_o = sum(ln(x) for x in lo_o) - k_lo * ln(od.min())
    v_s = sum(ln(x) for x in lo_s) - k_lo * ln(sd.min())
    flv = None if v_o == 0 else -100 * (v_s - v_o) / v_o
    return fhv, fms, flv


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 45), st.sampled_from([1.0, 2.0, 4.0, float("nan")])),
        max_size=120,
    )
)
def test_daily_mean_lags_equal_brute_force(spark, rows):
    import math

    from gaugeflow.operators.daily import daily_level_summary
    from gaugeflow.operators.lags import daily_mean_lags

    df = spark.createDataFrame(
        [(p, START + dt.timedelta(days=d), v) for p, d, v in rows], "place string, date date, water_level float"
    )
    got = {
        (r["place"], (r["date"] - START).days): tuple(r[c] for c in ["water_level"] + [f"water_level_{k}" for k in range(1, 15)])
        for r in daily_mean_lags(daily_level_summary(df), bucket_days=10).collect()
    }
    means = {}
    for p, d, v in rows:
        means.setdefault((p, d), []).append(v)
    means = {k: sum(x for x in vs if not math.isnan(x)) / len([x for x in vs if not math.isnan(x)])
             for k, vs in means.items() if any(not math.isnan(x) for x in vs)}
    want = {
        (p, d): tuple(means[(p, d - k)] for k in range(15))
        for (p, d) in means
        if all((p, d - k) in means for k in range(15))
    }
    assert got.keys() == want.keys()
    for key, vals in want.items():
        assert got[key] == pytest.approx(vals)
