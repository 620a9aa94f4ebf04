"""Flow signatures and fast distribution profiles of levels and flows.

Exact statistics use aggregates that merge partial results (``percentile``
keeps value counts per task). The profiles meant for many stations use
sketches: ``percentile_approx`` (Greenwald-Khanna, rank error at most
``n / accuracy``) and ``approx_count_distinct`` (HyperLogLog++), whose
memory per group is fixed however large the group grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Percentiles of the level profile.
LEVEL_PERCENTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
# Thresholds of high-flow days (times the median) and low-flow days (times the mean).
HIGH_FLOW_MEDIANS = 9.0
LOW_FLOW_MEANS = 0.2
DAYS_PER_YEAR = 365.25


def approx_percentiles(df: DataFrame, key: str, value: str, percentiles: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """``key, p, value`` for each percentile, from one sketch per key."""
    ps = [float(p) for p in percentiles]
    sketch = df.groupBy(key).agg(F.percentile_approx(F.col(value), ps, accuracy).alias("_q"))
    return sketch.select(key, F.posexplode("_q").alias("_i", value)).select(
        key, F.element_at(F.array(*[F.lit(p) for p in ps]), F.col("_i") + 1).alias("p"), value
    )


def level_percentiles(levels: DataFrame, percentiles: Sequence[float] = LEVEL_PERCENTILES) -> DataFrame:
    """``place, p, level``: approximate percentiles of each station's numeric levels."""
    usable = levels.where(F.col("date").isNotNull() & ~F.isnan("water_level") & F.col("place").isNotNull())
    return approx_percentiles(
        usable.select("place", F.col("water_level").cast("double").alias("level")), "place", "level", percentiles
    )


def station_day_counts(levels: DataFrame, rsd: float = 0.005) -> DataFrame:
    """``place, days``: approximate distinct days with a level per station.

    HyperLogLog++ at a relative standard error of 0.5 %: 2 % is four
    standard errors, and each station's sketch stays a few tens of kilobytes.
    """
    usable = levels.where(F.col("place").isNotNull() & F.col("date").isNotNull())
    return usable.groupBy("place").agg(F.approx_count_distinct("date", rsd).cast("long").alias("days"))


def flow_duration_curve(flow: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``basin, p, flow``: discharge exceeded on ``p`` percent of observed days, ``p = 1..99``.

    The exceedance value at ``p`` is the ``p``-th percentile of the negated
    flows, so the sketch ranks flows from the largest down.
    """
    usable = flow.where(F.col("qobs").isNotNull()).select("basin", (-F.col("qobs")).alias("neg"))
    ps = [p / 100 for p in range(1, 100)]
    sketch = usable.groupBy("basin").agg(F.percentile_approx("neg", ps, accuracy).alias("_q"))
    return sketch.select("basin", F.posexplode("_q").alias("_i", "neg")).select(
        "basin", (F.col("_i") + 1).cast("int").alias("p"), (-F.col("neg")).alias("flow")
    )


def flow_signatures(flow: DataFrame, precipitation: DataFrame) -> DataFrame:
    """Per basin: days, mean, 5th and 95th percentiles, runoff ratio, zero-flow
    share, and frequency and mean spell length of high- and low-flow days.

    ``flow`` holds ``basin, date, qobs`` (one row per day), ``precipitation``
    ``basin, date, prcp``. Percentiles interpolate linearly at ``p (n - 1)``.
    A high-flow day has ``qobs > 9 x median``, a low-flow day
    ``qobs < 0.2 x mean``; a spell is a run of consecutive calendar days of
    one kind and a missing day ends it. Two passes over the days: one for
    the per-basin statistics, one that classifies each day against them and
    marks spell starts with a one-day look-back inside ``(basin, time
    bucket)`` partitions, so no step orders a whole basin.
    """
    from gaugeflow.operators.timewindow import BUCKET, HOME, bucket_window, with_halo_buckets

    days = flow.where(F.col("qobs").isNotNull()).select("basin", "date", "qobs")
    with_p = days.join(precipitation.select("basin", "date", "prcp"), ["basin", "date"], "left")
    stats = with_p.groupBy("basin").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("qobs").alias("q_mean"),
        F.percentile("qobs", [0.05, 0.5, 0.95]).alias("_pct"),
        F.avg(F.when(F.col("prcp").isNotNull(), F.col("prcp"))).alias("_p_mean"),
        F.count_if(F.col("qobs") == 0).alias("_zero"),
    )
    limits = stats.select(
        "basin",
        (F.lit(HIGH_FLOW_MEDIANS) * F.col("_pct")[1]).alias("_hi"),
        (F.lit(LOW_FLOW_MEANS) * F.col("q_mean")).alias("_lo"),
    )
    kinds = days.join(limits, "basin").select(
        "basin", "date", (F.col("qobs") > F.col("_hi")).alias("hi"), (F.col("qobs") < F.col("_lo")).alias("lo")
    )
    tagged = with_halo_buckets(kinds, "date", 1).repartition("basin", BUCKET)
    w = bucket_window(["basin"], "date")
    follows = F.datediff(F.col("date"), F.lag("date", 1).over(w)) == 1
    marked = tagged.select(
        "basin", HOME, "hi", "lo",
        (F.col("hi") & ~F.coalesce(follows & F.lag("hi", 1).over(w), F.lit(False))).alias("_hi_start"),
        (F.col("lo") & ~F.coalesce(follows & F.lag("lo", 1).over(w), F.lit(False))).alias("_lo_start"),
    ).where(F.col(HOME))
    spells = marked.groupBy("basin").agg(
        F.count_if("hi").alias("_hi_days"),
        F.count_if("_hi_start").alias("_hi_spells"),
        F.count_if("lo").alias("_lo_days"),
        F.count_if("_lo_start").alias("_lo_spells"),
    )
    out = stats.join(spells, "basin")
    n = F.col("n_days").cast("double")
    return out.select(
        "basin",
        F.col("n_days").cast("long"),
        "q_mean",
        F.col("_pct")[0].alias("q5"),
        F.col("_pct")[2].alias("q95"),
        F.try_divide(F.col("q_mean"), F.col("_p_mean")).alias("runoff_ratio"),
        (F.col("_zero") / n).alias("zero_q_freq"),
        (F.col("_hi_days") / n * DAYS_PER_YEAR).alias("high_q_freq"),
        F.try_divide(F.col("_hi_days").cast("double"), F.col("_hi_spells").cast("double")).alias("high_q_dur"),
        (F.col("_lo_days") / n * DAYS_PER_YEAR).alias("low_q_freq"),
        F.try_divide(F.col("_lo_days").cast("double"), F.col("_lo_spells").cast("double")).alias("low_q_dur"),
    )
