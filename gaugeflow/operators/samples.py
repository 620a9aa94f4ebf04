"""Training samples: complete input histories, sequences, shards and batches.

A sample is a basin and a day ``d`` whose ``L`` days ``d - L + 1 .. d`` all
have every input. Windows run in ``(basin, time bucket)`` partitions with a
halo of ``L - 1`` days (see ``timewindow``), so a long-record basin is spread
over many tasks, and they are formed before any period filter, so the
first samples of a period keep history from the period before.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.util import is_number
from gaugeflow.operators.series import DEFAULT_PERIODS, SERIES_INPUTS, TARGET, period_label
from gaugeflow.operators.timewindow import BUCKET, HOME, with_halo_buckets


def _check_lengths(seq_length: int, predict_last_n: int = 1) -> None:
    if seq_length < 1:
        raise ValueError("seq_length must be >= 1")
    if predict_last_n < 1 or predict_last_n > seq_length:
        raise ValueError("predict_last_n must be between 1 and seq_length")


def _windowed(series: DataFrame, seq_length: int, bucket_days: int | None) -> DataFrame:
    rows = series.where(F.col("basin").isNotNull() & F.col("date").isNotNull())
    tagged = with_halo_buckets(rows, "date", seq_length - 1, bucket_days)
    return tagged.repartition("basin", BUCKET)


def with_validity(tagged: DataFrame, inputs: Sequence[str], target: str, seq_length: int, require_target: bool) -> DataFrame:
    """Add ``_ok``: the row ends ``seq_length`` consecutive days that all have every input.

    Linear in the rows: a running count of complete days differenced with
    the count ``seq_length`` rows back, and the date ``seq_length - 1`` rows
    back. Dates are unique per basin, so those rows are consecutive days
    exactly when the date gap is ``seq_length - 1``. Rows before the
    partition's start count as zero, which is exact because the halo holds
    every day a window of a home row can reach.
    """
    complete = F.lit(True)
    for c in inputs:
        complete = complete & is_number(c)
    w = Window.partitionBy("basin", BUCKET).orderBy("date")
    counted = tagged.withColumn(
        "_c", F.sum(complete.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    span_ok = F.datediff(F.col("date"), F.lag("date", seq_length - 1).over(w)) == seq_length - 1
    count_ok = (F.col("_c") - F.coalesce(F.lag("_c", seq_length).over(w), F.lit(0))) == seq_length
    ok = span_ok & count_ok
    if require_target:
        ok = ok & is_number(target)
    return counted.withColumn("_ok", ok).drop("_c")


def valid_samples(
    series: DataFrame,
    inputs: Sequence[str] = SERIES_INPUTS,
    target: str = TARGET,
    seq_length: int = 365,
    require_target: bool = True,
    periods: Mapping[str, tuple] = DEFAULT_PERIODS,
    bucket_days: int | None = None,
) -> DataFrame:
    """``basin, date, period`` of every day that ends a complete history.

    Needs one series row per basin and day. Missing days break histories;
    with ``require_target`` the day's own target must be a number too. The
    period is labelled from the day alone.
    """
    _check_lengths(seq_length)
    tagged = _windowed(series, seq_length, bucket_days)
    flagged = with_validity(tagged, inputs, target, seq_length, require_target)
    return flagged.where(F.col(HOME) & F.col("_ok")).select(
        "basin", "date", period_label("date", periods).alias("period")
    )


def build_sequences(
    series: DataFrame,
    inputs: Sequence[str] = SERIES_INPUTS,
    target: str = TARGET,
    seq_length: int = 365,
    predict_last_n: int = 1,
    require_target: bool = True,
    periods: Mapping[str, tuple] = DEFAULT_PERIODS,
    bucket_days: int | None = None,
    value_inputs: Sequence[str] | None = None,
    value_target: str | None = None,
) -> DataFrame:
    """Each valid sample's inputs, oldest day first, and its last targets.

    ``inputs`` is an array of ``seq_length`` arrays (one per day, holding the
    input columns in order); ``targets`` holds the target of the last
    ``predict_last_n`` days, oldest first, NULL where missing. Also returns
    the sample's ``period``. ``predict_last_n > seq_length`` is rejected.
    Validity is judged on ``inputs`` and ``target``; the arrays may instead
    carry other columns of the same rows (``value_inputs``, ``value_target``),
    such as standardized copies.

    The days of a basin and time bucket are gathered once, and sequences are
    slices of them, made for valid samples only.
    """
    _check_lengths(seq_length, predict_last_n)
    # A group's sequences are made together, so groups stay about a year long whatever the history.
    tagged = _windowed(series, seq_length, bucket_days or max(366, seq_length))
    flagged = with_validity(tagged, inputs, target, seq_length, require_target)
    xs = list(value_inputs) if value_inputs is not None else list(inputs)
    day = F.struct(
        "date",
        (F.col(HOME) & F.coalesce("_ok", F.lit(False))).alias("ends"),
        F.array(*[F.col(c).cast("double") for c in xs]).alias("x"),
        F.col(value_target or target).cast("double").alias("y"),
    )
    groups = flagged.groupBy("basin", BUCKET).agg(F.array_sort(F.collect_list(day)).alias("days"))
    ends = F.filter(F.sequence(F.lit(1), F.size("days")), lambda i: F.get("days", i - 1)["ends"])

    def sample(i):
        history = F.slice("days", i - (seq_length - 1), F.lit(seq_length))
        last = F.slice("days", i - (predict_last_n - 1), F.lit(predict_last_n))
        return F.struct(F.get("days", i - 1)["date"].alias("date"), history["x"].alias("inputs"), last["y"].alias("targets"))

    samples = groups.where(F.exists("days", lambda d: d["ends"])).select("basin", F.inline(F.transform(ends, sample)))
    return samples.select("basin", "date", period_label("date", periods).alias("period"), "inputs", "targets")


def assign_batches(
    samples: DataFrame, shards: int, seed: int, batch_size: int = 256, sub_buckets: int = 64
) -> DataFrame:
    """Shuffle samples into ``shards`` repeatable shards and mini-batches.

    Within a shard, batches ``0..k-1`` hold exactly ``batch_size`` samples
    except the last. Placement depends only on the seed and each sample's
    ``basin, date``, never on row order or partitioning. Positions inside a
    shard are numbered like a distributed ``zipWithIndex``: counts per
    ``(shard, sub-bucket)`` (a small table) give each sub-bucket its offset,
    and rows are numbered inside their sub-bucket, so no task ever holds a
    whole shard.
    """
    if shards < 1 or batch_size < 1 or sub_buckets < 1:
        raise ValueError("shards, batch_size and sub_buckets must be positive")
    s = F.lit(int(seed))
    keyed = samples.select(
        "basin",
        "date",
        F.pmod(F.xxhash64(s, F.lit("shard"), "basin", "date"), F.lit(shards)).cast("int").alias("shard"),
        F.pmod(F.xxhash64(s, F.lit("sub"), "basin", "date"), F.lit(sub_buckets)).cast("int").alias("_sub"),
        F.xxhash64(s, F.lit("order"), "basin", "date").alias("_order"),
    )
    counts = keyed.groupBy("shard", "_sub").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "shard",
        "_sub",
        (F.sum("_n").over(Window.partitionBy("shard").orderBy("_sub")) - F.col("_n")).alias("_offset"),
    )
    w = Window.partitionBy("shard", "_sub").orderBy("_order", "basin", "date")
    numbered = keyed.withColumn("_rn", F.row_number().over(w))
    placed = numbered.join(F.broadcast(offsets), ["shard", "_sub"])
    position = F.col("_offset") + F.col("_rn") - 1
    return placed.select("basin", "date", "shard", F.floor(position / F.lit(batch_size)).cast("int").alias("batch"))


def sample_basins(runs: DataFrame, n: int, seed_col: str = "seed") -> DataFrame:
    """``run_id, basin``: ``n`` distinct listed basins per run, chosen by the run's seed.

    The choice ranks each distinct basin by a hash of ``seed:basin`` inside
    the run's own row, so it depends only on the seed, ``n`` and the set of
    listed basins -- no shuffle and no dependence on row order.
    """
    if n < 1:
        raise ValueError("n must be >= 1")
    ranked = F.array_sort(
        F.transform(
            F.array_distinct("basin_list"),
            lambda b: F.struct(F.md5(F.concat_ws(":", F.col(seed_col).cast("string"), b)).alias("h"), b.alias("b")),
        )
    )
    chosen = F.slice(ranked, 1, n)
    return runs.select("run_id", F.explode(chosen).alias("c")).select("run_id", F.col("c.b").alias("basin"))
