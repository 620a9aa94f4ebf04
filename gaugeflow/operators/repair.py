"""Repairs of daily records: corrected readings and single missing days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.gauge import gauge_fields, is_data_line
from gaugeflow.functions.text import landed_place
from gaugeflow.functions.util import is_number
from gaugeflow.sources.gauge import PREAMBLE_LINES


def repair_levels(lines: DataFrame, preamble: int = PREAMBLE_LINES) -> DataFrame:
    """One trusted level per station and day from ``path, line_no, text`` lines.

    Dates may be written day/month/year or year-month-day, with or without a
    time before them. Later lines of a file correct earlier ones. Where several
    files of a station hold the day, the file that reaches furthest in time
    counts (ties: the greater path). Lines without a real date or a level count
    nowhere. ``n_levels`` tells how many different levels the day has in all.
    """
    data = lines.where((F.col("line_no") > preamble) & is_data_line("text"))
    fields = data.select("path", "line_no", landed_place("path").alias("place"), *gauge_fields("text"))
    token = F.element_at(F.split(F.regexp_replace("date_txt", r"^\s+|\s+$", ""), " "), -1)
    date = F.coalesce(F.try_to_date(token, "dd/MM/yyyy"), F.try_to_date(token, "yyyy-MM-dd"))
    counted = fields.select("path", "line_no", "place", date.alias("date"), "water_level").where(F.col("date").isNotNull() & is_number("water_level"))
    reach = counted.groupBy("path").agg(F.max("date").alias("reach"))  # one row a file
    # Equal levels meet first: a day with very many lines is spread by their level.
    latest = F.max(F.struct("reach", "path", "line_no", "water_level")).alias("latest")
    levels = counted.join(reach, "path").groupBy("place", "date", "water_level").agg(latest)
    days = levels.groupBy("place", "date").agg(F.max("latest").alias("latest"), F.count(F.lit(1)).alias("n_levels"))
    return days.select("place", "date", "latest.water_level", "n_levels")


def fill_single_days(records: DataFrame, values: Sequence[str], key: str = "basin", date: str = "date") -> DataFrame:
    """Fill values that are missing on one day only with the mean of the day before and the day after.

    ``records`` has at most one row per ``key`` and ``date``. A day without a
    row gets one if both its neighbours have one. Longer gaps and the ends of a
    record stay open, and filled values never fill others; NaN counts as
    missing. Returns ``key, date, values, n_filled``.

    Every row is dealt to its own day and its two neighbours and days are
    aggregated, so no task needs a whole record and there is a single shuffle.
    """
    numbers = F.struct(*[F.when(is_number(v), F.col(v)).alias(v) for v in values])
    dealt = records.select(key, date, numbers.alias("_v"), F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("_step"))
    dealt = dealt.select(key, F.date_add(date, F.col("_step")).alias(date), "_v", "_step")

    def on(step: int, value: str):
        return F.max(F.when(F.col("_step") == step, F.col(f"_v.{value}"))).alias(f"_{value}_{step + 1}")

    present = [F.max((F.col("_step") == s).cast("int")).alias(f"_has_{s + 1}") for s in (-1, 0, 1)]
    days = dealt.groupBy(key, date).agg(*present, *[on(s, v) for v in values for s in (-1, 0, 1)])
    days = days.where("_has_1 = 1 OR (_has_0 = 1 AND _has_2 = 1)")
    mean = {v: (F.col(f"_{v}_0") + F.col(f"_{v}_2")) / 2 for v in values}
    filled = [F.when(F.col(f"_{v}_1").isNull() & mean[v].isNotNull(), 1).otherwise(0) for v in values]
    return days.select(key, date, *[F.coalesce(f"_{v}_1", mean[v]).alias(v) for v in values], sum(filled[1:], filled[0]).cast("int").alias("n_filled"))
