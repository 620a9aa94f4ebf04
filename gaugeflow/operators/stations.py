"""Stations as a whole: which ones there are, and their rows of the lag table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.dates import iso_date
from gaugeflow.functions.text import place_slug


def list_stations(manifest: DataFrame, levels: DataFrame) -> DataFrame:
    """Every station of the manifest or the levels, with the span and gaps of its levels.

    ``manifest`` has ``place`` as people write it, ``levels`` has ``place,
    date`` of every reading, ``place`` being the station's folder. Returns
    ``place, n_sites, n_levels, first_date, last_date, missing_days``; a
    missing day lies between the first and the last one and has no reading.
    Days are counted per station and day first, so a station with most of the
    readings is spread over many tasks.
    """
    sites = manifest.select(place_slug("place").alias("place")).where("place IS NOT NULL")
    sites = sites.groupBy("place").agg(F.count(F.lit(1)).alias("n_sites"))
    days = levels.where("place IS NOT NULL").groupBy("place", "date").agg(F.count(F.lit(1)).alias("n"))
    spans = days.groupBy("place").agg(
        F.sum("n").alias("n_levels"), F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("date").alias("n_days")
    )
    zero = F.lit(0).cast("long")
    return sites.join(spans, "place", "full").select(
        "place",
        F.coalesce("n_sites", zero).alias("n_sites"),
        F.coalesce("n_levels", zero).alias("n_levels"),
        "first_date",
        "last_date",
        (F.datediff("last_date", "first_date") + 1 - F.col("n_days")).cast("long").alias("missing_days"),
    )


def read_station_features(features: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows of the lag table for stations asked for by name, between two dates given as text.

    ``requests`` has ``place`` as people write it and ``first_day``,
    ``last_day`` as year-month-day text, both included; its other columns stand
    before the rows found. Letter case of a name does not matter. Text that is
    no real date fails the job: it never means an open end.
    """

    def day(column: str):
        wrong = F.concat(F.lit("not a date: "), F.coalesce(column, F.lit("NULL")))
        return F.coalesce(iso_date(column), F.raise_error(wrong).cast("date"))

    others = [c for c in requests.columns if c not in ("place", "first_day", "last_day")]
    asked = requests.select(*others, place_slug("place").alias("place"), day("first_day").alias("first_day"), day("last_day").alias("last_day"))
    found = asked.join(features, "place").where(F.col("date").between(F.col("first_day"), F.col("last_day")))
    return found.select(*others, *features.columns)
