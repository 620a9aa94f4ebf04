"""Gauge jobs: from downloaded station files to stored level tables.

The refresh runs four steps, each replacing one table of the gauge schema:

1. ``raw_river_data``              -- every data line of every file, parsed;
2. ``water_level_silver``          -- readings that have a level;
3. ``water_level_two_week_silver`` -- each reading beside the 14 previous days;
4. per-station feature sets        -- views over the two-week table.

All tables are partitioned by station, so a station's rows can be replaced
alone, and each step reads its input by name, so the refresh can be stopped
after any step and run again: every step overwrites what it owns, and a
rerun on unchanged input gives the same tables.

Functions named after a published result take ``(spark, data_dir)`` where
``data_dir`` holds the delivered Parquet tables, and return that result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.text import feature_table_name, station_folder
from gaugeflow.operators.daily import daily_level_summary
from gaugeflow.operators.lags import daily_mean_lags, distinct_places, lag_column_names, lag_features, offset_join
from gaugeflow.operators.quality import gauge_file_report
from gaugeflow.operators.repair import repair_levels
from gaugeflow.operators import stations
from gaugeflow.sources.gauge import RAW_COLUMNS, clean_levels, parse_gauge_lines, read_landed_gauge_files
from gaugeflow.sources.landing import fetch_manifest
from gaugeflow.sources.tables import (
    old_version_files,
    overwrite_partitions,
    qualified,
    read_source,
    remove_old_versions,
    replace_table,
    scan_table,
    table_exists,
)
from gaugeflow.workspace import cut_lineage, ensure_schema

GAUGE_SCHEMA = "rivers"
RAW_TABLE = "raw_river_data"
SILVER_TABLE = "water_level_silver"
TWO_WEEK_TABLE = "water_level_two_week_silver"
SILVER_COLUMNS = ("place", "date", "water_level")
TWO_WEEK_COLUMNS = tuple(["place", "date"] + lag_column_names())


def gauge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered ``(path, line_no, text)`` lines of the downloaded station files."""
    return read_source(spark, data_dir, "gauge_lines").select("path", "line_no", "text")


# -- the four refresh steps --------------------------------------------------


def load_raw_river_data(
    spark: SparkSession, source, schema: str = GAUGE_SCHEMA, root: str | None = None
) -> DataFrame:
    """Replace ``raw_river_data`` with every reading of every station file.

    ``source`` is either a ``(path, line_no, text)`` DataFrame of downloaded
    files (four preamble lines each) or the landing root of files already
    landed without their preamble. The schema is created if missing.
    """
    ensure_schema(spark, schema, root)
    raw = parse_gauge_lines(source) if isinstance(source, DataFrame) else read_landed_gauge_files(spark, source)
    replace_table(raw, schema, RAW_TABLE, partition_by=["place"], cluster_by=["date"], root=root)
    return scan_table(spark, schema, RAW_TABLE, RAW_COLUMNS)


def refresh_raw(spark: SparkSession, landing_root: str, schema: str = GAUGE_SCHEMA, root: str | None = None) -> DataFrame:
    """Reload every landed station file into ``raw_river_data`` in one scan and one overwrite."""
    return load_raw_river_data(spark, landing_root, schema, root)


def build_water_level_silver(spark: SparkSession, schema: str = GAUGE_SCHEMA, root: str | None = None) -> DataFrame:
    """Replace ``water_level_silver`` with the raw readings that have a level."""
    raw = scan_table(spark, schema, RAW_TABLE, RAW_COLUMNS)
    replace_table(clean_levels(raw), schema, SILVER_TABLE, partition_by=["place"], cluster_by=["date"], root=root)
    return scan_table(spark, schema, SILVER_TABLE, SILVER_COLUMNS)


def build_two_week_table(spark: SparkSession, schema: str = GAUGE_SCHEMA, root: str | None = None) -> DataFrame:
    """Replace ``water_level_two_week_silver`` from ``water_level_silver`` read by name."""
    silver = scan_table(spark, schema, SILVER_TABLE, SILVER_COLUMNS)
    replace_table(lag_features(silver), schema, TWO_WEEK_TABLE, partition_by=["place"], cluster_by=["date"], root=root)
    return scan_table(spark, schema, TWO_WEEK_TABLE, TWO_WEEK_COLUMNS)


def require_distinct_names(places: DataFrame) -> DataFrame:
    """``place, table_name`` of the given stations; fails if two of them share a feature table's name."""
    names = places.where(F.col("place").isNotNull()).select("place", feature_table_name("place").alias("table_name"))
    clash = names.groupBy("table_name").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1).limit(1).collect()
    if clash:
        raise ValueError(f"two stations map to feature table {clash[0]['table_name']!r}")
    return names


def check_feature_names(spark: SparkSession, source, listing: DataFrame) -> None:
    """Fail if two stations with levels share a feature table's name.

    The folders of ``listing`` tell in nearly every case; only files of folders
    that do share a name are parsed, to see whether they hold levels.
    """
    names = distinct_places(listing).select("place", feature_table_name("place").alias("table_name"))
    shared = names.groupBy("table_name").agg(F.count(F.lit(1)).alias("k"), F.collect_list("place").alias("places")).where("k > 1")
    doubtful = [p for r in shared.select("places").collect() for p in r["places"]]
    if doubtful:
        raw = parse_gauge_lines(source) if isinstance(source, DataFrame) else read_landed_gauge_files(spark, source)
        require_distinct_names(distinct_places(clean_levels(raw.where(F.col("place").isin(doubtful)))))


def split_station_features(spark: SparkSession, schema: str = GAUGE_SCHEMA) -> DataFrame:
    """Give every station with a level its own feature set.

    The two-week table is already stored partitioned by place; each station
    gets a view ``water_level_feature_<place>`` over its partition. Names
    come from the silver table, so a station without a complete fortnight
    still gets an (empty) view. Two stations mapping to one name fail the
    job before anything is created. Returns ``place, table_name, n_rows``.
    """
    silver = scan_table(spark, schema, SILVER_TABLE, SILVER_COLUMNS)
    two_week = scan_table(spark, schema, TWO_WEEK_TABLE, TWO_WEEK_COLUMNS)
    names = require_distinct_names(distinct_places(silver))
    counts = two_week.groupBy("place").agg(F.count(F.lit(1)).alias("n_rows"))
    report = names.join(counts, "place", "left").select(
        "place", "table_name", F.coalesce("n_rows", F.lit(0).cast("long")).alias("n_rows")
    )
    create_feature_views(names, schema)
    return report


def create_feature_views(names: DataFrame, schema: str = GAUGE_SCHEMA) -> None:
    """One view for each ``place, table_name``: catalog metadata only, the rows stay in the
    place-partitioned table and each view reads just its partition."""
    spark, source = names.sparkSession, qualified(schema, TWO_WEEK_TABLE)
    for row in names.toLocalIterator():
        place = row["place"].replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE OR REPLACE VIEW {schema}.`{row['table_name']}` AS "
            f"SELECT * FROM {source} WHERE place = '{place}'"
        )


def refresh_gauge_tables(
    spark: SparkSession, source, schema: str = GAUGE_SCHEMA, root: str | None = None
) -> DataFrame:
    """Run the four steps in order; returns the per-station feature report.

    The files the tables were built from are recorded (line hashes for a
    lines table, the file listing for a landing folder) so that a later
    incremental refresh can tell which stations changed.
    """
    # Listed first: a file that lands during the refresh counts as new the next time.
    listing = cut_lineage(_fingerprints(spark, source))
    check_feature_names(spark, source, listing)
    load_raw_river_data(spark, source, schema, root)
    build_water_level_silver(spark, schema, root)
    build_two_week_table(spark, schema, root)
    report = split_station_features(spark, schema)
    replace_table(listing, schema, FILES_TABLE, root=root)
    return report


def refresh_from_manifest(
    manifest: DataFrame, landing_root: str, schema: str = GAUGE_SCHEMA, root: str | None = None
) -> DataFrame:
    """Fetch every station file of ``site_id, place, url``, land it and rebuild all gauge tables from what landed.

    The outcome of each fetch is stored as ``gauge_fetch_report``; failed ones
    do not stop the others. Returns the two-week table.
    """
    spark = manifest.sparkSession
    replace_table(fetch_manifest(manifest, landing_root), schema, "gauge_fetch_report", root=root)
    refresh_gauge_tables(spark, landing_root, schema, root)
    return scan_table(spark, schema, TWO_WEEK_TABLE, TWO_WEEK_COLUMNS)


def add_new_stations(source, schema: str = GAUGE_SCHEMA, root: str | None = None, spark: SparkSession | None = None) -> DataFrame:
    """Add the stations of ``source`` that ``raw_river_data`` has no row of to all gauge tables.

    ``source`` is a lines table or a landing root, as for the full load.
    Stations already there keep exactly their rows. New ones get partitions of
    their own, the raw table's last, so a job that was stopped finds the same
    stations again and writes the same partitions, and a repeated job adds
    nothing. Each new station gets its feature set. Returns the raw table.
    """
    spark = spark or source.sparkSession
    raw = parse_gauge_lines(source) if isinstance(source, DataFrame) else read_landed_gauge_files(spark, source)
    ensure_schema(spark, schema, root)
    known = distinct_places(clean_levels(raw)).limit(0)
    if table_exists(spark, schema, RAW_TABLE):
        places = scan_table(spark, schema, RAW_TABLE, ["place"]).distinct()
        raw = raw.join(places.withColumnRenamed("place", "known"), F.col("place").eqNullSafe(F.col("known")), "left_anti")
    if table_exists(spark, schema, SILVER_TABLE):
        known = distinct_places(scan_table(spark, schema, SILVER_TABLE, ["place"]))
    # Each step is computed once, for its table and for the next one.
    raw = cut_lineage(raw)
    silver = cut_lineage(clean_levels(raw))
    added = distinct_places(silver)
    require_distinct_names(known.unionByName(added).distinct())
    for rows, name in ((lag_features(silver), TWO_WEEK_TABLE), (silver, SILVER_TABLE), (raw, RAW_TABLE)):
        if table_exists(spark, schema, name):
            overwrite_partitions(rows, schema, name, ["place"], ["date"])
        else:
            replace_table(rows, schema, name, partition_by=["place"], cluster_by=["date"], root=root)
    create_feature_views(require_distinct_names(added), schema)
    return scan_table(spark, schema, RAW_TABLE, RAW_COLUMNS)


def clean_gauge_storage(spark: SparkSession, min_age_s: float = 7 * 86400, schema: str = GAUGE_SCHEMA, root: str | None = None) -> DataFrame:
    """Remove replaced and unfinished versions of the three gauge tables once they are older than ``min_age_s``.

    Returns ``table_name, n_rows, old_files``: what each table holds, and how
    many data files of other versions are left in its storage.
    """
    found = []
    for name in (RAW_TABLE, SILVER_TABLE, TWO_WEEK_TABLE):
        remove_old_versions(spark, schema, name, min_age_s, root)
        left = F.lit(old_version_files(spark, schema, name, root)).cast("long").alias("old_files")
        found.append(scan_table(spark, schema, name).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows", left))
    return found[0].unionByName(found[1]).unionByName(found[2])


def table_row_counts(spark: SparkSession, schema: str = GAUGE_SCHEMA) -> DataFrame:
    """``table_name, place, n_rows`` of the three stored gauge tables."""
    parts = []
    for name in (RAW_TABLE, SILVER_TABLE, TWO_WEEK_TABLE):
        counts = spark.table(qualified(schema, name)).groupBy("place").agg(F.count(F.lit(1)).alias("n_rows"))
        parts.append(counts.select(F.lit(name).alias("table_name"), "place", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- published results over the delivered tables -----------------------------


def raw_river_data(spark: SparkSession, data_dir: str, schema: str = GAUGE_SCHEMA, root: str | None = None) -> DataFrame:
    """Raw readings of all station files, stored as ``raw_river_data``."""
    return load_raw_river_data(spark, gauge_lines(spark, data_dir), schema, root)


def water_level_silver(spark: SparkSession, data_dir: str, schema: str = GAUGE_SCHEMA, root: str | None = None) -> DataFrame:
    """Readings with a level, stored as ``water_level_silver``."""
    raw_river_data(spark, data_dir, schema, root)
    return build_water_level_silver(spark, schema, root)


def two_week_table(spark: SparkSession, data_dir: str, schema: str = GAUGE_SCHEMA, root: str | None = None) -> DataFrame:
    """The two-week lag table, stored as ``water_level_two_week_silver``."""
    water_level_silver(spark, data_dir, schema, root)
    return build_two_week_table(spark, schema, root)


def station_feature_sets(spark: SparkSession, data_dir: str, schema: str = GAUGE_SCHEMA, root: str | None = None) -> DataFrame:
    """Per-station feature sets after a full refresh: ``place, table_name, n_rows``."""
    return refresh_gauge_tables(spark, gauge_lines(spark, data_dir), schema, root)


def refresh_rerun_counts(spark: SparkSession, data_dir: str, schema: str = GAUGE_SCHEMA, root: str | None = None) -> DataFrame:
    """Run the whole refresh twice and report rows per stored table and station.

    The second run must change nothing; the counts are read from the stored
    tables after it.
    """
    lines = gauge_lines(spark, data_dir)
    refresh_gauge_tables(spark, lines, schema, root)
    refresh_gauge_tables(spark, lines, schema, root)
    return table_row_counts(spark, schema)


def silver_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver levels computed straight from the delivered lines, without storing."""
    return clean_levels(parse_gauge_lines(gauge_lines(spark, data_dir)))


def daily_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station-day reading counts and level statistics."""
    return daily_level_summary(silver_levels(spark, data_dir))


def two_week_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag table over each station-day's mean level."""
    return daily_mean_lags(daily_levels(spark, data_dir))


def trusted_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One level per station and day, corrections applied and differently written dates recovered."""
    return repair_levels(gauge_lines(spark, data_dir))


def station_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station of the manifest or the data, with the span and gaps of its levels."""
    return stations.list_stations(read_source(spark, data_dir, "gauge_sites"), silver_levels(spark, data_dir))


def features_by_name(spark: SparkSession, data_dir: str, first_day: str = "2020-1-1", last_day: str = "2026-12-31") -> DataFrame:
    """Two-week rows of every station of the manifest, found by its name, between two dates."""
    asked = read_source(spark, data_dir, "gauge_sites").select("site_id", "place", F.lit(first_day).alias("first_day"), F.lit(last_day).alias("last_day"))
    return stations.read_station_features(lag_features(silver_levels(spark, data_dir)), asked)


def offset_pairs(spark: SparkSession, data_dir: str, days: int = 1) -> DataFrame:
    """Each silver reading paired with every reading of its station ``days`` earlier."""
    return offset_join(silver_levels(spark, data_dir), days)


def ingest_quality(spark: SparkSession, data_dir: str, schema: str = GAUGE_SCHEMA, root: str | None = None) -> DataFrame:
    """Per landed file: lines, rows, missing dates and levels, repeats; stored as a table."""
    lines = gauge_lines(spark, data_dir)
    report = gauge_file_report(lines, parse_gauge_lines(lines, keep_path=True))
    replace_table(report, schema, "gauge_ingest_quality", root=root)
    return scan_table(spark, schema, "gauge_ingest_quality")


def levels_as_of(spark: SparkSession, data_dir: str, first=None, last=None) -> DataFrame:
    """Latest daily-mean lag row of every station on or before each month start.

    Requests are every station of the lag table crossed with the first day
    of every month from ``first`` (1995-01-01) to ``last`` (2027-01-01),
    generated inside each station's row.
    """
    import datetime as dt

    from gaugeflow.operators.joins import lookup_as_of

    first = first or dt.date(1995, 1, 1)
    last = last or dt.date(2027, 1, 1)
    # Read by both the requests and the lookup: computed once.
    features = cut_lineage(two_week_daily_mean(spark, data_dir))
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    requests = features.select("place").distinct().select("place", F.explode(months).alias("as_of"))
    values = lag_column_names()
    feats = features.withColumnRenamed("date", "feature_date")
    return lookup_as_of(requests, feats, ["place"], "as_of", "feature_date", values)


def feature_key_check(spark: SparkSession, data_dir: str, schema: str = GAUGE_SCHEMA, root: str | None = None) -> DataFrame:
    """Store the two-week table as a feature table keyed by place and date, or
    report the keys that repeat (then nothing is stored)."""
    from gaugeflow.sources.tables import store_feature_table

    table = two_week_table(spark, data_dir, schema, root)
    return store_feature_table(table, schema, "water_level_features", ["place"], "date", root)


def publish_daily_features(spark: SparkSession, data_dir: str, schema: str = GAUGE_SCHEMA, root: str | None = None) -> DataFrame:
    """Store the daily-mean lag table as feature table ``daily_level_features``; the job fails if a key repeats."""
    from gaugeflow.sources.tables import require_unique_keys, store_feature_table

    features = cut_lineage(two_week_daily_mean(spark, data_dir))  # read by the key check and by the write
    require_unique_keys(store_feature_table(features, schema, "daily_level_features", ["place"], "date", root))
    return scan_table(spark, schema, "daily_level_features")


def level_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate level percentiles of every station."""
    from gaugeflow.operators.signatures import level_percentiles

    return level_percentiles(silver_levels(spark, data_dir))


def station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct days with a level, per station."""
    from gaugeflow.operators.signatures import station_day_counts

    return station_day_counts(silver_levels(spark, data_dir))


# Penalties tried for the per-station level models, and the split day of fit and test rows.
LEVEL_MODEL_PENALTIES = (0.1, 1.0, 10.0)


def station_level_models(spark: SparkSession, data_dir: str, split=None, min_fit_rows: int = 15) -> DataFrame:
    """Per station and penalty, a ridge regression of the day's mean level on
    the 14 previous days' means, fitted before ``split`` (2020-01-01) and
    scored on and after it."""
    import datetime as dt

    from gaugeflow.operators.ridge import fit_ridge, score_ridge

    split = split or dt.date(2020, 1, 1)
    # Read by the fit and by the scoring: computed once.
    rows = cut_lineage(two_week_daily_mean(spark, data_dir))
    features = [f"water_level_{k}" for k in range(1, 15)]
    cut = F.lit(split).cast("date")
    models = fit_ridge(rows.where(F.col("date") < cut), ["place"], features, "water_level", LEVEL_MODEL_PENALTIES)
    models = models.where(F.col("n_fit") >= min_fit_rows)
    scores = score_ridge(rows.where(F.col("date") >= cut), models, ["place"], features, "water_level")
    out = models.join(scores, ["place", "lambda"], "left")
    return out.select(
        "place", "lambda", "n_fit", F.coalesce("n_test", F.lit(0).cast("long")).alias("n_test"), "coef",
        F.col("rmse").alias("rmse_test"),
    )


# -- incremental refresh ------------------------------------------------------

FILES_TABLE = "landed_gauge_files"


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """``path, place, n_lines, h1, h2`` per landed file; any added, lost or altered
    line changes the counts or the order-insensitive hashes."""
    from gaugeflow.functions.text import landed_place

    h = F.xxhash64("line_no", "text")
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.pmod(h, F.lit(2147483647))).alias("h1"),
        F.bit_xor(h).alias("h2"),
    ).withColumn("place", landed_place("path"))


def listing_fingerprints(spark: SparkSession, landing_root: str) -> DataFrame:
    """Fingerprints of landed files from the file listing alone (size and
    modification time), without reading any file's contents."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .load(landing_root)
        .select("path", "length", "modificationTime")
    )
    return listing.select(
        "path",
        F.col("length").alias("n_lines"),
        F.unix_micros("modificationTime").alias("h1"),
        F.lit(0).cast("long").alias("h2"),
        station_folder("path").alias("place"),
    )


def _fingerprints(spark: SparkSession, source) -> DataFrame:
    return file_fingerprints(source) if isinstance(source, DataFrame) else listing_fingerprints(spark, source)


def changed_places(listing: DataFrame, schema: str = GAUGE_SCHEMA) -> DataFrame:
    """Stations with a file in ``listing`` that was added, removed or altered since the
    last refresh; NULL for files without a station."""
    spark, new = listing.sparkSession, listing.alias("n")
    old = spark.table(qualified(schema, FILES_TABLE)).alias("o")
    both = new.join(old, F.col("n.path") == F.col("o.path"), "full")
    differs = (
        F.col("n.path").isNull()
        | F.col("o.path").isNull()
        | (F.col("n.n_lines") != F.col("o.n_lines"))
        | (F.col("n.h1") != F.col("o.h1"))
        | (F.col("n.h2") != F.col("o.h2"))
    )
    return both.where(differs).select(F.coalesce("n.place", "o.place").alias("place")).distinct()


def refresh_changed_stations(source, schema: str = GAUGE_SCHEMA, root: str | None = None, spark: SparkSession | None = None) -> DataFrame:
    """Reload only stations whose landed files changed.

    ``source`` is a ``(path, line_no, text)`` lines table (changes found by
    hashing lines) or a landing root (changes found from the file listing,
    and only the changed stations' files are read). Their raw, silver and
    two-week partitions are rebuilt from their own rows (lags never cross
    stations) and swapped in with dynamic partition overwrites; other
    stations' partitions are not touched, and reads are pruned to the
    changed stations' partitions. The file list is recorded last, so a
    refresh stopped part-way finds the same changes again, and a refresh
    with nothing changed does nothing. Returns the two-week table.
    """
    from gaugeflow.sources.gauge import read_gauge_csv, tag_readings
    from gaugeflow.sources.tables import empty_partitions

    spark = spark or source.sparkSession
    if not table_exists(spark, schema, FILES_TABLE):
        refresh_gauge_tables(spark, source, schema, root)
        return scan_table(spark, schema, TWO_WEEK_TABLE, TWO_WEEK_COLUMNS)
    listing = cut_lineage(_fingerprints(spark, source))  # what is loaded below is what is recorded
    changed = [r["place"] for r in changed_places(listing, schema).collect()]
    if changed:
        mine = F.col("place").isin([p for p in changed if p is not None])
        if None in changed:
            mine = mine | F.col("place").isNull()
        if isinstance(source, DataFrame):
            raw = parse_gauge_lines(source).where(mine)
        else:
            files = [r["path"] for r in listing.where(mine).select("path").collect()]
            raw = tag_readings(read_gauge_csv(spark, files)) if files else spark.createDataFrame([], RAW_SCHEMA)
        # Each step is computed once, for its table and for the stations it still has rows of.
        raw = cut_lineage(raw)
        overwrite_partitions(raw, schema, RAW_TABLE, ["place"], ["date"])
        silver = cut_lineage(clean_levels(raw))
        overwrite_partitions(silver, schema, SILVER_TABLE, ["place"], ["date"])
        fresh = cut_lineage(lag_features(silver))
        overwrite_partitions(fresh, schema, TWO_WEEK_TABLE, ["place"], ["date"])
        # A changed station left without rows in a table must not keep its old partition.
        for name, rows in ((RAW_TABLE, raw), (SILVER_TABLE, silver), (TWO_WEEK_TABLE, fresh)):
            kept = {r["place"] for r in rows.select("place").distinct().collect()}
            empty_partitions(spark, schema, name, "place", sorted(p for p in changed if p is not None and p not in kept))
    replace_table(listing, schema, FILES_TABLE, root=root)
    return scan_table(spark, schema, TWO_WEEK_TABLE, TWO_WEEK_COLUMNS)


RAW_SCHEMA = "water_level float, cond_at_25_degc float, water_temp_degc float, date date, place string"
