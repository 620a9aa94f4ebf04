"""Text column expressions: station slugs, table names and landing paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeflow.functions.util import col_of

# Prefix of the per-station feature tables.
FEATURE_TABLE_PREFIX = "water_level_feature_"


def place_slug(place) -> Column:
    """Station slug: every space becomes '-', then lower case. Nothing is trimmed."""
    return F.lower(F.translate(col_of(place), " ", "-"))


def feature_table_name(place) -> Column:
    """Feature table of a station: the prefix, then the place with every
    character outside ``a-z``, ``0-9`` and ``_`` replaced by ``_``."""
    return F.concat(
        F.lit(FEATURE_TABLE_PREFIX), F.regexp_replace(col_of(place), "[^a-z0-9_]", "_")
    )


def url_file_stem(url) -> Column:
    """Last '/'-separated segment of a URL with every '.csv' removed; any query text stays."""
    return F.replace(F.substring_index(col_of(url), "/", -1), F.lit(".csv"), F.lit(""))


def landing_path(root: str, place, url) -> Column:
    """``<root>/<slug>/<stem>.csv``: where a station's downloaded file lands."""
    return F.concat(
        F.lit(root.rstrip("/") + "/"), place_slug(place), F.lit("/"), url_file_stem(url), F.lit(".csv")
    )


def landed_place(path, landing_dir: str = "landing") -> Column:
    """The station folder of a landed file: the path segment after ``<landing_dir>/``;
    NULL when the path has no such folder."""
    return F.nullif(F.regexp_extract(col_of(path), f"(?:^|/){landing_dir}/([^/]+)/", 1), F.lit(""))


def station_folder(path) -> Column:
    """The folder that holds a landed file; NULL when the path names none.

    The pattern starts at the path's start: free to start anywhere, it would
    be tried at every character, which costs more than parsing the line.
    """
    return F.nullif(F.regexp_extract(col_of(path), r"(?s)^(?:.*/)?([^/]+)/[^/]+$", 1), F.lit(""))
