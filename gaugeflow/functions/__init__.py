"""Column expressions: all built-in Spark functions, so they stay in generated code."""

from gaugeflow.functions.dates import (
    date_from_parts,
    dmy_date,
    epoch_days,
    iso_date,
    reading_date,
    shift_days,
)
from gaugeflow.functions.gauge import GAUGE_CSV_SCHEMA, RAW_COLUMNS, gauge_fields, is_data_line
from gaugeflow.functions.hydro import cfs_to_mm_per_day, clip_at_zero
from gaugeflow.functions.text import (
    feature_table_name,
    landed_place,
    landing_path,
    place_slug,
    url_file_stem,
)
from gaugeflow.functions.util import col_of, is_number

__all__ = [
    "GAUGE_CSV_SCHEMA",
    "RAW_COLUMNS",
    "cfs_to_mm_per_day",
    "clip_at_zero",
    "col_of",
    "date_from_parts",
    "dmy_date",
    "epoch_days",
    "feature_table_name",
    "gauge_fields",
    "is_data_line",
    "is_number",
    "iso_date",
    "landed_place",
    "landing_path",
    "pack_features",
    "place_slug",
    "reading_date",
    "shift_days",
    "url_file_stem",
]


def pack_features(*cols):
    """Pack columns into one struct, the single argument a stored model receives."""
    from pyspark.sql import functions as F

    return F.struct(*[col_of(c) for c in cols])
