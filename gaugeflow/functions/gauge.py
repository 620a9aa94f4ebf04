"""Column expressions that read one gauge-file line by position.

A data line looks like ``09:00 28/02/2020,1.523,452.0,21.25``: reading time
and date, water level (m), conductivity at 25 C (uS/cm) and water
temperature (C). The line is read as headerless CSV with a fixed schema,
never inferred: fields are split on commas, a missing field is NULL, a field
that is not a number is NULL without touching the others, ``NaN`` is NaN,
extra fields are ignored and a trailing carriage return belongs to the line
end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeflow.functions.dates import GAUGE_DATE_FORMAT, reading_date
from gaugeflow.functions.util import col_of

# The fixed schema of a landed gauge file, by position.
GAUGE_CSV_SCHEMA = "date_txt string, water_level float, cond_at_25_degc float, water_temp_degc float"
GAUGE_NUMERIC_FIELDS = ("water_level", "cond_at_25_degc", "water_temp_degc")
# Columns of the raw readings table, in order.
RAW_COLUMNS = ("water_level", "cond_at_25_degc", "water_temp_degc", "date", "place")


def strip_line_end(text) -> Column:
    """Drop one trailing carriage return (CRLF files)."""
    return F.regexp_replace(col_of(text), "\r$", "")


def is_data_line(text) -> Column:
    """A line gives a reading unless it is empty once its line end is removed."""
    return strip_line_end(text) != ""


def gauge_fields(text) -> list[Column]:
    """``date_txt`` and the three floats of a line, as named columns."""
    fields = F.split(strip_line_end(text), ",")
    out = [F.get(fields, 0).alias("date_txt")]
    for i, name in enumerate(GAUGE_NUMERIC_FIELDS, start=1):
        out.append(F.get(fields, i).try_cast("float").alias(name))
    return out


def raw_reading_columns(date_txt="date_txt", place="place", fmt: str = GAUGE_DATE_FORMAT) -> list[Column]:
    """Raw-table columns from parsed fields: the floats, the date, the station."""
    return [
        F.col("water_level"),
        F.col("cond_at_25_degc"),
        F.col("water_temp_degc"),
        reading_date(date_txt, fmt).alias("date"),
        col_of(place).alias("place"),
    ]
