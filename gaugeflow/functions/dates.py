"""Date column expressions.

ANSI mode makes a bad date raise, so every parser here uses ``try_to_date``:
text that is not a real calendar date becomes NULL instead of failing a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeflow.functions.util import col_of

# Day/month/year layout of the gauge files' date token.
GAUGE_DATE_FORMAT = "dd/MM/yyyy"


def reading_date(date_txt, fmt: str = GAUGE_DATE_FORMAT) -> Column:
    """Date of a gauge reading: the second space-separated token of the text.

    ``09:00 28/02/2020`` gives 2020-02-28. A missing token, an ISO date or an
    impossible day such as 31/02 gives NULL.
    """
    return F.try_to_date(F.get(F.split(col_of(date_txt), " "), 1), fmt)


def iso_date(text) -> Column:
    """Parse year-month-day text (``2027-1-5`` or ``2027-01-05``)."""
    return F.try_to_date(col_of(text), "y-M-d")


def dmy_date(text) -> Column:
    """Parse day/month/year text such as ``01/10/1999`` after trimming."""
    return F.try_to_date(F.trim(col_of(text)), "dd/MM/yyyy")


def date_from_parts(year, month, day) -> Column:
    """Date from integer year, month and day; NULL for an impossible day."""
    return F.try_to_date(
        F.concat_ws("-", col_of(year).cast("string"), col_of(month).cast("string"), col_of(day).cast("string")),
        "y-M-d",
    )


def shift_days(date, n) -> Column:
    """Add ``n`` whole days (``n`` may be a column or an int)."""
    n = F.lit(n) if isinstance(n, int) else col_of(n)
    return F.date_add(col_of(date), n.cast("int"))


def epoch_days(date) -> Column:
    """Whole days from 1970-01-01 to the date."""
    return F.unix_date(col_of(date))
