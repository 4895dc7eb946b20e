"""Date text parsing shared by cleaning, partitioning and date reports.

A date text is valid when, after trimming spaces, it is a four-digit year, a month
and a day separated by ``-`` that name a real calendar date, optionally followed by
``T`` or a space and anything else (``2019-07-15T09:30:00``).  Other layouts such as
``15/07/2019`` and impossible dates such as ``2019-02-30`` do not parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The default written into missing date fields; its parts are (0, 1, 1).
DATE_SENTINEL = "0000-01-01"

DATE_TEXT_PATTERN = r"(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?\z"


def date_sentinel() -> Column:
    """The sentinel as a DATE literal."""
    return F.lit(DATE_SENTINEL).try_cast(T.DateType())


def parse_date_text(c: Column) -> Column:
    """DATE for valid date text, NULL otherwise (never raises under ANSI mode)."""
    t = F.trim(c)
    year = F.regexp_extract(t, DATE_TEXT_PATTERN, 1)
    month = F.lpad(F.regexp_extract(t, DATE_TEXT_PATTERN, 2), 2, "0")
    day = F.lpad(F.regexp_extract(t, DATE_TEXT_PATTERN, 3), 2, "0")
    iso = F.concat_ws("-", year, month, day)
    return F.when(t.rlike(DATE_TEXT_PATTERN), iso.try_cast(T.DateType()))


def to_date_value(c: Column, dtype: T.DataType) -> Column:
    """A DATE from a column that is either a date or date text."""
    if isinstance(dtype, T.DateType):
        return c
    if isinstance(dtype, T.TimestampType) or isinstance(dtype, T.TimestampNTZType):
        return F.to_date(c)
    return parse_date_text(c)
