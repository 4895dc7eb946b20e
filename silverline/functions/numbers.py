"""Strict text-to-number parsers.

Raw CSV exports carry numbers as text with junk such as ``1,200``, ``12k`` or
``1.2e6``.  These parsers accept only plain notation and return NULL for anything
else, so they never raise under ANSI mode and never guess.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
INTEGER_TEXT_PATTERN = r"^[+-]?[0-9]+\z"


def decimal_text_to_long(c: Column) -> Column:
    """Trimmed plain decimal text truncated toward zero to BIGINT; other text is NULL.

    The integer part is taken textually, so the truncation is exact for any number
    of fractional digits; values outside the BIGINT range are NULL.
    """
    t = F.trim(c)
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    digits = F.regexp_extract(t, r"^[+-]?([0-9]*)", 1)
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(t.rlike(DECIMAL_TEXT_PATTERN), whole.try_cast(T.LongType()))


def integer_text_to_int(c: Column) -> Column:
    """Trimmed text that is an optional sign and digits within INT range; else NULL."""
    t = F.trim(c)
    return F.when(t.rlike(INTEGER_TEXT_PATTERN), t.try_cast(T.IntegerType()))


def decimal_text_to_float(c: Column) -> Column:
    """Trimmed plain decimal text as FLOAT; other text (including NaN) is NULL."""
    t = F.trim(c)
    return F.when(t.rlike(DECIMAL_TEXT_PATTERN), t.try_cast(T.FloatType()))
