"""The two meanings of "missing" used by the pipeline.

Cleaning (``is_blank``) decides which values silver jobs turn into NULL.  Profiling
(``is_missing``) decides which values the quality report counts as missing.  They
differ on purpose: the profile also treats any casing of ``nan`` as missing and counts
empty lists, while cleaning leaves list columns alone.  Both are plain Catalyst
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Placeholder texts that cleaning turns into NULL, compared exactly as stored.
CLEANING_TOKENS = ("", "[]", "{}", "null", "NULL", "None", "N/A", "n/a", "nan", "NaN", "undefined", "UNDEFINED")

# Placeholder texts that the profile counts as missing, compared exactly as stored.
# The profile additionally counts all-space text and any casing of "nan".
PROFILE_TOKENS = ("null", "NULL", "None", "N/A", "n/a", "[]", "{}", "undefined", "UNDEFINED")

# Lower-cased placeholder words recognised by the placeholder census after trimming
# surrounding spaces and tabs.
PLACEHOLDER_WORDS = ("null", "none", "n/a", "[]", "{}", "undefined", "nan")


def _is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def is_blank(c: Column, dtype: T.DataType) -> Column | None:
    """True where silver cleaning replaces the value with NULL.

    Text: NULL, empty or all-space, or exactly one of ``CLEANING_TOKENS``.
    Float and double: NULL or NaN.  Arrays are left alone (returns None).
    Every other type: NULL only.
    """
    if isinstance(dtype, T.ArrayType):
        return None
    if isinstance(dtype, T.StringType):
        return c.isNull() | (F.trim(c) == "") | c.isin(*CLEANING_TOKENS)
    if _is_floating(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_missing(c: Column, dtype: T.DataType) -> Column:
    """True where the quality profile counts the value as missing.

    Text: NULL, empty or all-space, any casing of ``nan`` or exactly one of
    ``PROFILE_TOKENS``.  Float and double: NULL or NaN.  Arrays: NULL or empty.
    Every other type (numbers, booleans, dates, structs, maps): NULL only.
    """
    if isinstance(dtype, T.StringType):
        return c.isNull() | (F.trim(c) == "") | (F.lower(c) == "nan") | c.isin(*PROFILE_TOKENS)
    if _is_floating(dtype):
        return c.isNull() | F.isnan(c)
    if isinstance(dtype, T.ArrayType):
        return c.isNull() | (F.size(c) == 0)
    return c.isNull()


def strip_spaces_and_tabs(c: Column) -> Column:
    """Remove leading and trailing spaces and tabs (Spark's trim strips spaces only)."""
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")


def is_placeholder_form(c: Column) -> Column:
    """True for NULL and for text that, stripped of spaces and tabs, is empty or a
    placeholder word in any casing."""
    stripped = F.lower(strip_spaces_and_tabs(c))
    return c.isNull() | (stripped == "") | stripped.isin(*PLACEHOLDER_WORDS)
