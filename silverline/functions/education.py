"""Ordinal coding of education titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Recognised education titles, lowest to highest; a title's level is its position
# (1 to 5).  Matching is exact, so variants such as "Bachelors" or " PhD" get level 0.
EDUCATION_LEVELS = ("High School", "Associate's Degree", "Bachelor's Degree", "Master's Degree", "PhD")


def education_level(c: Column) -> Column:
    """INT level 1-5 for a recognised title, 0 for anything else or NULL."""
    expr = F.lit(0)
    for level, title in reversed(list(enumerate(EDUCATION_LEVELS, start=1))):
        expr = F.when(c == F.lit(title), F.lit(level)).otherwise(expr)
    return expr.cast("int")


def is_recognised_education(c: Column) -> Column:
    """True when the text is exactly one of the recognised titles."""
    return F.coalesce(c.isin(*EDUCATION_LEVELS), F.lit(False))
