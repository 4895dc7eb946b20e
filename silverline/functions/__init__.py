"""Column-level building blocks: missing-value tests, text parsers and codes."""

from silverline.functions.missing import (
    CLEANING_TOKENS,
    PROFILE_TOKENS,
    is_blank,
    is_missing,
    is_placeholder_form,
)
from silverline.functions.dates import DATE_SENTINEL, date_sentinel, parse_date_text, to_date_value
from silverline.functions.numbers import (
    decimal_text_to_float,
    decimal_text_to_long,
    integer_text_to_int,
)
from silverline.functions.education import EDUCATION_LEVELS, education_level

__all__ = [
    "CLEANING_TOKENS",
    "PROFILE_TOKENS",
    "DATE_SENTINEL",
    "EDUCATION_LEVELS",
    "date_sentinel",
    "decimal_text_to_float",
    "decimal_text_to_long",
    "education_level",
    "integer_text_to_int",
    "is_blank",
    "is_missing",
    "is_placeholder_form",
    "parse_date_text",
    "to_date_value",
]
