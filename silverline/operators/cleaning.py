"""Cleaning operators applied by the silver jobs.

Each operator is one projection or one filter, so a whole cleaning chain collapses
into a single scan -> filter -> project stage under whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from silverline.functions.dates import DATE_SENTINEL, date_sentinel, to_date_value
from silverline.functions.missing import is_blank
from silverline.functions.numbers import decimal_text_to_float, decimal_text_to_long, integer_text_to_int

# Fill classes: the default written into a NULL field, by class.
FILL_DATE = "date"
FILL_FLOAT = "float"
FILL_INT = "int"
FILL_STRING = "string"
FILL_BOOL = "bool"
FILL_LIST = "list"

TEXT_DEFAULTS = {
    FILL_DATE: DATE_SENTINEL,
    FILL_FLOAT: "0.0",
    FILL_INT: "0",
    FILL_STRING: "Unknown",
    FILL_BOOL: "false",
    FILL_LIST: "Not available",
}


def normalize_missing(df: DataFrame) -> DataFrame:
    """Turn blank values into NULL in every column (arrays are left as they are)."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        blank = is_blank(c, field.dataType)
        cols.append(c if blank is None else F.when(~blank, c).alias(field.name))
    return df.select(*cols)


def stamp(df: DataFrame, column: str = "received_at", as_of: _dt.datetime | None = None) -> DataFrame:
    """Append the processing time: one timestamp for the whole run, or ``as_of``."""
    value = F.current_timestamp() if as_of is None else F.lit(as_of).cast(T.TimestampType())
    return df.withColumn(column, value)


def require_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows where any required column is NULL (run after ``normalize_missing``)."""
    return df.dropna(how="any", subset=list(required)) if required else df


def clean_array(c: Column) -> Column:
    """NULL list -> empty; remove NULL elements and elements empty after trimming spaces.

    Order, repeats, padding and placeholder elements such as ``N/A`` are kept."""
    kept = F.filter(c, lambda x: x.isNotNull() & (F.trim(x) != ""))
    return F.coalesce(kept, F.array().cast(T.ArrayType(T.StringType())))


def fill_value(kind: str, dtype: T.DataType, c: Column) -> Column:
    """The filled column for a fill class, keeping the column's type."""
    if isinstance(dtype, T.ArrayType):
        if kind != FILL_LIST:
            raise ValueError(f"cannot apply fill class {kind!r} to an array column")
        return clean_array(c)
    if isinstance(dtype, T.StringType):
        return F.coalesce(c, F.lit(TEXT_DEFAULTS[kind]))
    if kind == FILL_DATE:
        if not isinstance(dtype, T.DateType):
            raise ValueError(f"date fill needs a date or text column, got {dtype.simpleString()}")
        return F.coalesce(c, date_sentinel())
    if kind in (FILL_FLOAT, FILL_INT):
        if not isinstance(dtype, T.NumericType):
            raise ValueError(f"numeric fill needs a numeric or text column, got {dtype.simpleString()}")
        value = F.lit(0.0 if kind == FILL_FLOAT else 0).cast(dtype)
        if isinstance(dtype, (T.FloatType, T.DoubleType)):
            c = F.nanvl(c, F.lit(None).cast(dtype))
        return F.coalesce(c, value)
    if kind == FILL_BOOL:
        if not isinstance(dtype, T.BooleanType):
            raise ValueError(f"boolean fill needs a boolean or text column, got {dtype.simpleString()}")
        return F.coalesce(c, F.lit(False))
    raise ValueError(f"fill class {kind!r} does not apply to {dtype.simpleString()}")


def fill_defaults(df: DataFrame, fills: Mapping[str, str]) -> DataFrame:
    """Replace NULLs with the default of each column's fill class, in one projection.

    ``fills`` maps column -> fill class; columns not in the table are skipped."""
    types = {f.name: f.dataType for f in df.schema.fields}
    replaced = {
        name: fill_value(kind, types[name], F.col(name)).alias(name) for name, kind in fills.items() if name in types
    }
    return df.select(*[replaced.get(name, F.col(name)) for name in df.columns])


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.drop(*list(columns))


def add_date_parts(df: DataFrame, source: str, suffix: str) -> DataFrame:
    """Append ``year_<suffix>``, ``month_<suffix>`` and ``day_<suffix>`` (INT) from a
    date or date-text column; text that does not parse gives NULL parts."""
    d = to_date_value(F.col(source), df.schema[source].dataType)
    return df.withColumns(
        {
            f"year_{suffix}": F.year(d),
            f"month_{suffix}": F.month(d),
            f"day_{suffix}": F.dayofmonth(d),
        }
    )


def cast_present_columns(df: DataFrame, casts: Mapping[str, T.DataType]) -> DataFrame:
    """``try_cast`` the listed columns that exist; absent columns are skipped."""
    present = {name: F.col(name).try_cast(dtype) for name, dtype in casts.items() if name in df.columns}
    return df.withColumns(present) if present else df


# Text-to-number parsers for raw text columns, by target kind.
TEXT_PARSERS = {
    "int": integer_text_to_int,
    "float": decimal_text_to_float,
    "long": decimal_text_to_long,
}


def parse_text_columns(df: DataFrame, parsers: Mapping[str, str]) -> DataFrame:
    """Type raw text columns with the strict parsers in ``TEXT_PARSERS``."""
    typed = {name: TEXT_PARSERS[kind](F.col(name)) for name, kind in parsers.items() if name in df.columns}
    return df.withColumns(typed) if typed else df
