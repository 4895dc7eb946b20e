"""Cleaning operators on small hand-built tables, including odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from silverline.functions.dates import parse_date_text
from silverline.functions.numbers import decimal_text_to_long, integer_text_to_int
from silverline.operators.cleaning import (
    FILL_BOOL,
    FILL_DATE,
    FILL_FLOAT,
    FILL_INT,
    FILL_LIST,
    FILL_STRING,
    add_date_parts,
    clean_array,
    fill_defaults,
    normalize_missing,
    require_columns,
)

# The placeholder forms of a blank name; the first row holds a real value.
NAME_FORMS = [
    "Alice",
    None,
    "",
    "   ",
    "nan",
    "NaN",
    "null",
    "NULL",
    "None",
    "N/A",
    "n/a",
    "[]",
    "{}",
    "undefined",
    "UNDEFINED",
]


def _fill_and_drop_rows():
    rows = [(f"id{i}", name, 30, 5000) for i, name in enumerate(NAME_FORMS)]
    rows.append(("id15", "Bob", None, 4000))
    rows.append(("id16", "Carol", 41, None))
    rows += [(None, "Dan", 22, 100), ("", "Eve", 23, 200), (" ", "Fay", 24, 300)]
    return rows


def test_normalize_then_fill_keeps_every_row(spark):
    df = spark.createDataFrame(_fill_and_drop_rows(), "id string, name string, age int, salary int")
    cleaned = fill_defaults(
        normalize_missing(df), {"name": FILL_STRING, "age": FILL_INT, "salary": FILL_INT}
    )
    assert cleaned.count() == 20
    assert cleaned.where(F.col("name").isNull() | F.col("age").isNull() | F.col("salary").isNull()).count() == 0
    assert cleaned.where(F.col("name") == "Unknown").count() == 14


def test_normalize_then_require_id(spark):
    df = spark.createDataFrame(_fill_and_drop_rows(), "id string, name string, age int, salary int")
    assert require_columns(normalize_missing(df), ["id"]).count() == 17


def test_tokens_outside_the_cleaning_list_are_kept(spark):
    forms = ["NAN", "Null", "none", " null ", "\t", "ok"]
    df = spark.createDataFrame([(f,) for f in forms], "v string")
    kept = [r.v for r in normalize_missing(df).collect()]
    assert kept == forms


def test_float_nan_is_blank_and_filled(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (2.5,)], "score double")
    out = fill_defaults(normalize_missing(df), {"score": FILL_FLOAT})
    assert [r.score for r in out.collect()] == [0.0, 0.0, 2.5]


def test_fills_keep_column_types(spark):
    df = spark.createDataFrame(
        [(None, None, None, None, None, None)],
        "budget string, headcount string, hired string, started date, manager boolean, tags string",
    )
    out = fill_defaults(
        df,
        {
            "budget": FILL_FLOAT,
            "headcount": FILL_INT,
            "hired": FILL_DATE,
            "started": FILL_DATE,
            "manager": FILL_BOOL,
            "tags": FILL_LIST,
        },
    )
    row = out.select(
        "budget", "headcount", "hired", F.col("started").cast("string").alias("started"), "manager", "tags"
    ).first()
    assert tuple(row) == ("0.0", "0", "0000-01-01", "0000-01-01", False, "Not available")
    assert dict(out.dtypes)["started"] == "date"


def test_clean_array_keeps_order_repeats_and_tokens(spark):
    df = spark.createDataFrame(
        [(None,), ([],), ([None, " ", "a", "a", "N/A", " b "],)], "tech array<string>"
    )
    out = [r.t for r in df.select(clean_array(F.col("tech")).alias("t")).collect()]
    assert out == [[], [], ["a", "a", "N/A", " b "]]


def test_date_text_parsing(spark):
    cases = {
        "2019-07-15": dt.date(2019, 7, 15),
        " 2019-07-15": dt.date(2019, 7, 15),
        "2019-7-5T09:30:00": dt.date(2019, 7, 5),
        "2019-07-15 10:00": dt.date(2019, 7, 15),
        "15/07/2019": None,
        "2019/07/15": None,
        "07-15-2019": None,
        "2019-02-30": None,
        "2019-13-05": None,
        "2019-04-00": None,
        "0000-00-00": None,
        "TBD": None,
        "2019": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.d for r in df.select("s", parse_date_text(F.col("s")).alias("d")).collect()}
    assert got == cases


def test_date_parts_of_the_sentinel_and_of_bad_text(spark):
    df = spark.createDataFrame([("0000-01-01",), ("TBD",), ("2020-02-29",)], "d string")
    out = add_date_parts(df, "d", "d").collect()
    assert [(r.year_d, r.month_d, r.day_d) for r in out] == [(0, 1, 1), (None, None, None), (2020, 2, 29)]


def test_number_parsers(spark):
    df = spark.createDataFrame(
        [(" 12.7 ",), ("-12.7",), ("1,200",), ("12k",), ("1.2e6",), ("CC1234",), (".5",), ("99999999999999999999",)],
        "v string",
    )
    out = df.select(decimal_text_to_long(F.col("v")).alias("l"), integer_text_to_int(F.col("v")).alias("i")).collect()
    assert [r.l for r in out] == [12, -12, None, None, None, None, 0, None]
    assert [r.i for r in out] == [None, None, None, None, None, None, None, None]
    ints = spark.createDataFrame([(" 500 ",), ("+7",), ("2147483648",)], "v string")
    assert [r.i for r in ints.select(integer_text_to_int(F.col("v")).alias("i")).collect()] == [500, 7, None]
