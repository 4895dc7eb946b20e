"""References found from values: known relationships and hand-built tables."""

from __future__ import annotations

import os

import pytest
from silverline.plans.relations import find_references


def test_limits_blanks_and_long_texts(spark):
    long = "x" * 5000
    keys = spark.createDataFrame([(k, i) for i, k in enumerate([*"abcdefgh", long, long + "y", None, ""])], "code string, n int")
    nine_of_ten = [*"aabbccdd", long, "unknown", None, "", "N/A"]
    eight_of_ten = [*"aabbccdd", "unknown", "other", None, None, " "]
    always = ["a"] * 13
    rows = list(zip(nine_of_ten, eight_of_ten, always, range(13), strict=True))
    uses = spark.createDataFrame(rows, "near string, far string, same string, n int")
    got = find_references({"keys": keys, "uses": uses}).collect()
    assert [tuple(r) for r in got] == [("uses", "near", "keys", "code", 10, 9, 90.0)]


def test_tables_without_text_or_rows(spark):
    numbers = spark.range(3)
    empty = spark.createDataFrame([], "a string, b string")
    assert find_references({"numbers": numbers, "empty": empty}).isEmpty()
