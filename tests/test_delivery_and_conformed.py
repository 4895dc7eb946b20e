"""Marts over delivery work and silver tables made consistent: known answers and reference SQL."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from silverline.plans import conformed, delivery
from silverline.plans.silver import silver_frame
from silverline.plans.specs import RAW_TABLES, SPECS
from silverline.plans.sql import reference_sql
from silverline.sources import read_written
from tests.compare import assert_same_rows, duckdb_rows, spark_rows
from tests.conftest import data_root

SQL = reference_sql("over_silver")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def silver(request, spark):
    """Cleaned tables as plain Parquet folders, for Spark and DuckDB alike."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in RAW_TABLES:
        silver_frame(spark, os.path.join(data_root(), request.param), t).write.parquet(f"{out}/{t}.parquet")
    return out, {t: spark.read.parquet(f"{out}/{t}.parquet") for t in RAW_TABLES}


def _matches(df, name, folder):
    assert_same_rows(spark_rows(df, df.columns), duckdb_rows(folder, SQL[name], df.columns))


def test_client_totals_match_sql(silver):
    folder, t = silver
    _matches(delivery.client_totals(t["accounts"], t["projects"], t["tasks"]), "client_mart", folder)


def test_labour_costs_match_sql(silver):
    folder, t = silver
    _matches(delivery.labour_costs(t["tasks"], t["salary_history"]), "project_labour_cost", folder)


def test_rows_without_known_parents_match_sql_and_the_rest_is_written(spark, silver):
    folder, t = silver
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rejected = conformed.keep_known_parents(t, out)
    _matches(rejected, "silver_with_known_parents", folder)
    gone = {r.table_name: r["count"] for r in rejected.groupBy("table_name").count().collect()}
    kept = {n: read_written(spark, f"{out}/silver/{n}", SPECS[n].silver_schema()) for n in RAW_TABLES}
    for name in RAW_TABLES:
        assert kept[name].count() + gone.get(name, 0) == t[name].count()
    assert conformed.keep_known_parents(kept, tempfile.mkdtemp(prefix="run-", dir="/tmp")).isEmpty()


def test_standard_categories_match_sql_and_stay_when_repeated(spark, silver):
    folder, t = silver
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _matches(conformed.standardize_categories(t, out), "standardized_categories", folder)
    written = {n: read_written(spark, f"{out}/silver/{n}", SPECS[n].silver_schema()) for n in RAW_TABLES}
    assert conformed.category_values(written).where("value <> standard_value").isEmpty()
    for name in RAW_TABLES:
        others = [c for c in t[name].columns if c not in conformed.CATEGORIES[name]]
        assert written[name].select(others).exceptAll(t[name].select(others)).isEmpty()
        assert written[name].count() == t[name].count()


def test_salary_valid_on_the_day_prices_the_work(spark):
    tasks = spark.createDataFrame(
        [
            ("t1", "p", "e", "2020-03-01", 208),
            ("t1", "p", "e", "2020-03-01", 208),  # sent twice, counts once
            ("t2", "p", "e", "2020-02-29", 208),
            ("t3", "p", "e", "2019-01-01", 5),  # before the first record
            ("t4", "p", "e", "0000-01-01", 7),
            ("t5", "p", "e", "2020-03-01", 0),
        ],
        "id string, project_id string, assigned_to string, created_date string, actual_hours int",
    )
    day = dt.date
    history = spark.createDataFrame(
        [
            ("a", "e", 1000, day(2020, 1, 1), "EUR"),
            ("b", "e", 2000, day(2020, 3, 1), "USD"),
            ("c", "e", 1500, day(2020, 3, 1), "CAD"),  # same day, smaller salary
            ("d", "e", 0, day(2020, 2, 1), "GBP"),
        ],
        "id string, employee_id string, salary long, effective_date date, currency string",
    )
    rows = {tuple(r) for r in delivery.labour_costs(tasks, history).collect()}
    assert rows == {("p", "USD", 1, 208, 200.0), ("p", "EUR", 1, 208, 100.0), ("p", None, 2, 12, None)}


def test_same_day_arrivals_do_not_make_each_other_late(spark):
    tasks = spark.createDataFrame(
        [("new", "2020-05-10"), ("old", "2020-05-01"), ("none", "TBD")], "id string, created_date string"
    )
    day = dt.date
    arrivals = spark.createDataFrame(
        [("new", day(2020, 5, 11)), ("old", day(2020, 5, 11)), ("old", day(2020, 5, 18)), ("old", day(2020, 5, 18)),
         ("none", day(2020, 5, 18)), ("lost", day(2020, 5, 18))],
        "task_id string, arrived_on date",
    )
    late = ("old", day(2020, 5, 18), day(2020, 5, 1), day(2020, 5, 10), 9)
    assert [tuple(r) for r in delivery.late_arrivals(tasks, arrivals).collect()] == [late, late]
