"""Planning reports, deliveries, date repair and undeclared files: reference SQL and worked answers."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import tempfile

import pytest

from silverline.plans import deliveries, planning, repairs
from silverline.plans.employee_history import employee_periods, record_versions
from silverline.plans.silver import silver_frame
from silverline.plans.specs import RAW_TABLES, SPECS
from silverline.plans.sql import reference_sql
from silverline.plans.undeclared import profile_exports, undeclared_profile
from silverline.sources import read_written
from silverline.sources.readers import read_by_extension
from tests.compare import assert_same_rows, duckdb_rows, spark_rows
from tests.conftest import data_root

SQL = reference_sql("over_silver")


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def silver(request, spark):
    """Cleaned tables and the delivery log as plain Parquet folders, for Spark and DuckDB alike."""
    out, raw = scratch(), os.path.join(data_root(), request.param)
    for t in RAW_TABLES:
        silver_frame(spark, raw, t).write.parquet(f"{out}/{t}.parquet")
    spark.read.parquet(f"{raw}/task_arrivals.parquet").write.parquet(f"{out}/task_arrivals.parquet")
    return out, {t: spark.read.parquet(f"{out}/{t}.parquet") for t in (*RAW_TABLES, "task_arrivals")}


def _matches(df, name, folder):
    assert_same_rows(spark_rows(df, df.columns), duckdb_rows(folder, SQL[name], df.columns))


def test_planning_reports_match_sql(silver):
    folder, t = silver
    _matches(planning.monthly_payroll(t["salary_history"]), "payroll_by_month", folder)
    _matches(planning.planned_hours(t["tasks"]), "weekly_workload", folder)
    _matches(planning.best_matches(t["projects"], t["employees"]), "project_staffing", folder)
    _matches(planning.project_peaks(t["projects"]), "peak_project_load", folder)


def test_staffing_compares_sets_in_parts(spark, monkeypatch):
    monkeypatch.setattr(planning, "PART_ROWS", 40)
    rng = random.Random(3)
    names = [f"tool{i}" for i in range(12)]
    uses = {f"p{i}": rng.sample([*names, "only here"], rng.randint(0, 6)) for i in range(100)}
    people = {f"e{i}": (rng.sample([*names, "only there"], rng.randint(0, 6)), rng.randint(0, 4)) for i in range(150)}
    projects = spark.createDataFrame(list(uses.items()), "id string, technologies array<string>")
    employees = spark.createDataFrame([(e, json.dumps(s), y) for e, (s, y) in people.items()], "id string, skills string, years_experience int")
    wanted = set()
    for project, used in uses.items():
        found = sorted((-len(set(used) & set(s)), -y, e) for e, (s, y) in people.items() if set(used) & set(s))
        wanted |= {(project, rank, e, tuple(sorted(set(used) & set(people[e][0]))), -y) for rank, (_, y, e) in enumerate(found[:5], 1)}
    found = planning.best_matches(projects, employees)
    assert {(r[0], r[1], r[2], tuple(r[3]), r[4]) for r in found.collect()} == wanted


def test_a_peak_lasts_while_projects_replace_each_other(spark):
    day = lambda d: dt.date(2024, 1, d)
    rows = [
        ("a", "x", day(1), day(10)), ("b", "x", day(5), day(7)), ("c", "x", day(8), day(9)),
        ("b", "x", day(5), day(7)), ("d", "x", day(20), day(19)), ("e", "x", None, day(9)),
        ("f", "y", day(3), None), ("g", None, day(2), day(2)),
    ]
    projects = spark.createDataFrame(rows, "id string, department_id string, start_date date, end_date date")
    got = sorted((tuple(r) for r in planning.project_peaks(projects).collect()), key=str)
    assert got == [("x", 3, 2, day(5), day(9)), ("y", 1, 1, day(3), None), (None, 1, 1, day(2), day(2))]


def test_deliveries_match_sql_and_load_once(spark, silver):
    folder, t = silver
    out = scratch()
    early = t["task_arrivals"].where("arrived_on < '2021-01-01'")
    deliveries.load_deliveries(t["tasks"], early, out)
    _matches(deliveries.load_deliveries(t["tasks"], t["task_arrivals"], out), "merge_task_deliveries", folder)
    ids = spark.read.parquet(f"{out}/tasks").select("id")
    brought = t["task_arrivals"].selectExpr("task_id as id").intersect(t["tasks"].select("id"))
    assert ids.count() == ids.distinct().count() == brought.count()
    files = set(spark.read.parquet(f"{out}/tasks").inputFiles())
    _matches(deliveries.load_deliveries(t["tasks"], t["task_arrivals"], out), "merge_task_deliveries", folder)
    assert set(spark.read.parquet(f"{out}/tasks").inputFiles()) == files


def test_dates_are_repaired_once(spark, silver):
    folder, t = silver
    out, tables = scratch(), ("departments", "employees", "accounts", "tasks")
    _matches(repairs.repair_dates({n: t[n] for n in tables}, out), "recover_silver_dates", folder)
    written = {n: read_written(spark, f"{out}/silver/{n}", SPECS[n].silver_schema()) for n in tables}
    assert repairs.repair_dates(written, scratch()).isEmpty()
    assert all(written[n].count() == t[n].count() for n in tables)
    assert written["tasks"].where("year_created_date is null").isEmpty()


def test_slash_dates_have_the_day_first(spark):
    texts = ["03/04/2020", "03-04-2020", " 2020/4/3 ", "31/02/2020", "13-13-2020", "01/01/0000", "TBD", "1/2/2020\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(repairs.recovered_date("t")).collect()
    april, march = dt.date(2020, 4, 3), dt.date(2020, 3, 4)
    assert [r[0] for r in rows] == [april, march, april, None, None, None, None, None]


def test_salary_holds_until_the_next_record(spark):
    day = dt.date
    history = spark.createDataFrame(
        [
            ("1", "a", 100, day(2020, 1, 5), "x", "EUR"),
            ("2", "a", 150, day(2020, 1, 20), "x", "EUR"),  # the later one of the month counts
            ("3", "a", 200, day(2020, 4, 1), "y", "EUR"),
            ("3", "a", 200, day(2020, 4, 1), "y", "EUR"),  # sent twice
            ("4", "b", 70, day(2020, 2, 29), "x", "EUR"),
            ("5", "b", 0, day(2020, 3, 1), "y", "EUR"),  # not a salary
        ],
        "id string, employee_id string, salary long, effective_date date, department_id string, currency string",
    )
    rows = {tuple(r) for r in planning.monthly_payroll(history).collect()}
    assert rows == {
        (day(2020, 1, 31), "x", "EUR", 1, 150),
        (day(2020, 2, 29), "x", "EUR", 2, 220),
        (day(2020, 3, 31), "x", "EUR", 2, 220),
        (day(2020, 4, 30), "x", "EUR", 1, 70),
        (day(2020, 4, 30), "y", "EUR", 1, 200),
    }


def test_hours_are_spread_over_weeks(spark):
    tasks = spark.createDataFrame(
        [("t", "a", "2024-01-05", "2024-01-08", 8), ("t", "a", "2024-01-05", "2024-01-08", 8), ("u", "a", "2024-01-09", "2024-01-08", 3), ("v", "a", "0000-01-01", "2024-01-08", 2), ("w", "a", "2024-01-08", "2024-01-08T10:00", 0)],
        "id string, assigned_to string, created_date string, due_date string, estimated_hours int",
    )
    rows = {tuple(r) for r in planning.planned_hours(tasks).collect()}
    assert rows == {("a", dt.date(2024, 1, 1), 1, 6.0), ("a", dt.date(2024, 1, 8), 2, 2.0), ("a", None, 2, 5.0)}


def test_inferred_json_keeps_lists(spark):
    folder = scratch()
    records = [
        {"id": 1, "tags": ["a", "b"], "ok": True, "note": "line\nbreak, \"quoted\"", "none": None, "mixed": 1},
        {"id": 2.5, "tags": [], "ok": None, "note": "N/A", "none": None, "mixed": "x"},
        {"id": 3, "tags": None, "ok": False, "note": " é ", "none": None, "mixed": None},
    ]
    with open(f"{folder}/export.json", "w") as file:
        json.dump(records, file, indent=1)
    read = read_by_extension(spark, f"{folder}/export.json")
    assert [r.tags for r in read.collect()] == [["a", "b"], [], None] and read.first().note == records[0]["note"]
    rows = {r["column"]: tuple(r)[2:] for r in profile_exports(spark, [f"{folder}/export.json"], f"{folder}/profile").collect()}
    assert rows == {
        "id": ("number", 0, 3, 0.0, "Green"),
        "tags": ("list", 2, 3, 66.67, "Red"),
        "ok": ("boolean", 1, 3, 33.33, "Red"),
        "note": ("text", 1, 3, 33.33, "Red"),
        "none": (None, 3, 3, 100.0, "Red"),
        "mixed": ("text", 1, 3, 33.33, "Red"),
    }


def test_files_of_unknown_kinds_are_refused(spark):
    for name in ("export.xml", "export", "export.CSV"):
        with pytest.raises(ValueError, match="Unsupported file format"):
            undeclared_profile(spark, [name])


def test_only_changed_records_get_a_new_version(spark):
    path = f"{scratch()}/versions"
    schema = "id string, name string, salary int"
    exports = [[("a", "Ann", 1), ("b", "Bo", 1), (None, "?", 1)], [("a", "Ann", 2), ("b", "Bo", 1), ("c", None, None)], [("a", "Ann", 1)]]
    days = [dt.date(2024, 1, day) for day in (1, 8, 15)]
    for rows, day in zip(exports, days):
        for _ in range(2):
            record_versions(spark.createDataFrame(rows, schema), day, path)
    found = {tuple(r) for r in employee_periods(spark, path).collect()}
    before = dt.timedelta(days=1)
    assert found == {
        ("a", 1, days[0], days[1] - before, "Ann", 1),
        ("a", 2, days[1], days[2] - before, "Ann", 2),
        ("a", 3, days[2], None, "Ann", 1),
        ("b", 1, days[0], None, "Bo", 1),
        ("c", 1, days[1], None, None, None),
    }
