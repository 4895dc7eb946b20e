"""Reports for planning people: payroll over time, hours ahead, and who suits which project."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverline.functions.dates import date_sentinel, parse_date_text
from silverline.functions.lists import json_string_list
from silverline.plans.silver import silver_frame

CANDIDATES = 5

#: Projects, and employees, that are compared in one task at most, about.
PART_ROWS = 50_000


def monthly_payroll(history: DataFrame) -> DataFrame:
    """Employees and salaries in force at each month's end, per department and currency.

    An employee's last record of a month holds until the next month with one.  Only the months in which
    a department's totals change are summed; the months between repeat the running
    totals, so the work does not grow with the time that records stay in force."""
    paid = history.where((F.col("salary") > 0) & (F.col("effective_date") != date_sentinel()))
    month = F.trunc("effective_date", "month").alias("month")
    last = paid.groupBy("employee_id", month).agg(
        F.max(F.struct("effective_date", "salary", "id", "department_id", "currency")).alias("r")
    )
    replaced = F.lead("month").over(Window.partitionBy("employee_id").orderBy("month"))
    place = ["department_id", "currency"]
    held = last.select("month", replaced.alias("until"), "r.department_id", "r.currency", "r.salary")
    changes = held.select(
        *place,
        F.inline(
            F.array(
                F.struct("month", F.lit(1).alias("people"), F.col("salary").alias("pay")),
                F.struct(F.col("until").alias("month"), F.lit(-1).alias("people"), (-F.col("salary")).alias("pay")),
            )
        ),
    ).where("month is not null")
    changed = changes.groupBy(*place, "month").agg(F.sum("people").alias("people"), F.sum("pay").alias("pay"))
    by_month = Window.partitionBy(*place).orderBy("month")
    end = paid.agg(F.max(F.trunc("effective_date", "month"))).scalar()
    totals = changed.select(
        *place,
        "month",
        F.add_months(F.lead("month").over(by_month), -1).alias("before_next"),
        F.sum("people").over(by_month).alias("employees"),
        F.sum("pay").over(by_month).alias("total_salary"),
    ).where("employees > 0")
    months = F.sequence("month", F.coalesce("before_next", end), F.expr("interval 1 month"))
    return totals.select(F.explode(months).alias("month"), *place, "employees", "total_salary").withColumn(
        "month", F.last_day("month")
    )


def payroll_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Headcount and salaries at every month's end, from the cleaned salary history."""
    return monthly_payroll(silver_frame(spark, raw_dir, "salary_history"))


def planned_hours(tasks: DataFrame) -> DataFrame:
    """Hours planned per assignee and week, each task's estimate spread evenly over its days.

    A task id counts once.  Tasks without two dates in order are summed in a row without a week."""
    once = tasks.groupBy("id").agg(F.max(F.struct("assigned_to", "created_date", "due_date", "estimated_hours")).alias("t"))
    dates = once.select("t.*").select(
        "assigned_to",
        F.coalesce("estimated_hours", F.lit(0)).alias("hours"),
        *[F.nullif(parse_date_text(F.col(c)), date_sentinel()).alias(c) for c in ("created_date", "due_date")],
    )
    dated = F.col("created_date") <= F.col("due_date")
    weeks = F.sequence(F.trunc("created_date", "week"), F.col("due_date"), F.expr("interval 7 days"))
    spread = dates.withColumn("week", F.explode_outer(F.when(dated, weeks)))
    first, last = F.greatest("created_date", "week"), F.least("due_date", F.date_add("week", 6))
    share = (F.datediff(last, first) + 1) / (F.datediff("due_date", "created_date") + 1)
    hours = F.when(F.col("week").isNull(), F.col("hours")).otherwise(F.col("hours") * share)
    return spread.groupBy("assigned_to", "week").agg(F.count(F.lit(1)).alias("tasks"), F.sum(hours).alias("planned_hours"))


def weekly_workload(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Planned hours per employee and week over the cleaned tasks."""
    return planned_hours(silver_frame(spark, raw_dir, "tasks"))


def _names(lists: Column) -> Column:
    """Different names in some lists of names, lower-cased, without surrounding spaces, in order."""
    tidy = F.transform(F.flatten(lists), lambda name: F.lower(F.trim(name)))
    return F.array_sort(F.array_distinct(F.filter(tidy, lambda name: name != "")))


def _with_shared(rows: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """Rows whose list in ``column`` holds some of ``names``, with the list reduced to those."""
    lists = rows.select(column).distinct().select(column, F.explode(column).alias("name")).join(names, "name")
    shared = lists.groupBy(column).agg(F.array_sort(F.collect_list("name")).alias("shared"))
    return rows.join(shared, column).drop(column).withColumnRenamed("shared", column)


def _best_in_part(teams: pa.Table, people: pa.Table) -> pa.Table:
    """The best of some people for each of some lists of technologies."""
    # As in Spark, a missing id comes first and missing years come last.
    people = people.append_column("named", people.column("employee_id").is_valid())
    people = people.sort_by([("years_experience", "descending"), ("named", "ascending"), ("employee_id", "ascending")])
    skills = people.column("skills").combine_chunks()
    names = skills.flatten().dictionary_encode()
    of_name = names.indices.to_numpy()
    order = np.argsort(of_name, kind="stable")
    knowing = np.split(skills.value_parent_indices().to_numpy()[order], np.cumsum(np.bincount(of_name))[:-1])
    who_knows = dict(zip(names.dictionary.to_pylist(), knowing))
    rows, chosen = [], []
    for row, wanted in enumerate(teams.column("technologies").to_pylist()):
        known = [who_knows[name] for name in wanted if name in who_knows]
        matched = np.bincount(np.concatenate(known)) if known else np.zeros(0, dtype=np.int64)
        found: list[int] = []
        for size in range(len(known), 0, -1):
            found += np.flatnonzero(matched == size)[: CANDIDATES - len(found)].tolist()
            if len(found) == CANDIDATES:
                break
        rows += [row] * len(found)
        chosen += found
    best = people.select(["skills", "employee_id", "years_experience"]).take(pa.array(chosen, pa.int64()))
    best = best.add_column(0, "technologies", teams.column("technologies").take(pa.array(rows, pa.int64())))
    names = pa.list_(pa.field("element", pa.string()))
    return best.cast(pa.schema({"technologies": names, "skills": names, "employee_id": pa.string(), "years_experience": pa.int32()}))


def best_matches(projects: DataFrame, employees: DataFrame) -> DataFrame:
    """The employees who know most of each project's technologies, up to five a project.

    Only names that both sides have can match.  Projects and employees that are equal in these are compared
    once, and only the five best employees of each set of skills can be among a project's five.
    The sets are compared part by part, and each part gives at most five employees for a
    set of technologies, so the pairs themselves are neither shuffled nor written."""
    uses = projects.groupBy(F.col("id").alias("project_id")).agg(_names(F.collect_set("technologies")).alias("technologies"))
    people = employees.groupBy(F.col("id").alias("employee_id")).agg(
        _names(F.collect_set(json_string_list(F.col("skills")))).alias("skills"), F.max("years_experience").alias("years_experience")
    )
    wanted = projects.select(F.explode(_names(F.array("technologies"))).alias("name")).distinct()
    known = employees.select(F.explode(_names(F.array(json_string_list(F.col("skills"))))).alias("name")).distinct()
    names = wanted.join(known, "name")
    uses, people = _with_shared(uses, "technologies", names), _with_shared(people, "skills", names)
    seniority = [F.desc("years_experience"), F.asc("employee_id")]
    alike = Window.partitionBy("skills").orderBy(*seniority)
    senior = people.withColumn("place", F.row_number().over(alike)).where(F.col("place") <= CANDIDATES).drop("place")
    team_parts, people_parts = projects.count() // PART_ROWS + 1, employees.count() // PART_ROWS + 1

    def parts(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    teams = uses.select("technologies").distinct().withColumns({"team_part": F.pmod(F.xxhash64("technologies"), F.lit(team_parts)).cast("int"), "people_part": parts(people_parts)})
    senior = senior.withColumns({"team_part": parts(team_parts), "people_part": F.pmod(F.xxhash64("employee_id"), F.lit(people_parts)).cast("int")})
    part = ["team_part", "people_part"]
    schema = "technologies array<string>, skills array<string>, employee_id string, years_experience int"
    pairs = teams.groupBy(*part).cogroup(senior.groupBy(*part)).applyInArrow(_best_in_part, schema)
    ranked = pairs.withColumn("matched", F.array_sort(F.array_intersect("technologies", "skills")))
    order = Window.partitionBy("technologies").orderBy(F.desc(F.size("matched")), *seniority)
    best = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= CANDIDATES)
    return uses.join(best, "technologies").select("project_id", "rank", "employee_id", "matched", "years_experience")


def project_staffing(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Five suggested employees per project, from cleaned projects and employees."""
    return best_matches(silver_frame(spark, raw_dir, "projects"), silver_frame(spark, raw_dir, "employees"))


def project_peaks(projects: DataFrame) -> DataFrame:
    """The most projects that each department ran at once, and when it first did.

    A project runs from its start to its end date, both included, or goes on without an end date.  A
    project id counts once.  Returns ``department_id``, ``projects``, ``peak_projects``, ``peak_from`` and ``peak_until`` (NULL while
    the peak lasts).  Projects without a start date, or that end before it, are left out.  Only
    the days on which a department's number of projects changes are put in order."""
    once = projects.groupBy("id").agg(F.max(F.struct("start_date", "end_date", "department_id")).alias("p")).select("p.*")
    periods = once.select("department_id", *[F.nullif(F.col(c), date_sentinel()).alias(c) for c in ("start_date", "end_date")])
    periods = periods.where("start_date is not null and (end_date is null or end_date >= start_date)")
    begins = F.struct(F.col("start_date").alias("day"), F.lit(1).alias("change"), F.lit(1).alias("begun"))
    ends = F.struct(F.date_add("end_date", 1).alias("day"), F.lit(-1).alias("change"), F.lit(0).alias("begun"))
    daily = (
        periods.select("department_id", F.inline(F.array(begins, ends)))
        .where("day is not null")
        .groupBy("department_id", "day")
        .agg(F.sum("change").alias("change"), F.sum("begun").alias("begun"))
    )
    by_day = Window.partitionBy("department_id").orderBy("day")
    running = daily.withColumn("running", F.sum("change").over(by_day))
    # A day on which as many projects end as begin does not end a peak.
    stretches = running.withColumn("stretch", F.sum(F.when(F.col("change") != 0, 1).otherwise(0)).over(by_day))
    levels = stretches.groupBy("department_id", "stretch").agg(
        F.min("day").alias("day"), F.first("running").alias("running"), F.sum("begun").alias("begun")
    )
    until = F.date_add(F.lead("day").over(by_day), -1)
    best = F.struct("running", (-F.unix_date("day")).alias("order"), F.col("day").alias("first"), F.col("until").alias("last"))
    return (
        levels.withColumn("until", until)
        .groupBy("department_id")
        .agg(F.sum("begun").alias("projects"), F.max(best).alias("best"))
        .select("department_id", "projects", F.col("best.running").alias("peak_projects"), F.col("best.first").alias("peak_from"), F.col("best.last").alias("peak_until"))
    )


def peak_project_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each department's busiest period by number of projects, over the cleaned projects."""
    return project_peaks(silver_frame(spark, raw_dir, "projects"))
