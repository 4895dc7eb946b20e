"""Marts over delivery work: what clients get, what work costs, and how late tasks arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverline.functions.dates import date_sentinel, parse_date_text
from silverline.plans.silver import silver_frame
from silverline.sources.locations import new_run_dir
from silverline.sources.readers import read_table

WORKING_HOURS_A_YEAR = 2080


def client_totals(accounts: DataFrame, projects: DataFrame, tasks: DataFrame) -> DataFrame:
    """Contract value beside projects, budget, cost, tasks and hours, per cleaned account row.

    A project or task that was sent again counts once; of a project's revisions the
    largest budget and cost count.  Tasks are summed per project before they meet the
    projects, so a project with many tasks costs one row in the join."""
    per_project = (
        tasks.groupBy("project_id", F.col("id").alias("task_id"))
        .agg(F.max("actual_hours").alias("hours"))
        .groupBy("project_id")
        .agg(F.count(F.lit(1)).alias("tasks"), F.sum("hours").alias("hours"))
    )
    per_client = (
        projects.groupBy("client_id", F.col("id").alias("project_id"))
        .agg(F.max("budget").alias("budget"), F.max("actual_cost").alias("actual_cost"))
        .join(per_project, "project_id", "left")
        .groupBy("client_id")
        .agg(
            F.count(F.lit(1)).alias("projects"),
            F.sum("budget").alias("total_budget"),
            F.sum("actual_cost").alias("total_actual_cost"),
            F.sum("tasks").alias("tasks"),
            F.sum("hours").alias("total_actual_hours"),
        )
    )
    totals = {
        "projects": "long",
        "total_budget": "double",
        "total_actual_cost": "double",
        "tasks": "long",
        "total_actual_hours": "long",
    }
    return accounts.join(per_client, accounts["id"] == per_client["client_id"], "left").select(
        accounts["id"].alias("account_id"),
        "company_name",
        "industry",
        accounts["status"],
        "contract_value",
        *[F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c) for c, kind in totals.items()],
    )


def client_mart(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the client mart from cleaned tables, write it as Parquet and return it."""
    mart = client_totals(*(silver_frame(spark, raw_dir, t) for t in ("accounts", "projects", "tasks")))
    path = f"{new_run_dir(spark, 'client_mart')}/client_mart"
    mart.write.mode("overwrite").parquet(path)
    return spark.read.schema(mart.schema).parquet(path)


def salaries_on_days(history: DataFrame, days: DataFrame) -> DataFrame:
    """``employee_id``, ``day``, ``salary`` and ``currency`` valid then, for the days asked.

    Both sides hold at most one row per employee and calendar day, so the window over
    one employee stays small however many records or tasks there are."""
    paid = history.where((F.col("salary") > 0) & (F.col("effective_date") != date_sentinel()))
    records = paid.groupBy("employee_id", F.col("effective_date").alias("day")).agg(
        F.max(F.struct("salary", "id", "currency")).alias("record")
    )
    events = records.withColumn("asked", F.lit(False)).unionByName(
        days.distinct().withColumn("asked", F.lit(True)), allowMissingColumns=True
    )
    until_day = Window.partitionBy("employee_id").orderBy("day", "asked")
    latest = F.last("record", ignorenulls=True).over(until_day)
    return (
        events.withColumn("record", latest)
        .where("asked and record is not null")
        .select("employee_id", "day", "record.salary", "record.currency")
    )


def labour_costs(tasks: DataFrame, history: DataFrame) -> DataFrame:
    """Cost of the hours worked per project and currency, at the assignee's salary then.

    Each task id counts once.  Work without a known salary or date has neither a
    currency nor a cost."""
    worked = (
        tasks.where("actual_hours > 0")
        .groupBy("id")
        .agg(F.max(F.struct("project_id", "assigned_to", "created_date", "actual_hours")).alias("t"))
        .select("t.*")
    )
    created = parse_date_text(F.col("created_date"))
    hours = worked.groupBy(
        "project_id", F.col("assigned_to").alias("employee_id"), F.when(F.year(created) > 0, created).alias("day")
    ).agg(F.count(F.lit(1)).alias("tasks"), F.sum("actual_hours").alias("hours"))
    days = hours.where("day is not null").select("employee_id", "day")
    priced = hours.join(salaries_on_days(history, days), ["employee_id", "day"], "left")
    return priced.groupBy("project_id", "currency").agg(
        F.sum("tasks").alias("tasks"),
        F.sum("hours").alias("actual_hours"),
        (F.sum(F.col("hours") * F.col("salary").cast("double")) / WORKING_HOURS_A_YEAR).alias("labour_cost"),
    )


def project_labour_cost(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated labour cost per project, from cleaned tasks and salary history."""
    return labour_costs(silver_frame(spark, raw_dir, "tasks"), silver_frame(spark, raw_dir, "salary_history"))


def late_arrivals(tasks: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Arrivals of tasks dated before a task that came on an earlier day, with the days between.

    Arrivals are counted per task and day before the join, so a task that is sent again
    and again costs one row a day; the running latest date is taken over one row per
    calendar day."""
    created = parse_date_text(F.col("created_date"))
    dated = (
        tasks.groupBy(F.col("id").alias("task_id"))
        .agg(F.max(F.when(F.year(created) > 0, created)).alias("created_on"))
        .where("created_on is not null")
    )
    counted = arrivals.groupBy("task_id", "arrived_on").agg(F.count(F.lit(1)).cast("int").alias("copies"))
    arrived = counted.join(dated, "task_id")
    earlier = Window.orderBy("arrived_on").rowsBetween(Window.unboundedPreceding, -1)
    latest = (
        arrived.groupBy("arrived_on")
        .agg(F.max("created_on").alias("day_latest"))
        .select("arrived_on", F.max("day_latest").over(earlier).alias("latest_before"))
    )
    late = arrived.join(latest, "arrived_on").where("created_on < latest_before")
    return late.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "task_id",
        "arrived_on",
        "created_on",
        "latest_before",
        F.datediff("latest_before", "created_on").alias("days_late"),
    )


def late_task_arrivals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Late arrivals in the delivery log of the raw tasks, to size a streaming watermark."""
    return late_arrivals(read_table(spark, raw_dir, "tasks"), read_table(spark, raw_dir, "task_arrivals"))
