"""Job-level checks: written layouts, mart arithmetic on hand-built rows,
approximate queries against exact answers, and the odd tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from silverline.plans import  silver
from silverline.plans.specs import SPECS


def test_projects_partition_by_status_then_start_date(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    written = silver.run_silver_job(spark, sf001, "projects", f"{out}/projects")
    top = os.listdir(f"{out}/projects")
    assert any(d.startswith("status=") for d in top)
    assert written.columns == SPECS["projects"].silver_schema().fieldNames()
    assert written.where(F.col("year_start_date") == 0).count() == written.where(
        F.col("start_date").cast("string") == "0000-01-01"
    ).count()


def _mart_inputs(spark):
    departments = spark.createDataFrame(
        [
            ("d1", "Sales", "100", "50", "East"),
            ("d2", "Ops", "1,200", "CC1234", "West"),
            ("d3", "Ops", "12.9", "20", "West"),
            ("d3", "Ops", "12.9", "20", "West"),
            ("d4", "Idle", "10", "1", "North"),
        ],
        "id string, name string, budget string, cost_center string, region string",
    )
    employees = spark.createDataFrame(
        [
            ("e1", "d1", "Eng", 100, 4.0, 2),
            ("e2", "d1", "Eng", None, 2.0, 1),
            ("e3", "d1", "Mgr", 300, 0.0, 0),
            ("e4", "d2", "Eng", 50, 3.0, 5),
            ("e5", "d3", "Eng", 70, 1.0, 1),
            ("e6", "nowhere", "Eng", 10, 1.0, 1),
        ],
        "id string, department_id string, position string, salary int, performance_score float, projects_assigned int",
    )
    return employees, departments
