"""Declarative specs for the six raw tables.

A spec holds everything a silver job needs: the raw schema, type fixes, required
columns, fill classes, dropped columns and the output partitioning.  The six
entities are six specs run through one generic job.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

from silverline.operators.cleaning import (
    FILL_BOOL,
    FILL_DATE,
    FILL_FLOAT,
    FILL_INT,
    FILL_LIST,
    FILL_STRING,
)

_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "array<string>": T.ArrayType(T.StringType()),
}


def schema_of(ddl: str) -> T.StructType:
    """A nullable StructType from ``"name type, name type, ..."``."""
    fields = []
    for part in ddl.split(","):
        name, dtype = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[dtype.strip()], True))
    return T.StructType(fields)


@dataclass(frozen=True)
class TableSpec:
    table: str
    schema: T.StructType
    required: tuple[str, ...]
    fills: dict[str, str]
    date_source: str
    date_suffix: str
    drop: tuple[str, ...] = ()
    leading_partitions: tuple[str, ...] = ()
    casts: dict[str, T.DataType] = field(default_factory=dict)
    text_numbers: dict[str, str] = field(default_factory=dict)

    @property
    def job(self) -> str:
        return f"silver_{self.table}"

    @property
    def date_parts(self) -> tuple[str, str, str]:
        s = self.date_suffix
        return (f"year_{s}", f"month_{s}", f"day_{s}")

    @property
    def partition_columns(self) -> tuple[str, ...]:
        return self.leading_partitions + self.date_parts

    def typed_schema(self) -> T.StructType:
        """Raw columns after type fixes, before cleaning."""
        kinds = {"int": T.IntegerType(), "float": T.FloatType(), "long": T.LongType()}
        fields = []
        for f in self.schema.fields:
            dtype = self.casts.get(f.name) or (kinds[self.text_numbers[f.name]] if f.name in self.text_numbers else f.dataType)
            fields.append(T.StructField(f.name, dtype, True))
        return T.StructType(fields)

    def silver_schema(self) -> T.StructType:
        """Columns of the silver output, in order."""
        kept = [f for f in self.typed_schema().fields if f.name not in self.drop]
        extra = [T.StructField("received_at", T.TimestampType(), True)]
        extra += [T.StructField(name, T.IntegerType(), True) for name in self.date_parts]
        return T.StructType(kept + extra)

    def validate(self) -> None:
        names = set(self.schema.fieldNames())
        unknown = [c for c in (*self.required, *self.fills, *self.drop, *self.casts, *self.text_numbers) if c not in names]
        if unknown:
            raise ValueError(f"{self.table}: unknown columns {unknown}")
        if self.date_source not in names:
            raise ValueError(f"{self.table}: unknown date column {self.date_source}")


def _fills(**classes: tuple[str, ...]) -> dict[str, str]:
    out: dict[str, str] = {}
    for kind, cols in classes.items():
        for c in cols:
            out[c] = kind
    return out


DEPARTMENTS = TableSpec(
    table="departments",
    schema=schema_of(
        "id string, name string, budget string, location string, manager_id string, headcount string, "
        "founded_date string, description string, tech_stack string, quarterly_budget string, "
        "yearly_revenue string, cost_center string, region string, office_size string, last_audit_date string"
    ),
    required=("id", "manager_id"),
    fills=_fills(
        **{
            FILL_DATE: ("founded_date", "last_audit_date"),
            FILL_FLOAT: ("budget", "quarterly_budget", "yearly_revenue"),
            FILL_INT: ("headcount", "office_size"),
            FILL_STRING: ("location", "region", "description"),
            FILL_LIST: ("tech_stack",),
        }
    ),
    date_source="founded_date",
    date_suffix="founded_date",
)

EMPLOYEES = TableSpec(
    table="employees",
    schema=schema_of(
        "id string, name string, email string, department_id string, position string, hire_date string, "
        "salary int, performance_score float, skills string, education string, years_experience int, "
        "certifications string, projects_assigned int, is_manager boolean, phone string, address string, "
        "emergency_contact string, emergency_phone string, work_location string, employment_type string, "
        "last_review_date string, next_review_date string, attendance_rate float, overtime_hours int, "
        "training_hours int, sick_days int, vacation_days_used int, vacation_days_remaining int"
    ),
    required=("id", "department_id", "employment_type", "education", "hire_date"),
    fills=_fills(
        **{
            FILL_DATE: ("hire_date", "last_review_date", "next_review_date"),
            FILL_FLOAT: ("performance_score", "attendance_rate"),
            FILL_INT: (
                "projects_assigned",
                "overtime_hours",
                "vacation_days_used",
                "vacation_days_remaining",
                "years_experience",
                "training_hours",
                "sick_days",
            ),
            FILL_STRING: ("position", "work_location"),
            FILL_BOOL: ("is_manager",),
            FILL_LIST: ("skills", "certifications"),
        }
    ),
    # Personal and HR-only fields that silver does not keep.
    drop=(
        "emergency_contact",
        "email",
        "name",
        "phone",
        "address",
        "emergency_phone",
        "sick_days",
        "attendance_rate",
        "training_hours",
    ),
    date_source="hire_date",
    date_suffix="hire_date",
)

ACCOUNTS = TableSpec(
    table="accounts",
    schema=schema_of(
        "id string, company_name string, industry string, contact_person string, email string, phone string, "
        "address string, country string, contract_start_date string, contract_value string, status string, "
        "account_manager_id string, annual_revenue string, employee_count string, last_contact_date string, "
        "customer_since string, churn_risk_score string, satisfaction_score string, payment_history string, "
        "contract_type string, upsell_potential string"
    ),
    required=("id", "account_manager_id"),
    fills=_fills(
        **{
            FILL_DATE: ("contract_start_date", "last_contact_date", "customer_since"),
            FILL_INT: ("contract_value", "annual_revenue", "employee_count"),
            FILL_FLOAT: ("churn_risk_score", "satisfaction_score", "upsell_potential"),
            FILL_STRING: (
                "company_name",
                "industry",
                "contact_person",
                "email",
                "phone",
                "address",
                "country",
                "status",
                "payment_history",
                "contract_type",
            ),
        }
    ),
    date_source="contract_start_date",
    date_suffix="contract_start",
    text_numbers={
        "contract_value": "int",
        "annual_revenue": "int",
        "employee_count": "int",
        "churn_risk_score": "float",
        "satisfaction_score": "float",
        "upsell_potential": "float",
    },
)

PROJECTS = TableSpec(
    table="projects",
    schema=schema_of(
        "id string, name string, department_id string, client_id string, start_date date, end_date date, "
        "status string, budget bigint, priority string, description string, technologies array<string>, "
        "team_size bigint, risk_level string, success_metrics string, actual_cost double, "
        "estimated_completion_date date, project_type string, complexity string, dependencies bigint, "
        "milestones_completed bigint, total_milestones bigint, quality_score double, "
        "customer_feedback string, resource_utilization double"
    ),
    required=("id", "department_id", "client_id"),
    fills=_fills(
        **{
            FILL_DATE: ("start_date", "end_date", "estimated_completion_date"),
            FILL_FLOAT: ("budget", "actual_cost", "quality_score", "resource_utilization"),
            FILL_INT: ("team_size", "milestones_completed", "total_milestones", "dependencies"),
            FILL_STRING: (
                "name",
                "status",
                "priority",
                "description",
                "risk_level",
                "success_metrics",
                "project_type",
                "complexity",
                "customer_feedback",
            ),
            FILL_LIST: ("technologies",),
        }
    ),
    date_source="start_date",
    date_suffix="start_date",
    leading_partitions=("status",),
    casts={
        "budget": T.DoubleType(),
        "team_size": T.IntegerType(),
        "dependencies": T.IntegerType(),
        "milestones_completed": T.IntegerType(),
        "total_milestones": T.IntegerType(),
    },
)

TASKS = TableSpec(
    table="tasks",
    schema=schema_of(
        "id string, project_id string, name string, description string, status string, priority string, "
        "assigned_to string, created_date string, due_date string, estimated_hours int, actual_hours int, "
        "dependencies string, tags string"
    ),
    required=("id", "project_id", "assigned_to"),
    fills=_fills(
        **{
            FILL_DATE: ("created_date", "due_date"),
            FILL_INT: ("estimated_hours", "actual_hours", "dependencies"),
            FILL_STRING: ("name", "description", "status", "priority"),
            FILL_LIST: ("tags",),
        }
    ),
    date_source="created_date",
    date_suffix="created_date",
)

SALARY_HISTORY = TableSpec(
    table="salary_history",
    schema=schema_of(
        "id string, employee_id string, salary bigint, effective_date date, change_reason string, "
        "department_id string, position string, currency string, bonus_amount bigint, stock_options bigint"
    ),
    required=("id", "employee_id", "department_id"),
    fills=_fills(
        **{
            FILL_DATE: ("effective_date",),
            FILL_FLOAT: ("salary", "bonus_amount", "stock_options"),
            FILL_STRING: ("change_reason", "position", "currency"),
        }
    ),
    date_source="effective_date",
    date_suffix="effective_date",
)

# The six raw tables in the order jobs process them.
SPECS: dict[str, TableSpec] = {
    s.table: s for s in (DEPARTMENTS, EMPLOYEES, ACCOUNTS, PROJECTS, TASKS, SALARY_HISTORY)
}
RAW_TABLES = tuple(SPECS)

for _spec in SPECS.values():
    _spec.validate()
