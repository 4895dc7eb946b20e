"""Silver tables made consistent with each other: known parents only, one spelling a category."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.plans.silver import silver_frame, write_silver_tables
from silverline.plans.specs import RAW_TABLES
from silverline.sources.locations import new_run_dir

# Child table -> {reference column: parent table}; parents come before their children.
PARENTS = {
    "employees": {"department_id": "departments"},
    "projects": {"department_id": "departments", "client_id": "accounts"},
    "tasks": {"project_id": "projects", "assigned_to": "employees"},
    "salary_history": {"employee_id": "employees"},
}

CATEGORIES = {
    "departments": ("region", "location"),
    "employees": ("position", "education", "employment_type", "work_location"),
    "accounts": ("industry", "country", "status", "payment_history", "contract_type"),
    "projects": ("status", "priority", "risk_level", "project_type", "complexity"),
    "tasks": ("status", "priority"),
    "salary_history": ("change_reason", "position", "currency"),
}

# Forms of category text that say nothing.
UNKNOWN_FORMS = ("", "unknown", "null", "none", "n/a", "nan", "undefined", "[]", "{}")


def with_unknown_parents(child: DataFrame, parent_ids: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``unknown_parents``: the reference columns whose value is no parent's id.

    ``parent_ids`` maps each reference column to a frame of distinct ``id`` values.  When
    these are read from files, adaptive execution can split a reference that many rows share."""
    out, marks = child, []
    for i, (column, ids) in enumerate(parent_ids.items()):
        known = ids.select(F.col("id").alias(f"__parent{i}"))
        out = out.join(known, F.col(column) == F.col(f"__parent{i}"), "left")
        marks.append(F.when(F.col(f"__parent{i}").isNull(), F.lit(column)))
    return out.select(*child.columns, F.array_compact(F.array(*marks)).alias("unknown_parents"))


def keep_known_parents(tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the rows of the six silver ``tables`` whose parents are all kept; return the others.

    Returns one row per rejected row: ``table_name``, ``id`` and ``unknown_parents``.  Each table is
    judged once and stored; kept rows, rejected rows and ids are read from there."""
    kept, rejected, ids = {}, [], {}
    for table in RAW_TABLES:
        rows = tables[table]
        if table in PARENTS:
            judged = with_unknown_parents(rows, {c: ids[parent] for c, parent in PARENTS[table].items()})
            judged = _written(judged, f"{out_dir}/judged/{table}")
            unknown = F.size("unknown_parents") > 0
            rejected.append(judged.where(unknown).select(F.lit(table).alias("table_name"), "id", "unknown_parents"))
            rows = judged.where(~unknown).drop("unknown_parents")
        kept[table] = rows
        if any(table in parents.values() for parents in PARENTS.values()):
            ids[table] = _written(rows.select("id").distinct(), f"{out_dir}/ids/{table}")
    write_silver_tables(kept, f"{out_dir}/silver")
    return reduce(DataFrame.unionByName, rejected)


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def silver_with_known_parents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the cleaned tables without dangling references and list the rejected rows."""
    tables = {t: silver_frame(spark, raw_dir, t) for t in RAW_TABLES}
    return keep_known_parents(tables, new_run_dir(spark, "silver_with_known_parents"))


def category_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every value of the category columns with its standard spelling and number of rows.

    Values that differ in case, padding, underscores or line breaks alone get the
    spelling of most rows, or the first in code point order among equals."""
    counts = [
        df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in CATEGORIES[t]])))
        .where("value is not null")
        .groupBy(F.lit(t).alias("table_name"), "column", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
        for t, df in tables.items()
    ]
    form = F.trim(F.regexp_replace(F.lower("value"), r"[_ \t\r\n]+", " "))
    values = reduce(DataFrame.unionByName, counts).withColumn("form", form)
    group = ["table_name", "column", "form"]
    common = values.groupBy(*group).agg(F.min(F.struct((-F.col("rows")).alias("order"), "value"))["value"].alias("common"))
    standard = F.when(F.col("form").isin(*UNKNOWN_FORMS), F.lit("Unknown")).otherwise(F.col("common"))
    return values.join(common, group).select("table_name", "column", "value", standard.alias("standard_value"), "rows")


def with_standard_values(df: DataFrame, table: str, values: DataFrame) -> DataFrame:
    """``df`` with each category column in its standard spelling."""
    changed = values.where((F.col("table_name") == table) & (F.col("value") != F.col("standard_value")))
    out = df
    for column in CATEGORIES[table]:
        spelling = changed.where(F.col("column") == column).select(F.col("value").alias(column), "standard_value")
        out = out.join(spelling, column, "left").withColumn(column, F.coalesce("standard_value", column))
        out = out.drop("standard_value")
    return out.select(*df.columns)


def standardize_categories(tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write silver ``tables`` with standard category values; return the mapping used."""
    mapping = _written(category_values(tables), f"{out_dir}/category_values")
    write_silver_tables({t: with_standard_values(df, t, mapping) for t, df in tables.items()}, f"{out_dir}/silver")
    return mapping


def standardized_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the cleaned tables with one spelling per category and return the mapping."""
    tables = {t: silver_frame(spark, raw_dir, t) for t in RAW_TABLES}
    return standardize_categories(tables, new_run_dir(spark, "standardized_categories"))
