"""The six bronze -> silver cleaning jobs.

Every job runs the same chain on its table spec:

    read -> type fixes -> normalize_missing -> stamp -> require_columns
         -> fill_defaults -> drop personal columns -> date parts -> write

Blanks become NULL before the required-column check, so a blank key drops its row,
and defaults are filled after it, so a default never rescues a row.  The chain is
one narrow stage; the only shuffle is the rebalance before the partitioned write.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from silverline.operators.cleaning import (
    add_date_parts,
    cast_present_columns,
    drop_columns,
    fill_defaults,
    normalize_missing,
    parse_text_columns,
    require_columns,
    stamp,
)
from silverline.plans.specs import SPECS, TableSpec
from silverline.sources.locations import new_run_dir
from silverline.sources.readers import read_table
from silverline.sources.writers import read_written, write_partitioned


# Table name -> file format of its export: "csv", "json" (whole-file documents), "jsonl"
# (a document per line) or "parquet".  Tables without an entry are Parquet.
Formats = Mapping[str, str]


def fix_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply the spec's casts and text-to-number parsing (before any cleaning)."""
    return parse_text_columns(cast_present_columns(df, spec.casts), spec.text_numbers)


def normalized(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Raw rows typed and with blanks turned into NULL: the input of the required check."""
    return normalize_missing(fix_types(df, spec))


def clean_table(df: DataFrame, spec: TableSpec, as_of: _dt.datetime | None = None) -> DataFrame:
    """The silver rows of a raw table (works on batch and streaming frames)."""
    out = normalized(df, spec)
    out = stamp(out, "received_at", as_of)
    out = require_columns(out, spec.required)
    out = fill_defaults(out, spec.fills)
    out = drop_columns(out, spec.drop)
    out = add_date_parts(out, spec.date_source, spec.date_suffix)
    return out.select(*spec.silver_schema().fieldNames())


def read_raw(spark: SparkSession, raw_dir: str, table: str, formats: Formats | None = None) -> DataFrame:
    """One raw table with its declared schema, in the file format named for it."""
    return read_table(spark, raw_dir, table, SPECS[table].schema, (formats or {}).get(table, "parquet"))


def silver_frame(
    spark: SparkSession,
    raw_dir: str,
    table: str,
    as_of: _dt.datetime | None = None,
    formats: Formats | None = None,
) -> DataFrame:
    """Cleaned rows of one raw table, not written anywhere."""
    return clean_table(read_raw(spark, raw_dir, table, formats), SPECS[table], as_of)


def run_silver_job(
    spark: SparkSession,
    raw_dir: str,
    table: str,
    out_path: str,
    as_of: _dt.datetime | None = None,
    formats: Formats | None = None,
) -> DataFrame:
    """Clean one raw table, overwrite ``out_path`` with it and return the written rows."""
    spec = SPECS[table]
    write_partitioned(silver_frame(spark, raw_dir, table, as_of, formats), out_path, spec.partition_columns)
    return read_written(spark, out_path, spec.silver_schema())


def write_silver_layer(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    tables: tuple[str, ...] | None = None,
    as_of: _dt.datetime | None = None,
    formats: Formats | None = None,
) -> dict[str, DataFrame]:
    """Run several silver jobs into ``out_dir/<table>``; returns the written tables."""
    return {t: run_silver_job(spark, raw_dir, t, f"{out_dir}/{t}", as_of, formats) for t in (tables or tuple(SPECS))}


def write_silver_tables(frames: Mapping[str, DataFrame], out_dir: str) -> None:
    """Overwrite ``out_dir/<table>`` with each frame, in the layout of the silver tables.

    The writes run as concurrent Spark jobs, so small tables use slots that large ones
    leave idle."""
    with ThreadPoolExecutor(max_workers=len(frames), thread_name_prefix="silver") as pool:
        writes = [
            pool.submit(write_partitioned, df, f"{out_dir}/{table}", SPECS[table].partition_columns)
            for table, df in frames.items()
        ]
        for write in writes:
            write.result()


def _job(table: str):
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        out = new_run_dir(spark, f"silver_{table}")
        return run_silver_job(spark, raw_dir, table, f"{out}/{table}")

    job.__name__ = f"silver_{table}"
    job.__doc__ = f"Clean raw {table} from ``raw_dir`` into a fresh partitioned silver table and return it."
    return job


silver_departments = _job("departments")
silver_employees = _job("employees")
silver_accounts = _job("accounts")
silver_projects = _job("projects")
silver_tasks = _job("tasks")
silver_salary_history = _job("salary_history")
