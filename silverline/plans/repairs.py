"""Dates that cleaning left unread, repaired where their layout is known."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.functions.dates import DATE_SENTINEL, parse_date_text
from silverline.operators.cleaning import add_date_parts
from silverline.plans.quality import DATE_TEXT_COLUMNS
from silverline.plans.silver import silver_frame, write_silver_tables
from silverline.plans.specs import SPECS
from silverline.sources.locations import new_run_dir

#: Other layouts of date text, with the places of year, month and day in them.
OTHER_LAYOUTS = {
    r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z": (3, 2, 1),
    r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})\z": (1, 2, 3),
    r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\z": (3, 1, 2),
}


def recovered_date(text: Column) -> Column:
    """The date that text in another layout names: ``d/m/yyyy``, ``yyyy/m/d`` or ``m-d-yyyy``."""
    found = [
        parse_date_text(F.concat_ws("-", *[F.regexp_extract(F.trim(text), layout, place) for place in places]))
        for layout, places in OTHER_LAYOUTS.items()
    ]
    date = F.coalesce(*found)
    return F.when(F.year(date) > 0, date)


def repair_dates(silver: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the silver tables under ``out_dir/silver`` with repaired dates; returns the values replaced.

    What no layout explains becomes the default date.  Rows move to the folder of their new date."""
    reports, repaired = [], {}
    for table, df in silver.items():
        spec, columns = SPECS[table], DATE_TEXT_COLUMNS[table]
        unread = {c: F.col(c).isNotNull() & parse_date_text(F.col(c)).isNull() for c in columns}
        values = [F.when(unread[c], F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))) for c in columns]
        found = df.select(F.inline(F.filter(F.array(*values), lambda v: v.isNotNull())))
        counted = found.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
        reports.append(counted.select(F.lit(table).alias("table_name"), "column", "value", recovered_date(F.col("value")).alias("recovered"), "rows"))
        new = {c: F.coalesce(F.date_format(recovered_date(F.col(c)), "yyyy-MM-dd"), F.lit(DATE_SENTINEL)) for c in columns}
        fixed = df.withColumns({c: F.when(unread[c], new[c]).otherwise(F.col(c)) for c in columns})
        repaired[table] = add_date_parts(fixed, spec.date_source, spec.date_suffix)
    write_silver_tables(repaired, f"{out_dir}/silver")
    report = reports[0]
    for part in reports[1:]:
        report = report.unionByName(part)
    return report


def recover_silver_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Repair the date texts of the cleaned tables, write them and list what was replaced."""
    silver = {table: silver_frame(spark, raw_dir, table) for table in DATE_TEXT_COLUMNS}
    return repair_dates(silver, new_run_dir(spark, "recover_silver_dates"))
