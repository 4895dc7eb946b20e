"""Every version of an employee's record, with the days on which it was the current one."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

VERSION_COLUMNS = ("valid_from", "digest")


def record_versions(export: DataFrame, exported_on: _dt.date, path: str) -> None:
    """Add an employee export to the history at ``path``.

    Only records that differ from the employee's current version are appended; nothing written before
    changes.  Exports come in the order of their dates; adding one again adds nothing.
    Rows without an id are left out.  If an export holds an employee more than once, one record counts:
    the one whose digest is largest."""
    spark = export.sparkSession
    digest = F.sha2(F.to_json(F.struct(*sorted(export.columns)), {"ignoreNullFields": "false"}), 256)
    rows = export.where("id is not null").withColumns({"valid_from": F.lit(exported_on), "digest": digest})
    once = rows.groupBy("id").agg(F.max_by(F.struct(*rows.columns), "digest").alias("r")).select("r.*")
    spark.createDataFrame([], once.schema).write.mode("ignore").parquet(path)
    current = spark.read.schema(once.schema).parquet(path).groupBy("id").agg(F.max_by("digest", "valid_from").alias("current"))
    changed = once.join(current, "id", "left").where("current is null or current <> digest").drop("current")
    changed.write.mode("append").parquet(path)


def employee_periods(spark: SparkSession, path: str) -> DataFrame:
    """All versions at ``path`` with ``valid_from``, ``valid_to`` (the last day, null for current ones) and ``version``."""
    versions = spark.read.parquet(path)
    own = Window.partitionBy("id").orderBy("valid_from")
    periods = versions.withColumns(
        {"version": F.row_number().over(own), "valid_to": F.date_sub(F.lead("valid_from").over(own), 1)}
    )
    others = [c for c in versions.columns if c not in ("id", *VERSION_COLUMNS)]
    return periods.select("id", "version", "valid_from", "valid_to", *others)
