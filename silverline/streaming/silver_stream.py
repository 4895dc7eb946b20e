"""Continuous silver cleaning: raw rows are cleaned as they arrive and appended to
the partitioned silver table.

Cleaning is row-local (no state, no watermark), so late rows are written as soon as
they arrive.  The file sink commits each micro-batch atomically through its
metadata log and the checkpoint records which input files were consumed, so a
restarted query neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from silverline.plans.silver import clean_table
from silverline.plans.specs import SPECS
from silverline.sources.locations import new_run_dir
from silverline.sources.readers import stream_table
from silverline.sources.writers import read_written


DEFAULT_DATE_WRITERS = 16


def start_silver_stream(
    spark: SparkSession,
    raw_dir: str,
    table: str,
    out_path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the streaming silver job for ``table``; returns the running query.

    ``max_files_per_trigger`` bounds the files, and so the rows, of one micro-batch."""
    spec = SPECS[table]
    cleaned = clean_table(stream_table(spark, raw_dir, table, spec.schema, max_files_per_trigger=max_files_per_trigger), spec)
    # Spread each micro-batch over the partition folders so date folders are
    # written in parallel, one writer per folder, instead of every input split
    # writing a file into every folder it touches.  Rows without a date all have the
    # default one, in year 0, so that folder gets several writers.
    year = next(c for c in spec.partition_columns if "year" in c)
    writer_number = F.when(F.col(year).cast("int") == 0, F.pmod(F.hash("id"), F.lit(DEFAULT_DATE_WRITERS))).otherwise(0)
    cleaned = cleaned.repartition(*spec.partition_columns, writer_number)
    writer = (
        cleaned.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(*spec.partition_columns)
        .option("checkpointLocation", checkpoint)
        .queryName(f"{spec.job}_stream")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start(out_path)


def run_silver_stream_once(spark: SparkSession, raw_dir: str, table: str, out_dir: str) -> DataFrame:
    """Process every raw file available now, then return the silver table."""
    query = start_silver_stream(
        spark, raw_dir, table, f"{out_dir}/{table}", f"{out_dir}/_checkpoints/{table}", available_now=True
    )
    query.awaitTermination()
    return read_written(spark, f"{out_dir}/{table}", SPECS[table].silver_schema())


def silver_tasks_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream raw tasks into a fresh silver tasks table and return what was written."""
    return run_silver_stream_once(spark, raw_dir, "tasks", new_run_dir(spark, "silver_tasks_stream"))


def silver_salary_history_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream raw salary history into a fresh silver table and return what was written."""
    return run_silver_stream_once(
        spark, raw_dir, "salary_history", new_run_dir(spark, "silver_salary_history_stream")
    )
