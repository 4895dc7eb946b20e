"""Continuously updated missing-value profile of the raw tables.

Each raw table is one streaming query holding a single running aggregate (row count
plus one missing count per column) in its checkpointed state.  After every
micro-batch the table's graded rows are published as a new version of its part of the
report, so readers always find whole tables and a replayed batch publishes the same
rows instead of counting twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from silverline.functions.missing import is_missing
from silverline.operators.profile import REPORT_SCHEMA, grade
from silverline.plans.specs import RAW_TABLES, SPECS
from silverline.sources.locations import new_run_dir
from silverline.sources.readers import stream_table
from silverline.sources.writers import publish, read_published


def _publisher(report_path: str, datasource: str, names: list[str]):
    def publish_report(batch: DataFrame, epoch_id: int) -> None:
        rows = [
            F.struct(F.lit(n).alias("column"), F.col(f"__m{i}").alias("null_count"), F.col("__rows").alias("count"))
            for i, n in enumerate(names)
        ]
        long = batch.select(F.lit(datasource).alias("datasource"), F.inline(F.array(*rows)))
        publish(grade(long).coalesce(1), report_path, part=datasource)

    return publish_report


def start_quality_stream(
    spark: SparkSession,
    raw_dir: str,
    table: str,
    report_path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the running profile of one raw table."""
    spec = SPECS[table]
    stream = stream_table(spark, raw_dir, table, spec.schema)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(is_missing(F.col(f.name), f.dataType)).alias(f"__m{i}") for i, f in enumerate(spec.schema.fields)]
    running = stream.agg(*aggs)
    writer = (
        running.writeStream.outputMode("complete")
        .foreachBatch(_publisher(report_path, table, spec.schema.fieldNames()))
        .option("checkpointLocation", checkpoint)
        .queryName(f"quality_{table}_stream")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_report(spark: SparkSession, report_path: str) -> DataFrame:
    """The published report (every table's latest running counts)."""
    return read_published(spark, report_path, REPORT_SCHEMA)


def quality_report_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Profile all raw tables as streams until caught up; return the published report."""
    out = new_run_dir(spark, "quality_report_stream")
    queries = [
        start_quality_stream(
            spark, raw_dir, t, f"{out}/quality_report", f"{out}/_checkpoints/{t}", available_now=True
        )
        for t in RAW_TABLES
    ]
    for q in queries:
        q.awaitTermination()
    return read_report(spark, f"{out}/quality_report")
