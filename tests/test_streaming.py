"""Streaming jobs: stopping and resuming loses and repeats nothing, and the final
state equals the batch result over the whole table."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from silverline.plans.silver import run_silver_job, silver_frame
from silverline.streaming.silver_stream import start_silver_stream
from silverline.sources.writers import publish, read_published, read_written
from silverline.plans.specs import SPECS

STAMPS = ("received_at", "gold_processed_at")


def _split_arrivals(src_dir: str, table: str, raw_dir: str, parts: int) -> list[tuple]:
    """Cut a raw table into (path, rows) arrivals named <table>-<n>.parquet."""
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    step = -(-data.num_rows // parts)
    return [
        (os.path.join(raw_dir, f"{table}-{i:04d}.parquet"), data.slice(i * step, step)) for i in range(parts)
    ]


def _rows(df, drop=STAMPS):
    cols = [c for c in df.columns if c not in drop]
    return sorted(tuple(r) for r in df.select([F.col(c).cast("string") for c in cols]).collect())


def test_silver_stream_resumes_without_loss_or_repeats(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw, out = os.path.join(scratch, "raw"), os.path.join(scratch, "out")
    os.makedirs(raw)
    arrivals = _split_arrivals(sf001, "tasks", raw, 3)
    for path, part in arrivals[:2]:
        pq.write_table(part, path)
    start_silver_stream(spark, raw, "tasks", f"{out}/tasks", f"{out}/_ck", available_now=True).awaitTermination()
    # Restart with the same checkpoint after one more file arrives.
    path, part = arrivals[2]
    pq.write_table(part, path)
    start_silver_stream(spark, raw, "tasks", f"{out}/tasks", f"{out}/_ck", available_now=True).awaitTermination()
    streamed = read_written(spark, f"{out}/tasks", SPECS["tasks"].silver_schema())
    assert _rows(streamed) == _rows(silver_frame(spark, sf001, "tasks"))


def test_failed_publish_leaves_the_published_version(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for n in (3, 4):
        publish(spark.range(n), path)
    schema = spark.range(1).schema
    before = read_published(spark, path, schema)
    with pytest.raises(Exception, match="broken"):
        publish(spark.range(5).withColumn("id", F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("broken")))), path)
    assert read_published(spark, path, schema).count() == 4
    publish(spark.range(6), path)
    assert (before.count(), read_published(spark, path, schema).count()) == (4, 6)
