"""Partitioned Parquet sink shared by all jobs."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Shuffle partitions of a write, before adaptive execution joins small ones.  Few folders
#: share one, so only folders that are large themselves are split.  From 2001 on Spark keeps
#: just the mean size of most shuffle blocks, which would hide a large folder.
WRITE_PARTITIONS = 2000


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str], mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet partitioned by ``partition_cols``.

    Rows are rebalanced on the partition columns first, so each output directory is
    written by few tasks (few, large files) while adaptive execution still splits a
    directory that holds a large share of the rows.  A split shuffle partition writes a
    file per part for each of its directories, so there are many partitions: the number
    of files then depends on the directories, not on the size of the table.
    """
    cols = list(partition_cols)
    if cols:
        adaptive = df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
        df = df.hint("rebalance", *([WRITE_PARTITIONS] if adaptive else []), *cols)
    df.write.mode(mode).partitionBy(*cols).parquet(path)


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written table back with its exact schema and column order.

    Partition directory values are typed by ``schema`` rather than inferred, so
    text partitions such as ``007`` stay text and an all-NULL boolean stays boolean.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def publish(df: DataFrame, path: str, partition_cols: Sequence[str] = (), part: str = "all") -> None:
    """Replace the published ``part`` of the result at ``path`` as a whole.

    Every version gets a folder of its own, and a row naming it is added only when it is
    complete.  Readers see the old or the new version, and a failed write leaves the old
    one.  Earlier versions stay for readers still on them; the owner of ``path`` decides
    when to remove them."""
    version = f"{path}/versions/{uuid.uuid4().hex}"
    write_partitioned(df, version, partition_cols)
    entry = df.sparkSession.range(1).select(F.current_timestamp().alias("published_at"), F.lit(version).alias("version"))
    entry.coalesce(1).write.mode("append").parquet(f"{path}/published/part={part}")


def read_published(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest complete version of every part published at ``path``."""
    entries = spark.read.schema("published_at timestamp, version string, part string").parquet(f"{path}/published")
    newest = entries.groupBy("part").agg(F.max_by("version", "published_at").alias("version")).collect()
    out = read_written(spark, newest[0].version, schema)
    for entry in newest[1:]:
        out = out.unionByName(read_written(spark, entry.version, schema))
    return out
