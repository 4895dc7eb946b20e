"""Helpers that several corpus operators use: stored stages and linked components."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.sources.locations import new_run_dir

#: Rows per Arrow batch sent to Python; documents may be long, so batches stay short.
ARROW_ROWS = 200

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


#: Folders written inside the innermost ``only_last_kept``.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: later steps, and tasks re-run after a lost executor, read
    the files instead of computing everything before them again.  Shuffle files of the
    finished steps are removed at once.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    if (written := _written.get()) is not None:
        written.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def only_last_kept(spark: SparkSession) -> Iterator[None]:
    """Remove every table that ``stored`` writes inside but the last, which is the result.

    The result must not read the others any more, so it has to be stored itself."""
    outer, mine = _written.get(), []
    token = _written.set(mine)
    try:
        yield
    finally:
        _written.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, mine[:-1]):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        if outer is not None:
            outer += mine[-1:]


def with_short_batches(spark: SparkSession) -> None:
    """Bound the memory that one batch of texts takes in a Python worker."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_ROWS))


@contextmanager
def text_sized_batches(spark: SparkSession) -> Iterator[None]:
    """Short Arrow batches for the jobs that run inside; the session's own size returns afterwards."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    with_short_batches(spark)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def components(edges: DataFrame, max_steps: int = 60) -> DataFrame:
    """Connected components of an undirected graph: ``node``, ``component``.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; every node of an edge
    is returned with the smallest node that it reaches.  Each step links all larger
    neighbours of a node, then all smaller ones, to the smallest node seen there, which
    needs a number of steps logarithmic in the longest chain.  The sets of neighbours
    are never gathered: a window-free minimum per node is joined back.  Raises
    ``RuntimeError`` when ``max_steps`` do not suffice.
    """

    def star(pairs: DataFrame, larger: bool) -> DataFrame:
        if larger:
            both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        else:
            both = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        linked = both.join(lowest, "a")
        if larger:
            return linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        return (
            linked.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest.select("a", F.col("low").alias("b")))
            .where("a <> b")
            .distinct()
        )

    current = stored(edges.select("a", "b").where("a <> b").distinct(), "components")
    seen = None
    for _ in range(max_steps):
        current = stored(star(star(current, larger=True), larger=False), "components")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
    raise RuntimeError(f"components did not settle within {max_steps} steps")
