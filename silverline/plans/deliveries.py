"""Task deliveries: load them into the silver table as they come, and watch their quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from silverline.functions.missing import is_missing
from silverline.operators.profile import grade
from silverline.plans.silver import silver_frame
from silverline.plans.specs import SPECS
from silverline.sources.locations import new_run_dir
from silverline.sources.readers import read_table
from silverline.sources.writers import read_written, write_partitioned

LOADED = "arrived_on date, arrivals bigint, unusable bigint, new_tasks bigint, resent bigint, changed_dates bigint"

TREND_SCHEMA = T.StructType(
    [
        T.StructField("arrived_on", T.DateType()),
        T.StructField("column", T.StringType()),
        T.StructField("null_count", T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField("null_percentage", T.DoubleType()),
        T.StructField("flag", T.StringType()),
        T.StructField("previous_flag", T.StringType()),
        T.StructField("alert", T.BooleanType()),
    ]
)

#: Grades from best to worst.
GRADES = ("Green", "Yellow", "Red")


def load_deliveries(tasks: DataFrame, arrivals: DataFrame, out_dir: str) -> DataFrame:
    """Add the deliveries not loaded yet to the tasks at ``out_dir``; returns all loaded so far.

    A task enters ``out_dir/tasks`` with its first delivery, whose date is kept in ``delivered_on``.  New tasks are
    appended to the folders of their dates, so no other folder changes.  ``out_dir/deliveries`` lists a
    delivery only when its tasks are written.  After a failure in between, the next
    run finds those tasks by id, adds what is missing and counts them all."""
    spark, spec = tasks.sparkSession, SPECS["tasks"]
    stored, log = f"{out_dir}/tasks", f"{out_dir}/deliveries"
    schema = T.StructType([*tasks.schema.fields, T.StructField("delivered_on", T.DateType())])
    for path, empty in ((stored, schema), (log, LOADED)):
        spark.createDataFrame([], empty).write.mode("ignore").parquet(path)
    loaded = spark.read.schema(LOADED).parquet(log).select("arrived_on")
    pending = arrivals.join(loaded, "arrived_on", "left_anti").groupBy("arrived_on", "task_id").agg(F.count(F.lit(1)).alias("copies"))

    present = spark.read.schema(schema).parquet(stored).select("id")
    first = pending.groupBy(F.col("task_id").alias("id")).agg(F.min("arrived_on").alias("delivered_on"))
    new = tasks.join(first.join(present, "id", "left_anti"), "id").dropDuplicates(["id"])
    write_partitioned(new.select(*schema.fieldNames()), stored, spec.partition_columns, mode="append")

    parts = F.struct(*spec.partition_columns)
    gained = spark.read.schema(schema).parquet(stored).groupBy(F.col("delivered_on").alias("arrived_on"))
    gained = gained.agg(F.count(F.lit(1)).alias("new_tasks"), F.count_distinct(parts).alias("changed_dates"))
    known = tasks.select(F.col("id").alias("task_id")).distinct().withColumn("known", F.lit(True))
    counted = pending.join(known, "task_id", "left").groupBy("arrived_on")
    counted = counted.agg(F.sum("copies").alias("arrivals"), F.sum(F.when(F.col("known"), 0).otherwise(F.col("copies"))).alias("unusable"))
    report = counted.join(gained, "arrived_on", "left").na.fill(0, ["new_tasks", "changed_dates"])
    report = report.withColumn("resent", F.expr("arrivals - unusable - new_tasks"))
    report.select("arrived_on", "arrivals", "unusable", "new_tasks", "resent", "changed_dates").write.mode("append").parquet(log)
    return spark.read.schema(LOADED).parquet(log)


def merge_task_deliveries(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load every delivery of cleaned tasks into a fresh table and report on each."""
    tasks = silver_frame(spark, raw_dir, "tasks")
    return load_deliveries(tasks, read_table(spark, raw_dir, "task_arrivals"), new_run_dir(spark, "merge_task_deliveries"))


def quality_trend(tasks: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Missing values per delivery and column of the tasks it brought, against the delivery before.

    Each task is reduced to one flag a column before it meets the deliveries."""
    missing = F.array(*[is_missing(F.col(f.name), f.dataType).cast("int") for f in tasks.schema.fields])
    judged = tasks.groupBy(F.col("id").alias("task_id")).agg(F.max(missing).alias("missing"))
    brought = arrivals.groupBy("arrived_on", "task_id").agg(F.count(F.lit(1)).alias("copies")).join(judged, "task_id")
    sums = [F.sum(F.col("copies") * F.col("missing")[i]).alias(f"m{i}") for i in range(len(tasks.columns))]
    wide = brought.groupBy("arrived_on").agg(F.sum("copies").alias("count"), *sums)
    columns = [F.struct(F.lit(name).alias("column"), F.col(f"m{i}").alias("null_count")) for i, name in enumerate(tasks.columns)]
    graded = grade(wide.select(F.col("arrived_on").alias("datasource"), "count", F.inline(F.array(*columns))))
    graded = graded.withColumnRenamed("datasource", "arrived_on")
    # One row a delivery, so the window over a column stays small.
    earlier = F.lag("flag").over(Window.partitionBy("column").orderBy("arrived_on"))
    order = F.array(*map(F.lit, GRADES))
    trend = graded.withColumn("previous_flag", earlier)
    worse = F.array_position(order, F.col("flag")) > F.array_position(order, F.col("previous_flag"))
    return trend.withColumn("alert", F.coalesce(worse, F.lit(False))).select(*TREND_SCHEMA.fieldNames())


def task_quality_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the quality trend of the raw task deliveries, partitioned by flag, and return it."""
    trend = quality_trend(read_table(spark, raw_dir, "tasks"), read_table(spark, raw_dir, "task_arrivals"))
    path = f"{new_run_dir(spark, 'task_quality_trend')}/task_quality_trend"
    write_partitioned(trend, path, ("flag",))
    return read_written(spark, path, TREND_SCHEMA)
