"""Raw tables stored in other ways, empty layers, and values at the edge."""

import shutil

import pytest
from pyspark.sql import functions as F

from silverline.functions.dates import parse_date_text
from silverline.plans import  silver
from silverline.sources import locations
from silverline.sources.writers import write_partitioned
from silverline.streaming import silver_stream


@pytest.fixture
def raw(spark, sf001, tmp_path):
    """A copy of the raw tables whose tasks are a folder with a similarly named neighbour."""
    for table in ("departments", "employees", "accounts", "projects", "salary_history"):
        shutil.copy(f"{sf001}/{table}.parquet", tmp_path)
    tasks = spark.read.parquet(f"{sf001}/tasks.parquet")
    tasks.repartition(3).write.parquet(str(tmp_path / "tasks.parquet"))
    tasks.limit(5).coalesce(1).write.parquet(str(tmp_path / "tasks_archive.parquet"))
    return str(tmp_path)


def test_stream_reads_the_table_that_batch_reads(spark, raw):
    streamed = silver_stream.silver_tasks_stream(spark, raw)
    assert streamed.count() == silver.silver_frame(spark, raw, "tasks").count() > 0


def test_final_line_break_is_not_part_of_a_date(spark):
    rows = spark.createDataFrame([("2019-07-15",), ("2019-07-15\n",)], "t string")
    assert [r.d is None for r in rows.select(parse_date_text(F.col("t")).alias("d")).collect()] == [False, True]


def test_machine_local_output_is_refused_on_a_cluster():
    class Session:
        def __init__(self, master):
            values = {"spark.master": master, "spark.sql.warehouse.dir": "file:/warehouse"}
            self.conf = type("Conf", (), {"get": staticmethod(lambda key, default=None: values.get(key, default))})

    assert locations.output_base(Session("local[2]")) == "file:/warehouse"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        locations.output_base(Session("yarn"))


def test_larger_tables_do_not_write_more_files_per_folder(spark, tmp_path):
    advisory = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(advisory)
    spark.conf.set(advisory, "64k")
    try:
        rows = spark.range(0, 60_000, 1, 8).select((F.col("id") % 300).alias("day"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
        write_partitioned(rows, str(tmp_path / "days"), ["day"])
    finally:
        spark.conf.set(advisory, before)
    folders = [len(list(folder.glob("*.parquet"))) for folder in (tmp_path / "days").glob("day=*")]
    assert len(folders) == 300 and sum(folders) == 300
    assert spark.read.parquet(str(tmp_path / "days")).count() == 60_000
