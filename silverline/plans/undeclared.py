"""Profile of export files whose schema nobody has declared."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from silverline.operators.profile import REPORT_SCHEMA, profile_tables
from silverline.sources.readers import read_by_extension
from silverline.sources.writers import read_written, write_partitioned

PROFILE_SCHEMA = T.StructType([*REPORT_SCHEMA.fields[:2], T.StructField("kind", T.StringType()), *REPORT_SCHEMA.fields[2:]])


def value_kind(dtype: T.DataType) -> str:
    """What kind of values a column of a read file holds."""
    if isinstance(dtype, T.ArrayType):
        return "list"
    if isinstance(dtype, (T.StructType, T.MapType)):
        return "record"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    if isinstance(dtype, T.NumericType):
        return "number"
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "date"
    return "text"


def undeclared_profile(spark: SparkSession, paths: Sequence[str], json_multiline: bool = True) -> DataFrame:
    """Kind and missing values of every column of some files, each in the format its name tells.

    ``datasource`` is the file's name.  A column without any present value has no kind.  ``json_multiline`` tells
    whether a ``.json`` file is one document or has one on each line.  Raises
    ``ValueError`` at a file of any other kind, before any is profiled."""
    files = {path.rstrip("/").rsplit("/", 1)[-1]: read_by_extension(spark, path, json_multiline=json_multiline) for path in paths}
    kinds = [(name, f.name, value_kind(f.dataType)) for name, df in files.items() for f in df.schema.fields]
    known = spark.createDataFrame(kinds, "datasource string, column string, kind string")
    report = profile_tables(files).join(F.broadcast(known), ["datasource", "column"])
    return report.withColumn("kind", F.when(F.col("null_count") < F.col("count"), F.col("kind"))).select(*PROFILE_SCHEMA.fieldNames())


def profile_exports(spark: SparkSession, paths: Sequence[str], out_path: str, json_multiline: bool = True) -> DataFrame:
    """Write the profile of some files as Parquet, partitioned by flag, and return it."""
    write_partitioned(undeclared_profile(spark, paths, json_multiline), out_path, ("flag",))
    return read_written(spark, out_path, PROFILE_SCHEMA)
