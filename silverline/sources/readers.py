"""Readers for raw ("bronze") tables.

Raw tables live in one folder, one dataset per table named ``<table>.<ext>``.  Parquet
is the default; CSV and JSON exports are read with the options their exports need
(quoted newlines, doubled quotes, whole-file JSON documents).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(raw_dir: str, table: str, extension: str = "parquet") -> str:
    """Path of a raw table inside a raw folder."""
    return f"{raw_dir.rstrip('/')}/{table}.{extension}"


def read_by_extension(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    json_multiline: bool = True,
) -> DataFrame:
    """Read CSV, JSON, JSON lines or Parquet chosen by the (case-sensitive) path suffix.

    CSV: header row, quoted fields may hold newlines and doubled quotes; without a
    schema every column is text.  JSON: whole-file documents by default (set
    ``json_multiline=False``, or name the path ``.jsonl``, for line-delimited files, which
    split across tasks); without a schema the types are inferred.  Parquet: the footer schema, or the
    given one.  Any other suffix raises ``ValueError``.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if path.endswith(".csv"):
        return reader.options(header=True, multiLine=True, escape='"', mode="PERMISSIVE").csv(path)
    if path.endswith((".json", ".jsonl")):
        whole = json_multiline and path.endswith(".json")
        return reader.options(multiLine=whole, mode="PERMISSIVE").json(path)
    if path.endswith(".parquet"):
        return reader.parquet(path)
    raise ValueError(f"Unsupported file format: {path}")


def read_table(
    spark: SparkSession,
    raw_dir: str,
    table: str,
    schema: T.StructType | None = None,
    extension: str = "parquet",
) -> DataFrame:
    """Read one raw table from a raw folder."""
    return read_by_extension(spark, table_path(raw_dir, table, extension), schema)


def stream_table(
    spark: SparkSession,
    raw_dir: str,
    table: str,
    schema: T.StructType,
    extension: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a raw table as a stream of arriving files.

    The raw folder is watched for ``<table>.<ext>``, a file or a folder of part files, and
    for numbered arrivals beside it (``tasks-0002.parquet``, ...); each new file is processed
    once, and progress is recorded by the query's checkpoint.
    """
    path = f"{raw_dir.rstrip('/')}/{table}{{,-[0-9]*}}.{extension}"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if extension == "csv":
        return reader.options(header=True, multiLine=True, escape='"').csv(path)
    if extension == "json":
        return reader.option("multiLine", True).json(path)
    return reader.parquet(path)
