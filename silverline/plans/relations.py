"""References between tables found from their values, without a list of relationships.

Every text column is a possible reference and every column of nearly unique values a possible
key.  Values are counted per column before columns meet, so a value in many rows is
merged early, and what meets at one value is at most one entry per column.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from silverline.functions.missing import is_blank
from silverline.functions.rounding import half_up_pct
from silverline.plans.quality import raw_tables

#: Percentage of a column's rows that must hold a value of the key.
MATCHED = 90

#: Percentage of a key's values that must stand in a single row; re-exports repeat some.
UNIQUE = 90

#: Longer texts are compared by their SHA-256, so that descriptions are not shuffled.
LONG_TEXT = 64


def column_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every value that is not blank in a text column: (table_name, column, value), repeats kept."""
    text = T.StringType()
    parts = []
    for table, df in tables.items():
        names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        held = [F.struct(F.lit(n).alias("column"), F.when(~is_blank(F.col(f"`{n}`"), text), F.col(f"`{n}`")).alias("value")) for n in names]
        if held:
            parts.append(df.select(F.lit(table).alias("table_name"), F.inline(F.array(*held))).where("value is not null"))
    value = F.when(F.length("value") > LONG_TEXT, F.sha2("value", 256)).otherwise(F.col("value"))
    return reduce(DataFrame.unionByName, parts).withColumn("value", value)


def find_references(tables: Mapping[str, DataFrame], matched: int = MATCHED, unique: int = UNIQUE) -> DataFrame:
    """Columns whose values are nearly all found in a nearly unique column.

    Returns ``child_table``, ``child_column``, ``parent_table``, ``parent_column``, ``references`` (rows
    with a value), ``matched_rows`` (those whose value the parent has) and ``matched_pct``.  Text is compared
    exactly.  Columns that hold a single value are no references, as one match says little.
    """
    counts = column_values(tables).groupBy("value", "table_name", "column").agg(F.count(F.lit(1)).alias("rows"))
    at_value = counts.groupBy("value").agg(F.array_sort(F.collect_list(F.struct("table_name", "column", "rows"))).alias("held"))
    # Most values stand in the same few sets of columns, which are all that is left to compare.
    holders = F.transform("held", lambda h: F.named_struct(F.lit("table"), h["table_name"], F.lit("name"), h["column"], F.lit("once"), h["rows"] == 1))
    sets = (
        at_value.select(holders.alias("holders"), F.inline("held"))
        .groupBy("table_name", "column", "holders")
        .agg(F.count(F.lit(1)).alias("values"), F.sum("rows").alias("rows"))
    )
    column = ["table_name", "column"]
    pairs = (
        sets.select(*column, "values", "rows", F.explode("holders").alias("other"))
        .groupBy(*column, F.col("other.table").alias("parent_table"), F.col("other.name").alias("parent_column"))
        .agg(F.sum("rows").alias("rows"), F.sum("values").alias("values"), F.sum(F.when(F.col("other.once"), F.col("values")).otherwise(0)).alias("once"))
    )
    # A column paired with itself gives its totals.
    itself = (F.col("table_name") == F.col("parent_table")) & (F.col("column") == F.col("parent_column"))
    is_key = F.when(itself, F.col("once") * 100 >= F.col("values") * unique)
    judged = pairs.select(
        "*",
        itself.alias("itself"),
        F.max(F.when(itself, F.col("rows"))).over(Window.partitionBy(*column)).alias("references"),
        F.max(F.when(itself, F.col("values"))).over(Window.partitionBy(*column)).alias("different"),
        F.max(is_key).over(Window.partitionBy("parent_table", "parent_column")).alias("key"),
    )
    found = judged.where("key and not itself and different > 1").where(F.col("rows") * 100 >= F.col("references") * matched)
    return found.select(
        F.col("table_name").alias("child_table"),
        F.col("column").alias("child_column"),
        "parent_table",
        "parent_column",
        "references",
        F.col("rows").alias("matched_rows"),
        half_up_pct(F.col("rows"), F.col("references")).alias("matched_pct"),
    )


def inferred_references(spark: SparkSession, raw_dir: str) -> DataFrame:
    """References between the six raw tables, found from their values alone."""
    return find_references(raw_tables(spark, raw_dir))
