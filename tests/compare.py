"""Helpers to compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RAW_TABLES = ("departments", "employees", "accounts", "projects", "tasks", "salary_history", "task_arrivals")


def duckdb_rows(raw_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = f"{raw_dir}/{t}.parquet"
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{files}')")
    table = con.sql(sql).to_arrow_table()
    cols = []
    for name in columns:
        col = table.column(name)
        if pa.types.is_date32(col.type):
            col = col.cast(pa.int32())
        cols.append(col.to_pylist())
    return list(zip(*cols)) if cols else []


def spark_rows(df: DataFrame, columns: list[str]) -> list[tuple]:
    types = dict(df.dtypes)
    sel = [
        F.datediff(F.col(c), F.lit("1970-01-01").cast("date")).alias(c) if types[c] == "date" else F.col(c)
        for c in columns
    ]
    return [tuple(r) for r in df.select(*sel).collect()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("v", v)


def _close(a, b) -> bool:
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    if {a[0], b[0]} == {"f", "v"} and isinstance(a[1], (int, float)) and isinstance(b[1], (int, float)):
        return math.isclose(float(a[1]), float(b[1]), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _key(row):
    return tuple((k[0], round(k[1], 6)) if k[0] == "f" else k for k in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=lambda r: repr(_key(r)))
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=lambda r: repr(_key(r)))
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_) and all(_close(x, y) for x, y in zip(ra, re_)), f"{ra}\n!=\n{re_}"
