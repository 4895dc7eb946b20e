"""Where jobs put their outputs when the caller does not name a folder.

Outputs go under the session's shared checkpoint folder (``spark.checkpoint.dir``),
which on a cluster is a shared file system every executor can reach.  If that is
not set, the SQL warehouse folder is used, unless that is local to each machine of a cluster.  Each run gets its own folder, so
concurrent runs never overwrite each other's files.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession


def output_base(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
        local = spark.conf.get("spark.master", "local").startswith("local")
        if not local and (base.startswith("file:") or base.startswith("/")):
            raise ValueError(f"{base} is local to each machine; set spark.checkpoint.dir to a folder that all share")
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_base(spark)}/silverline/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
