"""Reading raw files and writing partitioned Parquet outputs."""

from silverline.sources.readers import read_by_extension, read_table, stream_table, table_path
from silverline.sources.writers import publish, read_published, read_written, write_partitioned
from silverline.sources.locations import new_run_dir

__all__ = [
    "new_run_dir",
    "publish",
    "read_by_extension",
    "read_published",
    "read_table",
    "read_written",
    "stream_table",
    "table_path",
    "write_partitioned",
]
