"""silverline: a Spark-native bronze -> silver -> gold pipeline for company HR and delivery data.

Raw ("bronze") tables are cleaned into partitioned Parquet ("silver") by declarative
table specs, aggregated into a department mart ("gold"), and profiled for missing
values.  Every step is a DataFrame transformation planned by Catalyst; the only
actions are the writes and the final reads that jobs return.
"""

__version__ = "0.1.0"
