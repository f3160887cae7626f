"""Loading the stored tables of a data folder.

Each table is a Parquet dataset named ``<name>.parquet`` under one folder.
Reads are lazy, so Spark prunes columns and pushes filters into the scans of
whatever query uses them.
"""

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table of ``folder``."""
    return spark.read.parquet(table_path(folder, name))
