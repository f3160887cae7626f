"""A Spark session configured for the library's jobs, and its scratch storage.

Adaptive query execution re-plans joins and shuffle partition counts from
measured sizes and splits skewed join partitions; the session time zone is
UTC so that timestamps print as the UTC instants the data describes.
"""

import tempfile
import uuid
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "airlens", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@lru_cache(maxsize=1)
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="airlens-")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path for one job's intermediate data, under ``spark.checkpoint.dir``.

    Every executor must reach that folder, so a session on a cluster has to name
    it; only a session inside one process falls back to a local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = _local_root()
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once to the session's shared folder and read it back.

    This cuts the lineage: a lost executor costs a read, not the work before it.
    The folder stays until the cluster clears ``spark.checkpoint.dir``.
    """
    spark = frame.sparkSession
    path = shared_folder(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
