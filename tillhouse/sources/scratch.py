"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. Unlike cached blocks they survive the loss of
any executor, and their known size lets Spark decide soundly whether to broadcast them.
"""

import functools
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_RUN_FOLDER = f"tillhouse-{uuid.uuid4().hex}"


@functools.cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tillhouse-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return Path(_local_temp_folder().name).as_uri()


def new_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's scratch directory."""
    return f"{get_shared_folder(spark)}/{_RUN_FOLDER}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back to truncate its lineage."""
    spark = df.sparkSession
    path = new_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def cleanup(spark: SparkSession) -> None:
    """Delete this run's scratch directory, invalidating any DataFrames that still read from it."""
    files.remove_working_folder(spark, f"{get_shared_folder(spark)}/{_RUN_FOLDER}")
