"""Scratch space on shared storage that is visible to all executors and survives executor loss."""

import uuid
from contextlib import AbstractContextManager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from lendspark.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to the warehouse directory."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (checkpoint_dir or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this run's scratch folder, which is deleted when the run ends."""
    return f"{_get_run_folder(spark, get_shared_folder(spark))}/{uuid.uuid4().hex}"


def temporary_path(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager that yields a scratch path and deletes it on exit."""
    return Folder(
        spark, _get_run_folder(spark, get_shared_folder(spark))
    ).temporary_path()


def stage(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet on shared storage to avoid recomputing it.

    Unlike a cache, the files survive executor loss, and their size tells Spark whether
    the data is small enough to broadcast.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@cache
def _get_run_folder(spark: SparkSession, shared: str) -> str:
    folder = Folder(spark, f"{shared}/lendspark-{uuid.uuid4().hex}")
    folder.create_for_this_run()
    return folder.path
