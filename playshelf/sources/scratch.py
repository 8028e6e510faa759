"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from playshelf.session import run_concurrently, is_local
from playshelf.sources import filesystem

# Folder of the calling thread's innermost active temporary_scratch context.
_active_scope: ContextVar[str | None] = ContextVar("open_block", default=None)


@cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="playshelf-")


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(_local_root())
    return sc.getCheckpointDir()


@cache
def _create_process_folder(spark: SparkSession, root: str) -> str:
    """Create a per-process scratch folder that Hadoop deletes on exit."""
    path = filesystem.join(
        root, "playshelf", f"{spark.sparkContext.applicationId}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = filesystem.get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, deleted when the process or the enclosing temporary_scratch context exits."""
    unique_name = f"{prefix}-{uuid.uuid4().hex}"
    if scope_folder := _active_scope.get():
        return filesystem.join(scope_folder, unique_name)
    return filesystem.join(
        _create_process_folder(spark, _shared_root(spark)), unique_name
    )


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated folder for scratch files created in this context, and delete it on exit.

    DataFrames returned by jobs are backed by scratch files, so write or collect them inside the context.
    """
    scope_folder = scratch_folder(spark, "block")
    fs, hadoop_path = filesystem.get_fs_and_path(spark, scope_folder)
    fs.mkdirs(hadoop_path)
    token = _active_scope.set(scope_folder)
    try:
        yield
    finally:
        _active_scope.reset(token)
        fs.delete(hadoop_path, True)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each action in this context as soon as the action finishes.

    Otherwise, they remain until garbage collection runs on the driver and accumulate across steps.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def materialize(df: DataFrame, **type_overrides: DataType) -> DataFrame:
    """Write `df` to scratch Parquet and read it back, applying any per-column `type_overrides` to the read schema.

    This truncates lineage in a way that survives executor loss. Unlike a checkpoint, the copy has accurate size
    statistics, so Spark only broadcasts it if it is actually small, and later steps benefit from column pruning.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "step")
    df.write.parquet(path)
    fields = [
        StructField(field.name, type_overrides.get(field.name, field.dataType))
        for field in df.schema
    ]
    return spark.read.schema(StructType(fields)).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(lambda df=df: materialize(df) for df in dfs)
    )
