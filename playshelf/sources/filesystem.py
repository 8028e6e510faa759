"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import posixpath
import uuid
from collections.abc import Callable
from contextlib import closing
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def join(folder: str, *names: str) -> str:
    return posixpath.join(folder, *names)


def resolve(folder: str, path: str) -> str:
    """Resolve `path` relative to `folder`, unless it is absolute or has a URI scheme."""
    return path if urlparse(path).scheme else join(folder, path)


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path: absolute, with a URI scheme and no trailing slash."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require(spark: SparkSession, *paths: str) -> None:
    """Fail fast with FileNotFoundError if any input path is missing. Paths may be globs."""
    for path in paths:
        fs, hadoop_path = get_fs_and_path(spark, path)
        if not fs.globStatus(hadoop_path):
            raise FileNotFoundError(f"input does not exist: {path}")


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI from DataFrame.inputFiles."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .getFileStatus(hadoop_path)
        .getLen()
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in `folder`, excluding those Spark treats as hidden, or [] if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file. Return False if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a settings file. Fail if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def publish(spark: SparkSession, path: str, write: Callable[[str], object]) -> None:
    """Publish output to `path` atomically.

    `write` populates a hidden staging folder next to `path`, which is then renamed into place. A failure leaves
    only the staging folder, which readers ignore. Existing output is never overwritten.
    """
    fs, target_path = get_fs_and_path(spark, path)
    if fs.exists(target_path):
        raise FileExistsError(f"output exists already: {path}")
    staging_path = join(
        posixpath.dirname(path.rstrip("/")), f"_draft-{uuid.uuid4().hex}"
    )
    write(staging_path)
    create_marker(spark, join(staging_path, SUCCESS_MARKER))
    if fs.exists(target_path) or not fs.rename(
        get_fs_and_path(spark, staging_path)[1], target_path
    ):
        raise OSError(f"could not publish {staging_path} as {path}")
