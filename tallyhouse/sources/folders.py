"""Folder operations on any Hadoop file system. These never delete or overwrite data.

Output is published with a single rename of a fully written folder, so readers never see partial results. This
requires a file system with atomic folder renames, such as HDFS or an object store with a hierarchical namespace.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Spark's readers skip folders whose name starts with an underscore.
STAGING_FOLDER = "_staging"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_child_numbers(spark: SparkSession, folder: str, prefix: str = "") -> list[int]:
    """Return the numeric suffixes of entries named `<prefix><number>`, in ascending order."""
    suffixes = (
        name.removeprefix(prefix)
        for name in children(spark, folder)
        if name.startswith(prefix)
    )
    return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())


def create_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {folder}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that other sessions can resolve it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, or raise FileExistsError if the target already exists."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")

    # If a concurrent writer created the target first, Hadoop moved the source inside it, so roll back the move.
    nested_path = target_path.suffix(f"/{source_path.getName()}")
    if fs.exists(nested_path):
        fs.rename(nested_path, source_path)
        raise FileExistsError(target)


def staging_path(folder: str) -> str:
    """Return a unique staging path under `folder` that is hidden from readers."""
    return f"{folder}/{STAGING_FOLDER}/_{uuid.uuid4().hex}"


@contextmanager
def publishing(spark: SparkSession, folder: str, name: str) -> Iterator[str]:
    """Yield a staging path to write to, and rename it to `folder/name` if the block succeeds."""
    staging_folder = staging_path(folder)
    yield staging_folder
    move(spark, staging_folder, f"{folder}/{name}")


def write_table(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write `df` as Parquet to a new path and read it back."""
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
