"""Versioned output, stored as immutable numbered folders."""

from collections.abc import Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.session import parallel_map
from tallyhouse.sources import folders

VERSION = "version"


@dataclass(frozen=True)
class VersionedFolder:
    """A folder of `version=N` subfolders. Each version is published atomically and only once."""

    spark: SparkSession
    folder: str

    def versions(self, up_to: int | None = None) -> list[int]:
        """List versions in ascending order, optionally up to and including `up_to`."""
        versions = folders.list_child_numbers(self.spark, self.folder, f"{VERSION}=")
        return [version for version in versions if up_to is None or version <= up_to]

    def __contains__(self, version: int) -> bool:
        return folders.exists(self.spark, self.path(version))

    def latest(self, up_to: int | None = None) -> int | None:
        return max(self.versions(up_to), default=None)

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def path(self, version: int) -> str:
        return f"{self.folder}/{VERSION}={version}"

    def latest_path(self) -> str:
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"Nothing has been published in {self.folder}")
        return self.path(version)

    def adding(self, version: int) -> AbstractContextManager[str]:
        """Return a context manager that yields a staging path and publishes it as `version` on success."""
        return folders.publishing(self.spark, self.folder, f"{VERSION}={version}")

    def write(self, df: DataFrame, version: int) -> None:
        with self.adding(version) as staging_path:
            df.write.parquet(staging_path)

    def read(self, schema: StructType | str, version: int | None) -> DataFrame:
        """Read one version, or return an empty DataFrame if `version` is None."""
        if version is None:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path(version))

    def read_latest(
        self, schema: StructType | str, up_to: int | None = None
    ) -> DataFrame:
        return self.read(schema, self.latest(up_to))

    def read_appended(self, schema: StructType | str) -> DataFrame:
        """Read all versions of an append-only folder as one DataFrame."""
        if not self.versions():
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.folder).drop(VERSION)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. `limit(0)` tells the optimizer it is empty, so joins and unions can be pruned."""
    return spark.createDataFrame([], schema).limit(0)


def replace_table(df: DataFrame, folder: str) -> DataFrame:
    """Publish `df` as the folder's next version and read it back."""
    output = VersionedFolder(df.sparkSession, folder)
    version = output.next_version()
    output.write(df, version)
    return output.read(df.schema, version)


def replace_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Atomically publish several named tables as the folder's next version and read them back."""
    output = VersionedFolder(spark, folder)
    version = output.next_version()
    with output.adding(version) as staging_path:
        parallel_map(
            spark,
            lambda name: tables[name].write.parquet(f"{staging_path}/{name}"),
            tables,
        )
    version_path = output.path(version)
    return {
        name: spark.read.schema(df.schema).parquet(f"{version_path}/{name}")
        for name, df in tables.items()
    }


def read_published(spark: SparkSession, folder: str, name: str = "") -> DataFrame:
    """Read the latest version of a published table. Use `name` to select a table if the version holds several."""
    return spark.read.parquet(f"{VersionedFolder(spark, folder).latest_path()}/{name}")
