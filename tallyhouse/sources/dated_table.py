"""A date-ordered table that supports restating all rows from a given date onward."""

from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import date_literal
from tallyhouse.sources import folders
from tallyhouse.sources.versioned import VersionedFolder, empty_dataframe

_START_DATE_PREFIX = "from_"
_RETAINED_MARKER_PREFIX = "_keeps-"


class DatedTable:
    """A table in which each version holds all rows from its start date onward, superseding older rows in that range.

    A restatement commits with a single rename and usually rewrites no earlier rows. Each version records which
    older versions remain active. If there would be `max_parts` or more, the most recent are compacted into the
    new version, so a read never needs more than `max_parts` scans.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        day: str,
        max_parts: int = 16,
    ) -> None:
        self.restatements = VersionedFolder(spark, folder)
        self._spark = spark
        self._schema = schema
        self._day = day
        self._max_parts = max_parts

    def replace_from(
        self, start_date: date, df: DataFrame, version: int | None = None
    ) -> None:
        """Replace all rows dated on or after `start_date` with `df`."""
        version = self.restatements.next_version() if version is None else version
        retained_parts = [
            (part_start, part_version)
            for part_start, part_version in self._parts()
            if part_start < start_date
        ]
        df = df.select(self._schema.names)
        if len(retained_parts) >= self._max_parts:
            compact_from = _find_compaction_start(
                [part_start for part_start, _ in retained_parts], start_date
            )
            df, start_date, retained_parts = (
                self._read(retained_parts[compact_from:], start_date).unionByName(df),
                retained_parts[compact_from][0],
                retained_parts[:compact_from],
            )
        with self.restatements.adding(version) as staging_folder:
            df.write.parquet(
                f"{staging_folder}/{_START_DATE_PREFIX}{start_date.isoformat()}"
            )
            for _, part_version in retained_parts:
                folders.create_folder(
                    self._spark,
                    f"{staging_folder}/{_RETAINED_MARKER_PREFIX}{part_version}",
                )

    def read(self) -> DataFrame:
        return self._read(self._parts(), None)

    def _parts(self) -> list[tuple[date, int]]:
        """Return the start date and number of each active version, in date order."""
        latest_version = self.restatements.latest()
        if latest_version is None:
            return []
        return [
            (date.fromisoformat(name.removeprefix(_START_DATE_PREFIX)), version)
            for version in [
                *folders.list_child_numbers(
                    self._spark,
                    self.restatements.path(latest_version),
                    _RETAINED_MARKER_PREFIX,
                ),
                latest_version,
            ]
            for name in folders.children(self._spark, self.restatements.path(version))
            if name.startswith(_START_DATE_PREFIX)
        ]

    def _read(
        self, parts: list[tuple[date, int]], cutoff_date: date | None
    ) -> DataFrame:
        scans = []
        for start_date, version in reversed(parts):
            path = f"{self.restatements.path(version)}/{_START_DATE_PREFIX}{start_date.isoformat()}"
            df = self._spark.read.schema(self._schema).parquet(path)
            scans.append(
                df.filter(F.col(self._day) < date_literal(cutoff_date))
                if cutoff_date
                else df
            )
            cutoff_date = start_date
        return (
            reduce(DataFrame.unionByName, scans)
            if scans
            else empty_dataframe(self._spark, self._schema)
        )


def _find_compaction_start(start_dates: list[date], end_date: date) -> int:
    """Return the index of the first part spanning no more days than all later parts combined, or else the last index.

    As a result, parts that cover long date ranges are rarely rewritten.
    """
    candidates = (
        index
        for index, (start, next_start) in enumerate(pairwise(start_dates))
        if next_start - start <= end_date - next_start
    )
    return next(candidates, len(start_dates) - 1)
