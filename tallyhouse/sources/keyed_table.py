"""Upserts on plain Parquet, writing only the rows that change."""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tallyhouse.operators.bloom import bloom_prefilter
from tallyhouse.session import checkpoint, get_state_partition_count
from tallyhouse.sources import folders
from tallyhouse.sources.versioned import VERSION, VersionedFolder, empty_dataframe

# Optional input columns for `KeyedTable.commit`.
PREVIOUS_COLUMN = "former"
REMOVED_COLUMN = "removed"

SIGN_COLUMN = "sign"
ADDED, DISPLACED = 1, -1
BUCKET_COLUMN = "bucket"

# Empty marker folders in a commit record the table's bucket count and the commit's streaming batch ID.
_BUCKETS_MARKER_PREFIX = "_buckets-"
_BATCH_MARKER_PREFIX = "_batch-"


class KeyedTable:
    """A merge-on-read table with one row per key. Each commit stores new rows and tombstones for old ones.

    A commit is a single folder published atomically, so a failed job leaves the previous version readable. Reads
    anti-join the rows against the tombstones, which are usually few enough for Spark to broadcast.

    Rows are hash-partitioned by key into `buckets`, and a lookup reads only the buckets for its keys. The bucket
    count is fixed by the first commit and defaults to the session's shuffle partition count. After `compact_after`
    commits, the modified buckets are compacted into a new base. Files are sorted by `cluster_by` so that filters
    on that column can skip row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        cluster_by: str,
        compact_after: int = 32,
        buckets: int | None = None,
    ) -> None:
        self.columns = schema.names
        self.keys = list(keys)
        self.commits = VersionedFolder(spark, f"{folder}/changes")
        self._bases = VersionedFolder(spark, f"{folder}/base")
        self._spark = spark
        self._schema = schema
        self._cluster_by = cluster_by
        self._compact_after = compact_after
        self._new_buckets = buckets or get_state_partition_count(spark)

    def read(
        self, up_to: int | None = None, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table as of commit `up_to` (the latest by default), optionally limited to `buckets`."""
        selected_buckets = set(
            range(self._bucket_count()) if buckets is None else buckets
        )
        pending_versions = self._pending(up_to)
        base_df = self._base_rows(up_to, selected_buckets).withColumn(
            VERSION, F.lit(-1)
        )
        combined_df = base_df.unionByName(
            self._signed_rows(pending_versions, [ADDED], buckets).drop(SIGN_COLUMN)
        ).alias("row")
        tombstones_df = self._signed_rows(pending_versions, [DISPLACED], buckets).alias(
            "displaced"
        )
        key_conditions = [
            F.col(f"row.{key}") == F.col(f"displaced.{key}") for key in self.keys
        ]
        predates_tombstone = F.col(f"row.{VERSION}") < F.col(f"displaced.{VERSION}")
        return combined_df.join(
            tombstones_df, [*key_conditions, predates_tombstone], "left_anti"
        ).select(self.columns)

    def rows_for(self, lookup_df: DataFrame) -> DataFrame:
        """Return stored rows matching the keys in `lookup_df`, pruning buckets and prefiltering to reduce shuffle."""
        if not self.commits.versions():
            return empty_dataframe(self._spark, self._schema)
        keys_df = lookup_df.select(
            *(F.col(key).cast(self._schema[key].dataType) for key in self.keys)
        )
        buckets = [
            bucket for (bucket,) in keys_df.select(self._bucket()).distinct().collect()
        ]
        return bloom_prefilter(self.read(buckets=buckets), keys_df).join(
            keys_df, self.keys, "left_semi"
        )

    def commit(self, changes_df: DataFrame, batch_id: int | None = None) -> int:
        """Upsert rows, one per key, and return the commit version. Streaming callers pass their `batch_id`.

        A row with REMOVED_COLUMN set to true deletes its key. Callers that have already looked up the keys should
        supply PREVIOUS_COLUMN: null for a new key, otherwise a struct of the stored values for the change feed.
        """
        if PREVIOUS_COLUMN not in changes_df.columns:
            changes_df = checkpoint(changes_df)
            existing_df = self.rows_for(changes_df).select(
                *self.keys, F.struct(*self.keys).alias(PREVIOUS_COLUMN)
            )
            changes_df = changes_df.join(existing_df, self.keys, "left")
        version = self.commits.next_version()
        with self.commits.adding(version) as staging_folder:
            self._write(self._with_signs(changes_df), staging_folder, SIGN_COLUMN)
            folders.create_folder(
                self._spark,
                f"{staging_folder}/{_BUCKETS_MARKER_PREFIX}{self._bucket_count()}",
            )
            if batch_id is not None:
                folders.create_folder(
                    self._spark, f"{staging_folder}/{_BATCH_MARKER_PREFIX}{batch_id}"
                )
        if len(self._pending(version)) >= self._compact_after:
            self._compact(version)
        return version

    def last_batch(self) -> int:
        """Return the last committed streaming batch ID, or -1 if there is none. Non-streaming commits are skipped."""
        batch_markers = (
            self._numbers(self.commits.path(version), _BATCH_MARKER_PREFIX)
            for version in self.commits.versions()[::-1]
        )
        return next(
            (batch_id for batch_ids in batch_markers for batch_id in batch_ids), -1
        )

    def change_feed(
        self, version: int, signs: Sequence[int] = (ADDED, DISPLACED)
    ) -> DataFrame:
        """Return one commit's changes. SIGN_COLUMN is 1 for added rows and -1 for replaced or deleted rows."""
        return self._signed_rows([version], signs).drop(VERSION)

    def _compact(self, version: int) -> None:
        paths = self._sign_paths(self._pending(version), (ADDED, DISPLACED))
        modified_buckets = {
            bucket
            for path in paths
            for bucket in self._numbers(path, f"{BUCKET_COLUMN}=")
        }
        with self._bases.adding(version) as staging_folder:
            self._write(self.read(version, modified_buckets), staging_folder)
            # An empty bucket still needs a folder so that reads don't fall back to an older base.
            for bucket in modified_buckets:
                folders.create_folder(
                    self._spark, f"{staging_folder}/{BUCKET_COLUMN}={bucket}"
                )

    def _write(self, df: DataFrame, path: str, *partition_columns: str) -> None:
        bucketed_df = df.withColumn(BUCKET_COLUMN, self._bucket()).repartitionById(
            self._bucket_count(), BUCKET_COLUMN
        )
        bucketed_df.sortWithinPartitions(
            *partition_columns, BUCKET_COLUMN, self._cluster_by
        ).write.partitionBy(*partition_columns, BUCKET_COLUMN).parquet(path)

    def _bucket(self) -> Column:
        key_columns = (F.col(key).cast(self._schema[key].dataType) for key in self.keys)
        return F.pmod(F.hash(*key_columns), self._bucket_count())

    def _bucket_count(self) -> int:
        return min(
            self._numbers(self.commits.path(0), _BUCKETS_MARKER_PREFIX),
            default=self._new_buckets,
        )

    def _pending(self, up_to: int | None) -> list[int]:
        """Return the versions committed since the last compaction."""
        base_version = self._bases.latest(up_to)
        return [
            version
            for version in self.commits.versions(up_to)
            if base_version is None or version > base_version
        ]

    def _base_rows(self, up_to: int | None, buckets: set[int]) -> DataFrame:
        """Read each bucket from the latest base that contains it."""
        bucket_paths = {}
        for base_path in map(self._bases.path, reversed(self._bases.versions(up_to))):
            if len(bucket_paths) < len(buckets):
                matching_buckets = buckets & self._numbers(
                    base_path, f"{BUCKET_COLUMN}="
                )
                bucket_paths = {
                    bucket: f"{base_path}/{BUCKET_COLUMN}={bucket}"
                    for bucket in matching_buckets
                } | bucket_paths
        return self._scan(self._bases, list(bucket_paths.values()), self._schema)

    def _signed_rows(
        self,
        versions: Sequence[int],
        signs: Sequence[int],
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        paths = self._sign_paths(versions, signs)
        if buckets is not None:
            buckets_by_path = (
                (path, self._numbers(path, f"{BUCKET_COLUMN}=").intersection(buckets))
                for path in paths
            )
            paths = [
                f"{path}/{BUCKET_COLUMN}={bucket}"
                for path, matching_buckets in buckets_by_path
                for bucket in matching_buckets
            ]
        schema = StructType(
            [
                *self._schema,
                StructField(VERSION, IntegerType()),
                StructField(SIGN_COLUMN, IntegerType()),
            ]
        )
        return self._scan(self.commits, paths, schema)

    def _sign_paths(self, versions: Iterable[int], signs: Sequence[int]) -> list[str]:
        candidates = (
            f"{self.commits.path(version)}/{SIGN_COLUMN}={sign}"
            for version in versions
            for sign in signs
        )
        return [path for path in candidates if folders.exists(self._spark, path)]

    def _scan(
        self, root: VersionedFolder, paths: list[str], schema: StructType
    ) -> DataFrame:
        """Read explicit partition paths, since a partition filter would not reduce Spark's size estimate."""
        if not paths:
            return empty_dataframe(self._spark, schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", root.folder)
            .parquet(*paths)
            .select(schema.names)
        )

    def _numbers(self, folder: str, prefix: str) -> set[int]:
        return set(folders.list_child_numbers(self._spark, folder, prefix))

    def _with_signs(self, changes_df: DataFrame) -> DataFrame:
        """Expand each change into up to two rows: the new row and a tombstone with the key and known old values."""
        is_new_row = F.col(SIGN_COLUMN) == ADDED
        is_upsert = (
            ~F.col(REMOVED_COLUMN)
            if REMOVED_COLUMN in changes_df.columns
            else F.lit(True)
        )
        needs_tombstone = (
            F.col(PREVIOUS_COLUMN).isNotNull()
            if PREVIOUS_COLUMN in changes_df.columns
            else F.lit(True)
        )
        previous_fields = (
            changes_df.schema[PREVIOUS_COLUMN].dataType.names
            if PREVIOUS_COLUMN in changes_df.columns
            else ()
        )

        def build_output_column(name: str) -> Column:
            previous_value = (
                F.col(PREVIOUS_COLUMN)[name] if name in previous_fields else None
            )
            return (
                F.col(name)
                if name in self.keys
                else F.when(is_new_row, F.col(name))
                .otherwise(previous_value)
                .alias(name)
            )

        exploded_df = changes_df.withColumn(
            SIGN_COLUMN, F.explode(F.lit([ADDED, DISPLACED]))
        )
        return exploded_df.filter(
            F.when(is_new_row, is_upsert).otherwise(needs_tombstone)
        ).select(*map(build_output_column, self.columns), SIGN_COLUMN)
