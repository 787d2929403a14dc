"""A Parquet table with atomic, idempotent loads, backed by a commit log.

A load writes its rows to a new folder and then adds one small commit file that lists the folders
in the new table snapshot::

    <table>/data/version=<id>/<column>=<value>/*.parquet
    <table>/commits/0000000003.json

Readers only see committed data, so an interrupted load has no effect. A load whose ID is already
committed is skipped. Only one job may write to a table at a time.

Long-running jobs maintain their tables automatically. Tiered compaction merges the small folders
created by appends, so the number of folders in a commit grows logarithmically with the number of
loads. A job deletes its own obsolete commits and data folders a few commits later. Files from
earlier runs are never deleted; :meth:`StoredTable.unused_folders` lists the folders to clean up.
"""

import json
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct
from pyspark.sql.types import StructType

from tillroll.errors import StorageError
from tillroll.storage import files

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_WHOLE_TABLE = ""
_NO_COMMIT = {"number": 0, "loads": [], "batch": -1, "schema": None, "folders": {}}
_FOLDERS_PER_MERGE = 8
# Replaced folders are retained for this many commits so that in-flight readers can finish.
_KEPT_COMMITS = 10
# Each open Parquet file has its own buffers and dictionaries, so limit the number per task.
_OPEN_FILES_PER_TASK = 16
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Maps each partition to the versions that contain its rows, oldest first.
PartitionVersions = dict[str, list[str]]


class StoredTable:
    """A table at ``path``, optionally partitioned by one month, date or numeric column.

    A load ID is either a string or a monotonically increasing streaming batch ID.
    ``condense`` optionally aggregates rows during compaction to reduce their number.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self.path = str(path)
        self.partition_by = partition_by
        self._condense = condense
        self._last_seen = _NO_COMMIT
        self._own_versions = set()
        self._to_remove = deque()

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return self._head()["schema"] is not None

    def loads(self) -> list[str]:
        """Return the string IDs of the committed loads, oldest first."""
        return self._head()["loads"]

    def next_batch(self) -> int:
        """Return the lowest batch ID that a new load can use."""
        return self._head()["batch"] + 1

    def has(self, load_id: str | int) -> bool:
        """Return whether the given load has been committed."""
        return _is_load_committed(self._head(), load_id)

    def read(
        self, partitions: Iterable | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the committed rows, optionally restricted to ``partitions``.

        The table has no schema before its first load. In that case, return an empty DataFrame
        with the schema of ``like``, or raise ``StorageError`` if ``like`` is not given.
        """
        head = self._head()
        if head["schema"] is not None:
            return self._read(head, self._folders(head, partitions))
        if like is None:
            raise StorageError(f"No load has been committed to {self.path}")
        return empty_dataframe(self.spark, like.schema)

    def partitions_of(self, df: DataFrame) -> list[str | None] | None:
        """Return the distinct partition values in ``df``, or None if the table is unpartitioned."""
        if self.partition_by is None:
            return None
        values_df = df.select(self.partition_by).distinct()
        return [
            row[0] for row in values_df.select(values_df[0].cast("string")).collect()
        ]

    def append(
        self, df: DataFrame, load_id: str | int, clustered: bool = False
    ) -> None:
        """Append rows, then run tiered compaction, which skips each partition's first load.

        Set ``clustered`` if the rows are likely to be grouped by partition already. An extra pass
        verifies this, and if it holds, the rows are written without a shuffle.
        """
        self.replace(df, load_id, partitions=[], clustered=clustered)
        for tier in count():
            head, to_compact = self._head(), {}
            for partition, versions in head["folders"].items():
                tier_versions = [
                    version
                    for version in versions[1:]
                    if _compaction_tier(version) == tier
                ]
                if len(tier_versions) >= _FOLDERS_PER_MERGE:
                    to_compact[partition] = tier_versions
            if not to_compact:
                return
            self._commit(
                head, self._condense(self._read(head, to_compact)), to_compact, tier + 1
            )

    def replace(
        self,
        df: DataFrame,
        load_id: str | int,
        partitions: Iterable | None = None,
        clustered: bool = False,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``df``."""
        head = self._head()
        if not _is_load_committed(head, load_id):
            load_metadata = (
                {"batch": load_id}
                if isinstance(load_id, int)
                else {"loads": [*head["loads"], load_id]}
            )
            self._commit(
                head | load_metadata,
                df,
                self._folders(head, partitions),
                clustered=clustered,
            )

    def merge(
        self,
        changes_df: DataFrame,
        load_id: str | int,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite affected partitions by applying ``merge_fn`` to their rows plus the changes."""
        if not self.has(load_id):
            affected_partitions = self.partitions_of(changes_df)
            existing_df = self.read(affected_partitions, like=changes_df)
            self.replace(
                merge_fn(existing_df.unionByName(changes_df)),
                load_id,
                affected_partitions,
            )

    def upsert(
        self,
        changes_df: DataFrame,
        load_id: str | int,
        keys: Sequence[str],
        partitions: Iterable | None = None,
    ) -> None:
        """Update rows that match on ``keys`` (null-safe) and insert the rest.

        If an update can move a row, ``partitions`` must include both its old and new partitions.
        """
        if not self.has(load_id):
            affected_partitions = (
                self.partitions_of(changes_df)
                if partitions is None
                else list(partitions)
            )
            existing_df = self.read(affected_partitions, like=changes_df)
            changed_keys_df = changes_df.select(struct(*keys).alias("_key"))
            unchanged_df = existing_df.join(
                changed_keys_df, struct(*keys) == col("_key"), "left_anti"
            )
            self.replace(
                unchanged_df.unionByName(changes_df), load_id, affected_partitions
            )

    def compact(self, partitions: Sequence | None = None) -> None:
        """Compact small files into a few large ones, optionally only in ``partitions``."""
        head = self._head()
        df = self._condense(self.read(partitions))
        compacted_df = df if self.partition_by else df.hint("rebalance")
        self._commit(head, compacted_df, self._folders(head, partitions))

    def unused_folders(self) -> list[str]:
        """List data folders that were replaced by later loads or orphaned by interrupted ones.

        These are safe to delete while no job is using the table.
        """
        referenced_versions = _referenced_versions(self._head()["folders"])
        stored_versions = files.list_names(self.spark, self._data())
        return [
            self._data(version)
            for version in stored_versions
            if version not in referenced_versions
        ]

    def _data(self, *parts: str) -> str:
        return files.child(self.path, "data", *parts)

    def _folders(self, head: dict, partitions: Iterable | None) -> PartitionVersions:
        if partitions is None:
            return head["folders"]
        values = (_NULL_PARTITION if value is None else value for value in partitions)
        folder_names = {f"{self.partition_by}={value}" for value in values}
        return {
            name: versions
            for name, versions in head["folders"].items()
            if name in folder_names
        }

    def _read(self, head: dict, folders: PartitionVersions) -> DataFrame:
        schema = StructType.fromJson(head["schema"])
        paths = [
            self._data(version, partition)
            for partition in folders
            for version in folders[partition]
        ]
        if not paths:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self._data())
        return reader.parquet(*paths).select(*schema.names)

    def _commit_file(self, number: int) -> str:
        return files.child(self.path, "commits", f"{number:010d}.json")

    def _head(self) -> dict:
        """Return the latest commit, reading its file only if another instance or job wrote it."""
        latest_file = files.find_last_name(
            self.spark, files.child(self.path, "commits"), "*.json"
        )
        if (
            latest_file
            and (number := int(latest_file.removesuffix(".json")))
            > self._last_seen["number"]
        ):
            self._last_seen = json.loads(
                files.read_text(self.spark, self._commit_file(number))
            )
        return self._last_seen

    def _commit(
        self,
        head: dict,
        df: DataFrame,
        replaced: PartitionVersions,
        tier: int = 0,
        clustered: bool = False,
    ) -> None:
        """Write and commit ``df`` as a new version that supersedes the ``replaced`` folders."""
        version = f"version=v{uuid.uuid4().hex}-{tier}"
        if self.partition_by:
            self._write_partitions(df, self._data(version), clustered)
            written_partitions = files.list_names(self.spark, self._data(version))
        else:
            df.write.parquet(self._data(version))
            written_partitions = [_WHOLE_TABLE]
        self._own_versions.add(version)

        folders = {}
        for partition in [*head["folders"], *written_partitions]:
            existing, removed = head["folders"].get(partition, ()), replaced.get(
                partition, ()
            )
            added = [version] if partition in written_partitions else []
            if versions := [old for old in existing if old not in removed] + added:
                folders[partition] = versions
        number = head["number"] + 1
        commit = head | {
            "number": number,
            "schema": df.schema.jsonValue(),
            "folders": folders,
        }
        if not files.publish_text(
            self.spark, self._commit_file(number), json.dumps(commit)
        ):
            raise StorageError(f"Another job wrote to {self.path} during this load")
        self._last_seen = commit
        self._tidy(commit, replaced)

    def _write_partitions(self, df: DataFrame, folder: str, clustered: bool) -> None:
        if clustered and self._most_partitions_in_a_task(df) <= _OPEN_FILES_PER_TASK:
            with _concurrent_writers(df.sparkSession):
                df.write.partitionBy(self.partition_by).parquet(folder)
        else:
            rebalanced_df = df.hint("rebalance", self.partition_by)
            rebalanced_df.write.partitionBy(self.partition_by).parquet(folder)

    def _most_partitions_in_a_task(self, df: DataFrame) -> int:
        task_partitions_df = (
            df.select(self.partition_by)
            .withColumn("_task", spark_partition_id())
            .distinct()
        )
        return (
            task_partitions_df.groupBy("_task").count().agg(F.max("count")).first()[0]
            or 0
        )

    def _tidy(self, commit: dict, replaced: PartitionVersions) -> None:
        """Queue this instance's commit file and obsolete data, and delete paths past retention."""
        unreferenced_versions = self._own_versions - _referenced_versions(
            commit["folders"]
        )
        self._own_versions -= unreferenced_versions
        cleanup_paths = [
            self._commit_file(commit["number"]),
            *map(self._data, unreferenced_versions),
        ]
        for partition, versions in replaced.items():
            cleanup_paths += (
                self._data(old, partition)
                for old in versions
                if old in self._own_versions
            )
        self._to_remove.append(cleanup_paths)
        if len(self._to_remove) > _KEPT_COMMITS:
            for path in self._to_remove.popleft():
                files.delete_own_path(self.spark, path)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*columns).filter(lit(False))


@contextmanager
def _concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers so that tasks skip the pre-write sort."""
    previous_value = spark.conf.get(_OPEN_FILES_SETTING, None)
    # Add one because Spark falls back to sorting as soon as the limit is reached.
    spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES_PER_TASK + 1)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_OPEN_FILES_SETTING)
        else:
            spark.conf.set(_OPEN_FILES_SETTING, previous_value)


def _referenced_versions(folders: PartitionVersions) -> set[str]:
    return {version for versions in folders.values() for version in versions}


def _compaction_tier(version: str) -> int:
    return int(version.partition("-")[2] or 0)


def _is_load_committed(head: dict, load_id: str | int) -> bool:
    return (
        load_id <= head["batch"]
        if isinstance(load_id, int)
        else load_id in head["loads"]
    )
