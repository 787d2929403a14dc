"""Split a backlog into loads and deduplicate messages across them."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from tillroll.functions.dates import year_month
from tillroll.sources.tables import list_files
from tillroll.storage.files import literal_path
from tillroll.storage.table import StoredTable
from tillroll.storage.workspace import checkpoint

# The id of a table's initial load.
HISTORY = "history"

_MAX_FILES_PER_BATCH = 10_000


class FileBacklog:
    """Tracks the unprocessed files of a growing Parquet table.

    Processed files are recorded at ``path`` by name, size and modification time, and never reread.
    """

    def __init__(self, spark: SparkSession, source_path: str, path: str):
        self._spark, self._source = spark, source_path
        self._taken = StoredTable(spark, path)

    def loads(self, split_col: str, num_loads: int) -> Iterator[tuple[str, DataFrame]]:
        """Read new files in bounded batches, oldest first, applying :func:`split_into_loads` to each.

        A batch is marked as processed when the caller resumes iteration after its last load.
        """
        source_files = list_files(self._spark, self._source)
        while True:
            pending_files = source_files.subtract(self._taken.read(like=source_files))
            batch = checkpoint(
                pending_files.orderBy("modificationTime", "file_path").limit(
                    _MAX_FILES_PER_BATCH
                )
            )
            if paths := [literal_path(file.file_path) for file in batch.collect()]:
                yield from split_into_loads(
                    self._spark.read.parquet(*paths), split_col, num_loads
                )
                self._taken.append(batch, self._taken.next_batch())
            if len(paths) < _MAX_FILES_PER_BATCH:
                return


def split_into_loads(
    backlog: DataFrame, split_col: str, num_loads: int
) -> Iterator[tuple[str, DataFrame]]:
    """Yield ``(load_id, df)`` for ``num_loads`` equal ranges of the integer column ``split_col``.

    After an interruption, only one load is redone rather than the whole backlog. Load ids include
    a hash of the backlog, so a rerun skips completed loads only if it covers the same rows.
    """
    if num_loads < 1:
        raise ValueError(f"A backlog needs at least one load, not {num_loads}")
    digest = xxhash64(F.sum(xxhash64(split_col).cast("decimal(28,0)")), count("*"))
    low, high, hex_digest = backlog.agg(
        F.min(split_col), F.max(split_col), F.hex(digest)
    ).first()
    low, high = (0, 0) if low is None else (low, high)
    bounds = [low + (high - low + 1) * i // num_loads for i in range(num_loads + 1)]
    for i in range(num_loads):
        df = backlog.filter(f"{split_col} between {bounds[i]} and {bounds[i + 1] - 1}")
        yield f"{hex_digest}-{i + 1}-of-{num_loads}", df


class MessageLedger:
    """Tracks the feed messages seen by each load, for deduplication across loads.

    A load records its messages here before any other write, but other loads ignore those records
    until it completes. An interrupted load therefore never blocks a message, even if it is never
    retried. Redeliveries of a message have the same posting time, so a load only reads the
    partitions for the months in which its messages were posted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._claims = StoredTable(spark, path, partition_by="posted_month")

    def claim(
        self, feed: DataFrame, load_id: str, completed_loads: Sequence[str]
    ) -> DataFrame:
        """Record and return the distinct messages not already processed by ``completed_loads``."""
        # Deduplicate first so that a heavily redelivered message doesn't skew the join.
        messages = checkpoint(feed.distinct())
        month = year_month("posted_at").alias("posted_month")
        ids = messages.select("line_id", lit(load_id).alias("load"), month)
        claims = self._claims.read(self._claims.partitions_of(ids), like=ids)
        processed_ids = claims.filter(col("load").isin(*completed_loads)).select(
            "line_id"
        )
        self._claims.append(ids.join(processed_ids, "line_id", "left_anti"), load_id)
        return messages.join(processed_ids, "line_id", "left_anti")
