"""Base class and helpers for streaming jobs with exactly-once micro-batch semantics.

Lines and duplicate deliveries can arrive arbitrarily late, so no job sets a watermark. State is
kept in RocksDB instead, on the executors' disks and in the job's checkpoint.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import StreamingQuery

from tillroll.session import shuffle_partitions
from tillroll.storage.files import TemporaryFolder, child
from tillroll.storage.sinks import store
from tillroll.storage.table import StoredTable, empty_dataframe
from tillroll.storage.workspace import shared_folder

_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# Serialize query startup, because jobs on different threads share one session's configuration.
_QUERY_START_LOCK = threading.Lock()


def deduplicate_messages(stream_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``line_id`` and ``columns``, keeping only the first delivery of each message.

    Streaming ``dropDuplicates`` shuffles every row without partial aggregation. Each task
    therefore deduplicates locally first, so a burst of duplicates doesn't skew the shuffle
    partition for that ID. Only the IDs leave the JVM for this step.
    """

    def is_first_in_batch(ids: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(ids, ids), np.arange(len(ids)))

    is_first_udf = arrow_udf(is_first_in_batch, "boolean").asNondeterministic()
    return (
        stream_df.select("line_id", *columns)
        .filter(is_first_udf("line_id"))
        .dropDuplicates(["line_id"])
    )


class StreamingJob(ABC):
    """A streaming job that maintains ``table``, with its checkpoint and tables under ``folder``.

    After a restart, Spark replays the last batch with the same batch ID. Each table tracks its
    committed batches, so the replay is idempotent and only completes the missing writes.
    """

    output_mode = "append"
    partition_by: str | None = None

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.table = self.side_table("result", self.partition_by)

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Define the job's streaming transformation, which may be stateful."""

    @abstractmethod
    def apply(self, changes_df: DataFrame, batch_id: int | str) -> None:
        """Apply one micro-batch of :meth:`changes` to the stored tables."""

    def read(self) -> DataFrame:
        """Read the current result."""
        return self.table.read()

    def side_table(self, name: str, partition_by: str | None = None) -> StoredTable:
        """Return the table ``name`` under the job's folder."""
        return StoredTable(self.spark, child(self.folder, name), partition_by)

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with ``every`` as its trigger interval, such as "1 minute".

        Without an interval, process all available data and then stop.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.changes(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", child(self.folder, "checkpoint"))
            .foreachBatch(self._run_batch)
            .trigger(**trigger)
        )
        with _QUERY_START_LOCK, _streaming_defaults(self.spark):
            return writer.start()

    def run(self, stream_df: DataFrame, every: str | None = None) -> DataFrame:
        """:meth:`start` the job, wait for it to terminate and return the result."""
        query = self.start(stream_df, every)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not self.table.exists():
            self.apply(
                empty_dataframe(self.spark, self.changes(stream_df).schema),
                "before-any-input",
            )
        return self.read()

    def _run_batch(self, changes_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so the stateful operators run once and to completion, however often
        # ``apply`` reads it. The batch stays in the stream's Spark session.
        with TemporaryFolder(self.spark, shared_folder(self.spark)) as temp_folder:
            self.apply(store(changes_df, child(temp_folder, "changes")), batch_id)


@contextmanager
def _streaming_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a query copies at startup."""
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _STATE_STORE,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions(spark)),
    }
    missing_configs = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_configs.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_configs:
            spark.conf.unset(key)
