"""Cleaned invoice lines, partitioned by month and loaded incrementally from the feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, mode

from tillroll.functions.aggregates import is_return, is_sale
from tillroll.functions.money import amount_sum_or_zero
from tillroll.incremental.loads import HISTORY
from tillroll.operators.cleaning import clean
from tillroll.storage.table import StoredTable
from tillroll.storage.workspace import checkpoint


class LineTable:
    """Cleaned lines partitioned by ``year_month``. Only feed lines have a ``line_id``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, partition_by="year_month")

    def start_from(self, history: DataFrame) -> None:
        """Initialize the table from the cleaned history, unless already initialized.

        History that is roughly sorted by date is written without a shuffle.
        """
        lines = history.withColumn("line_id", lit(None).cast("bigint"))
        self.table.append(lines, HISTORY, clustered=True)

    def apply(self, feed: DataFrame, load_id: str) -> None:
        """Append a feed load's new messages to their monthly partitions.

        A redelivered message always belongs to the same month, so deduplication only reads stored
        ids within this load's months and id range. No historical files are rewritten.

        Most lines in a load share one month and fall outside the range of those stored ids. They
        are written without another shuffle; only the rest are anti-joined and rebalanced by month.
        """
        if self.table.has(load_id):
            return
        lines = checkpoint(clean(feed.distinct(), keep=["line_id"]))
        stored_lines = self.table.read(self.table.partitions_of(lines), like=lines)
        stored_ids = stored_lines.select("line_id").filter(_in_id_range(lines))
        most_common_month = lines.agg(mode("year_month")).first()[0]
        can_skip_shuffle = col("year_month").eqNullSafe(
            most_common_month
        ) & ~_in_id_range(stored_ids)
        remaining = lines.filter(~can_skip_shuffle).join(
            stored_ids, "line_id", "left_anti"
        )
        new_lines = lines.filter(can_skip_shuffle).unionByName(
            checkpoint(remaining.hint("rebalance", "year_month"))
        )
        self.table.append(
            new_lines.select(*stored_lines.columns), load_id, clustered=True
        )

    def read(self) -> DataFrame:
        """Return all stored lines."""
        return self.table.read()


def compute_monthly_totals(stored_lines: DataFrame) -> DataFrame:
    """Aggregate line counts, feed line counts, sales and returns by month for a :class:`LineTable`."""
    return stored_lines.groupBy("year_month").agg(
        count("*").alias("line_count"),
        count("line_id").alias("feed_lines"),
        amount_sum_or_zero("amount", is_sale()).alias("sales_total"),
        amount_sum_or_zero("amount", is_return()).alias("return_total"),
    )


def _in_id_range(df: DataFrame) -> Column:
    """Check whether ``line_id`` is between the minimum and maximum ids in ``df``; never null."""
    line_id = col("line_id")
    min_id, max_id = df.agg(F.min(line_id), F.max(line_id)).first()
    return (
        lit(False)
        if min_id is None
        else line_id.isNotNull() & line_id.between(min_id, max_id)
    )
