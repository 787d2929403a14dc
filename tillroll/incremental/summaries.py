"""Customer and product summary tables, updated incrementally from feed loads.

Each load appends one row per changed key, and a key's rows are merged on read. The cost of a load
therefore scales with the size of the load rather than the table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from tillroll.functions.aggregates import is_sale, sum_columns
from tillroll.functions.money import amount_sums
from tillroll.incremental.loads import HISTORY, MessageLedger
from tillroll.operators.cleaning import clean, filter_not_null, filter_sales
from tillroll.storage.files import child
from tillroll.storage.table import StoredTable


class CustomerTotals:
    """Sales totals for each known customer, across the history and all feed loads."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(
            spark, child(path, "totals"), condense=_aggregate_customer_totals
        )
        self._ledger = MessageLedger(spark, child(path, "messages"))

    def start_from(self, history: DataFrame) -> None:
        """Initialize the totals from the cleaned history, unless already initialized."""
        self._add(filter_sales(history, "customer_id"), HISTORY, from_feed=False)

    def apply(self, feed: DataFrame, load_id: str) -> None:
        """Add a feed load's sales, skipping those already processed by another load."""
        if self.table.has(load_id):
            return
        message_cols = ["line_id", "posted_at"]
        sales = filter_sales(clean(feed, keep=message_cols), "customer_id")
        sales = sales.select(*message_cols, "customer_id", "invoice_ts", "amount")
        self._add(
            self._ledger.claim(sales, load_id, self.table.loads()),
            load_id,
            from_feed=True,
        )

    def read(self) -> DataFrame:
        """Return one row per customer, with the ``origin`` of their sales: history, feed or both."""
        feed_count = col("feed_sales")
        origin = when(feed_count == 0, "history").when(
            feed_count == col("sale_count"), "feed"
        )
        totals = _aggregate_customer_totals(self.table.read())
        return totals.withColumn("origin", origin.otherwise("both")).drop("feed_sales")

    def _add(self, sales: DataFrame, load_id: str, from_feed: bool) -> None:
        entries = sales.selectExpr(
            "customer_id",
            "amount as spend",
            "1L as sale_count",
            f"{int(from_feed)}L as feed_sales",
            "invoice_ts as first_ts",
            "invoice_ts as last_ts",
        )
        self.table.append(_aggregate_customer_totals(entries), load_id)


class ProductDimension:
    """Maps each stock code to the description from its latest sale.

    Keeping the latest value is idempotent and independent of arrival order, so this table doesn't
    need to track processed messages.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, condense=_keep_latest_description)

    def start_from(self, history: DataFrame) -> None:
        """Initialize the dimension from the cleaned history, unless already initialized."""
        self._add(history, HISTORY)

    def apply(self, feed: DataFrame, load_id: str) -> None:
        """Upsert stock codes from a feed load."""
        self._add(clean(feed), load_id)

    def read(self) -> DataFrame:
        """Return one row per stock code, with description, described_at and first_seen."""
        return _keep_latest_description(self.table.read())

    def _add(self, lines: DataFrame, load_id: str) -> None:
        is_sale_with_description = is_sale() & col("description").isNotNull()
        descriptions = (
            filter_not_null(lines, "stock_code")
            .groupBy("stock_code", "description")
            .agg(
                F.max(when(is_sale_with_description, col("invoice_ts"))).alias(
                    "described_at"
                ),
                F.min("invoice_ts").alias("first_seen"),
            )
        )
        self.table.append(_keep_latest_description(descriptions), load_id)


def _aggregate_customer_totals(entries: DataFrame) -> DataFrame:
    return entries.groupBy("customer_id").agg(
        *amount_sums("spend"),
        *sum_columns("sale_count", "feed_sales"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def _keep_latest_description(spellings: DataFrame) -> DataFrame:
    age = expr("timestamp_ntz '1970-01-01 00:00:00' - described_at")
    candidate = when(col("described_at").isNotNull(), struct(age, "description"))
    return spellings.groupBy("stock_code").agg(
        F.min(candidate)["description"].alias("description"),
        F.max("described_at").alias("described_at"),
        F.min("first_seen").alias("first_seen"),
    )
