"""Streaming jobs that maintain top-N rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    desc,
    max_by,
    when,
    window,
)

from tillroll.analytics import reports
from tillroll.analytics.totals import CUSTOMER_GRAIN, Totals
from tillroll.functions.dates import invoice_day
from tillroll.functions.money import amount_sums
from tillroll.incremental.loads import HISTORY
from tillroll.operators.cleaning import clean, filter_not_null, filter_sales
from tillroll.operators.ordering import top_n_per_group
from tillroll.storage.files import child
from tillroll.storage.sinks import store
from tillroll.storage.table import StoredTable
from tillroll.streaming.job import StreamingJob, deduplicate_messages


class TrendingProducts(StreamingJob):
    """Maintain the top ``n`` products by units sold over seven-day windows that slide daily.

    Unit totals never decrease, so a product can only enter a window's top ``n`` in a batch that
    updates it. Each batch therefore ranks only the current top products and the updated ones.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, n: int = 5):
        super().__init__(spark, folder)
        self.n = n

    def changes(self, stream_df: DataFrame) -> DataFrame:
        # Each state row holds a week's seven windows, so a sale updates two rows instead of seven.
        sales_df = filter_sales(
            clean(stream_df, keep=["line_id"]), "stock_code", "invoice_ts"
        )
        week_start = window("invoice_ts", "13 days", "7 days")["start"].cast("date")
        day_offset = datediff(invoice_day(), "week")
        units = col("quantity")
        window_sums = (
            F.sum(when(day_offset.between(start, start + 6), units))
            for start in range(7)
        )
        return (
            deduplicate_messages(sales_df, "stock_code", "invoice_ts", "quantity")
            .withColumn("week", week_start)
            .groupBy("week", "stock_code")
            .agg(array(*window_sums).alias("windows"))
        )

    def apply(self, changes_df: DataFrame, batch_id: int | str) -> None:
        windows_df = changes_df.selectExpr("*", "posexplode(windows) as (first, units)")
        updated_df = filter_not_null(windows_df, "units").withColumn(
            "window_start", date_add("week", "first")
        )
        self.table.merge(self._rank(updated_df), batch_id, self._rank_latest)

    def _rank_latest(self, candidates_df: DataFrame) -> DataFrame:
        by_window_product = candidates_df.groupBy("window_start", "stock_code")
        return self._rank(by_window_product.agg(F.max("units").alias("units")))

    def _rank(self, totals_df: DataFrame) -> DataFrame:
        top_products_df = top_n_per_group(
            totals_df, ["window_start"], [desc("units"), "stock_code"], self.n
        )
        return top_products_df.select("window_start", "rank", "stock_code", "units")


class TopCustomers(StreamingJob):
    """Maintain the top ``n`` customers by spend per country, across historical and streaming data.

    Each customer's spend is held in keyed state, seeded with historical balances in the first
    batch. A batch ranks only the current top customers and the updated ones. ``balances`` is fully
    scanned only if negative-price sales lower a top customer's spend, since any other customer
    could then outrank them.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, n: int = reports.TOP_CUSTOMERS
    ):
        super().__init__(spark, folder)
        self.n = n
        self.balances = StoredTable(
            spark, child(folder, "balances"), condense=_get_latest_balances
        )
        self._opening = child(folder, "opening_balances")

    def start_from(self, history_df: DataFrame) -> None:
        """Initialize the balances and ranking from historical data, unless the table exists."""
        if not self.table.exists():
            opening_balances_df = store(
                reports.customer_country_spend(Totals(history_df)), self._opening
            )
            self.table.replace(
                reports.rank_customers(opening_balances_df, self.n), HISTORY
            )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        sales_df = filter_sales(clean(stream_df, keep=["line_id"]), "customer_id")
        messages_df = deduplicate_messages(sales_df, *CUSTOMER_GRAIN, "amount")
        spend_df = messages_df.selectExpr(*CUSTOMER_GRAIN, "amount as spend")
        if self.table.has(HISTORY):
            opening_balances_df = self.spark.readStream.schema(spend_df.schema).parquet(
                self._opening
            )
            spend_df = spend_df.union(opening_balances_df)
        by_customer = spend_df.groupBy(*CUSTOMER_GRAIN)
        return by_customer.agg(*amount_sums("spend"), count("*").alias("entries"))

    def apply(self, changes_df: DataFrame, batch_id: int | str) -> None:
        self.balances.append(changes_df, batch_id)
        top_customers_df = self.table.read(like=changes_df).selectExpr(
            *CUSTOMER_GRAIN, "spend", "0L as entries"
        )
        candidates_df = top_customers_df.union(changes_df)
        spend_decreased = (max_by("spend", "entries") < F.max("spend")).alias("fell")
        if (
            candidates_df.groupBy(*CUSTOMER_GRAIN)
            .agg(spend_decreased)
            .filter("fell")
            .count()
        ):
            candidates_df = self.balances.read()
        ranking_df = reports.rank_customers(
            _get_latest_balances(candidates_df).drop("entries"), self.n
        )
        self.table.replace(ranking_df, batch_id)


def _get_latest_balances(balances: DataFrame) -> DataFrame:
    latest_spend = max_by("spend", "entries").alias("spend")
    return balances.groupBy(*CUSTOMER_GRAIN).agg(
        latest_spend, F.max("entries").alias("entries")
    )
