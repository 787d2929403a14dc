"""Streaming jobs that maintain hourly and daily sales metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    current_timestamp,
    desc,
    struct,
    window,
)

from tillroll.analytics.rollups import invoice_measures
from tillroll.functions.aggregates import is_return, is_sale, sum_columns, total
from tillroll.functions.dates import invoice_day, year_month
from tillroll.functions.money import (
    amount_sum_or_zero,
    to_cents,
    overflow_amount,
    combine_amount_parts,
    safe_divide,
)
from tillroll.operators.cleaning import clean, filter_not_null
from tillroll.operators.joins import Lookup
from tillroll.operators.ordering import top_n_per_group
from tillroll.storage.workspace import checkpoint
from tillroll.streaming.job import StreamingJob, deduplicate_messages


class HourlyCountrySales(StreamingJob):
    """Aggregate line count, units sold, sales and returns per country and hourly window."""

    output_mode = "update"
    partition_by = "year_month"

    def changes(self, stream: DataFrame) -> DataFrame:
        timestamped_df = filter_not_null(clean(stream, keep=["line_id"]), "invoice_ts")
        return (
            deduplicate_messages(
                timestamped_df, "invoice_ts", "country", "quantity", "amount"
            )
            .withColumn("hour_start", window("invoice_ts", "1 hour")["start"])
            .groupBy("hour_start", "country")
            .agg(
                count("*").alias("line_count"),
                total("quantity", is_sale()).alias("units_sold"),
                amount_sum_or_zero("amount", is_sale()).alias("sales_total"),
                amount_sum_or_zero("amount", is_return()).alias("return_total"),
            )
            .withColumn("year_month", year_month("hour_start"))
        )

    def apply(self, changes: DataFrame, batch_id: int | str) -> None:
        self.table.upsert(changes, batch_id, ["hour_start", "country"])

    def read(self) -> DataFrame:
        return self.table.read().drop("year_month")


class InvoiceKpis(StreamingJob):
    """Maintain daily invoice and return counts, revenue, average order value and basket size.

    The stream aggregates lines by invoice and re-emits an invoice whenever a line is added, which
    may also move it to an earlier day. Daily totals add the new version and retract the previous
    one. Only invoices seen in an earlier batch have a previous version, and the lookup is pruned
    to their day partitions, so a new invoice needs no lookup however late it arrives.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.versions = self.side_table("invoice_versions", "day")

    def changes(self, stream: DataFrame) -> DataFrame:
        columns = [
            "invoice_no",
            "stock_code",
            "quantity",
            "invoice_ts",
            "amount",
            "is_return",
        ]
        return (
            deduplicate_messages(clean(stream, keep=["line_id"]), *columns)
            .withColumn("batch_time", current_timestamp())
            .groupBy("invoice_no")
            .agg(
                *invoice_measures(),
                collect_set(invoice_day()).alias("days"),
                (F.min("batch_time") < F.max("batch_time")).alias("seen_before"),
            )
            .withColumn("day", col("first_ts").cast("date"))
        )

    def apply(self, changes: DataFrame, batch_id: int | str) -> None:
        deltas_df = _to_daily_deltas(changes, sign=1)
        updated_df = changes.filter("seen_before")
        if not updated_df.isEmpty():
            deltas_df = deltas_df.union(
                _to_daily_deltas(self._predecessors(updated_df), sign=-1)
            )
        self.versions.append(changes.drop("days", "seen_before"), batch_id)
        self.table.merge(deltas_df, batch_id, _aggregate_by_day)

    def read(self) -> DataFrame:
        revenue = combine_amount_parts(col("cents"), col("excess"))
        return self.table.read().select(
            "invoice_day",
            "invoices",
            "return_invoices",
            revenue.alias("revenue"),
            safe_divide(revenue, col("sale_invoices")).alias("avg_ticket"),
            safe_divide(col("coded_lines"), col("invoices")).alias("avg_lines"),
        )

    def _predecessors(self, updated_df: DataFrame) -> DataFrame:
        """Return the previous version of each updated invoice.

        The previous version is in the same day partition unless the invoice date has changed.
        """
        current_df = updated_df.withColumn("invoice", struct("invoice_no"))
        matched_df = checkpoint(self._latest_older(current_df, current_df))
        moved_df = checkpoint(
            current_df.join(matched_df.select("invoice"), "invoice", "left_anti")
        )
        other_days_df = moved_df.selectExpr(
            "explode(array_append(days, date(null))) as day"
        )
        return matched_df.union(self._latest_older(moved_df, other_days_df))

    def _latest_older(self, invoices_df: DataFrame, days_df: DataFrame) -> DataFrame:
        line_counts_df = invoices_df.selectExpr("invoice", "line_count as lines_now")
        versions_df = self.versions.read(self.versions.partitions_of(days_df))
        keyed_df = versions_df.withColumn("invoice", struct("invoice_no"))
        older_df = (
            Lookup(line_counts_df, ["invoice"], stored=True)
            .join(keyed_df)
            .filter("line_count < lines_now")
        )
        return top_n_per_group(older_df, ["invoice_no"], [desc("line_count")], 1)


def _to_daily_deltas(invoices_df: DataFrame, sign: int) -> DataFrame:
    # Track cents and overflow separately so that adding and then retracting a very large invoice
    # does not lose precision in the daily total.
    amount_parts = {
        "cents": to_cents("sales_total"),
        "excess": overflow_amount("sales_total"),
    }
    return invoices_df.withColumns(amount_parts).selectExpr(
        "cast(first_ts as date) as invoice_day",
        f"{sign}L as invoices",
        f"if(has_return, {sign}L, 0) as return_invoices",
        f"if(sale_count > 0, {sign}L, 0) as sale_invoices",
        f"{sign} * cents as cents",
        f"{sign} * excess as excess",
        f"{sign} * coded_lines as coded_lines",
    )


def _aggregate_by_day(entries: DataFrame) -> DataFrame:
    measures = [name for name in entries.columns if name != "invoice_day"]
    return (
        entries.groupBy("invoice_day")
        .agg(*sum_columns(*measures))
        .filter(col("invoices") > 0)
    )
