"""Merge reissued and voided invoices into the invoice lines and restate published sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, zeroifnull

from tillroll.functions.money import amount_sum_or_zero
from tillroll.incremental.loads import HISTORY
from tillroll.operators.cleaning import clean, filter_not_null, filter_sales
from tillroll.operators.joins import Lookup
from tillroll.schema import RAW_COLUMNS
from tillroll.storage.files import child
from tillroll.storage.table import StoredTable


class Corrections:
    """The latest correction for each invoice, determined by the highest ``correction_id``.

    The latest correction is selected before cleaning, so a void or a reissue without a parseable
    price still removes its invoice.
    """

    def __init__(self, corrections: DataFrame):
        valid_corrections = filter_not_null(corrections, "invoice_no")
        latest_ids = valid_corrections.groupBy("invoice_no").agg(
            F.max("correction_id").alias("winner")
        )
        self.winners = Lookup(latest_ids, ["invoice_no"])
        reissued = self.winners.join(valid_corrections).filter(
            "correction_id = winner and not is_void"
        )
        self.lines = clean(reissued, keep=["correction_id"])

    def applied_to(self, stored_lines: DataFrame) -> DataFrame:
        """Replace corrected invoices with their latest versions. Requires a ``correction_id`` column."""
        return self.winners.join(stored_lines, "left_anti").unionByName(self.lines)


class CorrectedLines:
    """The cleaned history, partitioned by month, with corrections merged on read.

    Corrections are few but touch nearly every month, so overwriting the affected partitions would
    rewrite the history on every load. Instead, each load is committed to a separate log and is
    immediately visible to readers. :meth:`compact` later merges the log into those partitions.
    The log is retained, so an older correction can never restore a voided invoice.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, child(path, "lines"), partition_by="year_month")
        self.log = StoredTable(spark, child(path, "corrections"))

    def start_from(self, history: DataFrame) -> None:
        """Initialize the table from the cleaned history, unless already initialized."""
        self.table.append(
            history.withColumn("correction_id", lit(None).cast("bigint")), HISTORY
        )

    def apply(self, corrections: DataFrame, load_id: str) -> None:
        """Atomically upsert and delete invoices from a load of complete corrections."""
        version_keys = ["invoice_no", "correction_id"]
        incoming = filter_not_null(corrections, "invoice_no").select(
            "correction_id", "is_void", *RAW_COLUMNS
        )
        if not self.log.has(load_id):
            logged = Lookup(
                self.log.read(like=incoming).select(*version_keys).distinct(),
                version_keys,
            )
            self.log.append(logged.join(incoming, "left_anti"), load_id)

    def compact(self) -> None:
        """Rewrite only the partitions that have stale lines or are missing corrected ones."""
        if self._is_compact():
            return
        load_id = self._compaction()
        latest = Corrections(self.log.read())
        version_keys = ["invoice_no", "correction_id", "year_month"]
        stored_versions = latest.winners.join(
            self.table.read().select(*version_keys), "left_semi"
        )
        # An invoice version that is already up to date in a partition appears twice in this union.
        all_versions = stored_versions.distinct().unionByName(
            latest.lines.select(*version_keys).distinct()
        )
        months = self.table.partitions_of(
            all_versions.groupBy(*version_keys).count().filter("count = 1")
        )

        month = col("year_month")
        partition_filter = when(month.isNull(), None in months).otherwise(
            month.isin(months)
        )
        merged_lines = latest.applied_to(self.table.read(months)).filter(
            partition_filter
        )
        self.table.replace(merged_lines, load_id, months)

    def read(self) -> DataFrame:
        """Return the lines with all committed loads applied, whether compacted or not."""
        stored_lines = self.table.read()
        return (
            stored_lines
            if self._is_compact()
            else Corrections(self.log.read()).applied_to(stored_lines)
        )

    def _compaction(self) -> str:
        return f"first-{len(self.log.loads())}-correction-loads"

    def _is_compact(self) -> bool:
        return not self.log.loads() or self.table.has(self._compaction())


def get_invoice_versions(corrected_lines: DataFrame) -> DataFrame:
    """Return the latest correction, line count and net total per invoice in :class:`CorrectedLines`."""
    return corrected_lines.groupBy("invoice_no").agg(
        F.max("correction_id").alias("correction_id"),
        count("*").alias("line_count"),
        amount_sum_or_zero("amount").alias("net_total"),
    )


def restate_months(
    history: DataFrame, corrections: DataFrame, feed: DataFrame
) -> DataFrame:
    """Compute monthly sales as published, after corrections, and with feed lines added.

    The history is scanned once: each sale contributes to the published total, and also to the
    corrected total unless its invoice was replaced.
    """
    latest = Corrections(corrections)
    sales = filter_sales(history).select("invoice_no", "year_month", "amount")
    entries = latest.winners.join(sales, "left").selectExpr(
        "year_month",
        "amount as published",
        "if(winner is null, amount, null) as corrected",
    )
    reissued = filter_sales(latest.lines).selectExpr(
        "year_month", "amount as corrected"
    )
    feed_sales = filter_sales(clean(feed, keep=["line_id"])).select(
        "line_id", "year_month", "amount"
    )
    for df in (
        reissued,
        feed_sales.distinct().selectExpr("year_month", "amount as from_feed"),
    ):
        entries = entries.unionByName(df, allowMissingColumns=True)
    amount_cols = ("published", "corrected", "from_feed", "restated", "difference")
    return (
        entries.withColumn("restated", coalesce("corrected", "from_feed"))
        .withColumn("difference", zeroifnull("restated") - zeroifnull("published"))
        .groupBy("year_month")
        .agg(
            (count("published") > 0).alias("was_published"),
            *(amount_sum_or_zero(name).alias(name) for name in amount_cols),
        )
        .withColumn("changed", col("difference") != 0)
    )


class MonthlySalesTable:
    """The published sales report, partitioned by month."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, partition_by="year_month")

    def start_from(self, restatement: DataFrame) -> None:
        """Initialize the table with the originally published totals, unless already initialized."""
        published = restatement.filter("was_published")
        self.table.append(
            published.selectExpr("year_month", "published as sales"), HISTORY
        )

    def restate(self, restatement: DataFrame) -> None:
        """Upsert the months whose restated total differs from the stored total."""
        stored_totals = self.table.read().toDF("stored_month", "stored_sales")
        changes = (
            restatement.join(
                stored_totals, col("year_month").eqNullSafe(col("stored_month")), "left"
            )
            .filter(col("restated") != zeroifnull("stored_sales"))
            .selectExpr("year_month", "restated as sales")
        )
        if months := self.table.partitions_of(changes):
            self.table.replace(
                changes, f"restatement-{len(self.table.loads())}", months
            )
