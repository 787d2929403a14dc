"""Streaming ingestion jobs that clean the feed, read landing files and validate prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, struct, when

from tillroll.analytics import prices
from tillroll.functions.aggregates import is_sale, sum_columns
from tillroll.functions.money import amount_sum, amount_sums
from tillroll.incremental.loads import HISTORY
from tillroll.operators.cleaning import (
    clean,
    clean_or_nullify,
    filter_not_null,
    filter_sales,
    filter_unpriced,
)
from tillroll.operators.joins import Lookup
from tillroll.schema import FILES_SCHEMA, RAW_COLUMNS
from tillroll.sources import csv_exports
from tillroll.storage.files import literal_path
from tillroll.storage.workspace import checkpoint
from tillroll.streaming.job import StreamingJob, deduplicate_messages

_ROW_LOCATION_COLUMNS = ("_metadata.file_path", "_metadata.row_index")


class CleanLines(StreamingJob):
    """Deduplicate, clean and append messages. Unpriced messages go to ``rejects`` unchanged."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.rejects = self.side_table("rejects")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_messages(stream_df, "posted_at", *RAW_COLUMNS)

    def apply(self, changes_df: DataFrame, batch_id: int | str) -> None:
        self.rejects.append(filter_unpriced(changes_df), batch_id)
        self.table.append(clean(changes_df, keep=["line_id", "posted_at"]), batch_id)


class CsvMonthlySales(StreamingJob):
    """Maintain monthly sales from a growing table of CSV files; ``refused`` lists rejected files.

    The stream carries only file locations. Each batch then reads the contents of its files once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.refused = self.side_table("refused")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("file_id", *_ROW_LOCATION_COLUMNS).dropDuplicates(
            ["file_id"]
        )

    def apply(self, changes_df: DataFrame, batch_id: int | str) -> None:
        file_info = struct("file_id", "file_name", "missing_columns")
        records_df = csv_exports.parse_records(self._exports(changes_df))
        flagged_df = records_df.withColumn(
            "refused", when(isnotnull("missing_columns"), file_info)
        )
        totals_df = checkpoint(
            clean_or_nullify(flagged_df, ["refused"])
            .groupBy("refused", "year_month")
            .agg(amount_sum("amount", is_sale()), count_if(is_sale()))
            .toDF("refused", "year_month", "sales", "sale_count")
        )
        self.refused.append(
            filter_not_null(totals_df, "refused").select("refused.*"), batch_id
        )
        self.table.merge(
            totals_df.filter("sale_count > 0").drop("refused"),
            batch_id,
            lambda df: df.groupBy("year_month").agg(
                *amount_sums("sales"), *sum_columns("sale_count")
            ),
        )

    def _exports(self, changes_df: DataFrame) -> DataFrame:
        files_df = (
            self.spark.read.schema(FILES_SCHEMA)
            .parquet(*_collect_file_paths(changes_df))
            .select("*", *_ROW_LOCATION_COLUMNS)
        )
        new_files_lookup = Lookup(changes_df, ["file_path", "row_index"], stored=True)
        return csv_exports.from_table(new_files_lookup.join(files_df, "left_semi"))


class LandedMonthlySales(CsvMonthlySales):
    """Maintain monthly sales from CSV files in a ``landing`` folder, using the batch reader."""

    def __init__(self, spark: SparkSession, folder: str, landing: str, encoding: str):
        super().__init__(spark, folder)
        self.landing, self.encoding = landing, encoding

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def _exports(self, changes_df: DataFrame) -> DataFrame:
        # Empty files trigger a batch but produce no rows, so list the folder to find them.
        exports_df = csv_exports.find_empty_files(self.spark, self.landing)
        if self.refused.exists():
            exports_df = exports_df.join(self.refused.read(), "file_id", "left_anti")
        if paths := _collect_file_paths(changes_df):
            exports_df = exports_df.unionByName(
                csv_exports.from_path(self.spark, paths, self.encoding)
            )
        return exports_df


class PriceAlerts(StreamingJob):
    """Append an alert for each sale with an outlier price or whose product has no usual price."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        outlier_factor: float = prices.OUTLIER_FACTOR,
    ):
        super().__init__(spark, folder)
        self.factor = outlier_factor
        self.usual_prices = self.side_table("usual_prices")

    def start_from(self, history_df: DataFrame) -> None:
        """Store the usual prices from historical data once, so restarts use the same baseline."""
        if not self.usual_prices.has(HISTORY):
            self.usual_prices.append(prices.usual_prices(history_df), HISTORY)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        sales_df = filter_sales(clean(stream_df, keep=["line_id"]), "stock_code")
        return deduplicate_messages(sales_df, "invoice_no", "stock_code", "unit_price")

    def apply(self, changes_df: DataFrame, batch_id: int | str) -> None:
        price_lookup = Lookup(self.usual_prices.read(), ["stock_code"], stored=True)
        no_baseline_alert = when(col("usual_price").isNull(), "no_usual_price")
        alert = no_baseline_alert.otherwise(
            prices.classify_price_deviation(self.factor)
        ).alias("alert")
        classified_df = price_lookup.join(changes_df, "left").select(
            *changes_df.columns, "usual_price", alert
        )
        self.table.append(classified_df.filter(col("alert").isNotNull()), batch_id)


def _collect_file_paths(changes_df: DataFrame) -> list[str]:
    """Collect a batch's distinct file paths to the driver. The stream limits the batch size."""
    return [
        literal_path(path)
        for (path,) in changes_df.select("file_path").distinct().collect()
    ]
