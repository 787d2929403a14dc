"""Streaming jobs over the feed and the landing folder.

By default a job processes all available data, stops and returns its result. Rerunning it with the
same ``output_dir`` resumes from its checkpoint. Set ``every`` to a trigger interval, such as
"1 minute", to keep it running.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.charsets import DEFAULT_CHARSET
from tillroll.plans.inputs import read_history
from tillroll.schema import FEED_SCHEMA, FILES_SCHEMA
from tillroll.sources import tables
from tillroll.sources.streams import read_landing_folder, read_stream
from tillroll.storage.workspace import output_folder
from tillroll.streaming.behaviour import CustomerSessions, QuickReturns
from tillroll.streaming.figures import HourlyCountrySales, InvoiceKpis
from tillroll.streaming.intake import (
    CleanLines,
    CsvMonthlySales,
    LandedMonthlySales,
    PriceAlerts,
)
from tillroll.streaming.job import StreamingJob
from tillroll.streaming.rankings import TopCustomers, TrendingProducts


def stream_clean_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Clean and deduplicate the feed into a table, quarantining messages without a price."""
    job = CleanLines(spark, output_folder(spark, output_dir, "stream_clean_lines"))
    return _run_feed_job(job, data_dir, every)


def stream_csv_monthly_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    landing: str | None = None,
    encoding: str = DEFAULT_CHARSET,
) -> DataFrame:
    """Update monthly sales incrementally as CSV exports arrive.

    The exports are read from the data folder's files table, or from a ``landing`` folder of plain
    CSV files that all use the given ``encoding``.
    """
    job_dir = output_folder(spark, output_dir, "stream_csv_monthly_sales")
    if landing:
        job = LandedMonthlySales(spark, job_dir, landing, encoding)
        files_stream = read_landing_folder(spark, landing)
    else:
        job = CsvMonthlySales(spark, job_dir)
        files_stream = read_stream(
            spark, tables.table_path(data_dir, tables.FILES), FILES_SCHEMA
        )
    return job.run(files_stream, every)


def stream_hourly_country_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate the feed's sales and returns by country and hour."""
    job = HourlyCountrySales(
        spark, output_folder(spark, output_dir, "stream_hourly_country_sales")
    )
    return _run_feed_job(job, data_dir, every)


def stream_invoice_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute daily invoice KPIs from the feed, where an invoice's lines may arrive days apart."""
    job = InvoiceKpis(spark, output_folder(spark, output_dir, "stream_invoice_kpis"))
    return _run_feed_job(job, data_dir, every)


def stream_trending_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Rank best-selling products over a seven-day window that slides by one day."""
    job = TrendingProducts(
        spark, output_folder(spark, output_dir, "stream_trending_products")
    )
    return _run_feed_job(job, data_dir, every)


def stream_top_customers_per_country(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Rank each country's top customers, bootstrapped from the history and updated by the feed."""
    job = TopCustomers(
        spark, output_folder(spark, output_dir, "stream_top_customers_per_country")
    )
    job.start_from(read_history(spark, data_dir))
    return _run_feed_job(job, data_dir, every)


def stream_customer_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize purchases so that split and follow-up orders count as one visit."""
    job = CustomerSessions(
        spark, output_folder(spark, output_dir, "stream_customer_sessions")
    )
    return _run_feed_job(job, data_dir, every)


def stream_quick_returns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Detect returns in the feed that occur within seven days of the purchase."""
    job = QuickReturns(spark, output_folder(spark, output_dir, "stream_quick_returns"))
    return _run_feed_job(job, data_dir, every)


def stream_price_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Flag sales that are price outliers against the history or have no reference price."""
    job = PriceAlerts(spark, output_folder(spark, output_dir, "stream_price_alerts"))
    job.start_from(read_history(spark, data_dir))
    return _run_feed_job(job, data_dir, every)


def _run_feed_job(job: StreamingJob, data_dir: str, every: str | None) -> DataFrame:
    feed_stream = read_stream(
        job.spark, tables.table_path(data_dir, tables.FEED), FEED_SCHEMA
    )
    return job.run(feed_stream, every)
