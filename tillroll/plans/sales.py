"""Jobs that compute sales rollups and trends, either exactly or approximately from sketches."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import estimates, rollups, trends
from tillroll.plans.inputs import read_history
from tillroll.storage.sinks import store
from tillroll.storage.workspace import output_folder


def return_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line counts, units and amounts by return flag."""
    return rollups.aggregate_by_return_flag(read_history(spark, data_dir))


def invoice_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return one summary row per invoice."""
    rollup_df = rollups.aggregate_by_invoice(read_history(spark, data_dir))
    return store(rollup_df, output_folder(spark, output_dir, "invoice_rollup"))


def customer_country_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return the gross, returned and net value per customer and country."""
    rollup_df = rollups.aggregate_by_customer_and_country(read_history(spark, data_dir))
    return store(rollup_df, output_folder(spark, output_dir, "customer_country_rollup"))


def country_month_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a KPI cube by country and month, with subtotals and a grand total."""
    return rollups.build_kpi_cube(read_history(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per country."""
    return trends.monthly_growth(read_history(spark, data_dir))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue, with a weekly average and a running total."""
    return trends.compute_daily_trend(read_history(spark, data_dir))


def sales_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month of year, day of week and hour of day."""
    return trends.compute_seasonality(read_history(spark, data_dir))


def ticket_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact invoice value percentiles per country, to show the spread the mean hides."""
    return trends.ticket_percentiles(read_history(spark, data_dir))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month's revenue change into volume, price and assortment effects."""
    return trends.price_volume_bridge(read_history(spark, data_dir))


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store monthly HLL sketches and estimate distinct invoices and customers per period."""
    sketches_df = estimates.build_monthly_hll_sketches(read_history(spark, data_dir))
    job_dir = output_folder(spark, output_dir, "approx_distinct_counts")
    return estimates.estimate_distinct_counts(store(sketches_df, job_dir))


def approx_customer_overlap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store monthly theta sketches and estimate the customer overlap between pairs of months."""
    sketches_df = estimates.build_monthly_theta_sketches(read_history(spark, data_dir))
    job_dir = output_folder(spark, output_dir, "approx_customer_overlap")
    return estimates.estimate_customer_overlap(store(sketches_df, job_dir))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of invoice value for each month."""
    return estimates.estimate_invoice_value_quantiles(read_history(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with at least 0.2% of all units sold (heavy hitters) using fixed memory."""
    return estimates.estimate_best_sellers(read_history(spark, data_dir))


def stratified_invoice_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Sample invoices for audit, stratified by country, and store all their lines with weights."""
    lines_df = read_history(spark, data_dir)
    sample_df = estimates.sample_invoices(lines_df, seed=seed)
    job_dir = output_folder(spark, output_dir, "stratified_invoice_sample")
    store(estimates.get_sampled_lines(lines_df, sample_df), job_dir)
    return sample_df
