"""Customer value and retention jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import customers
from tillroll.plans.inputs import read_history


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value for targeting."""
    return customers.compute_rfm_scores(read_history(spark, data_dir))


def customer_spend_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure revenue concentration by customer spend decile."""
    return customers.compute_spend_deciles(read_history(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend for each monthly cohort of new customers."""
    return customers.cohort_retention(read_history(spark, data_dir))


def customer_monthly_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month."""
    return customers.compute_monthly_lifecycle(read_history(spark, data_dir))


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days between purchases for each repeat customer."""
    return customers.repurchase_intervals(read_history(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers for each day over rolling 1-, 7- and 30-day windows."""
    return customers.count_rolling_active_customers(read_history(spark, data_dir))
