"""Jobs that fit a model, save it, and return its scores.

Predictive jobs train only on lines before their ``cutoff``. They include the actual outcome with
each prediction and write ``quality.json``, which evaluates the model against a simple baseline.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics.customers import compute_rfm_metrics
from tillroll.models import (
    anomalies,
    categories,
    customer_outlook,
    demand,
    recommendations,
    return_risk,
)
from tillroll.models.artifacts import report_quality
from tillroll.models.segments import Segmentation
from tillroll.plans.inputs import read_history
from tillroll.storage.sinks import store
from tillroll.storage.workspace import checkpoint, output_folder

# Default cutoffs: the last quarter of the 2022-2023 history, and the Monday its peak season began.
LAST_QUARTER = date(2023, 10, 1)
PEAK_SEASON = date(2023, 11, 6)


def customer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 5
) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM)."""
    rfm_df = compute_rfm_metrics(read_history(spark, data_dir))
    model = Segmentation.fit(rfm_df, segments)
    model.save(spark, output_folder(spark, output_dir, "customer_segments"))
    return model.assign(rfm_df)


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = LAST_QUARTER,
) -> DataFrame:
    """Predict each customer's probability of no purchase in the quarter starting at the cutoff."""
    job_dir = output_folder(spark, output_dir, "churn_prediction")
    train_df, current_df = customer_outlook.build_snapshots(
        read_history(spark, data_dir), cutoff
    )
    model = customer_outlook.fit_churn(train_df)
    model.save(spark, job_dir)
    scores_df = customer_outlook.score_churn(current_df, model)
    report_quality(spark, job_dir, customer_outlook.evaluate_churn(scores_df))
    return scores_df


def customer_spend_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = LAST_QUARTER,
) -> DataFrame:
    """Forecast each customer's spend in the quarter starting at the cutoff."""
    job_dir = output_folder(spark, output_dir, "customer_spend_forecast")
    train_df, current_df = customer_outlook.build_snapshots(
        read_history(spark, data_dir), cutoff
    )
    model = customer_outlook.SpendModel.fit(train_df)
    model.save(spark, job_dir)
    scores_df = model.score(current_df)
    report_quality(spark, job_dir, customer_outlook.evaluate_spend(scores_df))
    return scores_df


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = LAST_QUARTER,
    min_baskets: int = 3,
    min_confidence: float = 0.08,
) -> DataFrame:
    """Recommend ten products to each customer that they hadn't bought before the cutoff."""
    job_dir = output_folder(spark, output_dir, "product_recommendations")
    orders_df = recommendations.build_order_items(read_history(spark, data_dir), cutoff)
    model = recommendations.Recommender.fit(
        orders_df, job_dir, min_baskets, min_confidence
    )
    interests_df = recommendations.compute_interests(orders_df)
    recommendations_df = checkpoint(model.recommend(interests_df))
    report_quality(spark, job_dir, model.quality(interests_df, recommendations_df))
    return recommendations_df


def product_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = PEAK_SEASON,
) -> DataFrame:
    """Forecast each product's unit demand for the four weeks starting at the cutoff."""
    job_dir = output_folder(spark, output_dir, "product_demand_forecast")
    forecasts_df = checkpoint(demand.forecast(read_history(spark, data_dir), cutoff))
    report_quality(spark, job_dir, demand.quality(forecasts_df))
    return forecasts_df.drop("last_week_units")


def return_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = LAST_QUARTER,
    days: int = 61,
) -> DataFrame:
    """Predict the 30-day return probability of each purchase in the ``days`` from the cutoff."""
    job_dir = output_folder(spark, output_dir, "return_risk_scores")
    train_df, test_df = return_risk.purchases_with_risk_factors(
        read_history(spark, data_dir), cutoff, days
    )
    model = return_risk.fit(train_df)
    model.save(spark, job_dir)
    scores_df = return_risk.score(test_df, model)
    report_quality(spark, job_dir, return_risk.quality(scores_df))
    return scores_df.select(
        "customer_id", "stock_code", "sale_date", "returned", "return_probability"
    )


def invoice_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each invoice deviates from the usual relationship of lines, units and value."""
    return anomalies.score_invoices(read_history(spark, data_dir))


def product_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, count: int = 8
) -> DataFrame:
    """Learn product categories, store the assignments, and return revenue per category."""
    products_df = categories.categorise(read_history(spark, data_dir), count)
    stored_df = store(
        products_df, output_folder(spark, output_dir, "product_categories")
    )
    return categories.revenue_by_category(stored_df)
