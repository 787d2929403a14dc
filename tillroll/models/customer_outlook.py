"""Predict customer churn and spend for the next quarter.

Both models train on point-in-time snapshots: each customer's features as of a given date, labelled
with their activity in the following period. Training snapshots are taken one period and one year
before the cutoff, so their label windows end before it and one covers the season being predicted.
"""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from tillroll.analytics.customers import filter_purchases
from tillroll.functions.aggregates import total
from tillroll.functions.dates import invoice_day
from tillroll.functions.money import amount_sum, amount_sum_or_zero, clamp_to_finite
from tillroll.models.artifacts import PersistableModel
from tillroll.models.linear import LinearModel
from tillroll.models.metrics import areas_under_roc, rank_correlations
from tillroll.storage.workspace import checkpoint

QUARTER_DAYS = 92

_YEAR_DAYS = 365
# Time constant of the exponential decay applied to purchase days in ``recent_days``.
_DECAY_DAYS = 90
# Pseudo-count for smoothing a customer's average order value toward the typical order value.
_PRIOR_ORDERS = 0.5
_FEATURES = {
    "log_recency": "log1p(recency_days)",
    "log_tenure": "log1p(tenure_days)",
    "log_purchase_days": "log1p(purchase_days)",
    "log_recent_days": "log1p(recent_days)",
    # Recency relative to the customer's average purchase interval (60 days for a new customer).
    "log_overdue": "log1p(recency_days * purchase_days / (tenure_days - recency_days + 60))",
    "same_season": f"if(days_back % {_YEAR_DAYS} = 0, 1D, 0D)",
}


def build_snapshots(
    lines: DataFrame, cutoff: date, period_days: int = QUARTER_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Return the training snapshots and the scoring snapshot as of the cutoff."""
    days_back = sorted({0, period_days, max(_YEAR_DAYS, period_days)})
    age = col("age")
    in_history = age > 0
    in_label_window = age.between(1 - period_days, 0)
    snapshots = checkpoint(
        filter_purchases(lines)
        .groupBy("customer_id", invoice_day().alias("day"))
        .agg(amount_sum_or_zero("amount").alias("amount"))
        .withColumn("days_back", explode(lit(days_back)))
        .withColumn("age", datediff(lit(cutoff), "day") - col("days_back"))
        .groupBy("customer_id", "days_back")
        .agg(
            F.min(when(in_history, age)).alias("recency_days"),
            F.max(age).alias("tenure_days"),
            count_if(in_history).alias("purchase_days"),
            total(exp(-age / _DECAY_DAYS), in_history).alias("recent_days"),
            amount_sum_or_zero("amount", in_history).alias("past_spend"),
            count_if(in_label_window).alias("actual_days"),
            amount_sum_or_zero("amount", in_label_window).alias("actual_spend"),
        )
        .filter(col("purchase_days") > 0)
        .withColumns({name: expr(formula) for name, formula in _FEATURES.items()})
        .withColumn("churned", col("actual_days") == 0)
    )
    return snapshots.filter("days_back > 0"), snapshots.filter("days_back = 0")


def fit_churn(training: DataFrame) -> LinearModel:
    """Fit a logistic regression for churn, defined as no purchase in the following period."""
    return LinearModel.fit(training, list(_FEATURES), col("churned"), "binomial")


def score_churn(snapshot: DataFrame, model: LinearModel) -> DataFrame:
    """Return each customer's ``churn_probability`` with their recency and actual churn label."""
    probability = model.predict().alias("churn_probability")
    return snapshot.select("customer_id", "recency_days", "churned", probability)


def evaluate_churn(scores: DataFrame) -> dict:
    """Compute AUC against a recency baseline and Brier score against the actual churn rate."""
    aucs = areas_under_roc(scores, "churned", ["churn_probability", "recency_days"])
    errors = scores.selectExpr(
        "count(*) as customers",
        "avg(pow(churn_probability - int(churned), 2)) as squared_error",
        "var_pop(int(churned)) as baseline_squared_error",
    )
    return errors.first().asDict() | dict(zip(("auc", "baseline_auc"), aucs))


@dataclass(frozen=True)
class SpendModel(PersistableModel):
    """Predicts spend as expected purchase days times the customer's average spend per purchase day.

    Modelling purchase days instead of amounts keeps a few wholesale orders from dominating the fit.
    """

    purchase_days: LinearModel
    typical_value: float
    period_days: int

    @classmethod
    def fit(cls, training: DataFrame, period_days: int = QUARTER_DAYS) -> Self:
        """Fit a Poisson model of purchase days and compute the geometric mean order value."""
        days_model = LinearModel.fit(
            training, list(_FEATURES), col("actual_days"), "poisson"
        )
        geometric_mean = expm1(avg(log1p(_clipped_past_spend() / col("purchase_days"))))
        return cls(
            days_model, training.agg(geometric_mean).first()[0] or 0.0, period_days
        )

    def score(self, snapshot: DataFrame) -> DataFrame:
        """Return each customer's ``predicted_spend`` with their past and actual spend."""
        expected_days = least(self.purchase_days.predict(), lit(self.period_days))
        smoothed_orders = col("purchase_days") + _PRIOR_ORDERS
        order_value = (
            _clipped_past_spend() + _PRIOR_ORDERS * self.typical_value
        ) / smoothed_orders
        predicted_spend = (expected_days * order_value).alias("predicted_spend")
        return snapshot.select(
            "customer_id", "past_spend", "actual_spend", predicted_spend
        )


def evaluate_spend(scores: DataFrame) -> dict:
    """Compute spend totals and Spearman correlation, using past spend as the baseline."""
    correlations = rank_correlations(
        scores, "actual_spend", ["predicted_spend", "past_spend"]
    )
    totals = scores.agg(
        count("*").alias("customers"),
        F.sum("predicted_spend").alias("predicted_total"),
        amount_sum("actual_spend").alias("actual_total"),
    )
    return totals.first().asDict() | dict(
        zip(("spearman", "baseline_spearman"), correlations)
    )


def _clipped_past_spend() -> Column:
    return greatest(clamp_to_finite(col("past_spend")), lit(0.0))
