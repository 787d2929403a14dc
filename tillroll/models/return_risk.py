"""Predict a purchase's return probability from product and customer return history."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lit,
    log,
    log1p,
    when,
    zeroifnull,
)

from tillroll.analytics.returns import PURCHASE_KEYS
from tillroll.functions.aggregates import is_return, is_sale, total
from tillroll.functions.dates import invoice_day
from tillroll.models.linear import LinearModel
from tillroll.models.metrics import areas_under_roc
from tillroll.operators.cleaning import filter_not_null
from tillroll.operators.joins import join_lookup
from tillroll.storage.workspace import checkpoint

RETURN_DAYS = 30

_TRAINING_DAYS = 92
_HABIT_DAYS = 180
# Pseudo-count for smoothing product and customer return rates toward the overall rate.
_PRIOR_LINES = 40
_FEATURES = ("stock_code_risk", "customer_id_risk", "habit")


def purchases_with_risk_factors(
    lines: DataFrame, cutoff: date, test_days: int
) -> tuple[DataFrame, DataFrame]:
    """Build training and test sets with a ``returned`` label per customer, product and day.

    The test set covers ``test_days`` days from the cutoff. The training set ends early enough for
    its labels to be known by the cutoff. To avoid leakage, each set's per-key history uses only
    lines before the set's start date, its ``origin``.
    """
    daily_counts = checkpoint(
        filter_not_null(lines, "stock_code", "customer_id", "invoice_ts")
        .groupBy(*PURCHASE_KEYS, datediff(invoice_day(), lit(cutoff)).alias("day"))
        .agg(
            count("*").alias("lines"),
            count_if(is_sale()).alias("sales"),
            count_if(is_return()).alias("returns"),
        )
    )
    training_origin = -RETURN_DAYS - _TRAINING_DAYS
    periods = {training_origin: _TRAINING_DAYS, 0: test_days}
    purchases = _label_purchases(daily_counts, periods)

    history = daily_counts.withColumn("origin", explode(lit(list(periods)))).filter(
        "day < origin"
    )
    overall_rate = (total("returns") + 0.5) / (total("lines") + 1)
    prior_returns = (
        _PRIOR_LINES * daily_counts.filter("day < 0").agg(overall_rate).first()[0]
    )
    for key in PURCHASE_KEYS:
        counts = history.groupBy("origin", key).agg(total("lines"), total("returns"))
        purchases = join_lookup(
            purchases, counts.toDF("origin", key, "n", "back"), ["origin", key], "left"
        )
        smoothed_rate = (zeroifnull("back") + prior_returns) / (
            zeroifnull("n") + _PRIOR_LINES
        )
        raw_rate = zeroifnull(col("back") / col("n"))
        purchases = purchases.withColumns(
            {f"{key}_risk": log(smoothed_rate), f"{key}_share": raw_rate}
        )
        purchases = purchases.drop("n", "back")
    purchases = checkpoint(
        purchases.withColumn("sale_date", date_add(lit(cutoff), "day"))
    )
    return purchases.filter("origin < 0"), purchases.filter("origin = 0")


def fit(training: DataFrame) -> LinearModel:
    """Fit a logistic regression for whether a purchase is returned within 30 days."""
    return LinearModel.fit(training, _FEATURES, col("returned"), "binomial")


def score(purchases: DataFrame, model: LinearModel) -> DataFrame:
    """Add each purchase's ``return_probability``."""
    return purchases.withColumn("return_probability", model.predict())


def quality(scores: DataFrame) -> dict:
    """Compute AUC against a raw product return rate baseline, and predicted and actual rates."""
    aucs = areas_under_roc(
        scores, "returned", ["return_probability", "stock_code_share"]
    )
    rates = scores.selectExpr(
        "count(*) as purchases",
        "avg(return_probability) as predicted_share",
        "avg(int(returned)) as returned_share",
    )
    return rates.first().asDict() | dict(zip(("auc", "baseline_auc"), aucs))


def _label_purchases(daily_counts: DataFrame, periods: dict[int, int]) -> DataFrame:
    """Label the sale days in each period and add the ``habit`` feature.

    ``habit`` is the log-scaled line count for the customer and product in the lookback window
    before the period's origin.
    """
    day = col("day")
    purchase_window = Window.partitionBy(*PURCHASE_KEYS)
    return_window = purchase_window.orderBy(day).rangeBetween(0, RETURN_DAYS)
    origins, lookback_counts = [], []
    for origin, length in periods.items():
        in_period = day.between(origin, origin + length - 1)
        lookback_lines = when(
            day.between(origin - _HABIT_DAYS, origin - 1), col("lines")
        )
        origins.append(when(in_period, origin))
        lookback_counts.append(
            when(in_period, F.sum(lookback_lines).over(purchase_window))
        )
    labelled = daily_counts.select(
        *PURCHASE_KEYS,
        "day",
        "sales",
        coalesce(*origins).alias("origin"),
        log1p(coalesce(*lookback_counts, lit(0))).alias("habit"),
        (F.sum("returns").over(return_window) > 0).alias("returned"),
    )
    return labelled.filter("sales > 0 and origin is not null").drop("sales")
