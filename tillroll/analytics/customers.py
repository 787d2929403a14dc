"""Customer segmentation, value and retention metrics.

Lines are first aggregated to one row per customer and day or month. This bounds per-customer
windows and medians by the number of calendar periods, regardless of purchase volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    inline,
    lag,
    lead,
    least,
    lit,
    median,
    struct,
    unix_date,
    when,
)

from tillroll.functions.aggregates import invoice_count
from tillroll.functions.dates import invoice_day, format_month_index, month_index
from tillroll.functions.money import amount_sum, amount_sum_or_zero, safe_divide
from tillroll.operators.cleaning import filter_sales
from tillroll.operators.ordering import exact_percentiles, fill_calendar, with_position
from tillroll.storage.workspace import checkpoint

_ACTIVE_WINDOW_DAYS = {"active_1d": 1, "active_7d": 7, "active_30d": 30}


def filter_purchases(lines: DataFrame) -> DataFrame:
    """Return sales with a non-null customer ID and invoice timestamp."""
    return filter_sales(lines, "customer_id", "invoice_ts")


def compute_rfm_metrics(lines: DataFrame) -> DataFrame:
    """Compute recency, frequency (invoice count) and total spend per customer.

    Recency is the number of days from the customer's last purchase to the latest in the dataset.
    """
    customers = checkpoint(
        filter_purchases(lines)
        .groupBy("customer_id")
        .agg(
            F.max(invoice_day()).alias("last_day"),
            invoice_count().alias("frequency"),
            amount_sum_or_zero("amount").alias("spend"),
        )
    )
    latest_day = customers.agg(F.max(unix_date("last_day"))).first()[0]
    recency = lit(latest_day).cast("int") - unix_date("last_day")
    return customers.select(
        "customer_id", recency.alias("recency_days"), "frequency", "spend"
    )


def compute_rfm_scores(lines: DataFrame) -> DataFrame:
    """Assign each customer a quintile score from 1 (worst) to 5 (best) for each RFM metric.

    A customer outranks k fifths of all customers exactly when their value is strictly better than
    the k-th quintile, so twelve exact cut points replace three global rankings.
    """
    customers = compute_rfm_metrics(lines)
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("spend"),
    }
    quintiles = {f"p{percent}": percent for percent in (20, 40, 60, 80)}
    values = customers.withColumns(metrics).unpivot([], list(metrics), "score", "merit")
    cutoffs = {
        row.score: [row[name] for name in quintiles]
        for row in exact_percentiles(values, ["score"], "merit", quintiles).collect()
    }
    return customers.withColumns(
        {
            score: sum(
                ((metric > cutoff).cast("int") for cutoff in cutoffs.get(score, ())),
                lit(1),
            )
            for score, metric in metrics.items()
        }
    )


def compute_spend_deciles(lines: DataFrame) -> DataFrame:
    """Aggregate customer count and spend by spend decile, with the top spenders in decile 1."""
    customers = filter_sales(lines, "customer_id").groupBy("customer_id")
    spend = customers.agg(amount_sum_or_zero("amount").alias("spend"))
    ranked = with_position(spend, [], [desc("spend"), "customer_id"])
    decile = expr("cast(1 + 10 * (position - 1) div positions as int)")
    deciles = ranked.groupBy(decile.alias("decile")).agg(
        count("*").alias("customers"),
        amount_sum("spend").alias("spend"),
        F.min("spend").alias("min_spend"),
        F.max("spend").alias("max_spend"),
    )
    running_window = Window.orderBy("decile")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = safe_divide(
        amount_sum("spend", over=running_window), amount_sum("spend", over=full_window)
    )
    return deciles.withColumn("cumulative_share", share)


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute retention and revenue by monthly cohort and months since first purchase."""
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_activity = (
        _aggregate_by_customer_month(lines)
        .withColumn("cohort", cohort)
        .groupBy("cohort", (col("month") - col("cohort")).alias("months_since"))
        .agg(
            count("*").alias("active_customers"), amount_sum("revenue").alias("revenue")
        )
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return cohort_activity.select(
        format_month_index(col("cohort")).alias("cohort_month"),
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        safe_divide(col("active_customers"), cohort_size).alias("retention"),
        "revenue",
    )


def compute_monthly_lifecycle(lines: DataFrame) -> DataFrame:
    """Count active, new, retained, won-back and lapsed customers for each calendar month."""
    prev_month = lag("month").over(Window.partitionBy("customer_id").orderBy("month"))
    gap = col("gap")
    monthly_counts = (
        _aggregate_by_customer_month(lines)
        .withColumn("gap", col("month") - prev_month)
        .groupBy("month")
        .agg(
            count("*").alias("active"),
            count_if(gap.isNull()).alias("new_customers"),
            count_if(gap == 1).alias("retained"),
            count_if(gap > 1).alias("won_back"),
        )
    )
    prev_active = lag("active", 1, 0).over(Window.orderBy("month"))
    return fill_calendar(monthly_counts, "month").select(
        format_month_index(col("month")).alias("year_month"),
        "active",
        "new_customers",
        "retained",
        "won_back",
        (prev_active - col("retained")).alias("lapsed"),
    )


def repurchase_intervals(lines: DataFrame) -> DataFrame:
    """Compute the mean, median and maximum days between purchase dates per repeat customer."""
    gap = datediff(
        "day", lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    )
    return (
        _get_purchase_days(lines)
        .withColumn("gap", gap)
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchase_days"),
            F.max("day").alias("last_date"),
            avg("gap").alias("mean_gap"),
            median("gap").alias("median_gap"),
            F.max("gap").alias("max_gap"),
        )
        .filter(col("purchase_days") >= 2)
    )


def count_rolling_active_customers(lines: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 30-day active customer counts for each calendar day.

    Each purchase starts an active interval that ends when the window expires or at the customer's
    next purchase. A running sum of starts minus ends counts each customer once and avoids a
    distinct count per day.
    """
    day = col("day")
    next_day = lead(day).over(Window.partitionBy("customer_id").orderBy(day))

    def make_event(date: Column, ended_window: str | None) -> Column:
        return struct(
            date.alias("sale_date"), lit(ended_window).cast("string").alias("ends")
        )

    end_events = (
        make_event(least(day + days, "next_day"), name)
        for name, days in _ACTIVE_WINDOW_DAYS.items()
    )
    daily_changes = (
        _get_purchase_days(lines)
        .withColumn("next_day", next_day)
        .select(inline(array(make_event(day, None), *end_events)))
        .groupBy("sale_date")
        .agg(
            count_if(col("ends").isNull()).alias("starts"),
            *(
                count_if(col("ends") == name).alias(name)
                for name in _ACTIVE_WINDOW_DAYS
            ),
        )
    )
    running_window = Window.orderBy("sale_date")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_sale = F.max(when(col("starts") > 0, col("sale_date"))).over(full_window)
    active_counts = fill_calendar(daily_changes, "sale_date").select(
        "sale_date",
        last_sale.alias("last_sale"),
        *(
            F.sum(col("starts") - col(name)).over(running_window).alias(name)
            for name in _ACTIVE_WINDOW_DAYS
        ),
    )
    return active_counts.filter(col("sale_date") <= col("last_sale")).drop("last_sale")


def _get_purchase_days(lines: DataFrame) -> DataFrame:
    return (
        filter_purchases(lines)
        .select("customer_id", invoice_day().alias("day"))
        .distinct()
    )


def _aggregate_by_customer_month(lines: DataFrame) -> DataFrame:
    grouped = filter_purchases(lines).groupBy(
        "customer_id", month_index("invoice_ts").alias("month")
    )
    return grouped.agg(amount_sum("amount").alias("revenue"))
