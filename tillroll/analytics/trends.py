"""Revenue trends and invoice value distributions.

Window functions here run over one row per day or month, so the date range bounds partition size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    desc,
    explode,
    floor,
    hour,
    row_number,
    weekday,
)

from tillroll.functions.aggregates import invoice_count, sum_columns, total
from tillroll.functions.dates import invoice_day, format_month_index, month_index
from tillroll.functions.money import (
    amount_sum,
    amount_sums,
    amount_sum_or_zero,
    safe_divide,
)
from tillroll.operators.cleaning import filter_sales
from tillroll.operators.ordering import exact_percentiles, fill_calendar


def monthly_growth(lines: DataFrame) -> DataFrame:
    """Compute monthly revenue per country, with MoM and YoY ratios and a year-to-date total."""
    monthly_revenue = (
        filter_sales(lines, "invoice_ts")
        .groupBy("country", month_index("invoice_ts").alias("month"))
        .agg(amount_sum("amount").alias("revenue"))
    )
    revenue, month = col("revenue"), col("month")
    country_window = Window.partitionBy("country").orderBy(month)
    ytd_window = Window.partitionBy("country", floor(month / 12)).orderBy(month)

    def compute_growth_ratio(months_back: int) -> Column:
        lag_window = country_window.rangeBetween(-months_back, -months_back)
        return safe_divide(revenue, F.max(revenue).over(lag_window))

    return monthly_revenue.select(
        "country",
        format_month_index(month).alias("year_month"),
        revenue,
        compute_growth_ratio(1).alias("month_ratio"),
        compute_growth_ratio(12).alias("year_ratio"),
        amount_sum("revenue", over=ytd_window).alias("year_to_date"),
    )


def compute_daily_trend(lines: DataFrame) -> DataFrame:
    """Compute revenue and invoices per calendar day, with a 7-day mean and a running total."""
    daily_totals = (
        filter_sales(lines, "invoice_ts")
        .groupBy(invoice_day().alias("sale_date"))
        .agg(amount_sum("amount").alias("revenue"), invoice_count().alias("invoices"))
    )
    running_window = Window.orderBy("sale_date")
    window_7d = running_window.rowsBetween(-6, 0)
    return fill_calendar(daily_totals, "sale_date").withColumns(
        {
            "mean_7d": safe_divide(
                amount_sum("revenue", over=window_7d), count("*").over(window_7d)
            ),
            "running_revenue": amount_sum("revenue", over=running_window),
        }
    )


def compute_seasonality(lines: DataFrame) -> DataFrame:
    """Compute revenue, share and rank by month of year, weekday (1 is Monday) and hour."""
    date_parts = {
        "month": F.month("invoice_ts"),
        "weekday": weekday("invoice_ts") + 1,
        "hour": hour("invoice_ts"),
    }
    totals = (
        filter_sales(lines, "invoice_ts")
        .groupBy("invoice_no", "invoice_ts")
        .agg(*amount_sums("amount"))
        .withColumns(date_parts)
        .unpivot(["invoice_no", "amount"], list(date_parts), "grain", "slot")
        .groupBy("grain", "slot")
        .agg(amount_sum("amount").alias("revenue"), invoice_count().alias("invoices"))
    )
    grain_window = Window.partitionBy("grain")
    return totals.withColumns(
        {
            "share": safe_divide(
                col("revenue"), amount_sum("revenue", over=grain_window)
            ),
            "rank": row_number().over(grain_window.orderBy(desc("revenue"), "slot")),
        }
    )


def compute_invoice_values(lines: DataFrame, group_column: str) -> DataFrame:
    """Sum sales amounts by ``group_column`` and invoice into a ``ticket`` column."""
    return (
        filter_sales(lines)
        .groupBy(group_column, "invoice_no")
        .agg(amount_sum_or_zero("amount").alias("ticket"))
    )


def ticket_percentiles(lines: DataFrame) -> DataFrame:
    """Compute the exact quartiles, 99th percentile and maximum of invoice values per country."""
    percentiles = {"p25": 25, "p50": 50, "p75": 75, "p99": 99, "max_ticket": 100}
    distribution = exact_percentiles(
        compute_invoice_values(lines, "country"), ["country"], "ticket", percentiles
    )
    return distribution.withColumnRenamed("value_count", "tickets")


def price_volume_bridge(lines: DataFrame) -> DataFrame:
    """Decompose monthly revenue change into lost and gained products, volume and price effects."""
    monthly_sales = (
        filter_sales(lines, "invoice_ts")
        .groupBy("stock_code", month_index("invoice_ts").alias("sold_in"))
        .agg(*sum_columns("quantity"), *amount_sums("amount"))
    )
    # Emit each product-month twice: as the current period and as the next month's prior period.
    exploded = monthly_sales.withColumn(
        "month", explode(array("sold_in", col("sold_in") + 1))
    )
    is_current = col("month") == col("sold_in")
    products = exploded.groupBy("stock_code", "month").agg(
        total("quantity", is_current).alias("units"),
        amount_sum_or_zero("amount", is_current).alias("value"),
        total("quantity", ~is_current).alias("units_before"),
        amount_sum_or_zero("amount", ~is_current).alias("value_before"),
    )
    has_sales = col("units") > 0
    has_prior_sales = col("units_before") > 0
    prior_price = safe_divide(col("value_before"), col("units_before"))
    revenue_at_prior_prices = total(
        col("units") * prior_price, has_sales & has_prior_sales
    )
    return (
        products.groupBy(format_month_index(col("month")).alias("year_month"))
        .agg(
            (bool_or(has_sales) & bool_or(has_prior_sales)).alias("comparable"),
            amount_sum_or_zero("value_before").alias("previous_revenue"),
            amount_sum_or_zero("value").alias("revenue"),
            amount_sum_or_zero("value_before", ~has_sales).alias("lost_revenue"),
            amount_sum_or_zero("value", ~has_prior_sales).alias("gained_revenue"),
            safe_divide(
                revenue_at_prior_prices,
                amount_sum_or_zero("value_before", has_sales & has_prior_sales),
            ).alias("volume_index"),
            safe_divide(
                amount_sum_or_zero("value", has_sales & has_prior_sales),
                revenue_at_prior_prices,
            ).alias("price_index"),
        )
        .filter("comparable")
        .drop("comparable")
    )
