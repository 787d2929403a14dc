"""Product return rates and matching of returns to their original sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    desc,
    greatest,
    lag,
    lead,
    lit,
    struct,
    when,
)

from tillroll.functions.aggregates import invoice_count, is_return, is_sale, total
from tillroll.functions.dates import invoice_day, year_month
from tillroll.functions.money import amount_sum_or_zero, line_amount, safe_divide
from tillroll.operators.cleaning import filter_not_null, filter_sales
from tillroll.operators.joins import join_lookup
from tillroll.operators.ordering import with_running_aggregates
from tillroll.storage.workspace import checkpoint

# A return can only match a sale of the same product to the same customer.
PURCHASE_KEYS = ["customer_id", "stock_code"]


def product_return_rates(lines: DataFrame) -> DataFrame:
    """Compute unit totals, return rate, return invoice count and net revenue per stock code."""
    units_sold = total("quantity", is_sale())
    units_returned = -total("quantity", is_return())
    return (
        lines.filter(col("quantity") != 0)
        .groupBy("stock_code")
        .agg(
            units_sold.alias("units_sold"),
            units_returned.alias("units_returned"),
            safe_divide(units_returned, units_sold).alias("return_rate"),
            invoice_count(is_return()).alias("return_invoices"),
            amount_sum_or_zero("amount").alias("net_revenue"),
        )
    )


def match_to_sales(lines: DataFrame) -> DataFrame:
    """Match each return to the customer's latest sale of that product at or before it, if any.

    This as-of join unions sales and returns into one timeline and forward-fills the latest sale,
    so a return never matches more than one sale.
    """
    event_keys = [*PURCHASE_KEYS, "invoice_ts"]
    returns = checkpoint(
        lines.filter(is_return()).select(
            *event_keys, "invoice_no", "quantity", "unit_price"
        )
    )
    return_events = returns.select(*event_keys).dropna().distinct()

    sales = filter_sales(lines, *PURCHASE_KEYS).select(
        *event_keys, "invoice_no", "unit_price"
    )
    candidate_sales = join_lookup(
        sales, return_events.select(*PURCHASE_KEYS).distinct(), PURCHASE_KEYS
    )
    sale_events = filter_not_null(candidate_sales, "invoice_ts").select(
        *event_keys, struct("invoice_ts", "invoice_no", "unit_price").alias("sale")
    )
    timeline = (
        sale_events.unionByName(
            return_events.withColumn("asked", lit(True)), allowMissingColumns=True
        )
        .groupBy(*event_keys)
        .agg(F.max("sale").alias("sale"), F.max("asked").alias("asked"))
    )
    matches = (
        with_running_aggregates(
            timeline, PURCHASE_KEYS, ["invoice_ts"], maxima=["sale"]
        )
        .filter("asked")
        .select(*event_keys, col("sale_so_far").alias("sale"))
    )
    sale_ts = col("sale.invoice_ts")
    return join_lookup(returns, matches, event_keys, "left").select(
        col("invoice_no").alias("return_invoice_no"),
        *PURCHASE_KEYS,
        col("invoice_ts").alias("return_ts"),
        "quantity",
        col("unit_price").alias("return_price"),
        col("sale.invoice_no").alias("sale_invoice_no"),
        sale_ts.alias("sale_ts"),
        col("sale.unit_price").alias("sale_price"),
        datediff(invoice_day(), sale_ts.cast("date")).alias("days_to_return"),
    )


def net_sales_by_sale_month(lines: DataFrame) -> DataFrame:
    """Compute monthly net sales, attributing each refund to the month of the original sale.

    Using the return date would overstate December when its sales are refunded in January. Returns
    that :func:`match_to_sales` cannot match stay in their own month as ``unmatched_refunds``.
    """
    is_matched = col("sale_ts").isNotNull()
    refund_amount = line_amount(col("quantity"), col("return_price"))
    refunds = match_to_sales(lines).select(
        year_month(coalesce("sale_ts", "return_ts")).alias("year_month"),
        when(is_matched, refund_amount).alias("refunds"),
        when(~is_matched, refund_amount).alias("unmatched_refunds"),
    )
    sales = filter_sales(lines).selectExpr("year_month", "amount as sales")
    amount_columns = ("sales", "refunds", "unmatched_refunds")
    return (
        sales.unionByName(refunds, allowMissingColumns=True)
        .withColumn("net_sales", coalesce(*amount_columns))
        .groupBy("year_month")
        .agg(
            *(
                amount_sum_or_zero(name).alias(name)
                for name in (*amount_columns, "net_sales")
            )
        )
    )


def allocate_fifo(lines: DataFrame) -> DataFrame:
    """Allocate each day's returned units to sale dates in FIFO order.

    Units are numbered in sale order per customer and product, so each sale day and return day
    covers a range of unit numbers. Allocations are the intersections of those ranges. Units
    returned in excess of sales to date get a null ``sale_date``. Window partitions hold at most a
    few rows per calendar day.
    """
    daily_units = (
        filter_not_null(
            lines.filter(col("quantity") != 0),
            "stock_code",
            "customer_id",
            "invoice_ts",
        )
        .groupBy(*PURCHASE_KEYS, invoice_day().alias("day"))
        .agg(
            total("quantity", is_sale()).alias("sold"),
            (-total("quantity", is_return())).alias("returned"),
        )
    )
    purchase_window = Window.partitionBy(*PURCHASE_KEYS)
    running_window = purchase_window.orderBy("day")
    # Cumulative unmatched units are the running maximum of cumulative returns minus sales.
    max_excess_returns = F.max(col("returned_so_far") - col("sold_so_far")).over(
        running_window
    )
    running_totals = (
        daily_units.withColumns(
            {
                "sold_so_far": F.sum("sold").over(running_window),
                "returned_so_far": F.sum("returned").over(running_window),
                "ever_returned": F.max("returned").over(purchase_window) > 0,
            }
        )
        .filter("ever_returned")
        .withColumn("unmatched_so_far", greatest(max_excess_returns, lit(0)))
        .withColumns(
            {
                "matched_so_far": col("returned_so_far") - col("unmatched_so_far"),
                "unmatched": col("unmatched_so_far")
                - lag("unmatched_so_far", 1, 0).over(running_window),
            }
        )
    )
    return _intersect_ranges(running_totals)


def _intersect_ranges(running_totals: DataFrame) -> DataFrame:
    """Split unit ranges at every boundary so each segment has one sale day and one return day."""
    boundaries = running_totals.selectExpr(
        *PURCHASE_KEYS,
        """stack(
            2,
            sold > 0, sold_so_far, day, cast(null as date), 0L,
            returned > 0, matched_so_far, cast(null as date), day, unmatched
        ) as (happened, last_unit, sale_day, return_day, unmatched)""",
    ).filter("happened")
    descending_window = Window.partitionBy(*PURCHASE_KEYS).orderBy(desc("last_unit"))
    segments = boundaries.withColumns(
        {
            "sold_on": F.min("sale_day").over(descending_window),
            "returned_on": F.min("return_day").over(descending_window),
            "matched": col("last_unit")
            - lead("last_unit", 1, 0).over(descending_window),
        }
    )
    return segments.selectExpr(
        *PURCHASE_KEYS,
        """stack(
            2,
            returned_on, sold_on, matched,
            return_day, cast(null as date), unmatched
        ) as (return_date, sale_date, units)""",
    ).filter("return_date is not null and units > 0")
