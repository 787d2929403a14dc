"""Price history, outlier detection and elasticity based on actual selling prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lag,
    lead,
    lit,
    log,
    min_by,
    regr_intercept,
    regr_slope,
    row_number,
    struct,
    when,
)

from tillroll.functions.dates import invoice_day
from tillroll.functions.money import amount_sum_or_zero, line_amount
from tillroll.operators.cleaning import clean, filter_sales, filter_unpriced
from tillroll.operators.joins import join_lookup
from tillroll.operators.ordering import exact_percentiles

OUTLIER_FACTOR = 4.0
_MIN_SALES_FOR_USUAL_PRICE = 10


def build_price_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's modal daily price.

    Each row covers a run of consecutive selling days with the same modal price.
    """
    modal_price = min_by("unit_price", struct(-col("count"), "unit_price"))
    daily_prices = (
        _filter_priced_sales(lines, "invoice_ts")
        .groupBy("stock_code", invoice_day().alias("valid_from"), "unit_price")
        .count()
        .groupBy("stock_code", "valid_from")
        .agg(modal_price.alias("unit_price"))
    )
    product_window = Window.partitionBy("stock_code").orderBy("valid_from")
    full_window = product_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    price_changes = daily_prices.withColumns(
        {
            "days_left": count("*").over(full_window)
            - row_number().over(product_window)
            + 1,
            "unchanged": col("unit_price").eqNullSafe(
                lag("unit_price").over(product_window)
            ),
        }
    ).filter(~col("unchanged"))
    return price_changes.select(
        "stock_code",
        "valid_from",
        lead("valid_from").over(product_window).alias("valid_to"),
        "unit_price",
        (col("days_left") - lead("days_left", 1, 0).over(product_window)).alias(
            "selling_days"
        ),
    )


def usual_prices(lines: DataFrame) -> DataFrame:
    """Return the lower median of positive prices for each product with at least ten such sales."""
    medians = exact_percentiles(
        _filter_priced_sales(lines), ["stock_code"], "unit_price", {"usual_price": 50}
    )
    return medians.filter(col("value_count") >= _MIN_SALES_FOR_USUAL_PRICE).drop(
        "value_count"
    )


def classify_price_deviation(factor: float = OUTLIER_FACTOR) -> Column:
    """Label ``unit_price`` as ``high`` or ``low`` if beyond a ``factor`` of ``usual_price``, else null."""
    price = col("unit_price")
    usual_price = col("usual_price")
    return when(price > usual_price * factor, "high").when(
        price < usual_price / factor, "low"
    )


def find_price_outliers(lines: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Find sales priced far from the product's usual price, e.g. from a misplaced decimal point."""
    columns = ["invoice_no", "stock_code", "invoice_ts", "quantity", "unit_price"]
    sales = filter_sales(lines, "stock_code").select(*columns)
    joined = join_lookup(sales, usual_prices(lines), ["stock_code"])
    classified = joined.select(
        *columns, "usual_price", classify_price_deviation(factor).alias("direction")
    )
    return classified.filter(col("direction").isNotNull())


def summarize_unpriced_sales(raw: DataFrame) -> DataFrame:
    """Summarize the unpriced sales that cleaning drops by month, valued at usual prices."""
    unpriced_sales = filter_sales(
        clean(filter_unpriced(raw).withColumn("unit_price", lit("0")))
    )
    return _aggregate_at_usual_prices(
        unpriced_sales, usual_prices(clean(raw)), "year_month"
    )


def summarize_write_offs(lines: DataFrame) -> DataFrame:
    """Summarize written-off units by stock code, valued at usual prices.

    A write-off is a zero-price return with no customer, so financial reports omit its cost.
    """
    write_offs = lines.filter("is_return and unit_price = 0 and customer_id is null")
    stock_losses = write_offs.withColumn("quantity", -col("quantity").cast("bigint"))
    return _aggregate_at_usual_prices(stock_losses, usual_prices(lines), "stock_code")


def estimate_elasticity(
    lines: DataFrame, min_sales: int = 30, min_prices: int = 3
) -> DataFrame:
    """Estimate price elasticity per product by OLS regression of ln(quantity) on ln(price)."""
    log_qty = log("quantity")
    log_price = log("unit_price")
    has_enough_data = (
        (count("*") >= min_sales)
        & (count_distinct("unit_price") >= min_prices)
        & (F.min("quantity") < F.max("quantity"))
    )
    regressions = (
        _filter_priced_sales(lines)
        .groupBy("stock_code")
        .agg(
            has_enough_data.alias("enough"),
            count("*").alias("sale_count"),
            regr_slope(log_qty, log_price).alias("elasticity"),
            regr_intercept(log_qty, log_price).alias("intercept"),
            # Unlike regr_r2, the product of both slopes never divides by a variance of zero.
            (regr_slope(log_qty, log_price) * regr_slope(log_price, log_qty)).alias(
                "r_squared"
            ),
        )
    )
    return regressions.filter("enough").drop("enough")


def _aggregate_at_usual_prices(
    lines: DataFrame, price_lookup: DataFrame, group_col: str
) -> DataFrame:
    """Aggregate line count, units and value by ``group_col``, valuing only lines with a usual price."""
    priced = join_lookup(lines, price_lookup, ["stock_code"], "left")
    valued = priced.withColumn(
        "value", line_amount(col("quantity"), col("usual_price"))
    )
    return valued.groupBy(group_col).agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        count("usual_price").alias("valued_lines"),
        amount_sum_or_zero("value").alias("value"),
    )


def _filter_priced_sales(lines: DataFrame, *required_cols: str) -> DataFrame:
    return filter_sales(
        lines.filter(col("unit_price") > 0), "stock_code", *required_cols
    )
