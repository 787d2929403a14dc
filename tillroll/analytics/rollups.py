"""Summary tables that dashboards and downstream reports can query instead of invoice lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, get, grouping, lit

from tillroll.functions.aggregates import (
    invoice_count,
    is_return,
    is_sale,
    sum_columns,
    total,
)
from tillroll.functions.money import amount_sums, amount_sum_or_zero, safe_divide

_GROUPING_SETS = {
    "country_month": ("country", "year_month"),
    "country": ("country",),
    "month": ("year_month",),
    "total": (),
}


def aggregate_by_return_flag(lines: DataFrame) -> DataFrame:
    """Aggregate line count, units and amount by ``is_return``, preserving signs."""
    return lines.groupBy("is_return").agg(
        count("*").alias("line_count"),
        total("quantity").alias("units"),
        amount_sum_or_zero("amount").alias("total"),
    )


def aggregate_by_invoice(lines: DataFrame) -> DataFrame:
    """Aggregate line counts, sales, returns and the earliest timestamp per invoice.

    Lines with a null invoice number are grouped as one invoice.
    """
    return lines.groupBy("invoice_no").agg(*invoice_measures())


def invoice_measures() -> list[Column]:
    """Return the aggregate expressions used by :func:`aggregate_by_invoice`."""
    return [
        count("*").alias("line_count"),
        count("stock_code").alias("coded_lines"),
        count_if(is_sale()).alias("sale_count"),
        amount_sum_or_zero("amount", is_sale()).alias("sales_total"),
        amount_sum_or_zero("amount", is_return()).alias("return_total"),
        bool_or("is_return").alias("has_return"),
        F.min("invoice_ts").alias("first_ts"),
    ]


def aggregate_by_customer_and_country(lines: DataFrame) -> DataFrame:
    """Aggregate gross, returned and net amounts per customer and country.

    Guests (null ``customer_id``) are grouped into one row per country.
    """
    return lines.groupBy("country", "customer_id").agg(
        invoice_count().alias("invoices"),
        count_if(is_sale()).alias("sale_count"),
        amount_sum_or_zero("amount", is_sale()).alias("sales_total"),
        amount_sum_or_zero("amount", is_return()).alias("return_total"),
        amount_sum_or_zero("amount").alias("net_total"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
    )


def build_kpi_cube(lines: DataFrame) -> DataFrame:
    """Build a KPI cube over country and month, including subtotals and the grand total.

    Distinct counts are not additive, so the lines are pre-aggregated to about one row per invoice,
    and grouping sets then produce the distinct invoices and customers to count at each level.
    """
    keys = ("country", "year_month", "invoice_no", "customer_id")
    preaggregated = lines.groupBy(*keys).agg(
        count_if(is_sale()).alias("sales"),
        count_if(is_return()).alias("returns"),
        amount_sum_or_zero("amount", is_sale()).alias("revenue"),
    )
    grouping_sets = [
        [*columns, entity_key]
        for columns in _GROUPING_SETS.values()
        for entity_key in ("invoice_no", "customer_id")
    ]
    level_index = grouping("country") * 2 + grouping("year_month")
    entity_totals = preaggregated.groupingSets(grouping_sets, *keys).agg(
        get(lit(list(_GROUPING_SETS)), level_index).alias("level"),
        (grouping("invoice_no") == 0).alias("is_invoice"),
        *sum_columns("sales", "returns"),
        *amount_sums("revenue"),
    )
    is_invoice = col("is_invoice")
    revenue = amount_sum_or_zero("revenue", is_invoice)
    return entity_totals.groupBy("level", "country", "year_month").agg(
        count_if(is_invoice).alias("invoices"),
        count_if(is_invoice & (col("returns") > 0)).alias("return_invoices"),
        count("customer_id").alias("customers"),
        revenue.alias("revenue"),
        safe_divide(revenue, count_if(is_invoice & (col("sales") > 0))).alias(
            "avg_ticket"
        ),
    )
