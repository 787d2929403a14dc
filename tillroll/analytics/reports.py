"""The twelve standard reports. Each is a lazy DataFrame built from ``Totals(cleaned_lines)``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, expr, struct, when, zeroifnull

from tillroll.analytics.totals import CUSTOMER_GRAIN, MONTH_GRAIN, PRODUCT_GRAIN, Totals
from tillroll.functions.aggregates import sum_columns
from tillroll.functions.money import combine_amount_parts, safe_divide, rounded_mean
from tillroll.operators.cleaning import filter_not_null
from tillroll.operators.ordering import top_n_per_group

# Default home market and row limits for the top-N reports.
HOME_COUNTRY = "United Kingdom"
TOP_COUNTRIES = 5
TOP_CUSTOMERS = 3


def distinct_invoice_count(totals: Totals) -> DataFrame:
    """Count distinct invoices, including credit notes. Null invoice numbers count as one."""
    return totals.over_invoices().selectExpr("invoices as invoice_count")


def distinct_customer_count(totals: Totals) -> DataFrame:
    """Count distinct non-null customer IDs, including customers with only returns."""
    return totals.by("customer_id").agg(count("customer_id").alias("customer_count"))


def gross_revenue(totals: Totals) -> DataFrame:
    """Compute total revenue before returns, or null if there are no sales."""
    return totals.by().selectExpr("sales_total as revenue")


def product_units_rank(totals: Totals) -> DataFrame:
    """Return units sold per stock code and description, in descending order."""
    units = _filter_groups_with_sales(totals.by(*PRODUCT_GRAIN)).selectExpr(
        *PRODUCT_GRAIN, "units_sold as units"
    )
    return units.orderBy(*get_sort_columns("product_units_rank"))


def customer_spend_rank(totals: Totals) -> DataFrame:
    """Return total spend per non-null customer ID, in descending order."""
    spend = filter_not_null(_aggregate_spend(totals, "customer_id"), "customer_id")
    return spend.orderBy(*get_sort_columns("customer_spend_rank"))


def top_countries_excl_home(
    totals: Totals, home: str = HOME_COUNTRY, n: int = TOP_COUNTRIES
) -> DataFrame:
    """Return the top ``n`` countries by spend, excluding ``home`` and null countries."""
    foreign_spend = _aggregate_spend(totals, "country").filter(col("country") != home)
    return foreign_spend.orderBy(*get_sort_columns("top_countries_excl_home")).limit(n)


def avg_invoice_ticket(totals: Totals) -> DataFrame:
    """Compute the mean sales amount per invoice, over invoices with at least one sale."""
    invoice_count = col("sale_invoices")
    mean = rounded_mean(expr("sales_cents * 0.01BD"), invoice_count).cast("double")
    overflow_mean = zeroifnull(safe_divide(col("sales_excess"), invoice_count))
    return totals.over_invoices().select((mean + overflow_mean).alias("avg_ticket"))


def lines_per_invoice_stats(totals: Totals) -> DataFrame:
    """Compute the min, max and mean lines per invoice, counting only lines with a stock code."""
    mean = rounded_mean(col("coded_lines"), col("invoices")).cast("double")
    return totals.over_invoices().select(
        "min_lines", "max_lines", mean.alias("avg_lines")
    )


def monthly_sales(totals: Totals) -> DataFrame:
    """Return revenue per month, highest first. Undated sales are grouped under a null month."""
    monthly_revenue = _filter_groups_with_sales(totals.by("year_month")).selectExpr(
        "year_month", "sales_total as sales"
    )
    return monthly_revenue.orderBy(*get_sort_columns("monthly_sales"))


def return_invoice_rate(totals: Totals) -> DataFrame:
    """Compute the count and percentage of invoices that contain a return."""
    return_pct = rounded_mean(col("return_invoices") * 100, col("invoices")).cast(
        "double"
    )
    return totals.over_invoices().select(
        "return_invoices", "invoices", return_pct.alias("pct")
    )


def top_customers_per_country(totals: Totals, n: int = TOP_CUSTOMERS) -> DataFrame:
    """Return the top ``n`` customers by spend within each country, excluding null IDs."""
    top_customers = rank_customers(customer_country_spend(totals), n)
    return top_customers.orderBy(*get_sort_columns("top_customers_per_country"))


def customer_country_spend(totals: Totals) -> DataFrame:
    """Return spend per country and non-null customer ID."""
    return filter_not_null(_aggregate_spend(totals, *CUSTOMER_GRAIN), "customer_id")


def rank_customers(spend: DataFrame, n: int = TOP_CUSTOMERS) -> DataFrame:
    """Keep the top ``n`` :func:`customer_country_spend` rows per country; lower IDs win ties."""
    return top_n_per_group(
        spend, ["country"], get_sort_columns("customer_spend_rank"), n
    )


def product_dim(totals: Totals) -> DataFrame:
    """Return the most frequent description per stock code, breaking ties lexicographically.

    Stock notes and misspellings are rare, so the most frequent value is the canonical name.
    """
    return _aggregate_by_stock_code(totals).select("stock_code", "description")


def product_revenue_with_dim(
    totals: Totals, dimension: DataFrame | None = None
) -> DataFrame:
    """Return revenue per stock code with the product description, highest first.

    If given, ``dimension`` must have one row per stock code and is left-joined to the revenue.
    Otherwise, descriptions are derived as in :func:`product_dim`, in the same pass as the revenue.
    """
    products = _filter_groups_with_sales(_aggregate_by_stock_code(totals)).select(
        "stock_code",
        col("sales_total").alias("revenue"),
        when(col("stock_code").isNotNull(), col("description")).alias("description"),
    )
    if dimension is not None:
        descriptions = dimension.select("stock_code", "description")
        products = products.drop("description").join(descriptions, "stock_code", "left")
    return products.orderBy(*get_sort_columns("product_revenue_with_dim"))


@dataclass(frozen=True)
class ReportSpec:
    """A report's builder function, primary metric column and sort columns."""

    build: Callable[..., DataFrame]
    figure: str
    descending: tuple[str, ...] = ()
    ascending: tuple[str, ...] = ()


REPORTS = {
    spec.build.__name__: spec
    for spec in (
        ReportSpec(distinct_invoice_count, "invoice_count"),
        ReportSpec(distinct_customer_count, "customer_count"),
        ReportSpec(gross_revenue, "revenue"),
        ReportSpec(product_units_rank, "units", ("units",), PRODUCT_GRAIN),
        ReportSpec(customer_spend_rank, "spend", ("spend",), ("customer_id",)),
        ReportSpec(top_countries_excl_home, "spend", ("spend",), ("country",)),
        ReportSpec(avg_invoice_ticket, "avg_ticket"),
        ReportSpec(lines_per_invoice_stats, "avg_lines"),
        ReportSpec(monthly_sales, "sales", ("sales",), MONTH_GRAIN),
        ReportSpec(return_invoice_rate, "pct"),
        ReportSpec(top_customers_per_country, "spend", (), ("country", "rank")),
        ReportSpec(product_revenue_with_dim, "revenue", ("revenue",), ("stock_code",)),
    )
}


def get_sort_columns(report_name: str) -> list[Column]:
    """Return a report's sort columns. The ordering has no ties, so output is deterministic."""
    spec = REPORTS[report_name]
    return [*map(desc, spec.descending), *map(asc, spec.ascending)]


def _filter_groups_with_sales(groups: DataFrame) -> DataFrame:
    return groups.filter("sale_count > 0")


def _aggregate_spend(totals: Totals, *keys: str) -> DataFrame:
    return _filter_groups_with_sales(totals.by(*keys)).selectExpr(
        *keys, "sales_total as spend"
    )


def _aggregate_by_stock_code(totals: Totals) -> DataFrame:
    sort_key = struct(-col("line_count"), "description")
    top_description = F.min(when(col("description").isNotNull(), sort_key))[
        "description"
    ]
    grouped = totals.by(*PRODUCT_GRAIN).groupBy("stock_code")
    revenue = combine_amount_parts(F.sum("sales_cents"), F.sum("sales_excess")).alias(
        "sales_total"
    )
    return grouped.agg(
        top_description.alias("description"), *sum_columns("sale_count"), revenue
    )
