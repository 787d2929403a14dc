"""All standard reports computed in one pass over the lines, plus cross-report views."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import col, expr, lit, row_number

from tillroll.analytics import reports
from tillroll.analytics.reports import REPORTS
from tillroll.analytics.totals import ALL_GRAINS, INVOICE_GRAIN, Totals, shared_totals
from tillroll.errors import ReconciliationError
from tillroll.functions.aggregates import sum_columns, total
from tillroll.functions.money import amount_sums, amount_sum_or_zero


@dataclass(frozen=True)
class ReportOptions:
    """Configuration for the standard reports."""

    home_country: str = reports.HOME_COUNTRY
    top_countries: int = reports.TOP_COUNTRIES
    top_customers: int = reports.TOP_CUSTOMERS


@dataclass(frozen=True)
class ReportSuite:
    """Builds the twelve standard reports from shared totals and options."""

    totals: Totals
    options: ReportOptions = ReportOptions()

    def report(self, name: str) -> DataFrame:
        """Build the named report with its sort order applied."""
        report_args = {
            "top_countries_excl_home": (
                self.options.home_country,
                self.options.top_countries,
            ),
            "top_customers_per_country": (self.options.top_customers,),
        }
        return REPORTS[name].build(self.totals, *report_args.get(name, ()))


@contextmanager
def open_suite(
    lines: DataFrame,
    options: ReportOptions = ReportOptions(),
    rankings_only: bool = False,
) -> Iterator[ReportSuite]:
    """Yield a suite whose reports share one pass over the cleaned lines until the context exits.

    ``rankings_only`` skips materializing the invoice-level totals, which are by far the largest.
    """
    grains = [
        grain for grain in ALL_GRAINS if not (rankings_only and grain == INVOICE_GRAIN)
    ]
    with shared_totals(lines, grains) as totals:
        yield ReportSuite(totals, options)


@dataclass(frozen=True)
class _Question:
    title: str
    report: str
    metrics: tuple[str, ...]
    entity: str | None = None
    leader_only: bool = False


_QUESTIONS = (
    _Question("Invoices", "distinct_invoice_count", ("invoice_count",)),
    _Question("Known customers", "distinct_customer_count", ("customer_count",)),
    _Question("Revenue from sales", "gross_revenue", ("revenue",)),
    _Question(
        "Best-selling product", "product_units_rank", ("units",), "description", True
    ),
    _Question(
        "Biggest customer", "customer_spend_rank", ("spend",), "customer_id", True
    ),
    _Question(
        "Biggest markets abroad", "top_countries_excl_home", ("spend",), "country"
    ),
    _Question("Mean invoice value", "avg_invoice_ticket", ("avg_ticket",)),
    _Question(
        "Product lines per invoice",
        "lines_per_invoice_stats",
        ("min_lines", "max_lines", "avg_lines"),
    ),
    _Question("Best month", "monthly_sales", ("sales",), "year_month", True),
    _Question(
        "Invoices with returns",
        "return_invoice_rate",
        ("return_invoices", "invoices", "pct"),
    ),
)

# Ranked report name -> (row limit, entity column, optional detail column).
_PREVIEWS = {
    "product_units_rank": (5, "stock_code", "description"),
    "customer_spend_rank": (5, "customer_id", None),
    "monthly_sales": (5, "year_month", None),
    "product_revenue_with_dim": (5, "stock_code", None),
    "top_customers_per_country": (15, "customer_id", "country"),
}

# Revenue report name -> grouping keys that map a sale to a report row.
_MONEY_REPORT_KEYS = {
    "customer_spend_rank": ("customer_id",),
    "top_countries_excl_home": ("country",),
    "monthly_sales": ("year_month",),
    "top_customers_per_country": ("country", "customer_id"),
    "product_revenue_with_dim": ("stock_code",),
}


def answers(suite: ReportSuite) -> DataFrame:
    """Return the ten business answers in long format: one row per question, metric and entity."""

    def build_answer(number: int, question: _Question) -> DataFrame:
        report = suite.report(question.report)
        map_entries = ", ".join(
            f"'{name}', cast({name} as double)" for name in question.metrics
        )
        return (report.limit(1) if question.leader_only else report).select(
            lit(number).alias("question"),
            _as_text(question.entity).alias("entity"),
            expr(f"explode(map({map_entries}))").alias("metric", "value"),
        )

    answer_dfs = (
        build_answer(number, question) for number, question in enumerate(_QUESTIONS, 1)
    )
    return reduce(DataFrame.union, answer_dfs).select(
        "question", "metric", "entity", "value"
    )


def format_answers(rows: Iterable[Row]) -> str:
    """Format the collected rows of :func:`answers` as readable text, in question order."""
    rows = sorted(rows, key=lambda row: (-(row.value or 0), row.entity or ""))
    output_lines = []
    for number, question in enumerate(_QUESTIONS, 1):
        formatted = [
            _format_answer(row, question)
            for metric in question.metrics
            for row in rows
            if (row.question, row.metric) == (number, metric)
        ]
        output_lines.append(
            f"{number}. {question.title}: {'; '.join(formatted) or 'none'}\n"
        )
    return "".join(output_lines)


def build_previews(suite: ReportSuite) -> DataFrame:
    """Return the top rows of each ranked report without a full sort."""

    def build_preview(
        name: str, limit: int, entity_column: str, detail_column: str | None
    ) -> DataFrame:
        position = row_number().over(Window.orderBy(*reports.get_sort_columns(name)))
        top_rows = suite.report(name).limit(limit)
        return top_rows.select(
            lit(name).alias("report"),
            position.alias("position"),
            _as_text(entity_column).alias("entity"),
            _as_text(detail_column).alias("detail"),
            col(REPORTS[name].figure).cast("double").alias("value"),
        )

    return reduce(
        DataFrame.union,
        (build_preview(name, *spec) for name, spec in _PREVIEWS.items()),
    )


def reconcile_reports(suite: ReportSuite) -> DataFrame:
    """Compute the reported amount, excluded sales and total revenue for each revenue report.

    The excluded amount is summed from the source sales rather than derived by subtraction, so a
    report that drops or double-counts revenue fails to reconcile.
    """

    def build_entries(name: str, keys: tuple[str, ...]) -> DataFrame:
        reported_expr = f"{REPORTS[name].figure} as reported"
        report_rows = suite.report(name).selectExpr(
            *keys, reported_expr, "1 as report_rows"
        )
        sales = suite.totals.by(*keys).select(*keys, "sale_count", "sales_total")
        # A placeholder row keeps the report in the result when the input is empty.
        dfs = (report_rows, sales, sales.sparkSession.range(0, 1, 1, 1).drop("id"))
        return _union_all(dfs).withColumn("report", lit(name))

    entries = _union_all(
        build_entries(name, keys) for name, keys in _MONEY_REPORT_KEYS.items()
    )
    measures = ("reported", "report_rows", "sale_count", "sales_total")
    totals_by_key = entries.groupBy(
        *(name for name in entries.columns if name not in measures)
    ).agg(
        *sum_columns("report_rows", "sale_count"),
        *amount_sums("reported", "sales_total"),
    )
    is_excluded = col("report_rows").isNull()
    return totals_by_key.groupBy("report").agg(
        amount_sum_or_zero("reported").alias("reported"),
        amount_sum_or_zero("sales_total", is_excluded).alias("left_out"),
        total("sale_count", is_excluded).alias("left_out_lines"),
        amount_sum_or_zero("sales_total").alias("revenue"),
    )


def require_balanced(reconciliation: DataFrame) -> None:
    """Raise ``ReconciliationError`` if any :func:`reconcile_reports` row is off by a cent or more.

    The tolerance widens for amounts too large for a double to represent to the cent.
    """
    tolerance = "greatest(0.005, 1e-15 * (abs(reported) + abs(left_out)))"
    is_unbalanced = f"reported + left_out != revenue and abs(reported + left_out - revenue) > {tolerance}"
    if mismatches := reconciliation.filter(is_unbalanced).collect():
        details = (
            f"{r.report} ({r.reported:.2f} + {r.left_out:.2f} != {r.revenue:.2f})"
            for r in mismatches
        )
        raise ReconciliationError(
            f"Reports don't tie back to revenue: {', '.join(details)}"
        )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _as_text(column: str | None) -> Column:
    return (col(column) if column else lit(None)).cast("string")


def _format_answer(row: Row, question: _Question) -> str:
    value_text = "none" if row.value is None else f"{row.value:.2f}".removesuffix(".00")
    if question.entity:
        name = "not stated" if row.entity is None else " ".join(row.entity.splitlines())
        return f"{name} ({row.metric} {value_text})"
    return f"{row.metric} {value_text}" if len(question.metrics) > 1 else value_text
