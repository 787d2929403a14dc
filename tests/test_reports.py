from decimal import Decimal
from pathlib import Path

import pytest

from tests.support.compare import (
    physical_plan,
    read_csv_folder,
    rows,
)
from tests.support.tables import make_cleaned_lines, make_line, write_tables
from tillroll.analytics import reports, suite
from tillroll.analytics.suite import ReportOptions, ReportSuite
from tillroll.analytics.totals import Totals
from tillroll.errors import NoUsableLinesError, ReconciliationError
from tillroll.plans import reporting
from tillroll.plans.inputs import read_history
from tillroll.storage.workspace import shared_folder


def totals(spark, *lines):
    return Totals(make_cleaned_lines(spark, *lines))


def test_null_invoice_numbers_count_as_one_invoice(spark):
    aggregates = totals(
        spark,
        make_line(),
        make_line(invoice_no=None),
        make_line(invoice_no=None, quantity=-1),
    )
    assert rows(reports.distinct_invoice_count(aggregates)) == [(2,)]
    assert rows(reports.return_invoice_rate(aggregates)) == [(1, 2, Decimal(50))]


def test_returns_only_customer_is_counted_but_has_no_revenue(spark):
    aggregates = totals(spark, make_line(quantity=-2))
    assert rows(reports.distinct_customer_count(aggregates)) == [(1,)]
    assert rows(reports.gross_revenue(aggregates)) == [(None,)]
    assert rows(reports.avg_invoice_ticket(aggregates)) == [(None,)]
    assert rows(reports.customer_spend_rank(aggregates)) == []


def test_invoice_without_stock_codes_has_zero_product_lines(spark):
    aggregates = totals(
        spark,
        make_line(stock_code=None),
        make_line(invoice_no=2),
        make_line(invoice_no=2, quantity=0),
    )
    assert rows(reports.lines_per_invoice_stats(aggregates)) == [(0, 2, Decimal(1))]


def test_top_customers_breaks_ties_by_lowest_id(spark):
    aggregates = totals(
        spark,
        *(
            make_line(customer_id=customer_id, country=None)
            for customer_id in (30, 4, 200, 10)
        )
    )
    ranking = reports.top_customers_per_country(aggregates).select(
        "country", "customer_id", "rank"
    )
    assert rows(ranking) == [(None, 4, 1), (None, 10, 2), (None, 30, 3)]


def test_top_countries_excludes_only_exact_home_country_and_null(spark):
    aggregates = totals(
        spark, *(make_line(country=name) for name in ("Spain", "SPAIN", None, "Peru"))
    )
    assert [
        row.country
        for row in reports.top_countries_excl_home(aggregates, "Spain").collect()
    ] == [
        "Peru",
        "SPAIN",
    ]


def test_revenue_is_left_joined_to_given_dimension(spark):
    aggregates = totals(
        spark,
        make_line(quantity=3),
        make_line(stock_code="B", quantity=2),
        make_line(stock_code=None),
    )
    dimension = make_cleaned_lines(
        spark, make_line(description="CUP"), make_line(stock_code=None, description="?")
    )
    result = reports.product_revenue_with_dim(aggregates, dimension)
    assert rows(result) == [("A", 7.5, "CUP"), ("B", 5, None), (None, 2.5, None)]


def test_plans_prune_columns_push_down_filters_and_avoid_full_sorts(
    spark, tmp_path, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    aggregates = Totals(
        read_history(spark, write_tables(tmp_path, lines=[make_line()]))
    )
    revenue_plan = physical_plan(reports.gross_revenue(aggregates))
    assert "ReadSchema: struct<quantity:string,unit_price:string>" in revenue_plan
    countries_plan = physical_plan(reports.top_countries_excl_home(aggregates))
    assert "TakeOrderedAndProject" in countries_plan
    assert "Not(EqualTo(country,United Kingdom))" in countries_plan
    assert (
        physical_plan(reports.top_customers_per_country(aggregates)).count(
            "WindowGroupLimit"
        )
        == 2
    )
    assert (
        physical_plan(reports.product_revenue_with_dim(aggregates)).count("FileScan")
        == 1
    )


def test_suite_scans_lines_once_and_cleans_up_materialized_totals(spark, odd_tables):
    shared_dir = Path(shared_folder(spark))
    with suite.open_suite(read_history(spark, odd_tables)) as report_suite:
        assert not any(
            "invoice_lines" in path for path in suite.answers(report_suite).inputFiles()
        )
        assert len(list(shared_dir.glob("scratch-*"))) == 1
    assert not list(shared_dir.glob("scratch-*"))


def test_suite_raises_and_writes_nothing_without_usable_lines(spark, tmp_path):
    data_dir = write_tables(tmp_path, lines=[make_line(unit_price=None)])
    with pytest.raises(NoUsableLinesError):
        reporting.report_suite(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_single_report_is_written_and_returned(spark, tmp_path):
    data_dir = write_tables(tmp_path, lines=[make_line(), make_line()])
    for _ in range(2):
        assert rows(reporting.monthly_sales(spark, data_dir, data_dir)) == [
            ("2023-01", 5.0)
        ]
    written = read_csv_folder(tmp_path / "monthly_sales")
    assert written == (["year_month", "sales"], [["2023-01", "5.00"]])


def test_answers_are_written_in_question_order(spark, tmp_path):
    lines = [
        make_line(description="CRÈME JUG", quantity=4),
        make_line(stock_code="B", country="Curaçao"),
    ]
    data_dir = write_tables(
        tmp_path, lines=[*lines, make_line(invoice_no="C2", quantity=-1)]
    )
    reporting.answers_summary(
        spark, data_dir, data_dir, ReportOptions(home_country="Spain")
    )
    assert (tmp_path / "answers_summary" / "answers.txt").read_text(
        "utf-8"
    ).splitlines() == [
        "1. Invoices: 2",
        "2. Known customers: 1",
        "3. Revenue from sales: 12.50",
        "4. Best-selling product: CRÈME JUG (units 4)",
        "5. Biggest customer: 7 (spend 12.50)",
        "6. Biggest markets abroad: France (spend 10); Curaçao (spend 2.50)",
        "7. Mean invoice value: 12.50",
        "8. Product lines per invoice: min_lines 1; max_lines 2; avg_lines 1.50",
        "9. Best month: 2023-01 (sales 12.50)",
        "10. Invoices with returns: return_invoices 1; invoices 2; pct 50",
    ]


def test_reconciliation_detects_duplicated_report_rows(spark):
    class DuplicatingSuite(ReportSuite):
        def report(self, name):
            df = super().report(name)
            return df.union(df) if name == "monthly_sales" else df

    with pytest.raises(ReconciliationError, match=r"revenue: monthly_sales \(5.00"):
        suite.require_balanced(
            suite.reconcile_reports(DuplicatingSuite(totals(spark, make_line())))
        )
