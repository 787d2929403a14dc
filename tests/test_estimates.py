import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.support.compare import assert_same_rows, rows
from tests.support.tables import make_cleaned_lines, make_line
from tillroll.analytics import estimates
from tillroll.plans import sales
from tillroll.plans.inputs import read_history


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def data(request, spark, odd_tables, data_root):
    """Return a data directory and its cleaned invoice lines."""
    data_dir = odd_tables if request.param == "odd" else str(data_root / request.param)
    return data_dir, read_history(spark, data_dir).collect()


def filter_sales(lines):
    return [row for row in lines if (row.quantity or 0) > 0]


def to_decimal(amount):
    return Decimal(repr(amount or 0))


def close(estimate, exact, scale):
    return abs(estimate - exact) <= max(2, 0.05 * scale)


def test_distinct_counts(spark, data):
    data_dir, lines = data
    lines_by_period = defaultdict(list)
    for row in lines:
        for period in (
            (row.year_month, row.year_month[:4], "all") if row.year_month else ()
        ):
            lines_by_period[period].append(row)
    result = rows(sales.approx_distinct_counts(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(
        (p, len(v)) for p, v in lines_by_period.items()
    )
    for period, _, invoices, customers in result:
        exact_invoices = len({row.invoice_no for row in lines_by_period[period]})
        exact_customers = len(
            {row.customer_id for row in lines_by_period[period]} - {None}
        )
        assert close(invoices, exact_invoices, exact_invoices)
        assert close(customers, exact_customers, exact_customers)


def test_customer_overlap(spark, data):
    data_dir, lines = data
    buyers = defaultdict(set)
    for row in filter_sales(lines):
        if row.year_month and row.customer_id is not None:
            buyers[row.year_month].add(row.customer_id)
    result = sorted(rows(sales.approx_customer_overlap(spark, data_dir)))
    assert [row[:2] for row in result] == list(combinations(sorted(buyers), 2))
    for a, b, intersection, union in result:
        exact_union = len(buyers[a] | buyers[b])
        assert close(union, exact_union, exact_union) and close(
            intersection, len(buyers[a] & buyers[b]), exact_union
        )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    lines = spark.range(600_000).selectExpr(
        "string(id) as invoice_no",
        "id % 500000 as customer_id",
        "1 as quantity",
        "if(id < 300000, '2023-01', '2023-04') as year_month",
        "cast(year_month as timestamp_ntz) as invoice_ts",
    )
    sketches = estimates.build_monthly_theta_sketches(lines).checkpoint()
    assert sketches.agg(F.max(length("buyers"))).first()[0] < 300_000
    [(_, _, intersection, union)] = rows(estimates.estimate_customer_overlap(sketches))
    assert close(intersection, 100_000, 500_000) and close(union, 500_000, 500_000)
    counts = estimates.estimate_distinct_counts(
        estimates.build_monthly_hll_sketches(lines)
    )
    [(_, _, invoices, customers)] = rows(counts.filter("period = 'all'"))
    assert close(invoices, 600_000, 600_000) and close(customers, 500_000, 500_000)


def test_ticket_quantiles(spark, data):
    data_dir, lines = data
    tickets_by_month = defaultdict(Counter)
    for row in filter_sales(lines):
        tickets_by_month[row.year_month][row.invoice_no] += to_decimal(row.amount)
    result = rows(sales.approx_ticket_quantiles(spark, data_dir))
    assert {row[:2] for row in result} == {
        (month, p) for month in tickets_by_month for p in (50, 90, 99)
    }
    for month, percentile, n, ticket in result:
        sorted_tickets = sorted(map(float, tickets_by_month[month].values()))
        ranks = [
            rank for rank, value in enumerate(sorted_tickets, 1) if value == ticket
        ]
        assert n == len(sorted_tickets)
        assert any(abs(rank - n * percentile / 100) <= 0.005 * n + 1 for rank in ranks)


def check_best_sellers(result, lines):
    units = Counter()
    for row in filter_sales(lines):
        if row.stock_code is not None:
            units[row.stock_code] += row.quantity
    exact_total = units.total()
    assert {c for c, n in units.items() if n >= 0.002 * exact_total} <= {
        row[0] for row in result
    }
    for code, estimate, total_units in result:
        assert total_units == exact_total and units[code] >= 0.001 * exact_total
        assert 0 <= units[code] - estimate <= 0.001 * exact_total


def test_best_sellers(spark, data):
    check_best_sellers(rows(sales.approx_best_sellers(spark, data[0])), data[1])


def test_best_sellers_with_more_products_than_counters(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3000"})
    rng = random.Random(0)
    codes = [*range(30_000), *(-code for code in range(1, 40) for _ in range(3 * code))]
    rng.shuffle(codes)
    lines = make_cleaned_lines(
        spark,
        *(make_line(stock_code=code, quantity=rng.randint(1, 9)) for code in codes),
    )
    check_best_sellers(
        rows(estimates.estimate_best_sellers(lines.coalesce(2))), lines.collect()
    )


def test_stratified_sample_covers_every_country_with_complete_invoices(
    spark, data, tmp_path
):
    data_dir, lines = data
    lines_by_invoice = defaultdict(list)
    for row in lines:
        if row.invoice_no is not None:
            lines_by_invoice[row.invoice_no].append(row)
    country_by_invoice = {
        invoice_no: min({row.country for row in invoice_lines} - {None}, default=None)
        for invoice_no, invoice_lines in lines_by_invoice.items()
    }
    stratum_sizes = Counter(country_by_invoice.values())
    sampling_rates = {
        country: min(1, max(0.05, 30 / n)) for country, n in stratum_sizes.items()
    }

    sample = rows(sales.stratified_invoice_sample(spark, data_dir, str(tmp_path)))

    for invoice_no, country, weight, line_count, net_total in sample:
        assert (country, line_count) == (
            country_by_invoice[invoice_no],
            len(lines_by_invoice[invoice_no]),
        )
        assert weight == pytest.approx(1 / sampling_rates[country])
        assert net_total == float(
            sum(to_decimal(row.amount) for row in lines_by_invoice[invoice_no])
        )
    sample_sizes = Counter(row[1] for row in sample)
    for country, n in stratum_sizes.items():
        rate = sampling_rates[country]
        assert abs(sample_sizes[country] - n * rate) <= 5 * math.sqrt(
            n * rate * (1 - rate)
        )
    written = spark.read.parquet(str(tmp_path / "stratified_invoice_sample"))
    expected = ((row[0], row[2], row[3]) for row in sample)
    assert_same_rows(written.groupBy("invoice_no", "weight").count(), expected)


def test_sample_depends_on_seed_not_row_order(spark):
    lines = [make_line(invoice_no=invoice_no) for invoice_no in range(400)]

    def sample_invoice_numbers(input_lines, seed):
        sample = estimates.sample_invoices(
            make_cleaned_lines(spark, *input_lines), seed=seed
        )
        return {row.invoice_no for row in sample.collect()}

    assert (
        sample_invoice_numbers(lines, 1)
        == sample_invoice_numbers(reversed(lines), 1)
        != sample_invoice_numbers(lines, 2)
    )
