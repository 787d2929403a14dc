"""Small datasets with results computed by hand, independently of the jobs and their SQL."""

import math
from datetime import date, datetime

import pytest

from tests.support.compare import assert_same_rows, rows
from tests.support.tables import make_line, message, write_tables
from tillroll.plans.catalog import JOBS
from tillroll.schema import RAW_COLUMNS


def day(day_of_month, month=1):
    return date(2023, month, day_of_month)


def make_timestamp(day_of_month, month=1):
    return datetime(2023, month, day_of_month, 10)


def make_line_on_day(day_of_month, month=1, **overrides):
    """Build a dated line. Defaults: one unit of A at 2.50, customer 7, France, invoice 1."""
    return make_line(invoice_date=make_timestamp(day_of_month, month), **overrides)


def to_raw_tuple(fields):
    return tuple(fields[name] for name in RAW_COLUMNS)


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job, lines, expected, **tables):
        assert_same_rows(
            JOBS[job](spark, write_tables(tmp_path, lines=lines, **tables)), expected
        )

    return assert_job_output


def test_returns_are_allocated_fifo_and_excess_is_unmatched(check):
    transactions = [(1, -1), (2, 3), (4, 2), (4, -4), (6, -3), (7, 5), (8, -2)]
    lines = [make_line_on_day(n, quantity=units) for n, units in transactions] + [
        make_line_on_day(9, quantity=-1, customer_id=None)
    ]
    allocations = [
        (1, None, 1),
        (4, 2, 3),
        (4, 4, 1),
        (6, 4, 1),
        (6, None, 2),
        (8, 7, 2),
    ]
    expected = [
        (7, "A", day(return_day), sale_day and day(sale_day), n)
        for return_day, sale_day, n in allocations
    ]
    check("return_fifo_allocation", lines, expected)


def test_return_matches_latest_sale_with_ties_broken_by_highest_invoice_and_price(
    check,
):
    sales = [
        make_line_on_day(1),
        make_line_on_day(5, invoice_no=None, unit_price=9),
        make_line_on_day(5, invoice_no=3),
        make_line_on_day(9),
    ]
    sales += [
        make_line_on_day(5, invoice_no=3, unit_price=3),
        make_line_on_day(6, customer_id=8),
        make_line_on_day(6, stock_code="B"),
    ]
    returns = [
        make_line_on_day(5, quantity=-1),
        make_line_on_day(8, quantity=-9),
        make_line(quantity=-1, invoice_date=None),
    ]
    expected = [
        ("1", 7, "A", make_timestamp(5), -1, 2.5, "3", make_timestamp(5), 3.0, 0),
        ("1", 7, "A", make_timestamp(8), -9, 2.5, "3", make_timestamp(5), 3.0, 3),
        ("1", 7, "A", None, -1, 2.5, None, None, None, None),
    ]
    check("return_to_sale_matching", sales + returns * 2, expected * 2)


def test_refund_is_attributed_to_sale_month(check):
    lines = [
        make_line_on_day(30, quantity=4),
        make_line_on_day(2, 2, quantity=-1),
        make_line_on_day(3, 2, quantity=-2, stock_code="B"),
    ]
    expected = [("2023-01", 10.0, -2.5, 0.0, 7.5), ("2023-02", 0.0, 0.0, -5.0, -5.0)]
    check("net_sales_by_sale_month", lines, expected)


def test_return_rates_may_exceed_one(check):
    lines = [
        make_line_on_day(1, quantity=2),
        make_line_on_day(2, quantity=-1),
        make_line_on_day(2, quantity=-2, invoice_no=None),
    ]
    lines += [
        make_line_on_day(1, stock_code=None, quantity=-1, unit_price=0),
        make_line_on_day(1, stock_code="Z", quantity=0),
    ]
    check(
        "product_return_rates",
        lines,
        [("A", 2, 3, 1.5, 2, -2.5), (None, 0, 1, None, 1, 0.0)],
    )


def test_tied_customers_get_same_rfm_score(check):
    lines = [
        make_line_on_day(10, customer_id=1),
        make_line_on_day(2, customer_id=1, invoice_no=None, quantity=3),
    ]
    lines += [
        make_line_on_day(10, customer_id=2),
        make_line_on_day(7, customer_id=3),
        make_line_on_day(1, customer_id=4, quantity=2),
    ]
    lines += [
        make_line_on_day(20, customer_id=None),
        make_line_on_day(20, customer_id=4, quantity=-1),
    ]
    expected = [
        (1, 0, 2, 10.0, 3, 4, 4),
        (2, 0, 1, 2.5, 3, 1, 1),
        (3, 3, 1, 2.5, 2, 1, 1),
        (4, 9, 1, 5.0, 1, 1, 3),
    ]
    check("customer_rfm_scores", lines, expected)


def test_three_customers_fall_into_first_fourth_and_seventh_deciles(check):
    lines = [
        make_line_on_day(1, customer_id=n, unit_price=price)
        for n, price in enumerate((1, 6, 3))
    ]
    deciles = [(1, 6.0, 0.6), (4, 3.0, 0.9), (7, 1.0, 1.0)]
    check(
        "customer_spend_deciles",
        lines,
        [(n, 1, x, x, x, share) for n, x, share in deciles],
    )


def test_active_customers_use_7_and_30_day_rolling_windows(check):
    lines = [
        make_line_on_day(1),
        make_line_on_day(1),
        make_line_on_day(3),
        make_line_on_day(1, customer_id=8),
        make_line_on_day(31, customer_id=9),
    ]
    weekly_active = [2] * 7 + [1] * 2 + [0] * 21 + [1]
    expected = [
        (day(n), {1: 2, 3: 1, 31: 1}.get(n, 0), weekly_active[n - 1], 2)
        for n in range(1, 32)
    ]
    check("rolling_active_customers", lines, expected)


def test_cohort_retention_and_monthly_movement(check):
    lines = [
        make_line_on_day(5, 1),
        make_line_on_day(5, 2),
        make_line_on_day(31, 1, customer_id=8),
        make_line_on_day(1, 4, customer_id=8, quantity=2),
    ]
    retention = [(0, 2, 1.0, 5.0), (1, 1, 0.5, 2.5), (3, 1, 0.5, 5.0)]
    check(
        "cohort_retention",
        lines,
        [
            ("2023-01", month_offset, 2, *metrics)
            for month_offset, *metrics in retention
        ],
    )
    movement = [(2, 2, 0, 0, 0), (1, 0, 1, 0, 1), (0, 0, 0, 0, 1), (1, 0, 0, 1, 0)]
    expected = [(f"2023-0{month}", *counts) for month, counts in enumerate(movement, 1)]
    check("customer_monthly_movement", lines, expected)


def test_repurchase_intervals_use_distinct_purchase_days(check):
    lines = [make_line_on_day(n) for n in (1, 1, 2, 4, 9, 21)] + [
        make_line_on_day(3, customer_id=8),
        make_line_on_day(5, quantity=-1),
    ]
    check("repurchase_intervals", lines, [(7, 5, day(21), 5.0, 3.5, 12)])


def test_price_volume_bridge_splits_growth_into_volume_price_and_assortment(check):
    january = [
        make_line_on_day(1, quantity=2, unit_price=5),
        make_line_on_day(1, stock_code="LOST", unit_price=7),
    ]
    february = [
        make_line_on_day(1, 2, quantity=3, unit_price=6),
        make_line_on_day(1, 2, stock_code=None, unit_price=4),
    ]
    expected = [("2023-02", 17.0, 22.0, 7.0, 4.0, 1.5, 1.2)]
    check(
        "price_volume_bridge", [*january, *february, make_line_on_day(1, 4)], expected
    )


def test_reverting_to_earlier_price_starts_new_period(check):
    prices = [(1, 2), (4, 2), (4, 3), (6, 3), (6, 3), (6, 2), (7, 0), (9, 2)]
    periods = [
        (day(1), day(6), 2.0, 2),
        (day(6), day(9), 3.0, 1),
        (day(9), None, 2.0, 1),
    ]
    lines = [make_line_on_day(n, unit_price=price) for n, price in prices]
    check("product_price_history", lines, [("A", *period) for period in periods])


def test_cube_counts_distinct_invoices_at_each_level(check):
    lines = [
        make_line_on_day(1),
        make_line_on_day(1, 2),
        make_line_on_day(
            1, 2, invoice_no=2, quantity=-1, country=None, customer_id=None
        ),
    ]
    expected = [
        ("country_month", "France", "2023-01", 1, 0, 1, 2.5, 2.5),
        ("country_month", "France", "2023-02", 1, 0, 1, 2.5, 2.5),
        ("country_month", None, "2023-02", 1, 1, 0, 0.0, None),
        ("country", "France", None, 1, 0, 1, 5.0, 5.0),
        ("country", None, None, 1, 1, 0, 0.0, None),
        ("month", None, "2023-01", 1, 0, 1, 2.5, 2.5),
        ("month", None, "2023-02", 2, 1, 1, 2.5, 2.5),
        ("total", None, None, 2, 1, 1, 5.0, 5.0),
    ]
    check("country_month_kpi_cube", lines, expected)


def test_growth_is_null_when_comparison_month_is_missing(check):
    lines = [
        make_line(invoice_date="2022-02-01 10:00:00"),
        make_line_on_day(1, quantity=2),
        make_line_on_day(1, 2, quantity=3),
    ]
    expected = [
        ("France", "2022-02", 2.5, None, None, 2.5),
        ("France", "2023-01", 5.0, None, None, 5.0),
        ("France", "2023-02", 7.5, 1.5, 3.0, 12.5),
        ("France", "2023-04", 2.5, None, None, 15.0),
    ]
    check("monthly_growth", [*lines, make_line_on_day(1, 4)], expected)


def test_daily_trend_and_seasonality(check):
    lines = [
        make_line_on_day(1, unit_price=6),
        make_line_on_day(3, unit_price=1),
        make_line_on_day(3, unit_price=2, invoice_no=None),
    ]
    daily_trend = [
        (day(1), 6.0, 1, 6.0, 6.0),
        (day(2), 0.0, 0, 3.0, 6.0),
        (day(3), 3.0, 2, 3.0, 9.0),
    ]
    check("daily_sales_trend", lines, daily_trend)
    sunday = ("weekday", 7, 6.0, 1, 2 / 3, 1)
    tuesday = ("weekday", 2, 3.0, 2, 1 / 3, 2)
    month_and_hour_rows = [("month", 1, 9.0, 2, 1.0, 1), ("hour", 10, 9.0, 2, 1.0, 1)]
    check("sales_seasonality", lines, [sunday, tuesday, *month_and_hour_rows])


def test_invoice_value_percentiles_are_not_interpolated(check):
    lines = [
        make_line_on_day(1, invoice_no=n, unit_price=price)
        for n, price in enumerate((9, 1, 4, 4, 2))
    ]
    check("ticket_percentiles", lines, [("France", 5, 2.0, 4.0, 4.0, 9.0, 9.0)])


def test_product_starting_at_abc_boundary_gets_next_class(check):
    revenues = {"W": 0.8, "X": 0.15, "Y": 0.05, "Z": 0}
    lines = [
        make_line_on_day(1, stock_code=code, unit_price=price)
        for code, price in revenues.items()
    ]
    classes = [
        ("W", 0.8, 1, 0.8, "A"),
        ("X", 0.15, 2, 0.95, "B"),
        ("Y", 0.05, 3, 1.0, "C"),
    ]
    check("product_abc_classes", lines, classes)
    top_products = [
        ("France", "2023-01", rank, code, revenue, 1)
        for code, revenue, rank, *_ in classes
    ]
    check(
        "top_products_per_country_month",
        [*lines, make_line_on_day(1, stock_code=None)],
        top_products,
    )


def test_stock_codes_are_grouped_transitively_by_description(check):
    descriptions = [("A", "tin  mug "), ("B", "TIN MUG"), ("B", "CUP"), ("C", "cup")]
    descriptions += [("D", " "), ("E", "")]
    lines = [
        make_line_on_day(1, stock_code=code, description=text)
        for code, text in descriptions
    ]
    expected = [
        *((code, "A", 3, 10.0) for code in "ABC"),
        ("D", "D", 1, 2.5),
        ("E", "E", 1, 2.5),
    ]
    check("product_identity_groups", lines, expected)


def test_reference_price_is_used_for_outliers_unpriced_sales_and_write_offs(check):
    priced = [
        make_line_on_day(1, unit_price=price) for price in (0.5, 8, 8.01, *[2] * 7)
    ]
    outliers = [
        ("1", "A", make_timestamp(1), 1, 8.01, 2.0, "high"),
        ("1", "A", make_timestamp(2), 1, 0.0, 2.0, "low"),
    ]
    check("price_outlier_lines", [*priced, make_line_on_day(2, unit_price=0)], outliers)
    unpriced = [
        make_line_on_day(1, 2, quantity=3, unit_price="tbc"),
        make_line_on_day(1, 2, stock_code="B", unit_price=None),
    ]
    check("unpriced_sales_estimate", priced + unpriced, [("2023-02", 2, 4, 1, 6.0)])
    write_off_candidates = [
        make_line_on_day(3, quantity=-4, unit_price=0, customer_id=customer_id)
        for customer_id in (None, 7)
    ]
    check("stock_write_offs", priced + write_off_candidates, [("A", 1, 4, 1, 8.0)])


def test_elasticity_is_minus_one_when_quantity_halves_as_price_doubles(check):
    lines = [
        make_line_on_day(1, unit_price=price, quantity=8 // price)
        for price in (1, 2, 4)
    ] * 10
    check("price_elasticity", lines, [("A", 30, -1.0, math.log(8), 1.0)])


def test_basket_pair_association_rules(check):
    baskets = ["AB"] * 5 + ["A"] * 3 + ["C"] * 2
    lines = [
        make_line_on_day(1, invoice_no=n, stock_code=c)
        for n, codes in enumerate(baskets)
        for c in codes
    ]
    check("basket_pair_rules", lines * 2, [("A", "B", 5, 0.5, 0.625, 1.0, 1.25)])


def test_zero_or_null_quantity_is_not_flagged_as_return(check):
    lines = [make_line_on_day(1, quantity=units) for units in (2, 0, None, -3)]
    check("return_flag_counts", lines, [(False, 3, 2, 5.0), (True, 1, -3, -7.5)])


def test_duplicates_require_identical_raw_values(check):
    priced = make_line(quantity=-2, unit_price="0.1")
    unpriced = make_line(unit_price=None)
    lines = [*[priced] * 4, priced | {"unit_price": "0.10"}, unpriced, unpriced]
    check(
        "duplicate_line_audit",
        lines,
        [(*to_raw_tuple(priced), 4, -0.6), (*to_raw_tuple(unpriced), 2, None)],
    )


def test_invoice_consistency_ignores_formatting_differences(check):
    consistent = [
        make_line_on_day(2),
        make_line(invoice_date="1/2/2023 10:00", customer_id="7.0", country=None),
    ]
    inconsistent = [
        make_line_on_day(2, invoice_no=2),
        make_line_on_day(2, invoice_no=2, country="Peru", customer_id=None),
    ]
    check("invoice_consistency_audit", consistent + inconsistent, [("2", 2, 1, 2, 1)])


def test_source_profile_distinguishes_null_empty_and_unparseable_values(check):
    lines = [
        make_line(),
        make_line(quantity="x", description="", unit_price=None, customer_id="7.0"),
    ]
    stats = [(0, 0, 1, 1), (0, 0, 1, 1), (0, 0, 2, 3), (0, 1, 2, 1)]
    stats += [(0, 0, 1, 19), (1, 0, 1, 3), (0, 0, 2, 3), (0, 0, 1, 6)]
    check(
        "source_profile",
        lines,
        [(name, 2, *row) for name, row in zip(RAW_COLUMNS, stats)],
    )


def test_date_format_audit_returns_one_row_per_format(check):
    unparseable = {
        "missing": [None],
        "day_first": ["25/1/2023 9:00"],
        "date_only": ["1/2/2023", "2023-01-02"],
        "t_separator": ["2023-01-02T10:00:00"],
        "unreadable": ["2023-02-30", "2023-02-30T10:00:00", "soon"],
    }
    parseable = {"iso": "2023-01-02 10:00:00", "month_first": "1/2/2023 10:00"}
    lines = [
        make_line(invoice_date=text)
        for text in [*parseable.values(), *sum(unparseable.values(), [])]
    ]
    expected = [
        (fmt, len(texts), None, None, texts[0]) for fmt, texts in unparseable.items()
    ]
    expected += [
        (fmt, 1, make_timestamp(2), make_timestamp(2), text)
        for fmt, text in parseable.items()
    ]
    check("invoice_date_formats", lines, expected)


def test_less_frequent_key_spellings_are_reported_with_revenue(check):
    lines = [
        make_line_on_day(1),
        make_line_on_day(1),
        make_line_on_day(1, stock_code="a ", quantity=2),
        make_line_on_day(1, country="FRANCE", quantity=-1),
    ]
    expected = [
        ("stock_code", "a ", "A", 1, 5.0),
        ("country", "FRANCE", "France", 1, 0.0),
    ]
    check("key_spelling_audit", lines, expected)


def test_credit_notes_fill_invoice_number_gaps(check):
    lines = [
        make_line(invoice_no=number)
        for number in ("001", "C002", "5 ", "007", "X6", None)
    ]
    check("invoice_number_gaps", lines, [(3, 4, 2), (6, 6, 1)])


def test_missing_and_high_volume_days_raise_alerts(check):
    counts = dict.fromkeys(range(1, 22), 1) | {9: 0, 11: 3}
    lines = [
        make_line_on_day(n, invoice_no=invoice)
        for n, count in counts.items()
        for invoice in range(count)
    ]
    expected = [
        (day(n), count, 1.0, {9: "low", 11: "high"}.get(n))
        for n, count in counts.items()
    ]
    check("daily_volume_audit", lines, expected)


def test_lateness_counts_each_message_once(check):
    dates = [
        None,
        "2023-01-03 10:00:01",
        "2023-01-03 09:00:00",
        make_timestamp(2),
        make_timestamp(1),
    ]
    feed = [
        message(i, make_timestamp(3), invoice_date=event_time)
        for i, event_time in enumerate(dates)
    ]
    check(
        "feed_lateness_audit",
        [],
        [(day(3), 6, 5, 1, 1, 2, 1, 172_800)],
        feed=[*feed, feed[-1]],
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            "faulty_line_quarantine",
            (*to_raw_tuple(make_line_on_day(3, quantity="x")), "bad_quantity", False),
        ),
        ("invoice_rollup", ("1", 3, 2, 1, 5.0, -2.5, True, make_timestamp(1))),
        (
            "customer_country_rollup",
            ("France", 7, 1, 1, 5.0, -2.5, 2.5, make_timestamp(1), make_timestamp(3)),
        ),
    ],
)
def test_rerun_overwrites_previous_output(spark, tmp_path, job, expected):
    lines = [
        make_line_on_day(2, quantity=2),
        make_line_on_day(1, quantity=-1, stock_code=None),
        make_line_on_day(3, quantity="x"),
    ]
    for history in ([make_line(invoice_no=9, customer_id="?")], lines):
        data_dir = write_tables(tmp_path, lines=history)
        actual = rows(JOBS[job](spark, data_dir, data_dir))
    assert actual == rows(spark.read.parquet(str(tmp_path / job))) == [expected]
