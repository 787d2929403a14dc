import math
import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.support.compare import assert_matches_sql, physical_plan, rows
from tests.support.tables import make_cleaned_lines, make_df, make_line, write_tables
from tillroll.errors import InputNotFoundError, MissingColumnsError, NoUsableLinesError
from tillroll.functions import parsing
from tillroll.functions.money import amount_sum_or_zero, rounded_mean
from tillroll.operators.cleaning import clean, filter_sales, filter_unpriced
from tillroll.plans import reporting
from tillroll.plans.ingestion import clean_lines
from tillroll.plans.inputs import read_history
from tillroll.schema import CLEAN_COLUMNS, HEADER_NAMES
from tillroll.sources.tables import read_raw_lines


def apply_parser(spark, parser, texts) -> dict:
    lines = make_df(spark, "lines", [make_line(quantity=text) for text in texts])
    return dict(lines.select("quantity", parser(col("quantity"))).collect())


def test_parse_number_follows_decimal_grammar(spark):
    rng = random.Random(0)
    # Fuzz the parser with synthetic strings that resemble numbers.
    alphabet = "0123456789..+-eE \tdfxp,"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(3000)]
    texts += [
        "NaN",
        "Infinity",
        "-inf",
        "0x1p3",
        "1e999",
        "\x001",
        "1\n",
        "١",
        "1\xa0",
        "1_0",
    ]

    def expected(text):
        if re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII):
            return float(text) if math.isfinite(float(text)) else None
        return None

    assert apply_parser(spark, parsing.parse_number, texts) == {
        text: expected(text) for text in texts
    }


def test_integer_parsers_truncate_toward_zero_and_return_null_on_overflow(spark):
    ints = {"6.0": 6, " 6 ": 6, "-2.9": -2, "1E+02": 100, "6 pcs": None, None: None}
    ints |= {"2147483647.9": 2**31 - 1, "-2147483648.9": -(2**31), "2147483648": None}
    assert apply_parser(spark, parsing.parse_int, ints) == ints
    ids = {
        "17850.0": 17850,
        "5000000000": 5 * 10**9,
        str(2**63): None,
        str(-(2**63)): -(2**63),
    }
    assert apply_parser(spark, parsing.parse_bigint, ids) == ids


def test_parse_time_accepts_exactly_two_formats(spark):
    cases = {
        "12/1/2010 8:26": datetime(2010, 12, 1, 8, 26),
        "02/09/2023 08:05": datetime(2023, 2, 9, 8, 5),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        # This timestamp falls in a DST gap in the session time zone.
        "3/26/2023 1:30": datetime(2023, 3, 26, 1, 30),
    }
    invalid = [
        "13/1/2023 9:00",
        "2/29/2023 9:00",
        "1/2/2023 24:00",
        "1/2/2023 9:5",
        "1/2/23 9:05",
    ]
    invalid += [
        "2023-01-02",
        "2023-01-02T10:00:00",
        "2023-01-02 10:00",
        "2023-1-2 10:00:00",
    ]
    invalid += [
        " 1/2/2023 9:05",
        "1/2/2023 9:05\n",
        "2023-01-02 10:00:60",
        "0000-01-01 00:00:00",
    ]
    cases |= dict.fromkeys(invalid)
    assert apply_parser(spark, parsing.parse_time, cases) == cases


def test_amounts_round_shortest_decimal_repr_half_away_from_zero(spark):
    pairs = [
        (quantity, price / 1000)
        for quantity in (1, -1, 3, 7)
        for price in range(5, 3000, 10)
    ]
    pairs += [
        (q, 10**n + mills / 1000)
        for q in (1, -3)
        for n in range(16)
        for mills in range(20)
    ]
    lines = make_cleaned_lines(
        spark, *(make_line(quantity=q, unit_price=p) for q, p in pairs)
    )
    expected = [
        Decimal(repr(q * p)).quantize(Decimal("0.01"), ROUND_HALF_UP) for q, p in pairs
    ]
    assert [row.amount for row in lines.collect()] == list(map(float, expected))


@pytest.mark.parametrize("huge", [9e25, 1e26, 1e40])
def test_large_amounts_aggregate_without_overflow(spark, tmp_path, huge):
    small_lines = [make_line(unit_price="0.1")] * 1003
    large_lines = [make_line(invoice_no=2, customer_id=8, unit_price=huge)] * 2
    data_dir = write_tables(tmp_path, lines=small_lines + large_lines)
    amounts = [row.amount for row in clean_lines(spark, data_dir).collect()]
    assert rows(reporting.gross_revenue(spark, data_dir)) == [(math.fsum(amounts),)]
    assert rows(reporting.customer_spend_rank(spark, data_dir)) == [
        (8, 2 * huge),
        (7, 100.3),
    ]
    assert rows(reporting.avg_invoice_ticket(spark, data_dir)) == [(huge,)]


def test_sum_preserves_precision_when_large_amounts_cancel(spark):
    huge = [
        make_line(quantity=sign, unit_price=price)
        for sign in (1, -1)
        for price in (1e20, 1e40)
    ]
    lines = make_cleaned_lines(
        spark, make_line(unit_price="0.1"), *huge, make_line(unit_price="0.2")
    )
    assert rows(lines.agg(amount_sum_or_zero("amount"))) == [(0.3,)]


def test_rounded_mean_avoids_double_rounding(spark):
    cases = [("10049996", 10**7), ("2.01", 2), ("-2.01", 2), ("5", 0)]
    totals = spark.createDataFrame(cases, "total string, n bigint")
    means = totals.select(rounded_mean(col("total").cast("decimal(38,2)"), col("n")))
    assert rows(means) == [
        (Decimal("1.00"),),
        (Decimal("1.01"),),
        (Decimal("-1.01"),),
        (None,),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_clean_drops_only_lines_with_unparseable_price(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    dirty = make_line(
        description=None, quantity="x", invoice_date="soon", customer_id="walk-in"
    )
    priced = [
        make_line(invoice_no="000123 ", unit_price=0, invoice_date="2/3/2023 4:05"),
        dirty,
        dirty,
    ]
    raw = make_df(
        spark,
        "lines",
        [*priced, make_line(unit_price=None), make_line(unit_price="2,5")],
    )
    assert filter_unpriced(raw).count() == 2
    first, second, third = clean(raw).collect()
    assert (first.invoice_no, first.amount, first.year_month) == (
        "000123 ",
        0,
        "2023-02",
    )
    assert (
        second
        == third
        == ("1", "A", None, None, None, 2.5, None, "France", None, None, False)
    )


def test_clean_requires_exact_column_names_and_drops_extra_columns(spark):
    raw = make_df(spark, "lines", [make_line()])
    assert clean(raw.withColumn("till", lit(1))).columns == CLEAN_COLUMNS
    with pytest.raises(MissingColumnsError, match="missing: country, quantity$"):
        clean(raw.drop("quantity").withColumnRenamed("country", "COUNTRY"))


def test_reads_typed_parquet_with_export_header_names(spark, tmp_path):
    lines = make_cleaned_lines(spark, make_line())
    typed = lines.withColumnRenamed("invoice_ts", "invoice_date").withColumnsRenamed(
        HEADER_NAMES
    )
    typed.write.parquet(str(tmp_path / "typed"))
    assert rows(clean(read_raw_lines(spark, str(tmp_path / "typed")))) == rows(lines)


def test_missing_or_unusable_input_fails(spark, tmp_path):
    with pytest.raises(InputNotFoundError):
        clean_lines(spark, str(tmp_path))
    with pytest.raises(NoUsableLinesError):
        clean_lines(spark, write_tables(tmp_path, lines=[make_line(unit_price="tbc")]))


@pytest.mark.parametrize("in_place", [True, False])
def test_downstream_jobs_reuse_cleaned_lines_until_source_changes(
    spark, tmp_path, in_place
):
    def get_count_and_cache_hits():
        lines = read_history(spark, data_dir)
        return lines.count(), [
            "cleaned_lines.parquet" in path for path in lines.inputFiles()
        ]

    data_dir = write_tables(tmp_path, lines=[make_line()])
    clean_lines(spark, data_dir, data_dir if in_place else None)
    assert get_count_and_cache_hits() == (1, [True])
    write_tables(tmp_path, lines=[make_line()] * 2)
    assert get_count_and_cache_hits() == (2, [False])
    clean_lines(spark, data_dir, data_dir if in_place else None)
    assert get_count_and_cache_hits() == (2, [True])


def test_cleaned_output_can_be_used_as_data_dir(spark, odd_tables, tmp_path):
    clean_lines(spark, odd_tables, str(tmp_path))
    stored = read_history(spark, str(tmp_path))
    assert stored.dtypes == read_history(spark, odd_tables).dtypes
    assert "GreaterThan(quantity,0)" in physical_plan(filter_sales(stored))
    monthly_df = reporting.monthly_sales(spark, str(tmp_path))
    assert_matches_sql(monthly_df, "monthly_sales", odd_tables)


def test_date_filter_parses_timestamp_only_once(spark, tmp_path):
    sales = filter_sales(
        read_history(spark, write_tables(tmp_path, lines=[make_line()])), "invoice_ts"
    )
    assert physical_plan(sales).count("as timestamp_ntz") == 1
