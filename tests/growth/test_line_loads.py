"""Lines are written to monthly partitions with as few shuffles as the input order allows."""

import pytest

from tests.support.compare import assert_same_rows, rows
from tests.support.tables import make_cleaned_lines, make_df, make_line, message
from tillroll.incremental.lines import LineTable, compute_monthly_totals
from tillroll.storage.workspace import checkpoint

MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def timestamp_for_month(month_index):
    return f"{2020 + month_index // 12}-{month_index % 12 + 1:02}-02 10:00:00"


def make_three_years_of_lines(spark):
    return make_cleaned_lines(
        spark,
        *(
            make_line(invoice_no=n, invoice_date=timestamp_for_month(n % 36))
            for n in range(7200)
        ),
    )


def test_date_ordered_history_is_not_shuffled(spark, tmp_path, shuffled_bytes):
    history = checkpoint(
        make_three_years_of_lines(spark).repartitionByRange(4, "invoice_ts")
    )
    table = LineTable(spark, str(tmp_path))
    assert shuffled_bytes(lambda: table.start_from(history)) < 7200
    assert (
        rows(compute_monthly_totals(table.read()).select("line_count")) == [(200,)] * 36
    )
    assert spark.conf.get(MAX_WRITERS_CONF, None) is None


def test_unordered_history_writes_one_file_per_month(spark, tmp_path):
    table = LineTable(spark, str(tmp_path))
    table.start_from(
        checkpoint(make_three_years_of_lines(spark).repartition(4, "invoice_no"))
    )
    assert (len(table.read().inputFiles()), table.read().count()) == (36, 7200)


@pytest.mark.parametrize("copies", [0, 2])
def test_initial_load_preserves_null_dates_and_duplicates(
    spark, tmp_path, configure, copies
):
    configure({MAX_WRITERS_CONF: "3"})
    lines = [make_line(), make_line(invoice_date=None)] * copies + [
        make_line(unit_price=None)
    ]
    table = LineTable(spark, str(tmp_path))
    table.start_from(make_cleaned_lines(spark, *lines))
    expected = [("2023-01", 2, 0, 5.0, 0.0), (None, 2, 0, 5.0, 0.0)] if copies else []
    assert_same_rows(compute_monthly_totals(table.read()), expected)
    assert spark.conf.get(MAX_WRITERS_CONF) == "3"


def make_feed(spark, ids):
    return checkpoint(
        make_df(spark, "feed", [message(n, invoice_no=n) for n in ids]).coalesce(2)
    )


@pytest.mark.parametrize("repeats", [0, 50])
def test_incremental_load_is_shuffled_once(
    spark, tmp_path, configure, shuffled_bytes, repeats
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = LineTable(spark, str(tmp_path))
    table.apply(make_feed(spark, range(1000)), "first")
    batch = make_feed(spark, range(1000 - repeats, 20_000))
    single_shuffle_bytes = shuffled_bytes(
        lambda: checkpoint(batch.repartition("line_id"))
    )
    assert (
        shuffled_bytes(lambda: table.apply(batch, "second"))
        < 1.5 * single_shuffle_bytes
    )
    assert table.read().count() == 20_000


def test_late_arriving_lines_produce_one_file_per_month(spark, tmp_path, large_data):
    late_lines = [
        message(n, invoice_date=timestamp_for_month(n % 3)) for n in range(90)
    ]
    table = LineTable(spark, str(tmp_path))
    table.apply(
        make_df(spark, "feed", [*late_lines, *map(message, range(90, 300))]), "load"
    )
    late_partitions = table.table.read(["2020-01", "2020-02", "2020-03"])
    assert (len(late_partitions.inputFiles()), table.read().count()) == (3, 300)


def test_handles_id_gaps_nulls_and_conflicting_ids_across_loads(
    spark, tmp_path, large_data
):
    null_id = message(None)
    null_date = message(5, invoice_date=None)
    # Synthetic case: messages with the same id but different payloads.
    conflicting = [message(7), message(7, quantity="1.0")]
    batches = {
        "first": [
            message(1),
            message(1),
            null_date,
            null_id,
            message(9, unit_price=None),
        ],
        "empty": [],
        "second": [
            message(0),
            message(1),
            message(3),
            null_date,
            null_id,
            null_id,
            *conflicting,
        ],
    }
    table = LineTable(spark, str(tmp_path))
    for load_id, batch in batches.items():
        table.apply(make_df(spark, "feed", batch), load_id)
    dated_rows = [(line_id, "2023-01") for line_id in (None, None, 0, 1, 3, 7, 7)]
    assert_same_rows(
        table.read().select("line_id", "year_month"), [*dated_rows, (5, None)]
    )
    assert table.table.loads() == list(batches)
