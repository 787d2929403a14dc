"""Test that incremental results are unaffected by batch boundaries, order, replays and failures."""

import os

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_matches_sql, assert_same_rows, rows
from tests.support.stops import stopped_before_commit
from tests.support.tables import (
    make_arrow_table,
    make_cleaned_lines,
    make_correction,
    make_df,
    make_line,
    message,
    generate_edge_case_rows,
    write_tables,
)
from tillroll.incremental.corrections import (
    CorrectedLines,
    MonthlySalesTable,
    get_invoice_versions,
)
from tillroll.incremental.lines import LineTable, compute_monthly_totals
from tillroll.incremental.loads import split_into_loads
from tillroll.incremental.summaries import CustomerTotals, ProductDimension
from tillroll.plans import upkeep
from tillroll.plans.inputs import read_history

FEBRUARY = "2023-02-01 09:00:00"
MARCH = "2023-03-01 09:00:00"


@pytest.mark.parametrize(
    ("kind", "name", "commit"),
    [
        (LineTable, "incremental_line_load", 1),
        (CustomerTotals, "customer_totals_upsert", 1),
        (CustomerTotals, "customer_totals_upsert", 2),
        (ProductDimension, "product_dim_upsert", 1),
    ],
)
def test_overlapping_loads_are_idempotent_after_failure(
    spark, odd_tables, tmp_path, kind, name, commit
):
    feed = generate_edge_case_rows()["feed"]
    early_load = make_df(spark, "feed", feed[:300])
    late_load = make_df(spark, "feed", feed[150:])
    table = kind(spark, str(tmp_path))
    table.start_from(read_history(spark, odd_tables))

    with stopped_before_commit(commit):
        table.apply(late_load, "late")
    table.apply(early_load, "early")
    table.apply(late_load, "late")
    table.apply(late_load, "late")

    result = compute_monthly_totals(table.read()) if kind is LineTable else table.read()
    assert_matches_sql(result, name, odd_tables)
    assert table.table.loads() == ["history", "early", "late"]


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        (upkeep.incremental_line_load, "feed_lines", 2),
        (upkeep.customer_totals_upsert, "spend", 7.5),
        (upkeep.product_dim_upsert, "description", "CUP"),
    ],
)
def test_rerun_reads_only_new_feed_file(spark, tmp_path, job, column, expected):
    pq.write_table(
        make_arrow_table("lines", [make_line()]), tmp_path / "invoice_lines.parquet"
    )
    feed_dir = tmp_path / "invoice_feed.parquet"
    feed_dir.mkdir()
    pq.write_table(
        make_arrow_table("feed", [message(1)]),
        loaded_file := feed_dir / "monday.parquet",
    )
    initial_files = job(spark, str(tmp_path), str(tmp_path), 1).inputFiles()

    # Corrupt the loaded file, preserving its size and mtime, so that rereading it would fail.
    original_stat = loaded_file.stat()
    loaded_file.write_bytes(bytes(original_stat.st_size))
    os.utime(loaded_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    messages = [message(1), message(2, description="CUP")]
    pq.write_table(
        make_arrow_table("feed", messages), feed_dir / "tuesday [late].parquet"
    )

    result = job(spark, str(tmp_path), str(tmp_path), 1)
    assert rows(result.select(column)) == [(expected,)]
    assert set(initial_files) < set(result.inputFiles())


def test_correction_load_does_not_rewrite_history_files(spark, tmp_path):
    lines = [make_line(), make_line(invoice_no=2)]
    data_dir = write_tables(
        tmp_path, lines=lines, corrections=[make_correction(1, quantity=4)]
    )
    expected = [("1", 1, 1, 10.0), ("2", None, 1, 2.5)]
    versions_dir = tmp_path / "invoice_correction_merge" / "lines" / "data"
    assert_same_rows(
        upkeep.invoice_correction_merge(spark, data_dir, data_dir), expected
    )
    assert len(list(versions_dir.iterdir())) == 1
    compacted = upkeep.invoice_correction_merge(spark, data_dir, data_dir, compact=True)
    assert_same_rows(compacted, expected)
    assert len(list(versions_dir.iterdir())) == 2


def test_rewritten_feed_file_adds_only_new_messages(spark, tmp_path):
    def upsert_and_get_spend(*feed):
        data_dir = write_tables(tmp_path, lines=[make_line()], feed=list(feed))
        return rows(
            upkeep.customer_totals_upsert(spark, data_dir, data_dir, 1).select("spend")
        )

    assert (
        upsert_and_get_spend(message(1)) == upsert_and_get_spend(message(1)) == [(5.0,)]
    )
    assert upsert_and_get_spend(message(1), message(2)) == [(7.5,)]


def test_failed_load_loses_no_data_when_feed_grows_before_rerun(spark, tmp_path):
    data_dir = write_tables(tmp_path, lines=[make_line()], feed=[message(1)])
    # Fail after committing the history and the load's claimed message IDs, but before its totals.
    with stopped_before_commit(3):
        upkeep.customer_totals_upsert(spark, data_dir, data_dir, 1)
    write_tables(tmp_path, lines=[make_line()], feed=[message(1), message(2)])
    totals = upkeep.customer_totals_upsert(spark, data_dir, data_dir, 1)
    assert rows(totals.select("spend")) == [(7.5,)]


def test_split_into_loads_covers_full_int64_range(spark):
    ids = [-(2**63), -1, 0, 2**63 - 1]
    loads = list(
        split_into_loads(
            make_df(spark, "feed", [message(n) for n in ids]), "line_id", 3
        )
    )
    assert len({name for name, _ in loads}) == 3
    assert [row.line_id for _, load in loads for row in load.collect()] == ids


def test_merges_out_of_order_corrections_despite_failures(spark, odd_tables, tmp_path):
    corrections = make_df(
        spark, "corrections", generate_edge_case_rows()["corrections"]
    )
    newer = corrections.filter("correction_id >= 40")
    older = corrections.filter("correction_id < 60")
    lines = CorrectedLines(spark, str(tmp_path))
    lines.start_from(read_history(spark, odd_tables))

    def assert_versions_match_sql():
        versions = get_invoice_versions(lines.read())
        assert_matches_sql(versions, "invoice_correction_merge", odd_tables)

    lines.apply(newer, "newer")
    lines.compact()
    with stopped_before_commit():
        lines.apply(older, "older")
    lines.apply(older, "older")
    with stopped_before_commit():
        lines.compact()
    assert_versions_match_sql()
    lines.compact()
    assert_versions_match_sql()


def test_compaction_rewrites_only_changed_partitions(spark, tmp_path):
    lines = CorrectedLines(spark, str(tmp_path))
    lines.start_from(
        make_cleaned_lines(
            spark, make_line(), make_line(invoice_no=2, invoice_date=FEBRUARY)
        )
    )
    lines.apply(
        make_df(spark, "corrections", [make_correction(1, invoice_date=MARCH)]), "move"
    )
    lines.compact()
    march_files = lines.table.read(["2023-03"]).inputFiles()

    lines.apply(
        make_df(spark, "corrections", [make_correction(2, is_void=True, invoice_no=2)]),
        "void",
    )
    lines.compact()

    assert lines.read().inputFiles() == march_files
    assert rows(lines.read().select("invoice_no", "year_month")) == [("1", "2023-03")]


def test_restatement_overwrites_only_changed_partitions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        lines=[make_line(), make_line(invoice_no=2, invoice_date=FEBRUARY)],
        corrections=[make_correction(1, invoice_date=MARCH)],
        feed=[message(1, invoice_date=None)],
    )
    for _ in range(2):
        upkeep.monthly_sales_restatement(spark, data_dir, data_dir)

    table_dir = tmp_path / "monthly_sales_restatement"
    report = MonthlySalesTable(spark, str(table_dir)).table
    expected = [("2023-01", 0), ("2023-02", 2.5), ("2023-03", 2.5), (None, 2.5)]
    assert_same_rows(report.read(), expected)
    assert len(report.loads()) == 2
    assert len(list(table_dir.glob("data/*/year_month=2023-02"))) == 1
