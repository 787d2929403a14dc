"""Streaming jobs must match batch results for any arrival order, batch boundaries or restarts."""

import gzip
import os
import re
from collections import Counter
from datetime import datetime, timedelta
from itertools import product

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_rows, rows
from tests.support.exports import csv_text
from tests.support.stops import stopped_before_commit
from tests.support.tables import (
    make_arrow_table,
    make_cleaned_lines,
    make_file_row,
    make_line,
    message,
    generate_edge_case_rows,
)
from tillroll.plans import live
from tillroll.schema import FEED_SCHEMA, FILES_SCHEMA
from tillroll.sources import csv_exports
from tillroll.sources.streams import read_stream
from tillroll.storage.table import StoredTable
from tillroll.streaming.behaviour import CustomerSessions, QuickReturns
from tillroll.streaming.figures import HourlyCountrySales, InvoiceKpis
from tillroll.streaming.intake import CleanLines, CsvMonthlySales
from tillroll.streaming.rankings import TopCustomers


class LandingZone:
    """A streaming source directory that is read one file per micro-batch."""

    def __init__(self, spark, parent_dir, kind="feed"):
        self.spark = spark
        self.kind = kind
        self.folder = parent_dir / "landing"
        self.folder.mkdir()

    def deliver(self, *batches):
        for batch in batches:
            file_index = len(os.listdir(self.folder))
            staging_path = self.folder.parent / "draft.parquet"
            pq.write_table(make_arrow_table(self.kind, batch), staging_path)
            os.utime(staging_path, (10**9 + file_index, 10**9 + file_index))
            staging_path.rename(self.folder / f"{file_index}.parquet")
        schema = FEED_SCHEMA if self.kind == "feed" else FILES_SCHEMA
        return read_stream(self.spark, str(self.folder), schema, files_per_batch=1)


def test_every_message_is_stored_or_rejected_exactly_once(spark, tmp_path):
    feed = generate_edge_case_rows()["feed"]
    job = CleanLines(spark, str(tmp_path / "job"))
    stored = job.run(LandingZone(spark, tmp_path).deliver(feed, feed))
    ids = stored.select("line_id").union(job.rejects.read().select("line_id"))
    assert Counter(rows(ids)) == Counter({(row["line_id"],) for row in feed})
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_most_duplicates_are_dropped_before_shuffle(spark, tmp_path):
    job = CleanLines(spark, str(tmp_path / "job"))
    query = job.start(LandingZone(spark, tmp_path).deliver([message(1)] * 25_000))
    query.awaitTermination()
    [state] = query.recentProgress[0].stateOperators
    assert state.customMetrics["numDroppedDuplicateRows"] < 10
    assert job.read().count() == 1


def test_deduplication_preserves_large_id_precision_with_null_ids(spark, tmp_path):
    ids = [2**60, 2**60 + 1, None]
    messages = [message(1) | {"line_id": line_id} for line_id in ids * 2]
    job = CleanLines(spark, str(tmp_path / "job"))
    stored = job.run(LandingZone(spark, tmp_path).deliver(messages))
    assert_same_rows(stored.select("line_id"), zip(ids))


def test_running_job_ingests_new_files(spark, tmp_path):
    landing = LandingZone(spark, tmp_path)
    job = HourlyCountrySales(spark, str(tmp_path / "job"))
    query = job.start(landing.deliver(), every="1 second")
    try:
        for count in (1, 2):
            landing.deliver([message(1), message(count)])
            # The first call may return based on a directory listing taken before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert rows(job.read().select("line_count")) == [(count,)]
    finally:
        query.stop()


def test_job_without_input_files_returns_empty_result(spark, tmp_path):
    result = InvoiceKpis(spark, str(tmp_path / "job")).run(
        LandingZone(spark, tmp_path).deliver()
    )
    assert (result.columns[0], result.count()) == ("invoice_day", 0)


def test_late_line_merges_sessions_across_month_boundary(spark, tmp_path):
    times = ["2024-01-31 23:30:00", "2024-02-01 00:30:00", "2024-02-01 01:00:01"]
    first_batch = [message(i, invoice_date=time) for i, time in enumerate(times)]
    late_batch = [message(9, invoice_no=2, invoice_date="2024-02-01 00:00:00")]
    job = CustomerSessions(spark, str(tmp_path / "job"))
    start, end, next_start = map(datetime.fromisoformat, times)
    assert_same_rows(
        job.run(LandingZone(spark, tmp_path).deliver(first_batch, late_batch)),
        [(7, start, end, 3, 2, 7.5), (7, next_start, next_start, 1, 1, 2.5)],
    )


def test_late_line_moves_invoice_to_earlier_day(spark, tmp_path):
    dates = [None, "2024-02-01 09:00:00", "2023-12-30 09:00:00"]
    batches = ([message(i, invoice_date=date)] for i, date in enumerate(dates))
    stream = LandingZone(spark, tmp_path).deliver(*batches)
    result = InvoiceKpis(spark, str(tmp_path / "job")).run(stream)
    assert rows(result) == [(datetime(2023, 12, 30).date(), 1, 0, 7.5, 7.5, 3.0)]


@pytest.mark.parametrize(
    "kind", [InvoiceKpis, CustomerSessions, QuickReturns, TopCustomers]
)
def test_late_line_reads_and_writes_only_its_day_partition(
    spark, tmp_path, monkeypatch, kind
):
    landing = LandingZone(spark, tmp_path)
    job = kind(spark, str(tmp_path / "job"))
    transactions = product(
        ("2023-07-03", "2023-07-20", "2023-10-02", "2024-01-08"), (1, -1)
    )
    first_batch = [
        message(i, invoice_no=day, quantity=quantity, invoice_date=f"{day} 10:00:00")
        for i, (day, quantity) in enumerate(transactions)
    ]
    job.run(landing.deliver(first_batch))
    existing_files = set(tmp_path.glob("job/**/*.parquet"))
    read_files = set()
    original_read = StoredTable.read

    def spy_read(*args, **kwargs):
        df = original_read(*args, **kwargs)
        read_files.update(df.inputFiles())
        return df

    monkeypatch.setattr(StoredTable, "read", spy_read)
    late_message = message(
        99, invoice_no="2023-07-03", invoice_date="2023-07-03 09:50:00"
    )
    job.start(landing.deliver([late_message])).awaitTermination()

    written_files = set(tmp_path.glob("job/**/*.parquet")) - existing_files
    days = set(
        re.findall(r"day=([-\d]+)", " ".join(map(str, read_files | written_files)))
    )
    assert days == (set() if kind is TopCustomers else {"2023-07-03"})
    assert read_files and not any("balances" in path for path in read_files)


def test_late_line_extends_multi_day_session_without_changing_adjacent_sessions(
    spark, tmp_path
):
    start = datetime(2024, 1, 1, 20)
    gap = timedelta(hours=5)
    times = [
        start - 2 * gap,
        *(start + step * gap for step in range(12)),
        start + 15 * gap,
    ]
    first_batch = [message(i, invoice_date=time) for i, time in enumerate(times)]
    late_batch = [message(99, invoice_no=2, invoice_date=start + 12 * gap)]
    job = CustomerSessions(spark, str(tmp_path / "job"), gap)
    adjacent_sessions = [(7, time, time, 1, 1, 2.5) for time in (times[0], times[-1])]
    assert_same_rows(
        job.run(LandingZone(spark, tmp_path).deliver(first_batch, late_batch)),
        [*adjacent_sessions, (7, start, start + 12 * gap, 13, 2, 32.5)],
    )


def test_history_only_customer_ranks_first_when_top_customer_spend_drops(
    spark, tmp_path
):
    job = TopCustomers(spark, str(tmp_path / "job"), n=1)
    job.start_from(
        make_cleaned_lines(
            spark, make_line(unit_price=9), make_line(customer_id=8, unit_price=5)
        )
    )
    batches = [message(1, unit_price=1)], [message(2, unit_price=-6)]
    assert rows(job.run(LandingZone(spark, tmp_path).deliver(*batches))) == [
        ("France", 8, 5, 1)
    ]


def test_monthly_sales_from_landing_files(spark, tmp_path):
    export = csv_text(
        [make_line(), make_line(invoice_date=None), make_line(quantity=-1)]
    ).encode()
    landing = LandingZone(spark, tmp_path, "files")
    job = CsvMonthlySales(spark, str(tmp_path / "job"))
    with stopped_before_commit(2):
        job.run(
            landing.deliver(
                [make_file_row(1, export), make_file_row(2, b"not;an;export")]
            )
        )
    result = job.run(
        landing.deliver([make_file_row(1, export), make_file_row(3, export)])
    )
    assert_same_rows(result, [("2023-01", 5, 2), (None, 5, 2)])
    assert rows(job.refused.read().select("file_id")) == [(2,)]


def test_csv_directory_is_ingested_incrementally_across_runs(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for count in (1, 2):
        (landing / f"{count}.csv").write_text(csv_text([make_line()]), "utf-16")
        result = live.stream_csv_monthly_sales(
            spark, str(tmp_path), str(tmp_path), landing=str(landing), encoding="UTF-16"
        )
        assert rows(result) == [("2023-01", 2.5 * count, count)]


def test_stream_accepts_and_rejects_same_files_as_batch_reader(spark, tmp_path):
    landing = tmp_path / "landing"
    export = csv_text([make_line()]).encode()
    landing.mkdir()
    initial_files = {
        "a [1] 5%.csv": export,
        "b.csv.gz": gzip.compress(export),
        "c.csv": b"",
        "d.csv": b"x",
    }
    for new_files, expected_rejections in ((initial_files, 2), ({"e.csv": b""}, 3)):
        for name, content in new_files.items():
            (landing / name).write_bytes(content)
        result = live.stream_csv_monthly_sales(
            spark, "", str(tmp_path), landing=str(landing)
        )
        assert rows(result) == [("2023-01", 5.0, 2)]
        rejected = rows(
            StoredTable(spark, tmp_path / "stream_csv_monthly_sales" / "refused").read()
        )
        assert len(rejected) == expected_rejections
    assert_same_rows(
        csv_exports.refused_files(csv_exports.from_path(spark, str(landing))), rejected
    )
