"""A micro-batch of sessions avoids writing many small files, even when it spans many days."""

from datetime import timedelta
from itertools import product

from tests.support.compare import assert_same_rows
from tests.support.tables import NEW_YEAR, message
from tests.test_streaming import LandingZone
from tillroll.session import shuffle_partitions
from tillroll.streaming.behaviour import CustomerSessions


def test_file_count_is_bounded_by_days_plus_shuffle_partitions(spark, tmp_path):
    feed = [
        message(line_id, customer_id=customer, invoice_date=NEW_YEAR + timedelta(day))
        for line_id, (day, customer) in enumerate(product(range(5), range(40)))
    ]
    job = CustomerSessions(spark, str(tmp_path / "job"))
    assert job.run(LandingZone(spark, tmp_path).deliver(feed)).count() == 200
    for table in (job.activity, job.table):
        assert len(table.read().inputFiles()) < 5 + shuffle_partitions(spark)


def test_high_volume_day_is_written_by_multiple_tasks(spark, tmp_path):
    feed = [message(n, customer_id=n) for n in range(200)]
    job = CustomerSessions(spark, str(tmp_path / "job"))
    job.run(LandingZone(spark, tmp_path).deliver(feed))
    assert all(
        len(table.read().inputFiles()) > 4 for table in (job.activity, job.table)
    )


def test_handles_nulls_duplicates_and_batch_without_valid_lines(spark, tmp_path):
    invalid_lines = [message(1, customer_id=None), message(2, invoice_date=None)]
    overrides = {"invoice_no": None, "quantity": None, "invoice_date": NEW_YEAR}
    duplicates = [message(3, **overrides), message(4, **overrides)] * 2
    job = CustomerSessions(spark, str(tmp_path / "job"))
    sessions = job.run(LandingZone(spark, tmp_path).deliver(invalid_lines, duplicates))
    assert_same_rows(sessions, [(7, NEW_YEAR, NEW_YEAR, 2, 1, 0.0)])
