"""Test that each job with a reference SQL query matches that query's rows and column types."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_matches_sql
from tillroll.plans import sql
from tillroll.plans.catalog import JOBS
from tillroll.storage.workspace import checkpoint

JOBS_WITH_SQL = [name for name in JOBS if sql.has_statement(name)]
JOBS_REQUIRING_LINES = [
    "clean_lines",
    "report_suite",
    "csv_to_reports_job",
    "workbook_to_reports_job",
]
JOBS_REQUIRING_LINES += ["data_folder_job"]
JOBS_WITH_LOOKUPS = [
    "basket_pair_rules",
    "monthly_sales_restatement",
    "return_to_sale_matching",
]


@pytest.fixture(scope="module")
def folders(odd_tables, empty_tables, data_root):
    return {
        "odd": odd_tables,
        "sample": str(data_root / "sf0.001"),
        "empty": empty_tables,
    }


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Run the jobs for all selected tests concurrently, since one job leaves most cores idle."""

    def run_job(name, tables):
        return checkpoint(JOBS[name](spark, folders[tables]))

    cases = (
        test.callspec.params
        for test in request.session.items
        if "runs" in test.fixturenames
    )
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_LOOKUPS)
def test_edge_case_rows_match_sql_without_broadcast_joins(
    spark, odd_tables, large_data, name
):
    assert_matches_sql(JOBS[name](spark, odd_tables), name, odd_tables)
