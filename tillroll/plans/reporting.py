"""Jobs that publish the standard reports, individually or as a suite."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll import publishing
from tillroll.analytics import reports, suite
from tillroll.analytics.suite import ReportOptions, open_suite
from tillroll.analytics.totals import Totals
from tillroll.functions.money import format_doubles
from tillroll.plans.inputs import read_exports, read_history
from tillroll.sources import tables
from tillroll.storage.sinks import write_csv
from tillroll.storage.workspace import checkpoint, output_folder


def csv_to_reports_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: ReportOptions = ReportOptions(),
    single_file: bool = False,
) -> DataFrame:
    """Read, validate and clean the CSV exports, write all reports, and return the ten answers."""
    job_dir = output_folder(spark, output_dir, "csv_to_reports_job")
    return publishing.report_on_exports(
        read_exports(spark, data_dir), job_dir, options, single_file
    )


def workbook_to_reports_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: ReportOptions = ReportOptions(),
    single_file: bool = False,
) -> DataFrame:
    """Convert the spreadsheet exports to CSV, write all reports, and return the ten answers."""
    job_dir = output_folder(spark, output_dir, "workbook_to_reports_job")
    workbooks_df = tables.read_table(spark, data_dir, tables.WORKBOOKS)
    return publishing.report_on_workbooks(workbooks_df, job_dir, options, single_file)


def data_folder_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: ReportOptions = ReportOptions(),
    single_file: bool = False,
    overview: bool = True,
) -> DataFrame:
    """Write all reports from both workbooks and CSV exports, and return the input file audit."""
    job_dir = output_folder(spark, output_dir, "data_folder_job")
    workbooks_df = tables.read_table(spark, data_dir, tables.WORKBOOKS)
    result = publishing.report_on_files(
        workbooks_df,
        read_exports(spark, data_dir),
        job_dir,
        options,
        single_file,
        overview,
    )
    return result.files.drop("file_name", "reason")


def report_suite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: ReportOptions = ReportOptions(),
    single_file: bool = False,
) -> DataFrame:
    """Write all twelve reports in one pass over the history, and return their manifest."""
    job_dir = output_folder(spark, output_dir, "report_suite")
    with open_suite(read_history(spark, data_dir), options) as shared_suite:
        return publishing.write_reports(shared_suite, job_dir, single_file)


def answers_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: ReportOptions = ReportOptions(),
) -> DataFrame:
    """Return the ten business answers for the history and write them to a text file."""
    job_dir = output_folder(spark, output_dir, "answers_summary")
    with open_suite(read_history(spark, data_dir), options) as shared_suite:
        return publishing.write_answers(shared_suite, job_dir)


def report_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top rows of each ranked report without publishing anything."""
    with open_suite(read_history(spark, data_dir), rankings_only=True) as shared_suite:
        return checkpoint(suite.build_previews(shared_suite))


def revenue_reconciliation(
    spark: SparkSession, data_dir: str, options: ReportOptions = ReportOptions()
) -> DataFrame:
    """Reconcile each monetary report against total revenue, and raise on a mismatch."""
    with open_suite(
        read_history(spark, data_dir), options, rankings_only=True
    ) as shared_suite:
        reconciliation_df = checkpoint(suite.reconcile_reports(shared_suite))
    suite.require_balanced(reconciliation_df)
    return reconciliation_df


def distinct_invoice_count(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the number of distinct invoices."""
    return _publish(reports.distinct_invoice_count, spark, data_dir, output_dir)


def distinct_customer_count(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the number of distinct known customers."""
    return _publish(reports.distinct_customer_count, spark, data_dir, output_dir)


def gross_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish gross sales revenue, excluding return lines."""
    return _publish(reports.gross_revenue, spark, data_dir, output_dir)


def product_units_rank(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all products ranked by units sold."""
    return _publish(reports.product_units_rank, spark, data_dir, output_dir)


def customer_spend_rank(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all known customers ranked by total spend."""
    return _publish(reports.customer_spend_rank, spark, data_dir, output_dir)


def top_countries_excl_home(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    home: str = reports.HOME_COUNTRY,
    n: int = reports.TOP_COUNTRIES,
) -> DataFrame:
    """Publish the top ``n`` countries by sales, excluding the home market."""
    return _publish(
        reports.top_countries_excl_home, spark, data_dir, output_dir, home, n
    )


def avg_invoice_ticket(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the mean sales value per invoice."""
    return _publish(reports.avg_invoice_ticket, spark, data_dir, output_dir)


def lines_per_invoice_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the minimum, maximum and mean number of product lines per invoice."""
    return _publish(reports.lines_per_invoice_stats, spark, data_dir, output_dir)


def monthly_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all months ranked by revenue."""
    return _publish(reports.monthly_sales, spark, data_dir, output_dir)


def return_invoice_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the share of invoices that contain a return."""
    return _publish(reports.return_invoice_rate, spark, data_dir, output_dir)


def top_customers_per_country(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n: int = reports.TOP_CUSTOMERS,
) -> DataFrame:
    """Publish the top ``n`` customers in each country."""
    return _publish(reports.top_customers_per_country, spark, data_dir, output_dir, n)


def product_revenue_with_dim(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all products ranked by revenue, with their descriptions."""
    return _publish(reports.product_revenue_with_dim, spark, data_dir, output_dir)


def product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, with one description per stock code."""
    return reports.product_dim(Totals(read_history(spark, data_dir)))


def _publish(
    build: Callable[..., DataFrame],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    *parameters: object,
) -> DataFrame:
    """Compute a report once, write it to a CSV folder named after ``build``, and return it."""
    report_df = checkpoint(build(Totals(read_history(spark, data_dir)), *parameters))
    write_csv(
        format_doubles(report_df), output_folder(spark, output_dir, build.__name__)
    )
    return report_df
