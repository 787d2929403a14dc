"""Jobs that incrementally update stored tables from the feed and the corrections.

Each job processes its backlog in several batches. When rerun with the same ``output_dir``, it skips
the initial history load and reads only the files that have arrived since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.incremental.corrections import (
    CorrectedLines,
    MonthlySalesTable,
    get_invoice_versions,
    restate_months,
)
from tillroll.incremental.lines import LineTable, compute_monthly_totals
from tillroll.incremental.loads import FileBacklog
from tillroll.incremental.summaries import CustomerTotals, ProductDimension
from tillroll.plans.inputs import read_corrections, read_feed, read_history
from tillroll.sources import tables
from tillroll.storage.files import child
from tillroll.storage.workspace import checkpoint, output_folder


def incremental_line_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Load the feed into the month-partitioned lines table, and return monthly totals."""
    job_dir = output_folder(spark, output_dir, "incremental_line_load")
    return compute_monthly_totals(
        _load_feed(LineTable, spark, data_dir, job_dir, loads)
    )


def customer_totals_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Upsert the feed into the customer totals table, and return the updated table."""
    job_dir = output_folder(spark, output_dir, "customer_totals_upsert")
    return _load_feed(CustomerTotals, spark, data_dir, job_dir, loads)


def product_dim_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Upsert the feed into the product dimension, and return the updated dimension."""
    job_dir = output_folder(spark, output_dir, "product_dim_upsert")
    return _load_feed(ProductDimension, spark, data_dir, job_dir, loads)


def invoice_correction_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loads: int = 2,
    compact: bool = False,
) -> DataFrame:
    """Merge reissued and voided invoices into the stored lines, and return one row per invoice.

    Corrections use merge-on-read, so no history files are rewritten. Run with ``compact``
    periodically to rewrite the affected months with the corrections applied.
    """
    job_dir = output_folder(spark, output_dir, "invoice_correction_merge")
    lines_table = CorrectedLines(spark, job_dir)
    lines_table.start_from(read_history(spark, data_dir))
    backlog = _create_backlog(spark, data_dir, tables.CORRECTIONS, job_dir)
    for batch_name, batch_df in backlog.loads("correction_id", loads):
        lines_table.apply(batch_df, batch_name)
    if compact:
        lines_table.compact()
    return get_invoice_versions(lines_table.read())


def monthly_sales_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restate published months for corrections and late-arriving lines, and report the changes."""
    source_dfs = (
        read_history(spark, data_dir),
        read_corrections(spark, data_dir),
        read_feed(spark, data_dir),
    )
    restatement_df = checkpoint(restate_months(*source_dfs))
    sales_table = MonthlySalesTable(
        spark, output_folder(spark, output_dir, "monthly_sales_restatement")
    )
    sales_table.start_from(restatement_df)
    sales_table.restate(restatement_df)
    return restatement_df.drop("was_published")


def _create_backlog(
    spark: SparkSession, data_dir: str, source: str, folder: str
) -> FileBacklog:
    return FileBacklog(
        spark, tables.table_path(data_dir, source), child(folder, "loaded_files")
    )


def _load_feed(
    kind: type[LineTable | CustomerTotals | ProductDimension],
    spark: SparkSession,
    data_dir: str,
    folder: str,
    loads: int,
) -> DataFrame:
    table = kind(spark, folder)
    table.start_from(read_history(spark, data_dir))
    for batch_name, batch_df in _create_backlog(
        spark, data_dir, tables.FEED, folder
    ).loads("line_id", loads):
        table.apply(batch_df, batch_name)
    return table.read()
