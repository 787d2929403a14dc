"""Read spreadsheet exports into raw invoice lines, parsing workbooks in parallel."""

from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillroll.operators.joins import spread
from tillroll.schema import HEADER_NAMES, RAW_COLUMNS
from tillroll.sources import xlsx
from tillroll.sources.tables import require_input
from tillroll.storage.files import input_paths

# Pickle the sheet reader by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

WORKBOOK_NAME_PATTERN = r"(?i)\.xlsx\z"

_ROWS_PER_BATCH = 10_000


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Load the .xlsx files at a path or glob as binary rows. ``workbook_id`` is a path hash."""
    require_input(spark, path)
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.[xX][lL][sS][xX]"
    )
    scan = reader.load(path)
    non_empty_files = scan.selectExpr(
        "_metadata.file_path as file_name", "content as file_bytes"
    )
    empty_files = input_paths(scan).subtract(non_empty_files.select("file_name"))
    all_files = non_empty_files.union(empty_files.withColumn("file_bytes", lit(b"")))
    return all_files.selectExpr("xxhash64(file_name) as workbook_id", "*")


def parse_sheet_rows(workbooks: DataFrame) -> DataFrame:
    """Parse the data rows of each workbook's active sheet, mapping columns by its header.

    Every workbook also yields one status row with a null ``row_no``. A rejected workbook yields
    only that row, with the reason in ``refusal``.
    A task buffers one sheet at a time, which the file format limits to about a million rows.
    """
    required = list(HEADER_NAMES.values())
    text_columns = ["file_name", "refusal", *RAW_COLUMNS]
    arrow_schema = pa.schema(
        [("workbook_id", pa.int64()), ("row_no", pa.int32())]
        + [(name, pa.string()) for name in text_columns]
    )

    def parse_workbook(metadata: dict, content: bytes) -> Iterator[dict]:
        rows = xlsx.Workbook(content).rows()
        first_row_no, names = next(rows, (1, {}))
        header = {
            name: column
            for column, name in reversed(names.items())
            if first_row_no == 1
        }
        if missing := sorted(set(required) - set(header)):
            yield metadata | {"refusal": f"missing columns: {', '.join(missing)}"}
            return
        positions = {field: header[name] for field, name in zip(RAW_COLUMNS, required)}
        yield metadata
        for row_no, values in rows:
            yield metadata | {"row_no": row_no} | {
                field: values.get(index) for field, index in positions.items()
            }

    def to_record_batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for workbook in chain.from_iterable(batch.to_pylist() for batch in batches):
            content = workbook.pop("file_bytes")
            try:
                sheet_batches = list(
                    to_record_batches(parse_workbook(workbook, content))
                )
            except MemoryError:
                raise
            # A corrupt archive can raise many exception types from the zip, XML or number parsers.
            except Exception as error:
                sheet_batches = to_record_batches(
                    iter([workbook | {"refusal": f"cannot be opened: {error}"}])
                )
            yield from sheet_batches

    schema = "workbook_id bigint, row_no int, " + ", ".join(
        f"{c} string" for c in text_columns
    )
    # Repartition first: parsing costs far more than the shuffle, and a few input splits can hold
    # thousands of workbooks.
    files = spread(
        workbooks.select("workbook_id", "file_name", "file_bytes"), "workbook_id"
    )
    return files.mapInArrow(parse_partition, schema)


def raw_lines(sheet_rows: DataFrame) -> DataFrame:
    """Select ``workbook_id``, ``row_no`` and raw columns of :func:`parse_sheet_rows` data rows."""
    return sheet_rows.filter(col("row_no").isNotNull()).select(
        "workbook_id", "row_no", *RAW_COLUMNS
    )


def refused_workbooks(sheet_rows: DataFrame) -> DataFrame:
    """Return the workbooks rejected by :func:`parse_sheet_rows`, with the reason for each."""
    return sheet_rows.filter(col("refusal").isNotNull()).select(
        "workbook_id", "file_name", "refusal"
    )
