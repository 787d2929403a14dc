"""Read CSV exports, each with its own header and encoding.

Spark's CSV reader applies one file's header to a whole folder, and it either splits large files
or honours quoted line breaks but cannot do both. Exports need all three, so they are first loaded
into an *exports* DataFrame, with one row per small file and many per large one:

* ``file_id`` and ``file_name``,
* ``header``: the file's first record,
* ``missing_columns``: the sorted required columns missing from it; null for an accepted file.
  A file with a record that exceeds Spark's size limit is also rejected, with the reason here,
* ``positions``: the field index of each required column,
* ``body``: complete records that follow the header. A rejected file has one row, with null here.
"""

import codecs
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_sort,
    bool_or,
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    length,
    lit,
    min_by,
    nullif,
    posexplode_outer,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from tillroll.functions import charsets, csv_text
from tillroll.functions.evaluation import evaluate_once
from tillroll.operators.joins import Lookup, spread
from tillroll.schema import HEADER_NAMES, RAW_COLUMNS
from tillroll.sources.split_csv import read_chunks
from tillroll.sources.tables import require_input
from tillroll.storage.files import input_paths
from tillroll.storage.workspace import checkpoint

# Bounds on the split threshold: smaller files aren't worth splitting, and larger ones always are.
_SMALL_FILE_BYTES = 8 * 2**20
_LARGE_FILE_BYTES = 64 * 2**20
_RECORDS_PER_PIECE = 5_000
_COMPRESSED_NAME = r"\.(gz|bz2|deflate|lz4|snappy)\z"
_LACKED_BY_AN_ENDLESS_RECORD = "a closing quote within a gigabyte"
_FILE_COLUMNS = ["file_id", "file_name", "header", "missing_columns", "positions"]


def from_table(files: DataFrame, whole_file_bytes: int | None = None) -> DataFrame:
    """Read exports from a table with file_id, file_name, text_encoding and file_bytes.

    The table is scanned once, and each task parses the files it reads. If file sizes are skewed,
    set ``whole_file_bytes`` to split larger files across tasks, at the cost of a second scan.
    """
    content = col("file_bytes")
    charset = col("text_encoding")
    all_common = (
        files.select(charset).filter(charsets.is_uncommon_charset(charset)).isEmpty()
    )
    text = (charsets.decode_common if all_common else charsets.decode_any)(
        content, charset
    )
    if whole_file_bytes is None:
        return _from_whole_files(files, text)
    is_large = length(content) > whole_file_bytes
    large_exports = checkpoint(
        _share_out(_from_whole_files(files.filter(is_large), text))
    )
    return _from_whole_files(files.filter(~is_large), text).unionByName(large_exports)


def from_path(
    spark: SparkSession,
    path: str | Sequence[str],
    encoding: str = charsets.DEFAULT_CHARSET,
    whole_file_bytes: int | None = None,
    leave_out: str | None = None,
) -> DataFrame:
    """Read exports from one or more CSV files, folders or globs. ``file_id`` is a path hash.

    A file above ``whole_file_bytes`` (by default, the input size per core) is split across tasks
    and yields the same records. Files whose path matches the ``leave_out`` regex are not opened.
    """
    paths = [path] if isinstance(path, str) else list(path)
    require_input(spark, paths[0])
    listing = spark.read.format("binaryFile").load(paths)
    file_path = col("_metadata.file_path")
    file_size = col("_metadata.file_size")

    def is_included(file_name: Column) -> Column:
        return ~file_name.rlike(leave_out) if leave_out else lit(True)

    if whole_file_bytes is None:
        whole_file_bytes = _bytes_per_core(
            spark, listing.agg(F.sum("length")).first()[0]
        )
    is_large = (file_size > whole_file_bytes) | file_path.rlike(_COMPRESSED_NAME)
    is_split = (
        is_included(file_path) & is_large & lit(charsets.is_line_splittable(encoding))
    )

    # Match Spark's line reader, which strips a UTF-8 BOM regardless of the encoding.
    has_bom = substring("content", 1, 3) == lit(codecs.BOM_UTF8)
    content = when(has_bom, substr("content", lit(4))).otherwise(col("content"))
    whole_files = listing.filter(is_included(file_path) & ~is_split).select(
        file_path.alias("file_name"), "content"
    )
    exports = _from_whole_files(
        _with_file_id(whole_files), charsets.decode_as(content, encoding)
    )
    exports = exports.union(
        _empty_file_exports(listing).filter(is_included(col("file_name")))
    )

    large_files = listing.filter(is_split).select(file_path.alias("file_name"))
    if large_files.isEmpty():
        return exports
    return exports.unionByName(
        _from_chunks(large_files, read_chunks(spark, paths, encoding, is_split))
    )


def find_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the exports for the zero-byte files in a folder or glob."""
    return _empty_file_exports(spark.read.format("binaryFile").load(path))


def parse_records(exports: DataFrame) -> DataFrame:
    """Return one row per ``record``, with file metadata and the eight untrimmed raw columns.

    Empty and missing fields are null. A file without records is kept, with a null ``record``.
    """
    return _with_fields(
        exports.withColumn("record", explode_outer(_split_body_records()))
    )


def extract_raw_lines(exports: DataFrame) -> DataFrame:
    """Return ``file_id`` and the eight raw columns for every record of the accepted files."""
    exploded = exports.withColumn("record", explode(_split_body_records()))
    return _with_fields(exploded).select("file_id", *RAW_COLUMNS)


def refused_files(exports: DataFrame) -> DataFrame:
    """Return the rejected files and the required columns missing from their headers."""
    rejected = exports.filter(col("missing_columns").isNotNull())
    return rejected.select("file_id", "file_name", "missing_columns")


def _bytes_per_core(spark: SparkSession, all_bytes: int | None) -> int:
    bytes_per_core = (all_bytes or 0) // spark.sparkContext.defaultParallelism
    return min(max(bytes_per_core, _SMALL_FILE_BYTES), _LARGE_FILE_BYTES)


def _empty_file_exports(listing: DataFrame) -> DataFrame:
    """Build exports for zero-byte files, which scans skip, so they are reported as rejected."""
    empty_files = input_paths(listing).subtract(listing.select("_metadata.file_path"))
    return _from_whole_files(_with_file_id(empty_files), lit(""))


def _split_body_records() -> Column:
    return csv_text.split_records(col("body"))


def _with_fields(records: DataFrame) -> DataFrame:
    tokenized = records.withColumn(
        "_fields", evaluate_once(csv_text.split_fields(col("record")))
    )
    raw_fields = {
        name: expr(f"get(_fields, positions[{index}])")
        for index, name in enumerate(RAW_COLUMNS)
    }
    unquoted_fields = {name: csv_text.unquoted(col(name)) for name in RAW_COLUMNS}
    return (
        tokenized.withColumns(raw_fields)
        .withColumns(unquoted_fields)
        .drop("_fields", "body")
    )


def _with_file_id(files: DataFrame) -> DataFrame:
    return files.withColumn("file_id", xxhash64("file_name"))


def _with_header(files: DataFrame, header: Column) -> DataFrame:
    required = lit(list(HEADER_NAMES.values()))
    header_names = transform(csv_text.split_fields(col("header")), csv_text.unquoted)
    missing = array_sort(array_except(required, "_names"))
    positions = transform(required, lambda name: array_position("_names", name) - 1)
    return (
        files.withColumn("header", evaluate_once(header))
        .withColumn("_names", header_names)
        .withColumn("missing_columns", nullif(array_join(missing, ", "), lit("")))
        .withColumn("positions", positions.cast("array<int>"))
        .drop("_names")
    )


def _from_whole_files(files: DataFrame, text: Column) -> DataFrame:
    with_header = _with_header(
        files.withColumn("text", text), csv_text.extract_header(col("text"))
    )
    body = when(col("missing_columns").isNull(), csv_text.extract_body(col("text")))
    return with_header.select(*_FILE_COLUMNS, body.alias("body"))


def _share_out(exports: DataFrame) -> DataFrame:
    chunks = posexplode_outer(
        csv_text.split_into_chunks(col("body"), _RECORDS_PER_PIECE)
    )
    chunked_exports = exports.select(*_FILE_COLUMNS, chunks.alias("piece", "body"))
    return spread(chunked_exports, "file_id", "piece").drop("piece")


def _from_chunks(file_names: DataFrame, chunks: DataFrame) -> DataFrame:
    """Join each chunk to its file's header, taken from the first chunk that contains a record."""
    text = col("text")
    position = when(col("opening") != "", col("place"))
    headers = (
        chunks.withColumn("opening", evaluate_once(csv_text.extract_header(text)))
        .groupBy("file_name")
        .agg(
            F.min(position).alias("header_place"),
            min_by("opening", position).alias("opening"),
            bool_or("too_long").alias("endless"),
        )
    )
    files = (
        _with_file_id(file_names)
        .join(headers, "file_name", "left")
        .fillna({"opening": ""})
    )
    rejection_reason = coalesce(
        "missing_columns", when(col("endless"), _LACKED_BY_AN_ENDLESS_RECORD)
    )
    file_metadata = _with_header(files, col("opening")).withColumn(
        "missing_columns", rejection_reason
    )
    file_lookup = Lookup(file_metadata, ["file_name"])

    is_accepted = col("missing_columns").isNull()
    body = when(
        col("place") == col("header_place"), csv_text.extract_body(text)
    ).otherwise(text)
    body_chunks = file_lookup.join(chunks).filter(
        is_accepted & (col("place") >= col("header_place"))
    )
    rejected = file_lookup.rows.filter(~is_accepted).select(*_FILE_COLUMNS, lit(None))
    return body_chunks.select(*_FILE_COLUMNS, body.alias("body")).union(rejected)
