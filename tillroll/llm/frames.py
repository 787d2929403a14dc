"""Helpers to annotate and filter document DataFrames that may have arbitrary extra columns."""

from collections.abc import Callable, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillroll.functions.columns import quoted_col, row_hash, unique_column_name
from tillroll.llm.words import chunks
from tillroll.operators.joins import Lookup
from tillroll.operators.ordering import top_n_per_group

Tool = TypeVar("Tool")


def text() -> Column:
    """Return the ``text`` column, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def text_digest() -> Column:
    """Return the text's SHA-256 digest, used to join results back to all rows with that text."""
    return unhex(sha2(text(), 256))


def row_key() -> Column:
    """Return a key of id and text hash that distinguishes documents with null or duplicate ids."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64(text()).alias("hash"))


def apply_text_udf(
    func: Callable[..., Sequence], schema: str, *extra_cols: Column
) -> Column:
    """Apply ``func`` to chunks of texts as an Arrow UDF, returning a struct column of ``schema``.

    ``func`` takes Arrow arrays of the texts and of ``extra_cols``, and returns one array per field.
    """
    spark_type = DataType.fromDDL(schema)
    fields = list(to_arrow_type(spark_type))

    def to_struct_array(results: Sequence) -> pa.Array:
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(results, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    def process_batch(*inputs: pa.Array) -> pa.Array:
        outputs = [
            func(*(array[chunk] for array in inputs)) for chunk in chunks(inputs[0])
        ]
        return pa.concat_arrays(
            [to_struct_array(output) for output in outputs or [[[]] * len(fields)]]
        )

    return arrow_udf(process_batch, spark_type)(text(), *extra_cols)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Tool]
) -> Callable[[], Tool]:
    """Return a getter that lazily creates a resource and caches it in each Python worker.

    Workers retain broadcast values across tasks, so a broadcast list serves as the cache.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Tool:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to the documents as a top-level column."""
    temp_col = unique_column_name("_results", docs)
    nested_df = docs.withColumn(temp_col, struct_col)
    fields = nested_df.schema[temp_col].dataType.names
    return nested_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_by_digest(
    docs: DataFrame, results_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join (``digest``, ``found``) on the text digest, adding ``found`` as ``output_col``."""
    join_key = unique_column_name("_digest", docs)
    keyed_df = docs.withColumn(join_key, text_digest())
    lookup = Lookup(results_df, ["digest"])
    return lookup.join_sparse(keyed_df, "left", digest=join_key, found=output_col).drop(
        join_key
    )


def binary_labels(labels_df: DataFrame, label_col: str) -> Lookup:
    """Return one ``label`` per ``doc_id``, ignoring values other than 0 and 1 and ids with both."""
    typed_df = labels_df.select(
        "doc_id", quoted_col(label_col).cast("int").alias("label")
    )
    grouped = typed_df.where("doc_id is not null and label in (0, 1)").groupBy("doc_id")
    bounds_df = grouped.agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return Lookup(bounds_df.where("label = highest").drop("highest"), ["doc_id"])


def filter_kept_rows(docs: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Drop documents whose ``kept`` flag in ``flags_df`` is false; ``row`` is a :func:`row_key`.

    If rows that share a key have conflicting flags, exactly one of them is kept.
    """
    key_flags_df = flags_df.groupBy("row").agg(
        F.max("kept").alias("some"), F.min("kept").alias("all")
    )
    rejected_keys = Lookup(
        key_flags_df.where(~col("all")).select("row", "some"), ["row"]
    )
    join_key = unique_column_name("_row", docs)
    filtered_df = rejected_keys.join_sparse(
        docs.withColumn(join_key, row_key()), "left_anti", row=join_key
    ).drop(join_key)
    conflicting_keys_df = rejected_keys.rows.where(col("some"))
    if not conflicting_keys_df.count():
        return filtered_df
    keyed_df = docs.select(row_key(), row_hash(docs), struct("*")).toDF(
        "row", "hash", "whole"
    )
    duplicates_df = Lookup(conflicting_keys_df, ["row"], stored=True).join_sparse(
        keyed_df, "left_semi"
    )
    return filtered_df.union(
        top_n_per_group(duplicates_df, ["row"], ["hash"], 1).select("whole.*")
    )


def replace_spans(docs: DataFrame, spans: Column) -> DataFrame:
    """Replace spans of ``text``; ``spans`` holds (``start``, ``end``, ``by``) sorted by start.

    Offsets are in code points. A span that overlaps an earlier one only extends it. A null text
    stays null.
    """

    def replace_in_text(original: str, text_spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in text_spans:
            if span["start"] >= cursor:
                parts += original[cursor : span["start"]], span["by"]
            cursor = max(cursor, span["end"])
        return "".join(parts) + original[cursor:]

    def replace_in_batch(texts: pa.Array, batch_spans: pa.Array) -> list:
        return [list(map(replace_in_text, texts.to_pylist(), batch_spans.to_pylist()))]

    replaced_text = apply_text_udf(replace_in_batch, "text string", spans)["text"]
    return docs.withColumn("text", when(col("text").isNotNull(), replaced_text))
