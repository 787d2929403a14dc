"""Read large CSV files with multiline records in parallel.

A task in the middle of a file cannot tell whether it starts inside a quoted field. Each task
therefore packs its lines into blocks and computes each block's final quote state for both cases,
using the same grammar as for small files. Chaining these transitions gives every block's actual
state. If a block starts mid-record, the rest of that record is moved to the block where the record
began. Only these fragments and a few flags per block are shuffled.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    expr,
    isnotnull,
    last,
    length,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillroll.functions import charsets, csv_text
from tillroll.operators.joins import Lookup, join_lookup
from tillroll.storage.workspace import checkpoint

# Spark values must stay under 2 GB, and a record is copied while it is split into fields.
_LARGEST_VALUE_BYTES = 2**30


def read_chunks(
    spark: SparkSession, paths: Sequence[str], encoding: str, wanted: Column
) -> DataFrame:
    """Read ``paths`` as chunks of complete records, filtering on ``_metadata`` with ``wanted``.

    Each chunk has a ``file_name``, a ``place`` (its sort key within the file) and its ``text``.
    ``too_long`` flags the chunks of a record that exceeds Spark's value size limit.
    """
    blocks = checkpoint(
        _pack_lines(spark.read.text(list(paths), lineSep="\n").filter(wanted)).select(
            "file_name",
            # IDs increase within a split, and the checkpoint keeps them stable.
            struct("split", monotonically_increasing_id().alias("id")).alias("place"),
            charsets.decode_as(col("lines"), encoding).alias("text"),
        )
    )
    continuations = Lookup(_find_continuation_blocks(blocks), ["place"])
    if not continuations.row_count:
        return blocks.withColumn("too_long", lit(False))

    fragments = sort_array(
        collect_list(expr("struct(place, left(text, handed) as head)"))
    )
    continuation_blocks = continuations.join(blocks).filter("not too_long")
    remainders = continuation_blocks.groupBy("continues").agg(
        array_join(fragments["head"], "")
    )
    flagged_blocks = continuations.join(blocks, "left")
    return join_lookup(
        flagged_blocks, remainders.toDF("place", "remainder"), ["place"], "left"
    ).selectExpr(
        "file_name",
        "place",
        "concat_ws('', substr(text, zeroifnull(handed) + 1), remainder) as text",
        "too_long is true as too_long",
    )


def _pack_lines(lines: DataFrame) -> DataFrame:
    """Concatenate each split's consecutive lines into binary blocks without a shuffle."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            split_keys, line_bytes = batch.drop_columns("line"), batch["line"]
            key_changed = pc.or_(
                *(pc.not_equal(key[1:], key[:-1]) for key in split_keys.columns)
            )
            for start, end in pairwise(
                [0, *np.flatnonzero(key_changed) + 1, len(batch)]
            ):
                block = pa.ListArray.from_arrays([start, end], line_bytes)
                block_bytes = pc.binary_join(block, pa.scalar(b"", line_bytes.type))
                yield split_keys.slice(start, 1).append_column("lines", block_bytes)

    return lines.selectExpr(
        "_metadata.file_path as file_name",
        "_metadata.file_block_start as split",
        r"cast(value || '\n' as binary) as line",
    ).mapInArrow(pack_batches, "file_name string, split bigint, lines binary")


def _find_continuation_blocks(blocks: DataFrame) -> DataFrame:
    """Find the blocks that start mid-record.

    ``continues`` is the block where the record began, and ``handed`` is the number of leading
    characters to move there. The windows stay small: they hold a few numbers per block, and each
    block covers thousands of lines.
    """
    text = col("text")
    # Prepend a quote to parse the block as if it started inside a quoted field.
    quoted_text = concat(lit('"'), text)
    quote_states = blocks.select(
        "*",
        csv_text.has_unclosed_quote(text).alias("opens"),
        csv_text.has_unclosed_quote(quoted_text).alias("stays_open"),
        csv_text.starts_with_closed_quotes(quoted_text).alias("closes"),
        (csv_text.first_record_length(quoted_text) - 1).alias("record_end"),
    ).withColumn("handed", coalesce("record_end", length(text)))
    flags = quote_states.withColumn(
        "bytes", expr("octet_length(left(text, handed))")
    ).drop("text")

    file_window = Window.partitionBy("file_name")
    preceding = file_window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    # Each block either resets the quote state to a fixed value, preserves it, or flips it.
    reset_state = expr("if(opens = stays_open, int(opens) + flips, null)")
    in_quotes = (
        zeroifnull(last(reset_state, True).over(preceding)) + col("flips")
    ) % 2 == 1
    # A quote that is never closed is treated as a literal character.
    has_closing_quote = F.max("closes").over(file_window.orderBy(desc("place")))
    has_record_start = ~col("inside") | isnotnull("record_end")
    record_bytes = F.sum("bytes").over(Window.partitionBy("file_name", "continues"))
    return (
        flags.withColumn(
            "flips", count_if(expr("opens and not stays_open")).over(preceding)
        )
        .withColumn("inside", in_quotes & has_closing_quote)
        .withColumn(
            "continues", F.max(when(has_record_start, col("place"))).over(preceding)
        )
        .filter("inside")
        .withColumn("too_long", record_bytes > _LARGEST_VALUE_BYTES)
        .select("place", "continues", "handed", "too_long")
    )
