"""Shard documents by Hilbert curve clustering on their metadata.

Each dimension is quantised by rank, then rows are sorted by Hilbert index and split into contiguous
ranges. Neighbours on the curve are close in every dimension, so each shard has a small bounding
box, and a filter on any dimension can skip files using their Parquet statistics.
"""

from collections.abc import Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    greatest,
    grouping_id,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from tillroll.functions.columns import quoted_col, row_hash
from tillroll.llm import frames
from tillroll.operators.ordering import with_running_aggregates


def text_size() -> Column:
    """Return the text's length in UTF-8 bytes plus one, treating null as empty."""
    return octet_length(frames.text()).cast("bigint") + 1


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    *,
    law: Literal["bytes", "rows"] = "bytes",
    size: Column | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` (the zero-based position within the shard).

    ``law`` selects the balancing strategy. With ``bytes``, a shard's total ``size`` (by default
    :func:`text_size`) differs from the mean by at most the size of the largest document. With
    ``rows``, row counts differ by at most one. If there are fewer documents than shards, some
    shards are empty.

    ``dimensions`` names numeric, string or temporal columns; nulls sort first. Rows in the same
    grid cell are ordered by hash, and a shard boundary may fall between them or between duplicate
    rows, so a hot key cannot skew a shard. Empty input gives empty output, and existing columns
    with the same name as an output column are replaced.
    """
    if (
        law not in ("bytes", "rows")
        or num_shards < 1
        or not 0 < bits * len(dimensions) < 64
    ):
        raise ValueError(
            "Need the law bytes or rows, a shard or more, and 1 to 63 bits in all"
        )
    axes = [quoted_col(name) for name in dimensions]
    weight = lit(1) if law == "rows" else text_size() if size is None else size
    indexed = docs.select(
        _curve_index(docs, axes, bits).alias("curve_index"),
        row_hash(docs).alias("hash"),
        greatest(weight, lit(1)).cast("bigint").alias("weight"),
        lit(1).alias("rows"),
        struct("*").alias("whole"),
    )
    # Assign ids in a deterministic order so that duplicate rows can be split across tasks.
    numbered = indexed.sortWithinPartitions("curve_index", "hash")
    numbered = numbered.withColumn("serial", monotonically_increasing_id())
    ordered = with_running_aggregates(
        numbered, [], ["curve_index", "hash", "serial"], sums=["weight", "rows"]
    )
    twice_midpoint = "cast(2 * weight_so_far - weight as decimal(25))"
    sharded = ordered.withColumn(
        "shard",
        F.expr(f"int({twice_midpoint} * {num_shards} div (2 * weight_overall))"),
    )
    shard_offsets = sharded.groupBy("shard").agg(
        F.min("rows_so_far").alias("first_row")
    )
    with_offsets = sharded.join(broadcast(shard_offsets), "shard")

    output_exprs = {
        "curve_index": "curve_index",
        "shard": "shard",
        "slot": "rows_so_far - first_row",
    }
    input_cols = (
        col("whole")[name].alias(name)
        for name in docs.columns
        if name.lower() not in output_exprs
    )
    return with_offsets.select(
        *input_cols, *(F.expr(expr).alias(name) for name, expr in output_exprs.items())
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write a new Parquet dataset partitioned by shard, with a contiguous curve range per file."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's ``rows`` count and per-dimension ``min`` and ``max`` for pruning."""
    bounds = (
        struct(
            F.min(quoted_col(name)).alias("min"), F.max(quoted_col(name)).alias("max")
        ).alias(name)
        for name in dimensions
    )
    return sharded.groupBy("shard").agg(count("*").alias("rows"), *bounds)


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute the Hilbert index of grid cells from one coordinate array per dimension.

    Based on Skilling, "Programming the Hilbert curve", 2004.
    """
    axes = [np.array(axis, np.int64) for axis in coordinates]
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_reflected = (axis >> bit) & 1 == 1
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_reflected, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros_like(axes[0])
    parity = np.zeros_like(axes[0])
    for bit in reversed(range(bits)):
        for axis in axes:
            parity ^= (axis >> bit) & 1
            index = index << 1 | parity
    return index


def _curve_index(docs: DataFrame, axes: Sequence[Column], bits: int) -> Column:
    axis_bins = _compute_quantile_bins(docs, axes, 2**bits)

    def quantise(values: pa.Array, bins: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        lower_bounds, bin_ids = bins
        coordinates = np.zeros(len(values), np.int64)
        positions = np.searchsorted(
            lower_bounds, values.drop_null().to_numpy(False), "right"
        )
        coordinates[values.is_valid().to_numpy(False)] = np.append(0, bin_ids)[
            positions
        ]
        return coordinates

    def curve_index(*values: pa.Array) -> pa.Array:
        return pa.array(hilbert_index(list(map(quantise, values, axis_bins)), bits))

    return arrow_udf(curve_index, "long")(*axes)


def _compute_quantile_bins(
    docs: DataFrame, axes: Sequence[Column], num_bins: int
) -> list[tuple]:
    """Return the lower bounds and ids of each dimension's non-empty bins, using exact ranks.

    Values are binned by their midrank across all rows, so bins have roughly equal row counts.
    """
    names = [f"axis_{i}" for i in range(len(axes))]
    grouped = (
        docs.select(*axes).toDF(*names).groupingSets([[name] for name in names], *names)
    )
    counts = grouped.agg(grouping_id().alias("axis"), count("*").alias("n"))
    ranked = with_running_aggregates(counts, ["axis"], names, sums=["n"])
    bin_id = F.expr(f"(2 * n_so_far - n) * {num_bins} div (2 * n_overall)").alias(
        "level"
    )
    lower_bounds = ranked.groupBy("axis", bin_id).agg(
        *(F.min(name).alias(name) for name in names)
    )
    table = lower_bounds.toArrow().sort_by("level")
    axis_bins = (table.select([name, "level"]).drop_null() for name in names)
    return [tuple(values.to_numpy() for values in bins.columns) for bins in axis_bins]
