"""Ranks, running totals and exact quantiles that never sort a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lead,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tillroll.storage.workspace import checkpoint

Order = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank`` column.

    Spark limits each group to ``n`` rows per map task before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add running sums and maxima per group of ``keys``, treating null as a regular key.

    For each named column ``c``, adds ``c_so_far`` (up to and including the current row) and
    ``c_overall`` (the whole group). Rows are range-partitioned into similarly sized blocks that are
    aggregated in parallel, each offset by the aggregates of the preceding blocks.
    """
    # Range boundaries are sampled, so checkpoint to keep them consistent across both reads.
    partitioned = df.repartitionByRange(*keys, *order_by)
    blocks = checkpoint(partitioned.withColumn("_block", spark_partition_id()))
    group_cols = ["_group"] if keys else []
    if keys:
        blocks = blocks.withColumn("_group", struct(*keys))

    agg_funcs = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    block_window = Window.partitionBy(*group_cols).orderBy("_block")
    prior_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        blocks.groupBy(*group_cols, "_block")
        .agg(*(f(name).alias(name) for name, f in agg_funcs.items()))
        .select(
            *group_cols,
            "_block",
            *(
                f(name).over(prior_blocks).alias(f"{name}_so_far")
                for name, f in agg_funcs.items()
            ),
            *(
                f(name).over(all_blocks).alias(f"{name}_overall")
                for name, f in agg_funcs.items()
            ),
        )
    )

    window = Window.partitionBy(*group_cols, "_block").orderBy(*order_by)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = {
        f"{name}_so_far": zeroifnull(f"{name}_so_far")
        + zeroifnull(F.sum(name).over(window))
        for name in sums
    } | {
        f"{name}_so_far": greatest(f"{name}_so_far", F.max(name).over(window))
        for name in maxima
    }
    return (
        blocks.join(offsets, [*group_cols, "_block"])
        .withColumns(running)
        .drop("_group", "_block")
    )


def with_position(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Add a 1-based row number per group as ``position`` and the group size as ``positions``."""
    counts = with_running_aggregates(
        df.withColumn("_one", lit(1)), keys, order_by, sums=["_one"]
    )
    aliases = {"_one_so_far": "position", "_one_overall": "positions"}
    return counts.withColumnsRenamed(aliases).drop("_one")


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return ``value_count`` (n) and the named nearest-rank percentiles for each group.

    Percentile P is the value at position ceil(n * P / 100). A histogram is built first, so only
    distinct values are sorted.
    """
    histogram = df.groupBy(*keys, value_col).agg(count("*").alias("n"))
    cumulative = with_running_aggregates(histogram, keys, [value_col], sums=["n"])

    def compute_percentile(percent: int) -> Column:
        reaches_rank = col("n_so_far") * 100 >= col("n_overall") * percent
        return F.min(when(reaches_rank, col(value_col)))

    return cumulative.groupBy(*keys).agg(
        F.sum("n").alias("value_count"),
        *(
            compute_percentile(percent).alias(name)
            for name, percent in percentiles.items()
        ),
    )


def fill_calendar(periods: DataFrame, period_col: str) -> DataFrame:
    """Add a zero-filled row for each day or month number missing between the first and the last.

    ``periods`` has one row per period, so its size depends on the date range, not the data volume.
    """
    current = col(period_col)
    gap_end = coalesce(lead(period_col).over(Window.orderBy(period_col)) - 1, current)
    spans = periods.withColumn("_gap_end", gap_end)
    exploded = spans.withColumn("_step", explode(sequence(current, "_gap_end")))
    return exploded.select(
        col("_step").alias(period_col),
        *(
            when(col("_step") == current, col(name)).otherwise(0).alias(name)
            for name in periods.columns
            if name != period_col
        ),
    )
