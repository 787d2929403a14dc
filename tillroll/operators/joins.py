"""Skew-aware joins between fact tables and lookup tables of any size."""

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from tillroll.functions.columns import row_hash, unique_column_name
from tillroll.operators.sieve import MAX_USEFUL_KEYS, BloomFilter
from tillroll.session import shuffle_partitions
from tillroll.storage.workspace import checkpoint

BROADCAST_BYTES_SETTING = "spark.tillroll.broadcastBytes"
HOT_KEY_ROWS_SETTING = "spark.tillroll.hotKeyRows"

_DEFAULTS = {BROADCAST_BYTES_SETTING: 64 * 2**20, HOT_KEY_ROWS_SETTING: 500_000}
# Hot keys are tracked by hash slot, which bounds the list's size regardless of their number.
_HOT_KEY_SLOTS = 2**20
_SAMPLED_ROWS_PER_TASK = 100
_ROW_OVERHEAD_BYTES = 32
# A task can sort or group this many narrow rows without spilling.
_ROWS_PER_PARTITION = 2_000_000


class Lookup:
    """A lookup table with few rows per key, materialized and sized once for joining to facts.

    It is broadcast if its estimated size is within the threshold. Otherwise both sides are shuffled
    and hot keys are salted.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], stored: bool = False):
        """Set ``stored`` to skip checkpointing when ``rows`` is a plain scan of stored data."""
        self.keys = list(keys)
        self.rows = rows if stored else checkpoint(rows)
        self.row_count, size = self.rows.agg(
            count("*"), F.sum(_estimate_row_bytes(rows))
        ).first()
        self.fits = (size or 0) <= _get_int_conf(
            rows.sparkSession, BROADCAST_BYTES_SETTING
        )

    def join(self, facts: DataFrame, how: str = "inner", **aliases: str) -> DataFrame:
        """Join ``facts`` (inner, left, semi or anti), renaming lookup columns by ``aliases``."""
        rows, keys = self._renamed(aliases)
        if self.fits:
            return facts.join(broadcast(rows), keys, how)
        return salted_join(facts, rows, keys, find_hot_keys(facts, keys), how)

    def join_sparse(
        self, facts: DataFrame, how: str = "inner", **aliases: str
    ) -> DataFrame:
        """Like :meth:`join`, but optimized for wide fact rows that are mostly unmatched.

        If the table is too large to broadcast, only facts that pass a :class:`BloomFilter` of its
        keys are shuffled. A left or anti join then rescans ``facts`` for the remaining rows.
        """
        rows, keys = self._renamed(aliases)
        key_types_match = facts.select(*keys).dtypes == rows.select(*keys).dtypes
        if self.fits or self.row_count > MAX_USEFUL_KEYS or not key_types_match:
            return self.join(facts, how, **aliases)
        bloom = BloomFilter(rows, keys, self.row_count)
        block_col = unique_column_name("_block", facts, rows)
        candidates, unmatched = bloom.split(facts, keys, block_col)
        # A join key taken from the Bloom filter stops the optimizer from moving the join before it.
        rows = rows.withColumn(block_col, bloom.block(keys))
        keys = [*keys, block_col]
        joined = salted_join(
            candidates, rows, keys, find_hot_keys(candidates, keys), how
        ).drop(block_col)
        if how == "inner" or how.endswith("semi"):
            return joined
        return joined.unionByName(unmatched, allowMissingColumns=True)

    def _renamed(self, aliases: Mapping[str, str]) -> tuple[DataFrame, list[str]]:
        rows = self.rows.toDF(*(aliases.get(name, name) for name in self.rows.columns))
        return rows, [aliases.get(key, key) for key in self.keys]


def join_lookup(
    facts: DataFrame, rows: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a single-use :class:`Lookup`."""
    return Lookup(rows, keys).join(facts, how)


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows of one key that a single task should process."""
    return _get_int_conf(spark, HOT_KEY_ROWS_SETTING)


def find_hot_keys(
    facts: DataFrame, keys: Sequence[str], task_rows: int | None = None
) -> pa.Table:
    """Return the hash slot and required task count for keys with over about ``task_rows`` rows.

    Counts are estimated from a sample, and keys that share a slot are salted the same way. Both
    approximations affect only how evenly a join is distributed, never its result.
    """
    task_rows = task_rows or rows_per_task(facts.sparkSession)
    samples_per_task = min(task_rows, _SAMPLED_ROWS_PER_TASK)
    sample = facts.sample(samples_per_task / task_rows, seed=0)
    counts = sample.groupBy(xxhash64(*keys).alias("key")).count()
    hot_keys = counts.filter(col("count") > samples_per_task)
    slots = hot_keys.groupBy(pmod("key", lit(_HOT_KEY_SLOTS)).alias("slot"))
    return slots.agg(ceil(F.max("count") / samples_per_task).alias("tasks")).toArrow()


def salted_join(
    facts: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    hot_keys: pa.Table,
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle join, salting each key from :func:`find_hot_keys` across several tasks."""
    if not hot_keys.num_rows:
        return facts.join(rows, list(keys), how)
    slot, tasks, salt = (
        unique_column_name(name, facts, rows) for name in ("_slot", "_tasks", "_salt")
    )
    hot_slots = broadcast(
        facts.sparkSession.createDataFrame(hot_keys).toDF(slot, tasks)
    )
    fanout = coalesce(tasks, lit(1))

    def with_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        with_slot = df.withColumn(slot, pmod(xxhash64(*keys), lit(_HOT_KEY_SLOTS)))
        return (
            with_slot.join(hot_slots, slot, "left")
            .withColumn(salt, salt_expr)
            .drop(slot, tasks)
        )

    # Salting by row position distributes even duplicate rows. Sorting each partition by row hash
    # first makes the salt deterministic, so a retried task sends rows to the same partitions.
    sorted_facts = facts.withColumn(salt, row_hash(facts)).sortWithinPartitions(salt)
    indexed_facts = sorted_facts.withColumn(salt, monotonically_increasing_id())
    salted_facts = with_salt(indexed_facts, pmod(xxhash64(salt), fanout))
    replicated_rows = with_salt(rows, explode(sequence(lit(0), fanout - 1)))
    return salted_facts.join(replicated_rows, [*keys, salt], how).drop(salt)


def is_hot_key(keys: Sequence[str], hot_keys: pa.Table) -> Column:
    """Return whether a row's key hashes to a slot reported by :func:`find_hot_keys`."""
    return pmod(xxhash64(*keys), lit(_HOT_KEY_SLOTS)).isin(hot_keys["slot"].to_pylist())


def spread(
    rows: DataFrame, *keys: Column | str, in_ranges: bool = False, size: float = 0
) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    Adaptive query execution sizes tasks by input and would otherwise coalesce these partitions.
    Uses hash partitioning, or range partitioning if ``in_ranges`` is set. ``size`` is that step's
    estimated row count, used to add partitions so that tasks do not grow with the data.
    """
    repartition = rows.repartitionByRange if in_ranges else rows.repartition
    min_partitions = math.ceil(size / _ROWS_PER_PARTITION)
    return repartition(
        max(shuffle_partitions(rows.sparkSession), min_partitions), *keys
    )


def _get_int_conf(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def _estimate_row_bytes(rows: DataFrame) -> Column:
    size = lit(_ROW_OVERHEAD_BYTES + 16 * len(rows.columns)).cast("bigint")
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType | ArrayType | StructType):
            size += coalesce(octet_length(col(field.name).cast("string")), lit(0))
        if isinstance(field.dataType, ArrayType):
            size += 16 * coalesce(array_size(field.name), lit(0))
    return size
