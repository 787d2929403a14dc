"""Exact set membership as a native column expression, using a cascade of Bloom filters.

The first filter contains the member keys. The second contains the first filter's false positives
within the universe, the third contains the member keys that match the second, and so on until a
filter has no false positives (Larisch et al., "CRLite", 2017). Filters are built and probed with
Spark's built-in functions. Their size scales with the number of members and only logarithmically
with the size of the universe.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    col,
    explode,
    expr,
    forall,
    lit,
    pmod,
    sequence,
    split,
    xxhash64,
)

from tillroll.storage.workspace import checkpoint

MAX_BYTES = 32 * 2**20


@dataclass(frozen=True)
class BloomFilterLevel:
    """A single Bloom filter: its cascade depth, number of hashes, and bit array of 64-bit words."""

    depth: int
    hashes: int
    words: list[int]

    def holds(self, key: Column) -> Column:
        """Check whether the filter might contain the key, i.e. all of its bits are set."""
        # Catalyst constant-folds this string into a single array literal, regardless of length.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<bigint>")

        def is_bit_set(hash_index: Column) -> Column:
            word, bit = _bit_position(key, self.depth, hash_index, len(self.words))
            return bit_get(words[word], bit) == 1

        return forall(sequence(lit(1), lit(self.hashes)), is_bit_set)


@dataclass(frozen=True)
class BloomFilterCascade:
    """Bloom filters that alternately contain member keys and false positives."""

    levels: list[BloomFilterLevel]

    def contains(self, key: Column) -> Column:
        """Check membership. Exact for every key in the universe used to build the cascade."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.holds(key) & ~is_member
        return is_member


def build(
    members: DataFrame,
    universe: DataFrame,
    universe_size: int,
    max_bytes: int = MAX_BYTES,
) -> BloomFilterCascade:
    """Build a cascade that distinguishes ``members`` from all other keys in ``universe``.

    Both need a non-null ``key`` column. ``members`` must be materialized and distinct; ``universe``
    may contain duplicates and is scanned once. ``universe_size`` only tunes the first filter, so an
    estimate is enough. Raises ``ValueError`` if the cascade would exceed ``max_bytes``.
    """
    levels, included, excluded = [], members, universe
    included_count = members.count()
    excluded_count = universe_size
    while included_count:
        num_hashes = math.ceil(
            math.log2(max(2, math.sqrt(2) * excluded_count / included_count))
        )
        num_words = math.ceil(included_count * num_hashes / math.log(2) / 64)
        if 8 * (num_words + sum(len(level.words) for level in levels)) > max_bytes:
            raise ValueError(
                f"The listed keys need filters of more than {max_bytes} bytes"
            )
        levels.append(_build_level(included, len(levels), num_hashes, num_words))
        false_positives = excluded.filter(levels[-1].holds(col("key")))
        if len(levels) == 1:
            false_positives = false_positives.distinct().exceptAll(members)
        included, excluded = checkpoint(false_positives), included
        included_count, excluded_count = included.count(), included_count
    return BloomFilterCascade(levels)


def _bit_position(
    key: Column, depth: int, hash_index: Column, num_words: int
) -> tuple[Column, Column]:
    """Return a key's word index and bit offset for the given level and hash function."""
    word_hash, bit_hash = (
        xxhash64(lit(2 * depth + offset), hash_index, key) for offset in (0, 1)
    )
    return pmod(word_hash, lit(num_words)).cast("int"), pmod(bit_hash, lit(64)).cast(
        "int"
    )


def _build_level(
    keys: DataFrame, depth: int, num_hashes: int, num_words: int
) -> BloomFilterLevel:
    exploded_keys = keys.select(
        "key", explode(sequence(lit(1), lit(num_hashes))).alias("number")
    )
    position = _bit_position(col("key"), depth, col("number"), num_words)
    bits = exploded_keys.select(*position).toDF("word", "bit")
    words_by_index = dict(
        bits.groupBy("word").agg(expr("bit_or(shiftleft(1L, bit))")).collect()
    )
    return BloomFilterLevel(
        depth, num_hashes, [words_by_index.get(i, 0) for i in range(num_words)]
    )
