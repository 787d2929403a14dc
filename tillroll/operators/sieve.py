"""Pre-filter rows for a join against a large table without shuffling them.

The table's keys are added to a blocked Bloom filter of bounded size, which is stored as rows of
bitmaps and broadcast. All bits of a key are in the same bitmap, so a probe is a single lookup.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    isnotnull,
    lit,
    shiftright,
    shiftrightunsigned,
    substr,
    xxhash64,
)

from tillroll.functions.columns import unique_column_name
from tillroll.storage.workspace import checkpoint

# Spark's bitmaps have 2 ** 15 bits, so a filter never exceeds 64 MiB.
_POSITION_BITS = 15
_MAX_BLOCKS = 2**14
_BITS_PER_KEY = 12
_HASHES = 3

# At this many keys, the false positive rate is about 50%.
MAX_USEFUL_KEYS = (_MAX_BLOCKS << _POSITION_BITS) // 2


class BloomFilter:
    """A Bloom filter over the ``keys`` columns, sized for about ``size`` rows."""

    def __init__(self, df: DataFrame, keys: Sequence[str], size: int):
        self._blocks = min((size * _BITS_PER_KEY >> _POSITION_BITS) + 1, _MAX_BLOCKS)
        hashed = df.select(self.block(keys), array(*_bit_positions(keys))).toDF(
            "block", "bits"
        )
        # Repartition first so that tasks do not each shuffle a nearly empty copy of every bitmap.
        bits = hashed.repartition("block").select("block", explode("bits").alias("bit"))
        self._bitmaps = checkpoint(
            bits.groupBy("block").agg(bitmap_construct_agg("bit"))
        )

    def block(self, keys: Sequence[str]) -> Column:
        """Return the index of the bitmap that a key hashes to."""
        return (
            shiftrightunsigned(xxhash64(*keys), _HASHES * _POSITION_BITS) % self._blocks
        )

    def split(
        self, facts: DataFrame, keys: Sequence[str], block_col: str
    ) -> tuple[DataFrame, ...]:
        """Split ``facts`` into possible matches, with ``block_col`` added, and definite misses.

        The ``keys`` must have the same types as those that the filter was built from.
        """
        bitmap_col = unique_column_name("_bitmap", facts)
        bitmaps = broadcast(self._bitmaps.toDF(block_col, bitmap_col))
        probed = facts.join(bitmaps, self.block(keys) == col(block_col), "left")
        is_hit = isnotnull(block_col)
        for position in _bit_positions(keys):
            byte = substr(bitmap_col, shiftright(position, 3).cast("int") + 1, lit(1))
            is_hit &= bit_get(conv(F.hex(byte), 16, 10).cast("int"), position % 8) == 1
        return probed.filter(is_hit).drop(bitmap_col), probed.filter(~is_hit).drop(
            block_col, bitmap_col
        )


def _bit_positions(keys: Sequence[str]) -> list[Column]:
    key_hash = xxhash64(*keys)
    mask = 2**_POSITION_BITS - 1
    return [
        shiftright(key_hash, n * _POSITION_BITS).bitwiseAND(mask)
        for n in range(_HASHES)
    ]
