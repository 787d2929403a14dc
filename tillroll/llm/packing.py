"""Pack tokenised documents into training windows using online sum-of-squares bin packing.

A histogram counts the partially filled windows at each fill level. Each segment is assigned to the
level that minimises the sum of squared counts. This keeps a wide range of gap sizes available, so
most segments fill a window exactly (Csirik et al., "On the sum-of-squares algorithm for bin
packing", 2006). Each partition is packed as an independent stream, so no shuffle is needed.
"""

import math
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm import frames
from tillroll.llm.tokenizing import Encoder, default_tokenizer_path
from tillroll.llm.words import chunks

_INT_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_SEGMENTS_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INT_COLUMNS), ("ids", pa.binary())]
)
_WINDOWS_PER_STREAM = 2**33
_NO_WINDOW = 2**30
# The algorithm needs gaps to choose from, so allow this many windows of free space early in a stream.
_SPARE_WINDOWS = 16


class OpenWindows:
    """Bin-packing state that tracks the partially filled windows of one stream."""

    def __init__(self, capacity: int, max_padding: float):
        self.capacity = capacity
        self.max_padding = max_padding
        self.opened = self.filled = 0
        self._at_level = [[] for _ in range(capacity)]
        # Store the histogram as sum-of-squares deltas for a window leaving or entering each level.
        self._leaving = np.append(0, np.full(capacity, _NO_WINDOW)).astype(np.int32)
        self._entering = np.append(np.ones(capacity), 0).astype(np.int32)

    def place(
        self, size: int, pending_tokens: float = math.inf
    ) -> tuple[int, int, int]:
        """Assign up to ``size`` tokens to a window and return (window id, offset, tokens placed).

        Up to ``capacity`` tokens are kept together. They are only split, to fill the largest gap, if
        they would open a new window while free space already exceeds ``max_padding``. A few extra
        windows of free space are allowed as long as there are enough ``pending_tokens`` to fill them.
        """
        size = min(size, self.capacity)
        max_level = self.capacity - size
        cost_deltas = self._leaving[: max_level + 1] + self._entering[size:]
        level = max_level - int(cost_deltas[::-1].argmin())
        if level == 0 and max_level and self._too_much_room(pending_tokens):
            level = 1 + int((self._leaving[1:] != _NO_WINDOW).argmax())
            size = min(size, self.capacity - level)

        if level:
            window = self._at_level[level].pop()
            self._recount(level)
        else:
            window, self.opened = self.opened, self.opened + 1
        if level + size < self.capacity:
            self._at_level[level + size].append(window)
            self._recount(level + size)
        self.filled += size
        return window, level, size

    def _too_much_room(self, pending_tokens: float) -> bool:
        free_space = self.opened - self.filled / self.capacity
        padding_budget = self.max_padding * self.opened
        return free_space > min(
            max(padding_budget, _SPARE_WINDOWS),
            padding_budget + pending_tokens / self.capacity,
        )

    def _recount(self, level: int) -> None:
        count = len(self._at_level[level])
        self._leaving[level] = 1 - 2 * count if count else _NO_WINDOW
        self._entering[level] = 1 + 2 * count


def pack(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    window: int = 2048,
    end_id: int = 1,
    max_padding: float = 0.05,
) -> DataFrame:
    """Pack documents into sequences of at most ``window`` tokens, returning one row per segment.

    The columns are ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence) and ``ids`` (little-endian
    unsigned 32-bit integers). Sequence ids are unique but not consecutive. Padding is limited to
    the fraction ``max_padding``, plus one window per partition.

    Every document ends with ``end_id``, so a null or empty text is one token. A long document fills
    whole windows and its remainder is packed. Duplicate rows are each packed, a null id stays null,
    and other columns are ignored. Ties go to the highest fill level. The tokenizer file is read on
    the driver and sent to the executors. Empty input gives no segments.

    Placement depends on row order, so pass materialised data to ensure that a retried task produces
    the same packing.
    """
    encoder = Encoder(
        Path(tokenizer_path or default_tokenizer_path()).read_text("utf-8")
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = OpenWindows(window, max_padding)
        for batch in batches:
            for chunk in chunks(batch["text"]):
                yield _pack_documents(batch[chunk], encoder, windows, end_id)

    input_df = docs.select(
        col("doc_id").cast("bigint"), frames.text(), spark_partition_id()
    )
    input_df = input_df.toDF("doc_id", "text", "stream")
    return input_df.mapInArrow(pack_partition, from_arrow_schema(_SEGMENTS_SCHEMA))


def build_sequences(
    segments_df: DataFrame, *, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate :func:`pack` segments into ``sequence_id``, ``length``, ``offsets`` and ``ids``.

    ``offsets`` holds the start of each segment, for attention masks. ``ids`` is padded to ``window``
    with ``pad_id``, unless ``length``, which excludes padding, is a power of two.
    """
    sequences_df = segments_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, segment: concat(acc, segment))
    padded_length = (
        when(bit_count("length") == 1, col("length")).otherwise(window).cast("int")
    )
    padded_ids = call_function(
        "rpad", ids, 4 * padded_length, lit(pad_id.to_bytes(4, "little"))
    )
    return sequences_df.select(
        "sequence_id",
        "length",
        col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def _pack_documents(
    docs: pa.RecordBatch, encoder: Encoder, windows: OpenWindows, end_id: int
) -> pa.RecordBatch:
    base_sequence_id = docs["stream"][0].as_py() * _WINDOWS_PER_STREAM
    segments = []
    encoded = encoder.encode(docs["text"])
    pending_tokens = sum((len(ids) + 1) % windows.capacity for ids in encoded)
    for doc_id, ids in zip(docs["doc_id"].to_pylist(), encoded, strict=True):
        token_bytes = ids.astype("<u4", copy=False).tobytes() + end_id.to_bytes(
            4, "little"
        )
        start, num_tokens = 0, len(ids) + 1
        while start < num_tokens:
            window, offset, length = windows.place(num_tokens - start, pending_tokens)
            segment = token_bytes[4 * start : 4 * (start + length)]
            segments.append(
                (
                    doc_id,
                    start,
                    length,
                    num_tokens,
                    base_sequence_id + window,
                    offset,
                    segment,
                )
            )
            start += length
            pending_tokens -= length % windows.capacity
    return pa.record_batch(
        [list(values) for values in zip(*segments)], schema=_SEGMENTS_SCHEMA
    )
