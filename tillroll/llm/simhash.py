"""Near-duplicate detection using SimHash and a meet-in-the-middle Hamming ball search.

Two fingerprints are within a given distance if and only if their Hamming balls of half that radius
intersect. Each distinct fingerprint emits the variants in its ball, the variants are shuffled, and
fingerprints that share a variant are verified and linked. No pair is missed, and no variant can
become a hot key: the number of fingerprints sharing it is bounded by the size of a ball.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations, groupby, islice, repeat
from math import ceil, comb
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    struct,
)

from tillroll.llm import frames
from tillroll.llm.words import mix_hash64, split_long_text, to_utf8_bytes
from tillroll.operators.graph import connected_components
from tillroll.operators.joins import join_lookup
from tillroll.session import shuffle_partitions
from tillroll.storage.workspace import checkpoint

SEED = 42

_VARIANTS_AT_ONCE = 2_000_000
_BUCKETS_FED_BY_A_TASK = 8
_BLOCKS = "bucket int, block binary"


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the unsigned 64-bit SimHash of UTF-8 text.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    of more than half of the shingles, counting duplicates. Text shorter than ``shingle_words``
    words is treated as a single shingle, and text with no words has a fingerprint of zero.
    """
    words, bit_counts, num_shingles = [], np.zeros(64, np.int64), 0
    for chunk in split_long_text(text):
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk.lower().split()
        shifted = (islice(words, offset, None) for offset in range(shingle_words))
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8")
        # A chunk has too few words to overflow a uint16 count.
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hashes)
    if words and not num_shingles:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles).tobytes())


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``kept`` for every row.

    Fingerprints that differ in at most ``max_distance`` bits are linked. ``component_id`` is the
    smallest id in the connected component, or null if all its ids are null. Exactly one row per
    component is marked ``kept``, even among duplicate rows. Null and empty texts have a fingerprint
    of zero and are linked like any other. Texts are never truncated, empty input gives no groups,
    and other columns are ignored.
    """
    return _flag_near_duplicates(docs, shingle_words, max_distance).drop(
        "row", "grouped"
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_groups` keeps, with all columns unchanged."""
    return frames.filter_kept_rows(
        docs, _flag_near_duplicates(docs, shingle_words, max_distance).where("grouped")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 3, max_tasks: int = 2**15
) -> DataFrame:
    """Return enough edges (``a``, ``b``) within ``max_distance`` to preserve connected components.

    ``fingerprints`` must be materialised and have a ``fingerprint`` column of distinct values.
    Variants are matched in fixed-size buckets, one per task. The number of shuffle partitions is
    capped at ``max_tasks`` or the session's setting, whichever is larger. Above that cap, each task
    splits its partition into buckets and lets Spark sort them on disk, so it still holds only one
    bucket in memory at a time.
    """
    ball = HammingBall(max_distance)
    min_buckets = fingerprints.count() * ball.mean_size // _VARIANTS_AT_ONCE + 1
    num_partitions = shuffle_partitions(fingerprints.sparkSession)
    num_map_tasks = max(
        num_partitions, min(min_buckets // _BUCKETS_FED_BY_A_TASK, max_tasks)
    )
    num_reduce_tasks = max(num_partitions, min(min_buckets, max_tasks))
    num_buckets = num_reduce_tasks * ceil(min_buckets / num_reduce_tasks)

    def decode_records(blocks: Iterable[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(blocks), ball.record)

    def emit_variants(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = max(_VARIANTS_AT_ONCE // ball.mean_size, 1)
        for batch in batches:
            centres = batch["fingerprint"].to_numpy().view(np.uint64)
            for start in range(0, len(centres), chunk_size):
                yield _pack_into_buckets(
                    ball.variants(centres[start : start + chunk_size]), num_reduce_tasks
                )

    def split_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield _pack_into_buckets(
                decode_records(batch["block"].to_pylist()), num_buckets
            )

    def find_collisions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["bucket"].to_numpy(), batch["block"])
        )
        for _, bucket in groupby(rows, itemgetter(0)):
            pairs = ball.collisions(
                decode_records(block.as_buffer() for _, block in bucket)
            )
            yield pa.record_batch(list(pairs.view(np.int64).T), ["a", "b"])

    centres = fingerprints.select("fingerprint").repartition(
        num_map_tasks, "fingerprint"
    )
    blocks = centres.mapInArrow(emit_variants, _BLOCKS).repartitionById(
        num_reduce_tasks, "bucket"
    )
    if num_buckets > num_reduce_tasks:
        blocks = blocks.mapInArrow(split_buckets, _BLOCKS).sortWithinPartitions(
            "bucket"
        )
    return blocks.mapInArrow(find_collisions, "a long, b long").distinct()


class HammingBall:
    """Generates bit-flip variants such that fingerprints within ``radius`` bits share a variant.

    *Inner* variants are all those within half the radius, rounded down. An odd radius leaves one
    more bit to cover. When an odd number of bits differ, one fingerprint has more than half of them
    set, so it is enough to add the *outer* variants that clear that many set bits.
    """

    def __init__(self, radius: int):
        if not 0 <= radius <= 6:
            raise ValueError("Balls for a distance beyond 6 bits are too large to emit")
        half_radius = radius // 2
        bit_flips = (
            bits
            for n in range(radius - half_radius + 1)
            for bits in combinations(range(64), n)
        )
        self.radius = radius
        self.masks = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
        )
        self.inner = sum(comb(64, n) for n in range(half_radius + 1))
        self.mean_size = self.inner + (
            (len(self.masks) - self.inner) >> (half_radius + 1)
        )
        # The original fingerprint can be recovered from a variant and its mask index.
        self.record = np.dtype([("variant", "<u8"), ("mask", "<u2")])

    def variants(self, centres: np.ndarray) -> np.ndarray:
        """Return the (variant, mask index) records for the given fingerprints."""
        outer_masks = self.masks[self.inner :]
        should_emit = np.ones((len(centres), len(self.masks)), bool)
        for row, centre in zip(should_emit, centres):
            row[self.inner :] = centre & outer_masks == outer_masks
        centre, mask_indices = np.nonzero(should_emit)
        records = np.empty(len(mask_indices), self.record)
        records["variant"], records["mask"] = (
            centres[centre] ^ self.masks[mask_indices],
            mask_indices,
        )
        return records

    def collisions(self, records: np.ndarray) -> np.ndarray:
        """Return distinct, verified fingerprint pairs from records that share a variant.

        Any fingerprint that emits a variant is within the radius of every fingerprint that has it
        as an inner variant. Linking each to a representative, the fingerprint nearest the variant,
        therefore connects them all without enumerating every pair.
        """
        inner = records[records["mask"] < self.inner]
        inner = inner[np.argsort(inner["mask"], kind="stable")]
        representatives = inner[~pd.Index(inner["variant"]).duplicated()]
        rep_indices = pd.Index(representatives["variant"].copy()).get_indexer(
            records["variant"].copy()
        )
        matched = np.flatnonzero(rep_indices >= 0)
        matched = matched[
            records["mask"][matched] != representatives["mask"][rep_indices[matched]]
        ]
        a = self._centres(records[matched])
        b = self._centres(representatives[rep_indices[matched]])
        pairs = np.sort(
            np.column_stack([a, b])[np.bitwise_count(a ^ b) <= self.radius], axis=1
        )
        return np.unique(pairs, axis=0)

    def _centres(self, records: np.ndarray) -> np.ndarray:
        return records["variant"] ^ self.masks[records["mask"]]


def _pack_into_buckets(records: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Hash-partition records by variant, packing each bucket into one row to cut row overhead."""
    bucket_ids = (mix_hash64(records["variant"]) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    boundaries = np.flatnonzero(bucket_ids[1:] != bucket_ids[:-1]) + 1
    blocks = [block.tobytes() for block in np.split(records.take(order), boundaries)]
    return pa.record_batch(
        {
            "bucket": bucket_ids[np.append(0, boundaries)].astype(np.int32),
            "block": blocks,
        }
    )


def _flag_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    def compute_fingerprints(texts: pa.Array) -> list:
        unsigned = [fingerprint(text, shingle_words) for text in to_utf8_bytes(texts)]
        return [np.array(unsigned, np.uint64).view(np.int64)]

    fingerprint_col = frames.apply_text_udf(compute_fingerprints, "fingerprint long")[
        "fingerprint"
    ]
    fingerprinted = docs.select(
        frames.row_key().alias("row"), fingerprint_col.alias("fingerprint")
    )
    # Generated ids distinguish duplicate rows. Checkpoint before using them so they stay stable.
    rows = checkpoint(fingerprinted.withColumn("serial", monotonically_increasing_id()))
    sort_key = struct(isnull("row.doc_id").alias("no_id"), "row.doc_id", "serial")
    distinct_fingerprints = checkpoint(
        rows.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("copies")
        )
    )

    components = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    members = distinct_fingerprints.join(components, "fingerprint", "left")
    members = members.where("component is not null or copies > 1")
    members = checkpoint(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("head"))
    representative_lookup = join_lookup(
        members.select("fingerprint", "component"), representatives, ["component"]
    )

    representative = coalesce("head", sort_key)
    return join_lookup(
        rows, representative_lookup.drop("component"), ["fingerprint"], "left"
    ).select(
        "row",
        "row.doc_id",
        "fingerprint",
        representative["doc_id"].alias("component_id"),
        (representative["serial"] == col("serial")).alias("kept"),
        isnotnull("head").alias("grouped"),
    )
