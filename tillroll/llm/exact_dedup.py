"""Exact deduplication by a tree merge of sorted runs of digests.

Each partition sorts its digests into runs with one entry per distinct text. The runs are then
exchanged between the nodes of a merge network in binomial rounds: in round *r*, nodes whose ids
differ only in digit *r* exchange runs, and each receives the digests whose digit *r* matches its
own. Every digest is therefore reduced along a binomial tree, but each digest range has a different
root, which keeps the load balanced across nodes. Duplicate entries are combined at every level, so
a text with a billion copies reaches its root as only a few entries.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    translate,
    when,
)

from tillroll.errors import TillrollError
from tillroll.llm import frames
from tillroll.llm.words import to_utf8_bytes
from tillroll.operators.joins import Lookup
from tillroll.session import shuffle_partitions
from tillroll.storage.workspace import checkpoint

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Fields are big-endian and in sort key order, so a bytewise sort puts each text's row to keep first.
_ENTRY_DTYPE = np.dtype(
    [
        ("digest", "S32"),
        ("witness", "S16"),
        ("shortness", ">u8"),
        ("id_is_null", "u1"),
        ("id", ">u8"),
        ("serial", ">i8"),
        ("copies", ">i8"),
    ]
)
_SIGN_BIT = np.uint64(2**63)
_RUNS_SCHEMA = "node long, run binary"
_GROUPS_SCHEMA = (
    "digest binary, witness binary, keep_id long, keep_serial long, group_size long"
)


class DigestCollisionError(TillrollError):
    """Raised when different texts have the same digest, length and checksum."""


def sha256(data: bytes) -> bytes:
    """Return the SHA-256 digest of ``data``. This is the default digest function."""
    return hashlib.sha256(data).digest()


def find_duplicate_groups(docs: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for every row.

    Texts are duplicates if they are identical after removing ASCII whitespace; null counts as
    empty. Each group keeps the text with the most code points, breaking ties by smallest id, nulls
    last. Exactly one row per group is marked ``kept``, even among identical rows. Other columns are
    ignored. Texts are never truncated, and empty input gives no groups. See
    :func:`flag_duplicates` for ``options``.
    """
    return flag_duplicates(docs, **options).select(
        "doc_id", "keep_id", "group_size", "kept", "digest"
    )


def drop_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that :func:`find_duplicate_groups` keeps, with all columns unchanged."""
    return frames.filter_kept_rows(
        docs, flag_duplicates(docs, **options).filter("group_size > 1")
    )


def flag_duplicates(
    docs: DataFrame,
    *,
    bits_per_round: int = 2,
    entries_per_node: int = 500_000,
    digest: Callable[[bytes], bytes] = sha256,
    compare_texts: bool = True,
) -> DataFrame:
    """Return the :func:`find_duplicate_groups` columns plus ``row``, a join key to the input.

    Each round is a ``2 ** bits_per_round``-way merge, and there are enough rounds for a node to hold
    about ``entries_per_node`` entries. ``digest`` must return 32 bytes. At every level, entries with
    the same digest are combined only if their ``witness`` also matches: a secondary fingerprint made
    of the text's length and an independent checksum. ``compare_texts`` also verifies all groups byte
    for byte, at the cost of another pass over the corpus.
    """

    def hash_texts(texts: pa.Array) -> tuple:
        normalised = [
            text.translate(None, WHITE_SPACE) for text in to_utf8_bytes(texts)
        ]
        fingerprints = [
            len(text).to_bytes(8) + xxhash.xxh3_64_digest(text) for text in normalised
        ]
        return list(map(digest, normalised)), fingerprints

    hashed_df = docs.select(
        frames.row_key().alias("row"),
        char_length(frames.text()).alias("characters"),
        frames.apply_text_udf(hash_texts, "digest binary, witness binary").alias(
            "text"
        ),
    )
    # Serial numbers distinguish identical rows. Checkpoint them before use so they stay stable.
    serial = monotonically_increasing_id().alias("serial")
    entries_df = checkpoint(
        hashed_df.select("row", "row.doc_id", "characters", "text.*", serial)
    )

    num_nodes = max(
        shuffle_partitions(docs.sparkSession),
        -(-entries_df.count() // entries_per_node),
        2,
    )
    network = MergeNetwork(num_nodes, bits_per_round)
    groups = Lookup(
        network.repeated_texts(entries_df.drop("row")), ["digest", "witness"]
    )
    is_unique = col("group_size").isNull()
    flagged_df = groups.join(entries_df, "left").select(
        "row",
        "doc_id",
        when(is_unique, col("doc_id")).otherwise(col("keep_id")).alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (is_unique | (col("serial") == col("keep_serial"))).alias("kept"),
        "digest",
    )
    if compare_texts and groups.row_count:
        _check_digest_collisions(docs, flagged_df, groups.row_count)
    return flagged_df


class MergeNetwork:
    """Merge network of at least ``min_nodes`` nodes, with one ``bits``-bit id digit per round."""

    def __init__(self, min_nodes: int, bits: int):
        self.bits = bits
        self.rounds = -(-(min_nodes - 1).bit_length() // bits)

    def repeated_texts(self, entries_df: DataFrame) -> DataFrame:
        """Return the row to keep and the group size for each duplicated text."""

        def make_merge_step(next_round: int) -> Callable[[pa.Table], pa.Table]:
            return lambda table: self.send(
                _merge_runs(table), table["node"][0].as_py(), next_round
            )

        runs_df = entries_df.mapInArrow(
            lambda batches: self._first_runs(batches), _RUNS_SCHEMA
        )
        for next_round in range(1, self.rounds):
            runs_df = runs_df.groupBy("node").applyInArrow(
                make_merge_step(next_round), _RUNS_SCHEMA
            )
        return runs_df.groupBy("node").applyInArrow(
            lambda table: _build_groups_table(_merge_runs(table)), _GROUPS_SCHEMA
        )

    def send(self, run: np.ndarray, node: int, round_number: int) -> pa.Table:
        """Partition a node's sorted run by target node for the given round."""
        digit_mask = (1 << self.bits) - 1
        prefixes = run["digest"].astype("S8").view(">u8")
        digits = (
            prefixes >> np.uint64(64 - self.bits * (round_number + 1))
        ) & np.uint64(digit_mask)
        unique_digits, starts = np.unique(digits, return_index=True)
        shift = self.bits * round_number
        target_nodes = (node & ~(digit_mask << shift)) | (
            unique_digits.astype(np.int64) << shift
        )
        segments = [segment.tobytes() for segment in np.split(run, starts[1:])]
        return pa.table({"node": target_nodes, "run": segments})

    def _first_runs(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            batch_hash = xxhash.xxh3_64_intdigest(str(batch["serial"][0]))
            node = batch_hash % (1 << self.bits * self.rounds)
            yield from self.send(
                _deduplicate_entries(_entries(batch)), node, 0
            ).to_batches()


def _entries(batch: pa.RecordBatch) -> np.ndarray:
    entries = np.empty(len(batch), _ENTRY_DTYPE)
    entries["digest"], entries["witness"] = (
        batch["digest"].to_pylist(),
        batch["witness"].to_pylist(),
    )
    entries["shortness"] = ~batch["characters"].to_numpy().astype(np.uint64)
    entries["id_is_null"] = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
    entries["id"] = batch["doc_id"].fill_null(0).to_numpy().view(np.uint64) ^ _SIGN_BIT
    entries["serial"], entries["copies"] = batch["serial"].to_numpy(), 1
    return entries


def _merge_runs(runs: pa.Table) -> np.ndarray:
    return _deduplicate_entries(
        np.frombuffer(b"".join(runs["run"].to_pylist()), _ENTRY_DTYPE)
    )


def _deduplicate_entries(entries: np.ndarray) -> np.ndarray:
    """Return a sorted run of the top-ranked entry per text, summing ``copies`` over duplicates."""
    # NumPy's stable sort of byte strings finds the sorted runs in its input and merges them.
    merged = np.sort(entries.view(f"S{_ENTRY_DTYPE.itemsize}"), kind="stable").view(
        _ENTRY_DTYPE
    )
    digests = merged["digest"]
    fingerprints = merged["witness"]
    is_duplicate = (digests[1:] == digests[:-1]) & (
        fingerprints[1:] == fingerprints[:-1]
    )
    group_starts = np.flatnonzero(np.append(True, ~is_duplicate))
    run = merged[group_starts]
    run["copies"] = np.add.reduceat(merged["copies"], group_starts)
    return run


def _build_groups_table(run: np.ndarray) -> pa.Table:
    duplicates = run[run["copies"] > 1]
    ids = (duplicates["id"] ^ _SIGN_BIT).view(np.int64)
    return pa.table(
        {
            "digest": pa.array(duplicates["digest"].view("V32").tolist(), pa.binary()),
            "witness": pa.array(
                duplicates["witness"].view("V16").tolist(), pa.binary()
            ),
            "keep_id": pa.array(ids, mask=duplicates["id_is_null"] == 1),
            "keep_serial": duplicates["serial"].astype(np.int64),
            "group_size": duplicates["copies"].astype(np.int64),
        }
    )


def _check_digest_collisions(
    docs: DataFrame, flagged_df: DataFrame, num_groups: int
) -> None:
    """Raise :class:`DigestCollisionError` unless each group has exactly one distinct text."""
    keys_df = flagged_df.filter("group_size > 1").select("row").distinct()
    texts_df = docs.select(frames.row_key().alias("row"), frames.text().alias("text"))
    duplicates_df = Lookup(keys_df, ["row"]).join_sparse(texts_df, "left_semi")
    if (
        duplicates_df.select(translate("text", WHITE_SPACE.decode(), ""))
        .distinct()
        .count()
        != num_groups
    ):
        raise DigestCollisionError(
            "Different texts were taken for copies; use a stronger digest"
        )
