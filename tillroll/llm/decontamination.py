"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Questions, answers and documents are all normalised to word sequences in the same way. The automaton
indexes every word n-gram of every benchmark item and scans each document in a single pass. Matches
are word positions, which are mapped back to offsets in the original text.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    struct,
    transform,
)

from tillroll.functions.columns import quoted_col, unique_column_name
from tillroll.llm import frames
from tillroll.llm.words import iter_text_batches, split, to_utf8_bytes
from tillroll.storage.workspace import checkpoint

WORD_PATTERN = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")

# WORD_PATTERN applied to UTF-8 bytes: lowercase A-Z and map non-word bytes to spaces.
_NORMALISATION_TABLE = bytes(
    byte if WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
# Removing these from UTF-8 text leaves one byte per code point.
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_OVERLAPS_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_SCHEMA}"
)

BenchmarkItem = tuple[str, list[bytes]]


class OverlapScanner:
    """Aho-Corasick matcher for the word n-grams of a batch of benchmark items.

    Each vocabulary word is encoded as two symbols, and all out-of-vocabulary words share one extra
    pair. This makes the automaton about a third the size of a character-level one, and word
    positions easy to compute.
    """

    def __init__(self, items: Sequence[BenchmarkItem], window: int):
        vocabulary = list(dict.fromkeys(word for _, words in items for word in words))
        self._vocabulary = pa.array(vocabulary, pa.string())
        self._base = math.isqrt(len(vocabulary)) + 1
        encoded = self._spell(
            pa.array([word for _, words in items for word in words], pa.string())
        )
        item_ids_by_pattern = defaultdict(set)
        item_offset = 0
        for item_id, words in items:
            ngram_size = min(window, len(words))
            for start in range(item_offset, item_offset + len(words) - ngram_size + 1):
                item_ids_by_pattern[encoded[2 * start : 2 * (start + ngram_size)]].add(
                    item_id
                )
            item_offset += len(words)

        self._owners = list(map(tuple, item_ids_by_pattern.values()))
        self._sizes = np.array([len(pattern) // 2 for pattern in item_ids_by_pattern])
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(item_ids_by_pattern):
            self._automaton.add_word(pattern, pattern_id)
        self._automaton.make_automaton()

    def scan(self, texts: pa.Array, prior_overlaps: pa.Array | None = None) -> list:
        """Return the overlaps for each text, merged with ``prior_overlaps`` from earlier scans."""
        encoded = ""
        word_counts = np.zeros(len(texts), np.int64)
        for text_indices, segments in iter_text_batches(texts):
            normalised = [
                segment.translate(_NORMALISATION_TABLE)
                for segment in to_utf8_bytes(segments)
            ]
            segment_indices, words = split(pa.array(normalised, pa.string()))
            encoded += self._spell(words)
            word_counts += np.bincount(
                text_indices[segment_indices], minlength=len(texts)
            )
        prior_rows = (
            [None] * len(texts)
            if prior_overlaps is None
            else prior_overlaps.to_pylist()
        )
        overlaps = []
        for text, end, word_count, prior in zip(
            texts, np.cumsum(word_counts), word_counts, prior_rows
        ):
            encoded_text = encoded[2 * (end - word_count) : 2 * end]
            matches = list(self._automaton.iter(encoded_text)) if self._owners else []
            has_overlap = matches or prior
            overlaps.append(
                self._locate(text, matches, prior) if has_overlap else (0, [], [])
            )
        return [word_counts, *map(list, zip(*overlaps))]

    def _spell(self, words: pa.Array) -> str:
        word_ids = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy() + 1
        high, low = np.divmod(word_ids, self._base)
        symbols = np.column_stack([1 + high, 1 + self._base + low])
        return symbols.astype("<u2").tobytes().decode("utf-16-le")

    def _locate(
        self, text: pa.Scalar, matches: list[tuple], prior: dict | None
    ) -> tuple:
        """Return the matched word count, the item ids and the matched spans as ``text`` offsets."""
        starts, ends = _word_offsets(text.as_buffer().to_pybytes())
        last_symbol_indices, pattern_ids = np.array(matches, np.int64).reshape(-1, 2).T
        stops = last_symbol_indices // 2 + 1
        start_counts = np.bincount(
            stops - self._sizes[pattern_ids], minlength=len(starts) + 1
        )
        is_matched = (
            np.cumsum(start_counts - np.bincount(stops, minlength=len(starts) + 1)) > 0
        )
        item_ids = {
            item_id
            for pattern_id in set(pattern_ids.tolist())
            for item_id in self._owners[pattern_id]
        }
        if prior:
            item_ids.update(prior["item_ids"])
            for span in prior["spans"]:
                is_matched[
                    slice(*np.searchsorted(starts, [span["start"], span["end"]]))
                ] = True
        runs = np.flatnonzero(np.diff(is_matched, prepend=False)).reshape(-1, 2)
        return (
            is_matched.sum(),
            sorted(item_ids),
            [(starts[first], ends[stop - 1]) for first, stop in runs],
        )


def find_overlaps(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Add the benchmark overlap columns ``n_words``, ``n_hit``, ``item_ids`` and ``spans``.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. It counts
    as a hit if it is part of a matched n-gram: ``window`` consecutive words of an item, or all of a
    shorter item. ``item_ids`` lists the matched items as sorted strings. ``spans`` are the runs of
    matched words, as end-exclusive code point offsets into the original text.

    Null texts and items have no words. Items that share an id count as one, and a null id becomes
    the empty string. Texts are never truncated, duplicate rows are scanned independently, empty
    input gives empty output, and existing columns with an output column's name are overwritten.
    See :func:`scan` for ``options``.
    """
    scanned_df, overlaps_col = scan(docs, benchmark, **options)
    return frames.with_struct_fields(scanned_df, col(overlaps_col)).drop(overlaps_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the documents, unchanged, for which :func:`find_overlaps` finds no match."""
    scanned_df, overlaps_col = scan(docs, benchmark, **options)
    return scanned_df.filter(col(overlaps_col)["n_hit"] == 0).drop(overlaps_col)


def mask_overlaps(
    docs: DataFrame, benchmark: DataFrame, marker: str = "", **options
) -> DataFrame:
    """Return all documents, replacing each span from :func:`find_overlaps` with ``marker``."""
    scanned_df, overlaps_col = scan(docs, benchmark, **options)
    spans = transform(
        col(overlaps_col)["spans"], lambda span: span.withField("by", lit(marker))
    )
    return frames.replace_spans(scanned_df, spans).drop(overlaps_col)


def scan(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    automaton_words: int = 200_000,
) -> tuple[DataFrame, str]:
    """Return the documents with a struct column of benchmark overlaps, and that column's name.

    ``benchmark`` has an ``item_id`` and the text columns ``fields``, such as a question and an
    answer. Each automaton indexes at most ``automaton_words`` words, using about 1.5 kB of task
    memory per word. A larger benchmark is processed in batches of that size, which gives the same
    results but costs one pass over the corpus per batch.
    """
    spark = docs.sparkSession
    overlaps_col = unique_column_name("_findings", docs)
    batches = _batch_items(
        _iter_benchmark_items(benchmark, fields), max(automaton_words, window), window
    )
    batch, prior_df = next(batches), None
    for next_batch in batches:
        overlaps_df = docs.select(frames.text_digest(), _findings(spark, batch, window))
        overlaps_df = checkpoint(overlaps_df.toDF("digest", "found")).filter(
            "found.n_hit > 0"
        )
        batch = next_batch
        prior_df = overlaps_df if prior_df is None else prior_df.union(overlaps_df)
    if prior_df is None:
        return (
            docs.withColumn(overlaps_col, _findings(spark, batch, window)),
            overlaps_col,
        )

    agg_exprs = (
        flatten(collect_set(f"found.{field}")).alias(field)
        for field in ("item_ids", "spans")
    )
    merged_df = prior_df.groupBy("digest").agg(struct(*agg_exprs).alias("found"))
    joined_df = frames.join_by_digest(docs, merged_df, overlaps_col)
    return (
        joined_df.withColumn(
            overlaps_col, _findings(spark, batch, window, col(overlaps_col))
        ),
        overlaps_col,
    )


def _word_offsets(text: bytes) -> np.ndarray:
    """Return the start and end offsets of every word in UTF-8 text, in code points."""
    in_word = np.frombuffer(
        text.translate(_NORMALISATION_TABLE, _CONTINUATION_BYTES), np.uint8
    ) != ord(" ")
    return (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )


def _findings(
    spark: SparkSession,
    items: list[BenchmarkItem],
    window: int,
    *prior_overlaps: Column,
) -> Column:
    broadcast_items = spark.sparkContext.broadcast(items)
    get_scanner = frames.cache_per_worker(
        spark, lambda: OverlapScanner(broadcast_items.value, window)
    )
    return frames.apply_text_udf(
        lambda *inputs: get_scanner().scan(*inputs), _OVERLAPS_SCHEMA, *prior_overlaps
    )


def _iter_benchmark_items(
    benchmark: DataFrame, fields: Sequence[str]
) -> Iterator[BenchmarkItem]:
    id_col = coalesce(col("item_id").cast("string"), lit(""))
    text_col = explode(array(*(quoted_col(name).cast("string") for name in fields)))
    items_df = benchmark.select(id_col, text_col).toDF("id", "text").dropna()
    for item_id, text in items_df.toLocalIterator():
        if words := text.encode().translate(_NORMALISATION_TABLE).split():
            yield item_id, words


def _batch_items(
    items: Iterable[BenchmarkItem], max_words: int, window: int
) -> Iterator[list[BenchmarkItem]]:
    """Yield one or more batches of up to ``max_words`` words, splitting long items with overlap."""
    batch, word_count = [], 0
    for item_id, words in items:
        for start in range(0, max(len(words) - window, 0) + 1, max_words - window + 1):
            chunk = words[start : start + max_words]
            if word_count + len(chunk) > max_words:
                yield batch
                batch, word_count = [], 0
            batch.append((item_id, chunk))
            word_count += len(chunk)
    yield batch
