"""Detect personal data (PII) by bootstrapping context patterns from rule-based matches.

Emails, IP addresses, card numbers and phone numbers matched by the recognizers are the *seeds*.
Seeds and all other identifier-like tokens are *instances*, and their surrounding words are
*patterns*. In the bipartite graph between them, a pattern is trusted if nearly all of its instances
are, and an instance is trusted if it occurs with a trusted pattern. Each round propagates trust one
step further, finding identifiers that no rule matches (Agichtein and Gravano, "Snowball", 2000).
"""

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    format_string,
    lit,
    struct,
    transform,
    upper,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.functions.columns import unique_column_name
from tillroll.llm import frames
from tillroll.llm.recognizers import KINDS, find_pii_spans
from tillroll.llm.words import chunks
from tillroll.operators.joins import Lookup
from tillroll.storage.workspace import checkpoint

DISCOVERED_KIND = "identifier"

# Matches a word with internal punctuation, or digit groups. The lookahead skips plain words.
_TOKEN_PATTERN = re.compile(
    r"(?<![\w@])(?![^\W\d_]++(?![-./@]?\w))@?\w++(?:(?:[-./@]|(?<=\d) (?=\d))\w++)*+"
)
_CANDIDATE_CHAR_PATTERN = "[0-9@_]"
_MIN_IDENTIFIER_LENGTH = 6
_CONTEXT_CHARACTERS = 60
_MENTION_CHUNK_BYTES = 2**20
# Matches a word and its trailing punctuation, e.g. 'mail: <'.
_CONTEXT_WORD_PATTERN = re.compile(r"\w+\W*")
# Trust is multiplied by this factor at each step away from a seed to limit semantic drift.
_DECAY = 0.9

_MENTIONS_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "start": pa.int64(),
        "end": pa.int64(),
        "seed": pa.bool_(),
        "instance": pa.binary(),
        "patterns": pa.list_(pa.string()),
    }
)


def find(docs: DataFrame, **options) -> DataFrame:
    """Add ``spans``, an array of PII (``kind``, ``start``, ``end``) sorted by start and kind.

    Offsets are in code points, end exclusive. All spans from :func:`find_pii_spans` are included;
    spans discovered by bootstrapping have the kind ``identifier`` and never overlap another span.
    Null or empty texts have no spans. Duplicate texts get identical spans and do not increase a
    pattern's support. Texts are never truncated, empty input gives empty output, and an existing
    ``spans`` column is replaced. See :func:`bootstrap_patterns` for ``options``.
    """
    temp_col = unique_column_name("_added", docs)
    joined = frames.join_by_digest(docs, _discover_spans(docs, **options), temp_col)
    return joined.withColumn("spans", _build_spans_column(col(temp_col))).drop(temp_col)


def redact(docs: DataFrame, **options) -> DataFrame:
    """Replace each span from :func:`find` with a placeholder like ``[EMAIL]``, keeping all rows."""

    def with_placeholder(span: Column) -> Column:
        return span.withField("by", format_string("[%s]", upper(span["kind"])))

    temp_col = unique_column_name("_added", docs)
    joined = frames.join_by_digest(docs, _discover_spans(docs, **options), temp_col)
    return frames.replace_spans(
        joined, transform(_build_spans_column(col(temp_col)), with_placeholder)
    ).drop(temp_col)


def extract_mentions(docs: DataFrame) -> DataFrame:
    """Return the location, hash and context ``patterns`` of each seed or candidate identifier."""
    texts = docs.select(frames.text_digest(), frames.text()).toDF("digest", "text")
    return checkpoint(
        texts.mapInArrow(_iter_mention_batches, from_arrow_schema(_MENTIONS_SCHEMA))
    )


def bootstrap_patterns(
    mentions: DataFrame,
    *,
    rounds: int = 3,
    min_support: int = 3,
    min_confidence: float = 0.75,
) -> tuple[DataFrame, Lookup]:
    """Return trusted patterns with their ``confidence`` and discovered instances with ``trust``.

    A pattern's confidence is the mean trust of its distinct instances, smoothed by adding one
    untrusted instance. A trusted pattern needs at least ``min_confidence`` and ``min_support``
    trusted instances. Runs at least one round and stops early when a round adds no instances.
    """
    edges = mentions.select("instance", "seed", explode("patterns").alias("pattern"))
    edges = checkpoint(
        edges.groupBy("pattern", "instance").agg(F.max("seed").alias("seed"))
    )
    candidate_edges = edges.where("not seed").drop("seed")
    trust = when(col("seed"), 1.0).otherwise(col("trust"))
    scored_edges = edges.withColumn("trust", lit(None).cast("double"))
    previous_count = 0
    for _ in range(max(rounds, 1)):
        pattern_stats = scored_edges.groupBy("pattern").agg(
            (F.sum(trust.cast("decimal(7, 6)")) / (count("*") + 1)).alias("confidence"),
            count(trust).alias("support"),
        )
        is_trusted = (col("confidence") >= min_confidence) & (
            col("support") >= min_support
        )
        patterns = Lookup(pattern_stats.where(is_trusted), ["pattern"])
        by_instance = patterns.join(candidate_edges).groupBy("instance")
        discovered = Lookup(
            by_instance.agg((_DECAY * F.max("confidence")).alias("trust")), ["instance"]
        )
        if discovered.row_count == previous_count:
            break
        scored_edges = discovered.join(edges, "left")
        previous_count = discovered.row_count
    return patterns.rows, discovered


def extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a span's context patterns: the previous word, the previous two, and one on each side.

    Case and digits are normalised, and patterns never cross a line break.
    """

    def tokenize(context: str) -> list[str]:
        return _CONTEXT_WORD_PATTERN.findall(
            re.sub(r"\d+", "0", re.sub(r"\s+", " ", context.lower()))
        )

    before = tokenize(
        text[max(start - _CONTEXT_CHARACTERS, 0) : start].rpartition("\n")[2]
    )
    after = tokenize(text[end : end + _CONTEXT_CHARACTERS].partition("\n")[0])
    patterns = ["".join(before[-size:]) + "_" for size in (1, 2) if len(before) >= size]
    return (
        patterns + [f"{patterns[0]} {after[0].strip()}"]
        if before and after
        else patterns
    )


def _iter_candidate_spans(text: str) -> Iterator[tuple[int, int, bool]]:
    """Yield (start, end, is_seed) for seeds and for candidate identifiers that overlap no seed."""
    seed_mask = bytearray(len(text))
    for _, start, end in find_pii_spans(text):
        seed_mask[start:end] = b"\1" * (end - start)
        yield start, end, True
    for token in _TOKEN_PATTERN.finditer(text):
        is_candidate = len(token[0]) >= _MIN_IDENTIFIER_LENGTH and re.search(
            _CANDIDATE_CHAR_PATTERN, token[0]
        )
        if is_candidate and seed_mask.find(1, *token.span()) < 0:
            yield *token.span(), False


def _iter_mention_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        candidates = batch.filter(
            pc.match_substring_regex(batch["text"], _CANDIDATE_CHAR_PATTERN)
        )
        for chunk in chunks(candidates["text"], _MENTION_CHUNK_BYTES):
            text_by_digest = dict(zip(*candidates[chunk].to_pydict().values()))
            rows = [
                (
                    digest,
                    *span,
                    is_seed,
                    _hash(text[slice(*span)]),
                    extract_context_patterns(text, *span),
                )
                for digest, text in text_by_digest.items()
                for *span, is_seed in _iter_candidate_spans(text)
            ]
            if rows:
                yield pa.record_batch(
                    [list(values) for values in zip(*rows)], schema=_MENTIONS_SCHEMA
                )


def _hash(instance: str) -> bytes:
    return xxhash.xxh3_128_digest(instance.lower().encode())


def _discover_spans(docs: DataFrame, **options) -> DataFrame:
    """Return the spans of all instances discovered by bootstrapping, grouped by text digest."""
    mentions = extract_mentions(docs)
    _, discovered = bootstrap_patterns(mentions, **options)
    matched_mentions = discovered.join(mentions.where("not seed"), "left_semi")
    span = struct(lit(DISCOVERED_KIND).alias("kind"), "start", "end")
    return matched_mentions.groupBy("digest").agg(collect_set(span).alias("found"))


def _build_spans_column(discovered: Column) -> Column:
    kind_order = {kind: index for index, kind in enumerate((*KINDS, DISCOVERED_KIND))}

    def merge_spans(
        text: str, has_candidate_chars: bool, discovered_spans: list[dict] | None
    ) -> list[tuple]:
        spans = find_pii_spans(text) if has_candidate_chars else []
        spans += (tuple(span.values()) for span in discovered_spans or ())
        return sorted(spans, key=lambda span: (span[1], kind_order[span[0]]))

    def list_spans(texts: pa.Array, discovered_spans: pa.Array) -> list:
        has_candidate_chars = pc.match_substring_regex(texts, _CANDIDATE_CHAR_PATTERN)
        return [
            list(
                map(
                    merge_spans,
                    texts.to_pylist(),
                    has_candidate_chars.to_pylist(),
                    discovered_spans.to_pylist(),
                )
            )
        ]

    schema = "spans array<struct<kind: string, start: long, end: long>>"
    return frames.apply_text_udf(list_spans, schema, discovered)["spans"]
