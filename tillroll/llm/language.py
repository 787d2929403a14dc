"""Language identification by word frequencies, backing off to character n-grams.

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word is scored by the mean log frequency of its longest n-grams found in the
model. The predicted language is the one with the highest total score (Jauhiainen et al., "HeLI, a
word-based backoff method for language identification", 2016).
"""

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log

from tillroll.llm import frames
from tillroll.llm.words import (
    SubwordHasher,
    chunks,
    distinct,
    split_letter_words,
    iter_text_batches,
    release_memory,
)
from tillroll.operators.joins import join_lookup
from tillroll.storage.workspace import checkpoint

UNDETERMINED = "und"

_WHOLE_WORD_KEY = 0
_MAX_BUFFERED_WORDS = 1_000_000
# A feature unseen in a language is treated as this many times rarer than the minimum frequency.
_UNSEEN_PENALTY = 10


class FrequencyTable:
    """Per-language gains for words, or for n-grams of one length, indexed by feature hash."""

    def __init__(self, entries: pa.Table, num_languages: int):
        entries = entries.sort_by([("key", "ascending"), ("language", "ascending")])
        keys, starts = np.unique(entries["key"].to_numpy(), return_index=True)
        names = ["language", "gain"]
        pairs = pa.StructArray.from_arrays(
            [entries[name].combine_chunks() for name in names], names
        )
        self._keys = pd.Index(keys)
        self._entries = pa.ListArray.from_arrays(np.append(starts, len(entries)), pairs)
        self._languages = num_languages

    def mean_gains(
        self, word_indices: np.ndarray, hashes: np.ndarray, num_words: int
    ) -> np.ndarray:
        """Return the mean gain of matched hashes per word and language, or zeros if none match."""
        key_indices = self._keys.get_indexer(hashes.view(np.int64))
        word_indices = word_indices[key_indices >= 0]
        entries = self._entries.take(key_indices[key_indices >= 0])
        language_indices, gains = (
            values.to_numpy() for values in entries.flatten().flatten()
        )
        flat_indices = (
            word_indices[pc.list_parent_indices(entries).to_numpy()] * self._languages
            + language_indices
        )
        sums = np.bincount(flat_indices, gains, num_words * self._languages).reshape(
            num_words, self._languages
        )
        return (
            sums
            / np.maximum(np.bincount(word_indices, minlength=num_words), 1)[:, None]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: languages in alphabetical order and frequency tables by n-gram length.

    Tables store *gains*: log frequencies minus that of an unseen feature, so all are positive.
    """

    languages: list[str]
    tables: list[FrequencyTable]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and confidence score for each text."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        totals = np.zeros((len(self.languages), len(texts)))
        word_counts = np.zeros(len(texts))
        for text_indices, words in _words(texts):
            vocabulary, word_indices = distinct(words)
            gains = self._word_gains(vocabulary).T
            totals += np.stack(
                [
                    np.bincount(text_indices, gain[word_indices], len(texts))
                    for gain in gains
                ]
            )
            word_counts += np.bincount(text_indices, minlength=len(texts))
        # Words aren't statistically independent, so logits grow with the square root of word count.
        logits = totals / np.sqrt(np.maximum(word_counts, 1))
        confidence = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
        predictions = np.array(self.languages, object)[totals.argmax(axis=0)]
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return np.where(has_letters, predictions, UNDETERMINED), confidence * (
            has_letters & totals.any(axis=0)
        )

    def _word_gains(self, vocabulary: pa.Array) -> np.ndarray:
        gains = np.zeros((len(vocabulary), len(self.languages)))
        unseen = np.arange(len(vocabulary))
        for length in (_WHOLE_WORD_KEY, *range(len(self.tables) - 1, 0, -1)):
            features = _extract_features(SubwordHasher(vocabulary.take(unseen)), length)
            gains[unseen] = table_gains = self.tables[length].mean_gains(
                *features, len(unseen)
            )
            unseen = unseen[~table_gains.any(axis=1)]
        return gains


def train(
    docs: DataFrame,
    *,
    longest_ngram: int = 4,
    min_frequency: float = 1e-5,
    max_entries: int = 10_000_000,
) -> LanguageModel:
    """Train a model on the word and n-gram counts of all documents with a non-null ``lang``.

    Each language keeps the features with a relative frequency of at least ``min_frequency`` among
    its words, or among its n-grams of the same length. This caps it at ``1 / min_frequency`` entries
    per table regardless of corpus size; rarer words use the n-gram backoff. Raises ``ValueError`` if
    the model would exceed ``max_entries`` across all languages. Duplicate rows are each counted.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for word_counts in _count_words(batches):
            yield from _count_features(word_counts, longest_ngram)
            release_memory()

    labelled_df = docs.select(col("lang").cast("string"), frames.text()).toDF(
        "lang", "text"
    )
    partial_counts_df = labelled_df.dropna().mapInArrow(
        count_partition, "lang string, length int, key long, n long"
    )
    counts_df = checkpoint(
        partial_counts_df.groupBy("lang", "length", "key").agg(F.sum("n").alias("n"))
    )
    totals_df = counts_df.groupBy("lang", "length").agg(F.sum("n").alias("total"))
    frequency_ratio = col("n") / col("total") / min_frequency
    features_df = join_lookup(counts_df, totals_df, ["lang", "length"]).where(
        frequency_ratio >= 1
    )
    gain = log(frequency_ratio * _UNSEEN_PENALTY).cast("float").alias("gain")
    features_df = checkpoint(features_df.select("lang", "length", "key", gain))
    if features_df.count() > max_entries:
        raise ValueError(
            f"The model has over {max_entries} entries; raise min_frequency"
        )

    entries = features_df.toArrow()
    languages = entries["lang"].unique().sort()
    entries = entries.append_column("language", pc.index_in(entries["lang"], languages))
    by_length = (
        entries.filter(pc.field("length") == n) for n in range(longest_ngram + 1)
    )
    return LanguageModel(
        languages.to_pylist(),
        [FrequencyTable(table, len(languages)) for table in by_length],
    )


def detect_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its confidence ``score``, from 0 to 1.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties are broken alphabetically, and a text with no features in the model scores
    0. Texts are never truncated, duplicate rows are classified independently, empty input gives
    empty output, and existing columns with an output column's name are overwritten.
    """
    return frames.with_struct_fields(
        docs, frames.apply_text_udf(model.predict, "lang_pred string, score double")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the documents, unchanged, classified as one of ``languages`` with at least ``min_score``.

    ``languages`` defaults to all of the model's languages. A model with no languages cannot classify
    anything, so in that case only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(frames.text().rlike(r"\p{L}"))
    prediction = frames.apply_text_udf(model.predict, "lang_pred string, score double")
    allowed_languages = model.languages if languages is None else list(languages)
    return docs.where(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _words(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield (source text indices, words) in batches of bounded size."""
    for chunk in chunks(texts):
        for text_indices, segments in iter_text_batches(texts[chunk]):
            segment_indices, words = split_letter_words(segments)
            yield (chunk.start + text_indices)[segment_indices], words


def _extract_features(
    hasher: SubwordHasher, length: int
) -> tuple[np.ndarray, np.ndarray]:
    if length != _WHOLE_WORD_KEY:
        return hasher.ngrams(length)
    hashes = hasher.whole()
    return np.arange(len(hashes)), hashes


def _sum_by(table: pa.Table, *keys: str) -> pa.Table:
    sums = table.group_by(list(keys), use_threads=False).aggregate([("n", "sum")])
    return sums.rename_columns({"n_sum": "n"})


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield a task's partial counts by language and word, flushing whenever the buffer is full."""
    buffer = []
    for batch in batches:
        for text_indices, words in _words(batch["text"]):
            columns = [
                batch["lang"].take(text_indices),
                words,
                np.ones_like(text_indices),
            ]
            buffer.append(
                _sum_by(pa.table(columns, ["lang", "word", "n"]), "lang", "word")
            )
            if sum(map(len, buffer)) > _MAX_BUFFERED_WORDS:
                yield _sum_by(pa.concat_tables(buffer), "lang", "word")
                buffer = []
    if buffer:
        yield _sum_by(pa.concat_tables(buffer), "lang", "word")


def _count_features(
    word_counts: pa.Table, longest_ngram: int
) -> Iterator[pa.RecordBatch]:
    """Yield counts of hashed words and n-grams, processing each distinct word once per language."""
    for language in word_counts["lang"].unique():
        language_words = word_counts.filter(pc.equal(word_counts["lang"], language))
        hasher = SubwordHasher(language_words["word"].combine_chunks())
        counts = language_words["n"].to_numpy()
        for length in range(longest_ngram + 1):
            word_indices, hashes = _extract_features(hasher, length)
            sums = _sum_by(
                pa.table({"key": hashes.view(np.int64), "n": counts[word_indices]}),
                "key",
            )
            sums = sums.add_column(
                0, "length", pa.repeat(pa.scalar(length, pa.int32()), len(sums))
            )
            yield from sums.add_column(
                0, "lang", pa.repeat(language, len(sums))
            ).to_batches()
