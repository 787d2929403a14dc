"""A text quality classifier based on averaged subword embeddings.

Words, word bigrams and character n-grams are hashed into a shared embedding table. A document is
represented by the mean of its embeddings, which a softmax layer maps to the probability of label 1
(Joulin et al., "Bag of tricks for efficient text classification", 2017). Case and punctuation are
preserved because they are strong signals of low-quality text.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, xxhash64

from tillroll.llm import frames
from tillroll.llm.words import SubwordHasher, distinct, mix_hash64, split

# Mean pooling cannot detect repetition, so bigrams that end a repeated trigram share this bucket.
_REPEAT_BUCKET = 0


class Tokens(NamedTuple):
    """Words and bigrams of a batch of texts. A word is represented by the mean of its subwords."""

    word_text: np.ndarray
    word_spelling: np.ndarray
    subword_spelling: np.ndarray
    subword_bucket: np.ndarray
    pair_text: np.ndarray
    pair_bucket: np.ndarray


@dataclass(frozen=True)
class Hashing:
    """Feature hasher that maps texts to rows of the embedding table."""

    buckets: int = 2**19
    ngram_lengths: tuple[int, ...] = (2, 3, 4)

    def tokens(self, texts: pa.Array) -> Tokens:
        """Hash all words, their character n-grams and all word bigrams."""
        text_ids, words = split(texts)
        vocabulary, word_ids = distinct(words)
        hasher = SubwordHasher(vocabulary)
        vocab_hashes = hasher.whole()
        subwords = [
            (np.arange(len(vocab_hashes)), vocab_hashes),
            *map(hasher.ngrams, self.ngram_lengths),
        ]
        subword_word_ids, subword_hashes = map(np.concatenate, zip(*subwords))

        word_hashes = vocab_hashes[word_ids]
        bigrams = mix_hash64(word_hashes[:-1]) + word_hashes[1:]
        trigrams = (
            mix_hash64(bigrams[:-1] + text_ids[:-2].astype(np.uint64)) + word_hashes[2:]
        )
        is_repeat = pd.Index(trigrams).duplicated() & (text_ids[:-2] == text_ids[2:])
        bigram_buckets = self._bucket(bigrams)
        bigram_buckets[1:][is_repeat] = _REPEAT_BUCKET
        in_same_text = text_ids[:-1] == text_ids[1:]
        return Tokens(
            text_ids,
            word_ids,
            subword_word_ids,
            self._bucket(subword_hashes),
            text_ids[1:][in_same_text],
            bigram_buckets[in_same_text],
        )

    def bag(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding indices for one text and their normalised weights."""
        tokens = self.tokens(pa.array([text], pa.string()))
        subword_weights = np.bincount(tokens.word_spelling) / np.bincount(
            tokens.subword_spelling
        )
        weights = np.append(
            subword_weights[tokens.subword_spelling], np.ones(len(tokens.pair_text))
        )
        codes, indices = pd.factorize(
            np.append(tokens.subword_bucket, tokens.pair_bucket)
        )
        return indices, (np.bincount(codes, weights) / max(weights.sum(), 1)).astype(
            np.float32
        )

    def means(self, texts: pa.Array, values: np.ndarray) -> np.ndarray:
        """Average ``values``, one scalar per embedding row, over each text's features."""
        tokens, num_texts = self.tokens(texts), len(texts)
        sums = np.bincount(tokens.subword_spelling, values[tokens.subword_bucket])
        word_means = (sums / np.bincount(tokens.subword_spelling))[tokens.word_spelling]
        text_ids = np.append(tokens.word_text, tokens.pair_text)
        totals = np.bincount(
            text_ids, np.append(word_means, values[tokens.pair_bucket]), num_texts
        )
        return totals / np.maximum(np.bincount(text_ids, minlength=num_texts), 1)

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.buckets - 1)).astype(np.int32) + 1


@dataclass(frozen=True)
class QualityModel:
    """The embedding table and the softmax weights and biases for labels 0 and 1."""

    hashing: Hashing
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    max_examples: int = 10_000,
    max_bytes: int = 24 * 2**20,
    hashing: Hashing = Hashing(),
    dimensions: int = 8,
    epochs: int = 5,
    min_steps: int = 10_000,
    learning_rate: float = 3.0,
) -> QualityModel:
    """Train a model by stochastic gradient descent on documents labelled 0 or 1 in ``labels``.

    Training uses a hash-based sample of untruncated texts, limited to ``max_examples`` distinct
    texts and ``max_bytes`` of UTF-8. Duplicates count once, and null or conflicting labels are
    ignored. Small samples get extra epochs to reach about ``min_steps`` updates. With no examples,
    every score is 0.5. Training is deterministic for the same input rows.
    """
    examples = _sample_examples(docs, labels, label_col, max_examples, max_bytes)
    bags = [(*hashing.bag(text), label) for text, label in examples]
    rng = np.random.default_rng(0)
    model = QualityModel(
        hashing,
        np.zeros((hashing.buckets, dimensions), np.float32),
        rng.normal(size=(2, dimensions)).astype(np.float32),
        np.zeros(2, np.float32),
    )
    epochs = max(epochs, min_steps // max(len(bags), 1))
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for step, example_index in enumerate(order):
        _sgd_step(model, *bags[example_index], learning_rate * (1 - step / len(order)))
    return model


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, computed from each document's full text.

    A text with no words, including a null text, maps to the zero vector, so its score depends only
    on the biases. Duplicate rows are each scored, and empty input gives empty output. An existing
    ``score`` column is replaced and all other columns are preserved.
    """
    # A two-class softmax depends on one linear margin, so tasks need one scalar per embedding row.
    margins = model.embeddings @ (model.output[1] - model.output[0])
    bias = float(model.bias[1] - model.bias[0])
    hashing = model.hashing

    def predict_proba(texts: pa.Array) -> list:
        return [0.5 + 0.5 * np.tanh((hashing.means(texts, margins) + bias) / 2)]

    return frames.with_struct_fields(
        docs, frames.apply_text_udf(predict_proba, "score double")
    )


def _sgd_step(
    model: QualityModel, indices: np.ndarray, weights: np.ndarray, label: int, lr: float
):
    """Update the model in place with one SGD step on a single example's cross-entropy loss."""
    vectors = model.embeddings.take(indices, axis=0)
    doc_vector = weights @ vectors
    logits = model.output @ doc_vector + model.bias
    error = np.exp(logits - np.logaddexp(*logits))
    error[label] -= 1
    model.embeddings[indices] = vectors - np.outer(weights, lr * (error @ model.output))
    # Every example updates the output layer, so it uses a lower rate than the sparse embeddings.
    model.output[:] -= np.outer(0.05 * lr * error, doc_vector)
    model.bias[:] -= 0.05 * lr * error


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    max_bytes: int,
) -> list[tuple[str, int]]:
    """Collect the lowest-hash labelled texts within both limits, checking their sizes first."""
    label_lookup = frames.binary_labels(labels, label_col)
    text = frames.text()
    texts = docs.select("doc_id", text, xxhash64(text), octet_length(text))
    texts = texts.toDF("doc_id", "text", "hash", "size").where(col("size") <= max_bytes)
    labelled = label_lookup.join_sparse(texts)
    sizes = labelled.select("hash", "label", "size").distinct().orderBy("hash", "label")
    candidates = sizes.take(max_examples)
    sample_size = int(
        np.searchsorted(np.cumsum([row.size for row in candidates]), max_bytes, "right")
    )
    if not sample_size:
        return []
    sampled = labelled.where(col("hash") <= candidates[sample_size - 1].hash)
    rows = sorted(sampled.select("hash", "label", "text").distinct().collect())
    return [(row.text, row.label) for row in rows[:sample_size]]
