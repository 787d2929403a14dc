"""Toxicity scoring with a weighted lexicon and Aho-Corasick matching on normalised text.

Texts are normalised so that homoglyphs and leetspeak cannot hide a term. The weights of the terms
matched outside exception phrases are summed and divided by the text length, and a logistic
function maps that density to a score. A lexicon is either written by hand or learned from
labelled documents.
"""

import re
import unicodedata
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from tillroll.llm import frames
from tillroll.llm.words import chunks, distinct, split_letter_words, iter_text_batches
from tillroll.storage.workspace import checkpoint

# Cyrillic, Greek and phonetic letters that look like Latin ones.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "ВвΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕΕε",
    "g": "ɡ",
    "h": "НнһΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "МмΜ",
    "n": "Ν",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "ТтτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Leetspeak digits and symbols substituted for letters.
SUBSTITUTIONS = {
    "a": "4@",
    "b": "8",
    "e": "3",
    "g": "9",
    "i": "1!",
    "o": "0",
    "s": "5$",
    "t": "7",
}
# Zero-width characters that can be inserted to obfuscate a word.
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Allowlist of harmless phrases that contain an abusive term.
EXCEPTIONS = (
    "clown fish",
    "idiot proof",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
)

_HOMOGLYPH_TABLE = {
    ord(glyph): letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_HOMOGLYPH_TABLE |= dict.fromkeys(map(ord, INVISIBLE))
_SUBSTITUTION_TABLE = {
    ord(char): letter for letter, chars in SUBSTITUTIONS.items() for char in chars
}
_SUBSTITUTION_PATTERN = re.compile(r"[0-9@$!]+")
_OBFUSCATION_PATTERN = r"[0-9@$!]\pL|\pL[@$!]*[0-9]|[^\x00-\x7f\xc0-\xff]"
_DENSITY_STEPS = 1000


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases, with the parameters that convert matches to a score.

    The *density* is the matched weight per word, smoothed by adding ``length_prior`` words so that
    one match in a short text doesn't dominate. The score is the logistic function of
    ``slope * sqrt(density) + intercept``.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTIONS
    length_prior: int = 100
    slope: float = 80.0
    intercept: float = -6.0


class Matcher:
    """Matches a lexicon's terms and exception phrases with a single Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon
        self._automaton = ahocorasick.Automaton()
        terms = sorted(lexicon.weights, key=lambda term: (lexicon.weights[term], term))
        patterns, word_counts = _normalise_texts(
            pa.array([*terms, *lexicon.exceptions], pa.string())
        )
        for pattern, word_count, term in zip(
            patterns, word_counts, terms + [None] * len(lexicon.exceptions)
        ):
            if word_count:
                self._automaton.add_word(pattern, (len(pattern), term))
        self._automaton.make_automaton()

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, list[list[str]]]:
        """Return the density and the distinct matched terms of each text."""
        normalised, word_counts = _normalise_texts(texts)
        matches = [
            self._terms(text) if len(self._automaton) else [] for text in normalised
        ]
        weights = [sum(map(self._lexicon.weights.get, terms)) for terms in matches]
        density = np.maximum(weights, 0) / np.maximum(
            word_counts + self._lexicon.length_prior, 1
        )
        return density, [sorted(set(terms)) for terms in matches]

    def _terms(self, normalised_text: str) -> list[str]:
        hits = self._automaton.iter(normalised_text)
        matches = (
            (end - length, term is not None, end, term) for end, (length, term) in hits
        )
        terms, exception_end = [], -1
        for _, is_term, end, term in sorted(matches):
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                terms.append(term)
        return terms


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, ``density`` and matched ``terms`` to each document.

    Terms match whole words, case-insensitively, and every occurrence counts. A text with no match,
    including a null or empty one, gets density 0 and the lowest score. Texts are never truncated,
    duplicate rows are each scored, empty input gives empty output, and existing columns with an
    output column's name are overwritten.
    """

    def score_batch(texts: pa.Array) -> tuple:
        density, terms = get_matcher().measure(texts)
        return (
            _sigmoid(lexicon.slope * np.sqrt(density) + lexicon.intercept),
            density,
            terms,
        )

    get_matcher = frames.cache_per_worker(docs.sparkSession, lambda: Matcher(lexicon))
    schema = "score double, density double, terms array<string>"
    return frames.with_struct_fields(docs, frames.apply_text_udf(score_batch, schema))


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    base_lexicon: Lexicon = Lexicon({}),
    min_precision: float = 0.75,
    min_share: float = 1e-5,
) -> Lexicon:
    """Extend ``base_lexicon`` with words that predict label 1, and calibrate the score.

    All labelled documents are counted; null or conflicting labels are ignored. A word's precision
    is the toxic fraction of the documents containing it, smoothed with one extra clean document.
    A word becomes a term if it reaches ``min_precision`` and accounts for at least ``min_share``
    of the distinct (toxic document, word) pairs, so at most ``1 / min_share`` terms are learned
    from any corpus. Returns ``base_lexicon`` unchanged unless both classes are present.
    """
    texts = docs.select("doc_id", frames.text().alias("text"))
    examples = (
        frames.binary_labels(labels, label_col)
        .join_sparse(texts)
        .select("text", "label")
    )
    counts = examples.mapInArrow(
        _count_documents, "word string, toxic long, clean long"
    )
    counts = counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean"))
    )
    meets_precision = col("toxic") >= min_precision * (col("toxic") + col("clean"))
    counts = checkpoint(
        counts.where(isnull("word") | meets_precision & (col("toxic") > 1))
    )
    totals = counts.where(isnull("word")).agg(F.sum("toxic"), F.sum("clean")).first()
    if not all(totals):
        return base_lexicon
    candidates = counts.dropna().where(col("toxic") >= min_share * totals[0]).collect()

    def build_lexicon(held_out_toxic: int = 0, held_out_clean: int = 0) -> Lexicon:
        weights = {}
        for word, toxic, clean in candidates:
            toxic = toxic - held_out_toxic
            clean = max(clean - held_out_clean, 0)
            if (precision := toxic / (toxic + clean + 1)) >= min_precision:
                # Many words just pass the threshold by chance, so penalise low precision steeply.
                weights[word] = precision**4
        return replace(base_lexicon, weights={**weights, **base_lexicon.weights})

    # Calibrate on leave-one-out counts, so that each document is scored as if it were unseen.
    return _calibrate(
        build_lexicon(),
        examples,
        [build_lexicon(held_out_clean=1), build_lexicon(held_out_toxic=1)],
    )


def fold(text: str) -> str:
    """Normalise styled letters, homoglyphs and leetspeak to plain letters.

    Digits are replaced next to a letter and symbols only before one, to preserve numbers and "no!".
    """

    def decode_leetspeak(match: re.Match) -> str:
        chars = match.group()
        prev_char = normalised[max(match.start() - 1, 0) : match.start()]
        if normalised[match.end() : match.end() + 1].isalpha():
            return chars.translate(_SUBSTITUTION_TABLE)
        if prev_char.isalpha():
            return chars.rstrip("@$!").translate(_SUBSTITUTION_TABLE) + " "
        return chars

    normalised = (
        text
        if text.isascii()
        else unicodedata.normalize("NFKC", text).translate(_HOMOGLYPH_TABLE)
    )
    return _SUBSTITUTION_PATTERN.sub(decode_leetspeak, normalised)


def _extract_normalised_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    needs_folding = pc.match_substring_regex(texts, _OBFUSCATION_PATTERN)
    folded = pa.array(map(fold, texts.filter(needs_folding).to_pylist()), texts.type)
    return split_letter_words(pc.replace_with_mask(texts, needs_folding, folded))


def _normalise_texts(texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Return each text's normalised words, joined and padded with spaces, and its word count."""
    segments_by_text = [[] for _ in range(len(texts))]
    word_counts = np.zeros(len(texts), np.int64)
    for text_indices, segments in iter_text_batches(texts):
        segment_indices, words = _extract_normalised_words(segments)
        counts = np.bincount(segment_indices, minlength=len(segments))
        np.add.at(word_counts, text_indices, counts)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(np.append(0, counts.cumsum()), words), " "
        )
        for text_index, segment in zip(
            text_indices[counts > 0], joined.filter(counts > 0).to_pylist()
        ):
            # The digit 1 can replace either i or l, so the automaton treats them as one letter.
            segments_by_text[text_index].append(segment.replace("l", "i"))
    return [" ".join(["", *group, ""]) for group in segments_by_text], word_counts


def _count_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield toxic and clean document frequencies per word, with their totals in a null-word row."""
    for batch in batches:
        for chunk in chunks(batch["text"]):
            doc_indices, words = _extract_normalised_words(batch["text"][chunk])
            vocabulary, word_indices = distinct(words)
            size = len(vocabulary) + 1
            doc_indices, word_indices = np.divmod(
                pd.unique(doc_indices * size + word_indices), size
            )
            flat_indices = (
                batch["label"][chunk].to_numpy()[doc_indices] * size + word_indices
            )
            clean, toxic = counts = np.bincount(
                flat_indices, minlength=2 * size
            ).reshape(2, size)
            counts[:, -1] = counts.sum(axis=1)
            word = pa.concat_arrays([vocabulary, pa.nulls(1, vocabulary.type)])
            yield pa.record_batch({"word": word, "toxic": toxic, "clean": clean})


def _calibrate(
    lexicon: Lexicon, examples: DataFrame, lexicons_by_label: Sequence[Lexicon]
) -> Lexicon:
    """Fit the logistic slope and intercept to a histogram of the densities of all examples."""

    def bin_sqrt_density(texts: pa.Array, labels: pa.Array) -> list:
        density = np.zeros(len(texts))
        for label, matcher in enumerate(get_matchers()):
            label_mask = labels.to_numpy() == label
            density[label_mask] = matcher.measure(texts.filter(label_mask))[0]
        return [
            np.rint(np.sqrt(np.minimum(density, 1)) * _DENSITY_STEPS) / _DENSITY_STEPS
        ]

    get_matchers = frames.cache_per_worker(
        examples.sparkSession, lambda: list(map(Matcher, lexicons_by_label))
    )
    sqrt_density = frames.apply_text_udf(bin_sqrt_density, "root double", col("label"))[
        "root"
    ].alias("root")
    bins = (
        examples.select(sqrt_density, "label")
        .groupBy("root", "label")
        .count()
        .collect()
    )
    sqrt_densities, labels, counts = np.array(sorted(bins), float).T

    # Newton's method, weakly regularised towards the current coefficients in case of separation.
    features = np.column_stack([sqrt_densities, np.ones(len(sqrt_densities))])
    prior = np.array([lexicon.slope, lexicon.intercept])
    l2_penalty = np.diag([1e-3, 1e-1])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = _sigmoid(features @ coefs)
        gradient = features.T @ (counts * (probs - labels)) + l2_penalty @ (
            coefs - prior
        )
        hessian = (features.T * (counts * probs * (1 - probs))) @ features + l2_penalty
        coefs -= np.linalg.solve(hessian, gradient) / 2
    return replace(lexicon, slope=float(coefs[0]), intercept=float(coefs[1]))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
