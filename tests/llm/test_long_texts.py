"""Texts longer than a chunk are split into segments without changing the results."""

from collections import Counter
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import SYLLABLES, generate_text, table
from tillroll.llm import decontamination, language, toxicity, words

# Synthetic words, some deliberately obfuscated, and separators.
TEXT_FRAGMENTS = [
    "th",
    "ung",
    "ст",
    "go",
    "aw4y",
    "Trash",
    "can",
    "é",
    "e\u0301",
    "7",
    "!",
    *" \n\x0b",
]
TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS + [" "] * 8)).map("".join)
TEXTS = st.lists(TEXT, min_size=1).map(pa.array)
SIZES = st.integers(1, 9)


def patch_chunk_size(size):
    return patch.multiple(words, STRETCH_BYTES=size, CHUNK_BYTES=2 * size)


@pytest.fixture(scope="module")
def model(spark):
    texts = [(generate_text(1, 500, lang), lang) for lang in SYLLABLES]
    return language.train(table(spark, texts, "text string, lang string"))


def test_batches_are_bounded_and_reconstruct_original_texts():
    texts = ["", generate_text(1, 400, "ru"), "short"]
    reconstructed = ["", "", ""]
    with patch_chunk_size(50):
        for row_indices, segments in words.iter_text_batches(pa.array(texts)):
            assert sum(map(len, words.to_utf8_bytes(segments))) < 200
            for row_index, segment in zip(row_indices, segments.to_pylist()):
                reconstructed[row_index] += segment
    assert reconstructed == texts


@settings(deadline=None, database=None)
@given(TEXTS, SIZES)
def test_chunking_preserves_language_scores_and_word_counts(model, texts, size):
    def count_words():
        batch = pa.record_batch({"lang": ["en"] * len(texts), "text": texts})
        counts = Counter()
        for partial_counts in language._count_words([batch]):
            counts.update({row["word"]: row["n"] for row in partial_counts.to_pylist()})
        return counts

    scores = model.predict(texts)[1]
    expected_counts = count_words()
    with patch_chunk_size(size):
        assert (
            model.predict(texts)[1] == pytest.approx(scores)
            and count_words() == expected_counts
        )


@settings(deadline=None, database=None)
@given(TEXTS, SIZES)
def test_benchmark_ngrams_match_across_chunk_boundaries(texts, size):
    texts = pa.concat_arrays([texts, pa.array(["so th, UNG  go can th ung go"])])
    scanner = decontamination.OverlapScanner(
        [("1", [b"th", b"ung", b"go", b"can"]), ("2", [b"7"])], 3
    )
    expected = list(map(list, scanner.scan(texts)))
    with patch_chunk_size(size):
        assert list(map(list, scanner.scan(texts))) == expected and expected[1][-1] == 7


@settings(deadline=None, database=None)
@given(TEXTS, SIZES)
def test_toxic_and_allowlisted_phrases_match_across_chunk_boundaries(texts, size):
    texts = pa.concat_arrays(
        [texts, pa.array(["go . . . . . . aw4y, trash . . . . . . can"])]
    )
    matcher = toxicity.Matcher(toxicity.Lexicon({"go away": 2.0, "trash": 1.0}))
    density, terms = matcher.measure(texts)
    with patch_chunk_size(size):
        result = matcher.measure(texts)
    assert (
        (result[0] == density).all() and result[1] == terms and terms[-1] == ["go away"]
    )
