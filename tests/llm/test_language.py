import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import SYLLABLES, generate_text, table
from tests.support.compare import rows
from tillroll.llm import language

MIN_FREQUENCY = 0.002
TRAINING_ROWS = [
    (n, generate_text(n, 80, lang), lang) for n in range(20) for lang in SYLLABLES
]


@pytest.fixture(scope="module")
def labelled(spark):
    edge_cases = [
        (None, None, "en"),
        (1, "", "xx"),
        (2, "12 34", "xx"),
        (3, "nobody knows", None),
    ]
    return table(
        spark, TRAINING_ROWS + edge_cases, "doc_id long, text string, lang string"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return language.train(labelled, min_frequency=MIN_FREQUENCY)


def extract_features(word, length):
    ngrams = (
        f" {word} "[start : start + length] for start in range(len(word) + 3 - length)
    )
    return [ngram for ngram in ngrams if ngram != " "] if length else [word]


def reference_tables():
    tables = {}
    for lang in sorted(SYLLABLES):
        words = " ".join(
            text for _, text, label in TRAINING_ROWS if label == lang
        ).split()
        for length in range(5):
            counts = Counter(
                feature for word in words for feature in extract_features(word, length)
            )
            ratios = {
                key: n / counts.total() / MIN_FREQUENCY for key, n in counts.items()
            }
            weights = {
                key: math.log(10 * ratio) for key, ratio in ratios.items() if ratio >= 1
            }
            tables.setdefault(length, []).append(weights)
    return tables


def reference_gains(word, tables):
    for length in (0, 4, 3, 2, 1):
        known_features = [
            key
            for key in extract_features(word, length)
            if any(key in t for t in tables[length])
        ]
        if known_features:
            return np.mean(
                [[t.get(key, 0) for t in tables[length]] for key in known_features],
                axis=0,
            )
    return np.zeros(3)


def test_scores_match_per_word_backoff_reference(spark, model):
    texts = [
        "th ung",
        "qthq",
        "ßßq ж",
        "qqq er",
        "gg",
        "shsch keitly щ",
        generate_text(99, 3, "de"),
    ]
    tables = reference_tables()
    for row in language.detect_language(
        table(spark, enumerate(texts)), model
    ).collect():
        words = row.text.split()
        logits = sum(reference_gains(word, tables) for word in words) / math.sqrt(
            len(words)
        )
        assert row.lang_pred == sorted(SYLLABLES)[logits.argmax()]
        assert row.score == pytest.approx(
            np.exp(logits).max() / np.exp(logits).sum(), abs=1e-5
        )


def test_detects_language_of_unseen_documents_from_full_text(spark, model):
    texts = {
        generate_text(n, 5, lang).title(): lang
        for n in range(100, 130)
        for lang in SYLLABLES
    }
    texts[generate_text(1, 3000, "en") + " " + generate_text(1, 9000, "ru")] = "ru"
    result = language.detect_language(table(spark, enumerate(texts)), model)
    assert dict(rows(result.select("text", "lang_pred"))) == texts


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [None, "", "12 + 3!", "\u0301", "日本語"]
    result = language.detect_language(table(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )
    assert rows(result.select("lang_pred", "score")) == [("und", 0.0)] * 4 + [
        ("de", 0.0)
    ]


def test_filter_keeps_requested_languages_and_preserves_schema(odd_docs, model):
    assert (
        language.detect_language(odd_docs, model)
        .filter("score between 0 and 1")
        .count()
        == 11
    )
    filtered = language.filter_by_language(odd_docs, model, ["en"], min_score=0.99)
    assert filtered.schema == odd_docs.schema
    assert Counter(row.doc_id for row in filtered.collect()) == {
        4: 3,
        None: 1,
        2**63 - 1: 1,
    }
    assert not language.filter_by_language(odd_docs, model, ["ru"]).collect()


def test_empty_model_drops_only_texts_without_letters(odd_docs, no_docs, model):
    empty_model = language.train(no_docs.withColumn("lang", lit("en")))
    result = language.detect_language(odd_docs, empty_model)
    assert set(rows(result.select("lang_pred", "score"))) == {("und", 0)}
    assert language.filter_by_language(odd_docs, empty_model).count() == 7
    assert not language.detect_language(no_docs, model).collect()


def test_model_size_is_checked_before_collect(labelled):
    with pytest.raises(ValueError, match="min_frequency"):
        language.train(labelled, max_entries=10)
