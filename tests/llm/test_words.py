import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm import words


def test_chunks_cover_all_texts_without_splitting_them():
    texts = pa.array(["a" * size for size in (3, 50, 0, 4, 4, 4, 9)] + [None])
    chunks = [texts[chunk_slice].to_pylist() for chunk_slice in words.chunks(texts, 10)]
    assert sum(chunks, []) == texts.to_pylist() and len(chunks) > 3
    assert all(sum(len(text or "") for text in chunk[1:]) <= 10 for chunk in chunks)
    assert not list(words.chunks(pa.array([], pa.string())))


def test_split_letter_words_returns_lowercase_unicode_tokens():
    doc_indices, tokens = words.split_letter_words(
        pa.array(["x", " L’Été, 42 Ёж\u00a0e\u0301!", "", "b"])[1:]
    )
    assert tokens.to_pylist() == ["l", "été", "ёж", "e\u0301", "b"]
    assert doc_indices.tolist() == [0, 0, 0, 0, 2]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abé😀", min_size=1, max_size=6), max_size=8), st.integers(1, 5)
)
def test_word_and_ngram_hashes_are_consistent_and_collision_free(vocabulary, length):
    hasher = words.SubwordHasher(pa.array(vocabulary, pa.string()))
    expected = [
        (index, ngram)
        for index, word in enumerate(vocabulary)
        for start in range(len(word) + 3 - length)
        if (ngram := f" {word} "[start : start + length]) != " "
    ]
    word_indices, hashes = hasher.ngrams(length)
    assert word_indices.tolist() == [index for index, _ in expected]
    ngrams = [ngram for _, ngram in expected]
    for texts, values in ((ngrams, hashes), (vocabulary, hasher.whole())):
        assert len(set(texts)) == len(np.unique(values)) == len(set(zip(texts, values)))
