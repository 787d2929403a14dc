import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import edge_case_documents, generate_text, table
from tests.support.compare import assert_same_rows, rows
from tillroll.llm import decontamination

ITEMS_SCHEMA = "item_id long, text string"


def reference_overlaps(text, items, window):
    def tokenize(value):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").encode().lower()
        )

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        size = min(window, len(item))
        ngrams = {
            tuple(item[start : start + size]) for start in range(len(item) - size + 1)
        }
        for start in range(len(words) if size else 0):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add("" if item_id is None else str(item_id))
    return len(words), len(matched_positions), sorted(matched_ids)


@pytest.mark.parametrize("automaton_words", [200_000, 25])
def test_overlaps_match_brute_force_regardless_of_block_size(spark, automaton_words):
    rng = random.Random(0)

    def make_text(size):
        words = rng.choices(("a", "A", "ab", "b", "é", "É", "7"), k=size)
        return "".join(word + rng.choice((" ", ",\n", "_", "\0")) for word in words)

    items = [(n, make_text(size)) for n, size in zip(range(8, 14), (2, 3, 4, 9, 40, 0))]
    items += [(9, make_text(5)), (None, make_text(4)), (2, items[1][1]), (3, None)]
    documents = [(n, make_text(n % 50)) for n in range(150)]
    documents += documents[:30]
    tables = table(spark, documents), table(spark, items, ITEMS_SCHEMA)
    result = decontamination.find_overlaps(
        *tables, window=4, automaton_words=automaton_words
    )
    assert_same_rows(
        result.select("doc_id", "n_words", "n_hit", "item_ids"),
        ((doc_id, *reference_overlaps(text, items, 4)) for doc_id, text in documents),
    )


def test_spans_index_into_original_text(spark):
    # Synthetic question and answer.
    items = [(1, "What is the capital of Freedonia?", "Old Town")]
    benchmark = table(spark, items, "item_id long, question string, answer string")
    text = "😀é  WHAT is... the\ncapital of freedonia!? It is: old-town."
    docs = table(spark, [(1, text), (2, None)])
    fields = ("question", "answer")
    result = (
        decontamination.find_overlaps(docs, benchmark, fields=fields)
        .orderBy("doc_id")
        .first()
    )
    passages = [text[start:end] for start, end in result.spans]
    assert passages == ["WHAT is... the\ncapital of freedonia", "old-town"]
    masked = decontamination.mask_overlaps(docs, benchmark, "#", fields=fields)
    assert_same_rows(masked, [(1, "😀é  #!? It is: #."), (2, None)])


def test_edge_case_documents_are_scanned_in_full(spark, odd_docs):
    items = [(1, generate_text(4, 70_000)[-200:]), (2, generate_text(2))]
    benchmark = table(spark, items, ITEMS_SCHEMA)
    expected = [
        (doc_id, *reference_overlaps(text, items, 10))
        for doc_id, text in edge_case_documents()
    ]
    result = decontamination.find_overlaps(odd_docs, benchmark)
    assert_same_rows(result.select("doc_id", "n_words", "n_hit", "item_ids"), expected)
    clean_docs = decontamination.drop_contaminated(odd_docs, benchmark)
    assert (
        clean_docs.schema == odd_docs.schema
        and clean_docs.count() == odd_docs.count() - 3
    )


def test_handles_empty_corpus_or_benchmark(spark, odd_docs, no_docs):
    result = decontamination.find_overlaps(odd_docs, table(spark, [], ITEMS_SCHEMA))
    assert rows(result.select("n_hit", "item_ids", "spans")) == [(0, [], [])] * 11
    assert not decontamination.find_overlaps(
        no_docs, table(spark, [(1, "a")], ITEMS_SCHEMA)
    ).collect()


@settings(deadline=None, database=None)
@given(st.text() | st.text("aZ9_ ,\0\x7f\x80é日😀"))
def test_word_offsets_count_code_points(text):
    expected = [
        list(word.span()) for word in decontamination.WORD_PATTERN.finditer(text)
    ]
    assert decontamination._word_offsets(text.encode()).T.tolist() == expected
