"""Every corpus job returns one result per input row, regardless of nulls or extra columns."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillroll.llm import queries

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
METADATA = [("en", "web", 1), (None, "web", None), ("de", None, 0)] * 4
EDGE_CASE_TABLES = {
    "documents": [
        (*document, *metadata)
        for document, metadata in zip(edge_case_documents(), METADATA)
    ],
    "labels": [(1, 0, 1), (4, 1, 0), (4, 1, 0), (5, None, None), (None, 1, 1)],
    "benchmark": [
        (1, generate_text(3)),
        (1, generate_text(3)),
        (None, "x"),
        (2, None),
        (3, ""),
    ],
    "pages": [
        (1, "http://example.net/", ""),
        (1, "http://example.net/", ""),
        (None, None, None),
    ],
}
CORPORA = {
    "odd": EDGE_CASE_TABLES,
    "nulls": {
        name: [(None,) * len(records[0])] * 2
        for name, records in EDGE_CASE_TABLES.items()
    },
    "empty": dict.fromkeys(EDGE_CASE_TABLES, ()),
}


@pytest.fixture(scope="module", params=CORPORA)
def corpus(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp(request.param)
    tables = CORPORA[request.param]
    for name, records in tables.items():
        df = with_conflicting_columns(table(spark, records, SCHEMAS[name]))
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder), tables


def first_pieces(spark, folder):
    return queries.packed_pieces(spark, folder).filter("start = 0")


@pytest.mark.parametrize(
    ("job", "source", "answered"),
    [
        (queries.quality_scores, "documents", "score between 0 and 1"),
        (
            queries.language_predictions,
            "documents",
            "lang_pred != '' and score between 0 and 1",
        ),
        (queries.exact_duplicates, "documents", "group_size > 0 and kept is not null"),
        (first_pieces, "documents", "length between 1 and doc_tokens"),
        (queries.hilbert_shards, "documents", "shard between 0 and 15 and slot >= 0"),
        (queries.toxicity_scores, "documents", "score between 0 and 1"),
        (queries.url_verdicts, "pages", "verdict in ('allow', 'block')"),
        (queries.benchmark_overlaps, "documents", "n_hit between 0 and n_words"),
        (queries.personal_data_spans, "documents", "spans = ''"),
        (
            queries.near_duplicates,
            "documents",
            "length(fingerprint) = 16 and kept is not null",
        ),
    ],
)
def test_job_returns_valid_result_for_every_row(spark, corpus, job, source, answered):
    folder, tables = corpus
    result = job(spark, folder).selectExpr(answered, "*").collect()
    assert [row[0] for row in result] == [True] * len(tables[source])


def test_pipeline_packs_documents_with_detected_language(spark, corpus):
    folder, tables = corpus
    assert bool(corpus_pipeline.run(spark, folder).count()) == (
        tables is EDGE_CASE_TABLES
    )
