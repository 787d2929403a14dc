"""Tasks process rows in chunks, and a row's result must not depend on which chunk it is in."""

import pandas as pd
import pytest

from tests.support.compare import assert_same_rows, rows
from tillroll.llm import queries
from tillroll.llm.words import CHUNK_BYTES

COPY_ID_OFFSET = 10**6


@pytest.fixture(scope="module")
def twice(data_root, tmp_path_factory):
    """Write the sample documents, a chunk-sized filler, then the same documents with offset ids."""
    sample_dir = data_root / "sf0.001"
    data_dir = tmp_path_factory.mktemp("twice")
    docs = pd.read_parquet(sample_dir / "documents.parquet")
    filler = docs.head(1).assign(doc_id=-1, text=" " * CHUNK_BYTES)
    combined = pd.concat(
        [docs, filler, docs.assign(doc_id=docs.doc_id + COPY_ID_OFFSET)]
    )
    combined.to_parquet(data_dir / "documents.parquet", index=False)
    for name in ("labels.parquet", "benchmark.parquet"):
        pd.read_parquet(sample_dir / name).to_parquet(data_dir / name)
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (queries.quality_scores, ["score"]),
        (queries.language_predictions, ["lang_pred", "score"]),
        (queries.exact_duplicates, ["keep_id", "text_sha256"]),
        (queries.packed_pieces, ["doc_tokens"]),
        (queries.toxicity_scores, ["score"]),
        (queries.benchmark_overlaps, ["n_words", "n_hit", "items_sha256"]),
        (queries.personal_data_spans, ["spans"]),
        (queries.near_duplicates, ["fingerprint", "component_id"]),
    ],
)
def test_results_are_consistent_across_chunks(spark, twice, job, columns):
    result = set(rows(job(spark, twice).select("doc_id", *columns)))
    copies = [
        (doc_id - COPY_ID_OFFSET, *rest)
        for doc_id, *rest in result
        if doc_id >= COPY_ID_OFFSET
    ]
    assert len(copies) == 200
    assert_same_rows(copies, (row for row in result if 0 <= row[0] < COPY_ID_OFFSET))
