import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from tests.llm.support import generate_text, table
from tillroll.storage.workspace import checkpoint

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_text("question", 20)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write 30 clean documents, plus documents (IDs 100 and up) for each stage to remove."""
    clean = [
        (n, generate_text(n, 400, lang), lang)
        for n, lang in enumerate(("en", "de", "ru") * 10)
    ]
    injected = [(100, None, "en"), (101, "12345", None), (102, "日本語の文", None)]
    injected += [
        (200, clean[0][1], "en"),
        (201, clean[1][1].replace(" ", "\n"), None),
        clean[2],
    ]
    injected += [(300, clean[3][1].upper(), "en"), (301, clean[6][1] + " ly", "en")]
    injected += [(400, f"{generate_text(400)} {QUESTION}. {generate_text(401)}", "en")]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents = table(
        spark, ((*row, None, None) for row in clean + injected), DOCUMENTS_SCHEMA
    )
    documents.write.parquet(str(corpus_dir / "documents.parquet"))
    benchmark = table(spark, [(1, QUESTION), (2, None)], "item_id long, text string")
    benchmark.write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_expected_documents(spark, data_dir, tmp_path):
    packed_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    remaining_ids = [*range(30), 2, 100, 101, 102, 200, 201, 300, 301, 400]
    removed_by_stage = ([100, 101, 102], [2, 200, 201], [300, 301], [400])
    for (name, _), ids in zip(corpus_pipeline.STAGES, removed_by_stage):
        for doc_id in ids:
            remaining_ids.remove(doc_id)
        stage_df = spark.read.parquet(str(tmp_path / name))
        assert stage_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert sorted(row.doc_id for row in stage_df.collect()) == sorted(
            remaining_ids
        ), name
    assert sorted(
        row.doc_id for row in packed_df.filter("start = 0").collect()
    ) == list(range(30))


@pytest.mark.parametrize(
    ("stage", "kept"), list(zip(corpus_pipeline.STAGES, (7, 7, 7, 11)))
)
def test_filter_handles_edge_cases_and_preserves_schema(
    spark, data_dir, odd_docs, stage, kept
):
    docs = odd_docs.withColumn("lang", when(col("doc_id") != 2, "en"))
    result = stage[1](spark, docs, data_dir)
    assert result.dtypes == docs.dtypes and len(result.collect()) == kept


def test_all_stages_handle_empty_corpus(spark, data_dir):
    docs = table(spark, [], DOCUMENTS_SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = checkpoint(stage(spark, docs, data_dir))
        assert not docs.collect()
