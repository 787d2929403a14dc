"""Test the corpus jobs on the sample tables against reference SQL or held-out labels."""

import zlib

import duckdb
import pandas as pd
import pytest

from tests.support.compare import assert_same_rows
from tillroll.llm import queries, statements
from tillroll.llm.__main__ import JOBS, main


@pytest.fixture(scope="module")
def samples(data_root):
    return data_root / "sf0.01"


def join_with_table(result, data_dir, table):
    return result.toPandas().merge(
        pd.read_parquet(data_dir / f"{table}.parquet"), on="doc_id"
    )


def in_fold(df, fold, of):
    return df.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % of == fold)


@pytest.mark.parametrize(
    "name", ["exact_duplicates", "url_verdicts", "benchmark_overlaps"]
)
def test_job_matches_reference_sql(spark, data_root, name):
    data_dir = data_root / "sf0.001"
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "pages"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(getattr(statements, name.upper()))
        result = getattr(queries, name)(spark, str(data_dir))
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def test_quality_accuracy_on_held_out_documents(spark, samples):
    scored = join_with_table(
        queries.quality_scores(spark, str(samples)), samples, "labels"
    )
    assert scored.held_out.equals(in_fold(scored, 0, of=5))
    assert (scored.predicted == scored.quality)[scored.held_out].mean() > 0.97


def test_toxicity_recall_and_precision_on_held_out_documents(spark, data_root):
    data_dir = data_root / "sf0.1"
    scored = join_with_table(
        queries.toxicity_scores(spark, str(data_dir)), data_dir, "labels"
    )
    assert scored.held_out.equals(in_fold(scored, 1, of=3))
    held_out = scored[scored.held_out]
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.88
    assert held_out.toxic[held_out.predicted == 1].mean() > 0.97


def test_language_accuracy_on_held_out_documents(spark, samples):
    result = join_with_table(
        queries.language_predictions(spark, str(samples)), samples, "documents"
    )
    assert result.held_out.equals(in_fold(result, 0, of=5))
    assert (result.lang_pred == result.lang)[result.held_out].mean() > 0.97


@pytest.mark.parametrize(
    ("job", "table", "column", "fold", "of", "wrong"),
    [
        (queries.quality_scores, "labels", "quality", 0, 5, 0),
        (queries.toxicity_scores, "labels", "toxic", 1, 3, 1),
        (queries.language_predictions, "documents", "lang", 0, 5, "xx"),
    ],
)
def test_held_out_labels_do_not_leak_into_results(
    spark, data_root, tmp_path, job, table, column, fold, of, wrong
):
    for name in ("documents", "labels"):
        df = pd.read_parquet(data_root / "sf0.001" / f"{name}.parquet")
        if name == table:
            df.loc[in_fold(df, fold, of), column] = wrong
        df.to_parquet(tmp_path / f"{name}.parquet")
    assert_same_rows(
        job(spark, str(tmp_path)), job(spark, str(data_root / "sf0.001")).collect()
    )


def test_shards_are_balanced_by_byte_size(spark, samples):
    sharded = join_with_table(
        queries.hilbert_shards(spark, str(samples)), samples, "documents"
    )
    encoded = sharded.text.str.encode("utf-8")
    assert sharded["size"].equals(encoded.map(len) + 1)
    assert sharded.text_crc32.equals(encoded.map(zlib.crc32))
    sizes = sharded.groupby("shard")["size"].sum()
    assert (
        len(sizes) == 16 and (sizes - sizes.mean()).abs().max() <= sharded["size"].max()
    )


def test_sequence_packing_has_high_utilization(spark, samples):
    packed_df = queries.packed_pieces(spark, str(samples)).toPandas()
    per_document = packed_df.groupby("doc_id")
    assert per_document.length.sum().equals(per_document.doc_tokens.max())
    assert packed_df.length.sum() > 0.95 * 2048 * packed_df.sequence_id.nunique()


def test_counts_pii_without_flagging_plain_prose(spark, samples):
    result = join_with_table(
        queries.personal_data_spans(spark, str(samples)), samples, "documents"
    )
    assert result.n_email.sum() and result.n_email.equals(result.text.str.count("@"))
    assert result.n_phone.equals(result.spans.str.count(r"phone:\d+:\d+"))
    assert (result.spans[~result.text.str.contains(r"\d")] == "").all()


def test_cli_writes_job_output(spark, samples, tmp_path):
    main(["benchmark_overlaps", str(samples), str(tmp_path / "result")])
    assert len(JOBS) == 10 and len(pd.read_parquet(tmp_path / "result")) == 1000
