"""Jobs that run each corpus operator on a data directory with production settings.

The directory contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``.
Jobs return audit tables with a result or digest per row instead of the full text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    transform,
)

from tillroll.llm import (
    decontamination,
    exact_dedup,
    frames,
    language,
    packing,
    personal_data,
    quality,
    sharding,
    simhash,
    toxicity,
    url_filter,
)
from tillroll.llm.recognizers import KINDS
from tillroll.sources.tables import read_table
from tillroll.storage.workspace import checkpoint

# Crawl policy: each rule matches a host and a path prefix.
URL_RULES = (
    ("net/", url_filter.BLOCK),
    ("example.net/en/", url_filter.ALLOW),
    ("example.com/de/", url_filter.BLOCK),
    ("org/fr/", url_filter.ALLOW),
)


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's quality with a classifier trained on 80% of the labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_holdout_fold(0, of=5)
    scored = quality.score(docs, quality.train(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out, "score", _predicted_label(threshold))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the declared languages of 80% of documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_holdout_fold(0, of=5)
    predictions = language.detect_language(docs, language.train(docs.filter(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication, ignoring whitespace."""
    groups = exact_dedup.find_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return the position of each tokenised document chunk in the packed training sequences."""
    chunks = packing.pack(read_table(spark, data_dir, "documents"), tokenizer)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def hilbert_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign documents to shards of similar byte size, clustered by source, language and size."""
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.text_size().alias("size"),
        crc32(frames.text()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "source",
        "lang",
    )
    sharded = sharding.assign_shards(
        checkpoint(metadata),
        ["source", "lang", "size"],
        shards,
        law="bytes",
        size=col("size"),
    )
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted on two thirds of the labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_holdout_fold(1, of=3)
    scored = toxicity.score(docs, toxicity.fit_lexicon(docs, labels.filter(~held_out)))
    return scored.select(
        "doc_id", held_out, "score", _predicted_label(threshold), "density"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the crawl policy allows each page, along with the matching rule."""
    pages = read_table(spark, data_dir, "pages")
    verdicts = url_filter.apply_url_rules(
        pages, url_filter.create_rule_table(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark and which items it matches."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_overlaps(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, with a count for each rule-based kind."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return personal_data.find(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            array_size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in KINDS
        ),
        sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def _in_holdout_fold(fold: int, of: int) -> Column:
    """Flag rows held out from training. Rows with a null id are always held out."""
    row_fold = crc32(col("doc_id").cast("string")) % of
    return coalesce(row_fold == fold, lit(True)).alias("held_out")


def _predicted_label(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")
