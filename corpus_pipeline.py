"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last only filter rows: they preserve every input column, including extra ones, and return
an empty result for empty input. Text is never truncated, and null text is treated as empty. Nulls
in other columns never cause a row to be dropped, and null ids sort last when breaking ties.
Identical rows are duplicates: the two deduplication stages keep one, and the other stages process
each in the same way.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tillroll.llm import decontamination, exact_dedup, language, packing, simhash
from tillroll.session import build_session
from tillroll.sources.tables import read_table
from tillroll.storage.files import child
from tillroll.storage.workspace import new_temp_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or do not confidently match a corpus language."""
    return language.filter_by_language(docs, language.train(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Prefer the longest text, then the lowest id."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each connected component of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's token ids and position."""
    pieces = packing.pack(docs)
    return pieces.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    Each stage writes a new Parquet directory, named after the stage, under ``output_dir`` (by
    default inside the session's shared directory). The output is then read back, so losing an
    executor does not force earlier stages to be recomputed.
    """
    output_root = output_dir or new_temp_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(child(output_root, name))
        docs = spark.read.parquet(child(output_root, name))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="where each stage writes a new Parquet folder")
    arguments = parser.parse_args()
    print(
        f"Packed {run(build_session(), arguments.data, arguments.output).count()} pieces"
    )
