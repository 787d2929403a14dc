"""Only candidate duplicate lines are grouped by their full contents. All data is synthetic."""

from pyspark.sql.functions import isnull, when, xxhash64

from tests.support.compare import assert_same_rows
from tillroll.analytics import quality
from tillroll.operators import joins
from tillroll.schema import RAW_COLUMNS
from tillroll.storage.workspace import checkpoint


def make_raw_lines(spark, num_rows, description_expr):
    columns = dict.fromkeys(RAW_COLUMNS, "'2'") | {"description": description_expr}
    return checkpoint(
        spark.range(num_rows).selectExpr(*columns.values()).toDF(*columns)
    )


def test_text_of_unique_lines_is_not_shuffled(spark, shuffled_bytes):
    raw = make_raw_lines(spark, 50_000, "sha2(string(id % 49900), 512)")
    assert (
        shuffled_bytes(lambda: quality.find_duplicate_lines(raw).collect())
        < 40 * 50_000
    )


def test_partition_count_scales_with_duplicates(spark, large_data, monkeypatch):
    monkeypatch.setattr(joins, "_ROWS_PER_PARTITION", 50)
    raw = make_raw_lines(spark, 1000, "if(id < 600, null, string(id div 2))")
    result = quality.find_duplicate_lines(raw).select(
        "description", "copies", "excess_amount"
    )
    assert result.rdd.getNumPartitions() == 20
    assert_same_rows(
        result, [(None, 600, 2396.0), *((str(n), 2, 4.0) for n in range(300, 500))]
    )


def test_hash_collisions_are_not_reported_as_duplicates(spark):
    # xxhash64 skips nulls, so the hash is the same whichever of the two columns holds the value.
    raw = make_raw_lines(spark, 2, "if(id = 0, 'A', null)")
    raw = raw.withColumn("stock_code", when(isnull("description"), "A"))
    assert raw.select(xxhash64(*RAW_COLUMNS)).distinct().count() == 1
    assert quality.find_duplicate_lines(raw).isEmpty()
