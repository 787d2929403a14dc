"""Approximate aggregations using fixed-size sketches, and stratified sampling for audits."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    shiftrightunsigned,
    struct,
    substring,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from tillroll.analytics.customers import filter_purchases
from tillroll.analytics.trends import compute_invoice_values
from tillroll.functions.aggregates import sum_columns, total
from tillroll.functions.money import amount_sums, amount_sum_or_zero
from tillroll.operators.cleaning import filter_not_null, filter_sales
from tillroll.operators.joins import join_lookup
from tillroll.storage.workspace import checkpoint

# 2**14 registers or retained hashes per sketch give a standard error of about 0.8%.
_SKETCH_LG_K = 14
_QUANTILE_ACCURACY = 2_000


def build_monthly_hll_sketches(lines: DataFrame) -> DataFrame:
    """Build monthly HyperLogLog sketches of invoices and customers, along with line counts."""
    return (
        filter_not_null(lines, "invoice_ts")
        .groupBy("year_month")
        .agg(
            count("*").alias("line_count"),
            # Sketches ignore nulls and empty strings, so hash first to include them in the count.
            hll_sketch_agg(xxhash64("invoice_no"), _SKETCH_LG_K).alias("invoices"),
            hll_sketch_agg("customer_id", _SKETCH_LG_K).alias("customers"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct invoices and customers per month, year and ``all`` from monthly sketches."""
    periods = array("year_month", substring("year_month", 1, 4), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            *sum_columns("line_count"),
            hll_sketch_estimate(hll_union_agg("invoices")).alias("invoices"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customers"),
        )
    )


def build_monthly_theta_sketches(lines: DataFrame) -> DataFrame:
    """Build monthly theta sketches of customers. Unlike HyperLogLog, these support intersection."""
    customer_sketch = theta_sketch_agg("customer_id", _SKETCH_LG_K)
    return (
        filter_purchases(lines)
        .groupBy("year_month")
        .agg(customer_sketch.alias("buyers"))
    )


def estimate_customer_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate customer intersection and union sizes for each pair of monthly theta sketches."""
    earlier = (
        sketches.withColumn("months", sketches.agg(collect_list("year_month")).scalar())
        .selectExpr(
            "year_month as month_a", "buyers as a", "explode(months) as month_b"
        )
        .filter("month_a < month_b")
    )
    later = sketches.selectExpr("year_month as month_b", "buyers as b")
    union_size = theta_sketch_estimate(theta_union("a", "b", _SKETCH_LG_K))
    intersection_size = least(
        theta_sketch_estimate(theta_intersection("a", "b")), union_size
    )
    return earlier.join(later, "month_b").select(
        "month_a",
        "month_b",
        intersection_size.alias("both_months"),
        union_size.alias("either_month"),
    )


def estimate_invoice_value_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate monthly invoice value percentiles, returning actual values within 0.05% in rank."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("ticket", fractions, _QUANTILE_ACCURACY)
    monthly_quantiles = (
        compute_invoice_values(lines, "year_month")
        .groupBy("year_month")
        .agg(count("*").alias("tickets"), estimates.alias("estimates"))
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "estimates"))
    exploded = monthly_quantiles.select(
        "year_month", "tickets", by_percentile.alias("percentile", "ticket")
    )
    return exploded.select("year_month", "percentile", "tickets", "ticket")


def estimate_best_sellers(lines: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find products with roughly ``min_share`` or more of all units sold (heavy hitters).

    Each task keeps a fixed-size Misra-Gries summary of ``8 / min_share`` counters. The merged
    summaries undercount a product by at most ``min_share / 8`` of all units and never overcount.
    """
    max_counters = round(8 / min_share)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary, partition_units = None, 0
        for batch in batches:
            partition_units += pc.sum(batch["units"], min_count=0).as_py()
            combined = pa.Table.from_batches(
                [batch, *(summary.to_batches() if summary else ())]
            )
            totals = combined.group_by("stock_code", use_threads=False).aggregate(
                [("units", "sum")]
            )
            counts = totals["units_sum"]
            if len(counts) > max_counters:
                counts = pc.subtract(counts, counts.sort("descending")[max_counters])
            summary = pa.table([totals["stock_code"], counts], schema=batch.schema)
            summary = summary.filter(pc.greater(counts, 0))
        if summary is not None:
            yield from summary.to_batches()
            # Emit the partition's exact total as a sentinel row with a null stock code.
            yield pa.record_batch([[None], [partition_units]], schema=summary.schema)

    sales = filter_sales(lines, "stock_code").selectExpr(
        "stock_code", "cast(quantity as bigint) as units"
    )
    summaries = sales.mapInArrow(summarize_partition, "stock_code string, units bigint")
    merged = checkpoint(summaries.groupBy("stock_code").agg(*sum_columns("units")))
    total_units = merged.agg(total("units", col("stock_code").isNull())).first()[0]
    heavy_hitters = filter_not_null(merged, "stock_code").filter(
        col("units") >= total_units * (min_share - 1 / max_counters)
    )
    return heavy_hitters.withColumn("total_units", lit(total_units).cast("bigint"))


def sample_invoices(
    lines: DataFrame, rate: float = 0.05, min_per_country: int = 30, seed: int = 0
) -> DataFrame:
    """Return a sample of invoices stratified by country, with inverse-probability weights.

    Each country is sampled at ``rate``, raised if needed to yield about ``min_per_country``
    invoices. Selection hashes the seed and invoice number, so it is deterministic for a given seed.
    """
    invoices = checkpoint(
        filter_not_null(lines, "invoice_no")
        .groupBy("invoice_no", "country")
        .agg(
            count("*").alias("line_count"),
            amount_sum_or_zero("amount").alias("net_total"),
        )
        .groupBy("invoice_no")
        .agg(
            F.min("country").alias("country"),
            *sum_columns("line_count"),
            *amount_sums("net_total"),
        )
        .withColumn("stratum", struct("country"))
    )
    probability = least(lit(1.0), greatest(lit(rate), min_per_country / count("*")))
    probabilities = invoices.groupBy("stratum").agg(probability.alias("chance"))
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), "invoice_no"), 11) / 2.0**53
    sampled = join_lookup(invoices, probabilities, ["stratum"]).filter(
        uniform_hash < col("chance")
    )
    weight = (1 / col("chance")).alias("weight")
    return sampled.select("invoice_no", "country", weight, "line_count", "net_total")


def get_sampled_lines(lines: DataFrame, sample: DataFrame) -> DataFrame:
    """Return all lines of the invoices from :func:`sample_invoices`, with their sampling weights."""
    return join_lookup(lines, sample.select("invoice_no", "weight"), ["invoice_no"])
