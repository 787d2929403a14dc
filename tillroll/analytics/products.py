"""Product revenue rankings, ABC classification and entity resolution for stock codes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit, when

from tillroll.functions.money import (
    amount_sum,
    amount_sums,
    amount_sum_or_zero,
    to_cents,
    overflow_amount,
    combine_amount_parts,
    safe_divide,
)
from tillroll.functions.text import normalize_description
from tillroll.operators.cleaning import filter_sales
from tillroll.operators.graph import connected_components
from tillroll.operators.joins import join_lookup
from tillroll.operators.ordering import with_running_aggregates, top_n_per_group
from tillroll.storage.workspace import checkpoint


def get_top_products_by_country_month(lines: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` stock codes by revenue for each country and month."""
    group_cols = ["country", "year_month"]
    products = (
        filter_sales(lines, "stock_code")
        .groupBy(*group_cols, "stock_code")
        .agg(amount_sum("amount").alias("revenue"), F.sum("quantity").alias("units"))
    )
    top_products = top_n_per_group(
        products, group_cols, [desc("revenue"), "stock_code"], n
    )
    return top_products.select(*group_cols, "rank", "stock_code", "revenue", "units")


def assign_abc_classes(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign an ABC class to each product with positive revenue.

    The class depends on the cumulative revenue share of all higher-ranked products.
    """
    revenue = (
        filter_sales(lines, "stock_code")
        .groupBy("stock_code")
        .agg(amount_sum("amount"))
    )
    measures = {
        "codes": lit(1),
        "cents": to_cents("revenue"),
        "excess": overflow_amount("revenue"),
    }
    products = (
        revenue.toDF("stock_code", "revenue")
        .filter("revenue > 0")
        .withColumns(measures)
    )
    ranked = with_running_aggregates(
        products, [], [desc("revenue"), "stock_code"], sums=list(measures)
    )
    cumulative_revenue = combine_amount_parts(col("cents_so_far"), col("excess_so_far"))
    total_revenue = combine_amount_parts(col("cents_overall"), col("excess_overall"))

    def is_prior_share_below(percent: int) -> Column:
        diff_sql = "({0}_so_far - zeroifnull({0})) * 100 - {0}_overall * {1}"
        return (
            combine_amount_parts(
                *(expr(diff_sql.format(part, percent)) for part in ("cents", "excess"))
            )
            < 0
        )

    abc_class = when(is_prior_share_below(a_percent), "A").when(
        is_prior_share_below(b_percent), "B"
    )
    return ranked.select(
        "stock_code",
        "revenue",
        col("codes_so_far").alias("position"),
        safe_divide(cumulative_revenue, total_revenue).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def cluster_stock_codes(lines: DataFrame) -> DataFrame:
    """Cluster stock codes linked transitively by normalized description, with revenue per cluster."""
    descriptions = checkpoint(
        filter_sales(lines, "stock_code")
        .groupBy("stock_code", "description")
        .agg(amount_sum_or_zero("amount").alias("revenue"))
        .select(
            "stock_code",
            normalize_description(col("description")).alias("name"),
            "revenue",
        )
    )
    # Linking to the smallest code with the same name connects them all with one edge per code.
    named_codes = descriptions.filter(col("name") != "").select(
        "name", col("stock_code").alias("a")
    )
    edges = join_lookup(
        named_codes, named_codes.groupBy("name").agg(F.min("a").alias("b")), ["name"]
    )
    components = connected_components(edges.select("a", "b")).toDF(
        "stock_code", "component"
    )

    codes = checkpoint(
        descriptions.groupBy("stock_code")
        .agg(*amount_sums("revenue"))
        .join(components, "stock_code", "left")
        .withColumn("component", coalesce("component", "stock_code"))
    )
    clusters = codes.groupBy("component").agg(
        F.min("stock_code").alias("group_code"),
        count("*").alias("group_size"),
        amount_sum("revenue").alias("group_revenue"),
    )
    return join_lookup(codes.drop("revenue"), clusters, ["component"]).drop("component")
