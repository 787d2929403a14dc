"""Market basket analysis. A basket is the set of stock codes sold under one invoice number."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, size

from tillroll.operators import graph, itemsets
from tillroll.operators.cleaning import filter_sales
from tillroll.operators.joins import spread
from tillroll.operators.similarity import find_similar_baskets
from tillroll.storage.workspace import checkpoint

MIN_PAIR_BASKETS = 5


def get_basket_items(lines: DataFrame) -> DataFrame:
    """Return the distinct (``basket``, ``item``) pairs as a checkpointed DataFrame."""
    sales = filter_sales(lines, "invoice_no", "stock_code")
    basket_items = sales.selectExpr("invoice_no as basket", "stock_code as item")
    # Range partitioning splits large baskets and keeps the others co-located, so they can be
    # partially aggregated before a shuffle.
    return checkpoint(spread(basket_items, "basket", "item", in_ranges=True).distinct())


def mine_pair_rules(lines: DataFrame, min_baskets: int = MIN_PAIR_BASKETS) -> DataFrame:
    """Mine association rules for product pairs found in at least ``min_baskets`` baskets.

    Returns the support, confidence in both directions and lift of each pair.
    """
    basket_items = get_basket_items(lines)
    total_baskets = _count_baskets(basket_items)
    items = itemsets.frequent_items(basket_items, min_baskets)
    pairs = checkpoint(itemsets.frequent_pairs(basket_items, min_baskets, items))
    pairs = items.join(
        items.join(pairs, item="a", baskets="with_a"), item="b", baskets="with_b"
    )
    count_ab, count_a, count_b = (
        col(c).cast("double") for c in ("baskets", "with_a", "with_b")
    )
    return pairs.select(
        col("a").alias("code_a"),
        col("b").alias("code_b"),
        "baskets",
        (count_ab / total_baskets).alias("support"),
        (count_ab / count_a).alias("confidence_ab"),
        (count_ab / count_b).alias("confidence_ba"),
        (count_ab * total_baskets / (count_a * count_b)).alias("lift"),
    )


def mine_frequent_itemsets(
    lines: DataFrame, min_baskets: int = 10, support_divisor: int = 1000
) -> DataFrame:
    """Return all frequent product itemsets.

    An itemset must appear in at least ``min_baskets`` baskets and have a support of at least
    ``1 / support_divisor``.
    """
    basket_items = get_basket_items(lines)
    total_baskets = _count_baskets(basket_items)
    frequent = itemsets.frequent_sets(
        basket_items, max(min_baskets, -(-total_baskets // support_divisor))
    )
    return frequent.select(
        col("items").alias("codes"),
        size("items").alias("set_size"),
        "baskets",
        (col("baskets") / total_baskets).alias("support"),
    )


def find_similar_invoices(
    lines: DataFrame, threshold: float = 0.8, min_codes: int = 10
) -> DataFrame:
    """Find invoice pairs with at least ``min_codes`` codes each and similarity >= ``threshold``."""
    return find_similar_baskets(
        get_basket_items(lines), threshold, min_codes
    ).selectExpr(
        "a as invoice_a",
        "b as invoice_b",
        "cast(shared as int) as shared_codes",
        "similarity",
    )


def compute_product_pagerank(
    lines: DataFrame, min_baskets: int = MIN_PAIR_BASKETS
) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, weighting edges by basket count."""
    pairs = itemsets.frequent_pairs(get_basket_items(lines), min_baskets)
    scores = graph.pagerank(pairs.withColumnRenamed("baskets", "weight"))
    return scores.withColumnRenamed("node", "stock_code")


def _count_baskets(basket_items: DataFrame) -> int:
    return basket_items.agg(count_distinct("basket")).first()[0]
