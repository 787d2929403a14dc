"""Product analytics jobs: revenue, pricing, returns and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import baskets, prices, products, returns
from tillroll.plans.inputs import read_history


def top_products_per_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue for each country and month."""
    return products.get_top_products_by_country_month(read_history(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of revenue."""
    return products.assign_abc_classes(read_history(spark, data_dir))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stock codes of renamed products so that rankings don't split a product."""
    return products.cluster_stock_codes(read_history(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each product's price periods from the prices charged."""
    return prices.build_price_history(read_history(spark, data_dir))


def price_outlier_lines(
    spark: SparkSession, data_dir: str, factor: float = prices.OUTLIER_FACTOR
) -> DataFrame:
    """Find sales priced more than ``factor`` times above or below the product's reference price."""
    return prices.find_price_outliers(read_history(spark, data_dir), factor)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity from line-level quantities and prices."""
    return prices.estimate_elasticity(read_history(spark, data_dir))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's return rate (units returned over units sold) and net revenue."""
    return returns.product_return_rates(read_history(spark, data_dir))


def return_to_sale_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to its preceding purchase to verify refunds and find unmatched returns."""
    return returns.match_to_sales(read_history(spark, data_dir))


def return_fifo_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate returned units to sale dates in FIFO order, to book them in the right period."""
    return returns.allocate_fifo(read_history(spark, data_dir))


def net_sales_by_sale_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly net sales, booking each refund in the month of the original sale."""
    return returns.net_sales_by_sale_month(read_history(spark, data_dir))


def stock_write_offs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stock write-offs per product, valued at the product's reference price."""
    return prices.summarize_write_offs(read_history(spark, data_dir))


def basket_pair_rules(
    spark: SparkSession, data_dir: str, min_baskets: int = baskets.MIN_PAIR_BASKETS
) -> DataFrame:
    """Mine pairwise association rules, with support, confidence and lift, for cross-selling."""
    return baskets.mine_pair_rules(read_history(spark, data_dir), min_baskets)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all frequent itemsets as candidates for product bundles."""
    return baskets.mine_frequent_itemsets(read_history(spark, data_dir))


def similar_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices with nearly identical product sets, such as duplicate or recurring orders."""
    return baskets.find_similar_invoices(read_history(spark, data_dir))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return baskets.compute_product_pagerank(read_history(spark, data_dir))
