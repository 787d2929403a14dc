"""Recommend products that are frequently bought together with a customer's past purchases.

The model is a set of pairwise association rules. Scoring joins each customer's purchased products
to the rules, which avoids a cross join of customers and products.
"""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    desc,
    get,
    isnull,
    least,
    lit,
    rint,
    sort_array,
    sqrt,
    struct,
    when,
)

from tillroll.functions.aggregates import total
from tillroll.functions.dates import invoice_day
from tillroll.operators import itemsets
from tillroll.operators.cleaning import filter_not_null, filter_sales
from tillroll.operators.joins import (
    Lookup,
    find_hot_keys,
    is_hot_key,
    salted_join,
    spread,
)
from tillroll.operators.ordering import top_n_per_group, with_position
from tillroll.storage.files import child
from tillroll.storage.sinks import store
from tillroll.storage.workspace import checkpoint

# Pseudo-count added to the confidence denominator to avoid overconfident rules for rare products.
_PRIOR_BASKETS = 5
_HALF_LIFE_DAYS = 180
# Score contributions are quantised to whole units, so their sum is independent of order. One
# position in the popularity ranking is worth one unit, so popularity only breaks ties and backfills.
_SCORE_RESOLUTION = 2.0**-36
_POSITIONS_PER_ROW = 10_000
# Distinct candidates budgeted per purchase when sizing partitions; any more would spill.
_SCORES_PER_PURCHASE = 4
_CUSTOMER_PRODUCT_KEYS = ["customer_id", "stock_code"]


def build_order_items(lines: DataFrame, cutoff: date) -> DataFrame:
    """Return distinct customer, ``basket`` and ``item`` rows with ``age`` in days at the cutoff."""
    age = datediff(lit(cutoff), invoice_day())
    sales = filter_sales(lines, "stock_code", "customer_id", "invoice_ts").withColumn(
        "age", age
    )
    columns = "customer_id", "invoice_no as basket", "stock_code as item", "age"
    # Range partitioning splits skewed customers and co-locates every other customer's lines,
    # which improves compression.
    partitioned = spread(
        sales.selectExpr(*columns), "customer_id", "item", in_ranges=True
    )
    return checkpoint(partitioned.distinct())


def compute_interests(order_items: DataFrame) -> DataFrame:
    """Compute a recency-weighted ``interest`` score per customer and product.

    ``interest`` is null if there is no purchase before the cutoff. ``later`` flags a purchase on
    or after the cutoff.
    """
    past_age = when(col("age") > 0, col("age"))
    interest = sqrt(count(past_age)) * F.pow(0.5, F.min(past_age) / _HALF_LIFE_DAYS)
    grouped = order_items.withColumnRenamed("item", "stock_code").groupBy(
        *_CUSTOMER_PRODUCT_KEYS
    )
    return checkpoint(
        grouped.agg(interest.alias("interest"), (F.min("age") <= 0).alias("later"))
    )


@dataclass(frozen=True)
class Recommender:
    """Recommends products from association ``rules``, falling back to a ``popularity`` ranking."""

    rules: DataFrame
    popularity: DataFrame

    @classmethod
    def fit(
        cls,
        order_items: DataFrame,
        model_dir: str,
        min_baskets: int = 3,
        min_confidence: float = 0.08,
    ) -> Self:
        """Fit on the :func:`build_order_items` rows before the cutoff and save to ``model_dir``.

        ``min_baskets`` and ``min_confidence`` are a rule's minimum support count and confidence.
        """
        training = order_items.filter(col("age") > 0)
        buyer_counts = training.groupBy(col("item").alias("stock_code")).agg(
            count_distinct("customer_id").alias("buyers")
        )
        popularity = with_position(buyer_counts, [], [desc("buyers"), "stock_code"])
        return cls(
            store(
                _mine_association_rules(training, min_baskets, min_confidence),
                child(model_dir, "rules"),
            ),
            store(
                popularity.select("position", "stock_code"),
                child(model_dir, "popularity"),
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a saved model from ``model_dir``."""
        return cls(
            *(
                spark.read.parquet(child(model_dir, name))
                for name in ("rules", "popularity")
            )
        )

    def recommend(self, interests: DataFrame, n: int = 10) -> DataFrame:
        """Return the top ``n`` unpurchased products for each customer with a purchase history."""
        return self._best_unbought(_filter_purchased(interests), self.rules, n)

    def quality(
        self, interests: DataFrame, recommendations: DataFrame, n: int = 10
    ) -> dict:
        """Count recommendations bought on or after the cutoff, against a popularity baseline."""
        purchases = _filter_purchased(interests).withColumn("interest", lit(0.0))
        baseline = self._best_unbought(purchases, self.rules.limit(0), n)
        combined = recommendations.selectExpr(
            *_CUSTOMER_PRODUCT_KEYS, "true as ours"
        ).union(baseline.selectExpr(*_CUSTOMER_PRODUCT_KEYS, "false"))
        hits = combined.join(
            interests.filter("later"), _CUSTOMER_PRODUCT_KEYS, "left_semi"
        ).selectExpr("count_if(ours) as hits", "count_if(not ours) as baseline_hits")
        return hits.first().asDict()

    def _best_unbought(
        self, purchases: DataFrame, rules: DataFrame, n: int
    ) -> DataFrame:
        """Return each customer's top ``n`` new products, scored by ``rules`` and popularity.

        Candidates far outnumber purchases, so they are shuffled as arrays in one row per purchase,
        encoded by popularity position, and exploded in the task that aggregates them. A sort-merge
        join keeps a product's identical arrays adjacent, so they compress well.
        """
        popularity_lookup = Lookup(self.popularity, ["position"], stored=True)
        rule_arrays = self._by_product(rules).hint("merge")
        join_keys = ["stock_code"]
        rule_candidates = salted_join(
            purchases.drop("later"),
            rule_arrays,
            join_keys,
            find_hot_keys(purchases, join_keys),
        ).drop(*join_keys)
        candidates = rule_candidates.unionByName(
            _popular_candidate_ranges(purchases, n), allowMissingColumns=True
        )
        estimated_rows = purchases.count() * _SCORES_PER_PURCHASE

        hot_customers = find_hot_keys(purchases, ["customer_id"])
        is_hot = is_hot_key(["customer_id"], hot_customers)
        regular_candidates = spread(
            candidates.filter(~is_hot), "customer_id", size=estimated_rows
        )
        top_candidates = _select_top_candidates(
            regular_candidates, popularity_lookup.row_count, n
        )
        if hot_customers.num_rows:
            hot_candidates = spread(
                candidates.filter(is_hot), "customer_id", "first", "positions"
            )
            top_candidates = top_candidates.union(
                _select_top_candidates(hot_candidates, popularity_lookup.row_count, n)
            )
        with_stock_codes = popularity_lookup.join(checkpoint(top_candidates)).drop(
            "position"
        )
        top_products = top_n_per_group(
            with_stock_codes, ["customer_id"], [desc("score"), "stock_code"], n
        )
        return top_products.select("customer_id", "rank", "stock_code", "score")

    def _by_product(self, rules: DataFrame) -> DataFrame:
        """Collect each product's rules into arrays of consequent ``positions`` and ``confidences``.

        Each product also lists itself with a null confidence, which marks it as already purchased.
        """
        position_lookup = Lookup(self.popularity, ["stock_code"], stored=True)
        consequents = position_lookup.join(rules, stock_code="bought_with")
        entries = consequents.unionByName(self.popularity, allowMissingColumns=True)
        sorted_rules = sort_array(collect_list(struct("confidence", "position"))).alias(
            "rules"
        )
        rule_arrays = entries.groupBy("stock_code").agg(sorted_rules)
        columns = (
            "stock_code",
            "rules.position as positions",
            "rules.confidence as confidences",
        )
        return rule_arrays.selectExpr(*columns)


def _mine_association_rules(
    training: DataFrame, min_baskets: int, min_confidence: float
) -> DataFrame:
    basket_lines = filter_not_null(training, "basket").select("basket", "item")
    basket_items = checkpoint(
        spread(basket_lines, "basket", "item", in_ranges=True).distinct()
    )
    items = itemsets.frequent_items(basket_items, min_baskets)
    pairs = checkpoint(itemsets.frequent_pairs(basket_items, min_baskets, items))
    directed_pairs = pairs.selectExpr(
        "stack(2, a, b, b, a) as (item, bought_with)", "baskets as joint"
    )
    confidence = (col("joint") / (col("baskets") + _PRIOR_BASKETS)).alias("confidence")
    return (
        items.join(directed_pairs)
        .select(col("item").alias("stock_code"), "bought_with", confidence)
        .filter(col("confidence") >= min_confidence)
    )


def _filter_purchased(interests: DataFrame) -> DataFrame:
    return interests.filter(col("interest").isNotNull())


def _popular_candidate_ranges(purchases: DataFrame, n: int) -> DataFrame:
    """Return ranges of top popularity positions, enough for ``n`` new products per customer."""
    limits = purchases.groupBy("customer_id").agg((count("*") + n).alias("last"))
    ranges = limits.selectExpr(
        "*", f"explode(sequence(1, last, {_POSITIONS_PER_ROW})) as first"
    )
    return ranges.withColumn(
        "last", least("last", col("first") + _POSITIONS_PER_ROW - 1)
    )


def _select_top_candidates(
    candidates: DataFrame, product_count: int, n: int
) -> DataFrame:
    """Score candidates and return each customer's top ``n`` positions, including ties.

    A null ``steps`` value marks an already purchased product, which is excluded.
    """
    rule_units = rint(col("interest") * get("confidences", "index") / _SCORE_RESOLUTION)
    score_units = when(isnull("first"), rule_units).otherwise(
        product_count - col("position") + 1
    )
    explode_expr = (
        "posexplode(coalesce(positions, sequence(first, last))) as (index, position)"
    )
    scores = (
        candidates.selectExpr("*", explode_expr)
        .filter(col("position") <= product_count)
        .withColumn("steps", score_units)
        .groupBy("customer_id", "position")
        .agg(
            (total("steps") * _SCORE_RESOLUTION).alias("score"),
            bool_or(isnull("steps")).alias("owned"),
        )
        .filter("not owned")
    )
    rank = F.rank().over(Window.partitionBy("customer_id").orderBy(desc("score")))
    return (
        scores.withColumn("place", rank)
        .filter(col("place") <= n)
        .drop("owned", "place")
    )
