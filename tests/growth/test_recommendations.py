"""Pair counts and recommendation scores are aggregated without shuffling a row per contribution."""

from collections import Counter
from itertools import combinations

from tests.support.compare import assert_same_rows
from tests.test_operators import make_basket_items, random_baskets, table
from tillroll.models.recommendations import Recommender
from tillroll.operators import itemsets, joins

RULES_SCHEMA = "stock_code string, bought_with string, confidence double"
INTERACTIONS_SCHEMA = (
    "customer_id long, stock_code string, interest double, later boolean"
)


def make_recommender_inputs(spark, num_products, rules_per_product, purchases):
    consequents = enumerate(
        random_baskets(num_products, [rules_per_product], num_products)
    )
    rules = [
        (str(a), str(b), (1 + b % 3) / 4)
        for a, items in consequents
        for b in items - {a}
    ]
    ranking = [(n + 1, str(n)) for n in range(num_products)]
    popularity = table(spark, ranking, "position long, stock_code string")
    interactions = [
        (n, str(code), 0.5, False)
        for n, codes in enumerate(purchases)
        for code in codes
    ]
    return (
        Recommender(table(spark, rules, RULES_SCHEMA), popularity),
        table(spark, interactions, INTERACTIONS_SCHEMA),
        rules,
    )


def test_shuffle_bytes_per_pair_are_bounded(spark, shuffled_bytes):
    items = make_basket_items(spark, random_baskets(200, [100], 2000))
    assert (
        shuffled_bytes(lambda: itemsets.frequent_pairs(items, 5).count())
        < 7 * 200 * 4950
    )


def test_partial_pair_counts_are_merged_for_hot_items(spark, large_data):
    baskets = [basket | {-1, -2} for basket in random_baskets(90, (1, 3, 9), 30)]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    result = itemsets.frequent_pairs(make_basket_items(spark, baskets), 4, tile_items=8)
    assert_same_rows(result, [(*pair, n) for pair, n in counts.items() if n >= 4])


def test_pair_counts_accumulate_across_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "64"})
    baskets = random_baskets(90, (1, 3, 9), 30)
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    result = itemsets.frequent_pairs(make_basket_items(spark, baskets), 4)
    assert_same_rows(result, [(*pair, n) for pair, n in counts.items() if n >= 4])


def test_shuffle_bytes_per_score_contribution_are_bounded(
    spark, configure, shuffled_bytes
):
    configure(
        {
            joins.BROADCAST_BYTES_SETTING: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    model, interactions, _ = make_recommender_inputs(
        spark, 400, 100, random_baskets(2000, [10], 400)
    )
    assert (
        shuffled_bytes(lambda: model.recommend(interactions).count())
        < 3 * 2000 * 10 * 100
    )


def test_top_k_is_exact_for_short_and_long_purchase_histories(spark, large_data):
    purchases = [*random_baskets(40, (1, 2, 5), 120), frozenset(range(10, 100))]
    model, interactions, rules = make_recommender_inputs(spark, 120, 30, purchases)
    expected = []
    for customer, purchased in enumerate(purchases):
        scores = Counter(
            {str(n): (120 - n) * 2.0**-36 for n in range(len(purchased) + 4)}
        )
        for antecedent, consequent, confidence in rules:
            if int(antecedent) in purchased:
                scores[consequent] += 0.5 * confidence
        ranked = sorted(
            (-score, code)
            for code, score in scores.items()
            if int(code) not in purchased
        )
        expected += [
            (customer, n + 1, code, -score)
            for n, (score, code) in enumerate(ranked[:4])
        ]
    assert_same_rows(model.recommend(interactions, 4), expected)
