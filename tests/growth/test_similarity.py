"""The similarity join prunes join keys that cannot produce a candidate pair of baskets."""

from itertools import combinations

from tests.support.compare import assert_same_rows, rows
from tests.test_operators import make_basket_items, random_baskets, table
from tillroll.operators import similarity


def test_join_keys_unique_to_one_basket_are_pruned(spark):
    originals = random_baskets(300, (10, 15, 25), 200)
    baskets = originals + [basket | {-1} for basket in originals[:5]]
    items = [
        (n, item, len(basket)) for n, basket in enumerate(baskets) for item in basket
    ]
    keys = similarity.generate_join_keys(
        table(spark, items, "basket int, item int, size long"), 0.8, 4
    )
    assert min(count for _, count in rows(keys.groupBy("key").count())) == 2


def test_finds_all_pairs_with_large_baskets_and_common_prefixes(spark, large_data):
    baskets = random_baskets(60, (10, 11, 12), 14)
    baskets += [frozenset(range(100, 100 + size)) for size in (18, 20, 21, 22, 60, 70)]
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(baskets), 2)
        if len(x & y) / len(x | y) >= 0.8
    ]
    assert_same_rows(
        similarity.find_similar_baskets(make_basket_items(spark, baskets), 0.8, 10),
        expected,
    )
