"""Item pairs are shuffled as compact arrays, and only the counts of hot items are reshuffled."""

from collections import Counter
from itertools import combinations

import pytest

from tests.support.compare import assert_same_rows
from tests.support.tables import make_cleaned_lines, make_line
from tests.test_operators import make_basket_items, random_baskets
from tillroll.analytics.baskets import mine_pair_rules
from tillroll.operators import itemsets, joins
from tillroll.storage.workspace import checkpoint


@pytest.mark.parametrize("hot", [set(), {-1}, {-1, -2}])
def test_shuffles_under_three_bytes_per_pair(spark, configure, shuffled_bytes, hot):
    configure({joins.HOT_KEY_ROWS_SETTING: "200"})
    baskets = [basket | hot for basket in random_baskets(600, [40], 1000)]
    items = make_basket_items(spark, baskets)
    result = []
    num_bytes = shuffled_bytes(
        lambda: result.extend(itemsets.frequent_pairs(items, 2).collect())
    )
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    assert sorted(result) == sorted((*pair, n) for pair, n in counts.items() if n >= 2)
    assert num_bytes < 3 * counts.total()


def test_pairs_are_exact_when_item_count_exceeds_smallint_range(spark):
    items = spark.range(33_000).selectExpr(
        "id as basket", "explode(array(id, id + 1)) as item"
    )
    result = itemsets.frequent_pairs(checkpoint(items), 1).collect()
    assert sorted(result) == [(item, item + 1, 1) for item in range(33_000)]


def test_rules_ignore_null_keys_and_duplicate_lines(spark):
    codes = ("A", "A", "", None)
    lines = [
        make_line(invoice_no=invoice_no, stock_code=code)
        for invoice_no in (1, 2, None)
        for code in codes
    ]
    sales = make_cleaned_lines(
        spark, *lines, make_line(invoice_no=3), make_line(invoice_no=4, stock_code=None)
    )
    assert_same_rows(mine_pair_rules(sales, 2), [("", "A", 2, 2 / 3, 1.0, 2 / 3, 1.0)])
    assert mine_pair_rules(make_cleaned_lines(spark)).isEmpty()
