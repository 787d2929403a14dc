"""Check operators against brute-force results with their large-data code paths enabled."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import asc, col, desc, expr, spark_partition_id

from tests.support.compare import (
    assert_same_rows,
    physical_plan,
    rows,
    run_reference_sql,
)
from tillroll.operators import graph, itemsets, joins, ordering, similarity
from tillroll.operators.sieve import BloomFilter
from tillroll.plans.products import product_centrality
from tillroll.storage.workspace import checkpoint


def table(spark, values, schema):
    return checkpoint(spark.createDataFrame(list(values), schema))


def make_basket_items(spark, baskets):
    pairs = (
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    )
    return table(spark, pairs, "basket int, item int")


def random_baskets(num_baskets, sizes, num_items):
    rng = random.Random(num_baskets)
    return [
        frozenset(rng.sample(range(num_items), rng.choice(sizes)))
        for _ in range(num_baskets)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_non_broadcast_lookup_matches_plain_join(spark, large_data, how):
    keys = ["hot"] * 200 + [None] * 50 + ["a", "b", "absent"]
    facts = table(
        spark, ((key, n % 40) for n, key in enumerate(keys)), "key string, n int"
    )
    dimension = table(
        spark, [("hot", 1), ("a", 2), ("b", 3), (None, 4)], "key string, value int"
    )
    lookup = joins.Lookup(dimension, ["key"])
    assert not lookup.fits
    assert_same_rows(lookup.join(facts, how), rows(facts.join(dimension, "key", how)))
    assert_same_rows(
        lookup.join_sparse(facts, how), rows(facts.join(dimension, "key", how))
    )


@pytest.mark.parametrize("size", [0, 3, 20_000])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, size):
    bloom_filter = BloomFilter(spark.range(size), ["id"], size)
    candidates, unmatched = bloom_filter.split(spark.range(100_000), ["id"], "block")
    assert candidates.filter(col("id") < size).count() == size
    assert candidates.count() == 100_000 - unmatched.count() <= size + 1500


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_applies_bloom_filter_before_shuffle(spark, large_data, how):
    joined = joins.Lookup(spark.range(10), ["id"]).join_sparse(spark.range(1000), how)
    plan = physical_plan(joined)
    assert (
        plan.index("SortMergeJoin")
        < plan.index("Exchange")
        < plan.index("BroadcastHashJoin")
    )


def test_sparse_join_matches_keys_of_different_types(spark, large_data):
    lookup = joins.Lookup(spark.range(10).selectExpr("int(id) as id"), ["id"])
    assert lookup.join_sparse(spark.range(1000)).count() == 10


def test_join_lookup_salts_hot_keys_and_broadcasts_small_lookups(
    spark, large_data, configure
):
    facts = spark.range(400).selectExpr("id", "id div 400 as key")
    dimension = spark.range(1).toDF("key")
    joined = joins.join_lookup(facts, dimension, ["key"])
    assert max(n for _, n in rows(joined.groupBy(spark_partition_id()).count())) < 200
    configure({joins.BROADCAST_BYTES_SETTING: "1000"})
    assert "SortMergeJoin" not in physical_plan(
        joins.join_lookup(facts, dimension, ["key"])
    )


def test_salting_spreads_identical_rows_across_partitions(spark, large_data, configure):
    configure({joins.HOT_KEY_ROWS_SETTING: "1000"})
    facts = checkpoint(
        spark.range(100_000, numPartitions=1).selectExpr("0L as key", "'x' as v")
    )
    joined = joins.join_lookup(facts, spark.range(1).toDF("key"), ["key"])
    row_counts = [n for _, n in rows(joined.groupBy(spark_partition_id()).count())]
    assert (
        sum(row_counts) == 100_000 and len(row_counts) == 8 and max(row_counts) < 25_000
    )


def test_salting_is_independent_of_row_order_within_partition(spark, large_data):
    facts = spark.range(600, numPartitions=1).selectExpr(
        "id", "id % 7 as v", "0L as key"
    )
    hot_keys = joins.find_hot_keys(facts, ["key"])
    dimension = spark.range(1).toDF("key")

    def get_partition_assignments(order):
        df = checkpoint(facts.sortWithinPartitions(order).drop("id"))
        return joins.salted_join(df, dimension, ["key"], hot_keys).select(
            "v", spark_partition_id()
        )

    assert_same_rows(
        get_partition_assignments(asc("id")),
        rows(get_partition_assignments(desc("id"))),
    )


def test_find_hot_keys_does_not_limit_key_count(spark):
    facts = spark.range(30_000).selectExpr("id % 3000 as key")
    hot_keys = joins.find_hot_keys(facts, ["key"], task_rows=5)
    assert hot_keys.num_rows > 2980 and set(hot_keys["tasks"].to_pylist()) == {2}


def test_salting_preserves_fact_columns(spark, large_data):
    facts = spark.range(100).selectExpr(
        "0L as key", "id as _salt", "map(1, id) as `a.b`"
    )
    joined = joins.join_lookup(facts, spark.range(1).toDF("key"), ["key"])
    assert sorted(rows(joined), key=lambda row: row[1]) == rows(facts)


def test_running_aggregates_carry_across_blocks(spark, large_data):
    rng = random.Random(0)
    values = [
        (
            rng.choice(("hot", "hot", "hot", None, "b")),
            step,
            rng.choice((None, -5, 1, step)),
        )
        for step in range(300)
    ]
    result = ordering.with_running_aggregates(
        table(spark, values, "key string, step int, v int").withColumn("w", col("v")),
        ["key"],
        ["step"],
        sums=["v"],
        maxima=["w"],
    )

    def get_prefix(key, step=300):
        return [v for k, s, v in values if k == key and s <= step and v is not None]

    assert_same_rows(
        result.select("step", "v_so_far", "w_so_far", "v_overall"),
        (
            (
                s,
                sum(get_prefix(k, s)),
                max(get_prefix(k, s), default=None),
                sum(get_prefix(k)),
            )
            for k, s, _ in values
        ),
    )


def test_percentiles_are_exact(spark, large_data):
    rng = random.Random(0)
    groups = {
        None: [rng.randrange(60) for _ in range(333)],
        "one": [7],
        "four": [1, 2, 3, 4],
    }
    df = table(
        spark, ((k, v) for k, vs in groups.items() for v in vs), "key string, v int"
    )
    percentiles = {"p1": 1, "p50": 50, "p75": 75, "p100": 100}
    assert_same_rows(
        ordering.exact_percentiles(df, ["key"], "v", percentiles),
        (
            (
                key,
                len(vs),
                *(sorted(vs)[-(-len(vs) * p // 100) - 1] for p in percentiles.values()),
            )
            for key, vs in groups.items()
        ),
    )


@pytest.mark.parametrize("task_rows", ["1", "40", "1000"])
def test_connected_components_handles_long_chains_stars_and_cycles(
    spark, configure, task_rows
):
    configure({joins.HOT_KEY_ROWS_SETTING: task_rows})
    chain = [(n, n + 1) for n in range(200)]
    star = [(1000, n) for n in range(1001, 1100)]
    cycles = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (3000, 3000)]
    components = defaultdict(set)
    edges = table(spark, chain + star + cycles, "a int, b int")
    for node, component in rows(graph.connected_components(edges)):
        components[component].add(node)
    assert all(component in nodes for component, nodes in components.items())
    expected = [set(range(201)), set(range(1000, 1100)), {2000, 2001, 2002}]
    assert sorted(components.values(), key=min) == expected


def assert_solves_pagerank(actual, edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[nodes.index(a), nodes.index(b)] = weights[
            nodes.index(b), nodes.index(a)
        ] = weight
    system = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    expected = np.linalg.solve(system, np.full(len(nodes), 0.15 / len(nodes)))

    actual = sorted(rows(actual))
    assert [row[:2] for row in actual] == list(
        zip(nodes, np.count_nonzero(weights, axis=0))
    )
    np.testing.assert_allclose([row[2] for row in actual], expected, rtol=1e-3)


def test_pagerank_solves_linear_system(spark, configure):
    configure({joins.HOT_KEY_ROWS_SETTING: "50"})
    rng = random.Random(0)
    edges = [(0, leaf, rng.randrange(5, 500)) for leaf in range(1, 150)]
    edges += [(n, n + 1, 5) for n in range(149, 180)] + [(181, 182, 9)]
    assert_solves_pagerank(
        graph.pagerank(table(spark, edges, "a int, b int, weight int")), edges
    )


def test_product_centrality_matches_pagerank_of_frequent_pairs(spark, odd_tables):
    edges = [rule[:3] for rule in run_reference_sql("basket_pair_rules", odd_tables)[1]]
    assert_solves_pagerank(product_centrality(spark, odd_tables), edges)


@pytest.mark.parametrize(
    ("min_baskets", "tile_items"), [(1, 4), (5, 4), (12, 7), (3, 512)]
)
def test_frequent_pairs_are_exact_for_any_tile_size(spark, min_baskets, tile_items):
    baskets = random_baskets(80, (1, 2, 3, 6), 30) + random_baskets(14, (20, 28), 30)
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [(*pair, n) for pair, n in counts.items() if n >= min_baskets]
    actual = itemsets.frequent_pairs(
        make_basket_items(spark, baskets), min_baskets, tile_items=tile_items
    )
    assert expected
    assert_same_rows(actual, expected)


def test_frequent_itemsets_have_no_size_limit(spark):
    baskets = random_baskets(60, (1, 3, 5), 10) + [frozenset(range(2, 9))] * 4
    counts = Counter(
        subset
        for basket in baskets
        for size in range(2, len(basket) + 1)
        for subset in combinations(sorted(basket), size)
    )
    expected = [(list(subset), n) for subset, n in counts.items() if n >= 4]
    assert_same_rows(
        itemsets.frequent_sets(make_basket_items(spark, baskets), 4), expected
    )


@pytest.mark.parametrize(
    ("threshold", "width"), [(0.5, 4), (0.8, 4), (1.0, 4), (0.8, 6)]
)
def test_similarity_join_finds_all_similar_pairs(spark, monkeypatch, threshold, width):
    min_items = 2 * width - 4
    monkeypatch.setattr(similarity, "_NARROWEST_KEY", width)
    monkeypatch.setattr(similarity, "_COPIES_PER_RUN", 3)
    baskets = (
        random_baskets(150, (3, 4, 8, 9, 10, 12), 15) + [frozenset(range(10))] * 11
    )
    baskets += [frozenset(range(100, 100 + size)) for size in (200, 249, 250, 251)]
    rng = random.Random(0)
    for size in (16, 20, 24, 39, 44, 80):
        item_ids = range(1000 * size, 1000 * size + size + 3)
        baskets += [
            frozenset(rng.sample(item_ids, size - delta))
            for delta in (0, 0, 1, 2, 4, 8)
        ]
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(baskets), 2)
        if min(len(x), len(y)) >= min_items and len(x & y) / len(x | y) >= threshold
    ]
    actual = similarity.find_similar_baskets(
        make_basket_items(spark, baskets), threshold, min_items
    )
    assert_same_rows(actual, expected)


def test_similarity_join_scales_linearly_for_fixed_catalogue(spark):
    def count_candidate_pairs(num_baskets):
        originals = random_baskets(num_baskets, (10, 12, 15, 25), 600)
        baskets = originals + [
            basket | {-1 - n} for n, basket in enumerate(originals[::10])
        ]
        item_rows = [
            (n, item, len(basket))
            for n, basket in enumerate(baskets)
            for item in basket
        ]
        items = table(spark, item_rows, "basket int, item int, size long")
        key_counts = similarity.generate_join_keys(items, 0.8, 4).groupBy("key").count()
        return key_counts.agg(expr("sum(count * (count - 1) / 2)")).first()[0]

    assert count_candidate_pairs(4000) < 2.4 * count_candidate_pairs(2000)
