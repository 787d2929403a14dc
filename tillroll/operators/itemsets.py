"""Exact frequent itemset mining over baskets.

Both operators take one row per ``basket`` and distinct ``item``. The input should be stored or
checkpointed because it is scanned several times.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.functions.aggregates import sum_columns, total
from tillroll.functions.evaluation import evaluate_once
from tillroll.operators.joins import Lookup, join_lookup, rows_per_task, spread
from tillroll.operators.ordering import with_position
from tillroll.storage.workspace import checkpoint

TILE_ITEMS = 512
# Each excluded basket lowers the candidate support threshold; other large baskets are tiled.
_MAX_SET_ASIDE = 8
# Basket sizes are estimated from a sample. The number of tiles does not affect the counts.
_SAMPLED_PER_TILE = 32
_MAX_SMALLINT = 2**15 - 1


def frequent_items(basket_items: DataFrame, min_support: int) -> Lookup:
    """Return each ``item`` found in at least ``min_support`` baskets and its ``baskets`` count."""
    counts = basket_items.groupBy("item").agg(count("*").alias("baskets"))
    return Lookup(counts.filter(col("baskets") >= min_support), ["item"])


def frequent_pairs(
    basket_items: DataFrame,
    min_support: int,
    items: Lookup | None = None,
    tile_items: int = TILE_ITEMS,
) -> DataFrame:
    """Return item pairs ``a`` < ``b`` with a ``baskets`` count of at least ``min_support``.

    Three optimizations avoid work that is quadratic in basket size while keeping counts exact:

    * Infrequent items are pruned first (pass :func:`frequent_items` if already computed).
    * Fewer than ``min_support`` baskets cannot make a pair frequent, so the largest baskets are
      excluded from candidate generation and only checked against candidates from the others.
    * Other large baskets are split into tiles, and a task processes two tiles at a time.

    Pairs are not shuffled individually. Items are ranked by descending frequency, and each gets a
    list of the more frequent items from every basket containing it. A pair is therefore fully
    counted in the partition of its rarer item, and that task emits only frequent pairs.
    """
    items = items or frequent_items(basket_items, min_support)
    ranked = with_position(items.rows, [], [desc("baskets"), "item"])
    item_ranks = Lookup(ranked.selectExpr("item", "int(position) as number"), ["item"])
    counts = checkpoint(
        _count_pairs(basket_items, items, item_ranks, min_support, tile_items)
    )

    items_by_rank = Lookup(item_ranks.rows, ["number"], stored=True)
    pairs = items_by_rank.join(
        items_by_rank.join(counts, item="x"), number="partner", item="y"
    )
    return pairs.select(
        least("x", "y").alias("a"), greatest("x", "y").alias("b"), "baskets"
    )


def frequent_sets(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return sorted ``items`` and the ``baskets`` count for frequent itemsets of size two or more.

    Itemsets grow by one item per pass. For each frequent ``prefix``, a pass keeps only the ``tail``
    of every basket containing it: the later items that could still extend it. Identical tails are
    merged with a count, so the data shrinks as itemsets grow and no prefix is confined to one task.
    """
    pairs = checkpoint(frequent_pairs(basket_items, min_support))
    level = pairs.selectExpr("array(a) as prefix", "b as item", "baskets")
    paired_items = pairs.selectExpr("explode(array(a, b)) as item").distinct()
    # These arrays contain only frequent items: at most (rows of basket_items / min_support).
    tails = (
        join_lookup(basket_items, paired_items, ["item"], "left_semi")
        .transform(spread, "basket")
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("tail"))
        .selectExpr("slice(tail, 1, 0) as prefix", "tail", "1L as baskets")
    )
    levels = [level]
    while True:
        extensions = level.groupBy("prefix").agg(
            collect_list("item").alias("followers")
        )
        extendable_prefixes = Lookup(
            extensions.filter(F.size("followers") >= 2), ["prefix"]
        )
        if not extendable_prefixes.row_count:
            break
        tails = checkpoint(_extend_prefixes(tails, extendable_prefixes))
        level = checkpoint(
            _count_extensions(tails).filter(col("baskets") >= min_support)
        )
        levels.append(level)
    itemsets = reduce(DataFrame.unionByName, levels)
    return itemsets.select(
        array_append("prefix", col("item")).alias("items"), "baskets"
    )


def _count_pairs(
    basket_items: DataFrame,
    items: Lookup,
    item_ranks: Lookup,
    min_support: int,
    tile_items: int,
) -> DataFrame:
    """Count ``baskets`` for each frequent pair of item ranks, with ``partner`` < ``number``."""
    samples_per_tile = min(tile_items, _SAMPLED_PER_TILE)
    sample = item_ranks.join(
        basket_items.sample(samples_per_tile / tile_items, seed=0), "left_semi"
    )
    sizes = sample.groupBy("basket").agg(
        ceil(count("*") / samples_per_tile).alias("tiles")
    )
    large = Lookup(sizes.filter(col("tiles") > 1), ["basket"])
    if not large.row_count:
        single_tile = item_ranks.join(basket_items).withColumn("tiles", lit(1))
        return _count_in_tiles(single_tile, items, min_support)

    largest = large.rows.orderBy(desc("tiles"), "basket")
    excluded_ids = [
        row.basket for row in largest.take(min(min_support - 1, _MAX_SET_ASIDE))
    ]
    is_excluded = col("basket").isin(excluded_ids)
    tiled = large.join(
        item_ranks.join(basket_items.filter(~is_excluded)), "left"
    ).fillna({"tiles": 1})
    candidates = _count_in_tiles(tiled, items, min_support - len(excluded_ids))

    excluded_by_item = item_ranks.join(basket_items.filter(is_excluded)).groupBy(
        "number"
    )
    item_index = Lookup(
        excluded_by_item.agg(collect_list("basket").alias("held_by")), ["number"]
    )
    joined = item_index.join(candidates, "left", held_by="with_a")
    joined = item_index.join(joined, "left", number="partner", held_by="with_b")
    support = col("baskets") + zeroifnull(
        array_size(array_intersect("with_a", "with_b"))
    )
    counts = joined.select("number", "partner", support.alias("baskets"))
    return counts.filter(col("baskets") >= min_support)


def _count_in_tiles(
    basket_items: DataFrame, items: Lookup, min_support: int
) -> DataFrame:
    """Count frequent pairs in tiled baskets, salting hot items to mitigate skew."""
    task_rows = rows_per_task(basket_items.sparkSession)
    size, num_hot_items, max_support = items.rows.agg(
        total("baskets"), count_if(col("baskets") > task_rows), F.max("baskets")
    ).first()
    lists = _build_partner_lists(basket_items, size).filter(
        col("number") > num_hot_items
    )
    counts = _count_partners(
        _shuffle_partner_lists(lists, size), min_support, num_hot_items
    )
    # Partners are more frequent items, so a hot item's partners are hot and the top item has none.
    if num_hot_items > 1:
        hot_lists = _build_partner_lists(
            basket_items.filter(col("number") <= num_hot_items), size
        )
        salt = pmod(xxhash64("basket"), lit(max_support // task_rows + 1))
        shuffled = _shuffle_partner_lists(
            hot_lists.withColumn("part", salt), size, "part"
        )
        partials = _count_partners(shuffled, min_support, num_hot_items)
        counts = counts.union(
            partials.groupBy("number", "partner").agg(*sum_columns("baskets"))
        )
    return counts.filter(col("baskets") >= min_support)


def _shuffle_partner_lists(lists: DataFrame, size: int, *salt_cols: str) -> DataFrame:
    """Repartition the ``partners`` lists by item ``number`` and any salt columns.

    These lists dominate the shuffle size, so each row carries only the list, with the item's number
    as its last and largest element. The list is cast to smallints whenever that number fits.
    """
    fits_smallint = col("number") <= _MAX_SMALLINT
    packed = lists.select(
        when(fits_smallint, col("listed").cast("array<smallint>")).alias("short"),
        when(~fits_smallint, col("listed")).alias("wide"),
        *salt_cols,
    )
    rank = coalesce(element_at("short", -1), element_at("wide", -1))
    shuffled = spread(packed, rank, *salt_cols, size=size)
    return shuffled.selectExpr("coalesce(short, wide) as listed").selectExpr(
        "element_at(listed, -1) as number",
        "slice(listed, 1, size(listed) - 1) as partners",
    )


def _build_partner_lists(basket_items: DataFrame, size: int) -> DataFrame:
    """Build a ``listed`` array for each item in each tile or pair of tiles of a basket.

    The array contains the item's lower-numbered partners, followed by its own ``number``.
    """
    replicated = basket_items.selectExpr(
        "basket",
        "number",
        "pmod(xxhash64(number), tiles) as tile",
        "explode(sequence(0, tiles - 1)) as facing",
    ).withColumns({"low": least("tile", "facing"), "high": greatest("tile", "facing")})
    tile_pair_keys = ["basket", "low", "high"]
    tile_pairs = (
        spread(replicated, *tile_pair_keys, size=size)
        .groupBy(*tile_pair_keys)
        .agg(
            expr("sort_array(collect_list(number) filter (where tile = low)) as lows"),
            expr("collect_list(number) filter (where tile != low) as highs"),
        )
    )
    cross_tile = "filter(if(index < size(lows), highs, lows), other -> other < number)"
    ranks = expr(
        f"if(low = high, slice(lows, 1, index + 1), concat({cross_tile}, array(number)))"
    )
    return (
        tile_pairs.selectExpr("*", "posexplode(concat(lows, highs)) as (index, number)")
        .filter("low != high or index > 0")
        .select("basket", "number", ranks.alias("listed"))
    )


def _count_partners(
    lists: DataFrame, min_support: int, num_hot_items: int
) -> DataFrame:
    """Count pairs per partition, keeping frequent pairs and all partial counts for hot items.

    The lists are sorted by item, so a task holds only one batch and one item's counts in memory.
    """

    def filter_pairs(pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        mask = (counts >= min_support) | (pairs >> 32 <= num_hot_items)
        rank, partner = (
            half.astype(np.int32) for half in np.divmod(pairs[mask], 2**32)
        )
        return pa.record_batch(
            {"number": rank, "partner": partner, "baskets": counts[mask]}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_pairs = pending_counts = np.empty(0, np.int64)
        for batch in filter(len, batches):
            ranks = batch["number"].to_numpy().astype(np.int64)
            partners = batch["partners"]
            packed = np.repeat(ranks << 32, partners.value_lengths().to_numpy())
            packed |= partners.flatten().to_numpy()
            pairs, counts = np.unique(
                np.concatenate([pending_pairs, packed]), return_counts=True
            )
            counts[np.searchsorted(pairs, pending_pairs)] += pending_counts - 1
            num_complete = np.searchsorted(pairs, ranks[-1] << 32)
            yield filter_pairs(pairs[:num_complete], counts[:num_complete])
            pending_pairs = pairs[num_complete:]
            pending_counts = counts[num_complete:]
        yield filter_pairs(pending_pairs, pending_counts)

    sorted_lists = lists.sortWithinPartitions("number")
    return sorted_lists.mapInArrow(
        count_partition, "number int, partner int, baskets bigint"
    )


def _expand_tails(tails: DataFrame) -> DataFrame:
    """Explode each tail, appending the item to the prefix and keeping later items as the tail."""
    return tails.selectExpr("*", "posexplode(tail) as (index, item)").selectExpr(
        "array_append(prefix, item) as prefix",
        "slice(tail, index + 2, size(tail)) as tail",
        "baskets",
    )


def _extend_prefixes(tails: DataFrame, extendable_prefixes: Lookup) -> DataFrame:
    extended = extendable_prefixes.join(_expand_tails(tails))
    pruned = extended.withColumn(
        "tail", evaluate_once(array_intersect("tail", "followers"))
    )
    return (
        pruned.filter(F.size("tail") >= 2)
        .groupBy("prefix", "tail")
        .agg(*sum_columns("baskets"))
    )


def _count_extensions(tails: DataFrame) -> DataFrame:
    candidates = _expand_tails(tails).withColumn("item", explode("tail"))
    return candidates.groupBy("prefix", "item").agg(*sum_columns("baskets"))
