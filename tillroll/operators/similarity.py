"""An exact Jaccard similarity self-join on baskets that avoids comparing all pairs.

Baskets are joined on combinations of their rarest items (Wang et al., "Local similarity search
for unstructured text", 2016). Unrelated baskets rarely share such a join key, even as the number
of baskets grows over a fixed catalogue. No basket is ever collected into a single row.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillroll.operators.joins import (
    Lookup,
    find_hot_keys,
    is_hot_key,
    join_lookup,
    rows_per_task,
    salted_join,
    spread,
)
from tillroll.operators.ordering import with_position
from tillroll.storage.workspace import checkpoint

# Approximate chunk size for duplicate baskets, so pairing a large group is spread across tasks.
_COPIES_PER_RUN = 256
# Each extra item per key roughly doubles the key count and cuts false candidates to a third, so
# larger inputs use wider keys. The width does not affect the result.
_NARROWEST_KEY, _WIDEST_KEY = 4, 6
# Floating-point tolerance that stops an exact integer bound from rounding the wrong way.
_SLACK = 1e-9


def find_similar_baskets(
    basket_items: DataFrame, threshold: float, min_items: int
) -> DataFrame:
    """Return pairs ``a`` < ``b`` with ``similarity`` >= ``threshold`` and their ``shared`` count.

    ``basket_items`` has one row per ``basket`` and distinct ``item`` and should be checkpointed.
    Baskets are deduplicated by ``content`` hash before comparison and expanded again in the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    baskets = checkpoint(
        _compute_signatures(basket_items).filter(col("size") >= min_items)
    )
    deduped = checkpoint(
        baskets.groupBy("content", "size", "parity").agg(
            F.min("basket").alias("basket"), count("*").alias("copies")
        )
    )
    representatives = Lookup(
        deduped.select("basket", "size", "parity"), ["basket"], stored=True
    )
    items = checkpoint(representatives.join(basket_items))
    target_width = min(
        max(int(math.log10(deduped.count() + 1)), _NARROWEST_KEY), _WIDEST_KEY
    )
    width = max(1, min(target_width, math.ceil(min_items * threshold * (1 - _SLACK))))
    keys = checkpoint(generate_join_keys(items, threshold, width))
    overlaps = _count_shared_items(
        checkpoint(_find_candidate_pairs(keys, threshold)), basket_items
    )

    similarity = col("shared") / (col("sizes") - col("shared"))
    scored_pairs = overlaps.select("x", "y", "shared", similarity.alias("similarity"))
    exact_matches = deduped.filter("copies > 1").select(
        "basket", "basket", "size", lit(1.0)
    )
    matches = scored_pairs.filter(col("similarity") >= threshold).union(exact_matches)
    return _expand_to_basket_pairs(matches, baskets, deduped)


def generate_join_keys(items: DataFrame, threshold: float, width: int) -> DataFrame:
    """Generate rows of a join ``key`` and basket columns, such that similar baskets share a key.

    ``items`` has one row per ``basket`` and ``item``, with the basket's ``size``. Items are hashed
    into *m* classes. Of the rarest ``m * (k - 1) + 1`` items that two baskets share, *k* must fall
    into one class, and all are among the rarest of either basket. The keys are therefore the
    *k*-combinations of a class's rare items. Larger baskets use more classes, limiting keys to a
    few per item. ``width`` is *k* and must not exceed the minimum overlap of two similar baskets.
    Most keys occur in only one basket and are dropped before they are shuffled.
    """
    min_overlap = ceil(col("size") * threshold * (1 - _SLACK))

    def compute_class_bits(smaller_size: Column) -> Column:
        limit = least(
            smaller_size * (1 - threshold) / 2, (smaller_size * threshold - 1) / width
        )
        return floor(log2(greatest(limit, lit(1))))

    # The smaller basket of a pair sets the class count, so cover every possible partner size.
    levels = sequence(compute_class_bits(min_overlap), compute_class_bits(col("size")))
    item_counts = items.groupBy("item").agg(count("*").alias("holders"))
    ranked = _rank_items_by_rarity(items, Lookup(item_counts, ["item"]))
    num_classes = col("classes")
    basket_cols = items.drop("item").columns
    in_prefix = (
        col("position") <= col("size") - min_overlap + num_classes * (width - 1) + 1
    )
    token = F.hash(num_classes, "item").alias("pick")
    prefixes = (
        ranked.withColumn("level", explode(levels))
        .withColumn("classes", expr("shiftleft(1, int(level))"))
        .filter(in_prefix & (col("holders") > 1))
        .groupBy(
            *basket_cols,
            num_classes,
            pmod(xxhash64("item"), num_classes).alias("item_class"),
        )
        .agg(sort_array(collect_list(struct("position", token)))["pick"].alias("rest"))
        .filter(size("rest") >= width)
        .selectExpr(*basket_cols, "0L as key", "rest")
    )
    return _generate_combination_keys(checkpoint(prefixes), width)


def _rank_items_by_rarity(items: DataFrame, item_counts: Lookup) -> DataFrame:
    """Add each item's frequency (``holders``) and its ``position`` in its basket, rarest first.

    Oversized baskets are sorted across multiple tasks.
    """
    order_by = ["holders", "item"]
    is_oversized = col("size") > rows_per_task(items.sparkSession)
    row_count, oversized_row_count = items.agg(
        count("*"), count_if(is_oversized)
    ).first()
    regular = spread(
        item_counts.join(items.filter(~is_oversized)), "basket", size=row_count
    )
    position = row_number().over(Window.partitionBy("basket").orderBy(*order_by))
    ranked = regular.withColumn("position", position)
    if not oversized_row_count:
        return ranked
    oversized = with_position(
        item_counts.join(items.filter(is_oversized)), ["basket"], order_by
    )
    return ranked.unionByName(oversized.drop("positions"))


def _generate_combination_keys(prefixes: DataFrame, width: int) -> DataFrame:
    """Generate a ``key`` per ``width``-combination of ``rest``, dropping keys known to be unique.

    Identical combinations have the same first element (``lead``), so the arrays are partitioned by
    lead and then exploded, letting each task detect repeated keys locally. Hot leads that are too
    large for one task keep all their keys.
    """
    keys_per_row = math.prod((size("rest") - n) / (n + 1) for n in range(width))
    num_keys, num_leads = prefixes.agg(
        F.sum(keys_per_row), F.sum(size("rest") - width + 1)
    ).first()
    with_lead = _extend_keys(prefixes, width - 1).withColumn("lead", col("key"))

    def complete_keys(df: DataFrame) -> DataFrame:
        for remaining in reversed(range(width - 1)):
            df = _extend_keys(df, remaining)
        return df.drop("rest")

    task_leads = math.ceil(
        rows_per_task(prefixes.sparkSession) * (num_leads or 1) / (num_keys or 1)
    )
    hot_leads = find_hot_keys(with_lead, ["lead"], task_leads)
    is_hot = is_hot_key(["lead"], hot_leads)
    keys = complete_keys(spread(with_lead.filter(~is_hot), "lead", size=num_keys or 0))
    occurrences = count("*").over(Window.partitionBy("key", "lead"))
    shared = keys.withColumn("uses", occurrences).filter("uses > 1").drop("uses")
    if hot_leads.num_rows:
        shared = shared.unionByName(
            complete_keys(spread(with_lead.filter(is_hot), "basket", "lead"))
        )
    return shared.drop("lead")


def _extend_keys(df: DataFrame, remaining: int) -> DataFrame:
    """Explode ``rest``, hashing into ``key`` each element with at least ``remaining`` after it."""
    cols = df.drop("key", "rest").columns
    explode_sql = (
        f"posexplode(slice(rest, 1, size(rest) - {remaining})) as (place, pick)"
    )
    rest_sql = "slice(rest, place + 2, size(rest)) as rest"
    return df.selectExpr("*", explode_sql).selectExpr(
        *cols, "xxhash64(key, pick) as key", rest_sql
    )


def _compute_signatures(basket_items: DataFrame) -> DataFrame:
    """Compute each basket's size, 128-bit content hash and 64-bit parity bitmap."""
    digest = struct(
        *(bit_xor(xxhash64(lit(half), "item")).alias(half) for half in "lr")
    )
    return basket_items.groupBy("basket").agg(
        count("*").alias("size"),
        digest.alias("content"),
        expr("bit_xor(shiftleft(1L, pmod(hash(item), 64))) as parity"),
    )


def _find_candidate_pairs(keys: DataFrame, threshold: float) -> DataFrame:
    """Return pairs ``x``, ``y`` that could meet the threshold, with their combined ``sizes``."""
    entries = keys.select("key", struct("size", "basket", "parity"))
    smaller = entries.toDF("key", "x")
    larger = entries.toDF("key", "y")
    sizes = col("x.size") + col("y.size")
    # Each item in the symmetric difference of two baskets flips at most one parity bit.
    min_differences = bit_count(col("x.parity").bitwiseXOR(col("y.parity")))
    max_overlap = least("x.size", (sizes - min_differences) / 2)
    is_candidate = _at_least(max_overlap, sizes * threshold / (1 + threshold))
    return (
        salted_join(
            larger,
            smaller,
            ["key"],
            find_hot_keys(larger, ["key"], _COPIES_PER_RUN * 4),
        )
        .filter((col("x") < col("y")) & is_candidate)
        .select(
            col("x.basket").alias("x"), col("y.basket").alias("y"), sizes.alias("sizes")
        )
        .distinct()
    )


def _count_shared_items(candidates: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Count the items shared by ``x`` and ``y``. Both joins salt baskets with many candidates."""
    basket_ids = candidates.selectExpr("explode(array(x, y)) as basket").distinct()
    basket_items = checkpoint(
        Lookup(basket_ids, ["basket"]).join_sparse(basket_items, "left_semi")
    )
    hot_keys = find_hot_keys(candidates, ["x"], _COPIES_PER_RUN * 4)
    x_items = salted_join(
        candidates, basket_items.selectExpr("basket as x", "item"), ["x"], hot_keys
    )
    y_items = basket_items.selectExpr("basket as y", "item")
    join_keys = ["y", "item"]
    shared_items = salted_join(
        x_items, y_items, join_keys, find_hot_keys(x_items, join_keys)
    )
    return shared_items.groupBy("x", "y", "sizes").agg(count("*").alias("shared"))


def _expand_to_basket_pairs(
    matches: DataFrame, baskets: DataFrame, deduped: DataFrame
) -> DataFrame:
    """Expand matches between representative baskets (lowest ID per content) to all basket pairs."""
    representatives = deduped.selectExpr("content", "basket as first", "copies")
    chunk_id = pmod(xxhash64("basket"), ceil(col("copies") / _COPIES_PER_RUN))
    chunks = (
        join_lookup(baskets.select("content", "basket"), representatives, ["content"])
        .groupBy("first", chunk_id.alias("run"))
        .agg(collect_list("basket"))
    )
    with_x = spread(matches.join(chunks.toDF("x", "x_run", "xs"), "x"), "x", "x_run")
    chunk_pairs = spread(
        with_x.join(chunks.toDF("y", "y_run", "ys"), "y"), "x", "x_run", "y", "y_run"
    )
    return (
        chunk_pairs.withColumn("left", explode("xs"))
        .withColumn("right", explode("ys"))
        .filter((col("x") != col("y")) | (col("left") < col("right")))
        .select(
            least("left", "right").alias("a"),
            greatest("left", "right").alias("b"),
            "shared",
            "similarity",
        )
    )


def _at_least(value: Column, bound: Column) -> Column:
    return value >= bound * (1 - _SLACK)
