"""Product categories learned from descriptions and co-purchases.

Descriptions alone would group products by colour as readily as by type, so words are first
embedded by co-purchase: TEAPOT ends up near MUG, while a colour, which co-occurs with everything,
ends up near the origin. A product's embedding is the normalised sum of its word embeddings, and
k-means clusters the products.
"""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    regexp_extract_all,
    sort_array,
    sqrt,
    struct,
    upper,
)

from tillroll.analytics import reports
from tillroll.analytics.baskets import MIN_PAIR_BASKETS, get_basket_items
from tillroll.analytics.totals import Totals
from tillroll.functions.aggregates import sum_columns
from tillroll.functions.money import amount_sum, amount_sum_or_zero, safe_divide
from tillroll.models.clustering import fit_centres, nearest_centre
from tillroll.operators.itemsets import frequent_pairs
from tillroll.operators.joins import Lookup, join_lookup, spread
from tillroll.operators.ordering import top_n_per_group
from tillroll.storage.workspace import checkpoint

UNCATEGORISED = "uncategorised"

# Coordinates are rounded to integers at this scale, so their sums don't depend on row order.
_ROUNDING_SCALE = 10**10
_POWER_ITERATIONS = 8
# Spectral shift: each step keeps this much of a word's vector, so negative eigenvalues don't dominate.
_INERTIA = 0.5
_ZERO_TOLERANCE = 1e-7
_LABEL_WORDS = 3
_KMEANS_RESTARTS = 3


def categorise(lines: DataFrame, num_categories: int = 8) -> DataFrame:
    """Return each sold product with its ``revenue``, ``category`` and most distinctive ``keyword``.

    The category is null if no word in the product's description could be embedded.
    """
    words = array_distinct(
        regexp_extract_all(upper("description"), lit(r"\p{L}{3,}"), 0)
    )
    product_revenue = reports.product_revenue_with_dim(Totals(lines))
    products = checkpoint(
        product_revenue.select("stock_code", "revenue", words.alias("words"))
    )
    pairs = checkpoint(frequent_pairs(get_basket_items(lines), MIN_PAIR_BASKETS))
    edges = checkpoint(_build_word_edges(products, pairs))

    points = checkpoint(_embed_products(products, _embed_words(edges, num_categories)))
    centres = sorted(fit_centres(points, num_categories, _KMEANS_RESTARTS))
    assignments = points.select(
        "stock_code", nearest_centre(centres)["index"].alias("category"), "keyword"
    )
    return products.drop("words").join(assignments, "stock_code", "left")


def revenue_by_category(products: DataFrame) -> DataFrame:
    """Return product count, revenue and revenue share per category, labelled by top keywords."""
    keyword_counts = products.groupBy("category", "keyword").count()
    top_keywords = top_n_per_group(
        keyword_counts, ["category"], [desc("count"), "keyword"], _LABEL_WORDS
    )
    label = array_join(
        sort_array(collect_list(struct("rank", "keyword")))["keyword"], ", "
    )
    totals = products.groupBy("category").agg(
        count("stock_code").alias("products"),
        amount_sum_or_zero("revenue").alias("revenue"),
    )
    labels = top_keywords.groupBy("category").agg(label.alias("label"))
    return totals.join(labels, "category", "left").select(
        "category",
        coalesce("label", lit(UNCATEGORISED)).alias("label"),
        "products",
        "revenue",
        safe_divide(
            col("revenue"), amount_sum("revenue", over=Window.partitionBy())
        ).alias("share"),
    )


def _build_word_edges(products: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count (``word``, ``other``) co-occurrences across product pairs, excluding shared words."""
    words_lookup = Lookup(
        products.select("stock_code", "words"), ["stock_code"], stored=True
    )
    with_a_words = words_lookup.join(pairs, stock_code="a", words="in_a")
    return (
        words_lookup.join(with_a_words, stock_code="b", words="in_b")
        .selectExpr("array_except(in_a, in_b) as a", "array_except(in_b, in_a) as b")
        .selectExpr("stack(2, a, b, b, a) as (own, others)")
        .select("own", explode("others").alias("other"))
        .select(explode("own").alias("word"), "other")
        .groupBy("word", "other")
        .count()
    )


def _embed_words(edges: DataFrame, dimensions: int) -> DataFrame:
    """Compute a spectral embedding of each ``word``, with one column per axis.

    Block power iteration finds the leading eigenvectors of the co-occurrences in excess of chance.
    Each step averages every word's neighbours through a join, then re-orthogonalises the axes using
    a small Gram matrix. Words on few products have noisy edges, so every word is regularised with
    an implicit edge to the origin, weighted by the mean degree.
    """
    degrees = checkpoint(edges.groupBy("word").agg(F.sum("count").alias("degree")))
    damping = degrees.agg(avg("degree")).first()[0] or 0.0
    words = degrees.withColumn("mass", col("degree") + damping)
    # Range partitioning splits skewed words and lets the rest pre-aggregate before the shuffle.
    partitioned_edges = spread(edges, "word", "other", in_ranges=True)
    edges_with_mass = Lookup(words, ["word"], stored=True).join(partitioned_edges)
    edge_weights = checkpoint(
        edges_with_mass.selectExpr("word", "other", "count / mass as share")
    )
    axes = range(dimensions)

    coord_exprs = [
        f"double(xxhash64({axis}, word) % {_ROUNDING_SCALE})" for axis in axes
    ]
    neighbour_mean = F.expr(
        _array_expr(f"sum(rint(share * at[{axis}]))" for axis in axes)
    ).alias("pull")
    # A word's state vector holds its coordinates, its neighbour mean and its degree-to-mass ratio.
    coord_selector = np.eye(2 * dimensions + 1, dimensions)
    for _ in range(_POWER_ITERATIONS):
        embeddings = words.selectExpr(
            "word", "degree", "mass", f"{_array_expr(coord_exprs)} as at"
        )
        messages = Lookup(embeddings.select("word", "at"), ["word"], stored=True).join(
            edge_weights, word="other"
        )
        aggregated = embeddings.join(
            messages.groupBy("word").agg(neighbour_mean), "word"
        )
        state_expr = (
            f"concat(at, pull, array(degree / mass * {_ROUNDING_SCALE})) as state"
        )
        words = checkpoint(aggregated.selectExpr("word", "degree", "mass", state_expr))

        gram = _weighted_gram_matrix(words, len(coord_selector))
        deflated = np.eye(*coord_selector.shape, -dimensions)
        # Subtract the degree-weighted mean expected by chance; degrees sum to half the total mass.
        deflated[-1] = -2 * gram[-1, :dimensions]
        shifted = deflated + _INERTIA * coord_selector
        variances, eigenvectors = np.linalg.eigh(shifted.T @ gram @ shifted)
        scale = (variances > _ZERO_TOLERANCE) / np.sqrt(
            np.maximum(variances, _ZERO_TOLERANCE)
        )
        coord_exprs = _weighted_sum_exprs(shifted @ eigenvectors * scale)

    eigenvalues, eigenvectors = np.linalg.eigh(coord_selector.T @ gram @ deflated)
    axis_exprs = _weighted_sum_exprs(
        deflated @ eigenvectors * (eigenvalues > _ZERO_TOLERANCE)
    )
    return words.selectExpr(
        "word", *(f"{expr} as axis_{n}" for n, expr in enumerate(axis_exprs))
    )


def _weighted_gram_matrix(words: DataFrame, size: int) -> np.ndarray:
    """Return the mass-weighted mean outer product of the words' state vectors."""
    entries = words.selectExpr("mass", "state", "posexplode(state) as (entry, value)")
    means_expr = _array_expr(
        f"sum(mass * value * state[{j}]) / sum(mass)" for j in range(size)
    )
    gram = np.zeros((size, size))
    for i, row in entries.groupBy("entry").agg(F.expr(means_expr)).collect():
        gram[i] = row
    return np.round(gram / float(_ROUNDING_SCALE) ** 2, 9)


def _weighted_sum_exprs(weights: np.ndarray) -> list[str]:
    """Build the SQL for the rounded dot product of ``state`` with each column of ``weights``."""
    terms = (
        [f"state[{n}] * ({w!r}D)" for n, w in enumerate(axis)]
        for axis in weights.T.tolist()
    )
    return [f"rint({' + '.join(axis)})" for axis in terms]


def _array_expr(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def _embed_products(products: DataFrame, word_embeddings: DataFrame) -> DataFrame:
    """Return each product's ``point`` (normalised word vector sum) and largest-norm ``keyword``."""
    axes = word_embeddings.drop("word").columns
    norm = sqrt(sum(col(axis) ** 2 for axis in axes))
    product_words = products.select("stock_code", explode("words").alias("word"))
    product_vectors = (
        join_lookup(product_words, word_embeddings.withColumn("length", norm), ["word"])
        .groupBy("stock_code")
        .agg(
            *sum_columns(*axes),
            F.max(struct("length", "word"))["word"].alias("keyword"),
        )
        .withColumn("length", norm)
    )
    point = array(*(col(axis) / col("length") for axis in axes))
    return product_vectors.filter("length > 0").select(
        "stock_code", point.alias("point"), "keyword"
    )
