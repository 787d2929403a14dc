"""Connected components and PageRank, implemented as joins and aggregations over an edge list."""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tillroll.operators.joins import (
    Lookup,
    find_hot_keys,
    join_lookup,
    rows_per_task,
    salted_join,
    spread,
)
from tillroll.storage.workspace import checkpoint

_STEPS_PER_CHECKPOINT = 5
_EDGES_PER_ROW = 1000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` connected to another by an edge (``a``, ``b``).

    Each component is labelled with one of its nodes. Uses randomised contraction: each iteration
    rehashes the nodes, maps each to the lowest-hashed node among itself and its neighbours, and
    merges nodes with the same representative. Even a long chain shrinks by a constant fraction, so
    the number of iterations is logarithmic in the graph size
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Every fourth iteration, no node may map to itself, which merges all leaves of a large star at
    once. Contraction stops when the remaining edges fit within a task's row limit for one key.
    """
    edges = checkpoint(edges.filter(col("a") != col("b")).select("a", "b"))
    mappings = []
    while edges.count() > rows_per_task(edges.sparkSession):
        seed = len(mappings)
        stack_args = "2, a, b, b, a" if seed % 4 == 3 else "4, a, b, b, a, a, a, b, b"
        candidates = edges.selectExpr(f"stack({stack_args}) as (node, target)")
        representative = F.min(struct(xxhash64(lit(seed), "target"), "target"))[
            "target"
        ]
        mapping = Lookup(
            candidates.groupBy("node").agg(representative.alias("target")), ["node"]
        )
        mappings.append(mapping.rows)
        relabelled = mapping.join(
            mapping.join(edges, node="a", target="x"), node="b", target="y"
        )
        contracted = relabelled.filter("x != y").select(
            least("x", "y"), greatest("x", "y")
        )
        edges = checkpoint(contracted.toDF("a", "b").distinct())

    labels = checkpoint(_union_find(edges))
    for mapping in reversed(mappings):
        joined = join_lookup(
            mapping, labels.toDF("target", "component"), ["target"], "left"
        )
        labels = joined.select(
            "node", coalesce("component", "target").alias("component")
        )
    return labels


def _union_find(edges: DataFrame) -> DataFrame:
    """Label each component with its smallest node. The edges must fit in a single task."""

    def label_components(table: pa.Table) -> pa.Table:
        endpoints = pa.chunked_array(table["a"].chunks + table["b"].chunks)
        nodes, indices = np.unique(endpoints.to_numpy(), return_inverse=True)
        a, b = indices.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        nodes = pa.array(nodes, endpoints.type)
        return pa.table({"node": nodes, "component": nodes.take(root)})

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.groupBy().applyInArrow(
        label_components, f"node {node_type}, component {node_type}"
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute PageRank over undirected edges (``a``, ``b``, ``weight``).

    Returns ``node``, ``neighbours`` and ``score``, with every score within the relative
    ``tolerance`` of the exact solution. An undirected graph has real eigenvalues, so Chebyshev
    acceleration applies and saves two thirds of the iterations.
    """
    directed_edges = checkpoint(edges).selectExpr(
        "stack(2, a, b, b, a) as (node, target)", "weight"
    )
    degrees = directed_edges.groupBy("node").agg(
        count("*").alias("neighbours"), F.sum("weight").alias("strength")
    )
    nodes = checkpoint(degrees.withColumn("id", monotonically_increasing_id()))
    node_count, total_weight = nodes.agg(count("*"), F.sum("strength")).first()
    if not node_count:
        return nodes.select("node", "neighbours", lit(0.0).alias("score"))

    adjacency = checkpoint(_build_adjacency_lists(directed_edges, nodes))
    hot_keys = find_hot_keys(
        adjacency, ["id"], math.ceil(rows_per_task(edges.sparkSession) / _EDGES_PER_ROW)
    )
    teleport = (1 - damping) / node_count

    def update_scores(scores: DataFrame, chebyshev_weight: float) -> DataFrame:
        joined = salted_join(adjacency, scores.hint("shuffle_hash"), ["id"], hot_keys)
        contributions = joined.selectExpr("*", "posexplode(targets) as (index, target)")
        aggregated = contributions.groupBy(col("target").alias("id")).agg(
            expr(
                f"{teleport}D + {damping}D * sum(score * weights[index] / strength) as implied"
            ),
            expr("max(if(id = target, score, null)) as score"),
            expr("max(if(id = target, previous, null)) as previous"),
            expr("max(if(id = target, strength, null)) as strength"),
        )
        return aggregated.selectExpr(
            "id",
            "strength",
            f"previous + {chebyshev_weight}D * (implied - previous) as score",
            "score as previous",
            "implied",
        )

    initial_score = teleport + damping * col("strength") / total_weight
    scores = nodes.select(
        "id", "strength", initial_score.alias("score"), initial_score.alias("previous")
    )
    # The relative error is at most the relative residual times the mean length of walks ending at
    # a node, and walks longer than log(node_count) / -log(damping) decay geometrically.
    max_residual = tolerance / (
        math.log(node_count) / -math.log(damping) + 2 / (1 - damping)
    )
    not_converged = F.abs(col("implied") - col("previous")) > max_residual * col(
        "previous"
    )
    chebyshev_weights = _chebyshev_weights(damping)
    while True:
        for chebyshev_weight in islice(chebyshev_weights, _STEPS_PER_CHECKPOINT):
            scores = update_scores(scores, chebyshev_weight)
        scores = checkpoint(scores)
        if not scores.filter(not_converged).count():
            break
    final_scores = scores.select("id", col("implied").alias("score"))
    return nodes.join(final_scores, "id").select("node", "neighbours", "score")


def _build_adjacency_lists(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Group directed edges into ``targets`` and ``weights`` arrays per node ``id``.

    High-degree nodes are split across several rows. Each iteration then joins about one row per
    node and explodes the edges during aggregation.
    """
    # A zero-weight self-loop carries each node's state through an iteration, so the scores are
    # read only once per iteration and the query plan grows linearly.
    edges = edges.unionByName(nodes.selectExpr("node", "node as target", "0 as weight"))
    chunk_count = ceil(col("neighbours") / _EDGES_PER_ROW).alias("lists")
    id_lookup = Lookup(nodes.select("node", "id", chunk_count), ["node"], stored=True)
    with_target_ids = id_lookup.join(edges, node="target", id="to").select(
        "node", "to", "weight"
    )
    indexed_edges = id_lookup.join(with_target_ids).selectExpr(
        "id", "to", "weight", "pmod(xxhash64(to), lists) as list"
    )
    edge_count = nodes.agg(F.sum("neighbours")).first()[0]
    return (
        spread(indexed_edges, "id", "list", size=edge_count)
        .groupBy("id", "list")
        .agg(collect_list(struct("to", "weight")).alias("arcs"))
        .selectExpr("id", "arcs.to as targets", "arcs.weight as weights")
    )


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight
