"""PageRank iterations shuffle compact lists rather than individual edges with node names."""

from tillroll.operators import graph


def test_iterations_do_not_shuffle_edges_with_node_names(
    spark, configure, shuffled_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    edges = spark.range(100_000).selectExpr(
        "md5(string(id % 1000)) as a",
        "md5(string((id + 1 + id div 1000) % 1000)) as b",
        "5 + pmod(hash(id), 9) * (id % 1000 div 100) as weight",
    )
    assert shuffled_bytes(lambda: graph.pagerank(edges).collect()) < 100 * 100_000
