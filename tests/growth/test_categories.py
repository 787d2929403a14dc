"""Word embedding does not reshuffle the co-occurrence edges on every iteration."""

from tillroll.models import categories
from tillroll.storage.workspace import checkpoint


def test_cooccurrence_edges_are_shuffled_once(spark, configure, shuffled_bytes):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pairs = spark.range(250_000).selectExpr("id % 500 as a", "id div 500 as b")
    columns = (
        "md5(string(a)) as word",
        "md5(string(b)) as other",
        "1 + a * b % 7 as count",
    )
    edges = checkpoint(pairs.selectExpr(*columns))
    assert (
        shuffled_bytes(lambda: categories._embed_words(edges, 2).collect())
        < 40 * 250_000
    )
