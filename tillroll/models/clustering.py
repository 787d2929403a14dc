"""Deterministic k-means clustering with no empty clusters."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct

from tillroll.storage.workspace import checkpoint

Centres = list[list[float]]

_POINTS_PER_PARTITION = 100_000


def fit_centres(points: DataFrame, k: int, num_runs: int = 1) -> Centres:
    """Fit ``k`` centres to the array column ``point``, or fewer if it has fewer distinct values.

    MLlib samples its initial centres per partition, so points are partitioned and sorted by value
    for reproducibility. Of ``num_runs`` fits with different seeds, the lowest-cost one is kept.
    """
    distinct_points = checkpoint(
        points.groupBy("point").agg(count("*").alias("weight"))
    )
    num_points = distinct_points.count()
    if num_points <= k:
        return [row.point for row in distinct_points.collect()]

    num_partitions = -(-num_points // _POINTS_PER_PARTITION)
    partitioned = distinct_points.repartition(
        num_partitions, "point"
    ).sortWithinPartitions("point")
    vectors = checkpoint(
        partitioned.select(array_to_vector("point").alias("features"), "weight")
    )
    kmeans = KMeans(k=k, weightCol="weight", maxIter=100, tol=5e-3)
    models = (kmeans.setSeed(seed).fit(vectors) for seed in range(num_runs))
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    return _reseed_empty_clusters(
        distinct_points, [centre.tolist() for centre in best_model.clusterCenters()], k
    )


def nearest_centre(centres: Centres) -> Column:
    """Return the ``index`` and squared ``distance`` of the centre nearest to column ``point``."""

    def distance_expr(index: int, centre: list[float]) -> str:
        squares = (
            f"pow(point[{axis}] - ({coord!r}D), 2)" for axis, coord in enumerate(centre)
        )
        return f"struct({' + '.join(squares)} as distance, {index} as index)"

    if not centres:
        return lit(None).cast("struct<distance: double, index: int>")
    return expr(
        f"array_min(array({', '.join(distance_expr(*pair) for pair in enumerate(centres))}))"
    )


def _reseed_empty_clusters(points: DataFrame, centres: Centres, k: int) -> Centres:
    """Reseed empty clusters one at a time with the point farthest from its nearest centre."""
    while True:
        assignments = points.select("point", nearest_centre(centres).alias("near"))
        clusters = assignments.groupBy("near.index").agg(
            F.max(struct("near.distance", "point"))
        )
        farthest_by_cluster = dict(clusters.collect())
        centres = [centres[index] for index in sorted(farthest_by_cluster)]
        distance, point = max(farthest_by_cluster.values())
        if len(centres) == k or not distance:
            return centres
        centres.append(point)
