"""Weighted k-means with reseeding of empty clusters.

``points`` must have a unique ``vector`` of doubles and a weight ``n`` per row. It is scanned
multiple times, so callers should materialize it.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, array_position, expr, struct

Centers = list[list[float]]


def fit_centers(
    points: DataFrame, k: int, seed: int = 0, iterations: int = 20
) -> Centers:
    """Fit up to ``k`` centers with Spark's k-means, or return the points if at most ``k`` exist."""
    first_rows = points.select("vector").take(k + 1)
    if len(first_rows) <= k:
        return sorted(row.vector for row in first_rows)
    training = points.select(array_to_vector("vector").alias("features"), "n")
    model = KMeans(k=k, weightCol="n", seed=seed, maxIter=iterations).fit(training)
    return sorted(center.tolist() for center in model.clusterCenters())


def reseed_empty_clusters(points: DataFrame, centers: Centers, k: int) -> Centers:
    """Reseed empty or missing clusters from the farthest points until ``k`` are non-empty.

    No point's distance to its nearest center increases. With fewer than ``k`` points, each point
    gets its own center.
    """
    while centers:
        farthest = F.max(struct("squared_distance", "vector")).alias("farthest")
        clusters = with_nearest_center(points, centers).groupBy("cluster")
        non_empty = sorted(clusters.agg(farthest).collect())
        centers = [centers[row.cluster] for row in non_empty]
        candidates = sorted(
            (row.farthest for row in non_empty if row.farthest[0] > 0), reverse=True
        )
        if len(centers) == k or not candidates:
            break
        centers += [candidate.vector for candidate in candidates[: k - len(centers)]]
    return centers


def with_nearest_center(points: DataFrame, centers: Centers) -> DataFrame:
    """Add the nearest center's index as ``cluster`` (lowest on ties) and ``squared_distance``."""
    min_distance = array_min("_distances")
    return (
        points.withColumn("_distances", squared_distances(centers))
        .withColumn(
            "cluster", (array_position("_distances", min_distance) - 1).cast("int")
        )
        .withColumn("squared_distance", min_distance)
        .drop("_distances")
    )


def squared_distances(centers: Centers) -> Column:
    """Build an array of squared distances from ``vector`` to each center using SQL arithmetic."""
    distance_exprs = (
        " + ".join(
            f"pow(vector[{axis}] - ({value!r}D), 2)"
            for axis, value in enumerate(center)
        )
        for center in centers
    )
    return expr(f"array({', '.join(distance_exprs)})").cast("array<double>")
