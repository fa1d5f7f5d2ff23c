"""Learning the producer's placeholder sites by clustering real post locations."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    desc,
    floor,
    get,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from wordatlas.functions.sphere import chord_to_arc_km, to_cartesian, to_geographic
from wordatlas.models.clustering import (
    Centers,
    fit_centers,
    squared_distances,
    reseed_empty_clusters,
    with_nearest_center,
)
from wordatlas.operators.cells import with_key_center, with_point_key
from wordatlas.operators.counts import count_by, sum_by
from wordatlas.operators.validation import filter_valid_posts
from wordatlas.plans.layout import repartition_for_parallelism
from wordatlas.plans.workspace import materialize

SITE_COUNT = 21

_FALLBACK_PRECISION = 4
# Unit vectors are quantized to micrometer precision, so that equivalent coordinates at the poles or
# on the antimeridian map to the same position.
_QUANTIZATION_SCALE = 2.0**42


def learn_sites(posts: DataFrame, k: int = SITE_COUNT, seed: int = 0) -> DataFrame:
    """Return ``k`` sites with low mean squared distance to the posts, and each site's post count.

    K-means runs on unit vectors and can converge to a poor local optimum. Its centers are therefore
    compared with those of the busiest cells, and the set with lower error over all posts is used.
    """
    coordinate_counts = materialize(count_by(filter_valid_posts(posts), "lat", "lon"))
    positions = materialize(
        repartition_for_parallelism(
            coordinate_counts.withColumn("vector", _unit_vector()), "vector"
        )
        .groupBy("vector")
        .agg(
            F.sum("n").alias("n"), F.min("lat").alias("lat"), F.min("lon").alias("lon")
        )
        .sortWithinPartitions("vector")
    )
    kmeans_centers = [
        _project_to_unit_sphere(center) for center in fit_centers(positions, k, seed)
    ]
    candidates = [kmeans_centers, _get_busiest_cell_centers(coordinate_counts, k)]
    errors = (
        _sum_squared_distances_km(array_min(squared_distances(centers)))
        for centers in candidates
    )
    kmeans_error, fallback_error = positions.agg(*map(zeroifnull, errors)).first()
    centers = reseed_empty_clusters(
        positions, candidates[fallback_error < kmeans_error], k
    )

    center = get(lit(centers).cast("array<array<double>>"), "cluster")
    site = to_geographic(*(get(center, axis) for axis in range(3)))
    # If a center coincides with its cluster's only position, report the original coordinates.
    is_exact = (count("*") == 1) & (F.max("squared_distance") < _QUANTIZATION_SCALE**-2)
    rms = sqrt(_sum_squared_distances_km(col("squared_distance")) / F.sum("n"))
    return (
        with_nearest_center(positions, centers)
        .groupBy("cluster")
        .agg(
            *(
                when(is_exact, F.min(name)).otherwise(site[name]).alias(name)
                for name in site
            ),
            F.sum("n").alias("posts"),
            when(is_exact, 0.0).otherwise(rms).alias("rms_km"),
        )
        .withColumnRenamed("cluster", "site_no")
    )


def write_sites(learned_sites: DataFrame, path: str) -> None:
    """Write learned sites to a new Parquet folder in the schema that the producer expects."""
    sites = learned_sites.select(
        col("site_no").cast("long").alias("site_id"), "lat", "lon"
    )
    sites.write.parquet(str(path))


def _unit_vector() -> Column:
    return array(
        *(
            floor(v * _QUANTIZATION_SCALE + 0.5) / _QUANTIZATION_SCALE
            for v in to_cartesian("lat", "lon").values()
        )
    )


def _project_to_unit_sphere(center: list[float]) -> list[float]:
    norm = math.hypot(*center)
    return [value / norm for value in center] if norm else [1.0, 0.0, 0.0]


def _sum_squared_distances_km(squared_chord: Column) -> Column:
    return F.sum(col("n") * F.pow(chord_to_arc_km(sqrt(squared_chord)), 2))


def _get_busiest_cell_centers(positions: DataFrame, k: int) -> Centers:
    cell_counts = sum_by(with_point_key(positions, _FALLBACK_PRECISION), "cell_key")
    centers = with_key_center(cell_counts, _FALLBACK_PRECISION).withColumn(
        "vector", _unit_vector()
    )
    return [row.vector for row in centers.orderBy(desc("n"), "cell_key").take(k)]
