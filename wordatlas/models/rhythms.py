"""Clustering words by their hour-of-day usage profiles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, get, transform

from wordatlas.models.clustering import (
    fit_centers,
    squared_distances,
    reseed_empty_clusters,
    with_nearest_center,
)
from wordatlas.operators.counts import MIN_FREQUENT_TOKENS, count_by
from wordatlas.operators.trends import HOURS_OF_DAY, hour_of_day_counts
from wordatlas.plans.workspace import materialize


def cluster_words_by_hourly_profile(
    tokens: DataFrame, k: int = 8, min_tokens: int = MIN_FREQUENT_TOKENS, seed: int = 0
) -> DataFrame:
    """Return each frequent word's ``cluster`` and its profile's squared distance to the centroid."""
    frequent_words = hour_of_day_counts(tokens).filter(col("n") >= min_tokens)
    hourly_shares = transform("by_hour", lambda count: count / col("n"))
    word_profiles = materialize(
        frequent_words.select("word", "n", hourly_shares.alias("vector"))
    )
    unique_profiles = materialize(
        count_by(word_profiles, "vector").sortWithinPartitions("vector")
    )
    centers = reseed_empty_clusters(
        unique_profiles, fit_centers(unique_profiles, k, seed), k
    )

    clustered = with_nearest_center(word_profiles, centers)
    centroid_expr = array(*(avg(get("vector", hour)) for hour in HOURS_OF_DAY))
    centroids = [
        centroid
        for _, centroid in sorted(
            clustered.groupBy("cluster").agg(centroid_expr).collect()
        )
    ]
    distance = get(squared_distances(centroids), "cluster").alias("squared_distance")
    return clustered.select("word", "n", "cluster", distance)
