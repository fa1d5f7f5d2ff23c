"""Compute the geometric median of each word's token positions.

Each pass aggregates a word's tokens into cubes that grow with distance from the previous estimates,
which bounds the summary size regardless of word frequency. Replacing tokens with their cube's
centroid never increases the mean distance to any point, so the summary's optimum gives both the
next estimate and a lower bound. A word converges once the exact mean distance from its estimate is
within tolerance of that bound. Almost all words converge in two or three passes.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    element_at,
    expr,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    log2,
    sqrt,
)

from wordatlas.functions.sphere import (
    AXES,
    EARTH_RADIUS_KM,
    to_cartesian,
    to_geographic,
)
from wordatlas.operators.counts import MIN_FREQUENT_TOKENS, count_by, sum_by
from wordatlas.operators.tokens import split_words
from wordatlas.operators.validation import filter_valid_posts
from wordatlas.plans.joins import SizedLookup
from wordatlas.plans.layout import register_module_by_value, repartition_for_parallelism
from wordatlas.plans.workspace import materialize

register_module_by_value(__name__)

RELATIVE_TOLERANCE = 0.001
ABSOLUTE_TOLERANCE_KM = 0.01

# Cube width is at most 2^-5 of the distance to the nearest estimate, with a minimum of one meter.
# This keeps the summary's error at its own estimate below 0.04%.
_CUBE_SHIFT = 5
_SMALLEST_CUBE_LEVEL = -10
_MAX_PASSES = 50
_NEWTON_STEPS = 100

_ESTIMATE_SCHEMA = "word string, guess array<double>, mean_km double"


def word_median_centers(
    posts: DataFrame, min_tokens: int = MIN_FREQUENT_TOKENS
) -> DataFrame:
    """Return the 3D point that minimizes the mean distance to each frequent word's tokens."""
    cartesian_posts = filter_valid_posts(posts).withColumns(
        to_cartesian("lat", "lon", EARTH_RADIUS_KM)
    )
    points = materialize(count_by(split_words(cartesian_posts), "word", *AXES))
    frequent_words = sum_by(points, "word", name="word_n").filter(
        col("word_n") >= min_tokens
    )
    pending = SizedLookup(frequent_words.withColumn("guesses", lit([[0.0, 0.0, 0.0]])))
    converged = []
    for num_estimates in range(1, _MAX_PASSES + 1):
        summaries = repartition_for_parallelism(
            _summarize_cubes(pending.join(points, ["word"]), num_estimates), "word"
        )
        refined = summaries.groupBy("word").applyInArrow(
            _refine_estimate, _ESTIMATE_SCHEMA
        )
        pass_results = materialize(refined.join(pending.hinted(), "word"))
        converged.append(pass_results.dropna(subset="mean_km"))
        unconverged = pass_results.filter(isnull("mean_km"))
        estimates = array_append("guesses", col("guess")).alias("guesses")
        pending = SizedLookup(unconverged.select("word", "word_n", estimates))
        if not pending.count:
            break
    else:
        raise RuntimeError(
            f"{pending.count} words did not settle in {_MAX_PASSES} passes"
        )

    median = coalesce("guess", element_at("guesses", -1))
    x, y, z = (get(median, axis) for axis in range(3))
    return reduce(DataFrame.union, converged).select(
        "word",
        col("word_n").alias("n"),
        *(value.alias(name) for name, value in to_geographic(x, y, z).items()),
        least(sqrt(x * x + y * y + z * z), lit(EARTH_RADIUS_KM)).alias("radius_km"),
        "mean_km",
    )


def _summarize_cubes(points: DataFrame, num_estimates: int) -> DataFrame:
    """Return weight, centroid and exact total distance to the last estimate per word and cube."""

    def distance_to_estimate(index: int) -> Column:
        squares = (
            f"pow({name} - guesses[{index}][{axis}], 2)"
            for axis, name in enumerate(AXES)
        )
        return sqrt(expr(" + ".join(squares)))

    min_distance = reduce(least, map(distance_to_estimate, range(num_estimates)))
    level = greatest(floor(log2(min_distance)) - _CUBE_SHIFT, lit(_SMALLEST_CUBE_LEVEL))
    cube_indices = (floor(col(axis) / col("side")) for axis in AXES)
    n = col("n")
    return (
        points.withColumn("side", F.pow(lit(2.0), level))
        .groupBy("word", "side", *cube_indices)
        .agg(
            F.sum(n).alias("n"),
            count("*").alias("positions"),
            F.sum(n * distance_to_estimate(num_estimates - 1)).alias("km"),
            *((F.sum(n * col(axis)) / F.sum(n)).alias(axis) for axis in AXES),
        )
        .select("word", "n", "positions", "km", *AXES)
    )


def _refine_estimate(summary: pa.Table) -> pa.Table:
    """Return a word's next estimate as ``guess``, or null to accept the previous estimate.

    A non-null ``mean_km`` indicates convergence.
    """
    counts = summary["n"].to_numpy()
    centroids = np.column_stack([summary[axis].to_numpy() for axis in AXES])
    estimate, lower_bound = _geometric_median(centroids, counts / counts.sum())
    previous_mean = summary["km"].to_numpy().sum() / counts.sum()
    if summary["positions"].to_numpy().max() == 1:
        result = estimate, lower_bound
    elif previous_mean - lower_bound <= 0.8 * _tolerance(lower_bound):
        result = None, previous_mean
    else:
        result = estimate, None
    return pa.table(
        {
            "word": summary["word"].slice(0, 1),
            "guess": pa.array([result[0]], pa.list_(pa.float64())),
            "mean_km": pa.array([result[1]], pa.float64()),
        }
    )


def _tolerance(mean_km: float) -> float:
    return max(RELATIVE_TOLERANCE * mean_km, ABSOLUTE_TOLERANCE_KM)


def _geometric_median(
    points: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the weighted geometric median and mean distance, to about a tenth of the tolerance.

    Uses Newton's method on distances with decreasing smoothing. Unlike Weiszfeld's algorithm, it
    neither stalls at a heavily weighted point nor converges slowly between two equal clusters.
    """

    def smoothed_distances(center: np.ndarray, smoothing: float) -> np.ndarray:
        return np.sqrt(((center - points) ** 2).sum(axis=1) + smoothing**2)

    center = weights @ points
    smoothing = max(weights @ smoothed_distances(center, 0) / 10, _tolerance(0) / 10)
    while True:
        for _ in range(_NEWTON_STEPS):
            distances = smoothed_distances(center, smoothing)
            directions = (center - points) / distances[:, None]
            scaled_weights = weights / distances
            gradient = weights @ directions
            hessian = (
                scaled_weights.sum() * (1 + 1e-12) * np.eye(3)
                - (directions.T * scaled_weights) @ directions
            )
            step = np.linalg.solve(hessian, gradient)
            if gradient @ step < 1e-4 * smoothing:
                break
            while (
                weights @ (distances - smoothed_distances(center - step, smoothing))
                < gradient @ step / 4
            ):
                step /= 2
            center = center - step
        mean_distance = weights @ smoothed_distances(center, 0)
        if smoothing <= _tolerance(mean_distance) / 10:
            return center, mean_distance
        smoothing = max(smoothing / 30, _tolerance(mean_distance) / 20)
