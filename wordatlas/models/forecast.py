"""Forecasting each frequent word's count one hour ahead.

A single linear model is shared by all words. Each feature is a baseline forecast computed from
earlier hours only, and the model learns the combination that minimizes absolute error. Spikes are
clipped before computing features, so that one outlier hour does not distort the next day.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    exp,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log1p,
    rint,
    sequence,
    transform,
    try_divide,
    when,
)

from wordatlas.functions.arrays import long_array
from wordatlas.functions.clock import HOUR, period_number, period_start
from wordatlas.operators.counts import MIN_FREQUENT_TOKENS, count_by, sum_by
from wordatlas.plans.joins import lookup_join
from wordatlas.plans.workspace import materialize

FEATURES = (
    "usual",
    "seasonal",
    "yesterday",
    "last_hour",
    "last_hours",
    "following_traffic",
)

# Caps on hourly counts, as multiples of the typical level, for total traffic and for a single word.
TRAFFIC_SURGE = 3
WORD_SURGE = 20

_IRLS_ITERATIONS = 6
# Lower bound on residuals (in tokens) when reweighting, which keeps the iterations stable.
_MIN_RESIDUAL = 0.25


def forecast_word_counts(
    tokens: DataFrame, min_tokens: int = MIN_FREQUENT_TOKENS
) -> DataFrame:
    """Return ``actual`` and ``predicted`` hourly word counts for the last day that has tokens.

    That day is held out and the model is trained on all earlier days. Days with no tokens are
    skipped as gaps in the source, so an outlier timestamp far in the past adds only one day.
    """
    hour = col("hour")
    hourly_counts = materialize(
        count_by(tokens, "word", period_number("minute", HOUR).alias("hour"))
    )
    days = sorted(hourly_counts.agg(collect_set(floor(hour / 24))).first()[0]) or [0]
    train_start = days[0] * 24
    test_start = days[-1] * 24

    vocabulary = sum_by(hourly_counts.filter(hour < test_start), "word").filter(
        col("n") >= min_tokens
    )
    examples = materialize(
        _with_features(hourly_counts, vocabulary.select("word"), days)
    )
    coefficients = fit_lad_regression(
        examples.filter((hour > train_start) & (hour < test_start))
    )
    return examples.filter(hour >= test_start).select(
        "word",
        period_start(hour, HOUR).alias("hour"),
        col("n").alias("actual"),
        greatest(rint(_linear_prediction(coefficients)), lit(0.0)).alias("predicted"),
    )


def fit_lad_regression(examples: DataFrame) -> np.ndarray:
    """Fit least absolute deviations (LAD) coefficients by iteratively reweighted least squares.

    Spark aggregates the normal equations over all examples; the driver only solves the small
    system. Weak L2 regularization towards the word's mean count handles underdetermined fits.
    """
    num_features = len(FEATURES)
    columns = [*FEATURES, "n"]
    index_pairs = list(combinations_with_replacement(range(num_features + 1), 2))
    moment_exprs = [
        expr(f"zeroifnull(sum(weight * {columns[i]} * {columns[j]}))")
        for i, j in index_pairs
    ]
    coefficients = prior = np.eye(num_features)[0]
    for _ in range(_IRLS_ITERATIONS):
        residual = greatest(
            F.abs(col("n") - _linear_prediction(coefficients)), lit(_MIN_RESIDUAL)
        )
        totals = examples.withColumn("weight", 1 / residual).agg(*moment_exprs).first()
        moments = np.zeros((num_features + 1, num_features + 1))
        for (i, j), value in zip(index_pairs, totals):
            moments[i, j] = moments[j, i] = value
        normal_matrix = moments[:num_features, :num_features] + np.eye(num_features)
        coefficients = np.linalg.lstsq(
            normal_matrix, moments[:num_features, num_features] + prior
        )[0]
    return coefficients


def _linear_prediction(coefficients: np.ndarray) -> Column:
    return sum(col(name) * float(value) for name, value in zip(FEATURES, coefficients))


def _with_features(
    hourly_counts: DataFrame, vocabulary: DataFrame, days: list[int]
) -> DataFrame:
    """Return the count ``n`` and ``FEATURES`` for each vocabulary word and hour of ``days``."""
    hours = transform(long_array(days), lambda day: sequence(24 * day, 24 * day + 23))
    series = vocabulary.withColumn("hour", explode(flatten(hours)))
    series = series.join(hourly_counts, ["word", "hour"], "left")
    series = lookup_join(
        series, sum_by(hourly_counts, "hour", name="traffic"), ["hour"], "left"
    ).fillna(0)

    word_window = Window.partitionBy("word").orderBy("hour")
    history_window = word_window.rowsBetween(Window.unboundedPreceding, -1)

    def clip_spikes(column: str, max_ratio: int) -> Column:
        baseline = exp(
            avg(when(col("traffic") > 0, log1p(column))).over(history_window)
        )
        return least(col(column), max_ratio * baseline)

    def lagged_mean(column: str, max_lag: int, min_lag: int) -> Column:
        return avg(column).over(word_window.rowsBetween(-max_lag, -min_lag))

    series = (
        series.withColumn("all", clip_spikes("traffic", TRAFFIC_SURGE))
        .withColumn("own", col("n") * col("all") / greatest("traffic", lit(1)))
        .withColumn("own", clip_spikes("own", WORD_SURGE))
    )
    historical_mean = avg("own").over(history_window)
    traffic_share = try_divide(
        F.sum("own").over(history_window), F.sum("all").over(history_window)
    )
    features = {
        "usual": historical_mean,
        "seasonal": traffic_share
        * coalesce(lagged_mean("all", 25, 23), lagged_mean("all", 1, 1)),
        "yesterday": lagged_mean("own", 25, 23),
        "last_hour": lagged_mean("own", 1, 1),
        "last_hours": lagged_mean("own", 4, 1),
        "following_traffic": traffic_share * lagged_mean("all", 1, 1),
    }
    imputed = (
        coalesce(features[name], historical_mean, lit(0.0)).alias(name)
        for name in FEATURES
    )
    return series.select("word", "hour", "n", *imputed)
