"""Spatial word statistics, computed from posts by counting tokens per cell at a given precision."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    first,
    least,
    lit,
    log,
    log2,
    row_number,
    sqrt,
    when,
)

from wordatlas.functions.clock import MINUTE, period_number, utc_hour
from wordatlas.functions.geohash import key_to_geohash
from wordatlas.functions.ratios import (
    lift_meets_threshold,
    share_sort_key,
    smoothed_lift,
)
from wordatlas.functions.sphere import distance_km
from wordatlas.operators.cells import from_cell_key, with_cell_center, with_key_center
from wordatlas.operators.counts import (
    MIN_FREQUENT_TOKENS,
    weighted_mode,
    count_by,
    grand_total,
    sum_by,
)
from wordatlas.operators.tokens import post_tokens
from wordatlas.plans.joins import SizedLookup, lookup_join
from wordatlas.plans.products import dot_products
from wordatlas.plans.ranking import top_per_group
from wordatlas.plans.workspace import materialize


def word_spatial_profiles(
    posts: DataFrame, precision: int = 5, min_tokens: int = MIN_FREQUENT_TOKENS
) -> DataFrame:
    """Return each frequent word's top cell, concentration and mean distance from that cell."""
    counts = _count_cell_words(posts, precision)
    n = col("n")
    top_cells = (
        counts.groupBy("word")
        .agg(F.sum(n).alias("word_n"), weighted_mode("cell_key").alias("cell_key"))
        .filter(col("word_n") >= min_tokens)
    )
    top_cells = with_key_center(
        from_cell_key(top_cells, precision, "top_cell"), precision
    ).select(
        "word",
        "word_n",
        "top_cell",
        col("lat").alias("top_lat"),
        col("lon").alias("top_lon"),
    )
    share = n / col("word_n")
    return (
        with_key_center(lookup_join(counts, top_cells, ["word"]), precision)
        .groupBy("word", "top_cell")
        .agg(
            F.sum(n).alias("n"),
            count("*").alias("cells"),
            F.max(share).alias("focus"),
            F.sum(share * log2(1 / share)).alias("entropy"),
            F.sum(share * _distance_to("top_lat", "top_lon")).alias("spread_km"),
        )
        .select("word", "n", "cells", "top_cell", "focus", "entropy", "spread_km")
    )


def distinctive_cell_words(
    posts: DataFrame, precision: int = 5, k: int = 10, min_tokens: int = 5
) -> DataFrame:
    """Return the top ``k`` words per cell by ``lift`` over their overall frequency."""
    counts = _count_cell_words(posts, precision)
    n, word_n = col("n"), col("word_n")
    totals = counts.groupBy("word").agg(
        F.sum(n).alias("word_n"), F.max(n).alias("most")
    )
    totals = totals.filter(col("most") >= min_tokens).drop("most")
    candidates = lookup_join(counts.filter(n >= min_tokens), totals, ["word"])
    # Within a cell, sorting by the cell's share of each word is equivalent to sorting by lift.
    sort_keys = [share_sort_key(n, word_n).desc(), n.desc(), "word"]
    top_words = top_per_group(candidates, ["cell_key"], sort_keys, k)
    top_words = top_words.join(sum_by(counts, "cell_key", name="traffic"), "cell_key")
    lift = (n / word_n) / (col("traffic") / grand_total(counts))
    return from_cell_key(top_words, precision).select(
        "geohash", "rank", "word", "n", lift.alias("lift")
    )


def local_word_bursts(
    posts: DataFrame, precision: int = 5, min_authors: int = 3, min_lift: int = 5
) -> DataFrame:
    """Detect words that spike in a cell and hour relative to the cell's other hours.

    A burst requires at least ``min_authors`` distinct authors.
    """
    counts = materialize(
        post_tokens(posts, precision)
        .groupBy("word", "cell_key", utc_hour("minute").alias("hour"))
        .agg(count("*").alias("n"), count_distinct("user_id").alias("authors"))
    )

    def sum_other_hours(column: str, *keys: str) -> Column:
        return F.sum(column).over(Window.partitionBy(*keys)) - col(column)

    traffic = sum_by(counts, "cell_key", "hour", name="traffic")
    traffic = traffic.withColumn(
        "other_traffic", sum_other_hours("traffic", "cell_key")
    )
    has_min_authors = col("authors") >= min_authors
    candidate_keys = SizedLookup(
        counts.filter(has_min_authors).select("word", "cell_key").distinct()
    )
    candidates = (
        candidate_keys.prefilter(counts, ["word", "cell_key"])
        .withColumn("other_n", sum_other_hours("n", "word", "cell_key"))
        .filter(has_min_authors)
    )
    lift_inputs = [col(name) for name in ("n", "traffic", "other_n", "other_traffic")]
    bursts = lookup_join(candidates, traffic, ["cell_key", "hour"])
    return from_cell_key(
        bursts.filter(lift_meets_threshold(min_lift, *lift_inputs)), precision
    ).select(
        "word",
        "geohash",
        "hour",
        "n",
        "authors",
        "other_n",
        smoothed_lift(*lift_inputs).alias("lift"),
    )


def word_diffusion(
    posts: DataFrame, precision: int = 4, min_tokens: int = MIN_FREQUENT_TOKENS
) -> DataFrame:
    """Rank cells by first use of each frequent word, with the lag and distance from its origin.

    All of a word's cells are ranked in a single task. There are at most 2^20 cells at precision 4.
    """
    cells = (
        post_tokens(posts, precision)
        .groupBy("word", "cell_key")
        .agg(count("*").alias("n"), F.min("minute").alias("first_minute"))
    )
    first_use_window = Window.partitionBy("word").orderBy("first_minute", "cell_key")
    unbounded_window = first_use_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    origin = {
        f"origin_{c}": first(c).over(first_use_window)
        for c in ("first_minute", "lat", "lon")
    }
    ranked = with_key_center(cells, precision).withColumns(
        {
            "rank": row_number().over(first_use_window),
            "word_n": F.sum("n").over(unbounded_window),
            **origin,
        }
    )
    lag = period_number("first_minute", MINUTE) - period_number(
        "origin_first_minute", MINUTE
    )
    return from_cell_key(ranked.filter(col("word_n") >= min_tokens), precision).select(
        "word",
        "geohash",
        "rank",
        "n",
        "first_minute",
        lag.alias("lag_minutes"),
        _distance_to("origin_lat", "origin_lon").alias("distance_km"),
    )


def similar_cells(
    posts: DataFrame, precision: int = 5, min_tokens: int = 100, max_cells: int = 2000
) -> DataFrame:
    """Compute the pairwise cosine ``similarity`` between the TF-IDF vectors of busy cells.

    A busy cell has at least ``min_tokens`` tokens and at least ``1 / max_cells`` of all tokens, so
    no more than ``max_cells`` cells qualify.
    """
    counts = _count_cell_words(posts, precision)
    token_threshold = max(min_tokens, grand_total(counts) / max_cells)
    busy_cells = SizedLookup(
        sum_by(counts, "cell_key")
        .filter(col("n") >= token_threshold)
        .select("cell_key")
    )
    counts = busy_cells.join(counts, ["cell_key"])
    doc_frequencies = (
        counts.groupBy("word").agg(count("*").alias("cells")).filter(col("cells") > 1)
    )
    tf_idf = col("n") * log(busy_cells.count / coalesce("cells", lit(1)))
    entries = materialize(
        lookup_join(counts, doc_frequencies, ["word"], "left").select(
            key_to_geohash("cell_key", precision).alias("vector"),
            col("word").alias("feature"),
            tf_idf.alias("value"),
            "cells",
        )
    )
    norms = entries.groupBy(col("vector").alias("geohash")).agg(
        sqrt(F.sum(F.pow("value", 2))).alias("length")
    )
    cells = SizedLookup(with_cell_center(norms))
    cosine = least(col("dot") / (col("length_a") * col("length_b")), lit(1.0))
    # A word unique to one cell contributes to that cell's norm, but not to any dot product.
    return (
        dot_products(cells, entries.dropna(subset="cells"))
        .join(cells.hinted().toDF("a", "length_a", "lat", "lon"), "a")
        .join(cells.hinted().toDF("b", "length_b", "lat_b", "lon_b"), "b")
        .select(
            col("a").alias("cell_a"),
            col("b").alias("cell_b"),
            when(col("dot") > 0, cosine).otherwise(0.0).alias("similarity"),
            _distance_to("lat_b", "lon_b").alias("distance_km"),
        )
    )


def _count_cell_words(posts: DataFrame, precision: int) -> DataFrame:
    """Count tokens per word and cell, materializing the result for reuse across passes."""
    return materialize(count_by(post_tokens(posts, precision), "word", "cell_key"))


def _distance_to(lat_column: str, lon_column: str) -> Column:
    return distance_km(col("lat"), col("lon"), col(lat_column), col(lon_column))
