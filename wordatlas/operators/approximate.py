"""Approximate aggregations using fixed-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    spark_partition_id,
)

from wordatlas.functions.clock import utc_date
from wordatlas.operators.counts import MIN_FREQUENT_TOKENS

# 2^14 HyperLogLog registers give a standard error below 1%.
REGISTER_BITS = 14

# A frequent-items sketch with capacity m overestimates by at most 3.5 / m of the total token count.
_SUMMARY_CAPACITY_FACTOR = 3.5
_MERGE_BUCKETS = 256


def heavy_hitter_words(
    tokens: DataFrame, share: float = 0.003, eps: float = 0.001
) -> DataFrame:
    """Find words with at least ``share`` of a day's tokens, in a single pass with fixed memory.

    Each task keeps a Misra-Gries sketch. There are no false negatives, and ``estimate`` never
    undercounts and overcounts by at most ``eps * day_tokens``. Sketches are merged in two stages,
    so no single task has to merge all of them.
    """
    if not 0 < 2 * eps < share:
        raise ValueError("eps must be positive and less than half of share")
    capacity = math.ceil(_SUMMARY_CAPACITY_FACTOR / eps)
    top_k = math.ceil(1 / (share - eps))
    merge_bucket = pmod(spark_partition_id(), lit(_MERGE_BUCKETS))
    return (
        tokens.select(
            "word", utc_date("minute").alias("day"), merge_bucket.alias("lane")
        )
        .groupBy("day", "lane")
        .agg(
            expr(f"approx_top_k_accumulate(word, {capacity}) AS summary"),
            count("*").alias("n"),
        )
        .groupBy("day")
        .agg(
            expr(f"approx_top_k_combine(summary, {capacity}) AS summary"),
            F.sum("n").alias("day_tokens"),
        )
        .select(
            "day",
            "day_tokens",
            inline(expr(f"approx_top_k_estimate(summary, {top_k})")),
        )
        .select(
            "day",
            col("item").alias("word"),
            col("count").alias("estimate"),
            "day_tokens",
        )
        .filter(col("estimate") / col("day_tokens") >= share)
    )


def build_daily_reach_sketches(tokens: DataFrame) -> DataFrame:
    """Return the token count ``n`` and ``authors``/``cells`` HLL sketches per word and ``day``."""
    return tokens.groupBy("word", utc_date("minute").alias("day")).agg(
        count("*").alias("n"),
        hll_sketch_agg("user_id", REGISTER_BITS).alias("authors"),
        hll_sketch_agg("cell_key", REGISTER_BITS).alias("cells"),
    )


def merge_reach_sketches(
    daily_sketches: DataFrame, min_tokens: int = MIN_FREQUENT_TOKENS
) -> DataFrame:
    """Merge daily sketches to estimate distinct ``authors`` and ``cells`` per frequent word."""
    word_reach = daily_sketches.groupBy("word").agg(
        F.sum("n").alias("n"),
        *(hll_sketch_estimate(hll_union_agg(c)).alias(c) for c in ("authors", "cells")),
    )
    return word_reach.filter(col("n") >= min_tokens)
