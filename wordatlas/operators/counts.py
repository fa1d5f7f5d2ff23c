"""Exact counts of tokens and cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, substring, zeroifnull

from wordatlas.functions.clock import utc_floor
from wordatlas.functions.geohash import MAX_PRECISION
from wordatlas.operators.cells import from_cell_key, with_point_key
from wordatlas.operators.validation import filter_valid_posts
from wordatlas.plans.joins import lookup_join

COUNT_KEY = ("word", "geohash", "minute")

# Minimum token count for a word's statistics to be reported.
MIN_FREQUENT_TOKENS = 20


def word_counts(tokens: DataFrame) -> DataFrame:
    """Return the token count ``n`` per word, cell and minute."""
    return count_by(tokens, *COUNT_KEY)


def count_by(df: DataFrame, *keys) -> DataFrame:
    """Return the row count ``n`` per group."""
    return df.groupBy(*keys).agg(count("*").alias("n"))


def sum_by(counts: DataFrame, *keys, name: str = "n") -> DataFrame:
    """Sum ``n`` per group."""
    return counts.groupBy(*keys).agg(F.sum("n").alias(name))


def net_counts(counts: DataFrame, *keys, name: str = "n") -> DataFrame:
    """Apply :func:`sum_by` and drop groups whose counts net to zero after retractions."""
    return sum_by(counts, *keys, name=name).filter(col(name) != 0)


def distinct_cells(posts: DataFrame, precision: int = MAX_PRECISION) -> DataFrame:
    """Return the count and first and last timestamps of valid posts per cell.

    Posts with no words are included.
    """
    cells = (
        with_point_key(filter_valid_posts(posts), precision)
        .groupBy("cell_key")
        .agg(
            count("*").alias("posts"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    return from_cell_key(cells, precision).select(
        "geohash", "posts", "first_ts", "last_ts"
    )


def roll_up(
    counts: DataFrame, time_col: str, precision: int, period_seconds: int
) -> DataFrame:
    """Roll up counts to a coarser ``geohash`` and a longer period, keyed by ``period_start``."""
    geohash = substring("geohash", 1, precision).alias("geohash")
    return net_counts(
        counts,
        "word",
        geohash,
        utc_floor(time_col, period_seconds).alias("period_start"),
    )


def weighted_mode(column: str, count_col: str = "n") -> Column:
    """Aggregate to the ``column`` value with the highest count, taking the smallest on a tie."""
    return F.min(struct(-col(count_col), column))[column]


def grand_total(counts: DataFrame, column: str = "n") -> int:
    """Return the sum of ``column`` over all rows, or 0 if the DataFrame is empty."""
    return counts.agg(zeroifnull(F.sum(column))).first()[0]


def with_word_total(
    counts: DataFrame, min_tokens: float = MIN_FREQUENT_TOKENS
) -> DataFrame:
    """Add ``word_n``, the sum of ``n`` per word, and keep words with at least ``min_tokens``.

    ``counts`` is read twice.
    """
    totals = sum_by(counts, "word", name="word_n").filter(col("word_n") >= min_tokens)
    return lookup_join(counts, totals, ["word"])
