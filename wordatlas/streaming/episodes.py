"""Sessionize word usage into episodes: periods when a word is used in a cell with no long gap.

Spark's session windows need a watermark to emit results, which drops late rows. Here, arbitrarily
late posts still count and may bridge two episodes. Merging is order-independent, so each batch
writes only its own episodes without reading stored data. Episodes are merged during compaction and
on read.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_dt_interval, when
from pyspark.sql.streaming import StreamingQuery

from wordatlas.functions.clock import utc_date
from wordatlas.operators.counts import word_counts
from wordatlas.operators.tokens import post_tokens
from wordatlas.operators.validation import filter_valid_posts
from wordatlas.sources.store import Store, Table
from wordatlas.streaming.runner import BATCH_INTERVAL, DAILY_LAYOUT, write_to_store

WORD_EPISODES = "table of word episodes"

_EPISODE_KEYS = ("word", "geohash")


def episode_table(gap_minutes: int) -> Table:
    """Define the episodes table. Episodes are split at midnight so days compact independently."""
    return Table(
        "episodes",
        "word string, geohash string, first_minute timestamp, last_minute timestamp, n bigint, "
        "day date",
        partition="day",
        order=(*_EPISODE_KEYS, "first_minute"),
        combine=lambda episodes: merge_episodes(episodes, gap_minutes, "day"),
    )


def start_episodes(
    posts: DataFrame,
    path: str,
    precision: int = 5,
    gap_minutes: int = 10,
    every: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Maintain the episodes at ``path``. A gap longer than ``gap_minutes`` ends an episode."""
    settings = {
        "kind": WORD_EPISODES,
        "precision": precision,
        "gap_minutes": gap_minutes,
    }
    table = episode_table(gap_minutes)
    minute = col("minute")

    def sessionize_batch(_: Store, batch: DataFrame) -> dict[Table, DataFrame]:
        cols = {"first_minute": minute, "last_minute": minute, "day": utc_date(minute)}
        return {
            table: table.merge(
                word_counts(post_tokens(batch, precision)).withColumns(cols)
            )
        }

    store = Store.ensure(posts.sparkSession, path, **settings, **DAILY_LAYOUT)
    valid_posts = filter_valid_posts(posts).select("ts", "lat", "lon", "text")
    return write_to_store(valid_posts, store, sessionize_batch, every)


def merge_episodes(
    episodes: DataFrame, gap_minutes: int, *extra_keys: str
) -> DataFrame:
    """Merge episodes of the same word and cell that overlap or are at most ``gap_minutes`` apart.

    Each write has at most one row per word, cell and minute regardless of token count, so each
    window partition is small enough to sort in a single task.
    """
    start = col("first_minute")
    end = col("last_minute")
    gap = make_dt_interval(mins=lit(gap_minutes))
    window = Window.partitionBy(*_EPISODE_KEYS, *extra_keys).orderBy(start, end)
    max_prev_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_episode_start = when(coalesce(start > max_prev_end + gap, lit(True)), start)
    bounds = F.min(start).alias("first_minute"), F.max(end).alias("last_minute")
    return (
        episodes.withColumn("opens", new_episode_start)
        .withColumn("start", F.max("opens").over(window))
        .groupBy(*_EPISODE_KEYS, *extra_keys, "start")
        .agg(*bounds, F.sum("n").alias("n"))
        .select(*_EPISODE_KEYS, start, end, "n", *extra_keys)
    )


def read_episodes(spark: SparkSession, path: str, min_tokens: int = 3) -> DataFrame:
    """Read episodes of ``min_tokens`` or more. Smaller ones stay stored, as late posts may grow them."""
    store = Store.open(spark, path, WORD_EPISODES).expecting(**DAILY_LAYOUT)
    gap_minutes = store.settings["gap_minutes"]
    episodes = merge_episodes(store.scan(episode_table(gap_minutes)), gap_minutes)
    return episodes.filter(col("n") >= min_tokens)
