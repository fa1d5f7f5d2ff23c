"""Queries that replay a table through a streaming job and return the job's stored output.

Rows are replayed in several batches, and most jobs are restarted between batches.
"""

from contextlib import closing
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from wordatlas.jobs.maintenance import read_live_table
from wordatlas.operators.messages import parse_posts
from wordatlas.plans.workspace import materialize, new_folder
from wordatlas.queries import inputs, sql
from wordatlas.sources.tables import read_table
from wordatlas.streaming import counts, episodes, places, producer, searches
from wordatlas.streaming.replay import Replay


def stream_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return running counts per word, cell and one-minute window, without dropping late posts."""
    path = new_folder(spark, "word-counts")
    replay = Replay(inputs.archive(spark, folder))
    replay.through(lambda posts: counts.start_word_counts(posts, path, every=None))
    return counts.read_word_counts(spark, path)


STREAM_WORD_COUNTS_SQL = f"""
    WITH {sql.ARCHIVE}
    SELECT word, geohash, minute AS window_start, minute + INTERVAL 1 MINUTE AS window_end,
        count(*) AS n
    FROM tokens GROUP BY ALL
"""


def stream_sketch(spark: SparkSession, folder: str) -> DataFrame:
    """Build a sketch of the messages in streaming state and return its non-zero counters."""
    path = new_folder(spark, "sketch")
    replay = Replay(inputs.messages(spark, folder))
    replay.through(
        lambda raw_df: counts.start_sketch(parse_posts(raw_df), path, every=None)
    )
    return counts.read_running_sketch(spark, path).counters


def stream_closed_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-minute word counts, each emitted once, ten minutes after its window ends."""
    path = new_folder(spark, "closed-minutes")
    replay = Replay(inputs.messages(spark, folder), in_order_of="arrived_at")
    replay.through(
        lambda raw_df: counts.start_closed_minutes(
            parse_posts(raw_df), path, every=None
        )
    )
    return spark.read.schema(counts.CLOSED_MINUTES_SCHEMA).parquet(path)


def stream_sliding_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten words per 15-minute window, sliding every five minutes."""
    path = new_folder(spark, "top-words")
    replay = Replay(inputs.messages(spark, folder))
    replay.through(
        lambda raw_df: counts.start_top_words(parse_posts(raw_df), path, every=None)
    )
    return counts.read_top_words(spark, path)


STREAM_SLIDING_TOP_WORDS_SQL = f"""
    WITH {sql.MESSAGES}
    SELECT window_start,
        (row_number() OVER (PARTITION BY window_start ORDER BY n DESC, word))::INT AS rank, word, n
    FROM (SELECT minute - to_minutes(minute(ts) % 5 + back) AS window_start, word, count(*) AS n
          FROM tokens, (VALUES (0), (5), (10)) steps (back) GROUP BY ALL)
    QUALIFY rank <= 10
"""


def stream_saved_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the results of all saved timeline searches, updated as messages arrive."""
    path = new_folder(spark, "searches")
    requests = inputs.timeline_requests(spark, folder)
    Replay(inputs.messages(spark, folder)).through(
        lambda raw_df: searches.start_standing_searches(
            parse_posts(raw_df), requests, path, every=None
        )
    )
    return searches.read_standing_searches(spark, path)


STREAM_STANDING_SEARCHES_SQL = f"""
    WITH {sql.MESSAGES}, {sql.TIMELINES}
    SELECT request_id, count(t.word) AS total, count(DISTINCT geohash) AS cells,
        max(minute) AS last_minute
    FROM requests r
    LEFT JOIN tokens t ON t.word = r.term AND t.minute BETWEEN start_minute AND end_minute
    GROUP BY request_id
"""


def read_live_search_results(
    spark: SparkSession,
    folder: str,
    pauses: tuple[str, ...] = ("2024-01-01T00:00:30Z", "2024-01-02T00:00:00Z"),
) -> DataFrame:
    """Snapshot a running stream's saved search results at each replay pause and at the end."""
    path = new_folder(spark, "searches")
    requests = inputs.timeline_requests(spark, folder)
    replay = Replay(
        inputs.messages(spark, folder), in_order_of="arrived_at", cuts=pauses
    )

    def start_query(raw_df: DataFrame) -> StreamingQuery:
        return searches.start_standing_searches(
            parse_posts(raw_df), requests, path, "0.2 seconds"
        )

    with closing(replay.feeding(start_query)) as batch_indices:
        snapshots = [
            materialize(read_live_table(spark, path)).select(
                lit(batch_index + 1).alias("reading"), "*"
            )
            for batch_index in batch_indices
        ]
    return reduce(DataFrame.union, snapshots)


READ_LIVE_ANSWERS_SQL = f"""
    WITH {sql.MESSAGES}, {sql.TIMELINES},
    readings (reading, fed_until) AS (
        VALUES (1, TIMESTAMP '2024-01-01 00:00:30'), (2, '2024-01-02'), (3, 'infinity')
    )
    SELECT reading, request_id, count(t.word) AS total, count(DISTINCT geohash) AS cells,
        max(minute) AS last_minute
    FROM (FROM requests, readings) r
    LEFT JOIN tokens t
        ON t.word = r.term AND t.minute BETWEEN start_minute AND end_minute
        AND arrived_at < fed_until
    GROUP BY reading, request_id
"""


def stream_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct geohash cells in the post stream, each emitted once."""
    path = new_folder(spark, "cells")
    replay = Replay(_read_post_positions(spark, folder))
    replay.through(lambda posts: places.start_cells(posts, path, every=None))
    return places.read_cells(spark, path)


STREAM_CELLS_SQL = f"""
    WITH {sql.ARCHIVE} SELECT geohash, {sql.CELL_CENTER_COLUMNS} FROM (SELECT DISTINCT geohash FROM usable)
"""


def stream_heat_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the heatmap grid for the page's viewport, updated as posts arrive."""
    path = new_folder(spark, "heat-grid")
    replay = Replay(_read_post_positions(spark, folder))
    replay.through(lambda posts: places.start_heat_grid(posts, path, every=None))
    return places.read_heat_grid(spark, path)


STREAM_HEAT_GRID_SQL = f"""
    WITH {sql.ARCHIVE}
    {sql.heat_grid("(SELECT lat, lon, ts, 1 AS n FROM usable)", extra=", max(ts) AS last_ts")}
"""


def stream_word_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize occurrences per word and cell into episodes, with a ten-minute inactivity gap."""
    path = new_folder(spark, "episodes")
    replay = Replay(inputs.archive(spark, folder))
    replay.through(lambda posts: episodes.start_episodes(posts, path, every=None))
    return episodes.read_episodes(spark, path)


STREAM_WORD_EPISODES_SQL = f"""
    WITH {sql.ARCHIVE},
    active AS (
        SELECT word, geohash[:5] AS cell, minute, count(*) AS uses,
            coalesce(minute - lag(minute) OVER (PARTITION BY word, geohash[:5] ORDER BY minute)
                > INTERVAL 10 MINUTE, true) AS opens
        FROM tokens GROUP BY 1, 2, 3
    )
    SELECT word, cell AS geohash, min(minute) AS first_minute, max(minute) AS last_minute,
        sum(uses)::BIGINT AS n
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY word, cell ORDER BY minute) AS episode
          FROM active)
    GROUP BY word, cell, episode HAVING n >= 3
"""


def stream_deduplicated_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate statuses returned by overlapping polls."""
    path = new_folder(spark, "first-fetches")
    replay = Replay(read_table(spark, folder, "statuses"))
    replay.through(
        lambda statuses: producer.start_status_deduplication(statuses, path, every=None)
    )
    return spark.read.schema(producer.DEDUPLICATED_STATUSES_SCHEMA).parquet(path)


STREAM_FIRST_FETCHES_SQL = f"""
    SELECT DISTINCT status_id, author.id_str AS user_id, {sql.to_utc("created_at")} AS created_at, text
    FROM statuses
"""


def _read_post_positions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "posts").select("ts", "lat", "lon")
