"""Queries that build and maintain the exact word index and return its persisted contents."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wordatlas.functions.text import CLEAN
from wordatlas.jobs import index as index_jobs
from wordatlas.jobs import rollups
from wordatlas.operators.counts import COUNT_KEY
from wordatlas.operators.tokens import post_tokens, with_count_key
from wordatlas.plans.workspace import new_folder
from wordatlas.queries import inputs, sql
from wordatlas.sources.index import COUNTS, read_counts, read_rejects
from wordatlas.sources.store import Store
from wordatlas.sources.tables import table_path

_COUNTS = "SELECT word, geohash, minute, count(*) AS n FROM tokens GROUP BY ALL"


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Index the archive in a single batch and return each count with its string key."""
    path = inputs.store_archive_index(spark, folder)
    return with_count_key(read_counts(spark, path)).select(*COUNT_KEY, "count_key", "n")


WORD_COUNTS_SQL = f"""
    WITH {sql.ARCHIVE}
    SELECT word, geohash, minute,
        concat_ws('_', word, geohash, strftime(minute, '%Y-%m-%d-%H-%M')) AS count_key, n
    FROM ({_COUNTS})
"""


def clean_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Index the archive with the ``CLEAN`` word profile at geohash precision 6 (about 1 km)."""
    path = new_folder(spark, "index")
    index_jobs.build_index(
        inputs.archive(spark, folder), path, precision=6, profile=CLEAN
    )
    return read_counts(spark, path)


CLEAN_WORD_COUNTS_SQL = f"""
    WITH {sql.ARCHIVE},
    pieces AS (
        SELECT geohash[:6] AS geohash, minute,
            unnest(regexp_extract_all({sql.normalize_text("text")}, '[a-z]+')) AS piece
        FROM usable
    )
    SELECT regexp_replace(piece, '(ly|ed|ing|ness)$', '') AS word, geohash, minute, count(*) AS n
    FROM pieces WHERE length(word) >= 3 GROUP BY ALL
"""


def ingest_word_index(spark: SparkSession, folder: str) -> DataFrame:
    """Stream messages into the index, restarting between batches, and return the counts."""
    return read_counts(spark, inputs.stream_message_index(spark, folder))


INGEST_WORD_INDEX_SQL = f"WITH {sql.MESSAGES} {_COUNTS}"


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the messages rejected during ingestion, with reasons, for repair and resending."""
    rejects = read_rejects(spark, inputs.store_message_index(spark, folder))
    return rejects.select("message_id", "arrived_at", "status", "value")


REJECTED_MESSAGES_SQL = f"""
    WITH {sql.PARSED_MESSAGES}
    SELECT message_id, arrived_at, status, value FROM parsed WHERE status <> 'ok'
"""


def backfill_word_index(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the message index from the archive, running twice to exercise idempotency."""
    path = inputs.store_message_index(spark, folder)
    for _ in range(2):
        index_jobs.backfill_index(spark, table_path(folder, "posts"), path)
    return read_counts(spark, path)


BACKFILL_WORD_INDEX_SQL = f"""
    SELECT word, geohash, minute, sum(n)::BIGINT AS n
    FROM (({INGEST_WORD_INDEX_SQL}) UNION ALL (WITH {sql.ARCHIVE} {_COUNTS}))
    GROUP BY ALL
"""


def retract_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Retract authors with over 1% of all posts from the index, twice to exercise idempotency."""
    path = inputs.store_message_index(spark, folder)
    authors = index_jobs.find_high_volume_authors(inputs.message_posts(spark, folder))
    for _ in range(2):
        index_jobs.retract_authors(inputs.messages(spark, folder), path, authors)
    return read_counts(spark, path)


RETRACT_AUTHORS_SQL = f"""
    WITH {sql.MESSAGES},
    prolific AS (
        SELECT user_id FROM usable GROUP BY 1 HAVING 100 * count(*) > (SELECT count(*) FROM usable)
    )
    SELECT word, geohash, minute, count(*) AS n
    FROM tokens ANTI JOIN prolific USING (user_id) GROUP BY ALL
"""


def compact_word_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compact a streamed index and return its storage statistics per day."""
    path = inputs.stream_message_index(spark, folder)
    index_jobs.compact_index(spark, path)
    return index_jobs.storage_report(spark, path)


COMPACT_WORD_INDEX_SQL = f"""
    SELECT minute::DATE AS day, count(*) AS stored_rows, sum(n)::BIGINT AS tokens,
        count(DISTINCT word) AS words, count(DISTINCT geohash) AS cells
    FROM ({INGEST_WORD_INDEX_SQL}) GROUP BY 1
"""


def roll_up_word_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the archive's counts at every spatial and temporal rollup level."""
    path = new_folder(spark, "roll-ups")
    tokens = post_tokens(inputs.archive(spark, folder), rollups.LEVELS[0].precision)
    rollups.write_roll_ups(tokens.withColumn("n", lit(1)), path)
    return _read_all_levels(spark, path)


ROLL_UP_WORD_INDEX_SQL = f"""
    WITH {sql.ARCHIVE},
    levels (level, chars, unit) AS (
        VALUES ('p5_hour', 5, 'hour'), ('p5_day', 5, 'day'), ('p3_day', 3, 'day')
    )
    SELECT level, word, geohash[:chars] AS geohash, date_trunc(unit, ts) AS period_start,
        count(*) AS n
    FROM tokens, levels GROUP BY ALL
"""


def expire_word_index(
    spark: SparkSession,
    folder: str,
    cut_off: str = "2024-01-02",
    missed_day: str = "2024-01-01",
) -> DataFrame:
    """Expire partitions before ``cut_off`` twice and return the rollups and remaining counts.

    The rollup for ``missed_day`` is skipped, so that day retains its minute-level counts.
    """
    index_path = inputs.store_archive_index(spark, folder)
    rollup_path = new_folder(spark, "roll-ups")
    days = Store.at(spark, index_path).partitions(COUNTS) - {missed_day}
    rollups.roll_up_index(spark, index_path, rollup_path, sorted(days))
    for _ in range(2):
        rollups.expire_index(spark, index_path, rollup_path, cut_off)
    counts = read_counts(spark, index_path).select(
        lit(rollups.MINUTE_LEVEL), *COUNT_KEY, "n"
    )
    return _read_all_levels(spark, rollup_path).union(counts)


EXPIRE_WORD_INDEX_SQL = f"""
    FROM ({ROLL_UP_WORD_INDEX_SQL}) WHERE period_start::DATE <> '2024-01-01'
    UNION ALL
    SELECT 'minute', * FROM (WITH {sql.ARCHIVE} {_COUNTS}) WHERE minute >= '2024-01-01'
"""


def _read_all_levels(spark: SparkSession, path: str) -> DataFrame:
    level_dfs = (
        rollups.read_roll_up(spark, path, level).select(
            lit(level.name).alias("level"), "word", "geohash", "period_start", "n"
        )
        for level in rollups.LEVELS
    )
    return reduce(DataFrame.union, level_dfs)
