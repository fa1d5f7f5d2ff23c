"""Queries for word usage over time and vocabulary statistics."""

from pyspark.sql import DataFrame, SparkSession

from wordatlas.operators import companions, trends, vocabulary
from wordatlas.operators.tokens import post_words
from wordatlas.queries import inputs, sql

_HOURLY = f"""WITH {sql.ARCHIVE},
    hourly AS (SELECT word, hour, count(*) AS n FROM tokens GROUP BY ALL),
    hours AS (SELECT hour, count(*) AS traffic FROM tokens GROUP BY ALL)"""


def top_words_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most frequent words per hour."""
    return trends.top_words_per_hour(post_words(inputs.archive(spark, folder)))


TOP_WORDS_PER_HOUR_SQL = f"""
    {_HOURLY}
    SELECT hour, (row_number() OVER (PARTITION BY hour ORDER BY n DESC, word))::INT AS rank,
        word, n, n / traffic AS share
    FROM hourly JOIN hours USING (hour) QUALIFY rank <= 20
"""


def trending_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find hours in which a word's frequency spikes relative to the preceding 24 hours."""
    return trends.trending_words(post_words(inputs.archive(spark, folder)))


_DAY_BEFORE = "ORDER BY hour RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING"
TRENDING_WORDS_SQL = f"""
    {_HOURLY}
    SELECT word, hour, n, prior_n::BIGINT AS prior_n,
        (n / traffic) / ((prior_n + 1) / (prior + 1)) AS lift
    FROM (SELECT *, coalesce(sum(n) OVER (PARTITION BY word {_DAY_BEFORE}), 0) AS prior_n
          FROM hourly)
    JOIN (SELECT *, coalesce(sum(traffic) OVER ({_DAY_BEFORE}), 0) AS prior FROM hours) USING (hour)
    WHERE n >= 5 AND n * (prior + 1) >= 4 * traffic * (prior_n + 1)
"""


def word_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each word's first, last and peak minute, active minute count and longest streak."""
    return trends.word_lifetimes(post_words(inputs.archive(spark, folder)))


WORD_LIFETIMES_SQL = f"""
    WITH {sql.ARCHIVE},
    active AS (
        SELECT word, minute, count(*) AS uses,
            epoch(minute) / 60 - row_number() OVER (PARTITION BY word ORDER BY minute) AS run
        FROM tokens GROUP BY word, minute
    )
    SELECT word, sum(uses)::BIGINT AS n, min(minute) AS first_minute, max(minute) AS last_minute,
        count(*) AS active_minutes, first(minute ORDER BY uses DESC, minute) AS peak_minute,
        max(uses) AS peak_n, max(run_length) AS longest_run
    FROM (SELECT *, count(*) OVER (PARTITION BY word, run) AS run_length FROM active)
    GROUP BY word
"""


def word_daily_rhythms(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each frequent word's hour-of-day distribution with the baseline for all words."""
    return trends.word_daily_rhythms(post_words(inputs.archive(spark, folder)))


WORD_DAILY_RHYTHMS_SQL = f"""
    WITH {sql.ARCHIVE},
    uses AS (SELECT word, hour(ts) AS h, count(*) AS uses FROM tokens GROUP BY ALL),
    usual AS (SELECT h, sum(uses) / (SELECT count(*) FROM tokens) AS usual FROM uses GROUP BY h),
    frequent AS (SELECT word, count(*) AS total FROM tokens GROUP BY word HAVING total >= 20)
    SELECT word, h::INT AS hour_of_day, coalesce(uses.uses, 0) AS n, n / total AS share,
        share / usual.usual AS lift
    FROM frequent CROSS JOIN range(24) day (h)
    LEFT JOIN uses USING (word, h) LEFT JOIN usual USING (h)
"""


def correlated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of frequent words whose hourly relative frequencies are positively correlated."""
    return trends.correlated_words(post_words(inputs.archive(spark, folder)))


CORRELATED_WORDS_SQL = f"""
    {_HOURLY},
    frequent AS (
        SELECT word FROM tokens GROUP BY word
        HAVING count(*) >= 20 AND count(*) * 5000 >= (SELECT count(*) FROM tokens)
    ),
    series AS (
        SELECT word, hour, coalesce(n, 0) / traffic AS share
        FROM frequent CROSS JOIN hours LEFT JOIN hourly USING (word, hour)
    )
    SELECT a.word AS word_a, b.word AS word_b, corr(a.share, b.share) AS correlation
    FROM series a JOIN series b ON a.hour = b.hour AND a.word < b.word
    GROUP BY ALL HAVING correlation >= 0.6 AND isfinite(correlation)
"""


def hashtag_timelines(spark: SparkSession, folder: str) -> DataFrame:
    """Count hashtags per hour. The word index does not distinguish them from plain words."""
    return vocabulary.hashtag_timelines(inputs.archive(spark, folder))


# DuckDB lowercases one character at a time, so dotted I and final sigma need explicit handling.
HASHTAG_TIMELINES_SQL = rf"""
    WITH {sql.ARCHIVE},
    tags AS (
        SELECT hour, user_id, row_id,
            unnest(regexp_extract_all(text, '#([\p{{L}}\p{{Nd}}_]+)', 1)) AS written
        FROM (SELECT *, row_number() OVER () AS row_id FROM usable)
    )
    SELECT lower(regexp_replace(replace(written, 'İ', 'i' || chr(775)),
            '([\p{{Lu}}\p{{Ll}}])Σ([^\p{{Lu}}\p{{Ll}}]|$)', '\1ς\2', 'g')) AS tag,
        hour, count(*) AS n, count(DISTINCT row_id) AS posts, count(DISTINCT user_id) AS authors
    FROM tags GROUP BY ALL
"""


def word_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Map surface forms changed by stemming to their stems, or to null if they are dropped."""
    return vocabulary.word_forms(inputs.archive(spark, folder))


WORD_FORMS_SQL = f"""
    WITH {sql.ARCHIVE},
    forms AS (
        SELECT form, {sql.stem("form")} AS stem, count(*) AS n
        FROM (SELECT unnest(regexp_extract_all({sql.normalize_text("text")}, '[a-z]{{3,}}')) AS form
              FROM usable)
        GROUP BY form
    )
    SELECT form, if(length(stem) >= 3, stem, NULL) AS word, n,
        if(length(stem) >= 3, count(*) OVER (PARTITION BY stem), NULL) AS stem_forms
    FROM forms QUALIFY stem <> form
"""


def cooccurring_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return each word's top five co-occurring words, ranked by Jaccard similarity over posts."""
    return companions.top_cooccurring_words(inputs.archive(spark, folder))


COMPANION_WORDS_SQL = f"""
    WITH {sql.ARCHIVE},
    uses AS (
        SELECT *, count(*) OVER (PARTITION BY word) AS posts
        FROM (SELECT DISTINCT post_id, word FROM tokens)
    ),
    pairs AS (
        SELECT a.word, b.word AS companion, count(*) AS together,
            together / (min(a.posts + b.posts) - together) AS jaccard
        FROM uses a JOIN uses b ON a.post_id = b.post_id AND a.word <> b.word
        GROUP BY 1, 2 HAVING together >= 3
    )
    SELECT word, (row_number() OVER (
            PARTITION BY word ORDER BY jaccard DESC, together DESC, companion))::INT AS rank,
        companion, together, jaccard
    FROM pairs QUALIFY rank <= 5
"""


def legacy_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare word counts from the legacy comma-splitting parser with the correct counts."""
    return vocabulary.legacy_word_counts(inputs.messages(spark, folder))


LEGACY_WORD_COUNTS_SQL = f"""
    WITH {sql.MESSAGES},
    readings AS (
        SELECT word, geohash, minute, false AS old FROM tokens
        UNION ALL
        SELECT unnest({sql.words("string_split(value, ',')[6]")}), geohash, minute, true FROM usable
    )
    SELECT word, geohash, minute, count(*) FILTER (old) AS legacy_n, count(*) FILTER (NOT old) AS n
    FROM readings GROUP BY ALL
"""


def refetch_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much duplicate posts inflate each word's count."""
    return vocabulary.refetch_inflation(inputs.message_posts(spark, folder))


REFETCH_INFLATION_SQL = f"""
    WITH {sql.MESSAGES},
    once AS (
        SELECT unnest(words) AS word FROM (SELECT DISTINCT user_id, ts, text, words FROM usable)
    )
    SELECT word, n, n_once, n / n_once AS inflation
    FROM (SELECT word, count(*) AS n FROM tokens GROUP BY 1)
    JOIN (SELECT word, count(*) AS n_once FROM once GROUP BY 1) USING (word)
"""
