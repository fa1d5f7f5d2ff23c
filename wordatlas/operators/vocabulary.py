"""Vocabulary audits: what tokenization drops, alters and overcounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    posexplode,
    when,
)

from wordatlas.functions import text
from wordatlas.functions.clock import utc_hour
from wordatlas.operators.counts import COUNT_KEY, count_by
from wordatlas.operators.messages import legacy_text, parse_posts
from wordatlas.operators.tokens import post_tokens, split_words
from wordatlas.operators.validation import filter_valid_posts
from wordatlas.plans.joins import lookup_join
from wordatlas.plans.workspace import materialize


def hashtag_timelines(posts: DataFrame) -> DataFrame:
    """Count occurrences (``n``), ``posts`` and distinct ``authors`` per ``tag`` and ``hour``."""
    # Append each post's distinct tags to its full list to count occurrences and posts in one pass.
    exploded_tags = posexplode(concat("tags", array_distinct("tags"))).alias(
        "place", "tag"
    )
    is_occurrence = col("place") < col("occurrences")
    return (
        filter_valid_posts(posts)
        .filter(col("text").contains("#"))
        .select(
            utc_hour("ts").alias("hour"),
            "user_id",
            text.extract_hashtags("text").alias("tags"),
        )
        .withColumn("occurrences", array_size("tags"))
        .select("hour", "user_id", "occurrences", exploded_tags)
        .groupBy("tag", "hour")
        .agg(
            count_if(is_occurrence).alias("n"),
            count_if(~is_occurrence).alias("posts"),
            count_distinct("user_id").alias("authors"),
        )
    )


def word_forms(posts: DataFrame) -> DataFrame:
    """Return each surface ``form`` that stemming changes, with its ``word`` (null if dropped)."""
    raw_tokens = text.split_on_separator(
        text.normalize_letters("text"), text.SEPARATORS[text.CLEAN]
    )
    forms = count_by(
        filter_valid_posts(posts).select(explode(raw_tokens).alias("form")), "form"
    )
    stem = text.remove_substrings(text.remove_affixes("form"))
    word = when(length(stem) >= text.MIN_WORD_LENGTH, stem)
    stemmed = materialize(forms.withColumn("word", word))
    is_changed = ~col("word").eqNullSafe(col("form"))
    forms_per_stem = (
        stemmed.groupBy("word")
        .agg(count("*").alias("stem_forms"), bool_or(is_changed).alias("needed"))
        .filter("needed")
    )
    changed_forms = lookup_join(
        stemmed.filter(is_changed), forms_per_stem, ["word"], "left"
    )
    return changed_forms.select("form", "word", "n", "stem_forms")


def legacy_word_counts(messages: DataFrame) -> DataFrame:
    """Compare word counts from legacy comma splitting (``legacy_n``) and full parsing (``n``)."""
    text_variants = posexplode(array("text", legacy_text("value"))).alias(
        "reading", "text"
    )
    tokens = post_tokens(
        parse_posts(messages).select("ts", "lat", "lon", text_variants)
    )
    return tokens.groupBy(*COUNT_KEY).agg(
        count_if(col("reading") == 1).alias("legacy_n"),
        count_if(col("reading") == 0).alias("n"),
    )


def refetch_inflation(posts: DataFrame) -> DataFrame:
    """Count each word's tokens before (``n``) and after (``n_once``) deduplicating posts.

    Duplicates share the same author, timestamp and text. Their coordinates may differ.
    """
    deduplicated = posts.groupBy("user_id", "ts", "text").agg(
        count("*").alias("copies")
    )
    return (
        split_words(deduplicated)
        .groupBy("word")
        .agg(F.sum("copies").alias("n"), count("*").alias("n_once"))
        .withColumn("inflation", col("n") / col("n_once"))
    )
