"""Tokenize posts into one row per word occurrence. Every step also supports streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, explode, length, lit, split

from wordatlas.functions import text
from wordatlas.functions.clock import minute_label, utc_minute
from wordatlas.functions.geohash import MAX_PRECISION
from wordatlas.functions.text import CLASSIC, CLEAN, MIN_WORD_LENGTH
from wordatlas.operators.cells import with_geohash
from wordatlas.operators.validation import filter_valid_posts
from wordatlas.plans.layout import repartition_by_size


def post_tokens(
    posts: DataFrame,
    precision: int = MAX_PRECISION,
    profile: str = CLASSIC,
    gathered: bool = False,
) -> DataFrame:
    """Tokenize valid posts into one row per ``word`` with ``geohash``, ``cell_key`` and ``minute``.

    The cell and minute are computed once per post. All columns except ``text`` pass through.

    ``gathered`` repartitions a large input by cell and minute before tokenizing. The tokens can
    then be counted in tasks of bounded size without another shuffle. This option is batch only.
    """
    geohashed = with_geohash(with_minute(filter_valid_posts(posts)), precision)
    return split_words(
        repartition_by_size(geohashed, "geohash", "minute") if gathered else geohashed,
        profile,
    )


def post_words(posts: DataFrame, profile: str = CLASSIC) -> DataFrame:
    """Return the same rows as :func:`post_tokens` without computing the cell columns."""
    return split_words(with_minute(filter_valid_posts(posts)), profile)


def split_words(df: DataFrame, profile: str = CLASSIC) -> DataFrame:
    """Replace the raw ``text`` with one row per ``word``, tokenized according to ``profile``."""
    stemmed = strip_affixes(
        normalize_text(df), anchored=text.validate_profile(profile) == CLEAN
    )
    cleaned = scrub_text(stemmed) if profile == CLASSIC else stemmed
    return drop_short_words(explode_words(cleaned, text.SEPARATORS[profile]))


def normalize_text(df: DataFrame) -> DataFrame:
    """Lowercase ``text`` and remove all characters except a-z and ASCII whitespace."""
    return df.withColumn("text", text.normalize_letters("text"))


def strip_affixes(df: DataFrame, anchored: bool = False) -> DataFrame:
    """Remove affixes anywhere in normalized ``text``, or only at word ends if ``anchored``."""
    return df.withColumn("text", text.remove_affixes("text", anchored))


def scrub_text(df: DataFrame) -> DataFrame:
    """Remove the literal substring "text", then every pair of spaces, from the ``text`` column."""
    return df.withColumn("text", text.remove_substrings("text"))


def explode_words(df: DataFrame, sep: str = " ") -> DataFrame:
    """Replace ``text`` with one row per ``word``, split on regex ``sep``. Duplicates are kept."""
    return df.withColumn("word", explode(split("text", sep))).drop("text")


def drop_short_words(tokens: DataFrame, min_length: int = MIN_WORD_LENGTH) -> DataFrame:
    return tokens.filter(length("word") >= min_length)


def with_minute(df: DataFrame, timestamp_col: str = "ts") -> DataFrame:
    """Add ``minute``, the event time truncated to the UTC minute."""
    return df.withColumn("minute", utc_minute(timestamp_col))


def count_key(word_col: str = "word") -> Column:
    """``word_geohash_yyyy-MM-dd-HH-mm``, the text under which a sketch counts a token."""
    return concat(word_col, lit("_"), "geohash", lit("_"), minute_label("minute"))


def with_count_key(df: DataFrame) -> DataFrame:
    """Add ``count_key`` from ``word``, ``geohash`` and ``minute``; null if ``word`` is null."""
    return df.withColumn("count_key", count_key())
