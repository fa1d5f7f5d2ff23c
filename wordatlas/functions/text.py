"""Text normalization and tokenization.

An index and its searches must use the same *profile*:

``classic``
    Matches the vocabulary of existing indexes. Affixes are removed anywhere, and removing double
    spaces concatenates words: ``Lovely - READING today`` yields ``loveread`` and ``today``.
``clean``
    Strips one suffix from each word and splits on any whitespace: the same text yields ``love``,
    ``read`` and ``today``.

Neither profile is idempotent, so each is applied exactly once, to both posts and search terms.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

CLASSIC = "classic"
CLEAN = "clean"
PROFILES = (CLASSIC, CLEAN)

# These values define the vocabulary: the patterns to remove and the minimum word length.
NON_LETTERS = r"[^a-z\s]+"
AFFIXES = "ly|ed|ing|ness"
REMOVED_SUBSTRINGS = ("text", "  ")
MIN_WORD_LENGTH = 3

SEPARATORS = {CLASSIC: " ", CLEAN: r"\s"}
_HASHTAG_PATTERN = r"#([\p{L}\p{Nd}_]+)"


def validate_profile(profile: str) -> str:
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}, not {profile!r}")
    return profile


def normalize_letters(text: Column | str) -> Column:
    """Lowercase the text, then keep only a-z and ASCII whitespace."""
    return regexp_replace(lower(text), NON_LETTERS, "")


def remove_affixes(text: Column | str, anchored: bool = False) -> Column:
    """Remove affixes in one pass: anywhere, or only at the end of words if ``anchored``."""
    return regexp_replace(text, f"(?:{AFFIXES})(?![a-z])" if anchored else AFFIXES, "")


def remove_substrings(text: Column | str) -> Column:
    """Remove the literal ``"text"`` and then double spaces, in one pass each."""
    for substring in REMOVED_SUBSTRINGS:
        text = replace(text, lit(substring))
    return text


def split_on_separator(text: Column, separator: str) -> Column:
    """Split on ``separator`` characters, dropping tokens shorter than ``MIN_WORD_LENGTH``."""
    return regexp_extract_all(text, lit(f"[^{separator}]{{{MIN_WORD_LENGTH},}}"), 0)


def words(text: Column | str, profile: str = CLASSIC) -> Column:
    """Tokenize raw text into an array, preserving order and duplicates. Null input yields null."""
    stems = remove_affixes(
        normalize_letters(text), anchored=validate_profile(profile) == CLEAN
    )
    return split_on_separator(
        remove_substrings(stems) if profile == CLASSIC else stems, SEPARATORS[profile]
    )


def word_count(text: Column | str, profile: str = CLASSIC) -> Column:
    """Count the words in raw text. Null input yields 0."""
    return coalesce(array_size(words(text, profile)), lit(0))


def normalize_search_term(term: Column | str, profile: str = CLASSIC) -> Column:
    """Normalize a search term, returning null unless it yields exactly one token."""
    tokens = words(term, profile)
    return when(array_size(tokens) == 1, get(tokens, 0))


def extract_hashtags(text: Column | str) -> Column:
    """Extract an array of lowercase hashtags without the ``#``, preserving duplicates."""
    return transform(
        regexp_extract_all(text, lit(_HASHTAG_PATTERN), 1), lambda tag: lower(tag)
    )
