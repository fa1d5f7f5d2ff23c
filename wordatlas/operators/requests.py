"""Parse search requests and expand their time ranges into minutes, blocks and sketch probes.

A parsed request has a ``term``, which is null if nothing can match, and an inclusive range from
``start_minute`` to ``end_minute``. A map search is a range of one minute.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from wordatlas.functions.clock import (
    DAY,
    MINUTE,
    parse_minute_label,
    period_number,
    period_start,
)
from wordatlas.functions.text import CLASSIC, normalize_search_term
from wordatlas.plans.joins import chunked_cross_join
from wordatlas.plans.layout import with_column_evaluated_once
from wordatlas.plans.ranges import (
    RangeQueries,
    expand_range,
    with_covering_blocks,
    with_enclosing_blocks,
)

# Requests with the same values in these columns have the same result.
SEARCH_KEY = ("term", "start_minute", "end_minute")


def parse_minute_labels(requests: DataFrame) -> DataFrame:
    """Add ``start_minute``, ``end_minute``, ``valid`` and the number of requested ``minutes``.

    The bounds come from ``start_label`` and ``end_label``, or both from ``minute_label``.
    """
    is_single_minute = "minute_label" in requests.columns
    for bound in ("start", "end"):
        label = col("minute_label" if is_single_minute else f"{bound}_label")
        requests = with_column_evaluated_once(
            requests, f"{bound}_minute", parse_minute_label(label)
        )
    is_valid = coalesce(col("start_minute") <= col("end_minute"), lit(False))
    minutes = when(is_valid, requested_minutes()).otherwise(0)
    return requests.withColumns({"valid": is_valid, "minutes": minutes})


def parse_requests(
    search_log: DataFrame, profile: str = CLASSIC, normalize: bool = True
) -> DataFrame:
    """Parse the minute labels and ``word`` of each request in a search log.

    The word is normalized with the index's profile, or used as is if ``normalize`` is false.
    """
    term = normalize_search_term("word", profile) if normalize else col("word")
    return with_column_evaluated_once(parse_minute_labels(search_log), "term", term)


def valid_requests(
    search_log: DataFrame, profile: str = CLASSIC, normalize: bool = True
) -> DataFrame:
    """Parse a search log, dropping requests with an invalid time range instead of raising."""
    return parse_requests(search_log, profile, normalize).filter("valid")


def single_request(
    spark: SparkSession,
    word: str,
    start: str,
    end: str,
    profile: str,
    normalize: bool = True,
) -> DataFrame:
    """Return a DataFrame with one valid request, or no rows if ``start`` is after ``end``."""
    raw_request = spark.sql(
        "SELECT 0L AS request_id, string(:word) AS word, "
        "string(:first) AS start_label, string(:last) AS end_label",
        args={"word": word, "first": start, "last": end},
    )
    request = parse_requests(raw_request.coalesce(1), profile, normalize)
    parse_failures = request.select(
        isnull("start_minute"), isnull("end_minute")
    ).first()
    for label, failed in zip((start, end), parse_failures):
        if failed:
            raise ValueError(
                f"{label!r} is not a real UTC minute written as yyyy-MM-dd-HH-mm"
            )
    return request.filter("valid")


def requested_minutes() -> Column:
    first, last = _minute_numbers()
    return last - first + 1


def minute_spine(requests: DataFrame) -> DataFrame:
    """Expand each request to one row per ``minute`` of its range. Reversed ranges yield no rows."""
    expanded = expand_range(requests, *_minute_numbers(), "minute")
    return expanded.withColumn("minute", period_start(col("minute"), MINUTE))


def probe_grid(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each distinct combination of ``word``, ``minute`` and cell covered by the requests.

    A sketch cannot enumerate its keys, so every combination has to be probed.
    """
    searches = requests.select(*SEARCH_KEY).dropna().distinct()
    word_minutes = (
        minute_spine(searches).select(col("term").alias("word"), "minute").distinct()
    )
    return chunked_cross_join(
        word_minutes, cells, together=["word", period_number("minute", DAY)]
    )


def with_requested_blocks(requests: DataFrame) -> DataFrame:
    """Split each request's range into aligned blocks of minutes."""
    return with_covering_blocks(requests, *_minute_numbers())


def with_minute_blocks(facts: DataFrame) -> DataFrame:
    """Add the keys of the :func:`with_requested_blocks` blocks containing each row's ``minute``."""
    return with_enclosing_blocks(facts, period_number("minute", MINUTE))


def requested_ranges(searches: DataFrame, key: str = "term") -> RangeQueries:
    """Build range queries that match searches to fact rows by ``key`` and ``minute``."""
    return RangeQueries(
        searches, key, *_minute_numbers(), period_number("minute", MINUTE)
    )


def _minute_numbers() -> tuple[Column, Column]:
    return period_number("start_minute", MINUTE), period_number("end_minute", MINUTE)
