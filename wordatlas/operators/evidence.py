"""Timeline drill-down: find the posts that contain all terms of a search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    desc,
    explode,
    size,
    sort_array,
    struct,
)

from wordatlas.functions.clock import utc_minute
from wordatlas.functions.text import CLASSIC, words
from wordatlas.operators.counts import count_by, sum_by
from wordatlas.operators.index import SearchScope
from wordatlas.operators.messages import parse_posts
from wordatlas.operators.requests import requested_ranges
from wordatlas.plans.joins import SizedLookup, lookup_join
from wordatlas.plans.layout import repartition_by_size
from wordatlas.plans.ranges import BLOCK_KEY
from wordatlas.plans.ranking import top_per_group
from wordatlas.plans.workspace import materialize

_SEARCH_KEY = ("terms", "start_minute", "end_minute")


def search_posts(
    messages: DataFrame, requests: DataFrame, k: int = 10, profile: str = CLASSIC
) -> DataFrame:
    """Return the ``k`` latest matching posts and the total ``matches`` for each valid request.

    A post matches if its minute is in the requested range and it contains every token of the
    request's ``word``. ``message_id`` identifies messages and breaks ties. Matches are counted and
    ranked per time block to avoid joining every match to the requests, and post text is joined
    only for the top ``k`` results.
    """
    terms = sort_array(array_distinct(words("word", profile))).alias("terms")
    request_lookup = SizedLookup(
        requests.select("request_id", terms, *_SEARCH_KEY[1:]).filter(size("terms") > 0)
    )
    searches = request_lookup.df.select(*_SEARCH_KEY).distinct()
    block_cols = ["terms", *BLOCK_KEY]
    latest_first = [desc("ts"), desc("message_id")]

    search_ranges = requested_ranges(searches, "terms")
    posts = parse_posts(repartition_by_size(messages, growth=2))
    matches = search_ranges.blocks_of(_find_matching_posts(posts, searches, profile))
    match_counts = sum_by(
        search_ranges.join(count_by(matches, *block_cols)), *_SEARCH_KEY, name="matches"
    )
    candidates = search_ranges.join(
        top_per_group(matches, block_cols, latest_first, k).drop("rank", "minute")
    )
    top_matches = materialize(
        top_per_group(candidates, _SEARCH_KEY, latest_first, k)
        .join(match_counts.hint("merge"), list(_SEARCH_KEY))
        .select(*_SEARCH_KEY, "rank", "matches", "message_id")
    )

    top_message_ids = SizedLookup(top_matches.select("message_id").distinct()).hinted()
    details = parse_posts(messages.join(top_message_ids, "message_id"))
    details = details.select("message_id", "ts", "lat", "lon", "text")
    result = lookup_join(
        request_lookup.fan_out(top_matches, _SEARCH_KEY), details, ["message_id"]
    )
    return result.select("request_id", "rank", "matches", *details.columns)


def _find_matching_posts(
    posts: DataFrame, searches: DataFrame, profile: str
) -> DataFrame:
    """Return one row per distinct set of ``terms`` and post containing all of them.

    A multi-term set is checked only against posts that contain its rarest term and fall between
    the earliest and latest minute requested for that set.
    """
    search_terms = searches.withColumn("term", explode("terms"))
    distinct_words = explode(array_distinct(words("text", profile))).alias("word")
    occurrences = posts.select(
        "message_id", "ts", utc_minute("ts").alias("minute"), distinct_words
    )
    occurrences = materialize(SearchScope(search_terms).narrow(occurrences))

    multi_term_searches = search_terms.filter(size("terms") > 1)
    time_bounds = F.min("start_minute").alias("start_minute"), F.max(
        "end_minute"
    ).alias("end_minute")
    term_ranges = multi_term_searches.groupBy("terms", "term").agg(*time_bounds)
    term_counts = lookup_join(term_ranges, count_by(occurrences, "term"), ["term"])
    rarest_terms = term_counts.groupBy(*_SEARCH_KEY).agg(
        F.min(struct("n", "term"))["term"].alias("term")
    )
    filtered_occurrences = SizedLookup(
        multi_term_searches.select("term").distinct()
    ).prefilter(occurrences, ["term"])
    candidates = (
        SizedLookup(rarest_terms)
        .fan_out(filtered_occurrences, ["term"])
        .filter(col("minute").between(col("start_minute"), col("end_minute")))
        .withColumn("term", explode("terms"))
    )
    matched_terms = candidates.join(
        filtered_occurrences.hint("merge"), ["message_id", "term"], "left_semi"
    )
    matches = count_by(matched_terms, "terms", "message_id", "ts", "minute")
    matches = materialize(matches.filter(col("n") == size("terms")).drop("n"))
    return (
        occurrences.withColumn("terms", array("term"))
        .select(matches.columns)
        .union(matches)
    )
