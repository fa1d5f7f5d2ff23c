"""Timeline search: count a word's occurrences in each minute of a time range.

``requests`` must be valid requests, as returned by
:func:`wordatlas.operators.requests.valid_requests`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    col,
    collect_list,
    concat,
    inline,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from wordatlas.functions.clock import HOUR, minute_label, period_number
from wordatlas.operators.counts import net_counts, sum_by
from wordatlas.operators.index import ExactIndex, SearchScope, WordIndex
from wordatlas.operators.requests import (
    SEARCH_KEY,
    minute_spine,
    requested_ranges,
    single_request,
    with_minute_blocks,
    with_requested_blocks,
)
from wordatlas.plans.joins import SizedLookup, lookup_join
from wordatlas.plans.layout import repartition_by_size
from wordatlas.plans.ranges import BLOCK_KEY
from wordatlas.plans.ranking import with_running_sum
from wordatlas.plans.workspace import materialize


def word_timeline(
    index: WordIndex, word: str, start: str, end: str, normalize: bool = True
) -> DataFrame:
    """Return a word's count ``n`` for every ``minute`` of a range, in order, with the ``total``."""
    request = single_request(
        index.cells.sparkSession, word, start, end, index.profile, normalize
    )
    series = sum_by(index.hits(request), "minute")
    timeline = minute_spine(request).join(series, "minute", "left").fillna(0, "n")
    total = series.agg(zeroifnull(F.sum("n"))).scalar()
    return timeline.select("minute", "n", total.alias("total")).orderBy("minute")


def word_total(
    index: WordIndex, word: str, start: str, end: str, normalize: bool = True
) -> DataFrame:
    """Return one row with a word's ``total`` count over a range, or 0 if there are no matches."""
    request = single_request(
        index.cells.sparkSession, word, start, end, index.profile, normalize
    )
    return index.hits(request).agg(zeroifnull(F.sum("n")).alias("total"))


def answer_timelines(index: WordIndex, requests: DataFrame) -> DataFrame:
    """Return the count ``n`` of each request's term for every ``minute`` of its range."""
    return fill_minutes(
        sum_by(index.hits(requests), "term", "minute"), minute_spine(requests)
    )


def fill_minutes(series: DataFrame, spine: DataFrame) -> DataFrame:
    """Left join the spine to the series on ``term`` and ``minute``, filling null ``n`` with 0."""
    return lookup_join(spine, series, ["term", "minute"], "left").fillna(0, "n")


def timeline_arrays(timelines: DataFrame) -> DataFrame:
    """Serialize each request's timeline as JSON ``labels`` and ``counts`` for a bar chart."""

    def to_json_array(items: Column) -> Column:
        return concat(lit("["), array_join(items, ", "), lit("]"))

    label = concat(lit('"'), minute_label("minute"), lit('"')).alias("label")
    charts = timelines.groupBy("request_id", "word").agg(
        sort_array(collect_list(struct(label, "n"))).alias("bars"),
        F.sum("n").alias("total"),
    )
    return charts.select(
        "request_id",
        "word",
        to_json_array(col("bars.label")).alias("labels"),
        to_json_array(col("bars.n").cast("array<string>")).alias("counts"),
        "total",
    )


def smoothed_timelines(
    index: ExactIndex, requests: DataFrame, span: int = 5
) -> DataFrame:
    """Return timelines with a running total, ``span``-minute moving average and traffic share."""
    traffic = net_counts(index.counts, "minute", name="traffic")
    timelines = lookup_join(
        answer_timelines(index, requests), traffic, ["minute"], "left"
    )
    request_window = Window.partitionBy("request_id").orderBy("minute")
    return timelines.select(
        "request_id",
        "minute",
        "n",
        F.sum("n").over(request_window).alias("running_total"),
        avg("n").over(request_window.rowsBetween(1 - span, 0)).alias(f"mean_{span}"),
        (col("n") / col("traffic")).alias("share"),
    )


def request_totals(index: WordIndex, requests: DataFrame) -> DataFrame:
    """Return each request's ``total`` for its term and ``literal_total`` for its raw word.

    Counts are pre-aggregated into blocks of minutes, so a long range costs little more than a short
    one.
    """
    term_variants = array(
        struct(lit(False).alias("literal"), "term"),
        struct(lit(True).alias("literal"), col("word").alias("term")),
    )
    searches = requests.select(
        "request_id",
        col("term").alias("cleaned"),
        *SEARCH_KEY[1:],
        inline(term_variants),
    )
    minute_counts = sum_by(index.hits(searches), "term", "minute")
    block_counts = sum_by(with_minute_blocks(minute_counts), "term", *BLOCK_KEY)
    joined = lookup_join(
        with_requested_blocks(searches), block_counts, ["term", *BLOCK_KEY], "left"
    )
    return joined.groupBy("request_id", col("cleaned").alias("term")).agg(
        zeroifnull(F.sum(when(~col("literal"), col("n")))).alias("total"),
        zeroifnull(F.sum(when(col("literal"), col("n")))).alias("literal_total"),
    )


def totals_as_of(tokens: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's total as of ``requested_at`` and its count of late-arriving tokens.

    ``tokens`` must include the ``arrived_at`` of their messages. To avoid a pairwise join, arrivals
    and requests are unioned into one timeline per term and block of minutes. A running sum of the
    arrivals then gives each request's point-in-time count.
    """
    block_keys = ["term", *BLOCK_KEY]
    request_blocks = SizedLookup(
        with_requested_blocks(requests).select(
            "request_id", *block_keys, col("requested_at").alias("instant")
        )
    )
    range_queries = requested_ranges(requests.select(*SEARCH_KEY).dropna().distinct())
    scoped_tokens = repartition_by_size(
        SearchScope(requests).narrow(tokens), "term", "minute", growth=2
    )
    token_blocks = range_queries.blocks_of(scoped_tokens)
    arrival_events = token_blocks.select(
        *block_keys, col("arrived_at").alias("instant"), lit(1).alias("n")
    )
    request_events = request_blocks.df.dropna(subset="term").select(
        *block_keys, "instant", lit(0).alias("n")
    )
    events = materialize(
        arrival_events.union(request_events)
        .groupBy(*block_keys, "instant")
        .agg(F.sum("n").alias("n"), (F.min("n") == 0).alias("asked"))
    )
    hour = period_number("instant", HOUR)
    running_totals = with_running_sum(
        events, block_keys, hour, "instant", col("n"), "then"
    ).filter("asked")
    final_totals = events.groupBy(*block_keys).agg(
        F.sum("n").alias("final"),
        F.max(when(col("n") > 0, col("instant"))).alias("last"),
    )
    block_totals = running_totals.drop("n", "asked").join(
        final_totals.hint("merge"), block_keys
    )
    as_of_count = zeroifnull(F.sum("then"))
    final_count = zeroifnull(F.sum("final"))
    return (
        lookup_join(request_blocks.df, block_totals, [*block_keys, "instant"], "left")
        .groupBy("request_id")
        .agg(
            as_of_count.alias("total_then"),
            final_count.alias("total_final"),
            (final_count - as_of_count).alias("missed"),
            F.max("last").alias("settled_at"),
        )
    )
