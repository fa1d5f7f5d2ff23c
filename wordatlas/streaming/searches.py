"""Standing searches: saved timeline searches whose results update incrementally as posts arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from wordatlas.functions.clock import MINUTE, period_number, utc_date
from wordatlas.operators.requests import SEARCH_KEY, requested_ranges
from wordatlas.operators.sightings import (
    TERM_CELL_KEY,
    adds_distinct_cell,
    find_new_occurrences,
    merge_occurrence_bitmaps,
    build_occurrence_bitmaps,
)
from wordatlas.operators.tokens import post_tokens
from wordatlas.plans.joins import SizedLookup, lookup_join
from wordatlas.plans.ranges import BLOCK_KEY, RangeQueries
from wordatlas.plans.workspace import materialize
from wordatlas.sources.store import Store, Table
from wordatlas.streaming.runner import (
    BATCH_INTERVAL,
    DAILY_LAYOUT,
    get_affected_days,
    write_to_store,
)

SAVED_SEARCHES = "set of standing searches"

_SEARCH_SCHEMA = "term string, start_minute timestamp, end_minute timestamp"
_SETTINGS = {"kind": SAVED_SEARCHES, "cells": "as sightings", **DAILY_LAYOUT}

REQUESTS = Table("requests", f"request_id bigint, {_SEARCH_SCHEMA}")
OCCURRENCES = Table(
    "sightings",
    "term string, cell_key bigint, hour timestamp, minutes bigint, day date",
    partition="day",
    order=(*TERM_CELL_KEY, "hour"),
    combine=lambda df: merge_occurrence_bitmaps(df, "day"),
)
# Results are partitioned by the start date of the search's time range.
SEARCH_RESULTS = Table(
    "answers",
    f"{_SEARCH_SCHEMA}, total bigint, cells bigint, last_minute timestamp, batch bigint, day date",
    partition="day",
    order=SEARCH_KEY,
    upsert_key=(*SEARCH_KEY, "day"),
)


def start_standing_searches(
    posts: DataFrame, requests: DataFrame, path: str, every: str | None = BATCH_INTERVAL
) -> StreamingQuery:
    """Upsert each micro-batch's updated search results.

    The valid ``requests`` are saved on the first run and never updated. Duplicate searches are
    evaluated once. Each batch adds its matches, and the number of cells new to a search, to the
    stored results. Cells are tracked per term rather than per search, so storage and shuffle size
    scale with posts plus searches, not their product. A batch reads only its own day partitions
    and those of the searches that share a term and a day with it.
    """
    store = Store.at(posts.sparkSession, path).expecting(**_SETTINGS)
    if not store.version:
        store = store.replace(
            {REQUESTS: requests.select("request_id", *SEARCH_KEY)}, **_SETTINGS
        )
    searches = store.scan(REQUESTS).select(*SEARCH_KEY).dropna()
    ranges = requested_ranges(searches.distinct())
    tokens = post_tokens(posts).select(col("word").alias("term"), "cell_key", "minute")

    def build_batch_writes(store: Store, batch: DataFrame) -> dict[Table, DataFrame]:
        def scan_days(table: Table, days: set[str]) -> DataFrame:
            return store.scan(table, store.folders_of(table, days))

        bitmaps = SizedLookup(build_occurrence_bitmaps(ranges.blocks_of(batch)))
        stored_bitmaps = scan_days(
            OCCURRENCES,
            _get_relevant_days(store.partitions(OCCURRENCES), bitmaps, searches),
        )
        new_occurrences = find_new_occurrences(
            bitmaps.df, bitmaps.prefilter(stored_bitmaps, TERM_CELL_KEY)
        )
        deltas = SizedLookup(_compute_search_deltas(ranges, batch, new_occurrences))
        stored_results = deltas.prefilter(
            scan_days(SEARCH_RESULTS, get_affected_days(deltas.df, "start_minute")),
            SEARCH_KEY,
        )
        affected = SEARCH_RESULTS.merge(stored_results).join(
            deltas.hinted(), list(SEARCH_KEY), "left_semi"
        )
        results = _aggregate_results(
            affected.unionByName(deltas.df, allowMissingColumns=True), *SEARCH_KEY
        )
        return {
            OCCURRENCES: bitmaps.df.withColumn("day", utc_date("hour")),
            SEARCH_RESULTS: results.withColumn("day", utc_date("start_minute")),
        }

    return write_to_store(tokens, store, build_batch_writes, every)


def read_standing_searches(spark: SparkSession, path: str) -> DataFrame:
    """Return the current ``total``, ``cells`` and ``last_minute`` for each saved request."""
    store = Store.open(spark, path, SAVED_SEARCHES)
    results = lookup_join(
        store.scan(REQUESTS), store.read(SEARCH_RESULTS), SEARCH_KEY, "left"
    )
    return results.select("request_id", "total", "cells", "last_minute").fillna(0)


def _compute_search_deltas(
    ranges: RangeQueries, tokens: DataFrame, new_occurrences: DataFrame
) -> DataFrame:
    """Compute each matching search's delta from a batch's ``tokens`` and ``new_occurrences``."""
    token_counts = tokens.select("term", "minute", lit(1).alias("total"))
    facts = token_counts.unionByName(
        new_occurrences.withColumn("cells", lit(1)), allowMissingColumns=True
    )
    blocks = ranges.blocks_of(facts).withColumnRenamed("minute", "last_minute")
    # An occurrence that adds no distinct cell to its block adds none to any range containing that
    # block. Token rows have no neighboring occurrences, so they pass both filters.
    block_start = col("block") * col("block_size")
    block_size = col("block_size")
    blocks = blocks.filter(
        adds_distinct_cell(block_start, block_start + block_size - 1)
    )
    joined = ranges.join(
        _aggregate_results(blocks, "term", *BLOCK_KEY, "previous", "next_known")
    )
    start = period_number("start_minute", MINUTE)
    end = period_number("end_minute", MINUTE)
    return _aggregate_results(
        joined.filter(adds_distinct_cell(start, end)), *SEARCH_KEY
    )


def _aggregate_results(partial_results: DataFrame, *keys: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("total", "cells"))
    return partial_results.groupBy(*keys).agg(
        *sums, F.max("last_minute").alias("last_minute")
    )


def _get_relevant_days(
    days: set[str], bitmaps: SizedLookup, searches: DataFrame
) -> set[str]:
    """Return the ``days`` covered by any search that shares a term and a day with ``bitmaps``."""
    batch_days = get_affected_days(bitmaps.df, "hour")
    if days <= batch_days:
        return days
    by_start_day = bitmaps.prefilter(searches, ["term"]).groupBy(
        utc_date("start_minute").cast("string")
    )
    max_spans = by_start_day.agg(F.max(utc_date("end_minute")).cast("string")).collect()
    spans = [
        (start, end)
        for start, end in max_spans
        if any(start <= d <= end for d in batch_days)
    ]
    return {day for day in days if any(start <= day <= end for start, end in spans)}
