"""Map searches and other per-cell queries.

``requests`` must be validated by :func:`wordatlas.operators.requests.valid_requests`.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    isnull,
    lit,
    map_from_entries,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)

from wordatlas.functions.clock import minute_label
from wordatlas.operators.cells import with_cell_center
from wordatlas.operators.counts import net_counts
from wordatlas.operators.index import SketchIndex, WordIndex
from wordatlas.operators.requests import (
    SEARCH_KEY,
    minute_spine,
    requested_minutes,
    requested_ranges,
    single_request,
)
from wordatlas.operators.sketch import estimate_counts
from wordatlas.operators.timelines import answer_timelines, timeline_arrays
from wordatlas.operators.tokens import count_key
from wordatlas.plans.joins import SizedLookup, chunked_cross_join, lookup_join
from wordatlas.plans.layout import task_count
from wordatlas.plans.ranges import BLOCK_KEY, expand_range
from wordatlas.plans.workspace import materialize

RESPONSES_PER_TASK = 2_000


def word_map(
    index: WordIndex, word: str, minute: str, normalize: bool = True
) -> DataFrame:
    """Return the center and count ``n`` of each cell where ``word`` occurs in ``minute``."""
    spark = index.cells.sparkSession
    request = single_request(spark, word, minute, minute, index.profile, normalize)
    counts = net_counts(index.hits(request), "geohash")
    return with_cell_center(counts).select("geohash", "lat", "lon", "n")


def answer_maps(index: WordIndex, requests: DataFrame) -> DataFrame:
    """Compute :func:`word_map` for every request in a log."""
    request_keys = requests.select(
        "request_id", "term", col("start_minute").alias("minute")
    )
    counts = SizedLookup(request_keys).fan_out(
        _get_cell_minute_counts(index, requests), ["term", "minute"]
    )
    return with_cell_center(counts).select("request_id", "geohash", "lat", "lon", "n")


def estimate_maps(index: SketchIndex, requests: DataFrame) -> DataFrame:
    """Return the sketch ``estimate`` for each map request and observed cell, including zeros.

    The sketch is probed once per distinct search, and never for requests with a null term.
    """
    request_keys = requests.select(
        "request_id", "term", col("start_minute").alias("minute")
    )
    request_keys = SizedLookup(request_keys)
    cells = with_cell_center(index.cells)
    probes = chunked_cross_join(
        request_keys.df.select("term", "minute").dropna().distinct(), cells
    )
    estimates = estimate_counts(
        index.sketch, probes.withColumn("count_key", count_key("term"))
    )
    results = request_keys.fan_out(
        materialize(estimates.drop("count_key")), ["term", "minute"]
    )
    null_term_requests = request_keys.df.filter(isnull("term")).withColumn(
        "estimate", lit(0)
    )
    zeros = chunked_cross_join(null_term_requests, cells)
    return results.unionByName(zeros).select(
        "request_id", "geohash", "lat", "lon", "estimate"
    )


def expand_points(cell_counts: DataFrame) -> DataFrame:
    """Repeat each ``lat``/``lon`` pair ``n`` times, splitting skewed cells across tasks."""
    return expand_range(cell_counts, lit(1), col("n"), "_copy").select("lat", "lon")


def distinct_minute_counts(index: WordIndex, requests: DataFrame) -> DataFrame:
    """Return the distinct counts ``n`` across observed cells for each request and ``minute``."""
    minute_counts = _minute_counts(
        _get_cell_minute_counts(index, requests), requests, index.cells.count()
    )
    return minute_counts.select("request_id", "minute", explode("counts").alias("n"))


def distinct_location_counts(index: WordIndex, requests: DataFrame) -> DataFrame:
    """Return the distinct per-minute counts ``n`` for each request and observed cell.

    Zero rows are added last, one per observed cell unless it has a hit in every requested minute.
    """
    request_keys = SizedLookup(requests.select("request_id", *SEARCH_KEY))
    location_counts = materialize(
        _location_counts(
            _get_cell_minute_counts(index, request_keys.df), request_keys.df
        )
    )
    counts = location_counts.select(
        *SEARCH_KEY, "geohash", explode("counts").alias("n")
    )
    grid = chunked_cross_join(
        request_keys.df.withColumn("n", lit(0)), with_cell_center(index.cells)
    )
    gapless_cells = location_counts.filter("unbroken").select(
        *SEARCH_KEY, "geohash", "unbroken"
    )
    zeros = lookup_join(grid, gapless_cells, [*SEARCH_KEY, "geohash"], "left").filter(
        isnull("unbroken")
    )
    all_counts = request_keys.fan_out(with_cell_center(counts), SEARCH_KEY).unionByName(
        zeros.drop("unbroken")
    )
    return all_counts.select("request_id", "geohash", "lat", "lon", "n")


def search_summary(index: WordIndex, requests: DataFrame) -> DataFrame:
    """Build each request's JSON response: its range, word, total and distinct location counts."""
    return _build_summaries(
        _get_cell_minute_counts(index, requests), index.cells, requests
    )


def detailed_summary(index: WordIndex, requests: DataFrame) -> DataFrame:
    """Extend :func:`search_summary` with ``probes``, the number of cell-minute pairs per request.

    ``by_minute`` is a JSON object mapping each requested minute to its distinct counts, ascending.
    """
    hits = materialize(_get_cell_minute_counts(index, requests))
    num_cells = index.cells.count()
    minute_entries = sort_array(collect_list(struct(minute_label("minute"), "counts")))
    details = (
        _minute_counts(hits, requests, num_cells)
        .groupBy("request_id")
        .agg(
            (count("*") * num_cells).alias("probes"),
            to_json(map_from_entries(minute_entries)).alias("by_minute"),
        )
    )
    joined = _build_summaries(hits, index.cells, requests).join(
        SizedLookup(details).hinted(), "request_id"
    )
    return joined.select(
        "request_id", "probes", "total", "by_minute", "entries", "summary"
    )


def search_response(
    index: WordIndex, word: str, start: str, end: str, normalize: bool = True
) -> DataFrame:
    """Return the chart arrays, total and JSON summary needed to display one timeline search.

    The result has one row, even with no hits, unless ``start`` is after ``end``.
    """
    request = single_request(
        index.cells.sparkSession, word, start, end, index.profile, normalize
    )
    chart = timeline_arrays(answer_timelines(index, request))
    joined = chart.join(search_summary(index, request), ["request_id", "total"])
    return joined.select("word", "labels", "counts", "total", "entries", "summary")


def _get_cell_minute_counts(index: WordIndex, requests: DataFrame) -> DataFrame:
    """Return one count per key. Sketch hits are already unique by key and need no aggregation."""
    hits = index.hits(requests)
    return (
        hits
        if isinstance(index, SketchIndex)
        else net_counts(hits, "term", "geohash", "minute")
    )


def _minute_counts(hits: DataFrame, requests: DataFrame, num_cells: int) -> DataFrame:
    """Return the sorted distinct ``counts`` across observed cells per request and ``minute``.

    Empty cells are not enumerated: zero is included exactly when fewer than ``num_cells`` cells
    contain the term. The sets stay small because k distinct counts require k * k / 2 tokens.
    """
    minute_counts = hits.groupBy("term", "minute").agg(
        collect_set("n").alias("counts"), count("*").alias("cells")
    )
    joined = lookup_join(
        minute_spine(requests), minute_counts, ["term", "minute"], "left"
    )
    counts = sort_array(_coalesce_to_empty_array("counts"))
    has_empty_cell = zeroifnull("cells") < num_cells
    all_counts = when(has_empty_cell, array_prepend(counts, 0)).otherwise(counts)
    return joined.select("request_id", "minute", all_counts.alias("counts"))


def _location_counts(hits: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the distinct ``counts`` and token ``total`` per distinct search and cell with a hit.

    ``unbroken`` is true if the cell has a hit in every minute of the search. Cost scales with the
    number of hits; empty minutes and cells are never enumerated.
    """
    searches = requested_ranges(requests.select(*SEARCH_KEY).dropna().distinct())
    blocks = (
        searches.blocks_of(hits)
        .groupBy("term", *BLOCK_KEY, "geohash", "n")
        .agg(count("*").alias("times"))
    )
    return (
        searches.join(blocks)
        .groupBy(*SEARCH_KEY, "geohash")
        .agg(
            collect_set("n").alias("counts"),
            F.sum(col("n") * col("times")).alias("total"),
            (F.sum("times") == requested_minutes()).alias("unbroken"),
        )
    )


def _build_summaries(
    hits: DataFrame, cells: DataFrame, requests: DataFrame
) -> DataFrame:
    """Aggregate hits once per distinct search and zero-fill the responses from a shared array."""

    def build_entry(n: Column) -> Column:
        return struct("lat", "lon", n.cast("long").alias("n"))

    zero_entry = build_entry(lit(0))
    search_results = (
        with_cell_center(_location_counts(hits, requests))
        .groupBy(*SEARCH_KEY)
        .agg(
            F.sum("total").alias("total"),
            flatten(collect_list(transform("counts", build_entry))).alias("found"),
            collect_list(when(col("unbroken"), zero_entry)).alias("unbroken"),
        )
    )
    num_partitions = max(
        task_count(cells.sparkSession), math.ceil(requests.count() / RESPONSES_PER_TASK)
    )
    zeros = with_cell_center(cells).agg(collect_list(zero_entry).alias("zeros"))
    zeros = zeros.withColumn("lane", explode(sequence(lit(0), lit(num_partitions - 1))))
    total = zeroifnull("total")
    gap_entries = F.filter(
        "zeros",
        lambda cell: ~array_contains(_coalesce_to_empty_array("unbroken"), cell),
    )
    entries = concat(_coalesce_to_empty_array("found"), gap_entries)
    response = struct(
        col("start_label").alias("start"),
        col("end_label").alias("end"),
        "word",
        total.alias("count"),
        "data",
    )
    return (
        lookup_join(requests, search_results, SEARCH_KEY, "left")
        .withColumn("lane", pmod(F.hash("request_id", "total"), lit(num_partitions)))
        .repartition(num_partitions, "lane")
        .join(zeros.hint("merge"), "lane")
        .withColumn("data", sort_array(entries))
        .select(
            "request_id",
            total.alias("total"),
            array_size("data").cast("long").alias("entries"),
            to_json(response, {"ignoreNullFields": "false"}).alias("summary"),
        )
    )


def _coalesce_to_empty_array(column: str) -> Column:
    return coalesce(column, array())
