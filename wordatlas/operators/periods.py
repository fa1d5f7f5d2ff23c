"""Area searches over long time ranges, split into day, hour and minute segments."""

from collections.abc import Mapping
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    getbit,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    make_dt_interval,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from wordatlas.functions.clock import MINUTE, period_number, period_start
from wordatlas.functions.geohash import ALPHABET, MAX_PRECISION
from wordatlas.functions.text import CLASSIC
from wordatlas.operators.counts import sum_by
from wordatlas.operators.index import SearchScope
from wordatlas.operators.requests import SEARCH_KEY, valid_requests
from wordatlas.plans.joins import SizedLookup, lookup_join
from wordatlas.plans.ranges import expand_range
from wordatlas.plans.workspace import materialize

_SEGMENT_KEY = ("level", "term", "area", "minutes", "period_start")
# Period lengths in minutes, in order from the start of a range to its end.
_PERIODS = (1, 60, 1440, 60, 1)
_PERIOD_LENGTHS = _PERIODS[:3]
_PERIODS_PER_CHUNK = 32
_TERM_BUCKETS = 2**19


def area_requests(log: DataFrame, profile: str = CLASSIC) -> DataFrame:
    """Return valid requests with a well-formed ``geohash`` as ``area``. Null or empty is global."""
    requests = valid_requests(log, profile).withColumn(
        "area", coalesce("geohash", lit(""))
    )
    is_valid_area = col("area").rlike(rf"\A[{ALPHABET}]{{0,{MAX_PRECISION}}}\z")
    return requests.filter(is_valid_area).select("request_id", "area", *SEARCH_KEY)


def split_into_periods(requests: DataFrame) -> DataFrame:
    """Split each request into whole UTC days, remaining whole hours and remaining minutes.

    Each output row is one segment, with its ``period_start`` and its length in ``minutes``.
    """
    start = period_number("start_minute", MINUTE)
    stop = period_number("end_minute", MINUTE) + 1
    requests = requests.withColumns({"start_1": start, "stop_1": stop})
    for finer_size, size in pairwise(_PERIOD_LENGTHS):
        start = col(f"start_{finer_size}")
        stop = col(f"stop_{finer_size}")
        aligned_start = least(ceil(start / size) * size, stop)
        aligned_stop = greatest(floor(stop / size) * size, aligned_start)
        requests = requests.withColumns(
            {f"start_{size}": aligned_start, f"stop_{size}": aligned_stop}
        )

    bounds = map(
        col, ("start_1", "start_60", "start_1440", "stop_1440", "stop_60", "stop_1")
    )
    range_structs = (
        struct(lit(size).alias("minutes"), lower.alias("first"), upper.alias("end"))
        for size, (lower, upper) in zip(_PERIODS, pairwise(bounds))
    )
    ranges = requests.select(
        "request_id", "term", "area", inline(array(*range_structs))
    )
    segment_start = period_start(col("first") + col("number") * col("minutes"), MINUTE)
    last_index = floor((col("end") - col("first")) / col("minutes")) - 1
    segments = expand_range(ranges, lit(0), last_index, "number")
    return segments.select(
        "request_id", "term", "area", "minutes", segment_start.alias("period_start")
    )


def with_segment_counts(
    segments: DataFrame, counts_by_level: Mapping[str, DataFrame]
) -> DataFrame:
    """Add each segment's count ``n`` from the ``counts_by_level`` entry for its ``level``.

    Stored counts are expanded to each granularity (geohash precision and period length) requested
    for their word, which allows an equi-join and aggregates identical segments once. Counts outside
    the requested areas and time chunks are filtered out before the first shuffle.
    """
    segment_start = col("period_start")
    segment_end = segment_start + make_dt_interval(mins=col("minutes") - 1)
    minute = period_number(segment_start, MINUTE)
    chunk_id = floor(minute / (col("minutes") * _PERIODS_PER_CHUNK)).alias("stretch")
    requested_chunks = SizedLookup(
        segments.dropna(subset=_SEGMENT_KEY)
        .groupBy(*_SEGMENT_KEY[:-1], chunk_id)
        .agg(
            F.min(segment_start).alias("start_minute"),
            F.max(segment_end).alias("end_minute"),
        )
    )
    scope = SearchScope(requested_chunks.df)
    counts = reduce(
        DataFrame.unionByName,
        (
            scope.narrow(level_counts, "period_start").withColumn("level", lit(level))
            for level, level_counts in counts_by_level.items()
        ),
    )
    expanded = _expand_to_requested_granularities(counts, requested_chunks.df).select(
        "*", chunk_id
    )
    filtered = requested_chunks.prefilter(expanded, [*_SEGMENT_KEY[:-1], "stretch"])
    aligned_start = period_start(minute - pmod(minute, "minutes"), MINUTE)
    segment_counts = sum_by(
        filtered.withColumn("period_start", aligned_start), *_SEGMENT_KEY
    )
    return lookup_join(segments, segment_counts, _SEGMENT_KEY, "left").fillna(0, "n")


def _expand_to_requested_granularities(
    counts: DataFrame, requested_chunks: DataFrame
) -> DataFrame:
    """Replicate each count for every ``area``/``minutes`` granularity requested for its term.

    Granularities are encoded as one bitmask per term hash bucket, so they are always small enough
    to broadcast. Terms that share a bucket may get extra granularities.
    """

    def bit_position(precision: Column, period_index: Column) -> Column:
        return (precision * len(_PERIOD_LENGTHS) + period_index).cast("int")

    bucket = pmod(xxhash64("level", "term"), lit(_TERM_BUCKETS)).alias("bucket")
    period_lengths = lit(list(_PERIOD_LENGTHS))
    precision = col("chars")
    requested_bit = bit_position(
        length("area"), array_position(period_lengths, col("minutes")) - 1
    )
    bitmask = bit_or(
        call_function("shiftleft", lit(1).cast("long"), requested_bit)
    ).alias("shapes")
    bucket_masks = materialize(requested_chunks.groupBy(bucket).agg(bitmask))
    return (
        counts.select("*", bucket)
        .join(broadcast(bucket_masks), "bucket")
        .withColumn("chars", explode(sequence(lit(0), length("geohash"))))
        .select("*", posexplode(period_lengths).alias("period", "minutes"))
        .filter(getbit("shapes", bit_position(precision, col("period"))) == 1)
        .select(*counts.columns, left("geohash", precision).alias("area"), "minutes")
    )
