"""Read and write bounded-size summaries: Count-Min and HyperLogLog sketches."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from wordatlas.functions.clock import utc_date
from wordatlas.operators.approximate import (
    build_daily_reach_sketches,
    merge_reach_sketches,
)
from wordatlas.operators.counts import grand_total
from wordatlas.operators.sketch import Sketch, SketchSpec, build_sketch, merge_sketches
from wordatlas.operators.tokens import with_count_key
from wordatlas.sources.index import COUNTERS
from wordatlas.sources.store import Store, Table, partition_of

SKETCH = "sketch"
DAILY_SKETCHES = "set of daily sketches"
DAILY_REACH = "set of daily reach summaries"

DAILY_COUNTERS = Table(
    "counters", f"{COUNTERS.schema}, day date", "day", COUNTERS.order
)
REACH = Table(
    "reach", "word string, n bigint, authors binary, cells binary, day date", "day"
)


def write_sized_sketch(counts: DataFrame, path: str, error_bound: float) -> SketchSpec:
    """Write a sketch of ``n`` per ``count_key`` with the minimum width for ``error_bound``."""
    spec = SketchSpec.for_error(grand_total(counts), error_bound)
    sketch = build_sketch(counts, spec, weight="n")
    store = Store.at(counts.sparkSession, path).expecting(kind=SKETCH)
    store.replace({COUNTERS: sketch.counters}, kind=SKETCH, **spec.settings)
    return spec


def read_sketch(spark: SparkSession, path: str) -> Sketch:
    store = Store.open(spark, path, SKETCH)
    return Sketch(store.scan(COUNTERS), SketchSpec.from_settings(store.settings))


def write_daily_sketches(
    tokens: DataFrame, path: str, spec: SketchSpec = SketchSpec()
) -> None:
    """Write one sketch per UTC day in ``tokens``, overwriting those days' partitions."""
    keys = with_count_key(tokens).withColumn("day", utc_date("minute"))
    counters = build_sketch(keys, spec, per=["day"]).counters
    _overwrite_day_partitions(
        counters, path, DAILY_COUNTERS, kind=DAILY_SKETCHES, **spec.settings
    )


def read_daily_sketches(
    spark: SparkSession, path: str, days: Collection[str] | None = None
) -> Sketch:
    """Read the counters and their ``day`` for the given ``yyyy-MM-dd`` days, or for all days."""
    store = Store.open(spark, path, DAILY_SKETCHES)
    counters = store.scan(DAILY_COUNTERS, store.folders_of(DAILY_COUNTERS, days))
    return Sketch(counters, SketchSpec.from_settings(store.settings))


def merge_daily_sketches(
    spark: SparkSession, paths: Sequence[str], days: Collection[str] | None = None
) -> Sketch:
    """Merge stored daily sketches without rereading source data. Their parameters must match."""
    return merge_sketches([read_daily_sketches(spark, path, days) for path in paths])


def write_daily_reach(tokens: DataFrame, path: str) -> None:
    """Write author and cell sketches per word and UTC day, overwriting those days' partitions."""
    _overwrite_day_partitions(
        build_daily_reach_sketches(tokens), path, REACH, kind=DAILY_REACH
    )


def word_reach(
    spark: SparkSession, path: str, days: Collection[str] | None = None
) -> DataFrame:
    """Estimate distinct authors and cells per frequent word over the given days, or all days."""
    store = Store.open(spark, path, DAILY_REACH)
    return merge_reach_sketches(store.scan(REACH, store.folders_of(REACH, days)))


def _overwrite_day_partitions(
    rows: DataFrame, path: str, table: Table, **settings
) -> None:
    store = Store.at(rows.sparkSession, path).expecting(**settings)
    added = store.stage({table: rows.hint("rebalance", "day")})
    store.commit(
        added, store.folders_of(table, set(map(partition_of, added))), settings=settings
    )
