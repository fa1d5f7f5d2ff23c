"""Table definitions and readers for stored word indexes.

An open index is a snapshot containing exactly the batches committed before it was opened, so
searches can run concurrently with ingestion.
"""

from pyspark.sql import DataFrame, SparkSession

from wordatlas.functions.clock import utc_date
from wordatlas.functions.geohash import MAX_PRECISION, validate_precision
from wordatlas.functions.text import CLASSIC, validate_profile
from wordatlas.operators.counts import COUNT_KEY, net_counts
from wordatlas.operators.index import ExactIndex, SketchIndex, WordIndex
from wordatlas.operators.sketch import Sketch, SketchSpec
from wordatlas.plans.layout import repartition_by_size
from wordatlas.sources.store import Store, Table

WORD_INDEX = "word index"
SKETCH_INDEX = "sketch index"

# Retractions are written as negative counts. Keys whose counts sum to zero are dropped on merge.
COUNTS = Table(
    "counts",
    "word string, geohash string, minute timestamp, n bigint, day date",
    partition="day",
    order=("word", "minute", "geohash"),
    combine=lambda df: net_counts(
        repartition_by_size(df, *COUNT_KEY), *COUNT_KEY, "day"
    ),
)
COUNTERS = Table("counters", "depth int, bucket bigint, n bigint", order=("depth",))
CELLS = Table(
    "cells", "geohash string", order=("geohash",), combine=lambda df: df.distinct()
)
REJECTS = Table(
    "rejects",
    "status string, value string, origin string, message_id bigint, arrived_at timestamp",
)
MERGED_FILES = Table("merged_files", "file string, bytes bigint")
RETRACTED = Table("retracted", "user_id string")
# Each day's expired minute-level counts, aggregated to the finest rollup granularity.
RETIRED = Table(
    "retired",
    "word string, geohash string, period_start timestamp, n bigint, day date",
    partition="day",
    order=("word", "period_start", "geohash"),
)


def index_settings(
    kind: str, precision: int = MAX_PRECISION, profile: str = CLASSIC
) -> dict:
    return {
        "kind": kind,
        "precision": validate_precision(precision),
        "profile": validate_profile(profile),
    }


def to_counts_table(counts: DataFrame) -> DataFrame:
    """Project counts to the ``COUNTS`` schema, adding the ``day`` partition column."""
    return counts.select(*COUNT_KEY, "n", utc_date("minute").alias("day"))


def read_index(spark: SparkSession, path: str) -> WordIndex:
    """Open the exact or sketch index at ``path`` for searches."""
    store = Store.at(spark, path)
    if store.settings.get("kind") == SKETCH_INDEX:
        sketch = Sketch(store.scan(COUNTERS), SketchSpec.from_settings(store.settings))
        return SketchIndex(sketch, store.read(CELLS), store.settings["profile"])
    store = Store.open(spark, path, WORD_INDEX)

    def scan_counts_between(first_day: str, last_day: str) -> DataFrame:
        days = {day for day in store.partitions(COUNTS) if first_day <= day <= last_day}
        return store.scan(COUNTS, store.folders_of(COUNTS, days))

    expired_days = frozenset(store.partitions(RETIRED))
    return ExactIndex(
        scan_counts_between, store.read(CELLS), store.settings["profile"], expired_days
    )


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the full exact index at ``path``, with one row per word, geohash and minute."""
    return Store.open(spark, path, WORD_INDEX).read(COUNTS).select(*COUNT_KEY, "n")


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Read the messages rejected during ingestion, with the reason in ``status``.

    ``origin``, ``message_id`` and ``arrived_at`` are populated only if the source provided them.
    """
    return Store.at(spark, path).read(REJECTS)
