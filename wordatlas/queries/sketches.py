"""Approximate queries backed by bounded-size sketches. They have no SQL equivalent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from wordatlas.jobs import sketches
from wordatlas.operators import approximate
from wordatlas.operators.counts import COUNT_KEY, word_counts
from wordatlas.operators.index import SketchIndex
from wordatlas.operators.maps import detailed_summary, estimate_maps
from wordatlas.operators.sketch import (
    SketchSpec,
    dense_counters,
    error_report,
    estimate_counts,
)
from wordatlas.operators.timelines import answer_timelines
from wordatlas.operators.tokens import post_tokens, post_words, with_count_key
from wordatlas.plans.workspace import materialize, new_folder
from wordatlas.queries import inputs
from wordatlas.sources.index import read_index

COMPARED_WIDTHS = (2_000, 20_000, 200_000)


def ingest_sketch_index(spark: SparkSession, folder: str) -> DataFrame:
    """Stream messages into a sketch, restarting between batches, and return its counters."""
    index = read_index(spark, inputs.stream_message_index(spark, folder, SketchSpec()))
    return dense_counters(index.sketch).withColumn("bucket", col("bucket").cast("int"))


def sketch_timeline_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Answer timeline requests by summing sketch estimates across all observed cells."""
    index = _load_sketch_index(spark, folder)
    cell_count = lit(index.cells.count()).cast("long").alias("cells")
    timelines = answer_timelines(index, inputs.timeline_requests(spark, folder))
    return timelines.select(
        "request_id", "minute", cell_count, col("n").alias("estimate")
    )


def sketch_map_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Answer map requests with the sketch estimate for each observed cell."""
    return estimate_maps(
        _load_sketch_index(spark, folder), inputs.map_requests(spark, folder)
    )


def sketch_search_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sketch-based total, distinct counts and JSON response per timeline request."""
    return detailed_summary(
        _load_sketch_index(spark, folder), inputs.timeline_requests(spark, folder)
    )


def merge_daily_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the archive's daily sketches, plus the merged sketch as period ``all``."""
    path = new_folder(spark, "daily-sketches")
    sketches.write_daily_sketches(post_tokens(inputs.archive(spark, folder)), path)
    daily_counters = dense_counters(
        sketches.read_daily_sketches(spark, path), per=["day"]
    )
    merged_counters = dense_counters(sketches.merge_daily_sketches(spark, [path]))
    period = coalesce(col("day").cast("string"), lit("all")).alias("period")
    return daily_counters.unionByName(merged_counters, allowMissingColumns=True).select(
        period, "depth", col("bucket").cast("int"), "n", "total"
    )


def sized_sketch_counts(
    spark: SparkSession, folder: str, error: float = 10
) -> DataFrame:
    """Estimate each key's count from a persisted sketch sized for the given absolute ``error``."""
    path = new_folder(spark, "sketch")
    counts = materialize(_message_counts(spark, folder))
    sketches.write_sized_sketch(counts, path, error)
    sketch = sketches.read_sketch(spark, path)
    width = lit(sketch.spec.width).cast("long").alias("width")
    return estimate_counts(sketch, counts).select(*COUNT_KEY, width, "estimate")


def sketch_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report overestimation of the exact counts at the default sketch width and two larger ones."""
    specs = [SketchSpec.of_width(width) for width in COMPARED_WIDTHS]
    return error_report(_message_counts(spark, folder), specs)


def heavy_hitter_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find each day's heavy hitters without keeping a count for every word."""
    return approximate.heavy_hitter_words(post_words(inputs.archive(spark, folder)))


def approx_word_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct authors and cells per frequent word from persisted daily sketches."""
    path = new_folder(spark, "reach")
    sketches.write_daily_reach(post_tokens(inputs.archive(spark, folder)), path)
    return sketches.word_reach(spark, path)


def _load_sketch_index(spark: SparkSession, folder: str) -> SketchIndex:
    return read_index(spark, inputs.store_message_index(spark, folder, SketchSpec()))


def _message_counts(spark: SparkSession, folder: str) -> DataFrame:
    return with_count_key(word_counts(post_tokens(inputs.message_posts(spark, folder))))
