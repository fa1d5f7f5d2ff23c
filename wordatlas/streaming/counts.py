"""Running word counts, computed with stateful streaming aggregations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, make_dt_interval, window
from pyspark.sql.streaming import StreamingQuery

from wordatlas.functions.clock import utc_date
from wordatlas.functions.geohash import MAX_PRECISION
from wordatlas.operators.counts import count_by, word_counts
from wordatlas.operators.sketch import Sketch, SketchSpec, build_sketch
from wordatlas.operators.tokens import post_tokens, post_words, with_count_key
from wordatlas.plans.ranking import top_per_group
from wordatlas.sources.store import Store, Table
from wordatlas.streaming.runner import (
    BATCH_INTERVAL,
    DAILY_LAYOUT,
    append_to_files,
    get_affected_days,
    write_to_store,
)

RUNNING_COUNTS = "table of running counts"
RUNNING_SKETCH = "running sketch"
TOP_WORDS = "table of sliding top words"
CLOSED_MINUTES_SCHEMA = "word string, minute timestamp, n bigint"

WINDOW_COUNTS = Table(
    "counts",
    "word string, geohash string, window_start timestamp, window_end timestamp, n bigint, "
    "batch bigint, day date",
    partition="day",
    order=("word", "window_start", "geohash"),
    upsert_key=("word", "geohash", "window_start", "day"),
)
LIVE_COUNTERS = Table(
    "counters",
    "depth int, bucket bigint, n bigint, batch bigint",
    order=("depth", "bucket"),
    upsert_key=("depth", "bucket"),
)
RANKS = Table(
    "ranks",
    "window_start timestamp, rank int, word string, n bigint, batch bigint, day date",
    partition="day",
    order=("window_start", "rank"),
    upsert_key=("window_start", "rank", "day"),
)


def stream_word_counts(tokens: DataFrame, watermark: str | None = None) -> DataFrame:
    """Count tokens per word and cell in one-minute tumbling windows.

    Without a ``watermark``, late posts are never dropped and state for every key stays on disk.
    With one, a window's state is evicted once the watermark passes it.
    """
    if watermark:
        tokens = tokens.withWatermark("minute", watermark)
    window_end = col("minute") + make_dt_interval(mins=lit(1))
    return word_counts(tokens).select(
        "word",
        "geohash",
        col("minute").alias("window_start"),
        window_end.alias("window_end"),
        "n",
    )


def start_word_counts(
    posts: DataFrame,
    path: str,
    precision: int = MAX_PRECISION,
    watermark: str | None = None,
    every: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Upsert each micro-batch's updated counts into the table at ``path``."""
    counts = stream_word_counts(post_tokens(posts, precision), watermark)
    store = Store.ensure(
        posts.sparkSession, path, kind=RUNNING_COUNTS, precision=precision
    )
    updates = counts.withColumn("day", utc_date("window_start"))
    return write_to_store(updates, store, WINDOW_COUNTS, every, "update")


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    return (
        Store.open(spark, path, RUNNING_COUNTS).read(WINDOW_COUNTS).drop("batch", "day")
    )


def stream_sketch(tokens: DataFrame, spec: SketchSpec = SketchSpec()) -> DataFrame:
    """Aggregate sketch counters in fixed-size state, for update or complete output mode."""
    return build_sketch(with_count_key(tokens), spec).counters


def start_sketch(
    posts: DataFrame,
    path: str,
    spec: SketchSpec = SketchSpec(),
    every: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Upsert each micro-batch's updated counters. Suits sketches too wide to rewrite in full."""
    store = Store.ensure(posts.sparkSession, path, kind=RUNNING_SKETCH, **spec.settings)
    counters = stream_sketch(post_tokens(posts), spec)
    return write_to_store(counters, store, LIVE_COUNTERS, every, "update")


def read_running_sketch(spark: SparkSession, path: str) -> Sketch:
    store = Store.open(spark, path, RUNNING_SKETCH)
    return Sketch(
        store.read(LIVE_COUNTERS).drop("batch"),
        SketchSpec.from_settings(store.settings),
    )


def start_closed_minutes(
    posts: DataFrame,
    path: str,
    delay: str = "10 minutes",
    every: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Append each minute's final word counts to a Parquet directory, ``delay`` after it ends.

    Once a window closes, its state is evicted and late tokens are dropped. The watermark is set
    on tokens, so a post without words does not advance it.
    """
    tokens = post_words(posts).select("word", "ts").withWatermark("ts", delay)
    counts = count_by(tokens, "word", window("ts", "1 minute"))
    final_counts = counts.select("word", col("window.start").alias("minute"), "n")
    return append_to_files(final_counts, path, every)


def start_top_words(
    posts: DataFrame,
    path: str,
    k: int = 10,
    length: str = "15 minutes",
    slide: str = "5 minutes",
    every: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Maintain the ``k`` most frequent words per sliding window. Late posts update old windows.

    Counts only increase, so a word can enter the top k only in a batch that updates its count. The
    new ranking can therefore be computed from the stored ranking and the updated words, and never
    shrinks. Each batch reads stored rankings only from the day partitions it affects.
    """
    settings = {
        "kind": TOP_WORDS,
        "k": k,
        "length": length,
        "slide": slide,
        **DAILY_LAYOUT,
    }
    counts = count_by(post_words(posts), window("ts", length, slide), "word")
    counts = counts.select(col("window.start").alias("window_start"), "word", "n")
    order = [desc("n"), "word"]

    def update_rankings(store: Store, updates: DataFrame) -> dict[Table, DataFrame]:
        top_updates = top_per_group(updates, ["window_start"], order, k).drop("rank")
        stored = store.scan(
            RANKS, store.folders_of(RANKS, get_affected_days(updates, "window_start"))
        )
        affected = stored.join(top_updates, "window_start", "left_semi").select(
            top_updates.columns
        )
        merged = (
            affected.union(top_updates)
            .groupBy("window_start", "word")
            .agg(F.max("n").alias("n"))
        )
        rankings = top_per_group(merged, ["window_start"], order, k)
        return {RANKS: rankings.withColumn("day", utc_date("window_start"))}

    store = Store.ensure(posts.sparkSession, path, **settings)
    return write_to_store(counts, store, update_rankings, every, "update")


def read_top_words(spark: SparkSession, path: str) -> DataFrame:
    return Store.open(spark, path, TOP_WORDS).read(RANKS).drop("batch", "day")
