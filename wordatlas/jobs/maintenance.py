"""Read or compact any streaming output table, given only its path."""

from pyspark.sql import DataFrame, SparkSession

from wordatlas.jobs.compaction import compact
from wordatlas.jobs.index import compact_index
from wordatlas.sources import index
from wordatlas.sources.store import Store
from wordatlas.streaming import counts, episodes, places, searches

# Tables that receive one append per micro-batch, keyed by store kind.
_COMPACTABLE_TABLES = {
    index.SKETCH_INDEX: (index.CELLS, index.REJECTS),
    counts.RUNNING_COUNTS: (counts.WINDOW_COUNTS,),
    counts.RUNNING_SKETCH: (counts.LIVE_COUNTERS,),
    counts.TOP_WORDS: (counts.RANKS,),
    places.SEEN_CELLS: (places.NEW_CELLS,),
    places.LIVE_GRID: (places.SQUARES,),
    searches.SAVED_SEARCHES: (searches.OCCURRENCES, searches.SEARCH_RESULTS),
}
_READERS = {
    index.WORD_INDEX: index.read_counts,
    index.SKETCH_INDEX: lambda spark, path: index.read_index(
        spark, path
    ).sketch.counters,
    counts.RUNNING_COUNTS: counts.read_word_counts,
    counts.RUNNING_SKETCH: lambda spark, path: counts.read_running_sketch(
        spark, path
    ).counters,
    counts.TOP_WORDS: counts.read_top_words,
    places.SEEN_CELLS: places.read_cells,
    places.LIVE_GRID: places.read_heat_grid,
    searches.SAVED_SEARCHES: searches.read_standing_searches,
    episodes.WORD_EPISODES: episodes.read_episodes,
}


def read_live_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot of a streaming output table, excluding partial batches and superseded rows.

    The stream can keep running. Batches committed later do not affect the result.
    """
    store = Store.at(spark, path)
    if reader := _READERS.get(store.settings.get("kind")):
        return reader(spark, path)
    if (store.root / "_spark_metadata").exists():
        return spark.read.parquet(store.root.path)
    raise ValueError(f"{path} is not a table that a stream writes to")


def compact_store(spark: SparkSession, path: str) -> None:
    """Compact the store at ``path``. Safe to run while its stream is active."""
    store = Store.at(spark, path)
    kind = store.settings.get("kind")
    if kind == index.WORD_INDEX:
        compact_index(spark, path)
    elif kind == episodes.WORD_EPISODES:
        compact(store, [episodes.episode_table(store.settings["gap_minutes"])])
    elif kind in _COMPACTABLE_TABLES:
        compact(store, _COMPACTABLE_TABLES[kind])
    else:
        raise ValueError(f"{path} is not a store that a stream writes to")
