"""The consumer: from the message stream to a stored index.

Counts add up, so ingest keeps no streaming state. Each batch is summed on its own and added to the
store. A message may therefore come any amount late and still counts in its own minute.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from wordatlas.functions.geohash import MAX_PRECISION
from wordatlas.functions.text import CLASSIC
from wordatlas.operators.cells import with_geohash
from wordatlas.operators.counts import word_counts
from wordatlas.operators.messages import parse_posts
from wordatlas.operators.sketch import Sketch, SketchSpec, build_sketch, merge_sketches
from wordatlas.operators.tokens import split_words, with_count_key, with_minute
from wordatlas.operators.validation import OK
from wordatlas.plans.joins import lookup_join
from wordatlas.sources.index import (
    CELLS,
    COUNTERS,
    COUNTS,
    REJECTS,
    RETRACTED,
    SKETCH_INDEX,
    WORD_INDEX,
    to_counts_table,
    index_settings,
)
from wordatlas.sources.store import Store, Table
from wordatlas.sources.wire import LINEAGE_COLUMNS
from wordatlas.streaming.runner import BATCH_INTERVAL, commit_batch, write_to_store


def start_index(
    messages: DataFrame,
    path: str,
    precision: int = MAX_PRECISION,
    profile: str = CLASSIC,
    sketch: SketchSpec | None = None,
    every: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Keep the index at ``path`` current: exact counts, or a ``sketch`` of fixed size.

    Bad messages are set aside with their status, and stop nothing. The words of authors who have
    been retracted from the index are not counted.
    """
    store = _ensure_index_store(messages, path, precision, profile, sketch)
    checked = validate_messages(messages, precision)
    return write_to_store(checked, store, index_writes, every, replacing=[COUNTERS])


def index_messages(
    messages: DataFrame,
    path: str,
    name: str,
    precision: int = MAX_PRECISION,
    profile: str = CLASSIC,
    sketch: SketchSpec | None = None,
) -> None:
    """Add a table of messages to an index in one batch, unless ``name`` has been added before."""
    store = _ensure_index_store(messages, path, precision, profile, sketch)
    checked = validate_messages(messages, precision)
    commit_batch(
        store, checked, 0, index_writes, replacing=[COUNTERS], source=f"table {name}"
    )


def validate_messages(messages: DataFrame, precision: int) -> DataFrame:
    """Each message's ``status``, with its post if it is ok, and else its ``value`` and trace."""
    absent = (name for name in LINEAGE_COLUMNS if name not in messages.columns)
    lacking = {name: lit(None).cast(LINEAGE_COLUMNS[name]) for name in absent}
    bad = col("status") != OK
    rejected = (
        when(bad, col(name)).alias(name) for name in ("value", *LINEAGE_COLUMNS)
    )
    placed = with_geohash(with_minute(parse_posts(messages, "flag")), precision)
    return placed.withColumns(lacking).select(
        "status", "user_id", "geohash", "minute", "text", *rejected
    )


def index_writes(store: Store, checked: DataFrame) -> dict[Table, DataFrame]:
    """What one batch of checked messages writes to each table of an index."""
    ok = col("status") == OK
    posts = checked.filter(ok)
    if store.folders_of(RETRACTED):
        authors = store.scan(RETRACTED).withColumn("retracted", lit(True))
        posts = lookup_join(posts, authors, ["user_id"], "left").filter(
            isnull("retracted")
        )
    tokens = split_words(posts, store.settings["profile"])
    writes = {
        CELLS: checked.filter(ok).select("geohash").distinct(),
        REJECTS: REJECTS.clustered(
            checked.filter(~ok).select("status", "value", *LINEAGE_COLUMNS)
        ),
    }
    if store.settings["kind"] == WORD_INDEX:
        return {COUNTS: to_counts_table(word_counts(tokens)), **writes}
    spec = SketchSpec.from_settings(store.settings)
    stored = Sketch(store.scan(COUNTERS), spec)
    new = build_sketch(with_count_key(tokens), spec)
    return {COUNTERS: merge_sketches([new, stored]).counters, **writes}


def _ensure_index_store(
    messages: DataFrame,
    path: str,
    precision: int,
    profile: str,
    sketch: SketchSpec | None,
) -> Store:
    kind, parameters = (SKETCH_INDEX, sketch.settings) if sketch else (WORD_INDEX, {})
    settings = index_settings(kind, precision, profile)
    return Store.ensure(messages.sparkSession, path, **settings, **parameters)
