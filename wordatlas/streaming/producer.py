"""Producer that publishes polled statuses as messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wordatlas.operators.statuses import LANGUAGE, SEARCH_TERM, status_messages
from wordatlas.sources.wire import Channel, wire_writer
from wordatlas.streaming.runner import append_to_files, deduplicate_stream, start_stream

POLL_INTERVAL = "10 seconds"
DEDUPLICATED_STATUSES_SCHEMA = (
    "status_id bigint, user_id string, created_at timestamp, text string"
)


def start_producer(
    statuses: DataFrame,
    sites: DataFrame,
    sink: Channel,
    checkpoint: str,
    search_term: str = SEARCH_TERM,
    lang: str | None = LANGUAGE,
    seed: int = 0,
    every: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Publish matching statuses that have no coordinates, assigning each a randomly sampled site.

    Delivery is exactly-once for a directory, even across restarts, and at-least-once for Kafka.
    """
    writer = wire_writer(
        status_messages(statuses, sites, search_term, lang, seed), sink
    )
    return start_stream(statuses.sparkSession, writer, checkpoint, every)


def deduplicate_statuses(statuses: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``status_id``, no matter how late a poll returns a duplicate."""
    return deduplicate_stream(statuses, "status_id")


def start_status_deduplication(
    statuses: DataFrame, path: str, every: str | None = POLL_INTERVAL
) -> StreamingQuery:
    """Append deduplicated statuses to the Parquet directory at ``path``."""
    user_id = col("author.id_str").alias("user_id")
    flattened = statuses.select("status_id", user_id, "created_at", "text")
    return append_to_files(deduplicate_statuses(flattened), path, every)
