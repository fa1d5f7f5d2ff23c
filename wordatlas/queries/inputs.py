"""Input readers and index builders shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from wordatlas.jobs.index import build_index
from wordatlas.operators.messages import parse_posts
from wordatlas.operators.requests import valid_requests
from wordatlas.operators.sketch import SketchSpec
from wordatlas.plans.workspace import new_folder
from wordatlas.sources.tables import read_table, read_text_table, table_path
from wordatlas.sources.wire import Channel, read_wire_stream
from wordatlas.streaming.ingest import index_messages, start_index
from wordatlas.streaming.replay import Replay


def archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``posts`` table for text processing."""
    return read_text_table(spark, table_path(folder, "posts"), "posts")


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_text_table(spark, table_path(folder, "wire_messages"), "wire_messages")


def message_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse valid messages into posts, including duplicates and late arrivals."""
    return parse_posts(messages(spark, folder))


def timeline_requests(spark: SparkSession, folder: str) -> DataFrame:
    return valid_requests(read_table(spark, folder, "timeline_requests"))


def map_requests(spark: SparkSession, folder: str) -> DataFrame:
    return valid_requests(read_table(spark, folder, "map_requests"))


def store_archive_index(spark: SparkSession, folder: str) -> str:
    """Index the ``posts`` table into a new folder and return its path."""
    path = new_folder(spark, "index")
    build_index(archive(spark, folder), path)
    return path


def store_message_index(
    spark: SparkSession, folder: str, sketch: SketchSpec | None = None
) -> str:
    """Index all messages into a new folder and return its path."""
    path = new_folder(spark, "index")
    index_messages(messages(spark, folder), path, "wire_messages", sketch=sketch)
    return path


def stream_message_index(
    spark: SparkSession, folder: str, sketch: SketchSpec | None = None
) -> str:
    """Replay messages in batches, restarting ingestion for each, and return the index path."""
    path = new_folder(spark, "index")
    replay = Replay(messages(spark, folder).select("value"))
    for _ in replay.deliveries():
        message_stream = read_wire_stream(
            spark, Channel.folder(replay.inbox, "parquet")
        )
        start_index(message_stream, path, sketch=sketch, every=None).awaitTermination()
    return path
