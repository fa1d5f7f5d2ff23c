"""End-to-end pipeline: publish, ingest and query."""

from pyspark.sql import DataFrame

from wordatlas.operators.requests import valid_requests
from wordatlas.operators.timelines import answer_timelines
from wordatlas.sources.index import read_index
from wordatlas.sources.statuses import read_statuses
from wordatlas.sources.wire import Channel, read_wire_stream
from wordatlas.streaming.ingest import start_index
from wordatlas.streaming.producer import start_producer


def statuses_to_timelines(
    statuses_path: str,
    sites: DataFrame,
    request_log: DataFrame,
    work_dir: str,
    seed: int = 0,
) -> DataFrame:
    """Index the statuses at ``statuses_path`` and run the timeline searches in ``request_log``.

    Messages and the index are stored under ``work_dir``. Both streams resume from checkpoints
    there, so reruns are incremental and never double-count.
    """
    spark = sites.sparkSession
    channel = Channel.folder(f"{work_dir}/messages")
    index_path = f"{work_dir}/index"
    statuses = read_statuses(spark, statuses_path, streaming=True)
    producer = start_producer(
        statuses, sites, channel, f"{work_dir}/producer", seed=seed, every=None
    )
    producer.awaitTermination()
    start_index(
        read_wire_stream(spark, channel), index_path, every=None
    ).awaitTermination()
    results = answer_timelines(
        read_index(spark, index_path), valid_requests(request_log)
    )
    return results.select("request_id", "minute", "n")
