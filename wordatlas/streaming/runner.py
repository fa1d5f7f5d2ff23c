"""Start streaming queries and commit their micro-batches to a store exactly once.

Each job takes ``every``: a trigger interval such as ``"5 seconds"`` to keep running, or ``None`` to
process the currently available data and stop.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, pmod, spark_partition_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wordatlas.functions.clock import utc_date
from wordatlas.jobs.compaction import compact_tiers
from wordatlas.plans.layout import STORED_BYTES_PER_TASK
from wordatlas.session import session_settings
from wordatlas.sources.store import Store, Table

BATCH_INTERVAL = "5 seconds"
STREAM = "stream"
# Marks a store as partitioned by day, so that a stream never resumes on an unpartitioned one.
DAILY_LAYOUT = {"layout": "by day"}

_DEDUP_SALT_BUCKETS = 1024

# State grows with the data, so keep it on disk in RocksDB and checkpoint only each batch's changes.
_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    # Keep write buffers small, since each of an executor's many state partitions has its own.
    f"{_STATE_STORE}.rocksdb.writeBufferSizeMB": "16",
}
_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"

# Either a target table that receives each batch unchanged, or a function that maps the current
# store and a batch to the rows to write to each table.
BatchWrites = Table | Callable[[Store, DataFrame], Mapping[Table, DataFrame]]


def start_stream(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    # Partial aggregation runs in the scan tasks, so a large batch needs many input splits.
    split_conf = {
        _SPLIT_BYTES: spark.conf.get(_SPLIT_BYTES, None) or str(STORED_BYTES_PER_TASK)
    }
    with session_settings(spark, _STATE_SETTINGS | split_conf):
        return (
            writer.option("checkpointLocation", str(checkpoint))
            .trigger(**trigger)
            .start()
        )


def append_to_files(df: DataFrame, path: str, every: str | None) -> StreamingQuery:
    """Append final rows to a Parquet directory. The file sink commits each batch exactly once."""
    writer = df.writeStream.format("parquet").option("path", str(path))
    return start_stream(df.sparkSession, writer, f"{path}/_checkpoint", every)


def write_to_store(
    df: DataFrame,
    store: Store,
    writes: BatchWrites,
    every: str | None,
    output_mode: str = "append",
    replacing: Sequence[Table] = (),
) -> StreamingQuery:
    """Run :func:`commit_batch` on each micro-batch of ``df``, checkpointing inside the store."""
    checkpoint = store.root / "_checkpoint"
    if STREAM in store.applied and not checkpoint.exists():
        raise FileNotFoundError(
            f"{checkpoint.path} is gone, so the stream cannot resume"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal store
        store = commit_batch(store.latest(), batch, batch_id, writes, replacing)

    writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return start_stream(df.sparkSession, writer, checkpoint.path, every)


def commit_batch(
    store: Store,
    batch: DataFrame,
    batch_id: int,
    writes: BatchWrites,
    replacing: Sequence[Table] = (),
    source: str = STREAM,
) -> Store:
    """Atomically commit all of a batch's writes, unless the batch has already been applied.

    Tables in ``replacing`` are overwritten and all others are appended to. Rows for tables with an
    upsert key get the batch ID in their ``batch`` column. Small recent writes are then compacted,
    so reads stay fast however long the stream runs.
    """
    if store.has_applied(source, batch_id):
        # A stateful query only commits its state if the batch is consumed.
        batch.write.format("noop").mode("append").save()
        return store
    try:
        outputs = (
            {writes: batch}
            if isinstance(writes, Table)
            else writes(store, batch.persist())
        )
        batch_id_col = lit(batch_id).cast("long")
        versioned = {
            table: df.withColumn("batch", batch_id_col) if table.upsert_key else df
            for table, df in outputs.items()
        }
        replaced_folders = [
            folder for table in replacing for folder in store.folders_of(table)
        ]
        store = store.commit(
            store.stage(versioned), replaced_folders, applied={source: batch_id}
        )
    finally:
        batch.unpersist()
    return compact_tiers(store, outputs)


def get_affected_days(df: DataFrame, timestamp_col: str) -> set[str]:
    """Return the distinct UTC dates in ``timestamp_col``, formatted as store partition values."""
    return set(
        df.agg(collect_set(utc_date(timestamp_col)).cast("array<string>")).first()[0]
    )


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each ``key`` in a stream, no matter how late duplicates arrive.

    Streaming deduplication has no partial aggregation, so all rows of a hot key would go to one
    task. Deduplicating on a salted key first leaves at most one row per key and salt bucket.
    """
    salt = pmod(spark_partition_id(), lit(_DEDUP_SALT_BUCKETS))
    partially_deduped = df.withColumn("_lane", salt).dropDuplicates([key, "_lane"])
    return partially_deduped.drop("_lane").dropDuplicates([key])
