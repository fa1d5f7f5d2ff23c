"""Message sources and sinks, backed by a Kafka topic or a directory."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.streaming import DataStreamWriter

from wordatlas.plans.layout import task_slots

BATCH_MESSAGES_PER_CORE = 500_000
BATCH_BYTES_PER_CORE = 128 * 2**20

# Columns used to trace a message back to its source.
LINEAGE_COLUMNS = {
    "origin": "string",
    "message_id": "bigint",
    "arrived_at": "timestamp",
}

_KAFKA_PREFIX = "kafka://"


@dataclass(frozen=True)
class Channel:
    """A Spark data source format and its options. Records have a single ``value`` column."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def topic(cls, servers: str, name: str, **options: str) -> "Channel":
        """Create a channel for a Kafka topic. Requires Spark's Kafka connector on the classpath."""
        return cls(
            "kafka", {"kafka.bootstrap.servers": servers, "topic": name, **options}
        )

    @classmethod
    def folder(cls, path: str, format: str = "text", **options: str) -> "Channel":
        """Create a directory channel of line-delimited text or files with a ``value`` column."""
        return cls(format, {"path": str(path), **options})

    @classmethod
    def parse(cls, address: str, **options: str) -> "Channel":
        """Parse ``kafka://SERVERS/TOPIC`` as a topic and any other address as a directory."""
        if not address.startswith(_KAFKA_PREFIX):
            return cls.folder(address, **options)
        servers, _, topic_name = address.removeprefix(_KAFKA_PREFIX).partition("/")
        if not servers or not topic_name:
            raise ValueError(f"expected kafka://SERVERS/TOPIC, not {address!r}")
        return cls.topic(servers, topic_name, **options)

    def read_options(self, cores: int) -> dict[str, str]:
        """Return reader options, defaulting to the earliest offset and a bounded batch size."""
        options = dict(self.options)
        if self.format == "kafka":
            options["subscribe"] = options.pop("topic")
            options.setdefault("startingOffsets", "earliest")
            options.setdefault(
                "maxOffsetsPerTrigger", str(cores * BATCH_MESSAGES_PER_CORE)
            )
        elif "maxFilesPerTrigger" not in options:
            options.setdefault("maxBytesPerTrigger", str(cores * BATCH_BYTES_PER_CORE))
        return options


def read_wire_stream(spark: SparkSession, channel: Channel) -> DataFrame:
    """Stream each message's ``value`` and lineage columns, starting from the earliest message.

    For Kafka, ``origin`` is the topic partition, ``message_id`` the offset and ``arrived_at`` the
    broker timestamp. For a directory, they are the file path, null and the file modification time.
    """
    options = channel.read_options(task_slots(spark))
    reader = spark.readStream.format(channel.format).options(**options)
    if channel.format == "kafka":
        lineage = concat_ws("-", "topic", "partition"), "offset", "timestamp"
    else:
        reader = reader.schema("value string")
        lineage = (
            "_metadata.file_path",
            lit(None).cast("long"),
            "_metadata.file_modification_time",
        )
    return (
        reader.load()
        .select(col("value").cast("string"), *lineage)
        .toDF("value", *LINEAGE_COLUMNS)
    )


def wire_writer(
    messages: DataFrame, channel: Channel
) -> DataFrameWriter | DataStreamWriter:
    """Return a batch or streaming writer for unkeyed UTF-8 messages."""
    values = messages.select("value")
    writer = values.writeStream if values.isStreaming else values.write.mode("append")
    return writer.format(channel.format).options(**channel.options)


def write_wire(messages: DataFrame, channel: Channel) -> None:
    """Append a static DataFrame of messages to a channel."""
    wire_writer(messages, channel).save()
