"""Reader for polled statuses in a landing folder of JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession

from wordatlas.sources.tables import SCHEMAS

# JSON writer options that preserve microsecond precision in status timestamps.
JSON_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def read_statuses(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Read statuses with the declared schema. Timestamps are ISO 8601 and default to UTC."""
    reader = spark.readStream if streaming else spark.read
    return reader.schema(SCHEMAS["statuses"]).option("timeZone", "UTC").json(str(path))
