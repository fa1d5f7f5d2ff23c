"""Serialize posts to JSON messages and parse them back.

A record has the string fields ``id`` (the author ID, not the post ID), ``timestamp``,
``coordinates`` and ``text``. ``coordinates`` holds a single-quoted point object, latitude first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    format_string,
    from_json,
    get,
    isnull,
    lit,
    schema_of_variant,
    split,
    struct,
    to_json,
    when,
    xxhash64,
)

from wordatlas.functions.clock import format_message_time, parse_message_time
from wordatlas.functions.sphere import in_range
from wordatlas.operators.validation import OK, apply_validation_policy
from wordatlas.plans.layout import with_column_evaluated_once

STATUSES = (OK, "bad_record", "bad_time", "bad_point", "out_of_range")
POST_COLUMNS = ("user_id", "ts", "lat", "lon", "text")

# Serialized point format, and the index of the comma-separated field the legacy parser used as text.
POINT_FORMAT = " { 'type': 'Point', 'coordinates': [%s, %s]}"
LEGACY_TEXT_FIELD_INDEX = 5

_MESSAGE_FIELDS = "id: string, timestamp: variant, coordinates: variant, text: variant"


def serialize_posts(posts: DataFrame) -> DataFrame:
    """Serialize each post's ``user_id``, ``ts``, ``lat``, ``lon`` and ``text`` to a JSON ``value``."""
    record = struct(
        col("user_id").cast("string").alias("id"),
        format_message_time("ts").alias("timestamp"),
        format_string(POINT_FORMAT, "lat", "lon").alias("coordinates"),
        "text",
    )
    return posts.select(to_json(record).alias("value"))


def parse_posts(
    messages: DataFrame, on_invalid: str = "drop", legacy: bool = False
) -> DataFrame:
    """Parse each message ``value`` into ``user_id``, ``ts``, ``lat``, ``lon`` and ``text``.

    Depending on ``on_invalid``, an invalid message is dropped, fails the job, or is flagged with a
    ``status`` and nulls in those columns. If ``legacy`` is set, the text comes from
    :func:`legacy_text`. Other columns pass through.
    """
    parsed = with_coordinates(with_message_fields(messages), "point_text")
    parsed = with_column_evaluated_once(
        parsed, "ts", parse_message_time(col("time_text"))
    )
    lat = col("lat")
    lon = col("lon")
    status = col("_status")
    has_missing_field = isnull("time_text") | isnull("point_text") | isnull("text")
    validated = parsed.withColumn(
        "_status",
        when(has_missing_field, "bad_record")
        .when(isnull("ts"), "bad_time")
        .when(lat.isNull() | lon.isNull(), "bad_point")
        .when(~in_range(lat, lon), "out_of_range")
        .otherwise(OK),
    )
    if legacy:
        validated = validated.withColumn("text", legacy_text("value"))
    if on_invalid == "flag":
        validated = validated.withColumns(
            {c: when(status == OK, col(c)) for c in POST_COLUMNS}
        )
    return apply_validation_policy(validated, status, on_invalid, "message").drop(
        "_status", "time_text", "point_text"
    )


def with_message_fields(messages: DataFrame) -> DataFrame:
    """Add the decoded ``user_id``, ``time_text``, ``point_text`` and ``text`` of each ``value``.

    The last three are null unless the value is a JSON object that has them as string fields.
    """
    parsed = _with_json_object(
        messages, col("value"), _MESSAGE_FIELDS, single_quotes=False
    )

    def get_string_field(name: str) -> Column:
        field = col(f"_object.{name}")
        return when(schema_of_variant(field) == "STRING", field.cast("string"))

    return parsed.withColumns(
        {
            "user_id": col("_object.id"),
            "time_text": get_string_field("timestamp"),
            "point_text": get_string_field("coordinates"),
            "text": get_string_field("text"),
        }
    ).drop("_object")


def with_coordinates(df: DataFrame, column: str) -> DataFrame:
    """Add ``lat`` and ``lon`` from a serialized point; null unless it has exactly two values."""
    parsed = _with_json_object(
        df, col(column), "coordinates: array<double>", single_quotes=True
    )
    coordinates = col("_object.coordinates")
    lat_lon = when(array_size(coordinates) == 2, coordinates)
    return parsed.withColumns({"lat": get(lat_lon, 0), "lon": get(lat_lon, 1)}).drop(
        "_object"
    )


def legacy_text(value: Column | str) -> Column:
    """Extract the text as the legacy parser did, by splitting the raw record on commas.

    The result is truncated at the text's first comma and retains the field name and JSON escapes.
    """
    return get(split(value, ","), LEGACY_TEXT_FIELD_INDEX)


def _with_json_object(
    df: DataFrame, source: Column, fields: str, single_quotes: bool
) -> DataFrame:
    """Parse ``source`` into ``_object``; null unless it is exactly one JSON object.

    ``from_json`` ignores content after the first value, so the source is wrapped in an envelope.
    Its last field is a checksum of the source, which is only parsed if there is no trailing content.
    """
    checksum = xxhash64(source)
    envelope = concat(lit('{"body":['), source, lit('],"seal":'), checksum, lit("}"))
    schema = f"body array<struct<{fields}>>, seal bigint, damaged string"
    options = {
        "allowSingleQuotes": str(single_quotes).lower(),
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "damaged",
    }
    parsed = with_column_evaluated_once(
        df, "_read", from_json(envelope, schema, options)
    )
    is_valid = (col("_read.seal") == checksum) & isnull("_read.damaged")
    json_object = when(is_valid & (array_size("_read.body") == 1), get("_read.body", 0))
    return parsed.withColumn("_object", json_object).drop("_read")
