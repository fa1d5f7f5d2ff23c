"""Input table schemas and readers for a directory of Parquet tables."""

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from wordatlas.plans.layout import task_slots
from wordatlas.sources.files import Location

SCHEMAS = {
    "posts": "post_id bigint, user_id bigint, ts timestamp, lat double, lon double, text string",
    "wire_messages": "message_id bigint, arrived_at timestamp, value string",
    "statuses": (
        "status_id bigint, author struct<id_str: string>, created_at timestamp, lang string, "
        "text string, coordinates struct<type: string, coordinates: array<double>>"
    ),
    "sites": "site_id bigint, lat double, lon double",
    "timeline_requests": (
        "request_id bigint, requested_at timestamp, start_label string, end_label string, "
        "word string"
    ),
    "map_requests": "request_id bigint, requested_at timestamp, minute_label string, word string",
    "area_requests": (
        "request_id bigint, requested_at timestamp, start_label string, end_label string, "
        "word string, geohash string"
    ),
    "point_lines": "line_id bigint, line string",
    "cell_lookups": "lookup_id bigint, geohash string",
    "map_views": (
        "view_id bigint, center_lat double, center_lon double, zoom int, width int, height int"
    ),
}

_MIN_SPLIT_BYTES = 4 * 2**20


def table_path(base_dir: str, table_name: str) -> str:
    return f"{base_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, base_dir: str, table_name: str) -> DataFrame:
    """Read ``<base_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(base_dir, table_name)
    )


def read_text_table(
    spark: SparkSession, path: str | list[str], table_name: str
) -> DataFrame:
    """Read a table with enough partitions to parse or tokenize its text in parallel.

    A scan cannot split a row group, so a table with few row groups would leave most cores idle.
    Only these small tables are repartitioned.
    """
    df = spark.read.load(path, "parquet", SCHEMAS[table_name])
    files = df.inputFiles()
    task_threshold = task_slots(spark) // 2
    tasks_per_file = (
        _estimate_scan_tasks(Location(spark, unquote(file))) for file in files
    )
    if len(files) > task_threshold or sum(tasks_per_file) > task_threshold:
        return df
    return df.repartition(task_slots(spark))


def _estimate_scan_tasks(file: Location) -> int:
    return min(file.row_groups(), math.ceil(file.size() / _MIN_SPLIT_BYTES))
