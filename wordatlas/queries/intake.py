"""Queries on incoming data: statuses, messages, posts and search logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wordatlas.operators import health, messages, statuses, tokens, validation
from wordatlas.operators.requests import parse_requests
from wordatlas.plans.workspace import new_folder
from wordatlas.queries import inputs, sql
from wordatlas.sources.statuses import JSON_WRITE_OPTIONS, read_statuses
from wordatlas.sources.tables import read_table
from wordatlas.sources.wire import Channel, write_wire
from wordatlas.streaming.producer import start_producer
from wordatlas.streaming.replay import Replay


def publish_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Replay statuses through the streaming producer and decode the published messages."""
    raw_statuses = read_table(spark, folder, "statuses")
    replay = Replay(raw_statuses, deliveries=2, format="json", **JSON_WRITE_OPTIONS)
    sites = read_table(spark, folder, "sites")
    work_dir = new_folder(spark, "producer")
    sink = Channel.folder(f"{work_dir}/messages")
    for _ in replay.deliveries():
        stream = read_statuses(spark, replay.inbox, streaming=True)
        start_producer(
            stream, sites, sink, f"{work_dir}/checkpoint", every=None
        ).awaitTermination()
    return messages.with_message_fields(spark.read.text(f"{work_dir}/messages")).drop(
        "value"
    )


def publish_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the archive's valid posts as messages and parse them as the consumer would."""
    path = new_folder(spark, "messages")
    posts = validation.filter_valid_posts(inputs.archive(spark, folder))
    write_wire(messages.serialize_posts(posts.fillna("", "text")), Channel.folder(path))
    return messages.parse_posts(spark.read.text(path)).select(*messages.POST_COLUMNS)


PUBLISH_ARCHIVE_SQL = f"""
    WITH {sql.ARCHIVE}
    SELECT user_id::VARCHAR AS user_id, date_trunc('second', ts) AS ts, lat, lon,
        coalesce(text, '') AS text
    FROM usable
"""


def locate_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Geolocate each status by its own coordinates if valid, falling back to a sampled site."""
    sites = read_table(spark, folder, "sites")
    return statuses.locate_statuses(read_table(spark, folder, "statuses"), sites)


def parse_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each message into a typed post, or flag it with a rejection reason."""
    parsed = messages.parse_posts(inputs.messages(spark, folder), "flag")
    return parsed.select("message_id", "status", *messages.POST_COLUMNS)


PARSE_POSTS_SQL = f"""
    WITH {sql.PARSED_MESSAGES}
    SELECT message_id, status, user_id, ts, lat, lon, text FROM parsed WHERE status = 'ok'
    UNION ALL BY NAME
    SELECT message_id, status FROM parsed WHERE status <> 'ok'
"""


def post_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize the archive into one row per word occurrence, with its geohash and minute."""
    archive_tokens = tokens.post_tokens(inputs.archive(spark, folder))
    return archive_tokens.select("post_id", "word", "geohash", "minute")


POST_TOKENS_SQL = (
    f"WITH {sql.ARCHIVE} SELECT post_id, word, geohash, minute FROM tokens"
)


def parse_search_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the user-entered minutes and words in both search logs and union the results."""
    timeline_requests, map_requests = (
        parse_requests(read_table(spark, folder, f"{kind}_requests"))
        .withColumn("kind", lit(kind))
        .select(
            "kind",
            "request_id",
            "start_minute",
            "end_minute",
            "valid",
            "minutes",
            "term",
        )
        for kind in ("timeline", "map")
    )
    return timeline_requests.union(map_requests)


PARSE_SEARCH_REQUESTS_SQL = f"""
    SELECT 'timeline' AS kind, request_id, start_minute, end_minute, valid, minutes, term
    FROM {sql.TIMELINE_LOG}
    UNION ALL
    SELECT 'map', request_id, start_minute, end_minute, valid, minutes, term FROM {sql.MAP_LOG}
"""


def validate_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation status of each post's coordinates."""
    validated = validation.validate_points(read_table(spark, folder, "posts"), "flag")
    return validated.select("post_id", "status")


VALIDATE_POINTS_SQL = """
    SELECT post_id, CASE
        WHEN lat IS NULL OR lon IS NULL THEN 'missing'
        WHEN lat NOT BETWEEN -90 AND 90 THEN 'bad_latitude'
        WHEN lon NOT BETWEEN -180 AND 180 THEN 'bad_longitude'
        ELSE 'ok' END AS status
    FROM posts
"""


def validate_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation status of each user-submitted geohash."""
    return validation.validate_cells(read_table(spark, folder, "cell_lookups"), "flag")


VALIDATE_CELLS_SQL = """
    SELECT lookup_id, geohash, CASE
        WHEN coalesce(geohash, '') = '' THEN 'empty'
        WHEN NOT regexp_full_match(geohash, '[0-9b-hjkmnp-z]+') THEN 'bad_character'
        WHEN length(geohash) > 12 THEN 'too_long'
        ELSE 'ok' END AS status
    FROM cell_lookups
"""


def ingest_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly counts of messages that are received, rejected, late or yield no tokens."""
    return health.ingest_health_report(inputs.messages(spark, folder))


INGEST_HEALTH_REPORT_SQL = f"""
    WITH {sql.PARSED_MESSAGES}
    SELECT date_trunc('hour', arrived_at) AS hour, count(*) AS messages,
        count(*) FILTER (status = 'ok') AS ok,
        count(*) FILTER (status = 'bad_record') AS bad_record,
        count(*) FILTER (status = 'bad_time') AS bad_time,
        count(*) FILTER (status = 'bad_point') AS bad_point,
        count(*) FILTER (status = 'out_of_range') AS out_of_range,
        count(*) FILTER (status = 'ok' AND arrived_at > ts + INTERVAL 600 SECOND) AS late,
        count(*) FILTER (status = 'ok' AND arrived_at < ts) AS early,
        count(*) FILTER (status = 'ok' AND len({sql.words("text")}) = 0) AS wordless
    FROM parsed GROUP BY 1
"""


def arrival_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return arrival lag quantiles, which show how long a minute window must wait for late data."""
    return health.arrival_lag_quantiles(inputs.messages(spark, folder))
