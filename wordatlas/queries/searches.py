"""Queries that answer timeline and map searches from the messages' exact word counts."""

from pyspark.sql import DataFrame, SparkSession

from wordatlas.jobs import chain, rollups
from wordatlas.jobs import maps as map_jobs
from wordatlas.operators import evidence, maps, timelines
from wordatlas.operators.index import ExactIndex
from wordatlas.operators.tokens import post_words
from wordatlas.plans.workspace import new_folder
from wordatlas.queries import inputs, sql
from wordatlas.sources.index import read_index
from wordatlas.sources.points import read_points_csv
from wordatlas.sources.statuses import JSON_WRITE_OPTIONS
from wordatlas.sources.tables import read_table

_TIMELINES = f"WITH {sql.MESSAGES}, {sql.TIMELINES}"

# The count `n` of each request's term in every observed cell and requested minute.
_PROBES = f"""{_TIMELINES},
    probes AS (
        SELECT request_id, c.geohash, s.minute, count(t.word) AS n
        FROM spine s CROSS JOIN (SELECT DISTINCT geohash FROM usable) c
        LEFT JOIN tokens t ON t.word = s.term AND t.minute = s.minute AND t.geohash = c.geohash
        GROUP BY ALL
    )"""

_WHOLE_PERIOD = (
    "(period_start >= start_minute AND period_start + to_minutes(minutes) <= stop)"
)


def _split_periods(periods_cte: str, minutes: int) -> str:
    """Build SQL that splits periods extending beyond the requested range into shorter ones."""
    starts = f"range(period_start, period_start + to_minutes(p.minutes), to_minutes({minutes}))"
    return f"""SELECT * REPLACE ({minutes} AS minutes, unnest({starts}) AS period_start)
        FROM (FROM {periods_cte} WHERE NOT {_WHOLE_PERIOD}) p"""


def word_timeline(
    spark: SparkSession,
    folder: str,
    word: str = "Cheering",
    start: str = "2023-12-31-23-50",
    end: str = "2024-01-01-00-10",
) -> DataFrame:
    """Return a word's per-minute counts and total over a time range."""
    return timelines.word_timeline(_load_exact_index(spark, folder), word, start, end)


WORD_TIMELINE_SQL = f"""
    WITH {sql.MESSAGES}
    SELECT m.minute, count(t.word) AS n, (sum(count(t.word)) OVER ())::BIGINT AS total
    FROM generate_series(TIMESTAMP '2023-12-31 23:50', TIMESTAMP '2024-01-01 00:10',
        INTERVAL 1 MINUTE) m (minute)
    LEFT JOIN tokens t ON t.word = 'cheer' AND t.minute = m.minute
    GROUP BY 1 ORDER BY 1
"""


def word_total(
    spark: SparkSession,
    folder: str,
    word: str = "Cheering",
    start: str = "0001-01-01-00-00",
    end: str = "9999-12-31-23-59",
) -> DataFrame:
    """Return a word's total count over a time range (all time by default)."""
    return timelines.word_total(_load_exact_index(spark, folder), word, start, end)


WORD_TOTAL_SQL = (
    f"WITH {sql.MESSAGES} SELECT count(*) AS total FROM tokens WHERE word = 'cheer'"
)


def answer_timeline_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return a count for every minute of each valid timeline request in the log."""
    requests = inputs.timeline_requests(spark, folder)
    results = timelines.answer_timelines(_load_exact_index(spark, folder), requests)
    return results.select("request_id", "minute", "n")


ANSWER_TIMELINE_REQUESTS_SQL = f"{_TIMELINES} FROM timelines"


def timeline_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bar chart label and count arrays for each timeline request."""
    index = _load_exact_index(spark, folder)
    requests = inputs.timeline_requests(spark, folder)
    return timelines.timeline_arrays(timelines.answer_timelines(index, requests))


TIMELINE_CHARTS_SQL = f"""
    {_TIMELINES}
    SELECT request_id, word,
        '[' || string_agg(strftime(minute, '"%Y-%m-%d-%H-%M"'), ', ' ORDER BY minute) || ']'
            AS labels,
        '[' || string_agg(n, ', ' ORDER BY minute) || ']' AS counts,
        sum(n)::BIGINT AS total
    FROM timelines JOIN requests USING (request_id) GROUP BY ALL
"""


def smoothed_timelines(spark: SparkSession, folder: str) -> DataFrame:
    """Return timelines with a running total, five-minute moving average and share of all tokens."""
    requests = inputs.timeline_requests(spark, folder)
    return timelines.smoothed_timelines(_load_exact_index(spark, folder), requests)


SMOOTHED_TIMELINES_SQL = f"""
    {_TIMELINES}
    SELECT request_id, minute, n,
        (sum(n) OVER (PARTITION BY request_id ORDER BY minute))::BIGINT AS running_total,
        avg(n) OVER (PARTITION BY request_id ORDER BY minute ROWS 4 PRECEDING) AS mean_5,
        n / traffic AS share
    FROM timelines LEFT JOIN (SELECT minute, count(*) AS traffic FROM tokens GROUP BY 1)
        USING (minute)
"""


def word_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each timeline request's totals for its normalized term and its raw input word."""
    index = ExactIndex.of(inputs.message_posts(spark, folder))
    return timelines.request_totals(index, inputs.timeline_requests(spark, folder))


WORD_TOTALS_SQL = f"""
    {_TIMELINES}
    SELECT request_id, term,
        (SELECT count(*) FROM tokens t
         WHERE t.word = r.term AND t.minute BETWEEN start_minute AND end_minute) AS total,
        (SELECT count(*) FROM tokens t
         WHERE t.word = r.word AND t.minute BETWEEN start_minute AND end_minute) AS literal_total
    FROM requests r
"""


def totals_as_of_request(spark: SparkSession, folder: str) -> DataFrame:
    """Return each timeline request's total as of request time and the count that arrived later."""
    tokens = post_words(inputs.message_posts(spark, folder))
    return timelines.totals_as_of(tokens, inputs.timeline_requests(spark, folder))


TOTALS_AS_OF_REQUEST_SQL = f"""
    {_TIMELINES}
    SELECT request_id, count(*) FILTER (arrived_at <= {sql.to_utc("requested_at")}) AS total_then,
        count(t.word) AS total_final, total_final - total_then AS missed,
        max(arrived_at) AS settled_at
    FROM requests r
    LEFT JOIN tokens t ON t.word = r.term AND t.minute BETWEEN start_minute AND end_minute
    GROUP BY request_id
"""


def word_map(
    spark: SparkSession,
    folder: str,
    word: str = "Cheering",
    minute: str = "2024-01-01-00-00",
) -> DataFrame:
    """Return a word's count per cell for a single minute."""
    return maps.word_map(_load_exact_index(spark, folder), word, minute)


WORD_MAP_SQL = f"""
    WITH {sql.MESSAGES}
    SELECT geohash, {sql.CELL_CENTER_COLUMNS}, count(*) AS n
    FROM tokens WHERE word = 'cheer' AND minute = TIMESTAMP '2024-01-01 00:00' GROUP BY ALL
"""


def answer_map_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-cell counts for the word and minute of each valid map request."""
    return maps.answer_maps(
        _load_exact_index(spark, folder), inputs.map_requests(spark, folder)
    )


ANSWER_MAP_REQUESTS_SQL = f"WITH {sql.MESSAGES}, {sql.MAPS} FROM maps"


def export_map_points(
    spark: SparkSession,
    folder: str,
    word: str = "Cheering",
    minute: str = "2024-01-01-00-00",
) -> DataFrame:
    """Export a map search as a CSV of points, one row per occurrence, and read it back."""
    export_path = new_folder(spark, "points")
    index_path = inputs.store_message_index(spark, folder)
    map_jobs.export_map_points(spark, index_path, minute, word, export_path)
    return read_points_csv(spark, export_path)


EXPORT_MAP_POINTS_SQL = f"""
    WITH {sql.MESSAGES}
    SELECT {sql.CELL_CENTER_COLUMNS} FROM tokens WHERE word = 'cheer' AND minute = TIMESTAMP '2024-01-01 00:00'
"""


def distinct_minute_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct count values across observed cells for each timeline request and minute."""
    requests = inputs.timeline_requests(spark, folder)
    return maps.distinct_minute_counts(_load_exact_index(spark, folder), requests)


DISTINCT_MINUTE_COUNTS_SQL = (
    f"{_PROBES} SELECT DISTINCT request_id, minute, n FROM probes"
)


def distinct_location_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct count values across minutes for each timeline request and observed cell."""
    requests = inputs.timeline_requests(spark, folder)
    return maps.distinct_location_counts(_load_exact_index(spark, folder), requests)


DISTINCT_LOCATION_COUNTS_SQL = f"""
    {_PROBES}
    SELECT request_id, geohash, {sql.CELL_CENTER_COLUMNS}, n
    FROM (SELECT DISTINCT request_id, geohash, n FROM probes)
"""


def search_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the JSON response for each timeline request."""
    requests = inputs.timeline_requests(spark, folder)
    return maps.search_summary(_load_exact_index(spark, folder), requests)


def word_search_response(
    spark: SparkSession,
    folder: str,
    word: str = "Cheering",
    start: str = "2023-12-31-23-50",
    end: str = "2024-01-01-00-10",
) -> DataFrame:
    """Return the chart arrays, total and JSON response for a single timeline search."""
    return maps.search_response(_load_exact_index(spark, folder), word, start, end)


def search_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the posts matching all words of each timeline request and return the latest ten."""
    requests = inputs.timeline_requests(spark, folder)
    return evidence.search_posts(inputs.messages(spark, folder), requests)


SEARCH_POSTS_SQL = f"""
    {_TIMELINES}
    SELECT request_id,
        (row_number() OVER (PARTITION BY request_id ORDER BY ts DESC, message_id DESC))::INT
            AS rank,
        count(*) OVER (PARTITION BY request_id) AS matches, message_id, ts, lat, lon, text
    FROM requests JOIN usable ON minute BETWEEN start_minute AND end_minute
    WHERE len(typed) > 0 AND list_has_all(words, typed)
    QUALIFY rank <= 10
"""


def area_search_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Answer area requests in whole days, hours and minutes from the coarsest applicable level."""
    index_path = inputs.store_archive_index(spark, folder)
    rollup_path = new_folder(spark, "roll-ups")
    rollups.roll_up_index(spark, index_path, rollup_path)
    return rollups.search_roll_ups(
        read_table(spark, folder, "area_requests"), index_path, rollup_path
    )


SEARCH_ROLL_UPS_SQL = f"""
    WITH {sql.ARCHIVE},
    requests AS (
        SELECT request_id, term, start_minute, end_minute + INTERVAL 1 MINUTE AS stop,
            coalesce(geohash, '') AS area
        FROM {sql.parse_requests("area_requests", "start_label", "end_label")}
        WHERE valid AND regexp_full_match(area, '[0-9b-hjkmnp-z]{{0,12}}')
    ),
    days AS (
        SELECT *, 1440 AS minutes,
            unnest(range(date_trunc('day', start_minute), stop, INTERVAL 1 DAY)) AS period_start
        FROM requests
    ),
    hours AS ({_split_periods("days", 60)}),
    single AS ({_split_periods("hours", 1)}),
    pieces AS (FROM (FROM days UNION ALL FROM hours UNION ALL FROM single) WHERE {_WHOLE_PERIOD})
    SELECT request_id, period_start, minutes,
        CASE WHEN minutes = 1440 AND length(area) <= 3 THEN 'p3_day'
             WHEN minutes = 1440 AND length(area) <= 5 THEN 'p5_day'
             WHEN minutes = 60 AND length(area) <= 5 THEN 'p5_hour' ELSE 'minute' END AS level,
        (SELECT count(*) FROM tokens t
         WHERE t.word = term AND starts_with(t.geohash, area)
            AND t.ts >= period_start AND t.ts < period_start + to_minutes(minutes)) AS n
    FROM pieces
"""


def statuses_to_timelines(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the statuses, ingest the resulting messages and answer the timeline requests."""
    work_dir = new_folder(spark, "chain")
    statuses = read_table(spark, folder, "statuses")
    statuses.write.options(**JSON_WRITE_OPTIONS).json(f"{work_dir}/statuses")
    sites, requests = (
        read_table(spark, folder, name) for name in ("sites", "timeline_requests")
    )
    return chain.statuses_to_timelines(
        f"{work_dir}/statuses", sites, requests, work_dir
    )


STATUSES_TO_TIMELINES_SQL = f"""
    WITH tokens AS (
        SELECT date_trunc('minute', {sql.to_utc("created_at")}) AS minute,
            unnest({sql.words("text")}) AS word
        FROM statuses
        WHERE contains(text, '#') AND lang = 'en-us' AND coordinates IS NULL
            AND author.id_str IS NOT NULL
    ), {sql.TIMELINES}
    FROM timelines
"""


def _load_exact_index(spark: SparkSession, folder: str) -> ExactIndex:
    return read_index(spark, inputs.store_message_index(spark, folder))
