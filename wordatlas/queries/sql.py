"""Shared SQL fragments for the queries, in the DuckDB dialect.

The SQL favours readability over performance. Timestamps are timezone-naive UTC.
"""

_GEOHASH_ALPHABET = "'0123456789bcdefghjkmnpqrstuvwxyz'"


def to_utc(ts: str) -> str:
    return f"make_timestamp(epoch_us({ts}))"


def normalize_text(text: str) -> str:
    return rf"regexp_replace(lower({text}), '[^a-z \t-\r]', '', 'g')"


def stem(text: str) -> str:
    return f"replace(regexp_replace({text}, 'ly|ed|ing|ness', '', 'g'), 'text', '')"


def words(text: str) -> str:
    tokens = f"string_split(replace({stem(normalize_text(text))}, '  ', ''), ' ')"
    return f"[piece FOR piece IN {tokens} IF length(piece) >= 3]"


def coordinates_in_range(lat: str = "lat", lon: str = "lon") -> str:
    return f"{lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180"


def cell_lower_bound(axis: str, geohash: str) -> str:
    """Return SQL for the southern (``lat``) or western (``lon``) bound of a geohash cell."""
    first_bit, span = {"lon": (0, 360), "lat": (1, 180)}[axis]
    bit = (
        f"((strpos({_GEOHASH_ALPHABET}, {geohash}[i // 5 + 1]) - 1) >> (4 - i % 5)) & 1"
    )
    bit_indices = f"range({first_bit}, 5 * length({geohash}), 2)"
    return f"(list_sum([({bit}) * {span} / 2 ** (i // 2 + 1) FOR i IN {bit_indices}]) - {span // 2})"


def cell_extent(axis: str, geohash: str) -> str:
    """Return SQL for the height (``lat``) or width (``lon``) of a geohash cell, in degrees."""
    extra, span = {"lon": (1, 360), "lat": (0, 180)}[axis]
    return f"({span} / 2 ** ((5 * length({geohash}) + {extra}) // 2))"


def cell_center(axis: str, geohash: str = "geohash") -> str:
    return f"({cell_lower_bound(axis, geohash)} + {cell_extent(axis, geohash)} / 2)"


CELL_CENTER_COLUMNS = f"{cell_center('lat')} AS lat, {cell_center('lon')} AS lon"


def distance_km(a: str, b: str) -> str:
    """Return SQL for the haversine distance in km between the ``lat``/``lon`` of two tables."""
    return f"""(2 * 6371 * asin(least(1, sqrt(sin(radians({b}.lat - {a}.lat) / 2) ** 2
        + cos(radians({a}.lat)) * cos(radians({b}.lat))
        * sin(radians({b}.lon - {a}.lon) / 2) ** 2))))"""


def world_x(lon: str, zoom: str) -> str:
    return f"(256 * 2 ** {zoom} * ({lon} / 360 + 0.5))"


def world_y(lat: str, zoom: str) -> str:
    clamped = f"greatest(least({lat}, 85.0511), -85.0511)"
    return f"(256 * 2 ** {zoom} * (0.5 - ln(tan(pi() / 4 + {clamped} * pi() / 360)) / (2 * pi())))"


def view_pixels(points: str, views: str) -> str:
    """Return SQL that cross joins points with viewports and adds pixel coordinates ``px``/``py``."""
    return f"""(SELECT *,
        {world_x("lon", "zoom")} - {world_x("center_lon", "zoom")} + width / 2 AS px,
        {world_y("lat", "zoom")} - {world_y("center_lat", "zoom")} + height / 2 AS py
        FROM {points}, {views})"""


PAGE_VIEW = """(SELECT 51.5::DOUBLE AS center_lat, -0.1::DOUBLE AS center_lon, 10 AS zoom,
    1920 AS width, 1080 AS height)"""


def heat_grid(
    points: str, views: str = PAGE_VIEW, per: str = "", extra: str = ""
) -> str:
    """Return SQL that aggregates points, weighted by ``n``, into a heatmap grid.

    ``per`` adds grouping columns and ``extra`` adds output columns.
    """
    return f"""
    SELECT {per} floor(px / 57.5)::BIGINT AS gx, floor(py / 57.5)::BIGINT AS gy,
        sum(n)::BIGINT AS points,
        floor(sum(px * n) / sum(n) + 0.5)::BIGINT AS x,
        floor(sum(py * n) / sum(n) + 0.5)::BIGINT AS y,
        sum(n) / 2 ** greatest(0, least(19 - min(zoom), 12)) AS weight,
        least(greatest(sum(n) / 2 ** greatest(0, least(19 - min(zoom), 12)), 0.05), 1) AS intensity
        {extra}
    FROM {view_pixels(points, views)}
    WHERE px BETWEEN -115 AND width + 115 AND py BETWEEN -115 AND height + 115
    GROUP BY ALL"""


def cells_adjacent_or_equal(precision: int) -> str:
    """Return a predicate matching adjacent or equal ``gx``/``gy`` cells of tables ``a`` and ``b``."""
    max_gx = 2 ** ((5 * precision + 1) // 2) - 1
    return f"abs(a.gy - b.gy) <= 1 AND abs(a.gx - b.gx) IN (0, 1, {max_gx})"


def grid_position(precision: int) -> str:
    return f"qx >> {30 - (5 * precision + 1) // 2} AS gx, qy >> {30 - 5 * precision // 2} AS gy"


def _quantize_coordinate(degrees: str, limit: int) -> str:
    approx = f"least(floor(({degrees} + {limit}) / {2 * limit} * 2 ** 30), 2 ** 30 - 1)"
    return f"({approx} - ({degrees} < {approx} * {2 * limit} / 2 ** 30 - {limit})::INT)::BIGINT"


def with_geohash(points: str) -> str:
    """Return SQL that filters to rows with in-range coordinates and adds a ``geohash`` column."""
    bit = "(if(i % 2 = 0, qx, qy) >> (29 - i // 2)) & 1"
    digit = f"list_sum([({bit}) << (4 - i % 5) FOR i IN range(5 * c, 5 * c + 5)])"
    return f"""(
        SELECT *, array_to_string(
            [substr({_GEOHASH_ALPHABET}, {digit}::INT + 1, 1) FOR c IN range(12)], '') AS geohash
        FROM (SELECT *, {_quantize_coordinate("lon", 180)} AS qx, {_quantize_coordinate("lat", 90)} AS qy
              FROM {points} WHERE {coordinates_in_range()}))"""


def key(geohash: str) -> str:
    digit = f"(strpos({_GEOHASH_ALPHABET}, {geohash}[-i - 1]) - 1)::BIGINT"
    return f"list_sum([{digit} << 5 * i FOR i IN range(length({geohash}))])::BIGINT"


def tokenize_posts(posts: str) -> str:
    """Return the ``usable`` and ``tokens`` CTEs for a table of posts."""
    return f"""
    usable AS MATERIALIZED (
        SELECT *, date_trunc('minute', ts) AS minute, date_trunc('hour', ts) AS hour,
            coalesce({words("text")}, []) AS words
        FROM {with_geohash(posts)} WHERE ts IS NOT NULL
    ),
    tokens AS (SELECT * EXCLUDE (text, words), unnest(words) AS word FROM usable)"""


ARCHIVE = tokenize_posts(f"(SELECT * REPLACE ({to_utc('ts')} AS ts) FROM posts)")

PARSED_MESSAGES = rf"""
    members AS MATERIALIZED (
        SELECT message_id, {to_utc("arrived_at")} AS arrived_at, value,
            record ->> 'id' AS user_id, record ->> 'timestamp' AS time_text,
            record ->> 'text' AS text,
            try_cast(replace(record ->> 'coordinates', '''', '"') AS JSON) -> 'coordinates' AS pair,
            json_type(record, ['timestamp', 'coordinates', 'text']) AS types
        FROM (SELECT *, try_cast(value AS JSON) AS record FROM wire_messages)
    ),
    parsed AS MATERIALIZED (
        SELECT message_id, arrived_at, value, user_id, text,
            try_strptime(time_text[:19], '%Y-%m-%d %H:%M:%S') - to_minutes(coalesce(
                try_cast(time_text[20:22] AS INT) * 60
                + try_cast(time_text[20] || time_text[24:25] AS INT), 0)) AS ts,
            try_cast(pair ->> 0 AS DOUBLE) AS lat, try_cast(pair ->> 1 AS DOUBLE) AS lon,
            CASE
                WHEN types IS DISTINCT FROM ['VARCHAR', 'VARCHAR', 'VARCHAR'] THEN 'bad_record'
                WHEN ts IS NULL OR NOT regexp_full_match(time_text,
                    '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d([+-]\d\d:\d\d)?') THEN 'bad_time'
                WHEN json_array_length(pair) IS DISTINCT FROM 2 OR NOT list_has_all(
                    ['DOUBLE', 'BIGINT', 'UBIGINT'], json_type(pair, '$[*]')) THEN 'bad_point'
                WHEN NOT ({coordinates_in_range()}) THEN 'out_of_range'
                ELSE 'ok'
            END AS status
        FROM members
    )"""

MESSAGES = (
    f"""{PARSED_MESSAGES}, {tokenize_posts("(FROM parsed WHERE status = 'ok')")}"""
)


def parse_requests(log: str, start: str, end: str) -> str:
    def parse_minute(label: str) -> str:
        matches_format = rf"regexp_full_match({label}, '\d{{4}}(-\d\d){{4}}')"
        return f"if({matches_format}, try_strptime({label}, '%Y-%m-%d-%H-%M'), NULL)"

    return f"""(
        SELECT *, {parse_minute(start)} AS start_minute, {parse_minute(end)} AS end_minute,
            coalesce(start_minute <= end_minute, false) AS valid,
            if(valid, date_diff('minute', start_minute, end_minute) + 1, 0) AS minutes,
            if(len(typed) = 1, typed[1], NULL) AS term
        FROM (SELECT *, {words("word")} AS typed FROM {log}))"""


TIMELINE_LOG = parse_requests("timeline_requests", "start_label", "end_label")
MAP_LOG = parse_requests("map_requests", "minute_label", "minute_label")

# CTEs for valid timeline `requests`, their per-minute time `spine`, and `timelines` over `tokens`.
TIMELINES = f"""
    requests AS MATERIALIZED (FROM {TIMELINE_LOG} WHERE valid),
    spine AS (
        SELECT request_id, term,
            unnest(generate_series(start_minute, end_minute, INTERVAL 1 MINUTE)) AS minute
        FROM requests
    ),
    timelines AS (
        SELECT request_id, s.minute, count(t.word) AS n
        FROM spine s LEFT JOIN tokens t ON t.word = s.term AND t.minute = s.minute
        GROUP BY ALL
    )"""

# The `maps` CTE: per-cell counts of matching `tokens` for each valid map request.
MAPS = f"""
    maps AS (
        SELECT request_id, geohash, {CELL_CENTER_COLUMNS}, n
        FROM (SELECT request_id, geohash, count(*) AS n
              FROM {MAP_LOG} r JOIN tokens t ON t.word = r.term AND t.minute = r.start_minute
              GROUP BY ALL)
    )"""

VALID_LOOKUPS = (
    "(FROM cell_lookups WHERE regexp_full_match(geohash, '[0-9b-hjkmnp-z]{1,12}'))"
)
