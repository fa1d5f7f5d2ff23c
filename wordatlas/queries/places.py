"""Queries on the spatial distribution of words."""

from pyspark.sql import DataFrame, SparkSession

from wordatlas.operators import medians, places, regions, views
from wordatlas.queries import inputs, sql
from wordatlas.sources.tables import read_table


def _cell_word_counts_sql(precision: int) -> str:
    """Build the ``uses`` (word counts per cell) and ``cells`` (token totals and centres) CTEs."""
    return f"""WITH {sql.ARCHIVE},
    uses AS (
        SELECT *, sum(n) OVER (PARTITION BY word) AS word_n, sum(n) OVER () AS total
        FROM (SELECT word, geohash[:{precision}] AS cell, {sql.grid_position(precision)},
                  count(*) AS n, min(minute) AS first_minute
              FROM tokens GROUP BY ALL)
    ),
    cells AS (
        SELECT *, {sql.cell_center("lat", "cell")} AS lat, {sql.cell_center("lon", "cell")} AS lon
        FROM (SELECT cell, gx, gy, sum(n) AS traffic FROM uses GROUP BY ALL)
    )"""


def word_spatial_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each frequent word's top cell, spatial concentration and geographic spread."""
    return places.word_spatial_profiles(inputs.archive(spark, folder))


WORD_SPATIAL_PROFILES_SQL = f"""
    {_cell_word_counts_sql(5)},
    tops AS (SELECT word, first(cell ORDER BY n DESC, cell) AS top_cell FROM uses GROUP BY 1)
    SELECT word, sum(n)::BIGINT AS n, count(*) AS cells, top_cell, max(n / word_n) AS focus,
        sum(n / word_n * log2(word_n / n)) AS entropy,
        sum(n / word_n * {sql.distance_km("here", "top")}) AS spread_km
    FROM uses JOIN tops USING (word) JOIN cells here USING (cell)
    JOIN cells top ON top.cell = top_cell
    WHERE word_n >= 20 GROUP BY word, top_cell
"""


def distinctive_cell_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten words in each cell, ranked by lift."""
    return places.distinctive_cell_words(inputs.archive(spark, folder))


DISTINCTIVE_CELL_WORDS_SQL = f"""
    {_cell_word_counts_sql(5)}
    SELECT cell AS geohash,
        (row_number() OVER (PARTITION BY cell ORDER BY n / word_n DESC, n DESC, word))::INT AS rank,
        word, n, (n / word_n) / (traffic / total) AS lift
    FROM uses JOIN cells USING (cell) WHERE n >= 5 QUALIFY rank <= 10
"""


def local_word_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect local events: words used far above baseline by several authors in a cell and hour."""
    return places.local_word_bursts(inputs.archive(spark, folder))


LOCAL_WORD_BURSTS_SQL = f"""
    WITH {sql.ARCHIVE},
    compared AS (
        SELECT *, (sum(n) OVER (PARTITION BY word, cell) - n)::BIGINT AS other_n,
            sum(n) OVER (PARTITION BY cell, hour) AS traffic,
            sum(n) OVER (PARTITION BY cell) - traffic AS other_traffic
        FROM (SELECT word, geohash[:5] AS cell, hour, count(*) AS n,
                  count(DISTINCT user_id) AS authors
              FROM tokens GROUP BY ALL)
    )
    SELECT word, cell AS geohash, hour, n, authors, other_n,
        (n / traffic) / ((other_n + 1) / (other_traffic + 1)) AS lift
    FROM compared WHERE authors >= 3 AND n * (other_traffic + 1) >= 5 * traffic * (other_n + 1)
"""


def word_diffusion(spark: SparkSession, folder: str) -> DataFrame:
    """Rank cells by first use of each frequent word, with lag and distance from the origin cell."""
    return places.word_diffusion(inputs.archive(spark, folder))


WORD_DIFFUSION_SQL = f"""
    {_cell_word_counts_sql(4)},
    ranked AS (
        SELECT *, (row_number() OVER (PARTITION BY word ORDER BY first_minute, cell))::INT AS rank
        FROM uses JOIN cells USING (cell) WHERE word_n >= 20
    )
    SELECT r.word, r.cell AS geohash, r.rank, r.n, r.first_minute,
        date_diff('minute', origin.first_minute, r.first_minute) AS lag_minutes,
        {sql.distance_km("r", "origin")} AS distance_km
    FROM ranked r JOIN ranked origin ON origin.word = r.word AND origin.rank = 1
"""


def word_hot_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Find neighbourhoods where a word's count far exceeds that expected from token volume."""
    return regions.word_hot_spots(inputs.archive(spark, folder))


WORD_HOT_SPOTS_SQL = f"""
    {_cell_word_counts_sql(6)},
    blocks AS (
        SELECT a.cell, b.cell AS member,
            (sum(b.traffic) OVER (PARTITION BY a.cell))::BIGINT AS block_tokens
        FROM cells a, cells b WHERE {sql.cells_adjacent_or_equal(6)}
    ),
    summed AS (
        SELECT u.word, u.cell AS geohash, u.n, sum(near.n)::BIGINT AS block_n, block_tokens,
            u.word_n / u.total * block_tokens AS expected
        FROM uses u JOIN blocks USING (cell)
        JOIN uses near ON near.word = u.word AND near.cell = member GROUP BY ALL
    )
    SELECT * EXCLUDE (expected), (block_n - expected) / sqrt(expected) AS z
    FROM summed WHERE block_n >= 5 AND z >= 4
"""


def similar_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the TF-IDF cosine similarity and geographic distance of high-volume cell pairs."""
    return places.similar_cells(inputs.archive(spark, folder))


SIMILAR_CELLS_SQL = f"""
    {_cell_word_counts_sql(5)},
    busy AS (FROM cells WHERE traffic >= 100 AND traffic * 2000 >= (SELECT count(*) FROM tokens)),
    weights AS (
        SELECT word, cell,
            n * ln((SELECT count(*) FROM busy) / count(*) OVER (PARTITION BY word)) AS weight
        FROM uses JOIN busy USING (cell)
    ),
    units AS (
        SELECT word, cell, weight / sqrt(sum(weight ** 2) OVER (PARTITION BY cell)) AS unit
        FROM weights WHERE weight > 0
    ),
    cosines AS (
        SELECT a.cell AS cell_a, b.cell AS cell_b, sum(a.unit * b.unit) AS cosine
        FROM units a JOIN units b USING (word) GROUP BY ALL
    )
    SELECT a.cell AS cell_a, b.cell AS cell_b, coalesce(cosine, 0) AS similarity,
        {sql.distance_km("a", "b")} AS distance_km
    FROM busy a JOIN busy b ON a.cell < b.cell
    LEFT JOIN cosines c ON c.cell_a = a.cell AND c.cell_b = b.cell
"""


def view_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the twenty most frequent words within each saved map view."""
    map_views = read_table(spark, folder, "map_views")
    return views.view_top_words(inputs.archive(spark, folder), map_views)


VIEW_TOP_WORDS_SQL = f"""
    WITH {sql.ARCHIVE}
    SELECT view_id,
        (row_number() OVER (PARTITION BY view_id ORDER BY count(*) DESC, word))::INT AS rank,
        word, count(*) AS n
    FROM {sql.view_pixels("tokens", "map_views")}
    WHERE px BETWEEN 0 AND width AND py BETWEEN 0 AND height
    GROUP BY view_id, word QUALIFY rank <= 20
"""


def word_outbreaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find each word's outbreaks: connected components across adjacent cells and hours."""
    return regions.word_outbreaks(inputs.archive(spark, folder))


WORD_OUTBREAKS_SQL = f"""
    WITH RECURSIVE {sql.ARCHIVE},
    spots AS MATERIALIZED (
        SELECT *, row_number() OVER () AS id
        FROM (SELECT word, hour, geohash[:5] AS cell, {sql.grid_position(5)}, count(*) AS n
              FROM tokens GROUP BY ALL HAVING n >= 3)
    ),
    links AS (
        SELECT a.id AS a, b.id AS b FROM spots a JOIN spots b USING (word)
        WHERE abs(date_diff('hour', a.hour, b.hour)) <= 1 AND {sql.cells_adjacent_or_equal(5)}
    ),
    reach AS (FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a)
    SELECT word, min(hour) AS first_hour, first(cell ORDER BY hour, cell) AS origin,
        max(hour) AS last_hour, count(*) AS spots, count(DISTINCT cell) AS cells,
        sum(n)::BIGINT AS n
    FROM spots JOIN (SELECT a AS id, min(b) AS outbreak FROM reach GROUP BY 1) USING (id)
    GROUP BY word, outbreak HAVING count(*) >= 2
"""


def word_median_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each frequent word's median centre, which is robust to distant outliers."""
    return medians.word_median_centers(inputs.archive(spark, folder))
