"""Queries on geohash cells and areas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordatlas.jobs import maps
from wordatlas.operators import areas, counts, regions
from wordatlas.operators.cells import (
    from_cell_key,
    with_cell_bounds,
    with_cell_key,
    with_key_range,
)
from wordatlas.operators.validation import validate_cells
from wordatlas.plans.workspace import new_folder
from wordatlas.queries import inputs, sql
from wordatlas.sources.tables import read_table

# Post count (`posts`) per `cell` at every geohash precision (`chars`).
_CELL_TREE = f"""WITH {sql.ARCHIVE},
    lengths (chars) AS (SELECT range::INT FROM range(1, 13)),
    tree AS (
        SELECT chars, geohash[:chars] AS cell, count(*) AS posts FROM usable, lengths GROUP BY ALL
    )"""


def cell_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the centre and bounds of each valid user-submitted geohash."""
    return with_cell_bounds(validate_cells(read_table(spark, folder, "cell_lookups")))


CELL_CENTERS_SQL = f"""
    SELECT lookup_id, geohash, {sql.CELL_CENTER_COLUMNS},
        {sql.cell_lower_bound("lat", "geohash")} AS south, south + {sql.cell_extent("lat", "geohash")} AS north,
        {sql.cell_lower_bound("lon", "geohash")} AS west, west + {sql.cell_extent("lon", "geohash")} AS east
    FROM {sql.VALID_LOOKUPS}
"""


def cell_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each valid geohash to a Z-order key and key range, then back to a geohash."""
    keyed = with_key_range(
        with_cell_key(validate_cells(read_table(spark, folder, "cell_lookups")))
    )
    return from_cell_key(keyed, col("chars"), "restored").drop("geohash")


CELL_KEYS_SQL = f"""
    SELECT lookup_id, length(geohash)::INT AS chars, {sql.key("geohash")} AS cell_key,
        {sql.key("rpad(geohash, 12, '0')")} AS first_key,
        {sql.key("rpad(geohash, 12, 'z')")} AS last_key, geohash AS restored
    FROM {sql.VALID_LOOKUPS}
"""


def store_posts_by_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Write the archived posts in spatial order and read back their coordinates and cells."""
    path = new_folder(spark, "posts-by-cell")
    maps.store_posts_by_cell(read_table(spark, folder, "posts"), path)
    stored_posts = maps.read_posts_by_cell(spark, path)
    return stored_posts.select("post_id", "lat", "lon", "geohash", "cell_key")


STORE_POSTS_BY_CELL_SQL = f"""
    SELECT post_id, lat, lon, geohash, {sql.key("geohash")} AS cell_key
    FROM {sql.with_geohash("posts")}
"""


def distinct_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cell that has posts, with its first and last post timestamps."""
    return counts.distinct_cells(read_table(spark, folder, "posts"))


DISTINCT_CELLS_SQL = f"""
    WITH {sql.ARCHIVE}
    SELECT geohash, count(*) AS posts, min(ts) AS first_ts, max(ts) AS last_ts
    FROM usable GROUP BY 1
"""


def precision_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the cells and index rows at each geohash precision, to help choose one."""
    return areas.precision_profile(inputs.archive(spark, folder))


PRECISION_PROFILE_SQL = f"""
    {_CELL_TREE}
    SELECT chars, count(cell) AS cells, count(*) FILTER (posts = 1) AS single_post_cells,
        coalesce(max(posts), 0) AS largest_cell_posts,
        (SELECT count(DISTINCT (word, geohash[:l.chars], minute)) FROM tokens) AS index_rows
    FROM lengths l LEFT JOIN tree USING (chars) GROUP BY l.chars
"""


def adaptive_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Adapt cell precision to post density: fine in dense areas and coarse in sparse ones."""
    return areas.adaptive_cells(read_table(spark, folder, "posts"))


ADAPTIVE_CELLS_SQL = f"""
    {_CELL_TREE},
    homes AS (
        SELECT u.geohash, min(cell) FILTER (posts <= 100 OR chars = 12) AS home
        FROM (SELECT DISTINCT geohash, geohash[:chars] AS cell FROM usable, lengths) u
        JOIN tree USING (cell) GROUP BY 1
    )
    SELECT home AS geohash, count(*) AS posts FROM usable JOIN homes USING (geohash) GROUP BY home
"""


def lookup_cell_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the post count, token count and most frequent word for each requested cell."""
    lookups = read_table(spark, folder, "cell_lookups")
    return areas.lookup_cell_activity(inputs.archive(spark, folder), lookups)


LOOKUP_CELL_ACTIVITY_SQL = f"""
    {_CELL_TREE},
    uses AS (
        SELECT geohash[:chars] AS cell, word, count(*) AS n FROM tokens, lengths
        WHERE cell IN (SELECT geohash FROM cell_lookups) GROUP BY ALL
    ),
    leaders AS (
        SELECT cell, sum(n)::BIGINT AS tokens, first(word ORDER BY n DESC, word) AS top_word
        FROM uses GROUP BY 1
    )
    SELECT lookup_id, coalesce(posts, 0) AS posts, coalesce(tokens, 0) AS tokens, top_word
    FROM {sql.VALID_LOOKUPS} LEFT JOIN tree ON geohash = cell LEFT JOIN leaders USING (cell)
"""


def nearest_site_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate archived posts by nearest site and hour, to compare with the site-based stream."""
    sites = read_table(spark, folder, "sites")
    return areas.nearest_site_activity(inputs.archive(spark, folder), sites)


NEAREST_SITE_ACTIVITY_SQL = f"""
    WITH {sql.ARCHIVE},
    nearest AS (
        SELECT u.lat, u.lon, site_id, {sql.distance_km("u", "s")} AS km
        FROM (SELECT DISTINCT lat, lon FROM usable) u, (FROM sites WHERE {sql.coordinates_in_range()}) s
        QUALIFY row_number() OVER (PARTITION BY u.lat, u.lon ORDER BY km, site_id) = 1
    )
    SELECT site_id, hour, count(*) AS posts, sum(len(words))::BIGINT AS tokens, avg(km) AS mean_km
    FROM usable JOIN nearest USING (lat, lon) WHERE km <= 10 GROUP BY ALL
"""


def sample_map_points(spark: SparkSession, folder: str) -> DataFrame:
    """Sample posts for browser rendering, with weights that preserve each area's total heat."""
    return areas.sample_map_points(read_table(spark, folder, "posts"))


def busy_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge adjacent high-activity cells into regions, approximating towns and districts."""
    return regions.busy_regions(read_table(spark, folder, "posts"))


BUSY_REGIONS_SQL = f"""
    WITH RECURSIVE {sql.ARCHIVE},
    busy AS (
        SELECT geohash[:6] AS geohash, {sql.grid_position(6)}, count(*) AS posts
        FROM usable GROUP BY ALL HAVING posts >= 3
    ),
    links AS (SELECT a.geohash AS a, b.geohash AS b FROM busy a, busy b WHERE {sql.cells_adjacent_or_equal(6)}),
    reach AS (FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a)
    SELECT own.geohash, own.posts, min(b) AS region, count(*) AS region_cells,
        sum(other.posts)::BIGINT AS region_posts
    FROM reach JOIN busy own ON own.geohash = a JOIN busy other ON other.geohash = b GROUP BY ALL
"""
