"""Queries that aggregate points into heat grids and tiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordatlas.jobs import maps
from wordatlas.operators import heat, tiles, views
from wordatlas.operators.index import ExactIndex
from wordatlas.operators.maps import answer_maps
from wordatlas.operators.validation import filter_valid_posts
from wordatlas.plans.workspace import new_folder
from wordatlas.queries import inputs, sql
from wordatlas.sources.points import parse_point_lines
from wordatlas.sources.tables import read_table

_NUMBER = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
_POINTS = f"""(
    SELECT try_cast(trim(split_part(line, ',', 1)) AS DOUBLE) AS lat,
        try_cast(trim(split_part(line, ',', 2)) AS DOUBLE) AS lon, 1 AS n
    FROM point_lines
    WHERE regexp_full_match(line, '{_NUMBER},{_NUMBER}') AND isfinite(lat) AND isfinite(lon))"""


def heat_map_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Build the web page's heat grid from CSV files of exported points."""
    return maps.heat_map_from_csv(spark, _prepare_point_files(spark, folder))


HEAT_MAP_FROM_CSV_SQL = sql.heat_grid(_POINTS)


def draw_heat_view(
    spark: SparkSession,
    folder: str,
    view: heat.View = heat.View(width=640, height=480),
    ramp: tiles.Ramp = tiles.Ramp.parse("0.2:000080,0.6:ff00ff,1:ffff00"),
) -> DataFrame:
    """Render the exported points to a heat map image file and return its pixels."""
    image_path = f"{new_folder(spark, 'picture')}/heat.png"
    return maps.draw_heat_view(
        spark, _prepare_point_files(spark, folder), image_path, view, ramp=ramp
    )


def map_request_heat(spark: SparkSession, folder: str) -> DataFrame:
    """Build a count-weighted heat grid for each map request, with no intermediate point file."""
    index = ExactIndex.of(inputs.message_posts(spark, folder))
    return heat.heat_map(
        answer_maps(index, inputs.map_requests(spark, folder)), per=["request_id"]
    )


MAP_REQUEST_HEAT_SQL = f"""
    WITH {sql.MESSAGES}, {sql.MAPS} {sql.heat_grid("maps", per="request_id,")}
"""


def view_heat_grids(spark: SparkSession, folder: str) -> DataFrame:
    """Build a heat grid of all valid posts for each saved map view."""
    points = filter_valid_posts(read_table(spark, folder, "posts")).select("lat", "lon")
    return views.view_heat_grids(points, read_table(spark, folder, "map_views"))


VIEW_HEAT_GRIDS_SQL = f"""
    WITH {sql.ARCHIVE}
    {sql.heat_grid("(SELECT lat, lon, 1 AS n FROM usable)", "map_views", per="view_id,")}
"""


def heat_pyramid(spark: SparkSession, folder: str) -> DataFrame:
    """Write the global heat grid at every zoom level and read it back."""
    path = new_folder(spark, "pyramid")
    maps.write_heat_pyramid(
        parse_point_lines(read_table(spark, folder, "point_lines")), path
    )
    return maps.read_heat_pyramid(spark, path).select("zoom", *heat.GRID_COLUMNS)


HEAT_PYRAMID_SQL = f"""
    SELECT zoom::INT AS zoom, floor(px / 57.5)::BIGINT AS gx, floor(py / 57.5)::BIGINT AS gy,
        count(*) AS points, avg(px) AS x, avg(py) AS y,
        points / 2 ** least(19 - zoom::INT, 12) AS weight,
        least(greatest(weight, 0.05), 1) AS intensity
    FROM (SELECT zoom, {sql.world_x("lon", "zoom")} AS px, {sql.world_y("lat", "zoom")} AS py
          FROM {_POINTS}, range(20) zooms (zoom))
    GROUP BY 1, 2, 3
"""


def heat_tiles(
    spark: SparkSession, folder: str, ramp: tiles.Ramp = tiles.Ramp()
) -> DataFrame:
    """Render the exported points as PNG heat map tiles at every zoom level."""
    points = parse_point_lines(read_table(spark, folder, "point_lines"))
    return tiles.heat_tiles(heat.heat_pyramid(points), ramp=ramp)


def word_heat_frames(
    spark: SparkSession, folder: str, term: str = "cheer"
) -> DataFrame:
    """Build a heat grid of ``term`` for each minute in which it occurs."""
    return heat.word_heat_frames(inputs.archive(spark, folder), term)


WORD_HEAT_FRAMES_SQL = f"""
    WITH {sql.ARCHIVE},
    uses AS (SELECT minute, {sql.CELL_CENTER_COLUMNS}, 1 AS n FROM tokens WHERE word = 'cheer'),
    frames AS ({sql.heat_grid("uses", per="minute,")})
    SELECT f.*, f.points - coalesce(before.points, 0) AS gain
    FROM frames f LEFT JOIN frames before
        ON (before.minute + INTERVAL 1 MINUTE, before.gx, before.gy) = (f.minute, f.gx, f.gy)
"""


def _prepare_point_files(spark: SparkSession, folder: str) -> str:
    output_dir = new_folder(spark, "points")
    lines = read_table(spark, folder, "point_lines").select("line")
    # Drop values with line breaks: they are invalid points and would be written as multiple lines.
    lines.filter(~col("line").rlike(r"[\r\n]")).write.text(output_dir)
    return output_dir
