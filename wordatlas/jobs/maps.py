"""Jobs that write the datasets used to render maps."""

from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from wordatlas.functions.geohash import ALPHABET, MAX_PRECISION
from wordatlas.operators.cells import from_cell_key, with_point_key
from wordatlas.operators.heat import HeatStyle, View, heat_map, heat_pyramid
from wordatlas.operators.maps import expand_points, word_map
from wordatlas.operators.tiles import (
    TILE_SCHEMA,
    Ramp,
    heat_pixels,
    heat_tiles,
    encode_png,
)
from wordatlas.operators.validation import validate_points
from wordatlas.plans.workspace import materialize
from wordatlas.sources.files import Location
from wordatlas.sources.index import read_index
from wordatlas.sources.points import read_points_csv, write_points_csv
from wordatlas.sources.store import Store, Table

PYRAMID = "heat pyramid"
POSTS_BY_CELL = "table of posts by cell"
# A single image is assembled in memory. Use tiles for larger images.
MAX_VIEW_PIXELS = 4096 * 4096

GRIDS = Table(
    "grids",
    "gx bigint, gy bigint, points bigint, x double, y double, weight double, intensity double, "
    "zoom int",
    partition="zoom",
    order=("gx", "gy"),
)
TILES = Table("tiles", TILE_SCHEMA, partition="zoom", order=("tile_x", "tile_y"))
POSTS = Table("posts", order=("cell_key",))


def export_map_points(
    spark: SparkSession, index_path: str, minute: str, word: str, path: str
) -> None:
    """Run a map search on a stored index and write the points as CSV, one row per occurrence."""
    write_points_csv(
        expand_points(word_map(read_index(spark, index_path), word, minute)), path
    )


def heat_map_from_csv(
    spark: SparkSession, path: str, view: View = View(), style: HeatStyle = HeatStyle()
) -> DataFrame:
    """Build a heat map grid from the point CSV files at ``path``."""
    return heat_map(read_points_csv(spark, path), view, style)


def draw_heat_view(
    spark: SparkSession,
    path: str,
    image_path: str,
    view: View = View(),
    style: HeatStyle = HeatStyle(),
    ramp: Ramp = Ramp(),
) -> DataFrame:
    """Render the point files at ``path`` to a new PNG at ``image_path`` and return its pixels."""
    if min(view.width, view.height) < 1 or view.width * view.height > MAX_VIEW_PIXELS:
        raise ValueError(f"a picture must have from 1 to {MAX_VIEW_PIXELS} pixels")
    target = Location(spark, image_path)
    if target.exists():
        raise FileExistsError(f"{image_path} exists already")
    grid = heat_map_from_csv(spark, path, view, style)
    pixels = materialize(heat_pixels(grid, view, style, ramp))
    visible = pixels.filter(col("alpha") > 0).select("py", "px", "alpha").toArrow()
    opacity = np.zeros((view.height, view.width), np.uint8)
    opacity[visible["py"].to_numpy(), visible["px"].to_numpy()] = visible[
        "alpha"
    ].to_numpy()
    if not target.publish(encode_png(opacity, ramp.palette())):
        raise OSError(f"could not write {image_path}")
    return pixels


def write_heat_pyramid(
    points: DataFrame,
    path: str,
    style: HeatStyle = HeatStyle(),
    with_tiles: bool = False,
    ramp: Ramp = Ramp(),
) -> None:
    """Write the global grid and optional tiles for every zoom level, overwriting existing ones."""
    store = Store.at(points.sparkSession, path).expecting(kind=PYRAMID)
    added = store.stage({GRIDS: GRIDS.clustered(heat_pyramid(points, style))})
    if with_tiles:
        added += store.stage({TILES: heat_tiles(store.scan(GRIDS, added), style, ramp)})
    store.commit(
        added, replaced=store.folders, settings={"kind": PYRAMID, **asdict(style)}
    )


def read_heat_pyramid(
    spark: SparkSession, path: str, zoom: int | None = None, table: Table = GRIDS
) -> DataFrame:
    """Read a pyramid's ``GRIDS`` or ``TILES``, optionally pruned to one ``zoom`` partition."""
    store = Store.open(spark, path, PYRAMID)
    return store.scan(
        table, store.folders_of(table, None if zoom is None else [str(zoom)])
    )


def store_posts_by_cell(posts: DataFrame, path: str) -> None:
    """Write all posts with valid coordinates in Z-order, overwriting any existing table.

    Files are range-partitioned by ``cell_key``. The key is salted with a hash of the input
    partition and post ID, so a hot cell is spread across files even if its rows are identical.
    """
    keyed = with_point_key(validate_points(posts))
    salt = xxhash64(spark_partition_id(), "post_id")
    partitioned = keyed.withColumn("_origin", salt).repartitionByRange(
        "cell_key", "_origin"
    )
    output_df = from_cell_key(partitioned, MAX_PRECISION).select(
        *posts.columns, "geohash", "cell_key"
    )
    store = Store.at(posts.sparkSession, path).expecting(kind=POSTS_BY_CELL)
    store.replace({POSTS: output_df}, kind=POSTS_BY_CELL)


def read_posts_by_cell(spark: SparkSession, path: str, area: str = "") -> DataFrame:
    """Read the stored posts within the geohash ``area``, skipping files for other areas."""
    if len(area) > MAX_PRECISION or not set(area) <= set(ALPHABET):
        raise ValueError(f"{area!r} is not a geohash")
    posts = Store.open(spark, path, POSTS_BY_CELL).scan(POSTS)
    return posts.filter(col("geohash").startswith(area)) if area else posts
