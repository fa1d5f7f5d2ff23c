"""Streaming views of post locations: distinct geohash cells and the heat map grid."""

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordatlas.functions.geohash import MAX_PRECISION
from wordatlas.operators.cells import from_cell_key, with_key_center, with_point_key
from wordatlas.operators.heat import HeatStyle, View, heat_map
from wordatlas.operators.validation import filter_valid_posts
from wordatlas.sources.store import Store, Table
from wordatlas.streaming.runner import (
    BATCH_INTERVAL,
    deduplicate_stream,
    write_to_store,
)

SEEN_CELLS = "table of seen cells"
LIVE_GRID = "live heat grid"

NEW_CELLS = Table("cells", "geohash string, lat double, lon double", order=("geohash",))
SQUARES = Table(
    "squares",
    "gx bigint, gy bigint, points bigint, x bigint, y bigint, weight double, intensity double, "
    "last_ts timestamp, batch bigint",
    order=("gx", "gy"),
    upsert_key=("gx", "gy"),
)


def stream_cells(posts: DataFrame, precision: int = MAX_PRECISION) -> DataFrame:
    """Emit each distinct cell and its center once, in the micro-batch where it first appears."""
    keys = with_point_key(filter_valid_posts(posts), precision).select("cell_key")
    distinct_keys = deduplicate_stream(keys, "cell_key")
    cells = with_key_center(from_cell_key(distinct_keys, precision), precision)
    return cells.select("geohash", "lat", "lon")


def start_cells(
    posts: DataFrame,
    path: str,
    precision: int = MAX_PRECISION,
    every: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Append each micro-batch's new cells to the table at ``path``."""
    cells = stream_cells(posts, precision)
    store = Store.ensure(posts.sparkSession, path, kind=SEEN_CELLS, precision=precision)
    return write_to_store(cells, store, NEW_CELLS, every)


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    return Store.open(spark, path, SEEN_CELLS).read(NEW_CELLS)


def start_heat_grid(
    posts: DataFrame,
    path: str,
    view: View = View(),
    style: HeatStyle = HeatStyle(),
    every: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Upsert each micro-batch's updated grid squares. State holds one row per viewport square."""
    settings = {
        "kind": LIVE_GRID,
        **dataclasses.asdict(view),
        **dataclasses.asdict(style),
    }
    points = filter_valid_posts(posts).select("lat", "lon", "ts")
    grid = heat_map(points, view, style, extra=[F.max("ts").alias("last_ts")])
    store = Store.ensure(posts.sparkSession, path, **settings)
    return write_to_store(grid, store, SQUARES, every, "update")


def read_heat_grid(spark: SparkSession, path: str) -> DataFrame:
    return Store.open(spark, path, LIVE_GRID).read(SQUARES).drop("batch")
