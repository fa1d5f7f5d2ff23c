"""Operators on saved map views, which have a centre, zoom and screen size per ``view_id``.

Coarse grid tiles serve as the join key, so each point is compared only with nearby views.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
)

from wordatlas.functions.mercator import Screen
from wordatlas.operators.counts import count_by, sum_by
from wordatlas.operators.heat import (
    HeatStyle,
    heat_grid,
    heat_intensity,
    with_map_position,
    with_zoom_weight,
)
from wordatlas.operators.tokens import split_words
from wordatlas.operators.validation import filter_valid_posts
from wordatlas.plans.joins import lookup_join
from wordatlas.plans.layout import with_column_evaluated_once
from wordatlas.plans.ranking import top_per_group

_TILES_PER_SIDE = 64
_TILE_KEY = ("tile_x", "tile_y")


def view_heat_grids(
    points: DataFrame, views: DataFrame, style: HeatStyle = HeatStyle()
) -> DataFrame:
    """Aggregate the points into a heat grid for each view."""
    screen = Screen.unpack(col("screen"))
    pixels = (
        lookup_join(_with_tile(points), _view_tiles(views, style.reach), _TILE_KEY)
        .withColumns(_project_to_pixels(screen))
        .filter(screen.shows(col("x"), col("y"), style.reach))
    )
    grids = heat_grid(
        with_zoom_weight(pixels, col("zoom"), style), style, per=["view_id"]
    )
    return heat_intensity(grids, style)


def view_top_words(posts: DataFrame, views: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` most frequent words in each view.

    Views overlap, so tokens are counted once per set of views and only the counts are exploded.
    """
    tokens = split_words(with_containing_views(filter_valid_posts(posts), views))
    counts = count_by(tokens, "view_ids", "word").withColumn(
        "view_id", explode("view_ids")
    )
    top = top_per_group(
        sum_by(counts, "view_id", "word"), ["view_id"], [desc("n"), "word"], k
    )
    return top.select("view_id", "rank", "word", "n")


def with_containing_views(points: DataFrame, views: DataFrame) -> DataFrame:
    """Add the sorted ``view_ids`` containing each point, dropping points outside all views."""

    def contains_point(view: Column) -> Column:
        screen = Screen.unpack(view["screen"])
        return screen.shows(**_project_to_pixels(screen))

    sorted_views = sort_array(collect_list(struct("view_id", "screen"))).alias("views")
    views_by_tile = _view_tiles(views, 0).groupBy(*_TILE_KEY).agg(sorted_views)
    candidates = lookup_join(_with_tile(points), views_by_tile, _TILE_KEY)
    with_view_ids = with_column_evaluated_once(
        candidates, "view_ids", F.filter("views", contains_point)["view_id"]
    )
    return with_view_ids.filter(array_size("view_ids") > 0).select(
        *points.columns, "view_ids"
    )


def _project_to_pixels(screen: Screen) -> dict[str, Column]:
    return screen.pixels(col("unit_x"), col("unit_y"))


def _with_tile(points: DataFrame) -> DataFrame:
    tile_cols = {
        "tile_x": _tile_index(col("unit_x")),
        "tile_y": _tile_index(col("unit_y")),
    }
    return with_map_position(points).withColumns(tile_cols)


def _view_tiles(views: DataFrame, padding: float) -> DataFrame:
    """Explode each view into one row per tile it overlaps."""
    screen = Screen.of(
        *map(col, ("center_lat", "center_lon", "zoom", "width", "height"))
    )

    def explode_tile_range(center: Column, size_px: Column) -> Column:
        half_span = (size_px / 2 + padding + 1) / screen.side
        return explode(
            sequence(_tile_index(center - half_span), _tile_index(center + half_span))
        )

    return (
        views.withColumn("tile_x", explode_tile_range(screen.center_x, screen.width))
        .withColumn("tile_y", explode_tile_range(screen.center_y, screen.height))
        .select("view_id", "zoom", screen.pack().alias("screen"), *_TILE_KEY)
    )


def _tile_index(unit_coord: Column) -> Column:
    return greatest(
        least(floor(unit_coord * _TILES_PER_SIDE), lit(_TILES_PER_SIDE)), lit(0)
    )
