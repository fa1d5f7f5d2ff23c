"""Heat map grids: aggregate points into a small number of weighted bins for rendering.

Points may have a ``weight`` (1 if missing or null) and an occurrence count ``n``.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from wordatlas.functions.clock import MINUTE, period_number
from wordatlas.functions.geohash import MAX_PRECISION
from wordatlas.functions.mercator import Screen, unit_x, unit_y, world_pixels
from wordatlas.operators.cells import with_key_center, with_point_key
from wordatlas.operators.tokens import split_words, with_minute
from wordatlas.operators.validation import filter_valid_posts
from wordatlas.plans.layout import with_column_evaluated_once

GRID_COLUMNS = ("gx", "gy", "points", "x", "y", "weight", "intensity")


@dataclass(frozen=True)
class View:
    """The visible map area. Defaults match the web page."""

    center_lat: float = 51.5
    center_lon: float = -0.1
    zoom: int = 10
    width: int = 1920
    height: int = 1080

    def screen(self) -> Screen:
        return Screen.of(*map(lit, astuple(self)))


@dataclass(frozen=True)
class HeatStyle:
    """Heat map rendering options. Defaults match the web page."""

    radius: float = 100.0
    blur: float = 15.0
    max_zoom: int = 19
    max_halvings: int = 12
    max_weight: float = 1.0
    min_opacity: float = 0.05

    def __post_init__(self):
        if self.radius <= 0 or self.blur < 0 or self.max_weight <= 0:
            raise ValueError(
                "radius and max_weight must be positive, and blur not negative"
            )

    @property
    def reach(self) -> float:
        """Visible radius of a rendered point in pixels, including blur."""
        return self.radius + self.blur

    @property
    def square(self) -> float:
        """Side length of a grid bin in pixels. Each bin is rendered as a single point."""
        return self.reach / 2

    def zoom_scale(self, zoom: Column | int) -> Column:
        """Return the weight multiplier, which halves with each zoom level below the maximum."""
        halvings = least(lit(self.max_zoom - zoom), lit(self.max_halvings))
        return F.pow(lit(0.5), greatest(halvings, lit(0)))


def heat_map(
    points: DataFrame,
    viewport: View = View(),
    style: HeatStyle = HeatStyle(),
    per: Sequence[str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate the points in a viewport into heat map bins, for batch or streaming input.

    Builds a separate grid for each group of the ``per`` columns. ``extra`` lists additional
    aggregate expressions.
    """
    pixels = clip_to_viewport(project_points(points, viewport), viewport, style.reach)
    grid = heat_grid(with_zoom_weight(pixels, viewport.zoom, style), style, per, extra)
    return heat_intensity(grid, style)


def project_points(points: DataFrame, viewport: View = View()) -> DataFrame:
    """Add ``x`` and ``y``, the unrounded pixel offsets from the viewport's top-left corner."""
    pixel_cols = viewport.screen().pixels(col("unit_x"), col("unit_y"))
    return with_map_position(points).withColumns(pixel_cols).drop("unit_x", "unit_y")


def with_map_position(points: DataFrame) -> DataFrame:
    """Add ``unit_x`` and ``unit_y``, the Mercator coordinates normalized to the unit square."""
    points_with_x = points.withColumn("unit_x", unit_x(col("lon")))
    return with_column_evaluated_once(points_with_x, "unit_y", unit_y(col("lat")))


def clip_to_viewport(
    pixels: DataFrame, viewport: View = View(), padding: float = 0
) -> DataFrame:
    """Keep points inside the viewport or within ``padding`` pixels of it, bounds inclusive."""
    return pixels.filter(viewport.screen().shows(col("x"), col("y"), padding))


def with_zoom_weight(
    pixels: DataFrame, zoom: Column | int, style: HeatStyle = HeatStyle()
) -> DataFrame:
    """Scale each point's ``weight`` for the given zoom level."""
    base_weight = (
        coalesce("weight", lit(1.0)) if "weight" in pixels.columns else lit(1.0)
    )
    return pixels.withColumn("weight", base_weight * style.zoom_scale(zoom))


def heat_grid(
    pixels: DataFrame,
    style: HeatStyle = HeatStyle(),
    per: Sequence[str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate weighted pixels into bins ``gx``, ``gy`` with their centroid and total weight."""
    point_count = col("n") if "n" in pixels.columns else lit(1)
    binned = pixels.withColumns(
        {
            "gx": floor(col("x") / style.square),
            "gy": floor(col("y") / style.square),
            "points": point_count,
            "weight": col("weight") * point_count,
        }
    )
    return _aggregate_bins(binned, per, extra)


def heat_intensity(grid: DataFrame, style: HeatStyle = HeatStyle()) -> DataFrame:
    """Round centroids to whole pixels (ties round up) and add the rendering ``intensity``."""
    return grid.withColumns(
        {
            "x": floor(col("x") + 0.5),
            "y": floor(col("y") + 0.5),
            "intensity": _intensity(style),
        }
    )


def heat_pyramid(points: DataFrame, style: HeatStyle = HeatStyle()) -> DataFrame:
    """Build the global grid at every ``zoom`` level, with unrounded centroids in world pixels.

    Points are binned once, at the finest level. Each bin covers exactly four bins of the next zoom
    level, so all other levels are rollups of the finest. Longitudes are not validated; a ``gx``
    that overflows a bigint at a given zoom is clamped to the bigint range.
    """
    world_size = world_pixels(style.max_zoom)
    pixels = points.withColumns(
        {"x": world_size * unit_x(col("lon")), "y": world_size * unit_y(col("lat"))}
    )
    # Distinguish grid columns outside the bigint range by storing their index as a double.
    gx_double = col("x") / style.square
    pixels = pixels.withColumn("far", when(F.abs(gx_double) >= 2.0**63, gx_double))
    finest_grid = heat_grid(
        with_zoom_weight(pixels, style.max_zoom, style), style, per=["far"]
    )
    levels = finest_grid.withColumn(
        "zoom", explode(sequence(lit(0), lit(style.max_zoom)))
    )
    zoom_delta = style.max_zoom - col("zoom")
    scale = F.pow(lit(0.5), zoom_delta)
    gx, gy = (
        call_function("shiftright", col(name), zoom_delta) for name in ("gx", "gy")
    )
    binned = levels.withColumns(
        {
            "gx": coalesce(floor(col("far") * scale), gx),
            "gy": gy,
            **{name: col(name) * scale for name in ("x", "y")},
        }
    )
    grids = with_zoom_weight(_aggregate_bins(binned, ["zoom"]), col("zoom"), style)
    return grids.withColumn("intensity", _intensity(style))


def word_heat_frames(
    posts: DataFrame, term: str, viewport: View = View(), style: HeatStyle = HeatStyle()
) -> DataFrame:
    """Build a grid for ``term`` per ``minute``, with each bin's ``gain`` over the previous minute.

    Tokens are snapped to the centres of their maximum-precision cells, consistent with map search.
    """
    snapped_posts = with_key_center(
        with_point_key(filter_valid_posts(posts)), MAX_PRECISION
    )
    visible_posts = clip_to_viewport(
        project_points(snapped_posts, viewport), viewport, style.reach
    )
    occurrences = (
        split_words(with_minute(visible_posts))
        .filter(col("word") == term)
        .select("minute", "x", "y")
    )
    grids = heat_grid(
        with_zoom_weight(occurrences, viewport.zoom, style), style, per=["minute"]
    )
    frames = heat_intensity(grids, style)
    bin_window = Window.partitionBy("gx", "gy").orderBy(period_number("minute", MINUTE))
    previous_count = F.sum("points").over(bin_window.rangeBetween(-1, -1))
    return frames.withColumn("gain", col("points") - coalesce(previous_count, lit(0)))


def _aggregate_bins(
    binned: DataFrame, per: Sequence[str], extra: Sequence[Column] = ()
) -> DataFrame:
    total_weight = F.sum("weight")
    return binned.groupBy(*per, "gx", "gy").agg(
        F.sum("points").alias("points"),
        try_divide(F.sum(col("x") * col("weight")), total_weight).alias("x"),
        try_divide(F.sum(col("y") * col("weight")), total_weight).alias("y"),
        total_weight.alias("weight"),
        *extra,
    )


def _intensity(style: HeatStyle) -> Column:
    normalized_weight = least(col("weight") / style.max_weight, lit(1.0))
    return greatest(normalized_weight, lit(style.min_opacity))
