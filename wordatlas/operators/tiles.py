"""Render heatmap grids as PNG tiles for web maps, or as the pixels of a single viewport.

Each heatmap point is a blurred disc with its intensity as opacity. Discs are alpha-composited, and
the resulting opacity determines the colour. A point is assigned to every tile its disc overlaps, to
avoid seams. A tile has at most one heatmap point per grid square, regardless of input density.
"""

import math
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    lit,
    sequence,
    sort_array,
)

from wordatlas.functions.mercator import TILE_PIXELS, world_pixels
from wordatlas.operators.heat import HeatStyle, View
from wordatlas.plans.layout import register_module_by_value, repartition_for_parallelism

register_module_by_value(__name__)

TILE_KEY = ("zoom", "tile_x", "tile_y")
TILE_SCHEMA = (
    "zoom int, tile_x bigint, tile_y bigint, spots int, peak_opacity double, png binary"
)
PIXEL_SCHEMA = "px int, py int, red int, green int, blue int, alpha int"


@dataclass(frozen=True)
class Ramp:
    """A colour ramp over opacities 0 to 1, linear between ascending stops and clamped outside."""

    # The web page's colours: blue, cyan, lime, yellow and red.
    stops: tuple[tuple[float, tuple[int, int, int]], ...] = (
        (0.4, (0, 0, 255)),
        (0.6, (0, 255, 255)),
        (0.7, (0, 255, 0)),
        (0.8, (255, 255, 0)),
        (1.0, (255, 0, 0)),
    )

    def __post_init__(self):
        offsets = [offset for offset, _ in self.stops]
        offsets_valid = (
            offsets
            and offsets == sorted(set(offsets))
            and 0 <= offsets[0] <= offsets[-1] <= 1
        )
        if not offsets_valid or any(
            len(bytes(colour)) != 3 for _, colour in self.stops
        ):
            raise ValueError(
                "a ramp needs rising stops from 0 to 1, each with red, green and blue"
            )

    @classmethod
    def parse(cls, text: str) -> "Ramp":
        """Parse colour stops such as ``0.2:000080,1:ffff00``."""
        stops = (stop.split(":") for stop in text.split(","))
        return cls(
            tuple(
                (float(offset), tuple(bytes.fromhex(colour)))
                for offset, colour in stops
            )
        )

    def palette(self, centred: bool = True) -> np.ndarray:
        """Return the RGB colour for each opacity from 0 to 255. Fully transparent maps to black.

        The ramp is sampled at the centres of 256 equal bins, or from 0 to 1 inclusive if
        ``centred`` is false.
        """
        offsets, colours = zip(*self.stops)
        levels = (np.arange(256) + 0.5) / 256 if centred else np.linspace(0, 1, 256)
        table = np.column_stack(
            [np.interp(levels, offsets, channel) for channel in zip(*colours)]
        )
        table[0] = 0
        return np.rint(table).astype(np.uint8)


def heat_tiles(
    pyramid: DataFrame, style: HeatStyle = HeatStyle(), ramp: Ramp = Ramp()
) -> DataFrame:
    """Render a 256-pixel ``png`` for every map tile overlapped by a point in the pyramid.

    A single point has a limited number of positions within a tile, so large maps contain duplicate
    sparse tiles. Identical tiles are co-located so they are rendered once and compress well.
    """
    disc = _blurred_disc(style)
    palette = ramp.palette(centred=False)
    world_size = world_pixels(col("zoom"))
    tiles = _group_points_by_tile(pyramid, style, world_size, world_size, "zoom")
    tiles = repartition_for_parallelism(
        tiles.withColumn("look", F.hash("spots")), "look"
    ).sortWithinPartitions("look")

    def render_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        renderer = _DiscRenderer(disc)
        for batch in batches:
            rendered = []
            for points, duplicates in groupby(batch["spots"].to_pylist()):
                opacity = renderer.paint(points)
                rendered += [(int(opacity.max()), encode_png(opacity, palette))] * len(
                    list(duplicates)
                )
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in TILE_KEY},
                    "spots": batch["spots"].value_lengths(),
                    "peak_opacity": pa.array(
                        [peak / 255 for peak, _ in rendered], pa.float64()
                    ),
                    "png": pa.array([png for _, png in rendered], pa.binary()),
                }
            )

    return tiles.mapInArrow(render_tiles, TILE_SCHEMA).filter(col("peak_opacity") > 0)


def heat_pixels(
    grid: DataFrame,
    view: View = View(),
    style: HeatStyle = HeatStyle(),
    ramp: Ramp = Ramp(),
) -> DataFrame:
    """Render a viewport's heatmap grid as one RGBA row per pixel (``px``, ``py``)."""
    disc = _soft_edged_disc(style)
    palette = ramp.palette()
    width, height = view.width, view.height
    num_cols = math.ceil(width / TILE_PIXELS)
    num_rows = math.ceil(height / TILE_PIXELS)
    all_tiles = grid.sparkSession.range(num_cols * num_rows).select(
        (col("id") % num_cols).alias("tile_x"),
        floor(col("id") / num_cols).alias("tile_y"),
    )
    points_by_tile = _group_points_by_tile(grid, style, lit(width), lit(height))

    def render_pixels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        renderer = _DiscRenderer(disc)
        for tile in (tile for batch in batches for tile in batch.to_pylist()):
            left = tile["tile_x"] * TILE_PIXELS
            top = tile["tile_y"] * TILE_PIXELS
            alpha = renderer.paint(tile["spots"] or [])[: height - top, : width - left]
            y, x = np.indices(alpha.shape)
            columns = (
                left + x,
                top + y,
                *(channel[alpha] for channel in palette.T),
                alpha,
            )
            names = ["px", "py", "red", "green", "blue", "alpha"]
            yield pa.record_batch(
                [column.ravel().astype(np.int32) for column in columns], names
            )

    tiles = all_tiles.join(points_by_tile, ["tile_x", "tile_y"], "left")
    return repartition_for_parallelism(tiles).mapInArrow(render_pixels, PIXEL_SCHEMA)


def _group_points_by_tile(
    points: DataFrame, style: HeatStyle, width: Column, height: Column, *group_cols: str
) -> DataFrame:
    """Collect the discs overlapping each tile into ``spots``, as tile-relative top-left corners."""
    outer_radius = math.ceil(style.reach)
    for axis, size in (("x", width), ("y", height)):
        pixel, tile = floor(col(axis) + 0.5), col(f"tile_{axis}")
        first, last = (
            floor(edge / TILE_PIXELS)
            for edge in (pixel - outer_radius, pixel + outer_radius - 1)
        )
        points = (
            points.filter(col(axis).between(-outer_radius, size + outer_radius))
            .withColumn(f"tile_{axis}", explode(sequence(first, last)))
            .filter((tile >= 0) & (tile * TILE_PIXELS < size))
            .withColumn(axis, (pixel - outer_radius - tile * TILE_PIXELS).cast("int"))
        )
    corners = sort_array(collect_list(F.struct("x", "y", "intensity")))
    keys = (*group_cols, "tile_x", "tile_y")
    return (
        repartition_for_parallelism(points, *keys)
        .groupBy(*keys)
        .agg(corners.alias("spots"))
    )


class _DiscRenderer:
    """Renders discs on a tile. There are few distinct intensities, so each one's disc is cached."""

    def __init__(self, disc: np.ndarray):
        self._side = len(disc)
        self._clearness = lru_cache(256)(lambda intensity: 1 - intensity * disc)
        self._opacity = lru_cache(256)(
            lambda intensity: _transparency_to_alpha(self._clearness(intensity))
        )

    def paint(self, points: list[dict]) -> np.ndarray:
        """Return a tile's per-pixel opacity (0 to 255), given the top-left corner of each disc."""
        shape = TILE_PIXELS, TILE_PIXELS
        if len(points) == 1:
            opacity = np.zeros(shape, np.uint8)
            tile_slices, disc_slices = self._overlap(points[0])
            opacity[tile_slices] = self._opacity(points[0]["intensity"])[disc_slices]
            return opacity
        transparency = np.ones(shape, np.float32)
        for point in points:
            tile_slices, disc_slices = self._overlap(point)
            transparency[tile_slices] *= self._clearness(point["intensity"])[
                disc_slices
            ]
        return _transparency_to_alpha(transparency)

    def _overlap(self, point: dict) -> tuple[tuple[slice, ...], tuple[slice, ...]]:
        corner = point["y"], point["x"]
        tile_slices = tuple(
            slice(max(start, 0), start + self._side) for start in corner
        )
        return tile_slices, tuple(
            slice(max(-start, 0), TILE_PIXELS - start) for start in corner
        )


def _transparency_to_alpha(transparency: np.ndarray) -> np.ndarray:
    return (255.5 - 255 * transparency).astype(np.uint8)


def _blurred_disc(style: HeatStyle) -> np.ndarray:
    """Return a disc's coverage mask after a Gaussian blur with standard deviation ``blur / 2``."""
    outer_radius = math.ceil(style.reach)
    offsets = np.arange(-outer_radius, outer_radius) + 0.5
    disc = (np.hypot(offsets[:, None], offsets) <= style.radius).astype(np.float32)
    if not style.blur:
        return disc
    kernel = np.exp(-2 * ((offsets[:, None] - offsets) / style.blur) ** 2)
    kernel /= kernel[outer_radius].sum()
    return (kernel @ disc @ kernel).astype(np.float32)


def _soft_edged_disc(style: HeatStyle) -> np.ndarray:
    """Return a mask like :func:`_blurred_disc`, but with an exact normal CDF edge falloff."""
    if not style.blur:
        return _blurred_disc(style)
    offsets = np.arange(-math.ceil(style.reach), math.ceil(style.reach)) + 0.5
    z_scores = (style.radius - np.hypot(offsets[:, None], offsets)) / (style.blur / 2)
    return np.vectorize(NormalDist().cdf)(z_scores).astype(np.float32)


def encode_png(opacity: np.ndarray, palette: np.ndarray) -> bytes:
    """Encode an indexed-colour PNG in which each pixel's palette index is also its opacity."""
    (height, width), peak = opacity.shape, int(opacity.max())
    scanlines = np.zeros((height, width + 1), np.uint8)
    scanlines[:, 1:] = opacity
    chunks = (
        b"IHDR" + struct.pack(">IIBBBBB", width, height, 8, 3, 0, 0, 0),
        b"PLTE" + palette[: peak + 1].tobytes(),
        b"tRNS" + bytes(range(peak + 1)),
        b"IDAT" + zlib.compress(scanlines, 1),
        b"IEND",
    )
    framed_chunks = (
        struct.pack(f">I{len(c)}sI", len(c) - 4, c, zlib.crc32(c)) for c in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed_chunks)
