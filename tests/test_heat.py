import math
import struct
import zlib

import numpy as np
import pytest

from tests.support import rows
from wordatlas.jobs.maps import (
    TILES,
    draw_heat_view,
    read_heat_pyramid,
    write_heat_pyramid,
)
from wordatlas.operators.heat import (
    HeatStyle,
    View,
    heat_grid,
    heat_intensity,
    heat_map,
    heat_pyramid,
)
from wordatlas.operators.maps import expand_points
from wordatlas.operators.tiles import Ramp, heat_tiles
from wordatlas.queries import heat
from wordatlas.sources.points import parse_point_lines


def decode(png: bytes, width: int = 256, height: int = 256) -> np.ndarray:
    """Validate the structure of a palette PNG and decode it to RGBA pixels."""
    assert png.startswith(b"\x89PNG\r\n\x1a\n")
    chunks, rest = {}, png[8:]
    while rest:
        size = int.from_bytes(rest[:4], "big")
        body = rest[4 : 8 + size]
        checksum = rest[8 + size : 12 + size]
        rest = rest[12 + size :]
        assert zlib.crc32(body) == int.from_bytes(checksum, "big")
        chunks[body[:4]] = body[4:]
    assert struct.unpack(">IIBB", chunks[b"IHDR"][:10]) == (width, height, 8, 3)
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, width + 1
    )
    assert not scanlines[:, 0].any()
    palette = np.column_stack(
        [np.reshape(list(chunks[b"PLTE"]), (-1, 3)), list(chunks[b"tRNS"])]
    )
    return palette[scanlines[:, 1:]]


def test_point_parsing_requires_exactly_two_finite_numbers(spark):
    lines = [
        "1,2",
        " +1.5 , 7.1E-4",
        "3",
        "4,5,6",
        "x,7",
        "8.5abc,9",
        "NaN,1",
        "1e999,0",
        "1,2\n",
    ]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    assert rows(parse_point_lines(df)) == [(1, 2), (1.5, 0.00071)]


def test_aggregated_and_expanded_points_produce_same_grid(spark):
    data = [(51.5, -0.1, 600), (51.501, -0.099, 3), (51.6, 0.2, 1), (40.0, 0.0, 5)]
    point_counts = spark.createDataFrame(data, "lat double, lon double, n bigint")
    grid = sorted(rows(heat_map(point_counts)))
    assert grid == sorted(rows(heat_map(expand_points(point_counts))))
    assert grid == [
        (16, 9, 603, 960, 540, 603 / 512, 1.0),
        (20, 7, 1, 1178, 423, 1 / 512, 0.05),
    ]


def test_heat_map_applies_custom_viewport_and_style(spark):
    points = spark.createDataFrame(
        [(0.0, 0.0, 3.0), (0.0, 0.0, None)], ["lat", "lon", "weight"]
    )
    style = HeatStyle(radius=25, blur=15, max_zoom=4, max_weight=8)
    assert rows(heat_map(points, View(0, 0, 3, 101, 50), style)) == [
        (2, 1, 2, 51, 25, 2.0, 0.25)
    ]


def test_centroids_are_weighted_and_rounded_half_up(spark):
    pixels = spark.createDataFrame(
        [(-1.0, -2.5, 3.0), (-7.0, -2.5, 1.0)], ["x", "y", "weight"]
    )
    assert rows(heat_intensity(heat_grid(pixels))) == [(-1, -1, 2, -2, -2, 4.0, 1.0)]


def test_pyramid_is_overwritten_and_read_by_zoom_partition(spark, tmp_path):
    for lat in (10.0, 0.0):
        points = spark.createDataFrame([(lat, 0.0)], ["lat", "lon"])
        write_heat_pyramid(points, str(tmp_path), with_tiles=True)
    assert read_heat_pyramid(spark, str(tmp_path), table=TILES).count() == 1 + 19 * 4
    level = read_heat_pyramid(spark, str(tmp_path), zoom=1)
    assert rows(level.select("zoom", "points", "x", "y")) == [(1, 1, 256, 256)]
    assert all("/zoom=1/" in file for file in level.inputFiles())


def test_adjacent_tiles_stitch_without_seams(spark):
    spots = [(1, 256.0, 256.0, 0.5)] * 2 + [(0, 0.0, 0.0, 1.0), (0, 1e300, 0.0, 1.0)]
    pyramid = spark.createDataFrame(
        spots, "zoom int, x double, y double, intensity double"
    )
    tiles = {row[:3]: decode(row.png) for row in rows(heat_tiles(pyramid))}
    assert sorted(tiles) == [(0, 0, 0), (1, 0, 0), (1, 0, 1), (1, 1, 0), (1, 1, 1)]
    assert list(tiles[0, 0, 0][0, 0]) == [255, 0, 0, 255]

    mosaic = np.vstack([np.hstack([tiles[1, x, y] for x in (0, 1)]) for y in (0, 1)])
    opacity = mosaic[..., 3] / 255
    np.testing.assert_allclose(opacity, np.rot90(opacity), atol=0.005)
    inside, on_edge, outside = opacity[256, [256, 355, 372]]
    assert (inside, on_edge, outside) == pytest.approx((0.75, 1 - 0.75**2, 0), abs=0.02)


def test_tiles_render_every_in_bounds_pyramid_cell(spark, data_dir):
    tables_dir = str(data_dir / "sf0.001")
    tiles = {row[:3]: row for row in rows(heat.heat_tiles(spark, tables_dir))}
    for grid_cell in rows(heat.heat_pyramid(spark, tables_dir)):
        tile_key = grid_cell.zoom, grid_cell.x // 256, grid_cell.y // 256
        if 0 <= tile_key[1] < 2**grid_cell.zoom:
            assert tiles[tile_key].peak_opacity >= grid_cell.intensity - 0.002


def test_extreme_longitudes_are_clamped_only_on_overflow(spark):
    points = spark.createDataFrame(
        [(0.0, lon) for lon in (1e16, 2e16, -1.7e308)], ["lat", "lon"]
    )
    result = rows(heat_pyramid(points).select("zoom", "gx", "points"))
    unclamped = [
        (0, math.floor(256 * (lon / 360 + 0.5) / 57.5), 1) for lon in (1e16, 2e16)
    ]
    expected = [(0, -(2**63), 1), *unclamped, (19, -(2**63), 1), (19, 2**63 - 1, 2)]
    assert sorted(row for row in result if row.zoom in (0, 19)) == expected


def test_heat_view_applies_alpha_blending_and_color_ramp(spark, tables):
    points = parse_point_lines(
        spark.read.parquet(f"{tables.folder}/point_lines.parquet")
    )
    y, x = np.indices((480, 640)) + 0.5
    transparency = np.ones(x.shape)
    covered = np.zeros(x.shape, bool)
    for spot in rows(heat_map(points, View(width=640, height=480))):
        mask = (abs(x - spot.x) <= 115) & (abs(y - spot.y) <= 115)
        z_scores = (100 - np.hypot(x[mask] - spot.x, y[mask] - spot.y)) / 7.5
        transparency[mask] *= [
            1 - spot.intensity * math.erfc(-z / 2**0.5) / 2 for z in z_scores.tolist()
        ]
        covered |= mask

    result = heat.draw_heat_view(spark, tables.folder).orderBy("py", "px").toPandas()
    alpha = result.alpha.to_numpy().reshape(480, 640)
    assert (
        abs(alpha - 255 * (1 - transparency)).max() <= 0.51
        and not alpha[~covered].any()
    )
    ramp = {"red": (0, 255, 255), "green": (0, 0, 255), "blue": (128, 255, 0)}
    for channel, stops in ramp.items():
        expected = np.interp((result.alpha + 0.5) / 256, (0.2, 0.6, 1), stops) * (
            result.alpha > 0
        )
        assert abs(result[channel] - expected).max() <= 0.51


def test_image_file_matches_returned_pixels(spark, tmp_path):
    (tmp_path / "points.csv").write_text("51.5,-0.1\n" * 300)
    args = (
        str(tmp_path / "points.csv"),
        str(tmp_path / "heat.png"),
        View(width=900, height=7),
    )
    pixels = (
        draw_heat_view(spark, *args).orderBy("py", "px").drop("px", "py").toPandas()
    )
    image = decode((tmp_path / "heat.png").read_bytes(), 900, 7)
    assert (image.reshape(-1, 4) == pixels.to_numpy()).all() and image[3, 450, 3] == 149
    with pytest.raises(FileExistsError):
        draw_heat_view(spark, *args)


def test_applies_custom_ramp_and_rejects_invalid_ramps(spark):
    spot = spark.sql("SELECT 0 AS zoom, 0D AS x, 0D AS y, 1D AS intensity")
    (tile,) = rows(heat_tiles(spot, ramp=Ramp.parse("0.5:010203")))
    assert list(decode(tile.png)[0, 0]) == [1, 2, 3, 255]
    for text in ("", "0.5:0102", "2:010203", "0.5:010203,0.4:010203"):
        with pytest.raises(ValueError):
            Ramp.parse(text)
