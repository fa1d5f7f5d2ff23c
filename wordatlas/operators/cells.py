"""Geohash cell assignment and conversions between geohashes, cell keys and coordinates."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    floor,
    length,
    lit,
    right,
    shiftleft,
    shiftright,
    when,
)

from wordatlas.functions import geohash as gh
from wordatlas.functions.geohash import MAX_PRECISION
from wordatlas.functions.sphere import in_range
from wordatlas.plans.layout import with_column_evaluated_once

# (shift, mask) steps that interleave the two halves of a 64-bit integer (Morton encoding). Each
# swaps the masked bits with those `shift` positions higher. Reversing the steps deinterleaves them.
_BIT_INTERLEAVE_STEPS = (
    (16, 0x00000000FFFF0000),
    (8, 0x0000FF000000FF00),
    (4, 0x00F000F000F000F0),
    (2, 0x0C0C0C0C0C0C0C0C),
    (1, 0x2222222222222222),
)


def with_geohash(points: DataFrame, precision: int = MAX_PRECISION) -> DataFrame:
    """Add ``geohash`` and ``cell_key`` from ``lat`` and ``lon``; null for invalid coordinates."""
    return from_cell_key(with_point_key(points, precision), precision)


def with_point_key(points: DataFrame, precision: int = MAX_PRECISION) -> DataFrame:
    """Add only ``cell_key`` from ``lat`` and ``lon``; null for invalid coordinates."""
    gh.validate_precision(precision)
    lat, lon = col("lat"), col("lon")
    is_valid = in_range(lat, lon)
    grid_row = gh.grid_row(lat, precision)
    grid_col = gh.grid_column(lon, precision)
    return with_grid_key(
        points, when(is_valid, grid_row), when(is_valid, grid_col), precision
    )


def with_grid_key(
    df: DataFrame, grid_row: Column, grid_col: Column, precision: int
) -> DataFrame:
    """Add the ``cell_key`` of a grid position by interleaving its bits, longitude first."""
    high_bits, low_bits = (
        (grid_row, grid_col) if precision % 2 else (grid_col, grid_row)
    )
    return _with_permuted_bits(
        df, "cell_key", shiftleft(high_bits, 32) + low_bits, _BIT_INTERLEAVE_STEPS
    )


def with_cell_key(cells: DataFrame) -> DataFrame:
    """Add the precision ``chars`` and the ``cell_key`` of each valid ``geohash``."""
    return cells.withColumns(
        {"chars": length("geohash"), "cell_key": gh.geohash_to_key("geohash")}
    )


def from_cell_key(
    df: DataFrame, precision: Column | int, output_col: str = "geohash"
) -> DataFrame:
    """Add the geohash of ``cell_key``. The precision may vary per row."""
    if isinstance(precision, int):
        return df.withColumn(
            output_col, gh.key_to_geohash("cell_key", gh.validate_precision(precision))
        )
    return df.withColumn(
        output_col, right(gh.key_to_geohash("cell_key", MAX_PRECISION), precision)
    )


def with_key_range(cells: DataFrame) -> DataFrame:
    """Add ``first_key`` and ``last_key`` for each ``cell_key`` of precision ``chars``.

    These are the inclusive bounds of the maximum-precision keys within the cell.
    """
    pad_chars = MAX_PRECISION - col("chars")
    key = col("cell_key")
    return cells.withColumns(
        {
            "first_key": gh.pad_key(key, pad_chars),
            "last_key": gh.pad_key(key + 1, pad_chars) - 1,
        }
    )


def with_cell_bounds(cells: DataFrame) -> DataFrame:
    """Add ``south``, ``north``, ``west``, ``east`` and the centre of each valid ``geohash``."""
    return _with_bounds(cells, gh.geohash_to_key("geohash"), length("geohash"))


def with_cell_center(cells: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lon``, the exact centre of each valid ``geohash``."""
    return with_cell_bounds(cells).drop("south", "north", "west", "east")


def with_key_center(cells: DataFrame, precision: int) -> DataFrame:
    """Add ``lat`` and ``lon``, the exact centre of each ``cell_key``."""
    cells_with_bounds = _with_bounds(cells, col("cell_key"), lit(precision))
    return cells_with_bounds.drop("south", "north", "west", "east")


def _with_bounds(df: DataFrame, key: Column, precision: Column) -> DataFrame:
    padded_key = gh.pad_key(key, MAX_PRECISION - precision)
    df = _with_permuted_bits(df, "_axes", padded_key, reversed(_BIT_INTERLEAVE_STEPS))
    num_bits = precision * gh.CHAR_BITS
    south = col("_axes").bitwiseAND(2**32 - 1) * (180 / 2**gh.AXIS_BITS) - 90
    west = shiftright("_axes", 32) * (360 / 2**gh.AXIS_BITS) - 180
    height = 180 / F.pow(lit(2.0), floor(num_bits / 2))
    width = 360 / F.pow(lit(2.0), ceil(num_bits / 2))
    return df.withColumns(
        {
            "lat": south + height / 2,
            "lon": west + width / 2,
            "south": south,
            "north": south + height,
            "west": west,
            "east": west + width,
        }
    ).drop("_axes")


def _with_permuted_bits(
    df: DataFrame, output_col: str, bits: Column, steps: Iterable[tuple[int, int]]
) -> DataFrame:
    """Add ``output_col`` by applying the bit-swap ``steps`` to ``bits``.

    Each step references its input three times, so it gets its own projection. Code generation
    still fuses the steps into a few machine instructions per row.
    """
    for shift, mask in steps:
        df = df.withColumn("_bits", bits)
        unchanged = f"_bits & {~(mask | mask << shift)}L"
        shifted_left = f"shiftleft(_bits & {mask}L, {shift})"
        shifted_right = f"shiftright(_bits, {shift}) & {mask}L"
        bits = expr(f"({unchanged}) | {shifted_left} | ({shifted_right})")
    return with_column_evaluated_once(df, output_col, bits).drop("_bits")
