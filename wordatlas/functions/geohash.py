"""Integer encoding of geohashes.

A cell has three representations. The *geohash* is the user-facing string. The *key* is its base-32
integer value, which preserves sort order and is cheaper to group by; a right shift gives a parent
cell. The *row* and *column* are grid indices at a given precision, where neighbours differ by one.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    conv,
    expr,
    floor,
    least,
    lit,
    translate,
)

# The standard geohash alphabet, and the digits that Spark's `conv` uses for the same values.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
_CONV_DIGITS = "0123456789abcdefghijklmnopqrstuv"

MAX_PRECISION = 12
CHAR_BITS = 5
AXIS_BITS = MAX_PRECISION * CHAR_BITS // 2


def validate_precision(precision: int) -> int:
    if not isinstance(precision, int) or not 1 <= precision <= MAX_PRECISION:
        raise ValueError(
            f"precision must be from 1 to {MAX_PRECISION}, not {precision!r}"
        )
    return precision


def row_bits(precision: int) -> int:
    return precision * CHAR_BITS // 2


def column_bits(precision: int) -> int:
    """Return the number of longitude bits.

    Longitude is interleaved first, so it gets the extra bit at odd precisions.
    """
    return precision * CHAR_BITS - row_bits(precision)


def grid_row(lat: Column, precision: int) -> Column:
    """Return the grid row for an in-range latitude, counted from the south pole."""
    return _quantize_degrees(lat, 90.0, row_bits(precision))


def grid_column(lon: Column, precision: int) -> Column:
    """Return the grid column for an in-range longitude, counted east from the antimeridian."""
    return _quantize_degrees(lon, 180.0, column_bits(precision))


def geohash_to_key(geohash: Column | str) -> Column:
    """Convert a valid geohash to its integer key."""
    return conv(translate(geohash, ALPHABET, _CONV_DIGITS), 32, 10).cast("long")


def key_to_geohash(key: str, precision: int) -> Column:
    """Convert the integer key in the named column to a geohash, preserving leading zeros."""
    shifts = range((precision - 1) * CHAR_BITS, -1, -CHAR_BITS)
    chars = (
        f"get(split('{ALPHABET}', ''), int((`{key}` >> {shift}) & 31))"
        for shift in shifts
    )
    return expr(f"concat({', '.join(chars)})")


def truncate_key(key: Column, num_chars: Column | int) -> Column:
    """Return the key of the parent cell whose geohash is ``num_chars`` characters shorter."""
    return call_function("shiftright", key, lit(num_chars * CHAR_BITS))


def pad_key(key: Column, num_chars: Column | int) -> Column:
    """Return the key of the first child cell whose geohash is ``num_chars`` characters longer."""
    return call_function("shiftleft", key, lit(num_chars * CHAR_BITS))


def _quantize_degrees(degrees: Column, max_degrees: float, bits: int) -> Column:
    cell_size = 2 * max_degrees / 2**bits
    approx_index = least(floor((degrees + max_degrees) / cell_size), lit(2**bits - 1))
    # Floating-point addition can round a value just below a cell boundary up to that boundary.
    # The boundaries themselves are exact, so compare against them to correct the index.
    return approx_index - (degrees < approx_index * cell_size - max_degrees).cast(
        "long"
    )
