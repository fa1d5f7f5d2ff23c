"""Web Mercator (spherical Mercator) projection."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, log, signum, struct, tan, when

TILE_PIXELS = 256
MAX_LATITUDE = 85.0511


def world_pixels(zoom: Column | int) -> Column:
    """Return the map size in pixels at a zoom level. It is a power of two, so scaling is exact."""
    return TILE_PIXELS * F.pow(lit(2.0), lit(zoom))


def unit_x(lon: Column) -> Column:
    """Project longitude to normalized x (0 at the left edge, 1 at the right), without wrapping."""
    return lon / 360 + 0.5


def unit_y(lat: Column) -> Column:
    """Project latitude to normalized y (0 at the top, 1 at the bottom), clamping near the poles."""
    clamped = when(F.abs(lat) > MAX_LATITUDE, signum(lat) * MAX_LATITUDE).otherwise(lat)
    return 0.5 - log(tan(math.pi / 4 + clamped * math.pi / 360)) / (2 * math.pi)


class Screen(NamedTuple):
    """Viewport parameters needed to project points to screen coordinates."""

    side: Column
    center_x: Column
    center_y: Column
    width: Column
    height: Column

    @classmethod
    def of(
        cls, lat: Column, lon: Column, zoom: Column, width: Column, height: Column
    ) -> "Screen":
        return cls(world_pixels(zoom), unit_x(lon), unit_y(lat), width, height)

    @classmethod
    def unpack(cls, packed: Column) -> "Screen":
        return cls(*(packed[name] for name in cls._fields))

    def pack(self) -> Column:
        """Pack the fields into a struct so they are computed once per viewport row."""
        return struct(*(value.alias(name) for name, value in zip(self._fields, self)))

    def pixels(self, x: Column, y: Column) -> dict[str, Column]:
        """Convert :func:`unit_x` and :func:`unit_y` to unrounded pixels from the top left."""
        return {
            "x": self.side * (x - self.center_x) + self.width / 2,
            "y": self.side * (y - self.center_y) + self.height / 2,
        }

    def shows(self, x: Column, y: Column, padding: float = 0) -> Column:
        """Check whether a pixel is within the screen bounds plus ``padding``, inclusive."""
        x_in_bounds = x.between(-padding, self.width + padding)
        return x_in_bounds & y.between(-padding, self.height + padding)
