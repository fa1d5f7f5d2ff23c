"""Constant array expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import lit, split


def long_array(values: Iterable[int]) -> Column:
    """Build a constant, non-empty bigint array, sending all values to the JVM in a single call."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")
