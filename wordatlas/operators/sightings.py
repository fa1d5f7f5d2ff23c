"""Detect which minute ranges gain a distinct cell, without enumerating the cells of any range.

An occurrence is a minute in which a term was used in a cell. It is stored once, regardless of how
many ranges contain it, as one bit in the ``minutes`` bitmap of its ``hour``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    length,
    lit,
    pmod,
    sequence,
    when,
)

from wordatlas.functions.clock import (
    HOUR,
    MINUTE,
    period_number,
    period_start,
    utc_hour,
)

TERM_CELL_KEY = ("term", "cell_key")

_BITMAP_WIDTH = HOUR // MINUTE
_HOURLY_WINDOW_SQL = "IGNORE NULLS OVER (PARTITION BY term, cell_key ORDER BY hour)"


def build_occurrence_bitmaps(tokens: DataFrame) -> DataFrame:
    """Build hourly bitmaps from ``term``, ``cell_key`` and ``minute``. Duplicates are allowed."""
    offset = pmod(period_number("minute", MINUTE), lit(_BITMAP_WIDTH)).cast("int")
    bitmaps = tokens.withColumns(
        {"hour": utc_hour("minute"), "minutes": _bit_mask(offset)}
    )
    return merge_occurrence_bitmaps(bitmaps)


def merge_occurrence_bitmaps(bitmaps: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge bitmaps with bitwise OR into one row per term, cell, hour and any ``extra_keys``."""
    return bitmaps.groupBy(*TERM_CELL_KEY, "hour", *extra_keys).agg(
        bit_or("minutes").alias("minutes")
    )


def find_new_occurrences(incoming: DataFrame, known: DataFrame) -> DataFrame:
    """Return the ``term`` and ``minute`` of each occurrence in ``incoming`` but not in ``known``.

    Each row includes two minute numbers for the same term and cell: ``previous`` is the latest
    earlier occurrence in either input, and ``next_known`` is the next occurrence in ``known``.
    Each is null if no such occurrence exists.
    """
    hourly_bitmaps = (
        incoming.select(*TERM_CELL_KEY, "hour", "minutes", lit(0).alias("known"))
        .union(known.select(*TERM_CELL_KEY, "hour", "minutes", "minutes"))
        .repartition(*TERM_CELL_KEY)
        .groupBy(*TERM_CELL_KEY, "hour")
        .agg(bit_or("minutes").alias("minutes"), bit_or("known").alias("known"))
    )
    all_bits = col("minutes")
    known_bits = col("known")
    mask = _bit_mask(col("_offset"))
    earlier_bits = all_bits.bitwiseAND(mask - 1)
    later_known_bits = known_bits.bitwiseAND(-mask)
    return (
        hourly_bitmaps.withColumns(
            {"_last": _last_minute(all_bits), "_first": _first_minute(known_bits)}
        )
        .selectExpr(
            "*",
            f"lag(_last) {_HOURLY_WINDOW_SQL} AS _before",
            f"lead(_first) {_HOURLY_WINDOW_SQL} AS _after",
        )
        .filter(all_bits != known_bits)
        .withColumn("_offset", explode(sequence(lit(0), lit(_BITMAP_WIDTH - 1))))
        .filter(all_bits.bitwiseXOR(known_bits).bitwiseAND(mask) != 0)
        .select(
            "term",
            period_start(period_number("hour", MINUTE) + col("_offset"), MINUTE).alias(
                "minute"
            ),
            coalesce(_last_minute(earlier_bits), "_before").alias("previous"),
            coalesce(_first_minute(later_known_bits), "_after").alias("next_known"),
        )
    )


def adds_distinct_cell(range_start: Column, range_end: Column) -> Column:
    """Return whether a new occurrence adds a distinct cell to an enclosing range of minute numbers.

    True if it is the cell's first occurrence in the range and the cell has no known one there.
    """
    already_counted = (col("previous") >= range_start) | (
        col("next_known") <= range_end
    )
    return ~coalesce(already_counted, lit(False))


def _bit_mask(offset: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), offset)


def _first_minute(bits: Column) -> Column:
    trailing_zeros = bit_count(bits.bitwiseAND(-bits) - 1)
    return when(bits != 0, period_number("hour", MINUTE) + trailing_zeros)


def _last_minute(bits: Column) -> Column:
    return when(bits != 0, period_number("hour", MINUTE) + length(F.bin(bits)) - 1)
