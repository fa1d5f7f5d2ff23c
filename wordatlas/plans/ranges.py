"""Expand integer ranges into rows, so that range conditions become equi-joins."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    floor,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from wordatlas.plans.joins import SizedLookup
from wordatlas.plans.layout import repartition_for_parallelism
from wordatlas.plans.workspace import materialize

RANGE_CHUNK_SIZE = 4096

# Sizes of the aligned blocks that ranges are decomposed into. Each size divides the next.
BLOCK_SIZES = (1, 32, 1024, 1024**2)
BLOCK_KEY = ("block_size", "block")
_RUN_BOUNDS = ("_first_block", "_last_block")


def expand_range(
    df: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Emit one row per integer from ``first`` to ``last`` inclusive, or none if ``first > last``.

    Ranges are split into chunks and repartitioned before being exploded, so a very long range
    neither builds a huge array nor runs in a single task.
    """
    chunk_starts = explode(sequence(first.cast("long"), last, lit(RANGE_CHUNK_SIZE)))
    chunks = repartition_for_parallelism(
        df.filter(first <= last).withColumn("_from", chunk_starts)
    )
    values = sequence("_from", least(col("_from") + (RANGE_CHUNK_SIZE - 1), last))
    return chunks.withColumn(output_col, explode(values)).drop("_from")


def with_enclosing_blocks(df: DataFrame, value: Column) -> DataFrame:
    """Emit one row per ``block_size``, with the ``block`` of that size containing ``value``."""
    with_sizes = df.withColumn("block_size", explode(lit(list(BLOCK_SIZES))))
    return with_sizes.withColumn("block", floor(value / col("block_size")))


def with_covering_blocks(df: DataFrame, first: Column, last: Column) -> DataFrame:
    """Explode ``first`` to ``last`` into the fewest aligned blocks that cover it exactly.

    A value in the range shares exactly one block with it (see :func:`with_enclosing_blocks`).
    With facts pre-aggregated per block, a multi-year range therefore needs about a thousand rows.
    """
    runs = _with_covering_runs(df, first, last)
    return runs.withColumn("block", explode(sequence(*_RUN_BOUNDS))).drop(*_RUN_BOUNDS)


class RangeQueries:
    """Range queries that match facts on ``key`` where ``value`` is between ``first`` and ``last``.

    A block's parent (``_family``) is the enclosing block of the next size. Each range is stored as
    at most two runs of blocks per size, each within one parent, and is joined on that parent. A
    range therefore needs only a few rows, and all the blocks of a run are joined in the same task.
    """

    def __init__(
        self, df: DataFrame, key: str, first: Column, last: Column, value: Column
    ):
        runs = _with_covering_runs(df, first, last)
        self._runs = SizedLookup(
            runs.withColumn("_family", _parent_block(_RUN_BOUNDS[0]))
        )
        self._keys = [key, "block_size", "_family"]
        self._number = value

    def blocks_of(self, facts: DataFrame) -> DataFrame:
        """Apply :func:`with_enclosing_blocks`, pruning most blocks whose parent no range uses."""
        blocks = with_enclosing_blocks(facts, self._number).withColumn(
            "_family", _parent_block("block")
        )
        return self._runs.prefilter(blocks, self._keys).drop("_family")

    def join(self, block_aggregates: DataFrame) -> DataFrame:
        """Join each block's aggregates to every range that has it as a covering block."""
        blocks = materialize(block_aggregates).withColumn(
            "_family", _parent_block("block")
        )
        joined = self._runs.pair_up(blocks, self._keys)
        return joined.filter(col("block").between(*map(col, _RUN_BOUNDS))).drop(
            "_family", *_RUN_BOUNDS
        )


def _parent_block(block_col: str) -> Column:
    parent_expr = lit(0)
    for size, parent_size in pairwise(BLOCK_SIZES):
        parent = floor(col(block_col) / (parent_size // size))
        parent_expr = when(col("block_size") == size, parent).otherwise(parent_expr)
    return parent_expr


def _with_covering_runs(df: DataFrame, first: Column, last: Column) -> DataFrame:
    """Decompose each range into runs of consecutive blocks that share a parent block."""
    parent_sizes = (*BLOCK_SIZES[1:], None)
    levels = [
        struct(
            lit(size).alias("block_size"),
            lit(parent_size).cast("long").alias("_larger"),
        )
        for size, parent_size in zip(BLOCK_SIZES, parent_sizes)
    ]
    size = col("block_size")
    parent_size = col("_larger")
    start, stop = col("_start"), col("_stop")
    inner_start = ceil(start / parent_size) * parent_size
    inner_stop = floor(stop / parent_size) * parent_size

    def build_run(low: Column, high: Column) -> Column:
        begin = ceil(low / size)
        end = floor(high / size)
        return struct(begin.alias(_RUN_BOUNDS[0]), (end - 1).alias(_RUN_BOUNDS[1]))

    boundary_runs = array(build_run(start, inner_start), build_run(inner_stop, stop))
    runs = when(inner_start <= inner_stop, boundary_runs).otherwise(
        array(build_run(start, stop))
    )
    return (
        df.withColumns({"_start": first, "_stop": last + 1})
        .select("*", inline(array(*levels)))
        .select("*", inline(runs))
        .filter(col(_RUN_BOUNDS[0]) <= col(_RUN_BOUNDS[1]))
        .drop("_start", "_stop", "_larger")
    )
