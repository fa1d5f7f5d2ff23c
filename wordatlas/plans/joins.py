"""Skew-resistant joins for data in which one key holds a large share of the rows."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from wordatlas.plans.layout import repartition_for_parallelism, task_count
from wordatlas.plans.workspace import materialize

BROADCAST_BYTES = 32 * 2**20
ROWS_PER_LANE = 500_000
SALTED_KEYS = 10_000
ROWS_PER_CHUNK = 256
PAIRS_PER_TASK = 2_000_000
FILTER_WORDS = 2**19


class SizedLookup:
    """A materialized lookup table that is broadcast only if its estimated size is small enough."""

    def __init__(self, df: DataFrame):
        self.df = materialize(df)
        row_bytes = expr(_estimated_size_sql("side", df.schema))
        self.count, size = (
            self.df.alias("side").agg(count("*"), F.sum(row_bytes)).first()
        )
        self.small = fits_broadcast(size or 0)
        self._filters: dict[tuple[str, ...], DataFrame] = {}

    def hinted(self) -> DataFrame:
        """Return the lookup with a broadcast or sort-merge hint. Assumes keys are not skewed."""
        return broadcast(self.df) if self.small else self.df.hint("merge")

    def join(
        self, rows: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join possibly skewed ``rows`` to the lookup: ``inner``, ``left`` or ``left_semi``."""
        if self.small:
            return rows.join(self.hinted(), list(keys), how)
        left_buckets = ceil(count("*") / ROWS_PER_LANE)
        salt_counts = rows.groupBy(*keys).agg(
            left_buckets.alias("_lane"), lit(1).alias("_chunk")
        )
        return self._salted_join(rows, list(keys), how, salt_counts)

    def fan_out(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Run a many-to-many inner join, where keys hot on both sides can cause a large fan-out."""
        if self.small:
            return self.join(repartition_for_parallelism(rows), keys)
        return self.pair_up(rows, keys)

    def pair_up(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Run :meth:`fan_out` as a shuffle join, scaling the task count with the output row count.

        A key's output rows stay in one partition unless the key is hot, which allows partial
        aggregation before the next shuffle. ``rows`` is read twice.
        """
        right_buckets = ceil(col("_matches") / ROWS_PER_CHUNK)
        left_buckets = ceil(
            col("_rows") * (col("_matches") / right_buckets) / ROWS_PER_LANE
        )
        # Spark's size estimate ignores exploded rows, so prevent it from choosing a broadcast join.
        match_counts = (
            self.df.groupBy(*keys).agg(count("*").alias("_matches")).hint("merge")
        )
        key_counts = (
            rows.groupBy(*keys)
            .agg(count("*").alias("_rows"))
            .join(match_counts, list(keys))
        )
        key_counts = materialize(key_counts)
        num_pairs = (
            key_counts.agg(F.sum(col("_rows") * col("_matches"))).first()[0] or 0
        )
        num_tasks = max(
            task_count(rows.sparkSession), math.ceil(num_pairs / PAIRS_PER_TASK)
        )
        salt_counts = key_counts.select(
            *keys, left_buckets.alias("_lane"), right_buckets.alias("_chunk")
        )
        return self._salted_join(rows, list(keys), "inner", salt_counts, num_tasks)

    def prefilter(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Drop unmatched rows without a shuffle. Rows with equal keys are kept or dropped together.

        If the lookup is too large to broadcast, a Bloom filter of bounded size is broadcast
        instead, so some unmatched rows remain as false positives.
        """
        if self.small:
            return self.join(rows, keys, "left_semi")
        keys, dtypes = tuple(keys), dict(self.df.dtypes)
        key_hash = xxhash64(*(col(key).try_cast(dtypes[key]) for key in keys))
        word_index, bitmask = _bloom_filter_position(
            min(FILTER_WORDS, max(2, self.count))
        )
        if keys not in self._filters:
            by_word = self.df.withColumn("_digest", key_hash).groupBy(
                word_index.alias("_word")
            )
            self._filters[keys] = materialize(
                by_word.agg(bit_or(bitmask).alias("_bits"))
            )
        return (
            rows.withColumn("_digest", key_hash)
            .withColumn("_word", word_index)
            .join(broadcast(self._filters[keys]), "_word")
            .filter(col("_bits").bitwiseAND(bitmask) == bitmask)
            .select(rows.columns)
        )

    def _salted_join(
        self,
        rows: DataFrame,
        keys: list[str],
        how: str,
        salt_counts: DataFrame,
        num_tasks: int = 0,
    ) -> DataFrame:
        """Run a shuffle join that salts hot keys to split their work evenly.

        ``salt_counts`` gives each key's number of salt buckets for ``rows`` (``_lane``) and for
        the lookup (``_chunk``). Each side is replicated across the other's buckets. The hot keys
        are broadcast, so only the ``SALTED_KEYS`` largest are salted; any other key holds too
        small a share to matter. Without ``num_tasks``, Spark sizes the tasks by their input.
        """

        def sort_merge_join(
            left: DataFrame, right: DataFrame, on: list[str]
        ) -> DataFrame:
            if num_tasks:
                left = left.repartition(num_tasks, *on)
                right = right.repartition(num_tasks, *on)
            return left.join(right.hint("merge"), on, how)

        num_splits = col("_lane") * col("_chunk")
        hot_keys = materialize(
            salt_counts.filter(num_splits > 1)
            .orderBy(num_splits.desc())
            .limit(SALTED_KEYS)
        )
        if hot_keys.isEmpty():
            return sort_merge_join(rows, self.df, keys)

        def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
            # Include the partition ID to spread exact duplicates across buckets.
            salt = xxhash64(spark_partition_id(), *df.columns)
            # Null keys never match, so those rows can go to any partition.
            has_null_key = reduce(or_, map(isnull, keys))
            return (
                df.join(broadcast(hot_keys), keys, "left")
                .fillna(1, [salt_col, replica_col])
                .withColumn(
                    salt_col,
                    when(has_null_key, salt).otherwise(pmod(salt, col(salt_col))),
                )
                .withColumn(
                    replica_col, explode(sequence(lit(0), col(replica_col) - 1))
                )
            )

        left = add_salt(rows, "_lane", "_chunk")
        right = add_salt(self.df, "_chunk", "_lane")
        return sort_merge_join(left, right, [*keys, "_lane", "_chunk"]).drop(
            "_lane", "_chunk"
        )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small enough, else a shuffle with salted hot keys."""
    return SizedLookup(lookup).join(rows, keys, how)


def fits_broadcast(size: int) -> bool:
    return size <= BROADCAST_BYTES


def chunked_cross_join(
    rows: DataFrame, other: DataFrame, together: Sequence[Column | str] = ()
) -> DataFrame:
    """Cross join ``rows`` with ``other``, for results that need the full Cartesian product.

    ``other`` is hashed into small chunks and ``rows`` is replicated once per chunk. This gives a
    balanced equi-join, whichever side is larger. If ``together`` is set, small groups of rows with
    equal values in those columns are co-located for each chunk, and the task count scales with
    the output to keep task size steady; ``rows`` is then read twice.
    """
    lookup = SizedLookup(other)
    # A single chunk would make the join key constant, which Spark plans as a nested loop join.
    num_chunks = max(2, math.ceil(lookup.count / ROWS_PER_CHUNK))
    chunk_id = pmod(xxhash64(*other.columns), lit(num_chunks))
    replicated = rows.withColumn(
        "_chunk", explode(expr(f"sequence(0L, {num_chunks - 1})"))
    )
    if together:
        num_tasks = math.ceil(rows.count() * lookup.count / PAIRS_PER_TASK)
        replicated = replicated.repartition(
            max(num_tasks, task_count(rows.sparkSession)), *together, "_chunk"
        )
    else:
        replicated = (
            repartition_for_parallelism(replicated)
            if lookup.small
            else repartition_for_parallelism(replicated, "_chunk")
        )
    return replicated.join(
        lookup.hinted().withColumn("_chunk", chunk_id), "_chunk"
    ).drop("_chunk")


def _bloom_filter_position(num_words: int) -> tuple[Column, Column]:
    """Return the index of the 64-bit Bloom filter word for ``_digest`` and its two-bit mask."""
    bitmask = expr(
        "shiftleft(1L, int(_digest & 63)) | shiftleft(1L, int((_digest >> 6) & 63))"
    )
    return pmod(shiftright("_digest", 12), lit(num_words)), bitmask


def _estimated_size_sql(value: str, kind: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(kind, (StringType, BinaryType)):
        return f"16L + zeroifnull(octet_length({value}))"
    if isinstance(kind, ArrayType):
        item_size = _estimated_size_sql("item", kind.elementType)
        return f"24L + zeroifnull(aggregate({value}, 0L, (total, item) -> total + {item_size}))"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "8L",
                *(_estimated_size_sql(f"{value}.`{f.name}`", f.dataType) for f in kind),
            ]
        )
    return "8L"
