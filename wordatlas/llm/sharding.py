"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018)."""

import hashlib
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    col,
    get,
    least,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from wordatlas.functions.arrays import long_array
from wordatlas.llm.columns import let, local_table, named, unique_column_name

ROWS_PER_PIECE = 100_000
# Beyond this many pieces, the piece size grows instead. This bounds the broadcast allocation table.
MAX_PIECES = 500_000
_MOVE = "arc int, piece bigint, first bigint, end bigint, shard int, first_slot bigint"


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring with ``virtual_nodes`` points per shard.

    Each shard is capped at ``1 + slack`` times the average row count. With zero slack, shard sizes
    differ by at most one row; with more slack, fewer rows overflow to another shard.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0
    seed: int = 0

    def __post_init__(self):
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs a shard, a virtual node and no negative slack"
            )

    @cached_property
    def points(self) -> list[tuple[int, int]]:
        """Sorted (position, shard) of each virtual node. Adding shards keeps existing points."""

        def hash_node(shard: int, node: int) -> int:
            digest = hashlib.sha256(f"{self.seed}:{shard}:{node}".encode()).digest()
            return int.from_bytes(digest[:8], signed=True)

        nodes = range(self.virtual_nodes)
        return sorted(
            (hash_node(s, node), s) for s in range(self.shards) for node in nodes
        )

    def capacities(self, rows: int) -> list[int]:
        if self.slack:
            return [math.ceil((1 + self.slack) * rows / self.shards)] * self.shards
        return [
            rows // self.shards + (shard < rows % self.shards)
            for shard in range(self.shards)
        ]

    def arc(self, key: Column) -> Column:
        """Binary search for the index of the first ring point at or after the key's hash."""
        num_points = len(self.points)
        positions = long_array(position for position, _ in self.points)
        strides = lit([2**power for power in reversed(range(num_points.bit_length()))])

        def binary_search(key_hash: Column) -> Column:
            def step(index: Column, stride: Column) -> Column:
                probe = get(positions, index + stride - 1)
                return when(probe < key_hash, index + stride).otherwise(index)

            return aggregate(strides, lit(0), step) % num_points

        return let(xxhash64(lit(self.seed), key), binary_search)


def assign_shards(rows: DataFrame, ring: HashRing, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    A row is assigned to the shard of the next virtual node clockwise from its key. If that shard is
    full, the row overflows clockwise to the first shard with spare capacity. Rows are assigned in
    order of arc and then content hash, so the result is independent of input partitioning. Adding
    a shard only moves the rows in its part of the ring and rows that overflow.

    Every row is assigned, regardless of its text. Null keys are hashed like any other key. Rows
    with duplicate keys and duplicate rows each get a slot and overflow as usual. Empty input gives
    empty output. Existing ``shard`` and ``slot`` columns are overwritten; others are preserved.

    Only counts are collected to the driver. Skewed arcs are split into pieces, even if the skew
    comes from a single hot key. ``rows`` is scanned more than once, so it must be deterministic.
    """
    arc = ring.arc(named(key))
    content_hash = xxhash64(
        *(array(named(name)).cast("string") for name in rows.columns)
    )
    content_hash = shiftrightunsigned(content_hash, 1)

    arc_counts = dict(rows.select(arc.alias("arc")).groupBy("arc").count().collect())
    piece_size = max(ROWS_PER_PIECE, math.ceil(sum(arc_counts.values()) / MAX_PIECES))
    pieces_per_arc = [
        math.ceil(arc_counts.get(arc_id, 1) / piece_size)
        for arc_id in range(len(ring.points))
    ]
    piece_widths = long_array((2**63 - 1) // count for count in pieces_per_arc)
    position_name, rank_name, allocation_name = (
        unique_column_name(rows, n) for n in ("place", "rank", "move")
    )
    position = col(position_name)
    rank = col(rank_name)
    allocation = col(allocation_name)
    positioned = rows.withColumn(position_name, _place(arc, content_hash, piece_widths))
    if max(pieces_per_arc) > 1:
        grouped = (
            positioned.select(position.arc, position.piece)
            .toDF("arc", "piece")
            .groupBy("arc", "piece")
        )
        row_counts = {
            (arc_id, piece): n for arc_id, piece, n in grouped.count().collect()
        }
    else:
        row_counts = {(arc_id, 0): n for arc_id, n in arc_counts.items()}

    allocations = local_table(
        rows.sparkSession, _allocate_shard_slots(ring, row_counts), _MOVE
    )
    allocations = broadcast(allocations.select(struct("*").alias(allocation_name)))
    piece_window = Window.partitionBy(position.arc, position.piece).orderBy(
        position.content
    )
    same_piece = (position.arc == allocation.arc) & (position.piece == allocation.piece)
    return (
        positioned.withColumn(rank_name, row_number().over(piece_window) - 1)
        .join(
            allocations,
            same_piece & (rank >= allocation.first) & (rank < allocation.end),
        )
        .withColumns(
            {
                "shard": allocation.shard,
                "slot": allocation.first_slot + rank - allocation.first,
            }
        )
        .drop(position_name, rank_name, allocation_name)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` as a new Parquet table partitioned by shard.

    Multiple tasks write each shard; reading its files in name order yields rows in slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _place(arc: Column, content_hash: Column, piece_widths: Column) -> Column:
    def with_piece(position: Column) -> Column:
        clamped_hash = least(position.content, lit(2**63 - 2))
        return position.withField(
            "piece", call_function("div", clamped_hash, get(piece_widths, position.arc))
        )

    return let(struct(arc.alias("arc"), content_hash.alias("content")), with_piece)


def _allocate_shard_slots(
    ring: HashRing, row_counts: Mapping[tuple[int, int], int]
) -> Iterator[tuple[int, ...]]:
    """Yield ``_MOVE`` rows that map each piece's rank ranges to a shard and starting slot."""
    capacities = ring.capacities(sum(row_counts.values()))
    loads = [0] * ring.shards
    # Full shards stay full, so skipped ring points never need to be rechecked.
    cursor = 0
    for (arc, piece), count in sorted(row_counts.items()):
        cursor, start_rank = max(cursor, arc), 0
        while start_rank < count:
            shard = ring.points[cursor % len(ring.points)][1]
            if allocated := min(count - start_rank, capacities[shard] - loads[shard]):
                yield arc, piece, start_rank, start_rank + allocated, shard, loads[
                    shard
                ]
                start_rank, loads[shard] = (
                    start_rank + allocated,
                    loads[shard] + allocated,
                )
            else:
                cursor += 1
