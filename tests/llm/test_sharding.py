"""Tests that shards are balanced, have contiguous slots and match sequential key insertion."""

from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import create_map, lit, xxhash64

from tests.llm.support import (
    collect_and_check_passthrough,
    make_documents,
    with_conflicting_columns,
)
from tests.support import rows
from wordatlas.llm import sharding
from wordatlas.llm.sharding import HashRing, assign_shards, write_shards


def assert_contiguous_slots(assignments: list) -> list[int]:
    """Assert that each shard's slots are contiguous from 0 and return the shard sizes."""
    sizes = Counter(row.shard for row in assignments)
    assert sorted((r.shard, r.slot) for r in assignments) == [
        (s, i) for s in sorted(sizes) for i in range(sizes[s])
    ]
    return [sizes[shard] for shard in sorted(sizes)]


@pytest.mark.parametrize(
    "ring", [HashRing(7, virtual_nodes=3), HashRing(5, 2, slack=0.1, seed=3)]
)
def test_overflow_is_assigned_to_next_shard_clockwise(spark, ring):
    keys_df = spark.range(1003).select(
        "id", xxhash64(lit(ring.seed), "id").alias("position")
    )
    actual = rows(assign_shards(keys_df, ring, "id"))
    positions, owners = zip(*ring.points)
    arcs = [bisect_left(positions, row.position) % len(positions) for row in actual]
    remaining_capacity = ring.capacities(1003)
    expected = []
    for arc in sorted(arcs):
        shard = next(
            shard for shard in owners[arc:] + owners[:arc] if remaining_capacity[shard]
        )
        remaining_capacity[shard] -= 1
        expected.append((arc, shard))
    assert Counter(zip(arcs, (row.shard for row in actual))) == Counter(expected)
    assert any(shard != owners[arc] for arc, shard in expected)
    assert max(assert_contiguous_slots(actual)) == (221 if ring.slack else 144)


def test_assignment_ignores_partitioning_and_adding_a_shard_moves_few_keys(spark):
    keys_df = spark.range(9000).toDF("doc_id")
    baseline, repartitioned, scaled_out = (
        sorted(rows(assign_shards(df, HashRing(num_shards))))
        for df, num_shards in ((keys_df, 8), (keys_df.repartition(3), 8), (keys_df, 9))
    )
    assert (
        baseline == repartitioned and assert_contiguous_slots(scaled_out) == [1000] * 9
    )
    assert (
        sum(old.shard != new.shard for old, new in zip(baseline, scaled_out))
        < 0.2 * 9000
    )


def test_handles_skewed_keys_nulls_duplicates_and_long_text(spark, monkeypatch):
    records = [(7, f"text {i}") for i in range(300)] + [(8, "same")] * 30
    records += [(None, None), (None, ""), (9, "x" * 3_000_000)]
    ids, texts = zip(*records)
    docs_df = with_conflicting_columns(
        make_documents(spark, texts, ids), "shard", "slot"
    )
    monkeypatch.setattr(sharding, "ROWS_PER_PIECE", 20)
    actual = collect_and_check_passthrough(
        assign_shards(docs_df.withColumn("tags", create_map("id", "id")), HashRing(4))
    )
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(records)
    assert assert_contiguous_slots(actual) == [84, 83, 83, 83]


def test_handles_fewer_rows_than_shards_and_empty_input(spark):
    assert assert_contiguous_slots(
        rows(assign_shards(make_documents(spark, "abc"), HashRing(8)))
    ) == [1, 1, 1]
    assert rows(assign_shards(make_documents(spark, []), HashRing(8))) == []


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(100).toDF("doc_id"), HashRing(2)),
        f"{tmp_path}/shards",
    )
    for shard in range(2):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == [*range(50)]
