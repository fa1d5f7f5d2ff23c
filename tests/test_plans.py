"""Query plan helpers for large and skewed data return the same results as naive equivalents."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, repeat, spark_partition_id, when

from tests.support import rows
from wordatlas.plans import components, joins, products, ranges, workspace
from wordatlas.plans.ranking import top_per_group, with_running_sum
from wordatlas.session import session_settings


def make_skewed_df(spark, num_rows: int, num_keys: int, id_col: str):
    """Build a DataFrame where a third of the rows have key 0 and a few have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 50 != 1, col("id") % num_keys)
    return spark.range(num_rows, numPartitions=4).select(
        key.alias("key"), col("id").alias(id_col)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("salted_keys", [1, 100])
def test_salted_join_matches_unsalted_join(
    spark, no_broadcasts, monkeypatch, how, salted_keys
):
    monkeypatch.setattr(joins, "SALTED_KEYS", salted_keys)
    left = make_skewed_df(spark, 600, 11, "a")
    right = make_skewed_df(spark, 40, 7, "b")
    joined = joins.lookup_join(left, right, ["key"], how)
    assert Counter(rows(joined)) == Counter(rows(left.join(right, "key", how)))


def get_partition_fractions(spark, df) -> list[float]:
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        sizes = Counter(row[0] for row in df.select(spark_partition_id()).collect())
    return [size / sizes.total() for size in sizes.values()]


@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_join_spreads_hot_key_across_partitions(spark, no_broadcasts, hot_key):
    left = make_skewed_df(spark, 9000, 1000, "a").replace(0, hot_key, "key")
    joined = joins.lookup_join(left, spark.range(1000).toDF("key"), ["key"], "left")
    assert max(get_partition_fractions(spark, joined)) < 0.2


def test_fan_out_balances_partitions_when_both_sides_are_skewed(spark, no_broadcasts):
    left = make_skewed_df(spark, 30, 11, "a")
    right = make_skewed_df(spark, 900, 7, "b")
    joined = joins.SizedLookup(right).fan_out(left, ["key"])
    assert Counter(rows(joined)) == Counter(rows(left.join(right, "key")))
    assert max(get_partition_fractions(spark, joined)) < 0.2


def test_lookup_is_broadcast_only_below_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert joins.SizedLookup(spark.range(10)).small
    assert not joins.SizedLookup(spark.range(100)).small
    assert not joins.SizedLookup(
        spark.range(1).select(repeat(lit("x"), 1000).alias("word"))
    ).small


@pytest.mark.parametrize("large", [False, True])
def test_chunked_cross_join_returns_each_pair_once(spark, large, request):
    if large:
        request.getfixturevalue("no_broadcasts")
    joined = joins.chunked_cross_join(
        spark.range(5).toDF("a"), spark.range(20).toDF("b")
    )
    assert sorted(rows(joined)) == [(a, b) for a in range(5) for b in range(20)]


def test_expand_range_returns_all_values_within_inclusive_bounds(spark):
    bounds = spark.createDataFrame(
        [(-3, 9000), (5, 5), (2, 1)], "first bigint, last bigint"
    )
    numbers = ranges.expand_range(bounds, col("first"), col("last"), "number")
    assert sorted(row.number for row in numbers.collect()) == sorted(
        [*range(-3, 9001), 5]
    )


def test_blocks_cover_range_without_gaps_or_overlaps(spark):
    rng = random.Random(0)
    starts = [0, 32, -1024, *(rng.randint(-(10**7), 10**7) for _ in range(20))]
    bounds = [
        (s, s + n) for s in starts for n in (0, 30, 31, 32, 1023, 5000, 3_000_000)
    ]
    df = spark.createDataFrame(bounds, "first bigint, last bigint")
    blocks = defaultdict(list)
    for row in rows(ranges.with_covering_blocks(df, col("first"), col("last"))):
        blocks[row[:2]].append(
            (row.block * row.block_size, (row.block + 1) * row.block_size)
        )
    for first, last in bounds:
        block_starts, block_ends = zip(*sorted(blocks[first, last]))
        assert (*block_starts, last + 1) == (first, *block_ends) and len(
            block_starts
        ) < 2200


def test_running_sum_carries_across_buckets(spark):
    df = spark.range(500).select((col("id") % 2).alias("key"), "id")
    summed = with_running_sum(
        df, ["key"], floor(col("id") / 37), "id", col("id"), "sum"
    )
    expected = [*accumulate(range(0, 500, 2)), *accumulate(range(1, 500, 2))]
    assert [row.sum for row in summed.orderBy("key", "id").collect()] == expected


def test_top_per_group_applies_limit_before_shuffle(spark, capsys):
    top_per_group(make_skewed_df(spark, 100, 5, "a"), ["key"], ["a"], 3).explain()
    pre_shuffle_plan = capsys.readouterr().out.partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize("edges_per_task", [150, 10**6])
def test_connected_components_of_chains_stars_and_random_graphs(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "MAX_EDGES_PER_TASK", edges_per_task)
    rng = random.Random(0)
    shuffled = rng.sample(range(1000, 1500), 500)
    edges = [(n, n + 1) for n in range(800)] + list(zip(shuffled, shuffled[1:]))
    edges += [(2999, n) for n in range(2000, 2400)]
    edges += [tuple(rng.sample(range(3000, 3600), 2)) for _ in range(330)]

    groups = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = groups[a] | groups[b]
        groups.update(dict.fromkeys(merged, merged))
    actual = components.connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert sorted(rows(actual)) == sorted(
        (node, min(group)) for node, group in groups.items()
    )


def test_dot_products_across_multiple_tiles_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(products, "VECTORS_PER_TILE", 3)
    monkeypatch.setattr(products, "ENTRIES_PER_BLOCK", 15)
    monkeypatch.setattr(products, "_DENSE_FEATURES", 4)
    rng = np.random.default_rng(0)
    matrix = rng.integers(-3, 4, (10, 60)) * (rng.random((10, 60)) < 0.3)
    matrix[4] = 0
    entries = [(str(i), int(j), float(matrix[i, j])) for i, j in zip(*matrix.nonzero())]
    actual = products.dot_products(
        joins.SizedLookup(spark.range(10).select(col("id").cast("string"))),
        spark.createDataFrame(entries, "vector string, feature bigint, value double"),
    )
    expected = [
        (str(a), str(b), matrix[a] @ matrix[b]) for a, b in combinations(range(10), 2)
    ]
    assert sorted(rows(actual)) == expected


def test_materialized_rows_survive_cache_eviction(spark):
    materialized = workspace.materialize(
        spark.range(100).repartition(3).selectExpr("uuid() AS id")
    )
    before = sorted(rows(materialized))
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert sorted(rows(materialized.select("id"))) == before
    assert "ReliableCheckpointRDD" in materialized.rdd.toDebugString().decode()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_session_settings_are_restored_on_exit(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    before = spark.conf.getAll
    with session_settings(spark, overrides):
        assert spark.conf.getAll == {**before, **overrides}
    assert spark.conf.getAll == before
