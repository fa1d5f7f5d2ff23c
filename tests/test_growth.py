"""Test that broadcast, shuffle and task sizes stay bounded as synthetic input grows."""

import json
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, make_dt_interval

from tests.support import at, make_search_log, rows
from wordatlas.jobs.index import backfill_index, build_index
from wordatlas.jobs.maintenance import read_live_table
from wordatlas.models.locator import predict_cells, train_area_model
from wordatlas.operators.areas import lookup_cell_activity
from wordatlas.operators.evidence import search_posts
from wordatlas.operators.periods import with_segment_counts
from wordatlas.operators.requests import probe_grid, valid_requests
from wordatlas.operators.sketch import SketchSpec, build_sketch, estimate_counts
from wordatlas.operators.tiles import heat_tiles
from wordatlas.operators.timelines import totals_as_of
from wordatlas.plans import joins, layout, ranges
from wordatlas.sources.index import read_counts
from wordatlas.sources.store import Table
from wordatlas.sources.tables import SCHEMAS
from wordatlas.streaming.replay import Replay
from wordatlas.streaming.searches import read_standing_searches, start_standing_searches

NOON = at("2024-01-01 12:00")
SMALL_VOCABULARY_SIZE = 16
POSTS, MANY_TASKS = 1000, 20


@pytest.fixture
def large_lookups(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "FILTER_WORDS", SMALL_VOCABULARY_SIZE)


@pytest.fixture
def large_archive(spark, tmp_path, monkeypatch) -> str:
    """Write one post per cell and lower the task size so the file needs ``MANY_TASKS`` tasks."""
    posts = spark.range(POSTS, numPartitions=1).selectExpr("id post_id", "id user_id")
    coordinates = {"lat": col("post_id") / 20, "lon": lit(1.0)}
    posts = posts.withColumns({"ts": lit(NOON), **coordinates, "text": lit("rain")})
    posts.write.parquet(path := f"{tmp_path}/archive")
    (file,) = tmp_path.glob("archive/*.parquet")
    monkeypatch.setattr(
        layout, "STORED_BYTES_PER_TASK", file.stat().st_size // MANY_TASKS
    )
    return path


def make_noon_searches(spark, *words: str):
    log = make_search_log(
        spark, *(("2024-01-01-00-01", "2024-01-02-23-58", word) for word in words)
    )
    return valid_requests(log)


def test_large_lookup_prefilters_before_shuffle(spark, no_broadcasts):
    lookup = joins.SizedLookup(spark.range(0, 10_000, 100))
    facts = spark.range(10_000).select(col("id").cast("int"))
    candidate_ids = {row.id for row in rows(lookup.prefilter(facts, ["id"]))}
    assert candidate_ids >= set(range(0, 10_000, 100)) and len(candidate_ids) < 300


def test_range_join_emits_each_match_once(spark):
    bounds = [
        (1, -2000, 2999),
        (1, 30, 33),
        (1, 32, 63),
        (1, 5, 5),
        (1, 1000, 1100),
        (1, -1, 0),
    ]
    bounds_df = spark.createDataFrame(bounds, "key int, first bigint, last bigint")
    queries = ranges.RangeQueries(
        bounds_df, "key", col("first"), col("last"), col("id")
    )
    result = queries.join(
        queries.blocks_of(spark.range(-3000, 3000).withColumn("key", lit(1)))
    )
    expected = [
        (first, last, n) for _, first, last in bounds for n in range(first, last + 1)
    ]
    assert sorted(rows(result.select("first", "last", "id"))) == sorted(expected)


def test_search_posts_broadcast_size_is_bounded(spark, large_lookups, work):
    post = {
        "timestamp": str(NOON),
        "coordinates": " { 'type': 'Point', 'coordinates': [1, 2]}",
    }
    texts = enumerate(["rain today", "rain", "today"])
    data = [
        (message_id, NOON, json.dumps(post | {"text": text}))
        for message_id, text in texts
    ]
    messages = spark.createDataFrame(data, SCHEMAS["wire_messages"]).coalesce(1)
    result = work.rows(
        search_posts(messages, make_noon_searches(spark, "rain", "today rain"))
    )
    assert sorted(row[:4] for row in result) == [
        (0, 1, 2, 1),
        (0, 2, 2, 0),
        (1, 1, 1, 0),
    ]
    assert (
        max(work.metric("BroadcastExchange", "numOutputRows")) <= SMALL_VOCABULARY_SIZE
    )


def test_totals_as_of_broadcast_size_is_bounded(spark, large_lookups, work):
    arrival = lit(at("2023-12-31")) + make_dt_interval(hours=col("id").cast("int"))
    columns = {"word": lit("rain"), "minute": lit(NOON), "arrived_at": arrival}
    result = totals_as_of(
        spark.range(100).withColumns(columns), make_noon_searches(spark, "rain")
    )
    assert work.rows(result) == [(0, 25, 100, 75, at("2024-01-04 03:00"))]
    assert (
        max(work.metric("BroadcastExchange", "numOutputRows")) <= SMALL_VOCABULARY_SIZE
    )


def test_counts_outside_requested_areas_are_not_shuffled(spark, large_lookups, work):
    literals = {"period_start": lit(NOON), "word": lit("rain"), "n": lit(1)}
    counts = (
        spark.range(10_000, 30_000)
        .selectExpr("string(id) AS geohash")
        .withColumns(literals)
    )
    data = [
        ("minute", "rain", *extent, NOON)
        for extent in (("12345", 1), ("123", 60), ("", 1))
    ]
    schema = (
        "level string, term string, area string, minutes int, period_start timestamp"
    )
    result = work.rows(
        with_segment_counts(spark.createDataFrame(data, schema), {"minute": counts})
    )
    assert {row.area: row.n for row in result} == {"12345": 1, "123": 100, "": 20_000}
    assert sum(work.metric("Exchange", "shuffleRecordsWritten")) < 2_000


def test_wide_sketch_lookup_shuffles_probes_once(spark, monkeypatch, work):
    keys = spark.range(500).selectExpr(
        "string(id) count_key", "id n", "rpad(id, 4000) note"
    )
    spec = SketchSpec.of_width(100)
    expected = sorted(rows(estimate_counts(build_sketch(keys, spec, "n"), keys)))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    assert (
        sorted(work.rows(estimate_counts(build_sketch(keys, spec, "n"), keys)))
        == expected
    )
    assert sum(work.metric("Exchange", "dataSize")) < 2 * 500 * 4000


def test_backfill_write_and_merge_parallelism_scales_with_input(
    spark, large_archive, tmp_path
):
    build_index(
        spark.read.parquet(large_archive).localCheckpoint(), path := f"{tmp_path}/index"
    )
    assert backfill_index(spark, large_archive, path)
    counts = read_counts(spark, path)
    assert [row.n for row in rows(counts)] == [2] * POSTS
    assert len(counts.inputFiles()) >= MANY_TASKS <= counts.rdd.getNumPartitions()


def test_upsert_merge_parallelism_scales_with_input(spark, large_archive):
    updates = spark.read.parquet(large_archive).selectExpr(
        "post_id % 500 key", "post_id batch"
    )
    merged = Table("counts", upsert_key=("key",)).merge(updates)
    assert sorted(rows(merged)) == [(key, key + 500) for key in range(500)]
    assert merged.rdd.getNumPartitions() >= MANY_TASKS


def test_probe_grid_parallelism_scales_with_probe_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "PAIRS_PER_TASK", 2878 * 3 // MANY_TASKS)
    cells = spark.range(3).selectExpr("string(id) geohash")
    probes = probe_grid(cells, make_noon_searches(spark, "rain", "Rain"))
    assert probes.count() == probes.distinct().count() == 2878 * 3
    assert probes.rdd.getNumPartitions() >= MANY_TASKS


def make_rare_word_replay(spark) -> Replay:
    posts = spark.range(3000).selectExpr(
        "id / 50 lat", "1D lon", "if(id < 3, 'rain', 'fog') text"
    )
    return Replay(posts.withColumn("ts", lit(NOON)), deliveries=1)


def test_standing_searches_shuffle_only_requested_words(
    spark, large_lookups, work, tmp_path
):
    path = f"{tmp_path}/searches"
    requests = make_noon_searches(spark, "rain")
    replay = make_rare_word_replay(spark)
    replay.through(
        lambda posts: start_standing_searches(posts, requests, path, every=None)
    )
    assert rows(read_standing_searches(spark, path)) == [(0, 3, 3, NOON)]
    assert sum(work.metric("Exchange", "shuffleRecordsWritten")) < 1000


def test_live_searches_shuffle_only_requested_words(
    spark, large_lookups, work, tmp_path
):
    path = f"{tmp_path}/searches"
    requests = make_noon_searches(spark, "rain")
    replay = make_rare_word_replay(spark)
    batches = replay.feeding(
        lambda df: start_standing_searches(df, requests, path, "1 second")
    )
    assert [rows(read_live_table(spark, path)) for _ in batches] == [[(0, 3, 3, NOON)]]
    assert sum(work.metric("Exchange", "shuffleRecordsWritten")) < 1000


def test_overlapping_searches_do_not_duplicate_cell_state(spark, work, tmp_path):
    starts = [
        f"2024-01-01-{hour:02d}-{minute:02d}"
        for hour in range(5)
        for minute in range(60)
    ]
    log = make_search_log(
        spark, *((start, "2024-01-01-18-00", "rain") for start in starts)
    )
    posts = spark.range(POSTS).selectExpr("id / 50 lat", "1D lon", "'rain' text")
    path = f"{tmp_path}/searches"
    requests = valid_requests(log)
    replay = Replay(posts.withColumn("ts", lit(NOON)), deliveries=2)
    batches = replay.feeding(
        lambda df: start_standing_searches(df, requests, path, "1 second")
    )
    *_, final_rows = [sorted(rows(read_live_table(spark, path))) for _ in batches]
    assert final_rows == [
        (request_id, POSTS, POSTS, NOON) for request_id in range(len(starts))
    ]
    n_stored_rows = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    )
    assert n_stored_rows < 2 * (POSTS + len(starts))
    assert sum(work.metric("Exchange", "shuffleRecordsWritten")) < 20 * (
        POSTS + len(starts)
    )


def test_training_and_scoring_parallelism_scales_with_input(spark, large_archive, work):
    posts = spark.read.parquet(large_archive)
    model = train_area_model(posts)
    assert max(work.metric("Exchange", "numPartitions")) >= MANY_TASKS
    work.frames.clear()
    assert len(work.rows(predict_cells(model, posts, "post_id"))) == POSTS
    assert max(work.metric("Exchange", "numPartitions")) >= MANY_TASKS


def test_index_build_parallelism_scales_with_input(spark, large_archive, tmp_path):
    build_index(
        spark.read.parquet(large_archive), path := f"{tmp_path}/index", 6, "clean"
    )
    counts = read_counts(spark, path)
    assert [row.n for row in rows(counts)] == [1] * POSTS
    assert len(counts.inputFiles()) >= MANY_TASKS


def test_cell_activity_lookup_parallelism_scales_with_input(spark, large_archive, work):
    lookups = spark.createDataFrame([(0, "s"), (1, "u")], SCHEMAS["cell_lookups"])
    result = work.rows(lookup_cell_activity(spark.read.parquet(large_archive), lookups))
    assert sorted(result) == [(0, 900, 900, "rain"), (1, 100, 100, "rain")]
    assert max(work.metric("Exchange", "numPartitions")) >= MANY_TASKS


def test_identical_tiles_are_contiguous_in_output(spark):
    position_exprs = "128D + 256 * id x", "128D + id % 3 y"
    spots = spark.range(60).selectExpr("10 zoom", *position_exprs, "1D intensity")
    images = (row.png for row in rows(heat_tiles(spots)))
    assert [len(list(group)) for _, group in groupby(images)] == [20, 20, 20]
