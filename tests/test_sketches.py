"""Approximate results stay within their error bounds, checked against exact pure-Python counts."""

import json
import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tests import plain
from tests.support import SITE_A, make_search_log, make_posts, rows
from wordatlas.jobs import sketches as jobs
from wordatlas.operators import maps
from wordatlas.operators.cells import from_cell_key
from wordatlas.operators.index import SketchIndex
from wordatlas.operators.requests import valid_requests
from wordatlas.operators.sketch import (
    Sketch,
    SketchSpec,
    build_sketch,
    estimate_counts,
    serialize_sketch,
)
from wordatlas.operators.tokens import post_tokens
from wordatlas.queries import intake, searches, sketches, streams
from wordatlas.session import session_settings


def make_key_counts(spark, tokens):
    counts = Counter(token.key for token in tokens)
    return spark.createDataFrame(list(counts.items()), "count_key string, n bigint")


def collect_sketch_counters(key_counts) -> set:
    return set(rows(build_sketch(key_counts, weight="n").counters))


def assert_within_bound(errors: list[int], bound: float) -> None:
    assert min(errors) >= 0
    assert sum(error > bound for error in errors) <= 0.01 * len(errors)


def test_sketch_spec_dimensions_and_validation():
    assert (SketchSpec().depth, SketchSpec().width) == (7, 2000)
    assert all(SketchSpec.of_width(width).width == width for width in range(1, 20_000))
    assert [SketchSpec.for_error(n, 10).width for n in (0, 1, 5, 6, 245)] == [
        1,
        1,
        1,
        2,
        49,
    ]
    with pytest.raises(ValueError, match="confidence"):
        SketchSpec(confidence=1)


@pytest.mark.parametrize("wide", [False, True])
def test_estimates_are_within_error_bound(spark, tables, wide, request):
    if wide:
        request.getfixturevalue("no_broadcasts")
    key_counts = make_key_counts(spark, tables.message_tokens)
    sketch = Sketch(
        build_sketch(key_counts, weight="n").counters.checkpoint(), SketchSpec()
    )
    errors = [row.estimate - row.n for row in rows(estimate_counts(sketch, key_counts))]
    assert_within_bound(errors, 0.001 * len(tables.message_tokens))


def test_unseen_and_null_keys_estimate_zero(spark):
    probes = spark.createDataFrame(
        [("seen",), ("unseen",), (None,)], "count_key string"
    )
    sketch = build_sketch(probes.filter("count_key = 'seen'"))
    assert dict(rows(estimate_counts(sketch, probes))) == {
        "seen": 1,
        "unseen": 0,
        None: 0,
    }


def test_serialized_sketch_loads_as_spark_count_min_sketch(spark):
    keys = spark.createDataFrame([("a",), ("a",), ("b",)], "count_key string")
    sketch_class = spark._jvm.org.apache.spark.util.sketch.CountMinSketch
    loaded = sketch_class.readFrom(serialize_sketch(keys).first().sketch)
    assert (loaded.depth(), loaded.width(), loaded.estimateCount("a")) == (7, 2000, 2)


def test_streaming_sketches_match_batch_sketch(spark, tables):
    expected = collect_sketch_counters(make_key_counts(spark, tables.message_tokens))
    ingested = rows(sketches.ingest_sketch_index(spark, tables.folder))
    assert len({row[:2] for row in ingested}) == len(ingested) == 7 * 2000
    assert {row.total for row in ingested} == {len(tables.message_tokens)}
    assert {row[:3] for row in ingested if row.n} == expected
    assert set(rows(streams.stream_sketch(spark, tables.folder))) == expected


def test_sketch_timelines_are_within_error_bound(spark, tables):
    exact = tables.sql(searches.ANSWER_TIMELINE_REQUESTS_SQL).to_pylist()
    exact = {(row["request_id"], row["minute"]): row["n"] for row in exact}
    num_cells = len(
        {plain.geohash(post.lat, post.lon) for post in tables.message_posts}
    )
    actual = rows(sketches.sketch_timeline_requests(spark, tables.folder))
    assert len(actual) == len(exact) and {row.cells for row in actual} == {num_cells}
    errors = [
        r.estimate - exact[r.request_id, r.minute.replace(tzinfo=None)] for r in actual
    ]
    assert_within_bound(errors, 0.001 * len(tables.message_tokens) * num_cells)


def test_sketch_maps_are_within_error_bound(spark, tables):
    exact = tables.sql(searches.ANSWER_MAP_REQUESTS_SQL).to_pylist()
    exact = Counter({(row["request_id"], row["geohash"]): row["n"] for row in exact})
    requests = tables.sql(intake.PARSE_SEARCH_REQUESTS_SQL).to_pylist()
    terms = {
        r["request_id"]: r["term"]
        for r in requests
        if r["kind"] == "map" and r["valid"]
    }
    cells = {plain.geohash(post.lat, post.lon) for post in tables.message_posts}
    actual = rows(sketches.sketch_map_requests(spark, tables.folder))
    assert sorted(row[:2] for row in actual) == sorted(
        (r, cell) for r in terms for cell in cells
    )
    assert all(plain.geohash(row.lat, row.lon) == row.geohash for row in actual)
    assert all(row.estimate == 0 for row in actual if terms[row.request_id] is None)
    errors = [row.estimate - exact[row[:2]] for row in actual]
    assert_within_bound(errors, 0.001 * len(tables.message_tokens))


def test_merged_daily_sketches_match_full_dataset_sketch(spark, tables):
    tokens_by_period = defaultdict(list, all=tables.tokens)
    for token in tables.tokens:
        tokens_by_period[f"{token.minute:%Y-%m-%d}"].append(token)
    actual = rows(sketches.merge_daily_sketches(spark, tables.folder))
    sizes = Counter((row.period, row.total) for row in actual)
    assert sizes == {
        (period, len(tokens)): 7 * 2000 for period, tokens in tokens_by_period.items()
    }
    for period, tokens in tokens_by_period.items():
        counters = {row[1:4] for row in actual if row.period == period and row.n}
        assert counters == collect_sketch_counters(make_key_counts(spark, tokens))


def test_daily_sketches_overwrite_by_day_and_reject_mismatched_specs(spark, tmp_path):
    def make_tokens(day: str, text: str):
        return post_tokens(make_posts(spark, (day, SITE_A, text)))

    path = str(tmp_path / "first")
    other_path = str(tmp_path / "other")
    for day, text in (
        ("2024-01-01", "one"),
        ("2024-01-02", "old"),
        ("2024-01-02", "two two"),
    ):
        jobs.write_daily_sketches(make_tokens(day, text), path)
    assert (
        sum(row.n for row in rows(jobs.merge_daily_sketches(spark, [path]).counters))
        == 7 * 3
    )

    with pytest.raises(ValueError, match="was made with"):
        jobs.write_daily_sketches(
            make_tokens("2024-01-03", "new"), path, SketchSpec(seed=2)
        )
    jobs.write_daily_sketches(
        make_tokens("2024-01-03", "new"), other_path, SketchSpec(seed=2)
    )
    with pytest.raises(ValueError, match="same parameters"):
        jobs.merge_daily_sketches(spark, [path, other_path])


def test_sized_sketch_is_within_error_tolerance(spark, tables):
    exact = Counter(token[:3] for token in tables.message_tokens)
    actual = rows(sketches.sized_sketch_counts(spark, tables.folder))
    assert sorted(row[:3] for row in actual) == sorted(exact)
    assert {row.width for row in actual} == {math.ceil(exact.total() / 5)}
    assert_within_bound([row.estimate - exact[row[:3]] for row in actual], 10)


def test_error_report_matches_observed_errors(spark, tables):
    key_counts = make_key_counts(spark, tables.message_tokens)
    report = rows(sketches.sketch_error_report(spark, tables.folder))
    assert sorted(row.width for row in report) == [2000, 20000, 200000]
    for row in report:
        assert (
            0
            <= row.min_error
            <= row.mean_error
            <= row.bound
            == 2 * row.tokens / row.width
        )
        assert row.over_bound <= 0.01 * row.distinct_keys

    estimates = rows(estimate_counts(build_sketch(key_counts, weight="n"), key_counts))
    errors = [row.estimate - row.n for row in estimates]
    default_row = min(report)
    assert (default_row.tokens, default_row.distinct_keys) == (
        len(tables.message_tokens),
        len(errors),
    )
    assert default_row[4:7] == (
        min(errors),
        pytest.approx(sum(errors) / len(errors)),
        max(errors),
    )


def test_heavy_hitters_are_all_found(spark, tables):
    exact = Counter((token.minute.date(), token.word) for token in tables.tokens)
    daily_totals = Counter(token.minute.date() for token in tables.tokens)
    actual = rows(sketches.heavy_hitter_words(spark, tables.folder))
    assert {key for key, n in exact.items() if n >= 0.003 * daily_totals[key[0]]} <= {
        r[:2] for r in actual
    }
    for day, word, estimate, day_tokens in actual:
        assert (
            day_tokens == daily_totals[day] and exact[day, word] >= 0.001 * day_tokens
        )
        assert 0 <= estimate - exact[day, word] <= 0.001 * day_tokens


def test_approx_word_reach_is_close_to_exact_distinct_counts(spark, tables):
    tokens_by_word = defaultdict(list)
    for token in tables.tokens:
        tokens_by_word[token.word].append(token)
    actual = rows(sketches.approx_word_reach(spark, tables.folder))
    assert {row[:2] for row in actual} == {
        (w, len(t)) for w, t in tokens_by_word.items() if len(t) >= 20
    }
    for row in actual:
        authors = {token.post.user_id for token in tokens_by_word[row.word]} - {None}
        cells = {token.geohash for token in tokens_by_word[row.word]}
        assert row[2:] == pytest.approx((len(authors), len(cells)), rel=0.05, abs=2)


def test_lag_quantiles_are_within_rank_error(spark, tables):
    lags = defaultdict(list)
    for post in tables.message_posts:
        hour = post.arrived_at.replace(minute=0, second=0, microsecond=0)
        lags[hour].append((post.arrived_at - post.ts) // timedelta(milliseconds=1))
    actual = rows(intake.arrival_lag_quantiles(spark, tables.folder))
    assert sorted(row.hour for row in actual) == sorted(lags)
    for row in actual:
        sorted_lags = sorted(lags[row.hour])
        assert (row.messages, row.max_ms) == (len(sorted_lags), sorted_lags[-1])
        for q, lag in zip((0.5, 0.95, 0.99), row[2:5]):
            min_rank = max(1, math.floor((q - 0.002) * row.messages))
            assert (
                lag in sorted_lags[min_rank - 1 : math.ceil((q + 0.002) * row.messages)]
            )


def test_sketch_summaries_match_sketch_timelines(spark, tables):
    timelines = defaultdict(list)
    for row in sorted(rows(sketches.sketch_timeline_requests(spark, tables.folder))):
        timelines[row.request_id].append(row)
    actual = rows(sketches.sketch_search_summary(spark, tables.folder))
    assert sorted(row.request_id for row in actual) == sorted(timelines)
    for row in actual:
        timeline = timelines[row.request_id]
        by_minute, summary = json.loads(row.by_minute), json.loads(row.summary)
        assert (
            row.total == summary["count"] == sum(minute.estimate for minute in timeline)
        )
        assert (row.probes, row.entries) == (
            len(timeline) * timeline[0].cells,
            len(summary["data"]),
        )
        assert list(by_minute) == [
            f"{minute.minute:%Y-%m-%d-%H-%M}" for minute in timeline
        ]
        assert all(counts == sorted(set(counts)) for counts in by_minute.values())
        assert set().union(*by_minute.values()) == {
            entry["n"] for entry in summary["data"]
        }


def test_partitions_stay_balanced_with_null_and_hot_terms(
    spark, monkeypatch, no_broadcasts
):
    def assert_balanced(df, expected_rows: int) -> None:
        sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
        assert sum(sizes) == expected_rows and max(sizes) < 1.5 * expected_rows / 8

    def spy_estimate_counts(sketch, probes):
        captured_estimates.append(estimate_counts(sketch, probes))
        return captured_estimates[0]

    minute = "2024-01-01-12-00"
    captured_estimates = []
    words = [None] * 10 + ["rain"] * 10 + [f"w{letter}w" for letter in "abcdefghij"]
    requests = valid_requests(
        make_search_log(spark, *((minute, minute, word) for word in words))
    )
    cells = from_cell_key(spark.range(2000).toDF("cell_key"), 12).select("geohash")
    keys = spark.sql(f"SELECT 'rain_000000000000_{minute}' AS count_key")
    sketch = build_sketch(keys, SketchSpec.of_width(10**8))
    monkeypatch.setattr(maps, "estimate_counts", spy_estimate_counts)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = maps.estimate_maps(SketchIndex(sketch, cells), requests)
        assert_balanced(actual, 30 * 2000)
        assert_balanced(captured_estimates[0], 11 * 2000)
        assert_balanced(
            estimate_counts(
                sketch, cells.withColumn("count_key", lit(None).cast("string"))
            ),
            2000,
        )
    assert actual.agg(F.sum("estimate")).first()[0] == 10
