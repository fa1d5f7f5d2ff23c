"""Test that trained models outperform their baselines, on held-out data where available."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, rand, sequence, when

from tests import plain
from tests.support import SITE_A, at, make_posts, rows
from wordatlas.models import forecast, locator, rhythms, sites, topics
from wordatlas.models.clustering import reseed_empty_clusters
from wordatlas.operators.cells import with_cell_center
from wordatlas.operators.counts import count_by
from wordatlas.operators.tokens import post_words
from wordatlas.queries import models
from wordatlas.sources.tables import read_table

NOON = "2024-01-01 12:00"


def squared_distances_km(posts: list, centers: list) -> np.ndarray:
    a, b = (
        np.array([plain.unit_vector(p.lat, p.lon) for p in pts])
        for pts in (posts, centers)
    )
    chords = np.linalg.norm(a[:, None] - b, axis=2)
    return (2 * 6371 * np.arcsin(np.minimum(chords / 2, 1))) ** 2


def test_learned_sites_beat_top_cells_baseline(spark, tables):
    learned_sites = sorted(rows(models.learn_sites(spark, tables.folder)))
    assert [site.site_no for site in learned_sites] == list(range(21))
    errors = squared_distances_km(tables.posts, learned_sites)
    for site in learned_sites:
        cluster_errors = errors[errors.argmin(axis=1) == site.site_no, site.site_no]
        assert (
            plain.in_range(site.lat, site.lon) and site.posts == len(cluster_errors) > 0
        )
        assert site.rms_km == pytest.approx(np.sqrt(cluster_errors.mean()), abs=1e-6)

    top_cells = Counter(
        plain.geohash(p.lat, p.lon)[:4] for p in tables.posts
    ).most_common(21)
    centers = rows(
        with_cell_center(spark.createDataFrame(top_cells, ["geohash", "posts"]))
    )
    assert (
        errors.min(axis=1).mean()
        <= squared_distances_km(tables.posts, centers).min(axis=1).mean()
    )


def test_uses_distinct_points_as_sites_when_fewer_than_k(spark):
    points = [SITE_A, SITE_A, (0.0, 180.0), (0.0, -180.0), (-90.0, 0.0)]
    learned_sites = sites.learn_sites(
        make_posts(spark, *((NOON, point, None) for point in points))
    )
    expected = [(-90, 0, 1, 0), (0, -180, 2, 0), (*SITE_A, 2, 0)]
    assert sorted(row[1:] for row in rows(learned_sites)) == expected


def test_empty_clusters_are_reseeded(spark):
    points = spark.createDataFrame(
        [([x], 1) for x in (0.0, 1.0, 5.0, 9.0)], ["vector", "n"]
    )
    assert sorted(reseed_empty_clusters(points, [[0.5], [0.5], [99.0]], 3)) == [
        [0.5],
        [5.0],
        [9.0],
    ]


def test_area_model_beats_majority_class_baseline(spark, tables):
    labels = Counter(plain.geohash(post.lat, post.lon)[:3] for post in tables.posts)
    result = {
        row.status_id: row
        for row in rows(models.predict_status_cells(spark, tables.folder))
    }
    cells_by_word_set = defaultdict(set)
    for status in tables.rows("statuses"):
        row, coords = (
            result[status.status_id],
            (status.coordinates or {}).get("coordinates") or [],
        )
        is_valid = len(coords) == 2 and plain.in_range(coords[1], coords[0])
        assert row.true_cell == (
            plain.geohash(coords[1], coords[0])[:3] if is_valid else None
        )
        cells_by_word_set[frozenset(plain.words(status.text))].add(row.predicted_cell)
    assert all(
        len(cells) == 1 and cells <= set(labels) for cells in cells_by_word_set.values()
    )

    labeled = [row for row in result.values() if row.true_cell]
    baseline = np.mean(
        [row.true_cell == labels.most_common(1)[0][0] for row in labeled]
    )
    assert len(labeled) >= 200
    assert (
        np.mean([row.true_cell == row.predicted_cell for row in labeled])
        >= baseline + 0.05
    )


def test_uninformative_texts_fall_back_to_majority_class(spark):
    posts = [(NOON, SITE_A, "the rain")] * 40 + [(NOON, (0, 0), "the sand")] * 10
    model = locator.train_area_model(make_posts(spark, *posts))
    texts = spark.createDataFrame(
        list(enumerate([None, "unknown", "the", "sand"])), ["id", "text"]
    )
    predictions = sorted(rows(locator.predict_cells(model, texts, "id")))
    assert [row.predicted_cell for row in predictions] == ["u10", "u10", "u10", "s00"]


def test_area_model_is_robust_to_duplicate_texts(spark, tables):
    posts, statuses = (
        read_table(spark, tables.folder, name) for name in ("posts", "statuses")
    )
    exploded_id = explode(sequence(col("post_id") * 10, col("post_id") * 10 + 9))
    model = locator.train_area_model(posts.withColumn("post_id", exploded_id))
    labeled = rows(locator.predict_status_cells(model, statuses).dropna())
    baseline = Counter(row.true_cell for row in labeled).most_common(1)[0][1] / len(
        labeled
    )
    assert (
        np.mean([row.true_cell == row.predicted_cell for row in labeled])
        >= baseline + 0.2
    )


def test_forecast_beats_per_word_mean_baseline(spark, tables):
    hourly = Counter(
        (token.word, token.minute.replace(minute=0)) for token in tables.tokens
    )
    test_day = at("2024-01-02")
    first_full_day = at("2023-12-31")
    history = Counter(token.word for token in tables.tokens if token.minute < test_day)
    hours = [test_day + timedelta(hours=hour) for hour in range(24)]
    result = rows(models.forecast_word_counts(spark, tables.folder))
    expected = [
        (w, hour, hourly[w, hour])
        for w, n in history.items()
        if n >= 20
        for hour in hours
    ]
    assert sorted(row[:3] for row in result) == sorted(expected)
    assert all(0 <= row.predicted < np.inf for row in result)

    history_hours = (test_day - first_full_day) / timedelta(hours=1)
    baseline = sum(
        abs(row.actual - history[row.word] / history_hours) for row in result
    )
    assert sum(abs(row.actual - row.predicted) for row in result) < baseline


def test_forecast_is_robust_to_outlier_hour(spark, tables):
    posts = read_table(spark, tables.folder, "posts")
    skewed_ts = when(rand(0) < 1 / 3, lit(at("2024-01-01 23:00"))).otherwise(col("ts"))
    tokens = post_words(posts.withColumn("ts", skewed_ts))
    history = dict(
        rows(count_by(tokens.filter(col("minute") < at("2024-01-02")), "word"))
    )
    result = rows(forecast.forecast_word_counts(tokens))
    baseline = sum(abs(row.actual - history[row.word] / 48) for row in result)
    assert sum(abs(row.actual - row.predicted) for row in result) < baseline


def test_forecast_has_no_leakage_from_target_or_future_hours(spark):
    def predict(*extra_posts) -> list[float]:
        hours = [(day, hour) for day in (1, 2, 3) for hour in range(24)]
        posts = [
            (f"2024-01-0{d} {h:02}:00", SITE_A, "rain " * (1 + h % 6)) for d, h in hours
        ]
        result = forecast.forecast_word_counts(
            post_words(make_posts(spark, *posts, *extra_posts))
        )
        return [row.predicted for row in sorted(rows(result))]

    baseline = predict()
    with_spike = predict(("2024-01-03 12:00", SITE_A, "rain storm " * 500))
    assert baseline[:13] == with_spike[:13] and baseline[13:] != with_spike[13:]


@pytest.mark.parametrize("days", [range(61), [*range(10), 39], [-19_000, *range(10)]])
def test_forecast_handles_long_history_gaps_and_outlier_dates(spark, days):
    times = [f"{at('2024-01-01') + timedelta(day):%F}" for day in days]
    posts = make_posts(spark, *((time, SITE_A, "rain " * 100) for time in times))
    result = rows(forecast.forecast_word_counts(post_words(posts)))
    mean = 100 * (len(days) - 1) / (24 * (days[-1] - days[0]))
    baseline = sum(abs(row.actual - mean) for row in result)
    assert (
        len(result) == 24
        and sum(abs(row.actual - row.predicted) for row in result) < baseline
    )


def test_hourly_profile_clusters_beat_single_cluster_baseline(spark, tables):
    counts = defaultdict(lambda: np.zeros(24))
    for token in tables.tokens:
        counts[token.word][token.minute.hour] += 1
    result = rows(models.word_rhythm_clusters(spark, tables.folder))
    frequent_words = [
        (word, hourly.sum()) for word, hourly in counts.items() if hourly.sum() >= 20
    ]
    assert sorted(row[:2] for row in result) == sorted(frequent_words)

    profiles = np.array([counts[row.word] / row.n for row in result])
    clusters = np.array([row.cluster for row in result])
    assert set(clusters) == set(range(8))
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(8)]
    )
    distances = ((profiles - centroids[clusters]) ** 2).sum(axis=1)
    np.testing.assert_allclose(
        [row.squared_distance for row in result], distances, atol=1e-12
    )
    assert distances.sum() <= 0.9 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_identical_hourly_profiles_share_a_cluster(spark):
    morning_text = "dawn " * 20 + "toast " * 60
    noon_text = "moon " * 20
    posts = make_posts(
        spark, ("2024-01-01 06:00", SITE_A, morning_text), (NOON, SITE_A, noon_text)
    )
    result = {
        row.word: row[2:]
        for row in rows(rhythms.cluster_words_by_hourly_profile(post_words(posts)))
    }
    assert result["dawn"] == result["toast"] and set(result.values()) == {
        (0, 0),
        (1, 0),
    }


def test_topics_recover_ground_truth_vocabularies(spark):
    rng = random.Random(0)
    vocabularies = {
        (10, 10): ["boat", "fish", "wave"],
        (40, 40): ["peak", "rock", "snow"],
    }
    posts = [
        (f"2024-01-01 {hour:02}:00", point, " ".join(rng.choices(vocabulary, k=30)))
        for point, vocabulary in vocabularies.items()
        for hour in range(24)
    ]
    result = rows(
        topics.fit_spatiotemporal_topics(
            make_posts(spark, *posts), topics=2, label_words=3
        )
    )
    assert len(result) == 2 * len(posts) and sum(
        row.share for row in result
    ) == pytest.approx(48)
    expected = {
        plain.geohash(*point)[:4]: vocabulary
        for point, vocabulary in vocabularies.items()
    }
    for row in result:
        assert row.strongest == (
            sorted(row.topic_words.split()) == expected[row.geohash]
        )
        assert row.strongest == (row.share > 0.9)


def test_topics_cover_all_tokens_per_area_and_hour(spark, tables):
    doc_lengths = Counter(
        (t.geohash[:4], t.minute.replace(minute=0)) for t in tables.tokens
    )
    result = rows(models.place_time_topics(spark, tables.folder))
    assert sorted((*r[:2], r.tokens) for r in result if r.strongest) == sorted(
        (*doc_key, n) for doc_key, n in doc_lengths.items()
    )
    assert len(result) == 8 * len(doc_lengths)
    assert sum(row.share for row in result) == pytest.approx(len(doc_lengths))
    labels = {word for row in result for word in row.topic_words.split(" ")}
    assert len(labels) > 24 and labels <= {token.word for token in tables.tokens}
