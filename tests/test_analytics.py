"""Edge-case tests for the word and location reports, using small synthetic datasets."""

import math
import random
from collections import Counter, defaultdict
from itertools import permutations, product

import numpy as np
import pytest

from tests import plain
from tests.support import SITE_A, make_posts, rows
from wordatlas.operators import companions, medians, places, regions, trends
from wordatlas.operators.areas import sample_map_points
from wordatlas.operators.tokens import post_words
from wordatlas.queries import cells as cell_queries
from wordatlas.queries import places as place_queries
from wordatlas.sources.tables import read_table

NOON = "2024-01-01 12:00"


def min_mean_distance(points: np.ndarray) -> float:
    """Return the lowest mean distance to the Weiszfeld estimate or one of the most common points."""
    unique_points, counts = np.unique(points, axis=0, return_counts=True)

    def compute_distances(center: np.ndarray) -> np.ndarray:
        return np.linalg.norm(unique_points - center, axis=1)

    center = points.mean(axis=0)
    for _ in range(300):
        weights = counts / np.maximum(compute_distances(center), 1e-9)
        center = weights @ unique_points / weights.sum()
    most_frequent = unique_points[np.argsort(-counts)[:30]]
    return min(counts @ compute_distances(c) for c in [center, *most_frequent]) / len(
        points
    )


def assert_medians(actual: list, tokens: list) -> None:
    vectors_by_word = defaultdict(list)
    for token in tokens:
        vectors_by_word[token.word].append(
            plain.unit_vector(token.post.lat, token.post.lon)
        )
    assert sorted(r[:2] for r in actual) == sorted(
        (w, len(v)) for w, v in vectors_by_word.items() if v[19:]
    )
    for row in actual:
        points = 6371 * np.array(vectors_by_word[row.word])
        median = row.radius_km * np.array(plain.unit_vector(row.lat, row.lon))
        assert row.radius_km <= 6371
        assert row.mean_km == pytest.approx(
            np.linalg.norm(points - median, axis=1).mean(), abs=1e-6
        )
        min_mean_km = min_mean_distance(points)
        assert row.mean_km - min_mean_km <= max(0.001 * min_mean_km, 0.01)


def test_geometric_medians_match_reference(spark, tables):
    assert_medians(
        rows(place_queries.word_median_centers(spark, tables.folder)), tables.tokens
    )


def test_geometric_medians_handle_edge_case_distributions(spark):
    rng = random.Random(0)

    def make_cluster(lat: float, lon: float, size: int, stddev_deg: float) -> list:
        return [
            (rng.gauss(lat, stddev_deg), rng.gauss(lon, stddev_deg))
            for _ in range(size)
        ]

    points_by_word = {
        "spot": [SITE_A] * 30,
        "heavy": [SITE_A] * 51 + make_cluster(-30, 150, 49, 5),
        "poles": [(90, 0), (-90, 0)] * 10,
        "valley": make_cluster(50, 0, 201, 0.1) + make_cluster(50, 3, 200, 0.1),
        "street": make_cluster(10, 10, 200, 0.0005),
        "seam": [(0, 180), (0, -180), (0.001, 179.999)] * 9 + [(0, 0)],
    }
    posts_df = make_posts(
        spark,
        *(
            (NOON, point, word)
            for word in points_by_word
            for point in points_by_word[word]
        ),
    )
    assert_medians(
        rows(medians.word_median_centers(posts_df)), plain.tokens(rows(posts_df))
    )


def test_cooccurrence_is_exact_when_posts_are_chunked(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(companions, "PAIRS_PER_STRIP", 20)
    rng = random.Random(0)
    vocab = [f"w{a}{b}" for a in "abcfhk" for b in "abcfhkmopq"]
    weights = [1 / (rank + 1) for rank in range(len(vocab))]
    texts = [rng.choices(vocab, weights, k=rng.randint(0, 9)) for _ in range(300)] + [
        vocab
    ] * 2

    doc_freq = Counter(word for text in texts for word in set(text))
    pair_counts = Counter(pair for text in texts for pair in permutations(set(text), 2))
    candidates_by_word = defaultdict(list)
    for (a, b), n in pair_counts.items():
        if n >= 3:
            candidates_by_word[a].append((-n / (doc_freq[a] + doc_freq[b] - n), -n, b))
    expected = [
        (word, rank, other_word, -n, -jaccard)
        for word, candidates in candidates_by_word.items()
        for rank, (jaccard, n, other_word) in enumerate(sorted(candidates)[:5], 1)
    ]
    posts_df = make_posts(spark, *((NOON, SITE_A, " ".join(text)) for text in texts))
    assert sorted(
        rows(companions.top_cooccurring_words(posts_df.union(posts_df)))
    ) == sorted(expected)


def test_cooccurrence_handles_posts_with_thousands_of_distinct_words(spark):
    vocab = ["".join(letters) for letters in product("abcfhkmopqrsuvw", repeat=3)]
    texts = [" ".join(vocab)] * 3 + [f"{vocab[0]} {vocab[-1]}"]
    result_df = companions.top_cooccurring_words(
        make_posts(spark, *((NOON, SITE_A, t) for t in texts)), k=1
    )
    expected = [
        (word, 1, vocab[2 if word == vocab[1] else 1], 3, 1.0) for word in vocab[1:-1]
    ]
    expected_first_and_last = [
        (vocab[0], 1, vocab[-1], 4, 1.0),
        (vocab[-1], 1, vocab[0], 4, 1.0),
    ]
    assert sorted(rows(result_df)) == sorted(expected + expected_first_and_last)


def test_regions_connect_across_antimeridian_but_not_poles(spark):
    points = [(0.001, 179.999), (-0.001, -179.999), (90, 10), (90, -170), (-90, 10)]
    result_df = regions.busy_regions(
        make_posts(spark, *((NOON, point, None) for point in points * 3))
    )
    cells = [plain.geohash(*point)[:6] for point in points]
    expected = {cell: (cell, 1) for cell in cells} | dict.fromkeys(
        cells[:2], (min(cells[:2]), 2)
    )
    assert {
        row.geohash: (row.region, row.region_cells) for row in rows(result_df)
    } == expected


def test_correlation_excludes_words_with_constant_share(spark):
    texts = [
        "flat flat rain wet sun sun",
        "flat flat rain wet rain wet",
        "flat sun sun",
    ]
    posts = [
        (f"2024-01-01 0{hour}:00", SITE_A, text) for hour, text in enumerate(texts)
    ] * 10
    result_df = trends.correlated_words(post_words(make_posts(spark, *posts)))
    assert rows(result_df) == [("rain", "wet", pytest.approx(1))]


def test_cell_similarity_ignores_words_present_in_every_cell(spark):
    texts = {
        (10, 10): "the rain",
        (20, 20): "the rain",
        (30, 30): "the sun",
        (40, 40): "the",
    }
    posts_df = make_posts(
        spark, *((NOON, point, f"{text} " * 100) for point, text in texts.items())
    )
    assert sorted(row.similarity for row in rows(places.similar_cells(posts_df))) == [
        0
    ] * 5 + [1]


def test_stratified_sample_preserves_every_cell_and_its_total_weight(spark, tables):
    posts_by_cell = defaultdict(set)
    for post in tables.posts:
        posts_by_cell[plain.geohash(post.lat, post.lon)[:5]].add(
            (post.post_id, post.lat, post.lon)
        )
    sample = sorted(rows(cell_queries.sample_map_points(spark, tables.folder)))
    assert len({row.post_id for row in sample}) == len(sample)
    assert Counter(row.geohash for row in sample) == {
        c: min(len(p), 50) for c, p in posts_by_cell.items()
    }

    in_first_half = []
    for row in sample:
        sorted_posts = sorted(posts_by_cell[row.geohash])
        index = sorted_posts.index((row.post_id, row.lat, row.lon))
        assert row.weight == len(sorted_posts) / min(len(sorted_posts), 50)
        in_first_half += [index < len(sorted_posts) // 2] * (len(sorted_posts) > 50)
    assert abs(sum(in_first_half) - len(in_first_half) / 2) <= 2.5 * math.sqrt(
        len(in_first_half)
    )

    reordered_df = read_table(spark, tables.folder, "posts").orderBy("lon")
    assert sorted(rows(sample_map_points(reordered_df))) == sample
