"""The precision profile is exact and shuffles posts rather than tokens. All posts are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import timestamp_seconds

from tests.support import SITE_A, at, make_posts, rows
from wordatlas.operators import areas
from wordatlas.operators.counts import distinct_cells
from wordatlas.operators.tokens import post_tokens
from wordatlas.plans import layout
from wordatlas.sources.tables import SCHEMAS

NOON = at("2024-01-01 12:00")


@pytest.mark.parametrize("posts_per_slot", [3, 1000])
def test_profile_is_exact_for_sparse_and_hot_minutes(
    spark, tmp_path, monkeypatch, posts_per_slot
):
    lat, lon = SITE_A
    boundary_points = [
        (0.0, 0.0),
        (-1e-300, 0.0),
        (0.0, -1e-9),
        (45.0, 45.0),
        (90.0, 180.0),
        (-90.0, -180.0),
    ]
    records = [
        *((n, n, NOON, lat + 3.0**-n, lon, "rain sun Rain") for n in range(18)),
        *((20 + n, n, NOON, *point, "rain") for n, point in enumerate(boundary_points)),
        *[(30, None, at("1969-12-31 23:59:30"), lat, lon, "rain")] * 2,
        (31, 1, at("1969-12-31 23:59:59"), lat + 0.01, lon, "rain"),
        (32, 1, NOON, 1.0, 1.0, None),
        (33, 1, NOON, 2.0, 2.0, ""),
        (34, 1, None, lat, lon, "timeless"),
        (35, 1, NOON, None, lon, "nowhere"),
        (36, 1, NOON, float("nan"), lon, "nowhere"),
    ]
    spark.createDataFrame(records, SCHEMAS["posts"]).coalesce(1).write.parquet(
        f"{tmp_path}/posts"
    )
    posts = spark.read.parquet(f"{tmp_path}/posts")
    tokens = rows(post_tokens(posts))
    cells = rows(distinct_cells(posts))
    expected = []
    for precision in range(1, 13):
        post_counts = list(
            Counter(
                c.geohash[:precision] for c in cells for _ in range(c.posts)
            ).values()
        )
        keys = {
            (token.word, token.geohash[:precision], token.minute) for token in tokens
        }
        expected.append(
            (
                precision,
                len(post_counts),
                post_counts.count(1),
                max(post_counts),
                len(keys),
            )
        )

    monkeypatch.setattr(areas, "POSTS_PER_SLOT", posts_per_slot)
    monkeypatch.setattr(layout, "STORED_BYTES_PER_TASK", 1000)
    assert sorted(rows(areas.precision_profile(posts))) == expected


def test_empty_input_returns_zero_counts(spark):
    actual = rows(areas.precision_profile(make_posts(spark)))
    assert sorted(actual) == [(precision, 0, 0, 0, 0) for precision in range(1, 13)]


def test_tokens_are_not_shuffled(spark, work):
    text = " ".join(f"q{a}{b}" for a in "abcdfghjkm" for b in "abcdfghjkm")
    posts = spark.range(100, numPartitions=2).selectExpr(
        "id / 2 lat", "1D lon", f"'{text}' text"
    )
    actual = work.rows(
        areas.precision_profile(posts.withColumn("ts", timestamp_seconds("lat")))
    )
    assert max(actual) == (12, 100, 100, 1, 10_000)
    assert sum(work.metric("Exchange", "shuffleRecordsWritten")) < 2_000
