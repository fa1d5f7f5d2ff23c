import math
import random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests import odd_rows, plain
from tests.support import SITE_A, make_posts, rows
from wordatlas.jobs.maps import read_posts_by_cell, store_posts_by_cell
from wordatlas.operators import cells
from wordatlas.operators.counts import distinct_cells
from wordatlas.operators.validation import validate_cells, validate_points
from wordatlas.session import session_settings
from wordatlas.sources.tables import read_table

KNOWN_GEOHASHES = {
    (57.64911, 10.40744): "u4pruydqqvj8",
    (42.6, -5.6): "ezs42e44yx96",
    (0.0, 0.0): "s00000000000",
    (-1e-20, -1e-20): "7zzzzzzzzzzz",
    (90.0, 180.0): "zzzzzzzzzzzz",
    (-90.0, -180.0): "000000000000",
    (90.0001, 0.0): None,
    (0.0, math.nan): None,
    (-math.inf, 0.0): None,
    (None, 0.0): None,
}


def encode(spark, points, precision=12) -> list:
    df = spark.createDataFrame(list(points), "lat double, lon double")
    return [row.geohash for row in cells.with_geohash(df, precision).collect()]


def test_known_geohashes(spark):
    assert encode(spark, KNOWN_GEOHASHES) == list(KNOWN_GEOHASHES.values())


@pytest.mark.parametrize("precision", [1, 2, 5, 6, 11, 12])
def test_geohash_matches_reference_near_cell_boundaries(spark, precision):
    rng = random.Random(precision)

    def sample_near_edge(limit: int) -> float:
        steps = 2 ** rng.randint(1, 30)
        edge = rng.randint(0, steps) * 2 * limit / steps - limit
        return math.nextafter(edge, rng.choice([-limit, edge, limit]))

    points = [(sample_near_edge(90), sample_near_edge(180)) for _ in range(2000)]
    assert encode(spark, points, precision) == [
        plain.geohash(*p)[:precision] for p in points
    ]


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(st.text(plain.ALPHABET, min_size=1, max_size=12), min_size=30, max_size=80)
)
def test_cell_key_center_and_bounds_round_trip(spark, geohashes):
    df = spark.createDataFrame([(geohash,) for geohash in geohashes], "geohash string")
    keyed_df = cells.from_cell_key(cells.with_cell_key(df), col("chars"), "restored")
    for cell in cells.with_cell_bounds(keyed_df).collect():
        assert (
            cell.restored
            == cell.geohash
            == plain.geohash(cell.lat, cell.lon)[: cell.chars]
        )
        assert plain.geohash(cell.south, cell.west) == cell.geohash.ljust(12, "0")
        inner_corner = math.nextafter(cell.north, -90), math.nextafter(cell.east, -180)
        assert plain.geohash(*inner_corner) == cell.geohash.ljust(12, "z")


def test_cell_centers_are_exact(spark):
    df = spark.createDataFrame(
        [("ezs42",), ("s",), ("u10j72zc7ds5",)], "geohash string"
    )
    assert rows(cells.with_cell_center(df).drop("geohash")) == [
        (42.60498046875, -5.60302734375),
        (22.5, 22.5),
        (51.55220001004636, 0.15362100675702095),
    ]


@pytest.mark.parametrize("precision", [0, 13, 5.0])
def test_rejects_invalid_precision(spark, precision):
    with pytest.raises(ValueError, match="precision"):
        distinct_cells(make_posts(spark, ("2024-01-01", SITE_A, "rain")), precision)


def test_validation_flags_drops_or_raises_on_invalid_rows(spark):
    points = spark.createDataFrame(odd_rows.POSITIONS, "lat double, lon double")
    geohashes = spark.createDataFrame(
        [("gc",), ("GC",), (None,), ("0" * 13,)], "geohash string"
    )
    for validate, df, n_valid in (
        (validate_points, points, 11),
        (validate_cells, geohashes, 1),
    ):
        statuses = [row.status for row in validate(df, "flag").collect()]
        assert (len(statuses), statuses.count("ok")) == (df.count(), n_valid)
        assert validate(validate(df, "drop"), "error").count() == n_valid
        with pytest.raises(Exception, match="invalid (point|geohash): "):
            validate(df, "error").count()
        with pytest.raises(ValueError, match="on_invalid"):
            validate(df, "ignore")


def test_stored_posts_are_sorted_by_cell_key(spark, tables, tmp_path):
    posts = read_table(spark, tables.folder, "posts")
    store_posts_by_cell(posts.limit(5), str(tmp_path))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store_posts_by_cell(posts, str(tmp_path))

    stored_df = read_posts_by_cell(spark, str(tmp_path))
    assert stored_df.columns == [*posts.columns, "geohash", "cell_key"]
    files = sorted(
        pq.read_table(file)["cell_key"].to_pylist() for file in stored_df.inputFiles()
    )
    keys = [key for file_keys in files for key in file_keys]
    valid_posts = [
        post for post in tables.rows("posts") if plain.in_range(post.lat, post.lon)
    ]
    assert len(files) > 1 and keys == sorted(keys) and len(keys) == len(valid_posts)

    n_in_cell = sum(
        plain.geohash(post.lat, post.lon).startswith("gcp") for post in valid_posts
    )
    assert read_posts_by_cell(spark, str(tmp_path), "gcp").count() == n_in_cell
    with pytest.raises(ValueError, match="geohash"):
        read_posts_by_cell(spark, str(tmp_path), "London")
