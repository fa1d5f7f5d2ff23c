"""Tests for rollup searches, expiry and retraction on small indexes. All messages are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests import plain
from tests.support import SITE_A, SITE_B, at, rows
from wordatlas.jobs import rollups
from wordatlas.jobs.index import (
    compact_index,
    find_high_volume_authors,
    retract_authors,
)
from wordatlas.operators.index import ExpiredMinutesError
from wordatlas.operators.maps import word_map
from wordatlas.operators.timelines import word_total
from wordatlas.sources.index import COUNTS, read_counts, read_index
from wordatlas.sources.store import ConcurrentModificationError, Store
from wordatlas.sources.tables import SCHEMAS
from wordatlas.streaming.ingest import index_messages


def messages(spark, *posts):
    """Build a message DataFrame from ``(day and time in January, site, text, author)`` tuples."""
    values = [
        (plain.make_message(f"2024-01-{t}:00", site, text, id=author),)
        for t, site, text, author in posts
    ]
    return spark.createDataFrame(values, "value string").coalesce(1)


def make_area_search_log(spark, *searches):
    records = [(i, at("2024-01-01"), *search) for i, search in enumerate(searches)]
    return spark.createDataFrame(records, SCHEMAS["area_requests"]).coalesce(1)


def interrupted(*_args, **_kwargs):
    raise InterruptedError


@pytest.fixture
def paths(spark, tmp_path) -> tuple[str, str]:
    """Return paths to a four-day index (one ``rain`` each noon) and rollups of days 1, 2 and 4."""
    index_path = str(tmp_path / "index")
    rollup_path = str(tmp_path / "roll-ups")
    posts = [(f"0{day} 12:00", SITE_A, "rain", "1") for day in (1, 2, 3, 4)]
    index_messages(messages(spark, *posts), index_path, "first")
    rollups.roll_up_index(
        spark, index_path, rollup_path, ["2024-01-01", "2024-01-02", "2024-01-04"]
    )
    return index_path, rollup_path


def test_search_range_is_split_into_coarsest_periods(spark, paths):
    log = make_area_search_log(
        spark,
        ("2024-01-01-22-59", "2024-01-03-00-00", "Raining", "u10"),
        ("2024-01-02-00-00", "2024-01-02-23-59", "rain", "u10j"),
        ("2024-01-03-00-00", "2024-01-03-23-59", "rain", "u10j72"),
        ("2024-01-04-12-00", "2024-01-04-12-59", "rain", None),
        ("2024-01-04-12-00", "2024-01-04-12-00", "rain", "g"),
        ("2024-01-04-12-00", "2024-01-04-12-00", "rain", "U"),
    )
    assert sorted(rows(rollups.search_roll_ups(log, *paths))) == [
        (0, at("2024-01-01 22:59"), 1, "minute", 0),
        (0, at("2024-01-01 23:00"), 60, "p5_hour", 0),
        (0, at("2024-01-02"), 1440, "p3_day", 1),
        (0, at("2024-01-03"), 1, "minute", 0),
        (1, at("2024-01-02"), 1440, "p5_day", 1),
        (2, at("2024-01-03"), 1440, "minute", 1),
        (3, at("2024-01-04 12:00"), 60, "p5_hour", 1),
        (4, at("2024-01-04 12:00"), 1, "minute", 0),
    ]
    missing_day_log = make_area_search_log(
        spark, ("2024-01-03-00-00", "2024-01-03-23-59", "rain", "")
    )
    with pytest.raises(ValueError, match="lacks the roll-ups of 2024-01-03"):
        rollups.search_roll_ups(missing_day_log, *paths)


def test_expiry_drops_only_reconciled_days_and_preserves_counts(
    spark, paths, monkeypatch
):
    index_path, rollup_path = paths
    index_messages(
        messages(spark, ("02 12:00", SITE_A, "rain", "1")),
        index_path,
        "makes a day stale",
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "commit", interrupted)
        rollups.expire_index(spark, index_path, rollup_path, "2024-01-04")
    (first_day_dir,) = Store.at(spark, index_path).folders_of(COUNTS, ["2024-01-01"])
    assert rollups.expire_index(spark, index_path, rollup_path, "2024-01-04") == [
        "2024-01-01"
    ]
    assert rollups.expire_index(spark, index_path, rollup_path, "2024-01-04") == []
    assert (
        f"{index_path}/{first_day_dir}" in Store.at(spark, index_path).unused_folders()
    )

    index_messages(
        messages(spark, ("01 12:00", SITE_A, "rain", "1")), index_path, "comes late"
    )
    word_index = read_index(spark, index_path)
    assert (
        word_total(word_index, "rain", "2024-01-02-00-00", "2024-01-09-00-00")
        .first()
        .total
        == 4
    )
    with pytest.raises(ExpiredMinutesError, match="2024-01-01"):
        word_total(word_index, "rain", "2023-12-30-00-00", "2024-01-02-00-00")
    with pytest.raises(ExpiredMinutesError, match="2024-01-01"):
        rollups.search_roll_ups(
            make_area_search_log(spark, (*["2024-01-01-12-00"] * 2, "rain", "")), *paths
        )

    for expired_days in (["2024-01-01"], []):
        rollups.roll_up_index(spark, index_path, rollup_path)
        daily_df = rollups.read_roll_up(spark, rollup_path, rollups.LEVELS[-1]).select(
            F.day("day"), "n"
        )
        assert dict(rows(daily_df)) == {1: 2, 2: 2, 3: 1, 4: 1}
        assert (
            rollups.expire_index(spark, index_path, rollup_path, "2024-01-02")
            == expired_days
        )


def test_author_retraction_is_idempotent(spark, tmp_path, monkeypatch):
    def retract(df, *authors: str) -> int:
        return retract_authors(
            df, path, spark.createDataFrame(zip(authors), "user_id string")
        )

    def collect_counts() -> dict:
        return dict(rows(read_counts(spark, path).select("word", "n")))

    path = str(tmp_path)
    posts = [("01 12:00", SITE_A, "rain", author) for author in ("1", "01", "2", None)]
    batch_df = messages(spark, *posts, ("01 12:00", SITE_B, "spam spam", "1"))
    index_messages(batch_df, path, "first")
    with pytest.raises(ValueError, match="has not counted"):
        retract(batch_df.union(batch_df), "1")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "commit", interrupted)
        retract(batch_df, "1")
    assert collect_counts() == {"rain": 4, "spam": 2}

    stale_store = Store.at(spark, path)
    assert [
        retract(batch_df, "1"),
        retract(batch_df, "1", "2"),
        retract(batch_df, "2"),
    ] == [1, 1, 0]
    with monkeypatch.context() as patch, pytest.raises(ConcurrentModificationError):
        patch.setattr(Store, "open", lambda *_: stale_store)
        retract(batch_df, "1")
    assert collect_counts() == {"rain": 2}
    assert rows(word_map(read_index(spark, path), "spam", "2024-01-01-12-00")) == []

    index_messages(batch_df, path, "first")
    index_messages(messages(spark, *posts[:2]), path, "second")
    compact_index(spark, path)
    assert collect_counts() == {"rain": 3}


def test_high_volume_authors_must_exceed_share_threshold(spark):
    posts = spark.createDataFrame(
        zip(["a"] * 3 + ["b"] * 2 + [None] * 195), "user_id string"
    )
    assert rows(find_high_volume_authors(posts)) == [("a",)]
