"""Stored tables stay consistent under replays, interruptions and concurrent jobs."""

import math
from collections import Counter
from itertools import count
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests import plain
from tests.support import SITE_A, SITE_B, make_posts, rows
from wordatlas.jobs import index as jobs
from wordatlas.jobs.compaction import FOLDERS_PER_TIER, compact, compact_tiers
from wordatlas.jobs.rollups import LEVELS, read_roll_up, roll_up_index
from wordatlas.operators.counts import grand_total, sum_by
from wordatlas.operators.timelines import word_total
from wordatlas.sources.files import Location
from wordatlas.sources.index import read_counts, read_index
from wordatlas.sources.store import ConcurrentModificationError, Store, Table
from wordatlas.streaming.ingest import index_messages
from wordatlas.streaming.runner import commit_batch

SUMS = Table(
    "sums", "key int, n bigint", order=("key",), combine=lambda df: sum_by(df, "key")
)


def add(store: Store, n: int, **commit_kwargs) -> Store:
    df = store.root.spark.sql(f"SELECT 1 AS key, {n}L AS n")
    return store.commit(store.stage({SUMS: df}), **commit_kwargs)


def read_word_totals(spark, path) -> dict[str, int]:
    return dict(rows(sum_by(read_counts(spark, path), "word")))


def interrupted(*_args, **_kwargs):
    raise InterruptedError


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store.ensure(spark, str(tmp_path), kind="sums")


def test_readers_have_snapshot_isolation(store):
    snapshot = add(store, 1)
    snapshot.stage({SUMS: snapshot.scan(SUMS)})
    add(snapshot, 10)
    assert rows(store.read(SUMS)) == []
    assert rows(snapshot.read(SUMS)) == [(1, 1)]
    assert rows(store.latest().read(SUMS)) == [(1, 11)]


def test_store_opens_at_latest_version(spark, store):
    for _ in range(20):
        store = store.commit()
        assert Store.at(spark, store.root.path).version == store.version


def test_source_offset_is_applied_once_across_writers(store):
    add(store, 1, applied={"source": 0})
    assert rows(add(store, 1, applied={"source": 0}).read(SUMS)) == [(1, 1)]


def test_compaction_preserves_concurrent_appends(store):
    before = add(add(store, 1), 10)
    add(before, 100)
    after = compact(before, [SUMS])
    assert sorted(rows(after.scan(SUMS))) == [(1, 11), (1, 100)]
    assert set(after.unused_folders()) == {
        f"{store.root.path}/{f}" for f in before.folders
    }
    with pytest.raises(ConcurrentModificationError):
        compact(before, [SUMS])


def test_compaction_that_changes_totals_is_not_committed(store):
    lossy_table = Table(
        SUMS.name, SUMS.schema, order=SUMS.order, combine=lambda df: df.distinct()
    )
    with pytest.raises(RuntimeError, match="would change 2 to 1"):
        compact(add(add(store, 1), 1), [lossy_table], checks={lossy_table: grand_total})
    assert rows(store.latest().read(SUMS)) == [(1, 2)]


def test_commit_batch_compacts_batches_and_ignores_replays(spark, store):
    batch_df = spark.sql("SELECT 1 AS key, 1L AS n")
    for batch_id in [*range(2 * FOLDERS_PER_TIER), 3]:
        store = commit_batch(store, batch_df, batch_id, SUMS)
        assert len(store.folders) < FOLDERS_PER_TIER
    assert rows(store.latest().read(SUMS)) == [(1, 2 * FOLDERS_PER_TIER)]


def test_interrupted_or_conflicting_tiered_compaction_is_noop(store, monkeypatch):
    for _ in range(FOLDERS_PER_TIER):
        store = add(store, 1)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Store, "commit", interrupted)
        compact_tiers(store, [SUMS])
    assert store.latest() is store
    compacted = compact(store, [SUMS])
    assert compact_tiers(store, [SUMS]).folders == compacted.folders
    assert rows(store.latest().scan(SUMS)) == [(1, FOLDERS_PER_TIER)]


def test_folder_count_and_manifest_size_grow_logarithmically_with_commits(
    store, tmp_path, monkeypatch
):
    """Use real commits with mocked writes: each batch reports 1 MiB but contains no rows."""
    sizes_mib = {}
    write_ids = count()
    num_batches = 520

    def fake_write(size_mib: int) -> list[str]:
        sizes_mib[name := f"write={next(write_ids)}"] = size_mib
        return [f"sums/{name}"]

    def fake_scan(_store, _table, folders):
        return Mock(
            **{"hint.return_value": sum(sizes_mib[folder[5:]] for folder in folders)}
        )

    monkeypatch.setattr(
        Location, "size", lambda self: sizes_mib[self.path.rpartition("/")[2]] * 2**20
    )
    monkeypatch.setattr(Store, "scan", fake_scan)
    monkeypatch.setattr(Store, "stage", lambda _, writes: fake_write(*writes.values()))
    num_tiers = math.ceil(math.log(num_batches, FOLDERS_PER_TIER))
    for batch_id in range(num_batches):
        store = compact_tiers(
            store.commit(fake_write(1), applied={"stream": batch_id}), [Table("sums")]
        )
        assert len(store.folders) < FOLDERS_PER_TIER * num_tiers
    assert (
        sum(store.sizes.values()) == num_batches * 2**20
        and sum(sizes_mib.values()) <= num_tiers * num_batches
    )
    assert (
        max(file.stat().st_size for file in tmp_path.glob("_manifests/*.json")) < 2000
    )


def test_mismatched_settings_are_rejected(spark, store):
    with pytest.raises(ValueError, match="was made with"):
        Store.ensure(spark, store.root.path, kind="something else")


def test_rebuild_replaces_index_and_normalization_profile(spark, tmp_path):
    path = str(tmp_path)
    jobs.build_index(make_posts(spark, ("2023-05-05", SITE_B, "stale")), path)
    posts = make_posts(spark, ("2024-01-01", SITE_A, "Credited credit"))
    jobs.build_index(posts, path, precision=6, profile="clean")
    index = read_index(spark, path)
    assert rows(index.counts.select("word", "geohash", "n")) == [
        ("credit", "u10j72", 2)
    ]
    assert rows(index.cells) == [("u10j72",)]
    assert (
        word_total(index, "CREDITED", "2024-01-01-00-00", "2024-01-01-00-00")
        .first()
        .total
        == 2
    )


def test_backfill_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "index")
    archive = str(tmp_path / "archive")
    messages = [
        (plain.make_message(f"2024-01-0{day} 00:00:00", SITE_A, "rain"),)
        for day in (1, 2)
    ]
    index_messages(spark.createDataFrame(messages, "value string"), path, "first")
    posts = make_posts(
        spark, ("2024-01-01", SITE_A, "rain sun"), ("2024-01-01", SITE_B, None)
    )
    posts.write.parquet(archive)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Store, "commit", interrupted)
        jobs.backfill_index(spark, archive, path)
    assert read_word_totals(spark, path) == {"rain": 2}

    assert jobs.backfill_index(spark, archive, path)
    assert not jobs.backfill_index(spark, f"file://{archive}/", path)
    actual = Counter(
        (row.word, row.minute.day, row.n) for row in rows(read_counts(spark, path))
    )
    assert actual == Counter([("rain", 1, 2), ("sun", 1, 1), ("rain", 2, 1)])
    assert read_index(spark, path).cells.count() == 2

    posts.write.mode("append").parquet(archive)
    with pytest.raises(ValueError, match="has changed"):
        jobs.backfill_index(spark, archive, path)
    with pytest.raises(ValueError, match="is fed by"):
        jobs.build_index(posts, path)


def test_backfill_skips_files_already_ingested_via_another_path(spark, tmp_path):
    path = str(tmp_path / "index")
    archive = tmp_path / "an archive"
    jobs.build_index(make_posts(spark, ("2024-01-01", SITE_A, "rain")), path)
    make_posts(spark, ("2024-01-01", SITE_A, "rain")).coalesce(1).write.parquet(
        str(archive)
    )
    (file,) = archive.glob("*.parquet")
    assert jobs.backfill_index(spark, str(file), path)
    assert not jobs.backfill_index(spark, str(archive), path)
    assert read_word_totals(spark, path) == {"rain": 2}

    make_posts(spark, ("2024-01-01", SITE_A, "sun")).write.mode("append").parquet(
        str(archive)
    )
    assert jobs.backfill_index(spark, f"file://{archive}", path)
    assert read_word_totals(spark, path) == {"rain": 2, "sun": 1}


def test_roll_up_overwrites_only_selected_days(spark, tmp_path):
    index_path = str(tmp_path / "index")
    roll_up_path = str(tmp_path / "roll-ups")
    for text, days in (("old", None), ("new new", ["2024-01-02"])):
        posts = [
            (f"2024-01-0{day} 0{hour}:30", SITE_A, text)
            for day in (1, 2)
            for hour in (1, 2)
        ]
        jobs.build_index(make_posts(spark, *posts), index_path)
        roll_up_index(spark, index_path, roll_up_path, days)
    coarsest = read_roll_up(spark, roll_up_path, LEVELS[-1]).select(
        F.day("day"), "word", "geohash", "n"
    )
    assert sorted(rows(coarsest)) == [(1, "old", "u10", 2), (2, "new", "u10", 4)]
