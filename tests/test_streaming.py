"""Batch-by-batch streaming job tests, restarting before each batch. All messages are synthetic."""

import json
from datetime import timedelta
from functools import partial
from itertools import combinations_with_replacement, product
from random import Random

import pytest

from tests import plain
from tests.support import SITE_A, SITE_B, at, make_search_log, rows
from wordatlas.jobs.index import compact_index, storage_report
from wordatlas.jobs.maintenance import compact_store, read_live_table
from wordatlas.operators.messages import parse_posts
from wordatlas.operators.requests import valid_requests
from wordatlas.queries import streams
from wordatlas.sources.index import read_counts, read_index, read_rejects
from wordatlas.sources.statuses import read_statuses
from wordatlas.sources.store import Store, partition_of
from wordatlas.sources.wire import Channel, read_wire_stream
from wordatlas.streaming import counts, episodes, ingest, places, producer, searches
from wordatlas.streaming.runner import DAILY_LAYOUT, commit_batch


class StreamingJobRunner:
    """Run a streaming job on a message directory, restarting it for each input batch."""

    def __init__(self, spark, base_dir, start, parsed: bool = True):
        self.spark = spark
        self.start = start
        self.parsed = parsed
        self.inbox = base_dir / "inbox"
        self.folder = base_dir / "output"
        self.path = str(self.folder)
        self.inbox.mkdir()

    def feed(self, *messages: str) -> None:
        (self.inbox / f"{len(list(self.inbox.iterdir()))}.txt").write_text(
            "\n".join(messages)
        )
        self.run()

    def run(self) -> None:
        stream = read_wire_stream(self.spark, Channel.folder(self.inbox))
        stream = parse_posts(stream) if self.parsed else stream
        self.start(stream, path=self.path, every=None).awaitTermination()

    def replay_last_batch(self) -> None:
        """Simulate a crash between the last batch's write and checkpoint commit, then restart."""
        last_commit = max((self.folder / "_checkpoint/commits").glob("[0-9]"))
        for file in last_commit.parent.glob(f"*{last_commit.name}*"):
            file.unlink()
        self.run()
        assert last_commit.exists()


def post(time: str, text: str, site=SITE_A) -> str:
    return plain.make_message(f"2024-01-01 {time}:00"[:19], site, text)


def test_ingest_with_late_rows_replays_and_compaction(spark, tmp_path):
    job = StreamingJobRunner(spark, tmp_path, ingest.start_index, parsed=False)
    first_batch = [post("10:00", "rain rain"), "not JSON", post("10:00", "", SITE_B)]
    job.feed(*first_batch)
    job.feed(post("23:00", "sun"), post("10:00", "Raining"))
    job.replay_last_batch()
    assert rows(storage_report(spark, job.path))[0][1:] == (3, 4, 2, 1)

    assert compact_index(spark, job.path) == ["2024-01-01"]
    assert compact_index(spark, job.path) == []
    assert rows(storage_report(spark, job.path))[0][1:] == (2, 4, 2, 1)

    replay_df = spark.createDataFrame(
        [(value,) for value in first_batch], "value string"
    )
    batch = ingest.validate_messages(replay_df, 12)
    commit_batch(Store.at(spark, job.path), batch, 0, ingest.index_writes)
    job.feed(post("10:00", "rain"))
    assert dict(rows(read_counts(spark, job.path).select("word", "n"))) == {
        "rain": 4,
        "sun": 1,
    }
    assert read_index(spark, job.path).cells.count() == 2
    (reject,) = rows(read_rejects(spark, job.path))
    assert reject[:2] == ("bad_record", "not JSON")
    assert reject.origin.endswith("inbox/0.txt") and reject.arrived_at is not None


def test_committed_batches_are_readable_during_ingest(spark, tmp_path):
    job = StreamingJobRunner(spark, tmp_path, None)
    (job.inbox / "first.txt").write_text(post("10:00", "rain"))
    query = ingest.start_index(
        read_wire_stream(spark, Channel.folder(job.inbox)), job.path
    )
    try:
        query.processAllAvailable()
        assert query.isActive and read_counts(spark, job.path).count() == 1
    finally:
        query.stop()


def test_resume_fails_when_checkpoint_is_missing(spark, tmp_path):
    job = StreamingJobRunner(spark, tmp_path, places.start_cells)
    store = Store.ensure(spark, job.path, kind=places.SEEN_CELLS, precision=12)
    store.commit(applied={"stream": 7})
    with pytest.raises(FileNotFoundError, match="cannot resume"):
        job.run()


def test_cells_are_deduplicated_across_batches_and_replays(spark, tmp_path):
    job = StreamingJobRunner(spark, tmp_path, places.start_cells)
    job.feed(post("10:00", ""), post("10:01", "rain"))
    job.replay_last_batch()
    job.feed(post("10:02", "rain"), post("09:00", "rain", SITE_B))
    actual = sorted(row.geohash for row in places.read_cells(spark, job.path).collect())
    assert actual == [plain.geohash(*SITE_B), plain.geohash(*SITE_A)]


def test_retry_after_failed_commit_does_not_double_count(spark, tmp_path, monkeypatch):
    job = StreamingJobRunner(spark, tmp_path, counts.start_word_counts)
    job.feed(post("10:00", "rain sun"))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(Store, "commit", lambda *_, **__: 1 / 0)
        job.feed(post("10:00", "rain"))
    job.run()
    compact_store(spark, job.path)
    counts_df = counts.read_word_counts(spark, job.path).select("word", "n")
    assert sorted(rows(counts_df)) == [("rain", 2), ("sun", 1)]


def test_minute_window_closes_after_ten_minute_watermark_delay(spark, tmp_path):
    def read_closed_minutes() -> list:
        return rows(spark.read.schema(counts.CLOSED_MINUTES_SCHEMA).parquet(job.path))

    job = StreamingJobRunner(spark, tmp_path, counts.start_closed_minutes)
    job.feed(post("10:00", "rain"), post("10:10:59", "sun"), post("23:00", "a b"))
    assert read_closed_minutes() == []
    job.feed(post("10:00:59", "rain"), post("10:11", "sun"))
    assert read_closed_minutes() == [("rain", at("2024-01-01 10:00"), 2)]
    job.feed(post("10:00", "rain too late"))
    assert rows(read_live_table(spark, job.path)) == read_closed_minutes()
    assert read_closed_minutes() == [("rain", at("2024-01-01 10:00"), 2)]


def test_closed_minutes_include_all_on_time_tokens(spark, tables):
    posts = sorted(
        (p for p in tables.message_posts if plain.words(p.text)), key=lambda p: p[0]
    )
    delay = at("2024-01-01 00:10") - at("2024-01-01")
    max_ts = posts[0].ts
    max_ts_by_arrival = {}
    for record in posts:
        max_ts = max_ts_by_arrival[record.arrived_at] = max(max_ts, record.ts)
    bounds = {}
    for word, _, minute, source_post in tables.message_tokens:
        if minute + delay * 1.1 <= max_ts:
            lower, upper = bounds.get((word, minute), (0, 0))
            on_time = (
                source_post.ts >= max_ts_by_arrival[source_post.arrived_at] - delay
            )
            bounds[word, minute] = lower + on_time, upper + 1

    emitted = rows(streams.stream_closed_minutes(spark, tables.folder))
    actual = {row[:2]: row.n for row in emitted}
    assert len(actual) == len(emitted) and set(actual) <= set(bounds)
    assert all(
        lower <= actual.get(key, 0) <= upper for key, (lower, upper) in bounds.items()
    )


def test_late_post_merges_two_episodes(spark, tmp_path):
    def collect_episodes() -> list:
        stored = rows(episodes.read_episodes(spark, job.path))
        return sorted(
            (f"{e.first_minute:%H:%M}", f"{e.last_minute:%H:%M}", e.n) for e in stored
        )

    job = StreamingJobRunner(spark, tmp_path, episodes.start_episodes)
    job.feed(
        post("10:00", "fog fog fog"), post("10:20", "fog"), post("10:31", "fog fog fog")
    )
    assert collect_episodes() == [("10:00", "10:00", 3), ("10:31", "10:31", 3)]
    job.feed(post("10:10", "fog"))
    assert collect_episodes() == [("10:00", "10:20", 5), ("10:31", "10:31", 3)]
    job.feed(post("10:00", "fog"), post("10:31", "fog"))
    compact_store(spark, job.path)
    assert collect_episodes() == [("10:00", "10:20", 6), ("10:31", "10:31", 4)]


def test_saved_searches_rewrite_only_changed_results(spark, tmp_path, no_broadcasts):
    day = "2024-01-01-00-00", "2024-01-01-23-59"
    requests = valid_requests(
        make_search_log(spark, (*day, "rain"), (*day, "sun"), (*day, "of"))
    )

    def start(posts, path, every):
        return searches.start_standing_searches(posts, requests, path, every)

    job = StreamingJobRunner(spark, tmp_path, start)
    job.feed(post("10:00", "rain sun"))
    job.feed(post("09:00", "rain"), post("08:00", "rain", SITE_B))
    assert sorted(rows(searches.read_standing_searches(spark, job.path))) == [
        (0, 3, 2, at("2024-01-01 10:00")),
        (1, 1, 1, at("2024-01-01 10:00")),
        (2, 0, 0, None),
    ]
    written_df = (
        Store.at(spark, job.path).scan(searches.SEARCH_RESULTS).select("batch", "term")
    )
    assert sorted(rows(written_df)) == [(0, "rain"), (0, "sun"), (1, "rain")]


@pytest.mark.parametrize(
    "midnight, large", [("2024-01-02", False), ("1970-01-01", True)]
)
def test_saved_searches_count_distinct_cells(spark, tmp_path, request, midnight, large):
    if large:
        request.getfixturevalue("no_broadcasts")
    offsets = (
        -(2**21),
        -3000,
        -1441,
        -61,
        -60,
        -33,
        -1,
        0,
        1,
        31,
        32,
        59,
        60,
        1440,
        3000,
        2**21,
    )
    minutes = [at(midnight) + timedelta(minutes=offset) for offset in offsets]
    cases = list(product(combinations_with_replacement(minutes, 2), ["rain", "fog"]))
    log = [
        (*(f"{bound:%Y-%m-%d-%H-%M}" for bound in span), word) for span, word in cases
    ]
    requests = valid_requests(make_search_log(spark, *log))
    job = StreamingJobRunner(
        spark, tmp_path, partial(searches.start_standing_searches, requests=requests)
    )

    def compute_expected(span, word) -> tuple:
        hits = [
            (t, site)
            for t, site, text in ingested
            if text == word and span[0] <= t <= span[1]
        ]
        return (
            len(hits),
            len({site for _, site in hits}),
            max((t for t, _ in hits), default=None),
        )

    ingested, rng, sites = [], Random(0), [(float(lat), 1.0) for lat in range(12)]
    # The second batch falls within one day, so it must check surrounding days for cells already seen.
    for times in (minutes, minutes[7:13], minutes):
        batch = rng.choices(list(product(times, sites, ["rain", "fog"])), k=50)
        job.feed(
            *(plain.make_message(str(time), site, text) for time, site, text in batch)
        )
        ingested += batch
        actual = sorted(rows(read_live_table(spark, job.path)))
        assert actual == [
            (i, *compute_expected(*search)) for i, search in enumerate(cases)
        ]
        compact_store(spark, job.path)


def test_saved_searches_reject_incompatible_store_layout(spark, tmp_path):
    job = StreamingJobRunner(spark, tmp_path, start_daily_searches)
    Store.ensure(spark, job.path, kind=searches.SAVED_SEARCHES, **DAILY_LAYOUT)
    with pytest.raises(ValueError, match="was made with"):
        job.feed(post("10:00", "rain"))


def test_statuses_are_deduplicated_by_id(spark, tmp_path):
    def start(_, path, every):
        statuses = read_statuses(spark, job.inbox, streaming=True)
        return producer.start_status_deduplication(statuses, path, every)

    job = StreamingJobRunner(spark, tmp_path, start, parsed=False)
    status_1, status_2 = (json.dumps({"status_id": i, "text": "same"}) for i in (1, 2))
    job.feed(status_1, status_1)
    job.feed(status_2, status_1)
    assert sorted(row.status_id for row in spark.read.parquet(job.path).collect()) == [
        1,
        2,
    ]


def test_optional_watermark_drops_late_data(spark, tmp_path):
    job = StreamingJobRunner(
        spark, tmp_path, partial(counts.start_word_counts, watermark="1 hour")
    )
    job.feed(post("10:00", "rain"), post("12:00", "sun"))
    job.feed(post("10:00", "rain"), post("11:30", "fog"))
    counts_df = counts.read_word_counts(spark, job.path).select("word", "n")
    assert dict(rows(counts_df)) == {"rain": 1, "sun": 1, "fog": 1}


@pytest.mark.parametrize(
    "start, read",
    [
        (counts.start_top_words, counts.read_top_words),
        (places.start_heat_grid, places.read_heat_grid),
        (episodes.start_episodes, episodes.read_episodes),
    ],
)
def test_batch_without_valid_posts_leaves_results_unchanged(
    spark, tmp_path, start, read
):
    job = StreamingJobRunner(spark, tmp_path, start)
    job.feed(post("10:00", "rain rain rain"))
    before = sorted(rows(read(spark, job.path)))
    job.feed("not JSON")
    compact_store(spark, job.path)
    assert before and sorted(rows(read_live_table(spark, job.path))) == before


def start_daily_searches(posts, path, every):
    days = [
        (f"2024-01-{day}-00-00", f"2024-01-{day}-23-59", "rain")
        for day in range(10, 20)
    ]
    requests = valid_requests(make_search_log(posts.sparkSession, *days))
    return searches.start_standing_searches(posts, requests, path, every)


@pytest.mark.parametrize(
    "start, column, per_day, opened",
    [
        (start_daily_searches, "total", 1, {"2024-01-10", "2024-01-19"}),
        (counts.start_top_words, "n", 3, {"2024-01-10", "2024-01-19"}),
        (episodes.start_episodes, "n", 1, set()),
    ],
)
def test_batch_prunes_date_partitions_between_its_posts(
    spark, tmp_path, monkeypatch, no_broadcasts, start, column, per_day, opened
):
    def make_noon_message(day: int) -> str:
        return plain.make_message(f"2024-01-{day} 12:00:00", SITE_A, "rain rain rain")

    def scan_spy(store, table, folders=None):
        scanned.update(
            map(partition_of, store.folders_of(table) if folders is None else folders)
        )
        return original_scan(store, table, folders)

    job = StreamingJobRunner(spark, tmp_path, start)
    original_scan = Store.scan
    scanned = set()
    job.feed(*map(make_noon_message, range(10, 20)))
    with monkeypatch.context() as patch:
        patch.setattr(Store, "scan", scan_spy)
        job.feed(make_noon_message(19), make_noon_message(10))
    assert scanned - {""} == opened
    actual = sorted(row[column] for row in rows(read_live_table(spark, job.path)))
    assert actual == [3] * 8 * per_day + [6] * 2 * per_day


def test_episode_spans_midnight(spark, tmp_path):
    job = StreamingJobRunner(spark, tmp_path, episodes.start_episodes)
    job.feed(
        post("23:55", "fog fog"),
        plain.make_message("2024-01-02 00:05:00", SITE_A, "fog"),
    )
    (episode,) = rows(episodes.read_episodes(spark, job.path))
    assert episode[2:] == (at("2024-01-01 23:55"), at("2024-01-02 00:05"), 3)
