"""Tests for lossless WARC round trips and capture index ordering. All pages are synthetic."""

import base64
import gzip
import hashlib
import random
from collections import Counter
from datetime import timedelta
from itertools import chain

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.support import with_conflicting_columns
from tests.support import at, rows
from wordatlas.llm import captures, queries, warc
from wordatlas.llm.columns import local_table

PAGES_SCHEMA = "page_id bigint, url string, html string, time timestamp"
NOON = at("2024-01-01 12:00:00.000123")
EDGE_CASE_PAGES = [
    (1, "http://a.test/", "same", NOON),
    (3, "http://b.test/ x\r\nWARC-Type: é", "same", at("1960-01-01")),
    (2, None, "same", None),
    (2, None, "same", None),
    (None, "", "same", NOON),
    (4, "http://c.test/", None, NOON),
    (-5, "http://c.test/", "", NOON),
    (6, "http://d.test/", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0🎉", NOON),
    (7, "http://e.test/", random.Random(0).randbytes(2_500_000).hex(), NOON),
]


def archive(spark, pages, archive_dir, **options) -> str:
    pages_df = with_conflicting_columns(
        local_table(spark, pages, PAGES_SCHEMA), "payload"
    ).repartition(3)
    warc.write_archives(pages_df, str(archive_dir), col("time"), **options)
    return str(archive_dir)


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_edge_case_pages_round_trip(spark, tmp_path, no_broadcasts):
    archive_dir = tmp_path / "a folder"
    actual = rows(
        warc.read_archives(spark, archive(spark, EDGE_CASE_PAGES, archive_dir))
    )
    revisit_targets = {1: 3, 2: 3, -5: 4}
    assert Counter(row.page_id for row in actual) == Counter(
        page[0] for page in EDGE_CASE_PAGES
    )
    for row in actual:
        _, _, html, captured_at = next(
            page for page in EDGE_CASE_PAGES if page[0] == row.page_id
        )
        payload = (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), digest(html))
        assert row.captured_at == (captured_at or at("1970-01-01"))
        assert row.refers_to == revisit_targets.get(row.page_id)
        assert (row.record_type, row.payload) == (
            ("revisit", None) if row.refers_to else ("response", payload)
        )
        compressed = (archive_dir / row.archive).read_bytes()[
            row.offset : row.offset + row.length
        ]
        header, _, body = gzip.decompress(compressed).partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n")
        assert header.endswith(b"Content-Length: %d" % (len(body) - 4))
    assert {"about:blank", "http://b.test/%20x%0D%0AWARC-Type:%20%C3%A9"} < {
        row.url for row in actual
    }
    with pytest.raises(FileExistsError):
        archive(spark, EDGE_CASE_PAGES, archive_dir)


def test_small_payloads_are_not_deduplicated_and_unlisted_files_are_ignored(
    spark, tmp_path
):
    archive_dir = archive(spark, EDGE_CASE_PAGES[:7], tmp_path, min_revisit_bytes=4)
    listed_file = next(tmp_path.glob("*.warc.gz"))
    (tmp_path / "of-a-lost-attempt.warc.gz").write_bytes(listed_file.read_bytes()[:-9])
    type_counts = Counter(
        row.record_type for row in rows(warc.read_archives(spark, archive_dir))
    )
    assert type_counts == {"revisit": 3, "response": 4}
    listed_file.write_bytes(listed_file.read_bytes()[:-9])
    with pytest.raises(Exception, match="ends inside the record"):
        warc.read_archives(spark, archive_dir).count()


def test_histories_are_ordered_across_runs_and_ranges(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    hosts = ["hot"] * 20 + [f"www.h{i}" for i in range(30)]
    pages = [
        (
            i,
            f"http://{rng.choice(hosts)}.test/",
            rng.choice("ab"),
            NOON + timedelta(rng.randint(0, 30)),
        )
        for i in range(600)
    ]
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 20_000)
    monkeypatch.setattr(captures, "CAPTURES_PER_RUN", 37)
    monkeypatch.setattr(captures, "CAPTURES_PER_RANGE", 50)
    actual = rows(
        captures.build_capture_histories(spark, archive(spark, pages, tmp_path))
    )

    expected = []
    visit_counts = Counter()
    previous_html = {}
    for key, _, page_id, html in sorted(
        (captures.url_key(p[1]), p[3], p[0], p[2]) for p in pages
    ):
        expected.append(
            (
                key,
                len(expected),
                visit_counts[key],
                previous_html.get(key) != html,
                page_id,
            )
        )
        visit_counts[key], previous_html[key] = visit_counts[key] + 1, html
    assert sorted(row[:5] for row in actual) == expected
    assert len({row.archive for row in actual}) > 6


def test_reads_third_party_archives(spark, tmp_path):
    def make_record(
        record_type: str, day: int, block: bytes, extra_headers: str = ""
    ) -> bytes:
        header = (
            f"WARC/1.0\r\nwarc-type:{record_type}\r\nWARC-Record-ID: <urn:uuid:{day}>\r\n{extra_headers}"
            f"WARC-Date: 2024-01-0{day}T00:00:00Z\r\nWARC-Target-URI: <http://a.test/>\r\n"
            f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
        )
        return gzip.compress(header.encode() + block + b"\r\n\r\n")

    http_header = b"HTTP/1.0 200 OK\r\nX: \xff\r\n\r\n"
    digest_header = f"WARC-Payload-Digest: sha1:{digest('a')}\r\n"
    later_records = make_record("response", 3, http_header + b"b") + make_record(
        "revisit", 2, b"", digest_header
    )
    (tmp_path / "0.warc.gz").write_bytes(later_records)
    (tmp_path / "1.warc.gz").write_bytes(
        make_record("request", 1, b"GET")
        + make_record("response", 1, http_header + b"a")
    )
    histories_df = captures.build_capture_histories(spark, str(tmp_path))
    histories_df = histories_df.select(
        "visit_no", "changed", "page_id", "payload_bytes"
    )
    assert sorted(rows(histories_df)) == [
        (0, True, None, 1),
        (1, False, None, None),
        (2, True, None, 1),
    ]
    (tmp_path / "2.warc.gz").write_bytes(
        make_record("response", 4, http_header + b"corrupted", digest_header)
    )
    with pytest.raises(Exception, match="does not match its digest"):
        warc.read_archives(spark, str(tmp_path)).count()


def test_handles_empty_input(spark, tmp_path):
    archive_dir = archive(spark, [], tmp_path)
    assert rows(warc.read_archives(spark, archive_dir)) == []
    assert rows(captures.build_capture_histories(spark, archive_dir)) == []


def test_archived_captures_query_matches_archive_contents(spark, tmp_path):
    local_table(spark, EDGE_CASE_PAGES[:4], PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    actual = sorted(row[:5] for row in rows(queries.archived_captures(spark, tmp_path)))
    revisits = [(page_id, 4, digest("same"), "revisit", 3) for page_id in (1, 2, 2)]
    assert actual == [*revisits, (3, 4, digest("same"), "response", None)]


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(captures.merge_runs(runs)) == sorted(chain(*runs))


@pytest.mark.parametrize(
    "url, key",
    [
        ("http://www.Example.org/a?y&x#top", "org,example)/a?x&y"),
        ("https://user@blog.example.org:443", "org,example,blog)/"),
        ("http://example.org:8080?q", "org,example:8080)/?q"),
        ("About:Blank", "about:blank"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert captures.url_key(url) == key
