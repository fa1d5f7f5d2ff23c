"""Tests for searches on stored exact and sketch indexes built from a few synthetic messages."""

import json
from collections import Counter, defaultdict

import pytest

from tests import plain
from tests.support import SITE_A, SITE_B, at, make_search_log, make_posts, rows
from wordatlas.jobs.maps import export_map_points
from wordatlas.operators import maps, timelines
from wordatlas.operators.index import ExactIndex
from wordatlas.operators.requests import single_request, valid_requests
from wordatlas.operators.sketch import SketchSpec
from wordatlas.queries import searches
from wordatlas.sources.index import read_index
from wordatlas.sources.points import read_points_csv, write_points_csv
from wordatlas.streaming.ingest import index_messages

MESSAGES = [
    plain.make_message("2022-12-20 18:58:10", SITE_A, "rain rain"),
    plain.make_message("2022-12-20 18:58:59", SITE_B, "Raining"),
    plain.make_message("2022-12-20 19:00:00", SITE_A, "rain"),
    plain.make_message("2022-12-20 19:01:59", SITE_B, "rain sun"),
    plain.make_message("2022-12-20 19:02:00", SITE_A, "rain"),
    plain.make_message("2022-12-25 10:00:00", SITE_A, "rain"),
]
START = "2022-12-20-18-58"
END = "2022-12-20-19-01"
CENTER_A = (51.55220001004636, 0.15362100675702095)
CENTER_B = (51.34750002063811, -0.19649913534522057)

# Reference map output: (coordinates, occurrence count, CSV line exported for each occurrence).
KNOWN_MAP_POINTS = [
    ((51.605284, -0.174721), 1, "51.60528394393623,-0.17472093924880028"),
    ((51.603441, -0.253957), 1, "51.60344093106687,-0.2539570815861225"),
    ((51.529235, 0.104454), 2, "51.52923493646085,0.10445410385727882"),
    ((51.5522, 0.153621), 3, "51.55220001004636,0.15362100675702095"),
    ((51.54511, 0.165546), 2, "51.54510992579162,0.16554610803723335"),
    ((51.537106, 0.077044), 2, "51.53710604645312,0.07704393938183784"),
    ((51.48758, -0.139138), 2, "51.48758006282151,-0.1391380839049816"),
    ((51.535612, 0.079154), 1, "51.53561205603182,0.07915416732430458"),
    ((51.592176, -0.212927), 1, "51.59217598848045,-0.21292699500918388"),
    ((51.488704, 0.046034), 1, "51.48870407603681,0.046033915132284164"),
    ((51.536207, -0.033004), 4, "51.53620700351894,-0.03300407901406288"),
    ((51.3475, -0.196499), 2, "51.34750002063811,-0.19649913534522057"),
]


@pytest.fixture(scope="module")
def paths(spark, tmp_path_factory) -> dict[str, str]:
    messages = spark.createDataFrame([(value,) for value in MESSAGES], "value string")
    index_paths = {
        kind: str(tmp_path_factory.mktemp(kind)) for kind in ("exact", "sketch")
    }
    index_messages(messages, index_paths["exact"], "first")
    index_messages(messages, index_paths["sketch"], "first", sketch=SketchSpec())
    return index_paths


@pytest.fixture(params=["exact", "sketch"])
def index(spark, paths, request):
    return read_index(spark, paths[request.param])


def test_timeline_sums_all_cells_across_hour_boundary(index):
    assert rows(timelines.word_timeline(index, "Raining", START, END)) == [
        (at("2022-12-20 18:58"), 3, 5),
        (at("2022-12-20 18:59"), 0, 5),
        (at("2022-12-20 19:00"), 1, 5),
        (at("2022-12-20 19:01"), 1, 5),
    ]


def test_map_returns_centers_of_matching_cells(index):
    actual = sorted(rows(maps.word_map(index, "rain", START).drop("geohash")))
    assert actual == [(*CENTER_B, 1), (*CENTER_A, 2)]


def test_distinct_counts_and_summaries_on_exact_and_sketch_indexes(spark, index):
    log = make_search_log(
        spark, (START, END, "rain"), (START, START, "rain"), (START, START, None)
    )
    requests = valid_requests(log)
    by_minute = [[[1, 2], [0], [0, 1], [0, 1]], [[1, 2]], [[0]]]
    by_cell = [([0, 1], [0, 1, 2]), ([1], [2]), ([0], [0])]
    entries = [
        [(*CENTER_B, n) for n in b] + [(*CENTER_A, n) for n in a] for b, a in by_cell
    ]

    minutes = sorted(rows(maps.distinct_minute_counts(index, requests)))
    assert [row.n for row in minutes] == [
        n for timeline in by_minute for counts in timeline for n in counts
    ]
    locations = sorted(
        rows(maps.distinct_location_counts(index, requests).drop("geohash"))
    )
    assert locations == [
        (request_id, *entry)
        for request_id, group in enumerate(entries)
        for entry in group
    ]
    summaries = sorted(rows(maps.detailed_summary(index, requests)))
    assert [(row.probes, row.total, row.entries) for row in summaries] == [
        (8, 5, 5),
        (2, 3, 2),
        (2, 0, 2),
    ]
    assert [list(json.loads(row.by_minute).values()) for row in summaries] == by_minute
    assert [
        [tuple(e.values()) for e in json.loads(r.summary)["data"]] for r in summaries
    ] == entries


def test_search_response_contains_expected_fields(index):
    response = maps.search_response(index, "Sun", "2022-12-20-19-00", END)
    (actual,) = rows(response)
    assert "NestedLoop" not in response._jdf.queryExecution().executedPlan().toString()
    assert actual[:5] == ("Sun", f'["2022-12-20-19-00", "{END}"]', "[0, 1]", 1, 3)
    data = [
        dict(zip(("lat", "lon", "n"), e))
        for e in [(*CENTER_B, 0), (*CENTER_B, 1), (*CENTER_A, 0)]
    ]
    expected = {
        "start": "2022-12-20-19-00",
        "end": END,
        "word": "Sun",
        "count": 1,
        "data": data,
    }
    assert list(json.loads(actual.summary).items()) == list(expected.items())


def test_search_lists_only_files_in_requested_day_partitions(spark, paths):
    index = read_index(spark, paths["exact"])
    files = index.hits(
        single_request(spark, "rain", START, END, "classic")
    ).inputFiles()
    assert files and all("day=2022-12-20" in file for file in files)
    assert len(files) < len(index.counts.inputFiles())


def test_searches_without_matches_return_no_rows_or_zero_counts(spark, paths):
    index = read_index(spark, paths["exact"])
    assert timelines.word_timeline(index, "rain", END, START).count() == 0
    assert timelines.word_total(index, "rain", END, START).first().total == 0
    assert (
        timelines.word_total(index, "Raining", START, END, normalize=False)
        .first()
        .total
        == 0
    )
    assert [
        row.n for row in timelines.word_timeline(index, "of", START, END).collect()
    ] == [0] * 4


@pytest.mark.parametrize(
    "label", ["2022-12-20-18-5", "2022-02-30-00-00", "yesterday", "", None]
)
def test_invalid_time_bound_is_rejected(spark, paths, label):
    with pytest.raises(ValueError, match="yyyy-MM-dd-HH-mm"):
        timelines.word_timeline(read_index(spark, paths["exact"]), "rain", START, label)


def test_missing_index_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no word index"):
        read_index(spark, str(tmp_path))


def test_word_and_time_filters_are_pushed_down(spark, paths, capsys):
    request = single_request(spark, "rain", START, END, "classic")
    read_index(spark, paths["exact"]).hits(request).explain("formatted")
    plan = dict(
        line.partition(": ")[::2] for line in capsys.readouterr().out.splitlines()
    )
    assert "EqualTo(word,rain)" in plan["PushedFilters"]
    assert "GreaterThanOrEqual(minute" in plan["PushedFilters"]
    assert "<= 2022-12-20" in plan["PartitionFilters"]


def test_large_time_ranges_are_queried_without_expanding_minutes(spark, paths):
    index = read_index(spark, paths["exact"])
    requests = valid_requests(
        make_search_log(spark, ("0001-01-01-00-00", "9999-12-31-23-59", "Rain"))
    )
    assert rows(timelines.request_totals(index, requests)) == [(0, "rain", 7, 0)]
    counts = maps.distinct_location_counts(index, requests).select("lat", "lon", "n")
    expected = [(*CENTER_B, n) for n in (0, 1)] + [(*CENTER_A, n) for n in (0, 1, 2)]
    assert sorted(rows(counts)) == expected


def test_export_overwrites_previous_export(spark, paths, tmp_path):
    export_map_points(spark, paths["exact"], START, "rain", str(tmp_path))
    assert sorted(rows(read_points_csv(spark, tmp_path))) == [
        CENTER_B,
        CENTER_A,
        CENTER_A,
    ]
    export_map_points(spark, paths["exact"], START, "snow", str(tmp_path))
    assert "".join(file.read_text() for file in tmp_path.glob("*.csv")) == ""


def test_export_does_not_overwrite_unrelated_files(spark, paths, tmp_path):
    notes = tmp_path / "notes.txt"
    notes.write_text("keep me")
    for output_path in (tmp_path, notes):
        with pytest.raises(FileExistsError, match="notes.txt"):
            export_map_points(spark, paths["exact"], START, "rain", str(output_path))
    assert notes.read_text() == "keep me"


def test_summary_json_matches_totals_and_location_counts(spark, tables):
    totals = {
        r["request_id"]: r["total"]
        for r in tables.sql(searches.WORD_TOTALS_SQL).to_pylist()
    }
    entries = defaultdict(Counter)
    for row in tables.sql(searches.DISTINCT_LOCATION_COUNTS_SQL).to_pylist():
        entries[row["request_id"]][row["lat"], row["lon"], row["n"]] += 1
    raw_requests = {row.request_id: row for row in tables.rows("timeline_requests")}

    summaries = rows(searches.search_summary(spark, tables.folder))
    assert sorted(row.request_id for row in summaries) == sorted(totals)
    for request_id, total, num_entries, summary in summaries:
        *header_fields, (data_key, data) = json.loads(summary).items()
        request = raw_requests[request_id]
        assert header_fields == [
            ("start", request.start_label),
            ("end", request.end_label),
            ("word", request.word),
            ("count", totals[request_id]),
        ]
        assert (data_key, total, num_entries) == ("data", totals[request_id], len(data))
        assert (
            Counter((e["lat"], e["lon"], e["n"]) for e in data) == entries[request_id]
        )


def test_end_to_end_map_export_matches_reference_output(spark, tmp_path):
    posts = [
        ("2022-12-20 18:58", site, "#rain")
        for site, n, _ in KNOWN_MAP_POINTS
        for _ in range(n)
    ]
    cell_counts = maps.word_map(ExactIndex.of(make_posts(spark, *posts)), "rain", START)
    write_points_csv(maps.expand_points(cell_counts), str(tmp_path))
    lines = [
        line
        for file in tmp_path.glob("*.csv")
        for line in file.read_text().splitlines()
    ]
    assert Counter(lines) == {line: n for _, n, line in KNOWN_MAP_POINTS}
