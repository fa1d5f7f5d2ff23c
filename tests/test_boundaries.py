"""Boundary tests comparing reports with hand-computed results. All rows are synthetic."""

import math
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.plain import make_message
from tests.support import at, rows
from wordatlas.queries.catalog import all_queries

# In order: the corner of geohash cell s000..., a point one precision-5 cell north of it, a point
# one precision-4 cell north of it, and the center of the page's map viewport.
ZERO = (0.0, 0.0)
NORTH = (0.05, 0.0)
FAR_NORTH = (0.2, 0.0)
MIDDLE = (51.5, -0.1)
KM_PER_DEGREE = math.pi * 6371 / 180


def make_timestamp(clock: str, day: int = 1):
    return at(f"2024-01-0{day} {clock}")


def post(text, point=ZERO, clock="10:00", day=1, user=1) -> tuple:
    return user, make_timestamp(clock, day), *point, text


def wire(arrival_time: str, event_time: str, text: str, point=ZERO) -> tuple:
    return make_timestamp(arrival_time), make_message(
        f"2024-01-01 {event_time}", point, text
    )


RAIN_MESSAGES = [
    wire("12:05", "12:00:00", "rain rain sun", MIDDLE),
    wire("12:04", "12:00:59", "rain"),
    wire("12:05:00.000001", "12:02:00", "rain"),
]
SEARCH_TABLES = {
    "wire_messages": RAIN_MESSAGES,
    "timeline_requests": [
        (make_timestamp("12:05"), "2024-01-01-12-00", "2024-01-01-12-05", "Raining")
    ],
}
TIED_WORDS = [f"w{letter}w" for letter in "abcdefghijklmnopqrstu"]

# Maps each query name to (input rows by table, full expected result). Input rows get IDs 0, 1, ...
CASES = {
    "ingest_health_report": (
        {
            "wire_messages": [
                wire("12:10", "12:00:00", "rain"),
                wire("12:10", "11:59:59", "a b"),
                wire("12:10", "12:10:00", "rain"),
                wire("12:10", "12:10:01", "rain"),
                (make_timestamp("12:59:59.999999"), "not JSON"),
            ]
        },
        [(make_timestamp("12:00"), 5, 4, 1, 0, 0, 0, 1, 1, 1)],
    ),
    "timeline_charts": (
        SEARCH_TABLES,
        [
            (
                0,
                "Raining",
                "["
                + ", ".join(f'"2024-01-01-12-0{minute}"' for minute in range(6))
                + "]",
                "[3, 0, 1, 0, 0, 0]",
                4,
            )
        ],
    ),
    "smoothed_timelines": (
        SEARCH_TABLES,
        [
            (0, make_timestamp("12:00"), 3, 3, 3.0, 0.75),
            (0, make_timestamp("12:01"), 0, 3, 1.5, None),
            (0, make_timestamp("12:02"), 1, 4, 4 / 3, 1.0),
            (0, make_timestamp("12:03"), 0, 4, 1.0, None),
            (0, make_timestamp("12:04"), 0, 4, 0.8, None),
            (0, make_timestamp("12:05"), 0, 4, 0.2, None),
        ],
    ),
    "totals_as_of_request": (
        SEARCH_TABLES,
        [(0, 3, 4, 1, make_timestamp("12:05:00.000001"))],
    ),
    "distinct_minute_counts": (
        SEARCH_TABLES,
        [
            (0, make_timestamp(f"12:0{minute}"), n)
            for minute, counts in enumerate([(1, 2), (0,), (0, 1), (0,), (0,), (0,)])
            for n in counts
        ],
    ),
    "answer_map_requests": (
        {
            "wire_messages": RAIN_MESSAGES,
            "map_requests": [
                (make_timestamp("00:00"), f"2024-01-01-12-0{m}", "#Rain")
                for m in (1, 2)
            ],
        },
        [(1, "s00000000000", 90 / 2**30, 180 / 2**30, 1)],
    ),
    "map_request_heat": (
        {
            "wire_messages": RAIN_MESSAGES,
            "map_requests": [(make_timestamp("00:00"), "2024-01-01-12-00", "rain")],
        },
        [(0, 16, 9, 2, 960, 540, 2 / 512, 0.05)],
    ),
    "refetch_inflation": (
        {
            "wire_messages": [
                wire("12:01", "12:00:00", "rain rain"),
                wire("12:02", "13:00:00+01:00", "rain rain", MIDDLE),
                wire("12:03", "12:00:00", "Rain"),
            ]
        },
        [("rain", 5, 3, 5 / 3)],
    ),
    "search_posts": (
        {
            "wire_messages": [
                *[wire("13:00", "12:05:59", "sun and rain")] * 11,
                wire("13:00", "12:06:00", "sun and rain"),
                wire("13:00", "12:05:59", "rain rain"),
            ],
            "timeline_requests": [
                (make_timestamp("00:00"), "2024-01-01-12-00", "2024-01-01-12-05", word)
                for word in ("of", "Raining sun SUN", "rain snow")
            ],
        },
        [
            (1, k, 11, 11 - k, make_timestamp("12:05:59"), *ZERO, "sun and rain")
            for k in range(1, 11)
        ],
    ),
    "view_heat_grids": (
        {
            "posts": [post(None), post(None), post(None, (0.0, 45.0))],
            "map_views": [(0.0, 0.0, 0, 256, 256), (40.0, 40.0, 9, 256, 256)],
        },
        [(0, 2, 2, 3, 139, 128, 3 / 4096, 0.05)],
    ),
    "view_top_words": (
        {
            "posts": [
                post("mid mid"),
                post("rim", (0.0, 45.0)),
                post("out", (0.0, 45.01)),
            ],
            "map_views": [(0.0, 0.0, 0, 64, 64)],
        },
        [(0, 1, "mid", 2), (0, 2, "rim", 1)],
    ),
    "word_heat_frames": (
        {
            "posts": [
                post("Cheering cheers", MIDDLE, f"12:0{minute}")
                for minute in (0, 0, 1, 3)
            ]
        },
        [
            (
                make_timestamp(f"12:0{minute}"),
                16,
                9,
                count,
                960,
                540,
                count / 512,
                0.05,
                delta,
            )
            for minute, count, delta in [(0, 2, 2), (1, 1, -1), (3, 1, 1)]
        ],
    ),
    "precision_profile": (
        {"posts": [post("fog fog"), post(None), post("fog", NORTH)]},
        [
            (precision, 1, 0, 3, 1) if precision < 5 else (precision, 2, 1, 2, 2)
            for precision in range(1, 13)
        ],
    ),
    "adaptive_cells": (
        {
            "posts": [
                post(None, point)
                for point in [MIDDLE] * 100
                + [ZERO] * 100
                + [NORTH]
                + [(-90.0, -180.0)] * 101
            ]
        },
        [("000000000000", 101), ("g", 100), ("s0000", 100), ("s0002", 1)],
    ),
    "lookup_cell_activity": (
        {
            "posts": [post("sun fog"), post(None, NORTH)],
            "cell_lookups": [("s",), ("s0002",), ("z",), ("S",)],
        },
        [(0, 2, 2, "fog"), (1, 1, 0, None), (2, 0, 0, None)],
    ),
    "nearest_site_activity": (
        {
            "posts": [
                post("sun fog"),
                post(None, (0.0, -0.0999)),
                post("far", (0.0, 0.1)),
            ],
            "sites": [(0.0, 0.01), (0.0, -0.01), (0.0, 0.01)],
        },
        [
            (0, make_timestamp("10:00"), 1, 2, 0.01 * KM_PER_DEGREE),
            (1, make_timestamp("10:00"), 1, 0, 0.0899 * KM_PER_DEGREE),
        ],
    ),
    "top_words_per_hour": (
        {"posts": [post(" ".join(TIED_WORDS)), post("wuw", clock="10:59:59")]},
        [(make_timestamp("10:00"), 1, "wuw", 2, 2 / 22)]
        + [
            (make_timestamp("10:00"), rank, word, 1, 1 / 22)
            for rank, word in enumerate(TIED_WORDS[:19], 2)
        ],
    ),
    "trending_words": (
        {
            "posts": [post("aaa bbb ccc", day=day) for day in (1, 4, 7)]
            + [
                post("fog " * 5, day=2),
                post("sun " * 5 + "hat", day=5),
                post("ice " * 4, day=8),
            ]
        },
        [("fog", make_timestamp("10:00", 2), 5, 0, 4.0)],
    ),
    "word_lifetimes": (
        {
            "posts": [post("fog", clock="23:59")]
            + [post("fog", clock=f"00:0{minute}", day=2) for minute in (0, 0, 1, 3, 3)]
        },
        [
            (
                "fog",
                6,
                make_timestamp("23:59"),
                make_timestamp("00:03", 2),
                4,
                make_timestamp("00:00", 2),
                2,
                3,
            )
        ],
    ),
    "word_daily_rhythms": (
        {
            "posts": [
                post("fog " * 15, clock="06:59"),
                post("fog " * 5 + "sun " * 19, clock="07:00"),
            ]
        },
        [
            (
                "fog",
                hour,
                *{6: (15, 0.75, 1.95), 7: (5, 0.25, 0.40625)}.get(hour, (0, 0.0, None)),
            )
            for hour in range(24)
        ],
    ),
    "hashtag_timelines": (
        {"posts": [post("#Fog #fog #"), post("#FOG"), post("#fog #a_1", user=None)]},
        [
            ("a_1", make_timestamp("10:00"), 1, 1, 0),
            ("fog", make_timestamp("10:00"), 4, 3, 1),
        ],
    ),
    "word_forms": (
        {"posts": [post("Raining rained rained rain sing")]},
        [("rained", "rain", 2, 3), ("raining", "rain", 1, 3), ("sing", None, 1, None)],
    ),
    "word_spatial_profiles": (
        {"posts": [post("fog " * 10 + "sun " * 19, NORTH), post("fog " * 10)]},
        [("fog", 20, 2, "s0000", 0.5, 1.0, KM_PER_DEGREE * 180 / 4096 / 2)],
    ),
    "distinctive_cell_words": (
        {
            "posts": [
                post("fog " * 5 + "sun " * 4),
                post("fog " * 5 + "hat " * 6, NORTH),
            ]
        },
        [
            ("s0000", 1, "fog", 5, 10 / 9),
            ("s0002", 1, "hat", 6, 20 / 11),
            ("s0002", 2, "fog", 5, 10 / 11),
        ],
    ),
    "local_word_bursts": (
        {
            "posts": [
                post("fog", point, user=user)
                for point in (ZERO, NORTH)
                for user in (1, 2, 3)
            ]
            + [post("fog", MIDDLE, user=user) for user in (1, 2, None)]
            + [
                post("sun " * n, p, "11:00")
                for p, n in [(ZERO, 4), (NORTH, 3), (MIDDLE, 9)]
            ]
        },
        [("fog", "s0000", make_timestamp("10:00"), 3, 3, 0, 5.0)],
    ),
    "word_diffusion": (
        {
            "posts": [
                post("fog " * 19, FAR_NORTH),
                post("fog " + "sun " * 19, clock="10:07"),
            ]
        },
        [
            (
                "fog",
                "s000",
                2,
                1,
                make_timestamp("10:07"),
                7,
                KM_PER_DEGREE * 180 / 1024,
            ),
            ("fog", "s001", 1, 19, make_timestamp("10:00"), 0, 0.0),
        ],
    ),
    "word_hot_spots": (
        {
            "posts": [
                post("fog " * 3),
                post("fog " * 2, (0.0, -0.001)),
                post("sun " * 20, MIDDLE),
            ]
        },
        [("fog", "ebpbpb", 2, 5, 5, 4.0), ("fog", "s00000", 3, 5, 5, 4.0)],
    ),
    "word_outbreaks": (
        {
            "posts": [post("fog " * 3, (0.0, 179.99))]
            + [
                post("fog " * n, (0.0, -179.99), f"{h}:00")
                for h, n in [(11, 3), (12, 2), (13, 3)]
            ]
        },
        [("fog", make_timestamp("10:00"), "xbpbp", make_timestamp("11:00"), 2, 2, 6)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, data_dir, tmp_path_factory) -> dict:
    """Run all cases concurrently in one SparkSession and return their futures by query name."""

    def run_case(name: str, input_dir) -> list:
        for table_name, input_rows in CASES[name][0].items():
            schema = pq.read_schema(data_dir / f"sf0.001/{table_name}.parquet")
            records = [
                dict(zip(schema.names, (i, *row))) for i, row in enumerate(input_rows)
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema),
                input_dir / f"{table_name}.parquet",
            )
        return rows(all_queries()[name](spark, str(input_dir)))

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_result(results, name):
    def to_approx_row(row: tuple) -> tuple:
        return tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )

    assert sorted(map(tuple, results[name].result())) == list(
        map(to_approx_row, CASES[name][1])
    )
