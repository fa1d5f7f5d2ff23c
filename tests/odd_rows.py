"""Edge-case rows appended to the input tables.

All rows, including the malformed messages and garbled text, are synthetic test data.
"""

import itertools
import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.plain import make_message
from tests.support import SITE_A, at

NOON = "2024-01-01 12:00:00"
VALID_MESSAGE = make_message(NOON, SITE_A, "rain")

TEXTS = [
    None,
    "",
    "   ",
    "a b of",
    "Lovely - READING today",
    "relyd teedxt tetextxt  text  three   spaces",
    "tab\tinside line\nbreak \t\t\t vertical\x0btab form\x0cfeed",
    "İstanbul \u212aelvin STRAẞE café cafe\u0301 no\u00a0break next\u0085line",
    "#Rain #rain ##RAIN #ΟΔΟΣ #İz #a_1 #١٢ #cafe\u0301s #",
    'comma, "quote" and \\ backslash 🎉',
    " ".join("".join(letters) for letters in itertools.product("bcfhkm", repeat=3))
    + " last",
]

POSITIONS = [
    (0.0, 0.0),
    (-0.0, -0.0),
    (-1e-20, -1e-20),
    (90.0, 180.0),
    (90.0, 0.0),
    (-90.0, -180.0),
    (10.0, 180.0),
    (10.0, -180.0),
    (10.004, -179.999),
    (math.nextafter(45.0, 0), math.nextafter(90.0, 0)),
    (51.5, -0.1),
    (90.0001, 0.0),
    (0.0, -180.0001),
    (math.nan, 0.0),
    (0.0, math.inf),
    (None, 0.0),
]

MESSAGES = [
    *(make_message(NOON, SITE_A, text) for text in TEXTS),
    *(
        make_message(NOON, point, "corner")
        for point in POSITIONS[:6] + [(91, 0), (5, 7), (7.1e-5, 1)]
    ),
    *(
        make_message(timestamp, SITE_A, "rain")
        for timestamp in (
            "2024-01-01 05:29:59+05:30",
            "2023-12-31 23:45:00-00:30",
            "2023-03-12 02:30:00",
            "2023-02-29 10:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01 12:00:60",
            "2024-01-01T12:00:00",
            "2024-01-01 12:00:00Z",
            "2024-01-01 12:00:00.5",
            "2024-01-01 12:00:00\n",
            "2024-1-1 12:00:00",
            1704110400,
        )
    ),
    *(
        make_message(NOON, SITE_A, "rain", coordinates=point)
        for point in (
            "{'coordinates': [1, 2]}",
            "{'coordinates': [1, 2]} and more",
            "{'coordinates': [1, 2]",
            "{'coordinates': ['1', '2']}",
            "{'coordinates': ['NaN', 2]}",
            "{'coordinates': [1, null]}",
            "{'coordinates': [true, 2]}",
            "{'coordinates': [[1, 2], 3]}",
            "{'coordinates': [1e999, 2]}",
            "{'coordinates': 5}",
            "[{'coordinates': [1, 2]}]",
            "",
            {"coordinates": [1, 2]},
        )
    ),
    make_message(NOON, SITE_A, 123),
    make_message(NOON, SITE_A, ["rain"]),
    make_message(NOON, SITE_A, "rain", id=7),
    make_message(NOON, SITE_A, "rain", id=None, extra={"text": "decoy"}),
    VALID_MESSAGE.replace(', "', ',\n  "'),
    VALID_MESSAGE.replace('"text"', '"TEXT"'),
    f" {VALID_MESSAGE} ",
    f"{VALID_MESSAGE} trailing",
    f"{VALID_MESSAGE}{VALID_MESSAGE}",
    f"{VALID_MESSAGE},{VALID_MESSAGE}",
    f"[{VALID_MESSAGE}]",
    VALID_MESSAGE[:-1],
    "{}",
]

SEARCHES = [
    ("2024-01-01-12-00", "2024-01-01-12-00", "#Raining"),
    ("2023-12-30-00-00", "2024-01-03-23-59", "the"),
    ("2023-03-12-01-55", "2023-03-12-03-05", "rain"),
    ("1969-12-31-23-58", "1970-01-01-00-01", "rain"),
    ("2024-01-01-11-59", "2024-01-01-12-01", "tab\tinside"),
    ("2024-01-01-11-59", "2024-01-01-12-01", "red"),
    ("2024-01-01-11-59", "2024-01-01-12-01", 'say "rain"\\'),
    ("2024-01-01-12-00\n", "2024-01-01-12-01", "rain"),
    ("2024-01-01-12-00", "2024-01-01-24-00", "rain"),
    ("2024-01-01-12-60", "2024-01-01-13-00", "rain"),
    ("２024-01-01-12-00", "2024-01-01-13-00", "rain"),
]

CSV_LINES = [
    "1.,.5",
    "1e999,0",
    "0x1p3,2",
    "1d,2f",
    "1_0,2",
    "\t1,2",
    "1,2\n3,4",
    '"1","2"',
    "95,-400",
]
GEOHASH_LOOKUPS = [
    "0",
    "000000000000",
    "z",
    "zzzzzzzzzzzz",
    "s00000000000",
    "7zzzzzzzzzzz",
    "s\n",
    "1e5",
]
AREAS = [None, "u10", "u10j72", "u10\n"]


def write_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the input tables from ``source_dir`` to ``target_dir``, appending edge-case rows."""
    noon = at(NOON)
    # Repeat each edge-case post for three authors so that it meets the report thresholds.
    posts = [(user, noon, *SITE_A, text) for text in TEXTS for user in (1, 2, None)]
    posts += [
        (user, noon, *point, "edge edge") for point in POSITIONS for user in (1, 2, 3)
    ]
    posts += [
        (1, at("2023-12-31 23:59:59.999999"), *SITE_A, "rain"),
        (1, None, *SITE_A, "rain"),
    ]
    author = {"id_str": "1"}
    statuses = [(author, noon, "en-us", f"#odd {text}", None) for text in TEXTS]
    statuses += [(author, noon, "en-us", "#rain", {"type": None, "coordinates": None})]
    extra_rows_by_table = {
        "posts": posts,
        "wire_messages": [(at(f"{NOON}.0005"), value) for value in MESSAGES],
        "statuses": statuses,
        "sites": [(91.0, 0.0), (math.nan, 0.0), (10.0, 179.99), (89.99, 77.0)],
        "timeline_requests": [(at(f"{NOON}.0005"), *search) for search in SEARCHES],
        "map_requests": [(noon, start, word) for start, _, word in SEARCHES],
        "area_requests": [
            (noon, *search, area) for search in SEARCHES for area in AREAS
        ],
        "point_lines": [(line,) for line in CSV_LINES],
        "cell_lookups": [(geohash,) for geohash in GEOHASH_LOOKUPS],
        "map_views": [
            (0.0, 0.0, 0, 257, 257),
            (90.0, 180.0, 21, 3, 1),
            (10.0, -180.0, 9, 0, 0),
        ],
    }
    for table_name, extra_rows in extra_rows_by_table.items():
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        records = [
            dict(zip(table.column_names, (-n, *row)))
            for n, row in enumerate(extra_rows, 1)
        ]
        combined = pa.concat_tables(
            [table, pa.Table.from_pylist(records, table.schema)]
        )
        pq.write_table(combined, target_dir / f"{table_name}.parquet")
