"""Pure-Python reference implementations of the core Spark logic, written for clarity."""

import json
import math
import re
from datetime import datetime, timezone
from fractions import Fraction
from functools import cache
from typing import NamedTuple

from pyspark.sql import Row

ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


class Token(NamedTuple):
    word: str
    geohash: str
    minute: datetime
    post: Row

    @property
    def key(self) -> str:
        return f"{self.word}_{self.geohash}_{self.minute:%Y-%m-%d-%H-%M}"


def words(text: str | None) -> list[str]:
    text = (text or "").lower()
    for pattern in (r"[^a-z \t-\r]", "ly|ed|ing|ness", "text", "  "):
        text = re.sub(pattern, "", text)
    return [word for word in text.split(" ") if len(word) >= 3]


@cache
def geohash(lat: float, lon: float) -> str:
    """Return the 12-character geohash, using exact binary expansions of both coordinates."""

    def encode_axis(value: float, limit: int) -> str:
        normalized = (Fraction(value) + limit) / (2 * limit)
        return format(min(math.floor(normalized * 2**30), 2**30 - 1), "030b")

    bits = "".join(map("".join, zip(encode_axis(lon, 180), encode_axis(lat, 90))))
    return "".join(
        ALPHABET[int(bits[start : start + 5], 2)] for start in range(0, 60, 5)
    )


def in_range(lat: float | None, lon: float | None) -> bool:
    return lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180


def is_usable(post: Row) -> bool:
    return post.ts is not None and in_range(post.lat, post.lon)


def tokens(posts: list[Row]) -> list[Token]:
    return [
        Token(
            word,
            geohash(post.lat, post.lon),
            post.ts.replace(second=0, microsecond=0),
            post,
        )
        for post in posts
        for word in words(post.text)
    ]


def unit_vector(lat: float, lon: float) -> tuple[float, float, float]:
    lat, lon = math.radians(lat), math.radians(lon)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)


def make_message(timestamp: str, point: tuple, text: str, **overrides) -> str:
    coordinates = f" {{ 'type': 'Point', 'coordinates': {list(point)}}}"
    record = {
        "id": "42",
        "timestamp": timestamp,
        "coordinates": coordinates,
        "text": text,
    }
    return json.dumps({**record, **overrides})


def parse_message(value: str | None) -> tuple[str, dict | None]:
    """Parse a message into ``(status, post)``. The post is ``None`` unless the status is ``ok``."""
    record = _parse_json_object(value)
    timestamp, point, text = (
        record.get(name) for name in ("timestamp", "coordinates", "text")
    )
    if not all(isinstance(field, str) for field in (timestamp, point, text)):
        return "bad_record", None
    try:
        match = re.fullmatch(
            r"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)([+-]\d\d:\d\d)?", timestamp, re.ASCII
        )
        ts = datetime.strptime(match[1] + (match[2] or "Z"), "%Y-%m-%d %H:%M:%S%z")
    except (TypeError, ValueError):
        return "bad_time", None
    coords = _parse_json_object(point.replace("'", '"')).get("coordinates")
    if (
        not isinstance(coords, list)
        or len(coords) != 2
        or {*map(type, coords)} - {int, float}
    ):
        return "bad_point", None
    if not in_range(*coords):
        return "out_of_range", None
    user_id = None if record.get("id") is None else str(record["id"])
    post = {
        "user_id": user_id,
        "ts": ts.astimezone(timezone.utc),
        "lat": coords[0],
        "lon": coords[1],
    }
    return "ok", {**post, "text": text}


def _parse_json_object(text: str | None) -> dict:
    try:
        value = json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return {}
    return value if isinstance(value, dict) else {}
