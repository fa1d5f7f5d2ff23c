"""Helpers for building small inputs and comparing results."""

from datetime import datetime, timezone
from functools import cached_property
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row

from tests import plain
from wordatlas.sources.tables import SCHEMAS

SITE_A = (51.5522, 0.153621)
SITE_B = (51.3475, -0.196499)


def at(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp).replace(tzinfo=timezone.utc)


def rows(df: DataFrame) -> list[Row]:
    """Collect all rows, with timestamps in UTC regardless of the system time zone."""
    return [Row(**row) for row in df.toArrow().to_pylist()]


def make_posts(spark, *posts) -> DataFrame:
    """Build posts from ``(timestamp, (lat, lon), text)`` tuples, with unique post and user IDs."""
    records = [
        (i, i, at(timestamp), float(lat), float(lon), text)
        for i, (timestamp, (lat, lon), text) in enumerate(posts)
    ]
    return spark.createDataFrame(records, SCHEMAS["posts"]).coalesce(2)


def make_search_log(spark, *searches) -> DataFrame:
    """Build a timeline request log from ``(start, end, word)`` tuples."""
    records = [(i, at("2024-01-01"), *search) for i, search in enumerate(searches)]
    return spark.createDataFrame(records, SCHEMAS["timeline_requests"]).coalesce(2)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-12, err_msg=name
            )
        else:
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            assert [(name, a, b) for a, b in pairs if a != b][:3] == []


def _normalize_table(table: pa.Table) -> pa.Table:
    columns = {
        name: column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for name, column in zip(table.column_names, table.columns)
    }
    sort_columns = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_columns])


class InputTables:
    """Provides access to a directory of input tables from Spark, DuckDB and pure Python."""

    def __init__(self, input_dir: Path):
        self.folder = str(input_dir)
        self._database = duckdb.connect()
        for table_path in input_dir.glob("*.parquet"):
            self._database.read_parquet(str(table_path)).create_view(table_path.stem)

    def sql(self, statement: str) -> pa.Table:
        return self._database.sql(statement).to_arrow_table()

    def rows(self, name: str) -> list[Row]:
        return [
            Row(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    @cached_property
    def posts(self) -> list[Row]:
        return [post for post in self.rows("posts") if plain.is_usable(post)]

    @cached_property
    def tokens(self) -> list[plain.Token]:
        return plain.tokens(self.posts)

    @cached_property
    def message_posts(self) -> list[Row]:
        parsed = (
            (row, *plain.parse_message(row.value)) for row in self.rows("wire_messages")
        )
        return [
            Row(arrived_at=row.arrived_at, **post) for row, _, post in parsed if post
        ]

    @cached_property
    def message_tokens(self) -> list[plain.Token]:
        return plain.tokens(self.message_posts)
