"""Helpers for column expressions and small constant tables."""

import string
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    get,
    length,
    lit,
    sequence,
    sha2,
    size,
    struct,
    transform,
    translate,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordatlas.plans.layout import with_column_evaluated_once


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct so their names cannot collide with temporary columns."""
    return struct(*map(named, df.columns))


def row_hash(df: DataFrame) -> Column:
    """Hash all columns of a row, regardless of their data types."""
    return xxhash64(row_struct(df).cast("string"))


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text for use as a key, or null for null input."""
    return unhex(sha2(text.cast("string"), 256))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate an expensive struct once per row and add each of its fields as a column."""
    name = unique_column_name(df, "result")
    df = with_column_evaluated_once(df, name, struct_col)
    fields = df.schema[name].dataType.names
    return df.withColumns({field: col(name)[field] for field in fields}).drop(name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums of a bigint array with an O(n log n) Hillis-Steele scan."""

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    def scan(array: Column) -> Column:
        last_step = length(F.bin(size(array))) - 1
        return aggregate(sequence(lit(0), last_step), array, add_shifted)

    return let(values, scan)


def local_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small JVM-backed DataFrame that can be read without starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = pa.array(list(rows), pa.struct(to_arrow_schema(spark_schema)))
    return spark.createDataFrame(pa.Table.from_struct_array(records), spark_schema)
