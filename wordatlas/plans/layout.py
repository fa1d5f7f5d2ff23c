"""Helpers that control partitioning and how often per-row expressions are evaluated."""

import math
import sys
from urllib.parse import unquote

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from wordatlas.sources.files import Location

# Compressed text and counts expand roughly 20x when loaded into a hash table.
STORED_BYTES_PER_TASK = 8 * 2**20


def task_slots(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def task_count(spark: SparkSession) -> int:
    """Return the larger of the core count and the session's shuffle partition count."""
    return max(
        task_slots(spark),
        int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0),
    )


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before work that is expensive relative to its input size.

    Adaptive query execution sizes partitions by bytes, so it would coalesce a small input into one
    task even if each row is about to fan out a thousandfold. A fixed partition count prevents that.
    """
    return df.repartition(task_count(df.sparkSession), *keys)


def estimate_partition_count(df: DataFrame, growth: int = 1) -> int:
    """Estimate the partition count from the size of ``df``'s input files, scaled by ``growth``."""
    input_bytes = sum(
        Location(df.sparkSession, unquote(file)).size() for file in df.inputFiles()
    )
    return math.ceil(input_bytes * growth / STORED_BYTES_PER_TASK)


def repartition_by_size(df: DataFrame, *keys: str, growth: int = 1) -> DataFrame:
    """Repartition in proportion to input file size to keep per-task memory constant.

    Intended for operations that retain most rows, such as high-cardinality aggregations. A
    DataFrame with small input files, or none, is returned unchanged.
    """
    num_tasks = estimate_partition_count(df, growth)
    return (
        df.repartition(max(num_tasks, task_slots(df.sparkSession)), *keys)
        if num_tasks > 1
        else df
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, regardless of downstream filters.

    Spark pushes a filter through a projection by inlining the column's expression at every
    reference in the filter. Wrapping the expression in a generator blocks that pushdown.
    """
    return df.withColumn(name, explode(array(value)))


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
