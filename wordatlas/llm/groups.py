"""Group operations for skewed data, where one key may account for much of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, explode, expr, getbit, lit, pmod, sequence

from wordatlas.plans.components import connected_components

_SALT_BUCKETS = 64


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    having: Column | None = None,
    salt_col: str = "id",
) -> DataFrame:
    """Add each group's ``aggregates`` to its rows, and drop groups that fail ``having``.

    A window would send a whole group to one task. Instead, this aggregates partially before the
    shuffle, salts the rows by ``salt_col``, and replicates each group's result to its salt buckets.
    Rows with a null key are dropped.
    """
    salted_df = df.withColumn("_lane", pmod(F.hash(salt_col), lit(_SALT_BUCKETS)))
    bucket_mask = bit_or(expr("shiftleft(1L, _lane)")).alias("_used")
    aggregated_df = salted_df.groupBy(*keys).agg(*aggregates, bucket_mask)
    if having is not None:
        aggregated_df = aggregated_df.filter(having)
    all_buckets = sequence(lit(0), lit(_SALT_BUCKETS - 1))
    used_buckets = F.filter(all_buckets, lambda bucket: getbit("_used", bucket) == 1)
    replicated_df = aggregated_df.withColumn("_lane", explode(used_buckets)).drop(
        "_used"
    )
    return salted_df.join(replicated_df, [*keys, "_lane"]).drop("_lane")


def join_on_original(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left-join ``lookup_df`` on ``original``, salting by ``id`` to handle a skewed join key."""
    salted_df = df.withColumn("_lane", pmod(F.hash("id"), lit(_SALT_BUCKETS)))
    replicated_df = (
        salted_df.select("original", "_lane").distinct().join(lookup_df, "original")
    )
    return salted_df.join(replicated_df, ["original", "_lane"], "left").drop("_lane")


def component_labels(edges_df: DataFrame, node_col: str, label_col: str) -> DataFrame:
    """Label each node of a two-column edge list with its connected component's smallest node."""
    return connected_components(edges_df.toDF("a", "b")).toDF(node_col, label_col)
