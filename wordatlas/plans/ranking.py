"""Rankings and running sums that avoid sorting an entire skewed group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    Spark also applies the limit before the shuffle (up to its window group limit, 1000 by default),
    so a group's task receives at most ``k`` rows from each input partition.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: str,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the running sum of ``value`` within each group, including the current row.

    Rows are ordered by ``bucket`` and then by ``order_by``. Each bucket is summed independently
    and then offset by the total of the preceding buckets, so a window holds either one bucket or
    one row per bucket. ``df`` is read twice. The offsets grow with it, so they are never broadcast.
    """
    bucket_keys = [*keys, "_stretch"]
    bucketed = df.withColumn("_stretch", bucket)
    cumulative_total = F.sum("_total").over(
        Window.partitionBy(*keys).orderBy("_stretch")
    )
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.sum(value).alias("_total"))
        .select(*bucket_keys, (cumulative_total - col("_total")).alias("_before"))
    )
    bucket_running_sum = F.sum(value).over(
        Window.partitionBy(*bucket_keys).orderBy(order_by)
    )
    return (
        bucketed.withColumn(output_col, bucket_running_sum)
        .join(offsets.hint("merge"), bucket_keys)
        .withColumn(output_col, col(output_col) + col("_before"))
        .drop("_stretch", "_before")
    )
