"""Pairwise dot products of a bounded set of long sparse vectors, by block matrix multiplication."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from wordatlas.plans.joins import SizedLookup
from wordatlas.plans.layout import register_module_by_value, repartition_for_parallelism

register_module_by_value(__name__)

VECTORS_PER_TILE = 256
ENTRIES_PER_BLOCK = 1_000_000

_DENSE_FEATURES = 4096
_PRODUCTS = "a string, b string, dot double"


def dot_products(vectors: SizedLookup, entries: DataFrame) -> DataFrame:
    """Compute the ``dot`` product of every vector pair ``a`` < ``b``, including zero products.

    The first column of ``vectors`` holds the vector IDs. ``entries`` has the columns ``vector``,
    ``feature`` and ``value``, and is read twice. The output is quadratic in the number of vectors,
    so callers must bound it; the number of features is unrestricted. Vectors are hash-bucketed by
    ``tile`` and features by ``slab``. Each block multiplies two tiles over one feature bucket,
    which avoids generating a row per vector pair and feature.
    """
    num_tiles = max(1, math.ceil(vectors.count / VECTORS_PER_TILE))
    num_feature_buckets = max(
        1, math.ceil(entries.count() / num_tiles / ENTRIES_PER_BLOCK)
    )
    # Add a placeholder for every vector to feature bucket 0, so that bucket emits every pair.
    vector_id = col(vectors.df.columns[0]).alias("vector")
    placeholders = vectors.df.select(
        vector_id, lit(0.0).alias("value"), lit(0).alias("slab")
    )
    tile, other_tile = col("tile"), col("partner")
    blocks = (
        entries.select("vector", "feature", "value")
        .withColumn("slab", pmod(xxhash64("feature"), lit(num_feature_buckets)))
        .unionByName(placeholders, allowMissingColumns=True)
        .withColumn("tile", pmod(xxhash64("vector"), lit(num_tiles)))
        .withColumn("partner", explode(sequence(lit(0), lit(num_tiles - 1))))
        .withColumns(
            {"low": least(tile, other_tile), "high": greatest(tile, other_tile)}
        )
    )
    key = ("low", "high", "slab")
    partial_dots = (
        repartition_for_parallelism(blocks, *key)
        .groupBy(*key)
        .applyInArrow(_multiply_block, _PRODUCTS)
    )
    pair_key = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return partial_dots.groupBy(*pair_key).agg(F.sum("dot").alias("dot"))


def _multiply_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
    low_tile, high_tile, feature_bucket = (scalar.as_py() for scalar in key)
    vector_ids = pc.unique(block["vector"])
    vector_idx = pc.index_in(block["vector"], vector_ids).to_numpy()
    feature_idx = pc.index_in(block["feature"], pc.unique(block["feature"])).to_numpy()
    values = block["value"].to_numpy()
    tiles = block["tile"].to_numpy()
    left = np.unique(vector_idx[tiles == low_tile])
    right = np.unique(vector_idx[tiles == high_tile])

    dots = np.zeros((len(left), len(right)))
    batch_idx, column_idx = np.divmod(feature_idx, _DENSE_FEATURES)
    for batch in range(batch_idx.max() + 1):
        in_batch = batch_idx == batch
        dense = np.zeros((len(vector_ids), column_idx[in_batch].max() + 1))
        dense[vector_idx[in_batch], column_idx[in_batch]] = values[in_batch]
        dots += dense[left] @ dense[right].T

    output_mask = (dots != 0) | (feature_bucket == 0)
    i, j = np.nonzero(np.triu(output_mask, 1) if low_tile == high_tile else output_mask)
    return pa.table(
        {
            "a": vector_ids.take(left[i]),
            "b": vector_ids.take(right[j]),
            "dot": dots[i, j],
        }
    )
