"""Exact near-duplicate detection for embeddings by cosine similarity, using cover trees."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    exists,
    first,
    forall,
    least,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wordatlas.llm.batches import limit_arrow_batch_size
from wordatlas.llm.columns import named
from wordatlas.llm.cover_tree import (
    CoverTree,
    DualTraversal,
    cosine_to_euclidean,
    unit_vectors,
)
from wordatlas.llm.groups import component_labels, join_on_original
from wordatlas.plans.layout import (
    register_module_by_value,
    repartition_for_parallelism,
    task_slots,
)
from wordatlas.plans.workspace import materialize

register_module_by_value(__name__)

VECTORS_PER_TREE = 8192
VALUES_PER_TREE = 2**22
# Target size of a partition of stored trees. Each task compares two partitions.
VALUES_PER_SHELF = 2**22
# Cell centres are chosen from a bounded sample. They affect only partitioning, not the result.
TOP_SAMPLE, MIN_CELLS, MAX_CELLS = 4096, 8, 1024
_TREE = ("length", "cell", "block")
_FOUND = "high bigint, low bigint, id bigint, partners bigint, root bigint"
_MARGIN = 1e-6
_ROWS_PER_STEP = 1024


class _CellCentres(NamedTuple):
    """Cell ``centres``. The first ``crowds`` are dense cells, limited to the radius ``tight``."""

    centres: np.ndarray
    crowds: int
    tight: float


def find_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    id_col: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Return the integer id, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if their cosine similarity, in double precision, is at least ``threshold``.
    ``n_links`` counts the other directly linked rows, ``component_id`` is the smallest id in the
    connected component, and the row with that id is kept. Identical vectors and duplicate rows are
    linked like any others, and rows that share an id are in the same component. Vectors of
    different dimensions are never linked. A vector that is null, empty or zero, or contains a null
    or non-finite value, has no links. A row with a null id has no links or component and is kept.
    Other columns are ignored, and empty input returns no rows.

    Vectors are deduplicated and partitioned into top-level cells, and each cell is split into cover
    trees of bounded size. All vectors in a dense cell are linked without being compared, and cell
    pairs that are too far apart are pruned. The remaining tree pairs are traversed in parallel,
    producing counts and a spanning forest rather than every matching pair. Pruning depends on the
    data: it has little effect on vectors spread uniformly over many dimensions, where the cost is
    quadratic in the number of vectors. Each tree is stored once, however often it is compared.
    """
    if not -1 < threshold < 1:
        raise ValueError("the threshold must lie between -1 and 1")
    df = vectors.select(
        named(id_col).cast("bigint"), named(embedding).cast("array<double>")
    )
    df = df.toDF("id", "vector")
    digest = when(_is_valid_vector(col("id"), col("vector")), _digest(col("vector")))
    df = df.withColumn("original", digest)
    aggregates = (
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        first("vector").alias("vector"),
    )
    distinct_df = materialize(
        df.dropna(subset="original").groupBy("original").agg(*aggregates)
    )

    matches_df = _traverse_trees(distinct_df, threshold)
    link_stats_df = matches_df.groupBy("original").agg(
        F.min("id").alias("first"), (F.sum("partners") - 1).alias("n_links")
    )
    df = materialize(join_on_original(df.select("id", "original"), link_stats_df))
    edges_df = (
        matches_df.select("id", "root")
        .union(df.select("id", "first").dropna())
        .distinct()
    )
    component = coalesce("component", "id")
    return df.join(component_labels(edges_df, "id", "component"), "id", "left").select(
        col("id").alias(id_col),
        coalesce("n_links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def _is_valid_vector(vec_id: Column, vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return vec_id.isNotNull() & is_finite & exists(vector, lambda value: value != 0)


def _digest(vector: Column) -> Column:
    """Return a 128-bit hash of the vector."""
    return struct(
        *(xxhash64(lit(half), vector).alias(half) for half in ("high", "low"))
    )


def _traverse_trees(distinct_df: DataFrame, threshold: float) -> DataFrame:
    """Return each linked vector's ``partners`` count and ``root`` per dense cell or tree pair."""
    spark = distinct_df.sparkSession
    max_distance = cosine_to_euclidean(threshold)
    sample = (
        distinct_df.orderBy("original")
        .limit(TOP_SAMPLE)
        .select("vector")
        .toArrow()["vector"]
    )
    num_cells = min(
        MAX_CELLS, max(MIN_CELLS, math.ceil(2 * distinct_df.count() / VECTORS_PER_TREE))
    )
    top_level = _select_centres(
        sample.combine_chunks(), num_cells, max_distance / 2 - _MARGIN
    )
    assign_cells = partial(
        _assign_cells, spark.sparkContext.broadcast(tuple(top_level))
    )
    assigned_df = distinct_df.select("original.*", "id", "copies", "vector")
    assigned_df = assigned_df.mapInArrow(
        assign_cells, f"{assigned_df.schema.toDDL()}, cell int, away double"
    )
    assigned_df = materialize(assigned_df).withColumn("length", size("vector"))

    tree_capacity = least(lit(VECTORS_PER_TREE), ceil(VALUES_PER_TREE / col("length")))
    cell_stats_df = materialize(
        assigned_df.groupBy("length", "cell").agg(
            ceil(F.count("*") / tree_capacity).alias("blocks"),
            F.sum("length").alias("values"),
            F.max("away").alias("radius"),
            F.sum("copies").alias("partners"),
            F.min("id").alias("root"),
        )
    )
    cell_key = struct("length", "cell").alias("original")

    def with_cell_stats(df: DataFrame, *columns: str) -> DataFrame:
        return join_on_original(
            df.select("*", cell_key), cell_stats_df.select(cell_key, *columns)
        )

    blocked_df = with_cell_stats(assigned_df, "blocks").withColumn(
        "block", pmod("high", "blocks")
    )
    trees = repartition_for_parallelism(blocked_df.drop("original"), *_TREE).groupBy(
        *_TREE
    )
    trees = trees.applyInArrow(
        _build_tree, "length int, cell int, block long, tree binary"
    )
    total_values = cell_stats_df.agg(zeroifnull(F.sum("values"))).first()[0]
    num_partitions = math.ceil(
        max(total_values / VALUES_PER_SHELF, 2 * math.sqrt(task_slots(spark)))
    )
    trees = materialize(trees.repartition(num_partitions))

    radii = dict(cell_stats_df.groupBy("cell").agg(F.max("radius")).collect())
    pairs_df = _build_tree_pairs(
        trees,
        spark.createDataFrame(
            _find_candidate_cell_pairs(top_level, radii, max_distance)
        ),
    )
    limit_arrow_batch_size(spark)
    matches_df = materialize(
        pairs_df.mapInArrow(partial(_compare_tree_pairs, threshold), _FOUND)
    )
    dense_df = with_cell_stats(
        assigned_df.filter(col("cell") < top_level.crowds), "partners", "root"
    )
    matches_df = matches_df.union(dense_df.select(matches_df.columns))
    return matches_df.select(
        struct("high", "low").alias("original"), "id", "partners", "root"
    )


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of vectors for each vector length."""
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        yield indices, vectors.take(indices).flatten().to_numpy().reshape(-1, length)


def _project_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Normalise the vectors, then truncate or zero-pad them to ``width``.

    Truncation never increases a distance, so the pruning bounds remain valid.
    """
    points = np.zeros((len(vectors), width))
    for indices, matrix in _group_by_dimension(vectors):
        points[indices, : matrix.shape[1]] = unit_vectors(matrix)[:, :width]
    return points


def _select_centres(
    sample: pa.ListArray, count: int, dense_radius: float
) -> _CellCentres:
    """Pick a centre per cell-sized dense cluster, then ``count`` by farthest-point sampling."""
    if not len(sample):
        return _CellCentres(np.zeros((1, 1)), 0, dense_radius)
    points = _project_vectors(sample, int(np.median(sample.value_lengths())))
    points_f32 = points.astype(np.float32)
    is_near = points_f32 @ points_f32.T >= 1 - dense_radius**2 / 2
    dense_indices = []
    unassigned = np.ones(len(points), bool)
    for index in np.argsort(-is_near.sum(axis=1), kind="stable"):
        if (
            unassigned[index]
            and np.count_nonzero(is_near[index] & unassigned)
            > len(points) / count / 2 + 1
        ):
            dense_indices.append(index)
            unassigned &= ~is_near[index]
    farthest_indices = [0]
    max_similarity = points @ points[0]
    while len(farthest_indices) < min(count, len(points)):
        farthest_indices.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, points @ points[farthest_indices[-1]]
        )
    return _CellCentres(
        points[dense_indices + farthest_indices], len(dense_indices), dense_radius
    )


def _assign_cells(
    top_level: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each vector's ``cell`` and distance to its centre (``away``), preferring dense cells."""
    centres, num_dense, dense_radius = top_level.value
    chunks = (pa.table(batch).to_batches(_ROWS_PER_STEP) for batch in batches)
    for batch in chain.from_iterable(chunks):
        points = _project_vectors(batch["vector"], centres.shape[1])
        distances = _distances(points, centres)
        untruncated = batch["vector"].value_lengths().to_numpy() <= centres.shape[1]
        in_dense_cell = (distances[:, :num_dense] < dense_radius) & untruncated[:, None]
        distances[:, :num_dense] = np.where(in_dense_cell, -1, np.inf)
        cells = distances.argmin(axis=1).astype(np.int32)
        centre_distances = np.linalg.norm(points - centres[cells], axis=1)
        yield batch.append_column("cell", pa.array(cells)).append_column(
            "away", pa.array(centre_distances)
        )


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squared = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squared, 0, out=squared), out=squared)


def _find_candidate_cell_pairs(
    top_level: _CellCentres, radii: dict[int, float], max_distance: float
) -> pa.Table:
    """Return the pairs ``cell`` <= ``other`` that remain after pruning by bounding balls."""
    cells = np.array(sorted(radii), np.int32)
    centres = top_level.centres[cells]
    radius = np.array([radii[cell] for cell in cells])
    in_range = (
        _distances(centres, centres)
        <= max_distance + radius[:, None] + radius + _MARGIN
    )
    a, b = np.nonzero(np.triu(in_range) & ~np.diag(cells < top_level.crowds))
    return pa.table({"cell": cells[a], "other": cells[b]})


def _build_tree_pairs(trees_df: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Pair each ``tree`` with each ``other_tree`` to traverse, using null for a self-comparison.

    An equi-join would write a copy of both trees to disk for every pair. With a Cartesian product
    of the stored partitions, each task reads its two partitions in place and avoids a shuffle.
    """
    other_trees_df = trees_df.toDF("other_length", "other", "other_block", "other_tree")
    left_key = struct("cell", "block")
    right_key = struct(col("other").alias("cell"), col("other_block").alias("block"))
    join_condition = (col("length") == col("other_length")) & (left_key <= right_key)
    return (
        trees_df.join(other_trees_df.hint("shuffle_replicate_nl"), join_condition)
        .join(broadcast(neighbours), ["cell", "other"], "left_semi")
        .select(
            "tree", when(left_key != right_key, col("other_tree")).alias("other_tree")
        )
    )


def _build_tree(block: pa.Table) -> pa.Table:
    ((_, vectors),) = _group_by_dimension(block["vector"].combine_chunks())
    keys = np.column_stack([block[name] for name in ("id", "high", "low")])
    tree = CoverTree.of(keys, block["copies"].to_numpy(), vectors)
    return (
        block.select(_TREE)
        .slice(0, 1)
        .append_column("tree", pa.array([tree.to_bytes()]))
    )


def _compare_tree_pairs(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in zip(*batch.columns):
            trees = [
                CoverTree.from_bytes(tree.as_py()) for tree in pair if tree.is_valid
            ]
            yield _compare_trees(threshold, trees)


def _compare_trees(threshold: float, trees: list[CoverTree]) -> pa.RecordBatch:
    traversal = DualTraversal(trees[0], trees[-1], threshold)
    keys = np.vstack([trees[0].names, trees[-1].names])
    match_counts = np.concatenate(traversal.partners()[: len(trees)])
    matched = np.flatnonzero(match_counts)
    ids, high, low = keys[matched].T
    root = keys[traversal.roots()[matched], 0]
    columns = {
        "high": high,
        "low": low,
        "id": ids,
        "partners": match_counts[matched],
        "root": root,
    }
    return pa.record_batch(columns)
