"""Connected components of a large graph, using iterative per-partition contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from wordatlas.plans.joins import SizedLookup, lookup_join
from wordatlas.plans.layout import register_module_by_value, task_slots
from wordatlas.plans.workspace import materialize

register_module_by_value(__name__)

MIN_EDGES_PER_TASK = 50_000
MAX_EDGES_PER_TASK = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the bigint edges ``a``, ``b`` with its ``component``'s smallest node.

    Each iteration range-partitions the edges into partitions of bounded size, contracts the nodes
    connected within each partition, and keeps only the edges between contracted nodes. When
    neighbours have close IDs, as in spatial data, few edges remain after an iteration, regardless
    of a component's diameter.
    """
    mappings = []
    edges = materialize(_canonicalize_edges(edges))
    while num_edges := edges.count():
        parallelism = min(
            task_slots(edges.sparkSession), math.ceil(num_edges / MIN_EDGES_PER_TASK)
        )
        num_tasks = max(parallelism, math.ceil(num_edges / MAX_EDGES_PER_TASK))
        partitioned = (
            edges.repartitionByRange(num_tasks, "a", "b")
            if num_tasks > 1
            else edges.repartition(1)
        )
        roots = partitioned.mapInArrow(
            _find_local_components, "node bigint, component bigint"
        )
        if num_tasks == 1:
            mappings.append(roots)
            break
        mapping = SizedLookup(
            roots.groupBy("node").agg(F.min("component").alias("component"))
        )
        mappings.append(mapping.df)
        for endpoint in ("a", "b"):
            edges = mapping.join(edges.withColumnRenamed(endpoint, "node"), ["node"])
            edges = edges.drop("node").withColumnRenamed("component", endpoint)
        edges = materialize(_canonicalize_edges(edges).distinct())

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = lookup_join(
            mapping, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b"))


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find the connected components within one partition of edges."""
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(np.hstack(endpoints).ravel(), return_inverse=True)
    root = merge_roots(np.arange(len(nodes)), *node_indices.reshape(2, -1))
    yield pa.record_batch({"node": nodes, "component": nodes[root]})


def merge_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add the edges ``a``, ``b`` to a union-find forest and return the updated roots.

    ``root`` maps each node to the smallest node in its component. Runs within a single task,
    linking larger roots to smaller ones and applying path compression.
    """
    while (roots_differ := root[a] != root[b]).any():
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
        root = root.copy()
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := root[root], root):
            root = compressed
    return root
