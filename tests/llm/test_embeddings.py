"""Test cover tree neighbors and connected components against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from tests.llm.support import reference_component_labels, with_conflicting_columns
from tests.support import rows
from wordatlas.llm import embeddings
from wordatlas.llm.columns import local_table
from wordatlas.llm.cover_tree import CoverTree, DualTraversal, unit_vectors

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def make_clustered_vectors(count: int, dim: int, seed: int = 0) -> np.ndarray:
    """Generate clusters from very tight to wider than the threshold, one with 1/3 of the vectors."""
    rng = np.random.default_rng(seed)
    centers = np.random.default_rng(0).normal(size=(40, dim))
    cluster_ids = np.where(rng.random(count) < 1 / 3, 0, rng.integers(40, size=count))
    noise = np.geomspace(1e-3, 2, 40)[cluster_ids, None] * rng.normal(size=(count, dim))
    return (centers[cluster_ids] + noise) * rng.uniform(0.1, 10, (count, 1))


def make_cover_tree(vectors: np.ndarray) -> CoverTree:
    ids = np.arange(len(vectors))
    return CoverTree.from_bytes(
        CoverTree.of(ids[:, None], ids % 3 + 1, vectors).to_bytes()
    )


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = make_cover_tree(make_clustered_vectors(2000, 3))
    points = unit_vectors(tree.vectors)
    for node in np.flatnonzero(tree.end - tree.first > 8):
        start = tree.first[node]
        children = np.arange(tree.child_first[node], tree.child_end[node])
        assert [start, *tree.end[children]] == [*tree.first[children], tree.end[node]]
        distances = np.linalg.norm(
            points[start : tree.end[node]] - points[start], axis=1
        )
        assert distances.max() == pytest.approx(tree.radius[node])
        child_scale = 2 ** (math.ceil(math.log2(tree.radius[node]) - 0.01) - 1)
        centers = points[tree.first[children]]
        separation = np.linalg.norm(centers[:, None] - centers, axis=2) + 2 * np.eye(
            len(centers)
        )
        assert (
            tree.radius[children].max() <= child_scale * 1.001
            and separation.min() > child_scale * 0.999
        )


@pytest.mark.parametrize("length", [1, 2, 5, 64])
@pytest.mark.parametrize("threshold", [-0.5, 0.9, 0.9999])
def test_dual_traversal_matches_brute_force(length, threshold):
    left = make_cover_tree(make_clustered_vectors(700, length))
    right = make_cover_tree(make_clustered_vectors(300, length, seed=1))
    adjacency = unit_vectors(left.vectors) @ unit_vectors(right.vectors).T >= threshold
    traversal = DualTraversal(left, right, threshold)
    left_counts, right_counts = traversal.partners()
    assert (left_counts == adjacency @ right.copies).all() and (
        right_counts == left.copies @ adjacency
    ).all()
    labels = reference_component_labels((np.argwhere(adjacency) + [0, 700]).tolist())
    assert traversal.roots().tolist() == [
        labels.get(point, point) for point in range(1000)
    ]


def test_neighbor_counts_and_components_match_brute_force(spark, monkeypatch):
    vectors = np.vstack([make_clustered_vectors(900, 8), np.ones((300, 8))])
    ids = np.random.default_rng(0).permutation(len(vectors)) - 100
    adjacency = unit_vectors(vectors) @ unit_vectors(vectors).T >= 0.9
    labels = reference_component_labels(ids[np.argwhere(adjacency)].tolist())
    expected = [
        (i, n - 1, labels[i], labels[i] == i)
        for i, n in zip(ids, adjacency.sum(axis=1))
    ]
    monkeypatch.setattr(embeddings, "VECTORS_PER_TREE", 150)
    vectors_df = local_table(spark, zip(ids.tolist(), vectors.tolist()), VECTORS_SCHEMA)
    assert sorted(rows(embeddings.find_similar_embeddings(vectors_df))) == sorted(
        expected
    )


def test_dense_cluster_spanning_many_trees_skips_traversal(spark, monkeypatch):
    dense_cluster = 1 + np.random.default_rng(0).normal(scale=0.02, size=(3000, 16))
    monkeypatch.setattr(embeddings, "VECTORS_PER_TREE", 100)
    monkeypatch.setattr(embeddings, "DualTraversal", None)
    result_df = embeddings.find_similar_embeddings(
        local_table(spark, enumerate(dense_cluster.tolist()), VECTORS_SCHEMA)
    )
    assert sorted(rows(result_df)) == [
        (vec_id, 2999, 0, vec_id == 0) for vec_id in range(3000)
    ]


def test_trees_are_not_shuffled_once_per_pair(spark, monkeypatch, work):
    vectors = np.random.default_rng(0).normal(size=(1000, 64))
    monkeypatch.setattr(embeddings, "VECTORS_PER_TREE", 50)
    result_df = embeddings.find_similar_embeddings(
        local_table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    )
    assert sorted(work.rows(result_df)) == [
        (vec_id, 0, vec_id, True) for vec_id in range(1000)
    ]
    assert sum(work.metric("Exchange", "dataSize")) < 10 * vectors.nbytes


def test_invalid_vectors_boundary_values_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    cases = [
        (100 + i, vector, 0, 100 + i) for i, vector in enumerate(invalid_vectors)
    ] + [
        # Cosine similarity exactly at the 0.9 threshold, and just below it.
        (1, [1.0, 0.0, 0.0, 0.0], 1, 1),
        (2, [9.0, 3.0, 3.0, 1.0], 1, 1),
        (3, [9.0, -3.0, -3.0, -1.000001], 0, 3),
        (4, [1e300, 0.0], 3, 4),
        (5, [1e-300, -0.0], 3, 4),
        (6, [1.0, 0.0], 3, 4),
        (6, [1.0, 0.0], 3, 4),
        (7, [0.0, 1.0], 1, 7),
        (9, [0.0, 1.0], 1, 7),
        (9, [-1.0, 0.0], 1, 7),
        (8, [-1.0, 0.0], 1, 7),
        (None, [1.0, 0.0], 0, None),
    ]
    vectors_df = with_conflicting_columns(
        local_table(spark, (case[:2] for case in cases), VECTORS_SCHEMA), "n_links"
    )
    expected = [
        (i, n_links, component, i == component) for i, _, n_links, component in cases
    ]
    actual = map(tuple, rows(embeddings.find_similar_embeddings(vectors_df)))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_input(spark):
    assert (
        rows(embeddings.find_similar_embeddings(local_table(spark, [], VECTORS_SCHEMA)))
        == []
    )
