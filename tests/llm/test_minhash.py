"""Test near-duplicate clusters against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    ascii_lower,
    collect_and_check_passthrough,
    make_documents,
    random_words,
    reference_component_labels,
    with_conflicting_columns,
)
from tests.support import rows
from wordatlas.llm import jaccard, minhash
from wordatlas.llm.columns import local_table


def plain_set(text: str | None) -> set:
    words = re.findall(r"[^ \t-\r]+", ascii_lower(text))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def is_similar(a: set, b: set) -> bool:
    return bool(a) and 100 * len(a & b) >= 75 * len(a | b)


def make_near_duplicates(
    rng: random.Random, words: list[str], count: int, max_edits: int
) -> list[list[str]]:
    copies = [list(words) for _ in range(count)]
    for copy in copies:
        for pos in rng.sample(range(len(words)), rng.randint(0, max_edits)):
            copy[pos] = rng.choice(["the", "of"])
    return copies


def test_clusters_match_brute_force(spark, monkeypatch):
    rng = random.Random(0)
    boundary_doc, chain, shared_prefix, long_doc = (
        random_words(rng, n) for n in (44, 400, 40, 150_000)
    )
    word_lists = [
        boundary_doc,
        boundary_doc[:34],
        boundary_doc[11:],
        long_doc,
        long_doc[9000:],
    ]
    word_lists += [chain[start : start + 100] for start in range(0, 300, 12)]
    word_lists += [
        shared_prefix + random_words(rng, rng.randint(3, 25)) for _ in range(120)
    ]
    word_lists += (
        make_near_duplicates(rng, random_words(rng, 80), 200, 4)
        + [["one", "copy"]] * 170
    )
    texts = [" ".join(words) for words in word_lists]
    texts += [None, None, "", " \t\n", "ONE\vCopy", "É a", "é a", "no\u00a0break"]
    texts += ["a " * 50, "A " * 5]
    ids = rng.sample(range(-500, 500), len(texts))
    shingles = dict(zip(ids, map(plain_set, texts)))
    labels = reference_component_labels(
        (a, b)
        for a, b in combinations(ids, 2)
        if len(shingles[a]) <= 2 * len(shingles[b]) <= 4 * len(shingles[a])
        and is_similar(shingles[a], shingles[b])
    )
    assert labels[ids[0]] == labels[ids[1]] and ids[2] not in labels

    monkeypatch.setattr(jaccard, "SETS_PER_BLOCK", 16)
    result_df = minhash.find_near_duplicates(
        with_conflicting_columns(make_documents(spark, texts, ids), "kept")
    )
    expected = [
        (i, len(shingles[i]), labels.get(i, i), labels.get(i, i) == i) for i in ids
    ]
    assert sorted(rows(result_df)) == sorted(expected)


def test_deduplication_handles_duplicate_rows_shared_ids_and_null_ids(
    spark, no_broadcasts
):
    data = [
        (1, "x"),
        (1, "x"),
        (2, "X"),
        (2, "y"),
        (3, "Y"),
        (None, "x"),
        (4, None),
        (5, ""),
    ]
    ids, texts = zip(*data)
    deduped_df = minhash.drop_near_duplicates(
        with_conflicting_columns(make_documents(spark, texts, ids))
    )
    assert sorted(
        (row.doc_id or 0 for row in collect_and_check_passthrough(deduped_df))
    ) == [0, 1, 4, 5]


def test_skewed_key_is_deduplicated_deterministically(spark):
    data = [(1, "x", {"fetch": i % 3}) for i in range(900)]
    other_rows = [(1, "y"), (2, None), (2, ""), (None, "x"), (None, "x")]
    data += [(*row, None) for row in [*other_rows, (2, None), (3, "X"), (3, "X")]]
    docs = local_table(spark, data, "doc_id bigint, text string, kept map<string, int>")
    actual, repartitioned = (
        sorted(rows(minhash.drop_near_duplicates(df)), key=repr)
        for df in (docs, docs.repartition(5))
    )
    assert actual == repartitioned and Counter(row[:2] for row in actual) == Counter(
        [(1, "x"), *other_rows]
    )


def test_empty_input(spark):
    assert rows(minhash.find_near_duplicates(make_documents(spark, []))) == []


def test_large_cluster_is_verified_in_balanced_salt_buckets(spark):
    near_duplicates = [(i, 0, [*range(9), 100 + i]) for i in range(3000)]
    # 3000 is not similar enough to its representative, but is itself the representative of 3001.
    other_rows = [
        (3000, 0, [1, 2, 3]),
        (3001, 3000, [1, 2, 3, 4]),
        (3002, 3002, [1, 2, 3]),
    ]
    candidates_df = local_table(
        spark,
        near_duplicates + other_rows,
        "id long, original long, shingles array<long>",
    )
    salted_df = jaccard.with_salt_buckets(candidates_df)
    bucket_sizes = Counter(row.lane for row in rows(salted_df))
    assert (
        bucket_sizes.pop(None) == 2
        and max(bucket_sizes.values()) < len(near_duplicates) / 16
    )
    verified_pairs = sorted(rows(jaccard.verify_candidate_pairs(salted_df, 75)))
    assert verified_pairs == [*((i, 0) for i in range(1, 3000)), (3001, 3000)]


def test_blockwise_comparison_alone_recovers_all_components(spark, monkeypatch):
    rng = random.Random(1)
    shingle_sets = [set(rng.sample(range(21), rng.randint(8, 16))) for _ in range(150)]
    data = [
        (i, bytes([i]), sorted(shingles), i if i >= 40 else 0)
        for i, shingles in enumerate(shingle_sets)
    ]
    df = local_table(
        spark, data, "id long, digest binary, shingles array<long>, component long"
    )
    monkeypatch.setattr(jaccard, "SETS_PER_BLOCK", 16)
    known_edges = [(0, i) for i in range(40)]
    expected_edges = [
        (a, b)
        for a, b in combinations(range(150), 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    actual_edges = rows(jaccard.find_cross_component_links(df, 75))
    assert len(expected_edges) > 10
    assert reference_component_labels(
        known_edges + actual_edges
    ) == reference_component_labels(known_edges + expected_edges)


@given(st.lists(st.text("aAb\0é \n\x1c", max_size=60), min_size=1, max_size=5))
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashed_sets = [
        set(hashes)
        for hashes in minhash.compute_shingle_sets([text.encode() for text in texts], 5)
    ]
    reference_sets = list(map(plain_set, texts))
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


def test_signatures_use_circulant_permutations_and_estimate_jaccard_similarity():
    initial_perm, base_perm = minhash.draw_permutations(3)
    shingles = np.random.default_rng(0).integers(2**64, size=4000, dtype=np.uint64)
    a, b = (
        minhash.compute_signature(
            subset, initial_perm, minhash.rotations(base_perm, 2000)
        )
        for subset in (shingles[:3500], shingles[500:])
    )
    positions = initial_perm[shingles[:3500] >> np.uint64(44)]
    assert [a[k] for k in (0, 1, 1999)] == [
        np.roll(base_perm, -k)[positions].min() for k in (0, 1, 1999)
    ]
    assert np.mean(a == b) == pytest.approx(0.75, abs=0.03)
