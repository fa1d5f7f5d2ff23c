"""Test that token budgets follow the weight tree and each leaf samples a prefix of its epochs."""

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, xxhash64

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_and_check_passthrough,
    with_conflicting_columns,
)
from tests.support import rows
from wordatlas.llm.columns import local_table
from wordatlas.llm.mixing import Mixture, allocate_token_budgets, mix_sources

A = ("web", "en", "a")
B = ("web", "en", "b")
C = ("web", "fr", "c")
D = ("books", "en", "d")
MIXTURE = Mixture(
    {("books",): 2, ("*", "fr"): 0.5}, {"d": "books"}, max_epochs=3, seed=7
)


@pytest.mark.parametrize(
    "supply, expected",
    [
        ((999, 999, 999, 999), (100, 100, 200, 400)),
        ((40, 999, 999, 999), (40, 160, 200, 400)),
        ((40, 60, 999, 999), (40, 60, 300, 400)),
        ((40, 60, 250, 999), (40, 60, 250, 450)),
        ((1, 2, 3, 4), (1, 2, 3, 4)),
    ],
)
def test_unused_budget_is_reallocated_to_siblings_first(supply, expected):
    budgets = allocate_token_budgets(
        dict(zip((A, B, C, D), supply)), Mixture(total_tokens=800, max_epochs=1)
    )
    assert tuple(budgets.values()) == expected


def test_exact_path_wildcard_zero_and_negative_weights():
    weights = {("*", "en"): 3, ("books", "en"): 0, ("web", "en", "a"): 0.5}
    budgets = allocate_token_budgets(
        dict.fromkeys((A, B, C, D), 100), Mixture(weights, corpus_share=0.3)
    )
    assert budgets == {A: 30, B: 60, C: 30, D: 0}
    with pytest.raises(ValueError):
        Mixture({("web",): -1})


@given(
    st.dictionaries(
        st.tuples(*[st.sampled_from(["x", "y", None])] * 3), st.integers(1, 99)
    ),
    st.integers(0, 3000),
)
def test_budgets_sum_to_total_and_respect_max_epochs(available_tokens, total):
    budgets = allocate_token_budgets(
        available_tokens,
        Mixture({("x",): 0.3, ("*", "y"): 7}, total_tokens=total, max_epochs=2),
    )
    assert sum(budgets.values()) == min(total, 2 * sum(available_tokens.values()))
    assert all(
        0 <= budgets[leaf] <= 2 * available_tokens[leaf] for leaf in available_tokens
    )


def test_each_leaf_samples_prefix_of_shuffled_epochs(spark):
    rng = random.Random(0)
    leaf_paths = [A] * 300 + [B] * 5 + [C] * 90 + [D] * 130 + [("web", None, None)] * 9
    token_counts = [rng.randint(1, 40) for _ in leaf_paths]
    data = [
        (i, "w\t" * token_counts[i], lang, source, None)
        for i, (_, lang, source) in enumerate(leaf_paths)
    ]
    data += [
        (-1, None, "en", "a", None),
        (-2, "", "en", "a", None),
        (-3, " \n", "xx", "e", None),
    ]
    docs = local_table(spark, data, DOCUMENTS_SCHEMA)
    epoch_hashes = (
        xxhash64(lit(7), lit(epoch), xxhash64("doc_id")) for epoch in range(3)
    )
    sort_keys = dict(rows(docs.select("doc_id", array(*epoch_hashes).alias("turns"))))

    ids_by_leaf = defaultdict(list)
    for doc_id, leaf in enumerate(leaf_paths):
        ids_by_leaf[leaf].append(doc_id)
    available_tokens = {
        leaf: sum(token_counts[i] for i in ids) for leaf, ids in ids_by_leaf.items()
    }
    expected = []
    for leaf, remaining in allocate_token_budgets(available_tokens, MIXTURE).items():
        for epoch in range(3):
            for i in sorted(
                ids_by_leaf[leaf], key=lambda i: sort_keys[i][epoch] % 2**64
            ):
                if remaining > 0:
                    expected.append(
                        (
                            i,
                            leaf[0],
                            epoch,
                            token_counts[i],
                            min(token_counts[i], remaining),
                        )
                    )
                remaining -= token_counts[i]

    mixed_df = mix_sources(
        with_conflicting_columns(docs.repartition(5), "epoch", "domain", "n_taken"),
        MIXTURE,
    )
    actual = [
        (r.doc_id, r.domain, r.epoch, r.n_tokens, r.n_taken)
        for r in collect_and_check_passthrough(mixed_df)
    ]
    assert sorted(actual) == sorted(expected)
    assert (
        sum(row[-1] for row in actual) == sum(token_counts)
        and max(row[2] for row in actual) == 2
    )


def test_duplicate_rows_null_ids_and_long_text(spark):
    data = [(1, "a b c d", "en", "x", 0)] * 2 + [(None, "w " * 300_000, "en", "y", 0)]
    mixed_df = mix_sources(
        local_table(spark, data, DOCUMENTS_SCHEMA), Mixture(total_tokens=24)
    )
    actual = Counter(rows(mixed_df.select("doc_id", "epoch", "n_tokens", "n_taken")))
    assert actual == {(1, 0, 4, 4): 2, (1, 1, 4, 2): 2, (None, 0, 300_000, 12): 1}


def test_custom_token_count_column_and_empty_input(spark):
    docs = local_table(
        spark, [(1, None, "en", "x", 10), (2, "a", "en", "x", None)], DOCUMENTS_SCHEMA
    )
    mixed_df = mix_sources(docs, Mixture(corpus_share=1.5), col("n_chars"))
    assert rows(mixed_df.select("doc_id", "epoch", "n_taken")) == [
        (1, 0, 10),
        (1, 1, 5),
    ]
    assert rows(mix_sources(docs.limit(0), MIXTURE)) == []
