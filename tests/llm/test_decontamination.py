"""Test benchmark decontamination against a brute-force sliding-window search."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    ascii_lower,
    collect_and_check_passthrough,
    make_documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import rows
from wordatlas.llm import decontamination
from wordatlas.llm.automaton import SuffixAutomaton
from wordatlas.llm.columns import local_table
from wordatlas.llm.decontamination import (
    OverlapLimits,
    decontaminate,
    find_contamination,
)
from wordatlas.plans import joins
from wordatlas.plans.workspace import materialize

PASSAGE = " ".join(f"é{i}" for i in range(13))
SEQUENCES = st.lists(st.integers(0, 2), max_size=12)


def make_benchmark(spark, *items):
    return local_table(spark, items, "item_id bigint, text string")


def reference_tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def reference_matches(
    words: tuple, items: list[tuple], window: int
) -> set[tuple[int, int, int]]:
    """Return (item index, start, end) for every occurrence of a benchmark n-gram in ``words``."""
    matches = set()
    for item_idx, item in enumerate(items):
        if size := min(window, len(item)):
            ngrams = {item[i : i + size] for i in range(len(item) - size + 1)}
            matches |= {
                (item_idx, i, i + size)
                for i in range(len(words))
                if words[i : i + size] in ngrams
            }
    return matches


@given(
    st.lists(SEQUENCES.map(tuple), max_size=5), SEQUENCES.map(tuple), st.integers(1, 5)
)
def test_automaton_finds_longest_matches_and_ngrams(items, words, window):
    automaton = SuffixAutomaton.of(items, window)
    ngrams = {
        item[a:b] for item in items for b in range(len(item) + 1) for a in range(b)
    } | {()}
    matches = set()
    for end, (state, match_len) in enumerate(automaton.longest_matches(words), 1):
        assert match_len == max(
            end - start for start in range(end + 1) if words[start:end] in ngrams
        )
        for match_state, size in automaton.windows_ending(state, match_len):
            matches |= {
                (item, end - size, end) for item in automaton.windows[match_state][size]
            }
    assert matches == reference_matches(words, items, window)
    assert len(automaton.moves) <= 1 + 2 * sum(map(len, items))


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_multi_pass_search_matches_brute_force_on_edge_cases(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)

    def random_text(count: int) -> str:
        words = rng.choices(
            ["a", "A", "b", "É", "é", "7", "averylongwordofmanybytes"], k=count
        )
        return "".join(word + rng.choice([" ", "_", ".\n"]) for word in words)

    items = [(i % 11, random_text(rng.randint(2, 9))) for i in range(14)]
    items += [(None, "b b b"), (20, None), (21, "?!"), (22, "rare"), items[0]]
    texts = [random_text(rng.randint(0, 40)) for _ in range(150)]
    texts += [None, "", "...", texts[0], "x " * 300_000 + "RARE"]
    monkeypatch.setattr(decontamination, "BYTES_PER_AUTOMATON", 400)
    docs = with_conflicting_columns(make_documents(spark, texts), "spans", "n_hit")
    actual = collect_and_check_passthrough(
        find_contamination(docs, make_benchmark(spark, *items), OverlapLimits(4))
    )

    assert len(actual) == len(texts)
    for row in actual:
        words = reference_tokenize(row.text)
        matches = reference_matches(
            words, [reference_tokenize(item) for _, item in items], 4
        )
        covered = sorted(
            {pos for _, start, end in matches for pos in range(start, end)}
        )
        assert (row.n_words, row.n_hit) == (len(words), len(covered))
        assert row.item_ids == sorted(
            {str(items[i][0]) for i, _, _ in matches} - {"None"}
        )
        assert row.contaminated == (
            len(covered) > 0 and 20 * len(covered) >= len(words)
        )
        assert [
            w for s in row.spans for w in range(s["first_word"], s["end_word"])
        ] == covered
        for span in row.spans:
            span_text = row.text.encode()[
                span["first_byte"] : span["end_byte"]
            ].decode()
            assert (
                reference_tokenize(span_text)
                == words[span["first_word"] : span["end_word"]]
            )


def test_drops_documents_at_five_percent_overlap_and_strips_passages_below(spark):
    filler = random_words(random.Random(1), 600)
    expected_by_text = {
        f"{PASSAGE} {' '.join(filler[:247])}": [],
        f"{PASSAGE}, {' '.join(filler[:248])}": [f"\n, {' '.join(filler[:248])}"],
        f"ü {PASSAGE} {' '.join(filler)} {PASSAGE}": [f"ü \n {' '.join(filler)} \n"],
        "Short item!": [],
    }
    unchanged = [None, "", PASSAGE[:-4], f"short item {' '.join(filler)}"]
    docs = with_conflicting_columns(
        make_documents(spark, [*expected_by_text, *unchanged])
    )
    benchmark_df = make_benchmark(spark, (1, f"{PASSAGE} and more"), (2, "short item"))
    clean_df = decontaminate(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert [row.text for row in collect_and_check_passthrough(clean_df)] == sum(
        expected_by_text.values(), []
    ) + unchanged
    matches_df = find_contamination(
        make_documents(spark, [f"{PASSAGE} and less", "and more"]), benchmark_df
    )
    assert rows(matches_df.select("longest_match")) == [(14,), (0,)]


@pytest.mark.parametrize("automaton_bytes", [decontamination.BYTES_PER_AUTOMATON, 60])
def test_drops_document_when_stripping_creates_new_match(
    spark, monkeypatch, automaton_bytes
):
    monkeypatch.setattr(decontamination, "BYTES_PER_AUTOMATON", automaton_bytes)
    head, tail = "a b c d e f g", "h i j k l m"
    filler = " ".join(random_words(random.Random(2), 600))
    texts = [
        f"{filler} {head} {PASSAGE} {tail}",
        f"{filler} {tail} {PASSAGE} {head}",
        None,
    ]
    texts.append(f"{filler} {PASSAGE}".replace("é5", f"é5 {head} {tail}"))
    benchmark_df = make_benchmark(spark, (1, PASSAGE), (2, f"{head} {tail}"))
    actual = collect_and_check_passthrough(
        decontaminate(
            with_conflicting_columns(make_documents(spark, texts)), benchmark_df
        )
    )
    assert {row.doc_id: row.text for row in actual} == {
        1: f"{filler} {tail} \n {head}",
        2: None,
    }


def test_intermediate_passes_materialize_only_distinct_matches(spark, monkeypatch):
    materialized = []

    def materialize_spy(df):
        materialized.append(materialize(df))
        return materialized[-1]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    monkeypatch.setattr(decontamination, "BYTES_PER_AUTOMATON", 250)
    docs = make_documents(spark, [PASSAGE] * 100 + [f"clean {i}" for i in range(200)])
    result_df = find_contamination(
        docs, make_benchmark(spark, *((i, PASSAGE) for i in range(8)))
    )
    contaminated_df = result_df.filter("contaminated").select("n_hit", "item_ids")
    assert rows(contaminated_df) == [(13, list("01234567"))] * 100
    assert materialized and all(
        "text" not in df.columns and df.count() <= 1 for df in materialized
    )


def test_empty_inputs(spark):
    docs = make_documents(spark, [PASSAGE])
    benchmark_df = make_benchmark(spark, (1, PASSAGE))
    assert rows(find_contamination(docs.limit(0), benchmark_df)) == []
    result_df = find_contamination(docs, benchmark_df.limit(0)).select(
        "n_words", "n_hit", "contaminated"
    )
    assert rows(result_df) == [(13, 0, False)]
