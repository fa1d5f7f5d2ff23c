"""End-to-end tests using documents in two synthetic languages that exercise each pipeline stage."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import DOCUMENTS_SCHEMA, random_words, with_conflicting_columns
from tests.support import rows
from wordatlas.llm.columns import local_table

LETTERS = {"en": "aeiklmn", "fr": "ourstvz"}


def generate_text(seed: int, count: int = 60) -> str:
    return " ".join(
        random_words(random.Random(seed), count, LETTERS["fr" if seed % 2 else "en"])
    )


BENCHMARK_TEXT = generate_text(1000, 20)
CLEAN_DOCS = [
    (i, generate_text(i), "fr" if i % 2 else "en", f"src{i % 5}", 0) for i in range(60)
]
EDGE_CASE_DOCS = [(60, generate_text(60), None, None, None)] * 2 + [
    (None, generate_text(62), "en", "src0", 0)
]
LONG_DOCS = [(64, f"{generate_text(64, 50_000)} {BENCHMARK_TEXT}", "en", "src0", 0)]
NO_LANGUAGE_DOCS = [
    (70, None, "en", "src0", 0),
    (71, "", "en", "src0", 0),
    (72, "1 2", "en", "src0", 0),
]
DUPLICATE_DOCS = [
    (80, generate_text(0).upper(), "en", "src1", 0),
    (81, generate_text(1, 58), "fr", "src2", 0),
]
CONTAMINATED_DOCS = [(90, f"{generate_text(90)} {BENCHMARK_TEXT}", "en", "src0", 0)]


def write_tables(spark, tables_dir, docs) -> str:
    docs_df = with_conflicting_columns(
        local_table(spark, docs, DOCUMENTS_SCHEMA), "score", "kept", "epoch", "shard"
    )
    docs_df.write.parquet(f"{tables_dir}/documents.parquet")
    benchmark_df = local_table(
        spark, [(1, BENCHMARK_TEXT)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{tables_dir}/benchmark.parquet")
    return str(tables_dir)


def count_ids(docs) -> Counter:
    return Counter(doc[0] for doc in docs)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory) -> dict[str, list]:
    """Run the pipeline once and return the output rows keyed by stage name."""
    base_dir = tmp_path_factory.mktemp("corpus")
    tables_dir = write_tables(
        spark,
        base_dir,
        CLEAN_DOCS
        + EDGE_CASE_DOCS
        + LONG_DOCS
        + NO_LANGUAGE_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS,
    )
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(
            corpus_pipeline, "new_folder", lambda *_: f"{base_dir}/stages"
        )
        result = rows(corpus_pipeline.run(spark, tables_dir))
    stage_outputs = {
        n: rows(spark.read.parquet(f"{base_dir}/stages/{n}"))
        for n, _ in corpus_pipeline.STAGES
    }
    assert result == stage_outputs["sharding"]
    return stage_outputs


def test_each_filter_stage_drops_only_expected_documents(stored):
    assert count_ids(stored["language_id"]) == count_ids(
        CLEAN_DOCS + EDGE_CASE_DOCS + LONG_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    )
    valid_docs = [*CLEAN_DOCS, *set(EDGE_CASE_DOCS), *LONG_DOCS]
    assert count_ids(stored["near_dedup"]) == count_ids(valid_docs + CONTAMINATED_DOCS)
    assert count_ids(stored["decontamination"]) == count_ids(valid_docs)


def test_preserves_clean_texts_and_strips_benchmark_passage(stored):
    rows_by_id = {row.doc_id: row for row in stored["decontamination"]}
    assert all(rows_by_id[doc[0]] == (*doc[:4], len(doc[1])) for doc in CLEAN_DOCS)
    assert (rows_by_id[60].lang, rows_by_id[64].text) == (
        "en",
        f"{generate_text(64, 50_000)} \n",
    )


def test_mixing_samples_decontaminated_rows_and_sharding_preserves_them(stored):
    sample_counts = Counter(stored["mixing"])
    assert (
        set(sample_counts) <= set(stored["decontamination"])
        and max(sample_counts.values()) >= 2
    )
    assert Counter(row[:5] for row in stored["sharding"]) == sample_counts
    assert list(stored["sharding"][0].asDict()) == [
        *corpus_pipeline.COLUMNS,
        "shard",
        "slot",
    ]


def test_empty_input(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))) == []


@pytest.mark.parametrize(
    "name, kept",
    [("near_dedup", 3), ("decontamination", 3), ("mixing", 1), ("sharding", 3)],
)
def test_downstream_stages_handle_null_and_empty_texts(spark, tmp_path, name, kept):
    tables_dir = write_tables(spark, tmp_path, NO_LANGUAGE_DOCS)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    assert (
        len(rows(dict(corpus_pipeline.STAGES)[name](spark, docs, tables_dir))) == kept
    )
