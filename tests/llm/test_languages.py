"""Test language ID on held-out monolingual and mixed texts. The toy languages are synthetic."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from tests.llm.support import (
    collect_and_check_passthrough,
    make_documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import rows
from wordatlas.llm import languages, queries
from wordatlas.llm.columns import local_table
from wordatlas.llm.languages import (
    identify_languages,
    filter_by_language_score,
    train_languages,
)

LETTERS = {"aa": "aeiklmn", "bb": "aeourst", "cc": "aiupqvz", "dd": "абвгдеж"}
LABELLED_SCHEMA = "text string, lang string"


def generate_text(lang: str, count: int, seed: int = 99) -> str:
    return " ".join(random_words(random.Random(seed), count, LETTERS[lang])) + " "


@pytest.fixture(scope="module")
def model(spark):
    data = [
        (generate_text(lang, 300, seed), lang) for lang in LETTERS for seed in range(5)
    ]
    data += [(None, "ee"), ("", "ee"), ("123", "ee"), ("unlabelled", None), data[0]]
    return train_languages(
        with_conflicting_columns(local_table(spark, data, LABELLED_SCHEMA), "bin", "n")
    )


def test_estimates_language_shares_in_mixed_texts(spark, model):
    texts = [
        generate_text("aa", 700) + generate_text("bb", 300),
        generate_text("dd", 100)
        + generate_text("cc", 500)
        + "123 " * 5000
        + generate_text("aa", 300),
        generate_text("bb", 500) + generate_text("aa", 2),
        generate_text("aa", 2000) + generate_text("cc", 200_000),
    ]
    actual = rows(identify_languages(make_documents(spark, texts), model))
    expected = [
        {"aa": 0.7, "bb": 0.3},
        {"cc": 0.5, "aa": 0.3, "dd": 0.2},
        {"bb": 1},
        {"cc": 0.99, "aa": 0.01},
    ]
    for row, shares in zip(actual, expected):
        assert [entry["lang"] for entry in row.languages] == list(shares)
        assert [entry["share"] for entry in row.languages] == pytest.approx(
            [*shares.values()], abs=0.04
        )
        assert (row.lang_pred, row.score) == pytest.approx(
            tuple(row.languages[0].values())
        )


def test_texts_without_letters_tied_scores_and_duplicates(spark, model):
    texts = [
        None,
        "",
        " 12 … 🎉 ",
        "漢字",
        generate_text("bb", 9).upper(),
        generate_text("bb", 9),
        generate_text("bb", 9),
    ]
    docs = with_conflicting_columns(make_documents(spark, texts), "score", "lang")
    predictions = collect_and_check_passthrough(identify_languages(docs, model))
    actual = [(row.lang_pred, row.score, len(row.languages)) for row in predictions]
    assert actual[:3] == [("und", 0, 0)] * 3
    assert actual[3][0] in LETTERS and actual[3][1] < 0.5
    assert actual[4] == actual[5] == actual[6] == ("bb", pytest.approx(1), 1)
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns
    assert [
        (row.doc_id, row.lang) for row in collect_and_check_passthrough(filtered_df)
    ] == [
        (4, "bb"),
        (5, "bb"),
        (6, "bb"),
    ]
    tied_model = languages.LanguageModel(("x", "y"), model.weights[[0, 0]])
    assert rows(identify_languages(make_documents(spark, ["a"]), tied_model))[0][
        2:4
    ] == ("x", 0.5)


def test_empty_inputs_and_too_many_labels(spark, model, monkeypatch):
    assert model.languages == tuple(LETTERS)
    assert rows(identify_languages(make_documents(spark, []), model)) == []
    empty_model = train_languages(local_table(spark, [], LABELLED_SCHEMA))
    assert rows(identify_languages(make_documents(spark, ["a"]), empty_model)) == [
        (0, "a", "und", 0, [])
    ]
    monkeypatch.setattr(languages, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        train_languages(local_table(spark, [("a", "x"), ("b", "y")], LABELLED_SCHEMA))


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    source_path = f"{data_dir}/sf0.01/documents.parquet"
    masked_lang = when(queries.is_held_out(col("doc_id")), "leaked").otherwise(
        col("lang")
    )
    spark.read.parquet(source_path).withColumn("lang", masked_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    true_labels = {
        row["doc_id"]: row["lang"] for row in pq.read_table(source_path).to_pylist()
    }
    predictions = rows(queries.document_languages(spark, tmp_path))
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    for row in predictions:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.lang_pred != "leaked"
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.95
    )
