"""Five-stage pipeline that builds a sharded training mix from raw documents.

    spark-submit corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents.parquet`` and ``benchmark.parquet``. Every stage takes a
SparkSession, the output of the previous stage, and that directory.

Each stage processes texts without truncation, preserves nulls in columns it does not set, drops all
input columns outside ``COLUMNS`` regardless of name, and returns empty output for empty input.
Deduplication keeps one copy of a duplicate row; the other stages treat all copies the same way.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from wordatlas.llm.decontamination import decontaminate
from wordatlas.llm.languages import filter_by_language_score, train_languages
from wordatlas.llm.minhash import drop_near_duplicates
from wordatlas.llm.mixing import mix_sources
from wordatlas.llm.queries import (
    MIXTURE_CONFIG,
    HASH_RING,
    is_held_out,
    read_corpus_table,
)
from wordatlas.llm.sharding import assign_shards, write_shards
from wordatlas.plans.workspace import new_folder
from wordatlas.session import build_session

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language and drop documents that cannot be classified.

    Drops null texts, texts without letters, and texts where every language scores below 0.5.
    The model is trained on the input's own labels, so fully unlabelled input yields no rows.
    """
    docs = docs.select(*COLUMNS)
    return filter_by_language_score(
        docs, train_languages(docs.filter(~is_held_out(col("doc_id"))))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster and one copy of each duplicate row.

    Texts without words are not clustered, and rows with a null id are always kept.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents, strip benchmark passages from the rest, and update ``n_chars``.

    A text is also dropped if stripping creates a new match. Null and empty texts are kept.
    """
    clean_df = decontaminate(
        docs.select(*COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return clean_df.withColumn("n_chars", length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the mix, one row per draw, oversampling small strata and dropping zero-token texts."""
    return mix_sources(docs.select(*COLUMNS), MIXTURE_CONFIG).select(*COLUMNS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and a ``slot`` to every row, including duplicates."""
    return assign_shards(docs.select(*COLUMNS), HASH_RING)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", remove_benchmarks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, writing each stage's output to the cluster's shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    staging_dir = new_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a sharded training mix."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.tables), args.output)


if __name__ == "__main__":
    main()
