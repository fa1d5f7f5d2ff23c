"""Topics of places and hours, by latent Dirichlet allocation."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    broadcast,
    col,
    collect_list,
    from_json,
    lit,
    log,
    pmod,
    posexplode,
    sort_array,
    struct,
    to_json,
    zip_with,
)
from pyspark.sql.types import StructType

from wordatlas.functions.clock import utc_hour
from wordatlas.operators.cells import from_cell_key
from wordatlas.operators.counts import count_by, sum_by
from wordatlas.operators.tokens import post_tokens
from wordatlas.plans.joins import lookup_join
from wordatlas.plans.layout import repartition_for_parallelism
from wordatlas.plans.ranking import top_per_group
from wordatlas.plans.workspace import materialize

TOPIC_SCHEMA = (
    "geohash string, hour timestamp, topic int, topic_words string, tokens bigint, "
    "share double, strongest boolean"
)

_DOCUMENT_KEY = ("cell_key", "hour")


def fit_spatiotemporal_topics(
    posts: DataFrame,
    topics: int = 8,
    precision: int = 4,
    features: int = 2**15,
    label_words: int = 8,
    iterations: int = 12,
    seed: int = 0,
) -> DataFrame:
    """The ``share`` of every topic in every cell and hour, with the words that name the topic.

    A document is all the tokens of one cell and hour. Words are hashed into a fixed number of
    ``features``, which bounds both a document and the model without leaving any word out.
    """
    tokens = post_tokens(posts, precision)
    counts = materialize(
        count_by(tokens, "cell_key", utc_hour("minute").alias("hour"), "word")
    )
    if counts.isEmpty():
        return posts.sparkSession.createDataFrame([], TOPIC_SCHEMA)
    counts = counts.withColumn("term", pmod(F.hash("word"), lit(features)))
    bag = sort_array(collect_list(struct("term", "n")))
    documents = materialize(
        repartition_for_parallelism(
            sum_by(counts, *_DOCUMENT_KEY, "term"), *_DOCUMENT_KEY
        )
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.sum("n").alias("tokens"), _sparse_vector(bag, features).alias("features")
        )
        .sortWithinPartitions(*_DOCUMENT_KEY)
    )
    model = LDA(
        k=topics, maxIter=iterations, seed=seed, subsamplingRate=1.0, learningOffset=1.0
    ).fit(documents)

    mix = vector_to_array("topicDistribution").alias("mix")
    mixes = materialize(
        model.transform(documents).select(*_DOCUMENT_KEY, "tokens", mix)
    )
    labels = _label_topics(
        _compute_topic_word_masses(counts, mixes, model.topicsMatrix().toArray()),
        label_words,
    )
    shares = (
        mixes.select("*", posexplode("mix").alias("topic", "share"))
        .withColumn(
            "strongest", array_position("mix", array_max("mix")) == col("topic") + 1
        )
        .join(broadcast(labels), "topic")
    )
    return from_cell_key(shares, precision).select(
        StructType.fromDDL(TOPIC_SCHEMA).names
    )


def _compute_topic_word_masses(
    counts: DataFrame, mixes: DataFrame, term_weights: np.ndarray
) -> DataFrame:
    """How many of each real word's ``word_n`` tokens a ``topic`` explains, as its ``mass``."""
    likelihoods = term_weights / term_weights.sum(axis=0)
    terms = pa.table(
        {"term": np.arange(len(likelihoods)), "likelihood": list(likelihoods)}
    )
    joint = zip_with("mix", "likelihood", lambda share, likelihood: share * likelihood)
    scale = col("n") / aggregate("joint", lit(0.0), lambda total, part: total + part)
    topics = range(likelihoods.shape[1])
    masses = (F.sum(col("joint")[topic] * col("scale")) for topic in topics)
    words = (
        lookup_join(counts, mixes.drop("tokens"), _DOCUMENT_KEY)
        .join(broadcast(counts.sparkSession.createDataFrame(terms)), "term")
        .withColumn("joint", joint)
        .withColumn("scale", scale)
        .groupBy("word")
        .agg(F.sum("n").alias("word_n"), array(*masses).alias("masses"))
    )
    by_topic = posexplode("masses").alias("topic", "mass")
    return materialize(words).select("word", "word_n", by_topic)


def _label_topics(masses: DataFrame, size: int) -> DataFrame:
    """Name each topic by the words that are both likely in it and likelier than elsewhere."""
    shares = masses.groupBy("topic").agg(
        (F.sum("mass") / F.sum("word_n")).alias("share")
    )
    relevance = col("mass") * log(col("mass") / col("word_n") / col("share"))
    words = masses.join(broadcast(shares), "topic")
    ranked = sort_array(collect_list(struct("rank", "word")))["word"]
    return materialize(
        top_per_group(words, ["topic"], [relevance.desc(), "word"], size)
        .groupBy("topic")
        .agg(array_join(ranked, " ").alias("topic_words"))
    )


def _sparse_vector(bag: Column, size: int) -> Column:
    """SQL cannot construct a sparse vector, but it can read one from JSON, inside the JVM."""
    fields = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        bag["term"].alias("indices"),
        bag["n"].alias("values"),
    )
    text = to_json(struct(fields.alias("vector")))
    return from_json(text, StructType().add("vector", VectorUDT()))["vector"]
