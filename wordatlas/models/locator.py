"""Predicting the geographic area of a text from its words, with a sparse naive Bayes model.

The model is an evidence table with a row for each word that is significantly more frequent in a
cell than elsewhere. Words with no geographic signal have no rows, so the most common words add no
cost at prediction time. Scores are fixed-point integers, so their sums are order-independent.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log,
    sqrt,
    xxhash64,
)

from wordatlas.functions.text import words
from wordatlas.operators.cells import from_cell_key, with_geohash, with_point_key
from wordatlas.operators.counts import (
    weighted_mode,
    grand_total,
    sum_by,
    with_word_total,
)
from wordatlas.operators.statuses import extract_status_position
from wordatlas.operators.validation import filter_valid_posts
from wordatlas.plans.joins import SizedLookup, lookup_join
from wordatlas.plans.layout import repartition_by_size
from wordatlas.plans.workspace import materialize
from wordatlas.sources.store import Store, Table

AREA_MODEL = "area model"
EVIDENCE_TABLE = Table(
    "evidence", "word string, cell_key bigint, weight bigint, prior bigint"
)

# Minimum post count, lift over the expected count, and z-score for a word to be evidence for a
# cell. The z-score threshold does not apply to words that occur in only one cell.
MIN_POSTS = 2
MIN_LIFT = 1.5
MIN_Z = 3.0
# Pseudocount added to every word, distributed across cells in proportion to overall word usage.
SMOOTHING = 5.0

_SCORE_UNIT = 1e-6
# Scoring fans each text out to every cell associated with its words, so use smaller partitions.
_SCORING_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class AreaModel:
    """``evidence`` holds log odds, and log priors relative to the most common cell ``default_key``."""

    evidence: DataFrame
    default_key: int | None
    precision: int

    def save(self, path: str) -> None:
        store = Store.at(self.evidence.sparkSession, path).expecting(kind=AREA_MODEL)
        settings = {"default_key": self.default_key, "precision": self.precision}
        store.replace({EVIDENCE_TABLE: self.evidence}, kind=AREA_MODEL, **settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AreaModel":
        store = Store.open(spark, path, AREA_MODEL)
        return cls(
            store.scan(EVIDENCE_TABLE),
            store.settings["default_key"],
            store.settings["precision"],
        )


def train_area_model(posts: DataFrame, precision: int = 3) -> AreaModel:
    """Train on all valid posts to learn which words are predictive of which cells.

    Texts are deduplicated within each cell. Otherwise, reposts and automated feeds would bias
    common words towards their own cells.
    """
    texts = materialize(
        repartition_by_size(with_point_key(filter_valid_posts(posts), precision))
        .groupBy("cell_key", xxhash64("text"), _distinct_words().alias("words"))
        .agg(count("*").alias("posts"))
        .select("cell_key", "words", "posts")
    )
    count_exprs = count("*").alias("n"), F.sum("posts").alias("posts")
    cell_counts = SizedLookup(
        texts.groupBy("cell_key").agg(*count_exprs).toDF("cell_key", "texts", "rows")
    )
    top_cell = cell_counts.df.orderBy(desc("texts"), desc("rows"), "cell_key").first()
    default_key, max_texts, _ = top_cell or (None, 1, 1)
    occurrences = texts.select("cell_key", "posts", explode("words").alias("word"))
    word_cell_counts = materialize(
        occurrences.groupBy("word", "cell_key").agg(*count_exprs)
    )

    n, word_n = col("n"), col("word_n")
    share = col("traffic") / grand_total(word_cell_counts)
    expected = word_n * share
    is_significant = (n >= MIN_POSTS) & (
        n - expected >= MIN_Z * sqrt(expected * (1 - share))
    )
    candidates = with_word_total(word_cell_counts, 1).filter(col("posts") >= MIN_POSTS)
    traffic = sum_by(word_cell_counts, "cell_key", name="traffic")
    predictive_pairs = lookup_join(candidates, traffic, ["cell_key"]).filter(
        (n >= MIN_LIFT * expected) & (is_significant | (n == word_n))
    )
    # Weights are relative to a background rate, pooled over the cells not selected for the word.
    word_window = Window.partitionBy("word")
    background_rate = (word_n - F.sum(n).over(word_window)) / (
        1 - F.sum(share).over(word_window)
    )
    evidence = cell_counts.join(predictive_pairs, ["cell_key"]).select(
        "word",
        "cell_key",
        _log_score((n / share + SMOOTHING) / (background_rate + SMOOTHING)).alias(
            "weight"
        ),
        _log_score(col("texts") / max_texts).alias("prior"),
    )
    return AreaModel(evidence, default_key, precision)


def predict_cells(model: AreaModel, texts: DataFrame, id_col: str) -> DataFrame:
    """Add the ``predicted_cell`` for each row's ``text``. ``id_col`` must be a unique key."""
    if model.default_key is None and not texts.isEmpty():
        raise ValueError(
            "the model knows no area, since it was trained without a usable post"
        )
    texts = repartition_by_size(texts, id_col, growth=_SCORING_GROWTH_FACTOR)
    occurrences = texts.select(id_col, explode(_distinct_words()).alias("word"))
    matches = lookup_join(occurrences, model.evidence, ["word"])
    scores = matches.groupBy(id_col, "cell_key").agg(
        (F.sum("weight") + F.max("prior")).alias("score")
    )
    # Without evidence, the default cell scores 0 and no other cell scores higher.
    best_cell = weighted_mode("cell_key", "score").alias("cell_key")
    best_matches = scores.filter(col("score") > 0).groupBy(id_col).agg(best_cell)
    predicted_key = coalesce("cell_key", lit(model.default_key))
    predictions = texts.join(best_matches.hint("merge"), id_col, "left").withColumn(
        "cell_key", predicted_key
    )
    return from_cell_key(predictions, model.precision, "predicted_cell").drop(
        "cell_key"
    )


def predict_status_cells(model: AreaModel, statuses: DataFrame) -> DataFrame:
    """Return the ``predicted_cell`` and, if known, the ``true_cell`` of each distinct status."""
    geohashed = with_geohash(
        statuses.withColumns(extract_status_position()), model.precision
    )
    deduplicated = geohashed.select(
        "status_id", "text", col("geohash").alias("true_cell")
    ).distinct()
    predictions = predict_cells(model, deduplicated, "status_id")
    return predictions.select("status_id", "predicted_cell", "true_cell")


def _distinct_words() -> Column:
    return array_distinct(words("text"))


def _log_score(ratio: Column) -> Column:
    return floor(log(ratio) / _SCORE_UNIT)
