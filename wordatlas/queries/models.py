"""Queries that train a model on the archive. They have no SQL equivalent."""

from pyspark.sql import DataFrame, SparkSession

from wordatlas.models import forecast, locator, rhythms, sites, topics
from wordatlas.operators.tokens import post_words
from wordatlas.plans.workspace import materialize, new_folder
from wordatlas.queries import inputs
from wordatlas.sources.tables import read_table


def learn_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Learn fallback sites from post locations, write them as a sites table and return them."""
    learned_sites = materialize(sites.learn_sites(read_table(spark, folder, "posts")))
    sites.write_sites(learned_sites, new_folder(spark, "sites"))
    return learned_sites


def predict_status_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each status's area from its words, using a saved model trained on the archive."""
    path = new_folder(spark, "area-model")
    locator.train_area_model(inputs.archive(spark, folder)).save(path)
    model = locator.AreaModel.load(spark, path)
    return locator.predict_status_cells(model, read_table(spark, folder, "statuses"))


def forecast_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual and forecast hourly counts for each frequent word on the last day."""
    return forecast.forecast_word_counts(post_words(inputs.archive(spark, folder)))


def word_rhythm_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster frequent words by hourly usage profile, such as morning or night use."""
    return rhythms.cluster_words_by_hourly_profile(
        post_words(inputs.archive(spark, folder))
    )


def place_time_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a topic model on words per area and hour, showing where and when topics are prevalent."""
    return topics.fit_spatiotemporal_topics(inputs.archive(spark, folder))
