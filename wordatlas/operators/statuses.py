"""Filter polled statuses and impute locations for those without coordinates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from wordatlas.functions.sphere import in_range
from wordatlas.operators.messages import serialize_posts
from wordatlas.operators.validation import validate_points
from wordatlas.plans.joins import SizedLookup
from wordatlas.plans.ranking import with_running_sum

# Query parameters the producer uses to poll its source.
SEARCH_TERM = "#"
LANGUAGE = "en-us"

_ROW_NUMBER_BUCKETS = 1024


def status_messages(
    statuses: DataFrame,
    sites: DataFrame,
    search_term: str = SEARCH_TERM,
    lang: str | None = LANGUAGE,
    seed: int = 0,
) -> DataFrame:
    """Build producer messages from matching unlocated statuses, assigning each a sampled site."""
    posts = filter_unlocated(select_statuses(statuses, search_term, lang)).select(
        "status_id",
        col("author.id_str").alias("user_id"),
        col("created_at").alias("ts"),
        "text",
    )
    complete_posts = posts.dropna(subset=["user_id", "ts"])
    return serialize_posts(assign_locations(complete_posts, sites, "status_id", seed))


def select_statuses(
    statuses: DataFrame, search_term: str = SEARCH_TERM, lang: str | None = None
) -> DataFrame:
    """Return statuses whose text contains ``search_term``, optionally filtered by ``lang``."""
    matching = statuses.filter(col("text").contains(search_term))
    return matching if lang is None else matching.filter(col("lang") == lang)


def filter_unlocated(statuses: DataFrame) -> DataFrame:
    """Return statuses whose ``coordinates`` field is null."""
    return statuses.filter(isnull("coordinates"))


def extract_status_position() -> dict[str, Column]:
    """Extract ``lat`` and ``lon`` from a status's GeoJSON point. Both are null if it is invalid."""
    coordinates = col("coordinates.coordinates")
    lon = get(coordinates, 0)
    lat = get(coordinates, 1)
    is_valid = (array_size(coordinates) == 2) & in_range(lat, lon)
    return {"lat": when(is_valid, lat), "lon": when(is_valid, lon)}


def assign_locations(
    df: DataFrame, sites: DataFrame, key: str, seed: int = 0
) -> DataFrame:
    """Add the ``site_id``, ``lat`` and ``lon`` of a uniformly sampled row of ``sites``.

    Sampling hashes ``key`` and ``seed``, so it is deterministic across retries, reruns and
    duplicate rows. A point that is listed twice is twice as likely. ``df`` may be a stream.
    """
    valid_sites = validate_points(sites).select("site_id", "lat", "lon")
    bucket = pmod(xxhash64("site_id"), lit(_ROW_NUMBER_BUCKETS))
    site_lookup = SizedLookup(
        with_running_sum(valid_sites, [], bucket, "site_id", lit(1), "_draw")
    )
    if not site_lookup.count:
        raise ValueError("there is no site with a position in range to draw from")
    site_index = pmod(xxhash64(lit(seed), key), lit(site_lookup.count)) + 1
    return (
        df.withColumn("_draw", site_index)
        .join(site_lookup.hinted(), "_draw")
        .drop("_draw")
    )


def locate_statuses(statuses: DataFrame, sites: DataFrame, seed: int = 0) -> DataFrame:
    """Return one position per status: its own if valid, else a sampled site flagged ``imputed``."""
    position = extract_status_position()
    deduplicated = statuses.select(
        "status_id", position["lat"].alias("own_lat"), position["lon"].alias("own_lon")
    ).dropDuplicates(["status_id"])
    is_imputed = isnull("own_lat")
    return assign_locations(deduplicated, sites, "status_id", seed).select(
        "status_id",
        is_imputed.alias("imputed"),
        when(is_imputed, col("site_id")).alias("site_id"),
        coalesce("own_lat", "lat").alias("lat"),
        coalesce("own_lon", "lon").alias("lon"),
    )
