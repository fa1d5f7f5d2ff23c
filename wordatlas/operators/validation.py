"""Row-level validation that reports why each invalid row failed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, length, lit, raise_error, when

from wordatlas.functions.geohash import ALPHABET, MAX_PRECISION
from wordatlas.functions.sphere import in_range, valid_latitude, valid_longitude

OK = "ok"
ON_INVALID_POLICIES = ("flag", "drop", "error")


def validate_points(points: DataFrame, on_invalid: str = "drop") -> DataFrame:
    """Validate ``lat`` and ``lon`` without wrapping, swapping or repairing them."""
    lat, lon = col("lat"), col("lon")
    if on_invalid == "drop":
        # Use plain comparisons so the predicates are pushed down to the scan.
        return points.filter(in_range(lat, lon))
    status = (
        when(lat.isNull() | lon.isNull(), "missing")
        .when(~valid_latitude(lat), "bad_latitude")
        .when(~valid_longitude(lon), "bad_longitude")
        .otherwise(OK)
    )
    return apply_validation_policy(points, status, on_invalid, "point")


def validate_cells(cells: DataFrame, on_invalid: str = "drop") -> DataFrame:
    """Validate ``geohash`` without trimming or lowercasing it."""
    geohash = col("geohash")
    status = (
        when(geohash.isNull() | (geohash == ""), "empty")
        .when(geohash.rlike(f"[^{ALPHABET}]"), "bad_character")
        .when(length(geohash) > MAX_PRECISION, "too_long")
        .otherwise(OK)
    )
    return apply_validation_policy(cells, status, on_invalid, "geohash")


def filter_valid_posts(posts: DataFrame) -> DataFrame:
    """Return the indexable posts: those with a timestamp and in-range coordinates."""
    return validate_points(posts.filter(col("ts").isNotNull()))


def apply_validation_policy(
    df: DataFrame, status: Column, on_invalid: str, subject: str
) -> DataFrame:
    """Apply the ``on_invalid`` policy to rows whose ``status`` is not ``ok``.

    ``flag`` keeps them and adds the ``status`` column, ``drop`` filters them out, and ``error``
    fails the job when an invalid row is evaluated.
    """
    if on_invalid not in ON_INVALID_POLICIES:
        raise ValueError(
            f"on_invalid must be one of {ON_INVALID_POLICIES}, not {on_invalid!r}"
        )
    if on_invalid == "flag":
        return df.withColumn("status", status)
    if on_invalid == "drop":
        return df.filter(status == OK)
    validation_error = raise_error(concat(lit(f"invalid {subject}: "), status))
    return df.filter(when(status == OK, True).otherwise(validation_error))
