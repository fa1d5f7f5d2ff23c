"""Read and write point files: headerless CSV with one ``lat,lon`` line per occurrence."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, split

from wordatlas.plans.layout import with_column_evaluated_once
from wordatlas.sources.files import Location

_NUMBER = r" *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+"
_POINT_LINE = rf"\A{_NUMBER},{_NUMBER}\z"
_EXPORT_ENTRY = re.compile(r"part-\d+-[0-9a-f-]+[-.]c\d+\.csv|_SUCCESS|_temporary")


def parse_point_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Parse lines into ``lat`` and ``lon``, dropping any that are not exactly two finite numbers."""
    fields = split(column, ",").try_cast("array<double>")
    parsed = with_column_evaluated_once(
        lines.filter(col(column).rlike(_POINT_LINE)), "_point", fields
    )
    points = parsed.select(get("_point", 0).alias("lat"), get("_point", 1).alias("lon"))
    return points.filter((F.abs("lat") < float("inf")) & (F.abs("lon") < float("inf")))


def read_points_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read points from a CSV file or folder.

    Files are read as text because, with column pruning, the rows that Spark's CSV reader drops as
    malformed depend on which columns are used downstream.
    """
    return parse_point_lines(spark.read.text(str(path)), "value")


def write_points_csv(points: DataFrame, path: str) -> None:
    """Write points at full precision, overwriting any previous export at ``path``.

    Raises ``FileExistsError`` if ``path`` contains anything else, so a mistyped path cannot cause
    data loss.
    """
    target = Location(points.sparkSession, path)
    unexpected = [name for name in target.names() if not _EXPORT_ENTRY.fullmatch(name)]
    if unexpected:
        raise FileExistsError(
            f"{path} holds {unexpected[0]}, which is not part of a point export"
        )
    points.select("lat", "lon").write.csv(target.path, mode="overwrite")
