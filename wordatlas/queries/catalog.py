"""Look up the predefined queries and their reference SQL by name."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wordatlas.queries import (
    cells,
    heat,
    indexes,
    intake,
    models,
    places,
    searches,
    sketches,
    streams,
    words,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    intake,
    indexes,
    searches,
    sketches,
    cells,
    heat,
    words,
    places,
    streams,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or ``None`` if it has none."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)
