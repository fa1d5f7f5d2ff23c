"""Test corpus builders and pure-Python reference implementations of several operators."""

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import rows
from wordatlas.llm.columns import local_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that the operators use for temporary columns, and names that need quoting.
CONFLICTING_COLUMNS = (
    *("id", "key", "leaf", "arc", "first", "original", "content", "a.b", "back`tick"),
    *(
        "_result",
        "_fit",
        "_plan",
        "_tokens",
        "_matches",
        "_copy",
        "_place",
        "_rank",
        "_move",
    ),
    *("_found", "_lane", "_rest", "row", "found", "count"),
)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents(
    spark, texts: Iterable[str | None], ids: Iterable[int | None] = ()
) -> DataFrame:
    """Create a documents DataFrame with the given ``ids``, or sequential ids starting at 0."""
    texts = list(texts)
    return local_table(
        spark, zip(ids or range(len(texts)), texts), "doc_id bigint, text string"
    )


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add passthrough columns with conflict-prone names, plus stale ``output_columns``."""
    return df.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMNS, *output_columns)}
    )


def collect_and_check_passthrough(df: DataFrame) -> list:
    """Collect rows, asserting the ``with_conflicting_columns`` passthrough columns are intact."""
    result_rows = rows(df)
    assert len(set(df.columns)) == len(df.columns)
    assert all(row[name] == name for row in result_rows for name in CONFLICTING_COLUMNS)
    return result_rows


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def random_words(
    rng: random.Random, count: int, letters: str = string.ascii_lowercase
) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 12))) for _ in range(count)]


def reference_component_labels(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    components: dict[int, set[int]] = {}
    for a, b in edges:
        component_a = components.setdefault(a, {a})
        component_b = components.setdefault(b, {b})
        if component_a is not component_b:
            component_a |= component_b
            components.update(dict.fromkeys(component_b, component_a))
    return {node: min(members) for node, members in components.items()}
