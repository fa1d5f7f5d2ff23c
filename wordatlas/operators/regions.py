"""Spatial analysis across adjacent cells: neighborhoods, regions and outbreaks.

Cells are adjacent if they share an edge or a corner. Adjacency wraps across the antimeridian, but
not over the poles.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    sqrt,
    struct,
    when,
)

from wordatlas.functions.clock import HOUR, period_number, period_start
from wordatlas.functions.geohash import (
    validate_precision,
    column_bits,
    key_to_geohash,
    grid_column,
    grid_row,
)
from wordatlas.operators.cells import from_cell_key, with_grid_key
from wordatlas.operators.counts import count_by, grand_total, sum_by, with_word_total
from wordatlas.operators.tokens import split_words
from wordatlas.operators.validation import filter_valid_posts
from wordatlas.plans.components import connected_components
from wordatlas.plans.joins import lookup_join
from wordatlas.plans.workspace import materialize

_CELL_COLUMNS = ("row", "column")


def word_hot_spots(
    posts: DataFrame, precision: int = 6, min_tokens: int = 5, min_z: float = 4.0
) -> DataFrame:
    """Find cells whose 3x3 neighborhood uses a word far more than its token volume predicts."""
    counts = materialize(
        count_by(
            split_words(_with_grid_position(posts, precision)), "word", *_CELL_COLUMNS
        )
    )
    traffic = _with_neighborhood_sum(
        sum_by(counts, *_CELL_COLUMNS), [], precision, "block_tokens"
    ).drop("n")
    neighborhoods = _with_neighborhood_sum(
        with_word_total(counts, min_tokens), ["word"], precision, "block_n"
    )
    expected = col("word_n") / grand_total(counts) * col("block_tokens")
    hot_spots = (
        lookup_join(
            neighborhoods.filter(col("block_n") >= min_tokens), traffic, _CELL_COLUMNS
        )
        .withColumn("z", (col("block_n") - expected) / sqrt(expected))
        .filter(col("z") >= min_z)
    )
    return from_cell_key(_with_key(hot_spots, precision), precision).select(
        "word", "geohash", "n", "block_n", "block_tokens", "z"
    )


def busy_regions(posts: DataFrame, precision: int = 6, min_posts: int = 3) -> DataFrame:
    """Label each busy cell with its ``region``, a connected component of adjacent busy cells."""
    busy_cells = count_by(_with_grid_position(posts, precision), *_CELL_COLUMNS).filter(
        col("n") >= min_posts
    )
    cells = materialize(
        _with_component(_with_key(busy_cells, precision), [], _CELL_COLUMNS, precision)
    )
    regions = cells.groupBy("component").agg(
        F.min("cell_key").alias("region"),
        count("*").alias("region_cells"),
        F.sum("n").alias("region_posts"),
    )
    regions = regions.withColumn("region", key_to_geohash("region", precision))
    return from_cell_key(lookup_join(cells, regions, ["component"]), precision).select(
        "geohash", col("n").alias("posts"), "region", "region_cells", "region_posts"
    )


def word_outbreaks(
    posts: DataFrame, precision: int = 5, min_tokens: int = 3
) -> DataFrame:
    """Detect word outbreaks across adjacent cells and hours, and return their origin and size.

    A spot is a (word, cell, hour) with at least ``min_tokens`` tokens. An outbreak is a connected
    component of two or more spots.
    """
    tokens = split_words(
        _with_grid_position(posts, precision).withColumn(
            "hour", period_number("ts", HOUR)
        )
    )
    spots = count_by(tokens, "word", "hour", *_CELL_COLUMNS).filter(
        col("n") >= min_tokens
    )
    labeled_spots = _with_component(
        _with_key(spots, precision), ["word"], ("hour", *_CELL_COLUMNS), precision
    )
    cells = labeled_spots.groupBy("word", "component", "cell_key").agg(
        F.min("hour").alias("first"),
        F.max("hour").alias("last"),
        count("*").alias("spots"),
        F.sum("n").alias("n"),
    )
    outbreaks = cells.groupBy("word", "component").agg(
        period_start(F.min("first"), HOUR).alias("first_hour"),
        F.min(struct("first", "cell_key"))["cell_key"].alias("origin"),
        period_start(F.max("last"), HOUR).alias("last_hour"),
        F.sum("spots").alias("spots"),
        count("*").alias("cells"),
        F.sum("n").alias("n"),
    )
    outbreaks = outbreaks.filter(col("spots") > 1).drop("component")
    return outbreaks.withColumn("origin", key_to_geohash("origin", precision))


def _with_grid_position(posts: DataFrame, precision: int) -> DataFrame:
    validate_precision(precision)
    return filter_valid_posts(posts).withColumns(
        {
            "row": grid_row(col("lat"), precision),
            "column": grid_column(col("lon"), precision),
        }
    )


def _with_key(cells: DataFrame, precision: int) -> DataFrame:
    return with_grid_key(cells, col("row"), col("column"), precision)


def _explode_adjacent_indices(index_column: str) -> Column:
    return explode(array(col(index_column) - 1, index_column, col(index_column) + 1))


def _with_neighborhood_sum(
    counts: DataFrame, group_keys: list[str], precision: int, output_column: str
) -> DataFrame:
    """Add the sum of ``n`` over each cell's 3x3 neighborhood, grouped by ``group_keys``.

    Each count is replicated to the grid rows above and below, then summed with a sliding window
    along the row. This shuffles three copies instead of nine, and a window partition never holds
    more than three grid rows.
    """
    width = 2 ** column_bits(precision)
    column = col("column")
    wrapped_column = when(column == 0, width).when(column == width - 1, -1)
    row_window = (
        Window.partitionBy(*group_keys, "at_row")
        .orderBy("at_column")
        .rangeBetween(-1, 1)
    )
    is_original = (col("at_row") == col("row")) & (col("at_column") == column)
    return (
        counts.withColumn("at_column", explode(array(column, wrapped_column)))
        .dropna(subset="at_column")
        .withColumn("at_row", _explode_adjacent_indices("row"))
        .withColumn(output_column, F.sum("n").over(row_window))
        .filter(is_original)
        .drop("at_row", "at_column")
    )


def _with_component(
    df: DataFrame, group_keys: list[str], axes: tuple[str, ...], precision: int
) -> DataFrame:
    """Add a ``component`` ID, connecting rows that share ``group_keys`` and are adjacent on ``axes``."""
    join_keys = [*group_keys, *axes]
    # Sort before assigning node IDs so that neighbors get nearby IDs.
    ordered = df.orderBy(*join_keys)
    nodes = materialize(ordered.withColumn("node", monotonically_increasing_id()))
    forward_offsets = [
        offset
        for offset in product((-1, 0, 1), repeat=len(axes))
        if offset > (0,) * len(axes)
    ]
    neighbor_coords = {
        name: col(name) + get("step", axis) for axis, name in enumerate(axes)
    }
    neighbor_coords["column"] = pmod(
        neighbor_coords["column"], lit(2 ** column_bits(precision))
    )
    edges = (
        nodes.withColumn(
            "step", explode(lit([list(offset) for offset in forward_offsets]))
        )
        .withColumns(neighbor_coords)
        .select(*join_keys, col("node").alias("a"))
        .join(nodes.select(*join_keys, col("node").alias("b")), join_keys)
    )
    labeled_nodes = nodes.join(connected_components(edges), "node", "left")
    return labeled_nodes.withColumn("component", coalesce("component", "node")).drop(
        "node"
    )
