"""Exact Jaccard checks on shingle sets that never list all pairs of a group."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from wordatlas.llm.groups import (
    component_labels,
    with_group_aggregates,
    join_on_original,
)
from wordatlas.plans.components import merge_roots
from wordatlas.plans.layout import (
    register_module_by_value,
    repartition_for_parallelism,
    task_count,
)
from wordatlas.plans.workspace import materialize

register_module_by_value(__name__)

SETS_PER_BLOCK = 256
SHINGLES_PER_BLOCK = 2**19
_COLUMNS_PER_STEP = 4096
_LANES_PER_TASK = 4


def with_salt_buckets(pairs: DataFrame) -> DataFrame:
    """Add the ``lane`` where an ``id`` meets its ``original``, and the ``lanes`` that ask for it.

    ``pairs`` has one row per id, originals included; an id that is its own original has no lane.
    Knowing both before the sets are built, a set can go straight to where it is compared. The
    number of lanes grows with the cluster, so a very large family keeps all tasks busy.
    """
    lane = pmod(F.hash("id"), lit(_LANES_PER_TASK * task_count(pairs.sparkSession)))
    laned = pairs.withColumn("lane", when(col("id") != col("original"), lane))
    asked = laned.groupBy("original").agg(collect_set("lane")).toDF("id", "lanes")
    return laned.join(asked, "id", "left")


def verify_candidate_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``id``, ``original`` from ``with_lanes`` whose ``shingles`` are similar enough."""
    theirs = sets.select("id", "shingles", explode("lanes")).toDF(
        "original", "theirs", "lane"
    )
    both = sets.join(theirs.hint("merge"), ["original", "lane"])
    common = size(array_intersect("shingles", "theirs")).cast("bigint")
    sizes = size("shingles").cast("bigint") + size("theirs")
    return both.filter(_meets_jaccard_threshold(common, sizes, percent)).select(
        "id", "original"
    )


def find_cross_component_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join every two known components that hold a similar pair of sets.

    ``sets`` has ``id``, ``digest``, ``shingles`` and the ``component`` found so far. Prefix
    filtering first divides the sets into clusters that no link can leave; texts that merely share
    boilerplate fall out there. A cluster is compared in tiles of bounded size, which return a
    spanning forest only. Its largest component is never compared with itself.
    """
    sets = materialize(sets.select("id", "digest", "shingles", "component"))
    members = materialize(
        sets.join(_label_candidate_clusters(sets, percent), "id").drop("digest")
    )
    tile = ["cluster", "row_block", "column_block"]
    tiles = repartition_for_parallelism(_replicate_to_tiles(members), *tile).groupBy(
        *tile
    )
    return tiles.applyInArrow(
        lambda table: _compare_tile(percent, table), "a bigint, b bigint"
    )


def _meets_jaccard_threshold(common, summed_sizes, percent: int):
    """Whether ``common / union`` reaches the percentage, in integers. For columns and arrays."""
    return (100 + percent) * common >= percent * summed_sizes


def _label_candidate_clusters(sets: DataFrame, percent: int) -> DataFrame:
    """Label with a ``cluster`` the sets that could still be linked to another component.

    Only shingles that occur in several components can be common to such a pair. Take these from the
    most frequent to the rarest: the rarest common one of a similar pair must come late in both
    sets, as everything they share lies at or before it.
    """
    divided = (F.min("component") != F.max("component")).alias("divided")
    uses = sets.select(
        "id",
        xxhash64("digest").alias("variant"),
        "component",
        size("shingles").cast("bigint").alias("size"),
        "shingles",
    )
    uses = uses.withColumn("shingle", explode("shingles")).drop("shingles")
    totals = [count("*").alias("frequency"), divided]
    contested = with_group_aggregates(uses, ["shingle"], totals, col("divided"))

    order = Window.partitionBy("id", "variant").orderBy(desc("frequency"), "shingle")
    late = contested.withColumn("reach", row_number().over(order).cast("bigint"))
    late = late.filter(100 * col("reach") >= percent * col("size"))
    late = materialize(late.select("id", "component", "size", "shingle", "reach"))

    hub = F.max(struct("reach", "id"))["id"].alias("hub")
    totals = [F.min("size").alias("smallest"), hub, divided]
    met = with_group_aggregates(late, ["shingle"], totals, col("divided"))
    met = met.filter(
        _meets_jaccard_threshold(col("reach"), col("size") + col("smallest"), percent)
    )
    return component_labels(met.select("id", "hub").distinct(), "id", "cluster")


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Copy each set into the tiles ``row_block``, ``column_block`` that its own ``block`` is in.

    The sets outside a cluster's largest component fill its first blocks, and only those are rows.
    """
    share = least(size("shingles") / SHINGLES_PER_BLOCK, lit(1.0))
    load = ceil(share * SETS_PER_BLOCK).alias("load")
    slim = members.select("id", "cluster", "component", load)
    parts = slim.groupBy("cluster", "component").agg(F.sum("load").alias("load"))
    totals = [
        F.sum("load").alias("total"),
        F.max(struct("load", "component")).alias("main"),
    ]
    parts = with_group_aggregates(
        parts, ["cluster"], totals, expr("total > main.load"), "component"
    )
    layout = parts.select(
        struct("cluster", "component").alias("original"),
        (col("component") == col("main.component")).alias("is_main"),
        ceil((col("total") - col("main.load")) / SETS_PER_BLOCK).alias("others"),
        ceil(col("main.load") / SETS_PER_BLOCK).alias("mains"),
    )
    placed = join_on_original(
        slim.withColumn("original", struct("cluster", "component")), layout
    )
    others = col("others")
    mains = col("mains")
    block = col("block")
    draw = xxhash64("id")
    placed = placed.filter(others.isNotNull()).select(
        "id",
        when(col("is_main"), others + pmod(draw, mains))
        .otherwise(pmod(draw, others))
        .alias("block"),
        when(col("is_main"), others).otherwise(others + mains).alias("partners"),
    )
    partner = explode(sequence(lit(0), col("partners") - 1))
    return (
        members.join(placed.distinct(), "id")
        .withColumn("partner", partner)
        .withColumn("row_block", least(block, "partner"))
        .withColumn("column_block", greatest(block, "partner"))
        .drop("partner", "partners", "block")
    )


def _compare_tile(percent: int, tile: pa.Table) -> pa.Table:
    """Count the common shingles of a tile's sets by matrix products, and link their components."""
    lists = tile["shingles"].combine_chunks()
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    shingles = lists.flatten().to_numpy()
    order = np.argsort(shingles)
    owner = np.repeat(np.arange(len(sizes)), sizes)[order]
    shingles = shingles[order]
    repeats = np.concatenate([[False], shingles[1:] == shingles[:-1], [False]])
    shared = repeats[:-1] | repeats[1:]
    owner = owner[shared]
    column = np.cumsum(~repeats[:-1][shared]) - 1

    common = np.zeros((len(sizes), len(sizes)), np.int64)
    cuts = np.flatnonzero(np.diff(column // _COLUMNS_PER_STEP)) + 1
    for rows, columns in zip(
        np.split(owner, cuts), np.split(column % _COLUMNS_PER_STEP, cuts)
    ):
        holds = np.zeros((len(sizes), columns.max(initial=0) + 1), np.float32)
        holds[rows, columns] = 1
        common += (holds @ holds.T).astype(np.int64)

    components, number = np.unique(tile["component"].to_numpy(), return_inverse=True)
    a, b = np.nonzero(_meets_jaccard_threshold(common, sizes[:, None] + sizes, percent))
    roots = components[merge_roots(np.arange(len(components)), number[a], number[b])]
    moved = roots != components
    return pa.table({"a": components[moved], "b": roots[moved]})
