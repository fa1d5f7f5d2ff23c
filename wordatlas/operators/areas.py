"""Choosing and describing areas: cell sizes, named areas, nearest sites and map samples."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    getbit,
    isnull,
    lag,
    least,
    length,
    lit,
    sequence,
    struct,
    transform,
    xxhash64,
)

from wordatlas.functions.clock import utc_hour, utc_minute
from wordatlas.functions.geohash import CHAR_BITS, MAX_PRECISION, truncate_key, pad_key
from wordatlas.functions.sphere import AXES, EARTH_RADIUS_KM, to_cartesian, distance_km
from wordatlas.functions.text import word_count
from wordatlas.operators.cells import from_cell_key, with_cell_key, with_point_key
from wordatlas.operators.counts import weighted_mode, count_by, sum_by
from wordatlas.operators.tokens import post_tokens, split_words
from wordatlas.operators.validation import (
    filter_valid_posts,
    validate_cells,
    validate_points,
)
from wordatlas.plans.joins import SizedLookup, lookup_join
from wordatlas.plans.layout import (
    repartition_by_size,
    task_count,
    estimate_partition_count,
    with_column_evaluated_once,
)
from wordatlas.plans.ranking import top_per_group
from wordatlas.plans.workspace import materialize

_AREA = ("chars", "area_key")
# A slot is a minute in a cell of one character. No index row of any precision spans two slots.
_SLOT = ("ts", "region")
# A slot with more posts is too crowded to be left to a single task.
POSTS_PER_SLOT = 50_000
# The cells that differ only in so many characters are at most 2^20, which fit a task.
_BLOCK_CHARS = 4


def precision_profile(posts: DataFrame) -> DataFrame:
    """For each precision ``chars``: its cells, how uneven they are, and its index rows."""
    posts_in = col("n")
    cells = (
        _count_cell_posts_by_precision(posts)
        .groupBy("chars")
        .agg(
            count("*").alias("cells"),
            count_if(posts_in == 1).alias("single_post_cells"),
            F.max(posts_in).alias("largest_cell_posts"),
        )
    )
    from_then_on = explode(sequence("chars", lit(MAX_PRECISION)))
    new_rows = _count_new_index_rows(posts).withColumn("chars", from_then_on)
    precisions = posts.sparkSession.range(1, MAX_PRECISION + 1, numPartitions=1)
    return (
        precisions.select(col("id").cast("int").alias("chars"))
        .join(cells, "chars", "left")
        .join(sum_by(new_rows, "chars", name="index_rows"), "chars", "left")
        .fillna(0)
    )


def adaptive_cells(posts: DataFrame, capacity: int = 100) -> DataFrame:
    """The coarsest cells that hold at most ``capacity`` posts, or cannot be split any further.

    A cell never holds more than its parent, so a cell is final exactly if it is small enough and
    its parent is not. That needs one look at up to 32 siblings, and no repeated splitting.
    """
    chars = col("chars")
    siblings = Window.partitionBy(chars, truncate_key(col("area_key"), 1))
    final = (
        _count_cell_posts_by_precision(posts)
        .withColumn("parent_n", F.sum("n").over(siblings))
        .filter((chars == 1) | (col("parent_n") > capacity))
        .filter((chars == MAX_PRECISION) | (col("n") <= capacity))
        .withColumnRenamed("area_key", "cell_key")
    )
    return from_cell_key(final, chars).select("geohash", col("n").alias("posts"))


def lookup_cell_activity(posts: DataFrame, lookups: DataFrame) -> DataFrame:
    """The ``posts``, ``tokens`` and ``top_word`` inside each sound ``geohash`` of ``lookups``.

    Areas lie inside one another. Words are counted once, in the smallest area that holds their
    post, and only those counts are handed on to the areas around it.
    """
    asked = with_cell_key(validate_cells(lookups)).withColumnRenamed(
        "cell_key", "area_key"
    )
    located = with_point_key(filter_valid_posts(posts))
    cells = _with_enclosing_areas(count_by(located, "cell_key"))
    inside = materialize(lookup_join(cells, asked.select(*_AREA).distinct(), _AREA))
    asked_lengths = bit_or(call_function("shiftleft", lit(1), col("chars")))
    spare = MAX_PRECISION - F.max("chars")
    smallest = inside.groupBy("cell_key").agg(
        asked_lengths.alias("lengths"),
        pad_key(truncate_key(col("cell_key"), spare), spare).alias("corner"),
    )
    texts = lookup_join(located.select("cell_key", "text"), smallest, ["cell_key"])
    tokens = split_words(repartition_by_size(texts))
    counts = count_by(tokens, col("corner").alias("cell_key"), "lengths", "word")
    # A word has one count per area at most, and its sums over larger areas then need no shuffle.
    counts = repartition_by_size(counts, "word", growth=2)
    handed_on = _with_enclosing_areas(counts).filter(getbit("lengths", "chars") == 1)
    leaders = (
        sum_by(handed_on, *_AREA, "word")
        .groupBy(*_AREA)
        .agg(F.sum("n").alias("tokens"), weighted_mode("word").alias("top_word"))
    )
    answers = sum_by(inside, *_AREA, name="posts").join(
        leaders.hint("merge"), list(_AREA), "left"
    )
    found = lookup_join(asked, answers, _AREA, "left").fillna(0, ["posts", "tokens"])
    return found.select("lookup_id", "posts", "tokens", "top_word")


def nearest_site_activity(
    posts: DataFrame, sites: DataFrame, max_km: float = 10.0
) -> DataFrame:
    """Per ``site_id`` and ``hour``: the posts and tokens nearest to it, and their mean distance."""
    return (
        with_nearest_site(
            filter_valid_posts(posts).select("ts", "lat", "lon", "text"), sites, max_km
        )
        .groupBy("site_id", utc_hour("ts").alias("hour"))
        .agg(
            count("*").alias("posts"),
            F.sum(word_count("text")).alias("tokens"),
            avg("km").alias("mean_km"),
        )
    )


def with_nearest_site(points: DataFrame, sites: DataFrame, max_km: float) -> DataFrame:
    """Add the nearest ``site_id`` and its distance ``km``; drop points with none in ``max_km``.

    Space is cut into cubes just larger than ``max_km``, which have no seams at the poles or the
    date line. Each site is listed in the 27 cubes around it, so a point meets only nearby sites.
    """
    scaled = to_cartesian("lat", "lon", EARTH_RADIUS_KM / (1.001 * max_km))
    cube = {f"_{axis}": floor(scaled[axis]) for axis in AXES}
    listed = (
        validate_points(sites)
        .groupBy("lat", "lon")
        .agg(F.min("site_id").alias("site_id"))
    )
    for name, own in cube.items():
        listed = listed.withColumn(name, explode(sequence(own - 1, own + 1)))
    in_cube = collect_list(struct("site_id", "lat", "lon"))
    cubes = listed.groupBy(*cube).agg(in_cube.alias("_near"))

    def candidate(site: Column) -> Column:
        km = distance_km(col("lat"), col("lon"), site["lat"], site["lon"])
        return struct(km.alias("km"), site["site_id"].alias("site_id"))

    near = lookup_join(points.withColumns(cube), cubes, list(cube))
    nearest = with_column_evaluated_once(
        near, "_site", array_min(transform("_near", candidate))
    )
    return nearest.select(*points.columns, "_site.*").filter(col("km") <= max_km)


def sample_map_points(
    posts: DataFrame, per_cell: int = 50, precision: int = 5, seed: int = 0
) -> DataFrame:
    """Up to ``per_cell`` uniformly drawn posts of each cell, weighted to keep the cell's heat."""
    distinct = (
        filter_valid_posts(posts)
        .select("post_id", "lat", "lon")
        .dropDuplicates(["post_id"])
    )
    located = materialize(with_point_key(distinct, precision))
    lot = xxhash64(lit(seed), "post_id")
    drawn = top_per_group(located, ["cell_key"], [lot, "post_id"], per_cell)
    weighted = drawn.join(count_by(located, "cell_key"), "cell_key")
    weight = col("n") / least("n", lit(per_cell))
    return from_cell_key(weighted, precision).select(
        "post_id", "geohash", "lat", "lon", weight.alias("weight")
    )


def _with_enclosing_areas(finest: DataFrame) -> DataFrame:
    """One row for each precision ``chars``, with the ``area_key`` that holds ``cell_key``."""
    levels = finest.withColumn("chars", explode(sequence(lit(1), lit(MAX_PRECISION))))
    spare = MAX_PRECISION - col("chars")
    return levels.withColumn("area_key", truncate_key(col("cell_key"), spare))


def _count_cell_posts_by_precision(posts: DataFrame) -> DataFrame:
    """The posts ``n`` of each cell. The many fine cells are summed where their block lies."""
    finest = count_by(with_point_key(filter_valid_posts(posts)), "cell_key")
    block = truncate_key(col("cell_key"), _BLOCK_CHARS)
    blocks = repartition_by_size(finest, block, growth=2).withColumn("block", block)
    areas = _with_enclosing_areas(blocks)
    in_block = col("chars") >= MAX_PRECISION - _BLOCK_CHARS
    fine = sum_by(areas.filter(in_block), *_AREA, "block").drop("block")
    return fine.unionByName(sum_by(areas.filter(~in_block), *_AREA))


def _count_new_index_rows(posts: DataFrame) -> DataFrame:
    """How many index rows ``n`` first appear at each precision ``chars``.

    Among the sorted cells of a word and minute, each makes a new row from the first character in
    which it differs from the one before.
    """
    slotted = with_point_key(filter_valid_posts(posts), 1).select(
        utc_minute("ts").alias("ts"),
        col("cell_key").alias("region"),
        "lat",
        "lon",
        "text",
    )
    crowded = SizedLookup(count_by(slotted, *_SLOT).filter(col("n") > POSTS_PER_SLOT))
    if not crowded.count:
        return count_by(_new_rows_by_slot(slotted), "chars")
    marked = crowded.join(slotted, _SLOT, "left")
    quiet = isnull("n")
    rows = _new_rows_by_slot(marked.filter(quiet)).union(
        _new_rows_by_block(marked.filter(~quiet))
    )
    return count_by(rows, "chars")


def _new_rows_by_slot(posts: DataFrame) -> DataFrame:
    """The ``chars`` of each new row. A slot's posts meet first, so no token is shuffled."""
    tasks = max(
        estimate_partition_count(posts, growth=2), task_count(posts.sparkSession)
    )
    compared = _with_key_diff(
        post_tokens(posts.repartition(tasks, *_SLOT)), "word", *_SLOT
    )
    repeated = col("change").eqNullSafe(0)
    return compared.filter(~repeated).select(
        coalesce(_first_changed_char(), lit(1)).alias("chars")
    )


def _new_rows_by_block(posts: DataFrame) -> DataFrame:
    """The ``chars`` of each new row, for slots of any size.

    Sorting goes four characters at a time and hands only the first cell of each group on, so no
    group exceeds 2^20 rows and tokens are not copied 12 times.
    """
    rows = post_tokens(posts).select("word", "minute", "cell_key").distinct()
    tallies = []
    for sorted_chars in range(_BLOCK_CHARS, MAX_PRECISION + 1, _BLOCK_CHARS):
        compared = _with_key_diff(
            rows, "word", "minute", truncate_key(col("cell_key"), sorted_chars)
        )
        tallies.append(compared.dropna(subset="change").select(_first_changed_char()))
        rows = compared.filter(isnull("change")).drop("change")
    return reduce(DataFrame.union, tallies, rows.select(lit(1).alias("chars")))


def _with_key_diff(rows: DataFrame, *group: Column | str) -> DataFrame:
    """Add ``change``: the bits in which ``cell_key`` differs from the one before it, if any."""
    key = col("cell_key")
    before = lag(key).over(Window.partitionBy(*group).orderBy(key))
    return rows.withColumn("change", key.bitwiseXOR(before))


def _first_changed_char() -> Column:
    """The number of the first character that ``change`` touches."""
    return MAX_PRECISION - floor((length(F.bin("change")) - 1) / CHAR_BITS).cast("int")
