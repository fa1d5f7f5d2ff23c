"""Jobs that build and maintain the exact word index."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, regexp_replace

from wordatlas.functions.geohash import MAX_PRECISION
from wordatlas.functions.text import CLASSIC
from wordatlas.jobs.compaction import compact
from wordatlas.operators.counts import (
    COUNT_KEY,
    count_by,
    distinct_cells,
    grand_total,
    net_counts,
    sum_by,
    word_counts,
)
from wordatlas.operators.index import ExpiredMinutesError
from wordatlas.operators.messages import parse_posts
from wordatlas.operators.tokens import post_tokens
from wordatlas.plans.joins import SizedLookup
from wordatlas.plans.workspace import materialize
from wordatlas.sources.files import Location
from wordatlas.sources.index import (
    CELLS,
    COUNTS,
    MERGED_FILES,
    REJECTS,
    RETIRED,
    RETRACTED,
    WORD_INDEX,
    to_counts_table,
    index_settings,
)
from wordatlas.sources.store import Store, partition_of
from wordatlas.sources.tables import SCHEMAS, read_text_table


def build_index(
    posts: DataFrame, path: str, precision: int = MAX_PRECISION, profile: str = CLASSIC
) -> None:
    """Build an index from an archive of posts, overwriting any previous build."""
    settings = index_settings(WORD_INDEX, precision, profile)
    store = Store.at(posts.sparkSession, path).expecting(kind=WORD_INDEX)
    if store.applied:
        raise ValueError(
            f"{path} is fed by {sorted(store.applied)}; build into another folder"
        )
    counts = to_counts_table(
        word_counts(post_tokens(posts, precision, profile, gathered=True))
    )
    cells = distinct_cells(posts, precision).select("geohash")
    store.replace({COUNTS: COUNTS.clustered(counts), CELLS: cells}, **settings)


def backfill_index(spark: SparkSession, archive: str, path: str) -> bool:
    """Upsert the counts of the Parquet posts at ``archive`` into an index, exactly once.

    The index tracks ingested files and skips them, even when reached through another input folder.
    New files are counted using the index's precision and profile, and added to the stored counts
    like any other batch. Returns ``False`` without changing the index if there are no new files.
    """
    store = Store.open(spark, path, WORD_INDEX)
    location = Location(spark, archive)
    source = f"archive {location.uri()}"
    size = location.size()
    if source in store.applied:
        if store.applied[source] != size:
            raise ValueError(
                f"{archive} has changed since it was merged; backfill only new posts"
            )
        return False

    input_files = spark.read.schema(SCHEMAS["posts"]).parquet(archive)
    input_files = input_files.select("_metadata.file_path", "_metadata.file_size").toDF(
        "file", "bytes"
    )
    input_files = input_files.withColumn(
        "file", regexp_replace("file", "^file:/+", "file:/")
    ).distinct()
    merged_files = store.scan(MERGED_FILES).toDF("file", "before")
    files = materialize(input_files.join(merged_files, "file", "left"))
    if modified := files.filter("bytes != before").first():
        raise ValueError(
            f"{modified.file} has changed since it was merged; backfill only new posts"
        )
    files = files.filter(isnull("before")).drop("before")
    # Safe to collect: no larger than the file listing the archive scan already holds.
    if not (new_paths := [unquote(row.file) for row in files.collect()]):
        return False

    precision = store.settings["precision"]
    profile = store.settings["profile"]
    posts = read_text_table(spark, new_paths, "posts")
    counts = to_counts_table(
        word_counts(post_tokens(posts, precision, profile, gathered=True))
    )
    cells = distinct_cells(posts, precision).select("geohash")
    added = store.stage(
        {COUNTS: COUNTS.clustered(counts), CELLS: cells, MERGED_FILES: files}
    )
    store.commit(added, applied={source: size}, relying_on=MERGED_FILES)
    return True


def find_high_volume_authors(
    posts: DataFrame, share_denominator: int = 100
) -> DataFrame:
    """Return each ``user_id`` with over ``1 / share_denominator`` of all posts, such as a feed."""
    post_counts = materialize(count_by(posts, "user_id"))
    return (
        post_counts.filter(col("n") * share_denominator > grand_total(post_counts))
        .select("user_id")
        .dropna()
    )


def retract_authors(messages: DataFrame, path: str, authors: DataFrame) -> int:
    """Retract the tokens of ``authors`` (``user_id``) and return the newly retracted author count.

    ``messages`` must be the messages the index has ingested. Only these authors' posts are counted,
    and the negative counts are committed atomically with their IDs. As a result, no author is
    subtracted twice and future ingestion skips them. Seen cells are retained. Fails without
    committing if a count would become negative or falls on a retired day.
    """
    store = Store.open(messages.sparkSession, path, WORD_INDEX)
    author_ids = authors.select(col("user_id").cast("string")).dropna()
    new_authors = SizedLookup(author_ids.subtract(store.scan(RETRACTED)))
    if not new_authors.count:
        return 0
    posts = new_authors.join(parse_posts(messages), ["user_id"], "left_semi")
    tokens = post_tokens(posts, store.settings["precision"], store.settings["profile"])
    retractions = to_counts_table(word_counts(tokens).withColumn("n", -col("n")))
    added = store.stage(
        {COUNTS: COUNTS.clustered(retractions), RETRACTED: new_authors.df}
    )

    retraction_folders = list(filter(COUNTS.owns, added))
    days = set(map(partition_of, retraction_folders))
    if retired_days := days & store.partitions(RETIRED):
        raise ExpiredMinutesError(retired_days)
    keys = SizedLookup(store.scan(COUNTS, retraction_folders).select(*COUNT_KEY))
    combined = keys.prefilter(
        store.scan(COUNTS, store.folders_of(COUNTS, days) + retraction_folders),
        COUNT_KEY,
    )
    if not sum_by(combined, *COUNT_KEY).filter(col("n") < 0).isEmpty():
        raise ValueError(
            f"the messages hold posts of these authors that {path} has not counted"
        )
    store.commit(added, relying_on=RETRACTED)
    return new_authors.count


def compact_index(spark: SparkSession, path: str) -> list[str]:
    """Compact each day with multiple batches to one row per key, and return the compacted days.

    The rewrite is committed only if every day's token count is unchanged. Ingestion can run
    concurrently: its new batches are neither rewritten nor lost, and any day it compacts in the
    meantime is skipped.
    """
    store = Store.open(spark, path, WORD_INDEX)
    compacted = compact(
        store, [COUNTS, CELLS, REJECTS], checks={COUNTS: _count_tokens_by_day}
    )
    return sorted(
        {
            partition_of(f)
            for f in set(store.folders_of(COUNTS)) - set(compacted.folders)
        }
    )


def storage_report(spark: SparkSession, path: str) -> DataFrame:
    """Count stored rows, tokens, distinct words and distinct cells per ``day``."""
    return (
        Store.open(spark, path, WORD_INDEX)
        .scan(COUNTS)
        .groupBy("day")
        .agg(
            count("*").alias("stored_rows"),
            F.sum("n").alias("tokens"),
            count_distinct("word").alias("words"),
            count_distinct("geohash").alias("cells"),
        )
    )


def _count_tokens_by_day(counts: DataFrame) -> dict[str, int]:
    return dict(
        net_counts(counts, "day").select(col("day").cast("string"), "n").collect()
    )
