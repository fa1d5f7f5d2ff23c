"""Rollups of the word index that speed up searches over large areas and long time ranges."""

from collections.abc import Collection
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, length, lit, when

from wordatlas.functions.clock import DAY, HOUR, MINUTE, utc_date
from wordatlas.operators.counts import net_counts, roll_up
from wordatlas.operators.index import ExpiredMinutesError
from wordatlas.operators.periods import (
    area_requests,
    with_segment_counts,
    split_into_periods,
)
from wordatlas.plans.workspace import materialize
from wordatlas.sources.index import COUNTS, RETIRED, WORD_INDEX
from wordatlas.sources.store import Store, Table, partition_of

MINUTE_LEVEL = "minute"
ROLL_UPS = "roll-up store"


class RollUpLevel(NamedTuple):
    name: str
    precision: int
    seconds: int

    @property
    def table(self) -> Table:
        return Table(self.name, RETIRED.schema, RETIRED.partition, RETIRED.order)


# Ordered from finest to coarsest: each level is aggregated from the previous one.
LEVELS = (
    RollUpLevel("p5_hour", 5, HOUR),
    RollUpLevel("p5_day", 5, DAY),
    RollUpLevel("p3_day", 3, DAY),
)


def roll_up_index(
    spark: SparkSession, index_path: str, path: str, days: list[str] | None = None
) -> None:
    """Roll up the index at ``index_path`` for the given ``yyyy-MM-dd`` days, or for all days.

    Retired days keep their counts, plus the counts of any late-arriving posts.
    """
    store = Store.open(spark, index_path, WORD_INDEX)
    if store.settings["precision"] < LEVELS[0].precision:
        raise ValueError(
            f"the cells of {index_path} are coarser than those of {LEVELS[0].name}"
        )
    selected_days = {day for day in _list_days(store) if days is None or day in days}
    write_roll_ups(_read_counts_with_retired(store, selected_days), path, selected_days)


def write_roll_ups(counts: DataFrame, path: str, days: Collection[str] = ()) -> None:
    """Aggregate minute counts to every level, overwriting the days they cover and ``days``."""
    store = Store.at(counts.sparkSession, path).expecting(kind=ROLL_UPS)
    source_df, time_col = counts, "minute"
    added, replaced = [], []
    for level in LEVELS:
        rollup_df = _with_day(
            roll_up(source_df, time_col, level.precision, level.seconds)
        )
        folders = store.stage({level.table: level.table.clustered(rollup_df)})
        added += folders
        replaced += store.folders_of(level.table, {*days, *map(partition_of, folders)})
        source_df = store.scan(level.table, folders)
        time_col = "period_start"
    store.commit(added, replaced, settings={"kind": ROLL_UPS})


def read_roll_up(spark: SparkSession, path: str, level: RollUpLevel) -> DataFrame:
    """Read one rollup level. Filtering on ``day`` prunes the files of other days."""
    return Store.open(spark, path, ROLL_UPS).scan(level.table)


def search_roll_ups(request_log: DataFrame, index_path: str, path: str) -> DataFrame:
    """Run area searches, serving each time segment from the coarsest applicable ``level``.

    Each range is split into full days, full hours and single minutes, and only the required levels
    and days are read. Rollups are only as fresh as their last run. Raises instead of reporting 0
    if a day has not been rolled up, or if its minute rows are required but have been retired.
    """
    spark = request_log.sparkSession
    index_store = Store.open(spark, index_path, WORD_INDEX)
    rollup_store = Store.open(spark, path, ROLL_UPS)
    level_col = lit(MINUTE_LEVEL)
    for level in LEVELS:
        matches_level = (col("minutes") * MINUTE == level.seconds) & (
            length("area") <= level.precision
        )
        level_col = when(matches_level, level.name).otherwise(level_col)
    requests = area_requests(request_log, index_store.settings["profile"])
    segments = materialize(split_into_periods(requests).withColumn("level", level_col))

    days_agg = collect_set(utc_date("period_start")).cast("array<string>")
    days_by_level = dict(
        segments.dropna(subset="term").groupBy("level").agg(days_agg).collect()
    )
    required_days = set(days_by_level.get(MINUTE_LEVEL, ()))
    if retired_days := required_days & index_store.partitions(RETIRED):
        raise ExpiredMinutesError(retired_days)
    counts = index_store.scan(COUNTS, index_store.folders_of(COUNTS, required_days))
    counts_by_level = {MINUTE_LEVEL: counts.withColumnRenamed("minute", "period_start")}
    for level in LEVELS:
        required_days = set(days_by_level.get(level.name, ()))
        missing_days = (
            required_days & _list_days(index_store)
        ) - rollup_store.partitions(level.table)
        if (
            missing_days
            and not net_counts(
                _read_counts_with_retired(index_store, missing_days), "day"
            ).isEmpty()
        ):
            raise ValueError(
                f"{path} lacks the roll-ups of {', '.join(sorted(missing_days))}"
            )
        counts_by_level[level.name] = rollup_store.scan(
            level.table, rollup_store.folders_of(level.table, required_days)
        )
    results = with_segment_counts(segments, counts_by_level)
    return results.select("request_id", "period_start", "minutes", "level", "n")


def expire_index(
    spark: SparkSession, index_path: str, path: str, cutoff: str
) -> list[str]:
    """Retire minute rows for days before ``cutoff`` (``yyyy-MM-dd``) and return the retired days.

    A day is retired only if it reconciles row for row with every level at ``path``, so days with
    missing or stale rollups are retained. All days are retired in one commit, and rollups are not
    modified. The index keeps each retired day's hourly totals as input for later rollup runs. Its
    minute-level folders become unreferenced and appear in :meth:`Store.unused_folders`.
    """
    cutoff = date.fromisoformat(cutoff).isoformat()
    index_store = Store.open(spark, index_path, WORD_INDEX)
    rollup_store = Store.open(spark, path, ROLL_UPS)
    days = {day for day in index_store.partitions(COUNTS) if day < cutoff}
    days = days.intersection(
        *(rollup_store.partitions(level.table) for level in LEVELS)
    )
    if not days:
        return []
    finest = LEVELS[0]
    hourly_counts = _with_day(
        roll_up(
            _read_counts_with_retired(index_store, days),
            "minute",
            finest.precision,
            finest.seconds,
        )
    )
    staged = index_store.stage({RETIRED: RETIRED.clustered(hourly_counts)})

    def find_mismatches(level: RollUpLevel) -> DataFrame:
        rollup_df = rollup_store.scan(
            level.table, rollup_store.folders_of(level.table, days)
        )
        combined = index_store.scan(RETIRED, staged).union(
            rollup_df.withColumn("n", -col("n"))
        )
        return _with_day(
            roll_up(combined, "period_start", level.precision, level.seconds)
        )

    stale_days = reduce(DataFrame.union, map(find_mismatches, LEVELS)).select(
        col("day").cast("string")
    )
    days -= {row.day for row in stale_days.distinct().collect()}
    if days:
        replaced = index_store.folders_of(COUNTS, days) + index_store.folders_of(
            RETIRED, days
        )
        index_store.commit(
            [folder for folder in staged if partition_of(folder) in days], replaced
        )
    return sorted(days)


def _list_days(store: Store) -> set[str]:
    return store.partitions(COUNTS) | store.partitions(RETIRED)


def _read_counts_with_retired(store: Store, days: Collection[str]) -> DataFrame:
    """Union the minute counts for ``days`` with the hourly totals of their retired rows."""
    active_df, retired_df = (
        store.scan(t, store.folders_of(t, days)) for t in (COUNTS, RETIRED)
    )
    return active_df.unionByName(retired_df.withColumnRenamed("period_start", "minute"))


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", utc_date("period_start"))
