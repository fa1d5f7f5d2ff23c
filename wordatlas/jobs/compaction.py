"""Compaction of small streaming writes into one row per key."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from wordatlas.sources.store import (
    ConcurrentModificationError,
    Store,
    Table,
    partition_of,
)

FOLDERS_PER_TIER = 8
SMALLEST_TIER_BYTES = 2**20

TableChecks = Mapping[Table, Callable[[DataFrame], object]]


def compact(
    store: Store, tables: Sequence[Table], checks: TableChecks | None = None
) -> Store:
    """Compact the fragmented partitions of ``tables`` and commit them atomically.

    Each check computes a small summary of a table, which must match before and after the rewrite.
    Readers see the old rows until the commit, so an interrupted run does not affect query results.
    """
    old_folders = {
        table: store.folders_of(table, store.fragmented(table)) for table in tables
    }
    return _rewrite_folders(store, old_folders, checks or {})


def compact_tiers(store: Store, tables: Iterable[Table]) -> Store:
    """Run size-tiered compaction, merging a partition's tier at ``FOLDERS_PER_TIER`` folders.

    Folder size grows by that factor per tier, so folders per partition and write amplification are
    both logarithmic, and a few late-arriving rows never trigger a rewrite of a large folder. If a
    concurrent job commits first, its result is kept.
    """
    try:
        return _rewrite_folders(
            store,
            {table: _find_full_tier_folders(store, table) for table in tables},
            {},
        )
    except ConcurrentModificationError:
        return store.latest()


def _find_full_tier_folders(store: Store, table: Table) -> list[str]:
    tiers = defaultdict(list)
    for folder in store.folders_of(table):
        size_ratio = max(store.sizes.get(folder, 0) / SMALLEST_TIER_BYTES, 1)
        tiers[
            partition_of(folder), math.ceil(math.log(size_ratio, FOLDERS_PER_TIER))
        ].append(folder)
    return [
        folder
        for tier in tiers.values()
        if len(tier) >= FOLDERS_PER_TIER
        for folder in tier
    ]


def _rewrite_folders(
    store: Store, old_folders: Mapping[Table, Sequence[str]], checks: TableChecks
) -> Store:
    old_folders = {table: folders for table, folders in old_folders.items() if folders}
    if not old_folders:
        return store
    added = store.stage(
        {t: t.clustered(t.merge(store.scan(t, old_folders[t]))) for t in old_folders}
    )
    new_folders = {table: list(filter(table.owns, added)) for table in old_folders}
    for table in checks.keys() & old_folders.keys():
        before, after = (
            checks[table](store.scan(table, version[table]))
            for version in (old_folders, new_folders)
        )
        if before != after:
            raise RuntimeError(
                f"compacting {table.name} would change {before} to {after}"
            )

    # Skip partitions that the stream compacted concurrently.
    live_folders, added, replaced = set(store.latest().folders), [], []
    for table in old_folders:
        conflicts = {
            partition_of(folder)
            for folder in old_folders[table]
            if folder not in live_folders
        }
        added += [
            folder
            for folder in new_folders[table]
            if partition_of(folder) not in conflicts
        ]
        replaced += [
            folder
            for folder in old_folders[table]
            if partition_of(folder) not in conflicts
        ]
    if not replaced:
        raise ConcurrentModificationError(
            f"{store.root.path} was compacted by another job"
        )
    return store.commit(added, replaced)
