"""A versioned store of Parquet tables with atomic commits and snapshot reads.

Each write is staged in its own folder and becomes visible once a small versioned manifest lists
it. The same manifest records the write's input source. This single commit step gives jobs atomic
batches, idempotent replays, and rewrites that can be safely interrupted at any point.

This module never deletes data. :meth:`Store.unused_folders` lists cleanup candidates for a
retention job.
"""

import dataclasses
import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by

from wordatlas.plans.layout import repartition_by_size, estimate_partition_count
from wordatlas.session import session_settings
from wordatlas.sources.files import Location

# Spark's default, INT96, has no statistics, which prevents data skipping on timestamp filters.
_WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


class ConcurrentModificationError(RuntimeError):
    """Raised when a commit conflicts with another job's. Nothing was committed; retry the job."""


@dataclass(frozen=True)
class Table:
    """Schema, physical layout and merge strategy of a table in a store.

    ``partition`` is the partition column and ``order`` is the sort order within files. If
    ``schema`` is omitted, it is inferred from the files.

    Keys are unique within a single write. Rows from different writes are merged with ``combine``
    or, if ``upsert_key`` is set, by keeping the row with the highest ``batch`` for each key.
    """

    name: str
    schema: str | None = None
    partition: str | None = None
    order: tuple[str, ...] = ()
    combine: Callable[[DataFrame], DataFrame] | None = None
    upsert_key: tuple[str, ...] = ()

    @property
    def sort_columns(self) -> tuple[str, ...]:
        return (self.partition, *self.order) if self.partition else self.order

    def owns(self, folder: str) -> bool:
        return folder.startswith(f"{self.name}/")

    def clustered(self, df: DataFrame) -> DataFrame:
        """Repartition a bulk write into evenly sized files with non-overlapping key ranges."""
        if not self.order:
            return df.hint("rebalance", *self.sort_columns)
        num_partitions = estimate_partition_count(df)
        if num_partitions > int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ):
            return df.repartitionByRange(num_partitions, *self.sort_columns)
        return df.repartitionByRange(*self.sort_columns)

    def merge(self, df: DataFrame) -> DataFrame:
        """Merge rows from multiple writes into one row per key."""
        if not self.upsert_key:
            return self.combine(df) if self.combine else df
        value_columns = (name for name in df.columns if name not in self.upsert_key)
        latest_values = (max_by(name, "batch").alias(name) for name in value_columns)
        df = repartition_by_size(df, *self.upsert_key)
        return df.groupBy(*self.upsert_key).agg(*latest_values).select(df.columns)


def partition_of(folder: str) -> str:
    """Extract the partition value, if any, from a path like ``counts/write=9f/day=2024-01-01``."""
    _table, _write, *partition = folder.split("/")
    return partition[0].partition("=")[2] if partition else ""


@dataclass(frozen=True)
class Store:
    """An immutable snapshot of a store at one version, unaffected by later commits.

    ``settings`` holds the parameters used to build the data, ``applied`` maps each source to its
    last committed offset, ``folders`` lists the tables' data folders, and ``sizes`` gives their
    sizes in bytes.
    """

    root: Location
    version: int = 0
    settings: Mapping = field(default_factory=dict)
    applied: Mapping[str, int] = field(default_factory=dict)
    folders: Sequence[str] = ()
    sizes: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Store":
        """Load the latest snapshot at ``path``, or an empty version 0 if no store exists."""
        return cls(Location(spark, path)).latest()

    @classmethod
    def open(cls, spark: SparkSession, path: str, kind: str) -> "Store":
        """Load the latest snapshot of an existing store of the given kind."""
        store = cls.at(spark, path).expecting(kind=kind)
        if not store.version:
            raise FileNotFoundError(f"there is no {kind} at {path}")
        return store

    @classmethod
    def ensure(cls, spark: SparkSession, path: str, **settings) -> "Store":
        """Create a store with ``settings``, or validate an existing store against them."""
        store = cls.at(spark, path).expecting(**settings)
        return store if store.version else store.commit(settings=settings)

    def expecting(self, **settings) -> "Store":
        """Return this store, raising ``ValueError`` if it exists with different settings."""
        actual = {key: self.settings.get(key) for key in settings}
        if self.version and actual != settings:
            raise ValueError(
                f"{self.root.path} was made with {actual}, not with {settings}"
            )
        return self

    def latest(self) -> "Store":
        """Load the latest snapshot.

        Uses exponential search because a long-running stream produces many manifests.
        """

        def is_missing(version: int) -> bool:
            return not self._manifest(version).exists()

        step = 1
        while not is_missing(self.version + step):
            step *= 2
        low = self.version + step // 2
        version = low + bisect_left(
            range(low + 1, self.version + step), True, key=is_missing
        )
        if version == self.version:
            return self
        return Store(
            self.root, version, **json.loads(self._manifest(version).read_text())
        )

    def has_applied(self, source: str, offset: int) -> bool:
        return self.applied.get(source, -1) >= offset

    def folders_of(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[str]:
        table_folders = filter(table.owns, self.folders)
        return [
            f
            for f in table_folders
            if partitions is None or partition_of(f) in partitions
        ]

    def partitions(self, table: Table) -> set[str]:
        return set(map(partition_of, self.folders_of(table)))

    def fragmented(self, table: Table) -> list[str]:
        """Return the partitions with multiple writes, which may contain duplicate keys."""
        write_counts = Counter(
            partition_of(folder) for folder in self.folders_of(table)
        )
        return sorted(
            partition for partition, count in write_counts.items() if count > 1
        )

    def scan(self, table: Table, folders: Sequence[str] | None = None) -> DataFrame:
        """Read a table, or a subset of its folders, without merging rows across writes."""
        spark, root = self.root.spark, self.root.path
        folders = self.folders_of(table) if folders is None else folders
        if not folders:
            return spark.sql(
                f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{table.schema}>>)) LIMIT 0"
            )
        reader = spark.read.schema(table.schema) if table.schema else spark.read
        paths = [f"{root}/{folder}" for folder in folders]
        return (
            reader.option("basePath", f"{root}/{table.name}")
            .parquet(*paths)
            .drop("write")
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table, merged to one row per key. A compacted table needs no shuffle."""
        df = self.scan(table)
        return table.merge(df) if self.fragmented(table) else df

    def stage(self, writes: Mapping[Table, DataFrame]) -> list[str]:
        """Write DataFrames concurrently to new folders that readers cannot see until committed."""
        spark = next(iter(writes.values())).sparkSession
        with session_settings(spark, _WRITE_SETTINGS), ThreadPoolExecutor(
            len(writes)
        ) as pool:
            futures = [
                pool.submit(inheritable_thread_target(spark)(self._write), table, df)
                for table, df in writes.items()
            ]
            return [folder for future in futures for folder in future.result()]

    def commit(
        self,
        added: Sequence[str] = (),
        replaced: Collection[str] = (),
        applied: Mapping[str, int] | None = None,
        settings: Mapping | None = None,
        relying_on: Table | None = None,
    ) -> "Store":
        """Atomically commit the ``added`` folders in place of the ``replaced`` ones.

        This is a no-op if any offset in ``applied`` is already committed. Uses optimistic
        concurrency control: other jobs' commits since this snapshot are preserved, but
        ``ConcurrentModificationError`` is raised if they conflict with this commit or modify the
        ``relying_on`` table.
        """
        applied, replaced, base = applied or {}, set(replaced), self
        added_sizes = {folder: (self.root / folder).size() for folder in added}
        while not any(base.has_applied(*entry) for entry in applied.items()):
            sizes = {
                f: base.sizes.get(f, 0) for f in base.folders if f not in replaced
            } | added_sizes
            manifest = {
                "settings": settings or base.settings,
                "applied": {**base.applied, **applied},
                "folders": list(sizes),
                "sizes": sizes,
            }
            if self._manifest(base.version + 1).publish_text(json.dumps(manifest)):
                return dataclasses.replace(base, version=base.version + 1, **manifest)
            previous_base, base = base, base.latest()
            if base is previous_base:
                raise OSError(f"could not publish a manifest in {self.root.path}")
            has_conflict = not replaced <= set(base.folders) or (
                relying_on
                and base.folders_of(relying_on) != self.folders_of(relying_on)
            )
            if has_conflict or settings or base.settings != self.settings:
                raise ConcurrentModificationError(
                    f"{self.root.path} was changed by another job"
                )
        return base

    def replace(self, writes: Mapping[Table, DataFrame], **settings) -> "Store":
        """Overwrite the store's data and settings in a single commit."""
        return self.commit(self.stage(writes), replaced=self.folders, settings=settings)

    def unused_folders(self) -> list[str]:
        """Return the paths of replaced and uncommitted writes, including any still in progress."""
        used = set(self.folders)
        used_writes = {"/".join(folder.split("/")[:2]) for folder in used}
        unused = []
        for table in self.root.names():
            for write in self._subfolders(table):
                if write in used_writes:
                    unused += [
                        folder
                        for folder in self._subfolders(write)
                        if folder not in used
                    ]
                elif write.startswith(f"{table}/write="):
                    unused.append(write)
        return [f"{self.root.path}/{folder}" for folder in unused]

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        folder = f"{table.name}/write=w{uuid.uuid4().hex}"
        sorted_df = df.sortWithinPartitions(*table.sort_columns) if table.order else df
        sorted_df.write.parquet(
            f"{self.root.path}/{folder}", partitionBy=table.partition
        )
        return self._subfolders(folder) if table.partition else [folder]

    def _subfolders(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}" for name in (self.root / folder).names() if "=" in name
        ]

    def _manifest(self, version: int) -> Location:
        return self.root / f"_manifests/{version:012d}.json"
