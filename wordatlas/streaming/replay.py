"""Replay a stored table through a streaming job to simulate live input."""

import math
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    percentile_approx,
    rand,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from wordatlas.plans.layout import task_slots
from wordatlas.plans.workspace import new_folder
from wordatlas.session import session_settings
from wordatlas.sources.files import Location

DEFAULT_NUM_BATCHES = 3

# A stateful task holds its partition of a batch's keys in three hash tables and a sort buffer.
_INPUT_BYTES_PER_STATE_PARTITION = 32 * 2**20


class Replay:
    """Stages a table's rows, unchanged, as files and delivers them to ``inbox`` batch by batch.

    Batches are ordered by the timestamp column ``in_order_of`` and evenly sized, unless ``cuts``
    gives the timestamps at which new batches start. Without a timestamp column, rows are assigned
    to batches at random, so most of them arrive late.
    """

    def __init__(
        self,
        table: DataFrame,
        in_order_of: str | None = None,
        deliveries: int = DEFAULT_NUM_BATCHES,
        format: str = "parquet",
        cuts: Sequence[str] = (),
        **options: str,
    ):
        self._spark = table.sparkSession
        self._schema = table.schema
        self._format = format
        root = Location(self._spark, new_folder(self._spark, "replay"))
        self._waiting = root / "waiting"
        self._delivered = root / "delivered"
        self.inbox = f"{self._delivered.path}/*"
        self._planned = len(cuts) + 1 if cuts else 0
        batched = table.withColumn(
            "delivery", _batch_index(table, in_order_of, deliveries, cuts)
        )
        batched.write.save(
            self._waiting.path, format, partitionBy="delivery", **options
        )
        self._size = self._waiting.size()

    def deliveries(self) -> Iterator[int]:
        """Move one batch into ``inbox`` per iteration and yield its index.

        Empty batches are skipped, unless they are defined by ``cuts`` or the whole table is empty.
        """
        partition_dirs = [
            name for name in self._waiting.names() if name.startswith("delivery=")
        ]
        non_empty = {int(name.partition("=")[2]) for name in partition_dirs}
        (self._delivered / "empty").make_folder()
        for batch_index in sorted(non_empty.union(range(self._planned)) or [0]):
            staged = self._waiting / f"delivery={batch_index}"
            if batch_index in non_empty and not staged.move_to(
                self._delivered / str(batch_index)
            ):
                raise OSError(f"could not deliver to {self._delivered.path}")
            yield batch_index

    def through(self, start_query: Callable[[DataFrame], StreamingQuery]) -> None:
        """For each batch, start a query that processes all available data and await termination."""
        for _ in self.deliveries():
            self._start(start_query).awaitTermination()

    def feeding(
        self, start_query: Callable[[DataFrame], StreamingQuery]
    ) -> Iterator[int]:
        """Keep one query running and yield each batch's index once it has been processed."""
        query = None
        try:
            for batch_index in self.deliveries():
                query = query or self._start(start_query)
                # The first call may return based on a file listing that predates this batch.
                for _ in range(2):
                    query.processAllAvailable()
                yield batch_index
        finally:
            if query:
                query.stop()

    def _start(
        self, start_query: Callable[[DataFrame], StreamingQuery]
    ) -> StreamingQuery:
        """Start a query sized for all batches, as the first run fixes its state partition count."""
        min_partitions = math.ceil(self._size / _INPUT_BYTES_PER_STATE_PARTITION)
        conf = {
            "spark.sql.shuffle.partitions": str(
                max(min_partitions, task_slots(self._spark))
            )
        }
        with session_settings(self._spark, conf):
            return start_query(
                self._spark.readStream.load(self.inbox, self._format, self._schema)
            )


def _batch_index(
    table: DataFrame, in_order_of: str | None, deliveries: int, cuts: Sequence[str]
) -> Column:
    if in_order_of is None:
        return floor(rand(0) * deliveries)
    if cuts:
        boundary_checks = [
            col(in_order_of) >= lit(cutoff).cast("timestamp") for cutoff in cuts
        ]
    else:
        event_micros = unix_micros(in_order_of)
        quantiles = [i / deliveries for i in range(1, deliveries + 1)]
        upper_bounds = (
            table.agg(percentile_approx(event_micros, quantiles)).first()[0] or []
        )
        boundary_checks = [event_micros > bound for bound in upper_bounds[:-1]]
    return sum(
        (when(condition, 1).otherwise(0) for condition in boundary_checks), lit(0)
    )
