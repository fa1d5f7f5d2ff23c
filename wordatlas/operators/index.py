"""Exact and sketch-based word indexes. Every search supports both."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    timestamp_seconds,
    unix_seconds,
    zeroifnull,
)

from wordatlas.functions.clock import utc_date
from wordatlas.functions.geohash import MAX_PRECISION
from wordatlas.functions.text import CLASSIC
from wordatlas.operators.counts import COUNT_KEY, distinct_cells
from wordatlas.operators.requests import probe_grid
from wordatlas.operators.sketch import Sketch, estimate_counts
from wordatlas.operators.tokens import post_tokens, with_count_key
from wordatlas.plans.joins import fits_broadcast

_MAX_LISTED_TERMS = 50
_TERM_OVERHEAD_BYTES = 24


class ExpiredMinutesError(ValueError):
    """Raised when a search needs minute-level counts for a day that only retains rollups."""

    def __init__(self, days: Collection[str]):
        super().__init__(f"the minutes of {', '.join(sorted(days))} have been retired")


@dataclass(frozen=True)
class ExactIndex:
    """Exact counts by word, geohash and minute, plus the distinct ``cells`` of all posts.

    ``counts_between`` loads counts covering at least the given ``yyyy-MM-dd`` date range, which
    lets a search skip file listing for other days.
    """

    counts_between: Callable[[str, str], DataFrame]
    cells: DataFrame
    profile: str = CLASSIC
    retired_days: frozenset[str] = frozenset()

    @property
    def counts(self) -> DataFrame:
        return self.counts_between("", "9999-12-31")

    @classmethod
    def of(
        cls, posts: DataFrame, precision: int = MAX_PRECISION, profile: str = CLASSIC
    ) -> "ExactIndex":
        """Build an unmaterialized index. Each search scans the posts and counts only its terms."""
        tokens = post_tokens(posts, precision, profile).select(
            *COUNT_KEY, lit(1).alias("n")
        )
        return cls(
            lambda *_: tokens,
            distinct_cells(posts, precision).select("geohash"),
            profile,
        )

    def hits(self, requests: DataFrame) -> DataFrame:
        """Return ``term``, ``geohash``, ``minute`` and ``n`` rows covering all requests.

        A key may have several partial counts that must be summed. A single request returns only
        matching rows; multiple requests may also return rows between their ranges. Requesting a
        term on a retired day raises :class:`ExpiredMinutesError`, since 0 would be incorrect.
        """
        scope = SearchScope(requests)
        if retired := [
            d for d in self.retired_days if scope.first_day <= d <= scope.last_day
        ]:
            date_bounds = (
                utc_date(f"{bound}_minute").cast("string").alias(bound)
                for bound in ("start", "end")
            )
            date_ranges = requests.dropna(subset="term").select(*date_bounds).distinct()
            days = F.filter(
                lit(retired), lambda day: day.between(col("start"), col("end"))
            )
            if (
                requested_retired_days := date_ranges.select(explode(days))
                .distinct()
                .collect()
            ):
                raise ExpiredMinutesError([day for (day,) in requested_retired_days])
        counts = scope.narrow(self.counts_between(scope.first_day, scope.last_day))
        return counts.select("term", "geohash", "minute", "n")


@dataclass(frozen=True)
class SketchIndex:
    """A ``sketch`` of count keys, plus the ``cells`` of all posts. Estimates are upper bounds."""

    sketch: Sketch
    cells: DataFrame
    profile: str = CLASSIC

    def hits(self, requests: DataFrame) -> DataFrame:
        """Like :meth:`ExactIndex.hits`, but estimate the counts for every observed cell."""
        probes = with_count_key(probe_grid(self.cells, requests))
        estimates = estimate_counts(self.sketch, probes, "n").filter(col("n") > 0)
        return estimates.select(col("word").alias("term"), "geohash", "minute", "n")


WordIndex = ExactIndex | SketchIndex


class SearchScope:
    """The distinct terms and overall time bounds of a set of requests."""

    def __init__(self, requests: DataFrame):
        terms = (
            requests.dropna(subset="term")
            .groupBy(col("term").alias("word"))
            .agg(F.min("start_minute").alias("start"), F.max("end_minute").alias("end"))
        )
        bounds = F.min("start"), F.max("end")
        self.first_day, self.last_day, *self._seconds, self._count, self._size = (
            terms.agg(
                *(
                    coalesce(utc_date(bound).cast("string"), lit(""))
                    for bound in bounds
                ),
                *map(unix_seconds, bounds),
                count("*"),
                zeroifnull(F.sum(octet_length("word") + _TERM_OVERHEAD_BYTES)),
            ).first()
        )
        self._terms = terms.select("word")

    def narrow(self, facts: DataFrame, time_column: str = "minute") -> DataFrame:
        """Prefilter rows on ``word`` and ``time_column``, and rename ``word`` to ``term``.

        Time bounds and short term lists are pushed down as predicates to prune files and row groups
        of a stored index. Longer term lists use a broadcast semi join, if small enough, to drop
        other words before any shuffle.
        """
        start, end = (
            timestamp_seconds(lit(bound).cast("long")) for bound in self._seconds
        )
        filtered = facts.filter(col(time_column).between(start, end))
        if "day" in facts.columns:
            filtered = filtered.filter(
                col("day").between(utc_date(start), utc_date(end))
            )
        if self._count <= _MAX_LISTED_TERMS:
            filtered = filtered.filter(
                col("word").isin([row.word for row in self._terms.collect()])
            )
        elif fits_broadcast(self._size):
            filtered = filtered.join(broadcast(self._terms), "word", "left_semi")
        return filtered.withColumnRenamed("word", "term")
