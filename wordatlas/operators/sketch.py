"""The Count-Min Sketch (Cormode and Muthukrishnan, 2005) as a table of counters.

Storing a sketch as a table lets it exceed the memory of a single machine. It is built with an
ordinary partial aggregation, merged by summing counters and probed with joins.
"""

import dataclasses
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    count_min_sketch,
    explode,
    expr,
    isnull,
    least,
    lit,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from wordatlas.operators.counts import grand_total, sum_by
from wordatlas.plans.joins import fits_broadcast
from wordatlas.plans.layout import task_slots
from wordatlas.plans.ranges import expand_range
from wordatlas.plans.workspace import materialize

# Default sketch parameters: 7 rows of 2000 counters.
EPS = 0.001
CONFIDENCE = 0.99
SEED = 1

_COUNTER_BYTES = 16
_COUNTERS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class SketchSpec:
    """The parameters of a sketch. Only sketches with equal parameters can be merged.

    With N tokens, an estimate is never below the true count, and with probability ``confidence``
    it is at most ``eps * N`` above it.
    """

    eps: float = EPS
    confidence: float = CONFIDENCE
    seed: int = SEED

    def __post_init__(self):
        if not (0 < self.eps < math.inf and 0 < self.confidence < 1):
            raise ValueError("eps must be positive, and confidence between 0 and 1")

    @classmethod
    def of_width(
        cls, width: int, confidence: float = CONFIDENCE, seed: int = SEED
    ) -> "SketchSpec":
        eps = 2 / width
        return cls(
            math.nextafter(eps, math.inf) if 2 / eps > width else eps, confidence, seed
        )

    @classmethod
    def for_error(
        cls,
        token_count: int,
        max_error: float,
        confidence: float = CONFIDENCE,
        seed: int = SEED,
    ) -> "SketchSpec":
        """Return the smallest spec with an error bound within ``max_error`` for ``token_count``."""
        return cls.of_width(
            max(1, math.ceil(2 * token_count / max_error)), confidence, seed
        )

    @classmethod
    def from_settings(cls, settings) -> "SketchSpec":
        return cls(*(settings[field.name] for field in dataclasses.fields(cls)))

    @property
    def settings(self) -> dict:
        return dataclasses.asdict(self)

    @property
    def width(self) -> int:
        return math.ceil(2 / self.eps)

    @property
    def depth(self) -> int:
        return math.ceil(-math.log2(1 - self.confidence))

    def digest(self, key: Column | str) -> Column:
        """Return a 64-bit hash of a key. All depths reuse it, so the text is hashed only once."""
        return xxhash64(lit(self.seed).cast("long"), key)

    def slot(self, digest_col: str, depth: int) -> Column:
        """Return the flattened index of a key's counter at ``depth``, given its digest column."""
        bucket = f"pmod(xxhash64({digest_col}, {depth}), {self.width}L)"
        return expr(f"{depth * self.width}L + {bucket}")


@dataclass(frozen=True)
class Sketch:
    """Sparse counters ``n`` keyed by ``depth`` and ``bucket``. Missing counters are zero."""

    counters: DataFrame
    spec: SketchSpec


def build_sketch(
    keys: DataFrame,
    spec: SketchSpec = SketchSpec(),
    weight: str | None = None,
    per: Sequence[str] = (),
) -> Sketch:
    """Build a sketch, incrementing each row's ``count_key`` by 1 or by the ``weight`` column.

    If ``per`` is given, build one sketch per group of those columns. ``keys`` may be a stream.
    """
    slots = array(*(spec.slot("_digest", depth) for depth in range(spec.depth)))
    increments = keys.withColumn("_digest", spec.digest("count_key"))
    increments = increments.withColumn("slot", explode(slots))
    if weight and not _is_broadcastable(spec):
        # Pre-aggregated keys share few counters, so without repartitioning each task would hold
        # most of the counters.
        num_partitions = math.ceil(spec.depth * spec.width / _COUNTERS_PER_TASK)
        increments = increments.repartition(
            max(num_partitions, task_slots(keys.sparkSession)), *per, "slot"
        )
    counters = (
        increments.groupBy(*per, "slot")
        .agg((F.sum(weight) if weight else count("*")).alias("n"))
        .selectExpr(
            *per,
            f"int(slot div {spec.width}) depth",
            f"slot % {spec.width} bucket",
            "n",
        )
    )
    return Sketch(counters, spec)


def merge_sketches(sketches: Sequence[Sketch]) -> Sketch:
    """Merge sketches with the same spec by summing their counters."""
    specs = {sketch.spec for sketch in sketches}
    if len(specs) != 1:
        raise ValueError(
            f"only sketches with the same parameters can be merged, not {specs}"
        )
    counters = (sketch.counters.select("depth", "bucket", "n") for sketch in sketches)
    return Sketch(
        sum_by(reduce(DataFrame.union, counters), "depth", "bucket"), specs.pop()
    )


def estimate_counts(
    sketch: Sketch, probes: DataFrame, output_col: str = "estimate"
) -> DataFrame:
    """Add the estimated count of each ``count_key``: its minimum counter, or 0 for a null key.

    A small sketch is broadcast, so the probes are not shuffled. A large one requires a shuffle per
    depth, limited to the key digests; ``probes`` is then read a second time and joined with the
    estimates. Duplicate keys map to the same counters, so deduplicate hot keys before probing.
    """
    spec = sketch.spec
    is_null_key = isnull("count_key")
    # Null keys match nothing, so salt their digests to avoid skewing a single task.
    salted_digest = xxhash64(spark_partition_id(), *probes.columns)
    digest = spec.digest("count_key")
    result = probes.withColumn(
        "_digest", when(is_null_key, salted_digest).otherwise(digest)
    )
    if _is_broadcastable(spec):
        result = _with_min_counter(sketch, result)
    else:
        estimates = _with_min_counter(
            sketch, probes.filter(~is_null_key).select(digest.alias("_digest"))
        )
        estimates = estimates.groupBy("_digest").agg(F.min("_least").alias("_least"))
        result = result.join(estimates.hint("merge"), "_digest", "left")
    return result.select(
        *probes.columns, when(is_null_key, 0).otherwise(col("_least")).alias(output_col)
    )


def _is_broadcastable(spec: SketchSpec) -> bool:
    return fits_broadcast(spec.depth * spec.width * _COUNTER_BYTES)


def _with_min_counter(sketch: Sketch, digests: DataFrame) -> DataFrame:
    """Add ``_least``, the minimum counter for each ``_digest``, using one join per depth."""
    spec = sketch.spec
    slot = col("depth").cast("long") * spec.width + col("bucket")
    counter_cols = slot.alias("_slot"), col("n").alias("_counter")
    running_min = least("_least", zeroifnull("_counter")).alias("_least")
    result = digests.withColumn("_least", lit(None).cast("long"))
    for depth in range(spec.depth):
        if _is_broadcastable(spec):
            counters = broadcast(sketch.counters.select(*counter_cols))
        else:
            counters = sketch.counters.filter(col("depth") == depth)
            counters = counters.select(*counter_cols).hint("merge")
        result = result.join(
            counters, spec.slot("_digest", depth) == col("_slot"), "left"
        )
        result = result.select(*digests.columns, running_min)
    return result


def dense_counters(sketch: Sketch, per: Sequence[str] = ()) -> DataFrame:
    """Return every counter, including zeros, with the ``total`` count added to its sketch."""
    spec, counters = sketch.spec, sketch.counters
    total = zeroifnull(F.sum("n")).alias("total")
    totals = counters.filter(col("depth") == 0).groupBy(*per).agg(total)
    depth_rows = totals.withColumn("depth", explode(lit(list(range(spec.depth)))))
    slots = expand_range(depth_rows, lit(0), lit(spec.width - 1), "bucket")
    return slots.join(counters, [*per, "depth", "bucket"], "left").select(
        *per, "depth", "bucket", zeroifnull("n").alias("n"), "total"
    )


def serialize_sketch(keys: DataFrame, spec: SketchSpec = SketchSpec()) -> DataFrame:
    """Return one row with a ``sketch`` that JVM services can load with Spark's ``CountMinSketch``.

    It has the same size and error bound as :func:`build_sketch`, but uses Spark's own hash
    functions.
    """
    sketch = count_min_sketch("count_key", spec.eps, spec.confidence, spec.seed)
    return keys.agg(sketch.alias("sketch"))


def error_report(counts: DataFrame, specs: Sequence[SketchSpec]) -> DataFrame:
    """Report how much each sketch size overestimates the exact count ``n`` per ``count_key``."""
    counts = materialize(counts.select("count_key", "n"))
    token_count = grand_total(counts)
    error = col("estimate") - col("n")

    def summarize_errors(spec: SketchSpec) -> DataFrame:
        error_bound = 2 * token_count / spec.width
        return estimate_counts(build_sketch(counts, spec, weight="n"), counts).agg(
            lit(spec.width).cast("long").alias("width"),
            lit(token_count).cast("long").alias("tokens"),
            count("*").alias("distinct_keys"),
            lit(error_bound).alias("bound"),
            F.min(error).alias("min_error"),
            avg(error).alias("mean_error"),
            F.max(error).alias("max_error"),
            count_if(error > error_bound).alias("over_bound"),
        )

    return reduce(DataFrame.union, map(summarize_errors, specs))
