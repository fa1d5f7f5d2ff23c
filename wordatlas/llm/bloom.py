"""Bloom filter cascades (Larisch et al., 2017), built and probed using only Spark expressions."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    explode,
    expr,
    forall,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    transform,
    when,
    xxhash64,
)

from wordatlas.functions.arrays import long_array
from wordatlas.plans.workspace import materialize

# Levels after the first have a false positive rate of about 1 in 2^4.
_LATER_PROBES = 4


@dataclass(frozen=True)
class BloomFilter:
    words: tuple[int, ...]
    probes: int
    seed: int

    @classmethod
    def of(
        cls, keys: DataFrame, num_keys: int, num_probes: int, seed: int
    ) -> "BloomFilter":
        """Build a filter on ``key`` with a false positive rate of about 1 in 2^num_probes."""
        num_words = max(1, math.ceil(num_keys * num_probes / math.log(2) / 64))
        bits = keys.select(
            explode(_bit_positions(col("key"), num_words, num_probes, seed)).alias(
                "bit"
            )
        )
        mask = bit_or(expr("shiftleft(1L, int(bit % 64))"))
        words = dict(bits.groupBy(shiftright("bit", 6)).agg(mask).collect())
        return cls(tuple(words.get(i, 0) for i in range(num_words)), num_probes, seed)

    def passes(self, key: Column) -> Column:
        words = long_array(self.words)

        def is_set(probe: Column) -> Column:
            bit = _bit_position(key, probe, len(self.words), self.seed)
            word = get(words, shiftright(bit, 6).cast("int"))
            return getbit(word, (bit % 64).cast("int")) == 1

        return forall(_probes(self.probes), is_set)


@dataclass(frozen=True)
class Cascade:
    """Exact set membership for keys from a known universe.

    The first level encodes the member keys, the second its false positives, the third the members
    that pass the second, and so on until no false positives remain. For n members in a universe of
    u keys this takes about ``1.44 n log2(u / n)`` bits, small enough to embed in a query plan.
    """

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(
        cls, members: DataFrame, universe: DataFrame, universe_size: int
    ) -> "Cascade":
        """Build a cascade from two DataFrames whose ``key`` columns may contain duplicates.

        ``universe_size`` only tunes the first level. The universe is scanned once, and only the
        keys that pass the first level are shuffled.
        """
        num_keys = members.count()
        if not num_keys:
            return cls(())
        num_probes = max(
            _LATER_PROBES, math.ceil(math.log2(max(universe_size, 1) / num_keys))
        )
        levels = [BloomFilter.of(members, num_keys, num_probes, 0)]
        candidates = universe.filter(levels[0].passes(col("key"))).select(
            "key", lit(False)
        )
        labeled_keys = members.select("key", lit(True).alias("listed")).union(
            candidates
        )
        unresolved = materialize(
            labeled_keys.groupBy("key").agg(F.max("listed").alias("listed"))
        )
        while True:
            false_positives = unresolved.filter(col("listed") == (len(levels) % 2 == 0))
            if not (num_keys := false_positives.count()):
                return cls(tuple(levels))
            levels.append(
                BloomFilter.of(false_positives, num_keys, _LATER_PROBES, len(levels))
            )
            unresolved = unresolved.filter(levels[-1].passes(col("key")))

    def contains(self, key: Column) -> Column:
        """Test membership of a key from the universe, based on the first level that rejects it."""
        is_member = lit(len(self.levels) % 2 == 1)
        for depth in reversed(range(len(self.levels))):
            is_member = when(self.levels[depth].passes(key), is_member).otherwise(
                depth % 2 == 1
            )
        return is_member


def _probes(num_probes: int) -> Column:
    return sequence(lit(1), lit(num_probes))


def _bit_position(key: Column, probe: Column, num_words: int, seed: int) -> Column:
    return pmod(xxhash64(lit(seed), probe, key), lit(64 * num_words))


def _bit_positions(key: Column, num_words: int, num_probes: int, seed: int) -> Column:
    return transform(
        _probes(num_probes), lambda probe: _bit_position(key, probe, num_words, seed)
    )
