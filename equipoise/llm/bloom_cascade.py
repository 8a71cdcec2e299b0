"""Exact set membership as a column expression, using a Bloom filter cascade.

The first level encodes the listed keys, the second the other keys of a known universe that pass
the first, the third the listed keys that pass the second, and so on until a level has no false
positives (Larisch et al., "CRLite", 2017). Within that universe lookups are exact and need no
join, at a cost of a few bits per listed key.
"""

import json
import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    col,
    explode,
    expr,
    forall,
    get,
    getbit,
    lit,
    pmod,
    shiftright,
    split,
    xxhash64,
)

from equipoise.sources.scratch import materialize, short_lived_scratch

# Each hash halves a level's false positives; four keep the cascade short with little size overhead.
_NUM_HASHES = 4


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit words. Each key sets one bit per hash seed in ``seeds``."""

    words: tuple[int, ...]
    seeds: range

    @classmethod
    def of(cls, keys: DataFrame, count: int, seeds: range) -> "BloomFilter":
        """Build a filter from the ``count`` values in ``key``, sized for a fill ratio near 50%."""
        size = math.ceil(count * len(seeds) / math.log(2) / 64)
        bits = explode(
            array(*(_bit_index(lit(seed), col("key"), size) for seed in seeds))
        )
        nonzero_words = (
            keys.select(bits.alias("bit"))
            .groupBy(shiftright("bit", 6))
            .agg(bit_or(expr("shiftleft(1L, int(bit % 64))")))
        )
        words = dict(nonzero_words.collect())
        return cls(tuple(words.get(index, 0) for index in range(size)), seeds)

    def passes(self, key: Column) -> Column:
        """Test whether ``key`` might be in the filter: false positives, but no false negatives."""
        # Send one string to the JVM in a single call; it is constant-folded into an array.
        words = split(lit(json.dumps(self.words)[1:-1]), ", ").cast("array<bigint>")

        def is_bit_set(seed: Column) -> Column:
            bit = _bit_index(seed, key, len(self.words))
            return getbit(get(words, shiftright(bit, 6).cast("int")), bit % 64) == 1

        return forall(lit(list(self.seeds)), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filters that encode the listed keys, then each previous level's false positives."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(cls, listed: DataFrame, universe: DataFrame) -> "BloomCascade":
        """Build a cascade that tests which ``key`` values in ``universe`` are in ``listed``.

        Keys may be duplicated but must not be null. The universe is scanned twice and never
        shuffled. The first level is sized to yield no more false positives than there are listed
        keys, so the cascade scales with the size of ``listed``, which the caller must bound.
        """
        levels = []
        with short_lived_scratch():
            included = materialize(listed.select("key").distinct(), "listed")
            count, candidates = included.count(), universe.select("key")
            cardinality = candidates.agg(approx_count_distinct("key")).first()[0]
            seeds = range(
                max(_NUM_HASHES, math.ceil(math.log2((cardinality + 1) / (count + 1))))
            )
            while count:
                levels.append(BloomFilter.of(included, count, seeds))
                hits = candidates.filter(levels[-1].passes(col("key")))
                false_positives = (
                    hits.distinct().subtract(included) if len(levels) == 1 else hits
                )
                included, candidates = (
                    materialize(false_positives, "mistaken"),
                    included,
                )
                count, seeds = included.count(), range(
                    seeds.stop, seeds.stop + _NUM_HASHES
                )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test whether ``key`` is listed. Exact only for listed keys and those in the universe."""
        return reduce(
            lambda excluded, level: level.passes(key) & ~excluded,
            reversed(self.levels),
            lit(False),
        )


def _bit_index(seed: Column, key: Column, num_words: int) -> Column:
    return pmod(xxhash64(seed, key), lit(64 * num_words))
