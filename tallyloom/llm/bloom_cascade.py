"""A Bloom filter cascade (Larisch et al., 2017), built and queried using only DataFrame functions.

The first level holds the member keys. The second holds the first level's false positives from the universe, the third
holds the members that pass the second, and so on until a level has no false positives. For any key in the universe,
the first level that rejects it determines its membership exactly.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import let
from tallyloom.llm.documents import materialize

_LATER_LEVEL_HASHES = 4


def _bit_index(key: Column, depth: int, probe: Column, n_words: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(depth), probe, key), 64 * n_words)


@dataclass(frozen=True)
class Level:
    """A single Bloom filter stored as 64-bit words, with a false positive rate of 1 in 2^n_hashes."""

    depth: int
    n_hashes: int
    words: list[int]

    @classmethod
    def of(cls, keys: DataFrame, n_keys: int, depth: int, n_hashes: int) -> "Level":
        words = [0] * math.ceil(n_keys * n_hashes / math.log(2) / 64)
        probes = keys.select(
            "key", F.explode(F.sequence(F.lit(1), F.lit(n_hashes))).alias("probe")
        )
        bits = probes.select(
            _bit_index(F.col("key"), depth, F.col("probe"), len(words)).alias("bit")
        )
        nonzero_words = bits.groupBy(F.shiftright("bit", 6)).agg(
            F.expr("bit_or(shiftleft(1L, int(bit % 64)))")
        )
        for index, word in nonzero_words.collect():
            words[index] = word
        return cls(depth, n_hashes, words)

    def passes(self, key: Column) -> Column:
        words = F.from_json(F.lit(json.dumps(self.words)), "array<bigint>")

        def is_set(bit: Column) -> Column:
            return (
                F.getbit(
                    F.get(words, F.shiftright(bit, 6).cast("int")),
                    (bit % 64).cast("int"),
                )
                == 1
            )

        probes = F.sequence(F.lit(1), F.lit(self.n_hashes))
        return F.forall(
            probes,
            lambda probe: let(
                _bit_index(key, self.depth, probe, len(self.words)), is_set
            ),
        )


@dataclass(frozen=True)
class BloomCascade:
    """An exact membership test for a fixed universe of keys. Results for keys outside the universe may be wrong."""

    levels: list[Level]

    @classmethod
    def build(cls, members: DataFrame, universe: DataFrame) -> "BloomCascade":
        """Build a cascade from the ``key`` columns of ``members`` and ``universe``, ignoring nulls and duplicates.

        The first level is sized to produce about as many false positives as there are members. The whole cascade
        therefore takes about 1.44 * (log2(universe / members) + 5) bits per member, which stays under 10 bytes, and
        only the few universe keys that pass the first level are ever shuffled.
        """
        included = materialize(members.select("key").dropna().distinct())
        excluded = universe.select("key").dropna()
        levels = []
        while n_included := included.count():
            n_hashes = _LATER_LEVEL_HASHES
            if not levels:
                n_universe = excluded.agg(F.approx_count_distinct("key")).first()[0]
                n_hashes = math.ceil(math.log2(max(n_universe / n_included, 2)))
            levels.append(Level.of(included, n_included, len(levels), n_hashes))
            positives = excluded.where(levels[-1].passes(F.col("key")))
            included, excluded = (
                materialize(
                    positives.subtract(included) if len(levels) == 1 else positives
                ),
                included,
            )
        return cls(levels)

    def contains(self, key: Column) -> Column:
        """Return whether ``key`` is a member (false for null). The levels are literals, so no join is needed."""
        is_member = F.when(key.isNull(), False)
        for level in self.levels:
            is_member = is_member.when(~level.passes(key), level.depth % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)
