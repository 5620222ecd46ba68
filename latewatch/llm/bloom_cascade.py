"""Exact set membership using a Bloom filter cascade (Larisch et al., 2017).

The first level stores the member keys. The second stores the first level's false positives from the
key universe, the third stores the member keys that are false positives of the second, and so on
until a level has no false positives. Lookups are then exact for every key in the universe.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.llm.arrays import (
    broadcast,
    hash_strings,
    nondeterministic_arrow_udf,
    mix64,
)
from latewatch.workspace import checkpoint

# Expected number of false positives passed to the next level, per key stored in a level.
_SHRINK_FACTOR = 1 / 32
_WORD_BITS = 64


@dataclass(frozen=True)
class BloomFilter:
    """A bit array in which each key sets ``probes`` bits, selected by hashing with ``seed``."""

    words: np.ndarray
    probes: int
    seed: int

    @classmethod
    def of(
        cls, keys_df: DataFrame, num_keys: int, error_rate: float, seed: int
    ) -> "BloomFilter":
        """Build a filter for ``num_keys`` keys in parallel, collecting only its bit array."""
        num_words = math.ceil(_required_bits(num_keys, error_rate) / _WORD_BITS)
        num_probes = max(1, round(-math.log2(error_rate)))

        def compute_bit_positions(keys: pa.Array) -> pa.Array:
            hashes = hash_strings(keys, seed)
            positions = np.column_stack(
                [
                    _probe_positions(hashes, probe, num_words)
                    for probe in range(num_probes)
                ]
            )
            position_lists = pa.FixedSizeListArray.from_arrays(
                positions.ravel(), num_probes
            )
            return position_lists.cast(pa.list_(pa.int64()))

        bits_df = keys_df.select(
            F.explode(
                nondeterministic_arrow_udf(compute_bit_positions, "array<bigint>")(
                    "key"
                )
            ).alias("bit")
        )
        words_df = bits_df.groupBy(F.expr(f"bit div {_WORD_BITS}").alias("place")).agg(
            F.expr(f"bit_or(shiftleft(1L, int(bit % {_WORD_BITS})))").alias("word")
        )
        table = words_df.toArrow()
        words = np.zeros(num_words, np.int64)
        words[table["place"].to_numpy()] = table["word"].to_numpy()
        return cls(words, num_probes, seed)

    def accepted(self, keys: pa.Array) -> np.ndarray:
        """Return the indices of the keys that may be in the filter."""
        hashes = hash_strings(keys, self.seed)
        candidates = np.arange(len(keys))
        for probe in range(self.probes):
            word_index, bit_offset = np.divmod(
                _probe_positions(hashes[candidates], probe, len(self.words)), _WORD_BITS
            )
            candidates = candidates[self.words[word_index] >> bit_offset & 1 == 1]
        return candidates


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters that alternately store member and non-member keys."""

    levels: Sequence[BloomFilter]

    @classmethod
    def build(
        cls,
        members_df: DataFrame,
        universe_df: DataFrame,
        universe_size: int,
        shrink: float = _SHRINK_FACTOR,
    ) -> "BloomCascade":
        """Build a cascade of ``members_df`` that is exact for every ``key`` in ``universe_df``.

        Keys must be non-null. The universe may contain duplicates. It is scanned once, and only
        keys that pass the first level are shuffled. That level is sized from ``universe_size`` to
        produce fewer false positives than there are members, so the cascade grows with the member
        count but only logarithmically with the universe size.
        """
        spark, levels = members_df.sparkSession, []
        positives_df = checkpoint(members_df.distinct())
        negatives_df = universe_df
        num_negatives = universe_size
        while num_keys := positives_df.count():
            error_rate = _error_rate(num_keys, num_negatives, shrink)
            level = BloomFilter.of(positives_df, num_keys, error_rate, seed=len(levels))
            accepted_keys = cls([level]).members(spark, F.array("key"))
            false_positives_df = negatives_df.select(
                F.explode(accepted_keys).alias("key")
            )
            if not levels:
                false_positives_df = false_positives_df.distinct().join(
                    positives_df, "key", "left_anti"
                )
            levels.append(level)
            positives_df, negatives_df, num_negatives = (
                checkpoint(false_positives_df),
                positives_df,
                num_keys,
            )
        return cls(levels)

    @staticmethod
    def expected_bytes(num_members: int, universe_size: int) -> float:
        """Conservatively estimate the cascade's size in bytes as twice that of its first level."""
        num_keys = max(num_members, 1)
        return (
            2
            * _required_bits(
                num_keys, _error_rate(num_keys, universe_size, _SHRINK_FACTOR)
            )
            / 8
        )

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return a membership mask. Members pass an odd number of consecutive levels."""
        is_member = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for level in self.levels:
            candidates = candidates[level.accepted(keys.take(candidates))]
            is_member[candidates] ^= True
        return is_member

    def members(self, spark: SparkSession, keys: Column) -> Column:
        """Filter an array column of keys down to the members."""
        broadcast_cascade = broadcast(spark, self)

        def filter_members(key_lists: pa.Array) -> pa.Array:
            values = key_lists.flatten()
            offsets = key_lists.offsets.to_numpy()
            is_member = broadcast_cascade.value.contains(values)
            member_offsets = np.append(0, np.cumsum(is_member))[offsets - offsets[0]]
            return pa.ListArray.from_arrays(
                member_offsets.astype(np.int32), values.filter(is_member)
            )

        return nondeterministic_arrow_udf(filter_members, "array<string>")(keys)


def _error_rate(num_keys: int, num_negatives: int, shrink: float) -> float:
    return shrink * min(1, num_keys / max(num_negatives, 1))


def _required_bits(num_keys: int, error_rate: float) -> float:
    return -num_keys * math.log(error_rate) / math.log(2) ** 2


def _probe_positions(hashes: np.ndarray, probe: int, num_words: int) -> np.ndarray:
    return (
        mix64(hashes + np.uint64(probe)) % np.uint64(num_words * _WORD_BITS)
    ).astype(np.int64)
