"""Bloom filter cascade for exact set membership in a few bits per key (Larisch et al. 2017).

The first level stores the member keys. The second stores the first level's false positives from a
known universe, the third stores the members that are false positives of the second, and so on until
a level has no false positives. Lookups are exact for keys in that universe and need no join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, bit_or

from leadrank.llm.arrays import mix64, find_runs
from leadrank.llm.staging import stage, stage_with_metric
from leadrank.llm.texts import map_slices, sliced_udf
from leadrank.sources.scratch import scratch_scope

# Maximum broadcast size of a cascade, enough for about 100 million member keys.
MAX_BYTES = 256 << 20
# False-positive rate after the first level. Kept well below 1/2 because each level costs a job.
LATER_LEVEL_FPP = 1 / 32


@dataclass(frozen=True)
class _BloomFilterLayout:
    n_bytes: int
    n_probes: int
    seed: int

    def probes(self, keys: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the keys' byte offsets and bit masks for each hash probe."""
        raw_keys = keys.cast(pa.binary()).to_pylist()
        digests = b"".join(xxhash.xxh3_128_digest(key, self.seed) for key in raw_keys)
        hash1, hash2 = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        for probe in range(self.n_probes):
            bit_index = (mix64(hash1 + probe * hash2) % (8 * self.n_bytes)).astype(
                np.int64
            )
            yield bit_index >> 3, 1 << (bit_index & 7)

    def fill(self, keys: DataFrame) -> np.ndarray:
        """Build the filter's bitmap. Bits are merged on executors, so each byte is collected once."""

        def set_bits(batch: pa.RecordBatch) -> Mapping:
            offsets, masks = map(np.concatenate, zip(*self.probes(batch["key"])))
            word_indices = offsets >> 3
            order = np.argsort(offsets)
            run_starts, _ = find_runs(word_indices[order])
            word_bits = np.bitwise_or.reduceat(
                (masks << 8 * (offsets & 7))[order], run_starts
            )
            return {"word": word_indices[order[run_starts]], "bits": word_bits}

        partial_words = map_slices(keys, "key", set_bits, "word long, bits long")
        merged = (
            partial_words.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
        )
        words = np.zeros(self.n_bytes // 8, "<i8")
        words[merged["word"].to_numpy()] = merged["bits"].to_numpy()
        return words.view(np.uint8)


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[tuple[_BloomFilterLayout, np.ndarray], ...] = ()

    @property
    def n_bytes(self) -> int:
        return sum(layout.n_bytes for layout, _ in self.levels)

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return a membership mask. Members match an odd number of levels before the first miss."""
        encoded = keys.dictionary_encode()
        is_member = np.zeros(len(encoded.dictionary), bool)
        active = np.arange(len(encoded.dictionary))
        for layout, bitmap in self.levels:
            probes = layout.probes(encoded.dictionary.take(active))
            active = active[
                np.all([bitmap[offset] & mask for offset, mask in probes], axis=0)
            ]
            is_member[active] ^= True
        return is_member[encoded.indices.to_numpy()]

    def select(self, keys: DataFrame) -> DataFrame:
        """Filter to the rows whose ``key`` is a member."""
        spark = keys.sparkSession
        broadcast = spark.sparkContext.broadcast(self)
        is_member = sliced_udf(
            spark, lambda key: pa.array(broadcast.value.contains(key)), "boolean"
        )
        return keys.filter(is_member("key"))


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int = MAX_BYTES
) -> BloomCascade:
    """Build a cascade that distinguishes ``members`` from all other keys in ``universe``.

    Both inputs need a string column ``key``; duplicates and nulls are ignored. Size grows with the
    member count, but only logarithmically with the universe. Raises ValueError above ``max_bytes``.
    """
    universe = universe.select("key").dropna()
    cascade = BloomCascade()
    with scratch_scope():
        included, n_included = stage_with_metric(
            members.select("key").dropna().distinct()
        )
        n_universe = universe.agg(approx_count_distinct("key")).first()[0]
        excluded, fpp = universe, min(
            0.5, n_included / max(1, n_universe * math.sqrt(2))
        )
        while n_included:
            n_probes = math.ceil(-math.log2(fpp))
            n_words = math.ceil(n_included * n_probes / math.log(2) / 64)
            layout = _BloomFilterLayout(8 * n_words, n_probes, seed=len(cascade.levels))
            if cascade.n_bytes + layout.n_bytes > max_bytes:
                raise ValueError(
                    f"the cascade needs over {max_bytes} bytes; split the list"
                )
            level = (layout, layout.fill(included))
            false_positives = BloomCascade((level,)).select(excluded)
            if not cascade.levels:
                false_positives = stage(false_positives.distinct()).join(
                    included, "key", "left_anti"
                )
            cascade, excluded, fpp = (
                BloomCascade((*cascade.levels, level)),
                included,
                LATER_LEVEL_FPP,
            )
            included, n_included = stage_with_metric(false_positives)
    return cascade
