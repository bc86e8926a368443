"""Find repeats in word sequences using a suffix tree partitioned into independent subtrees.

Suffixes with a common prefix form one subtree. Each prefix starts at one symbol and is extended
while it matches too many suffixes. The prefixes are then partitioned into groups that fit in a
task's memory (as in ERA, Mansour et al. 2011). A task represents its subtrees as sorted leaves
plus the longest common prefix (LCP) length of each adjacent pair.

Every leaf below an internal node at the minimum repeat length is a repeat, so the tree is
truncated at that depth. This lets a suffix be shuffled without its text: it is encoded as at most
five symbols, each the 64-bit fingerprint of a word n-gram.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadrank.llm import arrays
from leadrank.llm.staging import stage
from leadrank.llm.texts import map_slices, phrase_fingerprints
from leadrank.session import shuffle_partitions
from leadrank.sources.scratch import scratch_scope

MAX_SYMBOLS = 5
SUFFIXES_PER_GROUP = 100_000
# Upper bound on the number of hot prefixes sent to every task, at 8 bytes each.
MAX_HOT_PREFIXES = 4_000_000
_SHUFFLE_BLOCK_SCHEMA = "to int, records binary"
_POSITION_DTYPE = np.dtype([("sequence", np.int64), ("start", np.int32)])


def find_repeated_spans(
    sequences_df: DataFrame,
    n_words: int,
    window: int,
    suffixes_per_group: int = SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Return the repeats of at least ``window`` words as ``(sequence, spans)`` rows.

    ``sequences_df`` has a unique id ``sequence``, word fingerprints ``words`` and an occurrence
    count ``copies``; ``n_words`` is the total length of the sequences. Each span ``(start, end)``
    is a word range covering a maximal repeat, or several overlapping or adjacent ones.
    """
    tree = _SuffixTree(window)
    n_tasks = shuffle_partitions(sequences_df.sparkSession)
    n_groups = n_tasks * max(1, math.ceil(n_words / suffixes_per_group / n_tasks))
    # Repeated leaves are emitted without their symbols, so more fit in a bucket of the same size.
    n_buckets = max(
        1,
        math.ceil(
            n_words / suffixes_per_group * _POSITION_DTYPE.itemsize / tree.leaf.itemsize
        ),
    )
    limit = max(1, n_words // (4 * n_groups), n_words * MAX_SYMBOLS // MAX_HOT_PREFIXES)
    hot_prefixes = tree.crowded_prefixes(sequences_df, limit)

    def partition_suffixes(batch: pa.RecordBatch) -> Mapping:
        return tree.deal(batch, hot_prefixes, n_groups)

    def find_repeated_leaves(group: pa.Table) -> pa.Table:
        return tree.deep_leaves(group, n_buckets)

    def merge_spans(bucket: pa.Table) -> pa.Table:
        return tree.chain(bucket)

    blocks_df = map_slices(
        sequences_df, "words", partition_suffixes, _SHUFFLE_BLOCK_SCHEMA
    ).repartitionById(n_tasks, "to")
    buckets = (
        blocks_df.groupBy("to")
        .applyInArrow(find_repeated_leaves, _SHUFFLE_BLOCK_SCHEMA)
        .groupBy("to")
    )
    return buckets.applyInArrow(
        merge_spans, "sequence long, spans array<struct<start: int, end: int>>"
    )


def _build_shuffle_blocks(
    records: np.ndarray, keys: np.ndarray, n_destinations: int
) -> Mapping:
    """Partition records by key and pack them into one row per destination."""
    destinations = (keys % n_destinations).astype(np.int32)
    order = np.argsort(destinations, kind="stable")
    run_starts, run_lengths = arrays.find_runs(destinations[order])
    return {
        "to": destinations[order[run_starts]],
        "records": arrays.to_binary_array(records[order], run_lengths),
    }


def _prefix_keys(symbols: np.ndarray) -> np.ndarray:
    """Hash every prefix of each row, shortest first. The keys are only used for partitioning."""
    keys = symbols.copy()
    for length in range(1, symbols.shape[1]):
        keys[:, length] = arrays.mix64(
            keys[:, length - 1] * arrays.GOLDEN_GAMMA + symbols[:, length]
        )
    return keys


def _isin_sorted(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_keys, keys, "right") > np.searchsorted(
        sorted_keys, keys
    )


@dataclass(frozen=True)
class _SuffixTree:
    window: int

    @property
    def phrase(self) -> int:
        return math.ceil(self.window / MAX_SYMBOLS)

    @property
    def phrase_starts(self) -> np.ndarray:
        return np.minimum(
            np.arange(0, self.window, self.phrase), self.window - self.phrase
        )

    @property
    def leaf(self) -> np.dtype:
        symbols_field = ("symbols", np.uint64, (len(self.phrase_starts),))
        return np.dtype([symbols_field, *_POSITION_DTYPE.descr, ("twin", bool)])

    def leaves(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return a leaf per suffix of at least ``window`` words. ``twin`` flags known duplicates."""
        words, lengths = arrays.from_binary_array(batch["words"], np.uint64)
        counts = np.maximum(lengths - self.window + 1, 0)
        positions = arrays.concat_ranges(
            arrays.lengths_to_offsets(lengths)[:-1], counts
        )
        leaves = np.empty(len(positions), self.leaf)
        ngrams = phrase_fingerprints(words, self.phrase)
        leaves["symbols"] = ngrams[positions[:, None] + self.phrase_starts]
        leaves["sequence"] = batch["sequence"].to_numpy().repeat(counts)
        leaves["start"] = arrays.concat_ranges(0, counts)
        leaves["twin"] = (batch["copies"].to_numpy() > 1).repeat(counts)
        return leaves

    def crowded_prefixes(self, sequences_df: DataFrame, limit: int) -> np.ndarray:
        """Return sorted keys of the hot prefixes, of any length, shared by over ``limit`` suffixes."""

        def find_hot_keys(parent_keys: np.ndarray | None) -> np.ndarray:
            def count_prefixes(batch: pa.RecordBatch) -> Mapping:
                symbols = self.leaves(batch)["symbols"]
                keys = symbols[:, 0]
                if parent_keys is not None:
                    keys = _prefix_keys(symbols[_isin_sorted(keys, parent_keys)])
                keys, counts = np.unique(keys, return_counts=True)
                return {"key": keys.view(np.int64), "n": counts}

            counts_df = map_slices(
                sequences_df, "words", count_prefixes, "key long, n long"
            )
            hot_keys_df = (
                counts_df.groupBy("key")
                .agg(F.sum("n").alias("n"))
                .filter(f"n > {limit}")
            )
            with scratch_scope():
                return np.sort(
                    stage(hot_keys_df).toArrow()["key"].to_numpy().view(np.uint64)
                )

        hot_first_symbols = find_hot_keys(None)
        return (
            find_hot_keys(hot_first_symbols)
            if len(hot_first_symbols)
            else hot_first_symbols
        )

    def deal(
        self, batch: pa.RecordBatch, hot_prefixes: np.ndarray, n_groups: int
    ) -> Mapping:
        """Partition suffixes into groups by their shortest prefix that is not hot.

        A prefix that is still hot at full depth is itself a repeat. Its leaves need no
        comparison, so their keys are salted to spread them across all groups.
        """
        leaves = self.leaves(batch)
        keys = leaves["symbols"][:, 0].copy()
        hot_rows = np.flatnonzero(_isin_sorted(keys, hot_prefixes))
        prefixes = _prefix_keys(leaves["symbols"][hot_rows])
        is_hot = _isin_sorted(prefixes, hot_prefixes)
        keys[hot_rows] = prefixes[np.arange(len(hot_rows)), is_hot.argmin(axis=1)]
        repeated_rows = hot_rows[is_hot.all(axis=1)]
        leaves["twin"][repeated_rows] = True
        salt = arrays.mix64(leaves["sequence"][repeated_rows].astype(np.uint64))
        keys[repeated_rows] = salt + leaves["start"][repeated_rows].astype(np.uint64)
        return _build_shuffle_blocks(leaves, keys, n_groups)

    def deep_leaves(self, group: pa.Table, n_buckets: int) -> pa.Table:
        """Build a group's subtrees and return repeated leaf positions, bucketed by sequence."""
        leaves, _ = arrays.from_binary_array(
            group["records"].combine_chunks(), self.leaf
        )
        order = np.lexsort(leaves["symbols"].T[::-1])
        symbols = leaves["symbols"][order]
        lcp_lengths = np.logical_and.accumulate(
            symbols[1:] == symbols[:-1], axis=1
        ).sum(axis=1)
        full_matches = np.flatnonzero(lcp_lengths == symbols.shape[1])
        is_repeated = leaves["twin"].copy()
        is_repeated[order[full_matches]] = is_repeated[order[full_matches + 1]] = True

        positions = leaves[is_repeated][list(_POSITION_DTYPE.names)].astype(
            _POSITION_DTYPE
        )
        return pa.table(
            _build_shuffle_blocks(
                positions,
                arrays.mix64(positions["sequence"].astype(np.uint64)),
                n_buckets,
            )
        )

    def chain(self, bucket: pa.Table) -> pa.Table:
        """Merge each sequence's overlapping or adjacent repeated windows into spans."""
        positions, _ = arrays.from_binary_array(
            bucket["records"].combine_chunks(), _POSITION_DTYPE
        )
        positions = positions[np.lexsort((positions["start"], positions["sequence"]))]
        sequence = positions["sequence"]
        start = positions["start"]
        run_starts, run_lengths = arrays.find_runs(
            sequence, np.cumsum(np.diff(start, prepend=0) > self.window)
        )
        ends = start[run_starts + run_lengths - 1] + self.window
        spans = pa.StructArray.from_arrays([start[run_starts], ends], ["start", "end"])
        sequence_ids, counts = np.unique(sequence[run_starts], return_counts=True)
        return pa.table(
            {"sequence": sequence_ids, "spans": arrays.to_list_array(spans, counts)}
        )
