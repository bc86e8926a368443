"""Bin-pack tokenized documents into training sequences, splitting only those that exceed capacity.

A sequence holds at most two pieces longer than a third of its capacity, so placing these is a
matching problem: the longest is paired with the longest one that still fits. Smaller pieces are
then placed by best-fit decreasing. Pieces are hash-partitioned into pools of bounded size that are
packed independently; each pool reflects the corpus's length distribution. The least-filled
sequences of several pools are then merged into a new pool and repacked, until one pool remains.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct

from leadrank.llm import arrays
from leadrank.llm.staging import stage, stage_with_metric
from leadrank.llm.texts import map_slices
from leadrank.llm.tokens import TOKEN_DTYPE, library_encoder, broadcast_tokenizer
from leadrank.session import ship_package

CAPACITY = 4096
PIECES_PER_POOL = 25_000
POOLS_PER_MERGE = 16


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``, where ``ids`` holds little-endian unsigned
    32-bit integers. A null or empty text yields only the EOS token. Every row is treated as a
    document, even if its id is null or duplicated; other columns are dropped.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(batch: pa.RecordBatch) -> Mapping:
        encoded = library_encoder(tokenizer_broadcast.value).encode(batch["text"])
        token_ids, token_counts = arrays.from_binary_array(encoded, TOKEN_DTYPE)
        token_ids = np.insert(token_ids, np.cumsum(token_counts), eos_id)
        piece_counts = token_counts // capacity + 1
        rows = arrays.lengths_to_row_indices(piece_counts)
        piece_indices = arrays.concat_ranges(0, piece_counts)
        lengths = np.minimum(
            token_counts[rows] + 1 - piece_indices * capacity, capacity
        )
        return {
            "doc_id": batch["doc_id"].take(rows),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": arrays.to_binary_array(token_ids, lengths),
        }

    texts = docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "make_valid_utf8(text) AS text"
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(texts, "text", tokenize_and_split, schema)


def pack(
    pieces: DataFrame, capacity: int = CAPACITY, pool_pieces: int = PIECES_PER_POOL
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset``, replacing any such columns.

    Pools are packed on ``length`` alone, without shuffling the payload to them. A null length is
    treated as zero; a length that is negative or exceeds the capacity raises an error.
    """
    numbered_pieces = pieces.drop("sequence_id", "offset").selectExpr(
        "struct(*) AS content",
        "coalesce(bigint(length), 0) AS length",
        "monotonically_increasing_id() AS number",
    )
    staged_pieces, n_pieces = stage_with_metric(numbered_pieces)
    n_pools = max(1, math.ceil(n_pieces / pool_pieces))

    def build_assignments(
        pool: pa.Table, sequence_ids: np.ndarray, offsets: np.ndarray
    ) -> pa.Table:
        needs_repack = _select_pieces_to_repack(
            sequence_ids,
            pool["length"].to_numpy(),
            capacity,
            pool_pieces // POOLS_PER_MERGE,
        )
        columns = {name: pool[name] for name in ("pool", "number", "length")}
        return pa.table(
            {
                **columns,
                "sequence_id": sequence_ids,
                "offset": offsets,
                "loose": needs_repack,
            }
        )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("number")
        sequence_indices, offsets = place(pool["length"].to_pylist(), capacity)
        return build_assignments(
            pool, sequence_indices * n_pools + pool["pool"][0].as_py(), offsets
        )

    def repack_pool(pool: pa.Table) -> pa.Table:
        """Repack using the existing sequence ids, or keep the current packing if more are needed."""
        pool = pool.sort_by("number")
        sequence_indices, offsets = place(pool["length"].to_pylist(), capacity)
        sequence_ids = np.unique(pool["sequence_id"].to_numpy())
        if sequence_indices.max() >= len(sequence_ids):
            return build_assignments(
                pool, pool["sequence_id"].to_numpy(), pool["offset"].to_numpy()
            )
        return build_assignments(pool, sequence_ids[sequence_indices], offsets)

    ship_package(pieces.sparkSession)
    pools = staged_pieces.selectExpr(
        f"pmod(xxhash64(number), {n_pools}) AS pool", "number", "length"
    )
    schema = "pool long, number long, length long, sequence_id long, offset long, loose boolean"
    current = pools.groupBy("pool").applyInArrow(pack_pool, schema)
    finalized = []
    n_active_pools = n_pools
    while n_active_pools > 1:
        current = stage(current)
        n_active_pools = math.ceil(n_active_pools / POOLS_PER_MERGE)
        finalized.append(current.filter("NOT loose"))
        merged_pools = current.filter("loose").withColumn(
            "pool", col("pool") % n_active_pools
        )
        current = merged_pools.groupBy("pool").applyInArrow(repack_pool, schema)
    assignments = reduce(DataFrame.union, finalized, current).select(
        "number", "sequence_id", "offset"
    )
    return staged_pieces.join(assignments, "number").select(
        "content.*", "sequence_id", "offset"
    )


def _select_pieces_to_repack(
    sequence_ids: np.ndarray, lengths: np.ndarray, capacity: int, piece_quota: int
) -> np.ndarray:
    """Return a mask of pieces to repack, selecting whole underfilled sequences, least filled first.

    Selection stops once the piece count exceeds ``piece_quota``, this pool's share of the next pool.
    """
    _, sequence_indices, piece_counts = np.unique(
        sequence_ids, return_inverse=True, return_counts=True
    )
    sequence_lengths = np.bincount(sequence_indices, lengths)
    order = np.argsort(sequence_lengths, kind="stable")
    is_selected = (
        arrays.lengths_to_offsets(piece_counts[order])[:-1] <= piece_quota
    ) & (sequence_lengths[order] < capacity)
    return np.isin(sequence_indices, order[is_selected])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``doc_ids`` and ``offsets``, ordered by offset."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (whole, ids) -> concat(whole, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def place(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack one pool and return each piece's sequence index and offset."""
    if not all(0 <= length <= capacity for length in lengths):
        raise ValueError(f"a piece's length must be between 0 and {capacity}")
    sequence_indices, offsets = np.zeros((2, len(lengths)), np.int64)
    sequence_lengths: list[int] = []

    def assign_piece(piece: int, sequence: int) -> None:
        if sequence == len(sequence_lengths):
            sequence_lengths.append(0)
        sequence_indices[piece], offsets[piece] = sequence, sequence_lengths[sequence]
        sequence_lengths[sequence] += lengths[piece]

    sorted_pieces = sorted(range(len(lengths)), key=lengths.__getitem__)
    n_small = bisect_right(sorted_pieces, capacity // 3, key=lengths.__getitem__)
    large_pieces = sorted_pieces[n_small:]
    while large_pieces:
        assign_piece(large_pieces.pop(), len(sequence_lengths))
        if n_fitting := bisect_right(
            large_pieces, capacity - sequence_lengths[-1], key=lengths.__getitem__
        ):
            assign_piece(large_pieces.pop(n_fitting - 1), len(sequence_lengths) - 1)

    free_space = sorted(
        (capacity - used, sequence) for sequence, used in enumerate(sequence_lengths)
    )
    for piece in reversed(sorted_pieces[:n_small]):
        best_fit = bisect_left(free_space, (lengths[piece], 0))
        sequence = (
            free_space.pop(best_fit)[1]
            if best_fit < len(free_space)
            else len(sequence_lengths)
        )
        assign_piece(piece, sequence)
        insort(free_space, (capacity - sequence_lengths[sequence], sequence))
    return sequence_indices, offsets
