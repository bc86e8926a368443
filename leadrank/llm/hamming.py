"""Exact top-k Hamming search using incremental multi-index hashing (Norouzi et al. 2012).

Codes are split into ``m`` segments, each with its own hash table. Each pass looks up segment values
at exactly the current radius from the query's, then verifies the candidates on the full codes. A
code not found by radius ``r`` differs by more than ``r`` bits in every segment, so its distance is
at least ``m * (r + 1)``. A query is complete once its k-th distance is below this bound.

Each table is partitioned into *cells* by high bits; queries probe only cells within the radius.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, explode, expr, lit, struct

from leadrank.llm import arrays
from leadrank.llm.staging import stage, stage_with_metric
from leadrank.llm.texts import sliced_udf
from leadrank.llm.vectors import top_k_per_query, select_valid_vectors
from leadrank.sources.scratch import (
    drop_materialized,
    broadcast_or_materialize,
    materialize_with_metrics,
)

# Number of low segment bits a cell spans. Caps the average cell size at about 8,000 codes.
CELL_BITS = 13
QUERIES_PER_BLOCK = 256
_HITS_SCHEMA = "array<struct<distance: int, vec_id: bigint>>"


def compute_sign_codes(embeddings: DataFrame) -> DataFrame:
    """Return ``(vec_id, code)`` for each valid vector: one bit per component, set if positive."""
    byte_sql = " + ".join(
        f"if(get(embedding, at + {bit}) > 0, {128 >> bit}, 0)" for bit in range(8)
    )
    hex_sql = f"transform(sequence(0, size(embedding) - 1, 8), at -> lpad(hex({byte_sql}), 2, '0'))"
    return select_valid_vectors(embeddings).selectExpr(
        "vec_id", f"unhex(array_join({hex_sql}, '')) code"
    )


def find_nearest_codes(
    codes: DataFrame, queries: DataFrame, k: int, cell_bits: int = CELL_BITS
) -> DataFrame:
    """Return each query's exact ``k`` nearest codes as ``(query_id, rank, vec_id, distance)``.

    Both inputs need a ``vec_id`` and a binary ``code``; other columns are ignored. Self-matches are
    excluded, ties go to the smaller id, and all candidates are returned if fewer than ``k`` exist.
    Rows with nulls are dropped, duplicate ids keep the smallest code, and short codes are
    right-padded with zeros.
    """
    # Among identical codes, only the smallest ids can appear in the results.
    row_number = expr("row_number() OVER (PARTITION BY code ORDER BY vec_id)")
    candidates = (
        _deduplicate_by_id(codes)
        .withColumn("place", row_number)
        .filter(f"place <= {k + 1}")
    )
    metrics = {"n": "count(*)", "width": "coalesce(max(octet_length(code)), 0)"}
    codes, code_stats = materialize_with_metrics(candidates, **metrics)
    queries, query_stats = materialize_with_metrics(
        _deduplicate_by_id(queries), **metrics
    )
    n_bits = 8 * max(1, code_stats["width"], query_stats["width"])
    n_segments = math.ceil(n_bits / max(2, code_stats["n"].bit_length()))
    index = _MultiIndex(n_segments, math.ceil(n_bits / n_segments), cell_bits, k)

    tables = stage(
        index.in_cells(index.segmented(codes), 0, code_stats["n"], 2 << cell_bits)
    )
    pending = index.segmented(queries).withColumn("best", array().cast(_HITS_SCHEMA))
    completed, n_pending = [], query_stats["n"]
    for radius in range(index.segment_bits + 1):
        state, n_pending = stage_with_metric(
            index.widen(pending, n_pending, tables, radius), "count_if(NOT proven)"
        )
        completed.append(state.filter("proven"))
        pending = state.filter("NOT proven")
        if not n_pending:
            break
    drop_materialized(codes, queries, tables)
    hits = reduce(DataFrame.union, completed).selectExpr(
        "vec_id AS query_id", "posexplode(best)"
    )
    return hits.selectExpr("query_id", "pos + 1 AS rank", "col.vec_id", "col.distance")


def _deduplicate_by_id(codes: DataFrame) -> DataFrame:
    non_null = codes.selectExpr("CAST(vec_id AS bigint) AS vec_id", "code").dropna()
    return non_null.groupBy("vec_id").agg(F.min("code").alias("code"))


@cache
def _bit_flip_masks(n_bits: int, count: int) -> np.ndarray:
    """Return all masks of width ``n_bits`` with exactly ``count`` bits set."""
    bits = [1 << pos for pos in range(n_bits)]
    return np.array([sum(subset) for subset in combinations(bits, count)], np.int64)


@dataclass(frozen=True)
class _MultiIndex:
    n_segments: int
    segment_bits: int
    cell_bits: int
    k: int

    @property
    def low_bits(self) -> int:
        return min(self.cell_bits, self.segment_bits)

    def segmented(self, codes: DataFrame) -> DataFrame:
        """Split codes into segments round-robin, so segment lengths differ by at most one bit."""

        def split_codes(column: pa.Array) -> pa.Array:
            data, lengths = arrays.from_binary_array(column, np.uint8)
            bits = np.zeros(
                (len(lengths), self.segment_bits * self.n_segments), np.int64
            )
            bits[
                arrays.lengths_to_row_indices(8 * lengths),
                arrays.concat_ranges(0, 8 * lengths),
            ] = np.unpackbits(data)
            powers = 1 << np.arange(self.segment_bits)
            values = powers @ bits.reshape(
                len(lengths), self.segment_bits, self.n_segments
            )
            return arrays.to_list_array(
                values.ravel(), np.full(len(lengths), self.n_segments)
            )

        split_udf = sliced_udf(codes.sparkSession, split_codes, "array<long>", 64 << 10)
        return codes.select("vec_id", split_udf("code").alias("segments"))

    def in_cells(
        self, df: DataFrame, radius: int, n_rows: int, block_size: int
    ) -> DataFrame:
        """Group the rows within ``radius`` of each cell into ``(segment, cell, members)`` blocks.

        Skewed cells with more than ``block_size`` members are salted into multiple blocks.
        """
        high_bits = self.segment_bits - self.low_bits
        flip_masks = np.concatenate(
            [_bit_flip_masks(high_bits, count) for count in range(radius + 1)]
        )
        exploded = df.selectExpr(
            "vec_id", "segments", "posexplode(segments) AS (segment, value)"
        )
        assigned = exploded.withColumn("flip", explode(lit(flip_masks)))
        assigned = assigned.withColumn(
            "cell", expr(f"shiftright(value, {self.low_bits}) ^ flip")
        )
        salt = lit(0)
        if n_rows > block_size:
            skewed_cells = (
                assigned.groupBy("segment", "cell")
                .count()
                .filter(f"count > {block_size}")
            )
            assigned = assigned.join(
                broadcast_or_materialize(skewed_cells), ["segment", "cell"], "left"
            )
            salt = expr(
                f"pmod(xxhash64(vec_id), ceil(coalesce(count, 1) / {block_size}))"
            )
        members = collect_list(struct("vec_id", "segments")).alias("members")
        return (
            assigned.groupBy("segment", "cell", salt.alias("block"))
            .agg(members)
            .drop("block")
        )

    def widen(
        self, pending: DataFrame, n_pending: int, tables: DataFrame, radius: int
    ) -> DataFrame:
        """Search at ``radius``, update each query's ``best`` hits and set ``proven`` if final."""

        def probe_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for segment, _, query_block, code_block in zip(*batch.columns):
                    yield self._probe(
                        segment.as_py(), query_block.values, code_block.values, radius
                    )

        query_blocks = self.in_cells(pending, radius, n_pending, QUERIES_PER_BLOCK)
        block_pairs = query_blocks.withColumnRenamed("members", "asking").join(
            tables, ["segment", "cell"]
        )
        hits = block_pairs.mapInArrow(
            probe_batches, "query_id long, vec_id long, distance int"
        )
        nearest = top_k_per_query(hits, col("distance"), self.k).groupBy("query_id")
        new_hits = nearest.agg(collect_list(struct("distance", "vec_id")).alias("news"))
        best_sql = f"slice(sort_array(concat(best, coalesce(news, array()))), 1, {self.k}) AS best"
        merged = pending.join(new_hits, expr("vec_id = query_id"), "left")
        below_bound_sql = (
            f"get(best, {self.k - 1}).distance < {self.n_segments * (radius + 1)}"
        )
        proven_sql = f"{radius == self.segment_bits} OR coalesce({below_bound_sql}, false) AS proven"
        return merged.selectExpr("vec_id", "segments", best_sql).selectExpr(
            "*", proven_sql
        )

    def _probe(
        self,
        segment: int,
        query_block: pa.StructArray,
        code_block: pa.StructArray,
        radius: int,
    ) -> pa.RecordBatch:
        """Return each query's top k among the block's codes at exactly ``radius`` in ``segment``."""
        (query_ids, queries), (ids, codes) = (
            (ids.to_numpy(), arrays.to_matrix(values))
            for ids, values in (query_block.flatten(), code_block.flatten())
        )
        n_buckets = 1 << self.low_bits
        buckets = codes[:, segment] % n_buckets
        bucket_order = np.argsort(buckets)
        sizes = np.bincount(buckets, minlength=n_buckets)

        cell_distances = np.bitwise_count(
            (queries[:, segment] ^ codes[0, segment]) >> self.low_bits
        )
        flip_masks = [
            _bit_flip_masks(self.low_bits, radius - int(dist))
            for dist in cell_distances
        ]
        query_idx = arrays.lengths_to_row_indices([len(masks) for masks in flip_masks])
        probe_keys = (queries[query_idx, segment] % n_buckets) ^ np.concatenate(
            flip_masks
        )
        code_idx = bucket_order[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(sizes)[probe_keys], sizes[probe_keys]
            )
        ]
        query_idx = query_idx.repeat(sizes[probe_keys])

        # To avoid duplicates, emit a pair only from the first segment where its distance is lowest.
        distances = np.bitwise_count(queries[query_idx] ^ codes[code_idx])
        is_hit = (distances.argmin(axis=1) == segment) & (
            query_ids[query_idx] != ids[code_idx]
        )
        hits = (
            query_ids[query_idx[is_hit]],
            ids[code_idx[is_hit]],
            distances[is_hit].sum(1, dtype=np.int32),
        )
        order = np.lexsort((hits[1], hits[2], hits[0]))
        order = order[
            arrays.concat_ranges(0, arrays.find_runs(hits[0][order])[1]) < self.k
        ]
        return pa.record_batch(
            [column[order] for column in hits], ["query_id", "vec_id", "distance"]
        )
