"""Approximate nearest-neighbour search by inner product, using a permutation index.

Nearby vectors rank a set of pivots in nearly the same order. Each vector is represented by its
permutation prefix (its nearest pivots, in order) and is added, with the pivot's rank, to each of
those pivots' posting lists (Amato and Savino 2008). A query reads only its own pivots' lists, ranks
the vectors by Spearman's footrule distance, and reranks the top candidates by exact score.

The number of candidates is adaptive. The index calibrates a probabilistic lower bound on the angle
for each footrule distance, and reranking stops once no remaining vector is likely to make the top k.

The index is a table of bounded-size shards, range-partitioned by nearest pivot; a skewed pivot spans
several shards. High-norm vectors can score well even at wide angles, so they go in the last shards,
which every query searches. Otherwise a query probes only the shards of its nearest pivots, with the
number of probes calibrated by an exact search of all rows for a sample of queries. Queries are
joined to shards in blocks, so neither side is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    desc,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from leadrank.llm import arrays
from leadrank.llm.staging import stage, stage_with_metric
from leadrank.llm.texts import prepare_session
from leadrank.llm.vectors import top_k_per_query, select_valid_vectors
from leadrank.sources.scratch import drop_materialized, broadcast_or_materialize

CALIBRATION_PAIRS = 1024
# Sample small angles densely: footrule distance rises fastest there, among near-duplicates.
CALIBRATION_ANGLES = np.union1d(np.linspace(0, np.pi, 49), np.geomspace(1e-5, 0.1, 20))
CALIBRATION_QUERIES = 512
HIGH_NORM_FRACTION = 0.01
_VECTORS_PER_BATCH = 1024


@dataclass(frozen=True)
class IndexConfig:
    """Settings for building and searching the index.

    Pivots are selected from at most ``sample_rows`` vectors, but every vector is indexed.
    ``coverage`` is the target probability that a true neighbour's shard is searched, calibrated on
    all rows. ``recall`` is the target probability that it is then reranked, calibrated on the sample.
    """

    n_pivots: int = 1024
    prefix_length: int = 96
    sample_rows: int = 8192
    shard_rows: int = 16_384
    block_queries: int = 1024
    coverage: float = 0.99
    recall: float = 0.98
    rerank_step: int = 512


class _Shard(NamedTuple):
    """Vectors and their inverted index. Pivot ``p`` has postings ``borders[p]:borders[p + 1]``.

    A posting holds a vector's row index and a weight of ``prefix_length`` minus the pivot's rank.
    """

    ids: np.ndarray
    vectors: np.ndarray
    borders: np.ndarray
    rows: np.ndarray
    weights: np.ndarray


_SHARD_DTYPES = _Shard(np.int64, np.float64, np.int64, np.int32, np.uint8)


class _VectorBatch(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray


@dataclass(frozen=True)
class _ShardLayout:
    """Cell-to-shard mapping. Vectors in cell ``c`` hash to positions ``borders[c]:borders[c + 1]``.

    There is one cell per pivot, plus a final cell for vectors whose norm exceeds ``usual_norm``.
    Shards cover equal-sized, contiguous ranges of positions.
    """

    pivots: np.ndarray
    usual_norm: float
    borders: np.ndarray
    n_shards: int

    def home(self, embeddings: pa.Array, hashes: pa.Array) -> pa.Array:
        cells = _assign_cells(_padded(embeddings), self.pivots, self.usual_norm)
        cell_sizes = np.maximum(np.diff(self.borders), 1)[cells]
        return pa.array(
            self._shard(self.borders[cells] + hashes.to_numpy() % cell_sizes)
        )

    def route(self, embeddings: pa.Array, n_probes: int) -> pa.Array:
        """Return disjoint ``(first, last)`` shard ranges covering each query's probed cells."""
        probed = np.sort(_nearest_pivots(_padded(embeddings), self.pivots, n_probes))
        if self.borders[-1] > self.borders[-2]:
            probed = np.column_stack([probed, np.full(len(probed), len(self.pivots))])
        first, last = (
            self._shard(offsets)[probed]
            for offsets in (self.borders, self.borders[1:] - 1)
        )
        first[:, 1:] = np.maximum(first[:, 1:], last[:, :-1] + 1)
        non_empty = first <= last
        ranges = pa.StructArray.from_arrays(
            [first[non_empty], last[non_empty]], ["first", "last"]
        )
        return arrays.to_list_array(ranges, non_empty.sum(axis=1))

    def _shard(self, positions: np.ndarray) -> np.ndarray:
        return (
            positions // max(1, math.ceil(self.borders[-1] / self.n_shards))
        ).astype(np.int32)


@dataclass(frozen=True)
class PermutationIndex:
    """A sharded index. ``ceilings`` maps footrule distances to calibrated cosine upper bounds."""

    layout: _ShardLayout
    ceilings: np.ndarray
    shards: DataFrame
    settings: IndexConfig

    @property
    def n_shards(self) -> int:
        return self.layout.n_shards

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for each query's approximate top ``k``.

        Queries follow the same schema and validation rules as the indexed table. A query never
        matches its own id. Scores are exact inner products, and ties go to the smaller id. An index
        with fewer than ``k`` candidates returns all of them.
        """
        visits = self.visits(queries, k)
        block_count = expr(
            f"ceil(count(*) / {self.settings.block_queries}) AS n_blocks"
        )
        n_blocks = broadcast_or_materialize(visits.groupBy("shard").agg(block_count))
        block = expr("pmod(xxhash64(vec_id), n_blocks) AS block")
        queries_agg = collect_list(struct("vec_id", "embedding")).alias("queries")
        query_blocks = (
            visits.join(n_blocks, "shard").groupBy("shard", block).agg(queries_agg)
        )
        replicated_shards = self.shards.join(n_blocks, "shard").selectExpr(
            "shard", "explode(sequence(0, n_blocks - 1)) AS block", "content"
        )
        pivots = self.layout.pivots
        cosine_bounds = self.ceilings
        settings = self.settings

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for query_list, content in zip(batch["queries"], batch["content"]):
                    ids, embeddings = query_list.values.flatten()
                    query_batch = _VectorBatch(ids.to_numpy(), _padded(embeddings))
                    shard = _deserialize_shard(content)
                    prefixes = _nearest_pivots(
                        query_batch.vectors, pivots, settings.prefix_length
                    )
                    yield _search_shard(
                        query_batch,
                        prefixes,
                        shard,
                        cosine_bounds,
                        k,
                        settings.rerank_step,
                    )

        joined = query_blocks.join(replicated_shards, ["shard", "block"]).select(
            "queries", "content"
        )
        hits = joined.mapInArrow(
            search_partition, "query_id long, vec_id long, score double"
        )
        top_k = top_k_per_query(hits, desc("score"), k)
        return top_k.select("query_id", "rank", "vec_id", "score")

    def visits(self, queries: DataFrame, k: int) -> DataFrame:
        """Return ``(vec_id, embedding, shard)`` for each shard a top-``k`` query searches."""
        valid_df, n_queries = stage_with_metric(select_valid_vectors(queries))
        layout = self.layout
        n_probes = self._n_probes(
            _sample_vectors(valid_df, n_queries, CALIBRATION_QUERIES), k
        )

        @arrow_udf("array<struct<first: int, last: int>>")
        def route(embeddings: pa.Array) -> pa.Array:
            return layout.route(embeddings, n_probes)

        routed = stage(valid_df.withColumn("runs", route("embedding")))
        drop_materialized(valid_df)
        ranges = routed.selectExpr("vec_id", "embedding", "inline(runs)")
        return ranges.selectExpr(
            "vec_id", "embedding", "explode(sequence(first, last)) AS shard"
        )

    def _n_probes(self, queries: _VectorBatch, k: int) -> int:
        """Estimate how many pivots to probe from the sample queries' exact neighbours in all rows.

        The result is always large enough for a query to reach ``k`` other vectors, if they exist.
        """
        layout = self.layout
        sizes = np.diff(self.layout.borders)
        min_probes = (
            int(np.searchsorted(np.sort(sizes[:-1]).cumsum() + sizes[-1], k + 1)) + 1
        )
        if not len(queries.ids) or layout.n_shards == 1:
            return min_probes

        def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for content in batch["content"]:
                    yield _find_exact_neighbours(
                        queries, _deserialize_shard(content), layout, k
                    )

        schema = "query_id long, vec_id long, score double, cell int"
        top_k = top_k_per_query(
            self.shards.mapInArrow(search_exact, schema), desc("score"), k
        )
        query_ids, cells = (
            c.to_numpy() for c in top_k.select("query_id", "cell").toArrow().columns
        )
        if not len(cells):
            return min_probes
        permutations = _nearest_pivots(
            queries.vectors, layout.pivots, len(layout.pivots)
        )
        # The high-norm cell is always searched, so give it the rank of the first probe.
        ranks = np.pad(np.argsort(permutations), [(0, 0), (0, 1)])
        probe_ranks = ranks[np.searchsorted(queries.ids, query_ids), cells]
        return max(
            min_probes, math.ceil(np.quantile(probe_ranks, self.settings.coverage)) + 1
        )


def build_index(
    embeddings: DataFrame, settings: IndexConfig = IndexConfig()
) -> PermutationIndex:
    """Index every ``(vec_id, embedding)`` row accepted by :func:`select_valid_vectors`.

    Vectors of different dimensions are zero-padded. Extra columns are ignored.
    """
    if not 0 < settings.prefix_length < 256:
        raise ValueError("a vector is posted under 1 to 255 pivots")
    prepare_session(embeddings.sparkSession)
    valid_df, n_rows = stage_with_metric(select_valid_vectors(embeddings))
    sample = _sample_vectors(valid_df, n_rows, settings.sample_rows)
    unit_vectors = _normalise(sample.vectors)
    pivots = _order_pivots_by_similarity(
        _select_farthest_first_pivots(unit_vectors, settings.n_pivots)
    )
    cosine_bounds = _calibrate_cosine_bounds(unit_vectors, pivots, settings)
    n_shards = max(1, math.ceil(n_rows / settings.shard_rows))
    norm_threshold = _estimate_norm_threshold(sample.vectors)
    offsets = arrays.lengths_to_offsets(
        _count_rows_per_cell(valid_df, pivots, norm_threshold)
    )
    layout = _ShardLayout(pivots, norm_threshold, offsets, n_shards)
    shards = stage(_build_shards(valid_df, layout, settings.prefix_length))
    drop_materialized(valid_df)
    return PermutationIndex(layout, cosine_bounds, shards, settings)


def _sample_vectors(df: DataFrame, n_rows: int, size: int) -> _VectorBatch:
    """Collect at most ``size`` vectors, sampled deterministically by id hash."""
    bucket = pmod(xxhash64("vec_id"), lit(max(n_rows, 1)))
    sampled_df = df.filter(bucket < 2 * size).orderBy(bucket, "vec_id").limit(size)
    ids, embeddings = sampled_df.toArrow().sort_by("vec_id").columns
    return _VectorBatch(ids.to_numpy(), _padded(embeddings.combine_chunks()))


def _padded(lists: pa.Array) -> np.ndarray:
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=1)))
    matrix[arrays.lengths_to_row_indices(lengths), arrays.concat_ranges(0, lengths)] = (
        lists.flatten().to_numpy()
    )
    return matrix


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(vectors, axis=1, initial=0)


def _normalise(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors
        / np.maximum(_norms(vectors), np.finfo(float).smallest_subnormal)[:, None]
    )


def _select_farthest_first_pivots(
    unit_vectors: np.ndarray, n_pivots: int
) -> np.ndarray:
    """Select pivots by farthest-first traversal, so dense clusters contribute only a few."""
    max_similarity = np.full(len(unit_vectors), -1.0)
    selected = []
    while len(selected) < n_pivots and max_similarity.min(initial=1) < 1 - 1e-12:
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[selected[-1]]
        )
    return unit_vectors[selected]


def _order_pivots_by_similarity(pivots: np.ndarray) -> np.ndarray:
    """Order pivots by greedy nearest-neighbour traversal, so similar pivots share a shard."""
    remaining = np.arange(len(pivots))
    order = []
    next_index = 0
    while len(remaining):
        order.append(remaining[next_index])
        if len(remaining := np.delete(remaining, next_index)):
            next_index = (pivots @ pivots[order[-1]])[remaining].argmax()
    return pivots[order]


def _batched_inner_products(
    vectors: np.ndarray, others: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the inner products with all of ``others``, one batch of ``vectors`` at a time."""
    n_dims = min(vectors.shape[1], others.shape[1])
    for start in range(0, len(vectors), _VECTORS_PER_BATCH):
        yield vectors[start : start + _VECTORS_PER_BATCH, :n_dims] @ others[
            :, :n_dims
        ].T


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    def select_top(products: np.ndarray) -> np.ndarray:
        if length == 1 < len(pivots):
            return products.argmax(axis=1, keepdims=True)
        return np.argsort(-products)[:, :length]

    return np.concatenate(
        [
            select_top(batch).astype(np.int32)
            for batch in _batched_inner_products(vectors, pivots)
        ]
    )


def _calibrate_cosine_bounds(
    unit_vectors: np.ndarray, pivots: np.ndarray, settings: IndexConfig
) -> np.ndarray:
    """Estimate a cosine upper bound per footrule distance by rotating samples by known angles.

    Each distance maps to the largest angle whose distance quantile is strictly below it, so the
    bound also holds between calibration angles.
    """
    length = min(settings.prefix_length, len(pivots))
    if not length:
        return np.ones(1)
    rng = np.random.default_rng(0)
    source, target = rng.choice(unit_vectors, (2, CALIBRATION_PAIRS))
    target += rng.normal(0, 1e-9, target.shape)
    orthogonal = _normalise(
        target - source * (source * target).sum(axis=1, keepdims=True)
    )

    def rank_pivots(vectors: np.ndarray) -> np.ndarray:
        ranks = np.full((len(vectors), len(pivots)), length, np.int16)
        np.put_along_axis(
            ranks, _nearest_pivots(vectors, pivots, length), np.arange(length), 1
        )
        return ranks

    angles = CALIBRATION_ANGLES
    before = rank_pivots(source)
    rotated = (
        rank_pivots(np.cos(angle) * source + np.sin(angle) * orthogonal)
        for angle in angles
    )
    quantiles = [
        np.quantile(np.abs(after - before).sum(axis=1), settings.recall)
        for after in rotated
    ]
    n_below = np.searchsorted(
        np.maximum.accumulate(quantiles), np.arange(length * (length + 1) + 1)
    )
    return np.cos(angles[np.maximum(n_below - 1, 0)])


def _estimate_norm_threshold(sample: np.ndarray) -> float:
    """Estimate the norm exceeded by ``HIGH_NORM_FRACTION`` of vectors, plus a rounding tolerance."""
    if not len(sample):
        return math.inf
    return float(
        np.quantile(_norms(sample), 1 - HIGH_NORM_FRACTION, method="lower")
    ) * (1 + 1e-6)


def _assign_cells(
    vectors: np.ndarray, pivots: np.ndarray, norm_threshold: float
) -> np.ndarray:
    """Assign each vector to its nearest pivot's cell, or to the final cell if its norm is high."""
    nearest = _nearest_pivots(vectors, pivots, 1)[:, 0]
    return np.where(_norms(vectors) > norm_threshold, len(pivots), nearest)


def _count_rows_per_cell(
    df: DataFrame, pivots: np.ndarray, norm_threshold: float
) -> np.ndarray:
    """Count the rows assigned to each cell."""

    @arrow_udf("int")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        return pa.array(_assign_cells(_padded(embeddings), pivots, norm_threshold))

    by_cell = df.select(assign_cell("embedding").alias("cell")).groupBy("cell")
    cells, counts = by_cell.count().toArrow().columns
    return np.bincount(cells.to_numpy(), counts.to_numpy(), len(pivots) + 1).astype(
        np.int64
    )


def _build_shards(df: DataFrame, layout: _ShardLayout, prefix_length: int) -> DataFrame:
    """Partition the vectors into shards and serialize each as one ``(shard, content)`` row."""

    @arrow_udf("int")
    def assign_shard(embeddings: pa.Array, hashes: pa.Array) -> pa.Array:
        return layout.home(embeddings, hashes)

    def serialize_shard(group: pa.Table) -> pa.Table:
        columns = group.sort_by("vec_id").columns
        ids, embeddings, shard = (column.combine_chunks() for column in columns)
        index = _build_inverted_index(ids, embeddings, layout.pivots, prefix_length)
        fields = [
            [field.astype(dtype).tobytes()]
            for field, dtype in zip(index, _SHARD_DTYPES)
        ]
        content = pa.StructArray.from_arrays(fields, _Shard._fields)
        return pa.table({"shard": shard[:1], "content": content})

    content_schema = ", ".join(f"{name}: binary" for name in _Shard._fields)
    by_shard = df.withColumn(
        "shard", assign_shard("embedding", xxhash64("vec_id"))
    ).groupBy("shard")
    return by_shard.applyInArrow(
        serialize_shard, f"shard int, content struct<{content_schema}>"
    )


def _build_inverted_index(
    ids: pa.Array, embeddings: pa.Array, pivots: np.ndarray, prefix_length: int
) -> _Shard:
    vectors = _padded(embeddings)
    length = min(prefix_length, len(pivots))
    nearest = _nearest_pivots(vectors, pivots, length).ravel()
    rows, ranks = np.divmod(np.argsort(nearest, kind="stable"), length)
    offsets = arrays.lengths_to_offsets(np.bincount(nearest, minlength=len(pivots)))
    return _Shard(ids.to_numpy(), vectors, offsets, rows, length - ranks)


def _deserialize_shard(content: pa.StructScalar) -> _Shard:
    fields = (
        np.frombuffer(raw.as_py(), dtype)
        for raw, dtype in zip(content.values(), _SHARD_DTYPES)
    )
    shard = _Shard(*fields)
    return shard._replace(vectors=shard.vectors.reshape(len(shard.ids), -1))


def _find_exact_neighbours(
    queries: _VectorBatch, shard: _Shard, layout: _ShardLayout, k: int
) -> pa.RecordBatch:
    """Return each query's exact top ``k`` in the shard by inner product, with their cells."""
    cells = _assign_cells(shard.vectors, layout.pivots, layout.usual_norm)
    results = []
    products = (
        scores
        for batch in _batched_inner_products(queries.vectors, shard.vectors)
        for scores in batch
    )
    for query_id, scores in zip(queries.ids, products):
        rows = np.flatnonzero(shard.ids != query_id)
        if len(rows) > k:
            rows = rows[np.argpartition(-scores[rows], k)[:k]]
        results.append(
            (np.full(len(rows), query_id), shard.ids[rows], scores[rows], cells[rows])
        )
    columns = list(map(np.concatenate, zip(*results)))
    return pa.record_batch(columns, ["query_id", "vec_id", "score", "cell"])


def _footrule_distances(prefixes: np.ndarray, shard: _Shard) -> Iterator[np.ndarray]:
    """Yield each query's footrule distances to the shard's vectors, using its pivots' postings.

    With pivots outside the prefix ranked at ``l``, the prefix length, the distance is
    ``l * (l + 1)`` minus twice the sum, over shared pivots, of the smaller of the two weights.
    """
    # Vectors in a shard share many pivots, so posting lists are fastest to read as dense rows.
    n_postings = np.diff(shard.borders)
    length = prefixes.shape[1]
    postings = np.zeros((len(n_postings), len(shard.ids)), np.uint8)
    postings[arrays.lengths_to_row_indices(n_postings), shard.rows] = shard.weights
    weights = (
        np.arange(length, 0, -1)
        .astype(np.uint8)[:, None]
        .repeat(len(shard.ids), axis=1)
    )
    for prefix in prefixes:
        overlap = np.minimum(postings[prefix], weights).sum(axis=0, dtype=np.uint16)
        yield length * (length + 1) - 2 * overlap


def _search_shard(
    block: _VectorBatch,
    prefixes: np.ndarray,
    shard: _Shard,
    cosine_bounds: np.ndarray,
    k: int,
    step: int,
) -> pa.RecordBatch:
    norms = _norms(shard.vectors)
    n_dims = min(block.vectors.shape[1], shard.vectors.shape[1])
    queries = zip(
        block.ids,
        block.vectors,
        _norms(block.vectors),
        _footrule_distances(prefixes, shard),
    )
    results = []
    for query_id, query, query_norm, footrule in queries:
        # Footrule distance only bounds the cosine; scale by both norms to bound the inner product.
        score_bounds = cosine_bounds[footrule] * norms * query_norm
        order = np.argsort(-score_bounds)
        order = order[shard.ids[order] != query_id]
        ids, scores = np.empty(0, np.int64), np.empty(0)
        for start in range(0, len(order), step):
            rows = order[start : start + step]
            if (
                len(ids) == k
                and score_bounds[rows[0]] + 1e-9 * abs(scores[-1]) < scores[-1]
            ):
                break
            ids = np.append(ids, shard.ids[rows])
            scores = np.append(
                scores, (shard.vectors[rows, :n_dims] * query[:n_dims]).sum(axis=1)
            )
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
        results.append((np.full(len(ids), query_id), ids, scores))
    return pa.record_batch(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )
