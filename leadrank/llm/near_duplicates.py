"""Near-duplicate document clustering: SuperMinHash, LSH banding, verification and union-find.

Identical shingle sets are first merged into one *node*. Nodes whose signatures match in a band
share a *bucket*. A bucket's pairs are never materialised. Instead, tasks compare parity sketches in
tiles of bounded size, prune provably dissimilar pairs, and emit few candidate edges in three passes:

1. Emit only the best candidate for each node. This takes linear work and merges most duplicates.
2. Where large clusters still share a bucket, emit each node's best candidate from another cluster.
   This is also linear, and merges similar clusters before their pairs would be enumerated.
3. Search buckets that still span several clusters exhaustively, but only across clusters. Shared
   boilerplate can fill a bucket with dissimilar texts. Those nodes are re-bucketed by their rarest
   shingles (prefix filtering), so similar sets always share a bucket and the rest are separated.

Each candidate edge is verified against the two full shingle sets. No bucket is capped or skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    first,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from leadrank.llm import arrays, shingles
from leadrank.llm.components import connected_components
from leadrank.llm.staging import document_key, stage, stage_with_metric
from leadrank.llm.texts import map_slices
from leadrank.sources.scratch import keep, scratch_scope


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash settings. ``threshold`` is the minimum Jaccard similarity, read as an exact decimal.

    With 32 bands of 4 slots, a pair at 0.8 shares no bucket with a probability of 5 in 100 million.
    The last three settings bound the work and per-task memory, and don't affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 4
    block_nodes: int = 512
    large_class_nodes: int = 32
    common_shingles: int = 200_000


def find_near_duplicate_clusters(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` marks that id. Null
    texts and texts with no words match nothing. Each row is clustered by its own text, so duplicate
    rows get identical results. ``component_id`` is null only if the cluster has no non-null id.
    """
    return _with_cluster_leaders(docs, settings).selectExpr(
        "key.doc_id",
        "size AS n_shingles",
        "leader.doc_id AS component_id",
        "key.doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest id, with all its columns."""
    leaders = (
        _with_cluster_leaders(docs, settings)
        .where("key = leader")
        .select("key")
        .distinct()
    )
    keyed_docs = docs.select(document_key(docs), struct("*").alias("doc"))
    return keyed_docs.dropDuplicates(["key"]).join(leaders, "key").select("doc.*")


@scratch_scope()
def _with_cluster_leaders(docs: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Return each row's ``key``, shingle set ``size`` and ``leader`` (its cluster's smallest key)."""
    keyed_docs = docs.select(document_key(docs), "text")
    signatures = stage(_compute_signatures(keyed_docs, settings))
    distinct_sets = (
        signatures.where("size > 0")
        .groupBy("digest")
        .agg(
            F.min("key").alias("key"),
            *(first(c).alias(c) for c in ("size", "buckets", "sketch")),
        )
    )
    nodes = stage(distinct_sets.withColumn("node", monotonically_increasing_id()))
    clusters = stage(
        _with_roots(
            nodes.select("node", "digest", "key"),
            _find_component_roots(nodes, keyed_docs, settings),
        )
    )
    leaders = stage(clusters.groupBy("root").agg(F.min("key").alias("leader")))
    leader_by_digest = clusters.join(leaders, "root").select("digest", "leader")
    assignments = signatures.join(leader_by_digest, "digest", "left")
    return keep(
        stage(assignments.selectExpr("key", "size", "coalesce(leader, key) AS leader"))
    )


def _compute_signatures(keyed_docs: DataFrame, settings: MinHashConfig) -> DataFrame:
    def compute_batch_signatures(batch: pa.RecordBatch) -> Mapping:
        sets = shingles.shingle_sets(batch["text"], settings.shingle_words)
        shingle_hashes = np.concatenate(sets)
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        signatures = shingles.super_min_hash(
            shingle_hashes, sizes, settings.bands * settings.band_slots
        )
        buckets = np.arange(settings.bands, dtype=np.uint64)
        for slots in np.split(signatures, settings.band_slots, axis=1):
            buckets = arrays.mix64(buckets * arrays.GOLDEN_GAMMA + slots)
        n_buckets = np.full(len(sets), settings.bands)
        return {
            "key": batch["key"],
            "size": sizes,
            "digest": [xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets],
            "buckets": arrays.to_list_array(buckets.view(np.int64).ravel(), n_buckets),
            "sketch": shingles.parity_sketches(shingle_hashes, sizes),
        }

    key_type = keyed_docs.schema["key"].dataType.simpleString()
    schema = (
        f"key {key_type}, size long, digest binary, buckets array<long>, sketch binary"
    )
    return map_slices(keyed_docs, "text", compute_batch_signatures, schema)


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _find_component_roots(
    nodes: DataFrame, keyed_docs: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return ``(node, root)`` for each node connected to a node with a smaller id."""
    members = _find_shared_buckets(
        nodes.select("node", explode("buckets").alias("bucket"))
    )
    candidate_nodes = nodes.join(members.select("node").distinct(), "node")
    texts = keyed_docs.dropDuplicates(["key"]).join(candidate_nodes, "key")
    details = stage(texts.select("node", "size", "sketch", "text"))

    edges = _find_best_edges(
        _tiles_around_leaders(members, settings), details, settings
    )
    roots = stage(connected_components(edges))
    members = stage(_with_roots(members.select("bucket", "node"), roots))

    tiles, n_large_cluster_buckets = _tiles_for_large_clusters(members, settings)
    if n_large_cluster_buckets:
        edges, n_edges = stage_with_metric(_find_best_edges(tiles, details, settings))
        if n_edges:
            roots = stage(connected_components(roots.union(edges)))
            members = stage(_with_roots(members.select("bucket", "node"), roots))

    multi_cluster_buckets, n_oversized = _find_multi_cluster_buckets(members, settings)
    unresolved = members.join(multi_cluster_buckets.where("n_rest = 1"), "bucket")
    if n_oversized:
        oversized_members = members.join(
            multi_cluster_buckets.where("n_rest > 1"), "bucket", "left_semi"
        )
        postings = _build_prefix_filter_postings(
            details.join(oversized_members, "node", "left_semi"), settings
        )
        postings = stage(_with_roots(postings, roots))
        unresolved = unresolved.union(
            postings.join(_find_multi_cluster_buckets(postings, settings)[0], "bucket")
        )
    tiles = _tiles_between_clusters(unresolved)
    candidates = (
        _generate_candidate_pairs(tiles, details, settings, True)
        .select("node", "other")
        .distinct()
    )
    candidates, n_candidates = stage_with_metric(candidates)
    if n_candidates:
        roots = connected_components(
            roots.union(_confirmed(candidates, details, settings))
        )
    return roots


def _find_shared_buckets(postings: DataFrame) -> DataFrame:
    """Return the members of buckets with ``n`` > 1 nodes, deduplicating buckets by membership."""
    buckets = postings.groupBy("bucket").agg(
        count("*").alias("n"),
        F.min("node").alias("first"),
        bit_xor(xxhash64("node")).alias("roster"),
    )
    by_membership = buckets.where("n > 1").groupBy("n", "first", "roster")
    shared_buckets = stage(
        by_membership.agg(F.min("bucket").alias("bucket")).drop("roster")
    )
    return stage(postings.join(shared_buckets, "bucket"))


def _tiles_around_leaders(members: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Hash-partition each bucket into tiles, replicating its smallest node to every tile."""
    n_tiles = f"ceil(n / {settings.block_nodes})"
    hashed_tile = f"array(pmod(xxhash64(node, bucket), {n_tiles}))"
    tile_expr = (
        f"explode(if(node = first, sequence(0L, {n_tiles} - 1), {hashed_tile})) AS tile"
    )
    return members.selectExpr(
        "bucket", tile_expr, "node", "node AS root", "true AS asks"
    )


def _tiles_for_large_clusters(
    members: DataFrame, settings: MinHashConfig
) -> tuple[DataFrame, int]:
    """Hash-partition buckets with several large clusters; return the tiles and the bucket count."""
    cluster_sizes = members.groupBy("bucket", "root").agg(count("*").alias("size"))
    buckets = cluster_sizes.groupBy("bucket").agg(
        F.sum("size").alias("n"),
        expr(f"count_if(size >= {settings.large_class_nodes}) n_large"),
    )
    large_cluster_buckets, n_buckets = stage_with_metric(buckets.where("n_large > 1"))
    tile_expr = (
        f"pmod(xxhash64(node, bucket), ceil(n / {settings.block_nodes})) AS tile"
    )
    selected_members = members.join(large_cluster_buckets, "bucket")
    return (
        selected_members.selectExpr(
            "bucket", tile_expr, "node", "root", "true AS asks"
        ),
        n_buckets,
    )


def _find_multi_cluster_buckets(
    members: DataFrame, settings: MinHashConfig
) -> tuple[DataFrame, int]:
    """Return the distinct buckets that span several clusters, and how many are oversized.

    A bucket's largest cluster, its *core*, takes ``n_core`` blocks, and the other nodes take
    ``n_rest``. A bucket is oversized if ``n_rest`` > 1.
    """
    clusters = members.groupBy("bucket", "root").agg(
        count("*").alias("n"), bit_xor(xxhash64("node")).alias("roster")
    )
    buckets = clusters.groupBy("bucket").agg(
        F.max(struct("n", "root")).alias("core"),
        F.sum("n").alias("n"),
        bit_xor("roster").alias("roster"),
    )
    by_membership = buckets.where("n > core.n").groupBy("core", "n", "roster")
    multi_cluster_buckets = by_membership.agg(
        F.min("bucket").alias("bucket")
    ).selectExpr(
        "bucket",
        "core.root AS core_root",
        f"ceil(core.n / {settings.block_nodes}) AS n_core",
        f"ceil((n - core.n) / {settings.block_nodes}) AS n_rest",
    )
    return stage_with_metric(multi_cluster_buckets, "count_if(n_rest > 1)")


def _build_prefix_filter_postings(
    details: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Build prefix-filter postings that index each set by all but its most frequent shingles.

    Too few shingles are dropped to reach the threshold alone, so two matching sets are both indexed
    by their rarest shared shingle. Tasks hold the most frequent shingles overall and drop them
    before the shuffle. Shingles found in only one set can't produce a pair and are also dropped.
    """
    threshold = Fraction(str(settings.threshold))
    texts = stage(details.select("node", "text"))

    def get_shingle_sets(batch: pa.RecordBatch) -> list[np.ndarray]:
        sets = shingles.shingle_sets(batch["text"], settings.shingle_words)
        return [shingle_set.view(np.int64) for shingle_set in sets]

    def count_shingles(batch: pa.RecordBatch) -> Mapping:
        unique = np.unique_counts(np.concatenate(get_shingle_sets(batch)))
        return {"bucket": unique.values, "n": unique.counts}

    counts = map_slices(texts, "text", count_shingles, "bucket long, n long").groupBy(
        "bucket"
    )
    shared_shingles = stage(counts.agg(F.sum("n").alias("n")).where("n > 1"))
    top_shingles = shared_shingles.orderBy(desc("n"), "bucket").limit(
        settings.common_shingles
    )
    frequency_index = pd.Index(top_shingles.toArrow()["bucket"].to_numpy()[::-1])

    def drop_frequent_shingles(batch: pa.RecordBatch) -> Mapping:
        retained, remaining_drops = [], []
        for shingle_set in get_shingle_sets(batch):
            ranks = frequency_index.get_indexer(shingle_set)
            max_drops = math.ceil(threshold * len(shingle_set)) - 1
            n_dropped = min(max_drops, np.count_nonzero(ranks >= 0))
            retained.append(shingle_set[np.argsort(-ranks)[n_dropped:]])
            remaining_drops.append(max_drops - n_dropped)
        rows = arrays.lengths_to_row_indices(list(map(len, retained)))
        nodes = batch["node"].take(rows)
        drop_counts = np.take(remaining_drops, rows)
        return {"node": nodes, "spare": drop_counts, "bucket": np.concatenate(retained)}

    postings = map_slices(
        texts, "text", drop_frequent_shingles, "node long, spare long, bucket long"
    )
    frequency_rank = expr(
        "row_number() OVER (PARTITION BY node ORDER BY n DESC, bucket)"
    )
    ranked = postings.join(shared_shingles, "bucket").withColumn(
        "place", frequency_rank
    )
    return ranked.where("place > spare").select("node", "bucket")


def _tiles_between_clusters(members: DataFrame) -> DataFrame:
    """Build tiles covering every pair of nodes in a bucket, except pairs within its core cluster.

    A tile pairs a non-core block (the probe side, marked by ``asks``) with itself or a later block.
    """
    in_core = "root = core_root"
    node_hash = "xxhash64(node)"
    blocks = members.selectExpr(
        "bucket",
        "node",
        "root",
        f"if({in_core}, n_rest + pmod({node_hash}, n_core), pmod({node_hash}, n_rest)) AS block",
        f"explode(sequence(0L, n_rest + if({in_core}, 0, n_core) - 1)) AS partner",
    )
    tile_expr = "struct(least(block, partner) AS asking, greatest(block, partner) AS asked) AS tile"
    return blocks.selectExpr(
        "bucket", tile_expr, "node", "root", "block <= partner AS asks"
    )


def _find_best_edges(
    tiles: DataFrame, details: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return each node's edge to its best candidate across all tiles, if it passes verification."""
    best_match = max_by("other", struct("bound", -col("other"))).alias("other")
    candidates = (
        _generate_candidate_pairs(tiles, details, settings, False)
        .groupBy("node")
        .agg(best_match)
    )
    return _confirmed(candidates, details, settings)


def _generate_candidate_pairs(
    tiles: DataFrame, details: DataFrame, settings: MinHashConfig, exhaustive: bool
) -> DataFrame:
    """Return cross-cluster candidate pairs as ``(node, other, bound)`` with ``other < node``.

    Unless ``exhaustive``, emit only each node's best candidate with a smaller id in each tile.
    """
    threshold = settings.threshold - 1e-9

    def compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *scalar_fields, sketches = batch["members"].flatten().flatten()
            columns = [
                column.to_numpy(zero_copy_only=False)
                for column in (*scalar_fields, sketches)
            ]
            offsets = arrays.lengths_to_offsets(
                batch["members"].value_lengths().to_numpy()
            )
            candidates = []
            for tile in map(slice, offsets, offsets[1:]):
                nodes, roots, is_probe, sizes, sketches = (
                    column[tile] for column in columns
                )
                probe_rows = np.flatnonzero(is_probe)
                bounds = shingles.similarity_bounds(
                    sketches, sizes, probe_rows, threshold
                )
                bounds[roots[probe_rows, None] == roots] = 0
                if exhaustive:
                    probe_idx, match_idx = np.nonzero(bounds >= threshold)
                else:
                    bounds = np.tril(bounds, -1)
                    probe_idx = np.flatnonzero(bounds.max(axis=1) >= threshold)
                    match_idx = bounds[probe_idx].argmax(axis=1)
                endpoints = nodes[probe_rows[probe_idx]], nodes[match_idx]
                candidates.append(
                    (
                        np.maximum(*endpoints),
                        np.minimum(*endpoints),
                        bounds[probe_idx, match_idx],
                    )
                )
            yield pa.record_batch(
                [*map(np.concatenate, zip(*candidates))], ["node", "other", "bound"]
            )

    members = sort_array(collect_list(struct("node", "root", "asks", "size", "sketch")))
    tile_members = (
        tiles.join(details, "node")
        .groupBy("bucket", "tile")
        .agg(members.alias("members"))
    )
    return tile_members.select("members").mapInArrow(
        compare_sketches, "node long, other long, bound double"
    )


def _confirmed(
    pairs: DataFrame, details: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return the ``(node, other)`` pairs whose exact Jaccard similarity meets the threshold."""
    threshold = Fraction(str(settings.threshold))

    def verify_pairs(batch: pa.RecordBatch) -> Mapping:
        sets = [
            shingles.shingle_sets(batch[side], settings.shingle_words) for side in "ab"
        ]
        merged_pairs = [
            np.sort(np.concatenate(pair), kind="stable") for pair in zip(*sets)
        ]
        n_intersection = np.array(
            [np.count_nonzero(pair[1:] == pair[:-1]) for pair in merged_pairs], object
        )
        n_union = np.array([len(pair) for pair in merged_pairs]) - n_intersection
        is_match = (
            n_intersection * threshold.denominator >= n_union * threshold.numerator
        )
        return {name: batch[name].filter(is_match) for name in ("node", "other")}

    texts = details.select("node", "text")
    text_pairs = pairs.join(texts.toDF("other", "b"), "other").join(
        texts.toDF("node", "a"), "node"
    )
    return map_slices(text_pairs, "a", verify_pairs, "node long, other long")
