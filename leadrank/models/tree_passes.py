"""Distributed tree training: tasks compute partial histograms, which are merged to choose splits.

A pass has the same scheduling and read overhead regardless of the number of trees, so each pass
adds a level to *all* unfinished trees, across every model, hyperparameter setting and fold. For the
same reason, a pass runs one task per core as long as the cells fit, and each task aggregates all
its shards locally before emitting results.
"""

from __future__ import annotations

import gc
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache, partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from leadrank.functions.trees import TreeBuilder
from leadrank.models.grid import Grid
from leadrank.session import ship_package

# Sizes are measured in fixed-size pieces. Past ENOUGH_SHARDS, shards grow in size instead of number,
# up to MAX_PIECES_PER_SHARD. That also caps a grid's pieces per task, unless there are few models.
CELLS_PER_PIECE = 1 << 16
ENOUGH_SHARDS = 512
MAX_PIECES_PER_SHARD = 32
SINGLE_MODEL_PIECES_PER_TASK = 128
# Number of cells a load task buffers before sorting them into one shuffle block per shard.
CELLS_PER_SORTING = 1 << 20
# Batch size that keeps the working arrays in the CPU cache.
CELLS_PER_BATCH = 24_000
# Limits on total bytes and tasks per tree for merging histograms on the driver, without a shuffle.
LOCAL_MERGE_BYTES = 32 << 20
LOCAL_MERGE_TASKS = 16
# PySpark compresses a serialized cache, which every pass would then have to decompress.
SHARD_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER


@dataclass(frozen=True)
class Shard:
    """A subset of a grid's cells, stored as arrays, and the ids of the models that train on it.

    May hold per-model ``margins`` or bootstrapped positive and total counts (``drawn``) for each
    cell. Every pass reads the full shard, so the more compact ``codes`` may replace ``bins``.
    """

    index: int
    models: tuple[int, ...]
    bins: np.ndarray | None
    n_rows: np.ndarray
    n_hits: np.ndarray
    margins: Mapping[int, np.ndarray] = field(default_factory=dict)
    drawn: Mapping[int, np.ndarray] = field(default_factory=dict)
    codes: np.ndarray | None = None

    def batches(self, max_size: int = CELLS_PER_BATCH) -> list[slice]:
        n_cells = len(self.n_rows)
        size = math.ceil(n_cells / math.ceil(n_cells / max_size))
        return [slice(start, start + size) for start in range(0, n_cells, size)]


# Maps a task's model ids and shards of one grid to a histogram per model. Shards are single-pass.
HistogramFn = Callable[
    [Sequence[int], Iterator[Shard]], Iterator[tuple[int, np.ndarray]]
]
# Histogram wire format: a bitmask of the non-zero entries, and their values.
SparseHistogram = tuple[np.ndarray, np.ndarray]


def _piece_count(grid: Grid) -> int:
    return 1 << (grid.n_cells // CELLS_PER_PIECE).bit_length()


def shard_count(grid: Grid) -> int:
    """Return a power of two based only on the data, so trees are reproducible on any cluster."""
    n_pieces = _piece_count(grid)
    return max(min(n_pieces, ENOUGH_SHARDS), n_pieces // MAX_PIECES_PER_SHARD)


def _layout(grids: Sequence[Grid], cores: int) -> tuple[int, int]:
    """Return the number of tasks per grid and the number of replicas to split the models across.

    Each task emits a histogram per model, so replicas are preferred when the models divide evenly.
    """
    largest_grid = max(grids, key=lambda grid: grid.n_cells)
    pieces_per_task = max(
        MAX_PIECES_PER_SHARD, SINGLE_MODEL_PIECES_PER_TASK // len(grids)
    )
    min_tasks = math.ceil(largest_grid.n_cells / (pieces_per_task * CELLS_PER_PIECE))
    common_divisor = math.gcd(cores, len(grids))
    task_counts = [
        cores // n_replicas
        for n_replicas in range(common_divisor, 0, -1)
        if common_divisor % n_replicas == 0
    ]
    n_tasks = next(
        (n for n in task_counts if n >= min_tasks), cores * math.ceil(min_tasks / cores)
    )
    n_tasks = min(n_tasks, shard_count(largest_grid))
    return n_tasks, max(1, min(cores // n_tasks, len(grids)))


def load_shards(grids: Sequence[Grid]) -> RDD[Shard]:
    """Cache shards for models training on ``grids[model_id]``, grouped by grid in each partition."""
    spark = grids[0].cells.sparkSession
    ship_package(spark)
    unique_grids = list(dict.fromkeys(grids))
    grid_ids = [unique_grids.index(grid) for grid in grids]
    n_tasks, n_replicas = _layout(grids, spark.sparkContext.defaultParallelism)
    # Map (grid id, shard id) to its target partitions and the model ids assigned to each.
    destinations = defaultdict(list)
    for replica, replica_models in enumerate(
        np.array_split(np.argsort(grid_ids, kind="stable"), n_replicas)
    ):
        n_assigned = 0
        for grid_id, grid_models in groupby(
            replica_models.tolist(), grid_ids.__getitem__
        ):
            model_ids = tuple(grid_models)
            for shard_id in range(shard_count(unique_grids[grid_id])):
                destinations[grid_id, shard_id].append(
                    (replica * n_tasks + n_assigned % n_tasks, model_ids)
                )
                n_assigned += 1
    return (
        reduce(
            DataFrame.union,
            map(_build_shuffle_blocks, unique_grids, range(len(unique_grids))),
        )
        .rdd.flatMap(partial(_route_shuffle_block, destinations))
        .partitionBy(n_tasks * n_replicas, int)
        .values()
        .mapPartitions(_assemble_shards)
        .persist(SHARD_STORAGE)
    )


def _build_shuffle_blocks(grid: Grid, source: int) -> DataFrame:
    """Serialize cells into per-shard blocks, one per row. Cells are distinct, so they hash evenly."""
    sharded = grid.cells.selectExpr(
        "*", f"pmod({grid.cell_hash}, {shard_count(grid)}) AS shard"
    )
    blocks = sharded.mapInArrow(
        partial(_serialize_cells, len(grid.bins), CELLS_PER_SORTING),
        "shard bigint, n_cells bigint, bins binary, counts binary, count_type string",
    )
    return blocks.withColumn("source", lit(source))


def _serialize_cells(
    n_features: int, at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cells in _coalesce_batches(batches, at_once):
        *packed_bins, n_rows, n_hits, shard_ids = (
            column.to_numpy() for column in cells.columns
        )
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(shard_ids.max())), kind="stable"
        )
        bins = np.stack(packed_bins, axis=1, dtype="<i8").view(np.uint8)
        for cell_indices in np.split(
            order, np.flatnonzero(np.diff(shard_ids[order])) + 1
        ):
            counts = np.stack([n_rows[cell_indices], n_hits[cell_indices]])
            count_type = np.min_scalar_type(counts.max())
            block = {
                "shard": int(shard_ids[cell_indices[0]]),
                "n_cells": len(cell_indices),
                "bins": bins.take(cell_indices, axis=0).T[:n_features].tobytes(),
                "counts": counts.astype(count_type).tobytes(),
                "count_type": count_type.str,
            }
            yield pa.RecordBatch.from_pylist([block])


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _route_shuffle_block(
    destinations: Mapping[tuple[int, int], list[tuple[int, tuple[int, ...]]]],
    parcel: Row,
) -> Iterator[tuple[int, Shard]]:
    bins = np.frombuffer(parcel.bins, np.uint8).reshape(-1, parcel.n_cells)
    counts = np.frombuffer(parcel.counts, parcel.count_type).reshape(2, -1)
    for partition, model_ids in destinations[parcel.source, parcel.shard]:
        yield partition, Shard(parcel.shard, model_ids, bins, *counts)


def _assemble_shards(parcels: Iterator[Shard]) -> Iterator[Shard]:
    blocks_by_shard = defaultdict(list)
    for block in parcels:
        blocks_by_shard[block.models, block.index].append(
            (block.bins, block.n_rows, block.n_hits)
        )
    for model_ids, shard_id in sorted(blocks_by_shard):
        arrays = [
            np.concatenate(parts, -1)
            for parts in zip(*blocks_by_shard.pop((model_ids, shard_id)))
        ]
        # Sort the cells so that resampling is deterministic, even across task retries.
        order = np.lexsort(arrays[0])
        yield Shard(shard_id, model_ids, *(array.take(order, -1) for array in arrays))


def grow_one_level(
    shards: RDD[Shard],
    grids: Sequence[Grid],
    saplings: Mapping[int, TreeBuilder],
    histograms: HistogramFn,
) -> dict[int, TreeBuilder]:
    """Run one pass: merge each model's partial ``histograms`` and use them to split its tree."""
    cores = shards.context.defaultParallelism
    partial_sums = shards.mapPartitions(partial(_compute_sparse_histograms, histograms))
    n_bytes = sum(
        8 * math.prod(builder.histogram_shape) for builder in saplings.values()
    )
    n_tasks = _layout(grids, cores)[0]
    if n_tasks > LOCAL_MERGE_TASKS or n_bytes * n_tasks > LOCAL_MERGE_BYTES:
        by_model = partial_sums.partitionBy(min(len(saplings), cores), int)
        return by_model.mapPartitions(partial(_grow, saplings)).collectAsMap()
    # An empty grid emits no partial sums, so pass the expected models explicitly.
    return dict(_grow(saplings, partial_sums.collect(), expected=saplings))


@cache
def _freeze_worker_gc() -> None:
    """Exclude loaded libraries from the garbage collection after each task. Runs once per worker."""
    gc.collect()
    gc.freeze()
    # Freeing a block this large raises glibc's mmap threshold, so smaller allocations reuse memory.
    np.empty(30 << 20, np.uint8)


def _compute_sparse_histograms(
    histograms: HistogramFn, shards: Iterator[Shard]
) -> Iterator[tuple[int, SparseHistogram]]:
    _freeze_worker_gc()
    for model_ids, grid_shards in groupby(shards, lambda shard: shard.models):
        for model_id, histogram in histograms(model_ids, grid_shards):
            nonzero_mask = histogram != 0
            yield model_id, (np.packbits(nonzero_mask), histogram[nonzero_mask])


def _grow(
    saplings: Mapping[int, TreeBuilder],
    partial_sums: Iterable[tuple[int, SparseHistogram]],
    expected: Iterable[int] = (),
) -> Iterator[tuple[int, TreeBuilder]]:
    merged = {
        model_id: np.zeros(saplings[model_id].histogram_shape) for model_id in expected
    }
    for model_id, (bitmask, values) in partial_sums:
        if model_id not in merged:
            merged[model_id] = np.zeros(saplings[model_id].histogram_shape)
        np.add.at(
            merged[model_id].ravel(),
            np.flatnonzero(np.unpackbits(bitmask).view(bool)),
            values,
        )
    for model_id, histogram in merged.items():
        yield model_id, saplings[model_id].grow(histogram)
