"""Size-balanced sharding of whole groups, using longest-processing-time (LPT) scheduling.

Groups are assigned, largest first, to the least loaded shard in a min-heap. Groups of equal size
are interchangeable, so the scheduler only needs the count per size: a total of ``n`` bytes has
fewer than ``sqrt(2 n)`` distinct sizes. Spark ranks the groups in the same order and looks up each
group's shard by its rank. The resulting loads match those of sequential LPT.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
)

from leadrank.llm.staging import stage
from leadrank.operators.ordering import Ordering
from leadrank.session import ship_package
from leadrank.sources.publishing import publish
from leadrank.sources.scratch import drop_materialized


def assign_shards(
    df: DataFrame, n_shards: int, group_key: Column, size: Column, sort_key: Column
) -> DataFrame:
    """Add or replace a ``shard`` column and a ``slot`` column, consecutive within each shard.

    Rows with the same ``group_key``, including null, get adjacent slots in one shard, ordered by
    ``sort_key``. A null or negative ``size`` counts as 0, and duplicate rows are each counted. Ties
    in group size go to the smaller key, and ties in shard load go to the lower shard number.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    data_columns = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    staged = stage(
        df.select(
            struct(*(df[f"`{name}`"] for name in data_columns)).alias("content"),
            struct(group_key.alias("value")).alias("key"),
            greatest(size.cast("long"), lit(0)).alias("size"),
            sort_key.alias("place"),
            monotonically_increasing_id().alias("number"),
        )
    )
    groups = stage(staged.groupBy("key").agg(F.sum("size").alias("size")))
    group_order = Ordering(groups, ["-size", "key"])
    scheduled = group_order.numbered().join(
        _build_shard_schedule(groups, n_shards), "size"
    )
    shard_expr = "shards[size(filter(last_turns, turn -> turn < position))] AS shard"
    assigned = stage(
        staged.drop("size").join(scheduled.selectExpr("key", shard_expr), "key")
    )
    slots = Ordering(assigned, ["key", "place", "number"], by=["shard"]).numbered()
    drop_materialized(staged, groups, group_order.rows, assigned)
    return slots.selectExpr("content.*", "int(shard) AS shard", "position - 1 AS slot")


def write_shards(assigned: DataFrame, path: str) -> DataFrame:
    """Publish one directory per shard, written in parallel as files of contiguous slot ranges."""
    return publish(
        assigned.sortWithinPartitions("shard", "slot"), path, partition_by=["shard"]
    )


def deal(heap: list[tuple[int, int]], size: int, count: int) -> Counter[int]:
    """Assign ``count`` equal-sized groups to a ``(load, shard)`` heap; return counts per shard.

    For large counts, shards are first filled in bulk to the highest reachable load level. This
    matches assigning groups one at a time, so only the remainder needs heap operations.
    """
    assigned: Counter[int] = Counter()
    if size == 0:
        return Counter({heap[0][1]: count})
    if count > len(heap):

        def count_groups_needed(level: int) -> dict[int, int]:
            return {
                shard: -((load - level) // size) for load, shard in heap if load < level
            }

        levels = range(heap[0][0], heap[0][0] + count * size + 1, size)
        n_reachable = bisect_right(
            levels, count, key=lambda level: sum(count_groups_needed(level).values())
        )
        assigned.update(count_groups_needed(levels[n_reachable - 1]))
        heap[:] = sorted((load + assigned[shard] * size, shard) for load, shard in heap)
    for _ in range(count - assigned.total()):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        assigned[shard] += 1
    return assigned


def _build_shard_schedule(groups: DataFrame, n_shards: int) -> DataFrame:
    """Return the target shards for each group size, and the last group rank assigned to each."""

    def schedule_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heap, offset = [(0, shard) for shard in range(n_shards)], 0
        for batch in batches:
            schedule = []
            for size, count in zip(*batch.to_pydict().values()):
                assigned = deal(heap, size, count)
                last_ranks = [offset + n for n in accumulate(assigned.values())]
                schedule.append(
                    {"size": size, "shards": list(assigned), "last_turns": last_ranks}
                )
                offset += count
            yield pa.RecordBatch.from_pylist(schedule)

    ship_package(groups.sparkSession)
    counts = (
        groups.groupBy("size").count().repartition(1).sortWithinPartitions(desc("size"))
    )
    return counts.mapInArrow(
        schedule_groups, "size long, shards array<long>, last_turns array<long>"
    )
