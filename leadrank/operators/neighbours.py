"""A k-nearest-neighbour join using spatial partitioning.

1. Duplicate points are limited to the ``k`` lowest ids; the others can never be selected.
2. Space is partitioned into cells with similar point counts, and points into bounded *blocks*.
3. Each query searches one block of its own cell, its *home block*, to get a search radius.
4. Only queries whose radius intersects other cells, and one of the *bounding balls* around the
   points there, search those cells' blocks and merge the results.

Points and queries are assigned to blocks once, and a block is stored and shuffled as one serialized
row. A task holds one block and a similar number of queries; hot blocks are replicated. With
low-dimensional or clustered data, a query searches one or two blocks. Otherwise pruning degrades,
as it must for any exact search, and the work becomes blockwise matrix multiplication that emits
only the top ``k`` results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, explode, expr, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadrank.functions.geometry import (
    DISTANCE_SCALE,
    RELATIVE_ERROR,
    KDTree,
    group_by_key,
    nearest_in_block,
    compute_centroids,
    pad_radius,
)
from leadrank.session import ship_package, shuffle_partitions
from leadrank.sources.scratch import (
    drop_materialized,
    broadcast_or_materialize,
    materialize,
    materialize_with_metrics,
)

# Per-task memory limits, in vector elements.
BLOCK_VALUES = 1 << 21
QUERY_VALUES = 1 << 21
MIN_BLOCK_POINTS = 256
# The broadcast spatial index is built from at most this many sampled vector elements.
SAMPLE_VALUES = 1 << 24
SAMPLES_PER_CELL = 32
BALLS_PER_CELL = 16
# Blocks and neighbour lists make up most of the data the join writes, so use strong compression.
CODEC = "zstd"


@dataclass(frozen=True)
class BlockMap:
    """Spatial index mapping cells to blocks. Oversized cells are split into blocks by id hash.

    Each point lies within the radius of its cell's nearest centre. The centres come from a sample,
    but the ``radii`` are computed from all points.
    """

    cells: KDTree
    first_block: np.ndarray
    n_blocks: np.ndarray
    block_points: int
    centres: np.ndarray
    radii: np.ndarray | None = None

    @classmethod
    def sampled(cls, points: DataFrame, n_points: int, dimensions: int) -> BlockMap:
        points_per_task = (
            n_points // points.sparkSession.sparkContext.defaultParallelism
        )
        block_points = max(
            MIN_BLOCK_POINTS, min(BLOCK_VALUES // dimensions, points_per_task)
        )
        max_fraction = SAMPLE_VALUES / dimensions / max(n_points, 1)
        fraction = min(1.0, 4 * SAMPLES_PER_CELL / block_points, max_fraction)
        sample = _vectors_to_matrix(
            points.select("vector").sample(fraction, seed=0).toArrow(), dimensions
        )
        tree = KDTree.around(
            sample, max(SAMPLES_PER_CELL, int(block_points * fraction))
        )
        estimated_counts = (
            np.bincount(tree.home(sample), minlength=len(tree.left)) / fraction
        )
        n_blocks = np.maximum(
            np.ceil(estimated_counts / block_points).astype(np.int64), 1
        )
        centres = np.zeros((len(tree.left), BALLS_PER_CELL, dimensions))
        for cell_id, cell_vectors in group_by_key(tree.home(sample), sample).items():
            centres[cell_id] = compute_centroids(cell_vectors, BALLS_PER_CELL)
        return cls(
            tree, np.cumsum(n_blocks) - n_blocks, n_blocks, block_points, centres
        )

    def home(self, vectors: np.ndarray, id_hashes: np.ndarray) -> np.ndarray:
        cell_ids = self.cells.home(vectors)
        return self.first_block[cell_ids] + id_hashes % self.n_blocks[cell_ids]

    def to_centres(self, vectors: np.ndarray, cell_ids: np.ndarray) -> np.ndarray:
        """Return the distance from each vector to every centre of its corresponding cell."""
        deltas = (
            vectors - self.centres[cell_ids, ball_id]
            for ball_id in range(self.centres.shape[1])
        )
        return np.sqrt(
            np.stack([np.einsum("ij,ij->i", delta, delta) for delta in deltas], axis=1)
        )

    def others_within(
        self, vectors: np.ndarray, radius: np.ndarray, home_block_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the blocks within each query's radius, excluding its home block.

        Each batch is a tuple of (query indices, block ids, distance lower bounds).
        """
        for query_idx, cell_ids, lower_bounds in self.cells.within(vectors, radius):
            has_other_blocks = (self.n_blocks[cell_ids] > 1) | (
                self.first_block[cell_ids] != home_block_ids[query_idx]
            )
            query_idx = query_idx[has_other_blocks]
            cell_ids = cell_ids[has_other_blocks]
            lower_bounds = lower_bounds[has_other_blocks]
            ball_distances = (
                self.to_centres(vectors[query_idx], cell_ids) * (1 - RELATIVE_ERROR)
                - self.radii[cell_ids]
            )
            lower_bounds = np.fmax(lower_bounds, ball_distances.min(axis=1))
            in_radius = lower_bounds <= radius[query_idx]
            for offset in range(self.n_blocks[cell_ids].max(initial=0)):
                block_ids = self.first_block[cell_ids] + offset
                mask = (
                    in_radius
                    & (offset < self.n_blocks[cell_ids])
                    & (block_ids != home_block_ids[query_idx])
                )
                yield query_idx[mask], block_ids[mask], lower_bounds[mask]


def with_neighbours(
    queries_df: DataFrame,
    points: DataFrame,
    dimensions: int,
    k: int,
    min_recall: float = 1.0,
) -> DataFrame:
    """Replace each query's ``vector`` with ``neighbours``, its ``k`` nearest points in order.

    Both inputs must have a unique bigint ``id`` and a ``vector`` of finite doubles. A neighbour is
    a struct of ``distance``, ``id`` and the points' other columns. Neighbours are sorted by
    Euclidean distance rounded to nine decimals, then by id.

    With ``min_recall`` below 1, the queries with the fewest unverified neighbours skip the second
    pass, as long as recall over all returned neighbours is guaranteed to meet that minimum.
    """
    spark = queries_df.sparkSession
    ship_package(spark)
    points, metrics = materialize_with_metrics(
        _limit_duplicate_points(points, dimensions, k), n="count(*)"
    )
    search = _NeighbourSearch(
        BlockMap.sampled(points, metrics["n"], dimensions), points, dimensions, k
    )
    drop_materialized(points)

    first_pass_df = search.at_home(queries_df)
    needs_second_pass = col("_in_doubt") > _max_unverified_neighbours(
        first_pass_df, k, min_recall
    )
    second_pass_df = search.elsewhere(first_pass_df.where(needs_second_pass))
    passthrough_cols = [name for name in queries_df.columns if name != "vector"]
    merged_df = first_pass_df.where(needs_second_pass).join(
        second_pass_df, "id", "left"
    )
    candidates_sql = "concat(neighbours, coalesce(_further, array()))"
    sortable_sql = f"transform({candidates_sql}, near -> struct({_neighbour_sort_keys('near')}, near AS near))"
    return (
        first_pass_df.where(~needs_second_pass)
        .select(*passthrough_cols, "neighbours")
        .union(
            merged_df.selectExpr(
                *passthrough_cols, f"slice(sort_array({sortable_sql}), 1, {k}).near"
            )
        )
    )


def _limit_duplicate_points(points: DataFrame, dimensions: int, k: int) -> DataFrame:
    """Keep the ``k`` lowest ids per distinct vector, shuffling vectors only once, as sort keys."""
    element_cols = {f"_x{index}": col("vector")[index] for index in range(dimensions)}
    elements_sql = ", ".join(element_cols)
    # With the hash as the leading key, the sort rarely has to compare vector elements.
    keyed_df = points.withColumns({"_hash": xxhash64("vector"), **element_cols}).drop(
        "vector"
    )
    row_number_sql = (
        f"row_number() OVER (PARTITION BY _hash, {elements_sql} ORDER BY id)"
    )
    limited_df = keyed_df.withColumn("_copy", expr(row_number_sql)).where(
        f"_copy <= {k}"
    )
    return limited_df.withColumn("vector", array(*element_cols)).select(points.columns)


def _neighbour_sort_keys(neighbour: str) -> str:
    return f"rint({neighbour}.distance * {DISTANCE_SCALE}D), {neighbour}.id"


def _max_unverified_neighbours(first: DataFrame, k: int, min_recall: float) -> int:
    """Return how many unverified neighbours a query may keep while guaranteeing ``min_recall``."""
    if min_recall >= 1:
        return 0
    query_counts = dict(first.groupBy("_in_doubt").count().collect())
    error_budget = (1 - min_recall) * k * sum(query_counts.values())
    for n_unverified in range(1, k + 1):
        error_budget -= n_unverified * query_counts.get(n_unverified, 0)
        if error_budget < 0:
            return n_unverified - 1
    return k


class _NeighbourSearch:
    """Two-pass search for one join. Task closures capture only broadcasts and constants."""

    def __init__(
        self, block_map: BlockMap, points: DataFrame, dimensions: int, k: int
    ) -> None:
        sc = points.sparkSession.sparkContext
        self._dimensions = dimensions
        self._k = k
        self._layout = to_arrow_schema(points.schema)
        self._map: Broadcast[BlockMap] = sc.broadcast(block_map)
        self._blocks = materialize(self._packed(points))
        self._map = sc.broadcast(replace(block_map, radii=self._radii()))
        neighbour_type = points.selectExpr(
            "0D AS distance", "* EXCEPT (vector)"
        ).schema.simpleString()
        self._found = f"neighbours array<{neighbour_type}>"

    def at_home(self, queries_df: DataFrame) -> DataFrame:
        """Materialize each query with its home-block ``neighbours`` and their unverified count."""
        block_map = self._map
        dimensions = self._dimensions
        k = self._k

        def search_block(query_table: pa.Table, block: pa.Table) -> list:
            vectors = _vectors_to_matrix(query_table, dimensions)
            neighbours = _find_block_neighbours(
                vectors, np.full(len(vectors), np.inf), block, k
            )
            distances = (
                neighbours.values.field("distance").to_numpy().reshape(len(vectors), -1)
            )
            has_k_neighbours = distances.shape[1] == k
            radius = (
                pad_radius(distances[:, -1])
                if has_k_neighbours
                else np.full(len(vectors), np.inf)
            )
            min_unsearched_distance = np.full(len(vectors), np.inf)
            home_block_ids = query_table["_block"].to_numpy()
            for query_idx, _, lower_bounds in block_map.value.others_within(
                vectors, radius, home_block_ids
            ):
                np.minimum.at(min_unsearched_distance, query_idx, lower_bounds)
            n_unverified = (
                pad_radius(distances) >= min_unsearched_distance[:, None]
            ).sum(axis=1)
            return [
                *query_table.columns,
                neighbours,
                radius,
                np.where(has_k_neighbours, n_unverified, k + 1),
            ]

        block_queries_df = materialize(self._placed(queries_df))
        schema = f"{block_queries_df.schema.toDDL()}, {self._found}, _radius double, _in_doubt bigint"
        # Keep the vector and radius only for queries that may need a second pass.
        second_pass_cols = {
            name: expr(f"if(_in_doubt > 0, {name}, NULL)")
            for name in ("vector", "_radius")
        }
        result_df = materialize(
            self._per_task(block_queries_df, search_block, schema).withColumns(
                second_pass_cols
            ),
            CODEC,
        )
        drop_materialized(block_queries_df)
        return result_df

    def elsewhere(self, unresolved_df: DataFrame) -> DataFrame:
        """Return the nearest neighbours outside the home block as ``_further``, per query id."""
        block_map = self._map
        dimensions = self._dimensions
        k = self._k
        bounding_balls = unresolved_df.sparkSession.sparkContext.broadcast(
            self._covers()
        )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = _vectors_to_matrix(pa.table(batch), dimensions)
                radius = batch["_radius"].to_numpy()
                home_block_ids = batch["_block"].to_numpy()
                for query_idx, block_ids, _ in block_map.value.others_within(
                    vectors, radius, home_block_ids
                ):
                    is_pruned = (
                        _distance_lower_bounds(
                            vectors[query_idx], block_ids, bounding_balls.value
                        )
                        > radius[query_idx]
                    )
                    query_idx = query_idx[~is_pruned]
                    block_ids = block_ids[~is_pruned]
                    order = np.argsort(query_idx)
                    row_idx, offsets = np.unique(query_idx[order], return_index=True)
                    candidate_blocks = pa.ListArray.from_arrays(
                        np.append(offsets, len(query_idx)), block_ids[order]
                    )
                    yield batch.take(row_idx).set_column(0, "_block", candidate_blocks)

        def search_block(query_table: pa.Table, block: pa.Table) -> list:
            vectors = _vectors_to_matrix(query_table, dimensions)
            radius = query_table["_radius"].to_numpy()
            return [
                query_table["id"],
                _find_block_neighbours(vectors, radius, block, k),
            ]

        queries_df = unresolved_df.select("_block", "id", "vector", "_radius")
        routes_schema = queries_df.withColumn("_block", array("_block")).schema
        routes_df = materialize(queries_df.mapInArrow(route_queries, routes_schema))
        block_queries_df = routes_df.withColumn("_block", explode("_block"))
        rank_sql = f"row_number() OVER (PARTITION BY id ORDER BY {_neighbour_sort_keys('near')})"
        return (
            self._per_task(block_queries_df, search_block, f"id bigint, {self._found}")
            .selectExpr("id", "explode(neighbours) AS near")
            .withColumn("place", expr(rank_sql))
            .where(f"place <= {k}")
            .groupBy("id")
            .agg(expr("collect_list(near) AS _further"))
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        block_map = self._map
        dimensions = self._dimensions

        @arrow_udf("bigint")
        def assign_home_block(vector: pa.Array, id_hashes: pa.Array) -> pa.Array:
            vectors = _vectors_to_matrix(pa.table({"vector": vector}), dimensions)
            return pa.array(block_map.value.home(vectors, id_hashes.to_numpy()))

        return rows.withColumn("_block", assign_home_block("vector", xxhash64("id")))

    def _packed(self, points: DataFrame) -> DataFrame:
        """Return one row per block with its compressed points and the ball radii covering them."""
        block_map = self._map
        dimensions = self._dimensions
        point_schema = self._layout

        def serialize_block(block: pa.Table) -> pa.Table:
            vectors = _vectors_to_matrix(block, dimensions)
            cell_id = block_map.value.cells.home(vectors[:1])
            distances = block_map.value.to_centres(vectors, cell_id)
            radii = np.full(distances.shape[1], -np.inf)
            np.maximum.at(radii, distances.argmin(axis=1), distances.min(axis=1))
            row = (
                block["_block"][:1],
                cell_id,
                [radii],
                [_serialize_points(block.select(point_schema.names))],
            )
            serialized_balls = [_cover(vectors).tobytes()]
            return pa.table(
                [*row, serialized_balls],
                ["_block", "_cell", "_radii", "_points", "_cover"],
            )

        schema = "_block bigint, _cell bigint, _radii array<double>, _points binary, _cover binary"
        return (
            self._placed(points).groupBy("_block").applyInArrow(serialize_block, schema)
        )

    def _radii(self) -> np.ndarray:
        """Return the radii indexed by cell and ball, with ``-inf`` for empty balls."""
        balls_df = self._blocks.selectExpr(
            "_cell", "posexplode(_radii) AS (ball, radius)"
        )
        cell_ids, ball_ids, max_radii = (
            balls_df.groupBy("_cell", "ball").max("radius").toArrow().columns
        )
        radii = np.full(self._map.value.centres.shape[:2], -np.inf)
        radii[cell_ids.to_numpy(), ball_ids.to_numpy()] = pad_radius(
            max_radii.to_numpy()
        )
        return radii

    def _covers(self) -> np.ndarray:
        """Collect each block's bounding balls (:func:`_cover`); empty blocks get ``-inf`` radii."""
        bounding_balls = np.zeros(
            (self._map.value.n_blocks.sum(), BALLS_PER_CELL, self._dimensions + 1)
        )
        bounding_balls[..., -1] = -np.inf
        for block_id, serialized_balls in self._blocks.select(
            "_block", "_cover"
        ).collect():
            bounding_balls[block_id] = np.frombuffer(serialized_balls).reshape(
                bounding_balls.shape[1:]
            )
        return bounding_balls

    def _per_task(
        self,
        block_queries_df: DataFrame,
        search_fn: Callable[[pa.Table, pa.Table], list],
        output_ddl: str,
    ) -> DataFrame:
        """Cogroup each block with its queries; ``search_fn`` returns the output columns.

        To limit skew, ``_salt`` distributes a hot block's queries across replicas of the block.
        """
        output_schema = StructType.fromDDL(output_ddl)
        point_schema = self._layout
        arrow_schema = to_arrow_schema(output_schema)
        query_cols = block_queries_df.columns

        def search_cogroup(
            query_table: pa.Table, serialized_blocks: pa.Table
        ) -> pa.Table:
            if not query_table.num_rows:
                return arrow_schema.empty_table()
            point_tables = [
                _deserialize_points(payload.as_py(), point_schema)
                for payload in serialized_blocks["_points"]
            ]
            block = pa.concat_tables(point_tables or [point_schema.empty_table()])
            return pa.table(
                search_fn(query_table.select(query_cols), block), schema=arrow_schema
            )

        queries_per_task = max(
            1, min(QUERY_VALUES // self._dimensions, self._map.value.block_points)
        )
        replica_counts_df = block_queries_df.groupBy("_block").agg(
            expr(f"ceil(count(*) / {queries_per_task}) AS _copies")
        )
        replica_lookup_df = broadcast_or_materialize(replica_counts_df)
        salted_queries = block_queries_df.join(replica_lookup_df, "_block").selectExpr(
            "*", "pmod(hash(id), _copies) AS _salt"
        )
        salted_blocks = self._blocks.join(replica_lookup_df, "_block").selectExpr(
            "_block", "_points", "explode(sequence(0, _copies - 1)) AS _salt"
        )
        # An explicit partition count stops AQE from coalescing by size, a poor proxy for cost here.
        spark = block_queries_df.sparkSession
        partition_cols = ["_block", "_salt"]
        n_partitions = max(
            2 * spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
        )
        salted_queries, salted_blocks = (
            df.repartition(n_partitions, *partition_cols).groupBy(partition_cols)
            for df in (salted_queries, salted_blocks)
        )
        return salted_queries.cogroup(salted_blocks).applyInArrow(
            search_cogroup, output_schema
        )


def _vectors_to_matrix(rows: pa.Table, dimensions: int) -> np.ndarray:
    return rows["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)


def _cover(vectors: np.ndarray) -> np.ndarray:
    """Return bounding balls as (centre, radius) rows. An unsampled outlier gets its own ball."""
    centres = compute_centroids(vectors, BALLS_PER_CELL)
    distances = np.stack(
        [np.linalg.norm(vectors - centre, axis=1) for centre in centres]
    )
    radii = np.full(len(centres), -np.inf)
    np.maximum.at(radii, distances.argmin(axis=0), distances.min(axis=0))
    return np.column_stack([centres, pad_radius(radii)])


def _distance_lower_bounds(
    vectors: np.ndarray, block_ids: np.ndarray, bounding_balls: np.ndarray
) -> np.ndarray:
    """Return a lower bound on each vector's distance to the points in its corresponding block."""
    lower_bounds = np.full(len(vectors), np.inf)
    for ball in bounding_balls.swapaxes(0, 1):
        centre_distances = np.linalg.norm(vectors - ball[block_ids, :-1], axis=1)
        lower_bounds = np.minimum(
            lower_bounds, centre_distances * (1 - RELATIVE_ERROR) - ball[block_ids, -1]
        )
    return lower_bounds


def _serialize_points(points: pa.Table) -> bytes:
    """Serialize to Parquet, one column per dimension, so low-cardinality features compress well."""
    table = points.drop("vector")
    for index, values in enumerate(
        _vectors_to_matrix(points, len(points["vector"][0])).T
    ):
        table = table.append_column(f"_x{index}", pa.array(values))
    sink = pa.BufferOutputStream()
    dictionary_cols = table.drop("id").column_names
    pq.write_table(table, sink, compression=CODEC, use_dictionary=dictionary_cols)
    return sink.getvalue().to_pybytes()


def _deserialize_points(content: bytes, point_schema: pa.Schema) -> pa.Table:
    table = pq.ParquetFile(pa.BufferReader(content)).read(use_threads=False)
    vectors = np.column_stack(
        [column.to_numpy() for column in table.columns[len(point_schema) - 1 :]]
    )
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1]
    points = table.append_column(
        "vector", pa.ListArray.from_arrays(offsets, vectors.ravel())
    )
    return points.select(point_schema.names)


def _find_block_neighbours(
    vectors: np.ndarray, radius: np.ndarray, block: pa.Table, k: int
) -> pa.ListArray:
    """Search a block and return one list of neighbour structs per query."""
    query_idx = np.zeros(0, int)
    point_idx = np.zeros(0, int)
    distances = np.zeros(0)
    if block.num_rows:
        points = _vectors_to_matrix(block, vectors.shape[1])
        ids = block["id"].to_numpy()
        query_idx, point_idx, distances = nearest_in_block(
            vectors, radius, points, ids, k
        )
    neighbours = (
        block.drop("vector")
        .take(point_idx)
        .add_column(0, "distance", pa.array(distances))
    )
    structs = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in neighbours.columns],
        neighbours.column_names,
    )
    offsets = np.searchsorted(query_idx, np.arange(len(vectors) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, structs)
