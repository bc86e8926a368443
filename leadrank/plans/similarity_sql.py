"""DuckDB SQL for exact brute-force nearest-neighbour search. Only for validating small tables."""

from leadrank.plans.features_sql import FEATURES, SPLIT_CTE, select_prepared

_FEATURE_VECTOR = ", ".join(
    f"coalesce({feature}, avg({feature}) FILTER (NOT is_holdout) OVER (), 0)"
    for feature in FEATURES.split(", ")
)

NEAREST_NEIGHBOURS = f"""
WITH {SPLIT_CTE},
points AS (SELECT id, is_holdout, [{_FEATURE_VECTOR}] AS point FROM ({select_prepared("flagged", "training")})),
pairs AS (
    SELECT one.id, other.id AS neighbour_id, list_distance(one.point, other.point) AS distance
    FROM points AS one JOIN points AS other ON one.is_holdout AND NOT other.is_holdout),
best AS (
    SELECT id, min_by({{'neighbour_id': neighbour_id, 'distance': distance}},
                      (round(distance, 9), neighbour_id), 8) AS found
    FROM pairs GROUP BY id)
SELECT id, generate_subscripts(found, 1)::INT AS place, unnest(found, recursive := true)
FROM best"""

WIDE_VECTOR_NEIGHBOURS = """
WITH vectors AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS point FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64),
pairs AS (
    SELECT one.vec_id, other.vec_id AS neighbour_id,
           list_distance(one.point, other.point) AS distance
    FROM vectors AS one JOIN vectors AS other ON one.vec_id <> other.vec_id)
SELECT vec_id,
       (row_number() OVER (PARTITION BY vec_id ORDER BY round(distance, 9), neighbour_id))::INT
           AS place,
       neighbour_id, distance
FROM pairs QUALIFY place <= 8"""
