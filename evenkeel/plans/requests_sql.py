"""DuckDB reference queries for the triple request plans."""

from evenkeel.plans.inputs_sql import (
    HAS_EQUAL_LENGTHS,
    POOL_MEMBERS_CTE,
    TRIPLE_SUM_EXPR,
    IS_VALID_VECTOR,
    request_loads_cte,
    variance_expr,
)

TRIPLE_VECTOR_SUM = f"""
WITH {POOL_MEMBERS_CTE}, {request_loads_cte()}
SELECT key AS request_id, array_to_string(vec, ';') AS elements, list_max(vec) AS peak,
       (list_position(vec, peak) - 1)::INT AS peak_pos
FROM loads
"""

SQL_SUM_VAR = f"""
WITH sums AS (
  SELECT request_id, {TRIPLE_SUM_EXPR} AS vec
  FROM triple_requests
  JOIN pool_vectors x ON x.vec_id = x_id
  JOIN pool_vectors y ON y.vec_id = y_id
  JOIN pool_vectors z ON z.vec_id = z_id
  WHERE x.vec IS NOT NULL AND y.vec IS NOT NULL AND z.vec IS NOT NULL AND {HAS_EQUAL_LENGTHS})
SELECT request_id, CASE WHEN len(vec) = 0 THEN 0 WHEN {IS_VALID_VECTOR} THEN {variance_expr("vec")} END AS var
FROM triple_requests LEFT JOIN sums USING (request_id)
"""

BEST_THIRD_VECTOR = f"""
WITH {POOL_MEMBERS_CTE},
places AS (SELECT id, grp, len(vec) AS len FROM members),
asked AS MATERIALIZED (
  SELECT request_id, x_id, y_id, x.len, [x.grp, y.grp] AS pools
  FROM triple_requests JOIN places x ON x.id = x_id JOIN places y ON y.id = y_id
  WHERE x_id <> y_id AND x.len = y.len),
options AS MATERIALIZED (
  SELECT request_id, x_id, y_id, id AS z_id
  FROM asked JOIN places USING (len)
  WHERE list_contains(pools, grp) AND id NOT IN (x_id, y_id)),
scored AS (
  SELECT request_id, z_id, {variance_expr("vec")} AS var
  FROM (
    SELECT request_id, z_id, {TRIPLE_SUM_EXPR} AS vec
    FROM options
    JOIN members x ON x.id = x_id JOIN members y ON y.id = y_id JOIN members z ON z.id = z_id))
SELECT request_id, count(z_id) AS candidates, first(z_id ORDER BY scored.var, z_id) AS best_id,
       min(scored.var) AS var
FROM asked LEFT JOIN scored USING (request_id)
GROUP BY request_id
"""
