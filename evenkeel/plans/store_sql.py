"""DuckDB reference queries for the plans that inspect and refresh the vector store."""

from evenkeel.plans.inputs_sql import (
    UPSERTED_STORE_CTES,
    UPDATED_MEMBERS_CTES,
    IS_VALID_VECTOR,
    variance_expr,
)

VECTOR_DIMENSION = f"""
SELECT pool_id, count(*) AS vectors, count(v) AS usable,
       min(len(v))::INT AS min_length, max(len(v))::INT AS max_length,
       min(list_min(v)) AS min_element, max(list_max(v)) AS max_element,
       count(DISTINCT len(v)) > 1 AS ragged
FROM (SELECT pool_id, CASE WHEN {IS_VALID_VECTOR} THEN vec END AS v FROM pool_vectors)
GROUP BY pool_id
"""

VECTOR_VARIANCE = f"""
SELECT vec_id, len(vec)::INT AS vec_length,
       CASE WHEN len(vec) = 0 THEN 0 WHEN {IS_VALID_VECTOR} THEN list_sum(vec) END::BIGINT AS total,
       CASE WHEN len(vec) = 0 THEN 0 WHEN {IS_VALID_VECTOR} THEN {variance_expr("vec")} END AS var
FROM pool_vectors
"""

EXPORT_VECTOR_FILES = f"""
SELECT vec_id, pool_id,
       CASE WHEN ({IS_VALID_VECTOR}) IS NOT TRUE THEN 'bad_vector'
            WHEN vec_id = '' OR regexp_matches(vec_id, '[,"\\r\\n]') THEN 'bad_id'
            ELSE 'written' END AS status,
       CASE WHEN status = 'written' THEN vec_id || ',' || array_to_string(vec, ';') END AS raw_line
FROM pool_vectors
"""

UPSERT_VECTOR_CHANGES = f"""
WITH {UPSERTED_STORE_CTES}
SELECT vec_id, pool_id,
       CASE WHEN len(vec) = 0 THEN ''
            ELSE array_to_string(list_transform(vec, lambda e: coalesce(e::VARCHAR, 'null')), ';')
       END AS elements,
       change_id
FROM changed_store
"""

APPLY_VECTOR_UPDATES = f"""
WITH {UPDATED_MEMBERS_CTES}
SELECT id AS vec_id, grp AS pool_id, applied, array_to_string(vec, ';') AS elements FROM updated
"""

UPDATE_FEED_AUDIT = f"""
SELECT arrived_at::DATE AS arrival_day,
       CASE WHEN vec_id IS NULL OR pos IS NULL OR amount IS NULL THEN 'incomplete'
            WHEN pool_id IS NULL THEN 'unknown_vector'
            WHEN usable IS NOT TRUE THEN 'bad_vector'
            WHEN pos < 0 OR pos >= len THEN 'bad_position'
            ELSE 'ok' END AS status,
       count(*) AS deliveries, count(DISTINCT update_id) AS updates,
       count(DISTINCT update_id) FILTER (arrived_at > event_at + INTERVAL 24 HOURS) AS late
FROM vector_updates
LEFT JOIN (SELECT vec_id, pool_id, len(vec) AS len, {IS_VALID_VECTOR} AS usable FROM pool_vectors)
USING (vec_id)
GROUP BY ALL
"""

EVENT_ACTIVITY_VECTORS = f"""
WITH hours AS (
  SELECT user_id, (isodow(ts) - 1) * 24 + hour(ts) AS pos, count(DISTINCT event_id) AS events
  FROM events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL
  GROUP BY ALL),
weeks AS (
  SELECT user_id, list(coalesce(events, 0) ORDER BY pos) AS vec
  FROM (FROM (SELECT DISTINCT user_id FROM hours), range(168) AS week(pos))
  LEFT JOIN hours USING (user_id, pos)
  GROUP BY user_id)
SELECT user_id, 'u' || user_id || ',' || array_to_string(vec, ';') AS raw_line,
       {variance_expr("vec")} AS var
FROM weeks
"""
