"""DuckDB reference queries for the streaming jobs' output tables after all input is processed."""

from evenkeel.plans.inputs_sql import (
    BUCKET_EXPR,
    UPSERTED_STORE_CTES,
    FILE_TRIPLES_CTES,
    FLAT_TAUS,
    MAIN_TRIPLES_CTES,
    POOL_MEMBERS_CTE,
    UPDATED_MEMBERS_CTES,
    format_counters_sql,
    exact_triples_ctes,
    hash_rows,
    request_loads_cte,
    sketch_cells_ctes,
    stored_members_cte,
    variance_expr,
)
from evenkeel.plans.sketches_sql import VARIANCE_ESTIMATE_EXPR

STREAM_FILE_SEARCH = f"""
WITH {FILE_TRIPLES_CTES}
SELECT grp AS file_name, tau, count(var) AS candidates, count(*) FILTER (var <= tau) AS n
FROM (FROM (SELECT DISTINCT file_name AS grp FROM batch_lines), {FLAT_TAUS})
LEFT JOIN triples USING (grp)
GROUP BY ALL
"""

STREAM_INCREMENTAL_SEARCH = f"""
WITH {MAIN_TRIPLES_CTES}
SELECT x AS x_line, y AS y_line, z AS z_line, x_id, y_id, z_id, var FROM triples WHERE var <= 410
"""

STREAM_REQUEST_SCORING = f"""
WITH {POOL_MEMBERS_CTE}, {request_loads_cte()}
SELECT request_id, requested_at::DATE AS request_day,
       CASE WHEN var IS NULL THEN 'invalid' WHEN var <= coalesce(tau, 410) THEN 'accepted'
            ELSE 'refused' END AS status,
       var
FROM triple_requests
LEFT JOIN (SELECT key AS request_id, {variance_expr("vec")} AS var FROM loads) USING (request_id)
"""

STREAM_MATCH_MAINTENANCE = f"""
WITH {UPSERTED_STORE_CTES}, {stored_members_cte("changed_store")}, {exact_triples_ctes()}
SELECT grp AS pool_id, x_id, y_id, z_id, var FROM triples WHERE var <= 410
"""

STREAM_SKETCH_UPDATES = f"""
WITH {hash_rows("0.01")},
kept AS (
  SELECT *, count(*) OVER (PARTITION BY vec_id) AS updates
  FROM (SELECT DISTINCT * FROM vector_updates)
  WHERE vec_id IS NOT NULL AND amount IS NOT NULL AND pos >= 0),
cells AS (
  SELECT vec_id, updates, w, r, {BUCKET_EXPR} AS bucket, sum(amount) AS counter
  FROM kept, hash_rows
  GROUP BY ALL)
SELECT vec_id, r, updates, counters FROM ({format_counters_sql("vec_id, updates")})
"""

STREAM_VECTOR_VARIANCE = f"""
WITH {UPDATED_MEMBERS_CTES}
SELECT id AS vec_id, applied, {variance_expr("members.vec")} AS var_before,
       {variance_expr("updated.vec")} AS var_after, list_max(updated.vec) AS peak
FROM members JOIN updated USING (id)
WHERE applied > 0
"""

STREAM_DAILY_POOL_VARIANCE = """
WITH kept AS (
  SELECT pool_id, event_at, amount, arrived_at > event_at + INTERVAL 24 HOURS AS is_late
  FROM (SELECT DISTINCT * FROM vector_updates) JOIN pool_vectors USING (vec_id)
  WHERE amount IS NOT NULL AND event_at IS NOT NULL),
hours AS (
  SELECT pool_id, event_at::DATE AS event_day, hour(event_at) AS hour,
         count(*) FILTER (NOT is_late) AS on_time, count(*) FILTER (is_late) AS late,
         sum(if(is_late, 0, amount)) AS load
  FROM kept
  GROUP BY ALL)
SELECT pool_id, event_day, sum(on_time)::BIGINT AS on_time, sum(late)::BIGINT AS late,
       (24 * sum(load * load) - sum(load) * sum(load))::DOUBLE / (24 * 24) AS var
FROM hours
GROUP BY ALL
"""


def _request_estimates(members_table: str) -> str:
    return f"""
WITH {request_loads_cte(members_table)}, {sketch_cells_ctes("0.01", members="loads")}
SELECT key AS request_id, {VARIANCE_ESTIMATE_EXPR} AS est FROM sketch_rows GROUP BY key"""


STREAM_TRIPLE_ALERTS = f"""
WITH {UPDATED_MEMBERS_CTES}
SELECT request_id, earlier.est AS est_before, later.est
FROM ({_request_estimates("members")}) earlier
JOIN ({_request_estimates("updated")}) later USING (request_id)
WHERE later.est > 200000
"""
