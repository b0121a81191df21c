"""DuckDB reference queries for the sketch plans."""

from evenkeel.plans.inputs_sql import (
    ALL_EPS,
    BUCKET_EXPR,
    POOL_MEMBERS_CTE,
    POOL_TRIPLES_CTES,
    SKETCH_THRESHOLDS,
    format_counters_sql,
    estimated_triples_ctes,
    passes,
    request_loads_cte,
    sketch_cells_ctes,
)

# Aggregate expression that estimates the variance from the rows of one sketch.
VARIANCE_ESTIMATE_EXPR = "min(len * moment - load * load)::DOUBLE / min(len * len)"

SKETCH_BUILD = f"""
WITH {POOL_MEMBERS_CTE}, {sketch_cells_ctes("0.01")}
SELECT key AS vec_id, r, counters FROM ({format_counters_sql("key")})
"""

SKETCH_MERGE = f"""
WITH {POOL_MEMBERS_CTE}, {request_loads_cte()}, {sketch_cells_ctes("0.01", members="loads")}
SELECT key AS request_id, r, counters FROM ({format_counters_sql("key")})
"""

SKETCH_SECOND_MOMENT = f"""
WITH {POOL_MEMBERS_CTE}, {sketch_cells_ctes("0.01", depth=6)}
SELECT id AS vec_id, r + 1 AS depth,
       min(moment) OVER (PARTITION BY id ORDER BY r)::DECIMAL(38, 0) AS second_moment
FROM sketch_rows
"""

SKETCH_VARIANCE = f"""
WITH {POOL_MEMBERS_CTE}, {sketch_cells_ctes(ALL_EPS)}
SELECT id AS vec_id, eps, w, {VARIANCE_ESTIMATE_EXPR} AS est FROM sketch_rows GROUP BY ALL
"""

SKETCH_SPARSITY = f"""
WITH {POOL_TRIPLES_CTES}, {sketch_cells_ctes(ALL_EPS)},
empty AS (SELECT grp, key AS z, eps, sum(w - filled) AS zeros FROM sketch_rows GROUP BY ALL)
SELECT grp AS pool_id, eps, vector_mean_zeros, triple_mean_zeros
FROM (SELECT grp, eps, avg(zeros) AS vector_mean_zeros FROM empty GROUP BY ALL)
LEFT JOIN (
  SELECT grp, eps, avg(zeros) AS triple_mean_zeros
  FROM triples JOIN empty USING (grp, z)
  GROUP BY ALL) USING (grp, eps)
"""

SKETCH_ROLLUP = f"""
WITH {POOL_MEMBERS_CTE}, {sketch_cells_ctes("0.01")},
scopes AS (
  SELECT DISTINCT grp, 'pool' AS scope, grp::VARCHAR AS name FROM members
  UNION ALL SELECT pool_id, 'site', site FROM pools WHERE site IS NOT NULL
  UNION ALL SELECT DISTINCT grp, 'all', 'all' FROM members),
merged AS (
  SELECT scope, name, len, r, bucket, count(*) AS vectors, sum(counter) AS counter
  FROM cells JOIN scopes USING (grp)
  GROUP BY ALL)
SELECT scope, name, len::INT AS vec_length, vectors, {VARIANCE_ESTIMATE_EXPR} AS est
FROM (
  SELECT scope, name, len, vectors, r, sum(counter * counter) AS moment, sum(counter) AS load
  FROM merged
  GROUP BY ALL)
GROUP BY ALL
"""

SKETCH_HASH_AUDIT = f"""
WITH {POOL_MEMBERS_CTE}, {sketch_cells_ctes(ALL_EPS)},
crowding AS (
  SELECT len, eps, r, {BUCKET_EXPR} AS bucket, count(*) AS positions
  FROM (SELECT len, unnest(range(len)) AS pos FROM (SELECT DISTINCT len FROM cells)), hash_rows
  GROUP BY ALL),
winners AS (
  SELECT key, len, eps, first(r ORDER BY moment, r) AS winner FROM sketch_rows GROUP BY ALL)
SELECT len::INT AS vec_length, eps, r, used, max_load, count(*) FILTER (winner = r) AS wins
FROM (
  SELECT len, eps, r, count(*)::INT AS used, max(positions)::INT AS max_load
  FROM crowding
  GROUP BY ALL)
JOIN winners USING (len, eps)
GROUP BY ALL
"""

SKETCH_PAIR_COVARIANCE = f"""
WITH {POOL_MEMBERS_CTE}, {estimated_triples_ctes("0.01")}
SELECT grp AS pool_id, x_id, y_id, min(xy)::DECIMAL(38, 0) AS inner_product,
       min(len * xy - sx * sy)::DOUBLE / min(len * len) AS cov_est
FROM by_row_pairs
GROUP BY ALL
"""


def _exact_vs_estimate_ctes(eps: str) -> str:
    return f"""{POOL_TRIPLES_CTES}, {estimated_triples_ctes(eps)},
compared AS (SELECT t.*, eps, est, est_squares FROM triples t JOIN estimates USING (x, y, z))"""


SKETCH_FILTER_VERIFY = f"""
WITH {_exact_vs_estimate_ctes("0.01")}
SELECT grp AS pool_id, x_id, y_id, z_id, est, var, var > 1000000 AS confirmed
FROM compared
WHERE est > 1000000 OR var > 1000000
"""

ADAPTIVE_SKETCH_REFINEMENT = f"""
WITH {POOL_MEMBERS_CTE}, {estimated_triples_ctes(ALL_EPS)},
survival AS (
  SELECT grp, eps, row_number() OVER widening AS step, bool_and(est > 200000) OVER widening AS alive
  FROM estimates
  WINDOW widening AS (PARTITION BY x, y, z ORDER BY eps DESC)),
steps AS (
  SELECT grp, step, eps, kept,
         coalesce(lag(kept) OVER (PARTITION BY grp ORDER BY step), triples) AS entered
  FROM (
    SELECT grp, step, eps, count(*) AS triples, count(*) FILTER (alive) AS kept
    FROM survival
    GROUP BY ALL))
SELECT grp AS pool_id, step::INT AS step, eps, entered, kept
FROM steps
QUALIFY step <= min(if(kept = 0 OR (step > 1 AND kept = entered), step, 4)) OVER (PARTITION BY grp)
"""

SKETCH_PRECISION_RECALL = f"""
WITH {_exact_vs_estimate_ctes(ALL_EPS)}
SELECT eps, mode, tau,
       count(*) FILTER (found AND real) AS tp,
       count(*) FILTER (found AND NOT real) AS fp,
       count(*) FILTER (real AND NOT found) AS fn,
       tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall
FROM (
  SELECT eps, mode, tau, {passes("est")} AS found, {passes("var")} AS real
  FROM (SELECT DISTINCT eps, mode, tau FROM hash_rows, {SKETCH_THRESHOLDS})
  LEFT JOIN compared USING (eps))
GROUP BY eps, mode, tau
"""

SKETCH_ERROR_PROFILE = f"""
WITH {_exact_vs_estimate_ctes(ALL_EPS)}
SELECT len::INT AS vec_length, eps, count(*) AS triples,
       avg(abs(excess) / len) AS mean_error, max(abs(excess) / len) AS max_error,
       count(*) FILTER (excess < 0) AS n_under,
       count(*) FILTER (excess * (1 / eps)::BIGINT > total * total) AS n_over
FROM (SELECT *, est_squares - squares AS excess FROM compared)
GROUP BY ALL
"""

SKETCH_SIZE_CHOICE = f"""
WITH {_exact_vs_estimate_ctes(ALL_EPS)}
SELECT grp AS pool_id, eps, ceil(exp(1) / eps)::INT AS w,
       count(*) FILTER (
         (est < 400) <> (var < 400) OR (est > 200000) <> (var > 200000)
         OR (est > 1000000) <> (var > 1000000)) AS misjudged
FROM compared
GROUP BY grp, eps
QUALIFY row_number() OVER (PARTITION BY grp ORDER BY misjudged, eps DESC) = 1
"""

STORED_SKETCH_SEARCH = f"""
WITH {POOL_MEMBERS_CTE}, {estimated_triples_ctes(ALL_EPS)}
SELECT grp AS pool_id, eps, x_id, y_id, z_id, if(est < 400, 'below', 'above') AS mode,
       CASE WHEN est < 400 THEN 400 WHEN est > 1000000 THEN 1000000 ELSE 200000 END AS tau,
       est_squares::DECIMAL(38, 0) AS second_moment, est
FROM estimates
WHERE est > 200000 OR est < 400 AND eps IN (0.01, 0.001)
"""
