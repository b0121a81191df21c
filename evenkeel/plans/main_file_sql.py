"""DuckDB reference queries for the main file plans."""

from evenkeel.plans.inputs_sql import MAIN_MEMBERS_CTE, MAIN_TRIPLES_CTES

DUPLICATE_ID_REPORT = f"""
WITH {MAIN_MEMBERS_CTE}
SELECT id, count(*) AS copies, count(DISTINCT vec) AS variants,
       min(key) AS first_line, max(key) AS last_line
FROM members
GROUP BY id
HAVING copies > 1
"""

CANDIDATE_TRIPLE_COUNT = f"""
WITH {MAIN_TRIPLES_CTES}
SELECT *,
       (SELECT count(*) FROM triples_pairs WHERE len = vec_length) AS pairs,
       (SELECT count(*) FROM triples WHERE len = vec_length)::DECIMAL(38, 0) AS triples
FROM (
  SELECT len(vec)::INT AS vec_length, count(*) AS vectors, count(DISTINCT id) AS ids
  FROM members
  GROUP BY ALL)
"""

FLAT_TRIPLE_SEARCH = f"""
WITH {MAIN_TRIPLES_CTES}
SELECT x_id, y_id, z_id, var FROM triples WHERE var <= 410
"""

FLATTEST_TRIPLES = f"""
WITH {MAIN_TRIPLES_CTES}
SELECT row_number() OVER (ORDER BY var, x_id, y_id, z_id)::INT AS place, x_id, y_id, z_id, var
FROM (FROM triples ORDER BY var, x_id, y_id, z_id LIMIT 100)
"""

OFFSETTING_PAIRS = f"""
WITH {MAIN_TRIPLES_CTES}
SELECT x AS x_line, y AS y_line, x_id, y_id,
       (len * (xx + yy + 2 * xy) - (sx + sy) * (sx + sy))::DOUBLE / (len * len) AS var
FROM triples_pairs
WHERE var <= 410
"""

GREEDY_DISJOINT_TRIPLES = f"""
WITH RECURSIVE queue AS MATERIALIZED (
  SELECT *, [x_id, y_id, z_id] AS ids, row_number() OVER (ORDER BY var, x_id, y_id, z_id) AS turn
  FROM ({FLAT_TRIPLE_SEARCH})),
walk(turn, used, taken) AS (
  SELECT 0::BIGINT, []::VARCHAR[], false
  UNION ALL
  SELECT queue.turn, CASE WHEN list_has_any(used, ids) THEN used ELSE used || ids END,
         NOT list_has_any(used, ids)
  FROM walk JOIN queue ON queue.turn = walk.turn + 1)
SELECT x_id, y_id, z_id, var FROM queue JOIN walk USING (turn) WHERE taken
"""

MATCH_COMPONENTS = f"""
WITH RECURSIVE flat AS MATERIALIZED ({FLAT_TRIPLE_SEARCH}),
links AS (
  SELECT DISTINCT a, b
  FROM flat, unnest([x_id, y_id, z_id]) AS firsts(a), unnest([x_id, y_id, z_id]) AS seconds(b)),
reach(id, other) AS (FROM links UNION SELECT id, b FROM reach JOIN links ON a = other),
labels AS (SELECT id, min(other) AS component FROM reach GROUP BY id)
SELECT id, component, count(*) OVER (PARTITION BY component) AS members, matches
FROM labels
JOIN (SELECT component, count(*) AS matches FROM flat JOIN labels ON id = x_id GROUP BY ALL)
USING (component)
"""
