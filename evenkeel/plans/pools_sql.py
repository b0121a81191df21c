"""DuckDB reference queries for the exact searches within pools."""

from evenkeel.plans.inputs_sql import (
    UPSERTED_STORE_CTES,
    FLAT_TAUS,
    POOL_MEMBERS_CTE,
    POOL_TRIPLES_CTES,
    SKETCH_THRESHOLDS,
    combinations,
    exact_triples_ctes,
    passes,
    stored_members_cte,
)

ORDERED_PAIR_SCORES = f"""
WITH {POOL_TRIPLES_CTES}
SELECT grp AS pool_id, x_id, y_id, cxy::DOUBLE / (len * len) AS cov,
       cxy::DOUBLE / nullif(sqrt(cxx::DOUBLE * cyy::DOUBLE), 0) AS correlation,
       (cxx + cyy + 2 * cxy)::DOUBLE / (len * len) AS var
FROM (
  SELECT *, len * xy - sx * sy AS cxy, len * xx - sx * sx AS cxx, len * yy - sy * sy AS cyy
  FROM triples_pairs)
"""

ORDERED_TRIPLE_SCORES = f"""
WITH {POOL_TRIPLES_CTES}
SELECT grp AS pool_id, x_id, y_id, z_id, var FROM triples
"""

RESUMABLE_POOL_SEARCH = f"""
SELECT pool_id, x_id, y_id, z_id, coalesce(pools.tau, 410) AS tau, var
FROM ({ORDERED_TRIPLE_SCORES}) LEFT JOIN pools USING (pool_id)
WHERE var <= coalesce(pools.tau, 410)
"""

THRESHOLD_SWEEP = f"""
WITH bounds AS (SELECT 'at_most' AS mode, tau FROM {FLAT_TAUS} UNION ALL FROM {SKETCH_THRESHOLDS})
SELECT pool_id, mode, tau, count(var) AS candidates, count(*) FILTER ({passes("var")}) AS n
FROM (FROM (SELECT DISTINCT pool_id FROM pool_vectors), bounds)
LEFT JOIN ({ORDERED_TRIPLE_SCORES}) USING (pool_id)
GROUP BY ALL
"""

STORED_SCORE_REFILTER = f"""
WITH bounds AS (SELECT 'at_most' AS mode, tau FROM {FLAT_TAUS} UNION ALL FROM {SKETCH_THRESHOLDS})
SELECT mode, tau::DOUBLE AS tau, count(*) OVER (PARTITION BY mode, tau) AS n, scores.*
FROM ({ORDERED_TRIPLE_SCORES}) AS scores JOIN bounds ON {passes("var")}
"""

EXACT_SEARCH_BELOW = f"FROM ({ORDERED_TRIPLE_SCORES}) WHERE var < 400"

EXACT_SEARCH_ABOVE = f"""
SELECT *, if(var > 1000000, 1000000, 200000) AS tau
FROM ({ORDERED_TRIPLE_SCORES})
WHERE var > 200000
"""

PREVIEW_MATCHES = f"""
SELECT pool_id, tau,
       row_number() OVER (PARTITION BY pool_id, tau ORDER BY x_id, y_id, z_id)::INT AS slot,
       count(*) OVER (PARTITION BY pool_id, tau) AS n, x_id, y_id, z_id, var
FROM ({ORDERED_TRIPLE_SCORES}) JOIN {FLAT_TAUS} ON var <= tau
QUALIFY slot <= 10
"""

MOST_VOLATILE_TRIPLES = f"""
SELECT pool_id,
       row_number() OVER (PARTITION BY pool_id ORDER BY var DESC, x_id, y_id, z_id)::INT AS place,
       x_id, y_id, z_id, var
FROM ({ORDERED_TRIPLE_SCORES})
QUALIFY place <= 10
"""

QUADRUPLE_SEARCH = f"""
WITH {POOL_TRIPLES_CTES},
quadruples AS (
  SELECT t.grp, t.len, t.x_id AS w_id, t.y_id AS x_id, t.z_id AS y_id, c.y_id AS z_id,
         t.total + c.sy AS total, t.squares + c.yy + 2 * (a.xy + b.xy + c.xy) AS squares
  FROM triples t
  JOIN triples_pairs c ON c.x = t.z
  JOIN triples_pairs b ON b.x = t.y AND b.y = c.y
  JOIN triples_pairs a ON a.x = t.x AND a.y = c.y)
SELECT grp AS pool_id, w_id, x_id, y_id, z_id,
       (len * squares - total * total)::DOUBLE / (len * len) AS var
FROM quadruples
WHERE var <= 50
"""

CROSS_POOL_SEARCH = f"""
WITH {stored_members_cte("pool_vectors JOIN pools USING (pool_id)", "site")}, {exact_triples_ctes()}
SELECT grp AS site, x_id, y_id, z_id,
       list_unique([a.pool_id, b.pool_id, c.pool_id])::INT AS pool_count, var
FROM triples
JOIN pool_vectors a ON a.vec_id = x_id
JOIN pool_vectors b ON b.vec_id = y_id
JOIN pool_vectors c ON c.vec_id = z_id
WHERE var <= 50 AND pool_count > 1
"""

MATCH_CHANGES_AFTER_UPSERT = f"""
WITH {UPSERTED_STORE_CTES}, {stored_members_cte("changed_store")}, {exact_triples_ctes()},
earlier AS (FROM ({ORDERED_TRIPLE_SCORES}) WHERE var <= 410),
later AS (SELECT grp AS pool_id, x_id, y_id, z_id, var FROM triples WHERE var <= 410)
SELECT pool_id, x_id, y_id, z_id, if(earlier.var IS NULL, 'added', 'removed') AS outcome,
       coalesce(earlier.var, later.var) AS var
FROM earlier FULL JOIN later USING (pool_id, x_id, y_id, z_id)
WHERE earlier.var IS NULL OR later.var IS NULL
"""

_TRIPLE_MEMBERSHIPS_CTE = """
seats AS (
  SELECT x_id AS id, y_id AS a_id, z_id AS b_id, var FROM triples
  UNION ALL SELECT y_id, x_id, z_id, var FROM triples
  UNION ALL SELECT z_id, x_id, y_id, var FROM triples)"""

BEST_PARTNERS = f"""
WITH {POOL_TRIPLES_CTES}, {_TRIPLE_MEMBERSHIPS_CTE}
SELECT id AS vec_id, grp AS pool_id, a_id, b_id, var
FROM members LEFT JOIN seats USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY var, a_id, b_id) = 1
"""

MATCH_COUNTS_PER_VECTOR = f"""
WITH {POOL_TRIPLES_CTES}, {_TRIPLE_MEMBERSHIPS_CTE}
SELECT id AS vec_id, grp AS pool_id, count(var) AS candidates,
       count(*) FILTER (var <= 410) AS matches,
       coalesce(list_unique(flatten(list([a_id, b_id]) FILTER (var <= 410))), 0)::BIGINT AS partners
FROM members LEFT JOIN seats USING (id)
GROUP BY id, grp
"""

TRIPLE_VARIANCE_HISTOGRAM = f"""
WITH {POOL_TRIPLES_CTES},
buckets AS (
  SELECT k::INT AS bucket, if(k = 0, -1, pow(2, k - 1)) AS low, pow(2, k) AS high
  FROM range(70) AS powers(k))
SELECT len::INT AS vec_length, bucket, count(*) AS n,
       sum(count(*)) OVER (PARTITION BY len ORDER BY bucket)::BIGINT AS cumulative
FROM triples JOIN buckets ON low < var AND var <= high
GROUP BY len, bucket
"""

THRESHOLD_FOR_MATCH_SHARE = f"""
SELECT pool_id, percent, candidates, var AS tau, n
FROM (
  SELECT pool_id, var, count(*) OVER (PARTITION BY pool_id) AS candidates,
         row_number() OVER ascending AS place, count(*) OVER ascending AS n
  FROM ({ORDERED_TRIPLE_SCORES})
  WINDOW ascending AS (PARTITION BY pool_id ORDER BY var))
JOIN (VALUES (1), (10), (50)) AS shares(percent) ON place = (candidates * percent + 99) // 100
"""

_DAILY_WINDOWS_SQL = """
SELECT grp, key, id, {'of': len(vec), 'day': day} AS form,
       vec[day * 24 + 1 : day * 24 + 24] AS coords, len(coords) AS len
FROM (SELECT *, unnest(range((len(vec) + 23) // 24)) AS day FROM members)"""

MATCH_WINDOW_STABILITY = f"""
WITH {POOL_TRIPLES_CTES}, {combinations(_DAILY_WINDOWS_SQL, "days")}
SELECT t.grp AS pool_id, t.x_id, t.y_id, t.z_id, t.var, count(*)::INT AS windows,
       count(*) FILTER (d.var > 410)::INT AS windows_over,
       first(d.form.day ORDER BY d.var DESC, d.form.day)::INT AS worst_window,
       max(d.var) AS worst_var
FROM triples t JOIN days d USING (x, y, z)
WHERE t.var <= 410
GROUP BY ALL
"""

MATCH_BACKTEST = f"""
WITH {stored_members_cte("(FROM pool_vectors WHERE len(vec) >= 2)")},
{exact_triples_ctes(name="early", coords="vec[: len(vec) // 2]")},
{exact_triples_ctes(name="late", coords="vec[len(vec) // 2 + 1 :]")}
SELECT early.grp AS pool_id, tau,
       count(*) FILTER (early.var <= tau AND late.var <= tau) AS held,
       count(*) FILTER (early.var <= tau AND late.var > tau) AS lost,
       count(*) FILTER (early.var > tau AND late.var <= tau) AS gained
FROM early JOIN late USING (x, y, z), {FLAT_TAUS}
GROUP BY ALL
"""

# Multiply block means by `scale` so they are exact integers.
_BLOCK_MEANS_SQL = """
SELECT grp, key, id, len, {'block': block, 'scale': scale} AS form,
       list(mean ORDER BY pos) AS coords
FROM (
  SELECT *, lcm(block, (len - 1) % block + 1) AS scale,
         sum(element) OVER run * scale // count(*) OVER run AS mean
  FROM (
    SELECT grp, key, id, len(vec) AS len, unnest(range(len(vec))) AS pos,
           unnest(vec)::BIGINT - lowest AS element
    FROM (SELECT *, list_min(vec) AS lowest FROM members)),
    (VALUES (1), (4), (24)) AS blocks(block)
  WINDOW run AS (PARTITION BY key, block, pos // block))
GROUP BY ALL"""

RESOLUTION_SWEEP = f"""
WITH {POOL_MEMBERS_CTE}, {combinations(_BLOCK_MEANS_SQL, "coarse")}
SELECT pool_id, block, count(*) FILTER (var <= 410) AS n, min(var) AS min_var
FROM (
  SELECT grp AS pool_id, form.block AS block,
         (len * squares - total * total)::DOUBLE / pow(len * form.scale, 2) AS var
  FROM coarse)
GROUP BY ALL
"""
