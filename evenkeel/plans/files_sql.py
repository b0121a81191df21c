"""DuckDB reference queries for the vector file plans."""

from evenkeel.plans.inputs_sql import (
    ALL_EPS,
    FILE_MEMBERS_CTE,
    FILE_TRIPLES_CTES,
    FLAT_TAUS,
    INTEGER_PATTERN,
    MAIN_TRIPLES_CTES,
    SKETCH_THRESHOLDS,
    estimated_triples_ctes,
    exact_triples_ctes,
    csv_field_expr,
    parsed_members_cte,
    passes,
)

CSV_FIELD_SCAN = f"""
SELECT nullif({csv_field_expr(1, unquote=True)}, '') AS id, nullif({csv_field_expr(2, unquote=True)}, '') AS payload
FROM main_lines
WHERE trim(raw_line) <> ''
"""

TEXT_LINE_SCAN = "SELECT coalesce(raw_line, '') AS raw_line FROM main_lines"

CSV_TOKEN_SPLIT = f"""
SELECT id, unnest(range(len(tokens)))::INT AS pos, unnest(tokens) AS token
FROM (
  SELECT id, string_split(nullif(rtrim(payload, ';'), ''), ';') AS tokens
  FROM ({CSV_FIELD_SCAN}))
"""

INGEST_VECTOR_FILES = f"""
WITH {FILE_MEMBERS_CTE}
SELECT grp AS file_name, id, len(vec)::INT AS vec_length, array_to_string(vec, ';') AS elements
FROM members
"""

REJECTED_LINE_REPORT = f"""
WITH lines AS (
  SELECT line_id, file_name, string_split(nullif(rtrim({csv_field_expr(2)}, ';'), ''), ';') AS tokens
  FROM batch_lines
  WHERE trim(raw_line) <> ''),
tokens AS (
  SELECT *, regexp_full_match(token, '{INTEGER_PATTERN}') AS is_number
  FROM (
    SELECT line_id, file_name, unnest(range(len(tokens)))::INT AS pos, unnest(tokens) AS token
    FROM lines))
SELECT line_id, file_name, if(is_number, 'out_of_range', 'bad_token') AS reason, pos, token
FROM tokens
WHERE NOT is_number OR try_cast(token AS INT) IS NULL
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY pos) = 1
UNION ALL
SELECT line_id, file_name, 'no_payload', NULL, NULL FROM lines WHERE tokens IS NULL
"""

STRICT_FILE_CHECK = f"""
WITH {FILE_MEMBERS_CTE},
lines AS (
  SELECT *, coalesce(trim(raw_line), '') = '' AS blank, NOT blank AND vec IS NULL AS bad
  FROM batch_lines LEFT JOIN members ON key = line_id)
SELECT file_name, count(vec) AS valid_lines, count(*) FILTER (blank) AS blank_lines,
       count(*) FILTER (bad) AS bad_lines, min(line_id) FILTER (bad) AS first_bad_line,
       min(len(vec))::INT AS min_length, max(len(vec))::INT AS max_length,
       bad_lines = 0 AND count(DISTINCT len(vec)) <= 1 AS accepted
FROM lines
GROUP BY file_name
"""

CSV_SQL_TRIPLE_SEARCH = f"""
WITH {parsed_members_cte("main_lines", "0", "line_no", as_csv=True)}, {exact_triples_ctes()}
SELECT tau, row_number() OVER (PARTITION BY tau ORDER BY x_id, y_id, z_id, var)::INT AS slot,
       count(var) OVER (PARTITION BY tau) AS n, x_id, y_id, z_id, var
FROM {FLAT_TAUS} LEFT JOIN triples ON var <= tau
QUALIFY slot <= 10
"""

_KEY_ORDER = "ORDER BY x_id || y_id || z_id, x_id, y_id, var"

TEXT_TRIPLE_SEARCH = f"""
WITH {MAIN_TRIPLES_CTES}
SELECT tau, row_number() OVER (PARTITION BY tau {_KEY_ORDER}) AS seq,
       count(*) OVER (PARTITION BY tau) AS n, x_id || y_id || z_id AS triple_key,
       x_id, y_id, z_id, var
FROM {FLAT_TAUS} JOIN triples ON var <= tau
"""

SMALL_FILE_TRIPLE_SEARCH = f"""
WITH {FILE_TRIPLES_CTES}
SELECT grp AS file_name, row_number() OVER (PARTITION BY grp {_KEY_ORDER}) AS seq,
       x_id, y_id, z_id, var, (SELECT min(tau) FROM {FLAT_TAUS} WHERE var <= tau) AS tau
FROM triples
WHERE var <= 410
"""

STRICT_FILE_SEARCH = f"""
WITH {FILE_TRIPLES_CTES},
files AS (
  SELECT file_name, if(accepted, 'loaded', if(bad_lines > 0, 'bad_line', 'ragged')) AS status,
         if(accepted, valid_lines, 0) AS vectors
  FROM ({STRICT_FILE_CHECK}))
SELECT files.*, x_id, y_id, z_id, var
FROM files LEFT JOIN (FROM triples WHERE var <= 410) ON grp = file_name AND status = 'loaded'
"""


def _matched_lines_ctes(file_format: str) -> str:
    members = f"{file_format}_members"
    return f"""
{parsed_members_cte("main_lines", "0", "line_no", file_format == "csv", members)},
{exact_triples_ctes(members, f"{file_format}_triples")},
{file_format}_matches AS (
  SELECT list_sort([x, y, z]) AS lines, list_sort([(x, x_id), (y, y_id), (z, z_id)]) AS ids, var
  FROM {file_format}_triples
  WHERE var <= 410)"""


RECONCILE_SEARCH_RESULTS = f"""
WITH {_matched_lines_ctes("csv")}, {_matched_lines_ctes("text")}
SELECT lines[1] AS a_line, lines[2] AS b_line, lines[3] AS c_line,
       CASE WHEN t.var IS NULL THEN 'csv_only' WHEN c.var IS NULL THEN 'text_only'
            WHEN c.ids <> t.ids THEN 'renamed' ELSE 'agree' END AS outcome,
       c.var AS csv_var, t.var AS text_var
FROM csv_matches c FULL JOIN text_matches t USING (lines)
"""

SKETCH_SEARCH_BELOW = f"""
WITH {FILE_MEMBERS_CTE}, {estimated_triples_ctes("0.01, 0.001")}
SELECT grp AS file_name, eps, x_id, y_id, z_id, est FROM estimates WHERE est < 400
"""

SKETCH_SEARCH_ABOVE = f"""
WITH {FILE_MEMBERS_CTE}, {estimated_triples_ctes(ALL_EPS)}
SELECT grp AS file_name, eps, x_id, y_id, z_id, est, if(est > 1000000, 1000000, 200000) AS tau
FROM estimates
WHERE est > 200000
"""

_GRID_CTE = f"""
grid AS (
  SELECT DISTINCT mode, eps, tau, w FROM hash_rows, {SKETCH_THRESHOLDS}
  WHERE mode = 'above' OR eps IN (0.01, 0.001)),
hits AS (
  SELECT grp, mode, eps, tau, est FROM grid JOIN estimates USING (eps) WHERE {passes("est")})"""

SKETCH_SEARCH_GRID = f"""
WITH {FILE_MEMBERS_CTE}, {estimated_triples_ctes(ALL_EPS)}, {_GRID_CTE}
SELECT grp AS file_name, mode, eps, tau, w, count(est) AS n
FROM (FROM (SELECT DISTINCT file_name AS grp FROM batch_lines), grid)
LEFT JOIN hits USING (grp, mode, eps, tau)
GROUP BY ALL
"""


def _exact_counts_sql(job_name: str, triples_table: str) -> str:
    return f"""
SELECT '{job_name}' AS job, 0::DOUBLE AS eps, tau, count(var) AS n
FROM {FLAT_TAUS} LEFT JOIN {triples_table} ON var <= tau
GROUP BY tau"""


FULL_RUN_REPORT = f"""
WITH {FILE_TRIPLES_CTES}, {estimated_triples_ctes(ALL_EPS)}, {_GRID_CTE},
{parsed_members_cte("main_lines", "0", "line_no", as_csv=True, name="csv_members")},
{parsed_members_cte("main_lines", "0", "line_no", name="text_members")},
{exact_triples_ctes("csv_members", "csv_triples")}, {exact_triples_ctes("text_members", "text_triples")}
{_exact_counts_sql("sql", "csv_triples")}
UNION ALL {_exact_counts_sql("text", "text_triples")}
UNION ALL {_exact_counts_sql("small", "triples")}
UNION ALL
SELECT mode, eps, tau, count(est) FROM grid LEFT JOIN hits USING (mode, eps, tau) GROUP BY ALL
"""
