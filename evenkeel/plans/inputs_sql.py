"""Common table expressions (CTEs) shared by the DuckDB reference queries.

They enumerate all combinations with self-joins, so they are only suitable for small datasets.
A members table has the columns ``grp``, ``key`` (unique), ``id`` and ``vec``.
"""

from evenkeel.kernels.count_min import STANDARD_HASHES

IS_VALID_VECTOR = "len(vec) > 0 AND list_count(vec) = len(vec)"
INTEGER_PATTERN = " *[+-]?[0-9]+ *"

# Expressions over three vectors aliased as x, y and z.
HAS_EQUAL_LENGTHS = "list_unique([len(x.vec), len(y.vec), len(z.vec)]) = 1"
TRIPLE_SUM_EXPR = "list_transform(list_zip(x.vec, y.vec, z.vec), lambda e: e[1]::BIGINT + e[2] + e[3])"

FLAT_TAUS = "(VALUES (20), (50), (310), (360), (410)) AS taus(tau)"
ALL_EPS = "0.01, 0.002, 0.001, 0.0001"
SKETCH_THRESHOLDS = (
    "(VALUES ('below', 400), ('above', 200000), ('above', 1000000)) AS b(mode, tau)"
)

_HASH_COEFFICIENTS = ", ".join(
    f"({r}, {h.a}, {h.b}, {h.p})" for r, h in enumerate(STANDARD_HASHES)
)
BUCKET_EXPR = (
    "abs((a::BIGINT * pos + b + 2147483648) % 4294967296 - 2147483648) % p % w"
)


def passes(score: str) -> str:
    """Build a predicate that tests ``score`` against the ``mode`` and ``tau`` threshold columns."""
    return (
        f"CASE mode WHEN 'at_most' THEN {score} <= tau WHEN 'below' THEN {score} < tau "
        f"ELSE {score} > tau END"
    )


def variance_expr(vec: str) -> str:
    """Build an expression for the population variance of a list."""
    sum_of_squares = f"list_sum(list_transform({vec}, lambda e: e::HUGEINT * e))"
    numerator = f"len({vec}) * {sum_of_squares} - list_sum({vec}) * list_sum({vec})"
    return f"(({numerator})::DOUBLE / (len({vec}) * len({vec})))"


def stored_members_cte(
    source: str = "pool_vectors", group_expr: str = "pool_id", name: str = "members"
) -> str:
    """Build a members CTE from the valid vectors in a store."""
    return f"""
{name} AS (SELECT {group_expr} AS grp, vec_id AS key, vec_id AS id, vec FROM {source} WHERE {IS_VALID_VECTOR})"""


def csv_field_expr(field_number: int, unquote: bool = False) -> str:
    """Build an expression that extracts a comma-separated field (1-based) from ``raw_line``."""
    field_expr = f"split_part(raw_line, ',', {field_number})"
    return (
        f"""regexp_replace({field_expr}, '^"(.*)"$', '\\1')"""
        if unquote
        else field_expr
    )


def parsed_members_cte(
    table: str,
    group_expr: str,
    key_col: str,
    as_csv: bool = False,
    name: str = "members",
) -> str:
    """Build a members CTE that parses a table of raw lines and drops invalid ones."""
    return f"""
{name} AS (
  SELECT grp, key, id,
         list_transform(string_split(payload, ';'), lambda t: try_cast(t AS INT)) AS vec
  FROM (
    SELECT {group_expr} AS grp, {key_col} AS key, {csv_field_expr(1, as_csv)} AS id,
           rtrim({csv_field_expr(2, as_csv)}, ';') AS payload
    FROM {table})
  WHERE regexp_full_match(payload, '{INTEGER_PATTERN}(;{INTEGER_PATTERN})*') AND {IS_VALID_VECTOR}
    AND (id <> '' OR NOT {as_csv}))"""


def _inner_product_expr(a: str, b: str) -> str:
    return f"list_sum(list_transform(list_zip({a}, {b}), lambda e: e[1]::HUGEINT * e[2]::HUGEINT))"


def combinations(points_sql: str, name: str) -> str:
    """Build CTEs of all pairs (``<name>_pairs``) and triples (``<name>``) per cohort and ``form``.

    ``points_sql`` must select members with ``form``, ``len`` and the ``coords`` list to score.
    """
    return f"""
{name}_points AS (
  SELECT *, list_sum(coords)::HUGEINT AS total, {_inner_product_expr("coords", "coords")} AS squares
  FROM (SELECT grp, key, id, form, len, coords::DOUBLE[] AS coords FROM ({points_sql}))),
{name}_pairs AS MATERIALIZED (
  SELECT grp, len, form, a.key AS x, b.key AS y, a.id AS x_id, b.id AS y_id,
         a.total AS sx, b.total AS sy, a.squares AS xx, b.squares AS yy,
         CASE WHEN greatest(xx, yy) < pow(2, 52) THEN list_dot_product(a.coords, b.coords)::HUGEINT
              ELSE {_inner_product_expr("a.coords", "b.coords")} END AS xy
  FROM {name}_points a JOIN {name}_points b USING (grp, len, form)
  WHERE a.id < b.id),
{name} AS (
  SELECT p.grp, p.len, p.form, p.x, p.y, q.y AS z, p.x_id, p.y_id, q.y_id AS z_id,
         p.sx + p.sy + q.sy AS total,
         p.xx + p.yy + q.yy + 2 * (p.xy + q.xy + r.xy) AS squares,
         (p.len * squares - total * total)::DOUBLE / (p.len * p.len) AS var
  FROM {name}_pairs p
  JOIN {name}_pairs q ON q.form = p.form AND q.x = p.y
  JOIN {name}_pairs r ON r.form = p.form AND r.x = p.x AND r.y = q.y)"""


def exact_triples_ctes(
    members: str = "members", name: str = "triples", coords: str = "vec"
) -> str:
    """Build CTEs of all triples with the exact variance ``var`` of their summed ``coords``."""
    points_sql = f"SELECT *, len(vec) AS form, {coords} AS coords, len(coords) AS len FROM {members}"
    return combinations(points_sql, name)


def hash_rows(eps_values: str, depth: int = 3) -> str:
    """Build the ``hash_rows`` CTE with the width and hash coefficients per eps and sketch row."""
    return f"""
hash_rows AS (
  SELECT eps, ceil(exp(1) / eps)::INT AS w, r, a, b, p
  FROM unnest([{eps_values}]::DOUBLE[]) AS sizes(eps), (VALUES {_HASH_COEFFICIENTS}) AS hashes(r, a, b, p)
  WHERE r < {depth})"""


def sketch_cells_ctes(eps_values: str, depth: int = 3, members: str = "members") -> str:
    """Build the CTEs ``cells`` (buckets that positions hash to) and ``sketch_rows`` (cells by row)."""
    return f"""{hash_rows(eps_values, depth)},
cells AS (
  SELECT grp, key, id, len, eps, w, r, {BUCKET_EXPR} AS bucket, sum(element) AS counter
  FROM (
    SELECT grp, key, id, len(vec) AS len, unnest(vec) AS element, unnest(range(len(vec))) AS pos
    FROM {members}), hash_rows
  GROUP BY ALL),
sketch_rows AS (
  SELECT grp, key, id, len, eps, w, r, list(counter ORDER BY bucket) AS coords,
         sum(counter * counter) AS moment, sum(counter) AS load, count_if(counter <> 0) AS filled
  FROM cells
  GROUP BY ALL)"""


def estimated_triples_ctes(eps_values: str, members: str = "members") -> str:
    """Build the ``estimates`` CTE with the sketch variance estimate ``est`` per triple and eps."""
    points_sql = "SELECT *, {'eps': eps, 'r': r} AS form FROM sketch_rows"
    return f"""{sketch_cells_ctes(eps_values, members=members)}, {combinations(points_sql, "by_row")},
estimates AS (
  SELECT grp, len, form.eps AS eps, x, y, z, x_id, y_id, z_id,
         min(squares) AS est_squares, min(var) AS est
  FROM by_row
  GROUP BY ALL)"""


def format_counters_sql(key_cols: str) -> str:
    """Build a query that formats each sketch row in ``cells`` as text, zero-filling missing buckets."""
    return f"""
SELECT {key_cols}, r, string_agg(coalesce(counter, 0), ';' ORDER BY bucket) AS counters
FROM (SELECT *, unnest(range(w)) AS bucket FROM (SELECT DISTINCT {key_cols}, r, w FROM cells))
LEFT JOIN cells USING ({key_cols}, r, bucket)
GROUP BY ALL"""


def request_loads_cte(members: str = "members", name: str = "loads") -> str:
    """Build a members CTE of valid requests: ``key`` is the request ID, ``vec`` the vector sum."""
    return f"""
{name} AS (
  SELECT 0 AS grp, request_id AS key, '' AS id, {TRIPLE_SUM_EXPR} AS vec
  FROM triple_requests
  JOIN {members} x ON x.id = x_id JOIN {members} y ON y.id = y_id JOIN {members} z ON z.id = z_id
  WHERE x_id <> y_id AND x_id <> z_id AND y_id <> z_id AND {HAS_EQUAL_LENGTHS})"""


POOL_MEMBERS_CTE = stored_members_cte()
POOL_TRIPLES_CTES = f"{POOL_MEMBERS_CTE}, {exact_triples_ctes()}"
MAIN_MEMBERS_CTE = parsed_members_cte("main_lines", "0", "line_no")
MAIN_TRIPLES_CTES = f"{MAIN_MEMBERS_CTE}, {exact_triples_ctes()}"
FILE_MEMBERS_CTE = parsed_members_cte("batch_lines", "file_name", "line_id")
FILE_TRIPLES_CTES = f"{FILE_MEMBERS_CTE}, {exact_triples_ctes()}"

UPSERTED_STORE_CTES = """
winners AS (
  FROM vector_changes
  QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY changed_at DESC, change_id DESC) = 1),
changed_store AS (
  SELECT vec_id, pool_id, vec, change_id FROM winners WHERE NOT is_delete
  UNION ALL
  SELECT vec_id, pool_id, vec, NULL FROM pool_vectors ANTI JOIN winners USING (vec_id))"""

UPDATED_MEMBERS_CTES = f"""{POOL_MEMBERS_CTE},
increments AS (
  SELECT vec_id AS id, pos, sum(amount) AS amount, count(amount) AS updates
  FROM (SELECT DISTINCT * FROM vector_updates)
  GROUP BY ALL),
updated AS (
  SELECT grp, id, coalesce(sum(updates), 0)::BIGINT AS applied,
         list((element + coalesce(amount, 0))::BIGINT ORDER BY pos) AS vec
  FROM (SELECT grp, id, unnest(vec) AS element, unnest(range(len(vec))) AS pos FROM members)
  LEFT JOIN increments USING (id, pos)
  GROUP BY ALL)"""
