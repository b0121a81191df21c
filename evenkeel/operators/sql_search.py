"""Spark SQL interface to the exact search: a scoring function and search queries over a view."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udtf, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.functions.vectors import variance_sql
from evenkeel.kernels import screening
from evenkeel.kernels.grid_index import indexed_triples
from evenkeel.kernels.tile import Combinations, Kernel, Rows, Tile
from evenkeel.operators.cohorts import Cohorts
from evenkeel.operators.joins import MAX_SALTED_KEYS, ROWS_PER_SALT
from evenkeel.operators.search import TRIPLE_SCHEMA
from evenkeel.operators.tiling import BLOCK_SIZE, wide_blocks_sql
from evenkeel.operators.trends import with_trends
from evenkeel.sources.folders import materialize

_VECTOR_VARIANCE_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION vector_variance(v ARRAY<BIGINT>) RETURNS DOUBLE
RETURN {variance_sql("v")}
"""

# zip_with pads the shorter array with nulls, so unequal lengths yield null, as a null element does.
_SUM_VAR_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION sum_var(a ARRAY<BIGINT>, b ARRAY<BIGINT>, c ARRAY<BIGINT>)
RETURNS DOUBLE
RETURN vector_variance(zip_with(zip_with(a, b, (i, j) -> i + j), c, (i, j) -> i + j))
"""

# Broadcast the layout, as a shuffle join would send a cohort to one task. It has one row per vector
# length and k lengths need k * k / 2 elements, so even 100 TB yields only a few million tiny rows.
_LIGHT_PAIRS_SQL = """
WITH layout AS (
  SELECT vec_length, {block_count} AS block_count FROM {members} GROUP BY vec_length
),
dealt AS (
  SELECT /*+ BROADCAST(layout) */ *, int(pmod(xxhash64(line), block_count)) AS block
  FROM {members} JOIN layout USING (vec_length)
),
tiles AS (
  SELECT vec_length, id, vec, trend, block, double(:tau) AS tau,
         array(least(block, other), greatest(block, other)) AS blocks,
         bigint(least(block, other)) * block_count + greatest(block, other) AS tile
  FROM dealt LATERAL VIEW explode(sequence(0, block_count - 1)) AS other
)
SELECT * FROM light_pairs(TABLE(tiles) PARTITION BY (vec_length, tile))
"""

_COMPLETED_TRIPLES_SQL = """
WITH sides AS (
  SELECT vec_length, id, vec, trend, pack, place, partners, 0 AS block, xxhash64(pack) AS hash
  FROM {packs}
  UNION ALL
  SELECT vec_length, id, vec, trend, NULL, NULL, NULL, 1, xxhash64(line) FROM {members}
),
layout AS (
  SELECT vec_length, {height} AS height, {width} AS width
  FROM sides
  GROUP BY vec_length
  HAVING count_if(block = 0) > 0
),
tiles AS (
  SELECT /*+ BROADCAST(layout) */ vec_length, id, vec, trend, pack, place, partners, block,
         double(:tau) AS tau, array(0, 1) AS blocks,
         if(block = 0, pmod(hash, height), other) * width
           + if(block = 0, other, pmod(hash, width)) AS tile
  FROM sides JOIN layout USING (vec_length)
  LATERAL VIEW explode(sequence(0, if(block = 0, width, height) - 1)) AS other
)
SELECT * FROM closed_triples(TABLE(tiles) PARTITION BY (vec_length, tile))
"""

_INDEXED_TRIPLES_SQL = """
SELECT * FROM indexed_triples(
  TABLE(SELECT vec_length, tile, id, vec, point, block, blocks, double(:tau) AS tau FROM {smooth})
  PARTITION BY (vec_length, tile)
)
"""

# Each referenced vector is looked up once. Hot and null join keys are salted to avoid skew.
_SCORED_REQUESTS_SQL = f"""
WITH named AS (
  SELECT request_id, explode(array(x_id, y_id, z_id)) AS vec_id FROM IDENTIFIER(:requests)
),
popular AS (
  SELECT vec_id, ceil(count(*) / :rows_per_salt) AS salts
  FROM named
  GROUP BY vec_id
  HAVING salts > 1
  ORDER BY salts DESC, vec_id
  LIMIT {MAX_SALTED_KEYS}
),
dealt AS (
  SELECT /*+ BROADCAST(popular) */ request_id, vec_id,
         if(vec_id IS NULL, request_id, pmod(xxhash64(request_id), coalesce(salts, 1))) AS salt
  FROM named LEFT JOIN popular USING (vec_id)
),
copied AS (
  SELECT /*+ BROADCAST(popular) */ vec_id, vec, explode(sequence(0, coalesce(salts, 1) - 1)) AS salt
  FROM IDENTIFIER(:vectors) LEFT JOIN popular USING (vec_id)
),
gathered AS (
  SELECT /*+ MERGE(copied) */ request_id, collect_list(vec) AS found
  FROM dealt LEFT JOIN copied USING (vec_id, salt)
  GROUP BY request_id
)
SELECT request_id, sum_var(get(found, 0), get(found, 1), get(found, 2)) AS var FROM gathered
"""


def register_sum_var(spark: SparkSession) -> None:
    """Register ``vector_variance(v)`` and ``sum_var(a, b, c)`` in the session.

    Both take arrays of integers or of decimal strings. They are SQL functions, so Catalyst
    inlines them and no row leaves the JVM.
    """
    spark.sql(_VECTOR_VARIANCE_SQL)
    spark.sql(_SUM_VAR_SQL)


def sql_sum_var(
    spark: SparkSession,
    requests_view: str,
    vectors_view: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Compute ``var`` for every row of ``requests_view`` using the vectors in ``vectors_view``.

    It is null unless the request references three equal-length vectors with no null elements.
    """
    register_sum_var(spark)
    query_args = {
        "requests": requests_view,
        "vectors": vectors_view,
        "rows_per_salt": rows_per_salt,
    }
    return spark.sql(_SCORED_REQUESTS_SQL, args=query_args)


def triple_search_sql(
    spark: SparkSession,
    vectors_view: str,
    matches_view: str,
    tau: float,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find triples with ``var <= tau`` in ``vectors_view`` and register them as ``matches_view``.

    The input needs ``id``, ``vec`` and a unique ``line``. The queries build the tiles of the
    light-pair search (see `evenkeel.kernels.screening`) and two UDTFs process them. A third runs
    an indexed search on the vector lengths with smooth loads (`evenkeel.kernels.grid_index`).
    """
    if not (vectors_view.isidentifier() and matches_view.isidentifier()):
        raise ValueError(
            f"expected plain view names, not {vectors_view!r} and {matches_view!r}"
        )
    member_schema = "vec_length int, id string, vec array<int>, trend array<bigint>"
    pack_schema = f"{member_schema}, {screening.PACK_SCHEMA}"
    _register_table_function(spark, "light_pairs", _light_pairs, pack_schema)
    _register_table_function(
        spark,
        "closed_triples",
        _score_completed_triples,
        f"{TRIPLE_SCHEMA}, var double",
    )
    _register_table_function(
        spark, "indexed_triples", _score_indexed_triples, f"{TRIPLE_SCHEMA}, var double"
    )
    template_args = {
        "members": f"{matches_view}_members",
        "packs": f"{matches_view}_light_pairs",
        "smooth": f"{matches_view}_smooth_tiles",
        "block_count": wide_blocks_sql(spark, "count(*)", block_size),
        "height": wide_blocks_sql(spark, "count_if(block = 0)", block_size),
        "width": wide_blocks_sql(spark, "count_if(block = 1)", block_size),
    }
    cohorts = Cohorts(
        spark.table(vectors_view).select("line", "id", "vec"), block_size=block_size
    )
    cohorts, smooth_tiles = cohorts.split_smooth(tau)
    members = cohorts.members.withColumn("trend", lit(None).cast("array<bigint>"))
    if cohorts.crowded and (patterns := cohorts.patterns(tau)):
        members = materialize(with_trends(cohorts.members, patterns).drop("rest"))
    members.createOrReplaceTempView(template_args["members"])
    search_sql = _COMPLETED_TRIPLES_SQL
    if smooth_tiles:
        smooth_tiles.rows.createOrReplaceTempView(template_args["smooth"])
        search_sql += f"UNION ALL {_INDEXED_TRIPLES_SQL}"
    for view, statement in [
        (template_args["packs"], _LIGHT_PAIRS_SQL),
        (matches_view, search_sql),
    ]:
        result = spark.sql(statement.format(**template_args), args={"tau": tau})
        materialize(result).createOrReplaceTempView(view)
    for view in ("members", "packs", "smooth"):
        spark.catalog.dropTempView(template_args[view])
    return spark.table(matches_view)


def _light_pairs(tile: Tile) -> Iterator[Rows]:
    return map(screening.pack, screening.light_pairs(tile, tile.shared("tau")))


def _score_completed_triples(tile: Tile) -> Iterator[Rows]:
    return map(_to_scored_rows, screening.closed_triples(tile, tile.shared("tau")))


def _score_indexed_triples(tile: Tile) -> Iterator[Rows]:
    return map(_to_scored_rows, indexed_triples(tile, tile.shared("tau")))


def _to_scored_rows(triples: Combinations) -> Rows:
    return triples.labels() | {"var": triples.score()}


def _register_table_function(
    spark: SparkSession, name: str, kernel: Kernel, schema: str
) -> None:
    """Register a UDTF that runs ``kernel`` on each partition of its input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    class TileFunction:
        def __init__(self) -> None:
            self.batches = []

        def eval(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            self.batches.append(batch)
            return iter(())

        def terminate(self) -> Iterator[pa.RecordBatch]:
            if self.batches:
                yield from Tile.of(self.batches).run(kernel, arrow_schema)

    spark.udtf.register(name, arrow_udtf(TileFunction, returnType=schema))
