"""Many-to-one joins that stay balanced when one key holds a large share of the rows."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType

from evenkeel.sources.folders import materialize
from evenkeel.sources.tables import create_local_table

MAX_INLINED_ROWS = 10
MAX_HELD_ROWS = 1_000
MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_FIELD = 16

ROWS_PER_SALT = 10_000
# Any key that is not among this many most frequent ones holds under 0.01% of the rows.
MAX_SALTED_KEYS = 10_000


def row_hash(rows: DataFrame) -> Column:
    """A hash of a row's scalar columns: as even as a random number, but the same on a retry."""
    scalars = [
        field.name for field in rows.schema if not isinstance(field.dataType, ArrayType)
    ]
    return xxhash64(*scalars)


def salted_join(
    many: DataFrame,
    one: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join by shuffle, dealing each frequent key of ``many`` out over several tasks.

    Only the rows of ``one`` with such a key are copied. Adaptive execution alone would miss this
    skew when narrow rows fetch wide vectors, because it looks at a join's input. Rows with a null
    key match nothing, and are dealt out over all tasks. The keys of ``many`` are read twice, so it
    should be a scan or stored.
    """
    has_key = reduce(operator.and_, (col(name).isNotNull() for name in on))
    hot_keys = broadcast(
        many.filter(has_key)
        .groupBy(*on)
        .agg(ceil(count("*") / rows_per_salt).alias("salts"))
        .filter("salts > 1")
        .orderBy(desc("salts"), *on)
        .limit(MAX_SALTED_KEYS)
    )
    salts = coalesce("salts", lit(1))
    salt = when(has_key, pmod(row_hash(many), salts)).otherwise(row_hash(many))
    dealt = many.join(hot_keys, list(on), "left").withColumn("salt", salt)
    copied = one.join(hot_keys, list(on), "left").withColumn(
        "salt", explode(sequence(lit(0), salts - 1))
    )
    joined = dealt.drop("salts").join(
        copied.drop("salts").hint("merge"), [*on, "salt"], how
    )
    return joined.drop("salt")


class Lookup:
    """A narrow table with one row per key, computed and measured once to decide how to join it.

    It is stored first, unless it is ``stored`` already or a constant. A tiny table is then held in
    ``rows`` and becomes part of the plan; for any other, ``rows`` is None. The table is broadcast
    if it has at most ``max_bytes``, and joined by `salted_join` if not.
    """

    def __init__(
        self,
        table: DataFrame,
        key: Sequence[str],
        max_bytes: int = MAX_BROADCAST_BYTES,
        stored: bool = False,
    ) -> None:
        self.key = list(key)
        self.table = table if stored else materialize(table)
        self.rows = None
        has_bulk = any(
            isinstance(field.dataType, ArrayType | BinaryType) for field in table.schema
        )
        head = (self.table.select(self.key) if has_bulk else self.table).take(
            MAX_HELD_ROWS + 1
        )
        if len(head) <= (0 if has_bulk else MAX_HELD_ROWS):
            self.rows = head
            self.table = create_local_table(table.sparkSession, head, table.schema)
        self.is_broadcast = (
            self.rows is not None or _size_in_bytes(self.table) <= max_bytes
        )

    def __bool__(self) -> bool:
        return self.rows != []

    def join(self, many: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``many`` with the table. ``how`` is inner, left, semi or anti."""
        if self.key and self.rows and len(self.rows) <= MAX_INLINED_ROWS:
            return self._inline(many, how)
        if self.is_broadcast:
            return many.join(broadcast(self.table), self.key or None, how)
        return salted_join(many, self.table, self.key, how)

    def _inline(self, many: DataFrame, how: str) -> DataFrame:
        """Join as a filter, which takes no job and lets a scan skip the data of other keys."""
        hits = [
            reduce(operator.and_, (col(name) == row[name] for name in self.key))
            for row in self.rows
        ]
        found = reduce(operator.or_, hits)
        if how != "left":
            many = many.filter(~found.eqNullSafe(True) if how == "anti" else found)
        fetched = [
            coalesce(*(when(hit, row[field.name]) for hit, row in zip(hits, self.rows)))
            .cast(field.dataType)
            .alias(field.name)
            for field in self.table.schema
            if how in ("inner", "left") and field.name not in self.key
        ]
        return many.select(*self.key, *many.drop(*self.key).columns, *fetched)


def prefilter(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Cut a table down to some keys ahead of a shuffle, if they are few enough to broadcast.

    Otherwise the table comes back whole, so this may only go where the other rows do no harm.
    """
    wanted = Lookup(keys.distinct(), keys.columns)
    return wanted.join(table, "semi") if wanted.is_broadcast else table


def _size_in_bytes(table: DataFrame) -> int:
    """What the rows of a table of scalars and flat arrays take up in memory."""
    row_size = lit(_BYTES_PER_FIELD * len(table.columns))
    for field in table.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_size += zeroifnull(octet_length(field.name))
        elif isinstance(field.dataType, ArrayType):
            row_size += _BYTES_PER_FIELD * zeroifnull(array_size(field.name))
    return table.agg(F.sum(row_size)).first()[0]
