"""Synthetic test data, including deliberately malformed lines."""

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from evenkeel.sources.tables import SCHEMAS, create_local_table

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)

TINY_VECTORS = {
    "a": [1, 2, 3, 4, 5, 6, 7, 8],
    "b": [8, 7, 6, 5, 4, 3, 2, 1],
    "c": [5, 5, 5, 5, 5, 5, 5, 5],
    "d": [0, 40, 0, 40, 0, 40, 0, 40],
    "e": [30, 0, 0, 10, 0, 0, 20, 0],
}

# The last two IDs would sort in the opposite order in UTF-16.
EDGE_CASE_IDS = [
    "9",
    "10",
    "A",
    "a",
    "a ",
    "ab",
    "bc",
    "c",
    "#1",
    "x\\",
    "é",
    "ｎ",
    "𝓃",
]

MALFORMED_LINES = [
    None,
    "",
    "   ",
    "id,values",
    "lonely",
    "bare,",
    "semicolons,;;",
    "gap,1;;2",
    "fraction,1;2.5",
    "exponent,1e3",
    "sign,1;-",
    "tab,1;\t2",
    "split,1 2",
    "digits,1;٣",
    "big,1;2147483648;x",
    "huge,-18446744073709551615",
    "space,1;2; ",
]


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of a standard table."""
    return create_local_table(spark, rows, SCHEMAS.get(schema, schema))


def line(vector_id: str, vector: list[int]) -> str:
    return f"{vector_id},{';'.join(map(str, vector))}"


def make_timestamp(hours: float) -> datetime.datetime:
    return datetime.datetime(2025, 3, 1) + datetime.timedelta(hours=hours)


def make_offsetting_vectors(
    count: int, length: int, seed: int, swing: int = 60
) -> list[list[int]]:
    """Generate random load vectors that include triples with a near-constant sum.

    Complementary, duplicate and constant vectors are also mixed in.
    """
    rng, vectors = random.Random(seed), []
    while len(vectors) < count:
        x, y = ([rng.randint(-swing, swing) for _ in range(length)] for _ in range(2))
        z = [rng.randint(0, 20) - a - b for a, b in zip(x, y)]
        extra = rng.choice([x, [7 - a for a in x], [rng.randint(0, 50)] * length])
        vectors += [x, y, z, extra]
    rng.shuffle(vectors)
    return vectors[:count]


def make_edge_case_store() -> list[tuple]:
    """Return ``(vec_id, pool_id, vec)`` rows covering edge cases."""
    pools = {
        1: list(TINY_VECTORS.values()) + make_offsetting_vectors(9, 8, seed=1),
        2: [[e + 200 for e in vec] for vec in make_offsetting_vectors(7, 650, seed=2)],
        3: make_offsetting_vectors(8, 301, seed=3, swing=10**9)
        + [[INT_MAX] * 301, [INT_MIN] * 301],
        4: make_offsetting_vectors(4, 50, seed=4)
        + make_offsetting_vectors(5, 25, seed=5),
        5: [[3], [4], [5], [1, 2], [2, 1], [0, 0], [0, 0]],
        6: [None, [], [1, None, 3]],
        -9: make_offsetting_vectors(2, 8, seed=1),
        8: [[INT_MAX - e for e in range(30)], [e for e in range(30)], [0] * 30],
    }
    vectors = [(pool, vec) for pool, members in pools.items() for vec in members]
    ids = [
        *EDGE_CASE_IDS,
        "",
        "with,comma",
        'with"quote',
        *(f"v{n}" for n in range(len(vectors))),
    ]
    return [(vec_id, pool, vec) for vec_id, (pool, vec) in zip(ids, vectors)]


def make_edge_case_lines(length: int, seed: int, swing: int = 60) -> list[str | None]:
    vectors = make_offsetting_vectors(len(EDGE_CASE_IDS), length, seed, swing)
    lines = list(map(line, EDGE_CASE_IDS, vectors))
    payload = lines[1].partition(",")[2]
    padded = ";".join(f" {element:+012} " for element in vectors[2])
    format_variants = [
        f",{payload}",
        f'"q","{payload}"',
        f"t,{payload};;",
        f"f,{payload},x;1",
        f"p,{padded}",
    ]
    return [
        *lines,
        lines[0],
        lines[0],
        line("9", vectors[3]),
        *format_variants,
        *MALFORMED_LINES,
    ]


def make_edge_case_changes() -> list[tuple]:
    new_vectors = make_offsetting_vectors(9, 8, seed=1)
    return [
        (1, "a", 1, True, None, make_timestamp(9)),
        (2, "new", 1, False, new_vectors[0], make_timestamp(1)),
        (3, "10", -9, False, TINY_VECTORS["b"], make_timestamp(2)),
        (3, "10", -9, False, TINY_VECTORS["b"], make_timestamp(2)),
        (4, "ab", 1, False, new_vectors[1], make_timestamp(3)),
        (5, "nobody", 1, True, None, make_timestamp(3)),
        (6, "bc", 1, False, None, make_timestamp(4)),
        (7, "9", 1, False, [e + 1 for e in TINY_VECTORS["a"]], make_timestamp(4)),
        (8, "a", 1, False, TINY_VECTORS["c"], make_timestamp(5)),
        (9, "ab", 1, False, new_vectors[2], make_timestamp(3)),
        (10, "c", 1, False, [1, None], make_timestamp(6)),
        (11, "new", 1, True, None, make_timestamp(7)),
        (12, "new", 1, False, new_vectors[3], make_timestamp(8)),
        (13, "hollow", 77, False, [], make_timestamp(8)),
    ]


def make_edge_case_updates() -> list[tuple]:
    rng = random.Random(6)
    ids = [row[0] for row in make_edge_case_store()] + [None, "unknown"]
    updates = []
    for update_id in range(400):
        vec_id = "10" if update_id % 3 == 0 else rng.choice(ids)
        pos = rng.choice([0, 1, 7, 8, 29, 610, -1, INT_MAX, None])
        amount = rng.choice(
            [0, 5, -40, 900, None, INT_MAX if update_id % 7 == 0 else 1]
        )
        arrival_hour = rng.randrange(100)
        event_time = (
            make_timestamp(arrival_hour - rng.choice([0, 24, 24.01, -1]))
            if update_id % 20
            else None
        )
        updates.append(
            (update_id, vec_id, pos, amount, event_time, make_timestamp(arrival_hour))
        )
    return updates + updates[::9]


def make_edge_case_requests() -> list[tuple]:
    rng = random.Random(7)
    store = make_edge_case_store()
    requests = []
    for request_id in range(90):
        pool = rng.choice(store)[1]
        ids = [
            vec_id
            for vec_id, pool_id, _ in store
            if pool_id == pool or request_id % 9 == 0
        ]
        members = rng.choices(ids + [None, "unknown"] * (request_id % 5 == 0), k=3)
        requests.append(
            (
                request_id,
                *members,
                rng.choice([None, 20, 400]),
                make_timestamp(request_id),
            )
        )
    empty_vec_id = next(vec_id for vec_id, _, vec in store if vec == [])
    other_pool_vec_id = next(vec_id for vec_id, pool, _ in store if pool == -9)
    fixed_triples = [
        ("9", "10", "a"),
        (empty_vec_id, empty_vec_id, empty_vec_id),
        ("9", other_pool_vec_id, "A"),
    ]
    return requests + [
        (100 + n, *ids, 400, make_timestamp(0)) for n, ids in enumerate(fixed_triples)
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    files = {
        "plain.csv": make_edge_case_lines(8, seed=8),
        "long.csv": make_edge_case_lines(620, seed=9, swing=600)[:9],
        "_odd name+50%:ü.gz": make_edge_case_lines(5, seed=10, swing=10**9)[:8],
        "007": [line(vec_id, vec) for vec_id, vec in TINY_VECTORS.items()],
        "blank.csv": [None, " "],
    }
    file_lines = [(name, text) for name, lines in files.items() for text in lines]
    events = [
        (n % 40, make_timestamp(n * 7) if n % 9 else None, n % 4 or None)
        for n in range(60)
    ]
    main_lines = (
        make_edge_case_lines(12, seed=11)
        + make_edge_case_lines(3, seed=12, swing=10**9)[:8]
    )
    return {
        "main_lines": list(enumerate(main_lines)),
        "batch_lines": [
            (line_number, *fields) for line_number, fields in enumerate(file_lines)
        ],
        "pools": [
            (1, "north", 400),
            (-9, "north", None),
            (2, None, 30),
            (3, "", 0),
            (50, "x", 1),
        ],
        "pool_vectors": make_edge_case_store(),
        "vector_changes": make_edge_case_changes(),
        "vector_updates": make_edge_case_updates(),
        "triple_requests": make_edge_case_requests(),
        "events": events + events[:5],
    }


_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "array<int>": pa.list_(pa.int32()),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(directory: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each standard table to ``directory`` as Parquet. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        columns = map(str.split, ddl.split(", "))
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type]) for column, data_type in columns
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), directory / f"{name}.parquet"
        )
    return str(directory)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read a Parquet table from ``data_dir`` as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]
