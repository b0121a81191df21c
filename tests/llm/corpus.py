"""Small test corpora of synthetic text generated from random syllables."""

import random
import re

from pyspark.sql import DataFrame, Row, SparkSession

from evenkeel.sources.tables import create_local_table

SYLLABLES = {
    "aa": ["th", "an", "ing", "er", "wh", "ly", "ou", "st"],
    "bb": ["sch", "keit", "ü", "ver", "pf", "ß", "zu", "ei"],
    "cc": ["ción", "ñ", "os", "que", "ll", "ado", "rr", "í"],
}

# Inputs that every operator must handle: null, empty, blank, no words, non-ASCII and very long.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f ",
    "12 34 !?",
    "x",
    "Éa  nbsp  İK 😀 中文 \x00 nul\x1c",
    "y" * 70_000,
    "one two " * 30_000,
]


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def mutate_text(rng: random.Random, text: str, num_changes: int) -> str:
    """Return the text with ``num_changes`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = generate_text(rng, 1, "bb")
    return " ".join(words)


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(
        pattern, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = "", parts: int = 3
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and any extra columns in ``parts`` partitions."""
    schema = ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    return create_local_table(spark, rows, schema).repartition(parts)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def find_connected_components(ids: list[int], has_edge) -> dict[int, int]:
    """Map each id to the smallest id in its connected component by checking all pairs."""
    labels = {}
    for start in sorted(ids):
        frontier = [] if start in labels else [start]
        labels.setdefault(start, start)
        while frontier:
            node = frontier.pop()
            neighbors = [
                other for other in ids if other not in labels and has_edge(node, other)
            ]
            labels |= dict.fromkeys(neighbors, start)
            frontier += neighbors
    return labels


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Arrow|Pandas", plan))
