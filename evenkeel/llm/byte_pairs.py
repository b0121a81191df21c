"""Byte-level byte-pair encoding and decoding, by SQL that DuckDB runs inside each task.

Texts are cut into words by a pattern. Every word that a task has not seen yet becomes rows of
token and position, and a recursive query contracts those against the merge table until no pair is
left. Decoding joins ids with the vocabulary and concatenates the bytes by ordered aggregation.
Nothing is shuffled, and only the vocabulary is broadcast.
"""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct

from evenkeel.llm.batches import SLICE_BYTES, add_struct_fields, runs
from evenkeel.llm.words import sizes_to_offsets, encode_utf8

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The words within which byte-level vocabularies merge.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_RANK_FILE_BYTES = 32 << 20
# A task remembers the ids of this many bytes of words, and then starts afresh.
MAX_REMEMBERED_BYTES = 8 << 20
_BYTES_PER_QUERY = 1 << 19
_IDS_PER_QUERY = 1 << 18

_CREATE_TABLES_SQL = """
CREATE TABLE vocabulary AS SELECT id, bytes, hex(bytes) AS digits FROM given_tokens;
CREATE TABLE merges AS SELECT * FROM given_merges
"""

# A word that is itself a token is never taken apart.
_RESET_LEXICON_SQL = (
    "CREATE OR REPLACE TABLE lexicon AS SELECT bytes, [id] AS ids FROM vocabulary"
)

_UNKNOWN_WORDS_SQL = "SELECT bytes FROM words ANTI JOIN lexicon USING (bytes)"

# A token covers the bytes from pos to stop. A round contracts each word's leftmost pair of least
# rank. If the merge is in order, the next rounds would do nothing but take the pair's later
# occurrences, so these go along: every other one where they overlap, as in a row of equal letters.
_MERGE_PAIRS_SQL = """
INSERT INTO lexicon
WITH RECURSIVE rounds(word, pos, stop, token, is_final) AS (
  SELECT word, pos, pos + 1, token, false FROM single_bytes
  UNION ALL (
    WITH tokens AS (
      SELECT * FROM rounds WHERE NOT is_final
    ),
    pairs AS MATERIALIZED (
      SELECT a.word, a.pos, b.pos AS middle, b.stop, rank, in_order, head = tail AS may_overlap
      FROM tokens a
      JOIN tokens b ON b.pos = a.stop
      JOIN merges ON merges.head = a.token AND merges.tail = b.token
    ),
    least AS MATERIALIZED (
      SELECT word, min(rank) AS rank FROM pairs GROUP BY word
    ),
    occurrences AS MATERIALIZED (
      SELECT * FROM pairs SEMI JOIN least USING (word, rank)
    ),
    contested AS (
      SELECT *, row_number() OVER (PARTITION BY word ORDER BY pos) AS place,
             pos - place * (middle - pos) AS chain
      FROM occurrences
      WHERE may_overlap OR NOT in_order
    ),
    contracted AS MATERIALIZED (
      SELECT pos, middle, stop, rank FROM occurrences WHERE in_order AND NOT may_overlap
      UNION ALL
      SELECT pos, middle, stop, rank FROM contested WHERE in_order OR place = 1
      QUALIFY row_number() OVER (PARTITION BY word, chain ORDER BY pos) % 2 = 1
    )
    SELECT t.word, t.pos, coalesce(c.stop, t.stop), coalesce(c.rank, t.token), least.rank IS NULL
    FROM tokens t
    LEFT JOIN least ON least.word = t.word
    LEFT JOIN contracted c ON c.pos = t.pos
    ANTI JOIN contracted absorbed ON absorbed.middle = t.pos
  )
)
SELECT any_value(new_words.bytes), list(rounds.token ORDER BY pos)
FROM rounds JOIN single_bytes USING (pos) JOIN new_words USING (number)
WHERE is_final
GROUP BY number
"""

_WORD_IDS_SQL = "SELECT number, ids FROM words JOIN lexicon USING (bytes)"

_CONCATENATE_TOKENS_SQL = """
WITH concatenated AS (
  SELECT number, count(*) AS size, unhex(string_agg(digits, '' ORDER BY pos)) AS bytes
  FROM placed_ids JOIN vocabulary USING (id)
  GROUP BY number
)
SELECT if(size = 0, ''::BLOB, bytes) AS bytes
FROM lists LEFT JOIN concatenated USING (number, size)
ORDER BY number
"""


@dataclass(frozen=True)
class Vocabulary:
    """The ``tokens`` (``id``, ``bytes``) of a vocabulary, and the ``merges`` that make them.

    A merge joins ``head`` and ``tail`` into the token ``rank``. It is ``in_order`` if all merges
    that build on it rank higher, as they do in a trained vocabulary.
    """

    tokens: pa.Table
    merges: pa.Table
    pattern: str

    @classmethod
    def read(cls, path: str | None = None, pattern: str = WORD_PATTERN) -> Vocabulary:
        """Read a rank file, by default `DEFAULT_RANK_FILE` in the folder ``$TOKENIZER_DIR``."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        if file.stat().st_size > MAX_RANK_FILE_BYTES:
            raise ValueError(f"{file} is too large to be a vocabulary")
        lines = filter(None, map(bytes.split, file.read_bytes().splitlines()))
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @classmethod
    def of(cls, ranks: dict[bytes, int], pattern: str = WORD_PATTERN) -> Vocabulary:
        """The vocabulary in which each token's id is its rank."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary has a token for every byte")
        if len(set(ranks.values())) < len(ranks):
            raise ValueError("two tokens have the same rank")
        made = {
            rank: pair
            for token, rank in ranks.items()
            if (pair := _find_last_merge(token, ranks))
        }
        overtaken = {
            part for rank, pair in made.items() for part in pair if part > rank
        }
        merges = {
            "head": pa.array([head for head, _ in made.values()], pa.int32()),
            "tail": pa.array([tail for _, tail in made.values()], pa.int32()),
            "rank": pa.array(list(made), pa.int32()),
            "in_order": pa.array([rank not in overtaken for rank in made], pa.bool_()),
        }
        tokens = {"id": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
        return cls(pa.table(tokens), pa.table(merges), pattern)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the ``ids`` of each whole text, as ``encode_ordinary`` of `tiktoken` gives them.

    A null or empty text has none, and invalid UTF-8 reads as replacement characters. No token is
    special. A text or word of any length is encoded whole. Repeated rows stay repeated, an empty
    table stays empty, and an earlier column ``ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    newer = _newer_unicode_pattern()

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _Codec(shared.value) as codec:
            for texts in batches:
                sizes = pc.binary_length(texts).fill_null(0).to_numpy()
                for run in runs(sizes, SLICE_BYTES):
                    yield codec.encode(
                        _pretokenize(texts[run], shared.value.pattern, newer)
                    )

    ids = arrow_udf(encode, "array<int>").asNondeterministic()("text")
    return add_struct_fields(docs, struct(ids.alias("ids")))


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the bytes that each row's ``ids`` stand for as ``decoded``. They need not be UTF-8.

    No ids give no bytes. The result is null if the list is null, or holds a null or an id that the
    vocabulary lacks. Repeated rows stay repeated, and an earlier column ``decoded`` is replaced.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _Codec(shared.value) as codec:
            for ids in batches:
                for run in runs(
                    ids.value_lengths().fill_null(0).to_numpy(), _IDS_PER_QUERY
                ):
                    yield codec.decode(ids[run])

    decoded = arrow_udf(decode, "binary").asNondeterministic()("ids")
    return add_struct_fields(encoded, struct(decoded.alias("decoded")))


class _Codec:
    """One task's in-memory database: the vocabulary, and a ``lexicon`` of the words met so far."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._query(
            _CREATE_TABLES_SQL,
            given_tokens=vocabulary.tokens,
            given_merges=vocabulary.merges,
        )
        self._query(_RESET_LEXICON_SQL)
        self._remembered = 0
        self._byte_ids = np.zeros(256, np.int32)
        self._is_spanned = np.zeros((256, 256), bool)
        owners, data = _explode_bytes(vocabulary.tokens["bytes"].combine_chunks())
        alone = np.bincount(owners)[owners] == 1
        self._byte_ids[data[alone]] = vocabulary.tokens["id"].to_numpy()[owners[alone]]
        inner = np.flatnonzero(np.diff(owners) == 0)
        self._is_spanned[data[inner], data[inner + 1]] = True

    def __enter__(self) -> _Codec:
        return self

    def __exit__(self, *_) -> None:
        self._database.close()

    def _query(self, sql: str, **tables: pa.Table | dict) -> pa.Table | None:
        for name, table in tables.items():
            self._database.register(name, pa.table(table))
        result = self._database.sql(sql)
        return None if result is None else result.to_arrow_table()

    def encode(self, words: pa.ListArray) -> pa.ListArray:
        """The ids of each list of words."""
        occurring = words.flatten().cast(pa.binary()).dictionary_encode()
        distinct = {
            "number": np.arange(len(occurring.dictionary)),
            "bytes": occurring.dictionary,
        }
        if self._remembered > MAX_REMEMBERED_BYTES:
            self._query(_RESET_LEXICON_SQL)
            self._remembered = 0
        unknown = self._query(_UNKNOWN_WORDS_SQL, words=distinct)[
            "bytes"
        ].combine_chunks()
        for run in runs(pc.binary_length(unknown).to_numpy(), _BYTES_PER_QUERY):
            self._learn(unknown[run])
        known = self._query(_WORD_IDS_SQL).sort_by("number")["ids"].combine_chunks()
        ids = known.take(occurring.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _learn(self, words: pa.Array) -> None:
        """Add words to the lexicon.

        No merge joins two bytes that stand side by side in no token. The stretches between such
        bytes therefore count as words of their own, which spares a long word most of its rounds.
        """
        numbers, data = _explode_bytes(words)
        goes_on = (np.diff(numbers) == 0) & self._is_spanned[data[:-1], data[1:]]
        stretches = sizes_to_offsets(~goes_on).astype(np.int32)
        single_bytes = {
            "number": numbers,
            "word": stretches,
            # A position is left out after each word, so that no token has a neighbour in another.
            "pos": np.arange(len(data), dtype=np.int32) + stretches,
            "token": self._byte_ids[data],
        }
        new_words = {"number": np.arange(len(words)), "bytes": words}
        self._query(_MERGE_PAIRS_SQL, single_bytes=single_bytes, new_words=new_words)
        self._remembered += len(data)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids."""
        lists = {
            "number": np.arange(len(ids), dtype=np.int32),
            "size": ids.value_lengths(),
        }
        numbers = np.repeat(lists["number"], lists["size"].fill_null(0))
        positions = np.arange(len(numbers), dtype=np.int32)
        placed_ids = {"number": numbers, "pos": positions, "id": ids.flatten()}
        decoded = self._query(
            _CONCATENATE_TOKENS_SQL, lists=lists, placed_ids=placed_ids
        )
        return decoded["bytes"].combine_chunks()


def _explode_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of strings laid end to end: the number of its string, and its value."""
    data = np.frombuffer(b"".join(strings.to_pylist()), np.uint8)
    return np.repeat(np.arange(len(strings)), pc.binary_length(strings)), data


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int] | None:
    """The two tokens that a token is made of, or None if no merges lead to it.

    Whatever surrounds them, a token's bytes merge in one order, so there is only one such pair.
    """
    cuts = list(range(len(token) + 1))
    while len(cuts) > 3:
        joined = [
            ranks.get(token[start:stop], sys.maxsize)
            for start, stop in zip(cuts, cuts[2:])
        ]
        if (least := min(joined)) == sys.maxsize:
            return None
        del cuts[joined.index(least) + 1]
    return (
        (ranks[token[: cuts[1]]], ranks[token[cuts[1] :]]) if len(cuts) == 3 else None
    )


def _newer_unicode_pattern() -> str:
    """A pattern for the letters and digits of a newer Unicode version than `tiktoken` knows."""
    every = "".join(map(chr, range(sys.maxunicode + 1)))
    ours = "".join(regex.findall(r"[\p{L}\p{N}]+", every))
    plain_bytes = {bytes([byte]): byte for byte in range(256)}
    others = tiktoken.Encoding(
        "others",
        pat_str=r"[^\p{L}\p{N}]",
        mergeable_ranks=plain_bytes,
        special_tokens={},
    )
    codes = np.array(
        [*map(ord, bytes(others.encode_ordinary(ours)).decode()), sys.maxunicode]
    )
    blocks = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1)
    return f"[{''.join(f'{chr(block[0])}-{chr(block[-1])}' for block in blocks)}]"


def _pretokenize(texts: pa.Array, pattern: str, newer: str) -> pa.ListArray:
    """The words of each text. Characters that match ``newer`` are cut like symbols."""
    words, splitter = [], regex.compile(pattern)
    for data, has_newer in zip(
        encode_utf8(texts), pc.match_substring_regex(texts, newer).to_pylist()
    ):
        text = data.decode(errors="replace")
        if has_newer or splitter.groups:
            matches = splitter.finditer(
                regex.sub(newer, "\N{REPLACEMENT CHARACTER}", text)
            )
            words.append([text[match.start() : match.end()] for match in matches])
        else:
            words.append(splitter.findall(text))
    return pa.array(words, pa.list_(pa.string()))
