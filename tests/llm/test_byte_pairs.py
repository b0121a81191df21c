"""Test SQL byte-pair encoding against `tiktoken`, and check that decoding round-trips."""

import base64
import itertools
import os
import random
import sys
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql.functions import lit, unhex

from evenkeel.llm import byte_pairs
from evenkeel.llm.byte_pairs import WORD_PATTERN, Vocabulary, decode_ids, encode_texts
from evenkeel.sources.tables import create_local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
)

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_reference_encoder(
    ranks: dict[bytes, int] | None = None, pattern: str = WORD_PATTERN
):
    if ranks is None:
        path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
        lines = map(bytes.split, path.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.read()


def assert_encoding_matches_reference(
    spark, texts: list[str | None], vocabulary: Vocabulary, reference_encoder
) -> None:
    docs = documents(spark, list(enumerate(texts)))
    actual = collect_by_id(decode_ids(encode_texts(docs, vocabulary), vocabulary))
    for doc_id, text in enumerate(texts):
        assert actual[doc_id].ids == reference_encoder(text or ""), ascii(text)[:200]
        assert actual[doc_id].decoded == (text or "").encode()


def test_encodes_prose_and_edge_case_texts(spark, vocabulary):
    rng = random.Random(0)
    fragments = [
        *" \t\n\r\x1c\x85 　'=-.",
        "  ",
        "'s",
        "'LL",
        "é",
        "中",
        "😀",
        "12",
        "½",
        "the",
    ]
    texts = [
        generate_text(rng, 80, language) for language in SYLLABLES for _ in range(20)
    ]
    texts += ["".join(rng.choices(fragments, k=60)) for _ in range(200)]
    texts += [symbol * length for symbol in "a =.\n" for length in range(1, 40)]
    assert_encoding_matches_reference(
        spark,
        [*texts, *EDGE_CASE_TEXTS, "<|endoftext|>"],
        vocabulary,
        build_reference_encoder(),
    )


def test_encodes_characters_across_unicode_range(spark, vocabulary):
    code_points = [
        code_point
        for code_point in range(0, sys.maxunicode, 29)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"{chr(c)}'s " for c in batch)
        for batch in itertools.batched(code_points, 200)
    ]
    assert_encoding_matches_reference(
        spark, texts, vocabulary, build_reference_encoder()
    )


def test_encodes_very_long_texts_and_words(spark, vocabulary):
    rng = random.Random(1)
    texts = [
        generate_text(rng, 400_000),
        generate_text(rng, 20_000).replace(" ", ""),
        "ab" * 300_000,
    ]
    assert_encoding_matches_reference(
        spark,
        [*texts, "".join(rng.choices("ACGT", k=50_000))],
        vocabulary,
        build_reference_encoder(),
    )


@pytest.mark.parametrize("seed", range(4))
def test_handles_out_of_order_merge_ranks(spark, seed):
    """With shuffled ranks, a merge can create a pair that outranks that merge or is unmergeable."""
    rng = random.Random(seed)
    tokens = [
        bytes(t) for size in range(2, 6) for t in itertools.product(b"ab", repeat=size)
    ]
    ranks = SINGLE_BYTE_RANKS | {
        token: rank for rank, token in enumerate(rng.sample(tokens, 45), 256)
    }
    texts = [
        "".join(rng.choices("ab", [5, 2], k=rng.randint(1, 30))) for _ in range(500)
    ]
    synthetic_vocab = Vocabulary.of(ranks)
    assert not all(synthetic_vocab.merges["in_order"].to_pylist())
    assert_encoding_matches_reference(
        spark, texts, synthetic_vocab, build_reference_encoder(ranks)
    )


def test_supports_custom_word_pattern(spark):
    ranks = SINGLE_BYTE_RANKS | {b"12": 256, b"34": 257}
    pattern = r"(\d{1,3})|(\D+)"
    assert_encoding_matches_reference(
        spark,
        ["1234 x 341234"],
        Vocabulary.of(ranks, pattern),
        build_reference_encoder(ranks, pattern),
    )


def test_word_cache_eviction_does_not_change_token_ids(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(byte_pairs, "MAX_REMEMBERED_BYTES", 1_500)
    monkeypatch.setattr(byte_pairs, "SLICE_BYTES", 1_000)
    rng = random.Random(2)
    assert_encoding_matches_reference(
        spark,
        [generate_text(rng, 100) for _ in range(24)],
        vocabulary,
        build_reference_encoder(),
    )


def test_decode_handles_nulls_unknown_ids_and_partial_utf8(spark):
    id_lists = [[104, 105], [], None, [104, None], [104, 256], [-1], [195]]
    encoded_df = create_local_table(
        spark, list(enumerate(id_lists)), "doc_id long, ids array<int>"
    ).coalesce(1)
    actual = collect_by_id(decode_ids(encoded_df, Vocabulary.of(SINGLE_BYTE_RANKS)))
    assert [row.decoded for row in actual.values()] == [
        b"hi",
        b"",
        None,
        None,
        None,
        None,
        b"\xc3",
    ]


def test_handles_duplicate_rows_null_ids_column_collisions_invalid_utf8_and_empty_input(
    spark,
):
    byte_vocab = Vocabulary.of(SINGLE_BYTE_RANKS)
    docs = documents(
        spark, [(None, "a", "x", "y", 7)] * 2, "IDS string, decoded string, row int"
    )
    result_df = decode_ids(encode_texts(docs, byte_vocab), byte_vocab)
    assert result_df.columns == ["doc_id", "text", "row", "ids", "decoded"]
    assert result_df.collect() == [(None, "a", 7, [97], b"a")] * 2
    assert (
        decode_ids(encode_texts(docs.limit(0), byte_vocab), byte_vocab).collect() == []
    )
    # Deliberately replace the text with invalid UTF-8.
    malformed_docs = docs.withColumn("text", unhex(lit("61FF")).cast("string"))
    assert bytes(encode_texts(malformed_docs, byte_vocab).first().ids).decode() == "a�"


def test_rejects_invalid_vocabularies():
    for ranks in ({b"a": 0}, SINGLE_BYTE_RANKS | {b"ab": 0}):
        with pytest.raises(ValueError):
            Vocabulary.of(ranks)
