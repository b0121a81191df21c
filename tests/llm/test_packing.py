"""Tests for sequence packing: lossless token ID round trips and per-sequence source mixtures."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from evenkeel.llm.packing import DEFAULT_TOKENIZER, assemble_sequences, pack_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

SOURCES = ["web", "books", "code"]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    sources = rng.choices(SOURCES, [5, 3, 2], k=240)
    return [
        (n, generate_text(rng, rng.randint(1, 90)), source)
        for n, source in enumerate(sources)
    ]


def assert_round_trip(pieces: list, texts: dict[int, str | None], window: int) -> None:
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    token_ids = defaultdict(list)
    seq_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == len(token_ids[piece.doc_id])
            and len(piece.ids) == 4 * piece.length > 0
        )
        token_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert token_ids == {
        n: [*tokenizer.encode(text or "").ids, 0] for n, text in texts.items()
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        seq_lengths[piece.sequence_id] += piece.length
    assert sorted(seq_lengths) == list(range(len(seq_lengths)))
    assert (
        {seq_lengths[n] for n in range(len(seq_lengths) - 1)}
        == {window}
        >= {max(seq_lengths.values())}
    )


def compute_source_mixtures(
    pieces: list, rows: list[tuple], sources: list[str] = SOURCES
) -> np.ndarray:
    token_counts = np.zeros(
        (1 + max(piece.sequence_id for piece in pieces), len(sources))
    )
    for piece in pieces:
        token_counts[
            piece.sequence_id, sources.index(rows[piece.doc_id][2])
        ] += piece.length
    return token_counts


def test_each_sequence_matches_corpus_source_mixture(spark, rows):
    docs = documents(spark, rows, "source string")
    pieces = pack_documents(docs, window=128, stretch_windows=7).collect()
    assert_round_trip(pieces, {n: text for n, text, _ in rows}, 128)
    token_counts = compute_source_mixtures(pieces, rows)
    errors = token_counts[:-1] - 128 * token_counts.sum(axis=0) / token_counts.sum()
    assert np.abs(errors).max() < 2.5 and np.abs(errors.cumsum(axis=0)).max() < 2


def test_target_shares_hold_until_source_is_exhausted(spark, rows):
    docs = documents(spark, rows, "source string")
    shares = {"web": 0.15, "code": 0.6}
    pieces = pack_documents(
        docs, shares=shares, window=100, stretch_windows=5
    ).collect()
    assert_round_trip(pieces, {n: text for n, text, _ in rows}, 100)
    token_counts = compute_source_mixtures(pieces, rows)
    exhausted_at = int(token_counts[:, 2].sum() // 60)
    assert (
        exhausted_at > 20
        and np.abs(token_counts[:exhausted_at] - [15, 25, 60]).max() <= 2
    )
    assert (
        np.abs(
            token_counts[exhausted_at + 2 : exhausted_at + 12] - [37.5, 62.5, 0]
        ).max()
        <= 2
    )


def test_preserves_shares_with_hundreds_of_sources(spark):
    rng = random.Random(1)
    rows = [(n, generate_text(rng, 8), f"s{n % 300}") for n in range(600)]
    rows.append((600, generate_text(rng, 4_000), "s300"))
    pieces = pack_documents(
        documents(spark, rows, "source string"), stretch_windows=7
    ).collect()
    assert_round_trip(pieces, {n: text for n, text, _ in rows}, 1024)
    token_counts = compute_source_mixtures(pieces, rows, [f"s{n}" for n in range(301)])
    errors = token_counts[:-1] - 1024 * token_counts.sum(axis=0) / token_counts.sum()
    assert np.abs(errors).max() < 2.5 and np.abs(errors.cumsum(axis=0)).max() < 2


def test_min_run_limits_fragmentation_with_many_sources(spark):
    rng = random.Random(2)
    rows = [(n, generate_text(rng, 60), f"s{n}") for n in range(1_000)]
    docs = documents(spark, rows, "source string")
    pieces = pack_documents(docs, stretch_windows=80, min_run=16).collect()
    assert_round_trip(pieces, {n: text for n, text, _ in rows}, 1024)
    assert np.mean([piece.length >= 16 for piece in pieces]) > 0.95


def test_handles_edge_case_texts_and_null_sources(spark):
    rows = [
        (n, text, f"s{n}" if n % 3 else None, 0)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    pieces = pack_documents(
        documents(spark, rows, "source string, queue int"), stretch_windows=9
    )
    assert_round_trip(pieces.collect(), dict(enumerate(EDGE_CASE_TEXTS)), 1024)


def test_packs_duplicate_rows_and_pads_sequences(spark):
    pieces = pack_documents(
        documents(spark, [(None, "a a", "s")] * 3, "source string"), window=6
    )
    sequences = (
        assemble_sequences(pieces, window=6, pad_id=9).orderBy("sequence_id").collect()
    )
    actual = [
        (np.frombuffer(row.ids, "<u4").tolist(), row.offsets) for row in sequences
    ]
    assert actual == [([64, 257, 0, 64, 257, 0], [0, 3]), ([64, 257, 0, 9, 9, 9], [0])]


def test_handles_empty_input_and_rejects_invalid_arguments(spark):
    empty_df = documents(spark, [], "source string")
    assert pack_documents(empty_df).count() == 0
    with pytest.raises(ValueError, match="shares"):
        pack_documents(empty_df, shares={"a": 0.7, "b": 0.7})
    with pytest.raises(ValueError, match="min_run"):
        pack_documents(empty_df, min_run=0)
