"""Test the predefined queries and the pipeline on generated tables against Python references."""

import base64
import hashlib
import math
import os
import random
import struct
import zlib
from collections import Counter
from pathlib import Path

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from evenkeel.llm import plans
from evenkeel.llm.tables import SCHEMAS
from evenkeel.sources.tables import create_local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    find_connected_components,
    split_words,
)
from tests.llm.test_byte_pairs import build_reference_encoder
from tests.llm.test_decontamination import brute_force_contamination
from tests.llm.test_line_dedup import deduplicate_sequentially
from tests.llm.test_near_duplicates import reference_simhash
from tests.llm.test_packing import assert_round_trip
from tests.samples import read_rows


@pytest.fixture(scope="module")
def corpus_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="module")
def texts(corpus_dir) -> dict[int, str]:
    return dict(sorted(row[:2] for row in read_rows(corpus_dir, "documents")))


def get_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def find_simhash_components(texts: dict[int, str]) -> dict[int, int]:
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    return find_connected_components(
        list(texts), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )


def test_identifies_languages_of_held_out_documents(spark, corpus_dir):
    actual = collect_by_id(plans.document_languages(spark, corpus_dir))
    held_out = [
        row for row in read_rows(corpus_dir, "documents") if get_fold(row[0], 3) == 1
    ]
    assert {n for n, row in actual.items() if row.held_out} == {
        row[0] for row in held_out
    }
    assert sum(actual[row[0]].lang_pred == row[2] for row in held_out) >= 0.95 * len(
        held_out
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, corpus_dir, texts
):
    tokens = {doc_id: [*split_words(text), " "] for doc_id, text in texts.items()}
    counts = Counter(token for n in tokens if get_fold(n, 10) for token in tokens[n])
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    actual = collect_by_id(plans.document_likelihoods(spark, corpus_dir))
    expected = {
        n: sum(math.log10((counts[t] + 0.1) / smoothed_total) for t in tokens[n])
        for n in tokens
    }
    assert {n: row.base_score for n, row in actual.items()} == pytest.approx(expected)
    assert (
        sum(row.score - row.base_score for row in actual.values() if row.held_out) > 0
    )


def test_benchmark_overlap(spark, corpus_dir, texts):
    actual = collect_by_id(plans.benchmark_overlap(spark, corpus_dir))
    benchmark_items = read_rows(corpus_dir, "benchmark")
    for doc_id, text in texts.items():
        n_words, matches, item_ids = brute_force_contamination(text, benchmark_items)
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        assert actual[doc_id][1:6] == (
            n_words,
            len(matches),
            len(item_ids),
            digest,
            bool(matches),
        )


def test_simhash_components(spark, corpus_dir, texts):
    actual = collect_by_id(plans.simhash_components(spark, corpus_dir))
    component_ids = find_simhash_components(texts)
    assert actual == {
        n: (n, f"{reference_simhash(text):016x}", component_ids[n])
        for n, text in texts.items()
    }


def test_token_round_trips(spark, corpus_dir, texts):
    actual = collect_by_id(plans.token_round_trips(spark, corpus_dir))
    encode = build_reference_encoder()
    for doc_id, text in texts.items():
        token_ids = encode(text)
        digests = [
            hashlib.sha256(t.encode()).hexdigest()
            for t in (",".join(map(str, token_ids)), text)
        ]
        assert actual.pop(doc_id) == (doc_id, len(token_ids), *digests)
    assert not actual


def test_deduplicated_lines(spark, corpus_dir, texts):
    result_df = plans.deduplicated_lines(spark, corpus_dir).select("doc_id", "text")
    expected = deduplicate_sequentially(list(texts.values()), 3)
    assert dict(result_df.collect()) == {
        n: text for n, (text, _) in zip(texts, expected)
    }


def test_packed_pieces(spark, corpus_dir, texts):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    token_ids = {
        n: [*tokenizer.encode(t, add_special_tokens=False).ids, 0]
        for n, t in texts.items()
    }
    pieces = plans.packed_pieces(spark, corpus_dir).collect()
    doc_lengths, seq_lengths = Counter(), Counter()
    for piece in sorted(pieces):
        piece_tokens = token_ids[piece.doc_id][piece.start :][: piece.length]
        checksum = zlib.crc32(struct.pack(f"<{piece.length}I", *piece_tokens))
        assert piece[1:5] == (
            doc_lengths[piece.doc_id],
            len(piece_tokens),
            checksum,
            len(token_ids[piece.doc_id]),
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert (
        doc_lengths == {n: len(ids) for n, ids in token_ids.items()}
        and max(seq_lengths.values()) == 1024
    )


def test_archived_pages(spark, corpus_dir):
    actual = collect_by_id(plans.archived_pages(spark, corpus_dir), "page_id")
    first_id_by_digest = {}
    for page_id, _, html in sorted(read_rows(corpus_dir, "pages")):
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        expected = (
            ("revisit", first_id_by_digest[digest])
            if digest in first_id_by_digest
            else ("response", None)
        )
        assert actual.pop(page_id)[1:5] == (len(html.encode()), digest, *expected)
        first_id_by_digest.setdefault(digest, page_id)
    assert not actual


def test_pipeline_chains_stages_and_reuses_outputs_on_rerun(
    spark, corpus_dir, texts, folder
):
    pieces = corpus_pipeline.run(spark, corpus_dir, folder).collect()
    stage_dfs = [
        (folder / name / "rows").read() for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for df in stage_dfs
    )
    assert stage_dfs[1].filter("n_chars != length(text)").isEmpty()
    filtered, line_deduped, near_deduped, decontaminated = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs
    )

    assert filtered.items() <= texts.items() and len(filtered) >= 0.97 * len(texts)
    expected_deduped = zip(
        sorted(filtered),
        deduplicate_sequentially([filtered[n] for n in sorted(filtered)], 3),
    )
    assert (
        line_deduped
        == {n: text for n, (text, _) in expected_deduped if text.strip()}
        != filtered
    )
    assert near_deduped == {
        n: line_deduped[n] for n in find_simhash_components(line_deduped).values()
    }
    benchmark_items = read_rows(corpus_dir, "benchmark")
    assert decontaminated == {
        n: text
        for n, text in near_deduped.items()
        if not brute_force_contamination(text, benchmark_items)[1]
    }
    assert_round_trip(pieces, decontaminated, 1024)

    output_paths = set(Path(folder.path).rglob("*"))
    assert corpus_pipeline.run(spark, corpus_dir, folder).count() == len(pieces)
    assert set(Path(folder.path).rglob("*")) == output_paths


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", {0, 1, 2, 3}),
        ("line_dedup", set()),
        ("simhash_near_dedup", {1, 2}),
        ("benchmark_decontamination", set()),
        ("packing", set()),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir, name, dropped):
    rng = random.Random(0)
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        (n, text, None, None, None, 1, 2) for n, text in enumerate(EDGE_CASE_TEXTS[:4])
    ]
    rows += [
        (n, generate_text(rng, 40), "aa", "web", 0, 1, 2)
        for n in [*range(10, 30), None]
    ]
    rows += [rows[-2], (30, generate_text(rng, 40_000), "aa", "web", 0, 1, 2)]
    docs = create_local_table(
        spark, rows, f"{SCHEMAS['documents']}, row int, rejected int"
    )
    result_df = stage(spark, docs, corpus_dir)
    output_rows = result_df.collect()
    assert {row.doc_id for row in output_rows} == {row[0] for row in rows} - dropped
    assert name == "packing" or (
        result_df.columns == docs.columns and set(output_rows) <= set(rows)
    )
    assert stage(spark, docs.limit(0), corpus_dir).count() == 0


def test_language_filter_handles_unlabelled_corpus(spark, corpus_dir):
    docs = documents(
        spark, [(1, "thing", None), (2, "12", None), (3, None, None)], "lang string"
    )
    assert collect_by_id(
        corpus_pipeline.filter_by_language(spark, docs, corpus_dir)
    ).keys() == {1}
