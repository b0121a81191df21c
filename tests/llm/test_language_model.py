"""Test unigram and n-gram scores against exact counts computed in pure Python."""

import math
import random
from collections import Counter
from pathlib import Path
from unittest import mock

import pytest
from pyspark import Broadcast

from evenkeel.llm import language_model
from evenkeel.llm.bloom import LogFrequencyBloom
from evenkeel.llm.language_model import (
    score_texts,
    materialize_scores,
    train_ngram_model,
)
from evenkeel.llm.unigrams import unigram_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    split_words,
)

END = " "
RNG = random.Random(0)
PHRASES = [generate_text(RNG, 5) for _ in range(60)]
TRAINING_TEXTS = [
    " ".join(RNG.choices(PHRASES, k=8)) for _ in range(150)
] + EDGE_CASE_TEXTS
UNSEEN_TEXT = " ".join(RNG.choices(PHRASES, k=8))
TEXTS = [
    UNSEEN_TEXT,
    " ".join(sorted(UNSEEN_TEXT.split())),
    generate_text(RNG, 30, "bb"),
    *TRAINING_TEXTS[-12:],
]


def tokenize_with_end_marker(text: str | None) -> list[str]:
    return [*split_words(text), END]


def table(spark, texts):
    return documents(spark, list(enumerate(texts)))


@pytest.fixture(scope="module")
def model(spark):
    return train_ngram_model(table(spark, TRAINING_TEXTS), text_bytes_per_shard=50_000)


@pytest.mark.parametrize("broadcast_tokens", [0, 40, 10_000])
def test_unigram_scores_are_exact_for_any_broadcast_limit(spark, broadcast_tokens):
    counts = Counter(
        token for text in TRAINING_TEXTS for token in tokenize_with_end_marker(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    scores_df = unigram_scores(
        table(spark, TEXTS), table(spark, TRAINING_TEXTS), 0.1, broadcast_tokens
    )
    actual = collect_by_id(scores_df.select("doc.doc_id", "*"))
    for doc_id, tokens in enumerate(map(tokenize_with_end_marker, TEXTS)):
        row = actual[doc_id]
        n_known = sum(token in counts for token in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(tokens),
            n_known,
            counts.total(),
        )
        expected = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        assert row.base_score == pytest.approx(expected, rel=1e-9)


def test_high_precision_bloom_filter_approximates_exact_scores(spark):
    counts = Counter()
    for tokens in ([END, *tokenize_with_end_marker(text)] for text in TRAINING_TEXTS):
        for end in range(2, len(tokens) + 1):
            counts.update(tuple(tokens[end - n : end]) for n in (1, 2, 3) if n <= end)
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]

    def get_count(ngram: list[str]) -> int:
        return counts[tuple(ngram)]

    def compute_expected_score(text: str | None) -> float:
        tokens = [END, *tokenize_with_end_marker(text)]
        score = 0
        for end in range(2, len(tokens) + 1):
            prob = (get_count([tokens[end - 1]]) + 0.1) / (
                sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
            )
            for n, weight in ((2, 0.3), (3, 0.15)):
                if n <= end and (context_count := get_count(tokens[end - n : end - 1])):
                    prob += weight * (
                        get_count(tokens[end - n : end]) / context_count - prob
                    )
            score += math.log10(prob)
        return score

    bloom = LogFrequencyBloom(1.02, hashes=10, bits=200)
    high_precision_model = train_ngram_model(table(spark, TRAINING_TEXTS), bloom=bloom)
    actual = collect_by_id(score_texts(table(spark, TEXTS), high_precision_model))
    assert [actual[n].score for n in range(len(TEXTS))] == pytest.approx(
        list(map(compute_expected_score, TEXTS)), rel=0.02
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 30, 0])
def test_singleton_bigrams_and_trigrams_contribute_to_score(spark, max_broadcast_bytes):
    docs = table(spark, ["a b c"])
    single_doc_model = train_ngram_model(
        docs, bloom=LogFrequencyBloom(hashes=10, bits=200)
    )
    bigram_prob = 0.7 * 1.1 / 4.5 + 0.3
    trigram_prob = 0.85 * bigram_prob + 0.15
    actual = score_texts(docs, single_doc_model, max_broadcast_bytes).first()
    assert actual.score == pytest.approx(math.log10(bigram_prob * trigram_prob**3))


def test_leave_one_out_matches_training_without_scored_text(spark):
    texts = ["a b c a b c rare", "a b d", "a b d", None, "c a b b b"]
    bloom = LogFrequencyBloom(1.02, hashes=10, bits=200)
    full_model = train_ngram_model(table(spark, texts), bloom=bloom)
    actual = collect_by_id(
        score_texts(table(spark, texts).coalesce(1), full_model.leaving_one_out())
    )
    for n in (0, 2, 3):
        retrained_model = train_ngram_model(
            table(spark, texts[:n] + texts[n + 1 :]), bloom=bloom
        )
        expected = score_texts(table(spark, [texts[n]]), retrained_model).first()
        assert actual[n].score == pytest.approx(expected.score)


def test_perplexity_increases_from_fluent_to_reordered_to_foreign_text(spark, model):
    actual = collect_by_id(score_texts(table(spark, TEXTS), model))
    assert 2 * actual[0].perplexity < actual[1].perplexity < actual[2].perplexity / 2


@pytest.mark.parametrize(
    ("sections", "parcel_bytes"), [(1, 1 << 30), (2, 20_000), (100, 500)]
)
def test_scores_are_unchanged_when_bloom_filter_exceeds_broadcast_limit(
    spark, model, monkeypatch, sections, parcel_bytes
):
    monkeypatch.setattr(
        language_model, "SECTION_BYTES", model.size_in_bytes // sections
    )
    monkeypatch.setattr(language_model, "PARCEL_BYTES", parcel_bytes)
    rows = [(doc_id, text, "old") for doc_id, text in enumerate(TEXTS)] + [
        (None, UNSEEN_TEXT, None)
    ] * 2
    docs = documents(spark, rows, "score string")
    broadcast_df, non_broadcast_df = (
        score_texts(docs, model, limit).orderBy("doc_id") for limit in (1 << 30, 0)
    )
    assert model.shard_count > 1 and non_broadcast_df.count() == len(rows)
    assert broadcast_df.collect() == non_broadcast_df.collect()


def test_bloom_filter_is_broadcast_in_bounded_sections_without_shuffling_text(
    spark, model, monkeypatch
):
    docs = table(spark, TEXTS).checkpoint()
    expected = collect_by_id(score_texts(docs, model))
    monkeypatch.setattr(language_model, "SECTION_BYTES", model.size_in_bytes // 3)
    sc = spark.sparkContext
    with mock.patch.object(sc, "broadcast", wraps=sc.broadcast) as broadcast_spy:
        scores_df = score_texts(docs, model)
    broadcast_sizes = [len(call.args[0][0]) for call in broadcast_spy.call_args_list]
    assert sum(broadcast_sizes) == model.size_in_bytes >= 3 * max(broadcast_sizes)
    assert collect_by_id(scores_df) == expected
    assert "Exchange" not in scores_df._jdf.queryExecution().executedPlan().toString()


def test_fetch_shards_supports_any_filesystem_and_removes_temp_files(
    spark, model, monkeypatch
):
    shards_from_files = list(language_model._fetch_shards(model.shards))
    assert not list(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("filter-*/_drafts/*")
    )
    monkeypatch.setattr(language_model, "arrow_can_open", lambda uri: False)
    assert shards_from_files == sorted(language_model._fetch_shards(model.shards))
    assert sum(len(bits) for _, bits in shards_from_files) == model.size_in_bytes


def test_materialized_scores_are_readable_after_broadcast_is_destroyed(spark, model):
    docs = table(spark, TEXTS)
    expected = collect_by_id(score_texts(docs, model).drop("text"))
    destroy_patch = mock.patch.object(
        Broadcast, "destroy", autospec=True, side_effect=Broadcast.destroy
    )
    with destroy_patch as destroy_spy:
        materialized_dfs = [
            materialize_scores(docs, model, limit) for limit in (1 << 30, 0)
        ]
    assert destroy_spy.call_count == 1
    for scores_df in materialized_dfs:
        assert (
            collect_by_id(scores_df.select("doc.doc_id", "score", "perplexity"))
            == expected
        )


def test_handles_empty_input(spark, model):
    empty_docs = table(spark, [])
    docs = table(spark, ["a b"])
    assert (
        score_texts(empty_docs, model).count()
        == unigram_scores(empty_docs, docs).count()
        == 0
    )
    assert score_texts(empty_docs, model, max_broadcast_bytes=0).collect() == []
    assert score_texts(docs, train_ngram_model(empty_docs)).first().score == 0
    assert unigram_scores(docs, empty_docs).first().base_score == 0
