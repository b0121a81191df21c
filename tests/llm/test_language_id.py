"""Test language identification: held-out accuracy, calibration and rejection."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from evenkeel.llm.language_id import (
    BUCKET_BITS,
    identify_languages,
    train_language_classifier,
)
from evenkeel.llm.sampling import split_sample
from evenkeel.llm.words import GOLDEN_GAMMA
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
    split_words,
)


def generate_labelled_docs(seed: int, num_docs: int, max_words: int) -> list[tuple]:
    rng = random.Random(seed)
    langs = rng.choices(list(SYLLABLES), [6, 2, 1], k=num_docs)
    return [
        (doc_id, generate_text(rng, rng.randint(1, max_words), lang), lang)
        for doc_id, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    rows = generate_labelled_docs(0, 400, 60) + [
        (None, None, "aa"),
        (900, "thing", None),
        (901, "12", "bb"),
    ]
    return train_language_classifier(documents(spark, rows, "lang string"))


def test_held_out_predictions_are_accurate_and_calibrated(spark, classifier):
    predictions = identify_languages(
        documents(spark, generate_labelled_docs(1, 600, 6), "lang string"), classifier
    )
    predictions = predictions.collect()
    accuracy = sum(row.lang == row.lang_pred for row in predictions) / len(predictions)
    assert accuracy > 0.97
    assert sum(row.score for row in predictions) / len(predictions) == pytest.approx(
        accuracy, abs=0.03
    )
    assert sum(row.rejected for row in predictions) < 12


def test_prediction_uses_full_text(spark, classifier):
    rng = random.Random(2)
    text = generate_text(rng, 2_000, "aa") + " " + generate_text(rng, 30_000, "cc")
    assert (
        identify_languages(documents(spark, [(1, text)]), classifier).first().lang_pred
        == "cc"
    )


def test_training_covers_all_parts_of_long_texts(spark):
    rng = random.Random(3)
    alphabets = ["abcdef", "αβγδεζ", "ghijkl", "абвгде", "mnopqr", "אבגדהו"]

    def generate_passage(alphabet: str, num_words: int) -> str:
        return " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(num_words))

    texts = [
        " ".join(generate_passage(alphabet, 5_000) for alphabet in alphabets[n::2])
        for n in range(2)
    ]
    train_docs = documents(
        spark, [(0, texts[0], "even"), (1, texts[1], "odd")], "lang string"
    )
    test_docs = documents(
        spark,
        [(n, generate_passage(alphabet, 20)) for n, alphabet in enumerate(alphabets)],
    )
    predictions = collect_by_id(
        identify_languages(test_docs, train_language_classifier(train_docs))
    )
    assert [predictions[n].lang_pred for n in range(6)] == ["even", "odd"] * 3
    assert not any(row.rejected for row in predictions.values())


def test_scores_match_reference_forward_pass(spark, classifier):
    def hash_to_bucket(subword: str) -> int:
        state = 0
        for char in subword:
            state = (state + ord(char)) * int(GOLDEN_GAMMA) % 2**64
        return (state >> 64 - BUCKET_BITS) + 1

    rows = [row[:2] for row in generate_labelled_docs(4, 40, 4)] + [
        (40, "An, ver-ción 12 x")
    ]
    scale, exponent = classifier.scaling
    for row in identify_languages(documents(spark, rows), classifier).collect():
        words = [f" {word} " for word in split_words(row.text, r"[^\W\d]+")]
        ngrams = [
            w[i : i + n]
            for w in words
            for n in (1, 2, 3, 4)
            for i in range(len(w) - n + 1)
        ]
        hidden = classifier.embeddings[
            [hash_to_bucket(ngram) for ngram in ngrams if ngram != " "]
        ].mean(axis=0)
        exp_logits = np.exp(
            hidden.astype(float) @ classifier.weights * scale * len(words) ** exponent
        )
        assert row.lang_pred == classifier.languages[exp_logits.argmax()]
        assert row.score == pytest.approx(exp_logits.max() / exp_logits.sum(), rel=1e-4)


def test_texts_without_words_are_undetermined_and_unknown_languages_rejected(
    spark, classifier
):
    texts = [*EDGE_CASE_TEXTS, "😀 → ½", "это совсем другой язык и другое письмо"]
    predictions = collect_by_id(
        identify_languages(documents(spark, list(enumerate(texts))), classifier)
    )
    assert [n for n, row in sorted(predictions.items()) if row.lang_pred == "und"] == [
        0,
        1,
        2,
        3,
        8,
    ]
    assert all(
        predictions[n].rejected and predictions[n].score == 0 for n in (0, 1, 2, 3, 8)
    )
    assert predictions[9].rejected and all(
        0 <= row.score <= 1 for row in predictions.values()
    )


def test_preserves_duplicate_rows_and_overwrites_colliding_columns(spark, classifier):
    docs = documents(spark, [(None, "thing", "old", 7)] * 2, "Score string, found int")
    result_df = identify_languages(docs, classifier)
    assert result_df.columns == [
        "doc_id",
        "text",
        "found",
        "lang_pred",
        "score",
        "rejected",
    ]
    assert [(row.found, row.lang_pred) for row in result_df.collect()] == [
        (7, "aa")
    ] * 2


def test_classifier_trained_on_empty_input_rejects_all_texts(spark):
    empty_docs = documents(spark, [], "lang string")
    classifier = train_language_classifier(empty_docs)
    assert identify_languages(empty_docs, classifier).count() == 0
    row = identify_languages(documents(spark, [(1, "thing")]), classifier).first()
    assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


def test_sample_is_bounded_and_includes_every_label(spark):
    df = spark.range(5_000).selectExpr("id", "if(id = 77, 'rare', 'common') AS label")
    sample_df, remaining_df = split_sample(df, "label", col("id"), max_rows=100)
    sampled_rows = sample_df.collect()
    assert 20 < len(sampled_rows) <= 100 and {row.label for row in sampled_rows} == {
        "rare",
        "common",
    }
    assert remaining_df.count() == 5_000 - len(sampled_rows)
    assert (
        split_sample(df.repartition(7), "label", col("id"), 100)[0].collect()
        == sampled_rows
    )
