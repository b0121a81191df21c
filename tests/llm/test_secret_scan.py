"""Tests for secret scanning. All credentials are synthetic."""

import random
import string

import pytest

from evenkeel.llm.secret_scan import (
    label_findings,
    scan_secrets,
    train_secret_classifier,
)
from evenkeel.sources.tables import create_local_table
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

REVIEWED_SCHEMA = "text string, secrets array<struct<start long, end long>>"
FINDINGS_SCHEMA = (
    "kind string, before string, value string, after string, is_secret boolean"
)


def generate_reviewed_texts(seed: int, count: int) -> list[tuple[str, list]]:
    """Generate labelled texts where one code format is a secret after ``pin=`` but not ``sku=``."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        code = "".join(rng.choices(string.ascii_lowercase + string.digits, k=12)) + "7"
        key = "zk_" + "".join(rng.choices(string.ascii_letters + string.digits, k=30))
        number = str(rng.getrandbits(70))
        prefix, value = rng.choice(
            [("pin=", code), ("sku=", code), ("", key), ("", number)]
        )
        left_context = f"{generate_text(rng, rng.randint(0, 6), 'cc')} {prefix}"
        span = {"start": len(left_context), "end": len(left_context + value)}
        secrets = [span] if prefix == "pin=" or value == key else []
        rows.append((f"{left_context}{value} {generate_text(rng, 3)}", secrets))
    return rows


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [*generate_reviewed_texts(0, 1_500), (None, None), ("x=12345678", None)]
    return train_secret_classifier(
        label_findings(create_local_table(spark, rows, REVIEWED_SCHEMA))
    )


def collect_secret_spans(spark, texts, classifier) -> list[list[tuple]]:
    rows_by_id = collect_by_id(
        scan_secrets(documents(spark, list(enumerate(texts))), classifier)
    )
    return [
        [tuple(span)[:3] for span in rows_by_id[n].spans] for n in range(len(texts))
    ]


def test_rule_based_detection(spark):
    cases = {
        "é😀 API_Key' : \"abcd.123": [("assign", 15, 23)],
        "token=" + "0a" * 16: [("assign", 6, 38), ("hex", 6, 38)],
        "token=token= abcdefghij": [],
        "ſecret=abcdefgh toKen=abcdefgh token\t=abcdefgh": [],
        "AKIA" + "B" * 11 + " xAKIAAKIA" + "7" * 8: [("access", 17, 33)],
        "f" * 31 + " g" + "e" * 40 + "F": [("hex", 33, 73)],
    }
    assert collect_secret_spans(spark, list(cases), None) == list(cases.values())


def test_with_names_extends_span_but_min_length_applies_to_value_only(spark):
    docs = documents(spark, [(0, "é token = '" + "0a" * 16 + "' password=1234567")])
    (row,) = scan_secrets(docs, None, with_names=True).collect()
    assert [span[:3] for span in row.spans] == [("assign", 2, 43), ("hex", 11, 43)]


def test_classifier_detects_unseen_secrets_by_format_and_context(spark, classifier):
    texts, secrets = zip(*generate_reviewed_texts(1, 400))
    actual = [
        [span[1:] for span in spans]
        for spans in collect_secret_spans(spark, texts, classifier)
    ]
    expected = [[tuple(span.values()) for span in spans] for spans in secrets]
    assert sum(a == b for a, b in zip(actual, expected)) >= 390


def test_alphabetic_values_are_labelled_and_classified_by_context(spark):
    # These passwords are synthetic.
    rng, rows = random.Random(3), []
    for _ in range(1_200):
        letters = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(8, 24)))
        value = rng.choice([letters, letters.upper(), letters.title() + "!"])
        prefix = rng.choice(["pwd=", "city="])
        span = {"start": len(prefix), "end": len(prefix + value)}
        rows.append((prefix + value, [span] if prefix == "pwd=" else []))
    findings = label_findings(create_local_table(spark, rows[100:], REVIEWED_SCHEMA))
    assert findings.count() == 1_100
    texts, secrets = zip(*rows[:100])
    expected = [[("value", *span.values()) for span in spans] for spans in secrets]
    assert (
        collect_secret_spans(spark, texts, train_secret_classifier(findings))
        == expected
    )


def test_classifier_distinguishes_candidates_with_long_common_prefix(spark):
    rng = random.Random(4)

    def make_finding(is_secret: bool) -> tuple:
        suffix = rng.choices(
            string.ascii_uppercase if is_secret else string.digits, k=130
        )
        return "token", "", "x" * 70 + "".join(suffix), "", is_secret

    findings = create_local_table(
        spark, [make_finding(n % 2 == 0) for n in range(400)], FINDINGS_SCHEMA
    )
    held_out = [make_finding(n < 9)[1:4] for n in range(18)]
    probabilities = train_secret_classifier(findings).probabilities(held_out)
    assert probabilities[:9].min() > 0.9 and probabilities[9:].max() < 0.1


def test_rule_matches_are_preserved_without_duplicates(spark, classifier):
    key = "zk_Qm7Xv2LpR9tYb4NcW8dK3sHj6FgA1e"
    texts = [f"secret={key}", "word " * 50_000 + key, *EDGE_CASE_TEXTS]
    expected = [[("assign", 7, 40)], [("token", 250_000, 250_033)]] + [[]] * len(
        EDGE_CASE_TEXTS
    )
    assert collect_secret_spans(spark, texts, classifier) == expected


def test_threshold_is_lowered_to_meet_target_recall(spark):
    rng = random.Random(2)
    rows = [
        ("token", "a ", f"{rng.getrandbits(60):x}", None, True) for _ in range(1_500)
    ]
    # 10% of these are also secrets, but no feature distinguishes them from the negatives.
    rows += [
        ("token", "b ", str(rng.getrandbits(60)), None, n % 10 == 0)
        for n in range(3_000)
    ]
    findings = create_local_table(spark, [*rows, (None,) * 5], FINDINGS_SCHEMA)
    low_recall_model, high_recall_model = (
        train_secret_classifier(findings, recall) for recall in (0.7, 0.97)
    )
    assert (
        high_recall_model.thresholds["token"] < 0.25
        and low_recall_model.thresholds["token"] == 0.5
    )
    probabilities = high_recall_model.probabilities(
        ("b ", str(rng.getrandbits(60)), "") for _ in range(500)
    )
    assert probabilities.mean() == pytest.approx(0.1, abs=0.05)
    assert (probabilities >= high_recall_model.thresholds["token"]).mean() > 0.6


def test_handles_duplicates_column_collisions_and_empty_input(spark, classifier):
    docs = documents(spark, [(None, "passwd: 12345678", 1)] * 2, "spans int")
    assert [len(row.spans) for row in scan_secrets(docs, classifier).collect()] == [
        1,
        1,
    ]
    assert scan_secrets(documents(spark, []), classifier).count() == 0
    assert (
        train_secret_classifier(create_local_table(spark, [], FINDINGS_SCHEMA)) is None
    )
