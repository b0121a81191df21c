"""Secret detection in text, using regex rules and a neural classifier for other candidates."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists, ifnull, inline, lit, struct, when

from evenkeel.llm.batches import add_struct_fields, make_text_udf
from evenkeel.llm.char_cnn import CharCnn, sigmoid, train_char_cnn
from evenkeel.llm.sampling import split_sample
from evenkeel.llm.words import sizes_to_offsets, segment_sums, encode_utf8

# Regex rules: a pattern whose last group captures the secret, and the secret's minimum length.
RULES = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]{12,})", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
# Candidates for the classifier: any assigned value, and any long run of key-like characters.
CANDIDATES = {
    "value": r"""[:=] *["']?([!#-&(-+\--:<-~]{8,})""",
    "token": r"([A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_-]=*)",
}

CHARS_BEFORE = 28
CHARS_AFTER = 8
# Longer candidates are split into several views (windows), whose logits are averaged.
VIEW_CHARS = 48

_RULES = {
    kind: (re.compile(pattern, re.ASCII), min_length)
    for kind, (pattern, min_length) in RULES.items()
}
_CANDIDATE = re.compile("|".join(CANDIDATES.values()))
_KIND_ORDER = {kind: rank for rank, kind in enumerate([*RULES, *CANDIDATES])}
_SPANS_SCHEMA = (
    "spans array<struct<kind string, start long, end long, probability double>>"
)

# Character codes are ASCII, with NUL for padding and DEL for non-ASCII characters. Candidate
# characters are offset into a separate range to distinguish them from their context.
_CANDIDATE_CODE_OFFSET = 128
_ALPHABET_SIZE = 2 * _CANDIDATE_CODE_OFFSET
_LOGIT_STEP = 0.05
_MAX_LOGIT = 50


class Span(NamedTuple):
    """A half-open range of code points in a text. ``probability`` is None for rule matches."""

    kind: str
    start: int
    end: int
    probability: float | None = None


@dataclass(frozen=True)
class SecretClassifier:
    """A character CNN with its calibration (slope, intercept) and per-kind decision thresholds."""

    network: CharCnn
    calibration: tuple[float, float]
    thresholds: dict[str, float]

    def probabilities(self, findings: Iterable[Sequence[str]]) -> np.ndarray:
        """Return the probability that each (before, candidate, after) finding is a secret."""
        slope, intercept = self.calibration
        return sigmoid(slope * _predict_logits(self.network, findings) + intercept)


def scan_secrets(
    docs: DataFrame, classifier: SecretClassifier | None, with_names: bool = False
) -> DataFrame:
    """Add a ``spans`` column of the secrets in each full text, sorted by start and then by kind.

    Each rule in `RULES` yields its leftmost non-overlapping matches, excluding those below its
    minimum length. The classifier scores every candidate and adds those that meet its threshold
    and are not contained in a rule match. Without a classifier, only the rules apply. Null text
    has no spans. Duplicate rows are preserved, empty input gives empty output, and an existing
    ``spans`` column is replaced.

    An assignment's span covers only its value, or the whole match if ``with_names`` is set.
    """

    def scan_batch(texts: pa.Array) -> dict[str, list]:
        spans = [[] for _ in texts]
        for kind, (pattern, min_length) in _RULES.items():
            for row, text in _filter_matching_texts(texts, pattern):
                matches = (
                    m
                    for m in pattern.finditer(text)
                    if len(m[m.lastindex]) >= min_length
                )
                spans[row] += [
                    Span(kind, *m.span(0 if with_names else m.lastindex))
                    for m in matches
                ]
        if classifier:
            for row, predicted_spans in _classify_candidates(texts, classifier).items():
                spans[row] += _drop_covered_spans(predicted_spans, spans[row])
        return {
            "spans": [
                sorted(s, key=lambda x: (x.start, _KIND_ORDER[x.kind])) for s in spans
            ]
        }

    return add_struct_fields(docs, make_text_udf(scan_batch, _SPANS_SCHEMA)("text"))


def label_findings(reviewed_docs: DataFrame) -> DataFrame:
    """Extract labeled candidates with columns ``kind``, ``before``, ``value`` and ``after``.

    The ``is_secret`` label is true if the candidate overlaps one of its document's reviewed
    ``secrets`` (``start``, ``end``).
    """

    def extract_findings(texts: pa.Array) -> dict[str, list]:
        findings = [[] for _ in texts]
        for row, text in _filter_matching_texts(texts, _CANDIDATE):
            findings[row] = [
                (*span[:3], *_extract_context(text, span))
                for span in _find_candidates(text)
            ]
        return {"found": findings}

    fields = (
        "kind string, start long, end long, before string, value string, after string"
    )
    findings = make_text_udf(extract_findings, f"found array<struct<{fields}>>")(
        "text"
    )["found"]
    candidates = reviewed_docs.select("secrets", findings.alias("found")).select(
        "*", inline("found")
    )
    overlaps = exists(
        "secrets", lambda s: (s.start < col("end")) & (col("start") < s.end)
    )
    is_secret = ifnull(overlaps, lit(False)).alias("is_secret")
    return candidates.select("kind", "before", "value", "after", is_secret)


def train_secret_classifier(
    findings: DataFrame, min_recall: float = 0.98, max_rows: int = 12_000
) -> SecretClassifier | None:
    """Train a classifier on the output of `label_findings`, or return None if a class is missing.

    The network is trained on all views of at most ``max_rows`` findings. The rest are held out to
    calibrate its probabilities and to lower each kind's threshold from 0.5 as needed to reach
    ``min_recall``. Findings without a label or a value are ignored, duplicates are counted
    separately, and null context is treated as empty.
    """
    context_cols = "before", "value", "after"
    examples = findings.select("kind", *context_cols, col("is_secret").cast("boolean"))
    examples = examples.where("value != ''").fillna("")
    sample, holdout = split_sample(
        examples, "is_secret", struct(*context_cols), max_rows
    )
    sample = sample.select(*context_cols, "is_secret").collect()
    labels = np.array([row["is_secret"] for row in sample])
    if labels.all() or not labels.any():
        return None
    network = train_char_cnn(
        *_encode_views(row[:3] for row in sample), labels, _ALPHABET_SIZE
    )

    def predict_binned_logits(
        value: pa.Array, before: pa.Array, after: pa.Array
    ) -> dict[str, np.ndarray]:
        logits = _predict_logits(
            network, zip(before.to_pylist(), value.to_pylist(), after.to_pylist())
        )
        return {
            "logit": logits.clip(-_MAX_LOGIT, _MAX_LOGIT) // _LOGIT_STEP * _LOGIT_STEP
        }

    logit = make_text_udf(predict_binned_logits, "logit double")(
        "value", "before", "after"
    )["logit"]
    kind = when(col("kind").isin(*CANDIDATES), col("kind"))
    scored = holdout.select(kind.alias("kind"), "is_secret", logit.alias("logit"))
    bins = (
        scored.groupBy(scored.columns).count().orderBy(scored.columns[::-1]).toPandas()
    )
    slope, intercept = _fit_platt_scaling(bins)
    thresholds = dict.fromkeys(CANDIDATES, 0.5)
    for kind, secrets in bins[bins["is_secret"].astype(bool)].groupby("kind"):
        false_negative_rate = secrets["count"].cumsum() / secrets["count"].sum()
        cutoff_logit = secrets["logit"][false_negative_rate > 1 - min_recall].min()
        thresholds[kind] = min(0.5, float(sigmoid(slope * cutoff_logit + intercept)))
    return SecretClassifier(network, (slope, intercept), thresholds)


def _fit_platt_scaling(bins: pd.DataFrame) -> tuple[float, float]:
    """Fit Platt scaling to a histogram of labeled logits and return (slope, intercept)."""
    is_positive = bins["is_secret"].to_numpy(bool)
    counts = bins["count"].to_numpy(float)
    if is_positive.all() or not is_positive.any():
        return 1.0, 0.0
    # Label smoothing keeps the slope finite when the classes are perfectly separable.
    smoothing = 1 / (
        2 + np.where(is_positive, counts[is_positive].sum(), counts[~is_positive].sum())
    )
    targets = np.where(is_positive, 1 - smoothing, smoothing)
    inputs = np.column_stack([bins["logit"], np.ones(len(bins))])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(inputs @ coefs)
        hessian = inputs.T * (counts * probs * (1 - probs)) @ inputs + 1e-3 * np.eye(2)
        coefs += np.linalg.solve(hessian, inputs.T @ (counts * (targets - probs))) / 2
    return max(float(coefs[0]), 0.0), float(coefs[1])


def _filter_matching_texts(
    texts: pa.Array, pattern: re.Pattern
) -> Iterator[tuple[int, str]]:
    """Return (row index, text) for matching texts. Arrow filters them much faster than Python."""
    indices = np.flatnonzero(
        pc.match_substring_regex(texts, pattern.pattern).fill_null(False)
    )
    return zip(
        indices.tolist(),
        (data.decode(errors="replace") for data in encode_utf8(texts.take(indices))),
    )


def _find_candidates(text: str) -> Iterator[Span]:
    kinds = list(CANDIDATES)
    for match in _CANDIDATE.finditer(text):
        yield Span(kinds[match.lastindex - 1], *match.span(match.lastindex))


def _extract_context(text: str, span: Span) -> tuple[str, str, str]:
    before = text[max(0, span.start - CHARS_BEFORE) : span.start]
    return before, text[span.start : span.end], text[span.end : span.end + CHARS_AFTER]


def _classify_candidates(
    texts: pa.Array, classifier: SecretClassifier
) -> dict[int, list[Span]]:
    """Return the candidates classified as secrets, keyed by row index."""
    matching_texts = _filter_matching_texts(texts, _CANDIDATE)
    candidates = [
        (row, text, span)
        for row, text in matching_texts
        for span in _find_candidates(text)
    ]
    probs = classifier.probabilities(
        _extract_context(text, span) for _, text, span in candidates
    )
    spans_by_row = {}
    for (row, _, span), prob in zip(candidates, probs.tolist()):
        if prob >= classifier.thresholds[span.kind]:
            spans_by_row.setdefault(row, []).append(span._replace(probability=prob))
    return spans_by_row


def _drop_covered_spans(spans: list[Span], covering_spans: list[Span]) -> list[Span]:
    """Drop spans that are fully contained in one of ``covering_spans``."""
    covering_spans = sorted(covering_spans, key=lambda s: s.start)
    starts = [s.start for s in covering_spans]
    max_ends = [0, *accumulate((s.end for s in covering_spans), max)]
    return [
        span for span in spans if max_ends[bisect_right(starts, span.start)] < span.end
    ]


def _encode_views(findings: Iterable[Sequence[str]]) -> tuple[np.ndarray, np.ndarray]:
    """Encode each full candidate and its context as fixed-width views.

    Return one row of character codes per view, and the row offsets of each finding.
    """
    width = CHARS_BEFORE + VIEW_CHARS + CHARS_AFTER
    views, candidate_lengths, view_counts = [], [], []
    for before, value, after in findings:
        text = (
            before[-CHARS_BEFORE:].rjust(CHARS_BEFORE, "\0")
            + value
            + after[:CHARS_AFTER]
        )
        starts = range(0, len(value), VIEW_CHARS)
        views += [text[start : start + width].ljust(width, "\0") for start in starts]
        candidate_lengths += [min(VIEW_CHARS, len(value) - start) for start in starts]
        view_counts.append(len(starts))
    chars = np.frombuffer("".join(views).encode("utf-32-le"), "<u4").reshape(-1, width)
    positions = np.arange(width) - CHARS_BEFORE
    candidate_mask = (positions >= 0) & (
        positions < np.array(candidate_lengths)[:, None]
    )
    codes = (
        np.minimum(chars, _CANDIDATE_CODE_OFFSET - 1).astype(np.int16)
        + np.int16(_CANDIDATE_CODE_OFFSET) * candidate_mask
    )
    return codes, sizes_to_offsets(view_counts)


def _predict_logits(network: CharCnn, findings: Iterable[Sequence[str]]) -> np.ndarray:
    """Return each finding's mean logit over its views, weighted by candidate character count."""
    codes, offsets = _encode_views(findings)
    weights = np.count_nonzero(codes >= _CANDIDATE_CODE_OFFSET, axis=1)
    return segment_sums(network.logits(codes) * weights, offsets) / segment_sums(
        weights, offsets
    )
