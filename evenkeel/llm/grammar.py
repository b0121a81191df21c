"""Batched Re-Pair grammar construction and periodic run detection.

Re-Pair is from Larsson and Moffat, "Off-Line Dictionary-Based Compression", 2000. The search around
a boundary follows Main and Lorentz, "An O(n log n) Algorithm for Finding All Repetitions in a
String", 1984, applied to each nonterminal as in I et al., "Detecting Regularities on
Grammar-Compressed Strings", 2015.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

from evenkeel.llm.batches import runs
from evenkeel.llm.words import mix64, segment_indices

_CANDIDATES_PER_CHUNK = 1 << 18


class Derivation(NamedTuple):
    """The binary derivation trees of concatenated sequences.

    Each boundary between adjacent words is the split point of exactly one node. The node whose
    right child starts at word ``b`` derives the words from ``starts[b]`` to ``stops[b]`` via the
    nonterminal ``rules[b]``. The first word of a sequence has no node, and its rule is -1.
    """

    rules: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


class PeriodicSpans(NamedTuple):
    """Word spans from ``starts`` to ``stops`` that repeat every ``periods`` words."""

    starts: np.ndarray
    stops: np.ndarray
    periods: np.ndarray

    def take(self, selection: np.ndarray) -> PeriodicSpans:
        """Return the spans selected by an index array or boolean mask."""
        return PeriodicSpans(*(column[selection] for column in self))


def periodic_runs(
    ids: np.ndarray, offsets: np.ndarray, min_length: int
) -> PeriodicSpans:
    """Find runs of at least ``min_length`` words in the sequences delimited by ``offsets``.

    A run is at least twice as long as its smallest period and cannot be extended in either
    direction. Results are sorted by start, then by period.
    """
    sequence_indices, _ = segment_indices(np.diff(offsets))
    # Disjoint ids give each sequence its own grammar and keep matches within that sequence.
    ids = _factorize_pairs(sequence_indices, ids)
    derivation = re_pair(ids, offsets)
    nodes = np.flatnonzero(derivation.rules >= 0)
    nodes = nodes[np.argsort(derivation.rules[nodes], kind="stable")]
    rule_offsets = np.flatnonzero(np.diff(derivation.rules[nodes], prepend=-1))
    rules, crossing_spans = crossing_runs(
        ids, derivation, nodes[rule_offsets], min_length
    )

    span_indices, occurrence_indices = segment_indices(
        np.diff(rule_offsets, append=len(nodes))[rules]
    )
    shifts = (
        nodes[rule_offsets[rules[span_indices]] + occurrence_indices]
        - nodes[rule_offsets[rules[span_indices]]]
    )
    starts, stops, periods = crossing_spans.take(span_indices)
    return _merge_into_maximal_runs(
        PeriodicSpans(starts + shifts, stops + shifts, periods)
    )


def re_pair(ids: np.ndarray, offsets: np.ndarray) -> Derivation:
    """Replace frequent pairs with nonterminals until no adjacent pair occurs twice.

    Each iteration replaces a pair wherever no more frequent pair overlaps it, creating many
    independent rules at once. Different sequences must not share ids.
    """
    size = len(ids)
    symbols, next_rule = ids.astype(np.int64), size
    tree = Derivation(
        np.full(size + 1, -1), np.arange(-1, size), np.arange(1, size + 2)
    )
    open_boundaries = np.delete(np.arange(size + 1), offsets)
    while True:
        pairs = _factorize_pairs(
            symbols[tree.starts[open_boundaries]], symbols[open_boundaries]
        )
        # Drop unique pairs: they cannot become part of a repeated pair later.
        is_repeated = np.bincount(pairs)[pairs] > 1
        open_boundaries = open_boundaries[is_repeated]
        pairs = pairs[is_repeated]
        overlaps_next = tree.stops[open_boundaries[:-1]] == open_boundaries[1:]
        to_replace = (
            _select_frequent_pairs(pairs, overlaps_next) if len(pairs) else is_repeated
        )
        if not to_replace.any():
            return _with_start_rules(tree, offsets, next_rule)
        split_points = open_boundaries[to_replace]
        open_boundaries = open_boundaries[~to_replace]
        starts = tree.starts[split_points]
        stops = tree.stops[split_points]
        rule_indices, new_rules = pd.factorize(pairs[to_replace])
        tree.rules[split_points] = symbols[starts] = next_rule + rule_indices
        tree.stops[starts], tree.starts[stops] = stops, starts
        next_rule += len(new_rules)


def _select_frequent_pairs(pairs: np.ndarray, overlaps_next: np.ndarray) -> np.ndarray:
    """Return a mask of non-overlapping occurrences to replace. No pair is selected only once."""
    positions = np.arange(len(pairs))
    repeats_previous = np.append(False, overlaps_next & (pairs[1:] == pairs[:-1]))
    selected = (
        positions - np.maximum.accumulate(np.where(repeats_previous, 0, positions))
    ) % 2 == 0
    counts = np.bincount(pairs[selected])[pairs]
    # Break ties by hash so each iteration shrinks a repeated passage by a third, not by one pair.
    priority = counts << 32 | (mix64(pairs.view(np.uint64)) >> 32).view(np.int64)
    outranks_next = (priority[:-1] > priority[1:]) | (priority[:-1] == priority[1:]) & (
        np.diff(pairs) > 0
    )
    has_conflict = overlaps_next & ~repeats_previous[1:]
    selected[:-1] &= outranks_next | ~has_conflict
    selected[1:] &= ~outranks_next | ~has_conflict
    return selected & (np.bincount(pairs, selected)[pairs] > 1)


def _with_start_rules(
    tree: Derivation, offsets: np.ndarray, next_rule: int
) -> Derivation:
    """Combine each sequence's remaining symbols into a balanced tree of new rules."""
    boundaries = np.flatnonzero(tree.rules < 0)
    counts = np.diff(np.searchsorted(boundaries, offsets))
    sequence_indices, positions = segment_indices(counts)
    inner = np.flatnonzero(positions)
    half_widths = positions[inner] & -positions[inner]
    split_points = boundaries[inner]
    tree.rules[split_points] = next_rule + np.arange(len(inner))
    tree.starts[split_points] = boundaries[inner - half_widths]
    tree.stops[split_points] = boundaries[
        inner
        + np.minimum(half_widths, counts[sequence_indices[inner]] - positions[inner])
    ]
    return tree


def crossing_runs(
    ids: np.ndarray, derivation: Derivation, middles: np.ndarray, min_length: int
) -> tuple[np.ndarray, PeriodicSpans]:
    """Find the runs within each given node that cross its split point.

    Returns each run's node, as an index into ``middles``, and the runs themselves.

    A crossing run has a full period on one side of the split. Either the word after the split also
    occurs one period earlier, or the word before it occurs one period later, so only those
    candidate periods are checked.
    """
    size = len(ids)
    lce_index = _CommonExtensionIndex(ids)
    positions = np.argsort(ids, kind="stable")
    occurrence_keys = ids[positions] * size + positions
    node_starts = derivation.starts[middles]
    node_stops = derivation.stops[middles]
    results = [np.zeros((4, 0), np.int64)]
    for anchors, begin, end in [
        (middles, node_starts, middles),
        (middles - 1, middles, node_stops),
    ]:
        eligible_nodes = np.flatnonzero(node_stops - node_starts >= min_length)
        base_keys = ids[anchors[eligible_nodes]] * size
        match_offsets = np.searchsorted(
            occurrence_keys, base_keys + begin[eligible_nodes]
        )
        counts = (
            np.searchsorted(occurrence_keys, base_keys + end[eligible_nodes])
            - match_offsets
        )
        for chunk in runs(counts, _CANDIDATES_PER_CHUNK):
            node_indices, match_indices = segment_indices(counts[chunk])
            nodes = eligible_nodes[chunk][node_indices]
            matches = positions[match_offsets[chunk][node_indices] + match_indices]
            left = np.minimum(anchors[nodes], matches)
            right = np.maximum(anchors[nodes], matches)
            starts = left - lce_index.backward(left, right, left - node_starts[nodes])
            stops = right + lce_index.forward(left, right, node_stops[nodes] - right)
            is_run = stops - starts >= np.maximum(2 * (right - left), min_length)
            results.append(np.stack([nodes, starts, stops, right - left])[:, is_run])
    results = np.hstack(results)
    results = results[:, np.lexsort(results[::-1])]
    # Multiples of a period yield the same span, so deduplicate and keep the smallest period.
    nodes, *span_columns = results[:, np.diff(results[:3], prepend=-1).any(axis=0)]
    return nodes, PeriodicSpans(*span_columns)


def _merge_into_maximal_runs(spans: PeriodicSpans) -> PeriodicSpans:
    """Merge partial runs from descendant nodes into the maximal runs that contain them."""
    sorted_spans = spans.take(np.lexsort([-spans.stops, spans.starts, spans.periods]))
    running_max = np.maximum.accumulate(sorted_spans.periods << 32 | sorted_spans.stops)
    maximal_runs = sorted_spans.take(np.diff(running_max, prepend=0) > 0)
    return maximal_runs.take(np.lexsort([maximal_runs.periods, maximal_runs.starts]))


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign a dense integer id to each distinct pair of 32-bit values."""
    return pd.factorize(first.astype(np.int64) << 32 | second)[0]


class _CommonExtensionIndex:
    """An index for exact longest common extension (LCE) queries in logarithmic time.

    Level ``k`` stores an id for the n-gram of ``2 ** k`` words starting at each position, or -1 if
    that n-gram is unique.
    """

    def __init__(self, ids: np.ndarray) -> None:
        self._levels = []
        positions, ngram_ids = np.arange(len(ids)), ids
        while (is_repeated := np.bincount(ngram_ids)[ngram_ids] > 1).any():
            level = np.full(len(ids) + 1, -1, np.int32)
            width = 1 << len(self._levels)
            positions = positions[is_repeated]
            level[positions] = ngram_ids[is_repeated]
            self._levels.append(level)
            positions = positions[level[positions + width] >= 0]
            ngram_ids = _factorize_pairs(level[positions], level[positions + width])

    def forward(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the common prefix length at each pair of positions, capped at ``limits``."""
        return self._extend(left, right, limits, backward=False)

    def backward(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the common suffix length before each pair of positions, capped at ``limits``."""
        return self._extend(left, right, limits, backward=True)

    def _extend(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray, backward: bool
    ) -> np.ndarray:
        lengths = np.zeros(len(left), np.int64)

        def filter_matching(rows: np.ndarray, level: int) -> np.ndarray:
            rows = rows[lengths[rows] + (1 << level) <= limits[rows]]
            shifts = -lengths[rows] - (1 << level) if backward else lengths[rows]
            ngram_ids = self._levels[level][left[rows] + shifts]
            return rows[
                (ngram_ids >= 0)
                & (ngram_ids == self._levels[level][right[rows] + shifts])
            ]

        active = filter_matching(np.arange(len(left)), 0) if self._levels else ()
        for level in reversed(range(len(self._levels))):
            lengths[filter_matching(active, level)] += 1 << level
        return lengths
