"""Test reports against pure-Python reference implementations independent of the library."""

import itertools
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import cache
from typing import NamedTuple

import pytest

from evenkeel.kernels.count_min import DEFAULT_SKETCH, STANDARD_SKETCHES, CountMin
from evenkeel.plans import main_file, pools, store
from tests import brute_force, samples
from tests.brute_force import summed, variance
from tests.compare import assert_rows

TABLES = samples.make_edge_case_tables()
VECTORS = brute_force.get_valid_vectors(TABLES["pool_vectors"])
POOL_BY_VEC_ID = {vec_id: pool for vec_id, pool, _ in TABLES["pool_vectors"]}
SITE_BY_POOL = {pool: site for pool, site, _ in TABLES["pools"] if site is not None}
THRESHOLDS = [("below", 400), ("above", 200_000), ("above", 1_000_000)]


class Triple(NamedTuple):
    ids: tuple[str, ...]
    pool: int
    load: list[int]
    var: Fraction
    est: dict[CountMin, Fraction]


def group_by(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def combinations(
    size: int, group_key: Callable = POOL_BY_VEC_ID.get
) -> Iterator[tuple[str, ...]]:
    for ids in group_by(
        sorted(VECTORS), lambda i: (group_key(i), len(VECTORS[i]))
    ).values():
        yield from itertools.combinations(ids, size)


def moments(vector: list[int], sketch: CountMin) -> list[int]:
    return [
        sum(c * c for c in filter(None, row))
        for row in brute_force.sketch(vector, sketch)
    ]


def estimate(load: list[int], sketch: CountMin) -> Fraction:
    return (
        Fraction(min(moments(load, sketch)), len(load))
        - Fraction(sum(load), len(load)) ** 2
    )


@cache
def triples() -> list[Triple]:
    loads = {ids: summed(*map(VECTORS.get, ids)) for ids in combinations(3)}
    return [
        Triple(
            ids,
            POOL_BY_VEC_ID[ids[0]],
            v,
            variance(v),
            {s: estimate(v, s) for s in STANDARD_SKETCHES},
        )
        for ids, v in loads.items()
    ]


def group_triples_by_pool() -> Iterable[tuple[int, list[Triple]]]:
    return group_by(triples(), lambda triple: triple.pool).items()


def evaluate_thresholds(score: Fraction) -> list[bool]:
    return [score < tau if mode == "below" else score > tau for mode, tau in THRESHOLDS]


def sketch_rollup():
    scope_keys = {
        "pool": lambda i: str(POOL_BY_VEC_ID[i]),
        "site": lambda i: SITE_BY_POOL.get(POOL_BY_VEC_ID[i]),
    }
    for scope, get_name in (scope_keys | {"all": lambda _: "all"}).items():
        groups = group_by(VECTORS, lambda i: (get_name(i), len(VECTORS[i])))
        for (name, length), ids in groups.items():
            if name is not None:
                est = estimate(summed(*map(VECTORS.get, ids)), DEFAULT_SKETCH)
                yield scope, name, length, len(ids), float(est)


def sketch_hash_audit():
    for length, vectors in group_by(VECTORS.values(), len).items():
        for sketch in STANDARD_SKETCHES:
            argmin_counts = Counter(
                m.index(min(m)) for m in (moments(vec, sketch) for vec in vectors)
            )
            for r, bucket_sizes in enumerate(brute_force.sketch([1] * length, sketch)):
                yield length, sketch.eps, r, sum(map(bool, bucket_sizes)), max(
                    bucket_sizes
                ), argmin_counts[r]


def sketch_pair_covariance():
    for ids in combinations(2):
        x, y = map(VECTORS.get, ids)
        row_pairs = zip(*(brute_force.sketch(vec, DEFAULT_SKETCH) for vec in (x, y)))
        inner_product = min(sum(a * b for a, b in zip(*pair)) for pair in row_pairs)
        covariance = Fraction(inner_product, len(x)) - Fraction(
            sum(x) * sum(y), len(x) ** 2
        )
        yield POOL_BY_VEC_ID[ids[0]], *ids, inner_product, float(covariance)


def sketch_precision_recall():
    for sketch, (index, threshold) in itertools.product(
        STANDARD_SKETCHES, enumerate(THRESHOLDS)
    ):
        confusion = Counter(
            (
                evaluate_thresholds(t.est[sketch])[index],
                evaluate_thresholds(t.var)[index],
            )
            for t in triples()
        )
        tp, fp, fn = (
            confusion[True, True],
            confusion[True, False],
            confusion[False, True],
        )
        precision_recall = (
            tp / (tp + errors) if tp + errors else None for errors in (fp, fn)
        )
        yield sketch.eps, *threshold, tp, fp, fn, *precision_recall


def sketch_error_profile():
    for length, group in group_by(triples(), lambda triple: len(triple.load)).items():
        for sketch in STANDARD_SKETCHES:
            errors = [t.est[sketch] - t.var for t in group]
            error_bounds = [
                Fraction(str(sketch.eps)) * sum(t.load) ** 2 / length for t in group
            ]
            error_stats = float(sum(map(abs, errors)) / len(group)), float(
                max(map(abs, errors))
            )
            violations = sum(
                error > bound for error, bound in zip(errors, error_bounds)
            )
            yield length, sketch.eps, len(group), *error_stats, sum(
                error < 0 for error in errors
            ), violations


def sketch_size_choice():
    for pool, pool_triples in group_triples_by_pool():
        error_counts = {
            sketch: sum(
                evaluate_thresholds(t.est[sketch]) != evaluate_thresholds(t.var)
                for t in pool_triples
            )
            for sketch in STANDARD_SKETCHES
        }
        best = min(error_counts, key=lambda sketch: (error_counts[sketch], -sketch.eps))
        yield pool, best.eps, best.width, error_counts[best]


def adaptive_sketch_refinement():
    for pool, candidates in group_triples_by_pool():
        for step, sketch in enumerate(STANDARD_SKETCHES, start=1):
            remaining = [
                triple for triple in candidates if triple.est[sketch] > 200_000
            ]
            yield pool, step, sketch.eps, len(candidates), len(remaining)
            if not remaining or (step > 1 and len(remaining) == len(candidates)):
                break
            candidates = remaining


def cross_pool_search():
    for ids in combinations(3, lambda i: SITE_BY_POOL.get(POOL_BY_VEC_ID[i])):
        pool_ids = {POOL_BY_VEC_ID[i] for i in ids}
        var = variance(*map(VECTORS.get, ids))
        if len(pool_ids) > 1 and pool_ids <= SITE_BY_POOL.keys() and var <= 50:
            yield SITE_BY_POOL[POOL_BY_VEC_ID[ids[0]]], *ids, len(pool_ids), float(var)


def match_counts_per_vector():
    for vec_id in VECTORS:
        candidates = [triple for triple in triples() if vec_id in triple.ids]
        matches = [triple.ids for triple in candidates if triple.var <= 410]
        yield vec_id, POOL_BY_VEC_ID[vec_id], len(candidates), len(matches), len(
            set().union(*matches) - {vec_id}
        )


def triple_variance_histogram():
    for length, group in group_by(triples(), lambda triple: len(triple.load)).items():
        buckets = [next(k for k in itertools.count() if t.var <= 2**k) for t in group]
        for bucket, n in Counter(buckets).items():
            yield length, bucket, n, sum(other <= bucket for other in buckets)


def resolution_sweep():
    def downsampled_variance(load: list[int], window_size: int) -> Fraction:
        windows = itertools.batched(load, window_size)
        return variance(
            [Fraction(sum(window), len(window)) for window in windows for _ in window]
        )

    for (pool, pool_triples), window_size in itertools.product(
        group_triples_by_pool(), (1, 4, 24)
    ):
        scores = [
            downsampled_variance(triple.load, window_size) for triple in pool_triples
        ]
        yield pool, window_size, sum(score <= 410 for score in scores), float(
            min(scores)
        )


def best_third_vector():
    for request_id, x, y, *_ in TABLES["triple_requests"]:
        if len(VECTORS.keys() & {x, y}) == 2 and len(VECTORS[x]) == len(VECTORS[y]):
            candidates = [
                (float(variance(VECTORS[x], VECTORS[y], vec)), z)
                for z, vec in VECTORS.items()
                if z not in (x, y)
                and POOL_BY_VEC_ID[z] in (POOL_BY_VEC_ID[x], POOL_BY_VEC_ID[y])
                and len(vec) == len(VECTORS[x])
            ]
            yield request_id, len(candidates), *min(candidates, default=(None, None))[
                ::-1
            ]


def event_activity_vectors():
    events = [event for event in TABLES["events"] if None not in event]
    for user, user_events in group_by(events, lambda event: event[2]).items():
        hourly_counts = Counter(
            hour
            for _, hour in {
                (n, ts.weekday() * 24 + ts.hour) for n, ts, _ in user_events
            }
        )
        vector = [hourly_counts[hour] for hour in range(168)]
        yield user, samples.line(f"u{user}", vector), float(variance(vector))


def vector_dimension():
    for pool, ids in group_by(POOL_BY_VEC_ID, POOL_BY_VEC_ID.get).items():
        valid_vectors = [VECTORS[i] for i in ids if i in VECTORS]
        lengths, elements = set(map(len, valid_vectors)), set().union(*valid_vectors)
        extremes = (
            agg(values, default=None)
            for values in (lengths, elements)
            for agg in (min, max)
        )
        yield pool, len(ids), len(valid_vectors), *extremes, len(lengths) > 1


def test_duplicate_id_report_matches_hand_computed_rows(spark, tmp_path):
    # Synthetic input with two intentionally malformed lines.
    lines = [
        "a,1;2",
        "A,1;2",
        "a, +01;2;",
        "a ,1;2",
        "a,x",
        ",5",
        "a,2;1",
        ",5,6",
        "b,1",
        "b",
    ]
    data_dir = samples.write_tables(tmp_path, {"main_lines": list(enumerate(lines))})
    expected = [("a", 3, 2, 0, 6), ("", 2, 1, 5, 7)]
    assert_rows(main_file.duplicate_id_report(spark, data_dir), expected)
