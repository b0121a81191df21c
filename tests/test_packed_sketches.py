"""Tests that sketches are packed losslessly for shuffles."""

import re

import numpy as np
import pytest

from evenkeel.kernels import bit_packing
from evenkeel.kernels.count_min import DEFAULT_SKETCH
from evenkeel.operators import sketches
from tests.samples import table


def get_shuffled_columns(df, capsys) -> list[set[str]]:
    df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@pytest.mark.parametrize("packed", [False, True])
def test_merge_does_not_shuffle_sketches_per_request(spark, capsys, packed):
    rng = np.random.default_rng(1)
    vectors = {f"v{n}": rng.integers(-(2**31), 2**31, 5 + n // 9) for n in range(12)}
    store = [
        (vec_id, n % 3, vec.tolist()) for n, (vec_id, vec) in enumerate(vectors.items())
    ]
    vec_ids = [*vectors, "unknown", None]
    requests = [
        (n, *(vec_ids[i] for i in rng.integers(len(vec_ids), size=3)))
        for n in range(1_200)
    ]
    store = table(spark, store, "pool_vectors")
    merged_df = sketches.sketch_merge(
        table(
            spark, requests, "request_id bigint, x_id string, y_id string, z_id string"
        ),
        sketches.sketch_build(store, DEFAULT_SKETCH, trimmed=True, packed=packed),
    )
    sketch_shuffles = [
        cols for cols in get_shuffled_columns(merged_df, capsys) if "sketch" in cols
    ]
    assert sketch_shuffles and not any("request_id" in cols for cols in sketch_shuffles)
    expected = [
        (
            n,
            DEFAULT_SKETCH.trimmed_counters(sum(vectors[i] for i in ids)[None])[
                0
            ].tolist(),
        )
        for n, *ids in requests
        if len(vectors.keys() & ids) == 3 and len({len(vectors[i]) for i in ids}) == 1
    ]
    assert sorted(merged_df.select("request_id", "sketch").collect()) == expected


def test_rollup_merges_whole_sketches_across_partitions(spark, capsys):
    vectors = np.random.default_rng(2).integers(-(2**31), 2**31, (60, 4))
    store = [(f"v{n}", n % 3, vec) for n, vec in enumerate(vectors.tolist())]
    store = table(spark, store, "pool_vectors").repartition(4)
    pools_df = table(spark, [(0, "north", 1), (1, "north", 1)], "pools")
    rollup_df = sketches.sketch_rollup(
        sketches.sketch_build(store, DEFAULT_SKETCH), pools_df
    )
    shuffles = get_shuffled_columns(rollup_df, capsys)
    assert shuffles and all("sketch" in cols for cols in shuffles)
    groups = {("pool", str(n)): vectors[n::3] for n in range(3)}
    groups |= {
        ("site", "north"): vectors[np.arange(60) % 3 < 2],
        ("all", "all"): vectors,
    }
    assert {row[:2]: row[2:] for row in rollup_df.collect()} == {
        group_key: (
            4,
            len(members),
            pytest.approx(members.sum(axis=0).var(), rel=1e-12),
        )
        for group_key, members in groups.items()
    }


def test_sum_packed_raises_on_overflow():
    with pytest.raises(OverflowError):
        bit_packing.sum_packed(bit_packing.pack(np.full((2, 1, 1), 2**62)))
