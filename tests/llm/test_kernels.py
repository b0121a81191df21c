"""The array code that runs inside tasks, against plain Python."""

import io
import itertools
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from evenkeel.llm import golay
from evenkeel.llm.batches import runs
from evenkeel.llm.bloom import LogFrequencyBloom
from evenkeel.llm.char_cnn import CharCnn
from evenkeel.llm.fm_index import FmIndex, suffix_array
from evenkeel.llm.round_robin import RoundRobin
from evenkeel.llm.seekable import FrameReader, FrameWriter
from evenkeel.llm.simhash import compute_blocking_keys
from evenkeel.llm.tokenizing import BulkTokenizer
from evenkeel.llm.words import Words
from tests.llm.corpus import EDGE_CASE_TEXTS, split_words

no_deadline = settings(deadline=None)


def test_runs_stay_under_the_limit_but_never_split_an_item():
    assert list(runs(np.array([2, 3, 9, 0, 4, 1, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 6),
        slice(6, 7),
    ]


@no_deadline
@given(st.lists(st.none() | st.text("aAbÉé\0 \n 😀", max_size=40), min_size=1))
def test_words_and_their_hashes_follow_the_pattern(texts):
    words = Words.split(pa.array(texts, pa.string()))
    expected = [split_words(text) for text in texts]
    flat = list(itertools.chain(*expected))
    ids, distinct = words.encode()
    assert words.counts.tolist() == list(map(len, expected))
    assert [distinct[i].as_py().decode() for i in ids] == flat
    hashes = words.hashes().tolist()
    assert len(set(zip(flat, hashes))) == len(set(flat)) == len(set(hashes))


@no_deadline
@given(st.lists(st.integers(1, 3), max_size=200), st.sampled_from([1, 1000]))
def test_suffixes_are_sorted(symbols, stretch):
    symbols = [symbol * stretch for symbol in symbols] * 2 + [0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols)).tolist() == expected


@no_deadline
@given(
    st.lists(st.integers(1, 4), max_size=300),
    st.lists(st.integers(1, 5), min_size=1, max_size=4),
)
def test_backward_search_locates_every_occurrence(symbols, pattern):
    index = FmIndex(np.array(symbols, np.int64), alphabet=6, sample_rate=5)
    (row,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        at for at in range(len(symbols)) if symbols[at : at + len(pattern)] == pattern
    ]
    assert sorted(index.locate(row + np.arange(count))) == expected


def test_bloom_counts_are_never_too_low_and_rarely_too_high():
    random = np.random.default_rng(0)
    bloom = LogFrequencyBloom()
    tags = random.choice(1 << 32, 40_000, replace=False).astype(np.uint64)
    counts = np.append(random.zipf(1.7, 20_000), np.zeros(20_000, np.int64))
    data = bloom.build(tags, counts)
    levels = bloom.probe(data, np.array([0, len(data)]), tags)
    assert (levels >= bloom.quantise(counts)).all()
    assert (levels > bloom.quantise(counts)).mean() < 0.01
    ratios = bloom.estimate(bloom.quantise(counts[:20_000])) / counts[:20_000]
    assert 0.8 < ratios.min() and ratios.max() < 1.25


def test_a_word_has_one_or_six_nearby_codewords():
    sizes = [len(set(row)) for row in golay.build_error_table().tolist()]
    assert (sizes.count(1), sizes.count(6)) == (1 + 23 + 253, 1771)


@pytest.mark.parametrize("distance", [2, 3, 5])
def test_close_fingerprints_share_a_key(distance):
    random = np.random.default_rng(distance)
    errors = golay.build_error_table()
    flips = list(itertools.combinations_with_replacement(range(64), 2)) * 5
    flips = np.hstack([flips, random.integers(64, size=(len(flips), distance - 2))])
    left = random.integers(-(1 << 63), 1 << 63, len(flips))
    right = left ^ np.bitwise_or.reduce(1 << flips, axis=1)
    keys = [
        compute_blocking_keys(side, distance, errors).tolist() for side in (left, right)
    ]
    assert all(set(a) & set(b) for a, b in zip(*keys))


def test_network_gradients_match_finite_differences():
    random = np.random.default_rng(0)
    network = CharCnn(*(weights.astype(float) for weights in CharCnn.random(9, random)))
    codes = random.integers(9, size=(6, 12))
    labels = random.integers(2, size=6)

    def loss() -> float:
        logits = network.logits(codes)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for weights, gradient in zip(network, network.gradients(codes, labels)):
        direction = random.normal(size=weights.shape)
        before = loss()
        weights += 1e-8 * direction
        assert (loss() - before) / 1e-8 == pytest.approx(
            (gradient * direction).sum(), abs=1e-4
        )


@no_deadline
@given(
    st.lists(
        st.tuples(st.integers(0, 900), st.floats(0.001, 1)), min_size=1, max_size=6
    )
)
def test_round_robin_fills_every_window_and_drains_every_queue(queues):
    totals, weights = map(np.array, zip(*queues))
    for min_run in (1, 4, 16):
        robin = RoundRobin(
            totals, weights, window=16, stretch_windows=5, min_run=min_run
        )
        plan = np.vstack(
            [np.zeros((0, len(totals))), *map(robin.fill, range(robin.stretches))]
        )
        assert (plan >= 0).all() and (plan.sum(axis=0) == totals).all()
        assert (plan.sum(axis=1)[:-1] == 16).all()


@pytest.mark.parametrize(
    "totals",
    [[974] * 1_000, [500_000, *range(100, 2_100, 2)], [600_000, 400_000, 3_000]],
    ids=["equal", "one_hot", "one_light"],
)
def test_light_queues_send_whole_runs_and_keep_their_shares(totals):
    totals = np.array(totals)
    robin = RoundRobin(
        totals, totals / totals.sum(), 1_024, stretch_windows=500, min_run=16
    )
    plan = np.vstack(list(map(robin.fill, range(robin.stretches))))
    assert (plan.sum(axis=0) == totals).all() and (plan.sum(axis=1)[:-1] == 1_024).all()
    assert (plan[plan > 0] >= 16).mean() > 0.98
    owed = np.outer(plan.sum(axis=1).cumsum(), totals / totals.sum())
    assert np.abs(plan.cumsum(axis=0) - owed).max() < 2 * 16


def test_deficits_carry_across_windows_and_stretches():
    weights = np.array([0.655, 0.34, 0.005])
    robin = RoundRobin(np.array([10_000] * 3), weights, window=32, stretch_windows=3)
    plan = np.vstack([robin.fill(stretch) for stretch in range(100)])
    owed = np.outer(np.arange(1, 301) * 32, weights)
    assert np.abs(plan.cumsum(axis=0) - owed).max() < 2


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_bulk_ids_are_those_of_the_tokenizer(name):
    random = np.random.default_rng(0)
    parts = [
        *"  \n\t\x1c\x85\xa0 'aéÉ1.!<|中😀\0",
        "'s",
        "'ll",
        "the",
        "23",
        "<|endoftext|>",
    ]
    texts = [
        "".join(parts[i] for i in random.integers(len(parts), size=25))
        for _ in range(3000)
    ]
    texts += EDGE_CASE_TEXTS
    definition = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    ids, offsets = BulkTokenizer(definition).encode(pa.array(texts))
    tokenizer = Tokenizer.from_str(definition)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_frames_are_found_by_the_seek_table_and_by_any_decoder():
    contents = [b"first", b"", b"third" * 5000]
    stream = io.BytesIO()
    writer = FrameWriter(stream, level=3)
    assert [writer.write(content) for content in contents] == [0, 1, 2]
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(io.BytesIO(stream.getvalue()))
    writer.finish()
    reader = FrameReader(stream)
    assert [reader.read(frame) for frame in (2, 1, 0)] == contents[::-1]
    plain = zstandard.ZstdDecompressor().stream_reader(
        stream.getvalue(), read_across_frames=True
    )
    assert plain.read() == b"".join(contents)
