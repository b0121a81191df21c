"""Test that all near-duplicate templated pages are found without an all-pairs comparison."""

import itertools
import random

from evenkeel.llm import minhash
from evenkeel.llm.prefix_filter import find_prefix_groups
from evenkeel.sources.tables import create_local_table
from tests.llm.corpus import (
    collect_by_id,
    documents,
    mutate_text,
    generate_text,
    find_connected_components,
)
from tests.llm.test_near_duplicates import jaccard, reference_shingles


def test_prefix_filter_groups_all_pairs_at_or_above_threshold(spark):
    rng = random.Random(0)
    sets = [
        set(
            rng.sample(
                range(100 * base, 100 * base + size + 2), size - rng.randrange(3)
            )
        )
        for base, size in enumerate([3, 4, 5, 9, 10, 18, 20] * 20)
        for _ in range(4)
    ]
    sets += [set(range(-5, 0)), set(range(-4, 0))]
    sets_df = create_local_table(
        spark, list(enumerate(map(list, sets))), "id long, elements array<long>"
    )
    groups = dict(find_prefix_groups(sets_df, 0.8).collect())
    pairs = itertools.combinations(range(len(sets)), 2)
    similar_pairs = [(a, b) for a, b in pairs if jaccard(sets[a], sets[b]) >= 0.8]
    assert all(groups[a] == groups[b] for a, b in similar_pairs)
    assert len(similar_pairs) > 30 and len(groups) < len(sets)


def test_clusters_templated_pages_correctly_at_linear_cost(spark, monkeypatch):
    rng = random.Random(1)
    template = generate_text(rng, 140)
    hub_text = generate_text(rng, 140)
    pages = [
        f"{template} {generate_text(rng, rng.randint(26, 34))}" for _ in range(400)
    ]
    near_duplicates = [mutate_text(rng, page, 1) for page in pages[:20]]
    star_cluster = [
        hub_text,
        *(f"{hub_text} {generate_text(rng, 30)}" for _ in range(200)),
    ]
    texts = [*pages, *near_duplicates, *star_cluster, None, " "]
    num_compared = spark.sparkContext.accumulator(0)
    similar_texts = minhash._similar_texts

    def spy_similar_texts(*args):
        num_compared.add(len(args[2]))
        return similar_texts(*args)

    monkeypatch.setattr(minhash, "_similar_texts", spy_similar_texts)
    docs = documents(spark, list(enumerate(texts)))
    actual = collect_by_id(minhash.minhash_classes(docs, text_bytes_per_block=20 << 11))
    shingle_sets = [set(reference_shingles(text, 5)) for text in texts]
    doc_ids = list(range(len(texts)))
    expected = find_connected_components(
        doc_ids, lambda a, b: jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    )
    assert {n: actual[n].class_id for n in doc_ids} == expected
    assert len(set(expected.values())) == len(pages) + 2
    # With 20 texts per block, an all-pairs comparison would replicate each page 20 times.
    assert num_compared.value < 4 * len(texts)
