"""Test SimHash and MinHash clustering against brute-force pairwise comparison."""

import random

import pytest
import xxhash
from pyspark.sql.functions import desc

from evenkeel.llm.linking import find_pairs_within_tiles, spanning_links
from evenkeel.llm.minhash import MinHash, minhash_classes
from evenkeel.llm.simhash import drop_near_duplicates, link_fingerprints, simhash_groups
from evenkeel.sources.tables import create_local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    mutate_text,
    generate_text,
    find_connected_components,
    split_words,
)


def reference_shingles(text: str | None, shingle_size: int) -> list[str]:
    words = split_words(text)
    starts = range(max(1, len(words) - shingle_size + 1) if words else 0)
    return [" ".join(words[start : start + shingle_size]) for start in starts]


def reference_simhash(text: str | None) -> int:
    hashes = [
        xxhash.xxh64_intdigest(shingle.encode(), 42)
        for shingle in reference_shingles(text, 3)
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left or right else 1


def has_same_components(edges: list, ids: list[int], are_adjacent) -> bool:
    edge_set = {frozenset(edge) for edge in edges}
    actual = find_connected_components(ids, lambda a, b: frozenset((a, b)) in edge_set)
    return actual == find_connected_components(ids, are_adjacent)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Build clusters of varying similarity, a chain of edits, and unrelated and edge-case texts."""
    rng = random.Random(0)
    first_base, second_base, *unrelated = (generate_text(rng, 300) for _ in range(20))
    edit_chain = [generate_text(rng, 300)]
    for _ in range(15):
        edit_chain.append(mutate_text(rng, edit_chain[-1], 4))
    texts = [mutate_text(rng, first_base, rng.randint(0, 12)) for _ in range(70)]
    texts += [mutate_text(rng, second_base, 1) for _ in range(20)] + [
        second_base.upper(),
        "a b",
        "A\nb",
        "a b c",
    ]
    texts += [*edit_chain, *unrelated, *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    return texts


def test_simhash_clusters_match_brute_force(spark, texts):
    fingerprints = list(map(reference_simhash, texts))
    ids = list(range(len(texts)))
    expected = find_connected_components(
        ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    clusters_df = simhash_groups(documents(spark, list(enumerate(texts))))
    actual = collect_by_id(clusters_df.select("doc.doc_id", "fingerprint", "first"))
    assert [actual[doc_id].fingerprint % (1 << 64) for doc_id in ids] == fingerprints
    assert {doc_id: actual[doc_id]["first"].doc_id for doc_id in ids} == expected
    assert len(set(expected.values())) < len(set(fingerprints))


@pytest.mark.parametrize("distance", [2, 4])
def test_skewed_buckets_preserve_connected_components(spark, distance):
    rng = random.Random(distance)
    base_fingerprint = rng.getrandbits(63)
    bit_flips = (
        rng.sample(range(63), rng.randint(0, 2 * distance)) for _ in range(400)
    )
    fingerprints = list(
        {base_fingerprint ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    )
    fingerprints_df = create_local_table(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, distance, block_size=16).collect()
    assert has_same_components(
        edges, fingerprints, lambda a, b: (a ^ b).bit_count() <= distance
    )


def test_large_dense_cluster_requires_linear_work(spark):
    verified_count = spark.sparkContext.accumulator(0)

    def verify(payloads, offsets):
        verified_count.add(len(payloads))
        return find_pairs_within_tiles(offsets, lambda left, right: left < right)

    members_df = spark.range(20_000).selectExpr(
        "0L AS group", "id", "1 AS weight", "id AS payload"
    )
    assert 20_000 - 1 <= spanning_links(members_df, verify, 200).count() < 30_000
    assert verified_count.value < 35_000


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [
        (3, "a b c", 1),
        (3, "a b c", 1),
        (4, "A B C", 2),
        (None, "a b c", 3),
        (None, "z", 4),
    ]
    rows += [(6, None, 5), (5, "", 6), (5, "other words", 7)]
    deduplicated_df = drop_near_duplicates(documents(spark, rows, "fingerprint int"))
    assert deduplicated_df.columns == ["doc_id", "text", "fingerprint"]
    assert sorted(row.fingerprint for row in deduplicated_df.collect()) == [1, 4, 6, 7]


@pytest.mark.parametrize(
    "sizes", [{}, {"signatures_per_block": 12, "text_bytes_per_block": 25_000}]
)
def test_minhash_clusters_match_brute_force(spark, texts, sizes):
    shingle_sets = [set(reference_shingles(text, 5)) for text in texts]
    ids = list(range(len(texts)))
    expected = find_connected_components(
        ids, lambda a, b: jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    )
    actual = collect_by_id(
        minhash_classes(documents(spark, list(enumerate(texts))), **sizes)
    )
    assert {doc_id: actual[doc_id].class_id for doc_id in ids} == expected


def test_minhash_estimates_jaccard_similarity_of_full_texts(spark):
    rng, minhash = random.Random(1), MinHash()
    text = generate_text(rng, 50_000)
    variants = [
        text,
        text[:200_000],
        mutate_text(rng, text, 1_000),
        mutate_text(rng, text, 9_000),
        None,
    ]
    docs = documents(
        spark, [(n, variant, text) for n, variant in enumerate(variants)], "base string"
    )
    signatures_df = docs.select(
        "doc_id", *(minhash.signature(c).alias(c) for c in ("text", "base"))
    )
    actual = collect_by_id(
        signatures_df.select(
            "doc_id", minhash.likeness("text", "base").alias("likeness")
        )
    )
    base_shingles = set(reference_shingles(text, 5))
    expected = [
        jaccard(base_shingles, set(reference_shingles(variant, 5)))
        for variant in variants
    ]
    assert [actual[n].likeness for n in range(5)] == pytest.approx(expected, abs=0.13)
    assert (actual[0].likeness, actual[4].likeness) == (1, 0)


def test_minhash_handles_null_ids_duplicate_rows_and_column_collisions(spark):
    rows = [(3, "a b", 0, 0), (3, "a b", 0, 0), (None, "A  b", 0, 0), (None, "z", 0, 0)]
    clusters_df = minhash_classes(documents(spark, rows, "id int, signature int"))
    result_df = clusters_df.select("doc_id", "class_id").orderBy(
        desc("doc_id"), desc("class_id")
    )
    assert list(map(tuple, result_df.collect())) == [
        (3, 3),
        (3, 3),
        (None, 3),
        (None, None),
    ]


def test_handles_empty_input(spark):
    empty_docs = documents(spark, [])
    assert (
        minhash_classes(empty_docs).count()
        == drop_near_duplicates(empty_docs).count()
        == 0
    )
