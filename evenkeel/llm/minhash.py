"""MinHash signatures and near-duplicate clustering for documents."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    ifnull,
    lit,
    octet_length,
    struct,
    substring,
    transform,
    xxhash64,
)

from evenkeel.llm.batches import binary_array, make_text_udf
from evenkeel.llm.linking import (
    find_link_components,
    find_pairs_within_tiles,
    spanning_links,
)
from evenkeel.llm.prefix_filter import find_prefix_groups
from evenkeel.llm.words import GOLDEN_GAMMA, Words, mix64, segment_indices
from evenkeel.operators.components import connected_components
from evenkeel.operators.joins import Lookup, salted_join
from evenkeel.sources.folders import materialize

SIGNATURES_PER_BLOCK = 512
TEXT_BYTES_PER_BLOCK = 2 << 20

_SIGNATURE_DTYPE = np.dtype("<u2")
_SHINGLES_PER_CHUNK = 1 << 15
_CELLS_PER_CHUNK = 1 << 22
# Minimum weight per text in bytes, which limits a block to about a thousand texts.
_MIN_TEXT_WEIGHT = 2 << 10
# Skip the exact comparison if a pair's signature agreement is more than this many standard
# deviations below the value expected at the threshold.
_SCREENING_MARGIN = 4.5


@dataclass(frozen=True)
class MinHash:
    """Computes signatures of ``bands * rows`` min-hashes over shingles of ``shingle_words`` words.

    Texts are split on whitespace, with A-Z lowercased. A text with fewer words forms one shingle.
    A pair with similarity ``s`` shares no LSH band with probability ``(1 - s ** rows) ** bands``,
    which is 0.00005 at ``s = 0.8`` with the defaults.
    """

    shingle_words: int = 5
    bands: int = 25
    rows: int = 5
    seed: int = 0

    @property
    def size(self) -> int:
        """The number of permutations."""
        return self.bands * self.rows

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all shingles, including duplicates, and per-text offsets."""
        words = Words.split(texts)
        hashes = words.hashes()
        starts, lengths, offsets = words.shingles(self.shingle_words)
        shingles = np.zeros(len(starts), np.uint64)
        for position in range(self.shingle_words):
            word_hashes = hashes.take(starts + position, mode="clip") * (
                position < lengths
            )
            shingles = shingles * GOLDEN_GAMMA + word_hashes
        return mix64(shingles), offsets

    def shingle_set(self, text: Column | str) -> Column:
        """Return a text's distinct shingle hashes, or a single zero if it has no words."""

        def compute_shingle_sets(texts: pa.Array) -> dict[str, list]:
            shingles, offsets = self.shingles(texts)
            hashes_by_text = np.split(shingles.view(np.int64), offsets[1:-1])
            return {
                "shingles": [
                    pd.unique(hashes) if len(hashes) else [0]
                    for hashes in hashes_by_text
                ]
            }

        return make_text_udf(compute_shingle_sets, "shingles array<long>")(text)[
            "shingles"
        ]

    def sign(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text, with 16 bits of its minimum shingle hash per permutation.

        The permutations are ``a * x + b`` modulo ``2 ** 32`` for random odd ``a`` and random ``b``.
        """
        shingles, offsets = self.shingles(texts)
        shingles = shingles.astype(np.uint32)
        multipliers, increments = np.random.default_rng(self.seed).integers(
            1 << 32, size=(2, self.size)
        )
        permutations = list(
            zip((multipliers | 1).astype(np.uint32), increments.astype(np.uint32))
        )
        text_indices, _ = segment_indices(np.diff(offsets))
        minima = np.full((len(texts), self.size), 1 << 32, np.uint64)
        for start in range(0, len(shingles), _SHINGLES_PER_CHUNK):
            chunk = slice(start, start + _SHINGLES_PER_CHUNK)
            text_starts = np.flatnonzero(np.diff(text_indices[chunk], prepend=-1))
            chunk_minima = [
                np.minimum.reduceat(shingles[chunk] * a + b, text_starts)
                for a, b in permutations
            ]
            chunk_rows = text_indices[chunk][text_starts]
            minima[chunk_rows] = np.minimum(
                minima[chunk_rows], np.transpose(chunk_minima)
            )
        return mix64(minima).astype(_SIGNATURE_DTYPE)

    def signature(self, text: Column | str) -> Column:
        """Return the full text's binary signature. Nulls and texts without words all share one."""

        def compute_signatures(texts: pa.Array) -> dict[str, pa.Array]:
            offsets = np.arange(len(texts) + 1) * self.size * _SIGNATURE_DTYPE.itemsize
            return {"signature": binary_array(self.sign(texts), offsets)}

        return make_text_udf(compute_signatures, "signature binary")(text)["signature"]

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity as the fraction of matching min-hashes in two signatures."""
        hash_bytes = _SIGNATURE_DTYPE.itemsize
        positions = expr(f"sequence(1, {self.size * hash_bytes}, {hash_bytes})")
        matches = F.filter(
            positions,
            lambda pos: substring(left, pos, hash_bytes)
            == substring(right, pos, hash_bytes),
        )
        return F.size(matches) / self.size

    def band_keys(self, signature: Column | str) -> Column:
        """Return one hash per LSH band of a signature."""
        band_bytes = self.rows * _SIGNATURE_DTYPE.itemsize
        positions = expr(f"sequence(1, {self.bands * band_bytes}, {band_bytes})")
        return transform(
            positions, lambda pos: xxhash64(pos, substring(signature, pos, band_bytes))
        )


def minhash_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    minhash: MinHash = MinHash(),
    signatures_per_block: int = SIGNATURES_PER_BLOCK,
    text_bytes_per_block: int = TEXT_BYTES_PER_BLOCK,
) -> DataFrame:
    """Return each row's ``doc_id``, ``signature`` and ``class_id``, the minimum id in its cluster.

    Clusters are connected components, where two texts are linked if their shingle sets have a
    Jaccard similarity of at least ``threshold``. Identical texts are deduplicated first. Texts that
    share an LSH band and have sufficiently similar signatures form candidate groups, and only those
    texts are shuffled for exact comparison within their group. Large groups of loosely similar
    texts, such as pages from one template, are first split by `find_prefix_groups`, which preserves
    every link.

    Nulls and texts without words form one cluster. Duplicate rows are preserved, and ``class_id``
    is null only if every id in the cluster is null. Texts are never truncated, other columns are
    ignored, and empty input gives empty output.
    """
    text_id = xxhash64(ifnull("text", lit(""))).alias("id")
    doc_signatures = docs.select(
        "doc_id", text_id, minhash.signature("text").alias("signature")
    )
    doc_signatures = materialize(doc_signatures)
    texts = materialize(
        doc_signatures.groupBy("id").agg(F.min("doc_id").alias("doc_id"))
    )
    candidate_groups = _find_candidate_groups(
        doc_signatures, threshold, minhash, signatures_per_block
    )
    candidates = Lookup(candidate_groups, ["id"]).join(
        docs.select(text_id, col("text").alias("payload"))
    )
    weight = greatest(octet_length("payload"), lit(_MIN_TEXT_WEIGHT))
    candidates = materialize(
        candidates.dropDuplicates(["id"]).withColumn("weight", weight)
    )
    verify = partial(_similar_texts, minhash, threshold)

    def link_oversized_groups(members: DataFrame) -> DataFrame:
        return spanning_links(
            _apply_prefix_filter(members, threshold, minhash),
            verify,
            text_bytes_per_block,
        )

    links = spanning_links(
        candidates, verify, text_bytes_per_block, link_oversized_groups
    )
    roots = connected_components(links)
    text_roots = texts.join(roots.withColumnRenamed("node", "id"), "id", "left")
    text_roots = materialize(text_roots.withColumn("root", coalesce("root", "id")))
    cluster_ids = text_roots.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    clusters = salted_join(text_roots, cluster_ids, ["root"]).select("id", "class_id")
    return salted_join(doc_signatures, clusters, ["id"]).select(
        "doc_id", "signature", "class_id"
    )


def _find_candidate_groups(
    doc_signatures: DataFrame, threshold: float, minhash: MinHash, block_size: int
) -> DataFrame:
    """Return the ``group`` of each text ``id`` that has at least one candidate match."""
    stddev = math.sqrt(minhash.size * threshold * (1 - threshold))
    min_matches = minhash.size * threshold - _SCREENING_MARGIN * stddev

    def screen_signatures(
        signatures: pa.Array, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        values = np.frombuffer(
            b"".join(signatures.to_pylist()), _SIGNATURE_DTYPE
        ).reshape(-1, minhash.size)
        return find_pairs_within_tiles(
            offsets,
            lambda a, b: (values[a] == values[b]).sum(1, np.uint16) >= min_matches,
        )

    distinct_signatures = doc_signatures.select(
        "id", col("signature").alias("payload")
    ).distinct()
    bands = distinct_signatures.select(
        "id", explode(minhash.band_keys("payload")).alias("group")
    )
    # Most band keys belong to a single text, so filter those out before joining the signatures.
    shared_bands = bands.groupBy("group").count().where("count > 1").select("group")
    collisions = salted_join(bands, shared_bands, ["group"]).groupBy("id")
    collisions = collisions.agg(collect_list("group").alias("groups")).join(
        distinct_signatures, "id"
    )
    members = materialize(collisions).selectExpr(
        "explode(groups) AS group", "id", "payload"
    )
    members = members.withColumn("weight", lit(1))
    return find_link_components(
        spanning_links(members, screen_signatures, block_size, _link_without_screening)
    )


def _link_without_screening(members: DataFrame) -> DataFrame:
    """Link all members of an LSH bucket as candidates, for use when screening would cost more."""
    min_ids = members.groupBy("group").agg(F.min("id").alias("b"))
    return salted_join(members.selectExpr("group", "id AS a"), min_ids, ["group"]).drop(
        "group"
    )


def _apply_prefix_filter(
    members: DataFrame, threshold: float, minhash: MinHash
) -> DataFrame:
    """Return the texts that pass prefix filtering, assigned to their new groups.

    The shortest text in each group is marked as its ``hub``, because a bare template is similar to
    all of its pages even when no two pages are similar to each other.
    """
    shingle_sets = members.select(
        "id", minhash.shingle_set("payload").alias("elements")
    )
    prefix_groups = Lookup(find_prefix_groups(shingle_sets, threshold), ["id"])
    lengths = prefix_groups.join(
        members.select("id", octet_length("payload").alias("length"))
    )
    hubs = lengths.groupBy("group").agg(F.min(struct("length", "id"))["id"].alias("id"))
    hubs = Lookup(hubs.select("id", lit(True).alias("hub")), ["id"])
    return materialize(
        hubs.join(prefix_groups.join(members.drop("group")), "left").fillna(
            False, "hub"
        )
    )


def _similar_texts(
    minhash: MinHash, threshold: float, texts: pa.Array, tiles: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text pairs in each tile whose exact Jaccard similarity meets the threshold."""
    for tile_start, tile_stop in zip(tiles[:-1], tiles[1:]):
        text_count = tile_stop - tile_start
        shingles, offsets = minhash.shingles(texts[tile_start:tile_stop])
        flat_indices = np.sort(
            pd.factorize(shingles)[0] * text_count
            + segment_indices(np.diff(offsets))[0]
        )
        shingle_ids, text_indices = np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], text_count
        )
        set_sizes = np.bincount(text_indices, minlength=text_count).astype(np.int32)

        is_shared = np.bincount(shingle_ids) > 1
        shared_mask = is_shared[shingle_ids]
        shingle_ids = (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]]
        text_indices = text_indices[shared_mask]
        intersection = np.zeros((text_count, text_count), np.int32)
        chunk_width = max(1, min(_CELLS_PER_CHUNK // text_count, is_shared.sum()))
        for start in range(0, is_shared.sum(), chunk_width):
            chunk = slice(*np.searchsorted(shingle_ids, [start, start + chunk_width]))
            incidence_matrix = np.zeros((text_count, chunk_width), np.float32)
            incidence_matrix[text_indices[chunk], shingle_ids[chunk] - start] = 1
            intersection += (incidence_matrix @ incidence_matrix.T).astype(np.int32)
        union = set_sizes[:, None] + set_sizes - intersection
        is_similar = (union == 0) | (intersection / np.maximum(union, 1) >= threshold)
        left, right = np.nonzero(np.triu(is_similar, 1))
        yield tile_start + left, tile_start + right
