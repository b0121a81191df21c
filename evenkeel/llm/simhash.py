"""Near-duplicate detection using SimHash fingerprints and Golay-code blocking keys."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, arrow_udf, coalesce

from evenkeel.llm import golay
from evenkeel.llm.batches import doc_key, make_text_udf, unpack_row, pack_row
from evenkeel.llm.linking import find_pairs_within_tiles, spanning_links
from evenkeel.llm.words import Words, sizes_to_offsets, segment_sums
from evenkeel.operators.components import connected_components
from evenkeel.operators.joins import salted_join
from evenkeel.sources.folders import materialize

SEED = 42
BLOCK_SIZE = 512
# (bit offset, width) of each fingerprint segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
MAX_DISTANCE = 2 * golay.TOLERANCE + 1


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash, setting the bits set in over half of the shingles' XXH64 hashes.

    Text is split on whitespace and A-Z is lowercased. Each shingle is joined with single spaces
    and weighted by its frequency. Text with fewer than ``shingle_words`` words forms one shingle.
    Null text and text without words hash to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> dict[str, np.ndarray]:
        words = Words.split(texts)
        first_words, lengths, offsets = words.shingles(shingle_words)
        normalized = b" ".join(words.data.split())
        starts = sizes_to_offsets(words.ends - words.starts + 1)
        slices = map(
            slice,
            starts[first_words].tolist(),
            (starts[first_words + lengths] - 1).tolist(),
        )
        digests = map(
            xxhash.xxh64_intdigest, map(normalized.__getitem__, slices), repeat(SEED)
        )
        hashes = np.fromiter(digests, "<u8", len(first_words))
        result = np.zeros((len(texts), 2), "<u4")
        # Count the same bit position in the low and high 32-bit halves with a single packed sum.
        for bit in range(32):
            bit_counts = (
                segment_sums(hashes >> bit & (1 << 32 | 1), offsets)
                .view("<u4")
                .reshape(-1, 2)
            )
            result |= (bit_counts > np.diff(offsets)[:, None] // 2).astype("<u4") << bit
        return {"bits": result.view("<i8").ravel()}

    return make_text_udf(compute_fingerprints, "bits long")(text)["bits"]


def compute_blocking_keys(
    fingerprints: np.ndarray, max_distance: int, error_table: np.ndarray
) -> np.ndarray:
    """Return a row of keys per fingerprint, so any two within ``max_distance`` bits share a key.

    A key pairs one segment with a codeword near the next segment. At Hamming distance two, one of
    the three segments is identical and the next is within the code's tolerance. At distances up
    to five, two segments are within tolerance, so the first segment is decoded as well.
    """
    segments = [fingerprints >> shift & (1 << width) - 1 for shift, width in _SEGMENTS]
    codewords = [golay.nearby_codewords(segment, error_table) for segment in segments]
    keys = []
    for i, segment in enumerate(segments):
        left_parts = (
            segment[:, None] if max_distance <= golay.TOLERANCE else codewords[i]
        )
        right_parts = codewords[(i + 1) % len(segments)]
        prefixes = (i << golay.WORD_BITS | left_parts[:, :, None]) << golay.INDEX_BITS
        keys.append((prefixes | right_parts[:, None, :]).reshape(len(fingerprints), -1))
    return np.hstack(keys)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values.

    Any two values within ``max_distance`` bits are connected, directly or transitively.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be between 0 and {MAX_DISTANCE}, not {max_distance}"
        )
    error_table = golay.build_error_table()

    @arrow_udf("array<long>")
    def blocking_keys_udf(values: pa.Array) -> pa.Array:
        keys = compute_blocking_keys(values.to_numpy(), max_distance, error_table)
        return pa.ListArray.from_arrays(
            np.arange(0, keys.size + 1, keys.shape[1]), keys.ravel()
        )

    def verify_pairs(
        values: pa.Array, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        bits = values.to_numpy().view(np.uint64)
        return find_pairs_within_tiles(
            offsets, lambda a, b: np.bitwise_count(bits[a] ^ bits[b]) <= max_distance
        )

    keyed = fingerprints.select(
        "fingerprint", array_distinct(blocking_keys_udf("fingerprint")).alias("k")
    )
    members = materialize(keyed).selectExpr(
        "explode(k) AS group",
        "fingerprint AS id",
        "fingerprint AS payload",
        "1 AS weight",
    )
    return spanning_links(members, verify_pairs, block_size)


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc`` (see `doc_key`), ``fingerprint`` and its group's ``first`` doc.

    Groups are the connected components of fingerprints within ``max_distance`` bits. Null text
    and text without words have fingerprint 0 and are grouped like any other. Text is never
    truncated, duplicate rows are preserved, other columns are ignored, and empty input gives
    empty output.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(docs.select(doc_key(), fingerprint))
    nodes = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc").alias("first"))
    )
    components = connected_components(link_fingerprints(nodes, max_distance))
    with_roots = nodes.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    canonical_docs = with_roots.groupBy("root").agg(F.min("first").alias("first"))
    groups = salted_join(with_roots.drop("first"), canonical_docs, ["root"]).drop(
        "root"
    )
    return salted_join(doc_fingerprints, groups, ["fingerprint"]).select(
        "doc", "fingerprint", "first"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate to one row per group from `simhash_groups`, preserving all columns.

    The row with the smallest ``doc_id`` is kept, nulls last. Exact duplicates are also removed.
    """
    groups = simhash_groups(docs, shingle_words, max_distance)
    canonical_docs = docs.select(doc_key(), pack_row()).join(
        groups.filter("doc = first"), "doc", "semi"
    )
    return unpack_row(canonical_docs.dropDuplicates(["doc"]), [])
