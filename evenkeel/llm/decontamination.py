"""Detect benchmark contamination in training documents, using one FM-index per corpus shard."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    col,
    floor,
    lit,
    octet_length,
    size,
    sort_array,
)

from evenkeel.llm.batches import (
    read_broadcast_uncached,
    make_text_udf,
    unpack_row,
    pack_row,
)
from evenkeel.llm.fm_index import FmIndex
from evenkeel.llm.spans import replace_spans
from evenkeel.llm.words import (
    NON_ALPHANUMERICS,
    Words,
    sizes_to_offsets,
    segment_indices,
)
from evenkeel.operators.ordering import running_totals
from evenkeel.sources.folders import materialize

SHARD_BYTES = 2 << 20
# Target text size of each broadcast benchmark block. A block can exceed it by at most one item.
BLOCK_BYTES = 16 << 20
# Number of blocks on an executor's disk during a pass. A worker holds one in memory at a time.
BLOCKS_PER_PASS = 64

_BOUNDARY, _FIRST_WORD = 1, 2
_HITS_SCHEMA = (
    "n_words long, ranges array<struct<first int, last int>>, "
    "spans array<struct<start int, end int>>, item_ids array<{id_type}>"
)


class _Phrases(NamedTuple):
    """Benchmark n-grams. Phrase ``p`` is ``words[starts[p]:ends[p]]`` in ``item_ids[items[p]]``."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, block: pa.Table, window: int) -> _Phrases:
        words = Words.split(block["text"].combine_chunks(), NON_ALPHANUMERICS)
        word_ids, vocabulary = words.encode()
        starts, lengths, offsets = words.shingles(window)
        item_idx, _ = segment_indices(np.diff(offsets))
        item_ids = block["item_id"].combine_chunks()
        return cls(vocabulary, word_ids, starts, starts + lengths, item_idx, item_ids)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
    blocks_per_pass: int = BLOCKS_PER_PASS,
) -> DataFrame:
    """Flag every ``window``-word n-gram that occurs in a benchmark item (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Items
    shorter than ``window`` must match in full, and items with no words never match. Adds:

    - ``n_words``, ``n_hit`` (the number of matched words) and ``contaminated``;
    - ``item_ids``, the sorted, distinct ids of matching items; a null id matches but is not listed;
    - ``spans``, the merged matches as zero-based, end-exclusive code point offsets;
    - ``clean_text``, the text with each span replaced by a newline.

    A null text has no words and stays null. Duplicate rows are preserved, empty input gives empty
    output, and existing columns with these names are overwritten. Documents are not shuffled: each
    task indexes its texts in shards of ``shard_bytes``, and a longer text gets its own shard rather
    than being split. Each index is reused for ``blocks_per_pass`` benchmark blocks (1 GB of text by
    default). Larger benchmarks need more passes, with the documents materialized between them.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    if blocks_per_pass < 1:
        raise ValueError(f"a pass needs at least one block, not {blocks_per_pass}")
    schema = _HITS_SCHEMA.format(
        id_type=benchmark.schema["item_id"].dataType.simpleString()
    )
    df = docs.select(pack_row(), lit(None).cast(f"struct<{schema}>").alias("hits"))
    phrases = (
        tuple(_Phrases.of(block, window)) for block in _blocks(benchmark, block_bytes)
    )
    pending_blocks = map(docs.sparkSession.sparkContext.broadcast, phrases)
    prev_blocks = []
    while blocks := list(islice(pending_blocks, blocks_per_pass)):
        if prev_blocks:
            df = materialize(df)
        for block in prev_blocks:
            block.destroy()
        df = df.select("row", _search_blocks(blocks, schema, shard_bytes).alias("hits"))
        prev_blocks = blocks
    n_hit = aggregate("ranges", lit(0), lambda acc, r: acc + r["last"] - r["first"] + 1)
    output_cols = {
        "n_hit": n_hit.cast("long"),
        "contaminated": size("spans") > 0,
        "item_ids": sort_array(array_distinct(array_compact("item_ids"))),
        "clean_text": replace_spans(col("row.text"), col("spans")),
    }
    df = df.select("row", "hits.*").withColumns(output_cols)
    return unpack_row(df, ["n_words", "spans", *output_cols])


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the deduplicated benchmark as one or more blocks of bounded size."""
    items = materialize(
        benchmark.select("item_id", "text").filter("text IS NOT NULL").distinct()
    )
    totals = {"bytes": octet_length("text") + 1}
    items = running_totals(items, [], ["item_id", "text"], totals)
    items = materialize(items.withColumn("block", floor(col("bytes") / block_bytes)))
    block_ids = sorted(
        row["block"] for row in items.select("block").distinct().collect()
    )
    for block_id in block_ids or [0]:
        yield items.filter(col("block") == block_id).toArrow()


def _search_blocks(blocks: list[Broadcast], schema: str, shard_bytes: int) -> Column:
    """Build a column that merges matches against ``blocks`` with the ``hits`` of earlier passes."""

    def search_shard(texts: pa.Array, prev_hits: pa.StructArray) -> dict:
        words = Words.split(texts, NON_ALPHANUMERICS)
        index, vocabulary = _build_index(words)
        _, prev_ranges, _, prev_ids = prev_hits.flatten()
        doc_offsets = words.offsets[prev_ranges.value_parent_indices().to_numpy()]
        firsts, lasts = (
            doc_offsets + field.to_numpy() for field in prev_ranges.flatten().flatten()
        )
        doc_idx = prev_ids.value_parent_indices().to_numpy()
        ids = prev_ids.flatten()
        for block in blocks:
            phrases = _Phrases(
                *(read_broadcast_uncached(block) if len(blocks) > 1 else block.value)
            )
            starts, lengths, hit_docs, hit_items = _find_occurrences(
                words, index, vocabulary, phrases
            )
            ends = starts + lengths - 1
            firsts, lasts = _merge_ranges(
                words, np.append(firsts, starts), np.append(lasts, ends)
            )
            doc_idx = np.append(doc_idx, hit_docs)
            ids = pa.concat_arrays([ids, phrases.item_ids.take(hit_items)])
        list_offsets = sizes_to_offsets(np.bincount(doc_idx, minlength=len(texts)))
        item_ids = pa.ListArray.from_arrays(list_offsets, ids.take(np.argsort(doc_idx)))
        return {
            "n_words": words.counts,
            "item_ids": item_ids,
            **_build_range_columns(words, firsts, lasts),
        }

    return make_text_udf(search_shard, schema, shard_bytes)("row.text", "hits")


def _build_index(words: Words) -> tuple[FmIndex, pa.Array]:
    """Build a shard's FM-index and vocabulary, adding a boundary symbol after each text."""
    ids, vocabulary = words.encode()
    symbols = np.insert(ids + _FIRST_WORD, words.offsets[1:], _BOUNDARY)
    return FmIndex(symbols, len(vocabulary) + _FIRST_WORD), vocabulary


def _find_occurrences(
    words: Words, index: FmIndex, vocabulary: pa.Array, phrases: _Phrases
) -> tuple[np.ndarray, ...]:
    """Return each match's word offset and length, and the distinct (document, item) index pairs."""
    symbols = pc.add(
        pc.index_in(phrases.vocabulary, vocabulary), _FIRST_WORD
    ).fill_null(-1)
    rows, counts = index.search(
        symbols.to_numpy()[phrases.words], phrases.starts, phrases.ends
    )

    # Identical phrases map to the same index rows, so deduplicate them and locate each only once.
    matched = np.flatnonzero(counts)
    matches = np.stack([rows, counts, phrases.ends - phrases.starts])[:, matched]
    (rows, counts, lengths), phrase_idx = np.unique(
        matches, axis=1, return_inverse=True
    )
    hit_phrases, local_idx = segment_indices(counts)
    positions = index.locate(rows[hit_phrases] + local_idx)
    hit_docs = (
        np.searchsorted(sizes_to_offsets(words.counts + 1), positions, side="right") - 1
    )

    phrase_idx, item_idx = np.unique([phrase_idx, phrases.items[matched]], axis=1)
    doc_phrases, doc_idx = np.unique([hit_phrases, hit_docs], axis=1)
    items_per_phrase = np.bincount(phrase_idx, minlength=len(rows))
    pair_idx, local_idx = segment_indices(items_per_phrase[doc_phrases])
    item_idx = item_idx[
        sizes_to_offsets(items_per_phrase)[doc_phrases[pair_idx]] + local_idx
    ]
    return (
        positions - hit_docs,
        lengths[hit_phrases],
        *np.unique([doc_idx[pair_idx], item_idx], axis=1),
    )


def _merge_ranges(
    words: Words, firsts: np.ndarray, lasts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge word ranges that overlap or are adjacent within the same document."""
    order = np.argsort(firsts)
    firsts = firsts[order]
    max_lasts = np.maximum.accumulate(lasts[order])
    gap = firsts - np.append(-2, max_lasts)[:-1]
    is_range_start = (gap > 1) | (gap == 1) & np.isin(firsts, words.offsets)
    return firsts[is_range_start], max_lasts[np.roll(is_range_start, -1)]


def _build_range_columns(
    words: Words, firsts: np.ndarray, lasts: np.ndarray
) -> dict[str, pa.Array]:
    """Group sorted word ranges by document, as ``ranges`` in words and ``spans`` in code points."""
    list_offsets = np.searchsorted(firsts, words.offsets)
    doc_idx, _ = segment_indices(np.diff(list_offsets))
    byte_offsets = np.stack(
        [words.origins[doc_idx], words.starts[firsts], words.ends[lasts]]
    )
    continuations = np.flatnonzero(np.frombuffer(words.data, np.uint8) & 0xC0 == 0x80)
    doc_starts, starts, ends = byte_offsets - np.searchsorted(
        continuations, byte_offsets
    )

    def to_list_array(**fields: np.ndarray) -> pa.Array:
        values = [field.astype(np.int32) for field in fields.values()]
        return pa.ListArray.from_arrays(
            list_offsets, pa.StructArray.from_arrays(values, list(fields))
        )

    doc_offsets = words.offsets[doc_idx]
    return {
        "ranges": to_list_array(first=firsts - doc_offsets, last=lasts - doc_offsets),
        "spans": to_list_array(start=starts - doc_starts, end=ends - doc_starts),
    }
