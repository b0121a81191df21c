"""Batch tokenization that encodes each distinct word in a batch only once."""

from __future__ import annotations

import json
import string
from contextlib import suppress
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from evenkeel.llm.batches import binary_array
from evenkeel.llm.words import WHITESPACE, sizes_to_offsets, encode_utf8

# Byte-level BPE only merges within the pre-tokens matched by this pattern.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The highest whitespace code point in Unicode.
_MAX_WHITESPACE_CODE_POINT = 0x3000


class BulkTokenizer:
    """A batch tokenizer built from the contents of a `tokenizers` JSON file.

    Token ids match ``encode(text, add_special_tokens=False)``. Plain byte-level BPE never merges
    across the start of a word, so texts are split there and only distinct chunks are encoded,
    using `tiktoken` with the same merges. Other tokenizer types encode each text in full.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        self._definition = tokenizer_json
        self._merger = None
        if _is_plain_byte_bpe(config):
            added_tokens = {
                token["content"]: token["id"] for token in config["added_tokens"]
            }
            ranks = _build_byte_ranks(
                {
                    t: n
                    for t, n in config["model"]["vocab"].items()
                    if t not in added_tokens
                }
            )
            self._merger = tiktoken.Encoding(
                "bulk",
                pat_str=_PRETOKENIZER_PATTERN,
                mergeable_ranks=ranks,
                special_tokens=added_tokens,
            )
            vocab_size = self._merger.n_vocab
            self._token_bytes = np.zeros(vocab_size, np.int64)
            for token, token_id in (
                ranks | {t.encode(): n for t, n in added_tokens.items()}
            ).items():
                self._token_bytes[token_id] = len(token)
            self._separator = next(iter(added_tokens)).encode()
            self._before_cut, self._after_cut = _build_boundary_tables(
                [token.encode() for token in added_tokens]
            )
        else:
            vocab_size = self._tokenizer.get_vocab_size()
        self.id_type = np.dtype("<u2" if vocab_size < 1 << 16 else "<u4")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets of each text.

        Null text has no tokens, and invalid UTF-8 is decoded as replacement characters.
        """
        decoded = [text.decode(errors="replace") for text in encode_utf8(texts)]
        if self._merger:
            # tiktoken's regex engine fails on a million consecutive spaces; fall back if it does.
            with suppress(ValueError):
                return self._encode_in_chunks([text.encode() for text in decoded])
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in decoded
        ]
        return np.concatenate(ids).astype(self.id_type), sizes_to_offsets(
            list(map(len, ids))
        )

    def _encode_in_chunks(
        self, utf8_texts: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        data = b"".join(utf8_texts)
        text_offsets = sizes_to_offsets(list(map(len, utf8_texts)))
        boundaries = self._cuts(data, text_offsets)
        chunks = binary_array(data, boundaries).dictionary_encode()
        ids = self._encode_chunks(chunks.dictionary).take(chunks.indices)
        offsets = (
            sizes_to_offsets(pc.binary_length(ids).to_numpy()) // self.id_type.itemsize
        )
        flat_ids = np.frombuffer(ids.buffers()[2] or b"", self.id_type, offsets[-1])
        return flat_ids, offsets[np.searchsorted(boundaries, text_offsets)]

    def _cuts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        before_flags = np.frombuffer(data.translate(self._before_cut), np.uint8)
        after_flags = np.frombuffer(data.translate(self._after_cut), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = before_flags[:-1] & after_flags[1:]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's token ids, encoded in one call with a special token as separator."""
        joined = self._separator.join([*chunks.to_numpy(False), b""]).decode()
        ids = self._merger.encode_to_numpy(joined, allowed_special="all")
        chunk_ends = np.cumsum(
            pc.binary_length(chunks).to_numpy() + len(self._separator)
        )
        separator_indices = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), chunk_ends
        )
        offsets = (
            np.append(0, separator_indices - np.arange(len(chunks)))
            * self.id_type.itemsize
        )
        return binary_array(
            np.delete(ids, separator_indices).astype(self.id_type), offsets
        )


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check whether the tokenizer only splits by `_PRETOKENIZER_PATTERN` and merges in id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or not added_tokens
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(char.isspace() for token in added_tokens for char in token["content"])
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    num_regular_tokens = len(
        model["vocab"].keys() - {token["content"] for token in added_tokens}
    )
    return merged_ids == sorted(set(merged_ids)) and num_regular_tokens == 256 + len(
        merged_ids
    )


def _build_byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Map token bytes to ids. The file encodes space and unprintable bytes from U+0100 upward."""
    escaped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(escaped_bytes, 256))
    return {
        token.translate(byte_decoder).encode("latin-1"): n
        for token, n in vocabulary.items()
    }


def _build_boundary_tables(special_tokens: list[bytes]) -> tuple[bytes, bytes]:
    """Build bitmask lookup tables for the bytes before and after a chunk boundary.

    No pre-token spans two adjacent bytes whose masks share a bit. ``special_tokens`` are matched
    before pre-tokenization, so they are never split.
    """
    alphanumeric = set((string.ascii_letters + string.digits).encode())
    punctuation = set(string.punctuation.encode())
    spaces = filter(str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1)))
    space_last_bytes = {space.encode()[-1] for space in spaces}
    rules = (
        (set(range(256)) - space_last_bytes, set(WHITESPACE)),
        (alphanumeric, punctuation - set(b"".join(special_tokens))),
    )
    return tuple(
        bytes(
            sum((byte in byte_set) << bit for bit, byte_set in enumerate(byte_sets))
            for byte in range(256)
        )
        for byte_sets in zip(*rules)
    )
