"""Vectorized byte-level BPE encoding and decoding.

A merge can never span a byte pair that appears in no vocabulary token. Texts are split at these
boundaries and at the tokenizer's own pre-tokenization boundaries. The resulting fragments are
short, independent and mostly duplicates, so they are deduplicated and encoded in one vectorized
batch, and the results are concatenated.

Token ids are stored as one byte string per text: little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8

from leadrank.llm import arrays
from leadrank.llm.pretokens import pretoken_starts
from leadrank.llm.texts import sliced_udf
from leadrank.llm.tokens import TOKEN_DTYPE, broadcast_tokenizer

# Longer fragments are encoded individually using a heap, which keeps their cost near linear.
_SHORT_FRAGMENT_LENGTH = 48
# Larger slices benefit more from fragment deduplication.
_SLICE_BYTES = 2 << 20
_NO_MERGE = np.iinfo(np.int32).max


class ByteLevelBpe:
    """Column functions for the byte-level BPE in a ``tokenizers`` JSON file."""

    def __init__(self, spark: SparkSession, tokenizer_path: str) -> None:
        self._spark = spark
        self._source = broadcast_tokenizer(spark, tokenizer_path)
        _require_plain_byte_level(json.loads(self._source.value))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids without adding special tokens. Nulls yield no ids.

        Special tokens already in the text map to their ids. Invalid UTF-8 is replaced first.
        """
        source = self._source
        udf = sliced_udf(
            self._spark,
            lambda texts: codec(source.value).encode(texts),
            "binary",
            _SLICE_BYTES,
        )
        return udf(make_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens. Nulls yield an empty string.

        Unknown ids are skipped, and invalid UTF-8 sequences are replaced with U+FFFD.
        """
        source = self._source
        return sliced_udf(
            self._spark, lambda rows: codec(source.value).decode(rows), "string"
        )(ids)


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, options),
    ]
    for token in config["added_tokens"]:
        unsupported += [token["single_word"], token["lstrip"], token["rstrip"]]
    kind = (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    if kind != ("BPE", "ByteLevel", True) or any(unsupported):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")


def _byte_alphabet() -> dict[int, int]:
    """Map vocabulary code points from U+0100 up to bytes. Visible bytes represent themselves."""
    escaped = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {0x100 + i: byte for i, byte in enumerate(escaped)}


class BpeCodec:
    """Array-backed BPE encoder and decoder for use on executors."""

    def __init__(self, source: bytes) -> None:
        config = json.loads(source)
        alphabet = _byte_alphabet()
        vocab = config["model"]["vocab"]
        id_to_bytes = {
            i: token.translate(alphabet).encode("latin-1") for token, i in vocab.items()
        }
        self._special = {t["content"].encode(): t["id"] for t in config["added_tokens"]}
        longest_first = sorted(map(re.escape, self._special), key=len, reverse=True)
        self._find_special = re.compile(b"|".join(longest_first) or b"(?!)").finditer
        all_tokens = id_to_bytes | {i: token for token, i in self._special.items()}
        self._tokens = pa.array(
            [all_tokens.get(i, b"") for i in range(max(all_tokens) + 2)], pa.binary()
        )

        byte_to_id = {
            token[0]: i for i, token in id_to_bytes.items() if len(token) == 1
        }
        self._byte_ids = np.array([byte_to_id[byte] for byte in range(256)])
        data, lengths = arrays.from_binary_array(
            pa.array(id_to_bytes.values(), pa.binary()), np.uint8
        )
        non_initial = np.flatnonzero(arrays.concat_ranges(0, lengths))
        self.joinable = np.zeros((256, 256), bool)
        self.joinable[data[non_initial - 1], data[non_initial]] = True

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        self._rank_of = {
            vocab[a] << 32 | vocab[b]: rank for rank, (a, b) in enumerate(merges)
        }
        self._pairs = pd.Index(list(self._rank_of), np.int64)
        self._ranks = np.array([*self._rank_of.values(), _NO_MERGE])
        self._merged = np.array([vocab[a + b] for a, b in merges], np.int64)

    def encode(self, texts: pa.Array) -> pa.Array:
        data, lengths = arrays.from_binary_array(texts, np.uint8)
        offsets = arrays.lengths_to_offsets(lengths)
        special_spans = [
            match.span()
            for start, end in zip(offsets, offsets[1:])
            for match in self._find_special(data, start, end)
        ]
        is_boundary = pretoken_starts(
            data, np.append(offsets, np.array(special_spans, np.int64))
        )
        is_boundary[1:] |= ~self.joinable[data[:-1], data[1:]]
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False

        starts = np.flatnonzero(is_boundary)
        fragments = arrays.to_binary_array(data, np.diff(starts, append=len(data)))
        dict_array = fragments.dictionary_encode()
        encoded = self._encode_fragments(dict_array.dictionary).take(dict_array.indices)
        return arrays.concat_binaries(
            encoded, np.diff(np.searchsorted(starts, offsets))
        )

    def decode(self, rows: pa.Array) -> pa.Array:
        ids, counts = arrays.from_binary_array(rows, TOKEN_DTYPE)
        tokens = self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        raw_texts = arrays.concat_binaries(tokens, counts).to_pylist()
        return pa.array(
            [raw.decode(errors="replace") for raw in raw_texts], pa.string()
        )

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        is_special = pc.is_in(fragments, pa.array(self._special, pa.binary()))
        use_fallback = pc.or_(
            is_special, pc.greater(pc.binary_length(fragments), _SHORT_FRAGMENT_LENGTH)
        )
        encoded = self._merge_side_by_side(pc.if_else(use_fallback, b"?", fragments))
        fallback_ids = [
            self._merge_alone(raw) for raw in fragments.filter(use_fallback).to_pylist()
        ]
        return pc.replace_with_mask(
            encoded, use_fallback, pa.array(fallback_ids, pa.binary())
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(left << 32 | right)]

    def _merge_side_by_side(self, fragments: pa.Array) -> pa.Array:
        """Encode a batch, applying each fragment's leftmost lowest-rank merge per iteration."""
        data, lengths = arrays.from_binary_array(fragments, np.uint8)
        n = len(data)
        offsets = arrays.lengths_to_offsets(lengths)
        # One doubly linked list per fragment. Index n is a sentinel that never merges.
        symbols = np.append(self._byte_ids[data], len(self._tokens))
        next_pos = np.arange(1, n + 2)
        prev_pos = np.arange(-1, n)
        next_pos[offsets[1:] - 1] = prev_pos[offsets[:-1]] = next_pos[n] = n
        ranks = self._rank(symbols, symbols[next_pos])
        fragment_ids = arrays.lengths_to_row_indices(lengths)
        is_active = np.ones(n, bool)
        while len(mergeable := np.flatnonzero(ranks != _NO_MERGE)):
            run_starts, _ = arrays.find_runs(fragment_ids[mergeable])
            left = (
                np.minimum.reduceat(ranks[mergeable] << 32 | mergeable, run_starts)
                & 0xFFFFFFFF
            )
            right = next_pos[left]
            symbols[left] = self._merged[ranks[left]]
            is_active[right], ranks[right] = False, _NO_MERGE
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            ranks[left] = self._rank(symbols[left], symbols[next_pos[left]])
            ranks[prev_pos[left]] = self._rank(symbols[prev_pos[left]], symbols[left])
        counts = np.diff(arrays.lengths_to_offsets(is_active)[offsets])
        return arrays.to_binary_array(
            symbols[:n][is_active].astype(TOKEN_DTYPE), counts
        )

    def _merge_alone(self, fragment: bytes) -> bytes:
        if fragment in self._special:
            return np.array([self._special[fragment]], TOKEN_DTYPE).tobytes()
        n, sentinel = len(fragment), len(self._tokens)
        symbols = [
            *self._byte_ids[np.frombuffer(fragment, np.uint8)].tolist(),
            sentinel,
        ]
        next_pos = [*range(1, n + 1), n]
        prev_pos = [n, *range(n)]

        def get_rank(left: int) -> int | None:
            return self._rank_of.get(symbols[left] << 32 | symbols[next_pos[left]])

        heap = sorted(
            (rank, left) for left in range(n) if (rank := get_rank(left)) is not None
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if rank == get_rank(left):
                right = next_pos[left]
                symbols[left], symbols[right] = int(self._merged[rank]), sentinel
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                for pos in (prev_pos[left], left):
                    if (rank := get_rank(pos)) is not None:
                        heapq.heappush(heap, (rank, pos))
        return np.array(
            [symbol for symbol in symbols if symbol != sentinel], TOKEN_DTYPE
        ).tobytes()


@lru_cache(maxsize=2)
def codec(source: bytes) -> BpeCodec:
    """Return a cached codec, so the vocabulary is parsed once per worker rather than per task."""
    return BpeCodec(source)
