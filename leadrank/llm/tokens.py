"""Tokenize with the ``tokenizers`` library, packing each text's token ids into a byte string."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from leadrank.llm import arrays
from leadrank.llm.texts import split_words
from leadrank.sources import folders

TOKEN_DTYPE = np.dtype("<u4")
MAX_TOKENIZER_BYTES = 64 << 20
# Per-worker word cache (about 30 MB): number of slots and maximum tokens per cached word.
MEMORY_SLOTS, SLOT_TOKENS = 1 << 20, 10
# Delimits words that are encoded in one call. Unicode never assigns this code point.
_SEPARATOR = "\uffff"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to the local ``TOKENIZER_DIR``."""
    return (
        f"{folder or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"
    )


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a tokenizer file, so executors do not need access to its path."""
    source = folders.read_bytes(spark, path)
    if len(source) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} has over {MAX_TOKENIZER_BYTES} bytes")
    return spark.sparkContext.broadcast(source)


class LibraryEncoder:
    """Encodes whole texts, without added special tokens, truncation or padding.

    If the tokenizer drops whitespace, a text's ids are the concatenated ids of its words. Only
    cache misses are then passed to the library, which is several times faster. The cache is
    direct-mapped: a word's hash selects one slot, and the word evicts that slot's previous entry.
    """

    def __init__(self, source: bytes) -> None:
        self._whole = Tokenizer.from_buffer(source)
        self._separating = Tokenizer.from_buffer(source)
        for tokenizer in (self._whole, self._separating):
            tokenizer.no_truncation()
            tokenizer.no_padding()
        self._separating.add_special_tokens([_SEPARATOR])
        ids_field = (
            "ids",
            np.min_scalar_type(max(self._whole.get_vocab().values())),
            (SLOT_TOKENS,),
        )
        self._memory = np.zeros(
            MEMORY_SLOTS, [("word", np.uint64), ("n", np.uint8), ids_field]
        )
        probe = " It's  12\tsmall\nwords,\r\nin\x0ball .\x0c"
        added_tokens = [
            token.content for token in self._whole.get_added_tokens_decoder().values()
        ]
        drops_whitespace = self._each([probe]) == [b"".join(self._each(probe.split()))]
        self.by_words = drops_whitespace and all(
            token.split() == [token] for token in added_tokens
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self.by_words:
            return pa.array(self._each(texts.fill_null("").to_pylist()), pa.binary())
        words, counts = split_words(texts)
        return arrays.concat_binaries(
            self._of_words(words.dictionary).take(words.indices), counts
        )

    def _of_words(self, words: pa.Array) -> pa.Array:
        digests = b"".join(
            map(xxhash.xxh3_128_digest, words.to_numpy(zero_copy_only=False))
        )
        slots, tags = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        slots = (slots % len(self._memory)).astype(np.int64)
        cached = self._memory.take(slots)
        hits = np.flatnonzero(cached["word"] == tags)
        misses = np.flatnonzero(cached["word"] != tags)
        cached = cached.take(hits)
        positions = np.arange(SLOT_TOKENS)
        cached_ids = cached["ids"][positions < cached["n"][:, None]]

        ids, sizes = self._together(
            words.take(misses).cast(pa.string()).to_numpy(False).tolist()
        )
        entries = np.zeros(len(misses), cached.dtype)
        entries["word"], entries["n"] = (
            np.where(sizes <= SLOT_TOKENS, tags[misses], 0),
            sizes,
        )
        entries["ids"][positions < sizes[:, None]] = ids[
            arrays.concat_ranges(0, sizes) < SLOT_TOKENS
        ]
        self._memory.put(slots[misses], entries)
        combined = arrays.to_binary_array(
            np.append(cached_ids, ids), np.append(cached["n"], sizes)
        )
        return combined.take(np.argsort(np.append(hits, misses), kind="stable"))

    def _each(self, texts: list[str]) -> list[bytes]:
        encodings = self._whole.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, TOKEN_DTYPE).tobytes() for encoding in encodings]

    def _together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lines = [_SEPARATOR.join(chunk) + _SEPARATOR for chunk in batched(words, 64)]
        encodings = self._separating.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_DTYPE
        )
        ends = np.flatnonzero(ids == self._separating.token_to_id(_SEPARATOR))
        if len(ends) != len(words):
            return arrays.from_binary_array(
                pa.array(self._each(words), pa.binary()), TOKEN_DTYPE
            )
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1


@lru_cache(maxsize=1)
def library_encoder(source: bytes) -> LibraryEncoder:
    """Return the worker's encoder, cached across tasks. It uses one thread, as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return LibraryEncoder(source)
