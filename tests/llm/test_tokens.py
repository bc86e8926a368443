import hashlib
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from leadrank.llm import bpe, jobs, tokens
from tests.llm import plain

EDGE_CASE_FRAGMENTS = [
    *"'stremvld \n\t\r\x0b\x0c\x1c\x85\u00a0\u2003\u3000!.09aAΣİß\u0301é日🙂\uffff",
    *("<|endoftext|>", "<|startoftext|>", "<|end", "'re", "'ll", " the", "  "),
]
TEXTS_STRATEGY = st.lists(
    st.none()
    | st.text()
    | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=5,
)


@cache
def source(name: str) -> bytes:
    return Path(
        tokens.resolve_tokenizer_path(name).removeprefix("file://")
    ).read_bytes()


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_buffer(source(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def _unpack_token_ids(packed: list[bytes]) -> list[list[int]]:
    return [np.frombuffer(ids, tokens.TOKEN_DTYPE).tolist() for ids in packed]


@settings(deadline=None, max_examples=500)
@given(TEXTS_STRATEGY)
@example(["a" * 1001, " " * 300 + "x", "thethe" * 99, "=" * 777, "it'", "s", "a ", "b"])
def test_bpe_encode_matches_reference_and_round_trips(texts):
    codec = bpe.codec(source(jobs.BYTE_TOKENIZER))
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert _unpack_token_ids(encoded.to_pylist()) == [
        reference_token_ids(jobs.BYTE_TOKENIZER, t) for t in texts
    ]
    assert codec.decode(encoded).to_pylist() == [text or "" for text in texts]


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_300)))
def test_bpe_decode_matches_reference_for_arbitrary_ids(ids):
    packed = pa.array([np.array(ids, tokens.TOKEN_DTYPE).tobytes()])
    expected = library(jobs.BYTE_TOKENIZER).decode(ids, skip_special_tokens=False)
    assert bpe.codec(source(jobs.BYTE_TOKENIZER)).decode(packed).to_pylist() == [
        expected
    ]


def test_most_byte_pairs_force_token_boundary():
    joinable = bpe.codec(source(jobs.BYTE_TOKENIZER)).joinable
    assert joinable[*b"th"] and not joinable[*b"e "] and joinable.mean() < 0.1


@pytest.mark.parametrize("name", [jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER])
@settings(deadline=None, max_examples=300)
@given(TEXTS_STRATEGY)
def test_word_cache_does_not_change_token_ids(name, texts):
    encoder = tokens.library_encoder(source(name))
    assert encoder.by_words == (name == jobs.WORD_TOKENIZER)
    encoded = encoder.encode(pa.array(texts, pa.string()))
    assert _unpack_token_ids(encoded.to_pylist()) == [
        reference_token_ids(name, text) for text in texts
    ]


def test_column_encode_decode_round_trip(spark):
    texts = [*plain.EDGE_CASE_TEXTS, "one", "long text " * 300_000, "x" * 100_000]
    tokenizer = bpe.ByteLevelBpe(
        spark, tokens.resolve_tokenizer_path(jobs.BYTE_TOKENIZER)
    )
    decoded = tokenizer.decode(tokenizer.encode("text"))
    docs_df = plain.make_documents(spark, texts).withColumn("back", decoded)
    assert [row.back for row in sorted(docs_df.collect())] == [
        text or "" for text in texts
    ]
    assert (
        plain.make_documents(spark, []).select(tokenizer.encode("text")).collect() == []
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteLevelBpe(spark, tokens.resolve_tokenizer_path(jobs.WORD_TOKENIZER))


def test_report_digests_match_reference(spark, sample_dir):
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet")
    expected = []
    for doc_id, text in zip(docs.doc_id, docs.text):
        ids = np.array(reference_token_ids(jobs.BYTE_TOKENIZER, text), "<u4")
        digests = (hashlib.sha256(raw).hexdigest() for raw in (ids, text.encode()))
        expected.append((doc_id, len(ids), *digests))
    actual = jobs.tokenize_and_restore(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
