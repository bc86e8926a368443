import math
import zlib

import numpy as np
import pandas as pd
import pytest

from leadrank.llm import jobs, packing, tokens
from tests.llm import plain
from tests.llm.test_tokens import reference_token_ids


def assert_contiguous(packed: pd.DataFrame, capacity: int) -> None:
    ordered = packed.sort_values(["offset", "length"])
    end_offsets = ordered.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == ordered.offset + ordered.length
    ).all() and end_offsets.max() <= capacity


def test_place_pairs_large_chunks_and_uses_best_fit_for_small_chunks():
    sequence_ids, offsets = packing.place([70, 60, 50, 40, 35, 30, 15, 10], 100)
    assert sequence_ids.tolist() == [0, 1, 2, 1, 2, 0, 2, 3]
    assert offsets.tolist() == [0, 0, 0, 60, 50, 70, 85, 0]
    with pytest.raises(ValueError, match="between 0 and 100"):
        packing.place([101], 100)


def test_sequence_count_is_near_optimal_across_pools(spark):
    lengths = np.random.default_rng(0).lognormal(6, 1, 9_000).clip(1, 4096).astype(int)
    lengths[::3] = 700
    chunks_df = spark.createDataFrame(
        pd.DataFrame({"length": lengths, "offset": "old", "pool": 5})
    )
    packed = packing.pack(chunks_df, pool_pieces=2_000).toPandas()
    assert_contiguous(packed, 4096)
    assert sorted(packed.length) == sorted(lengths) and set(packed.pool) == {5}
    assert packed.sequence_id.nunique() <= 1.01 * lengths.sum() / 4096


@pytest.mark.parametrize(("longest", "pool_pieces"), [(900, 500), (900, 40), (5, 100)])
def test_merges_partially_filled_sequences_across_pools(spark, longest, pool_pieces):
    lengths = np.random.default_rng(1).integers(0, longest, 3_000)
    chunks_df = spark.createDataFrame(
        pd.DataFrame({"name": range(len(lengths)), "length": lengths})
    )
    packed = packing.pack(chunks_df, pool_pieces=pool_pieces).toPandas()
    assert_contiguous(packed, 4096)
    assert sorted(zip(packed.name, packed.length)) == list(enumerate(lengths))
    n_sequences = packed.sequence_id.nunique()
    lower_bound = math.ceil(lengths.sum() / 4096)
    assert n_sequences <= lower_bound + 1


def test_sequences_preserve_all_tokens_of_edge_case_documents(spark):
    texts = [
        *plain.EDGE_CASE_TEXTS,
        "one",
        "a " * 31,
        "a " * 32,
        " ".join(plain.random_words(5_000, 1)),
    ]
    doc_ids = [*range(len(texts) - 1), None]
    path = tokens.resolve_tokenizer_path(jobs.WORD_TOKENIZER)
    chunks_df = packing.tokenize_into_pieces(
        plain.make_documents(spark, texts, doc_ids), path, 1, capacity=32
    )
    packed_df = packing.pack(chunks_df, capacity=32)
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    restored = {doc_id: [] for doc_id in doc_ids}
    for row in sorted(packed_df.collect(), key=lambda row: row.piece):
        sequence = sequences[row.sequence_id]
        assert row.start == len(restored[row.doc_id]) == 32 * row.piece
        assert (row.doc_id, row.offset) in zip(sequence.doc_ids, sequence.offsets)
        restored[row.doc_id] += list(
            np.frombuffer(sequence.ids, "<u4")[row.offset :][: row.length]
        )
    assert list(restored.values()) == [
        [*reference_token_ids(jobs.WORD_TOKENIZER, t), 1] for t in texts
    ]


def test_pack_handles_duplicate_rows_and_empty_input(spark):
    for n_copies in (2, 0):
        docs_df = plain.make_documents(spark, ["a"] * n_copies, [1] * n_copies)
        assert packing.pack(jobs.token_pieces(docs_df)).count() == n_copies


def test_packing_plan_on_sample_table(spark, sample_dir):
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet")
    expected = set()
    for doc_id, text in zip(docs.doc_id, docs.text):
        ids = np.array([*reference_token_ids(jobs.WORD_TOKENIZER, text), 1], "<u4")
        expected |= {
            (doc_id, start, zlib.crc32(ids[start:][:4096]))
            for start in range(0, len(ids), 4096)
        }
    plan = jobs.pack_documents(spark, sample_dir).toPandas()
    assert sorted(zip(plan.doc_id, plan.start, plan.ids_crc32)) == sorted(expected)
    assert_contiguous(plan, 4096)
    assert plan.sequence_id.nunique() <= math.ceil(plan.length.sum() / 4096) + 1
