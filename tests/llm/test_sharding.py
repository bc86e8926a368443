import heapq
import zlib
from collections import Counter

import pandas as pd
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, length, lit

from leadrank.llm import jobs, sharding
from tests.llm import plain


def _schedule_sequentially(sizes, n_shards: int) -> list[tuple[int, int]]:
    heap = [(0, shard) for shard in range(n_shards)]
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(heap, (heap[0][0] + size, heap[0][1]))
    return sorted(heap)


def _assert_valid_schedule(rows: pd.DataFrame, n_shards: int) -> None:
    groups = rows.groupby("text", dropna=False)
    assert (groups.shard.nunique() == 1).all()
    assert (groups.slot.max() - groups.slot.min() + 1 == groups.size()).all()
    loads = sorted(
        (load, shard) for shard, load in rows.groupby("shard").weight.sum().items()
    )
    assert loads == _schedule_sequentially(groups.weight.sum(), n_shards)
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in rows.groupby("shard").slot
    )


@given(st.dictionaries(st.integers(0, 500), st.integers(1, 60)), st.integers(1, 9))
def test_bulk_assignment_matches_sequential_assignment(counts, n_shards):
    heap = [(0, shard) for shard in range(n_shards)]
    for size in sorted(counts, reverse=True):
        assert sharding.deal(heap, size, counts[size]).total() == counts[size]
    assert sorted(heap) == _schedule_sequentially(Counter(counts).elements(), n_shards)


def _assign_shards(docs_df):
    return sharding.assign_shards(
        docs_df, 4, col("text"), length("text"), col("doc_id")
    )


def test_handles_edge_case_rows_and_skewed_group(spark, unmerged_partitions, out_dir):
    texts = [
        *plain.EDGE_CASE_TEXTS,
        *plain.EDGE_CASE_TEXTS,
        *["copy"] * 300,
        *plain.random_words(600, 1),
        "x" * 900,
    ]
    docs_df = plain.make_documents(
        spark, texts, [None, *(n // 2 for n in range(len(texts) - 1))]
    )
    assigned_df = _assign_shards(docs_df.withColumn("slot", lit("old")))
    rows = sharding.write_shards(assigned_df.drop("a.b"), out_dir).toPandas()
    assert assigned_df.columns == [*docs_df.columns, "shard", "slot"] and len(
        rows
    ) == len(texts)
    _assert_valid_schedule(rows.assign(weight=rows.text.str.len().fillna(0)), 4)


def test_empty_input_produces_no_shards(spark):
    assert _assign_shards(plain.make_documents(spark, [])).count() == 0


def test_shard_documents_on_sample_table(spark, sample_dir):
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet")
    rows = (
        jobs.shard_documents(spark, sample_dir).toPandas().merge(docs, validate="1:1")
    )
    assert (
        len(rows) == len(docs)
        and set(rows.law) == {"bytes"}
        and rows.grown_shard.isna().all()
    )
    assert list(rows["size"]) == [len(text.encode()) + 1 for text in rows.text]
    assert list(rows.text_crc32) == [zlib.crc32(text.encode()) for text in rows.text]
    _assert_valid_schedule(rows.assign(weight=rows["size"]), 8)
