import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from leadrank.llm import jobs
from leadrank.llm.staging import stage
from tests.llm import plain
from tests.llm.test_packing import assert_contiguous
from tests.llm.test_tokens import reference_token_ids


@pytest.fixture(scope="module")
def tables(spark, sample_dir) -> list[pd.DataFrame]:
    """Return the input (sample documents, edge cases and duplicates), then each stage's output."""
    sample_df = jobs.read(spark, sample_dir, "documents")
    edge_case_df = plain.make_documents(
        spark, plain.EDGE_CASE_TEXTS, range(-len(plain.EDGE_CASE_TEXTS), 0)
    )
    docs_df = sample_df.union(sample_df.where("doc_id < 5")).unionByName(
        edge_case_df, allowMissingColumns=True
    )
    results = [docs_df]
    for _, transform in corpus_pipeline.STAGES:
        results.append(stage(transform(spark, results[-1], sample_dir)))
    return [result.toArrow().sort_by("doc_id").to_pandas() for result in results]


def test_all_but_last_stage_preserve_input_columns(tables):
    assert all(list(table) == list(tables[0]) for table in tables[1:-1])


def test_filters_drop_low_quality_and_keep_clean_documents(tables, sample_dir):
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet")
    retention_rates = (
        labels.doc_id.isin(tables[2].doc_id).groupby(labels.quality).mean()
    )
    assert retention_rates[0] <= 0.1 and retention_rates[1] >= 0.97
    assert all(any(map(str.isalpha, text)) for text in tables[2].text)


def test_keeps_one_document_per_near_duplicate_cluster(tables):
    before, after = tables[2:4]
    representatives = sorted(set(plain.classes(list(before.text), "0.8")))
    assert list(after.doc_id) == list(before.doc_id[representatives]) and len(
        after
    ) < len(before)


def test_removes_repeated_passages(tables):
    before, after = tables[3:5]
    deduplicated = zip(
        before.doc_id, plain.remove_repeated_windows(list(before.text), 35)
    )
    expected = {doc_id: words for doc_id, words in deduplicated if words}
    assert dict(zip(after.doc_id, map(plain.words_of, after.text))) == expected
    shortened = after[~after.text.isin(before.text)]
    assert len(shortened) and (shortened.n_chars == shortened.text.str.len()).all()


def test_packs_remaining_documents(tables):
    before, plan = tables[4:6]
    token_ids = [
        np.array([*reference_token_ids(jobs.WORD_TOKENIZER, text), 1], "<u4")
        for text in before.text
    ]
    reassembled = plan.sort_values("piece").groupby("doc_id").ids.agg(b"".join)
    assert reassembled.to_dict() == dict(
        zip(before.doc_id, map(np.ndarray.tobytes, token_ids))
    )
    assert_contiguous(plan, 4096)
