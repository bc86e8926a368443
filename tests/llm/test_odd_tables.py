"""Run every job on synthetic tables with nulls in all columns, duplicates and name collisions."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from leadrank.llm import jobs
from leadrank.llm.__main__ import JOBS, main
from leadrank.session import run_concurrently
from leadrank.sources.publishing import read_published
from tests.llm import plain
from tests.llm.test_tokens import reference_token_ids

TEXTS = [*plain.EDGE_CASE_TEXTS, " ".join(plain.random_words(300, 1)), "x" * 300_000]
IDS = [None, *range(0, 100 * (len(TEXTS) - 1), 100)]
TABLES = {
    "documents": {
        "doc_id": IDS,
        "text": TEXTS,
        "lang": [None, "en", "de"] * 3,
        "n_chars": IDS,
    },
    "labels": {"doc_id": IDS, "quality": [1, None, 0] * 3},
    "pages": {"page_id": IDS, "url": [*TEXTS[:-1], "x://net/"]},
    "embeddings": {"vec_id": IDS[:5], "embedding": [[1.0], [1.0], [1.0], [None], None]},
}
RESULT_COLUMNS = [
    "held_out",
    "rank",
    "shard",
    "offset",
    "length",
    "ids",
    "label",
    "turn",
    "kept",
]
N_CHUNKS = sum(
    len(reference_token_ids(jobs.WORD_TOKENIZER, text)) // 4096 + 1 for text in TEXTS
)
# Expected output row count of each job when every input row appears twice.
EXPECTED_ROWS = {
    jobs.identify_languages: 18,
    jobs.remove_repeated_passages: 18,
    jobs.filter_urls: 18,
    jobs.similar_vectors: 2,
    jobs.nearest_sign_codes: 2,
    jobs.tokenize_and_restore: 18,
    jobs.pack_documents: 2 * N_CHUNKS,
    jobs.shard_documents: 18,
    jobs.score_quality: 18,
    jobs.group_near_duplicates: 18,
}


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> list[str]:
    """Return two input directories: one with every row duplicated and one with empty tables."""
    duplicated_dir = tmp_path_factory.mktemp("twice")
    empty_dir = tmp_path_factory.mktemp("empty")
    for name, columns in TABLES.items():
        filler = ["extra"] * len(pa.table(columns))
        table = pa.table(
            columns
            | dict.fromkeys([*plain.CONFLICTING_COLUMNS, *RESULT_COLUMNS], filler)
        )
        pq.write_table(
            pa.concat_tables([table, table]), duplicated_dir / f"{name}.parquet"
        )
        pq.write_table(table[:0], empty_dir / f"{name}.parquet")
    return [str(duplicated_dir), str(empty_dir)]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_returns_expected_row_count(spark, folders, job):
    counts = run_concurrently(
        spark, lambda folder: len(job(spark, folder).collect()), folders
    )
    assert counts == [EXPECTED_ROWS[job], 0]


def test_pipeline_packs_no_duplicate_chunks(spark, folders):
    packed_df, empty_df = run_concurrently(
        spark, lambda folder: corpus_pipeline.run(spark, folder), folders
    )
    assert (
        0 < packed_df.count() == packed_df.select("doc_id", "piece").distinct().count()
    )
    assert empty_df.count() == 0 and empty_df.columns == packed_df.columns


def test_cli_publishes_result_under_job_name(spark, folders, out_dir):
    main(["tokenize_and_restore", "--data", folders[0], "--out", out_dir])
    assert read_published(spark, f"{out_dir}/tokenize_and_restore").count() == 18
