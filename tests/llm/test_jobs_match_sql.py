import duckdb
import pyarrow as pa
import pytest

from leadrank.llm import jobs, jobs_sql
from tests.comparing import assert_tables_equal

REFERENCE_SQL = {
    jobs.remove_repeated_passages: jobs_sql.WITHOUT_REPEATED_PASSAGES,
    jobs.filter_urls: jobs_sql.URL_VERDICTS,
    jobs.nearest_sign_codes: jobs_sql.NEAREST_SIGN_CODES,
    jobs.group_near_duplicates: jobs_sql.NEAR_DUPLICATE_CLASSES,
}


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, larger_sample_dir, job):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "embeddings"):
            connection.read_parquet(f"{larger_sample_dir}/{name}.parquet").create_view(
                name
            )
        expected = pa.table(connection.sql(REFERENCE_SQL[job]))
    assert_tables_equal(job(spark, larger_sample_dir).toArrow(), expected)
