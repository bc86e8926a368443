"""Run one corpus job: ``python -m leadrank.llm JOB --data FOLDER --out FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from leadrank.llm import jobs
from leadrank.session import build_session
from leadrank.sources.publishing import publish

JOBS = (
    jobs.score_quality,
    jobs.identify_languages,
    jobs.group_near_duplicates,
    jobs.remove_repeated_passages,
    jobs.filter_urls,
    jobs.similar_vectors,
    jobs.nearest_sign_codes,
    jobs.tokenize_and_restore,
    jobs.pack_documents,
    jobs.shard_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="leadrank.llm", description="Prepare a text corpus."
    )
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument(
        "--out", required=True, help="folder to publish the job's result in"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    result_df = jobs_by_name[args.job](build_session(args.master), args.data)
    publish(result_df, f"{args.out}/{args.job}")


if __name__ == "__main__":
    main()
