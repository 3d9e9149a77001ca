"""Run a corpus job on a data folder, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from tillstream.llm import jobs
from tillstream.session import build_session
from tillstream.sources.scratch import tidy

JOBS = (
    jobs.quality_scores,
    jobs.exact_duplicates,
    jobs.near_duplicate_components,
    jobs.repeated_passages,
    jobs.repeated_bytes,
    jobs.token_round_trip,
    jobs.packed_sequences,
    jobs.similar_documents,
    jobs.document_licenses,
    jobs.warc_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tillstream.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        job_parser.add_argument(
            "--out", required=True, help="a new folder for the result"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = build_session()
    with tidy(spark):
        args.job(spark, args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
