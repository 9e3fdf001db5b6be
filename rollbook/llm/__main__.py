"""Command-line interface for the corpus jobs: ``python -m rollbook.llm JOB DATA_DIR RESULT_DIR``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from rollbook.llm import queries
from rollbook.session import build_session

JOBS = (
    queries.html_extraction,
    queries.quality_rules,
    queries.personal_data,
    queries.licence_scan,
    queries.merkle_trees,
    queries.line_dedup,
    queries.substring_dedup,
    queries.jaccard_join,
    queries.source_mixing,
    queries.bpe_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="rollbook.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("``", "")
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir",
            help="the folder with documents.parquet, labels.parquet and pages.parquet",
        )
        subparser.add_argument("result_dir", help="a new folder for the result")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit gives it"
        )
    args = parser.parse_args(argv)
    args.job(build_session(args.master), args.data_dir).write.parquet(args.result_dir)


if __name__ == "__main__":
    main()
