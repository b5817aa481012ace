"""Run a corpus job: ``python -m pulsemart.llm JOB SOURCE [--target FOLDER]``."""

import argparse
from collections.abc import Sequence

from pulsemart.llm import queries
from pulsemart.session import get_session
from pulsemart.sources.workspace import temporary_intermediates


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result to a new directory as Parquet, or show its first rows."""
    parser = argparse.ArgumentParser(
        prog="pulsemart.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in queries.JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.add_argument("source", help="the folder that holds the tables")
        subparser.add_argument("--target", help="a new folder for the result")
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)

    spark = get_session()
    with temporary_intermediates(spark):
        result_df = options.job(spark, options.source)
        if options.target:
            result_df.write.parquet(options.target)
        else:
            result_df.show()


if __name__ == "__main__":
    main()
