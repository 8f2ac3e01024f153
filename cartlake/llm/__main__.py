"""Run a corpus job: `python -m cartlake.llm JOB --data FOLDER [--output FOLDER]`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cartlake.llm.jobs import JOBS
from cartlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print its result or write it to `--output`."""
    parser = argparse.ArgumentParser(
        prog="cartlake.llm", description="Jobs that prepare text for language models."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, job in JOBS.items():
        command = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=inspect.getdoc(job)
        )
        command.add_argument(
            "--data",
            required=True,
            help="folder with one <table>.parquet per corpus table",
        )
        command.add_argument(
            "--output", help="new folder in which to store the result as Parquet"
        )
    options = parser.parse_args(argv)
    result = JOBS[options.job](
        SparkSession.getActiveSession() or build_session(), options.data
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(100, truncate=40)


if __name__ == "__main__":
    main()
