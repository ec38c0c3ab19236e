"""Run one corpus job on a folder of input tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from reviewlens.jobs import discover_jobs
from reviewlens.llm import jobs
from reviewlens.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the job."""
    jobs_by_name = discover_jobs(jobs)
    parser = argparse.ArgumentParser(
        prog="python -m reviewlens.llm", description=__doc__
    )
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("--input", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", required=True, help="folder to write, which must not exist"
    )
    args = parser.parse_args(argv)

    spark = build_session()
    job = jobs_by_name[args.job]
    if job is jobs.shard_documents:
        job(spark, args.input, args.output)
    else:
        job(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
