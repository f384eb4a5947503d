"""Run a built-in corpus job: ``python -m tickloom.llm JOB --data FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tickloom.llm import jobs
from tickloom.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.archive_pages,
        jobs.page_texts,
        jobs.document_quality,
        jobs.document_likelihoods,
        jobs.near_duplicates,
        jobs.repeated_passages,
        jobs.repeated_bytes,
        jobs.benchmark_contamination,
        jobs.chat_segments,
        jobs.document_pieces,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m tickloom.llm",
        epilog="\n".join(f"{name}: {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(args.job), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
