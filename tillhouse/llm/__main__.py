"""Run a corpus job over a data folder and store its result as a Parquet table."""

import argparse

from tillhouse.llm import queries
from tillhouse.session import start_session
from tillhouse.sources import scratch
from tillhouse.sources.tables import Table

JOBS = {
    job.__name__: job
    for job in (
        queries.page_texts,
        queries.chat_threads,
        queries.personal_data,
        queries.license_mentions,
        queries.quality_verdicts,
        queries.quality_scores,
        queries.exact_duplicates,
        queries.near_duplicates,
        queries.mixing_rates,
        queries.packed_pieces,
    )
}


def main() -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="tillhouse.llm",
        description=__doc__,
        epilog="\n".join(f"{name}\n    {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job", help="one of those below")
    parser.add_argument("data_dir")
    parser.add_argument("out", help="table to write the result to")
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    args = parser.parse_args()
    with start_session(args.master) as spark:
        try:
            Table(spark, args.out).replace(JOBS[args.job](spark, args.data_dir))
        finally:
            scratch.cleanup(spark)


if __name__ == "__main__":
    main()
