"""Prepare a text corpus for training language models."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillwatch.llm import queries
from tillwatch.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.quality_scores,
        queries.near_copy_components,
        queries.contamination_report,
        queries.secret_report,
        queries.pseudonymized_documents,
        queries.license_report,
        queries.formatted_chats,
        queries.packing_manifest,
        queries.shard_manifest,
        queries.nearest_vectors,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tillwatch.llm",
        description=__doc__,
        epilog="jobs:\n"
        + "\n".join(
            f"  {name}\n      {inspect.getdoc(job)}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument(
        "--source", required=True, help="a folder of tables, or catalog://<database>"
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, a few rows are printed",
    )
    arguments = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(
        f"tillwatch {arguments.job}"
    )
    result_df = JOBS[arguments.job](spark, arguments.source)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
