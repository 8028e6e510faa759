"""Run one job on a corpus folder and write its rows as Parquet."""

import argparse
from collections.abc import Sequence

from playshelf.llm.queries import JOBS
from playshelf.session import build_session
from playshelf.sources import filesystem
from playshelf.sources.scratch import temporary_scratch


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="playshelf.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet and the other tables that the job reads",
    )
    parser.add_argument("result", help="new folder for the rows")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    with temporary_scratch(spark):
        filesystem.publish(
            spark, args.result, JOBS[args.job](spark, args.corpus).write.parquet
        )


if __name__ == "__main__":
    main()
