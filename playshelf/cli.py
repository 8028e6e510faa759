"""Game catalog, playtime analytics and recommendations on Apache Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from playshelf.jobs import JOBS
from playshelf.plans.catalog import run_catalog
from playshelf.plans.crawl import CrawlInputs, crawl_report, run_crawl
from playshelf.plans.full import STEPS, run_pipeline
from playshelf.plans.recommend import publish_lists, run_recommendations
from playshelf.run import OUTPUT_FORMATS, Run
from playshelf.session import build_session
from playshelf.settings import Settings
from playshelf.sources import filesystem
from playshelf.sources.scratch import temporary_scratch

_CRAWL_INPUTS = {
    "user_ids": "text file with one user id per line",
    "responses": "Parquet table of owned-games responses",
    "directory": "app directory: a table named *.parquet, or files that each hold one JSON document",
    "attempts": "Parquet table of details and page attempts",
}

# Optional parameters that an archive job may accept.
_JOB_OPTIONS = {
    "output": {"metavar": "FOLDER", "help": "keep the job's files and tables here"},
    "model": {
        "metavar": "PATH",
        "help": "serve from this saved model instead of training one",
    },
    "strict": {"action": "store_true", "help": "fail on any bad line"},
}


def _load_settings(arguments: argparse.Namespace) -> Settings:
    return Settings.from_toml(arguments.config) if arguments.config else Settings()


def _require_run_to_resume(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Fail if the run to resume does not exist. A mistyped stamp would start a new run and load the table twice."""
    if run_stamp := getattr(arguments, "resume", None):
        filesystem.require(
            spark,
            Run(spark, arguments.output, run_stamp, _load_settings(arguments)).path(
                "progress"
            ),
        )


def _build_crawl_inputs(arguments: argparse.Namespace) -> CrawlInputs:
    return CrawlInputs(**{name: getattr(arguments, name) for name in _CRAWL_INPUTS})


def _run_pipeline(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Ingest a crawl, build and load its catalog, and recommend games in a single run."""
    inputs = _build_crawl_inputs(arguments)
    settings = _load_settings(arguments)
    run_pipeline(
        spark,
        inputs,
        arguments.output,
        settings,
        arguments.format,
        arguments.resume,
        arguments.until,
    )


def _run_crawl(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Ingest a crawl's raw responses into its four landing datasets."""
    inputs = _build_crawl_inputs(arguments)
    crawl_report(
        run_crawl(
            spark, inputs, arguments.output, _load_settings(arguments), arguments.resume
        ),
        inputs,
    ).show()


def _run_catalog(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Export the app table, tag matrix and master table, and append the apps to the stored table."""
    run_catalog(
        spark,
        arguments.details,
        arguments.pages,
        arguments.output,
        _load_settings(arguments),
        arguments.resume,
    )


def _run_recommend(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Train the playtime model on landed inventories and write each user's top recommendations."""
    settings = _load_settings(arguments)
    run = run_recommendations(
        spark,
        arguments.inventories,
        arguments.output,
        settings,
        arguments.format,
        arguments.resume,
    )
    if arguments.publish:
        publish_lists(run)


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run one job on a crawl archive."""
    filesystem.require(spark, arguments.archive)
    options = {
        name: value for name, value in vars(arguments).items() if name in _JOB_OPTIONS
    }
    if getattr(arguments, "config", None):
        options["settings"] = _load_settings(arguments)
    result = JOBS[arguments.job](spark, arguments.archive, **options)
    if arguments.result:
        filesystem.publish(spark, arguments.result, result.write.parquet)
    else:
        result.show()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playshelf", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    commands = parser.add_subparsers(title="commands", required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable[[SparkSession, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        command_parser = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command_parser.set_defaults(action=action)
        return command_parser

    pipeline = add_command("run", _run_pipeline)
    crawl = add_command("crawl", _run_crawl)
    catalog = add_command("catalog", _run_catalog)
    recommend = add_command("recommend", _run_recommend)
    for name, description in _CRAWL_INPUTS.items():
        pipeline.add_argument(name, help=description)
        crawl.add_argument(name, help=description)
    catalog.add_argument("details", help="details landing: a file, a folder or a glob")
    catalog.add_argument("pages", help="pages landing: a file, a folder or a glob")
    recommend.add_argument(
        "inventories", help="inventory landing: a file, a folder or a glob"
    )
    for subparser in (pipeline, crawl, catalog, recommend):
        subparser.add_argument(
            "-o",
            "--output",
            required=True,
            metavar="FOLDER",
            help="folder for the stamped outputs",
        )
        subparser.add_argument(
            "-c", "--config", metavar="FILE", help="TOML file of settings"
        )
        subparser.add_argument(
            "--resume",
            metavar="STAMP",
            help="finish the stopped run that has this stamp",
        )
    for subparser in (pipeline, recommend):
        subparser.add_argument(
            "-f",
            "--format",
            choices=OUTPUT_FORMATS,
            default="json",
            help="format of the lists",
        )
    pipeline.add_argument(
        "--until", choices=STEPS, default=STEPS[-1], help="stop after this step"
    )
    recommend.add_argument(
        "--publish",
        action="store_true",
        help="also replace the folder's published lists",
    )

    jobs = add_command("job", _run_job).add_subparsers(
        title="jobs", dest="job", required=True, metavar="JOB"
    )
    for name, job_fn in JOBS.items():
        job = jobs.add_parser(name, help=job_fn.__doc__, description=job_fn.__doc__)
        job.add_argument(
            "archive", help="folder with one <table>.parquet for each kind of raw data"
        )
        job.add_argument(
            "--result",
            metavar="PATH",
            help="write the rows here as Parquet instead of showing a few",
        )
        parameters = inspect.signature(job_fn).parameters
        for option, option_kwargs in _JOB_OPTIONS.items():
            if option in parameters:
                job.add_argument(f"--{option}", **option_kwargs)
        if "settings" in parameters:
            job.add_argument(
                "-c", "--config", metavar="FILE", help="TOML file of settings"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and clean up its temporary files. Any failure exits with an error."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playshelf").setLevel(logging.INFO)
    spark = build_session(arguments.master)
    _require_run_to_resume(spark, arguments)
    with temporary_scratch(spark):
        arguments.action(spark, arguments)
