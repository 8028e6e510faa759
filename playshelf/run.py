"""Resumable job runs: outputs that share one timestamp, and persistent completion markers for their stages."""

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from playshelf.session import configure_session
from playshelf.settings import Settings
from playshelf.sources import filesystem
from playshelf.sources.quarantine import Quarantine
from playshelf.sources.scratch import scratch_folder

STAMP_FORMAT = "%Y%m%d-%H%M%S"
OUTPUT_FORMATS = ("json",)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """One execution of a job in an output directory, which any number of runs may share."""

    spark: SparkSession
    folder: str
    stamp: str
    settings: Settings = Settings()
    output_format: str = "json"

    def __post_init__(self):
        if self.output_format not in OUTPUT_FORMATS:
            raise ValueError(
                f"unsupported output format {self.output_format!r}; use {', '.join(OUTPUT_FORMATS)}"
            )
        datetime.strptime(self.stamp, STAMP_FORMAT)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str | None,
        settings: Settings = Settings(),
        output_format: str = "json",
        stamp: str | None = None,
    ) -> "Run":
        """Start a new run, or resume the run with the given `stamp`.

        A new run claims the first unused timestamp from the current second on, so its output names never collide with
        an earlier run's. Without a `folder`, the outputs go to a new scratch directory.
        """
        folder = folder or scratch_folder(spark, "output")
        timestamp = datetime.now(UTC)
        while True:
            run = cls(
                configure_session(spark),
                folder,
                stamp or timestamp.strftime(STAMP_FORMAT),
                settings,
                output_format,
            )
            if filesystem.create_marker(spark, run._marker("started")) or stamp:
                logger.info("run %s writes to %s", run.stamp, folder)
                return run
            timestamp += timedelta(seconds=1)

    def path(self, output: str) -> str:
        return filesystem.join(
            self.folder,
            self.settings.output_name(output, self.stamp, self.output_format),
        )

    def table_path(self, table: str) -> str:
        """Return a table's path. Unlike an output path it has no timestamp, as all runs in the directory update it."""
        return filesystem.resolve(self.folder, table)

    @property
    def identity(self) -> str:
        """Run id for tables shared with runs in other directories, which may have the same timestamp."""
        qualified_path = filesystem.qualify(self.spark, self.folder)
        return f"{self.stamp}-{hashlib.sha256(qualified_path.encode()).hexdigest()[:8]}"

    @property
    def quarantine(self) -> Quarantine:
        return Quarantine(self.path("quarantine"), self.settings.strict)

    def _marker(self, stage: str) -> str:
        return filesystem.join(self.path("progress"), stage)

    def finished(self, *stages: str) -> bool:
        return all(
            filesystem.exists(self.spark, self._marker(stage)) for stage in stages
        )

    def stage(self, name: str, action: Callable[[], object]) -> None:
        """Run a stage unless it has a completion marker. On failure the error propagates and no marker is written."""
        if self.finished(name):
            logger.info("run %s: %s was finished before", self.stamp, name)
            return
        action()
        filesystem.create_marker(self.spark, self._marker(name))
        logger.info("run %s: %s is finished", self.stamp, name)

    def output(self, name: str, write: Callable[[str], object]) -> str:
        """Run a stage in which `write` writes one output to the path it is given. Return the final output path.

        The output is moved to its final path only when complete. If it exists there without a completion marker, the
        run was interrupted between the two steps, and only the marker is written.
        """

        def publish() -> None:
            if not filesystem.exists(
                self.spark, filesystem.join(self.path(name), filesystem.SUCCESS_MARKER)
            ):
                filesystem.publish(self.spark, self.path(name), write)

        self.stage(name, publish)
        return self.path(name)
