"""Quarantine for invalid input. A checked DataFrame has a `reason` column that is null for valid rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from playshelf.sources import filesystem
from playshelf.sources.scratch import materialize

LINE_QUARANTINE_COLUMNS = ("line_id", "raw_line")


class BadInputError(ValueError):
    """Raised in strict mode, after the rejected rows have been written to the quarantine."""


def select_valid_rows(checked_df: DataFrame) -> DataFrame:
    return checked_df.filter(col("reason").isNull()).drop("reason", "raw_line")


def select_rejected_rows(
    checked_df: DataFrame, source: str, columns: Sequence[str] = LINE_QUARANTINE_COLUMNS
) -> DataFrame:
    """Return rejected rows with source, the row id (the first of `columns`), reason, and the remaining `columns`."""
    rejected_df = checked_df.filter(col("reason").isNotNull())
    return rejected_df.select(
        lit(source).alias("source"), columns[0], "reason", *columns[1:]
    )


class Quarantine:
    """A folder with one Parquet table of rejected rows per source. In strict mode, any rejected row fails the job."""

    def __init__(self, folder: str, strict: bool = False):
        self.folder = folder
        self.strict = strict

    def path(self, source: str) -> str:
        return filesystem.join(self.folder, source)

    def note(
        self,
        checked_df: DataFrame,
        source: str,
        columns: Sequence[str] = LINE_QUARANTINE_COLUMNS,
    ) -> None:
        """Write the rejected rows, unless a previous attempt of the same job already wrote them."""
        spark = checked_df.sparkSession
        path = self.path(source)
        if not filesystem.exists(spark, path):
            filesystem.publish(
                spark,
                path,
                select_rejected_rows(checked_df, source, columns).write.parquet,
            )

    def keep(
        self,
        checked_df: DataFrame,
        source: str,
        columns: Sequence[str] = LINE_QUARANTINE_COLUMNS,
    ) -> None:
        """Write the rejected rows and, in strict mode, raise BadInputError if there are any."""
        self.note(checked_df, source, columns)
        if self.strict and (
            count := checked_df.sparkSession.read.parquet(self.path(source)).count()
        ):
            raise BadInputError(
                f"{count} bad rows in {source}; they are listed in {self.path(source)}"
            )

    def screen(
        self,
        checked_df: DataFrame,
        source: str,
        columns: Sequence[str] = LINE_QUARANTINE_COLUMNS,
    ) -> DataFrame:
        """Quarantine rejected rows and return the valid ones. The input is materialized so it is parsed only once."""
        checked_df = materialize(checked_df)
        self.keep(checked_df, source, columns)
        return select_valid_rows(checked_df)
