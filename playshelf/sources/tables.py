"""Parquet-backed tables with atomic writes, so jobs can be interrupted and rerun at any point.

Each write publishes one new subfolder with a single rename and never modifies existing ones. Readers therefore
never see a partial write, and writes of named batches are idempotent. Each table supports only one writer at
a time.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from playshelf.operators.ranking import latest_per_key
from playshelf.sources import filesystem
from playshelf.sources.scratch import materialize


class _ParquetTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        """Open the table at `path`, creating an empty one if it does not exist."""
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        filesystem.make_folder(spark, path)

    def _names(self) -> list[str]:
        return filesystem.list_names(self.spark, self.path)

    def _scan(self, *names: str) -> DataFrame:
        if not names:
            return self.spark.range(0).select(
                [lit(None).cast(c.dataType).alias(c.name) for c in self.schema]
            )
        return self.spark.read.schema(self.schema).parquet(
            *(filesystem.join(self.path, name) for name in names)
        )

    def _publish(self, name: str, df: DataFrame) -> None:
        typed_df = df.select(
            [col(field.name).cast(field.dataType) for field in self.schema]
        )
        filesystem.publish(
            self.spark, filesystem.join(self.path, name), typed_df.write.parquet
        )


class AppendTable(_ParquetTable):
    """An append-only table with no primary key."""

    def append(self, df: DataFrame, load: str | None = None) -> None:
        """Append `df` to the table. Idempotent when a `load` name is given."""
        existing_names = self._names()
        name = f"load-{load}" if load else f"unnamed-{len(existing_names):08d}"
        if name not in existing_names:
            self._publish(name, df)

    def read(self) -> DataFrame:
        return self._scan(*self._names())

    def register(self, name: str) -> None:
        """Register the table in the Spark SQL catalog as `name`, or refresh it if already registered."""
        if self.spark.catalog.tableExists(name):
            self.spark.catalog.refreshTable(name)
        else:
            self.spark.catalog.createTable(
                name, self.path, "parquet", self.schema, recursiveFileLookup="true"
            )


class _TableVersion(NamedTuple):
    number: str
    kind: str
    batch: str

    @property
    def name(self) -> str:
        return "-".join(self)


class KeyedTable(_ParquetTable):
    """A merge-on-read table with one row per key, stored as a snapshot plus subsequent deltas.

    An upsert writes only the changed rows, so its cost scales with batch size rather than table size. After
    `max_changes` upserts, the next one compacts the table into a new snapshot to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_changes: int = 8,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.max_changes = max_changes

    def _versions(self, before: str | None = None) -> list[_TableVersion]:
        versions = [_TableVersion(*name.split("-", 2)) for name in self._names()]
        batches = [version.batch for version in versions]
        return versions[: batches.index(before)] if before in batches else versions

    def _current(self, before: str | None = None) -> list[_TableVersion]:
        """Return the latest snapshot version and the deltas that follow it."""
        versions = self._versions(before)
        snapshot_indices = [
            index
            for index, version in enumerate(versions)
            if version.kind == "snapshot"
        ]
        return versions[snapshot_indices[-1] :] if snapshot_indices else []

    def _add(self, kind: str, df: DataFrame, batch: str | None) -> None:
        versions = self._versions()
        if batch not in (version.batch for version in versions):
            next_version = int(versions[-1].number) + 1 if versions else 0
            self._publish(
                _TableVersion(
                    f"{next_version:010d}", kind, batch or f"unnamed{next_version}"
                ).name,
                df,
            )

    def batches(self) -> list[str]:
        """Return the names of committed batches, oldest first. These track the table's progress."""
        return [version.batch for version in self._versions()]

    def superseded(self) -> list[str]:
        """Return the version folders that the current state no longer depends on, for retention cleanup."""
        active_versions = self._current()
        return [
            filesystem.join(self.path, version.name)
            for version in self._versions()
            if version not in active_versions
        ]

    def read(
        self, only: DataFrame | None = None, before: str | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to the keys in `only` or as it was prior to the batch `before`."""

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return (
                df
                if only is None
                else df.join(only.select(self.keys), self.keys, "left_semi")
            )

        active_versions = self._current(before)
        if not active_versions:
            return self._scan()
        snapshot, *deltas = active_versions
        result_df = filter_by_keys(self._scan(snapshot.name))
        if deltas:
            delta_dfs = (
                self._scan(delta.name).withColumn("_version", lit(delta.number))
                for delta in deltas
            )
            updates_df = latest_per_key(
                filter_by_keys(reduce(DataFrame.union, delta_dfs)),
                self.keys,
                "_version",
            )
            result_df = self._overlay(result_df, updates_df)
        return result_df.select(self.schema.names)

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return base_df.join(updates_df, self.keys, "left_anti").unionByName(
            updates_df.select(self.schema.names)
        )

    def replace(self, df: DataFrame, batch: str | None = None) -> None:
        """Replace the table's contents with `df`."""
        self._add("snapshot", df, batch)

    def upsert(self, df: DataFrame, batch: str | None = None) -> None:
        """Insert the rows of `df`, replacing existing rows with the same key. Keys in `df` must be unique."""
        num_versions = len(self._current())
        if num_versions == 0:
            self.replace(df, batch)
        elif num_versions > self.max_changes:
            self.replace(self._overlay(self.read(), df), batch)
        else:
            self._add("changes", df, batch)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: str | None = None,
    ) -> None:
        """Combine the incoming and existing rows for each key in `df`, and upsert the result.

        `combine` must reduce rows with the table's schema to one row per key and accept its own output as input.
        """
        committed_batches = self.batches()
        if batch in committed_batches:
            return
        updates_df = combine(df.select(self.schema.names))
        if committed_batches:
            updates_df = materialize(updates_df)
            updates_df = combine(self.read(only=updates_df).unionByName(updates_df))
        self.upsert(updates_df, batch)
