"""Base class for streaming jobs: checkpointing, a target table and exactly-once micro-batch processing."""

from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playshelf.session import configure_session
from playshelf.sources import filesystem
from playshelf.sources.quarantine import Quarantine
from playshelf.sources.scratch import temporary_scratch
from playshelf.sources.tables import KeyedTable


class LiveTable:
    """A persisted table that is updated incrementally from a stream.

    `folder` holds the table, the checkpoint and the quarantine, which must be kept together: restarting with
    the same folder resumes where the last run stopped. Spark replays uncommitted batches and tables skip
    batches they have already applied, so no row is lost or counted twice.

    Subclasses define the table's `schema` and `keys`. They override `transform` to aggregate in Spark's state
    store, `apply` to merge each batch directly into the table, or both.
    """

    schema: ClassVar[str]
    keys: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self.folder = folder
        self.table = self.open_table("table", self.schema, self.keys)

    def open_table(self, name: str, schema: str, keys: tuple[str, ...]) -> KeyedTable:
        return KeyedTable(self.spark, filesystem.join(self.folder, name), schema, keys)

    def quarantine(self, batch_id: str) -> Quarantine:
        return Quarantine(
            filesystem.join(self.folder, "quarantine", f"batch-{batch_id}")
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Return the streaming DataFrame whose new and updated rows are passed to `apply`."""
        return stream_df

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Upsert one micro-batch into the table. Overrides must write to the table as their last step."""
        self.table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if str(batch_id) in self.table.batches():
            # The batch was already applied, but Spark only commits its state store if the rows are evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            with temporary_scratch(self.spark):
                self.apply(batch_df, str(batch_id))

    def start(
        self, *streams: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. Without a `trigger_interval` (e.g. '1 minute'), process the available data and stop."""
        return (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
            .option("checkpointLocation", filesystem.join(self.folder, "checkpoint"))
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the table."""
        self.start(*streams).awaitTermination()
        return self.read()
