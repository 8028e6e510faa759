"""Streaming monitors for a running crawl's attempt log, which may contain duplicate or late-arriving rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when, window

from playshelf.crawl.attempts import is_successful_attempt
from playshelf.settings import MAX_ATTEMPTS
from playshelf.streaming.live_table import LiveTable


class FetchOutcomes(LiveTable):
    """The status of each fetch: 'done', 'failed' (retries exhausted) or 'pending' (awaiting a retry)."""

    schema = "kind string, app_id bigint, tries bigint, state string, attempt int, done_at timestamp"
    keys = ("kind", "app_id")

    def __init__(
        self, spark: SparkSession, folder: str, max_attempts: int = MAX_ATTEMPTS
    ):
        super().__init__(spark, folder)
        self.max_attempts = max_attempts

    def transform(self, stream: DataFrame) -> DataFrame:
        # Validate and drop the payload first to keep it out of the shuffle and the state store.
        success = when(
            is_successful_attempt(), struct("attempt", "attempt_id", "tried_at")
        ).alias("success")
        fetches = (
            stream.filter(col("attempt") <= self.max_attempts)
            .select("attempt_id", "kind", "app_id", "attempt", success)
            .dropDuplicates(["attempt_id"])
            .groupBy("kind", "app_id")
            .agg(
                count("*").alias("tries"),
                F.min("success").alias("success"),
                F.max("attempt").alias("last"),
            )
        )
        state = (
            when(col("success").isNotNull(), "done")
            .when(col("last") == self.max_attempts, "failed")
            .otherwise("pending")
        )
        done_at = col("success.tried_at").alias("done_at")
        return fetches.select(
            "kind", "app_id", "tries", state.alias("state"), "success.attempt", done_at
        )


class FetchHealth(LiveTable):
    """Request, retry and error counts over five-minute windows that slide every minute.

    By default there is no watermark, so all late rows are counted and the state retains every attempt id. For a
    long-running monitor, set `max_lateness` (e.g. '2 days') to evict old state and drop rows behind the watermark.
    """

    schema = "window_start timestamp, kind string, calls bigint, retries bigint, unanswered bigint, errors bigint"
    keys = ("window_start", "kind")

    def __init__(
        self, spark: SparkSession, folder: str, max_lateness: str | None = None
    ):
        super().__init__(spark, folder)
        self.max_lateness = max_lateness

    def transform(self, stream: DataFrame) -> DataFrame:
        attempts = stream.select(
            "attempt_id", "tried_at", "kind", "attempt", "http_status"
        )
        if self.max_lateness:
            attempts = attempts.withWatermark("tried_at", self.max_lateness)
        return (
            attempts.dropDuplicates(["attempt_id", "tried_at"])
            .groupBy(window("tried_at", "5 minutes", "1 minute"), "kind")
            .agg(
                count("*").alias("calls"),
                count_if(col("attempt") > 1).alias("retries"),
                count_if(col("http_status").isNull()).alias("unanswered"),
                count_if(col("http_status") >= 400).alias("errors"),
            )
            .withColumn("window_start", col("window.start"))
        )
