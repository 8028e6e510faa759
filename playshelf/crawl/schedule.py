"""Assignment of pending requests to crawlers, with start times that respect the services' rate limits."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, desc_nulls_last, lit, when

from playshelf.operators.charts import with_position
from playshelf.sources.scratch import materialize


class ThrottlePolicy(NamedTuple):
    """Request throttling: a crawler waits `wait_ms` after a request, or `pause_ms` after every `burst`-th request."""

    wait_ms: int
    pause_ms: int
    burst: int = 200

    def time_for(self, request_count: Column) -> Column:
        """Return the total delay in milliseconds for `request_count` requests, including the wait after the last."""
        pauses = call_function("div", request_count, lit(self.burst))
        return (request_count - pauses) * self.wait_ms + pauses * self.pause_ms


DETAILS_THROTTLE = ThrottlePolicy(wait_ms=500, pause_ms=300_000)
PAGE_THROTTLE = ThrottlePolicy(wait_ms=1_000, pause_ms=10_000)


def schedule_requests(
    requests: DataFrame, directory: DataFrame, num_crawlers: int
) -> DataFrame:
    """Return (kind, app_id, url, crawler, position, start_ms) for `requests` (kind, app_id, url).

    Requests of each kind are assigned round-robin, in descending order of the directory's `owners`. A crawler makes
    its details requests and then its page requests. Start times are computed directly from the positions, so no
    task needs all of a crawler's requests.
    """
    pending = materialize(
        requests.join(directory.select("app_id", "owners"), "app_id", "left")
    )
    ranked = with_position(pending, ["kind"], [desc_nulls_last("owners"), "app_id"])
    index = col("position") - 1
    is_details = col("kind") == "details"
    crawler = index % num_crawlers
    prior_requests = call_function("div", index, lit(num_crawlers))
    details_count = call_function(
        "div",
        pending.filter(is_details).count() + num_crawlers - 1 - crawler,
        lit(num_crawlers),
    )
    page_start = DETAILS_THROTTLE.time_for(details_count) + PAGE_THROTTLE.time_for(
        prior_requests
    )
    return ranked.select(
        "kind",
        "app_id",
        "url",
        crawler.cast("int").alias("crawler"),
        (prior_requests + 1).alias("position"),
        when(is_details, DETAILS_THROTTLE.time_for(prior_requests))
        .otherwise(page_start)
        .alias("start_ms"),
    )


def write_schedule(schedule: DataFrame, max_attempts: int, path: str) -> None:
    """Write the schedule as JSON lines in crawler=<n> partitions, sorted by start time when read in file name order."""
    sort_cols = ["crawler", "start_ms"]
    requests = schedule.withColumn("max_attempts", lit(max_attempts))
    requests.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    ).write.partitionBy("crawler").json(path)
