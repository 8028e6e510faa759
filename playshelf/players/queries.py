"""Player jobs that run on an archive. Jobs that produce files write them to the `output` directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playshelf.catalog.history import resolve_aliases
from playshelf.players import acquisitions, engagement, inventories, profiles, readings
from playshelf.players.erasure import erase_private_users
from playshelf.players.lookalikes import find_lookalike_users
from playshelf.players.ratings_store import (
    RatingsStore,
    filter_by_month,
    list_monthly_batches,
)
from playshelf.players.segments import segment_players
from playshelf.run import Run
from playshelf.sources.archive import write_tables
from playshelf.sources.scratch import materialize, materialize_all
from playshelf.views import Views


def inventory_ratings(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Return the (user, app, playtime) ratings used to train the model."""
    lines = Views(spark, archive).documents("inventory_lines")
    valid_inventories = inventories.parse_inventories(
        lines, Run.open(spark, output).quarantine
    )
    return inventories.extract_ratings(inventories.chosen_lines(valid_inventories))


def edition_ratings(spark: SparkSession, archive: str) -> DataFrame:
    """Return ratings with all editions of a game merged, so that a model treats them as one item."""
    views = Views(spark, archive)
    return inventories.merge_editions(
        inventories.extract_holdings(views.chosen_lines()),
        resolve_aliases(views.details()),
    )


def user_index(spark: SparkSession, archive: str) -> DataFrame:
    """Assign a dense index to every user in the landed inventories."""
    return inventories.index_users(Views(spark, archive).inventories())


def ratings_incremental_merge(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Load a ratings table in monthly batches, restarting after the first batch and replaying it at the end."""
    lines = Views(spark, archive).documents("inventory_lines")
    path = Run.open(spark, output).table_path("ratings")
    monthly_batches = list_monthly_batches(lines)
    RatingsStore(spark, path).catch_up(lines, monthly_batches[:1])
    restarted_store = RatingsStore(spark, path)
    restarted_store.catch_up(lines, monthly_batches)
    for first_month, _ in monthly_batches[:1]:
        restarted_store.merge(filter_by_month(lines, first_month))
    return restarted_store.read()


def private_user_erasure(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Write the inventory lines, responses and readings without now-private users, plus an erasure receipt per user."""
    views = Views(spark, archive)
    run = Run.open(spark, output)
    lines = views.documents("inventory_lines")
    responses = views.documents("inventory_responses")
    result = erase_private_users(lines, responses, views.readings())
    tables = {
        "inventory_lines": result.lines,
        "inventory_responses": result.responses,
        "playtime_readings": result.readings,
    }
    run.output("cleaned_archive", partial(write_tables, tables))
    run.output("erasure_receipts", result.receipts.write.json)
    return result.receipts


def inventory_changes(spark: SparkSession, archive: str) -> DataFrame:
    """Return the games added, removed or played between each user's consecutive inventories."""
    return inventories.compute_library_changes(Views(spark, archive).inventories())


def library_value(spark: SparkSession, archive: str) -> DataFrame:
    """Return the total and unplayed list-price value of each user's library."""
    views = Views(spark, archive)
    return profiles.compute_library_values(views.inventories(), views.apps())


def user_top_tags(spark: SparkSession, archive: str) -> DataFrame:
    """Return each user's top five tags by playtime."""
    views = Views(spark, archive)
    return profiles.top_tags(
        *materialize_all(
            inventories.extract_holdings(views.chosen_lines()), views.tags()
        )
    )


def app_engagement(spark: SparkSession, archive: str) -> DataFrame:
    """Return the owner count, player count and playtime of every owned app."""
    views = Views(spark, archive)
    return engagement.compute_engagement(
        readings.aggregate_holdings(views.readings()), views.apps()
    )


def top_games_per_tag(spark: SparkSession, archive: str) -> DataFrame:
    """Return the ten most played games per tag."""
    views = Views(spark, archive)
    return engagement.rank_games_per_tag(views.plays(), views.tags(), views.apps())


def weekly_trending_games(spark: SparkSession, archive: str) -> DataFrame:
    """Return the twenty fastest-growing games of each week."""
    return readings.find_trending_games(Views(spark, archive).readings())


def player_retention(spark: SparkSession, archive: str) -> DataFrame:
    """Return weekly player retention rates for each game and starting-week cohort."""
    return readings.retention(Views(spark, archive).readings())


def acquisition_prices(spark: SparkSession, archive: str) -> DataFrame:
    """Return newly acquired games with the last known list price at acquisition time."""
    views = Views(spark, archive)
    return acquisitions.join_acquisition_prices(views.readings(), views.details())


def price_change_response(spark: SparkSession, archive: str) -> DataFrame:
    """Return each list price change with the game's acquisition counts in the week before and the week after."""
    views = Views(spark, archive)
    return acquisitions.compute_price_responses(views.readings(), views.details())


def impossible_playtime(spark: SparkSession, archive: str) -> DataFrame:
    """Find users whose playtime counters decrease or grow faster than elapsed time, which distorts the ratings."""
    return readings.find_suspicious_users(Views(spark, archive).readings())


def approx_tag_reach(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct players per tag, weekly and overall, from stored weekly sketches."""
    views = Views(spark, archive)
    sketches = engagement.build_weekly_player_sketches(views.readings(), views.tags())
    sketches_path = Run.open(spark, output).output(
        "player_sketches", sketches.write.parquet
    )
    return engagement.estimate_tag_reach(
        spark.read.schema(sketches.schema).parquet(sketches_path)
    )


def approx_playtime_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of playtime for each game."""
    return engagement.estimate_playtime_quantiles(Views(spark, archive).plays())


def approx_lookalike_users(spark: SparkSession, archive: str) -> DataFrame:
    """Find pairs of accounts with near-duplicate libraries."""
    return find_lookalike_users(
        materialize(readings.aggregate_holdings(Views(spark, archive).readings()))
    )


def player_segments(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Cluster players into eight segments by tag preference, and write the centroids by tag."""
    views = Views(spark, archive)
    assignments, centroids = segment_players(
        *materialize_all(views.plays(), views.tags())
    )
    Run.open(spark, output).output("segment_centres", centroids.write.parquet)
    return assignments
