"""Streaming job entry points. Each processes all available data in an archive and returns its target table.

Tables and checkpoints are stored under `output`. Rerunning a job with the same `output` reads only new files.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from playshelf.recommend.model import FactorModel
from playshelf.settings import DEFAULTS, Settings
from playshelf.sources import filesystem
from playshelf.sources.archive import stream_documents, stream_table
from playshelf.sources.scratch import scratch_folder
from playshelf.streaming.fetches import FetchHealth, FetchOutcomes
from playshelf.streaming.landings import AppTable, MasterTable, UserLibraries
from playshelf.streaming.playtime import DailyPlayers, TagPlaytime
from playshelf.streaming.recommendations import LiveRecommendations
from playshelf.views import Views


def _resolve_output_folder(spark: SparkSession, output: str | None, name: str) -> str:
    return filesystem.join(output, name) if output else scratch_folder(spark, name)


def stream_user_libraries(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Track each user's profile state and training inventory."""
    job = UserLibraries(spark, _resolve_output_folder(spark, output, "user_libraries"))
    return job.catch_up(stream_documents(spark, archive, "inventory_lines"))


def stream_app_table(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming app details into the app table."""
    job = AppTable(spark, _resolve_output_folder(spark, output, "live_apps"))
    return job.catch_up(stream_documents(spark, archive, "detail_lines"))


def stream_master_table(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Combine apps with their tags from two independent streams."""
    job = MasterTable(spark, _resolve_output_folder(spark, output, "live_master"))
    return job.catch_up(
        *(
            stream_documents(spark, archive, name)
            for name in ("detail_lines", "page_lines")
        )
    )


def stream_fetch_outcomes(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Track whether each fetch has completed, has failed permanently or is awaiting a retry."""
    job = FetchOutcomes(spark, _resolve_output_folder(spark, output, "fetch_outcomes"))
    return job.catch_up(stream_table(spark, archive, "fetch_attempts"))


def stream_fetch_health(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Count calls, retries and errors in sliding five-minute windows."""
    job = FetchHealth(spark, _resolve_output_folder(spark, output, "fetch_health"))
    return job.catch_up(stream_table(spark, archive, "fetch_attempts"))


def stream_daily_players(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Count distinct and first-time players per game and day."""
    job = DailyPlayers(spark, _resolve_output_folder(spark, output, "daily_players"))
    return job.catch_up(stream_table(spark, archive, "playtime_readings"))


def stream_tag_playtime(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Aggregate playtime per tag, using a snapshot of the tags saved beside the checkpoint on the first run."""
    folder = _resolve_output_folder(spark, output, "tag_playtime")
    if not filesystem.exists(spark, tags_path := filesystem.join(folder, "tags")):
        filesystem.publish(spark, tags_path, Views(spark, archive).tags().write.parquet)
    job = TagPlaytime(spark, folder, spark.read.parquet(tags_path))
    return job.catch_up(stream_table(spark, archive, "playtime_readings"))


def stream_recommendations(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    model: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recommend the top-k games per new inventory response. The first run's app vectors are saved and reused."""
    folder = _resolve_output_folder(spark, output, "fresh_lists")
    if not filesystem.exists(spark, snapshot_path := filesystem.join(folder, "model")):
        fitted_model = Views(spark, archive, settings.training).playtime_model(model)
        replace(fitted_model, users=fitted_model.users.limit(0)).save(snapshot_path)
    job = LiveRecommendations(
        spark, folder, FactorModel.load(spark, snapshot_path), settings.list_length
    )
    return job.catch_up(stream_documents(spark, archive, "inventory_responses"))
