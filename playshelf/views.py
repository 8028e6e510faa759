"""Cleaned views over a crawl archive, used as input by most jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playshelf.catalog.apps import get_latest_apps, parse_details
from playshelf.catalog.tags import get_distinct_tags, parse_pages
from playshelf.crawl.directory import validate_directory_chunks, get_latest_entries
from playshelf.crawl.ids import parse_user_ids
from playshelf.players.inventories import (
    chosen_lines,
    parse_inventories,
    extract_ratings,
)
from playshelf.players.readings import aggregate_plays
from playshelf.recommend.model import FactorModel, RatingMatrix
from playshelf.settings import Training
from playshelf.sources.archive import read_documents, read_table
from playshelf.sources.quarantine import select_valid_rows
from playshelf.sources.scratch import materialize


@dataclass(frozen=True)
class Views:
    """Lazily evaluated DataFrames over an archive. Materialize any that is used more than once."""

    spark: SparkSession
    archive: str
    training: Training = Training()

    def documents(self, table_name: str) -> DataFrame:
        """Read a raw text table for parsing."""
        return read_documents(self.spark, self.archive, table_name)

    def user_ids(self) -> DataFrame:
        return parse_user_ids(read_table(self.spark, self.archive, "user_id_lines"))

    def directory(self) -> DataFrame:
        return get_latest_entries(
            select_valid_rows(
                validate_directory_chunks(self.documents("app_directory"))
            )
        )

    def details(self) -> DataFrame:
        return parse_details(self.documents("detail_lines"))

    def apps(self) -> DataFrame:
        return get_latest_apps(self.details())

    def tags(self) -> DataFrame:
        return get_distinct_tags(parse_pages(self.documents("page_lines")))

    def inventories(self) -> DataFrame:
        return parse_inventories(self.documents("inventory_lines"))

    def chosen_lines(self) -> DataFrame:
        return chosen_lines(self.inventories())

    def ratings(self) -> DataFrame:
        return extract_ratings(self.chosen_lines())

    def playtime_model(
        self, model_path: str | None = None, ratings_df: DataFrame | None = None
    ) -> FactorModel:
        """Load the model from `model_path` if given, or train one. Pass `ratings_df` to reuse materialized ratings."""
        if model_path:
            return FactorModel.load(self.spark, model_path)
        return RatingMatrix(
            materialize(self.ratings()) if ratings_df is None else ratings_df
        ).fit(self.training)

    def readings(self) -> DataFrame:
        return read_table(self.spark, self.archive, "playtime_readings")

    def plays(self) -> DataFrame:
        return aggregate_plays(self.readings())
