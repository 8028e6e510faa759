"""Streaming recommendations for inventory responses, computed from a model's app vectors without retraining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, inline, sort_array, struct

from playshelf.crawl.responses import deciding_responses, parse_response_games
from playshelf.operators.retrieval import CandidateIndex
from playshelf.players.inventories import extract_ratings
from playshelf.recommend.model import FactorModel
from playshelf.settings import LIST_LENGTH
from playshelf.sources.scratch import materialize
from playshelf.streaming.live_table import LiveTable


class LiveRecommendations(LiveTable):
    """Top-k recommendations for each user, based on their latest valid response.

    Each list is stored as one row, so it is replaced as a whole. A response with no played game known to the
    model writes a tombstone (a row without picks), so an older, late-arriving response cannot restore a stale list.
    """

    schema = "user_id string, response_id bigint, picks array<struct<rank:int,appid:bigint,score:double>>"
    keys = ("user_id",)

    def __init__(
        self, spark: SparkSession, folder: str, model: FactorModel, k: int = LIST_LENGTH
    ):
        super().__init__(spark, folder)
        self.model = model
        self.k = k
        self.apps = CandidateIndex(model.apps, model.training.factors)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        responses_df = deciding_responses(
            parse_response_games(batch_df, self.quarantine(batch_id))
        )
        user_factors_df = materialize(self.model.fold_in(extract_ratings(responses_df)))
        ranked_df = self.apps.search(user_factors_df, self.k)
        recommendations = sort_array(
            collect_list(struct("rank", "appid", "score"))
        ).alias("picks")
        updates_df = responses_df.join(
            ranked_df.groupBy("user_id").agg(recommendations), "user_id", "left"
        )
        self.table.merge(updates_df, deciding_responses, batch_id)

    def read(self) -> DataFrame:
        """Return one row per recommendation: (user_id, rank, appid, score, response_id)."""
        return self.table.read().select("user_id", inline("picks"), "response_id")
