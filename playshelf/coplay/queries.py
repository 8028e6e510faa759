"""Co-play jobs that run on an archive's playtime readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from playshelf.coplay.bundles import generate_association_rules, find_frequent_itemsets
from playshelf.players.readings import aggregate_holdings
from playshelf.sources.scratch import materialize
from playshelf.views import Views


def _load_plays(spark: SparkSession, archive: str) -> DataFrame:
    return materialize(Views(spark, archive).plays().select("user_id", "appid"))


def frequent_game_sets(spark: SparkSession, archive: str) -> DataFrame:
    """Find bundle candidates: sets of two to four games that are often played by the same users."""
    return find_frequent_itemsets(_load_plays(spark, archive))


def bundle_rules(spark: SparkSession, archive: str) -> DataFrame:
    """Generate association rules between played games, for offers that complete a bundle."""
    plays = _load_plays(spark, archive)
    return generate_association_rules(materialize(find_frequent_itemsets(plays)), plays)
