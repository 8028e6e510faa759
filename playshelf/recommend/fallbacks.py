"""Model-free fallback recommendations for cold-start users and games."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, desc, desc_nulls_last

from playshelf.catalog.apps import select_with_appid_key, filter_base_games
from playshelf.operators.charts import first_not_owned
from playshelf.players.profiles import top_tags
from playshelf.settings import LIST_LENGTH
from playshelf.sources.scratch import materialize_all


def count_players(ratings: DataFrame) -> DataFrame:
    """Count distinct users per app, returning (appid, players)."""
    return ratings.groupBy("appid").agg(count_distinct("user_id").alias("players"))


def recommend_most_played(
    users: DataFrame, ratings: DataFrame, owned: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top `k` unowned apps by player count as (user_id, rank, appid, players)."""
    users, player_counts = materialize_all(
        users.select("user_id").distinct(), count_players(ratings)
    )
    ranked = first_not_owned(
        users, player_counts, [], [desc("players"), "appid"], owned, k
    )
    return ranked.select("user_id", "rank", "appid", "players")


def recommend_for_cold_users(
    users: DataFrame, ratings: DataFrame, owned: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend the most played apps to those `users` with no ratings (private, inactive or never ingested)."""
    cold_users = users.distinct().join(
        ratings.select("user_id").distinct(), "user_id", "left_anti"
    )
    return recommend_most_played(cold_users, ratings, owned, k)


def recommend_by_favourite_tag(
    holdings: DataFrame, tags: DataFrame, apps: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend the top `k` unowned games in each user's top tag, ranked by catalog recommendation count.

    Returns (user_id, rank, appid, tag, recommendation). Candidates come from the catalog, so they include games
    that no crawled user has played. `holdings` and `tags` are read twice.
    """
    user_tags, games = materialize_all(
        top_tags(holdings, tags, k=1).select("user_id", "tag"),
        select_with_appid_key(
            filter_base_games(apps).join(tags, "steam_appid"), "tag", "recommendation"
        ),
    )
    ranked = first_not_owned(
        user_tags,
        games,
        ["tag"],
        [desc_nulls_last("recommendation"), "appid"],
        holdings,
        k,
    )
    return ranked.select("user_id", "rank", "appid", "tag", "recommendation")
