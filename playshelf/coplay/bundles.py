"""Frequent itemsets and association rules for games played by the same users.

Spark ML's FP-growth cannot cap the itemset size, and ten accounts with the same thirty games already produce a
billion frequent itemsets. This module extends itemsets one game at a time and prunes infrequent ones at each level.
"""

from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_remove,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    product,
    sort_array,
    when,
)

from playshelf.coplay.overlap import Overlaps
from playshelf.operators.joins import skew_safe_join
from playshelf.session import task_count
from playshelf.sources.scratch import materialize


def _find_frequent_pairs(overlaps: Overlaps) -> DataFrame:
    """Return (appids, users) for each frequent pair, with the less played game first.

    Itemsets are only extended with more played games. A popular game therefore has few extensions, however many
    itemsets it appears in.
    """
    in_order = col("src_players") <= col("dst_players")
    appids = when(in_order, array("src", "dst")).otherwise(array("dst", "src"))
    return overlaps.all_pairs().select(
        appids.alias("appids"), col("shared").alias("users")
    )


def _group_extensions_by_prefix(itemsets: DataFrame, size: int) -> DataFrame:
    """Return (appids, frequent): each prefix of length `size` - 1 and the games that extend it to a frequent itemset."""
    by_prefix = itemsets.groupBy(F.slice("appids", 1, size - 1).alias("start"))
    return by_prefix.agg(collect_list(col("appids")[size - 1]).alias("frequent")).toDF(
        "appids", "frequent"
    )


def _prune_candidates(
    candidates: DataFrame, extensions: DataFrame, join_key: str, min_options: int
) -> DataFrame:
    """Restrict `options` to the frequent `extensions`, and drop candidates left with fewer than `min_options`."""
    pruned = candidates.join(extensions, join_key).withColumn(
        "options", array_intersect("frequent", "options")
    )
    return pruned.filter(F.size("options") >= min_options).select(
        "appids", "options", "users"
    )


def _extend_candidates(candidates: DataFrame) -> DataFrame:
    """Explode each candidate's `options` into `last`, and append that game to `appids`."""
    return candidates.withColumn("last", explode("options")).withColumn(
        "appids", array_append("appids", col("last"))
    )


def find_frequent_itemsets(
    plays: DataFrame,
    max_size: int = 4,
    min_users: int = 10,
    min_support: Fraction = Fraction(1, 2000),
) -> DataFrame:
    """Return (appids, users, support, lift) for all frequent itemsets of 2 to `max_size` games.

    `plays` holds distinct (user_id, appid) rows and should be materialized. A candidate is an itemset found in a
    library, with the library's games that could still extend it. Only frequent games are considered, and there are
    at most 1 / `min_support` times the mean library size of those, which bounds the size of every array here.
    """
    total_players = plays.select("user_id").distinct().count()
    min_count = max(min_users, ceil(total_players * min_support))
    overlaps = Overlaps(plays, min_count)
    levels = [materialize(_find_frequent_pairs(overlaps))]

    extensions = materialize(
        _group_extensions_by_prefix(levels[0], 2).select(
            col("appids")[0].alias("last"), "frequent"
        )
    )
    paired_games = levels[0].select(explode("appids").alias("appid")).distinct()
    libraries = (
        skew_safe_join(plays, paired_games, "appid")
        .groupBy("user_id")
        .agg(sort_array(collect_list("appid")).alias("options"))
        .filter(F.size("options") > 2)
        .groupBy("options")
        .agg(count("*").alias("users"))
        .repartition(task_count(plays.sparkSession))
    )
    candidates = _prune_candidates(
        _extend_candidates(
            libraries.withColumn("appids", array().cast("array<bigint>"))
        ),
        extensions,
        "last",
        2,
    )
    for size in range(3, max_size + 1):
        candidates = _prune_candidates(
            _extend_candidates(candidates), extensions, "last", 1
        )
        if size < max_size:
            candidates = materialize(candidates)
        support_counts = (
            _extend_candidates(candidates)
            .groupBy("appids")
            .agg(F.sum("users").alias("users"))
        )
        levels.append(materialize(support_counts.filter(col("users") >= min_count)))
        if size < max_size:
            candidates = _prune_candidates(
                candidates,
                materialize(_group_extensions_by_prefix(levels[-1], size)),
                "appids",
                2,
            )

    items = (
        reduce(DataFrame.union, levels)
        .withColumn("appid", explode("appids"))
        .join(overlaps.games, "appid")
    )
    itemsets = items.groupBy("appids", "users").agg(
        product(col("players") / total_players).alias("by_chance")
    )
    support = col("users") / total_players
    lift = support / col("by_chance")
    return itemsets.select(
        sort_array("appids").alias("appids"),
        "users",
        support.alias("support"),
        lift.alias("lift"),
    )


def generate_association_rules(
    itemsets: DataFrame, plays: DataFrame, min_confidence: float = 0.5
) -> DataFrame:
    """Return (played, appid, users, confidence, lift) for each rule `played` -> `appid` that meets `min_confidence`.

    Confidence is the fraction of users playing all of `played` who also play `appid`. Lift divides it by the
    fraction of all players who play `appid`. Both inputs should be materialized.
    """
    player_counts = materialize(plays.groupBy("appid").agg(count("*").alias("players")))
    total_players = plays.select(count_distinct("user_id")).scalar()
    antecedent_counts = itemsets.select("appids", "users").union(
        player_counts.select(array("appid"), "players")
    )
    items = itemsets.withColumn("appid", explode("appids"))
    candidate_rules = items.withColumn("played", array_remove("appids", col("appid")))
    confidence = col("users") / col("audience")
    rules = candidate_rules.join(
        antecedent_counts.toDF("played", "audience"), "played"
    ).filter(confidence >= min_confidence)
    lift = (confidence * total_players / col("players")).alias("lift")
    return rules.join(player_counts, "appid").select(
        "played", "appid", "users", confidence.alias("confidence"), lift
    )
