"""Impute missing catalog data: critic scores from app features, and tags from player behaviour."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    log1p,
    when,
    year,
    zeroifnull,
)

from playshelf.catalog.apps import PLATFORMS, select_with_appid_key
from playshelf.catalog.tags import collect_tag_lists
from playshelf.functions.literals import array_literal
from playshelf.functions.text import is_held_out
from playshelf.operators.joins import skew_safe_join
from playshelf.operators.ranking import top_k
from playshelf.operators.tally import tally
from playshelf.sources.scratch import materialize, materialize_all

# Lift CountVectorizer's vocabulary limit; by default it keeps only the most frequent tokens.
_ALL_TOKENS = 2**31 - 1


def _log1p_clamped(column: str) -> Column:
    return log1p(greatest(column, lit(0)))


def estimate_critic_scores(
    master: DataFrame, prior_weight: float = 1000.0
) -> DataFrame:
    """Return (steam_appid, score, split, predicted) for every app in the master table.

    Fits a ridge regression on the 'train' split using price, age, recommendation count, platforms, type and
    tags. A fixed fraction of scored apps is held out as 'test'; apps without a valid score are 'unscored'.
    The regularization strength is `prior_weight` divided by the training set size, so it decreases as the
    catalog grows.
    """
    is_scored = col("score").between(0, 100)
    split = (
        when(is_scored & is_held_out("steam_appid"), "test")
        .when(is_scored, "train")
        .otherwise("unscored")
    )
    numeric_features = {
        "log_price": _log1p_clamped("initial_price"),
        "log_endorsements": _log1p_clamped("recommendation"),
        "years_since_2015": zeroifnull(year("release_date") - 2015),
        **{platform: col(platform) for platform in PLATFORMS},
    }
    # Tags never contain spaces, so these tokens cannot collide with a tag.
    null_tokens = (
        when(col(name).isNull(), f"no {name}")
        for name in ("initial_price", "recommendation", "release_date")
    )
    extra_tokens = array_compact(
        array(concat(lit("type "), coalesce("type", lit(""))), *null_tokens)
    )
    apps = materialize(
        master.withColumns(
            {"split": split, "tokens": concat("tags", extra_tokens), **numeric_features}
        )
    )

    train = apps.filter(col("split") == "train")
    if train_count := train.count():
        stages = [
            CountVectorizer(
                inputCol="tokens",
                outputCol="indicators",
                binary=True,
                vocabSize=_ALL_TOKENS,
            ),
            VectorAssembler(
                inputCols=[*numeric_features, "indicators"], outputCol="features"
            ),
            LinearRegression(
                labelCol="score",
                regParam=prior_weight / train_count,
                standardization=False,
            ),
        ]
        apps = Pipeline(stages=stages).fit(train).transform(apps)
        predicted = least(greatest("prediction", lit(0.0)), lit(100.0))
    else:
        predicted = lit(None).cast("double")
    return apps.select("steam_appid", "score", "split", predicted.alias("predicted"))


def suggest_tags(
    plays: DataFrame, tags: DataFrame, k: int = 3, min_players: int = 5
) -> DataFrame:
    """Return (appid, rank, tag) for apps with at least `min_players` in `plays` and no row in `tags`.

    Uses weighted voting: a player's vote for a tag is the share of their games that have it. Niche games are
    weighted higher because they reveal more about preferences than popular ones. Each app gets the top `k`
    tags by its players' votes, padded with the most frequent tags if needed. Both inputs should be materialized.
    """
    player_counts, tag_lists = materialize_all(
        plays.groupBy("appid").agg(count("*").alias("players")),
        collect_tag_lists(tags).toDF("appid", "items"),
    )
    targets, tagged_games = materialize_all(
        player_counts.filter(col("players") >= min_players)
        .join(tag_lists, "appid", "left_anti")
        .select("appid"),
        player_counts.join(tag_lists, "appid").withColumn(
            "weight", 1 / log1p("players")
        ),
    )
    profiles = tally(plays.join(tagged_games, "appid"), "user_id").select(
        "user_id", "tally.item", "tally.weight", "total"
    )
    user_votes = skew_safe_join(
        plays.join(targets, "appid"),
        profiles.toDF("user_id", "items", "amounts", "total"),
        "user_id",
    )
    app_weights = tally(
        user_votes.withColumn("weight", 1 / col("total")), "appid"
    ).select("appid", inline("tally"))
    votes = app_weights.select(
        "appid", col("item").alias("tag"), col("weight").alias("votes")
    )

    tag_counts = materialize(tags.groupBy("tag").count())
    most_frequent_tags = [
        row.tag for row in tag_counts.orderBy(desc("count"), "tag").take(k)
    ]
    fallback_tags = targets.select(
        "appid", explode(array_literal(most_frequent_tags, "string")), lit(0.0)
    )
    # Round so that equal totals tie regardless of floating-point summation order.
    vote_totals = (
        votes.union(fallback_tags)
        .groupBy("appid", "tag")
        .agg(F.round(F.sum("votes"), 9).alias("votes"))
    )
    top_tags = top_k(
        vote_totals.join(tag_counts, "tag"),
        ["appid"],
        [desc("votes"), desc("count"), "tag"],
        k,
    )
    return top_tags.select("appid", "rank", "tag")


def suggest_tags_with_holdout(plays: DataFrame, tags: DataFrame) -> DataFrame:
    """Suggest tags for untagged apps and for `held_out` apps, whose real tags are withheld for evaluation."""
    suggestions = suggest_tags(plays, tags.filter(~is_held_out("steam_appid")))
    tagged_apps = (
        select_with_appid_key(tags).distinct().withColumn("held_out", lit(True))
    )
    return suggestions.join(tagged_apps, "appid", "left").fillna({"held_out": False})
