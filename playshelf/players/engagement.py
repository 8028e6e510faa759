"""Engagement metrics per game and per tag.

`holdings` are distinct (user_id, appid, minutes) rows, and `plays` are the holdings with minutes above 0.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from playshelf.catalog.apps import select_with_appid_key, filter_base_games
from playshelf.catalog.tags import collect_tag_lists
from playshelf.functions.dates import utc_week
from playshelf.operators.joins import skew_safe_join
from playshelf.operators.ordered import id_slice, with_running_sum
from playshelf.operators.ranking import top_k
from playshelf.players.readings import filter_played_readings
from playshelf.sources.scratch import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def explode_by_tag(df: DataFrame, tags: DataFrame) -> DataFrame:
    """Return each row once per `tag` of its appid. Tags are exploded after the join, so the join does not fan out."""
    tagged = skew_safe_join(
        df, select_with_appid_key(collect_tag_lists(tags), "tags"), "appid"
    )
    return tagged.select(*df.columns, explode("tags").alias("tag"))


def compute_engagement(holdings: DataFrame, apps: DataFrame) -> DataFrame:
    """Return (appid, name, owners, players, total_minutes, median_minutes) for every owned app.

    The median is exact. It is computed from a histogram of minutes to avoid collecting all players of a game.
    """
    histogram = materialize(
        holdings.groupBy("appid", "minutes").agg(count("*").alias("users"))
    )
    is_played = col("minutes") > 0
    totals = materialize(
        histogram.groupBy("appid").agg(
            F.sum("users").alias("owners"),
            F.sum(when(is_played, col("users")).otherwise(0)).alias("players"),
            F.sum(col("minutes") * col("users")).alias("total_minutes"),
        )
    )
    cumulative_counts = with_running_sum(
        histogram.filter(is_played),
        ["appid"],
        ["minutes"],
        id_slice("minutes"),
        "users",
    )
    is_median_bin = col("players").between(
        2 * (col("running") - col("users")), 2 * col("running")
    )
    median_bins = cumulative_counts.join(totals, "appid").filter(is_median_bin)
    medians = median_bins.groupBy("appid").agg(avg("minutes").alias("median_minutes"))
    app_metrics = totals.join(medians, "appid", "left").join(
        select_with_appid_key(apps, "name"), "appid", "left"
    )
    return app_metrics.select(
        "appid", "name", "owners", "players", "total_minutes", "median_minutes"
    )


def estimate_playtime_quantiles(
    plays: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Return (appid, players, p50, p90, p99) from mergeable sketches, with relative rank error at most `rank_error`."""
    estimates = percentile_approx(
        "minutes", list(QUANTILES.values()), round(1 / rank_error)
    )
    apps = plays.groupBy("appid").agg(
        count("*").alias("players"), estimates.alias("estimates")
    )
    return apps.select(
        "appid",
        "players",
        *(col("estimates")[i].alias(name) for i, name in enumerate(QUANTILES))
    )


def rank_games_per_tag(
    plays: DataFrame, tags: DataFrame, apps: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` base games per tag, ranked by players and then minutes, with their names and prices."""
    play_totals = plays.groupBy("appid").agg(
        count("*").alias("players"), F.sum("minutes").alias("minutes")
    )
    games = play_totals.join(
        select_with_appid_key(filter_base_games(apps), "name", "initial_price"), "appid"
    )
    tagged = games.join(select_with_appid_key(tags, "tag"), "appid")
    top_games = top_k(tagged, ["tag"], [desc("players"), desc("minutes"), "appid"], k)
    return top_games.select(
        "tag", "rank", "appid", "name", "initial_price", "players", "minutes"
    )


def build_weekly_player_sketches(
    readings: DataFrame, tags: DataFrame, precision: int = 14
) -> DataFrame:
    """Return (tag, week_start, sketch) with a HyperLogLog sketch of the players per tag and UTC week.

    Sketches for any set of weeks can be merged later without the readings. The default precision gives a standard
    error below 1% in about 8 KB.
    """
    # Hash the ID first, since the sketch would otherwise ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("user_id"), precision).alias("sketch")
    app_sketches = (
        filter_played_readings(readings)
        .groupBy("appid", utc_week("read_at").alias("week_start"))
        .agg(sketch)
    )
    return (
        explode_by_tag(app_sketches, tags)
        .groupBy("tag", "week_start")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def estimate_tag_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct players as (tag, period, players), where `period` is a week's Monday or 'all'."""
    period = explode(array(col("week_start").cast("string"), lit("all"))).alias(
        "period"
    )
    grouped_sketches = sketches.select("tag", period, "sketch").groupBy("tag", "period")
    return grouped_sketches.agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("players")
    )
