"""Library value and tag preferences per user, based on distinct (user_id, appid, minutes) rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    inline_outer,
    posexplode,
    when,
    zeroifnull,
)

from playshelf.catalog.apps import select_with_appid_key
from playshelf.catalog.tags import collect_tag_lists
from playshelf.operators.joins import skew_safe_join
from playshelf.operators.ranking import latest_per_key
from playshelf.operators.tally import tally
from playshelf.players.inventories import filter_visible_lines


def compute_library_values(inventories: DataFrame, apps: DataFrame) -> DataFrame:
    """Compute the total and unplayed list-price value of each user's latest visible library, in integer cents."""
    latest_lines = latest_per_key(
        filter_visible_lines(inventories), ["user_id"], "line_id"
    )
    # inline_outer keeps a row with a null appid for an empty library, so its metrics are all zero.
    entries = latest_lines.select("user_id", inline_outer("games"))
    owned_apps = entries.groupBy("user_id", "appid").agg(
        (count_if(col("playtime_forever") > 0) == 0).alias("idle")
    )
    prices = select_with_appid_key(apps, "price_cents").filter(col("price_cents") >= 0)
    is_unplayed = col("idle")
    price_cents = col("price_cents")
    return (
        skew_safe_join(owned_apps, prices, "appid", "left")
        .groupBy("user_id")
        .agg(
            count("appid").alias("owned"),
            count(when(is_unplayed, col("appid"))).alias("unplayed"),
            (count("appid") - count(price_cents)).alias("unpriced"),
            zeroifnull(F.sum(price_cents)).alias("value_cents"),
            zeroifnull(F.sum(when(is_unplayed, price_cents))).alias("unplayed_cents"),
        )
    )


def top_tags(plays: DataFrame, tags: DataFrame, k: int = 5) -> DataFrame:
    """Return (user_id, rank, tag, minutes, games, share) for each user's top `k` tags by playtime.

    An app's minutes count in full toward each of its tags. `share` is relative to the user's total minutes,
    including untagged apps. `plays` should be materialized; rows without positive minutes are ignored.
    """
    tagged = skew_safe_join(
        plays.filter(col("minutes") > 0),
        select_with_appid_key(collect_tag_lists(tags), "tags"),
        "appid",
        "left",
    )
    tag_totals = tally(
        tagged.withColumnsRenamed({"tags": "items", "minutes": "weight"}), "user_id", k
    )
    return tag_totals.select(
        "user_id", "total", posexplode("tally").alias("position", "entry")
    ).select(
        "user_id",
        (col("position") + 1).alias("rank"),
        col("entry.item").alias("tag"),
        col("entry.weight").alias("minutes"),
        col("entry.count").alias("games"),
        (col("entry.weight") / col("total")).alias("share"),
    )
