"""Catalog summary and coverage reports."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    grouping_id,
    lit,
    try_divide,
    when,
    year,
)

from playshelf.catalog.apps import PLATFORMS
from playshelf.sources.scratch import materialize


def summarise_catalog(apps: DataFrame) -> DataFrame:
    """Aggregate prices, critic scores and platform support by type and release year. `level` labels the subtotals."""
    price = col("initial_price")
    level = lit(["type_year", "type", "year", "all"])[grouping_id().cast("int")]
    summary = (
        apps.withColumn("release_year", year("release_date"))
        .cube("type", "release_year")
        .agg(
            level.alias("level"),
            count("*").alias("apps"),
            count_if(price == 0).alias("free_apps"),
            avg(when(price > 0, price)).alias("mean_price"),
            avg("score").alias("mean_score"),
            *(F.sum(platform).alias(f"{platform}_apps") for platform in PLATFORMS),
        )
    )
    return summary.select("level", *summary.drop("level").columns)


def reconcile_app_ids(
    directory: DataFrame, apps: DataFrame, tags: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return (appid, in_directory, in_app_table, tags, players) for every app id found in any input.

    A single aggregation over the union of the four inputs avoids three outer joins.
    """
    sources = {
        "directory": directory.select("app_id"),
        "app_table": apps.select("steam_appid"),
        "tags": tags.select("steam_appid"),
        "players": ratings.select("user_id", "appid").distinct().select("appid"),
    }
    labelled_ids = (
        ids.toDF("appid").withColumn("source", lit(source))
        for source, ids in sources.items()
    )
    row_counts = {source: count_if(col("source") == source) for source in sources}
    return (
        reduce(DataFrame.union, labelled_ids)
        .groupBy("appid")
        .agg(
            (row_counts["directory"] > 0).alias("in_directory"),
            (row_counts["app_table"] > 0).alias("in_app_table"),
            row_counts["tags"].alias("tags"),
            row_counts["players"].alias("players"),
        )
    )


def compare_with_estimates(directory: DataFrame, holdings: DataFrame) -> DataFrame:
    """Compare each app's crawled owner count with the count expected from the directory's estimates.

    `holdings` must contain distinct (user_id, appid). A ratio above 1 means the crawl over-represents the app.
    """
    estimates = directory.filter(col("owners") > 0).select(
        "app_id", col("owners").alias("estimated_owners")
    )
    owner_counts = holdings.groupBy(col("appid").alias("app_id")).agg(
        count("*").alias("crawled_owners")
    )
    apps = materialize(
        estimates.join(owner_counts, "app_id", "left").fillna({"crawled_owners": 0})
    )
    scale = apps.select(
        F.sum("crawled_owners") / F.sum(col("estimated_owners").cast("double"))
    ).scalar()
    expected = apps.withColumn("expected_owners", col("estimated_owners") * scale)
    return expected.withColumn("ratio", try_divide("crawled_owners", "expected_owners"))
