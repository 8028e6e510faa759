"""Extract tags from the links in the summary box of each app's page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_set,
    count,
    explode,
    posexplode,
    size,
    sort_array,
    transform,
)

from playshelf.functions.links import LinkSelector, extract_link_texts
from playshelf.functions.reuse import evaluate_once
from playshelf.functions.text import normalise_tag
from playshelf.sources.landings import check_pages
from playshelf.sources.quarantine import Quarantine, select_valid_rows
from playshelf.sources.scratch import materialize

# Selector for the tag links on an app's page.
TAG_LINKS = LinkSelector(element="div", class_token="p-r-30", href_pattern="/tag/")


def _extract_tags(pages: DataFrame, selector: LinkSelector) -> DataFrame:
    """Replace `html` with `tags`, the normalised text of each matching link. Links with no text are skipped."""
    link_texts = evaluate_once(pages, texts=extract_link_texts(col("html"), selector))
    return link_texts.withColumn(
        "tags", transform(array_remove("texts", ""), normalise_tag)
    ).drop("html", "texts")


def count_links(pages: DataFrame, key: str, selector: LinkSelector) -> DataFrame:
    """Count matching links per key and tag in any table with an `html` column, returning (key, tag, links)."""
    tags = _extract_tags(pages.select(key, "html"), selector).select(
        key, explode("tags").alias("tag")
    )
    return tags.groupBy(key, "tag").agg(count("*").alias("links"))


def parse_pages(lines: DataFrame, quarantine: Quarantine | None = None) -> DataFrame:
    """Return one row per valid page line (batch or streaming) with its source columns, steam_appid and `tags`."""
    parsed = _extract_tags(check_pages(lines), TAG_LINKS)
    return (
        quarantine.screen(parsed, "pages") if quarantine else select_valid_rows(parsed)
    )


def get_distinct_tags(pages: DataFrame) -> DataFrame:
    """Return distinct (steam_appid, tag) pairs across all versions of each app's page."""
    return pages.select("steam_appid", explode("tags").alias("tag")).distinct()


def collect_tag_lists(tags: DataFrame) -> DataFrame:
    """Return (steam_appid, tags) with tags sorted ascending. Array length is bounded by the vocabulary size."""
    return tags.groupBy("steam_appid").agg(sort_array(collect_set("tag")).alias("tags"))


def compute_tag_cooccurrence(tags: DataFrame) -> DataFrame:
    """Return (tag_a, tag_b, apps, jaccard, lift) for every pair of tags that share an app.

    Apps with identical tag sets are collapsed into one weighted row. Pairs are aggregated map-side, so no
    task shuffles more rows than the result contains.
    """
    tag_sets = materialize(
        collect_tag_lists(tags).groupBy("tags").agg(count("*").alias("apps"))
    )
    exploded = tag_sets.select(
        "tags", "apps", posexplode("tags").alias("position", "tag_a")
    )
    tag_b = explode(F.slice("tags", col("position") + 2, size("tags"))).alias("tag_b")
    pairs = (
        exploded.select("tag_a", tag_b, "apps")
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("apps").alias("apps"))
    )
    totals = materialize(exploded.groupBy("tag_a").agg(F.sum("apps").cast("double")))
    with_totals = pairs.join(totals.toDF("tag_a", "apps_a"), "tag_a").join(
        totals.toDF("tag_b", "apps_b"), "tag_b"
    )
    count_ab = col("apps")
    count_a = col("apps_a")
    count_b = col("apps_b")
    tagged_app_count = tag_sets.select(F.sum("apps").cast("double")).scalar()
    return with_totals.select(
        "tag_a",
        "tag_b",
        "apps",
        (count_ab / (count_a + count_b - count_ab)).alias("jaccard"),
        (count_ab * tagged_app_count / (count_a * count_b)).alias("lift"),
    )
