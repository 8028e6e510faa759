"""Nearest-neighbour search by tag similarity, which also covers cold-start games with no players.

The tag vocabulary does not grow with the catalog, so in a large catalog every app has many moderately similar
candidates. The search therefore starts with long MinHash bands, which match only near-duplicates, and shortens
them only for apps whose results may still be incomplete (based on Aumüller et al., PUFFINN, 2019).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    md5,
    size,
    to_json,
    unhex,
    when,
)

from playshelf.catalog.tags import collect_tag_lists
from playshelf.functions.sets import bitmap
from playshelf.operators import minhash
from playshelf.operators.ranking import top_k
from playshelf.sources.scratch import materialize

_BAND_LENGTHS = (10, 6, 4, 3, 2, 1)
_RECALL = 0.94


def _select_band_lengths(min_jaccard: float) -> list[int]:
    """Return band lengths from the longest down to the first that meets the target recall at `min_jaccard`."""
    min_length = next(
        (
            n
            for n in _BAND_LENGTHS
            if minhash.min_similarity_for_recall(n, _RECALL) <= min_jaccard
        ),
        1,
    )
    return [n for n in _BAND_LENGTHS if n >= min_length]


def _join_without_broadcast(
    left: DataFrame, right: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join between two tables that grow with the catalog.

    They are so much smaller on disk than in memory that Spark would collect and broadcast them in every pass.
    """
    return left.join(right.hint("merge"), on, how)


def _build_lsh_buckets(items: DataFrame, band_lengths: list[int]) -> DataFrame:
    """Return one row per set with its size, its bitmap and a `buckets_n` array for each band length n."""
    bucket_lists = (
        collect_list(minhash.lsh_bucket(length)).alias(f"buckets_{length}")
        for length in band_lengths
    )
    buckets = (
        minhash.compute_signatures(items, band_lengths[0])
        .groupBy("set_id")
        .agg(*bucket_lists)
    )
    return _join_without_broadcast(
        buckets,
        items.groupBy("set_id", "size").agg(bitmap("item").alias("bitmap")),
        "set_id",
    )


def find_similar_by_tags(
    tags: DataFrame, k: int = 10, min_jaccard: float = 0.5
) -> DataFrame:
    """Return (steam_appid, rank, neighbour, jaccard) for up to `k` other apps with the most similar tag sets.

    Similarities are exact. Each true neighbour is found with a probability of at least 94%, and recall is much
    higher for all but the lowest-ranked neighbours.
    """
    apps = materialize(
        collect_tag_lists(tags).withColumn("set_id", unhex(md5(to_json("tags"))))
    )
    # Search each distinct tag set once. Its k + 1 lowest app ids can fill any top-k list, even excluding self-matches.
    grouped_apps = top_k(apps, ["set_id"], ["steam_appid"], k + 1).groupBy(
        "set_id", "tags"
    )
    tag_sets = materialize(
        grouped_apps.agg(collect_list("steam_appid").alias("members"))
    )
    items = tag_sets.select(
        "set_id", size("tags").alias("size"), explode("tags").alias("item")
    )
    lsh_index = materialize(
        _build_lsh_buckets(items, _select_band_lengths(min_jaccard))
    )

    neighbours = tag_sets.select(
        "set_id", explode("members").alias("neighbour"), lit(1.0).alias("jaccard")
    )
    thresholds = tag_sets.select(
        "set_id", when(size("members") > k, 1.0).otherwise(min_jaccard).alias("bar")
    )
    stop_threshold = 1.0
    for band_length in _select_band_lengths(min_jaccard):
        queries = _join_without_broadcast(
            lsh_index, thresholds.filter(col("bar") < stop_threshold), "set_id"
        )
        lsh_columns = (
            "set_id",
            "size",
            "bitmap",
            explode(f"buckets_{band_length}").alias("bucket"),
        )
        not_self = col("a.set_id") != col("b.set_id")
        pairs = minhash.find_pairs_in_buckets(
            queries.select("bar", *lsh_columns),
            lsh_index.select(*lsh_columns),
            not_self,
        )
        with_query_tags = _join_without_broadcast(
            pairs, tag_sets.drop("members"), "set_id"
        )
        candidates = _join_without_broadcast(
            with_query_tags, tag_sets.toDF("other_id", "other", "members"), "other_id"
        )
        overlap = size(array_intersect("tags", "other"))
        scored = candidates.withColumn(
            "jaccard", overlap / (size("tags") + size("other") - overlap)
        )
        matches = scored.filter(col("jaccard") >= min_jaccard).select(
            "set_id", explode("members"), "jaccard"
        )
        ranked = materialize(
            top_k(
                neighbours.union(matches).distinct(),
                ["set_id"],
                [desc("jaccard"), "neighbour"],
                k + 1,
            )
        )
        cutoffs = _join_without_broadcast(
            tag_sets, ranked.filter(col("rank") > k), "set_id", "left"
        )
        neighbours = ranked.drop("rank")
        thresholds = cutoffs.select(
            "set_id", coalesce("jaccard", lit(min_jaccard)).alias("bar")
        )
        stop_threshold = minhash.min_similarity_for_recall(band_length, _RECALL)

    app_pairs = _join_without_broadcast(apps, neighbours, "set_id").filter(
        col("steam_appid") != col("neighbour")
    )
    top_neighbours = top_k(
        app_pairs, ["steam_appid"], [desc("jaccard"), "neighbour"], k
    )
    return top_neighbours.select("steam_appid", "rank", "neighbour", "jaccard")
