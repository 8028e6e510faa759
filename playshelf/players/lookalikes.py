"""Detect accounts with near-duplicate libraries, such as account farms that would bias a model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    xxhash64,
)

from playshelf.functions.sets import bitmap, fingerprint
from playshelf.operators import minhash
from playshelf.operators.joins import expand_member_pairs
from playshelf.sources.scratch import materialize

_RECALL = 0.999
_ITEMS_PER_CHUNK = 4096


def _split_depth(size: Column) -> Column:
    return greatest(ceil(log2(size / _ITEMS_PER_CHUNK)), lit(0))


def _count_shared_items(
    candidates: DataFrame, items: DataFrame, sizes: DataFrame, min_jaccard: float
) -> DataFrame:
    """Add size, other_size and the `shared` item count to candidate pairs (set_id, other_id) of similar size.

    Libraries are hash-partitioned into 2^depth chunks and intersected as arrays. The larger library of a pair sets
    the depth to keep the arrays small, so each library is materialized at every depth a matching pair could need.
    """
    depths = explode(
        sequence(_split_depth(col("size")), _split_depth(col("size") / min_jaccard + 1))
    )
    items_by_depth = items.withColumn("halvings", depths)
    chunked_items = items_by_depth.withColumn(
        "part", pmod(xxhash64("item"), F.pow(2, "halvings").cast("bigint"))
    )
    chunks = materialize(
        chunked_items.groupBy("set_id", "halvings", "part").agg(
            collect_list("item").alias("items")
        )
    )
    pair_sizes = candidates.join(sizes, "set_id").join(
        sizes.toDF("other_id", "other_size"), "other_id"
    )
    left_chunks = pair_sizes.withColumn(
        "halvings", _split_depth(greatest("size", "other_size"))
    ).join(chunks, ["set_id", "halvings"])
    chunk_pairs = left_chunks.join(
        chunks.toDF("other_id", "halvings", "part", "others"),
        ["other_id", "halvings", "part"],
    )
    shared_count = F.sum(F.size(array_intersect("items", "others"))).alias("shared")
    return chunk_pairs.groupBy("set_id", "other_id", "size", "other_size").agg(
        shared_count
    )


def _find_similar_libraries(
    holdings: DataFrame, libraries: DataFrame, min_jaccard: float
) -> DataFrame:
    """Return (set_id, other_id, shared, jaccard) once per pair of similar but non-identical libraries."""
    band_length = max(
        (
            n
            for n in range(1, 13)
            if minhash.min_similarity_for_recall(n, _RECALL) <= min_jaccard
        ),
        default=1,
    )
    items = materialize(
        holdings.join(libraries, "user_id").select(
            "set_id", "size", col("appid").alias("item")
        )
    )
    signatures = materialize(
        minhash.compute_signatures(items, band_length).join(
            libraries.drop("user_id"), "set_id"
        )
    )
    queries = signatures.withColumn("bar", lit(min_jaccard))
    candidates = minhash.find_candidate_pairs(
        queries, signatures, band_length, col("a.set_id") < col("b.set_id")
    )
    overlaps = _count_shared_items(
        candidates, items, libraries.select("set_id", "size"), min_jaccard
    )
    jaccard = col("shared") / (col("size") + col("other_size") - col("shared"))
    return overlaps.filter(jaccard >= min_jaccard).select(
        "set_id", "other_id", "shared", jaccard.alias("jaccard")
    )


def find_lookalike_users(
    holdings: DataFrame, min_jaccard: float = 0.8, min_apps: int = 10
) -> DataFrame:
    """Return (user_a, user_b, shared, jaccard) for user pairs with a library similarity of at least `min_jaccard`.

    `holdings` are distinct (user_id, appid) rows and should be materialized. Identical libraries are deduplicated
    before the search and always reported. Recall for other pairs is above 99.9%, and all reported values are exact.
    """
    summaries = holdings.groupBy("user_id").agg(
        fingerprint("appid").alias("set_id"),
        count("*").alias("size"),
        bitmap("appid").alias("bitmap"),
    )
    users = materialize(summaries.filter(col("size") >= min_apps))
    libraries = materialize(
        users.groupBy("set_id", "size", "bitmap").agg(F.min("user_id").alias("user_id"))
    )
    self_pairs = libraries.select("set_id", "set_id", "size", lit(1.0))
    library_pairs = _find_similar_libraries(holdings, libraries, min_jaccard).union(
        self_pairs
    )
    user_pairs = expand_member_pairs(
        library_pairs.toDF("src_group", "dst_group", "shared", "jaccard"),
        users.select("set_id", "user_id"),
    )
    src_user = col("src.user_id")
    dst_user = col("dst.user_id")
    unique_pairs = user_pairs.filter(
        (col("src_group") != col("dst_group")) | (src_user < dst_user)
    )
    return unique_pairs.select(
        least(src_user, dst_user).alias("user_a"),
        greatest(src_user, dst_user).alias("user_b"),
        "shared",
        "jaccard",
    )
