"""Player segmentation: cluster players by the tags of the games they play."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    greatest,
    lit,
    posexplode,
    struct,
    transform,
    unwrap_udt,
    zip_with,
)

from playshelf.catalog.apps import select_with_appid_key
from playshelf.operators.joins import skew_safe_join
from playshelf.operators.ranking import with_dense_index
from playshelf.operators.tally import tally
from playshelf.sources.scratch import materialize


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _build_tag_features(
    plays: DataFrame, tags: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return (user_id, tagged_games, features), with games played per tag as an L2-normalised sparse vector."""
    indexed_tags = select_with_appid_key(tags.join(vocabulary, "tag"), "position")
    tags_by_app = indexed_tags.groupBy("appid").agg(
        collect_list(col("position").cast("int")).alias("items")
    )
    user_tags = tally(
        skew_safe_join(plays, tags_by_app, "appid").withColumn("weight", lit(1.0)),
        "user_id",
    )
    # Match Spark ML's sparse vector storage layout so the materialized column can be read back as a VectorUDT.
    vector_struct = struct(
        lit(0).cast("tinyint").alias("type"),
        lit(vocabulary.count()).alias("size"),
        col("tally.item").alias("indices"),
        col("tally.weight").alias("values"),
    )
    tag_counts = user_tags.select(
        "user_id", col("rows").alias("tagged_games"), vector_struct.alias("games")
    )
    vectors = materialize(tag_counts, games=VectorUDT())
    return (
        Normalizer(inputCol="games", outputCol="features")
        .transform(vectors)
        .drop("games")
    )


def segment_players(
    plays: DataFrame, tags: DataFrame, num_segments: int = 8, seed: int = 7
) -> tuple[DataFrame, DataFrame]:
    """Cluster the players of tagged games with k-means. Both inputs should be materialized.

    Returns the assignments as (user_id, tagged_games, segment, distance) and the centroids as (segment, tag, weight).
    `distance` is the squared Euclidean distance from the user's feature vector to the segment's mean vector.
    """
    vocabulary = materialize(
        with_dense_index(tags.select("tag").distinct(), "tag", "position")
    )
    profiles = _build_tag_features(plays, tags, vocabulary)
    if profiles.isEmpty():
        assignments = profiles.withColumn("segment", lit(0))
    else:
        model = KMeans(
            k=num_segments, seed=seed, maxIter=50, tol=0.005, predictionCol="segment"
        ).fit(profiles)
        assignments = model.transform(profiles)

    means = assignments.groupBy("segment").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("centre")
    )
    centroids = materialize(
        means.withColumn(
            "squared_length", _array_sum(transform("centre", lambda x: x * x))
        )
    )
    with_centroids = assignments.withColumn("profile", unwrap_udt("features")).join(
        centroids, "segment"
    )
    # For a unit vector p and centroid c, |p - c|^2 = 1 - 2 p.c + |c|^2, so only p's non-zero entries are needed.
    products = zip_with(
        "profile.indices",
        "profile.values",
        lambda index, weight: col("centre")[index] * weight,
    )
    squared_distance = greatest(
        1 - 2 * _array_sum(products) + col("squared_length"), lit(0.0)
    )
    weights = centroids.select(
        "segment", posexplode("centre").alias("position", "weight")
    ).filter("weight > 0")
    return (
        with_centroids.select(
            "user_id", "tagged_games", "segment", squared_distance.alias("distance")
        ),
        weights.join(vocabulary, "position").select("segment", "tag", "weight"),
    )
