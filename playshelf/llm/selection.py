"""Filter and deduplicate a source table by document identity key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from playshelf.sources.scratch import materialize


def identity() -> Column:
    """Return a composite key that identifies documents despite null or reused ids. Sorts by doc_id, nulls last."""
    return struct(
        col("doc_id").isNull().alias("is_unnamed"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def with_identity_as_id(documents: DataFrame) -> DataFrame:
    """Return (doc_id, text) with doc_id replaced by the identity key."""
    return documents.select(identity().alias("doc_id"), "text")


def _join_on_identity(
    documents: DataFrame, identities: DataFrame, how: str
) -> tuple[DataFrame, str]:
    join_key = "identity" + "_" * max(map(len, documents.columns))
    distinct_keys = materialize(identities.toDF(join_key).distinct())
    # Materialized fields are nullable. Cast first, as an implicit cast in the join would lose partitioning by the key.
    return (
        documents.withColumn(
            join_key, identity().cast(distinct_keys.schema[join_key].dataType)
        ).join(distinct_keys, join_key, how),
        join_key,
    )


def keep_one_per_identity(documents: DataFrame, identities: DataFrame) -> DataFrame:
    """Return one row of `documents` per key in `identities`, using a single shuffle."""
    matched, join_key = _join_on_identity(documents, identities, "left_semi")
    return matched.dropDuplicates([join_key]).drop(join_key)


def exclude_identities(documents: DataFrame, identities: DataFrame) -> DataFrame:
    """Return the rows of `documents` whose key is not in `identities`. Needs no shuffle if `identities` is small."""
    unmatched, join_key = _join_on_identity(documents, identities, "left_anti")
    return unmatched.drop(join_key)
