"""Set similarity search using MinHash LSH banding (Broder, 1997), avoiding an all-pairs comparison.

Two sets share a MinHash value with probability equal to their Jaccard similarity, and become a candidate pair when
all hashes in any one band match. Callers deduplicate identical sets first and verify candidates exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from playshelf.functions.sets import jaccard_ceiling
from playshelf.operators.joins import tiled_join
from playshelf.session import task_count

BANDS = 32
_ITEMS_PER_CHUNK = 10_000


def min_similarity_for_recall(band_length: int, recall: float) -> float:
    """Return the minimum similarity at which a pair becomes a candidate with probability at least `recall`."""
    return (1 - (1 - recall) ** (1 / BANDS)) ** (1 / band_length)


def compute_signatures(items: DataFrame, band_length: int) -> DataFrame:
    """Compute (set_id, band, hashes) from distinct (set_id, size, item) rows. Very large sets are hashed in chunks."""
    hashed = items.withColumn("item", xxhash64("item"))
    chunk_id = pmod("item", ceil(col("size") / _ITEMS_PER_CHUNK))
    repartitioned = hashed.repartition(
        task_count(items.sparkSession), "set_id", chunk_id
    )
    banded = repartitioned.withColumn("band", explode(sequence(lit(1), lit(BANDS))))
    hashes = (
        F.min(xxhash64("band", lit(position), "item"))
        for position in range(band_length)
    )
    return banded.groupBy("set_id", "band").agg(array(*hashes).alias("hashes"))


def lsh_bucket(band_length: int) -> Column:
    """Compute the LSH bucket key from the band number and its first `band_length` hashes."""
    return xxhash64("band", F.slice("hashes", 1, band_length)).alias("bucket")


def find_candidate_pairs(
    queries: DataFrame, signatures: DataFrame, band_length: int, predicate: Column
) -> DataFrame:
    """Return distinct (set_id, other_id) pairs that share a bucket, satisfy `predicate` and may meet the threshold.

    `signatures` includes each set's size and bitmap. `queries` is a subset of it with a similarity threshold in
    `bar`. The bitmaps prune most false positives in the join condition, before any rows are emitted for them.
    """
    return find_pairs_in_buckets(
        *(df.select("*", lsh_bucket(band_length)) for df in (queries, signatures)),
        predicate,
    )


def find_pairs_in_buckets(
    left: DataFrame, right: DataFrame, predicate: Column
) -> DataFrame:
    """Like `find_candidate_pairs`, for queries and signatures that already have a `bucket` column."""
    condition = predicate & (jaccard_ceiling("a", "b") >= col("a.bar"))
    candidates = tiled_join(left, right, "bucket", "set_id", condition)
    return candidates.select("a.set_id", col("b.set_id").alias("other_id")).distinct()
