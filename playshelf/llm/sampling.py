"""Size-limited sampling of labelled texts for classifier training."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from playshelf.operators.joins import skew_safe_join
from playshelf.sources.scratch import materialize


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the row count and total UTF-8 size of the labelled texts collected to the driver."""

    rows: int = 10_000
    bytes: int = 16 << 20


def collect_labelled_sample(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits
) -> tuple[pa.Array, pa.Array]:
    """Sample full texts of `documents` (doc_id, text) and their `labels` (doc_id, label) in a fixed random order.

    The sample is class-balanced: a rare class gets as many rows as a common one until it is exhausted. Sampling is
    deterministic and independent of partitioning. Null labels are ignored, rows are deduplicated and null texts are
    treated as empty. Only the sampled ids are broadcast, so the corpus is scanned but not shuffled.
    """
    labels = labels.select("doc_id", "label").dropna()
    with_counts = skew_safe_join(labels, labels.groupBy("label").count(), "label")
    sort_key = (xxhash64("doc_id") / 2.0**64 + 0.5) * col("count")
    sampled_labels = (
        with_counts.select("doc_id", "label", sort_key.alias("draw"))
        .distinct()
        .orderBy("draw", "label")
        .limit(limits.rows)
    )
    texts = documents.select("doc_id", coalesce("text", lit("")).alias("text"))
    sample = materialize(texts.join(broadcast(sampled_labels), "doc_id").distinct())

    selected_ids, remaining_bytes = [], limits.bytes
    sizes = sample.groupBy("doc_id").agg(
        F.min("draw").alias("draw"), F.sum(octet_length("text")).alias("bytes")
    )
    for _, doc_id, size in sorted(sizes.select("draw", "doc_id", "bytes").collect()):
        if size <= remaining_bytes:
            selected_ids.append(doc_id)
            remaining_bytes -= size
    ids = documents.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(selected_ids, pa.int64())})
    )
    rows = (
        sample.join(broadcast(ids), "doc_id")
        .select(xxhash64("text").alias("order"), "text", "label")
        .toArrow()
    )
    rows = rows.sort_by([("order", "ascending"), ("label", "ascending")])
    return rows["text"].combine_chunks(), rows["label"].combine_chunks()
