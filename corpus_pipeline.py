"""Pipeline that turns a raw corpus into packed training sequences.

Every stage takes (spark, docs, sf_dir), where `docs` is the previous stage's output and `sf_dir` is the corpus
directory with the classifier training data and the benchmark. All stages but the last return documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from playshelf.llm.corpus import (
    THRESHOLD,
    read_benchmark_items,
    build_quality_model,
    read_table,
    build_toxicity_model,
)
from playshelf.llm.decontamination import remove_leaks
from playshelf.llm.packing import pack_documents
from playshelf.llm.simhash import remove_near_duplicates
from playshelf.sources.archive import spread
from playshelf.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier. Only the text is scored; null is treated as empty."""
    return spread(docs).filter(
        build_quality_model(spark, sf_dir).score("text") >= THRESHOLD
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity classifier. Only the text is scored; null is treated as empty."""
    return spread(docs).filter(
        build_toxicity_model(spark, sf_dir).score("text") < THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return remove_near_duplicates(spread(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return remove_leaks(spread(docs), read_benchmark_items(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed sequence segments with their ids and a checksum. A null or empty text yields one separator."""
    return pack_documents(spread(docs)).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
