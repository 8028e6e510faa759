"""Readers and model builders for a corpus: a directory with one Parquet table, <name>.parquet, per dataset."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from playshelf.llm.decontamination import question_and_answer
from playshelf.llm.language_id import LanguageIdentifier, train_language_identifier
from playshelf.llm.quality import QualityModel, train_quality
from playshelf.llm.toxicity import ToxicityModel, train_toxicity
from playshelf.session import configure_session
from playshelf.sources.archive import spread, table_path

# Scores at or above this threshold are classified as positive.
THRESHOLD = 0.3

# Maps each model to (number of folds, fold held out from training).
HOLDOUT_FOLDS = {
    "quality": (5, 0),
    "toxicity": (4, 2),
    "language": (4, 2),
    "ngrams": (7, 2),
}


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(table_path(corpus_dir, name))


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table, partitioned to use all cores."""
    return spread(read_table(spark, corpus_dir, "documents"))


def held_out(model: str) -> Column:
    """Return whether a row's doc_id is in the fold held out for evaluating `model`."""
    num_folds, holdout_fold = HOLDOUT_FOLDS[model]
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(holdout_fold)


def _training_labels(df: DataFrame, label_column: str, model: str) -> DataFrame:
    return df.filter(~held_out(model)).select(
        "doc_id", col(label_column).alias("label")
    )


def build_quality_model(spark: SparkSession, corpus_dir: str) -> QualityModel:
    labels = _training_labels(
        read_table(spark, corpus_dir, "labels"), "quality", "quality"
    )
    return train_quality(read_table(spark, corpus_dir, "documents"), labels)


def build_toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    labels = _training_labels(
        read_table(spark, corpus_dir, "labels"), "toxic", "toxicity"
    )
    return train_toxicity(read_table(spark, corpus_dir, "documents"), labels)


def build_language_identifier(
    spark: SparkSession, corpus_dir: str
) -> LanguageIdentifier:
    documents = read_table(spark, corpus_dir, "documents")
    return train_language_identifier(
        documents, _training_labels(documents, "lang", "language")
    )


def read_benchmark_items(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the benchmark table as (item_id, question, answer)."""
    items = read_table(spark, corpus_dir, "benchmark")
    return items.select("item_id", question_and_answer("text").alias("parts")).select(
        "item_id", "parts.*"
    )
