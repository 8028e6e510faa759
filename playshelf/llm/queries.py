"""Jobs that run on a corpus directory. Each job processes every document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from playshelf.llm.corpus import (
    THRESHOLD,
    read_benchmark_items,
    held_out,
    build_language_identifier,
    build_quality_model,
    read_documents,
    build_toxicity_model,
)
from playshelf.llm.decontamination import find_leaks
from playshelf.llm.lm_scoring import score_documents
from playshelf.llm.packing import pack_documents
from playshelf.llm.simhash import find_near_duplicate_groups


def _classify_documents(
    documents: DataFrame, model_name: str, score: Column
) -> DataFrame:
    scored = documents.select(
        "doc_id", held_out(model_name).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    return _classify_documents(
        read_documents(spark, corpus),
        "quality",
        build_quality_model(spark, corpus).score("text"),
    )


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's probability of being toxic and its predicted label."""
    return _classify_documents(
        read_documents(spark, corpus),
        "toxicity",
        build_toxicity_model(spark, corpus).score("text"),
    )


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict the language of each document from its text alone."""
    prediction = (
        build_language_identifier(spark, corpus).identify("text").alias("found")
    )
    scored = read_documents(spark, corpus).select(
        "doc_id", held_out("language").alias("held_out"), prediction
    )
    return scored.select(
        "doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score"
    )


def language_model_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model of the corpus and a unigram baseline."""
    scores = score_documents(read_documents(spark, corpus), ~held_out("ngrams"))
    return scores.withColumn("training", ~col("training")).withColumnRenamed(
        "training", "held_out"
    )


def near_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, corpus))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, corpus: str) -> DataFrame:
    """Return one row per document and benchmark item it contains, with the evidence for the match."""
    return find_leaks(
        read_documents(spark, corpus), read_benchmark_items(spark, corpus)
    )


def packed_pieces(spark: SparkSession, corpus: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(read_documents(spark, corpus)).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


JOBS = {
    job.__name__: job
    for job in (
        quality_scores,
        toxicity_scores,
        document_languages,
        language_model_scores,
        near_duplicates,
        benchmark_leaks,
        packed_pieces,
    )
}
