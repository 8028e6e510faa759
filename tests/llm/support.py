"""Helpers for the corpus tests. All texts, labels and conversations that the tests build are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "Two Words",
    "two  words\n",
    "!!! ??? 123",
    "\x00 nul\x00",
    "É é İ ß Σ     x　y \u0085z",
    "日本語のテキスト 😀😀 é",
    "it's <|endoftext|> we'll (see).\n\n  Next",
    "w" * 5000,
]

# Column names that operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = [
    "score",
    "label",
    "count",
    "fingerprint",
    "bucket",
    "part",
    "order",
    "task",
    "end",
    "content",
    "item",
]


def prose(
    seed: int, words: int = 80, syllables: str = "ba ko ri mu te sa lo ne vi du"
) -> str:
    """Generate seeded random text from words of one to four syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, texts) -> DataFrame:
    """Build a multi-partition DataFrame of documents with IDs from 0 and extra columns operators should ignore."""
    return with_conflicting_columns(
        make_df(spark, enumerate(texts), "doc_id bigint, text string").repartition(3)
    )


def make_labels(spark: SparkSession, values, label_type: str = "int") -> DataFrame:
    return make_df(spark, enumerate(values), f"doc_id bigint, label {label_type}")


def write_corpus(folder: Path, **tables) -> str:
    """Write the given rows as a Parquet corpus and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_column_by_id(corpus_path: str, table_name: str, column: str) -> dict:
    """Read one column of a corpus table into a dict keyed by the table's first column."""
    table = pq.read_table(f"{corpus_path}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))
