"""CSV I/O in a widely compatible dialect: UTF-8, a header row, doubled quotes, and empty fields for nulls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace
from pyspark.sql.types import StringType, StructField, StructType

from playshelf.session import configure_session

BAD_RECORD = "bad_record"
LINE_END = "\n"

# By default, Spark escapes with a backslash and trims whitespace, both of which would alter values.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_EXTRA_COLUMN_LIMIT = 20_480


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a folder of CSV files, each with a header row."""
    writer = rows.write.options(
        **_DIALECT, maxColumns=len(rows.columns) + _EXTRA_COLUMN_LIMIT
    )
    writer.csv(path, emptyValue="", lineSep=LINE_END)


def read_csv(
    spark: SparkSession, path: str, columns: Sequence[str], allow_crlf: bool = False
) -> DataFrame:
    """Read CSV fields as strings, by position. BAD_RECORD holds the raw text of records with the wrong field count.

    Records are terminated by LF. With `allow_crlf`, CRLF is also accepted, and a trailing carriage return is
    stripped from the last field. Spark only checks the field count when all columns are read, so materialize the
    result before querying BAD_RECORD on its own.
    """
    schema = StructType(
        [StructField(name, StringType()) for name in (*columns, BAD_RECORD)]
    )
    reader = (
        configure_session(spark)
        .read.schema(schema)
        .options(**_DIALECT, maxColumns=len(columns) + _EXTRA_COLUMN_LIMIT)
    )
    # This option defaults to NUL, which makes the parser drop a NUL character that precedes a quote.
    reader = reader.option("charToEscapeQuoteEscaping", '"')
    records = reader.csv(
        path, multiLine=True, lineSep=LINE_END, columnNameOfCorruptRecord=BAD_RECORD
    )
    if not allow_crlf:
        return records
    is_empty_line = col(columns[0]).eqNullSafe("\r") & col(BAD_RECORD).eqNullSafe("")
    return records.filter(~is_empty_line).withColumn(
        columns[-1], regexp_replace(columns[-1], r"\r\z", "")
    )
