"""The crawl archive: a folder with one Parquet table, <name>.parquet, for each kind of raw data.

An id column preserves the order of archived text. The restore functions recreate the crawler's output files,
so an archived crawl can be replayed through the jobs that take input paths.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, instr, lit, replace, substr, when
from pyspark.sql.types import StructType

from playshelf.functions.text import matches
from playshelf.operators.ranking import row_index_in_partition
from playshelf.session import configure_session
from playshelf.sources import filesystem
from playshelf.sources.lines import write_lines
from playshelf.sources.scratch import scratch_folder

_LANDING_SCHEMA = "line_id bigint, run_at timestamp, raw_line string"

SCHEMAS = {
    "user_id_lines": "line_id bigint, raw_line string",
    "inventory_responses": (
        "response_id bigint, user_id string, fetched_at timestamp, http_status int, body string"
    ),
    "app_directory": "piece_id bigint, body string",
    "fetch_attempts": (
        "attempt_id bigint, kind string, app_id bigint, attempt int, worker string, tried_at timestamp, "
        "http_status int, payload string"
    ),
    "inventory_lines": _LANDING_SCHEMA,
    "detail_lines": _LANDING_SCHEMA,
    "page_lines": _LANDING_SCHEMA,
    "app_csv_files": "file_id bigint, run_at timestamp, csv_text string",
    "stored_apps": (
        "row_id bigint, steam_appid bigint, name string, type string, initial_price double, "
        "release_date date, score bigint, recommendation bigint, windows int, mac int, linux int, "
        "header_image string"
    ),
    "playtime_readings": "user_id string, appid bigint, playtime_forever bigint, read_at timestamp",
    "pages": "page_id bigint, url string, html string",
}

# Spark's input splits are at least 4 MB, so inputs with less than this per core leave some cores idle.
_SMALL_BYTES_PER_CORE = 4 << 20

# Matches CSV text with an unquoted header, no carriage returns, and quotes only around entire fields.
_REGULAR_CSV_PATTERN = (
    r'\w[^"\r\n]*+\n(?:[^"\r]++|(?<=[,\n])"(?:[^"\r]++|"")*+"(?=[,\n]|\z))*+'
)


def table_path(archive: str, name: str) -> str:
    return filesystem.join(archive, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read `path` with the schema of the archive table `name`."""
    return configure_session(spark).read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, archive: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(archive, name), name)


def write_tables(tables: Mapping[str, DataFrame], archive: str) -> None:
    """Write DataFrames, keyed by table name, as an archive that the jobs can read."""
    for name, df in tables.items():
        df.select(StructType.fromDDL(SCHEMAS[name]).names).write.parquet(
            table_path(archive, name)
        )


def _is_small(df: DataFrame) -> bool:
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    cumulative_sizes = accumulate(filesystem.file_size(spark, uri) for uri in files)
    return len(files) < cores and all(
        size <= cores * _SMALL_BYTES_PER_CORE for size in cumulative_sizes
    )


def _repartition_across_cores(documents: DataFrame) -> DataFrame:
    return documents.repartition(
        documents.sparkSession.sparkContext.defaultParallelism, documents.columns[0]
    )


def spread(documents: DataFrame) -> DataFrame:
    """Repartition small inputs across all cores; large inputs keep their scan partitioning.

    Compressed text is small on disk but slow to parse, so a few small files would leave most cores idle.
    """
    return _repartition_across_cores(documents) if _is_small(documents) else documents


def read_documents(spark: SparkSession, archive: str, name: str) -> DataFrame:
    """Read an archive table for text parsing, repartitioning it if it is small."""
    return spread(read_table(spark, archive, name))


def stream_parquet(
    spark: SparkSession, path: str, name: str, max_batch_bytes: int = 64 << 30
) -> DataFrame:
    """Stream the Parquet files arriving under `path`, reading at most `max_batch_bytes` per micro-batch."""
    reader = (
        configure_session(spark)
        .readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", max_batch_bytes)
    )
    # By default, Spark ignores files modified more than a week before the newest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


def stream_table(spark: SparkSession, archive: str, name: str) -> DataFrame:
    """Stream an archive table. The glob makes Spark accept a single file as well as a folder."""
    return stream_parquet(spark, filesystem.join(archive, f"{{{name}.parquet}}"), name)


def stream_documents(spark: SparkSession, archive: str, name: str) -> DataFrame:
    """Stream an archive table for text parsing, repartitioning it if it is small."""
    stream = stream_table(spark, archive, name)
    return (
        _repartition_across_cores(stream)
        if _is_small(read_table(spark, archive, name))
        else stream
    )


def restore_lines(spark: SparkSession, archive: str, name: str) -> str:
    """Restore an archived table of lines to text files and return the output folder.

    Line order is preserved except for pages, which skip the shuffle because tag aggregation is order-independent.
    """
    path = scratch_folder(spark, name)
    # An embedded line feed would split the line. A carriage return is equivalent for JSON parsing and trimming.
    line = replace("raw_line", lit("\n"), lit("\r"))
    # Readers strip a byte order mark at the start of a file, so prefix it with a space to preserve it.
    line = when(line.startswith("\ufeff"), concat(lit(" "), line)).otherwise(line)
    write_lines(
        read_table(spark, archive, name),
        line,
        path,
        order=None if name == "page_lines" else "line_id",
    )
    return path


def restore_csv_files(spark: SparkSession, archive: str) -> str:
    """Restore the archived CSV exports to CSV files and return the output folder.

    To avoid many small files, the exports in each partition are concatenated, keeping only the first header.
    Exports with irregular quoting or line endings could corrupt subsequent records, so each gets its own file.
    """
    path = scratch_folder(spark, "app_csv_files")
    text = col("csv_text")
    exports = read_documents(spark, archive, "app_csv_files")
    is_regular = matches(text, _REGULAR_CSV_PATTERN)
    is_first_in_partition = row_index_in_partition() == 0
    csv_chunk = when(is_first_in_partition, text).otherwise(
        substr(text, instr(text, "\n") + 1)
    )
    exports.filter(is_regular).select(csv_chunk).write.option(
        "maxRecordsPerFile", 0
    ).text(path)
    exports.filter(~is_regular).select(text).write.option("maxRecordsPerFile", 1).mode(
        "append"
    ).text(path)
    return path
