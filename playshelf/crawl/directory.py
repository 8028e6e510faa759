"""The directory of all apps, fetched in chunks that are each one JSON object {app id: statistics}."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    arrays_zip,
    col,
    concat,
    desc,
    explode,
    first,
    from_json,
    lit,
    map_values,
    posexplode_outer,
    sha2,
    to_json,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from playshelf.functions import strict_json
from playshelf.functions.reuse import evaluate_once
from playshelf.functions.text import numeric_id
from playshelf.operators.charts import with_position
from playshelf.operators.joins import skew_safe_join
from playshelf.operators.ranking import top_k
from playshelf.session import configure_session
from playshelf.sources import filesystem
from playshelf.sources.archive import read_parquet, spread
from playshelf.sources.lines import read_lines, write_lines
from playshelf.sources.quarantine import Quarantine
from playshelf.sources.scratch import materialize


def read_directory_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read (piece_id, body) from a table named *.parquet, or else from files that each hold one whole document.

    Files are numbered in name order, so a later name gets a higher piece_id.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spread(read_parquet(spark, path, "app_directory"))
    documents = (
        configure_session(spark)
        .read.text(path, wholetext=True)
        .select("_metadata.file_path", "value")
    )
    numbered = with_position(documents, [], ["file_path"])
    return numbered.select(
        col("position").alias("piece_id"), col("value").alias("body")
    )


def validate_directory_chunks(pieces: DataFrame) -> DataFrame:
    """Return one row per top-level key of a chunk and one per unparseable chunk; invalid rows have a `reason`."""
    escape_token = xxhash64("body").cast("string")
    parsed = evaluate_once(
        pieces,
        seal=escape_token,
        texts=strict_json.extract_object_entries(
            strict_json.escape_numbers(col("body"), escape_token)
        ),
        values=map_values(from_json("body", "map<string,variant>")),
    )
    # Drop the body before exploding, or it would be copied to the row of every key.
    parsed = evaluate_once(parsed, raw_line=when(col("texts").isNull(), col("body")))
    entries = parsed.select(
        "piece_id",
        "seal",
        "raw_line",
        posexplode_outer(arrays_zip("texts", "values")).alias("position", "mention"),
    )
    key = col("mention.texts.key")
    value = col("mention.values")
    # Reading a value as text gives its JSON, except that strings lose their quotes, as do numbers escaped as strings.
    text = col("mention.texts.value")
    text = when(text.startswith("#"), concat(lit('"'), text, lit('"'))).otherwise(text)
    stats_json = when(strict_json.scalar(value, "string").isNotNull(), to_json(value))
    return entries.select(
        "piece_id",
        "position",
        key.alias("key"),
        numeric_id(key).alias("app_id"),
        strict_json.scalar(
            try_variant_get(value, "$.owners", "variant"), "bigint"
        ).alias("owners"),
        stats_json.otherwise(strict_json.restore_numbers(text, col("seal"))).alias(
            "stats_json"
        ),
        when(key.isNull(), "unreadable")
        .when(numeric_id(key).isNull(), "bad_key")
        .alias("reason"),
        "raw_line",
    ).filter(col("key").isNotNull() | col("raw_line").isNotNull())


def _extract_app_ids(body: Column) -> Column:
    """Return the distinct app ids among a chunk's keys, or null if the chunk cannot be parsed."""
    return array_distinct(
        array_compact(
            transform(strict_json.extract_object_entries(body)["key"], numeric_id)
        )
    )


def get_listed_apps(pieces: DataFrame) -> DataFrame:
    """Return the distinct app_id values of all parseable chunks."""
    return (
        evaluate_once(pieces, ids=_extract_app_ids(col("body")))
        .select(explode("ids").alias("app_id"))
        .distinct()
    )


def filter_valid_entries(pieces: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Return the valid app entries, and quarantine unparseable chunks and keys that are not app ids."""
    return quarantine.screen(
        validate_directory_chunks(pieces), "directory", ("piece_id", "key", "raw_line")
    )


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return (app_id, piece_id, owners, stats_json) from the latest entry for each app."""
    latest = top_k(entries, ["app_id"], [desc("piece_id"), desc("position")], 1)
    return latest.select("app_id", "piece_id", "owners", "stats_json")


def write_documents(pieces: DataFrame, quarantine: Quarantine, path: str) -> None:
    """Write each chunk that is a JSON object as one line of text under `documents`, changing only whitespace.

    The JSON lines under `manifest` list every chunk and identify each written document by its SHA-256.
    """
    app_count = array_size(_extract_app_ids(col("body"))).cast("bigint")
    counted = materialize(pieces.select("piece_id", "body", app_count.alias("apps")))
    is_valid = col("apps").isNotNull()
    document = strict_json.strip_line_breaks(col("body"))
    quarantine.keep(
        counted.withColumn("reason", when(~is_valid, "unreadable")),
        "directory",
        ("piece_id", "body"),
    )
    write_lines(counted.filter(is_valid), document, filesystem.join(path, "documents"))
    manifest = counted.select(
        "piece_id", "apps", when(is_valid, sha2(document, 256)).alias("sha256")
    )
    manifest.write.json(filesystem.join(path, "manifest"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read (piece_id, landed, apps, document) for every chunk that was passed to `write_documents`."""
    manifest = spark.read.schema("piece_id bigint, apps bigint, sha256 string").json(
        filesystem.join(path, "manifest")
    )
    lines = read_lines(spark, filesystem.join(path, "documents"))
    documents = lines.groupBy(sha2("raw_line", 256).alias("sha256")).agg(
        first("raw_line").alias("document")
    )
    landed = col("document").isNotNull().alias("landed")
    return skew_safe_join(manifest, documents, "sha256", "left").select(
        "piece_id", landed, "apps", "document"
    )
