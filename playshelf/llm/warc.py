"""Write pages as WARC files, make those files seekable, and read records by index.

A file gzipped as a single stream can only be read sequentially. Normalising decompresses it once and writes each
record as a separate gzip member, along with an offset index. This allows random access to records and lets a large
file be split across tasks.

Tasks stream files through PyArrow file systems, holding one record in memory at a time. Files and folders are
renamed to their final paths only once complete, so task retries do not produce duplicates.
"""

import gzip
import hashlib
import io
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    floor,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha2,
    when,
)

from playshelf.llm.texts import arrow_schema, split_text_batches
from playshelf.llm.warc_records import (
    REVISIT_PROFILE,
    format_record,
    payload_digest,
    read_records,
)
from playshelf.operators.joins import skew_safe_join
from playshelf.session import configure_session, task_count
from playshelf.sources import filesystem

SPLIT_BYTES = 32 << 20

_BUFFER_BYTES = 1 << 20
_URI_CHARACTERS = "!#$%&'()*+,/:;=?@[]"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# Maps index columns to WARC header fields.
_INDEXED_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
}
_INDEX_SCHEMA = "file string, offset bigint, length bigint, " + ", ".join(
    f"{name} string" for name in _INDEXED_HEADERS
)
_REPORT_SCHEMA = "source string, file string, records bigint, damage string"
_RECORD_SCHEMA = (
    "file string, offset bigint, fields map<string, string>, payload binary"
)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


@contextmanager
def _atomic_write(path: str) -> Iterator[BinaryIO]:
    fs, target = _resolve_filesystem(path)
    temp_path = posixpath.join(posixpath.dirname(target), f"_draft-{uuid.uuid4().hex}")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, target)


def _record_id(page_id_col: str, content_hash_col: str) -> Column:
    """Build a deterministic, name-based UUID so a revisit can reference its response without a lookup."""
    digest = md5(concat_ws(":", page_id_col, content_hash_col))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_page_record(page: dict, date: str) -> bytes:
    payload = page["text"]
    is_revisit = page["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URI_CHARACTERS),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": payload_digest(payload),
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": page["refers_to"],
        "Content-Type": "application/http; msgtype=response",
    }
    return format_record(
        fields, _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
    )


def _write_stream(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    batches = split_text_batches(batches)
    if (first_batch := next(batches, None)) is None:
        return
    name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
    with (
        _atomic_write(filesystem.join(folder, name)) as file,
        gzip.GzipFile("", "wb", level, file, mtime=0) as stream,
    ):
        for batch in chain([first_batch], batches):
            stream.write(
                b"".join(_format_page_record(page, date) for page in batch.to_pylist())
            )
    yield pa.record_batch({"file": [name]})


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    level: int = 1,
) -> None:
    """Write one WARC record per row of `pages` (page_id, url, html) to a new folder, one gzip stream per task.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is written as a response,
    and the others as revisits that reference it and omit the payload. Null html is treated as empty, a null url
    becomes about:blank, and a null id sorts lowest. Duplicate rows are all written, with the same record id.
    """
    spark = pages.sparkSession
    date = f"{(fetched_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    pages = pages.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("text")
    )
    pages = pages.withColumn("content", sha2("text", 256))
    by_content = pages.filter(octet_length("text") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicates = by_content.agg(
        F.max("page_id").alias("original"), count("*").alias("copies")
    ).filter("copies > 1")
    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(
        col("page_id")
    )
    records = skew_safe_join(
        pages, duplicates.drop("copies"), "content", "left"
    ).select(
        "page_id",
        "url",
        "text",
        _record_id("page_id", "content").alias("record_id"),
        when(is_revisit, _record_id("original", "content")).alias("refers_to"),
    )

    def write(staging_dir: str) -> None:
        filesystem.make_folder(spark, staging_dir)
        write_partition = partial(
            _write_stream,
            folder=filesystem.qualify(spark, staging_dir),
            date=date,
            level=level,
        )
        records.mapInArrow(write_partition, "file string").write.format("noop").mode(
            "append"
        ).save()

    filesystem.publish(spark, folder, write)


def _normalise_file(source: str, folder: str, level: int) -> dict:
    stem = posixpath.basename(source).removesuffix(".gz").removesuffix(".warc")
    name = f"{stem}-{hashlib.sha1(source.encode()).hexdigest()[:16]}.warc.gz"
    report = {"source": source, "file": name, "records": 0, "damage": None}
    offset = 0
    (fs, path), target = _resolve_filesystem(source), filesystem.join(folder, name)
    with (
        fs.open_input_stream(path, compression=None) as compressed,
        _atomic_write(target) as archive,
        _atomic_write(f"{target}.idx") as index,
    ):
        try:
            for record in read_records(gzip.GzipFile(fileobj=compressed)):
                length = archive.write(gzip.compress(record.to_bytes(), level, mtime=0))
                entry = {
                    column: record.fields.get(field)
                    for column, field in _INDEXED_HEADERS.items()
                }
                index.write(
                    json.dumps(
                        {"file": name, "offset": offset, "length": length} | entry
                    ).encode()
                    + b"\n"
                )
                offset += length
                report["records"] += 1
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            report["damage"] = str(error)
    return report


def normalise_archives(
    spark: SparkSession, source_path: str, folder: str, level: int = 6
) -> DataFrame:
    """Rewrite the gzipped WARC files at `source_path` (folder or glob) to a new folder, one gzip member per record.

    Record bytes and order are preserved. Each file gets a sidecar index, <file>.idx, with one JSON line per member.
    Returns (source, file, records, damage) for each file. A corrupt file does not fail the job; records read before
    the error are kept.
    """
    files = (
        configure_session(spark)
        .read.format("binaryFile")
        .load(source_path)
        .select("path")
    )
    schema = arrow_schema(_REPORT_SCHEMA)

    def write(staging_dir: str) -> None:
        filesystem.make_folder(spark, staging_dir)
        target = filesystem.qualify(spark, staging_dir)

        def normalise_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                reports = [
                    _normalise_file(source, target, level)
                    for source in batch["path"].to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(reports, schema)

        files.mapInArrow(normalise_partition, _REPORT_SCHEMA).write.parquet(
            filesystem.join(staging_dir, "report")
        )

    filesystem.publish(spark, folder, write)
    return spark.read.schema(_REPORT_SCHEMA).parquet(filesystem.join(folder, "report"))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's index: (file, offset, length, record_type, record_id, target_uri, payload_digest)."""
    entries = (
        configure_session(spark)
        .read.schema(_INDEX_SCHEMA)
        .json(folder, mode="FAILFAST", pathGlobFilter="*.idx")
    )
    return entries.withColumn(
        "file", concat(lit(filesystem.qualify(spark, folder) + "/"), "file")
    )


def _fetch_record_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    rows, buffered_bytes = [], 0
    for file, members in groupby(entries, key=lambda entry: entry["file"]):
        fs, path = _resolve_filesystem(file)
        with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as archive:
            for member in members:
                archive.seek(member["offset"])
                (record,) = read_records(
                    io.BytesIO(gzip.decompress(archive.read(member["length"])))
                )
                rows.append(
                    member | {"fields": record.fields, "payload": record.payload()}
                )
                buffered_bytes += len(record.header) + len(record.block)
                if buffered_bytes >= _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def fetch_records(index: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Fetch (file, offset, fields, payload) for the given index rows, decompressing only their gzip members.

    `fields` maps lowercase header names to values. Files are distributed across tasks in splits of
    `split_bytes`.
    """
    split_id = floor(col("offset") / split_bytes)
    entries = index.select("file", "offset", "length").repartition(
        task_count(index.sparkSession), "file", split_id
    )
    fetch = partial(_fetch_record_batches, schema=arrow_schema(_RECORD_SCHEMA))
    return entries.sortWithinPartitions("file", "offset").mapInArrow(
        fetch, _RECORD_SCHEMA
    )
