"""Web archives: WARC records in seekable Zstandard bundles, with an index for random access.

An archive is a folder with ``bundles`` and a Parquet ``index``, which maps each record id to its bundle, frame and
offset in the frame. Every task attempt writes bundles under unique names, and Spark commits only the index rows of
the successful attempt. Orphan files from a lost executor are therefore never read.
"""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    isnull,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    sha1,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from airside.llm.hot_keys import salted_join
from airside.llm.seekable_zstd import SeekableReader, SeekableWriter
from airside.llm.warc_records import format_record, parse_record
from airside.session import shuffle_partitions
from airside.sources.tables import save_table
from airside.sources.workspace import materialize

FRAME_BYTES = 1 << 18
BUNDLE_BYTES = 1 << 30
# Number of consecutive frames assigned to the same task, and the row and payload limits of an output batch.
_FRAMES_TOGETHER = 16
_BATCH_ROWS = 4096
_BATCH_BYTES = 8 << 20

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "record_id": pa.string(),
        "response_id": pa.string(),
        "url": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the archive's index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id (nulls last) becomes
    a response record and the others become revisit records. A null ``html`` is treated as empty. A missing URL is
    written as ``about:blank``, and spaces and control characters in URLs are percent-encoded. Rows that match on
    all three columns count as one capture and are each written with the same record id. Other columns are ignored.

    Records are dated ``captured_at``, which defaults to now. A rerun overwrites the index but keeps old bundles.
    """
    bundles_uri = _resolve_bundle_uri(pages.sparkSession, folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_bundles(rows: Iterator[dict]) -> Iterator[dict]:
        fs, root = FileSystem.from_uri(bundles_uri)
        for first_row in rows:
            name = f"{uuid4().hex}.warc.zst"
            fs.create_dir(root)
            with fs.open_output_stream(f"{root}/{name}", compression=None) as sink:
                writer = SeekableWriter(sink, frame_bytes)
                for page in chain([first_row], rows):
                    frame, offset = writer.append(format_record(page, warc_date))
                    yield dict(
                        zip(
                            _INDEX_SCHEMA.names,
                            [page["record_id"], page["page_id"], name, frame, offset],
                        )
                    )
                    if sink.tell() >= bundle_bytes:
                        break
                writer.finish()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(write_bundles(_iter_rows(batches)), _INDEX_SCHEMA)

    index = _plan_records(pages, min_revisit_bytes).mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    )
    return save_table(index, f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's index: ``record_id``, ``page_id``, ``bundle``, ``frame`` and ``offset``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_records(entries: DataFrame, folder: str) -> DataFrame:
    """Read the records for the given index entries, decompressing only the frames that contain them.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (base32 SHA-1), ``record_type``, ``record_id``,
    ``url`` and ``payload``. A revisit has no payload; ``refers_to`` and ``response_id`` identify the page and the
    record that contain it. A corrupt frame or payload fails the job.
    """
    bundles_uri = _resolve_bundle_uri(entries.sparkSession, folder)

    def fetch_records(index_rows: Iterator[dict]) -> Iterator[dict]:
        fs, root = FileSystem.from_uri(bundles_uri)
        for bundle, bundle_entries in groupby(index_rows, itemgetter("bundle")):
            with fs.open_input_file(f"{root}/{bundle}") as source:
                reader = SeekableReader(source)
                for frame, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    content = reader.frame(frame)
                    yield from (
                        parse_record(content, entry["offset"])[0]
                        for entry in frame_entries
                    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(fetch_records(_iter_rows(batches)), _RECORD_SCHEMA)

    location_cols = ["bundle", "frame", "offset"]
    # Set the partition count explicitly: entries are far smaller than their records, so Spark must not coalesce by size.
    n_tasks = shuffle_partitions(entries.sparkSession)
    partitioned = entries.select(location_cols).repartition(
        n_tasks, "bundle", floor(col("frame") / _FRAMES_TOGETHER)
    )
    return partitioned.sortWithinPartitions(location_cols).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _record_id(*key_cols: Column | str) -> Column:
    """Build a name-based UUID so that a capture's id is stable across task retries and reruns."""
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(
        sha1(to_json(struct(*key_cols))), uuid_pattern, "urn:uuid:$1-$2-5$3-8$4-$5"
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Identify revisits by digest and join them back to the pages, so payloads are shuffled at most once."""
    payload = coalesce("html", lit("")).cast("binary")
    records = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        length(payload).alias("payload_bytes"),
        unhex(sha1(payload)).alias("digest"),
    ).withColumn("record_id", _record_id("page_id", "url", "digest"))

    capture = struct(isnull("page_id").alias("unnamed"), "page_id", "record_id").alias(
        "capture"
    )
    captures = materialize(
        records.where(col("payload_bytes") >= min_revisit_bytes).select(
            "digest", capture
        )
    )
    digest_groups = captures.groupBy("digest").agg(
        F.min("capture").alias("response"), count("*").alias("n")
    )
    revisits = salted_join(
        captures, digest_groups.where("n > 1"), "digest", "capture"
    ).where("capture != response")
    revisits = revisits.select(
        "capture.record_id", "response.page_id", "response.record_id"
    )
    revisits = materialize(
        revisits.toDF("record_id", "refers_to", "response_id").distinct()
    )
    return records.join(revisits, "record_id", "left")


def _resolve_bundle_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified bundles URI, so tasks and Spark use the same file system for a schemeless path."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/bundles")
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toUri()
        .toASCIIString()
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _to_record_batches(
    rows: Iterable[dict[str, Any]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += len(row.get("payload") or b"")
        if len(buffer) >= _BATCH_ROWS or n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
