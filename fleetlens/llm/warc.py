"""Read and write web pages as Zstandard-compressed WARC archives.

An archive starts with its dictionary in a skippable frame, followed by one frame per record. File
I/O goes through Spark's built-in sink and source, so any file system Spark supports will work and
task retries leave no duplicate files. Spark can only load binary files whole, so tasks open and
stream very large archives directly.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, sha2, substring_index, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from fleetlens.llm.rows import utf8_bytes
from fleetlens.llm.warc_records import (
    EMPTY_FRAME,
    WarcError,
    decode_frames,
    dictionary_frame,
    format_record,
    parse_record,
    sha1_label,
)
from fleetlens.scale.joins import lookup_join
from fleetlens.scale.side_table import SideTable

# Spark lets a job set the prefix of its output file names, but not the suffix.
_ARCHIVE_PREFIX = "pages.warc.zst"
_ARCHIVE_GLOB = f"{{*.warc.zst,{_ARCHIVE_PREFIX}-*}}"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_HEADER_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_DICTIONARY_BYTES, _TRAINING_BYTES = 2**15, 2**20
_BATCH_BYTES = 4 * 2**20
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "error": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 8 * 2**20,
) -> None:
    """Write one record per page (page_id, url, html) to archives in a new directory.

    Pages with identical html of at least `min_revisit_bytes` are deduplicated: the lowest id is
    written as a response record and the rest as revisit records without a payload. Rows that tie
    for the lowest id or have a null id are all responses. Null html is treated as empty, a null url
    becomes "about:blank", and whitespace in a url is percent-encoded. Archives roll over after the
    record that reaches `archive_bytes`, so pages are never split. Empty input writes no records.

    Archives keep the file names their tasks commit, which start with "pages.warc.zst-".
    """
    captures = pages.select(
        col("page_id").cast("long"), "url", utf8_bytes("html").alias("payload")
    )
    captures = captures.withColumn("content", unhex(sha2("payload", 256)))
    originals = SideTable.measure(
        captures.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original_id"), F.max("page_id").alias("last_id"))
        .where("original_id < last_id")
        .drop("last_id")
    )
    with_original_ids = lookup_join(
        captures, originals, ["content"], "page_id", "left"
    ).drop("content")
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def encode_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for archive in _build_archives(
            (_build_record(date, **row) for row in rows), archive_bytes
        ):
            yield pa.record_batch({"archive": pa.array([archive], pa.binary())})

    # The text sink writes each row's raw bytes plus a separator, so use an empty frame as the separator.
    archives = with_original_ids.mapInArrow(encode_archives, "archive binary").select(
        col("archive").cast("string")
    )
    writer = archives.write.options(
        maxRecordsPerFile=1, **{"mapreduce.output.basename": _ARCHIVE_PREFIX}
    )
    writer.text(output_dir, compression="none", lineSep=EMPTY_FRAME.decode())


def read_warc(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = 2**30,
    max_whole_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Recursively read .warc.zst archives and `write_warc` output, returning one row per record.

    Each row has the archive's `path`, the frame's `offset`, all `headers`, the `payload` without
    HTTP headers, `payload_bytes`, and the common headers as columns. The version, mandatory headers,
    lengths, checksums and digests are validated. A corrupt record fails the job if `strict`, and
    otherwise produces a row with only `path`, `offset` and `error`. Empty archives produce no rows.

    Spark loads archives of up to `max_whole_bytes` whole. Larger ones produce the same rows, but are
    streamed frame by frame through `pyarrow.fs`, which must be able to access them from executors.
    """

    def decode_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in (row.as_py() for row in batch.to_struct_array()):
                with _open_archive(file["uri"], file["content"]) as archive:
                    frames = decode_frames(archive, max_record_bytes)
                    rows = (
                        _record_to_row(file["path"], offset, record, strict)
                        for offset, record in frames
                    )
                    sized_rows = (
                        (row, 1024 + len(row.get("payload") or b"")) for row in rows
                    )
                    for chunk in _chunk_by_size(sized_rows, _BATCH_BYTES):
                        yield pa.RecordBatch.from_pylist(chunk, _RECORD_SCHEMA)

    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=_ARCHIVE_GLOB, recursiveFileLookup=True
    )
    uri = col("_metadata.file_path").alias("uri")
    is_small = col("length") <= max_whole_bytes
    small_files = files.where(is_small).select("path", uri, "content")
    large_files = files.where(~is_small).select("path", uri, lit(None))
    records = small_files.union(large_files).mapInArrow(
        decode_archives, from_arrow_schema(_RECORD_SCHEMA)
    )
    headers = col("headers")
    return records.withColumns(
        {
            "record_type": headers["warc-type"],
            "url": headers["warc-target-uri"],
            "captured_at": headers["warc-date"].try_cast("timestamp"),
            "payload_digest": substring_index(headers["warc-payload-digest"], ":", -1),
            "page_id": headers["page-id"].try_cast("long"),
            "refers_to": headers["refers-to-page-id"].try_cast("long"),
        }
    )


def _build_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
) -> bytes:
    digest = sha1_label(payload)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_HEADER_PATTERN.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is None or original_id in (None, page_id):
        return format_record(headers, _HTTP_HEADER_TEMPLATE % len(payload) + payload)
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original_id, digest),
        "Refers-To-Page-ID": original_id,
    }
    return format_record(headers, _HTTP_HEADER_TEMPLATE % len(payload))


def _record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic id, so revisits can derive their response's id and retries reproduce it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _build_archives(records: Iterator[bytes], archive_bytes: int) -> Iterator[bytes]:
    """Compress a task's records into archives, using a dictionary trained on the first records."""
    training_records = next(
        _chunk_by_size(((record, len(record)) for record in records), _TRAINING_BYTES),
        None,
    )
    if training_records is None:
        return
    # Dictionary training needs a minimum number of samples, so repeat the records if there are too few.
    samples = [record[:_DICTIONARY_BYTES] for record in training_records] * -(
        -16 // len(training_records)
    )
    dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=256, d=8)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    frames = map(compressor.compress, chain(training_records, records))
    for chunk in _chunk_by_size(
        ((frame, len(frame)) for frame in frames), archive_bytes
    ):
        yield b"".join([dictionary_frame(dictionary), *chunk])


def _chunk_by_size[T](
    sized_items: Iterable[tuple[T, int]], limit: int
) -> Iterator[list[T]]:
    """Group consecutive items into chunks, closing each once its total size reaches `limit`."""
    chunk, chunk_size = [], 0
    for item, size in sized_items:
        chunk.append(item)
        chunk_size += size
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def _open_archive(uri: str, content: bytes | None) -> BinaryIO:
    """Open an archive from `content` if Spark has already loaded it, otherwise from `uri`."""
    if content is not None:
        return io.BytesIO(content)
    file_system, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return io.BufferedReader(file_system.open_input_file(path), _BATCH_BYTES)


def _record_to_row(
    path: str, offset: int, record: bytes | WarcError, strict: bool
) -> dict:
    try:
        if isinstance(record, WarcError):
            raise record
        return {"path": path, "offset": offset, **parse_record(record)}
    except WarcError as error:
        if strict:
            raise WarcError(f"{path} at byte {offset}: {error}") from error
        return {"path": path, "offset": offset, "error": str(error)}
