"""Read and write Zstandard-compressed WARC archives. Each file is streamed record by record in a single task.

Each page is stored as one record regardless of its size. An empty input writes no files.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from seismicspark.llm.bloom import sparse_left_join
from seismicspark.llm.files import create_output_dir, open_file, whole_file
from seismicspark.llm.tasks import SLICE_SIZE
from seismicspark.llm.warc_format import (
    ArchiveError,
    build_dictionary_frame,
    format_digest,
    parse_digest,
    parse_record,
    read_frames,
    render_record,
)
from seismicspark.operators.skew import lookup_join
from seismicspark.session import materialize, materialize_with_count

SUFFIX = ".warc.zst"
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "fields": pa.map_(pa.string(), pa.string()),
        "error": pa.string(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_DEFAULT_URL = "about:blank"
_DICTIONARY_BYTES = 110 << 10
_SAMPLED_PAGES, _SAMPLED_BYTES = 1_000, 4 << 10
_PAGE_BATCH_SIZE = 64


def read_archives(
    spark: SparkSession, path: str, strict: bool = True, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Recursively read the `*.warc.zst` files at `path`, returning one `RECORD_SCHEMA` row per record.

    `payload_digest` is the declared digest in hex. A record with an invalid frame, header, length or digest fails the
    job. If `strict` is false, it instead produces a row with only its location and an `error`, and reading resumes at
    the next frame. Empty files and directories produce no rows. The compression dictionary is optional.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for file_path in (
            file_path for batch in batches for file_path in batch["path"].to_pylist()
        ):
            for row, record_bytes in _read_archive(file_path, max_record_bytes):
                if strict and "error" in row:
                    raise ArchiveError(
                        f"{file_path} at byte {row['offset']}: {row['error']}"
                    )
                rows.append(row)
                if (batch_bytes := batch_bytes + record_bytes) >= SLICE_SIZE:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    return files.select("path").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_captures(records: DataFrame) -> DataFrame:
    """Return responses and revisits with their full payload size, resolving each revisit to its original response.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and `url`. `refers_to` is
    the page id of the original response. If that response is missing from `records`, `refers_to` and the size are null.
    """
    captures = records.where(F.col("record_type").isin("response", "revisit"))
    captures = captures.withColumn("size", F.octet_length("payload").cast("long")).drop(
        "payload", "fields", "file"
    )
    captures = materialize(captures)
    responses = captures.where("record_type = 'response'")
    revisits = captures.where("record_type = 'revisit'")

    referenced_ids = revisits.selectExpr("refers_to_record AS record_id").distinct()
    originals = (
        responses.join(referenced_ids, "record_id", "left_semi")
        .groupBy("record_id")
        .max("page_id", "size")
    )
    originals = originals.toDF("refers_to_record", "refers_to", "payload_bytes")
    resolved = lookup_join(
        revisits, *materialize_with_count(originals), ["refers_to_record"], "left"
    )
    combined = responses.withColumn("payload_bytes", F.col("size")).unionByName(
        resolved, allowMissingColumns=True
    )
    return combined.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1_000,
    captured_at: datetime | None = None,
    level: int = 3,
) -> DataFrame:
    """Write one record per page (`page_id`, `url`, `html`) to the new directory `path` and return a file manifest.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is written as a
    response and the rest as revisits of it. Null ids sort lowest and the URL breaks ties. Duplicate rows produce
    identical records. A null `html` becomes an empty payload, a null or empty `url` becomes `about:blank`, and
    whitespace and control characters in URLs are percent-encoded. Other columns are ignored.
    """
    path = create_output_dir(pages.sparkSession, path)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    ).withColumn("sha1", F.unhex(F.sha1("payload")))
    dictionary = _train_dictionary(pages, date, level)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[i : i + _PAGE_BATCH_SIZE]
            for batch in batches
            for i in range(0, len(batch), _PAGE_BATCH_SIZE)
        )
        records = (
            _render_page_record(date, **page)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        if (first_record := next(records, None)) is None:
            return
        filename = f"part-{TaskContext.get().partitionId():06d}{SUFFIX}"
        compressor = zstandard.ZstdCompressor(
            level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        with whole_file(f"{path}/{filename}") as file:
            if dictionary:
                file.write(build_dictionary_frame(dictionary))
            for page_count, record in enumerate(
                chain(
                    [_render_warcinfo_record(date, path, filename), first_record],
                    records,
                )
            ):
                file.write(compressor.compress(record))
            file_size = file.tell()
        yield pa.record_batch(
            {
                "file": [f"{path}/{filename}"],
                "pages": [page_count],
                "bytes": [file_size],
            }
        )

    pages_with_originals = _with_originals(pages, min_revisit_bytes)
    return materialize(
        pages_with_originals.mapInArrow(
            write_partition, "file string, pages long, bytes long"
        )
    )


def _read_archive(path: str, max_record_bytes: int) -> Iterator[tuple[dict, int]]:
    """Yield each record as a row, along with its approximate size in bytes."""
    with io.BufferedReader(open_file(path), SLICE_SIZE) as file:
        for offset, length, content in read_frames(file, max_record_bytes):
            location = {"file": path, "offset": offset, "length": length}
            try:
                if isinstance(content, ArchiveError):
                    raise content
                yield location | _record_to_row(*parse_record(content)), len(content)
            except ArchiveError as error:
                yield location | {"error": str(error)}, len(path)


def _record_to_row(fields: dict[str, str], payload: bytes) -> dict:
    digest = fields.get("warc-payload-digest")
    page_id = fields.get("page-id", "")
    is_int64 = (
        re.fullmatch("-?[0-9]{1,19}", page_id) and -(1 << 63) <= int(page_id) < 1 << 63
    )
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to_record": fields.get("warc-refers-to"),
        "page_id": int(page_id) if is_int64 else None,
        "url": fields.get("warc-target-uri"),
        "payload_digest": digest and parse_digest(digest)[1].hex(),
        "payload": payload,
        "fields": fields,
    }


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each duplicate page's `original` (`page_id`, `url`). Uses SHA-256, as SHA-1 is not collision resistant."""
    pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    groups = pages.where(F.octet_length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicates = groups.agg(
        F.expr("max((page_id, url)) AS original"), F.expr("count(*) AS pages")
    ).where("pages > 1")
    joined = sparse_left_join(pages, *materialize_with_count(duplicates), "content")
    return joined.selectExpr(
        "page_id",
        "url",
        "payload",
        "sha1",
        "nullif(original, (page_id, url)) AS original",
    )


def _train_dictionary(pages: DataFrame, date: str, level: int) -> bytes:
    """Train a compression dictionary on sampled page prefixes, or return empty bytes if there are too few samples.

    The dictionary only affects the compressed size.
    """
    sample = pages.sample(min(1.0, _SAMPLED_PAGES / max(pages.count(), 1)), seed=0)
    sample = sample.withColumn("payload", F.substring("payload", 1, _SAMPLED_BYTES))
    records = [
        _render_page_record(date, **page) for page in sample.toArrow().to_pylist()
    ]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, records, k=500, d=8, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or _DEFAULT_URL
    )


def _render_warcinfo_record(date: str, directory: str, filename: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, directory, filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return render_record(
        fields, b"software: seismicspark\r\nformat: WARC File Format 1.1\r\n"
    )


def _render_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    sha1: bytes,
    original: dict | None = None,
) -> bytes:
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, page_id, url, sha1),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": format_digest(sha1),
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = _HTTP_HEADER % len(payload)
    if not original:
        return render_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date, original["page_id"], original["url"], sha1),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return render_record(fields | revisit_fields, http_header)
