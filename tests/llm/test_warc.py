"""Test WARC round trips and parsing of hand-built archives. All pages and archive corruption are synthetic."""

from __future__ import annotations

import hashlib
import io
import struct
from collections import Counter
from unittest import mock

import pytest
import zstandard
from pyspark.errors import PythonException

from seismicspark.llm import warc, warc_format
from seismicspark.llm.warc_format import ArchiveError
from seismicspark.operators import skew
from tests.llm.corpus import PAGES_SCHEMA, generate_prose, table, count_rows_by
from tests.support import collect_sorted_rows

RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:test:1>\r\nWARC-Date: 2024-01-01T00:00:00Z\r\n"
    b"WARC-Target-URI: http://example.org/\r\nNote: folded\r\n over lines\r\n"
    b"WARC-Block-Digest: sha1:aaf4c61ddcc5e8a2dabede0f3b482cd9aea9434d\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
)
DICTIONARY = zstandard.train_dictionary(
    2_000, [RECORD + generate_prose(n, 20).encode() for n in range(200)], k=100, d=8
)
FRAME = zstandard.ZstdCompressor(dict_data=DICTIONARY, write_checksum=True).compress(
    RECORD
)


def make_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


DICTIONARY_FRAME = make_skippable_frame(0x184D2A5D, DICTIONARY.as_bytes())


def read_frame_contents(archive: bytes, limit: int = 1 << 20) -> list[bytes | None]:
    frames = warc_format.read_frames(io.BytesIO(archive), limit)
    return [
        None if isinstance(content, ArchiveError) else content
        for _, _, content in frames
    ]


def make_page(
    page_id: int | None, html: str | None, url: str | None = "http://example.org/"
) -> dict:
    return {"page_id": page_id, "url": url, "html": html}


@pytest.mark.parametrize(
    ("archive", "expected"),
    [
        pytest.param(b"", [], id="empty"),
        pytest.param(zstandard.compress(RECORD) * 2, [RECORD] * 2, id="no dictionary"),
        pytest.param(
            DICTIONARY_FRAME
            + FRAME
            + make_skippable_frame(0x184D2A51, b"note")
            + FRAME,
            [RECORD] * 2,
            id="extension frame",
        ),
        pytest.param(
            make_skippable_frame(0x184D2A5D, zstandard.compress(DICTIONARY_FRAME[8:]))
            + FRAME,
            [RECORD],
            id="packed dictionary",
        ),
        pytest.param(FRAME, [None], id="dictionary missing"),
        pytest.param(DICTIONARY_FRAME[:-1], [None], id="dictionary cut off"),
        pytest.param(
            DICTIONARY_FRAME + FRAME + FRAME[:-3], [RECORD, None], id="frame cut off"
        ),
        pytest.param(
            DICTIONARY_FRAME + FRAME[:-1] + b"\x00" + FRAME,
            [None, RECORD],
            id="wrong checksum",
        ),
        pytest.param(
            DICTIONARY_FRAME + b"junk" * 3_000 + FRAME + b"x",
            [None, RECORD, None],
            id="junk between frames",
        ),
    ],
)
def test_read_frames(archive, expected):
    assert read_frame_contents(archive) == expected


def test_read_frames_reports_oversized_frame():
    assert read_frame_contents(
        zstandard.compress(bytes(10_000)) + zstandard.compress(RECORD), limit=1_000
    ) == [None, RECORD]


def test_parse_record_unfolds_headers_and_lowercases_names():
    fields, payload = warc_format.parse_record(RECORD)
    assert (fields["note"], fields["warc-type"], payload) == (
        "folded over lines",
        "resource",
        b"hello",
    )


@pytest.mark.parametrize(
    ("right", "wrong", "complaint"),
    [
        (b"WARC/1.0", b"WARC/9.9", "version"),
        (b"Length: 5", b"Length: 4", "does not end"),
        (b"Length: 5", b"Length: 6", "does not end"),
        (b"Length: 5", b"Length: -5", "not a number"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + RECORD, "does not end"),
        (b"hello", b"jello", "digest does not match"),
        (b"sha1:", b"sha0:", "unreadable digest"),
        (b"warc-record-id", b"other", "missing warc-record-id"),
        (b"WARC-Target-URI", b"other", "missing warc-target-uri"),
        (b"2024-01-01T", b"yesterday ", "WARC-Date"),
        (b"Note:", b"Note", "header line"),
    ],
)
def test_parse_record_rejects_malformed_record(right, wrong, complaint):
    with pytest.raises(ArchiveError, match=complaint):
        warc_format.parse_record(RECORD.replace(right, wrong))


def test_corrupt_record_raises_in_strict_mode_and_yields_error_row_otherwise(
    spark, tmp_path
):
    (tmp_path / "a b.warc.zst").write_bytes(
        DICTIONARY_FRAME + zstandard.compress(RECORD[:-1]) + FRAME
    )
    with pytest.raises(PythonException, match=f"at byte {len(DICTIONARY_FRAME)}"):
        warc.read_archives(spark, str(tmp_path)).collect()
    corrupt_row, valid_row = warc.read_archives(
        spark, str(tmp_path), strict=False
    ).collect()
    assert (
        "does not end" in corrupt_row.error
        and corrupt_row.offset + corrupt_row.length == valid_row.offset
    )
    assert (valid_row.error, valid_row.length, valid_row.payload) == (
        None,
        len(FRAME),
        b"hello",
    )


def test_edge_case_pages_round_trip(spark, as_if_huge, tmp_path):
    large_html = "é" * 500
    small_html = "é" * 499 + "e"
    warc_like_html = "\r\n\r\nWARC/1.1\r\n\r\n\x00"
    responses = [
        *[make_page(900, large_html)] * 2,
        *[make_page(n, small_html) for n in (901, 902)],
        make_page(903, None, None),
        make_page(904, "", "http://example.org/a b\r\nX: y"),
        make_page(None, warc_like_html),
        make_page(-1, generate_prose(0, 400_000)),
        *[make_page(n, generate_prose(n)) for n in range(100)],
    ]
    revisits = [make_page(n, large_html) for n in [None, *range(100, 200)]]
    with mock.patch.object(skew, "BROADCAST_ROWS", 0):
        files = warc.write_archives(
            table(spark, responses + revisits, PAGES_SCHEMA), str(tmp_path)
        ).collect()
    assert sum(file.pages for file in files) == len(responses + revisits)
    assert all(
        file.read_bytes().startswith(DICTIONARY_FRAME[:4])
        for file in tmp_path.iterdir()
    )

    records_df = warc.read_archives(spark, str(tmp_path))
    assert count_rows_by(
        records_df.filter("record_type = 'response'"), "page_id", "payload"
    ) == Counter((row["page_id"], (row["html"] or "").encode()) for row in responses)
    captures_df = warc.resolve_captures(records_df)
    assert count_rows_by(
        captures_df.filter("record_type = 'revisit'"),
        *captures_df.columns[:3],
        "refers_to",
    ) == Counter(
        (row["page_id"], 1_000, hashlib.sha1(large_html.encode()).hexdigest(), 900)
        for row in revisits
    )
    urls = collect_sorted_rows(captures_df.filter("page_id > 902"), "url")
    assert urls == [("about:blank",), ("http://example.org/a%20b%0D%0AX:%20y",)]
    with pytest.raises(FileExistsError):
        warc.write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path))
