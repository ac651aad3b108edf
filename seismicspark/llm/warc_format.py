"""Serialize and parse Zstandard WARC 1.1 archives: a dictionary in a skippable frame, then one frame per record."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

# Magic numbers for the dictionary frame, skippable frames (ignoring the lowest four bits), and
# compressed frames.
DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_MAGIC = 0x184D2A50
_FRAME_MAGIC = zstandard.FRAME_HEADER
_SKIPPABLE_HEADER_BYTES = 8

_MAX_DICTIONARY_BYTES = 8 << 20
# A chunk of this size decompresses to at most 128 MiB.
_READ_BYTES = 4 << 10

_BLANK_LINE = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_TYPES_WITH_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")


class ArchiveError(ValueError):
    """Raised when an archive or one of its records is malformed."""


def build_dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return struct.pack("<II", DICTIONARY_MAGIC, len(compressed)) + compressed


def format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def parse_digest(digest: str) -> tuple[str, bytes]:
    """Parse an `algorithm:value` digest into its algorithm and raw bytes. The value may be hex or base32."""
    algorithm, _, encoded = digest.lower().partition(":")
    try:
        if (
            len(encoded) == 2 * hashlib.new(algorithm).digest_size
            and "=" not in encoded
        ):
            return algorithm, bytes.fromhex(encoded)
        return algorithm, base64.b32decode(
            encoded + "=" * (-len(encoded) % 8), casefold=True
        )
    except ValueError:
        raise ArchiveError(f"unreadable digest {digest!r}") from None


def render_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting `fields` whose value is None and adding Content-Length."""
    lines = [
        _VERSIONS[-1],
        *[f"{name}: {value}" for name, value in fields.items() if value is not None],
    ]
    return _BLANK_LINE.join(
        ["\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode(), block, b""]
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its fields, keyed by lowercase name, and its payload, excluding any HTTP header.

    Validates the version, required fields, Content-Length, trailing blank line and digests.
    """
    header, _, rest = record.partition(_BLANK_LINE)
    fields = _parse_header(header)
    length = int(fields["content-length"])
    if rest[length:] != _BLANK_LINE:
        raise ArchiveError(
            f"the record does not end after its Content-Length of {length}"
        )
    block = payload = rest[:length]
    if fields.get("content-type", "").lower().startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]

    digest_inputs = {"warc-block-digest": block}
    if fields["warc-type"] != "revisit" and not fields.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        digest_inputs["warc-payload-digest"] = payload
    for name in digest_inputs.keys() & fields.keys():
        algorithm, expected = parse_digest(fields[name])
        if hashlib.new(algorithm, digest_inputs[name]).digest() != expected:
            raise ArchiveError(f"{name} does not match")
    return fields, payload


def _parse_header(header: bytes) -> dict[str, str]:
    try:
        version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode()).split("\r\n")
        fields = {
            name.lower(): value.strip(" \t")
            for name, value in (line.split(":", 1) for line in lines)
        }
    except ValueError:
        raise ArchiveError("a header line is not a named field in UTF-8") from None
    if version not in _VERSIONS:
        raise ArchiveError(f"unknown version {version[:20]!r}")
    required = [
        *_REQUIRED_FIELDS,
        *["warc-target-uri"] * (fields.get("warc-type") in _TYPES_WITH_TARGET),
    ]
    if missing := [name for name in required if not fields.get(name)]:
        raise ArchiveError(f"missing {', '.join(missing)}")
    if not _DATE_PATTERN.fullmatch(fields["warc-date"]):
        raise ArchiveError("WARC-Date is not a time in UTC")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise ArchiveError("Content-Length is not a number")
    return fields


def read_frames(
    file: BinaryIO, max_record_bytes: int
) -> Iterator[tuple[int, int, bytes | ArchiveError]]:
    """Yield the offset, compressed length and content of each record frame, keeping only one in memory at a time.

    A frame that cannot be decoded yields an `ArchiveError` as its content, and reading resumes at the next frame.
    """
    try:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(_read_dictionary(file))
        )
    except (ArchiveError, zstandard.ZstdError) as error:
        yield 0, file.tell(), ArchiveError(f"unusable dictionary: {error}")
        return
    while header := file.read(_SKIPPABLE_HEADER_BYTES):
        offset = file.seek(-len(header), 1)
        try:
            if int.from_bytes(header[:4], "little") & ~0xF == _SKIPPABLE_MAGIC:
                _read_skippable(file, max_record_bytes)
                continue
            content = _read_frame(file, decompressor, max_record_bytes)
        except (ArchiveError, zstandard.ZstdError) as error:
            content = ArchiveError(str(error))
            _seek_frame(file, offset + 1)
        yield offset, file.tell() - offset, content


def _read_dictionary(file: BinaryIO) -> bytes:
    """Read the leading dictionary, decompressing it if needed. Return empty bytes if the archive has none."""
    magic = int.from_bytes(file.read(4), "little")
    file.seek(0)
    if magic != DICTIONARY_MAGIC:
        return b""
    content = _read_skippable(file, _MAX_DICTIONARY_BYTES)
    if not content.startswith(_FRAME_MAGIC):
        return content
    return _read_frame(
        io.BytesIO(content), zstandard.ZstdDecompressor(), _MAX_DICTIONARY_BYTES
    )


def _read_skippable(file: BinaryIO, max_bytes: int) -> bytes:
    header = file.read(_SKIPPABLE_HEADER_BYTES)
    length = int.from_bytes(header[4:], "little")
    if (
        len(header) < _SKIPPABLE_HEADER_BYTES
        or length > max_bytes
        or len(content := file.read(length)) < length
    ):
        raise ArchiveError("a skippable frame is cut off or too long")
    return content


def _read_frame(
    file: BinaryIO, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    """Decompress one frame, verifying its checksum and size, and leave `file` positioned at the end of the frame."""
    decoder = decompressor.decompressobj()
    content = bytearray()
    while not decoder.eof:
        if not (chunk := file.read(_READ_BYTES)):
            raise ArchiveError("the frame is cut off")
        content += decoder.decompress(chunk)
        if len(content) > max_bytes:
            raise ArchiveError(f"the frame holds more than {max_bytes} bytes")
    file.seek(-len(decoder.unused_data), 1)
    return bytes(content)


def _seek_frame(file: BinaryIO, offset: int) -> None:
    """Seek to the first frame starting at or after `offset`, or to EOF if there is none."""
    file.seek(offset)
    while len(window := file.read(_READ_BYTES)) >= len(_FRAME_MAGIC):
        if (index := window.find(_FRAME_MAGIC)) >= 0:
            file.seek(index - len(window), 1)
            return
        file.seek(1 - len(_FRAME_MAGIC), 1)
