"""Format and parse WARC records and the Zstandard frames that hold them in a .warc.zst archive."""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

# Zstandard frame magic numbers. One of the 16 skippable frame types holds the dictionary.
_ZSTD_FRAME_MAGIC = 0xFD2FB528
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D

EMPTY_FRAME = struct.pack("<II", _SKIPPABLE_MAGIC_RANGE[0], 0)

_SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_BLANK_LINE = b"\r\n\r\n"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class WarcError(ValueError):
    """An archive or record is malformed."""


def sha1_label(content: bytes) -> str:
    """Return the labelled base32 SHA-1 digest used in WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding Content-Length and omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    raw_headers = "\r\n".join([_SUPPORTED_VERSIONS[-1], *lines]).encode()
    return b"".join([raw_headers, _BLANK_LINE, block, _BLANK_LINE])


def parse_record(record: bytes) -> dict:
    """Validate a single record and return its `headers`, `payload` and `payload_bytes`.

    Header names are lowercased. A revisit has no payload; its length comes from its HTTP headers.
    """
    version, headers, body = _split_message(record)
    if version not in _SUPPORTED_VERSIONS:
        raise WarcError("no WARC version line")
    if missing := [name for name in _MANDATORY_HEADERS if not headers.get(name)]:
        raise WarcError(f"no {missing[0]} header")
    block = body[: -len(_BLANK_LINE)]
    if _parse_content_length(headers) != len(block) or not body.endswith(_BLANK_LINE):
        raise WarcError("the content length does not match the record")
    _verify_digest(block, headers.get("warc-block-digest"))

    payload, http_headers = block, {}
    if block and headers.get("content-type", "").startswith("application/http"):
        _, http_headers, payload = _split_message(block, strict=False)
    if headers["warc-type"] == "revisit":
        return {
            "headers": headers,
            "payload": None,
            "payload_bytes": _parse_content_length(http_headers),
        }
    if "warc-truncated" not in headers:
        _verify_digest(payload, headers.get("warc-payload-digest"))
    return {"headers": headers, "payload": payload, "payload_bytes": len(payload)}


def dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """Build the skippable frame that stores the dictionary at the start of an archive."""
    content = zstandard.compress(dictionary.as_bytes())
    return struct.pack("<II", _DICTIONARY_FRAME_MAGIC, len(content)) + content


def decode_frames(
    archive: BinaryIO, max_bytes: int
) -> Iterator[tuple[int, bytes | WarcError]]:
    """Yield (offset, decompressed content or error) for each record frame in a seekable file.

    Only one frame is held in memory at a time. Decoding resumes after a corrupt frame if its end
    offset can be determined, and stops otherwise.
    """
    decompressor = zstandard.ZstdDecompressor()
    start = 0
    archive_size = archive.seek(0, io.SEEK_END)
    while start < archive_size:
        end = archive_size
        try:
            magic, end = _frame_extent(archive, start, archive_size)
            if magic == _ZSTD_FRAME_MAGIC:
                frame = _read_frame_bytes(archive, start, end, max_bytes)
                yield start, _decompress_frame(decompressor, frame, max_bytes)
            elif magic == _DICTIONARY_FRAME_MAGIC and start == 0:
                content = _read_frame_bytes(archive, 8, end, max_bytes)
                if content.startswith(zstandard.FRAME_HEADER):
                    content = _decompress_frame(decompressor, content, max_bytes)
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(content)
                )
        except (WarcError, zstandard.ZstdError) as error:
            yield start, WarcError(str(error))
        start = end


def _frame_extent(archive: BinaryIO, start: int, archive_size: int) -> tuple[int, int]:
    """Return a frame's magic number and its end offset, computed from its block sizes (RFC 8878)."""

    def read_uint(offset: int, n_bytes: int) -> int:
        if offset + n_bytes > archive_size:
            raise WarcError("the archive is cut off")
        return int.from_bytes(_read_at(archive, offset, n_bytes), "little")

    magic = read_uint(start, 4)
    if magic in _SKIPPABLE_MAGIC_RANGE:
        end = start + 8 + read_uint(start + 4, 4)
    elif magic == _ZSTD_FRAME_MAGIC:
        frame_header = _read_at(archive, start, 18)
        is_last = False
        end = start + zstandard.frame_header_size(frame_header)
        while not is_last:
            block_header = read_uint(end, 3)
            is_last = block_header & 1
            is_rle = (block_header >> 1) & 3 == 1
            end += 3 + (1 if is_rle else block_header >> 3)
        end += 4 * zstandard.get_frame_parameters(frame_header).has_checksum
    else:
        raise WarcError("not a Zstandard frame")
    if end > archive_size:
        raise WarcError("the archive is cut off")
    return magic, end


def _read_at(archive: BinaryIO, offset: int, n_bytes: int) -> bytes:
    archive.seek(offset)
    return archive.read(n_bytes)


def _read_frame_bytes(archive: BinaryIO, start: int, end: int, max_bytes: int) -> bytes:
    if end - start > max_bytes:
        raise WarcError(f"the frame takes more than {max_bytes} bytes")
    return _read_at(archive, start, end - start)


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise WarcError(f"the frame holds more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _split_message(
    message: bytes, strict: bool = True
) -> tuple[str, dict[str, str], bytes]:
    """Split a message into its start line, header fields and body. Repeated fields are comma-joined."""
    raw_headers, blank_line, body = message.partition(_BLANK_LINE)
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    start_line, *lines = unfolded.split("\r\n")
    if strict and not (blank_line and all(":" in line for line in lines)):
        raise WarcError("malformed headers")
    fields: dict[str, str] = {}
    for line in lines:
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return start_line, fields, body


def _parse_content_length(fields: Mapping[str, str]) -> int | None:
    value = fields.get("content-length", "")
    return (
        int(value) if value.isascii() and value.isdigit() and len(value) < 19 else None
    )


def _verify_digest(content: bytes, label: str | None) -> None:
    algorithm, _, expected = (label or "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        base32_digest = base64.b32encode(digest).decode().lower()
        if expected.rstrip("=") not in (base32_digest.rstrip("="), digest.hex()):
            raise WarcError("a digest does not match the content")
