"""Low-level serialization and parsing of Zstandard-compressed WARC files.

An archive may start with a skippable frame containing a compression dictionary, which may itself
be compressed. Each remaining frame is either skippable or contains exactly one record.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import zstandard

# Magic numbers for data frames and the dictionary frame, followed by a complete empty skippable frame.
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
EMPTY_FRAME = b"\x50\x2a\x4d\x18\x00\x00\x00\x00"

BLANK_LINE = b"\r\n\r\n"
# Header fields required on every record, mapped to the patterns that validate their values.
_REQUIRED_FIELDS = {
    "warc-type": re.compile(r"[\w-]+"),
    "warc-record-id": re.compile(r"<\S+:\S+>"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?"),
    "content-length": re.compile(r"[0-9]{1,18}"),
}
_REQUIRED_FIELDS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_FIELD_PATTERN = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)")
_RLE_BLOCK_TYPE = 1


class CorruptArchiveError(ValueError):
    """Raised when a dictionary, frame or record is invalid."""


class Record(NamedTuple):
    """A parsed WARC record: header fields keyed by lowercase name, and the payload (the block minus HTTP headers)."""

    fields: dict[str, str]
    payload: bytes


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return DICTIONARY_MAGIC + len(compressed).to_bytes(4, "little") + compressed


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its content length and block digest. Fields set to ``None`` are omitted."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}" for name, value in all_fields.items() if value is not None
    )
    return "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE


def parse_record(content: bytes) -> Record:
    """Parse the single record in ``content``, validating its version, fields, length and digests."""
    header, _, body = content.partition(BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise CorruptArchiveError("unknown version line")
    matches = [_FIELD_PATTERN.fullmatch(line) for line in lines]
    if not all(matches):
        raise CorruptArchiveError("malformed header line")
    fields = {match[1].lower(): match[2].strip(" \t") for match in matches}
    for name, pattern in _REQUIRED_FIELDS.items():
        if not pattern.fullmatch(fields.get(name, "")):
            raise CorruptArchiveError(f"missing or malformed {name}")
    for name in _REQUIRED_FIELDS_BY_TYPE.get(fields["warc-type"], ()):
        if name not in fields:
            raise CorruptArchiveError(f"missing {name}")

    length = int(fields["content-length"])
    if body[length:] != BLANK_LINE:
        raise CorruptArchiveError("content-length does not match the block")
    block = body[:length]
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = re.split(rb"\r?\n\r?\n|\Z", block, maxsplit=1)[1] if is_http else block
    _check_digest(fields, "warc-block-digest", block)
    if fields["warc-type"] != "revisit" and "warc-truncated" not in fields:
        _check_digest(fields, "warc-payload-digest", payload)
    return Record(fields, payload)


def read_frames(
    archive: bytes, max_record_bytes: int
) -> Iterator[tuple[int, int, Record | str]]:
    """Yield the offset and length of each data or corrupt frame, with its parsed record or an error message.

    If a frame cannot be decompressed, reading resumes at the next magic number.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        content = None
        try:
            end = _find_frame_end(archive, offset)
            if archive.startswith(FRAME_MAGIC, offset):
                content = _decompress_frame(
                    decompressor, archive[offset:end], max_record_bytes
                )
                yield offset, end - offset, parse_record(content)
            elif archive.startswith(DICTIONARY_MAGIC, offset):
                decompressor = _make_decompressor(
                    archive[offset + 8 : end], max_record_bytes
                )
        except (CorruptArchiveError, zstandard.ZstdError) as error:
            if content is None:
                next_offset = archive.find(FRAME_MAGIC, offset + 1)
                end = next_offset if next_offset >= 0 else len(archive)
            yield offset, end - offset, str(error)
        offset = end


def _find_frame_end(archive: bytes, offset: int) -> int:
    """Return the end offset of a frame by reading its headers, without decompressing it."""
    if archive[offset] & 0xF0 == EMPTY_FRAME[0] and archive.startswith(
        EMPTY_FRAME[1:4], offset + 1
    ):
        end = offset + 8 + int.from_bytes(archive[offset + 4 : offset + 8], "little")
    elif archive.startswith(FRAME_MAGIC, offset):
        frame_header = archive[offset : offset + 18]
        end = offset + zstandard.frame_header_size(frame_header)
        is_last = False
        while not is_last and end <= len(archive):
            block_header = int.from_bytes(archive[end : end + 3], "little")
            is_last = block_header & 1
            block_type = block_header >> 1 & 3
            block_size = block_header >> 3
            end += 3 + (1 if block_type == _RLE_BLOCK_TYPE else block_size)
        end += 4 * zstandard.get_frame_parameters(frame_header).has_checksum
    else:
        raise CorruptArchiveError("no frame begins here")
    if end > len(archive):
        raise CorruptArchiveError("the frame is cut off")
    return end


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise CorruptArchiveError(f"the frame declares more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _make_decompressor(
    dictionary_data: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if dictionary_data.startswith(FRAME_MAGIC):
        dictionary_data = _decompress_frame(
            zstandard.ZstdDecompressor(), dictionary_data, max_bytes
        )
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary_data)
    )


def _check_digest(fields: Mapping[str, str], field_name: str, content: bytes) -> None:
    """Verify a Base32 or hexadecimal digest. Missing digests and unsupported algorithms are skipped."""
    algorithm, _, expected = fields.get(field_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise CorruptArchiveError(f"{field_name} does not match")
