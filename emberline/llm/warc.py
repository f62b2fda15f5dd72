"""Read and write Zstandard-compressed WARC web archives.

All I/O goes through Spark's built-in readers and writers, so any file system Spark supports will work
and task retries do not create duplicate output. Each file is decoded by a single task, so it must fit
in that task's memory and be smaller than 2 GB.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, islice
from string import punctuation
from urllib.parse import quote

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from emberline.llm import warc_format
from emberline.llm.arrays import batch_by_size, map_partitions
from emberline.llm.shuffles import with_group_aggregates
from emberline.llm.warc_format import CorruptArchiveError, sha1_base32
from emberline.sources.files import Folder

ARCHIVE_SUFFIX = ".warc.zst"
# File extension produced by Spark's text writer, which is used to write the archives.
_WRITER_SUFFIX = ".txt"
PAGE_FIELD = "Page-Id"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = (
    "path string, offset bigint, frame_bytes bigint, error string, record_type string, record_id string, "
    "target_uri string, refers_to_id string, payload_digest string, payload_bytes bigint, payload binary, "
    "fields map<string,string>"
)
_DICTIONARY_BYTES = 1 << 15
_TRAINING_BYTES = 1 << 20


def read_archives(
    spark: SparkSession,
    location: str,
    strict: bool = False,
    max_record_bytes: int = 1 << 30,
) -> DataFrame:
    """Read the ``.warc.zst`` files or ``write_archives`` output under ``location``, one row per record.

    ``path``, ``offset`` and ``frame_bytes`` locate the record's frame, and ``fields`` maps lowercase
    header names to values. ``payload_digest`` is the unprefixed Base32 SHA-1. A revisit record has
    its declared digest and a null payload, which ``resolve_revisits`` can look up. Empty files produce no rows.

    A corrupt frame, or one that would decompress to more than ``max_record_bytes``, produces a row with only
    its location and an ``error``, and the rest of the file is still read. With ``strict``, it fails the job.
    """
    glob_pattern = f"{{*{ARCHIVE_SUFFIX},part-*{_WRITER_SUFFIX}}}"
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=glob_pattern, recursiveFileLookup=True
    )
    decode = partial(_decode_archives, strict=strict, max_record_bytes=max_record_bytes)
    return map_partitions(
        reader.load(location).select("path", "content"), decode, _RECORD_SCHEMA
    )


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the given columns from the record that stores each row's payload.

    Non-revisit rows resolve to themselves. The struct is null for corrupt records and for revisits whose
    referenced record is missing. ``records_df`` is scanned twice, so read it from a table. An existing
    ``original`` column is replaced, and all other columns are preserved.
    """
    keyed_df = records_df.selectExpr(
        "struct(*) AS row",
        "IF(record_type = 'revisit', refers_to_id, record_id) AS original_id",
    )
    struct_fields = ", ".join(f"row.{name}" for name in columns)
    original_expr = f"first(IF(row.record_type = 'revisit', NULL, struct({struct_fields})), true) AS original"
    resolved_df = with_group_aggregates(
        keyed_df, ["original_id"], original_expr, spread_by="row.record_id", how="left"
    )
    return resolved_df.select(
        col("row").withField("original", col("original")).alias("row")
    ).select("row.*")


def write_archives(
    pages: DataFrame,
    location: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 24,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory of archives.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` is
    written as a response and the rest as revisit records. Null ids sort last, and rows tied for the
    smallest id are all responses. Null ``html`` becomes an empty payload. URLs are percent-encoded as
    needed for the header, and a null URL becomes ``about:blank``. Other columns are ignored. Each file
    holds about ``archive_bytes`` of compressed records, all dated ``captured_at`` (default: now).

    Files keep the part-file names committed by their tasks, so the driver does no per-archive work.
    Empty input produces a directory with no records.
    """
    payloads_df = pages.selectExpr(
        "page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    with_duplicates_df = with_group_aggregates(
        payloads_df.selectExpr("*", "unhex(sha1(payload)) AS digest"),
        ["digest"],
        "min(page_id) AS first_id",
        "count(*) AS copies",
        spread_by="page_id, url",
        having="copies > 1",
        how="left",
    )
    revisit_expr = f"IF(length(payload) >= {min_revisit_bytes} AND NOT page_id <=> first_id, first_id, NULL) AS revisited"
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    encode = partial(_encode_archives, date=date, archive_bytes=archive_bytes)
    archives_df = map_partitions(
        with_duplicates_df.selectExpr("page_id", "url", "payload", revisit_expr),
        encode,
        "archive binary",
    )
    # The text writer copies bytes verbatim but appends a separator to each row. Use an empty frame, which decoders skip.
    writer = archives_df.selectExpr("string(archive)").write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(location, compression="none", lineSep=warc_format.EMPTY_FRAME.decode())


def rename_archives(spark: SparkSession, location: str) -> None:
    """Rename written archives to ``.warc.zst`` for tools that require it. They remain readable during the rename."""
    Folder(spark, location).change_suffix(_WRITER_SUFFIX, ARCHIVE_SUFFIX)


def _decode_archives(
    files: Iterable[tuple], strict: bool, max_record_bytes: int
) -> Iterator[tuple]:
    for path, archive in files:
        for offset, length, record_or_error in warc_format.read_frames(
            archive, max_record_bytes
        ):
            if not isinstance(record_or_error, str):
                yield path, offset, length, None, *_record_to_row(record_or_error)
            elif strict:
                raise CorruptArchiveError(f"{path} at byte {offset}: {record_or_error}")
            else:
                yield path, offset, length, record_or_error, *[None] * 8


def _record_to_row(record: warc_format.Record) -> tuple:
    fields, payload = record
    header_values = [
        fields.get(f"warc-{name}")
        for name in ("type", "record-id", "target-uri", "refers-to")
    ]
    if fields["warc-type"] == "revisit":
        return (
            *header_values,
            fields.get("warc-payload-digest", "").partition(":")[2] or None,
            None,
            None,
            fields,
        )
    return *header_values, sha1_base32(payload), len(payload), payload, fields


def _encode_archives(
    pages: Iterable[tuple], date: str, archive_bytes: int
) -> Iterator[tuple[bytes]]:
    """Yield complete archive files that share a compression dictionary trained on the partition's first records."""
    record_batches = batch_by_size(
        (_build_page_record(*page, date) for page in pages), len, _TRAINING_BYTES
    )
    samples = list(chain.from_iterable(islice(record_batches, 1)))
    if not samples:
        return
    dictionary = _train_dictionary(samples)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    frames = map(
        compressor.compress, chain(samples, chain.from_iterable(record_batches))
    )
    for frame_batch in batch_by_size(frames, len, archive_bytes):
        yield (
            b"".join([warc_format.build_dictionary_frame(dictionary), *frame_batch]),
        )


def _train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    # Dictionary training fails with too few samples, so repeat a short list.
    training_samples = [sample[:_DICTIONARY_BYTES] for sample in samples] * -(
        -16 // len(samples)
    )
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, training_samples, k=256, d=8, f=16, split_point=1.0
    )


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_page_id: int | None,
    date: str,
) -> bytes:
    digest = sha1_base32(payload)
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_FIELD: page_id,
    }
    if original_page_id is None:
        return warc_format.serialize_record(fields, http_headers.encode() + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original_page_id, digest),
    }
    return warc_format.serialize_record(fields | revisit_fields, http_headers.encode())


def _make_record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic record ID, so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}').urn}>"
