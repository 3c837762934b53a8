"""Write and read web archives (WARC 1.1, ISO 28500) with one gzip member per record.

The reader is splittable: each task takes a byte range, finds the first valid gzip member in it, and
reads the records that start in that range. A large archive is read in parallel without an index.
"""

import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from datetime import datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import utc_now
from tillhouse.llm import shards
from tillhouse.llm.documents import encode_utf8
from tillhouse.llm.gzip_members import (
    CorruptRange,
    CorruptArchiveError,
    GzipMember,
    GzipMemberScanner,
)
from tillhouse.llm.stages import stored
from tillhouse.llm.tasks import map_partition_rows

# The standard WARC profile for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")

_RECORD_SCHEMA = (
    "path string, offset long, record_type string, record_id string, url string, date string, "
    "page_id long, refers_to long, payload_bytes long, payload_digest string, payload binary"
)
_DAMAGED_RECORD = ("damaged", *[None] * 8)


def _format_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _fields(raw_headers: bytes) -> dict[str, str]:
    """Parse the header fields after the start line into a dict keyed by lowercase name."""
    lines = _HEADER_CONTINUATION.sub(" ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    pairs = (line.partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _response_id(archive: str, page_id: int, digest: str) -> str:
    """Build a deterministic record ID, so revisit records in other tasks can reference it."""
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{archive}#{page_id}-{digest}')}>"


def format_record(page: tuple, archive: str, date: str) -> bytes:
    """Serialize a page as a response record, or a revisit record with only the HTTP headers."""
    page_id, url, payload, digest, original_id = page
    is_revisit = original_id is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    can_be_revisited = not is_revisit and page_id is not None
    record_id = (
        _response_id(archive, page_id, digest)
        if can_be_revisited
        else f"<{uuid4().urn}>"
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _response_id(archive, original_id, digest) if is_revisit else None
        ),
        "WARC-Truncated": "length" if is_revisit else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": original_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def parse_records(content: bytes) -> Iterator[tuple]:
    """Parse a gzip member's records (usually one). See :func:`read_records` for the columns."""
    start = 0
    while start < len(content):
        header_end = content.find(_BLANK_LINE, start)
        headers = _fields(content[start:header_end])
        block_start = header_end + len(_BLANK_LINE)
        length = _parse_int(headers.get("content-length"))
        if (
            header_end < 0
            or length is None
            or not 0 <= length <= len(content) - block_start
        ):
            raise CorruptArchiveError("a record's length is missing or wrong")
        payload = content[block_start : block_start + length]
        http_headers = b""
        start = block_start + length + len(_BLANK_LINE)

        if headers.get("content-type", "").startswith("application/http"):
            http_headers, _, payload = payload.partition(_BLANK_LINE)
        size = len(payload)
        if headers.get("warc-type") == "revisit":
            payload = None
            size = _parse_int(_fields(http_headers).get("content-length"))
        yield (
            *map(
                headers.get,
                ("warc-type", "warc-record-id", "warc-target-uri", "warc-date"),
            ),
            _parse_int(headers.get("page-id")),
            _parse_int(headers.get("refers-to-page-id")),
            size,
            headers.get("warc-payload-digest"),
            payload,
        )


def _salvage_records(segment: GzipMember | CorruptRange) -> Iterator[tuple]:
    """Yield the readable records, followed by a ``damaged`` marker if the rest is corrupt."""
    if isinstance(segment, GzipMember):
        with suppress(CorruptArchiveError):
            yield from parse_records(segment.content)
            return
    yield _DAMAGED_RECORD


def _mark_duplicate_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``original``: the ID of the page that a row duplicates, or null for a response."""
    df = pages.select(
        F.col("page_id").cast("long"), "url", encode_utf8("html").alias("payload")
    )
    df = df.withColumn("digest", F.sha2("payload", 256))
    by_digest = df.filter(F.length("payload") >= min_bytes).groupBy("digest")
    duplicates = by_digest.agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")
    ).filter("n > 1")
    # With both sides materialized, Spark can broadcast a small side or split a skewed partition.
    joined = df.join(stored(duplicates.drop("n")), "digest", "left")
    return joined.select(*df.columns, F.nullif("first", "page_id").alias("original"))


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
) -> None:
    """Write one WARC record per row from ``page_id``, ``url`` and ``html``, timestamped in UTC.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    ID is written as a response and the others as revisits of it. Rows that share that ID are all
    responses, and a row with a null ID is never a revisit target. Null HTML becomes an empty
    payload, a null URL becomes ``about:blank``, and invalid URI characters are percent-encoded.
    The writer rolls over to a new archive once the current one reaches ``archive_bytes``.
    """
    folder = shards.prepare_folder(pages.sparkSession, folder)
    date = f"{captured_at or utc_now():%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard_index, first_row in enumerate(rows):
            name = shards.make_shard_name(shard_index, ".warc.gz")
            length = 0
            with shards.create(f"{folder}/{name}") as out:
                for page in chain([first_row], rows):
                    length += out.write(
                        zlib.compress(format_record(page, folder, date), wbits=31)
                    )
                    if length >= archive_bytes:
                        break
            yield name, length

    files = map_partition_rows(
        _mark_duplicate_payloads(pages, min_revisit_bytes),
        write_partition,
        "name string, length long",
    )
    shards.commit_manifest(files, folder)


def list_written_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` and ``length`` of each archive committed by :func:`write_archives`."""
    return shards.read_manifest(spark, folder)


def find_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``path`` and ``length`` of external archives matching a path or glob pattern."""
    files = spark.read.format("binaryFile").load(pattern)
    return files.select("path", "length")


def read_records(
    archives: DataFrame, split_bytes: int = 32 << 20, salvage: bool = False
) -> DataFrame:
    """Read all records from the archives, assigning each to the input split it starts in.

    Returns ``path``, ``offset``, ``record_type``, ``record_id``, ``url``, ``date``, ``page_id``,
    ``refers_to`` (the original page ID), ``payload_bytes``, ``payload_digest`` (hex) and
    ``payload``. Revisit records have no payload, so their size and SHA-256 come from their headers.

    A corrupt archive fails the job by default. With ``salvage``, each corrupt byte range becomes
    one row of type ``damaged`` with only its path and offset, and the surrounding records are still
    returned. Errors within 64 KiB of each other are merged into one range.
    """

    def read_partition(splits: Iterator[tuple]) -> Iterator[tuple]:
        for path, start in splits:
            with shards.open_for_seeking(path) as file:
                scanner = GzipMemberScanner(file, b"WARC/")
                try:
                    for segment in scanner.owned(start, start + split_bytes, salvage):
                        for record in (
                            _salvage_records(segment)
                            if salvage
                            else parse_records(segment.content)
                        ):
                            yield path, segment.offset, *record
                except CorruptArchiveError as error:
                    raise CorruptArchiveError(f"{path}: {error}") from error

    split_offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = archives.filter("length > 0").select("path", F.explode(split_offsets))
    header_digest = F.nullif(
        F.regexp_extract("payload_digest", "^sha256:([0-9a-f]{64})$", 1), F.lit("")
    )
    records = map_partition_rows(
        shards.repartition_work(splits), read_partition, _RECORD_SCHEMA
    )
    return records.withColumn(
        "payload_digest", F.coalesce(F.sha2("payload", 256), header_digest)
    )
