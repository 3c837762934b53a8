"""Round-trip tests for WARC archives across a range of input split sizes."""

import gzip
import random
import re
from collections import Counter
from datetime import datetime
from itertools import accumulate

import pyarrow as pa
import pytest

from tests.comparison import collect_rows
from tests.llm.corpora import PAGES_SCHEMA, make_df, generate_text
from tillhouse.llm import warc
from tillhouse.llm.gzip_members import (
    GZIP_MAGIC,
    CorruptRange,
    CorruptArchiveError,
    GzipMember,
    GzipMemberScanner,
)


def make_gzip_member(block: bytes, level: int = 6) -> bytes:
    header = (
        f"WARC/1.0\r\nwarc-type:\r\n resource\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return gzip.compress(header.encode() + block + b"\r\n\r\n", level)


def offsets(archive: bytes, split_bytes: int) -> list[int]:
    scanner = GzipMemberScanner(pa.BufferReader(archive), b"WARC/")
    starts = range(0, len(archive), split_bytes)
    return [
        member.offset
        for start in starts
        for member in scanner.owned(start, start + split_bytes)
    ]


@pytest.mark.parametrize("split", [1, 2, 7, 100, 10**6])
def test_each_member_belongs_to_one_split_despite_nested_archives(split):
    inner = make_gzip_member(b"one") + make_gzip_member(b"two")
    members = [
        make_gzip_member(b""),
        make_gzip_member(inner, 0),
        make_gzip_member(GZIP_MAGIC * 9, 0),
        make_gzip_member(gzip.compress(b"x"), 0),
    ]
    assert inner in members[1]
    starts = [sum(map(len, members[:i])) for i in range(4)]
    assert offsets(b"".join(members), split) == starts


def test_large_nested_archive_is_not_parsed_as_records():
    rng = random.Random(1)
    outer = make_gzip_member(
        b"".join(make_gzip_member(rng.randbytes(3_000)) for _ in range(60)), level=0
    )
    assert offsets(outer + make_gzip_member(b"last"), 20_000) == [0, len(outer)]


@pytest.mark.parametrize("split", [5_000, 70_000, 10**6])
@pytest.mark.parametrize("damaged_at", [0, 71_000, 150_000, -3])
def test_corrupt_archive_raises_error(split, damaged_at):
    rng = random.Random(2)
    archive = bytearray(
        b"".join(make_gzip_member(rng.randbytes(2_000)) for _ in range(100))
    )
    # Simulate corruption by flipping one byte.
    archive[damaged_at] ^= 0xFF
    with pytest.raises(CorruptArchiveError):
        offsets(bytes(archive), split)


@pytest.mark.parametrize("split", [700, 5_000, 70_000, 10**6])
@pytest.mark.parametrize(
    "stretches", [[], [(0, 0)], [(99, 99)], [(3, 3), (70, 70)], [(40, 45)]]
)
def test_salvage_yields_each_valid_member_and_corrupt_range_once(split, stretches):
    rng = random.Random(2)
    members = [make_gzip_member(rng.randbytes(2_000)) for _ in range(100)]
    starts = [0, *accumulate(map(len, members[:-1]))]
    archive = bytearray(b"".join(members))
    expected = [(GzipMember, start) for start in starts]
    for first, last in reversed(stretches):
        # Simulate corruption by flipping one byte in the first and last members of the range.
        for i in {first, last}:
            archive[starts[i] + 500] ^= 0xFF
        expected[first : last + 1] = [(CorruptRange, starts[first])]

    scanner = GzipMemberScanner(pa.BufferReader(bytes(archive)), b"WARC/")
    split_results = (
        scanner.owned(pos, pos + split, salvage=True)
        for pos in range(0, len(archive), split)
    )
    assert [
        (type(entry), entry.offset) for entries in split_results for entry in entries
    ] == expected


def test_pages_round_trip_for_any_split_size(spark, tmp_path):
    rng = random.Random(3)
    duplicate_html = generate_text(rng, 60, "cc")
    html_by_id = {
        n: duplicate_html if n % 3 == 1 else generate_text(rng, n * 5)
        for n in range(90)
    }
    pages_df = make_df(
        spark,
        [(n, f"https://a.example/{n}?q=é", html_by_id[n]) for n in html_by_id],
        PAGES_SCHEMA,
    )
    warc.write_archives(
        pages_df, str(tmp_path), datetime(2025, 1, 2), archive_bytes=10_000
    )
    archives_df = warc.list_written_archives(spark, str(tmp_path))
    assert archives_df.count() > 3

    revisit_ids = {n for n in html_by_id if n % 3 == 1} - {1}
    expected = Counter(
        (n, f"https://a.example/{n}?q=%C3%A9", "2025-01-02T00:00:00Z")
        + ((1, None) if n in revisit_ids else (None, html.encode()))
        for n, html in html_by_id.items()
    )
    for split_bytes in (301, 1 << 20):
        records_df = warc.read_records(archives_df, split_bytes)
        assert (
            collect_rows(records_df, "page_id", "url", "date", "refers_to", "payload")
            == expected
        )

    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    referenced_ids = re.findall(r"WARC-Refers-To: (\S+)", decompressed.decode())
    assert referenced_ids == [records_df.filter("page_id = 1").first().record_id] * len(
        revisit_ids
    )


def test_reads_third_party_archives(spark, tmp_path):
    multi_record_member = gzip.compress(
        gzip.decompress(make_gzip_member(b"two") + make_gzip_member(b"three"))
    )
    (tmp_path / "crawl 1.warc.gz").write_bytes(
        make_gzip_member(b"one") + multi_record_member
    )
    records_df = warc.read_records(
        warc.find_archives(spark, f"{tmp_path}/*.warc.gz"), 50
    )
    assert collect_rows(records_df, "record_type", "page_id", "payload") == Counter(
        ("resource", None, payload) for payload in (b"one", b"two", b"three")
    )


def test_salvage_emits_one_row_per_corrupt_record(spark, tmp_path):
    # Simulate a record with an overstated Content-Length and a truncated download.
    bad_length_member = gzip.compress(b"WARC/1.0\r\nContent-Length: 99\r\n\r\nshort")
    members = [
        make_gzip_member(b"one"),
        bad_length_member,
        make_gzip_member(b"two"),
        make_gzip_member(b"three")[:-9],
    ]
    (tmp_path / "cut.warc.gz").write_bytes(b"".join(members))
    records_df = warc.read_records(
        warc.find_archives(spark, str(tmp_path)), 50, salvage=True
    )
    starts = [0, *accumulate(map(len, members))]
    record_types = ["resource", "damaged"] * 2
    assert collect_rows(records_df, "offset", "record_type", "payload") == Counter(
        zip(starts, record_types, [b"one", None, b"two", None])
    )
