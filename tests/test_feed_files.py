"""Tests that incremental extracts read exactly the source files that may contain new rows."""

import os
from datetime import datetime

import pytest

from tests.awkward import write_rows
from tillhouse.plans.extract import extract_incremental
from tillhouse.plans.run import LoadRun
from tillhouse.sources.feeds import build_source_feeds


@pytest.fixture
def source(tmp_path):
    folder = tmp_path / "source tables"
    folder.mkdir()
    return folder


def write_payments_file(source, name, days, written_at):
    """Write one payment per given day of March 2024 and set the file's mtime to `written_at`."""
    path = source / "src_payments.parquet" / f"{name}.parquet"
    write_rows(
        path, "src_payments", [{"arrived_at": datetime(2024, 3, day)} for day in days]
    )
    os.utime(path, (written_at, written_at))
    return path


def update_and_get_arrival_days(warehouse, source, until=None):
    feeds = build_source_feeds(warehouse.spark, str(source), "payments")
    extract_incremental(LoadRun(warehouse), feeds, until)
    return sorted(
        row.arrived_at.day for row in warehouse.raw["payments"].read().collect()
    )


def test_fully_ingested_file_is_not_reopened(warehouse, source):
    write_payments_file(source, "empty", [], written_at=50)
    ingested_file = write_payments_file(source, "first", [1, 2], written_at=100)
    write_payments_file(source, "second", [3, 5], written_at=200)
    assert update_and_get_arrival_days(
        warehouse, source, until=datetime(2024, 3, 4)
    ) == [1, 2, 3]

    # Deliberately corrupt the file so that reopening it would fail the step.
    ingested_file.write_bytes(bytes(ingested_file.stat().st_size))
    os.utime(ingested_file, (100, 100))
    write_payments_file(source, "third", [6], written_at=300)
    assert update_and_get_arrival_days(warehouse, source) == [1, 2, 3, 5, 6]


def test_backdated_and_rewritten_files_are_read(warehouse, source):
    write_payments_file(source, "first", [1], written_at=100)
    assert update_and_get_arrival_days(warehouse, source) == [1]
    write_payments_file(source, "moved in", [2], written_at=10)
    assert update_and_get_arrival_days(warehouse, source) == [1, 2]
    write_payments_file(source, "first", [1, 3], written_at=400)
    assert update_and_get_arrival_days(warehouse, source) == [1, 2, 3]
