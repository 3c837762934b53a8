"""Tests for the audit trail and its diagnostics. All log entries and messages are synthetic."""

from collections import Counter
from datetime import datetime, timedelta

import pytest

from tests.comparison import collect_rows
from tillhouse.audit.failures import diagnose_failures
from tillhouse.audit.jobs import diagnose_failed_loads
from tillhouse.audit.overlaps import find_blocked_starts
from tillhouse.audit.trail import AuditTrail
from tillhouse.layout import INITIAL_WATERMARK, LOAD_FACTS
from tillhouse.sources.feeds import read_table, schema_of


def timestamp_at_minute(minute):
    return None if minute is None else datetime(2024, 1, 1) + timedelta(minutes=minute)


def make_execution_log(spark, entries):
    """Build an execution log. By default, entry n belongs to batch n and starts at minute n."""
    step_fields = {"process_name": LOAD_FACTS.name, "layer": LOAD_FACTS.layer}
    rows = [
        step_fields
        | {
            "execution_id": str(n),
            "batch_id": f"b{n}",
            "start_time": timestamp_at_minute(n),
        }
        | entry
        for n, entry in enumerate(entries)
    ]
    return spark.createDataFrame(rows, schema_of("execution_log"))


def make_watermark_writes(spark, batch_ids):
    rows = [
        (n, LOAD_FACTS.name, timestamp_at_minute(n), batch_id)
        for n, batch_id in enumerate(batch_ids)
    ]
    return spark.createDataFrame(rows, schema_of("watermark_writes"))


def test_watermark_defaults_to_initial_when_table_row_or_value_is_missing(warehouse):
    audit = AuditTrail(warehouse)
    assert audit.watermark(LOAD_FACTS) == INITIAL_WATERMARK
    assert audit.log().isEmpty() and not warehouse.root.exists()
    audit.prepare()
    assert audit.watermark(LOAD_FACTS) == INITIAL_WATERMARK
    for watermark in (timestamp_at_minute(5), timestamp_at_minute(1), None):
        audit.set_watermark(LOAD_FACTS, watermark)
        assert audit.watermark(LOAD_FACTS) == (watermark or INITIAL_WATERMARK)


def test_import_entries_is_idempotent(spark, warehouse):
    audit = AuditTrail(warehouse)
    for count in (2, 3):
        audit.prepare()
        audit.import_entries(make_execution_log(spark, [{}] * count))
    assert audit.log().count() == 3


def test_step_is_not_blocked_by_its_own_batch(spark):
    intervals = [
        ("a", 0, 100),
        ("b", 1, 30),
        ("c", 2, 20),
        ("a", 3, None),
        ("d", 30, 30),
    ]
    entries = (
        {
            "batch_id": batch_id,
            "start_time": timestamp_at_minute(start),
            "end_time": timestamp_at_minute(end),
        }
        for batch_id, start, end in intervals
    )
    blocked_df = find_blocked_starts(make_execution_log(spark, entries))
    expected = [("1", 1, 100), ("2", 2, 100), ("3", 2, 30), ("4", 1, 100)]
    assert collect_rows(
        blocked_df, "execution_id", "blocker_count", "free_at"
    ) == Counter(
        (execution_id, count, timestamp_at_minute(free_at))
        for execution_id, count, free_at in expected
    )


def test_classifies_root_cause_from_error_message(spark):
    causes_by_message = {
        "required column absent: email": ("schema", "missing_column"),
        "orders.csv: line 7 has too many fields": ("schema", "malformed_file"),
        "unreadable order_date in row 3\n  in save_watermark": (
            "data_quality",
            "unreadable_value",
        ),
        "text and numbers mixed in total_amount": ("data_quality", "mixed_types"),
        "Job aborted\nCaused by: java.lang.OutOfMemoryError": (
            "environment",
            "out_of_resources",
        ),
        "STORAGE BUSY: lock held for 9 s": ("environment", "storage_locked"),
        "no such folder: /landing": ("environment", "missing_input"),
        "permission denied: pipeline_watermark": ("audit_state", "audit_unavailable"),
        **dict.fromkeys(["clock skew", "", None], ("environment", "unrecognised")),
    }
    failures = [
        {"status": "FAILED", "error_message": message} for message in causes_by_message
    ]
    log_df = make_execution_log(spark, [*failures, {"status": "STARTED"}])
    diagnoses = (
        diagnose_failures(log_df, make_watermark_writes(spark, []))
        .orderBy("start_time")
        .collect()
    )
    assert [(row.root_cause, row.fault) for row in diagnoses] == list(
        causes_by_message.values()
    )


@pytest.mark.usefixtures("at_scale")
def test_duplicate_key_after_lost_watermark_is_classified_as_audit_state(spark):
    duplicate_key_failure = {
        "status": "FAILED",
        "error_message": "key ORD1 given twice",
    }
    log_df = make_execution_log(
        spark,
        [duplicate_key_failure, *[{"status": "SUCCESS"}, duplicate_key_failure] * 3],
    )
    writes_df = make_watermark_writes(spark, ["b1", "b1", "b5", None])
    diagnoses = diagnose_failures(log_df, writes_df).orderBy("start_time").collect()
    assert [(row.watermark_state, row.root_cause) for row in diagnoses] == [
        ("first_load", "data_quality"),
        ("saved", "data_quality"),
        ("never_saved", "audit_state"),
        ("reset", "audit_state"),
    ]


def test_every_logged_failure_is_classified_once(spark, retail_folder):
    failures_df = read_table(spark, retail_folder, "execution_log").filter(
        "status = 'FAILED'"
    )
    classified_df = diagnose_failed_loads(spark, retail_folder).filter(
        "fault <> 'unrecognised'"
    )
    assert collect_rows(classified_df, "execution_id") == collect_rows(
        failures_df, "execution_id"
    )
