"""Tests for table storage, warehouse zones and scratch directories."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.comparison import collect_rows
from tests.shuffles import get_shuffled_columns
from tillhouse.audit.trail import AuditTrail
from tillhouse.functions.times import utc_now
from tillhouse.layout import STEPS
from tillhouse.plans.views import current_rows_sql
from tillhouse.quality.inspection import build_inventory
from tillhouse.session import run_concurrently
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.scratch import (
    materialize,
    scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from tillhouse.sources.table import MissingTableError
from tillhouse.sources.upkeep import tidy


@pytest.fixture
def table(warehouse):
    return warehouse.raw["numbers"]


@pytest.fixture
def keyed(spark, warehouse):
    table = KeyedTable(warehouse.root / "keyed", "key")
    table.replace(with_bucket_key(spark.range(0, 30, 5)))
    return table


def with_bucket_key(df):
    return df.withColumn("key", F.expr("id div 10"))


def ids(df):
    return sorted(row.id for row in df.collect())


def test_read_missing_table_raises(table):
    with pytest.raises(MissingTableError):
        table.read()


def test_replace_from_same_table_preserves_earlier_snapshot(spark, table):
    table.replace(spark.range(3))
    snapshot_df = table.read()
    assert (
        table.replace(snapshot_df.filter("id > 0").withColumn("twice", F.col("id") * 2))
        == 2
    )
    assert ids(snapshot_df) == [0, 1, 2]
    assert collect_rows(table.read()) == Counter([(1, 2), (2, 4)])


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(3))
    failing_expr = F.when(F.col("id") == 99, F.raise_error("stopped")).otherwise(
        F.col("id")
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(spark.range(100).withColumn("id", failing_expr))
    assert ids(table.read()) == [0, 1, 2]


def test_append_with_same_label_overwrites_previous_batch(spark, table):
    table.append(spark.range(1))
    table.append(spark.range(1))
    table.append(spark.range(5, 8), "batch")
    table.append(spark.range(5, 7), "batch")
    assert ids(table.read()) == [0, 0, 5, 6]
    table.discard("batch")
    assert ids(table.read()) == [0, 0]


def test_append_allows_new_columns_but_rejects_type_changes(spark, table):
    table.append(spark.range(1))
    table.append(spark.sql("SELECT 'x' AS note"))
    assert collect_rows(table.read()) == Counter([(0, None), (None, "x")])
    with pytest.raises(TypeError, match="id is stored as bigint"):
        table.append(spark.sql("SELECT 'x' AS id"))


def test_incremental_read_skips_older_files(spark, table):
    table.append(spark.range(2))
    older_files = table.read().inputFiles()
    cutoff = utc_now()
    table.append(spark.range(2, 4))
    assert ids(table.read_since(cutoff)) == [2, 3]
    assert not set(older_files) & set(table.read_since(cutoff).inputFiles())


def test_revise_updates_and_deletes_keys_without_rewriting_other_rows(spark, keyed):
    original_parts, cutoff = keyed.parts, utc_now()
    assert (
        keyed.revise(
            with_bucket_key(spark.range(19, 21)), with_bucket_key(spark.range(11, 12))
        )
        == 1
    )
    assert ids(keyed.read()) == [0, 5, 11]
    assert keyed.upsert(with_bucket_key(spark.range(12, 50, 30))) == 2
    assert (ids(keyed.read()), ids(keyed.read_since(cutoff))) == (
        [0, 5, 12, 42],
        [12, 42],
    )
    assert keyed.parts[:1] == original_parts and not keyed.lost_rows_since(cutoff)
    assert ids(spark.sql(current_rows_sql(keyed))) == [0, 5, 12, 42]


@pytest.mark.usefixtures("at_scale")
def test_null_keys_do_not_skew_read_partitions(spark, keyed):
    keyed.append(spark.range(100, 8_100, numPartitions=8))
    keyed.upsert(with_bucket_key(spark.range(11, 22, 10)))
    keyed.upsert(with_bucket_key(spark.range(12, 13)))
    assert ids(keyed.read()) == [0, 5, 12, 21, *range(100, 8_100)]
    assert (
        max(collect_rows(keyed.read().select(F.spark_partition_id())).values()) < 6_000
    )


def test_compaction_preserves_data_and_replace_discards_revisions(spark, keyed):
    keyed.upsert(with_bucket_key(spark.range(11, 12)))
    cutoff = utc_now()
    keyed.compact()
    assert (ids(keyed.read()), len(keyed.parts)) == ([0, 5, 11, 20, 25], 1)
    assert not keyed.changed_since(cutoff) and not keyed.lost_rows_since(cutoff)
    keyed.upsert(with_bucket_key(spark.range(12, 13)))
    keyed.replace(with_bucket_key(spark.range(13, 14)))
    assert ids(keyed.read()) == [13]


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("stored", [0, 70_000])
def test_merging_many_revisions_shuffles_only_keys(spark, keyed, monkeypatch, stored):
    keyed.replace(with_bucket_key(spark.range(stored, numPartitions=2)))
    keyed.revise(
        with_bucket_key(spark.range(0, 70_000, 70)), spark.range(-3, 0), "without keys"
    )
    for step in (30, 50):
        keyed.upsert(with_bucket_key(spark.range(step // 10, 80_000, step)))
    expected_rows = collect_rows(keyed.read())
    written_dfs = []
    original_write = keyed._write
    monkeypatch.setattr(
        keyed, "_write", lambda df: written_dfs.append(df) or original_write(df)
    )
    keyed.fold()
    assert (collect_rows(keyed.read()), len(keyed.parts)) == (expected_rows, 1)
    assert get_shuffled_columns(*written_dfs) & {"key", "id"} == {"key"}


def test_replace_where_rewrites_only_matching_parts(spark, table):
    table.append(spark.range(3))
    table.append(spark.sql("VALUES (5L), (6L), (NULL) AS t(id)"))
    unaffected_part = table.parts[0]
    cutoff = utc_now()
    table.replace_where(F.col("id") > 5, spark.range(8, 9))
    assert collect_rows(table.read()) == Counter((n,) for n in (0, 1, 2, 5, None, 8))
    assert table.parts[0] == unaffected_part and table.lost_rows_since(cutoff)


def test_compaction_preserves_rows_and_keeps_last_batch_retryable(spark, table):
    for batch_number in range(4):
        table.append(spark.range(batch_number, 20, 10), f"batch-{batch_number}")
    table.compact()
    assert len(table.parts) == 2
    table.append(spark.range(3, 20, 10), "batch-3")
    assert ids(table.read()) == [0, 1, 2, 3, 10, 11, 12, 13]


def test_tidy_compacts_small_parts_and_skips_large_part(spark, table):
    table.append(spark.range(-1_000_000, 0))
    large_part = table.parts[0]
    for batch_number in range(35):
        table.put_records([{"id": batch_number}], f"batch-{batch_number}")
    cutoff = utc_now()
    assert len(table.parts) == 36
    tidy(table)
    assert (
        table.parts[0] == large_part
        and len(table.parts) == 3
        and not table.changed_since(cutoff)
    )
    assert ids(table.read().filter("id >= 0")) == list(range(35))


def test_watermarks_can_still_be_overwritten_after_compaction(warehouse):
    audit = AuditTrail(warehouse)
    audit.prepare()
    for step in STEPS:
        audit.set_watermark(step, datetime(2024, 1, 1))
    warehouse.audit["pipeline_watermark"].compact()
    audit.set_watermark(STEPS[0], datetime(2023, 1, 1))
    assert audit.watermarks().count() == len(STEPS)
    assert audit.watermark(STEPS[0]) == datetime(2023, 1, 1)


def test_superseded_paths_match_unreferenced_files(spark, keyed):
    keyed.upsert(with_bucket_key(spark.range(11, 12)))
    keyed.compact()
    keyed.upsert(with_bucket_key(spark.range(12, 13)))
    stale_files = {
        file
        for path in keyed.superseded_paths()
        for file in Path(path).rglob("*.parquet")
    }
    active_files = {
        Path(uri.removeprefix("file://")) for uri in keyed.read().inputFiles()
    }
    assert (
        stale_files == set(Path(keyed.location.uri).rglob("*.parquet")) - active_files
    )


def test_publishing_existing_version_raises(warehouse):
    warehouse.root.add_file("version", b"first")
    with pytest.raises(FileExistsError):
        warehouse.root.add_file("version", b"second")
    assert (warehouse.root / "version").read_bytes() == b"first"


def test_sql_is_scoped_to_zone_and_binds_parameters(spark, warehouse):
    warehouse.raw["numbers"].replace(spark.range(5))
    warehouse.gold["numbers"].replace(spark.range(10, 13))
    raw_df = warehouse.raw.sql("SELECT id FROM numbers WHERE id > :least", {"least": 2})
    gold_df = warehouse.gold.sql(
        "SELECT id FROM numbers WHERE string(id) <> ?", ["10' OR '1"]
    )
    assert (ids(raw_df), ids(gold_df)) == ([3, 4], [10, 11, 12])
    with pytest.raises(AnalysisException):
        warehouse.curated.sql("SELECT * FROM numbers")


def test_sql_preserves_existing_temp_views(spark, warehouse, table):
    table.replace(spark.range(2))
    spark.range(7, 8).createTempView("numbers")
    assert ids(warehouse.raw.sql("SELECT * FROM numbers")) == [0, 1]
    assert ids(spark.table("numbers")) == [7]
    spark.catalog.dropTempView("numbers")


def test_sql_cannot_write_to_a_table(spark, warehouse, table):
    table.replace(spark.range(2))
    with pytest.raises(AnalysisException):
        warehouse.raw.sql("INSERT OVERWRITE numbers VALUES (7)")
    assert ids(table.read()) == [0, 1]


def test_build_inventory_discovers_tables_without_modifying_storage(
    spark, warehouse, table, tmp_path
):
    table.replace(spark.range(5))
    warehouse.curated.location.make_folder()
    paths_before = set(tmp_path.rglob("*"))
    sample_counts = []
    inventory_df = build_inventory(
        warehouse,
        ["raw", "curated", "gold"],
        show=lambda _, df: sample_counts.append(df.count()),
    )
    assert set(collect_rows(inventory_df)) == {
        ("raw", "numbers", "ok", 5, 1, 3),
        ("curated", None, "empty", None, None, None),
        ("gold", None, "missing", None, None, None),
    }
    assert sample_counts == [3]
    assert set(tmp_path.rglob("*")) == paths_before


def test_materialize_writes_to_checkpoint_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = get_shared_folder(spark)
    assert files
    assert all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_scope_removes_only_directories_created_in_scope(spark):
    existing_dir = scratch_folder(spark, "before")
    with scratch_scope():
        scoped_dirs = run_concurrently(
            spark, [lambda: scratch_folder(spark, "inside")] * 2
        )
        assert all(folder.exists() for folder in scoped_dirs)
    assert not any(folder.exists() for folder in scoped_dirs)
    assert existing_dir.exists() and scratch_folder(spark, "after").exists()
