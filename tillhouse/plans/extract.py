"""Extract source data into the raw layer, from full CSV exports or incremental feeds."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame

from tillhouse.audit.sources import SourceWatermarkStore, newest_arrival
from tillhouse.layout import (
    INITIAL_WATERMARK,
    COUNT,
    EXTRACT,
    KEYED_SOURCES,
    ORDER_LINES,
    PAYMENTS,
    SOURCE_FILES,
    SOURCES,
    TEXT,
    TIMESTAMP,
    Source,
    Step,
)
from tillhouse.operators.frames import cast_columns
from tillhouse.plans.run import LoadRun
from tillhouse.sources.csv_exports import FILE_POSITION, read_csv
from tillhouse.sources.feed_files import prune_old_files
from tillhouse.sources.feeds import Feeds, TableFeed, arrived_within
from tillhouse.sources.location import Location
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse


def raw_types(source: Source) -> dict[str, str]:
    """Return raw column types. Business dates stay strings so bad ones fail the fact step visibly."""
    types = {
        name: TEXT if dtype == TIMESTAMP else dtype
        for name, dtype in source.columns.items()
    }
    return types | {"row_no": COUNT, "arrived_at": TIMESTAMP}


def cast_to_table_schema(table: Table, rows: DataFrame) -> DataFrame:
    """Cast ``rows`` to the table's column types, regardless of which load type created it."""
    target_types = {field.name: field.dataType.simpleString() for field in table.schema}
    return cast_columns(rows, target_types)


def append_raw(table: Table, rows: DataFrame, label: str | None = None) -> int:
    return table.append(cast_to_table_schema(table, rows), label)


def extract_exports(
    run: LoadRun, folder: str, coerce: bool = False, require_all: bool = False
) -> None:
    """Overwrite each raw table with its CSV export from ``folder``.

    A missing file is skipped, or fails the step with ``require_all``. An unparseable number fails
    the step, or becomes null with ``coerce``.
    """
    warehouse = run.warehouse
    export_dir = Location(warehouse.spark, folder)

    def extract_source(source: Source) -> int:
        path = export_dir / source.file_name
        df = read_csv(warehouse.spark, path.uri, raw_types(source), coerce)
        needs_position = source in KEYED_SOURCES and "row_no" not in df.columns
        df = df if needs_position else df.drop(FILE_POSITION)
        return warehouse.raw[source.name].replace(step.stamp.raw(df, source.file_name))

    with run.step(EXTRACT) as step:
        if not export_dir.exists():
            raise FileNotFoundError(f"no such folder: {folder}")
        missing_files = [
            name for name in SOURCE_FILES if not (export_dir / name).exists()
        ]
        if missing_files and require_all:
            raise FileNotFoundError(f"no such file: {', '.join(missing_files)}")
        for name in missing_files:
            run.skip(name)
        available_sources = [
            source for source in SOURCES if source.file_name not in missing_files
        ]
        SourceWatermarkStore(warehouse).forget(
            source.name for source in available_sources
        )
        step.store(partial(extract_source, source) for source in available_sources)


def _delete_period(
    warehouse: Warehouse, source_name: str, period_filter: Column
) -> None:
    """Delete a period before re-extraction, from raw and from facts not deduplicated by key."""
    fact_tables = [
        warehouse.curated[s.curated]
        for s in (ORDER_LINES, PAYMENTS)
        if s.name == source_name
    ]
    for table in (*fact_tables, warehouse.raw[source_name]):
        if "arrived_at" in table.schema.names:
            table.replace_where(period_filter)


def extract_incremental(
    run: LoadRun, feeds: Feeds, until: datetime | None = None, logged_as: Step = EXTRACT
) -> None:
    """Append to raw each feed's rows that arrived after its watermark, up to ``until`` if given.

    A feed's watermark is its maximum stored ``arrived_at``; the step's is the maximum across feeds.
    After a manual watermark reset, rows past the watermark replace the stored ones. A feed without
    ``arrived_at`` is loaded only on the first run.
    """
    warehouse = run.warehouse
    watermark_store = SourceWatermarkStore(run.warehouse)
    new_watermarks = {}

    def append_batch(name: str, rows: DataFrame, label: str | None = None) -> int:
        return append_raw(
            warehouse.raw[name], step.stamp.raw(rows, f"{name}.csv"), label
        )

    def extract_feed(name: str) -> int:
        table, df = warehouse.raw[name], feeds[name]()
        if "arrived_at" not in df.columns:
            is_initial_load = (
                name not in watermark_store.marks and step.since == INITIAL_WATERMARK
            )
            new_watermarks[name] = INITIAL_WATERMARK
            return append_batch(name, df, "export") if is_initial_load else 0

        since, is_manual_reset, _ = watermark_store.resume_point(name)
        if (
            since == INITIAL_WATERMARK
            and name not in watermark_store.marks
            and table.parts
        ):
            # Assume exports without arrival timestamps are complete up to their load time.
            since = step.since
        if is_manual_reset:
            _delete_period(warehouse, name, arrived_within(since, None))
        if isinstance(feeds[name], TableFeed):
            df = prune_old_files(warehouse, feeds[name], since)
        row_count = append_batch(name, df.filter(arrived_within(since, until)))
        new_watermarks[name] = max(since, newest_arrival(table, step.stamp.at))
        return row_count

    with run.step(logged_as) as step:
        step.store(partial(extract_feed, name) for name in feeds)
        watermark_store.save(new_watermarks)
        step.watermark = max(new_watermarks.values(), default=step.since)
