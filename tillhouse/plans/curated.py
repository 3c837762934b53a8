"""Shared helpers for dimension and fact steps: read raw inputs and merge into curated tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.layout import Source
from tillhouse.operators.frames import as_schema, create_empty_df, union_by_name
from tillhouse.operators.merge import get_changed_rows
from tillhouse.plans.lineage import ATTRIBUTES_CHANGED_AT, BatchStamp, business_columns
from tillhouse.plans.run import StepRun
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse


def read_raw_inputs(
    warehouse: Warehouse, sources: Sequence[Source], feeds: Feeds | None = None
) -> dict[Source, DataFrame]:
    """Open all inputs up front, so that a missing input fails before any table is modified."""
    if feeds is None:
        return {source: warehouse.raw[source.name].read() for source in sources}
    return {source: feeds[source.name]() for source in sources}


def read_new_raw_rows(
    warehouse: Warehouse, step: StepRun, table_name: str
) -> DataFrame | None:
    """Return raw rows added since the step last succeeded, or None if the table is unchanged."""
    table = warehouse.raw[table_name]
    if not table.changed_since(step.since):
        return None
    return step.unprocessed(table, "ingestion_timestamp")


def get_or_create_curated_table(warehouse: Warehouse, source: Source) -> Table:
    """Return the source's curated table, creating an empty one if it does not exist."""
    table = warehouse.curated[source.curated]
    if not table.exists():
        empty_df = create_empty_df(warehouse.spark, as_schema(source.columns))
        table.create(BatchStamp().curated(empty_df, source).schema)
    return table


def get_comparison_columns(source: Source, *dfs: DataFrame) -> list[str]:
    return sorted({name for df in dfs for name in business_columns(df)} - {source.key})


def merge_into(
    warehouse: Warehouse,
    source: Source,
    incoming_df: DataFrame,
    version_columns: Sequence[str],
) -> int:
    """Upsert rows with lineage columns by source key. Only changed rows are written and counted."""
    table = get_or_create_curated_table(warehouse, source)
    tracked_columns = {}
    if source.traits:
        incoming_df = incoming_df.withColumn(
            ATTRIBUTES_CHANGED_AT, F.col("transformation_timestamp")
        )
        tracked_columns = {ATTRIBUTES_CHANGED_AT: source.traits}
    target_df = union_by_name(
        [create_empty_df(warehouse.spark, as_schema(source.columns)), table.read()]
    )
    comparison_columns = get_comparison_columns(source, target_df, incoming_df)
    return table.upsert(
        get_changed_rows(
            target_df,
            incoming_df,
            source.key,
            version_columns,
            comparison_columns,
            tracked_columns,
        )
    )
