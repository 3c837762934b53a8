"""Load the customer and product dimensions from raw to curated, with one row per id."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import standardise_name
from tillhouse.layout import (
    COUNT,
    CUSTOMERS,
    DIMENSIONS,
    LOAD_DIMENSIONS,
    NAME_COLUMNS,
    Source,
)
from tillhouse.operators.dedup import distinct_ids, first_per_key
from tillhouse.operators.frames import (
    as_schema,
    create_empty_df,
    require_columns,
    cast_columns,
)
from tillhouse.operators.joins import filter_by_keys
from tillhouse.operators.merge import upsert
from tillhouse.plans.curated import (
    get_comparison_columns,
    get_or_create_curated_table,
    merge_into,
    read_new_raw_rows,
    read_raw_inputs,
)
from tillhouse.plans.lineage import (
    EDIT_ORDER,
    ATTRIBUTES_CHANGED_AT,
    BatchStamp,
    source_order_columns,
)
from tillhouse.plans.run import LoadRun
from tillhouse.sources.csv_exports import FILE_POSITION
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse

IS_PLACEHOLDER = "is_placeholder"


def deduplicate_dimension(export: DataFrame, source: Source) -> DataFrame:
    """Keep the entire first row per id in source order. All null ids are treated as one id."""
    export = require_columns(export, [source.key])
    deduplicated_df = first_per_key(export, [source.key], source_order_columns(export))
    return cast_columns(deduplicated_df.drop(FILE_POSITION), source.columns)


def _store(
    warehouse: Warehouse, source: Source, export: DataFrame, stamp: BatchStamp
) -> int:
    dimension_df = stamp.curated(deduplicate_dimension(export, source), source)
    return warehouse.curated[source.curated].replace(dimension_df)


def load_dimensions(
    run: LoadRun, raw_feeds: Feeds | None = None, standard_names: bool = False
) -> None:
    """Rebuild both dimensions from the raw layer, or from ``raw_feeds`` if provided.

    Values are not cleaned, except that ``standard_names`` standardises customer names.
    """
    with run.step(LOAD_DIMENSIONS) as step:
        exports = read_raw_inputs(run.warehouse, DIMENSIONS, raw_feeds)
        if standard_names:
            name_exprs = {name: standardise_name(name) for name in NAME_COLUMNS}
            exports[CUSTOMERS] = exports[CUSTOMERS].withColumns(name_exprs)
        step.store(
            partial(_store, run.warehouse, *item, step.stamp)
            for item in exports.items()
        )


def initialize_dimension(
    warehouse: Warehouse, source: Source, export: DataFrame, stamp: BatchStamp
) -> int:
    """Write the first row per non-null id as the initial dimension for later merges."""
    return _store(
        warehouse, source, export.filter(F.col(source.key).isNotNull()), stamp
    )


def _normalize_edits(edits: DataFrame, source: Source, stamp: BatchStamp) -> DataFrame:
    """Cast edits and add lineage and ordering columns. ``modified_at`` defaults to delivery time."""
    edits = cast_columns(edits, source.columns).withColumnRenamed(
        "row_no", "update_row_no"
    )
    if "modified_at" not in edits.columns:
        edits = edits.withColumn("modified_at", F.col("delivered_at"))
    if "file_id" not in edits.columns:
        edits = edits.withColumn("file_id", F.lit(None).cast(COUNT))
    return stamp.curated(edits.drop(FILE_POSITION), source)


def merge_edits(
    warehouse: Warehouse, source: Source, edits: DataFrame, stamp: BatchStamp
) -> int:
    """Upsert the latest edit per id, ordered by ``modified_at`` and then source position.

    An edit always takes precedence over an exported row, but never over a newer, already merged edit.
    """
    return merge_into(
        warehouse, source, _normalize_edits(edits, source, stamp), EDIT_ORDER
    )


def _filter_export_rows(raw_df: DataFrame) -> DataFrame:
    """Return a raw dimension table's export rows, excluding records from later file deliveries."""
    if "delivered_at" not in raw_df.columns:
        return raw_df
    return raw_df.filter(F.isnull("delivered_at")).drop("delivered_at", "file_id")


def _get_edit_dfs(
    raw_df: DataFrame | None, feed_df: DataFrame | None
) -> list[DataFrame]:
    """Return the available edits: delivered records from the raw table, then the change feed."""
    has_deliveries = raw_df is not None and "delivered_at" in raw_df.columns
    delivered_dfs = [raw_df.dropna(subset="delivered_at")] if has_deliveries else []
    return delivered_dfs if feed_df is None else [*delivered_dfs, feed_df]


def merge_dimensions(run: LoadRun) -> None:
    """Merge new raw edits into both dimensions, initializing from the exports on the first run."""
    warehouse = run.warehouse

    def merge_dimension(source: Source) -> int:
        initial_count = 0
        raw_table = warehouse.raw[source.name]
        if (
            not get_or_create_curated_table(warehouse, source).parts
            and raw_table.exists()
        ):
            initial_count = initialize_dimension(
                warehouse, source, _filter_export_rows(raw_table.read()), step.stamp
            )
        new_dfs = (
            read_new_raw_rows(warehouse, step, name) for name in source.raw_tables
        )
        merge_counts = (
            merge_edits(warehouse, source, edits, step.stamp)
            for edits in _get_edit_dfs(*new_dfs)
        )
        return initial_count + sum(merge_counts)

    with run.step(LOAD_DIMENSIONS) as step:
        step.store(partial(merge_dimension, source) for source in DIMENSIONS)


def rebuild_members(
    warehouse: Warehouse,
    source: Source,
    ids_df: DataFrame,
    predicate: Column,
    stamp: BatchStamp,
) -> int:
    """Rebuild the given members from raw rows matching ``predicate``; delete those with no rows."""

    def read_raw_rows(table_name: str) -> DataFrame | None:
        if not warehouse.raw[table_name].exists():
            return None
        return filter_by_keys(
            warehouse.raw[table_name].read().filter(predicate), ids_df, source.key
        )

    raw_df, feed_df = map(read_raw_rows, source.raw_tables)
    members_df = create_empty_df(warehouse.spark, as_schema(source.columns))
    if raw_df is not None:
        members_df = stamp.curated(
            deduplicate_dimension(_filter_export_rows(raw_df), source), source
        )
    for edits in _get_edit_dfs(raw_df, feed_df):
        edits = _normalize_edits(edits, source, stamp)
        comparison_columns = get_comparison_columns(source, members_df, edits)
        members_df = upsert(
            members_df, edits, source.key, EDIT_ORDER, comparison_columns
        )
    return get_or_create_curated_table(warehouse, source).revise(ids_df, members_df)


def get_placeholders(dimension: Table) -> DataFrame:
    """Return placeholder members whose source record has not arrived yet."""
    df = dimension.read()
    return df.filter(
        F.col(IS_PLACEHOLDER) if IS_PLACEHOLDER in df.columns else F.lit(False)
    )


def add_placeholders(
    warehouse: Warehouse, source: Source, facts_df: DataFrame, stamp: BatchStamp
) -> int:
    """Insert a placeholder for each fact id missing from the dimension, so joins keep its sales.

    The row has no attributes and is flagged ``is_placeholder`` until its first edit overwrites it.
    """
    table = get_or_create_curated_table(warehouse, source)
    missing_ids_df = distinct_ids(facts_df, source.key).join(
        table.read(), source.key, "left_anti"
    )
    placeholder_columns = {
        IS_PLACEHOLDER: F.lit(True),
        ATTRIBUTES_CHANGED_AT: F.col("transformation_timestamp"),
    }
    return table.upsert(
        stamp.curated(missing_ids_df, source).withColumns(placeholder_columns)
    )
