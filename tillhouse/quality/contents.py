"""Reports on loaded data that upstream providers can reconcile against their own records."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.audit.sources import SourceWatermarkStore
from tillhouse.functions.columns import as_column
from tillhouse.functions.money import count_or_zero, total
from tillhouse.functions.times import truncate_to_day, time_literal
from tillhouse.layout import COUNT, FACTS, SOURCES, TEXT, TIMESTAMP, Source
from tillhouse.operators.frames import (
    as_schema,
    create_empty_df,
    union_by_name,
    union_with_labels,
    cast_columns,
)
from tillhouse.plans.intake import CONFLICT_SUFFIX
from tillhouse.plans.lineage import METADATA_COLUMNS, business_columns
from tillhouse.sources.warehouse import Warehouse

_COMPLETENESS_COLUMNS = {
    "table_name": TEXT,
    "column_name": TEXT,
    "row_count": COUNT,
    "filled_count": COUNT,
    "total_length": COUNT,
}
_ORIGINAL_COLUMN_NAMES = {name + CONFLICT_SUFFIX: name for name in METADATA_COLUMNS}


def _completeness_stats(table_name: str, column_name: str) -> Column:
    column = as_column(column_name)
    stats = (
        F.lit(table_name),
        F.lit(_ORIGINAL_COLUMN_NAMES.get(column_name, column_name)),
        F.count("*"),
        F.count(column),
        count_or_zero(F.sum(F.length(column.cast(TEXT)))),
    )
    return F.struct(
        *(stat.alias(name) for stat, name in zip(stats, _COMPLETENESS_COLUMNS))
    )


def raw_column_fill(warehouse: Warehouse) -> DataFrame:
    """Report the non-null count and total value length of each business column in the raw zone."""
    stats_dfs = [create_empty_df(warehouse.spark, as_schema(_COMPLETENESS_COLUMNS))]
    for table_name in warehouse.raw.table_names():
        df = warehouse.raw[table_name].read()
        if column_stats := [
            _completeness_stats(table_name, name) for name in business_columns(df)
        ]:
            stats_dfs.append(
                df.agg(F.array(*column_stats).alias("all")).select(F.inline("all"))
            )
    return union_by_name(stats_dfs)


def read_delivered_records(
    warehouse: Warehouse, run_starts: Sequence[datetime], columns: Sequence[str] = ()
) -> DataFrame:
    """Return each raw record with its file, table and the number of the run that ingested it.

    Run numbers are derived from ``run_starts``. The ``record_id``, the given ``columns`` and
    ``amount_text`` are returned as strings.
    """
    ingested_at = F.col("ingestion_timestamp")
    run_no = sum(
        (ingested_at >= time_literal(start)).cast("int") for start in run_starts
    )

    def read_records(source: Source) -> DataFrame:
        table = warehouse.raw[source.name]
        amount_column = source.amount or "_no_amount"
        text_columns = [source.key, *columns, amount_column]
        column_types = dict.fromkeys(text_columns, TEXT) | {
            "file_id": COUNT,
            "ingestion_timestamp": TIMESTAMP,
        }
        raw_dfs = [cast_columns(table.read(), column_types)] if table.exists() else []
        df = union_by_name(
            [create_empty_df(warehouse.spark, as_schema(column_types)), *raw_dfs]
        )
        return df.select("file_id", F.lit(source.name), run_no, *text_columns).toDF(
            "file_id", "table_name", "run_no", "record_id", *columns, "amount_text"
        )

    return union_by_name(map(read_records, SOURCES))


def rows_per_delivery(
    warehouse: Warehouse, run_starts: Sequence[datetime]
) -> DataFrame:
    """Count rows and distinct ids per ingested file, along with the run that ingested it."""
    by_file = read_delivered_records(warehouse, run_starts).groupBy(
        "file_id", "table_name", "run_no"
    )
    distinct_id_count = F.count_distinct("record_id").alias("distinct_ids")
    return by_file.agg(F.count("*").alias("row_count"), distinct_id_count)


def watermark_repair_effects(
    warehouse: Warehouse,
    changes: Mapping[str, tuple[datetime, datetime]],
    next_batch_id: str,
) -> DataFrame:
    """Count rows each old watermark would have reloaded or skipped, and rows in the next batch."""
    watermarks = SourceWatermarkStore(warehouse).marks
    in_next_batch = F.col("batch_id") == next_batch_id

    def compute_effects(
        name: str, old_watermark: datetime, new_watermark: datetime
    ) -> DataFrame:
        is_after_old = F.col("arrived_at") > time_literal(old_watermark)
        return (
            warehouse.raw[name]
            .read()
            .agg(
                time_literal(old_watermark).alias("old_watermark"),
                time_literal(new_watermark).alias("new_watermark"),
                F.count_if(~in_next_batch & is_after_old).alias("would_repeat"),
                F.count_if(in_next_batch & ~is_after_old).alias("would_skip"),
                F.count_if(in_next_batch).alias("loaded_rows"),
                F.count("*").alias("row_count"),
                time_literal(watermarks[name].watermark).alias("final_watermark"),
            )
        )

    return union_with_labels(
        "table_name",
        {name: compute_effects(name, *change) for name, change in changes.items()},
    )


def rows_per_arrival_day(
    warehouse: Warehouse, sources: Sequence[Source] = FACTS
) -> DataFrame:
    """Return the raw row count and total amount per source and arrival day."""

    def aggregate_by_day(source: Source) -> DataFrame:
        by_day = (
            warehouse.raw[source.name]
            .read()
            .groupBy(truncate_to_day("arrived_at").alias("arrival_day"))
        )
        return by_day.agg(
            F.count("*").alias("row_count"), total(source.amount).alias("amount")
        )

    return union_with_labels(
        "table_name", {source.name: aggregate_by_day(source) for source in sources}
    )


def all_facts(warehouse: Warehouse) -> DataFrame:
    """Union the three fact tables, renaming each table's amount column to ``amount``."""

    def read_facts(source: Source) -> DataFrame:
        empty_df = create_empty_df(warehouse.spark, as_schema(source.columns))
        df = union_by_name([empty_df, warehouse.curated[source.curated].read()])
        return df.select(*source.columns).withColumnRenamed(source.amount, "amount")

    combined_df = union_with_labels(
        "table_name", {source.curated: read_facts(source) for source in FACTS}
    )
    return combined_df.select(*combined_df.drop("amount").columns, "amount")
