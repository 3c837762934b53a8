"""Read-only reconciliation checks for a loaded warehouse."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.audit.runs import get_latest_entries
from tillhouse.audit.trail import AuditTrail
from tillhouse.functions.columns import first_matching_label
from tillhouse.functions.money import CENT, amount_or_zero, total, within_tolerance
from tillhouse.functions.times import truncate_to_day
from tillhouse.layout import (
    DAILY_SALES,
    DIMENSIONS,
    EXTRACT,
    FACTS,
    ORDERS,
    SOURCES,
    Source,
)
from tillhouse.operators.frames import (
    as_schema,
    create_empty_df,
    select_existing,
    union_by_name,
    union_with_labels,
)
from tillhouse.operators.ordered import running_count, with_running_aggregates
from tillhouse.plans.curated import read_raw_inputs
from tillhouse.plans.lineage import RAW_LINEAGE
from tillhouse.quality.inspection import ShowFn, preview, print_table
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.warehouse import Warehouse

MATCHED, MISMATCH = "MATCHED", "MISMATCH"


def reconcile_sales(warehouse: Warehouse, tolerance: Decimal = CENT) -> DataFrame:
    """Return one row comparing gold and curated sales totals. Undated orders cause a difference."""
    gold = warehouse.gold[DAILY_SALES].read().select("total_sales")
    curated = warehouse.curated[ORDERS.curated].read().select("total_amount")
    totals_match = within_tolerance("curated_total", "gold_total", tolerance)
    return (
        union_by_name([gold, curated])
        .agg(
            total("total_sales").alias("gold_total"),
            total("total_amount").alias("curated_total"),
        )
        .withColumn(
            "difference", amount_or_zero(F.col("curated_total") - F.col("gold_total"))
        )
        .withColumn(
            "verdict", first_matching_label({MATCHED: totals_match}, otherwise=MISMATCH)
        )
    )


def find_mismatched_days(daily: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the days on which the stored daily summary does not match the orders.

    Undated orders are never summarized, so they appear as one row with a null date. The differences
    sum to the difference reported by :func:`reconcile_sales`.
    """
    inputs = [
        daily.select("order_date", "total_sales", "total_orders"),
        orders.withColumns(
            {"order_date": truncate_to_day("order_date"), "row": F.lit(1)}
        ),
    ]
    mismatch_conditions = {
        "undated": F.isnull("order_date"),
        "not_in_gold": F.count("total_orders") == 0,
        "not_in_curated": F.count("row") == 0,
        "stale": (total("total_sales") != total("total_amount"))
        | (F.sum("total_orders") != F.count("order_id")),
    }
    return (
        union_by_name(inputs)
        .groupBy("order_date")
        .agg(
            total("total_sales").alias("gold_sales"),
            total("total_amount").alias("curated_sales"),
            amount_or_zero(total("total_amount") - total("total_sales")).alias(
                "difference"
            ),
            first_matching_label(mismatch_conditions).alias("problem"),
        )
        .filter(F.col("problem").isNotNull())
    )


def verify(warehouse: Warehouse, show: ShowFn = print_table) -> DataFrame:
    """Preview the gold and audit tables and return a one-row reconciliation summary."""
    for name in warehouse.gold.table_names():
        show(f"gold.{name}", preview(warehouse.gold[name], 5))
    audit = AuditTrail(warehouse)
    show("latest steps", get_latest_entries(audit.log()))
    show("watermarks", audit.watermarks())

    latest_entry = (
        get_latest_entries(audit.log(), 1)
        .select(F.struct("process_name", "status"))
        .scalar()
    )
    return reconcile_sales(warehouse).withColumns(
        {
            "latest_process": latest_entry["process_name"],
            "latest_status": latest_entry["status"],
            "watermark_count": audit.watermarks().agg(F.count("*")).scalar(),
        }
    )


def row_count_reconciliation(
    warehouse: Warehouse, feeds: Feeds | None = None
) -> DataFrame:
    """Compare raw and curated row counts per source. Only dimensions may be deduplicated by id.

    Pass ``feeds`` in place of the raw zone if curated was loaded directly from them.
    """

    def count_rows(source: Source, raw: DataFrame) -> DataFrame:
        inputs = {
            "raw_rows": raw,
            "curated_rows": warehouse.curated[source.curated].read(),
        }
        if source in DIMENSIONS:
            inputs["raw_ids"] = raw.select(source.key).distinct()
        labeled_rows = union_by_name(
            df.select(F.lit(label).alias("side")) for label, df in inputs.items()
        )
        return labeled_rows.agg(
            F.lit(source.name).alias("raw_table"),
            F.lit(source.curated).alias("curated_table"),
            *(F.count_if(F.col("side") == label).alias(label) for label in inputs),
        )

    verdict_conditions = {
        MATCHED: F.col("difference") == 0,
        "DEDUPLICATED": F.col("curated_rows") == F.col("raw_ids"),
    }
    return (
        union_by_name(
            count_rows(*raw_input)
            for raw_input in read_raw_inputs(warehouse, SOURCES, feeds).items()
        )
        .withColumn("difference", F.col("raw_rows") - F.col("curated_rows"))
        .withColumn(
            "verdict", first_matching_label(verdict_conditions, otherwise=MISMATCH)
        )
        .drop("raw_ids")
    )


def diff_against_source(warehouse: Warehouse, feeds: Feeds) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between a fact table and its source.

    This detects missing, duplicated and modified rows even when totals match. Row position, arrival
    time and lineage columns are excluded from the comparison.
    """

    def diff_table(source: Source) -> DataFrame:
        inputs = {
            "source": feeds[source.name](),
            "stored": warehouse.curated[source.curated].read(),
        }
        schema_template = create_empty_df(warehouse.spark, as_schema(source.columns))
        projected = {
            label: select_existing(df, source.columns) for label, df in inputs.items()
        }
        return (
            union_by_name([schema_template, union_with_labels("side", projected)])
            .groupBy(*source.columns)
            .agg(
                *(
                    F.count_if(F.col("side") == label).alias(f"{label}_count")
                    for label in inputs
                )
            )
            .filter("source_count != stored_count")
            .withColumnRenamed(source.amount, "amount")
        )

    diffs = union_with_labels(
        "table_name", {source.curated: diff_table(source) for source in FACTS}
    )
    trailing_cols = ("amount", "source_count", "stored_count")
    finding = first_matching_label(
        {"missing": F.col("stored_count") < F.col("source_count")}, "surplus"
    )
    return diffs.select(
        *diffs.drop(*trailing_cols).columns, *trailing_cols, finding.alias("finding")
    )


def lineage_by_run(warehouse: Warehouse, raw_table: str) -> DataFrame:
    """Count a raw table's rows by lineage and join each group to its logged extraction run.

    ``logged_rows`` covers all tables in that extraction. Rows with missing lineage, or whose run
    is not in the audit log, have a null ``run_no``.
    """
    raw = warehouse.raw[raw_table].read()
    timestamp_cols = ("arrived_at", "delivered_at", "ingestion_timestamp")
    arrival_col = next(name for name in timestamp_cols if name in raw.columns)
    lineage_stats = raw.groupBy(*RAW_LINEAGE).agg(
        F.count("*").alias("row_count"),
        F.min(arrival_col).alias("first_arrival"),
        F.max(arrival_col).alias("last_arrival"),
    )
    extractions = (
        AuditTrail(warehouse).log().filter(F.col("process_name") == EXTRACT.name)
    )
    runs = with_running_aggregates(
        extractions, [], ["start_time", "execution_id"], run_no=running_count()
    )
    return lineage_stats.join(runs, "batch_id", "left").select(
        F.col("run_no").cast("int"),
        "batch_id",
        "ingestion_timestamp",
        "source_system",
        "source_filename",
        "row_count",
        F.col("rows_processed").alias("logged_rows"),
        "first_arrival",
        "last_arrival",
    )
