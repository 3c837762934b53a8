"""Streaming alerts for unfinished, failed or slow load steps, and for new VIP customers.

Neither uses Spark's per-key state, which would send all rows of a hot key, such as a guest account,
through a single task.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.columns import first_matching_label
from tillhouse.functions.money import amount_or_zero
from tillhouse.functions.times import seconds_between
from tillhouse.layout import COUNT, FAILED, STEP_ALERTS
from tillhouse.operators.dedup import distinct_ids, first_per_key
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup_join, filter_by_keys
from tillhouse.operators.ordered import running_sum, with_running_aggregates
from tillhouse.plans.facts import ARRIVAL_ORDER
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import update_running_totals, start_stream

VIP_ALERTS = "vip_alerts"


def step_alerts(calls: DataFrame, slow_after_seconds: int) -> DataFrame:
    """Return unfinished, failed or slow executions, pairing each first START with the next END."""
    key = "execution_id"
    call_type = F.col("call_type")
    starts_df = first_per_key(
        calls.filter(call_type == "START"), [key], ["call_no"]
    ).select(
        key,
        "batch_id",
        "process_name",
        F.col("called_at").alias("started_at"),
        F.col("call_no").alias("start_no"),
    )
    ends_df = (
        lookup_join(
            calls.filter(call_type == "END"), starts_df.select(key, "start_no"), key
        )
        .filter(F.col("call_no") > F.col("start_no"))
        .select(
            key,
            "call_no",
            "status",
            "error_message",
            F.col("called_at").alias("ended_at"),
        )
    )
    alert_conditions = {
        "never_ended": F.isnull("call_no"),
        "failed": F.col("status") == FAILED,
        "slow": seconds_between("started_at", "ended_at") > slow_after_seconds,
    }
    return (
        starts_df.join(first_per_key(ends_df, [key], ["call_no"]), key, "left")
        .withColumn("alert", first_matching_label(alert_conditions))
        .filter(F.col("alert").isNotNull())
        .select(
            key,
            "batch_id",
            "process_name",
            "started_at",
            "ended_at",
            "alert",
            "error_message",
        )
    )


def start_step_alerts(
    warehouse: Warehouse,
    calls: DataFrame,
    every: str | None = None,
    slow_after_seconds: int = 300,
) -> StreamingQuery:
    """Maintain the audit table ``step_alerts``, re-evaluating executions that have new log calls.

    A step is reported as ``never_ended`` until its END call arrives. Calls are stored sorted by
    execution id, so a small batch only reads a few Parquet pages to find earlier calls.
    """
    calls_table = warehouse.raw["log_calls"]
    alerts_table = warehouse.audit[STEP_ALERTS]

    def update_alerts(batch_df: DataFrame, label: str) -> None:
        calls_table.append(batch_df.sortWithinPartitions("execution_id"), label)
        affected_ids_df = distinct_ids(batch_df, "execution_id")
        history_df = materialize(
            filter_by_keys(calls_table.read(), affected_ids_df, "execution_id")
        )
        alerts_table.revise(
            affected_ids_df, step_alerts(history_df, slow_after_seconds)
        )

    return start_stream(
        warehouse, STEP_ALERTS, calls, update_alerts, every, [calls_table, alerts_table]
    )


def _find_first_threshold_crossings(
    changes_df: DataFrame, threshold: Decimal
) -> DataFrame:
    """Return each customer's first row where the running ``total_spend`` reaches the threshold."""
    running_totals_df = with_running_aggregates(
        changes_df,
        ["customer_id"],
        ARRIVAL_ORDER,
        spent=running_sum("total_spend"),
        seen=running_sum("rows_seen"),
    )
    qualifying_df = running_totals_df.filter(F.col("spent") >= threshold).select(
        "customer_id",
        "row_no",
        "arrived_at",
        amount_or_zero("spent").alias("total_spend"),
        F.col("seen").alias("rows_seen"),
    )
    return first_per_key(
        qualifying_df.dropna(subset="row_no"), ["customer_id"], ARRIVAL_ORDER
    )


def start_vip_alerts(
    warehouse: Warehouse,
    orders: DataFrame,
    every: str | None = None,
    threshold: Decimal = Decimal("1000.00"),
) -> StreamingQuery:
    """Append a row to gold ``vip_alerts`` when a customer's spend first reaches ``threshold``."""
    key = "customer_id"
    alerts_table = warehouse.gold[VIP_ALERTS]

    def append_alerts(batch_df: DataFrame, label: str) -> None:
        increments_df = batch_df.dropna(subset=key).select(
            key,
            *ARRIVAL_ORDER,
            amount_or_zero("total_amount").alias("total_spend"),
            F.lit(1).cast(COUNT).alias("rows_seen"),
        )
        spend_table = warehouse.state["customer_spend"]
        totals = update_running_totals(
            spend_table, increments_df.drop(*ARRIVAL_ORDER), [key], label
        )
        # Prior totals have a null arrival time, so they sort first in each customer's running sum.
        changes_df = union_by_name(
            [
                totals.before.join(distinct_ids(batch_df, key), key, "left_semi"),
                increments_df,
            ]
        )
        if alerts_table.exists():
            changes_df = lookup_join(
                changes_df,
                alerts_table.read().select(key),
                key,
                "left_anti",
                profile=increments_df,
            )
        alerts_table.append(_find_first_threshold_crossings(changes_df, threshold))

    return start_stream(
        warehouse, VIP_ALERTS, orders, append_alerts, every, [alerts_table]
    )
