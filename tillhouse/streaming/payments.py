"""Match a stream of orders with a stream of payments.

Spark's stream-stream join drops rows that fall behind the watermark, and emits an unpaid order only
after later rows advance it. Instead, each micro-batch is joined with the stored arrivals for its
order ids and time buckets. After every batch the result is complete for all rows received so far,
regardless of arrival order. Skewed keys are detected and split per batch.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import seconds_between, unix_seconds
from tillhouse.layout import COUNT, ORDER_PAYMENTS, UNPAID_KEY
from tillhouse.operators.dedup import distinct_ids
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import skew_join, lookup_join
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import start_stream

MATCH_WINDOW = timedelta(hours=168)

_ARRIVALS_TABLE = "order_and_payment_arrivals"
_ORDER_COLUMNS = ("row_no", "order_id", "total_amount")
_PAYMENT_COLUMNS = ("payment_method", "payment_amount")


def _compute_time_bucket(window_seconds: int, offset_seconds: int = 0) -> Column:
    """Bucket by arrival time. Buckets are twice the window, so a row's matches span at most two."""
    return F.floor(
        (unix_seconds("arrived_at") + offset_seconds) / (2 * window_seconds)
    ).cast(COUNT)


def _explode_time_buckets(window_seconds: int) -> Column:
    return F.explode(
        F.sequence(
            _compute_time_bucket(window_seconds, -window_seconds),
            _compute_time_bucket(window_seconds, window_seconds),
        )
    )


def _build_unpaid_order_key() -> Column:
    """Build a key from arrival time and order id, as rows sharing both match the same payments."""
    return F.concat_ws(" ", unix_seconds("order_arrived_at"), "order_id").alias(
        UNPAID_KEY
    )


def _union_with_stored_candidates(
    arrivals_table: Table, batch_df: DataFrame, window_seconds: int
) -> DataFrame:
    """Union the batch, flagged ``is_new``, with stored rows for its order ids in nearby buckets."""
    new_df = batch_df.withColumn("is_new", F.lit(True))
    if not arrivals_table.parts:
        return new_df
    # The date range bounds the number of buckets collected. Filtering on them enables file skipping.
    buckets = [
        bucket
        for (bucket,) in batch_df.select(_explode_time_buckets(window_seconds))
        .distinct()
        .collect()
    ]
    in_range_df = arrivals_table.read().filter(F.col("period").isin(buckets))
    stored_df = lookup_join(
        in_range_df, distinct_ids(batch_df, "order_id"), "order_id", "left_semi"
    )
    return materialize(
        union_by_name([new_df, stored_df.withColumn("is_new", F.lit(False))])
    )


def _select_orders(df: DataFrame, *extra_columns: str) -> DataFrame:
    arrival_col = F.col("arrived_at").alias("order_arrived_at")
    return df.filter("is_order").select(*_ORDER_COLUMNS, arrival_col, *extra_columns)


def _find_new_matches(df: DataFrame, window_seconds: int) -> DataFrame:
    """Return order-payment pairs with at least one new row. Stored orders join only new payments."""
    join_flags = F.when(F.col("is_new"), F.lit([True, False])).otherwise(F.lit([True]))
    orders = _select_orders(df, "period", "is_new").withColumn(
        "is_new", F.explode(join_flags)
    )
    payments = df.filter("NOT is_order").select(
        "order_id",
        _explode_time_buckets(window_seconds).alias("period"),
        "is_new",
        *_PAYMENT_COLUMNS,
        F.col("arrived_at").alias("payment_arrived_at"),
    )
    return (
        skew_join(orders, payments, ["order_id", "period", "is_new"])
        .filter(
            F.abs(seconds_between("order_arrived_at", "payment_arrived_at"))
            <= window_seconds
        )
        .select(
            *_ORDER_COLUMNS, "order_arrived_at", *_PAYMENT_COLUMNS, "payment_arrived_at"
        )
        .withColumns(
            {"is_matched": F.lit(True), UNPAID_KEY: F.lit(None).cast("string")}
        )
    )


def start_payment_matching(
    warehouse: Warehouse,
    orders: DataFrame,
    payments: DataFrame,
    every: str | None = None,
    within: timedelta = MATCH_WINDOW,
) -> StreamingQuery:
    """Append order-payment pairs that arrived at most ``within`` apart to the curated zone.

    An unmatched order row appears once, with ``is_matched`` false, until a payment matches it.
    """
    output_table = warehouse.curated[ORDER_PAYMENTS]
    arrivals_table = warehouse.state[_ARRIVALS_TABLE]
    window_seconds = int(within.total_seconds())
    events_df = union_by_name(
        [
            orders.select(*_ORDER_COLUMNS, "arrived_at", F.lit(True).alias("is_order")),
            payments.select(
                "order_id",
                *_PAYMENT_COLUMNS,
                "arrived_at",
                F.lit(False).alias("is_order"),
            ),
        ]
    ).withColumn("period", _compute_time_bucket(window_seconds))

    def match_batch(batch_df: DataFrame, label: str) -> None:
        candidates_df = _union_with_stored_candidates(
            arrivals_table, batch_df, window_seconds
        )
        matches_df = materialize(_find_new_matches(candidates_df, window_seconds))
        output_table.append(matches_df, label)

        paid_keys_df = matches_df.select(_build_unpaid_order_key()).distinct()
        new_orders_df = _select_orders(batch_df).select(
            "*", _build_unpaid_order_key(), F.lit(False).alias("is_matched")
        )
        unpaid_df = lookup_join(new_orders_df, paid_keys_df, UNPAID_KEY, "left_anti")
        stored_keys_df = (
            _select_orders(candidates_df.filter("NOT is_new"))
            .select(_build_unpaid_order_key())
            .distinct()
        )
        output_table.revise(
            stored_keys_df.join(paid_keys_df, UNPAID_KEY, "left_semi"), unpaid_df, label
        )
        arrivals_table.append(batch_df, label)

    return start_stream(
        warehouse,
        ORDER_PAYMENTS,
        events_df,
        match_batch,
        every,
        [output_table, arrivals_table],
    )
