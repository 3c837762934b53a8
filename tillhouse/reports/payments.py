"""Payment reports by order, method and category. Payments are aggregated per order before joins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import first_matching_label
from tillhouse.functions.money import count_or_zero, amount_or_zero, safe_divide, total
from tillhouse.functions.text import lower_and_trim
from tillhouse.functions.times import truncate_to_day, truncate_to_month
from tillhouse.layout import MONEY_TOTAL
from tillhouse.operators.joins import lookup_join

_AGING_BUCKETS = (30, 60, 90)


def order_balances(headers: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row per order with its amount paid, balance and largest payment's method."""
    amount = F.col("payment_amount")
    method = F.col("payment_method")
    sort_key = F.when(
        amount.isNotNull() & method.isNotNull(), F.struct(-amount, method)
    )
    payment_totals = payments.groupBy("order_id").agg(
        F.count("*").alias("payments"),
        F.sum(amount).alias("paid"),
        F.min_by(method, sort_key).alias("main_method"),
    )
    balance = (F.col("total_amount") - amount_or_zero("paid")).cast(MONEY_TOTAL)
    state_conditions = {
        "unknown": F.isnull("total_amount"),
        "unpaid": F.isnull("payments"),
        "settled": balance == 0,
        "underpaid": balance > 0,
    }
    return headers.join(payment_totals, "order_id", "left").select(
        *headers.columns,
        count_or_zero("payments").alias("payment_count"),
        amount_or_zero("paid").alias("paid_amount"),
        balance.alias("balance"),
        "main_method",
        first_matching_label(state_conditions, otherwise="overpaid").alias(
            "payment_state"
        ),
    )


def receivables_by_age(headers: DataFrame, payments: DataFrame) -> DataFrame:
    """Sum outstanding balances by order status and aging bucket, as of the latest order date."""
    age = F.datediff(
        headers.agg(truncate_to_day(F.max("order_date"))).scalar(),
        truncate_to_day("order_date"),
    )
    buckets = {"undated": age.isNull()} | {
        f"up_to_{days}_days": age <= days for days in _AGING_BUCKETS
    }
    aging_bucket = first_matching_label(
        buckets, otherwise=f"over_{_AGING_BUCKETS[-1]}_days"
    )
    return (
        order_balances(headers, payments)
        .filter(F.col("balance") > 0)
        .withColumn("age_band", aging_bucket)
        .groupBy("status", "age_band")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(F.col("payment_state") == "unpaid").alias("unpaid_count"),
            total("balance").alias("amount_owed"),
        )
    )


def method_mix(payments: DataFrame) -> DataFrame:
    """Compute monthly receipts, refunds and share of receipts per normalized payment method."""
    amount = F.col("payment_amount")
    method = F.coalesce(lower_and_trim("payment_method"), F.lit("unknown"))
    monthly_receipts = F.sum("received").over(Window.partitionBy("payment_month"))
    return (
        payments.withColumns(
            {"payment_month": truncate_to_month("arrived_at"), "payment_method": method}
        )
        .groupBy("payment_month", "payment_method")
        .agg(
            F.count("*").alias("payment_count"),
            total(F.when(amount > 0, amount)).alias("received"),
            total(F.when(amount < 0, -amount)).alias("refunded"),
        )
        .withColumn("received_share", safe_divide("received", monthly_receipts))
    )


def allocate_payments_by_category(
    payments: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Allocate payments pro rata across their order's lines, and sum by category and method.

    Refunds and lines without a positive total are excluded. Within each order, lines are first
    aggregated by category and payments by method to avoid line-by-payment fan-out in the join.
    """
    valid_lines = lines.filter(
        (F.col("line_total") > 0) & F.col("order_id").isNotNull()
    )
    order_value = F.sum("value").over(Window.partitionBy("order_id"))
    category_shares = (
        lookup_join(
            valid_lines, products.select("product_id", "category"), "product_id", "left"
        )
        .groupBy("order_id", "category")
        .agg(F.sum("line_total").alias("value"))
        .withColumn("share", safe_divide("value", order_value))
    )
    payment_totals = (
        payments.filter(F.col("payment_amount") > 0)
        .groupBy("order_id", "payment_method")
        .agg(F.sum("payment_amount").alias("paid"))
    )
    return (
        category_shares.join(payment_totals, "order_id")
        .groupBy("category", "payment_method")
        .agg(
            F.sum(F.col("paid") * F.col("share")).alias("allocated_amount"),
            F.count("*").alias("order_count"),
        )
    )
