"""Product and category sales reports. Order lines are aggregated before joins where possible."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import count_or_zero, amount_or_zero, safe_divide, total
from tillhouse.functions.times import month_index, truncate_to_month
from tillhouse.operators.baskets import (
    find_frequent_itemsets,
    find_top_cooccurring_items,
)
from tillhouse.operators.dedup import top_per_key
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import (
    WindowFrame,
    as_of_join,
    running_sum,
    with_running_aggregates,
)
from tillhouse.sources.scratch import materialize


def line_metrics() -> list[Column]:
    """Return aggregate expressions for the revenue, units and count of order lines."""
    return [
        F.sum("line_total").alias("revenue"),
        F.sum("quantity").alias("units"),
        F.count("*").alias("line_count"),
    ]


def summed_line_metrics() -> list[Column]:
    """Return expressions that roll up :func:`line_metrics`, with 0 for null revenue or units."""
    return [
        total("revenue").alias("revenue"),
        count_or_zero(F.sum("units")).alias("units"),
        F.sum("line_count").alias("line_count"),
    ]


def _aggregate_by_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    return lines.groupBy("product_id").agg(*line_metrics()).join(products, "product_id")


def category_performance(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales by category and sub-category and rank by revenue. Ties share a rank."""
    subcategory_sales = materialize(
        _aggregate_by_product(lines, products)
        .groupBy("category", "sub_category")
        .agg(*summed_line_metrics())
    )
    ranks = with_running_aggregates(
        subcategory_sales.groupBy("revenue").count(),
        [],
        ["revenue"],
        higher=running_sum("count", WindowFrame.AFTER),
    )
    return lookup_join(subcategory_sales, ranks, "revenue").select(
        "category",
        "sub_category",
        F.col("revenue").alias("total_revenue"),
        "units",
        "line_count",
        (count_or_zero("higher") + 1).cast("int").alias("revenue_rank"),
    )


def best_per_category(
    lines: DataFrame, products: DataFrame, count: int = 10
) -> DataFrame:
    """Return each category's top products by revenue, with their share of category revenue."""
    product_sales = materialize(
        _aggregate_by_product(lines, products).select(
            "category",
            "product_id",
            "product_name",
            amount_or_zero("revenue").alias("revenue"),
        )
    )
    top_products = top_per_key(
        product_sales,
        ["category"],
        [F.desc("revenue"), "product_id"],
        count,
        "revenue_rank",
    )
    category_totals = product_sales.groupBy(F.col("category").alias("of")).agg(
        F.sum("revenue").alias("whole")
    )
    return top_products.join(
        category_totals, F.col("category").eqNullSafe(F.col("of"))
    ).select(
        "category",
        "revenue_rank",
        "product_id",
        "product_name",
        "revenue",
        safe_divide("revenue", "whole").alias("category_share"),
    )


def category_revenue(
    lines: DataFrame, headers: DataFrame, products: DataFrame, period: Column
) -> DataFrame:
    """Sum ``revenue`` by category and ``period``, an expression derived from the order date."""
    categorized_lines = lookup_join(
        lines, products.select("product_id", "category"), "product_id"
    )
    order_dates = headers.select("order_id", "order_date").dropna()
    return (
        lookup_join(categorized_lines, order_dates, "order_id", profile=lines)
        .groupBy("category", period)
        .agg(total("line_total").alias("revenue"))
    )


def monthly_growth(
    lines: DataFrame, headers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute month-over-month and year-over-year growth in each category's monthly revenue."""
    category_window = Window.partitionBy("category").orderBy(month_index("sales_month"))
    lagged_revenue = {
        name: F.max("revenue").over(
            category_window.rangeBetween(-lag_months, -lag_months)
        )
        for name, lag_months in {"month": 1, "year": 12}.items()
    }
    month = truncate_to_month("order_date").alias("sales_month")
    revenue = category_revenue(lines, headers, products, month)
    return revenue.select(
        "*",
        *(
            previous.alias(f"previous_{name}")
            for name, previous in lagged_revenue.items()
        ),
        *(
            safe_divide(F.col("revenue") - previous, previous).alias(f"{name}_growth")
            for name, previous in lagged_revenue.items()
        ),
    )


def compare_to_list_price(
    lines: DataFrame, headers: DataFrame, products: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compare each product's revenue with its value at the list price as of the order date.

    The price comes from the latest update at that time, falling back to ``products``. Lines that
    predate a product's first update are aggregated up front; only later ones match its updates.
    """
    price_history = updates.groupBy("product_id", "modified_at").agg(
        F.max_by("unit_price", "row_no").alias("unit_price")
    )
    snapshot_prices = products.select("product_id", "unit_price")
    initial_prices = (
        union_by_name([snapshot_prices, updates.select("product_id", "modified_at")])
        .groupBy("product_id")
        .agg(
            F.max("unit_price").alias("first_price"),
            F.min("modified_at").alias("first_edit"),
        )
    )
    valid_lines = lines.select(
        "order_id", "product_id", "quantity", "line_total"
    ).dropna()
    dated_lines = lookup_join(
        valid_lines, headers.select("order_id", "order_date").dropna(), "order_id"
    )
    priced_at = F.when(F.col("order_date") >= F.col("first_edit"), F.col("order_date"))
    sales = materialize(
        lookup_join(dated_lines, initial_prices, "product_id", profile=valid_lines)
        .groupBy("product_id", "first_price", priced_at.alias("priced_at"))
        .agg(*line_metrics())
    )
    list_price = F.when(F.isnull("edit"), F.col("first_price")).otherwise(
        F.col("edit.unit_price")
    )
    return (
        as_of_join(
            sales, price_history, ["product_id"], "priced_at", "modified_at", "edit"
        )
        .filter(list_price.isNotNull())
        .groupBy("product_id")
        .agg(
            F.sum("line_count").alias("line_count"),
            total("revenue").alias("revenue"),
            total(F.col("units") * list_price).alias("list_value"),
        )
        .withColumn("price_gap", amount_or_zero(F.col("list_value") - F.col("revenue")))
    )


def bought_together(lines: DataFrame, min_orders: int = 3, count: int = 5) -> DataFrame:
    """Return the products that most often co-occur with each product in an order."""
    return find_top_cooccurring_items(
        lines, "order_id", "product_id", min_orders, count
    ).toDF(
        "product_id",
        "pair_rank",
        "other_product_id",
        "orders_together",
        "confidence",
        "lift",
    )


def find_product_bundles(lines: DataFrame, min_orders: int = 20) -> DataFrame:
    """Find frequent product itemsets of any size that appear in at least ``min_orders`` orders."""
    return find_frequent_itemsets(lines, "order_id", "product_id", min_orders).select(
        F.array_join("items", ",").alias("product_ids"),
        F.array_size("items").alias("set_size"),
        F.col("support").alias("order_count"),
    )
