"""Business reports over a folder of source tables."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillhouse.layout import CUSTOMERS, ORDER_LINES, ORDERS, PAYMENTS, PRODUCTS
from tillhouse.plans.dimensions import initialize_dimension
from tillhouse.plans.gold import publish
from tillhouse.plans.lineage import BatchStamp
from tillhouse.plans.marts import StarSchema, daily_summary, order_headers
from tillhouse.reports import accounts, customers, estimates, payments, products, sales
from tillhouse.sources.feeds import read_source, read_table
from tillhouse.sources.warehouse import Warehouse

# Pre-aggregate orders per customer so that the guest account does not skew the join.
SALES_BY_STATE_AND_SEGMENT = """
    WITH per_customer AS (
        SELECT customer_id,
               count(*) AS order_rows,
               count_if(total_amount >= :minimum) AS large_orders,
               sum(total_amount) AS sales
        FROM fact_orders
        GROUP BY customer_id
    )
    SELECT state,
           segment,
           sum(order_rows) AS order_rows,
           sum(large_orders) AS large_orders,
           CAST(coalesce(sum(sales), 0) AS DECIMAL(28, 2)) AS total_sales
    FROM per_customer JOIN dim_customers USING (customer_id)
    GROUP BY state, segment
"""


def zone_sql(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    minimum: Decimal = Decimal("100.00"),
) -> DataFrame:
    """Load orders and customers into the curated zone and run a parameterized SQL query on it."""
    warehouse = Warehouse.open(spark, root)
    stamp = BatchStamp()
    initialize_dimension(
        warehouse, CUSTOMERS, read_source(spark, folder, CUSTOMERS), stamp
    )
    warehouse.curated[ORDERS.curated].replace(
        stamp.curated(read_source(spark, folder, ORDERS))
    )
    return warehouse.curated.sql(SALES_BY_STATE_AND_SEGMENT, {"minimum": minimum})


def top_sales_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five days with the highest sales, with order and unique customer counts."""
    return sales.best_days(read_source(spark, folder, ORDERS))


def daily_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sales in date order, with a seven-day moving average and year-to-date total."""
    return sales.trend(daily_summary(read_source(spark, folder, ORDERS)))


def unusual_sales_days(spark: SparkSession, folder: str) -> DataFrame:
    """Flag outliers against a recent same-weekday baseline: promotions, closures, missing loads."""
    return sales.unusual_days(daily_summary(read_source(spark, folder, ORDERS)))


def sales_cube(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish a cube of revenue, order and customer counts by category, state and segment."""
    cube = sales.cube(StarSchema.from_tables(spark, folder))
    return publish(Warehouse.open(spark, root), "sales_cube", cube)


def product_category_performance(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish the ranking of categories and sub-categories by revenue."""
    star = StarSchema.from_tables(spark, folder)
    ranking = products.category_performance(star.lines, star.products)
    return publish(Warehouse.open(spark, root), "product_category_performance", ranking)


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """List each category's top ten products by revenue, with their share of category revenue."""
    star = StarSchema.from_tables(spark, folder)
    return products.best_per_category(star.lines, star.products)


def monthly_category_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per category."""
    star = StarSchema.from_tables(spark, folder)
    headers = order_headers(star.orders, "order_date")
    return products.monthly_growth(star.lines, headers, star.products)


def sales_at_list_price(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product's revenue with its value at the list price as of the order date."""
    star = StarSchema.from_tables(spark, folder)
    updates = read_table(spark, folder, PRODUCTS.edits)
    headers = order_headers(star.orders, "order_date")
    return products.compare_to_list_price(star.lines, headers, star.products, updates)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """List the five products most often ordered with each product, for cross-selling."""
    return products.bought_together(read_source(spark, folder, ORDER_LINES))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find all sets of products that are often ordered together, as candidates for bundles."""
    return products.find_product_bundles(read_source(spark, folder, ORDER_LINES))


def orders_with_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per order with its payment totals and outstanding balance."""
    headers = order_headers(
        read_source(spark, folder, ORDERS), "customer_id", "total_amount"
    )
    return payments.order_balances(headers, read_source(spark, folder, PAYMENTS))


def receivables_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Sum outstanding balances by aging bucket and order status, to prioritize collections."""
    orders = read_source(spark, folder, ORDERS)
    headers = order_headers(orders, "order_date", "status", "total_amount")
    return payments.receivables_by_age(headers, read_source(spark, folder, PAYMENTS))


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly receipts, refunds and share of receipts for each payment method."""
    return payments.method_mix(read_source(spark, folder, PAYMENTS))


def payments_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate payments by category and method, avoiding the wide table's double counting."""
    star = StarSchema.from_tables(spark, folder)
    return payments.allocate_payments_by_category(
        star.payments, star.lines, star.products
    )


def customer_churn_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each customer's churn risk by recency, with their median gap between order days."""
    star = StarSchema.from_tables(spark, folder)
    return customers.churn_risk(star.orders, star.customers)


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score customers by recency, frequency and spend to identify top customers for marketing."""
    star = StarSchema.from_tables(spark, folder)
    return customers.rfm_scores(star.orders, star.customers)


def cohort_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention and cumulative value for each monthly cohort of first-time buyers."""
    return customers.cohort_values(read_source(spark, folder, ORDERS))


def likely_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate accounts by fuzzy matching names within each city."""
    return accounts.find_likely_duplicates(
        StarSchema.from_tables(spark, folder).customers
    )


def link_customer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Link accounts through shared emails and phones, and compute total spend per person."""
    star = StarSchema.from_tables(spark, folder)
    return accounts.resolve_identities(star.customers, star.orders)


def approx_unique_customers(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish daily sketches and use them to estimate unique customers per day, month and year."""
    sketches = estimates.daily_customer_sketches(read_source(spark, folder, ORDERS))
    published_sketches = publish(
        Warehouse.open(spark, root), "daily_customer_sketches", sketches
    )
    return estimates.unique_customers(published_sketches)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate p50, p90 and p99 order values for each customer segment and month."""
    star = StarSchema.from_tables(spark, folder)
    return estimates.order_value_quantiles(star.orders, star.customers)


def approx_best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Find each month's most frequently ordered products, with estimated line counts."""
    return estimates.best_sellers(read_source(spark, folder, ORDER_LINES))
