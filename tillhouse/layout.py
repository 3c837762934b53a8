"""Warehouse layout: zones, the five source definitions and load steps."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

TEXT = "string"
COUNT = "bigint"
TIMESTAMP = "timestamp_ntz"
MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

# Starting point for a load with no stored watermark.
INITIAL_WATERMARK = datetime(1900, 1, 1)

ZONES = ("raw", "curated", "gold", "audit", "quarantine", "state")

DAILY_SALES = "sales_summary_daily"
SALES_WIDE = "reporting_sales_wide"
CUSTOMER_STATS = "reporting_customer_stats"
ORDER_PAYMENTS = "order_payments"
UNPAID_KEY = "unpaid_key"
STEP_ALERTS = "step_alerts"

# Maps each gold table maintained by a load to the amount column summed for its control total.
GOLD_AMOUNT_COLUMNS = {
    DAILY_SALES: "total_sales",
    SALES_WIDE: "line_total",
    CUSTOMER_STATS: "total_spend",
}


@dataclass(frozen=True, eq=False)
class Source:
    """Definition of a business entity, from its delivered file to its curated table.

    ``amount`` is the monetary column summed for its control total. For dimensions, ``edits`` is the
    raw table that receives change records, and ``traits`` lists the columns denormalised into the
    wide table.
    """

    name: str
    curated: str
    key: str
    columns: Mapping[str, str]
    required: tuple[str, ...]
    amount: str | None = None
    edits: str | None = None
    traits: tuple[str, ...] = ()

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def table(self) -> str:
        """The table name in the source system."""
        return f"src_{self.name}"

    @property
    def raw_tables(self) -> tuple[str, ...]:
        return (self.name, self.edits) if self.edits else (self.name,)

    @property
    def attributes(self) -> list[str]:
        return [column for column in self.columns if column != self.key]


CUSTOMERS = Source(
    name="customers",
    curated="dim_customers",
    key="customer_id",
    columns={
        "customer_id": TEXT,
        "first_name": TEXT,
        "last_name": TEXT,
        "email": TEXT,
        "phone": TEXT,
        "city": TEXT,
        "state": TEXT,
        "segment": TEXT,
    },
    required=("customer_id", "first_name", "last_name", "email"),
    edits="customer_updates",
    traits=("first_name", "last_name", "city", "state", "segment"),
)
PRODUCTS = Source(
    name="products",
    curated="dim_products",
    key="product_id",
    columns={
        "product_id": TEXT,
        "product_name": TEXT,
        "category": TEXT,
        "sub_category": TEXT,
        "brand": TEXT,
        "unit_price": MONEY,
        "status": TEXT,
    },
    required=("product_id",),
    amount="unit_price",
    edits="product_updates",
    traits=("product_name", "category", "sub_category", "brand"),
)
ORDERS = Source(
    name="orders",
    curated="fact_orders",
    key="order_id",
    columns={
        "order_id": TEXT,
        "customer_id": TEXT,
        "order_date": TIMESTAMP,
        "status": TEXT,
        "total_amount": MONEY,
    },
    required=("order_id", "customer_id", "order_date", "total_amount"),
    amount="total_amount",
)
ORDER_LINES = Source(
    name="order_lines",
    curated="fact_order_lines",
    key="order_id",
    columns={
        "order_id": TEXT,
        "product_id": TEXT,
        "quantity": COUNT,
        "line_total": MONEY,
    },
    required=("order_id", "product_id"),
    amount="line_total",
)
PAYMENTS = Source(
    name="payments",
    curated="fact_payments",
    key="order_id",
    columns={"order_id": TEXT, "payment_method": TEXT, "payment_amount": MONEY},
    required=("order_id",),
    amount="payment_amount",
)

DIMENSIONS = (CUSTOMERS, PRODUCTS)
FACTS = (ORDERS, ORDER_LINES, PAYMENTS)
SOURCES = DIMENSIONS + FACTS
SOURCE_FILES = tuple(source.file_name for source in SOURCES)
RAW_TABLES = tuple(name for source in SOURCES for name in source.raw_tables)

# The merge key of each table whose rows are replaced by key.
TABLE_KEYS = {
    **{source.curated: source.key for source in (CUSTOMERS, PRODUCTS, ORDERS)},
    DAILY_SALES: "order_date",
    SALES_WIDE: "order_id",
    CUSTOMER_STATS: "customer_id",
    ORDER_PAYMENTS: UNPAID_KEY,
    STEP_ALERTS: "execution_id",
}

# Sources whose key should be unique. Order lines and payments only have a foreign key to orders.
KEYED_SOURCES = (CUSTOMERS, PRODUCTS, ORDERS)

NAME_COLUMNS = ("first_name", "last_name")

# Maps known upstream header aliases to canonical column names.
HEADER_RENAMES = {"client_id": "customer_id"}


class Step(NamedTuple):
    """A load step that is logged and has its own watermark."""

    name: str
    layer: str


# Load steps in execution order, with the name and layer recorded in the audit tables.
EXTRACT = Step("Extract_Source_to_Raw", "Raw")
LOAD_DIMENSIONS = Step("Load_Dimensions", "Curated")
LOAD_FACTS = Step("Load_Facts", "Curated")
AGGREGATE_GOLD = Step("Aggregate_Gold", "Gold")
STEPS = (EXTRACT, LOAD_DIMENSIONS, LOAD_FACTS, AGGREGATE_GOLD)

# File ingestion is logged as an extraction, but must not advance the source tables' watermark.
INTAKE = Step("Extract_Deliveries_to_Raw", "Raw")
WATCH = Step("Watch_Deliveries_to_Raw", "Raw")

STARTED = "STARTED"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
