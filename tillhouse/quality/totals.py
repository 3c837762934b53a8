"""Control totals: the rows and the money in each stored business table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import quoted
from tillhouse.functions.money import total
from tillhouse.functions.times import truncate_to_month
from tillhouse.layout import (
    CUSTOMER_STATS,
    FACTS,
    GOLD_AMOUNT_COLUMNS,
    MONEY,
    MONEY_TOTAL,
    SOURCES,
    TEXT,
)
from tillhouse.operators.frames import union_by_name, union_with_labels, cast_columns
from tillhouse.sources.warehouse import Warehouse, Zone

_TABLES = {
    "raw": {source.name: source.amount for source in SOURCES},
    "curated": {source.curated: source.amount for source in SOURCES},
    "gold": GOLD_AMOUNT_COLUMNS,
}
_AMOUNT_COLUMNS = {
    name: amount for tables in _TABLES.values() for name, amount in tables.items()
}


def control_total(zone: Zone, name: str, *figures: Column) -> DataFrame:
    """One row: a table's size, its summed money column if it has one, and any further figures."""
    rows = zone[name].read()
    money = _AMOUNT_COLUMNS[name]
    if (money, TEXT) in rows.dtypes:
        rows = cast_columns(rows, {money: MONEY})
    amount = total(money) if money in rows.columns else F.lit(None).cast(MONEY_TOTAL)
    return rows.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        amount.alias("amount"),
        *figures,
    )


def reload_totals(warehouse: Warehouse, batch_id: str | None) -> DataFrame:
    """The control totals of facts and gold, with the fact rows that carry a reload's batch id."""
    reloaded = F.count_if(F.col("batch_id") == F.lit(batch_id)).alias("reloaded_rows")
    facts = (
        control_total(warehouse.curated, source.curated, reloaded) for source in FACTS
    )
    return union_by_name(
        [*facts, *(control_total(warehouse.gold, name) for name in GOLD_AMOUNT_COLUMNS)]
    )


def published_totals(reader: SparkSession, database: str) -> DataFrame:
    """Rows and money per month of each published gold table, as any session can read them."""

    def months(name: str, amount: str) -> DataFrame:
        month = truncate_to_month(
            "last_order" if name == CUSTOMER_STATS else "order_date"
        ).alias("month")
        rows = reader.table(f"{quoted(database)}.{name}").groupBy(month)
        return rows.agg(F.count("*").alias("row_count"), total(amount).alias("amount"))

    return union_with_labels(
        "table_name",
        {name: months(name, GOLD_AMOUNT_COLUMNS[name]) for name in GOLD_AMOUNT_COLUMNS},
    )


def control_totals(warehouse: Warehouse, *zones: str) -> DataFrame:
    """The control total of every table that a load keeps in the named zones, as stored now."""
    return union_by_name(
        control_total(warehouse.zone(zone), name).select(F.lit(zone).alias("zone"), "*")
        for zone in zones
        for name in _TABLES[zone]
    )
