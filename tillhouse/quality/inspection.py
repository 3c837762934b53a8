"""Read-only helpers for inspecting the contents of a warehouse."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.layout import COUNT, TEXT, ZONES
from tillhouse.operators.frames import (
    as_schema,
    create_df_from_values,
    create_empty_df,
    union_by_name,
)
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse

ShowFn = Callable[[str, DataFrame], None]

_INVENTORY_COLUMNS = {
    "zone": TEXT,
    "table_name": TEXT,
    "zone_state": TEXT,
    "row_count": COUNT,
    "column_count": "int",
    "sample_count": "int",
}


def print_table(title: str, rows: DataFrame, limit: int = 100) -> None:
    print(title)
    rows.show(limit, truncate=40)


def preview(table: Table, count: int, columns: Sequence[str] = ("*",)) -> DataFrame:
    """Return up to ``count`` arbitrary rows of a table. Spark stops scanning at the limit."""
    return table.read().select(*columns).limit(count)


def build_inventory(
    warehouse: Warehouse,
    zones: Sequence[str] = ZONES,
    sample_size: int = 3,
    show: ShowFn = print_table,
) -> DataFrame:
    """Show a sample of every table found in the zones, and return one row per table with its size.

    A zone without tables gets one row with the state ``empty``, or ``missing`` if it doesn't exist.
    """
    inventory_dfs = [create_empty_df(warehouse.spark, as_schema(_INVENTORY_COLUMNS))]
    for zone_name in zones:
        zone = warehouse.zone(zone_name)
        table_names = zone.table_names()
        for name in table_names:
            show(f"{zone_name}.{name}", preview(zone[name], sample_size))
            inventory_dfs.append(
                _build_inventory_row(zone_name, name, zone[name].read(), sample_size)
            )
        if not table_names:
            state = F.lit("empty" if zone.exists() else "missing").alias("zone_state")
            inventory_dfs.append(
                create_df_from_values(warehouse.spark, "zone", [zone_name]).select(
                    "zone", state
                )
            )
    return union_by_name(inventory_dfs)


def _build_inventory_row(
    zone_name: str, table_name: str, df: DataFrame, sample_size: int
) -> DataFrame:
    return df.agg(
        F.lit(zone_name).alias("zone"),
        F.lit(table_name).alias("table_name"),
        F.lit("ok").alias("zone_state"),
        F.count("*").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        F.least(F.count("*"), F.lit(sample_size)).cast("int").alias("sample_count"),
    )
