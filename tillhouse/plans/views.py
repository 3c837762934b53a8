"""Publish gold tables as catalog views for BI tools and sessions without this library.

Each view references a snapshot of its table's files. Publishing therefore copies no data and swaps
each table atomically. Later loads are not visible to readers until the views are republished.
"""

from collections.abc import Sequence

from tillhouse.functions.columns import quoted
from tillhouse.sources.keyed import IS_ROW, REVISION, SUPERSEDES, KeyedTable
from tillhouse.sources.table import Part, Table
from tillhouse.sources.warehouse import Warehouse


def _parquet_relation_sql(table: Table, parts: Sequence[Part]) -> str:
    """Return a SQL relation over the Parquet files of the given parts."""
    if not parts:
        null_columns = (
            f"NULL::{c.dataType.simpleString()} AS {quoted(c.name)}"
            for c in table.schema
        )
        return f"(SELECT {', '.join(null_columns)} LIMIT 0)"
    folders = ",".join(part.folder for part in parts)
    return "parquet." + quoted(f"{table.location.full_uri()}/{{{folders}}}")


def current_rows_sql(table: Table) -> str:
    """Build a Spark SQL query that reads exactly the table's current rows from plain Parquet."""
    version = table.version()
    columns = ", ".join(map(quoted, version.schema.names))
    base_sql = _parquet_relation_sql(table, version.parts)
    if not isinstance(table, KeyedTable) or not (
        pending_parts := table.pending_parts()
    ):
        return f"SELECT {columns} FROM {base_sql}"

    key = quoted(table.key)
    revisions_sql = _parquet_relation_sql(table.revisions, pending_parts)
    return f"""SELECT {columns} FROM (
    SELECT {columns}, 0 AS {REVISION} FROM {base_sql}
    UNION ALL
    SELECT {columns}, {REVISION} FROM {revisions_sql} WHERE {IS_ROW}
) LEFT ANTI JOIN (
    SELECT {key} AS _key, max({REVISION}) AS _latest FROM {revisions_sql} WHERE {SUPERSEDES} GROUP BY 1
) ON {key} = _key AND {REVISION} < _latest"""


def create_gold_views(warehouse: Warehouse, database: str) -> list[str]:
    """Create or replace a ``<database>.<table>`` view in the Spark catalog for each gold table.

    Returns the SQL statements so that a session with a different catalog can run them too.
    """
    database_location = (warehouse.root / "published").full_uri().replace("'", r"\'")
    statements = [
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION '{database_location}'"
    ]
    for name in warehouse.gold.table_names():
        query = current_rows_sql(warehouse.gold[name])
        statements.append(
            f"CREATE OR REPLACE VIEW {quoted(database)}.{quoted(name)} AS {query}"
        )
    for statement in statements:
        warehouse.spark.sql(statement)
    return statements
