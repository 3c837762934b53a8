"""The warehouse: zones of Parquet tables, stored as ``<root>/<zone>/<table>``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tillhouse.layout import TABLE_KEYS
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.location import Location
from tillhouse.sources.scratch import scratch_folder
from tillhouse.sources.table import Table


class Zone:
    """A folder of tables. ``zone[name]`` returns a table handle, even if it does not exist yet."""

    def __init__(self, location: Location):
        self.location = location

    def __getitem__(self, name: str) -> Table:
        location = self.location / name
        return (
            KeyedTable(location, TABLE_KEYS[name])
            if name in TABLE_KEYS
            else Table(location)
        )

    def exists(self) -> bool:
        return self.location.exists()

    def table_names(self) -> list[str]:
        """List the tables that exist in storage."""
        return [name for name in self.location.names() if self[name].exists()]

    def sql(
        self, statement: str, parameters: Mapping | Sequence | None = None
    ) -> DataFrame:
        """Run Spark SQL over this zone's tables, binding ``:name`` or ``?`` parameters.

        Tables are registered as temporary views only while the statement is resolved, so it never
        sees another zone's table of the same name. The caller's own views are restored afterwards.
        """
        spark = self.location.spark
        catalog = spark._jsparkSession.sessionState().catalog()
        with ExitStack() as cleanup:
            for name in self.table_names():
                if catalog.getRawTempView(name).isDefined():
                    cleanup.callback(spark.table(name).createOrReplaceTempView, name)
                cleanup.callback(spark.catalog.dropTempView, name)
                # Project to keep the view read-only: Spark allows INSERT into a bare file scan.
                self[name].read().select("*").createOrReplaceTempView(name)
            return spark.sql(statement, args=parameters)


class Warehouse:
    """The zones under one root folder. Opening a warehouse does not write to storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, str(root))
        self.raw = self.zone("raw")
        self.curated = self.zone("curated")
        self.gold = self.zone("gold")
        self.audit = self.zone("audit")
        self.quarantine = self.zone("quarantine")
        self.state = self.zone("state")

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Open the warehouse at ``root``, or by default a temporary, application-scoped one."""
        return cls(spark, root or scratch_folder(spark, "warehouse").uri)

    def zone(self, name: str) -> Zone:
        return Zone(self.root / name)
