"""Lineage columns that record each row's origin and the run that wrote it."""

from dataclasses import dataclass, field
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import time_literal, utc_now
from tillhouse.layout import CUSTOMERS, LOAD_DIMENSIONS, Source
from tillhouse.operators.merge import CHANGE_TYPE
from tillhouse.sources.csv_exports import FILE_POSITION

SOURCE_SYSTEM = "CSV_Source"
RAW_LINEAGE = ("ingestion_timestamp", "batch_id", "source_system", "source_filename")

# Sort keys for source order: by run, delivery and line. A raw table may have only some of them.
_SOURCE_ORDER = (
    "ingestion_timestamp",
    "delivered_at",
    "file_id",
    "row_no",
    FILE_POSITION,
)

# Sort keys for dimension updates. They are stored on the row to detect late-arriving updates.
EDIT_ORDER = ("modified_at", "file_id", "update_row_no")

# When an update last changed a dimension attribute used in the wide table; null if none has.
ATTRIBUTES_CHANGED_AT = "traits_changed_at"

_DOWNSTREAM_LINEAGE = (
    *("process_name", "transformation_timestamp", "aggregation_timestamp"),
    *(CHANGE_TYPE, ATTRIBUTES_CHANGED_AT),
)
METADATA_COLUMNS = frozenset(
    ("arrived_at", *RAW_LINEAGE, *_DOWNSTREAM_LINEAGE, *_SOURCE_ORDER, *EDIT_ORDER)
)


def new_id() -> str:
    return str(uuid4())


def source_order_columns(df: DataFrame) -> list[str]:
    return [name for name in _SOURCE_ORDER if name in df.columns]


def business_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in METADATA_COLUMNS]


@dataclass(frozen=True)
class BatchStamp:
    """A batch id and timestamp, generated once so they are identical across rows and task retries."""

    batch_id: str = field(default_factory=new_id)
    at: datetime = field(default_factory=utc_now)

    def raw(self, df: DataFrame, file_name: str) -> DataFrame:
        values = (
            time_literal(self.at),
            *map(F.lit, (self.batch_id, SOURCE_SYSTEM, file_name)),
        )
        return df.withColumns(dict(zip(RAW_LINEAGE, values)))

    def curated(self, df: DataFrame, source: Source | None = None) -> DataFrame:
        columns = {"batch_id": F.lit(self.batch_id)}
        if source is CUSTOMERS:
            columns["process_name"] = F.lit(LOAD_DIMENSIONS.name)
        return df.withColumns(
            columns | {"transformation_timestamp": time_literal(self.at)}
        )

    def gold(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                "batch_id": F.lit(self.batch_id),
                "aggregation_timestamp": time_literal(self.at),
            }
        )
