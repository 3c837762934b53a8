"""Helpers for naming and combining columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name so Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """Convert a literal column name to a Column, or return an existing Column unchanged."""
    return F.col(quoted(column)) if isinstance(column, str) else column


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none match."""
    labels = (F.when(condition, label) for label, condition in conditions.items())
    return F.coalesce(*labels, F.lit(otherwise))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions, or an empty string if none."""
    return F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conditions.items())
    )
