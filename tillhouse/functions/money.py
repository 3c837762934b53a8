"""Exact arithmetic on monetary amounts. Decimal sums do not depend on how rows are partitioned."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column, first_matching_label
from tillhouse.layout import MONEY_TOTAL

CENT = Decimal("0.01")


def amount_or_zero(amount: ColumnOrName) -> Column:
    """Cast an amount to ``MONEY_TOTAL``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)


def total(amount: ColumnOrName) -> Column:
    """Sum an amount column, ignoring nulls. Return 0 if there are no values."""
    return amount_or_zero(F.sum(amount))


def count_or_zero(count: ColumnOrName) -> Column:
    """Cast a count to bigint, replacing null with 0."""
    return F.coalesce(count, F.lit(0)).cast("bigint")


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if ``denominator`` is 0 or null."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def within_tolerance(
    a: ColumnOrName, b: ColumnOrName, tolerance: Decimal = CENT
) -> Column:
    """Check whether two amounts differ by strictly less than the tolerance."""
    return F.abs(as_column(a) - as_column(b)) < F.lit(tolerance)


def classify_against_baseline(value: Column, baseline: Column) -> Column:
    """Classify a value as a ``spike`` if above twice its baseline, or a ``drop`` if below half."""
    return first_matching_label(
        {
            "no_baseline": baseline.isNull(),
            "spike": value > baseline * 2,
            "drop": value * 2 < baseline,
        },
        otherwise="normal",
    )
