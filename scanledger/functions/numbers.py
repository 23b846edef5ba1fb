"""Numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanledger.functions.text import ColumnOrName, as_column


def percent_complete(done: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `done` as a percentage of `total`, rounded half up to two decimals, or null if `total` is 0.

    Uses decimal arithmetic because doubles round 23 out of 160 to 14.37 instead of 14.38.
    """
    percentage = F.try_divide(as_column(done).cast("decimal(19,0)") * 100, total)
    return F.round(percentage, 2).cast("decimal(5,2)")


def null_to_zero(number: ColumnOrName) -> Column:
    return F.coalesce(number, F.lit(0))


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(number)
    return F.when(F.abs(number) < float("inf"), number)
