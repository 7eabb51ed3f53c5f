"""Column expressions for rates, exact monetary arithmetic and log-odds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from medlattice.functions.columns import ColumnOrName, as_column

MONEY = "decimal(28,2)"


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as an unrounded percentage of ``denominator``, or null if ``denominator`` is 0."""
    return ratio(as_column(numerator).cast("double") * 100, denominator)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert dollars to whole cents, which a double represents exactly."""
    return (as_column(amount) * 100).cast("double")


def money_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return one amount as a percentage of another. Dividing in cents gives the double nearest the exact rate."""
    return percent(to_cents(numerator), to_cents(denominator))


def zero_if_null(value: ColumnOrName) -> Column:
    return F.coalesce(as_column(value), F.lit(0))


def money_sum(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Return the exact sum of ``amount``, optionally filtered by ``where``, or 0 if there are no values to sum."""
    filtered_amount = (
        as_column(amount) if where is None else F.when(where, as_column(amount))
    )
    return zero_if_null(F.sum(filtered_amount)).cast(MONEY)


def sigmoid(log_odds: ColumnOrName) -> Column:
    return 1 / (1 + F.exp(-as_column(log_odds)))
