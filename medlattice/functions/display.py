"""Format values as display strings for reports. Nulls are preserved."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlattice.functions.arithmetic import to_cents
from medlattice.functions.columns import ColumnOrName, as_column

_CENTS_PER_MILLION = 1e8


def _format_number(value: ColumnOrName, pattern: str) -> Column:
    # Unlike format_string, format_number applies half-even rounding to the exact binary value: 0.35 becomes 0.3.
    return F.call_function("format_number", as_column(value), F.lit(pattern))


def percent_text(rate: ColumnOrName) -> Column:
    """Format a percentage with one decimal place, e.g. ``48.3%``."""
    return F.concat(_format_number(rate, "0.0"), F.lit("%"))


def whole_percent_text(rate: ColumnOrName) -> Column:
    """Format a percentage with no decimal places, e.g. ``48%``."""
    return F.concat(_format_number(rate, "0"), F.lit("%"))


def dollars_text(dollars: ColumnOrName) -> Column:
    """Format an amount in whole dollars, e.g. ``$3,450``."""
    return F.concat(F.lit("$"), _format_number(dollars, "#,##0"))


def format_change(
    change: ColumnOrName, formatter: Callable[[Column], Column]
) -> Column:
    """Format a signed change, e.g. ``+3%`` or ``-15 days``. The sign is kept even if the magnitude displays as 0."""
    return F.concat(
        F.when(as_column(change) < 0, "-").otherwise("+"), formatter(F.abs(change))
    )


def millions_text(dollars: ColumnOrName) -> Column:
    """Format an amount in millions of dollars, e.g. ``$2.5M``."""
    return F.concat(
        F.lit("$"),
        _format_number(to_cents(dollars) / _CENTS_PER_MILLION, "0.0"),
        F.lit("M"),
    )


def count_text(count: ColumnOrName) -> Column:
    """Format a count with thousands separators, e.g. ``8,500``."""
    return F.format_number(count, 0)


def format_integer(value: ColumnOrName) -> Column:
    """Format a value as an integer, truncating toward zero: 32.9 becomes ``32``."""
    return as_column(value).cast("bigint").cast("string")


def days_text(days: ColumnOrName) -> Column:
    """Format a number of days, truncating toward zero, e.g. ``32 days``."""
    return F.concat(format_integer(days), F.lit(" days"))


def month_text(day: ColumnOrName) -> Column:
    """Format a date as month and year, e.g. ``Jul 2025``."""
    return F.date_format(day, "MMM yyyy")


def probability_text(probability: ColumnOrName) -> Column:
    """Format a probability with three decimal places, e.g. ``0.085``."""
    return _format_number(probability, "0.000")


def format_report(
    report: DataFrame, formatters: Mapping[str, Callable[[ColumnOrName], Column]]
) -> DataFrame:
    """Replace each column named in ``formatters`` with its display string."""
    return report.withColumns(
        {name: formatter(name) for name, formatter in formatters.items()}
    )
