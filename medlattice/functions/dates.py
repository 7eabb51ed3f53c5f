"""Reporting periods and calendar arithmetic."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from medlattice.functions.columns import ColumnOrName, as_column

_INTERVALS = {
    "day": "INTERVAL 1 DAY",
    "month": "INTERVAL 1 MONTH",
    "quarter": "INTERVAL 3 MONTH",
}
_FRIDAY = 4


@dataclass(frozen=True)
class Period:
    """An inclusive date range. Reports use its last day as their as-of date."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"The period ends on {self.last_day}, before it starts on {self.first_day}"
            )

    def contains(self, day: ColumnOrName) -> Column:
        return as_column(day).between(self.first_day, self.last_day)

    def last_months(self, count: int) -> "Period":
        """Return the period restricted to its last ``count`` calendar months."""
        year, month_index = divmod(
            self.last_day.year * 12 + self.last_day.month - count, 12
        )
        return Period(
            max(self.first_day, date(year, month_index + 1, 1)), self.last_day
        )

    def starts(self, unit: str) -> Column:
        """Return an array of start dates for each ``day``, ``month`` or ``quarter`` that overlaps the period."""
        start_date = (
            F.lit(self.first_day)
            if unit == "day"
            else F.trunc(F.lit(self.first_day), unit)
        )
        return F.sequence(start_date, F.lit(self.last_day), F.expr(_INTERVALS[unit]))


REPORTING_PERIOD = Period(date(2024, 1, 1), date(2025, 12, 31))


def add_business_days(day: ColumnOrName, count: int) -> Column:
    """Add ``count`` business days (Monday to Friday) to ``day``, excluding ``day`` itself. Holidays are not skipped."""
    if count < 1:
        raise ValueError("count must be at least 1")
    weekday = F.weekday(day)
    weekdays_from_monday = F.least(weekday, F.lit(_FRIDAY)) + count
    weekend_days = F.floor(weekdays_from_monday / 5).cast("int") * 2
    return F.date_add(day, weekdays_from_monday + weekend_days - weekday)
