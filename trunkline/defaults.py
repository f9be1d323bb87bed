"""Default dates for the standalone jobs.

These match the source snapshot of 15 February 2024. Business logic never reads the wall clock, so
rerunning a job for a past date reproduces the results for that date.
"""

from datetime import UTC, date, datetime
from typing import NamedTuple


class Period(NamedTuple):
    """An inclusive range of UTC dates."""

    first: date
    last: date

    def day_count(self) -> int:
        """Return the number of days in the period."""
        return (self.last - self.first).days + 1

    def month_starts(self) -> list[date]:
        """Return the first day of each month that overlaps the period."""
        first_month, last_month = (12 * day.year + day.month - 1 for day in self)
        return [
            date(month // 12, month % 12 + 1, 1)
            for month in range(first_month, last_month + 1)
        ]


RUN_TIME = datetime(2024, 2, 15, tzinfo=UTC)

ALARM_PERIOD = Period(date(2024, 1, 1), date(2024, 2, 7))
TICKET_PERIOD = Period(date(2023, 8, 1), date(2024, 2, 14))
REVENUE_MONTHS = Period(date(2019, 1, 1), date(2024, 1, 1))
CHURN_MONTHS = Period(date(2023, 9, 1), date(2024, 2, 1))

FIRST_HIGH_WATER_MARK = datetime(2024, 2, 8, tzinfo=UTC)
CUTOVER_TIME = datetime(2024, 2, 20, tzinfo=UTC)

FORECAST_DATE = date(2024, 2, 1)
TICKET_TRAINING_END = datetime(2024, 1, 1, tzinfo=UTC)
HOLDINGS_DATE = date(2023, 12, 1)
