"""The monthly run schedule and the report date window that each run covers."""

import calendar
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col


def as_date(moment: date | str) -> date:
    """The day of a date, a datetime or an ISO text such as ``2023-09-01T00:00:00+00:00``."""
    return date.fromisoformat(str(moment)[:10])


def add_months(base_date: date, months: int) -> date:
    """Add ``months`` to a date, clamping to the last day of the resulting month."""
    year, month = divmod(base_date.year * 12 + base_date.month - 1 + months, 12)
    return date(
        year, month + 1, min(base_date.day, calendar.monthrange(year, month + 1)[1])
    )


def monthly_run_dates(first_run: date | str, last_run: date | str) -> list[date]:
    """Return every month start date between ``first_run`` and ``last_run``, inclusive."""
    start, end = as_date(first_run), as_date(last_run)
    num_months = (end.year - start.year) * 12 + end.month - start.month + 1
    month_starts = (
        add_months(start.replace(day=1), offset) for offset in range(num_months)
    )
    return [run_date for run_date in month_starts if run_date >= start]


@dataclass(frozen=True)
class ReportWindow:
    """An inclusive range of report dates."""

    start: date
    end: date

    @classmethod
    def of_run(cls, run_date: date | str) -> "ReportWindow":
        """Return the window from one calendar month before ``run_date`` through ``run_date``."""
        end = as_date(run_date)
        return cls(add_months(end, -1), end)

    def holds(self, column: str = "date_rptd") -> Column:
        """Return a predicate that checks whether ``column`` is within the window.

        The bounds are literals, so Parquet and JDBC scans can push the filter down.
        """
        return col(column).between(self.start, self.end)

    def month_starts(self) -> "ReportWindow":
        """Return the window with both bounds truncated to the first day of the month."""
        return ReportWindow(self.start.replace(day=1), self.end.replace(day=1))
