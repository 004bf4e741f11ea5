"""Reporting calendar: the date windows used by the metrics, derived from a single reporting date."""

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

REPORTING_DATE = date(2026, 6, 30)
ONE_DAY = timedelta(days=1)


class Span(NamedTuple):
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date


class Period(NamedTuple):
    """A named pair of dates for comparing recurring revenue."""

    name: str
    start: date
    end: date


def month_start(day: date, offset: int = 0) -> date:
    """Return the first day of the month `offset` months after `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + offset, 12)
    return date(year, month + 1, 1)


def month_end(day: date, offset: int = 0) -> date:
    """Return the last day of the month `offset` months after `day`."""
    first_day = month_start(day, offset)
    return first_day.replace(day=monthrange(first_day.year, first_day.month)[1])


def month_end_spine(start: date, end: date) -> list[date]:
    """Return the month-ends from the month of `start` through the month of `end` (always at least one)."""
    months = (end.year - start.year) * 12 + end.month - start.month
    return [month_end(start, offset) for offset in range(max(months, 0) + 1)]


def quarter_name(day: date) -> str:
    """Return the calendar quarter label for `day`, such as 'Q2 2026'."""
    return f"Q{(day.month + 2) // 3} {day.year}"


@dataclass(frozen=True)
class Calendar:
    """Date windows used by the metrics for a given reporting date."""

    as_of: date = REPORTING_DATE

    @property
    def year_ago(self) -> date:
        """The same day one year earlier; a month-end maps to a month-end."""
        end = month_end(self.as_of, -12)
        return (
            end
            if self.as_of == month_end(self.as_of)
            else end.replace(day=self.as_of.day)
        )

    @property
    def quarter_to_date(self) -> Span:
        """The range from the start of the current quarter through the reporting date."""
        return Span(month_start(self.as_of, -((self.as_of.month - 1) % 3)), self.as_of)

    @property
    def trailing_year(self) -> Span:
        """The twelve months ending on the reporting date."""
        return Span(self.year_ago + ONE_DAY, self.as_of)

    @property
    def month_ends(self) -> list[date]:
        """The thirteen month-ends that bound the last twelve months."""
        return month_end_spine(self.year_ago, self.as_of)

    @property
    def retention_periods(self) -> list[Period]:
        """The current quarter and the trailing twelve months."""
        return [
            Period(
                quarter_name(self.as_of),
                self.quarter_to_date.first - ONE_DAY,
                self.as_of,
            ),
            Period("TTM", self.year_ago, self.as_of),
        ]

    @property
    def last_twelve_months(self) -> list[date]:
        """The start dates of the twelve months ending with the reporting month."""
        return [month_start(self.as_of, offset) for offset in range(-11, 1)]

    @property
    def last_month_end(self) -> date:
        """The end of the last complete month as of the reporting date."""
        return month_end(self.as_of + ONE_DAY, -1)

    @property
    def recent_months(self) -> list[date]:
        """The last three complete months, used to evaluate recent usage."""
        return [month_start(self.last_month_end, offset) for offset in (-2, -1, 0)]

    @property
    def baseline_months(self) -> list[date]:
        """The two usage baseline months, separated from `recent_months` by a one-month gap."""
        return [month_start(self.last_month_end, offset) for offset in (-5, -4)]

    @property
    def forecast_snapshots(self) -> list[date]:
        """The last eight quarter-ends that are followed by a complete quarter, plus the reporting date."""
        open_quarter_start = Calendar(self.as_of + ONE_DAY).quarter_to_date.first
        return [
            month_end(open_quarter_start, -4 - 3 * lag) for lag in range(7, -1, -1)
        ] + [self.as_of]


@dataclass(frozen=True)
class OutageWindows:
    """Date ranges for a suspected telemetry outage, the days around it, and longer comparison periods."""

    pre: Span = Span(date(2026, 3, 1), date(2026, 3, 9))
    incident: Span = Span(date(2026, 3, 10), date(2026, 3, 31))
    post: Span = Span(date(2026, 4, 1), date(2026, 4, 9))
    baseline: Span = Span(date(2026, 1, 1), date(2026, 2, 28))
    recent: Span = Span(date(2026, 4, 1), date(2026, 6, 30))
