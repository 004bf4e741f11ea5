from tallyard.periods import Calendar, month_end_spine
from tests.support import day


def days(*iso_dates: str) -> list:
    return [day(iso_date) for iso_date in iso_dates]


def test_default_calendar_periods():
    calendar = Calendar()
    assert calendar.retention_periods == [
        ("Q2 2026", *days("2026-03-31", "2026-06-30")),
        ("TTM", *days("2025-06-30", "2026-06-30")),
    ]
    assert list(calendar.trailing_year) == days("2025-07-01", "2026-06-30")
    assert calendar.baseline_months == days("2026-01-01", "2026-02-01")
    assert calendar.recent_months == days("2026-04-01", "2026-05-01", "2026-06-01")
    assert calendar.forecast_snapshots[::4] == days(
        "2024-06-30", "2025-06-30", "2026-06-30"
    )
    assert len(calendar.month_ends) == 13


def test_calendar_with_mid_quarter_reporting_date():
    calendar = Calendar(day("2026-02-15"))
    assert calendar.retention_periods[0] == (
        "Q1 2026",
        *days("2025-12-31", "2026-02-15"),
    )
    assert calendar.year_ago == day("2025-02-15")
    assert calendar.forecast_snapshots[-2:] == days("2025-09-30", "2026-02-15")


def test_holdout_date_advances_only_at_quarter_end():
    holdouts = {
        "2026-06-29": "2025-12-31",
        "2026-06-30": "2026-03-31",
        "2026-07-01": "2026-03-31",
        "2026-09-30": "2026-06-30",
    }
    assert {
        as_of: str(Calendar(day(as_of)).forecast_snapshots[-2]) for as_of in holdouts
    } == holdouts


def test_year_ago_preserves_month_end_across_leap_years():
    assert Calendar(day("2025-02-28")).year_ago == day("2024-02-29")
    assert Calendar(day("2024-02-29")).year_ago == day("2023-02-28")


def test_month_end_spine_includes_last_month_and_is_never_empty():
    assert month_end_spine(*days("2025-12-31", "2026-02-15")) == days(
        "2025-12-31", "2026-01-31", "2026-02-28"
    )
    assert month_end_spine(*days("2025-12-31", "2025-01-01")) == days("2025-12-31")
