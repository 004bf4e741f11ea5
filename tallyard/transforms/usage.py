"""Product usage aggregated by account, day and longer periods. Future-dated events are excluded.

Distinct counts shuffle on both the grouping key and the counted value, so a hot account or date is
distributed across all tasks.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    hll_union_agg,
    trunc,
    try_divide,
    when,
)

from tallyard.functions.dates import utc_day, utc_midnight
from tallyard.functions.logic import explode_literals, sum_or_zero
from tallyard.functions.sketches import estimate_distinct_count, build_sketch

# Map each distinct-count metric to the event column it counts.
DAILY_DISTINCTS = {
    "active_accounts": "account_id",
    "active_users": "user_email",
    "sessions": "session_id",
}
MONTHLY_DISTINCTS = {"active_users": "user_email", "session_count": "session_id"}


def select_usage_columns(events: DataFrame) -> DataFrame:
    """Drop the staged event columns that usage metrics do not need."""
    return events.drop("event_id", "event_name")


def past_events(events: DataFrame) -> DataFrame:
    """Filter out future-dated staged events and add `event_date` and `usage_month`."""
    return with_event_periods(events.filter("NOT is_future_event"))


def with_event_periods(events: DataFrame) -> DataFrame:
    """Add the UTC `event_date` and `usage_month`; both are null if `event_ts` is null."""
    day = utc_day("event_ts")
    return events.withColumns({"event_date": day, "usage_month": trunc(day, "month")})


def session_days(events: DataFrame) -> DataFrame:
    """Pre-aggregate events into an `event_count` per session and day, with `event_ts` set to UTC midnight."""
    day_start = utc_midnight(utc_day("event_ts")).alias("event_ts")
    return events.groupBy(*DAILY_DISTINCTS.values(), day_start, "is_future_event").agg(
        _event_count(events)
    )


def usage_account_monthly(events: DataFrame) -> DataFrame:
    """Count events, users and sessions per account and month. Accepts events or `session_days` output."""
    return (
        past_events(events)
        .groupBy("account_id", "usage_month")
        .agg(
            _event_count(events),
            *(
                count_distinct(column).alias(name)
                for name, column in MONTHLY_DISTINCTS.items()
            ),
        )
    )


def engagement_daily(events: DataFrame) -> DataFrame:
    """Count events, accounts, users and sessions for each day with events. Accepts events or `session_days` output."""
    return (
        past_events(events)
        .groupBy("event_date")
        .agg(
            _event_count(events),
            *(
                count_distinct(column).alias(name)
                for name, column in DAILY_DISTINCTS.items()
            ),
        )
    )


def usage_run_rate(
    monthly_usage: DataFrame, baseline: Sequence[date], recent: Sequence[date]
) -> DataFrame:
    """Average each account's usage over the `baseline` and `recent` months; months without events count as 0.

    The ratio uses a single division of two integers, so exactly 80% compares equal to 0.8.
    """

    def sum_over_months(measure: str, months: Sequence[date]) -> Column:
        return sum_or_zero(when(col("usage_month").isin(*months), col(measure)))

    baseline_events = sum_over_months("event_count", baseline)
    recent_events = sum_over_months("event_count", recent)
    return monthly_usage.groupBy("account_id").agg(
        (baseline_events / len(baseline)).alias("jan_feb_monthly_events"),
        (recent_events / len(recent)).alias("apr_jun_monthly_events"),
        (sum_over_months("active_users", recent) / len(recent)).alias(
            "apr_jun_monthly_users"
        ),
        try_divide(recent_events * len(baseline), baseline_events * len(recent)).alias(
            "usage_ratio_post_vs_pre"
        ),
    )


def daily_sketches(events: DataFrame) -> DataFrame:
    """Aggregate events like `engagement_daily`, with a mergeable HLL sketch in place of each distinct count."""
    return (
        past_events(events)
        .groupBy("event_date")
        .agg(
            count("*").alias("event_count"),
            *(
                build_sketch(column).alias(name)
                for name, column in DAILY_DISTINCTS.items()
            ),
        )
    )


def estimated_daily(sketches: DataFrame) -> DataFrame:
    """Approximate `engagement_daily` from the daily sketches, to within about 1%."""
    return sketches.withColumns(
        {name: estimate_distinct_count(col(name)) for name in DAILY_DISTINCTS}
    )


def approx_engagement_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate active users and accounts per week, month and quarter by merging the daily sketches."""
    return (
        sketches.dropna(subset="event_date")
        .withColumn("period_kind", explode_literals(["week", "month", "quarter"]))
        .groupBy("period_kind", expr("trunc(event_date, period_kind) AS period_start"))
        .agg(
            F.sum("event_count").alias("event_count"),
            *(
                estimate_distinct_count(hll_union_agg(name)).alias(name)
                for name in ("active_users", "active_accounts")
            ),
        )
    )


def _event_count(events: DataFrame) -> Column:
    return (
        sum_or_zero("event_count") if "event_count" in events.columns else count("*")
    ).alias("event_count")
