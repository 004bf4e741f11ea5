"""Data quality audit of known source issues. Report-only: it never fails a run or modifies data."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
)

from tallyard.functions.dates import is_after_day
from tallyard.functions.logic import sum_or_zero, translate
from tallyard.operators.checks import count_violations
from tallyard.operators.frames import union_by_name
from tallyard.operators.keyed import find_duplicate_keys
from tallyard.transforms.deals import look_up_accounts
from tallyard.transforms.terms import SUCCESSOR_COLUMN, future_active_successors

SEVERITY_RANKS = {"HIGH": 4, "MEDIUM": 3, "LOW": 2}
_RATE_LIMITED_STATUS = "429"
_EXPECTED_HEALTH_MONTHS = 12


class Issue(NamedTuple):
    """A data quality issue's severity, handling in the warehouse, and escalation owner."""

    severity: str
    handling: str
    escalate: str


ISSUES = {
    "nonpositive_amount": Issue(
        "HIGH", "Counts as a deal, but adds no money.", "Sales operations"
    ),
    "close_before_create": Issue(
        "HIGH", "Dated by its closing move, if any.", "Sales operations"
    ),
    "amended_terms": Issue("HIGH", "Ends when its successor starts.", "Finance"),
    "future_events": Issue(
        "HIGH", "Flagged, and left out of usage.", "Product telemetry"
    ),
    "future_active_successors": Issue(
        "MEDIUM", "ARR follows dates, not status.", "Finance"
    ),
    "duplicate_events": Issue(
        "MEDIUM", "Only the first delivery counts.", "Product telemetry"
    ),
    "duplicate_snapshots": Issue(
        "MEDIUM", "Only the first copy counts.", "Health API owner"
    ),
    "rate_limits": Issue(
        "MEDIUM", "The retry is followed and logged.", "Health API owner"
    ),
    "shared_domains": Issue(
        "MEDIUM", "Listed for review, never merged.", "CRM administration"
    ),
    "future_transitions": Issue(
        "MEDIUM", "Has no effect on today's stage.", "Sales operations"
    ),
    "currency_mismatch": Issue("MEDIUM", "Valued in the deal's currency.", "Finance"),
    "missing_region": Issue(
        "LOW", "Stays null; slices show Unknown.", "CRM administration"
    ),
    "missing_segment": Issue(
        "LOW", "Stays null; slices show Unknown.", "CRM administration"
    ),
    "missing_history": Issue(
        "LOW", "An open deal keeps its CRM stage.", "CRM administration"
    ),
    "incomplete_health": Issue(
        "LOW", "The latest real score is used.", "Customer success"
    ),
}


def data_quality_audit(
    *,
    accounts: DataFrame,
    deals: DataFrame,
    history: DataFrame,
    subscriptions: DataFrame,
    snapshots: DataFrame,
    raw_events: DataFrame,
    raw_snapshots: DataFrame,
    requests: DataFrame,
    as_of: date,
    single_events: DataFrame | None = None,
) -> DataFrame:
    """Return one row per issue, including zero counts. Each check reads only the columns it needs.

    Events known to have exactly one delivery can be passed in `single_events` instead of
    `raw_events` to count them without a shuffle.
    """
    row_count = count("*")
    is_future = is_after_day("event_ts", as_of) & isnotnull("event_id")
    events = raw_events.groupBy("event_id").agg(
        (row_count - 1).alias("repeats"), bool_or(is_future).alias("is_future")
    )
    if single_events is not None:
        events = union_by_name(
            [
                events,
                single_events.filter(is_future).select(lit(True).alias("is_future")),
            ]
        )
    violation_counts = [
        count_violations(
            accounts,
            {
                "missing_region": count_if(isnull("region")),
                "missing_segment": count_if(isnull("segment")),
            },
        ),
        count_violations(
            find_duplicate_keys(accounts, ["domain"]),
            {"shared_domains": sum_or_zero("copies")},
        ),
        count_violations(
            look_up_accounts(
                deals, accounts.select("account_id", "billing_currency"), "inner"
            ),
            {"currency_mismatch": count_if(col("currency") != col("billing_currency"))},
        ),
        count_violations(
            deals,
            {
                "nonpositive_amount": count_if(col("amount") <= 0),
                "close_before_create": count_if(
                    col("close_date") < col("created_date")
                ),
            },
        ),
        count_violations(
            deals.join(
                history.select("opportunity_id").distinct(),
                "opportunity_id",
                "left_anti",
            ),
            {"missing_history": row_count},
        ),
        count_violations(
            history, {"future_transitions": count_if(is_after_day("changed_at", as_of))}
        ),
        count_violations(subscriptions, {"amended_terms": count(SUCCESSOR_COLUMN)}),
        count_violations(
            future_active_successors(subscriptions, as_of),
            {"future_active_successors": row_count},
        ),
        count_violations(
            events,
            {
                "duplicate_events": sum_or_zero("repeats"),
                "future_events": count_if("is_future"),
            },
        ),
        count_violations(
            find_duplicate_keys(raw_snapshots, ["snapshot_id"]),
            {"duplicate_snapshots": row_count},
        ),
        count_violations(
            snapshots.groupBy("account_id").agg(
                count_distinct("snapshot_month").alias("months")
            ),
            {"incomplete_health": count_if(col("months") < _EXPECTED_HEALTH_MONTHS)},
        ),
        count_violations(
            requests, {"rate_limits": count_if(col("status") == _RATE_LIMITED_STATUS)}
        ),
    ]
    issue = col("check_name")
    severity, handling, escalate = (
        translate(
            issue, {name: getattr(details, field) for name, details in ISSUES.items()}
        ).alias(field)
        for field in Issue._fields
    )
    return union_by_name(violation_counts).select(
        issue.alias("issue"),
        severity,
        translate(severity, SEVERITY_RANKS).alias("severity_rank"),
        col("violations").alias("affected_rows"),
        handling,
        escalate,
    )
