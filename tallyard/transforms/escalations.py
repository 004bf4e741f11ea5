"""Row-level data quality reports for source owners. Flagging a row does not affect any metric."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from tallyard.functions.dates import utc_day
from tallyard.functions.logic import is_true, sum_or_zero
from tallyard.operators.frames import union_by_name
from tallyard.operators.lookups import look_up
from tallyard.sources.schemas import EVENT_SCHEMA
from tallyard.transforms.currency import with_spot_rate
from tallyard.transforms.deals import look_up_accounts
from tallyard.transforms.merging import has_key, trimmed_key
from tallyard.transforms.staging import ARRIVAL_ORDER
from tallyard.transforms.terms import active_terms, future_active_successors
from tallyard.vocabulary import AMENDED_STATUS


def deal_quarantine(timelines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return deals flagged for sales operations review, with one row per deal and reason."""
    billing_currencies = accounts.select(
        "account_id", "billing_currency", lit(True).alias("is_known")
    )
    amount = col("amount")
    resolved_date = col("resolved_close_date")
    checks = {
        "nonpositive_amount": amount <= 0,
        "missing_amount": amount.isNull(),
        "close_date_repaired": (col("close_date") < col("created_date"))
        & resolved_date.isNotNull(),
        "close_date_unresolved": resolved_date.isNull(),
        "missing_history": col("history_rows") == 0,
        "unknown_account": isnull("is_known"),
        "currency_mismatch": col("currency") != col("billing_currency"),
    }
    return look_up_accounts(timelines, billing_currencies, "left").select(
        "opportunity_id",
        _explode_reasons(checks),
        "account_id",
        amount,
        "currency",
        "close_date",
        resolved_date,
    )


def billing_escalations(
    terms: DataFrame, accounts: DataFrame, fx: DataFrame, as_of: date
) -> DataFrame:
    """Return effective terms flagged for finance review, with one row per term and reason."""
    detail_cols = [
        "account_id",
        "arr",
        "currency",
        "term_start_date",
        "effective_end_date",
    ]
    checks = {
        "amended_still_active": col("status") == AMENDED_STATUS,
        "noncommercial_account": ~is_true("is_commercial_account"),
        "no_rate": isnull("rate_to_usd"),
    }
    account_flags = accounts.select("account_id", "is_commercial_account")
    active_issues = (
        with_spot_rate(active_terms(terms, as_of), fx, as_of, "left")
        .transform(
            look_up, account_flags, "account_id", "left", row_id="subscription_id"
        )
        .select("subscription_id", _explode_reasons(checks), *detail_cols)
    )
    successor_issues = future_active_successors(terms, as_of).select(
        "subscription_id", lit("future_active_successor").alias("reason"), *detail_cols
    )
    return active_issues.unionByName(successor_issues)


def duplicate_delivery_rate(deliveries: DataFrame) -> DataFrame:
    """Summarize duplicate and conflicting deliveries by the event date of each event's first delivery.

    An event's duplicates conflict when their minimum and maximum payloads differ. This takes a single
    partial aggregation and avoids pairwise comparison.
    """
    payload = struct(*EVENT_SCHEMA.names[1:])
    events = deliveries.groupBy("event_id").agg(
        utc_day(min_by("event_ts", ARRIVAL_ORDER)).alias("event_date"),
        count("*").alias("copies"),
        (F.min(payload) != F.max(payload)).alias("conflicts"),
    )
    delivery_count = F.sum("copies")
    return events.groupBy("event_date").agg(
        delivery_count.alias("deliveries"),
        count("*").alias("unique_events"),
        count_if(col("copies") > 1).alias("redelivered_events"),
        count_if("conflicts").alias("conflicting_events"),
        ((delivery_count - count("*")) / delivery_count).alias("duplicate_rate"),
    )


def delivery_key_report(records_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Count blank and duplicate keys in each source's newly loaded records."""
    row_count = col("copies")
    is_valid_key = col("usable")
    return union_by_name(
        df.withColumns(trimmed_key(source))
        .groupBy(*trimmed_key(source), has_key(source).alias("usable"))
        .agg(count("*").alias("copies"))
        .agg(
            lit(source).alias("source_name"),
            sum_or_zero(row_count).alias("record_count"),
            sum_or_zero(when(~is_valid_key, row_count)).alias("blank_keys"),
            count_if(is_valid_key).alias("distinct_keys"),
            count_if(is_valid_key & (row_count > 1)).alias("repeated_keys"),
            sum_or_zero(when(is_valid_key, row_count - 1)).alias("surplus_rows"),
        )
        for source, df in records_by_source.items()
    )


def _explode_reasons(checks: Mapping[str, Column]) -> Column:
    matched_reasons = array(
        *(when(condition, reason) for reason, condition in checks.items())
    )
    return explode(array_compact(matched_reasons)).alias("reason")
