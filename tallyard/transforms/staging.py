"""Staging transforms that clean the landed sources.

Staging trims text and flags suspect rows. It does not correct values and drops only duplicate
deliveries, so that the audit can still count every data quality issue.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trim

from tallyard.functions.dates import is_after_day, truncate_to_seconds
from tallyard.functions.logic import is_true
from tallyard.functions.text import (
    blank_as_null,
    contains_any,
    contains_word,
    normalize_text,
)
from tallyard.operators.keyed import first_per_key
from tallyard.sources.schemas import LANDED_SOURCES, TEXT
from tallyard.vocabulary import INTERNAL_DOMAINS, INTERNAL_PHRASES, TEST_WORDS

ARRIVAL_ORDER = "ingestion_row_id"


def is_internal_account(
    internal_domains: Collection[str], whole_words: bool = False
) -> Column:
    """Return whether an account's domain or name identifies it as an internal or test account.

    Reporting errs on the side of exclusion, so 'Contests Ltd' matches unless `whole_words` is set.
    """
    match_fn = contains_word if whole_words else contains_any
    return is_true(
        col("domain").isin(*internal_domains)
        | match_fn("account_name", TEST_WORDS)
        | contains_any("account_name", INTERNAL_PHRASES)
    )


def clean_accounts(
    raw_df: DataFrame, internal_domains: Collection[str] = INTERNAL_DOMAINS
) -> DataFrame:
    """Normalize accounts and flag them as internal or commercial. Unclassifiable accounts get neither flag."""
    optional = ["region", "segment", "industry", "parent_account_id"]
    has_name_and_domain = col("account_name").isNotNull() & col("domain").isNotNull()
    is_commercial = has_name_and_domain & ~col("is_deleted") & ~col("is_internal_test")
    return (
        _normalize_source(
            raw_df, "crm_accounts", lower_case=["domain"], optional=optional
        )
        .withColumn("created_at", truncate_to_seconds("created_at"))
        .withColumn("is_internal_test", is_internal_account(internal_domains))
        .withColumn("is_commercial_account", is_true(is_commercial))
    )


def clean_users(raw_df: DataFrame) -> DataFrame:
    """Normalize employee records, including inactive ones."""
    optional = ["manager_user_id", "region", "team"]
    return _normalize_source(
        raw_df, "crm_users", lower_case=["email"], optional=optional
    )


def clean_opportunities(raw_df: DataFrame) -> DataFrame:
    """Normalize opportunities and flag those with a positive amount as valid for monetary metrics."""
    opportunities = _normalize_source(raw_df, "crm_opportunities")
    return opportunities.withColumn("is_monetary_valid", is_true(col("amount") > 0))


def clean_stage_history(raw_df: DataFrame) -> DataFrame:
    """Normalize stage transitions and truncate their timestamps to seconds."""
    transitions = _normalize_source(
        raw_df, "crm_stage_history", optional=["from_stage"]
    )
    return transitions.withColumn("changed_at", truncate_to_seconds("changed_at"))


def clean_subscriptions(raw_df: DataFrame) -> DataFrame:
    """Normalize billing terms without resolving amendments."""
    optional = ["source_opportunity_id", "replaced_by_subscription_id"]
    return _normalize_source(raw_df, "billing_subscriptions", optional=optional)


def clean_fx_rates(raw_df: DataFrame) -> DataFrame:
    """Normalize exchange rates without filling in missing dates."""
    return _normalize_source(raw_df, "fx_rates_daily")


def clean_usage_events(raw_df: DataFrame, as_of: date) -> DataFrame:
    """Deduplicate and normalize events. The first ingested record is kept and determines `is_future_event`."""
    return normalize_usage_events(
        first_per_key(raw_df, ["event_id"], [ARRIVAL_ORDER]), as_of
    )


def normalize_usage_events(events: DataFrame, as_of: date) -> DataFrame:
    """Normalize events and flag future-dated ones, for callers that handle deduplication themselves."""
    normalized_events = _normalize_source(
        events, "product_usage_events", lower_case=["user_email"]
    )
    return normalized_events.withColumn(
        "is_future_event", is_true(is_after_day("event_ts", as_of))
    )


def clean_health_snapshots(raw_df: DataFrame) -> DataFrame:
    """Deduplicate and normalize health snapshots, keeping the first ingested record and its source page."""
    return normalize_health_snapshots(
        first_per_key(raw_df, ["snapshot_id"], [ARRIVAL_ORDER])
    )


def normalize_health_snapshots(snapshots: DataFrame) -> DataFrame:
    """Normalize health snapshots, for callers that handle deduplication themselves."""
    return _normalize_source(
        snapshots, "cs_health_snapshots", verbatim=["source_request"]
    )


def _normalize_source(
    raw_df: DataFrame,
    source_name: str,
    lower_case: Collection[str] = (),
    optional: Collection[str] = (),
    verbatim: Collection[str] = (),
) -> DataFrame:
    """Select a source's columns, trimming text and converting blanks to null in `optional` columns."""
    columns = []
    for field in LANDED_SOURCES[source_name]:
        name = field.name
        if name in lower_case:
            columns.append(normalize_text(name).alias(name))
        elif name in optional:
            columns.append(blank_as_null(name).alias(name))
        elif field.dataType == TEXT and name not in verbatim:
            columns.append(trim(name).alias(name))
        elif name != ARRIVAL_ORDER:
            columns.append(name)
    return raw_df.select(*columns)
