"""Effective date ranges and amendment chains of subscription terms."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tallyard.functions.logic import explode_literals
from tallyard.operators.graphs import follow_links
from tallyard.operators.intervals import count_overlaps, find_overlapping_pairs
from tallyard.operators.lookups import with_lookup_value
from tallyard.vocabulary import ACTIVE_STATUS

SUCCESSOR_COLUMN = "replaced_by_subscription_id"
_BILLING_LINE_KEY = ["account_id", "product_name"]


def effective_terms(subscriptions: DataFrame) -> DataFrame:
    """Add `effective_end_date`, capped at the successor's start date, as billing does not update the old end date."""
    terms = with_lookup_value(
        subscriptions,
        SUCCESSOR_COLUMN,
        subscriptions,
        "subscription_id",
        "term_start_date",
        "replacement_start_date",
    )
    next_start = col("replacement_start_date")
    term_end = col("term_end_date")
    return terms.withColumn(
        "effective_end_date",
        when(next_start < term_end, next_start).otherwise(term_end),
    )


def is_active_on(day: Column | date, end: str = "effective_end_date") -> Column:
    """Return whether a term is active on `day`. Ignores `status`, which only reflects the current state."""
    return (col("term_start_date") <= day) & (col(end) > day)


def active_terms(terms: DataFrame, day: date) -> DataFrame:
    """Return the effective terms that are active on `day`."""
    return terms.filter(is_active_on(day))


def terms_at_snapshots(terms: DataFrame, snapshot_dates: Sequence[date]) -> DataFrame:
    """Return one row per effective term and `snapshot_date` on which it is active."""
    return terms.withColumn("snapshot_date", explode_literals(snapshot_dates)).filter(
        is_active_on(col("snapshot_date"))
    )


def future_active_successors(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return successor terms that are marked Active but start after `as_of`."""
    successor_ids = (
        subscriptions.select(col(SUCCESSOR_COLUMN).alias("subscription_id"))
        .dropna()
        .distinct()
    )
    is_future_active = (col("status") == ACTIVE_STATUS) & (
        col("term_start_date") > as_of
    )
    return subscriptions.filter(is_future_active).join(
        successor_ids, "subscription_id", "left_semi"
    )


def amendment_chains(subscriptions: DataFrame) -> DataFrame:
    """Resolve each subscription to the final term in its amendment chain, unless the chain has a cycle."""
    chains = follow_links(subscriptions, "subscription_id", SUCCESSOR_COLUMN).select(
        col("node").alias("subscription_id"),
        "outcome",
        col("last").alias("final_subscription_id"),
        col("hops").cast("int"),
    )
    return with_lookup_value(
        chains,
        "final_subscription_id",
        subscriptions,
        "subscription_id",
        "arr",
        "final_arr",
    )


def overlapping_terms(terms: DataFrame) -> DataFrame:
    """Return pairs of effective terms with overlapping date ranges for the same account and product."""
    return find_overlapping_pairs(_as_intervals(terms), _BILLING_LINE_KEY).select(
        col("first_id").alias("first_subscription_id"),
        col("second_id").alias("second_subscription_id"),
        *_BILLING_LINE_KEY,
        "overlap_start",
        "overlap_end",
    )


def overlap_counts(terms: DataFrame) -> DataFrame:
    """Count the `overlapping_terms` pairs per account and product without enumerating them."""
    return count_overlaps(_as_intervals(terms), _BILLING_LINE_KEY)


def _as_intervals(terms: DataFrame) -> DataFrame:
    return terms.select(
        *_BILLING_LINE_KEY,
        col("subscription_id").alias("id"),
        col("term_start_date").alias("start"),
        col("effective_end_date").alias("end"),
    )
