"""Data quality assertions on the curated tables. Unlike an audit finding, a violation fails the run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from tallyard.concurrency import map_concurrently
from tallyard.functions.dates import is_after_day
from tallyard.functions.logic import is_true, sum_or_zero
from tallyard.operators.checks import (
    ForeignKey,
    blank_keys,
    report,
    surplus_rows,
    count_violations,
)
from tallyard.operators.frames import combine_totals, union_by_name
from tallyard.plans.warehouse import Warehouse
from tallyard.scratch import materialize
from tallyard.transforms.terms import SUCCESSOR_COLUMN, active_terms, overlap_counts
from tallyard.vocabulary import LOST_STAGE, WON_STAGE

# Staging table -> (primary key, not-blank check name, uniqueness check name).
_KEY_CHECKS = {
    "clean_accounts": ("account_id", "accounts_key_not_null", "accounts_unique_key"),
    "clean_users": ("user_id", "users_key_not_null", "users_unique_key"),
    "clean_opportunities": (
        "opportunity_id",
        "opportunities_key_not_null",
        "opportunities_unique_key",
    ),
    "clean_subscriptions": (
        "subscription_id",
        "subscriptions_key_not_null",
        "subscriptions_unique_key",
    ),
    "clean_stage_history": (
        "history_id",
        "history_key_not_null",
        "stage_history_unique_key",
    ),
    "event_keys": ("event_id", "usage_event_key_not_null", "usage_deduped_event_key"),
    "clean_health_snapshots": (
        "snapshot_id",
        "cs_snapshot_key_not_null",
        "cs_deduped_snapshot_key",
    ),
}


def assertion_report(warehouse: Warehouse) -> DataFrame:
    """Run all primary key, foreign key and business rule checks. A failure does not stop the other checks."""
    suites = [key_checks, foreign_key_checks, business_checks]
    spark = warehouse.clean_accounts.sparkSession
    return report(
        map_concurrently(
            spark, suites, lambda suite: materialize(union_by_name(suite(warehouse)))
        ).values()
    )


def key_checks(warehouse: Warehouse) -> list[DataFrame]:
    """Check that the staging tables' primary keys are populated and unique."""
    checks = [
        count_violations(
            getattr(warehouse, table),
            {not_null_check: blank_keys(key), unique_check: surplus_rows(key)},
        )
        for table, (key, not_null_check, unique_check) in _KEY_CHECKS.items()
    ]
    return [
        *checks,
        count_violations(
            warehouse.clean_fx_rates,
            {"fx_unique_key": surplus_rows("rate_date", "currency")},
        ),
    ]


def foreign_key_checks(warehouse: Warehouse) -> list[DataFrame]:
    """Check referential integrity between the staging tables."""
    return [foreign_key.check() for foreign_key in foreign_keys(warehouse)]


def foreign_keys(warehouse: Warehouse) -> list[ForeignKey]:
    """Return the foreign key relationships between the staging tables."""
    accounts = (warehouse.clean_accounts, "account_id")
    users = (warehouse.clean_users, "user_id")
    opportunities = (warehouse.clean_opportunities, "opportunity_id")
    history = (warehouse.clean_stage_history, "history_id")
    subscriptions = (warehouse.clean_subscriptions, "subscription_id")
    events = (warehouse.event_keys, "event_id")
    snapshots = (warehouse.clean_health_snapshots, "snapshot_id")
    return [
        ForeignKey("opportunity_account_fk", *opportunities, "account_id", *accounts),
        ForeignKey("subscription_account_fk", *subscriptions, "account_id", *accounts),
        ForeignKey(
            "history_opportunity_fk", *history, "opportunity_id", *opportunities
        ),
        ForeignKey("usage_account_fk", *events, "account_id", *accounts),
        ForeignKey("cs_account_fk", *snapshots, "account_id", *accounts),
        ForeignKey("cs_csm_fk", *snapshots, "csm_user_id", *users),
        ForeignKey(
            "replacement_fk",
            *subscriptions,
            SUCCESSOR_COLUMN,
            *subscriptions,
            optional=True
        ),
    ]


def business_checks(warehouse: Warehouse) -> list[DataFrame]:
    """Check row-level business rules and reconcile totals across tables."""
    terms = warehouse.effective_terms
    as_of = warehouse.as_of
    is_won = col("is_won")
    is_closed = col("is_closed")
    stage = col("stage_name")
    is_unflagged_future = is_after_day("event_ts", as_of) & ~col("is_future_event")
    unresolved_accounts = warehouse.clean_accounts.join(
        warehouse.account_roots, "account_id", "left_anti"
    )
    billed_count_df = active_terms(terms, as_of).agg(
        count_distinct("account_id").alias("billed_accounts")
    )
    return [
        count_violations(
            terms,
            {
                "subscription_positive_arr": count_if(col("arr") <= 0),
                "subscription_valid_effective_interval": count_if(
                    col("effective_end_date") <= col("term_start_date")
                ),
            },
        ),
        count_violations(
            overlap_counts(terms),
            {"no_effective_subscription_overlap": sum_or_zero("pairs")},
        ),
        count_violations(
            warehouse.event_keys,
            {"curated_usage_respects_asof": count_if(is_unflagged_future)},
        ),
        count_violations(
            warehouse.arr_account_monthly,
            {"arr_snapshot_nonnegative": count_if(col("arr_usd") < 0)},
        ),
        count_violations(
            unresolved_accounts, {"hierarchy_resolves_every_account": count("*")}
        ),
        count_violations(
            warehouse.clean_opportunities,
            {
                "closed_won_flag_stage_consistency": count_if(
                    is_won & (~is_closed | (stage != WON_STAGE))
                ),
                "closed_lost_flag_stage_consistency": count_if(
                    is_closed & ~is_won & (stage != LOST_STAGE)
                ),
            },
        ),
        count_violations(
            combine_totals(warehouse.reported_arr, billed_count_df),
            {
                "headline_active_arr_positive": count_if(
                    ~is_true(col("active_arr_usd") > 0)
                ),
                "headline_customer_count_matches_arr_accounts": F.sum(
                    F.abs(col("active_customer_accounts") - col("billed_accounts"))
                ),
            },
        ),
    ]
