"""Account 360 view of paying accounts, and the customer success reports derived from it."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    lit,
    when,
)

from tallyard.functions.logic import is_true
from tallyard.functions.money import usd_total_or_zero
from tallyard.operators.ordering import with_rank
from tallyard.vocabulary import ELEVATED_RISKS

DECLINE_RATIO = 0.8


def is_reengagement_candidate(
    decline_ratio: float = DECLINE_RATIO,
    risk_levels: Sequence[str] = ELEVATED_RISKS,
    within_days: int = 180,
) -> Column:
    """Flag accounts with sustained usage decline, elevated renewal risk and an upcoming contract event.

    The usage ratio is null when there is no baseline usage. Any null input yields false.
    """
    return is_true(
        (col("usage_ratio_post_vs_pre") < decline_ratio)
        & col("renewal_risk").isin(*risk_levels)
        & (col("days_to_contract_event") <= within_days)
    )


def with_account_signals(
    accounts_df: DataFrame,
    account_arr_df: DataFrame,
    run_rate_df: DataFrame,
    health_df: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return accounts with active terms, enriched with ARR, contract timing, usage change and health.

    All inputs have one row per account, so the joins cannot be skewed.
    """
    return (
        accounts_df.join(account_arr_df, "account_id")
        .join(run_rate_df, "account_id", "left")
        .join(health_df, "account_id", "left")
        .withColumn(
            "days_to_contract_event", datediff("next_contract_event_date", lit(as_of))
        )
        .withColumn("targeted_reengagement_candidate", is_reengagement_candidate())
    )


def account_360(
    dim_account_df: DataFrame,
    account_arr_df: DataFrame,
    run_rate_df: DataFrame,
    health_df: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return the attributes, hierarchy and signals of each account with active terms."""
    return with_account_signals(
        dim_account_df, account_arr_df, run_rate_df, health_df, as_of
    ).select(
        "account_id",
        "account_name",
        "domain",
        "region",
        "segment",
        "industry",
        "parent_account_id",
        "parent_account_name",
        "root_account_id",
        "root_account_name",
        "hierarchy_depth",
        "arr_usd",
        "next_contract_event_date",
        "days_to_contract_event",
        "jan_feb_monthly_events",
        "apr_jun_monthly_events",
        "usage_ratio_post_vs_pre",
        "apr_jun_monthly_users",
        "latest_health_month",
        "health_score",
        "renewal_risk",
        "open_tickets",
        "csm_user_id",
        "targeted_reengagement_candidate",
    )


def reengagement_shortlist(account_360_df: DataFrame) -> DataFrame:
    """Return all re-engagement candidates, ranked by ARR in descending order."""
    candidates_df = account_360_df.filter("targeted_reengagement_candidate").select(
        "account_id",
        "account_name",
        "region",
        "segment",
        "arr_usd",
        "jan_feb_monthly_events",
        "apr_jun_monthly_events",
        "usage_ratio_post_vs_pre",
        "health_score",
        "renewal_risk",
        "days_to_contract_event",
        "next_contract_event_date",
    )
    ranked_df = with_rank(
        candidates_df, [desc("arr_usd"), asc("account_id")], "list_rank"
    )
    return ranked_df.select("account_id", "list_rank", *candidates_df.columns[1:])


def risk_versus_usage(account_360_df: DataFrame) -> DataFrame:
    """Aggregate accounts and ARR by renewal risk and usage trend to show where the two signals agree."""
    usage_ratio = col("usage_ratio_post_vs_pre")
    usage_trend = (
        when(usage_ratio < DECLINE_RATIO, "declining")
        .when(usage_ratio <= 1, "stable")
        .when(usage_ratio > 1, "rising")
        .otherwise("no_baseline")
    )
    return account_360_df.groupBy("renewal_risk", usage_trend.alias("usage_trend")).agg(
        count("*").alias("accounts"),
        usd_total_or_zero("arr_usd").alias("arr_usd"),
        count_if("targeted_reengagement_candidate").alias("candidates"),
        avg("health_score").alias("avg_health_score"),
    )
