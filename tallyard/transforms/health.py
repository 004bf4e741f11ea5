"""Customer health scores. Missing monthly scores are not imputed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_max,
    avg,
    col,
    collect_set,
    count,
    count_if,
    date_format,
    lit,
    size,
    transform,
    trunc,
    when,
)

from tallyard.functions.logic import is_true
from tallyard.operators.frames import union_by_name
from tallyard.operators.keyed import get_latest_per_key
from tallyard.vocabulary import HIGH_RISK


def health_monthly(snapshots: DataFrame) -> DataFrame:
    """Compute the mean score and the number of high-risk snapshots per month."""
    return snapshots.groupBy("snapshot_month").agg(
        avg("health_score").alias("avg_health_score"),
        count_if(col("renewal_risk") == HIGH_RISK).alias("high_risk_accounts"),
        count("*").alias("scored_accounts"),
    )


def latest_health(snapshots: DataFrame, month: date) -> DataFrame:
    """Return each account's latest snapshot up to and including `month`. Nulls are not forward-filled."""
    eligible_snapshots = snapshots.filter(col("snapshot_month") <= month)
    return get_latest_per_key(
        eligible_snapshots, ["account_id"], ["snapshot_month", "snapshot_id"]
    ).select(
        "account_id",
        "snapshot_id",
        col("snapshot_month").alias("latest_health_month"),
        "health_score",
        "renewal_risk",
        "open_tickets",
        "csm_user_id",
    )


def coverage_gaps(
    snapshots: DataFrame, arr_per_account: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Return scored or paying accounts that are missing a score for at least one of `months`.

    Aggregation state per account is a set bounded by `months`, regardless of its snapshot count.
    """
    month = trunc("snapshot_month", "month")
    scored_months = snapshots.select(
        "account_id", when(month.isin(*months), month).alias("month")
    )
    paying_accounts = arr_per_account.select("account_id", lit(True).alias("pays"))
    missing_months = array_except(lit(sorted(months)), "scored")
    return (
        union_by_name([scored_months, paying_accounts])
        .dropna(subset="account_id")
        .groupBy("account_id")
        .agg(
            collect_set("month").alias("scored"),
            is_true(F.max("pays")).alias("has_active_terms"),
        )
        .filter(size("scored") < len(months))
        .select(
            "account_id",
            size("scored").alias("scored_months"),
            array_join(
                transform(missing_months, lambda m: date_format(m, "yyyy-MM")), ","
            ).alias("missing_months"),
            array_max("scored").alias("last_scored_month"),
            "has_active_terms",
        )
    )
