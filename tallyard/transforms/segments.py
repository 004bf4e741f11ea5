"""Segmentation of paying accounts, with a recommended action per segment.

Segments use rules rather than clustering, so that account managers can see why an account was
assigned to one, and so that definitions stay stable from month to month.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from tallyard.functions.logic import translate
from tallyard.functions.money import usd_total
from tallyard.operators.quantiles import exact_quantile
from tallyard.scratch import materialize
from tallyard.transforms.account_review import DECLINE_RATIO
from tallyard.vocabulary import HIGH_RISK

# Recommended action per segment, most urgent first.
ACTIONS = {
    "rescue": "Name an executive sponsor and agree on a recovery plan before the renewal.",
    "win_back": "Enrol in the re-onboarding campaign, and confirm the intent to renew.",
    "repair": "They use the product but are unhappy: clear their tickets and review the service.",
    "re_engage": "No complaints, but usage is fading: find out which teams have stopped.",
    "assess": "Nobody has scored this account: assign a success manager.",
    "expand": "Healthy and growing: offer more seats or a further product.",
    "protect": "Large and steady: hold regular business reviews.",
    "maintain": "Small and steady: keep to automated check-ins.",
}


def account_segments(
    review: DataFrame,
    key_account_quantile: float = 0.75,
    health_threshold: float = 50.0,
) -> DataFrame:
    """Assign each reviewed account with positive ARR to a segment based on its value, usage and health.

    Key accounts have ARR at or above the given quantile of the paying accounts.
    """
    paying_accounts = materialize(
        review.filter("arr_usd > 0").select(
            "account_id",
            "account_name",
            "arr_usd",
            col("apr_jun_monthly_events").alias("monthly_events"),
            col("usage_ratio_post_vs_pre").alias("usage_ratio"),
            "health_score",
            "renewal_risk",
            "days_to_contract_event",
        )
    )
    key_account_threshold = exact_quantile(
        paying_accounts, "arr_usd", key_account_quantile
    )
    usage_ratio = col("usage_ratio")
    health_score = col("health_score")
    signals = {
        "value_tier": when(col("arr_usd") >= key_account_threshold, "key").otherwise(
            "standard"
        ),
        "usage_state": when(coalesce("monthly_events", lit(0)) == 0, "dormant")
        .when(usage_ratio < DECLINE_RATIO, "fading")
        .when(usage_ratio <= 1 / DECLINE_RATIO, "steady")
        .otherwise("growing"),
        "health_state": when(
            (col("renewal_risk") == HIGH_RISK) | (health_score < health_threshold),
            "poor",
        )
        .when(health_score.isNull(), "unscored")
        .otherwise("sound"),
    }
    is_key_account = col("value_tier") == "key"
    is_disengaged = col("usage_state").isin("dormant", "fading")
    has_poor_health = col("health_state") == "poor"
    segment = (
        when(has_poor_health & is_disengaged & is_key_account, "rescue")
        .when(has_poor_health & is_disengaged, "win_back")
        .when(has_poor_health, "repair")
        .when(is_disengaged, "re_engage")
        .when(col("health_state") == "unscored", "assess")
        .when(col("usage_state") == "growing", "expand")
        .when(is_key_account, "protect")
        .otherwise("maintain")
    )
    return (
        paying_accounts.withColumns(signals)
        .withColumn("action_segment", segment)
        .withColumn("action", translate(col("action_segment"), ACTIONS))
    )


def segment_profiles(segments: DataFrame) -> DataFrame:
    """Aggregate account count, ARR, usage and health per segment, to help plan staffing for the actions."""
    return segments.groupBy("action_segment", "action").agg(
        count("*").alias("accounts"),
        usd_total("arr_usd").alias("arr_usd"),
        avg(coalesce("monthly_events", lit(0))).alias("mean_monthly_events"),
        avg("health_score").alias("mean_health_score"),
    )
