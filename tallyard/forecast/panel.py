"""Point-in-time panel of the deals that were open at each historical snapshot.

The forecast is independent of the warehouse and uses its own business rules. It reads raw source
data; a snapshot is taken at midnight at the start of its day; a deal that the CRM shows as open is
treated as never having closed; and 'test' or 'demo' excludes an account only on a whole-word match.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    lit,
    log1p,
    posexplode,
    when,
)

from tallyard.functions.dates import elapsed_days, utc_day, utc_midnight
from tallyard.functions.logic import is_true
from tallyard.functions.money import to_usd
from tallyard.transforms.currency import latest_rates, with_rate
from tallyard.transforms.deals import last_move, look_up_accounts
from tallyard.transforms.staging import is_internal_account
from tallyard.vocabulary import (
    CLOSED_STAGES,
    FIRST_STAGE,
    GROWTH_TYPES,
    INTERNAL_DOMAINS,
)

HORIZON_DAYS = 92


def build_open_deal_snapshots(
    deals_df: DataFrame,
    accounts_df: DataFrame,
    history_df: DataFrame,
    snapshot_dates: Sequence[date],
    internal_domains: Collection[str] = INTERNAL_DOMAINS,
) -> DataFrame:
    """Return one row per snapshot and open growth deal, with the deal's stage as of that snapshot.

    A single aggregation over the history finds each deal's last stage change between consecutive
    snapshots. The latest change at or before a snapshot determines the stage.
    """
    changed_at = col("changed_at")
    cutoffs = [utc_midnight(lit(day)) for day in snapshot_dates]
    first_snapshot_index = sum((changed_at > cutoff).cast("int") for cutoff in cutoffs)
    change_cols = [f"move_{i}" for i in range(len(snapshot_dates))]
    timelines_df = (
        history_df.withColumn("first_seen_at", first_snapshot_index)
        .groupBy("opportunity_id")
        .agg(
            F.min(when(col("to_stage").isin(*CLOSED_STAGES), changed_at)).alias(
                "first_closed_at"
            ),
            *(
                last_move(col("first_seen_at") == i).alias(name)
                for i, name in enumerate(change_cols)
            ),
        )
        .withColumn(
            "moves",
            array(*(coalesce(*change_cols[i::-1]) for i in range(len(change_cols)))),
        )
        .drop(*change_cols)
    )
    customers_df = accounts_df.filter(
        ~is_true("is_deleted")
        & ~is_internal_account(internal_domains, whole_words=True)
    )
    closed_at = coalesce("first_closed_at", utc_midnight("close_date"))
    latest_change = col("moves")[col("snapshot_no")]
    return (
        deals_df.filter(
            col("opportunity_type").isin(*GROWTH_TYPES) & (col("amount") > 0)
        )
        .transform(
            look_up_accounts,
            customers_df.select("account_id", "region", "segment"),
            "inner",
        )
        .join(timelines_df, "opportunity_id", "left")
        .select(
            "*",
            posexplode(lit(list(snapshot_dates))).alias("snapshot_no", "snapshot_date"),
        )
        .filter("created_date <= snapshot_date")
        .filter(~is_true("is_closed") | (closed_at > utc_midnight("snapshot_date")))
        .withColumn("stage_asof", coalesce(latest_change["to_stage"], lit(FIRST_STAGE)))
        .withColumn(
            "stage_changed_at",
            coalesce(latest_change["changed_at"], utc_midnight("created_date")),
        )
        .drop("moves", "snapshot_no")
    )


def forecast_panel(
    open_deals_df: DataFrame, fx_rates_df: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Build features and win labels for the open deals, with a time-based split.

    The last snapshot is 'current', the one before it is 'holdout', and the rest are 'train'.
    Close date and forecast category are not used as features: the CRM stores only their current values.
    """
    snapshot = col("snapshot_date")
    amount_usd = to_usd("amount").cast("double")
    corrected_close_date = when(
        col("close_date") < col("created_date"), utc_day("first_closed_at")
    )
    days_to_close = datediff(coalesce(corrected_close_date, "close_date"), snapshot)
    won_in_horizon = is_true(
        col("is_won") & col("is_closed") & days_to_close.between(1, HORIZON_DAYS)
    )
    split = when(snapshot == snapshot_dates[-1], "current").when(
        snapshot == snapshot_dates[-2], "holdout"
    )
    return with_rate(
        open_deals_df,
        latest_rates(fx_rates_df, snapshot_dates),
        "snapshot_date",
        "left",
    ).select(
        "snapshot_date",
        "opportunity_id",
        "account_id",
        split.otherwise("train").alias("split"),
        "stage_asof",
        "opportunity_type",
        "lead_source",
        "region",
        "segment",
        datediff(snapshot, "created_date").alias("age_days"),
        elapsed_days("stage_changed_at", utc_midnight(snapshot)).alias(
            "stage_age_days"
        ),
        amount_usd.alias("amount_usd"),
        log1p(amount_usd).alias("log_amount"),
        won_in_horizon.alias("won_92d"),
        when(won_in_horizon, amount_usd).otherwise(0.0).alias("won_amount_92d"),
    )
