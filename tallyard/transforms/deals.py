"""Deal fact table: each deal's state as of the reporting date, reconstructed from its stage history."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from tallyard.functions.dates import is_after_day, utc_day
from tallyard.functions.money import to_usd
from tallyard.operators.lookups import look_up
from tallyard.transforms.currency import with_rate_as_of, with_spot_rate
from tallyard.vocabulary import CLOSED_STAGES, FIRST_STAGE

CLOSE_COLUMNS = [
    "first_close_stage",
    "first_close_transition_date",
    "resolved_close_date",
    "state_closed_date",
]
STAGE_COLUMNS = ["stage_asof", "stage_asof_changed_date"]


def first_close() -> Column:
    """Aggregate to the earliest closing transition. Null timestamps sort first; the lowest ID breaks ties."""
    return F.min(when(col("to_stage").isin(*CLOSED_STAGES), _transition()))


def last_move(condition: Column) -> Column:
    """Aggregate to the latest transition matching `condition`. The highest ID breaks ties."""
    return F.max(when(condition, _transition()))


def summarize_history(history: DataFrame, as_of: date) -> DataFrame:
    """Return one row per deal with `history_rows`, its all-time `first_close`, and its `last_move` up to `as_of`.

    All three use partial aggregation in a single pass, so a deal with a large history does not cause skew.
    """
    return history.groupBy("opportunity_id").agg(
        count("*").alias("history_rows"),
        first_close().alias("first_close"),
        last_move(~is_after_day("changed_at", as_of)).alias("last_move"),
    )


def deal_timelines(deals: DataFrame, history: DataFrame, as_of: date) -> DataFrame:
    """Add each deal's close dates and its stage on `as_of`.

    `resolved_close_date` is the booking date and prefers the CRM close date when it is valid.
    `state_closed_date` is the date the deal stopped being open and prefers the stage history.
    The current CRM stage is used only for open deals with no history.
    """
    first_close_date = utc_day("first_close.changed_at")
    crm_close_date = when(col("close_date") >= col("created_date"), col("close_date"))
    is_open_without_history = ~col("is_closed") & col("history_rows").isNull()
    fallback_stage = when(is_open_without_history, col("stage_name")).otherwise(
        FIRST_STAGE
    )
    return deals.join(
        summarize_history(history, as_of), "opportunity_id", "left"
    ).select(
        *deals.columns,
        col("first_close.to_stage").alias("first_close_stage"),
        first_close_date.alias("first_close_transition_date"),
        coalesce(crm_close_date, first_close_date).alias("resolved_close_date"),
        coalesce(first_close_date, when(col("is_closed"), crm_close_date)).alias(
            "state_closed_date"
        ),
        coalesce("last_move.to_stage", fallback_stage).alias("stage_asof"),
        utc_day("last_move.changed_at").alias("stage_asof_changed_date"),
        coalesce("history_rows", lit(0)).alias("history_rows"),
    )


def look_up_accounts(deals: DataFrame, accounts: DataFrame, how: str) -> DataFrame:
    """Join deals to account attributes, allowing for skew on `account_id`."""
    return look_up(deals, accounts, "account_id", how, row_id="opportunity_id")


def enrich_opportunities(
    deals: DataFrame,
    accounts: DataFrame,
    history: DataFrame,
    fx: DataFrame,
    as_of: date,
) -> DataFrame:
    """Enrich deals with account flags, timelines and USD amounts, dropping those with no matching account."""
    account_flags = accounts.select(
        "account_id",
        "is_commercial_account",
        "is_internal_test",
        col("is_deleted").alias("account_is_deleted"),
    )
    matched_deals = look_up_accounts(deals, account_flags, "inner").select(
        *deals.columns, *account_flags.columns[1:]
    )
    return with_usd_amounts(
        deal_timelines(matched_deals, history, as_of).drop("history_rows"), fx, as_of
    )


def with_usd_amounts(deals: DataFrame, fx: DataFrame, as_of: date) -> DataFrame:
    """Convert valid amounts to USD at the `as_of` spot rate and at the latest rate as of the close date."""
    amount_usd = when(col("is_monetary_valid"), to_usd("amount"))
    return (
        with_spot_rate(deals, fx, as_of, "left")
        .withColumn("amount_usd_asof", amount_usd)
        .drop("rate_to_usd")
        .transform(with_rate_as_of, fx, "resolved_close_date")
        .withColumn("amount_usd_at_close", amount_usd)
        .drop("rate_date", "rate_to_usd")
    )


def _transition() -> Column:
    return struct("changed_at", "history_id", "to_stage")
