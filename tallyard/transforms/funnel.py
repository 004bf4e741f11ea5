"""Sales metrics from the deal fact table: open pipeline, bookings, win rates, cycle length and conversion.

All metrics exclude deals belonging to deleted, internal and test accounts.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnull,
    lit,
    percentile,
    struct,
    trim,
    trunc,
    try_divide,
    unix_seconds,
    when,
)

from tallyard.functions.dates import SECONDS_PER_DAY, is_after_day
from tallyard.functions.logic import translate
from tallyard.functions.money import usd_total, usd_total_or_zero
from tallyard.functions.text import blank_as_null, or_unknown
from tallyard.operators.frames import combine_totals, explode_slices
from tallyard.operators.lookups import look_up, with_lookup_value
from tallyard.operators.ordering import with_next_value
from tallyard.periods import Calendar, Span
from tallyard.transforms.arr import active_arr
from tallyard.transforms.deals import look_up_accounts
from tallyard.vocabulary import (
    EXPANSION,
    GROWTH_TYPES,
    NEW_BUSINESS,
    OPEN_STAGES,
    RENEWAL,
)

_OTHER_STAGE_ORDER = 99
_NO_TARGET_NOTE = "Coverage needs a bookings target, and the sources hold none."


def is_open(as_of: date, deal_types: Sequence[str] = GROWTH_TYPES) -> Column:
    """Match commercial deals of the given types that were created but not yet closed by `as_of`."""
    closed_date = col("state_closed_date")
    return (
        col("is_commercial_account")
        & col("opportunity_type").isin(*deal_types)
        & (col("created_date") <= as_of)
        & (closed_date.isNull() | (closed_date > as_of))
    )


def is_booking(period: Span, deal_type: str = NEW_BUSINESS) -> Column:
    """Match commercial deals of `deal_type` that were won within `period`."""
    return _closes_within(period, deal_type) & col("is_won")


def is_closed_deal(period: Span, deal_type: str = NEW_BUSINESS) -> Column:
    """Match commercial deals of `deal_type` that closed (won or lost) within `period`."""
    return _closes_within(period, deal_type) & col("is_closed")


def headline_metrics(
    arr_per_account: DataFrame, deals: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return a single row of board-level KPIs. Amounts are rounded to cents, or null if there are no values to sum."""
    return combine_totals(
        active_arr(arr_per_account), deals.agg(*_sales_aggregates(calendar))
    ).select(
        lit(calendar.as_of).alias("as_of_date"),
        "active_arr_usd",
        "active_customer_accounts",
        F.round("q2_new_business_won_usd", 2).alias("q2_new_business_won_usd"),
        when(col("ttm_decisions") > 0, col("ttm_wins")).alias("ttm_wins"),
        "ttm_decisions",
        "ttm_win_rate",
        F.round("open_growth_usd", 2).alias("open_growth_usd"),
        "valued_open_opportunities",
        "open_opportunities",
        lit(None).cast("double").alias("coverage"),
        lit(_NO_TARGET_NOTE).alias("coverage_note"),
    )


def rep_scorecard(deals: DataFrame, users: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute the headline sales metrics per deal owner, with owner and manager names."""
    reps = with_lookup_value(
        users, "manager_user_id", users, "user_id", "full_name", "manager_name"
    )
    return (
        deals.filter("is_commercial_account")
        .groupBy("owner_user_id")
        .agg(*_sales_aggregates(calendar))
        .fillna(0, subset=["open_growth_usd", "q2_new_business_won_usd"])
        .join(
            reps.withColumnRenamed("user_id", "owner_user_id"), "owner_user_id", "left"
        )
        .select(
            "owner_user_id",
            "full_name",
            "manager_user_id",
            "manager_name",
            "open_opportunities",
            "open_growth_usd",
            "q2_new_business_won_usd",
            "ttm_decisions",
            "ttm_wins",
            "ttm_win_rate",
        )
    )


def open_deals_by_stage(deals: DataFrame, as_of: date) -> DataFrame:
    """Aggregate open growth deals by stage. Deals with invalid amounts are counted but excluded from USD totals."""

    def sum_open_usd(*deal_types: str) -> Column:
        is_eligible = col("is_monetary_valid") & col("opportunity_type").isin(
            *deal_types
        )
        return usd_total(when(is_eligible, col("amount_usd_asof")).otherwise(0))

    stage_order = translate(
        col("stage_asof"), {stage: n for n, stage in enumerate(OPEN_STAGES, 1)}
    )
    return (
        deals.filter(is_open(as_of))
        .groupBy("stage_asof")
        .agg(
            coalesce(stage_order, lit(_OTHER_STAGE_ORDER)).alias("stage_order"),
            count("*").alias("opportunity_count"),
            sum_open_usd(*GROWTH_TYPES).alias("open_usd"),
            sum_open_usd(NEW_BUSINESS).alias("new_business_usd"),
            sum_open_usd(EXPANSION).alias("expansion_usd"),
        )
    )


def open_deal_reconciliation(
    deals: DataFrame, forecast_deals: DataFrame, as_of: date
) -> DataFrame:
    """Return growth deals whose open status or stage differs between reporting and the forecast on `as_of`.

    The two define open deals differently, so their per-stage totals do not match exactly.
    """
    reported = deals.filter(is_open(as_of)).select(
        "opportunity_id", struct("stage_asof").alias("reported")
    )
    forecast = forecast_deals.select(
        trim("opportunity_id").alias("opportunity_id"),
        trim("stage_asof").alias("forecast_stage"),
    )
    mismatch_type = (
        when(isnull("reported"), "forecast_only")
        .when(isnull("forecast_stage"), "reporting_only")
        .when(
            ~col("reported.stage_asof").eqNullSafe(col("forecast_stage")), "other_stage"
        )
    )
    return (
        reported.join(forecast, "opportunity_id", "full")
        .select(
            "opportunity_id",
            mismatch_type.alias("difference"),
            col("reported.stage_asof").alias("reported_stage"),
            "forecast_stage",
        )
        .dropna(subset="difference")
    )


def booked_deals(deals: DataFrame, as_of: date) -> DataFrame:
    """Return commercial deals of any type that have a valid amount and were won on or before `as_of`."""
    won_deals = deals.filter("is_commercial_account AND is_won AND is_monetary_valid")
    return won_deals.filter(col("resolved_close_date") <= as_of)


def won_bookings_quarterly(deals: DataFrame, as_of: date) -> DataFrame:
    """Aggregate won deal counts and USD value at close by quarter and deal type."""
    return (
        booked_deals(deals, as_of)
        .groupBy(_closing_quarter(), "opportunity_type")
        .agg(
            count("*").alias("won_deals"),
            usd_total("amount_usd_at_close").alias("won_usd"),
            count_if(isnull("amount_usd_at_close")).alias("unconverted_deals"),
        )
    )


def win_rate_by_slice(deals: DataFrame, accounts: DataFrame, period: Span) -> DataFrame:
    """Compute New Business win rates by count and amount, overall and per region, segment and lead source."""
    attributes = accounts.select("account_id", "region", "segment")
    closed_deals = look_up_accounts(deals, attributes, "inner").filter(
        is_closed_deal(period)
    )
    slices = {
        name: or_unknown(blank_as_null(name))
        for name in ("region", "segment", "lead_source")
    }
    is_won = col("is_won")
    amount = col("amount_usd_at_close")
    closed_usd = usd_total_or_zero(amount)
    won_usd = usd_total_or_zero(when(is_won, amount))
    return (
        explode_slices(closed_deals, slices)
        .groupBy("slice_kind", "slice_value")
        .agg(
            count("*").alias("decisions"),
            count_if(is_won).alias("wins"),
            (count_if(is_won) / count("*")).alias("win_rate"),
            closed_usd.alias("decided_usd"),
            won_usd.alias("won_usd"),
            try_divide(won_usd.cast("double"), closed_usd.cast("double")).alias(
                "weighted_win_rate"
            ),
        )
    )


def bookings_coverage(
    deals: DataFrame, as_of: date, targets: Mapping[date, float]
) -> DataFrame:
    """Compute pipeline coverage per expected close quarter. `targets` is keyed by quarter start date."""
    is_renewal = col("opportunity_type") == RENEWAL
    amount = col("amount_usd_asof")
    growth_usd = col("growth_usd")
    target = col("target_usd")
    return (
        deals.filter(is_open(as_of, [*GROWTH_TYPES, RENEWAL]))
        .groupBy(_closing_quarter())
        .agg(
            count_if(~is_renewal).alias("growth_deals"),
            usd_total_or_zero(when(~is_renewal, amount)).alias("growth_usd"),
            count_if(is_renewal).alias("renewal_deals"),
            usd_total_or_zero(when(is_renewal, amount)).alias("renewal_usd"),
        )
        .withColumn(
            "target_usd", translate(col("quarter_start"), targets).cast("double")
        )
        .withColumn("coverage", try_divide(growth_usd, target))
        .withColumn(
            "coverage_with_renewals",
            try_divide(growth_usd + col("renewal_usd"), target),
        )
    )


def sales_cycle(timelines: DataFrame, accounts: DataFrame, as_of: date) -> DataFrame:
    """Summarize days from creation to close by deal type, segment and outcome.

    The exact percentiles store one counter per distinct duration, not one value per deal.
    """
    segments = accounts.filter("is_commercial_account").select("account_id", "segment")
    quantiles = percentile("days", [0.5, 0.9])
    return (
        look_up_accounts(timelines, segments, "inner")
        .withColumn("days", datediff("resolved_close_date", "created_date"))
        .filter(
            col("is_closed")
            & (col("resolved_close_date") <= as_of)
            & (col("days") >= 0)
        )
        .withColumn("outcome", when(col("is_won"), "won").otherwise("lost"))
        .groupBy("opportunity_type", "segment", "outcome")
        .agg(
            count("*").alias("deals"),
            avg("days").alias("mean_days"),
            quantiles[0].alias("median_days"),
            quantiles[1].alias("p90_days"),
        )
    )


def stage_conversion(
    history: DataFrame, deals: DataFrame, accounts: DataFrame, as_of: date
) -> DataFrame:
    """Compute stage transition rates and mean time in stage. `next_stage` is null for deals still in the stage."""
    commercial_accounts = accounts.filter("is_commercial_account").select("account_id")
    commercial_deals = look_up_accounts(deals, commercial_accounts, "left_semi").select(
        "opportunity_id"
    )
    stage_entries = (
        look_up(
            history,
            commercial_deals,
            "opportunity_id",
            "left_semi",
            row_id="history_id",
        )
        .filter(col("to_stage").isNotNull() & ~is_after_day("changed_at", as_of))
        .select(
            "opportunity_id",
            "history_id",
            unix_seconds("changed_at").alias("entered"),
            col("to_stage").alias("stage"),
        )
    )
    transitions = with_next_value(
        stage_entries,
        "opportunity_id",
        ["entered", "history_id"],
        struct("stage", "entered"),
        "next",
    )
    return (
        transitions.groupBy("stage", col("next.stage").alias("next_stage"))
        .agg(
            count("*").alias("visits"),
            count_distinct("opportunity_id").alias("deals"),
            (avg(col("next.entered") - col("entered")) / SECONDS_PER_DAY).alias(
                "mean_days"
            ),
        )
        .withColumn(
            "share", col("visits") / F.sum("visits").over(Window.partitionBy("stage"))
        )
        .select("stage", "next_stage", "visits", "deals", "share", "mean_days")
    )


def _closes_within(period: Span, deal_type: str) -> Column:
    return (
        col("is_commercial_account")
        & (col("opportunity_type") == deal_type)
        & col("resolved_close_date").between(*period)
    )


def _closing_quarter() -> Column:
    return trunc("resolved_close_date", "quarter").alias("quarter_start")


def _sales_aggregates(calendar: Calendar) -> list[Column]:
    """Build the aggregates shared by `headline_metrics` and `rep_scorecard` so the two stay consistent."""
    is_open_deal = is_open(calendar.as_of)
    is_booked_qtd = is_booking(calendar.quarter_to_date)
    is_closed_ttm = is_closed_deal(calendar.trailing_year)
    won_count = count_if(is_closed_ttm & col("is_won"))
    closed_count = count_if(is_closed_ttm)
    return [
        count_if(is_open_deal).alias("open_opportunities"),
        count_if(is_open_deal & col("is_monetary_valid")).alias(
            "valued_open_opportunities"
        ),
        usd_total(when(is_open_deal, col("amount_usd_asof"))).alias("open_growth_usd"),
        usd_total(when(is_booked_qtd, col("amount_usd_at_close"))).alias(
            "q2_new_business_won_usd"
        ),
        closed_count.alias("ttm_decisions"),
        won_count.alias("ttm_wins"),
        try_divide(won_count, closed_count).alias("ttm_win_rate"),
    ]
