"""Reconciliation of business metrics between months, departments and loads."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    last_day,
    lit,
    min_by,
    trunc,
    when,
)

from tallyard.functions.logic import explode_literals, sum_or_zero
from tallyard.functions.money import USD, to_usd, usd_total, usd_total_or_zero
from tallyard.operators.frames import union_by_name
from tallyard.transforms.currency import with_spot_rate
from tallyard.transforms.funnel import booked_deals
from tallyard.transforms.usage import past_events
from tallyard.vocabulary import GROWTH_TYPES, WON_STAGE


def open_deal_bridge(deals: DataFrame, month_ends: Sequence[date]) -> DataFrame:
    """Compute the count and value of opening, created, won, lost and ending growth deals per type and month.

    Deals are pre-aggregated into cohorts by creation and close month, so only those few rows are
    exploded across `month_ends`.
    """
    closed_date = col("state_closed_date")
    cohorts = (
        deals.filter(
            col("is_commercial_account") & col("opportunity_type").isin(*GROWTH_TYPES)
        )
        .dropna(subset="created_date")
        .groupBy(
            "opportunity_type",
            last_day("created_date").alias("came"),
            last_day(
                when(closed_date.isNotNull(), greatest("created_date", closed_date))
            ).alias("left"),
            coalesce(col("first_close_stage") == WON_STAGE, "is_won", lit(False)).alias(
                "as_won"
            ),
        )
        .agg(count("*").alias("deals"), usd_total("amount_usd_asof").alias("usd"))
    )
    deal_type_spine = deals.sparkSession.range(1).select(
        explode_literals(GROWTH_TYPES).alias("opportunity_type")
    )
    month = col("month_end")
    created_month = col("came")
    closed_month = coalesce("left", lit(date.max))
    conditions = {
        "opening": (created_month < month) & (closed_month >= month),
        "created": created_month == month,
        "won": (closed_month == month) & col("as_won"),
        "lost": (closed_month == month) & ~col("as_won"),
        "ending": (created_month <= month) & (closed_month > month),
    }
    return (
        union_by_name([cohorts, deal_type_spine])
        .withColumn("month_end", explode_literals(month_ends))
        .groupBy("month_end", "opportunity_type")
        .agg(
            *(
                sum_or_zero(when(cond, col("deals"))).alias(f"{name}_deals")
                for name, cond in conditions.items()
            ),
            *(
                usd_total_or_zero(when(cond, col("usd"))).alias(f"{name}_usd")
                for name, cond in conditions.items()
            ),
        )
    )


def reconcile_bookings_to_billing(
    deals: DataFrame, subscriptions: DataFrame, fx: DataFrame, as_of: date
) -> DataFrame:
    """Compare each deal's booked amount with the ARR billed by its earliest terms.

    Includes every deal that is booked or referenced by a term. `finding` holds the match status.
    """
    totals_by_start_date = (
        with_spot_rate(
            subscriptions.dropna(subset="source_opportunity_id"), fx, as_of, "left"
        )
        .groupBy(
            col("source_opportunity_id").alias("opportunity_id"), "term_start_date"
        )
        .agg(
            count("*").alias("terms"),
            count("account_id").alias("owned_terms"),
            F.min("account_id").alias("lowest"),
            F.max("account_id").alias("highest"),
            usd_total(to_usd("arr")).alias("arr_usd"),
        )
    )
    has_one_account = (F.sum("owned_terms") == F.sum("terms")) & (
        F.min("lowest") == F.max("highest")
    )
    billings = totals_by_start_date.groupBy("opportunity_id").agg(
        F.sum("terms").alias("terms"),
        when(has_one_account, F.min("lowest")).alias("billed_account"),
        F.min("term_start_date").alias("first_start_date"),
        min_by("arr_usd", "term_start_date").alias("billed_arr_usd"),
    )
    bookings = booked_deals(deals, as_of).select(
        "opportunity_id", "account_id", col("amount_usd_asof").alias("booked_usd")
    )
    match_status = (
        when(isnull("account_id"), "not_booked")
        .when(isnull("terms"), "not_billed")
        .when(col("billed_account") == col("account_id"), "linked")
        .otherwise("other_account")
    )
    return bookings.join(billings, "opportunity_id", "full").select(
        "opportunity_id",
        "account_id",
        match_status.alias("finding"),
        coalesce("terms", lit(0)).alias("terms"),
        "first_start_date",
        "booked_usd",
        "billed_arr_usd",
        (col("billed_arr_usd") - col("booked_usd")).alias("gap_usd"),
    )


def revenue_measures(
    monthly_arr: DataFrame, deals: DataFrame, as_of: date
) -> DataFrame:
    """Return row-level monthly ARR and bookings measures as input to `restatements`."""
    arr = _select_measure(monthly_arr, "arr_usd", "snapshot_date", col("arr_usd"))
    bookings = _select_measure(
        booked_deals(deals, as_of),
        "won_usd",
        "resolved_close_date",
        col("amount_usd_at_close"),
    )
    return arr.unionByName(bookings)


def usage_measures(events: DataFrame) -> DataFrame:
    """Return row-level monthly event count measures as input to `restatements`."""
    return _select_measure(past_events(events), "event_count", "usage_month", lit(1))


def restatements(
    before: DataFrame, after: DataFrame, unchanged: DataFrame
) -> DataFrame:
    """Return the totals per measure, month and account that differ between `before` and `after`.

    Rows in `unchanged` contribute to both totals.
    """
    group_cols = ["measure", "month_start", "account_id"]
    value = col("value")
    dfs = [
        before.withColumn("value_before", value),
        after.withColumn("value_after", value),
        unchanged.withColumns({"value_before": value, "value_after": value}),
    ]
    return (
        union_by_name(dfs)
        .groupBy(*group_cols)
        .agg(
            *(
                usd_total_or_zero(col_name).alias(col_name)
                for col_name in ("value_before", "value_after")
            )
        )
        .withColumn("difference", col("value_after") - col("value_before"))
        .filter("difference <> 0")
    )


def _select_measure(
    df: DataFrame, measure: str, date_col: str, value: Column
) -> DataFrame:
    month = trunc(date_col, "month").alias("month_start")
    return df.select(
        lit(measure).alias("measure"),
        month,
        "account_id",
        value.cast(USD).alias("value"),
    )
