"""Point-in-time annual recurring revenue (ARR).

Billing is the source of truth for ARR: terms are included based on their dates, regardless of the
account's status in the CRM.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tallyard.functions.logic import is_true
from tallyard.functions.money import (
    to_usd,
    amount_or_zero,
    usd_total,
    usd_total_or_zero,
)
from tallyard.functions.text import or_unknown
from tallyard.periods import ONE_DAY, Span
from tallyard.transforms.currency import (
    exact_rates,
    with_rate,
    with_rate_as_of,
    with_spot_rate,
)
from tallyard.transforms.terms import active_terms, is_active_on, terms_at_snapshots
from tallyard.vocabulary import ACTIVE_STATUS


def priced_active_terms(
    terms_df: DataFrame, fx_rates_df: DataFrame, as_of: date
) -> DataFrame:
    """Return the terms active on `as_of` with `arr_usd`. Terms with no FX rate for that date are dropped."""
    return with_spot_rate(
        active_terms(terms_df, as_of), fx_rates_df, as_of, "inner"
    ).withColumn("arr_usd", to_usd("arr"))


def account_arr(priced_terms_df: DataFrame) -> DataFrame:
    """Aggregate ARR per account, along with the earliest end date of its active terms."""
    return priced_terms_df.groupBy("account_id").agg(
        usd_total("arr_usd").alias("arr_usd"),
        count("*").alias("active_lines"),
        F.min("effective_end_date").alias("next_contract_event_date"),
    )


def active_arr(account_arr_df: DataFrame) -> DataFrame:
    """Return a single row with total ARR, rounded to cents, and the number of active accounts."""
    return account_arr_df.agg(
        F.round(usd_total("arr_usd"), 2).alias("active_arr_usd"),
        count("account_id").alias("active_customer_accounts"),
    )


def arr_account_monthly(
    terms_df: DataFrame, fx_rates_df: DataFrame, month_ends: Sequence[date]
) -> DataFrame:
    """Compute ARR per account and month-end, converted at each month-end's FX rate."""
    active_terms_df = terms_at_snapshots(terms_df, month_ends)
    return (
        with_rate(
            active_terms_df,
            exact_rates(fx_rates_df, month_ends),
            "snapshot_date",
            "inner",
        )
        .groupBy("snapshot_date", "account_id")
        .agg(
            usd_total(to_usd("arr")).alias("arr_usd"),
            count("*").alias("active_subscription_lines"),
        )
    )


def arr_trend(monthly_arr_df: DataFrame) -> DataFrame:
    """Compute total ARR and the number of active accounts per month-end."""
    return monthly_arr_df.groupBy("snapshot_date").agg(
        usd_total("arr_usd").alias("arr_usd"), count("*").alias("active_accounts")
    )


def arr_by_slice(priced_terms_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Build an ARR cube over region, segment and product. Rolled-up dimensions are null in subtotal rows."""
    dimensions = ["region", "segment", "product_name"]
    account_product_df = priced_terms_df.groupBy("account_id", "product_name").agg(
        usd_total("arr_usd").alias("arr_usd"), count("*").alias("active_lines")
    )
    return (
        account_product_df.join(
            accounts_df.select("account_id", "region", "segment"), "account_id", "left"
        )
        .withColumns({dimension: or_unknown(dimension) for dimension in dimensions})
        .cube(*dimensions)
        .agg(
            usd_total_or_zero("arr_usd").alias("arr_usd"),
            F.sum("active_lines").alias("active_lines"),
            count_distinct("account_id").alias("accounts"),
        )
    )


def arr_daily(
    terms_df: DataFrame, fx_rates_df: DataFrame, date_range: Span
) -> DataFrame:
    """Compute ARR per day and currency at the latest FX rate as of that day, including the rate's age.

    Each term produces two deltas, at its start and its end, instead of one row per active day.
    The running sum then processes at most one row per day and currency.
    """
    arr = amount_or_zero("arr")
    start_date = greatest("term_start_date", lit(date_range.first))
    end_date = least("effective_end_date", lit(date_range.last + ONE_DAY))
    deltas = array(
        struct(start_date.alias("day"), lit(1).alias("lines"), arr.alias("arr")),
        struct(end_date.alias("day"), lit(-1).alias("lines"), (-arr).alias("arr")),
    )
    currency_window = Window.partitionBy("currency").orderBy("day")
    daily_totals_df = (
        terms_df.dropna(subset=["term_start_date", "effective_end_date"])
        .filter(start_date < end_date)
        .select("currency", inline(deltas))
        .groupBy("currency", "day")
        .agg(F.sum("lines").alias("lines"), F.sum("arr").alias("arr"))
        .select(
            "currency",
            "day",
            date_sub(lead("day").over(currency_window), 1).alias("until"),
            F.sum("lines").over(currency_window).alias("active_lines"),
            F.sum("arr").over(currency_window).cast("decimal(25,2)").alias("arr_local"),
        )
        .filter("active_lines > 0")
        .withColumn("arr_date", explode(sequence("day", "until")))
    )
    return with_rate_as_of(daily_totals_df, fx_rates_df, "arr_date").select(
        "arr_date",
        "currency",
        "active_lines",
        "arr_local",
        "rate_date",
        datediff("arr_date", "rate_date").alias("rate_age_days"),
        to_usd("arr_local").alias("arr_usd"),
    )


def reconcile_arr_definitions(
    terms_df: DataFrame, fx_rates_df: DataFrame, as_of: date
) -> DataFrame:
    """Compute ARR under three definitions of 'active', with each one's extra and missed ARR versus 'effective'."""
    definitions = {
        "effective": is_active_on(as_of),
        "dates_only": is_active_on(as_of, end="term_end_date"),
        "status_only": col("status") == ACTIVE_STATUS,
    }
    # Pre-aggregate by account to avoid a distinct count for each of the three definitions.
    is_effective = is_true(definitions["effective"])
    arr_usd = to_usd("arr")
    account_aggs, definition_aggs = [], []
    for name, condition in definitions.items():
        is_active = is_true(condition)
        filters = {
            "arr_usd": is_active,
            "extra_usd": is_active & ~is_effective,
            "missed_usd": is_effective & ~is_active,
        }
        account_aggs.append(count_if(is_active).alias(name))
        account_aggs += [
            usd_total(when(predicate, arr_usd)).alias(f"{name}_{metric}")
            for metric, predicate in filters.items()
        ]
        definition_aggs.append(
            struct(
                lit(name).alias("definition"),
                amount_or_zero(F.sum(name)).alias("active_lines"),
                count(when(col(name) > 0, col("account_id"))).alias("accounts"),
                *(
                    usd_total_or_zero(f"{name}_{metric}").alias(metric)
                    for metric in filters
                ),
            )
        )
    return (
        with_spot_rate(terms_df, fx_rates_df, as_of, "inner")
        .groupBy("account_id")
        .agg(*account_aggs)
        .agg(array(*definition_aggs).alias("definitions"))
        .select(inline("definitions"))
    )
