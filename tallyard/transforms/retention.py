"""ARR movements between two dates (new, expansion, contraction, churn) and retention metrics.

Both dates use the same exchange rate (constant currency), so FX changes are not mistaken for customer
activity. Movements are classified per customer, after aggregating all of its terms, so that an
amendment is not reported as churn plus new business.
"""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tallyard.functions.logic import explode_literals, is_true, translate
from tallyard.functions.money import to_usd, usd_total_or_zero
from tallyard.operators.frames import union_by_name
from tallyard.periods import Period
from tallyard.scratch import materialize
from tallyard.transforms.currency import exact_rates, latest_rates, with_rate
from tallyard.transforms.terms import is_active_on

MOVEMENTS = ["new_arr_usd", "expansion_arr_usd", "contraction_arr_usd", "churn_arr_usd"]


def terms_at_boundaries(terms: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Return one row per term and period where the term is active on the period's `start_date` or `end_date`."""
    period_structs = [
        struct(
            lit(name).alias("period_name"),
            lit(start).alias("start_date"),
            lit(end).alias("end_date"),
        )
        for name, start, end in periods
    ]
    return terms.select("*", inline(array(*period_structs))).filter(
        is_active_on(col("start_date")) | is_active_on(col("end_date"))
    )


def arr_on(date_col: str, rate_col: str = "rate_to_usd") -> Column:
    """Sum the USD ARR of the terms that are active on the date in `date_col`."""
    return usd_total_or_zero(when(is_active_on(col(date_col)), to_usd("arr", rate_col)))


def boundary_arr(
    terms: DataFrame, fx_rates: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Return each account's opening and ending ARR per period, both converted at the end date's rate."""
    rates = exact_rates(fx_rates, [period.end for period in periods])
    return (
        with_rate(terms_at_boundaries(terms, periods), rates, "end_date", "inner")
        .groupBy("period_name", "account_id")
        .agg(
            arr_on("start_date").alias("start_arr_usd"),
            arr_on("end_date").alias("end_arr_usd"),
        )
    )


def classify_movements(period_arr: DataFrame) -> DataFrame:
    """Add the four ARR movement columns. At most one is nonzero; all are 0 if start or end ARR is negative."""
    start_arr = col("start_arr_usd")
    end_arr = col("end_arr_usd")
    return period_arr.withColumns(
        {
            "new_arr_usd": when((start_arr == 0) & (end_arr > 0), end_arr).otherwise(0),
            "expansion_arr_usd": when(
                (start_arr > 0) & (end_arr > start_arr), end_arr - start_arr
            ).otherwise(0),
            "contraction_arr_usd": when(
                (end_arr > 0) & (end_arr < start_arr), start_arr - end_arr
            ).otherwise(0),
            "churn_arr_usd": when(
                (end_arr == 0) & (start_arr > 0), start_arr
            ).otherwise(0),
        }
    )


def retention_metrics(movements: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Return the ARR bridge for each period, with gross (`grr`) and net (`nrr`) revenue retention."""
    period_name = col("period_name")
    return _aggregate_bridge(movements).select(
        "period_name",
        translate(period_name, {period.name: period.start for period in periods}).alias(
            "start_date"
        ),
        translate(period_name, {period.name: period.end for period in periods}).alias(
            "end_date"
        ),
        "opening_arr_usd",
        "ending_arr_usd",
        *MOVEMENTS,
        (col("ending_arr_usd") - col("opening_arr_usd")).alias("net_new_arr_usd"),
        "grr",
        "nrr",
        col("opening_customers").alias("opening_accounts"),
        col("ending_customers").alias("ending_accounts"),
    )


def family_retention(movements: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Return the ARR bridge with each corporate family as one customer, and the account-level loss this nets out."""
    loss = col("contraction_arr_usd") + col("churn_arr_usd")
    family_arr = (
        movements.join(
            hierarchy.select("account_id", "root_account_id"), "account_id", "left"
        )
        .groupBy(
            "period_name", coalesce("root_account_id", "account_id").alias("family_id")
        )
        .agg(
            usd_total_or_zero("start_arr_usd").alias("start_arr_usd"),
            usd_total_or_zero("end_arr_usd").alias("end_arr_usd"),
            usd_total_or_zero(loss).alias("members_loss"),
        )
    )
    hidden_loss = (usd_total_or_zero("members_loss") - usd_total_or_zero(loss)).alias(
        "hidden_loss_usd"
    )
    return _aggregate_bridge(
        classify_movements(family_arr), hidden_loss
    ).withColumnsRenamed(
        {"opening_customers": "opening_families", "ending_customers": "ending_families"}
    )


def monthly_bridge(
    terms: DataFrame, fx_rates: DataFrame, month_ends: Sequence[date]
) -> DataFrame:
    """Return the ARR bridge between consecutive month-ends, at the latest rates as of each closing date.

    Reactivations are reported separately from new business, and the FX revaluation of the opening ARR
    separately from both.
    """
    terms = materialize(
        terms.select(
            "account_id", "arr", "currency", "term_start_date", "effective_end_date"
        )
    )
    months = [Period(f"{end:%Y-%m}", start, end) for start, end in pairwise(month_ends)]
    rates = latest_rates(fx_rates, month_ends)
    account_arr = (
        terms_at_boundaries(terms, months)
        .transform(with_rate, rates, "end_date", "left")
        .transform(with_rate, rates, "start_date", "left", name="opening_rate")
        .groupBy("account_id", "start_date", col("end_date").alias("month_end"))
        .agg(
            arr_on("start_date").alias("start_arr_usd"),
            arr_on("end_date").alias("end_arr_usd"),
            (arr_on("start_date") - arr_on("start_date", "opening_rate")).alias(
                "fx_effect_usd"
            ),
        )
    )
    first_paid_dates = (
        terms.filter("arr > 0 AND term_start_date < effective_end_date")
        .groupBy(col("account_id").alias("payer_id"))
        .agg(F.min("term_start_date").alias("first_paid_on"))
    )
    movements = classify_movements(account_arr).join(
        first_paid_dates, col("account_id").eqNullSafe(col("payer_id")), "left"
    )
    month_spine = terms.sparkSession.range(1).select(
        explode_literals(month_ends[1:]).alias("month_end")
    )
    is_reactivation = is_true(col("first_paid_on") < col("start_date"))
    new_arr = col("new_arr_usd")
    measures = {
        "opening_arr_usd": "start_arr_usd",
        "new_arr_usd": when(~is_reactivation, new_arr),
        "reactivation_arr_usd": when(is_reactivation, new_arr),
        "expansion_arr_usd": "expansion_arr_usd",
        "contraction_arr_usd": "contraction_arr_usd",
        "churn_arr_usd": "churn_arr_usd",
        "ending_arr_usd": "end_arr_usd",
        "fx_effect_usd": "fx_effect_usd",
    }
    return (
        union_by_name([movements, month_spine])
        .groupBy("month_end")
        .agg(
            *(
                usd_total_or_zero(amount).alias(name)
                for name, amount in measures.items()
            )
        )
    )


def _aggregate_bridge(movements: DataFrame, *extra_aggs: Column) -> DataFrame:
    start_arr = col("start_arr_usd")
    end_arr = col("end_arr_usd")
    opening_arr = usd_total_or_zero(start_arr)
    gross_retained_arr = (
        opening_arr
        - usd_total_or_zero("contraction_arr_usd")
        - usd_total_or_zero("churn_arr_usd")
    )
    net_retained_arr = usd_total_or_zero(when(start_arr > 0, end_arr))
    return movements.groupBy("period_name").agg(
        opening_arr.alias("opening_arr_usd"),
        usd_total_or_zero(end_arr).alias("ending_arr_usd"),
        *(usd_total_or_zero(movement).alias(movement) for movement in MOVEMENTS),
        try_divide(gross_retained_arr.cast("double"), opening_arr.cast("double")).alias(
            "grr"
        ),
        try_divide(net_retained_arr.cast("double"), opening_arr.cast("double")).alias(
            "nrr"
        ),
        count_if(start_arr > 0).alias("opening_customers"),
        count_if(end_arr > 0).alias("ending_customers"),
        *extra_aggs,
    )
