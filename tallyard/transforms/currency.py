"""Exchange rate lookups and joins.

There is at most one rate per day and currency, so the rate table grows with the date range, not with
transaction volume. Rates are broadcast after a size check to avoid shuffling the fact rows.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    max_by,
    sequence,
    when,
)

from tallyard.functions.logic import explode_literals
from tallyard.operators.frames import broadcast_if_small


def exact_rates(fx: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return `day`, `currency` and `rate_to_usd` for rates dated exactly on one of `dates`."""
    matching_rates = fx.filter(col("rate_date").isin(*dates))
    return matching_rates.select(
        col("rate_date").alias("day"), "currency", "rate_to_usd"
    )


def latest_rates(fx: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Like `exact_rates`, but return each currency's latest rate on or before each date, with its `rate_date`."""
    return (
        fx.withColumn("day", explode_literals(sorted(set(dates))))
        .filter("rate_date <= day")
        .groupBy("day", "currency")
        .agg(
            F.max("rate_date").alias("rate_date"),
            max_by("rate_to_usd", "rate_date").alias("rate_to_usd"),
        )
    )


def with_rate(
    rows: DataFrame, rates: DataFrame, day: str, how: str, name: str = "rate_to_usd"
) -> DataFrame:
    """Join the output of `exact_rates` or `latest_rates` on currency and the date column named by `day`."""
    renamed_rates = rates.select(
        col("day").alias(day), "currency", col("rate_to_usd").alias(name)
    )
    return rows.join(broadcast_if_small(renamed_rates), [day, "currency"], how).select(
        *rows.columns, name
    )


def with_spot_rate(rows: DataFrame, fx: DataFrame, day: date, how: str) -> DataFrame:
    """Add the `rate_to_usd` dated exactly `day`. An inner join drops rows with no matching rate."""
    rates = broadcast_if_small(exact_rates(fx, [day]).drop("day"))
    return rows.join(rates, "currency", how).select(*rows.columns, "rate_to_usd")


def with_rate_as_of(rows: DataFrame, fx: DataFrame, day: str) -> DataFrame:
    """Add `rate_date` and `rate_to_usd` from the latest rate on or before the date in each row's `day` column.

    Rates are forward-filled, and lookup dates are capped at the currency's last rate date.
    This turns the as-of join into an equi-join in which each row matches at most one rate.
    """
    next_rate_date = lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    daily_rates = fx.withColumn(
        "until", coalesce(date_sub(next_rate_date, 1), "rate_date")
    ).select(
        "currency",
        "rate_date",
        "rate_to_usd",
        explode(sequence("rate_date", "until")).alias("_day"),
    )
    last_rate_dates = fx.groupBy("currency").agg(F.max("rate_date").alias("_last_day"))
    row_date = col(day)
    last_rate_date = col("_last_day")
    return (
        rows.join(broadcast_if_small(last_rate_dates), "currency", "left")
        .withColumn(
            "_day", when(row_date > last_rate_date, last_rate_date).otherwise(row_date)
        )
        .join(broadcast_if_small(daily_rates), ["currency", "_day"], "left")
        .select(*rows.columns, "rate_date", "rate_to_usd")
    )
