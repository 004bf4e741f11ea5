"""Metrics that distinguish telemetry data loss from a real decline in customer usage.

Outage impact is estimated from the days before and after it. Only days with at least one event count
as observed, so days with no events are left to the completeness monitor.
"""

from collections.abc import Mapping
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    bround,
    col,
    count,
    count_if,
    date_add,
    grouping,
    inline,
    lit,
    nullif,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
)

from tallyard.functions.dates import is_within_days
from tallyard.functions.logic import explode_literals, is_true, sum_or_zero
from tallyard.functions.money import usd_total_or_zero
from tallyard.functions.text import blank_as_null, or_unknown
from tallyard.operators.frames import combine_totals, explode_slices
from tallyard.periods import OutageWindows, Span
from tallyard.scratch import materialize
from tallyard.transforms.usage import past_events


def window_stats(daily_usage: DataFrame, windows: Mapping[str, Span]) -> DataFrame:
    """Return the event count, observed days and mean events per observed day for each named window."""
    window_structs = [
        struct(
            lit(name).alias("window_name"),
            lit(first_day).alias("first_day"),
            lit(last_day).alias("last_day"),
            col(f"{name}_events").alias("event_count"),
            col(f"{name}_days").alias("observed_days"),
            _daily_mean(name).alias("daily_events"),
        )
        for name, (first_day, last_day) in windows.items()
    ]
    return daily_usage.agg(
        *_event_counts_by_span(windows), *_day_counts_by_span(windows)
    ).select(inline(array(*window_structs)))


def engagement_summary(
    daily_usage: DataFrame, at_risk_accounts: DataFrame, windows: OutageWindows
) -> DataFrame:
    """Return a single-row summary of outage impact, sustained usage change and at-risk accounts."""
    spans = {
        **_outage_spans(windows),
        "jan_feb": windows.baseline,
        "apr_jun": windows.recent,
    }
    at_risk_totals = at_risk_accounts.agg(
        count("*").alias("targeted_accounts"),
        bround(usd_total_or_zero("arr_usd"), 2).alias("targeted_arr_usd"),
    )
    expected, missing, divisor = _incident_shortfall()
    scaled_baseline = col("jan_feb_events") * col("apr_jun_days")
    scaled_recent = col("apr_jun_events") * col("jan_feb_days")

    def round_daily_mean(window: str) -> Column:
        return bround(_daily_mean(window), 1).alias(f"{window}_daily_events")

    return combine_totals(
        daily_usage.agg(*_event_counts_by_span(spans), *_day_counts_by_span(spans)),
        at_risk_totals,
    ).select(
        round_daily_mean("pre"),
        round_daily_mean("incident"),
        round_daily_mean("post"),
        bround(try_divide(100.0 * missing, expected), 1).alias("capture_loss_pct"),
        when(col("incident_days") > 0, bround(missing / divisor))
        .cast("long")
        .alias("missing_events"),
        round_daily_mean("jan_feb"),
        round_daily_mean("apr_jun"),
        bround(
            try_divide(100.0 * (scaled_recent - scaled_baseline), scaled_baseline), 1
        ).alias("apr_jun_vs_jan_feb_pct"),
        *at_risk_totals.columns,
    )


def capture_loss_by_slice(
    events: DataFrame, accounts: DataFrame, windows: OutageWindows
) -> DataFrame:
    """Estimate event loss overall, per event name and per region. Telemetry loss affects all slices equally."""
    spans = _outage_spans(windows)
    in_any_window = reduce(
        or_, (is_within_days("event_ts", *span) for span in spans.values())
    )
    counts = materialize(
        past_events(events)
        .filter(in_any_window)
        .groupBy("account_id", "event_date", "event_name")
        .agg(count("*").alias("event_count"))
        .join(accounts.select("account_id", "region"), "account_id", "left")
        .groupBy("region", "event_date", "event_name")
        .agg(F.sum("event_count").alias("event_count"))
    )
    slice_counts = explode_slices(
        counts,
        {name: or_unknown(blank_as_null(name)) for name in ("event_name", "region")},
    )
    # Each slice kind covers all events, so its observed days match those of the whole product.
    # The result has at most three rows regardless of input size, so it is safe to broadcast.
    observed_days = (
        slice_counts.select("slice_kind", "event_date")
        .distinct()
        .groupBy("slice_kind")
        .agg(*_day_counts_by_span(spans))
    )
    expected, missing, divisor = _incident_shortfall()
    return (
        slice_counts.groupBy("slice_kind", "slice_value")
        .agg(*_event_counts_by_span(spans))
        .join(broadcast(observed_days), "slice_kind")
        .select(
            "slice_kind",
            "slice_value",
            *(_daily_mean(window).alias(f"{window}_daily_events") for window in spans),
            (expected / divisor).alias("expected_events"),
            (missing / divisor).alias("missing_events"),
            try_divide(missing, expected).alias("capture_loss"),
        )
    )


def completeness_monitor(
    events: DataFrame, as_of: date, baseline_days: int = 28, threshold: float = 0.5
) -> DataFrame:
    """Compare each calendar day with the preceding `baseline_days` and flag sharp drops.

    `mix_shift` is the total variation distance between the day's distribution of event names
    and the baseline's.
    """
    # Count by (date, event name) and (date, account) in one pass; account IDs are aggregated out before materializing.
    grouping_sets = [("event_date", "event_name"), ("event_date", "account_id")]
    counts = materialize(
        past_events(events)
        .dropna(subset="event_date")
        .groupingSets(grouping_sets, "event_date", "event_name", "account_id")
        .agg((grouping("account_id") == 1).alias("by_name"), count("*").alias("events"))
        .groupBy("event_date", "event_name")
        .agg(
            sum_or_zero(when(col("by_name"), col("events"))).alias("events"),
            count("account_id").alias("accounts"),
        )
    )
    date_spine = counts.agg(F.min("event_date").alias("first_day")).select(
        posexplode(sequence("first_day", lit(as_of))).alias("day_no", "event_date")
    )
    # An unpartitioned window is safe here: there is only one row per calendar day.
    baseline_window = Window.orderBy("day_no").rowsBetween(-baseline_days, -1)
    has_baseline = col("day_no") >= baseline_days
    daily_totals = materialize(
        date_spine.join(counts, "event_date", "left")
        .groupBy("day_no", "event_date")
        .agg(
            sum_or_zero("events").alias("event_count"),
            sum_or_zero("accounts").alias("active_accounts"),
        )
        .withColumn(
            "baseline_events",
            when(has_baseline, F.sum("event_count").over(baseline_window)),
        )
        .withColumn(
            "baseline_accounts",
            when(has_baseline, F.sum("active_accounts").over(baseline_window)),
        )
    )
    event_ratio = try_divide(col("event_count") * baseline_days, "baseline_events")
    account_ratio = try_divide(
        col("active_accounts") * baseline_days, "baseline_accounts"
    )
    return daily_totals.join(
        _mix_shift(counts, daily_totals, baseline_days), "event_date", "left"
    ).select(
        "event_date",
        "event_count",
        "active_accounts",
        event_ratio.alias("event_ratio"),
        account_ratio.alias("account_ratio"),
        "mix_shift",
        is_true((event_ratio < threshold) | (account_ratio < threshold)).alias(
            "is_alert"
        ),
    )


def _mix_shift(
    counts: DataFrame, daily_totals: DataFrame, baseline_days: int
) -> DataFrame:
    lag_days, events = col("age"), col("events")
    share_diff = try_divide("on_the_day", "event_count") - try_divide(
        "in_baseline", "baseline_events"
    )
    return (
        counts.withColumn("age", explode_literals(range(baseline_days + 1)))
        .groupBy(date_add("event_date", lag_days).alias("event_date"), "event_name")
        .agg(
            sum_or_zero(when(lag_days == 0, events)).alias("on_the_day"),
            sum_or_zero(when(lag_days > 0, events)).alias("in_baseline"),
        )
        .join(daily_totals, "event_date")
        .groupBy("event_date")
        .agg((F.sum(F.abs(share_diff)) / 2).alias("mix_shift"))
    )


def _outage_spans(windows: OutageWindows) -> dict[str, Span]:
    return {"pre": windows.pre, "incident": windows.incident, "post": windows.post}


def _event_counts_by_span(spans: Mapping[str, Span]) -> list[Column]:
    day = col("event_date")
    events = col("event_count")
    return [
        sum_or_zero(when(day.between(*span), events)).alias(f"{name}_events")
        for name, span in spans.items()
    ]


def _day_counts_by_span(spans: Mapping[str, Span]) -> list[Column]:
    day = col("event_date")
    return [
        count_if(day.between(*span)).alias(f"{name}_days")
        for name, span in spans.items()
    ]


def _daily_mean(window: str) -> Column:
    return try_divide(f"{window}_events", f"{window}_days")


def _incident_shortfall() -> tuple[Column, Column, Column]:
    """Return the expected and missing incident event counts as integer numerators, plus their common divisor.

    Deferring the division keeps .5 ties exact for rounding. All three are null if the pre- or
    post-incident window has no observed days.
    """
    pre_days, post_days = (
        nullif(col(f"{window}_days"), lit(0)) for window in ("pre", "post")
    )
    divisor = 2 * pre_days * post_days
    expected = (col("pre_events") * post_days + col("post_events") * pre_days) * col(
        "incident_days"
    )
    return expected, expected - col("incident_events") * divisor, divisor
