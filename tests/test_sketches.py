"""Tests comparing approximate distinct counts with exact counts."""

from pyspark.sql.functions import count, count_distinct, explode, expr, lit
from pytest import approx

from tallyard import Warehouse
from tallyard.queries import engagement
from tallyard.transforms import usage
from tests.support import values


def test_small_counts_are_exact_including_empty_strings_and_excluding_nulls(
    spark, awkward_data
):
    assert values(engagement.approx_engagement_daily(spark, awkward_data)) == values(
        engagement.engagement_daily(spark, awkward_data)
    )


def test_large_counts_are_within_tolerance_and_independent_of_row_order(spark):
    events = spark.range(300_000).selectExpr(
        "timestamp_seconds(id % 3 * 86400) AS event_ts",
        "string(id % 7001) AS account_id",
        "string(id) AS user_email",
        "string(null) AS session_id",
        "false AS is_future_event",
    )
    estimates = values(usage.estimated_daily(usage.daily_sketches(events)))
    assert [row[1:] for row in estimates] == [
        approx((100_000, 7001, 100_000, 0), rel=0.03)
    ] * 3
    assert (
        values(usage.estimated_daily(usage.daily_sketches(events.repartition(1))))
        == estimates
    )


def test_period_rollups_of_daily_sketches_do_not_double_count(spark, small_data):
    events = usage.past_events(
        Warehouse.over(spark, small_data).clean_usage_events
    ).dropna(subset="event_date")
    exact_df = (
        events.withColumn("kind", explode(lit(["week", "month", "quarter"])))
        .groupBy("kind", expr("date(date_trunc(kind, event_date)) AS start"))
        .agg(count("*"), count_distinct("user_email"), count_distinct("account_id"))
    )
    estimated_df = engagement.approx_active_users_by_period(spark, small_data)
    for actual, expected in zip(values(estimated_df), values(exact_df), strict=True):
        assert actual[:3] == expected[:3] and actual[3:] == approx(
            expected[3:], rel=0.03
        )
