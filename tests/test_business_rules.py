"""Test the metric definitions on small inputs with hand-calculated expected results."""

from pytest import approx

from tallyard import Calendar, OutageWindows, Warehouse
from tallyard.forecast.bookings import BookingsForecast
from tallyard.transforms import families, retention, segments, telemetry
from tests.rows import account, deal, move, term
from tests.support import by_key, day, frame, sources, values

AS_OF = "2026-06-30"
AS_OF_USD_RATES = [(AS_OF, "USD", 1)]


def test_reporting_excludes_more_accounts_than_the_forecast(spark):
    accounts = [
        account("plain"),
        account("contest", account_name="Contest Ltd"),
        account("demo", account_name="Big DEMO"),
        account("own", domain=" OurCo.example "),
        account("no domain", domain=None),
        account("deleted", is_deleted=True),
    ]
    deals = [deal(row["account_id"], account_id=row["account_id"]) for row in accounts]
    tables = sources(spark, crm_accounts=accounts, crm_opportunities=deals)
    cleaned_df = Warehouse(tables).clean_accounts
    assert values(cleaned_df.filter("is_commercial_account"), "account_id") == [
        ("plain",)
    ]
    assert values(cleaned_df.filter("is_internal_test"), "account_id") == [
        ("contest",),
        ("demo",),
        ("own",),
    ]
    open_deals_df = BookingsForecast(tables).open_deals
    assert values(open_deals_df, "account_id") == [
        ("contest",),
        ("no domain",),
        ("own",),
        ("plain",),
    ]


def test_event_deduplication_keeps_first_ingested_row(spark):
    raw_rows = [
        (1, "a", "2026-07-01 00:00:00"),
        (2, "a", "2026-06-01 00:00:00"),
        (3, "b", "2026-06-30 23:59:59.9"),
    ]
    events = [
        dict(zip(["ingestion_row_id", "event_id", "event_ts"], row))
        for row in raw_rows[::-1]
    ]
    warehouse = Warehouse(sources(spark, product_usage_events=events))
    assert by_key(warehouse.clean_usage_events, "event_id", "is_future_event") == {
        "a": True,
        "b": False,
    }
    assert values(warehouse.engagement_daily) == [(day(AS_OF), 1, 0, 0, 0)]


def test_arr_uses_effective_dates_and_ignores_status(spark):
    subscriptions = [
        term("old", "A", 100, replaced_by_subscription_id="new", status="Amended"),
        term("new", "A", 150, start="2026-04-01", status="Active"),
        term("endless", "A", 7, end=None, replaced_by_subscription_id="new"),
        term("no rate", "A", 9, currency="EUR"),
    ]
    rates = [
        ("2026-03-30", "EUR", 1),
        ("2026-03-31", "USD", 1),
        ("2026-04-01", "USD", 1),
    ]
    tables = sources(spark, billing_subscriptions=subscriptions, fx_rates_daily=rates)
    for as_of, expected in {
        "2026-03-31": (100, "2026-04-01"),
        "2026-04-01": (150, "2026-12-01"),
    }.items():
        arr_df = Warehouse(tables, Calendar(day(as_of))).account_arr
        assert values(arr_df) == [("A", expected[0], 1, day(expected[1]))]


def test_arr_bridge_and_netting_of_losses_within_account_families(spark):
    changes = {
        "grows": (100, 150),
        "shrinks": (100, 60),
        "leaves": (100, 0),
        "joins": (0, 80),
        "stays": (100, 100),
    }
    subscriptions = [
        term(f"{name} 1", name, before, end="2026-05-01")
        for name, (before, _) in changes.items()
    ]
    subscriptions += [
        term(f"{name} 2", name, after, start="2026-05-01")
        for name, (_, after) in changes.items()
    ]
    accounts = [account("grows"), account("leaves", parent_account_id="grows")]
    tables = sources(
        spark,
        billing_subscriptions=subscriptions,
        fx_rates_daily=AS_OF_USD_RATES,
        crm_accounts=accounts,
    )
    warehouse = Warehouse(tables)

    quarter_metrics, _ = values(warehouse.retention_metrics)
    assert quarter_metrics[3:] == (400, 390, 80, 50, 40, 100, -10, 0.65, 0.775, 4, 4)
    family_retention_df = retention.family_retention(
        warehouse.arr_movements, warehouse.account_hierarchy
    )
    assert values(
        family_retention_df, "contraction_arr_usd", "churn_arr_usd", "hidden_loss_usd"
    )[0] == (90, 0, 50)


def test_fx_rate_changes_and_split_renewals_are_not_arr_movements(spark):
    subscriptions = [
        term("1", "A", "0.30", end="2026-05-01", currency="EUR"),
        term("2", "A", "0.10", start="2026-05-01", currency="EUR"),
        term("3", "A", "0.20", start="2026-05-01", currency="EUR"),
    ]
    rates = [("2026-03-31", "EUR", 1), (AS_OF, "EUR", 1.234567)]
    movements_df = Warehouse(
        sources(spark, billing_subscriptions=subscriptions, fx_rates_daily=rates)
    ).arr_movements
    assert values(movements_df, *retention.MOVEMENTS) == [(0, 0, 0, 0)] * 2


def test_close_dates_and_stages_are_point_in_time_correct(spark):
    deals = [
        deal("logged late", is_closed=True, close_date="2026-06-10"),
        deal("impossible", is_closed=True, close_date="2026-04-01"),
        deal("untracked", stage_name="3-Proposal"),
        deal("moves later", stage_name="3-Proposal"),
        deal("tie"),
    ]
    history = [
        move("H1", "logged late", "5-Closed Won", "2026-06-14 09:00:00"),
        move("H2", "moves later", "3-Proposal", "2026-07-01 00:00:00"),
        move("H9", "tie", "2-Qualified", "2026-06-30 10:00:00.1"),
        move("H10", "tie", "4-Negotiation", "2026-06-30 10:00:00.9"),
    ]
    tables = sources(
        spark,
        crm_accounts=[account()],
        crm_opportunities=deals,
        crm_stage_history=history,
    )
    timelines_df = Warehouse(tables).deal_timelines
    assert by_key(
        timelines_df,
        "opportunity_id",
        "resolved_close_date",
        "state_closed_date",
        "stage_asof",
    ) == {
        "logged late": (day("2026-06-10"), day("2026-06-14"), "5-Closed Won"),
        "impossible": (None, None, "1-Discovery"),
        "untracked": (None, None, "3-Proposal"),
        "moves later": (None, None, "1-Discovery"),
        "tie": (None, None, "2-Qualified"),
    }
    stages_at_midnight = by_key(
        BookingsForecast(tables).open_deals, "opportunity_id", "stage_asof"
    )
    assert stages_at_midnight == dict.fromkeys(
        ["untracked", "moves later", "tie"], "1-Discovery"
    )


def test_close_amount_uses_latest_fx_rate_as_of_close_date(spark):
    expected = {
        "2026-06-25": None,
        "2026-06-26": 110,
        "2026-06-28": 110,
        "2026-08-01": 120,
        None: None,
    }
    deals = [
        deal(str(close_date), currency="EUR", close_date=close_date)
        for close_date in expected
    ]
    rates = [("2026-06-26", "EUR", 1.1), ("2026-06-29", "EUR", 1.2)]
    tables = sources(
        spark, crm_accounts=[account()], crm_opportunities=deals, fx_rates_daily=rates
    )
    fact_df = Warehouse(tables).enrich_opportunities
    assert by_key(
        fact_df, "opportunity_id", "amount_usd_at_close", "amount_usd_asof"
    ) == {
        str(close_date): (amount_usd, None)
        for close_date, amount_usd in expected.items()
    }


def test_deals_with_invalid_amounts_are_counted_but_not_summed(spark):
    deals = [
        deal("won", amount=-5, is_closed=True, is_won=True, close_date=AS_OF),
        deal("lost", amount=10, is_closed=True, is_won=False, close_date=AS_OF),
        deal("worthless", amount=0),
        deal("open", amount=20),
        deal("renewal", opportunity_type="Renewal"),
    ]
    tables = sources(
        spark,
        crm_accounts=[account()],
        crm_opportunities=deals,
        fx_rates_daily=AS_OF_USD_RATES,
    )
    assert values(Warehouse(tables).headline_metrics)[0][1:11] == (
        None,
        0,
        None,
        1,
        2,
        0.5,
        20,
        1,
        2,
        None,
    )


def test_hierarchy_matches_full_ids_and_excludes_orphans_and_cycles(spark):
    parents = {
        "A10": " ",
        "A1": "A10",
        "B": " A1",
        "orphan": "gone",
        "other orphan": "gone",
        "x": "y",
        "y": "x",
    }
    accounts = [
        account(name, parent_account_id=parent, domain="unknown.example")
        for name, parent in parents.items()
    ]
    warehouse = Warehouse(sources(spark, crm_accounts=accounts))
    assert values(warehouse.account_hierarchy, "hierarchy_path") == [
        ("A10",),
        ("A10 > A1",),
        ("A10 > A1 > B",),
    ]
    clusters_df = (
        families.identity_clusters(warehouse.clean_accounts)
        .drop("account_id")
        .distinct()
    )
    assert values(clusters_df) == [
        ("A1", 3),
        ("orphan", 1),
        ("other orphan", 1),
        ("x", 2),
    ]


def test_usage_at_exactly_80_percent_is_not_a_decline(spark):
    counts = {
        ("at", "01"): 70,
        ("at", "05"): 84,
        ("at", "03"): 9,
        ("below", "02"): 70,
        ("below", "04"): 83,
    }
    events = [
        (name, f"2026-{month}-15 12:00:00")
        for (name, month), count in counts.items()
        for _ in range(count)
    ]
    tables = sources(
        spark,
        crm_accounts=[account("at"), account("below")],
        billing_subscriptions=[term(name, name, 100) for name in ("at", "below")],
        fx_rates_daily=AS_OF_USD_RATES,
        product_usage_events=[
            (n, str(n), name, None, None, ts, None)
            for n, (name, ts) in enumerate(events)
        ],
        cs_health_snapshots=[
            (n, name, name, "2026-01-01", 30.0, None, "High", 0, 1, "")
            for n, name in enumerate(["at", "below"])
        ],
    )
    assert values(
        Warehouse(tables).reengagement_shortlist, "account_id", "list_rank"
    ) == [("below", 1)]


def test_estimates_outage_impact_from_surrounding_observed_days(spark):
    counts = [
        ("2026-03-01", 100),
        ("2026-03-10", 11),
        ("2026-03-31", 11),
        ("2026-04-01", 119),
        ("2026-04-09", 122),
    ]
    empty_accounts_df = frame(spark, "arr_usd decimal(34,8)", [])

    def summarize(rows):
        daily_df = frame(spark, "event_date date, event_count long", rows)
        return values(
            telemetry.engagement_summary(daily_df, empty_accounts_df, OutageWindows())
        )[0]

    # 220.5 events were expected, so 198.5 are missing, which half-even rounding turns into 198.
    assert summarize(counts) == approx(
        (100, 11, 120.5, 90, 198, None, 120.5, None, 0, 0)
    )
    assert summarize(counts[1:])[:5] == (None, 11, 120.5, None, None)


def test_assigns_expected_segment_for_each_signal_combination(spark):
    signals = {
        "rescue": (900, 5.0, 0.5, 80.0, "High"),
        "win_back": (10, None, None, 20.0, "Low"),
        "repair": (10, 5.0, 1.0, 20.0, "High"),
        "re_engage": (10, 5.0, 0.79, None, None),
        "assess": (10, 5.0, 1.0, None, None),
        "expand": (10, 5.0, None, 80.0, "Low"),
        "protect": (900, 5.0, 0.8, 80.0, "Low"),
        "maintain": (10, 5.0, 1.2, 80.0, "Medium"),
    }
    review_df = frame(
        spark,
        "account_id string, account_name string, days_to_contract_event int, arr_usd decimal(34,8), "
        "apr_jun_monthly_events double, usage_ratio_post_vs_pre double, health_score double, renewal_risk string",
        [
            *((name, name, 30, *row) for name, row in signals.items()),
            {"account_id": "pays nothing", "arr_usd": 0},
        ],
    )
    actual = by_key(
        segments.account_segments(review_df), "account_id", "action_segment", "action"
    )
    assert actual == {name: (name, action) for name, action in segments.ACTIONS.items()}
