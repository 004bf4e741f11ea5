"""Tests for time series, slices and audit counts on small synthetic datasets with hand-computed results."""

from datetime import timedelta

from pytest import approx

from tallyard import Calendar, OutageWindows, Warehouse
from tallyard.queries.funnel import open_deal_reconciliation
from tallyard.transforms import telemetry
from tests.rows import account, deal, move, term
from tests.support import by_key, day, sources, values, write_sources


def events(*specs: tuple[int, str, str, str]) -> list[tuple]:
    """Build distinct usage events from (count, account ID, event name, date) tuples."""
    expanded = [spec[1:] for spec in specs for _ in range(spec[0])]
    return [
        (n, str(n), account_id, None, name, f"{dt} 12:00:00", None)
        for n, (account_id, name, dt) in enumerate(expanded)
    ]


def test_monthly_arr_bridge_separates_reactivation_and_fx_impact(spark):
    subscriptions = [
        term("1", "returns", 10, end="2025-02-01"),
        term("2", "returns", 20, start="2026-06-10"),
        term("3", "new", 30, start="2026-06-30"),
        term("4", "grows", 100, currency="EUR"),
        term("5", "grows", 50, start="2026-06-01", currency="EUR"),
        term("6", "shrinks", 7, end="2026-06-15"),
        term("7", "shrinks", 40),
        term("8", "leaves", 5, end="2026-06-30"),
    ]
    rates = [
        ("2025-01-01", "USD", 1),
        ("2025-01-01", "EUR", 1.1),
        ("2026-06-20", "EUR", 1.2),
    ]
    tables = sources(spark, billing_subscriptions=subscriptions, fx_rates_daily=rates)
    bridge = values(Warehouse(tables).arr_bridge_monthly)
    assert len(bridge) == 12
    assert bridge[-2:] == [
        (day("2026-05-31"), 162, 0, 0, 0, 0, 0, 162, 0),
        (day("2026-06-30"), 172, 30, 20, 60, 7, 5, 270, 10),
    ]


def test_daily_arr_forward_fills_fx_rates_without_lookahead(spark):
    subscriptions = [
        term("1", "A", 100, start="2026-06-26", end="2026-06-30", currency="EUR"),
        term("2", "B", None, start="2026-06-29", currency="EUR"),
    ]
    rates = [("2026-06-27", "EUR", 1.5), ("2026-06-30", "EUR", 2)]
    tables = sources(spark, billing_subscriptions=subscriptions, fx_rates_daily=rates)
    columns = "arr_date", "active_lines", "arr_local", "rate_age_days", "arr_usd"
    assert [
        (dt.day, *rest)
        for dt, *rest in values(
            Warehouse(tables).arr_daily_with_rate_fallback, *columns
        )
    ] == [
        (26, 1, 100, None, None),
        (27, 1, 100, 0, 150),
        (28, 1, 100, 1, 150),
        (29, 2, 100, 2, 150),
        (30, 1, 0, 0, 0),
    ]


def test_completeness_monitor_alerts_below_half_of_four_week_baseline(spark):
    days = [day("2026-06-01") + timedelta(days=n) for n in range(28)]
    baseline = [
        spec for dt in days for spec in [(3, "A", "view", dt), (1, "B", "edit", dt)]
    ]
    tables = sources(
        spark, product_usage_events=events(*baseline, (2, "A", "edit", "2026-06-29"))
    )
    rows = values(Warehouse(tables).completeness_monitor)
    assert [row[1:] for row in rows[27:]] == [
        (4, 2, None, None, None, False),
        (2, 1, 0.5, 0.5, 0.75, False),
        (0, 0, 0, 0, None, True),
    ]


def test_capture_loss_uses_observed_days_across_all_slices(spark):
    observed_events = events(
        (8, "A", "view", "2026-03-01"),
        (2, "gone", "edit", "2026-03-09"),
        (1, "A", "view", "2026-03-10"),
        (6, "A", "view", "2026-04-09"),
        (9, "A", "view", "2026-04-10"),
    )
    warehouse = Warehouse(
        sources(
            spark,
            product_usage_events=observed_events,
            crm_accounts=[account(region="EMEA")],
        )
    )
    losses = telemetry.capture_loss_by_slice(
        warehouse.clean_usage_events, warehouse.clean_accounts, OutageWindows()
    )
    expected_view = approx((4, 1, 6, 5, 4, 0.8))
    expected_edit = approx((1, 0, 0, 0.5, 0.5, 1))
    assert by_key(losses, *losses.columns[1:]) == {
        "all": approx((5, 1, 6, 5.5, 4.5, 9 / 11)),
        "view": expected_view,
        "EMEA": expected_view,
        "edit": expected_edit,
        "Unknown": expected_edit,
    }


def test_steady_usage_shows_no_decline_in_partial_month(spark):
    steady_events = events(
        *((1, "A", "view", day("2025-11-01") + timedelta(days=n)) for n in range(214))
    )
    run_rate = Warehouse(
        sources(spark, product_usage_events=steady_events), Calendar(day("2026-06-02"))
    ).usage_run_rate
    # Compare the March-May monthly average with the December-January average.
    assert run_rate.first().usage_ratio_post_vs_pre == approx((92 / 3) / (62 / 2))


def test_stage_conversion_counts_backward_transitions_and_ignores_future_ones(spark):
    history = [
        move("H1", "O1", "A", "2026-06-01 00:00:00"),
        move("H2", "O1", "B", "2026-06-02 00:00:00"),
        move("H3", "O1", "A", "2026-06-02 12:00:00"),
        move("H4", "O1", "B", "2026-06-05 12:00:00"),
        move("H5", "O2", "A", "2026-06-01 00:00:00"),
        move("H6", "O2", "B", "2026-07-01 00:00:00"),
        move("H7", "unknown deal", "A", "2026-06-01 00:00:00"),
    ]
    deals = [deal("O1"), deal("O2")]
    tables = sources(
        spark,
        crm_accounts=[account()],
        crm_opportunities=deals,
        crm_stage_history=history,
    )
    assert {row[:2]: row[2:] for row in values(Warehouse(tables).stage_conversion)} == {
        ("A", "B"): approx((2, 1, 2 / 3, 2)),
        ("A", None): approx((1, 1, 1 / 3, None)),
        ("B", "A"): (1, 1, 0.5, 0.5),
        ("B", None): (1, 1, 0.5, None),
    }


def test_subtree_arr_rolls_up_all_descendants_and_excludes_cycles(spark):
    parents = {
        "root": None,
        "child": "root",
        "sibling": "root",
        "grandchild": "child",
        "x": "y",
        "y": "x",
    }
    own_arr = {"root": 1, "grandchild": 20, "sibling": -4, "x": 9}
    tables = sources(
        spark,
        crm_accounts=[
            account(name, parent_account_id=parent) for name, parent in parents.items()
        ],
        billing_subscriptions=[term(name, name, arr) for name, arr in own_arr.items()],
        fx_rates_daily=[("2026-06-30", "USD", 1)],
    )
    assert values(Warehouse(tables).subtree_arr) == [
        ("child", "root", 0, 20, 2, 1),
        ("grandchild", "root", 20, 20, 1, 1),
        ("root", "root", 1, 17, 4, 2),
        ("sibling", "root", -4, -4, 1, 0),
    ]


def test_open_deal_reconciliation_reports_each_mismatch_type(spark, tmp_path):
    deals = [
        deal("agreed", stage_name="1-Discovery"),
        deal("no history", stage_name="3-Proposal"),
        deal("reopened"),
        deal("closed before it began", is_closed=True, close_date="2026-04-01"),
    ]
    history = [
        move("H1", "reopened", "6-Closed Lost", "2026-05-10 00:00:00"),
        move("H2", "reopened", "2-Qualified", "2026-05-20 00:00:00"),
    ]
    data_dir = write_sources(
        tmp_path,
        crm_accounts=[account()],
        crm_opportunities=deals,
        crm_stage_history=history,
    )
    assert values(open_deal_reconciliation(spark, data_dir)) == [
        ("closed before it began", "reporting_only", "1-Discovery", None),
        ("no history", "other_stage", "3-Proposal", "1-Discovery"),
        ("reopened", "forecast_only", None, "2-Qualified"),
    ]


def test_each_audit_rule_counts_at_its_own_grain(spark):
    months = [f"2025-{month:02}-01" for month in range(1, 13)]
    snapshots = [(month, "full", month) for month in months]
    snapshots += [("again", "short", months[0])] * 3 + [("none", None, None)]
    raw_events = [
        ("a", "2026-06-30 23:59:59"),
        ("a", "2026-07-01"),
        ("a", "2026-07-02"),
        ("b", "2026-08-01"),
    ]
    raw_events += [("c", None)] * 2
    tables = sources(
        spark,
        crm_accounts=[
            account("A", region="EMEA", segment="SMB", billing_currency="USD"),
            account("B", region=" ", segment="SMB", domain=" ACME.example"),
            account("C", segment="SMB", domain=None),
            account("D", segment="SMB", domain=None),
            account("E", region="APAC", domain="own.example"),
        ],
        crm_opportunities=[
            deal("zero", amount=0, close_date="2026-05-01"),
            deal("negative", amount=-1, close_date="2026-04-30"),
            deal("null", amount=None, currency=None),
            deal("foreign", currency="EUR"),
            deal("account without currency", account_id="B", currency="EUR"),
        ],
        crm_stage_history=[
            move("H1", "zero", "A", "2026-06-30 23:59:59"),
            move("H2", "zero", "B", "2026-07-01 00:00:00"),
            move("H3", "unknown deal", "B", "2026-07-02 00:00:00"),
        ],
        billing_subscriptions=[
            term("1", "A", 1, replaced_by_subscription_id="next"),
            term("2", "A", 1, replaced_by_subscription_id="next"),
            term("3", "A", 1, replaced_by_subscription_id="today"),
            term(
                "next",
                "A",
                1,
                start="2026-07-01",
                status="Active",
                replaced_by_subscription_id=" ",
            ),
            term("today", "A", 1, start="2026-06-30", status="Active"),
            term("nobody's successor", "A", 1, start="2026-07-01", status="Active"),
        ],
        product_usage_events=[
            (n, event_id, None, None, None, ts, None)
            for n, (event_id, ts) in enumerate(raw_events)
        ],
        cs_health_snapshots=[
            (n, *snapshot, 50.0, None, None, 0, 1, "")
            for n, snapshot in enumerate(snapshots)
        ],
        cs_health_responses=[
            (
                1,
                "cursor_01.json",
                '{"error": "slow", "status": 429, "retry_url": "retry.json"}',
            ),
            (1, "retry.json", '{"error": "down", "status": 503}'),
            (1, "never asked for.json", '{"error": "slow", "status": 429}'),
        ],
    )
    assert by_key(Warehouse(tables).data_quality_audit, "issue", "affected_rows") == {
        "nonpositive_amount": 2,
        "close_before_create": 1,
        "amended_terms": 3,
        "future_events": 2,
        "future_active_successors": 1,
        "duplicate_events": 3,
        "duplicate_snapshots": 1,
        "rate_limits": 1,
        "shared_domains": 4,
        "future_transitions": 2,
        "currency_mismatch": 1,
        "missing_region": 3,
        "missing_segment": 1,
        "missing_history": 4,
        "incomplete_health": 2,
    }
