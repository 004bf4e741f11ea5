"""Test the physical plan properties that the library relies on at scale."""

import re

import pytest

from tallyard.operators import frames
from tallyard.queries.catalog import named_queries

QUERIES = named_queries()
NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_events_are_partially_deduplicated_before_single_shuffle(
    spark, tiny_data, plan
):
    plan_text = plan(QUERIES["clean_usage_events"](spark, tiny_data))
    steps = re.findall(r"(?:row_number\(\), 1,|\)) (Partial|Exchange|Final)", plan_text)
    assert steps == ["Partial", "Exchange", "Final"]


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tiny_data, plan):
    plan_text = plan(QUERIES["risk_versus_usage"](spark, tiny_data))
    assert (
        "ReadSchema: struct<ingestion_row_id:bigint,event_id:string,account_id:string,event_ts:timestamp>"
        in plan_text
    )
    assert "LessThanOrEqual(term_start_date,2026-06-30)" in plan_text
    assert "EqualTo(rate_date,2026-06-30)" in plan_text


@pytest.mark.parametrize(
    "name",
    ["headline_metrics", "forecast_panel", "arr_account_monthly", "retention_metrics"],
)
def test_plans_avoid_nested_loop_joins_python_udfs_and_repeated_history_scans(
    spark, tiny_data, plan, name
):
    plan_text = plan(QUERIES[name](spark, tiny_data))
    assert not re.search("Cartesian|NestedLoop|Python", plan_text)
    assert plan_text.count("crm_stage_history.parquet") <= 1


def test_rates_and_accounts_are_broadcast_only_within_size_limit(
    spark, tiny_data, plan, configure, monkeypatch
):
    configure(NO_AUTOMATIC_BROADCAST)
    # Three joins to the FX rates and one to the accounts; the stage history is never broadcast.
    assert (
        plan(QUERIES["enrich_opportunities"](spark, tiny_data)).count(
            ") BroadcastHashJoin"
        )
        == 4
    )
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", 0)
    assert "Broadcast" not in plan(QUERIES["enrich_opportunities"](spark, tiny_data))


@pytest.mark.parametrize(
    "name", ["assertion_report", "orphan_rows", "data_quality_audit"]
)
def test_quality_checks_scan_raw_events_once_even_without_broadcasts(
    spark, tiny_data, plan, plain_shuffles, written, name
):
    result_df = QUERIES[name](spark, tiny_data)
    assert sum(plan(df).count("product_usage_events.parquet") for df in written) == 1
    assert "product_usage_events.parquet" not in plan(result_df)


@pytest.mark.parametrize(
    "name", ["family_retention", "check_business_rules", "subtree_arr", "account_360"]
)
def test_unused_hierarchy_paths_are_not_materialized(spark, tiny_data, written, name):
    QUERIES[name](spark, tiny_data)
    assert written and not any(
        "array" in dtype for df in written for _, dtype in df.dtypes
    )
