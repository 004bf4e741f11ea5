"""Dry run of the nightly refresh, showing which published metrics the pending deliveries would change."""

from pyspark.sql import DataFrame

from tallyard.concurrency import run_concurrently
from tallyard.operators.keyed import get_rows_to_insert
from tallyard.plans.loads import Deliveries
from tallyard.plans.warehouse import Warehouse
from tallyard.sources.schemas import CSV_SOURCES
from tallyard.transforms.merging import (
    upsert_exports,
    with_baseline_export_order,
    prepare_for_merge,
    trimmed_key,
)
from tallyard.transforms.reconciliation import (
    restatements,
    revenue_measures,
    usage_measures,
)
from tallyard.transforms.staging import normalize_usage_events

_EVENTS_SOURCE = "product_usage_events"


def preview_restatements(baseline: Warehouse, deliveries: Deliveries) -> DataFrame:
    """Return the monthly ARR, bookings and event counts per account that a refresh would change.

    No tables are modified. Events are append-only, so landed events are counted once and reused
    for both the before and after values.
    """
    landed, as_of = baseline.sources, baseline.as_of

    def compute_revenue(warehouse: Warehouse) -> DataFrame:
        return revenue_measures(
            warehouse.arr_account_monthly, warehouse.enrich_opportunities, as_of
        )

    def compute_restated_revenue() -> DataFrame:
        merged_sources = {
            source: upsert_exports(
                with_baseline_export_order(landed[source], source),
                deliveries.exports.records(source),
                source,
            )
            for source in CSV_SOURCES
        }
        reused_models = [
            "clean_accounts",
            "clean_opportunities",
            "clean_subscriptions",
            "clean_fx_rates",
        ]
        return compute_revenue(
            Warehouse(
                merged_sources,
                baseline.calendar,
                baseline.internal_domains,
                reused_models,
            )
        )

    def compute_usage_delta() -> DataFrame:
        existing_df = landed[_EVENTS_SOURCE].withColumns(trimmed_key(_EVENTS_SOURCE))
        incoming_df = deliveries.usage.events
        new_df = get_rows_to_insert(
            existing_df,
            prepare_for_merge(incoming_df, _EVENTS_SOURCE),
            ["event_id"],
            ["line_id"],
        )
        return usage_measures(normalize_usage_events(new_df, as_of))

    restated_revenue_df, usage_delta_df = run_concurrently(
        landed[_EVENTS_SOURCE].sparkSession,
        compute_restated_revenue,
        compute_usage_delta,
    )
    return restatements(
        compute_revenue(baseline),
        restated_revenue_df.unionByName(usage_delta_df),
        usage_measures(baseline.event_activity),
    )
