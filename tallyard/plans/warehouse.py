"""The lineage of the warehouse: which model is made from which."""

from collections.abc import Callable, Collection, Mapping
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from tallyard.concurrency import computed_once, map_concurrently
from tallyard.operators.keyed import split_duplicate_candidates
from tallyard.periods import Calendar, Span, month_start
from tallyard.scratch import materialize
from tallyard.sources.health_api import HealthPull
from tallyard.sources.ingestion_log import request_log
from tallyard.sources.landed import LandedSources
from tallyard.transforms import (
    account_review,
    arr,
    audit,
    deals,
    escalations,
    families,
    funnel,
    health,
    reconciliation,
    retention,
    segments,
    staging,
    telemetry,
    terms,
    usage,
)
from tallyard.vocabulary import INTERNAL_DOMAINS


def model(define: Callable[["Warehouse"], DataFrame]) -> property:
    """Make a method a model: obtained once, in the way that its warehouse chooses."""

    @wraps(define)
    def obtain(warehouse: "Warehouse") -> DataFrame:
        return warehouse._obtain(define.__name__, partial(define, warehouse))

    return computed_once(obtain)


class Warehouse:
    """Every model of the warehouse as a DataFrame over the given sources.

    A model is planned on first use, from only the sources that it needs, and Spark optimizes it
    across all layers. Name in `reuse` the models that a job reads several times: they are computed
    once, into the shared checkpoint folder.
    """

    def __init__(
        self,
        sources: Mapping[str, DataFrame],
        calendar: Calendar = Calendar(),
        internal_domains: Collection[str] = INTERNAL_DOMAINS,
        reuse: Collection[str] = (),
    ) -> None:
        self.sources = sources
        self.calendar = calendar
        self.as_of = calendar.as_of
        self.internal_domains = internal_domains
        self._reuse = reuse

    @staticmethod
    def over(spark: SparkSession, folder: str, **options) -> "Warehouse":
        """The warehouse of a folder of landed Parquet sources."""
        return Warehouse(LandedSources(spark, folder), **options)

    def obtain(self, names: Collection[str]) -> dict[str, DataFrame]:
        """Several models at once. Each is begun as soon as the models that it reads are there."""
        return map_concurrently(
            SparkSession.active(), names, lambda name: getattr(self, name)
        )

    def _obtain(self, name: str, define: Callable[[], DataFrame]) -> DataFrame:
        return materialize(define()) if name in self._reuse else define()

    # Staging

    @model
    def clean_accounts(self) -> DataFrame:
        return staging.clean_accounts(
            self.sources["crm_accounts"], self.internal_domains
        )

    @model
    def clean_users(self) -> DataFrame:
        return staging.clean_users(self.sources["crm_users"])

    @model
    def clean_opportunities(self) -> DataFrame:
        return staging.clean_opportunities(self.sources["crm_opportunities"])

    @model
    def clean_stage_history(self) -> DataFrame:
        return staging.clean_stage_history(self.sources["crm_stage_history"])

    @model
    def clean_subscriptions(self) -> DataFrame:
        return staging.clean_subscriptions(self.sources["billing_subscriptions"])

    @model
    def clean_fx_rates(self) -> DataFrame:
        return staging.clean_fx_rates(self.sources["fx_rates_daily"])

    @model
    def clean_usage_events(self) -> DataFrame:
        return staging.clean_usage_events(
            self.sources["product_usage_events"], self.as_of
        )

    @computed_once
    def _split_deliveries(self) -> tuple[DataFrame, DataFrame]:
        """The raw events that certainly came only once, and the others."""
        return split_duplicate_candidates(
            self.sources["product_usage_events"], ["event_id"]
        )

    def _splits_deliveries(self) -> bool:
        """Whether the job makes that split anyway, so that the audit gets it for nothing."""
        return "event_activity" in self._reuse or "session_days" in self._reuse

    @model
    def event_keys(self) -> DataFrame:
        """The columns of the events that checks read."""
        return self.clean_usage_events.select(
            "event_id", "account_id", "event_ts", "is_future_event"
        )

    @model
    def event_activity(self) -> DataFrame:
        """The columns of the events that usage figures read.

        Events that came only once are not shuffled, so those of a session stay together for counting.
        """
        single, contested = self._split_deliveries
        first_copies = staging.clean_usage_events(contested, self.as_of)
        return usage.select_usage_columns(
            staging.normalize_usage_events(single, self.as_of).unionByName(first_copies)
        )

    @model
    def clean_health_snapshots(self) -> DataFrame:
        return staging.clean_health_snapshots(self.sources["cs_health_snapshots"])

    @model
    def health_request_log(self) -> DataFrame:
        """The requests of the health pull: as a load logged them, or else from the responses."""
        if "health_request_log" in self.sources:
            return self.sources["health_request_log"]
        return request_log(HealthPull(self.sources["cs_health_responses"]))

    # Recurring revenue

    @model
    def effective_terms(self) -> DataFrame:
        return terms.effective_terms(self.clean_subscriptions)

    @model
    def priced_active_terms(self) -> DataFrame:
        return arr.priced_active_terms(
            self.effective_terms, self.clean_fx_rates, self.as_of
        )

    @model
    def account_arr(self) -> DataFrame:
        return arr.account_arr(self.priced_active_terms)

    @model
    def reported_arr(self) -> DataFrame:
        """The ARR total and the customer count that the headline shows."""
        return arr.active_arr(self.account_arr)

    @model
    def arr_account_monthly(self) -> DataFrame:
        return arr.arr_account_monthly(
            self.effective_terms, self.clean_fx_rates, self.calendar.month_ends
        )

    @model
    def arr_trend(self) -> DataFrame:
        return arr.arr_trend(self.arr_account_monthly)

    @model
    def arr_movements(self) -> DataFrame:
        periods = self.calendar.retention_periods
        boundaries = retention.boundary_arr(
            self.effective_terms, self.clean_fx_rates, periods
        )
        return retention.classify_movements(boundaries)

    @model
    def retention_metrics(self) -> DataFrame:
        return retention.retention_metrics(
            self.arr_movements, self.calendar.retention_periods
        )

    @model
    def amendment_chains(self) -> DataFrame:
        return terms.amendment_chains(self.clean_subscriptions)

    @model
    def arr_by_slice(self) -> DataFrame:
        return arr.arr_by_slice(self.priced_active_terms, self.clean_accounts)

    @model
    def arr_daily_with_rate_fallback(self) -> DataFrame:
        return arr.arr_daily(
            self.effective_terms,
            self.clean_fx_rates,
            Span(self.calendar.year_ago, self.as_of),
        )

    @model
    def arr_definition_reconciliation(self) -> DataFrame:
        return arr.reconcile_arr_definitions(
            self.effective_terms, self.clean_fx_rates, self.as_of
        )

    @model
    def arr_bridge_monthly(self) -> DataFrame:
        return retention.monthly_bridge(
            self.effective_terms, self.clean_fx_rates, self.calendar.month_ends
        )

    @model
    def family_retention(self) -> DataFrame:
        return retention.family_retention(self.arr_movements, self.account_roots)

    # Deals

    @model
    def deal_timelines(self) -> DataFrame:
        return deals.deal_timelines(
            self.clean_opportunities, self.clean_stage_history, self.as_of
        )

    @model
    def enrich_opportunities(self) -> DataFrame:
        return deals.enrich_opportunities(
            self.clean_opportunities,
            self.clean_accounts,
            self.clean_stage_history,
            self.clean_fx_rates,
            self.as_of,
        )

    @model
    def open_deals_by_stage(self) -> DataFrame:
        return funnel.open_deals_by_stage(self.enrich_opportunities, self.as_of)

    @model
    def headline_metrics(self) -> DataFrame:
        return funnel.headline_metrics(
            self.account_arr, self.enrich_opportunities, self.calendar
        )

    @model
    def won_bookings_quarterly(self) -> DataFrame:
        return funnel.won_bookings_quarterly(self.enrich_opportunities, self.as_of)

    @model
    def win_rate_by_slice(self) -> DataFrame:
        return funnel.win_rate_by_slice(
            self.enrich_opportunities, self.clean_accounts, self.calendar.trailing_year
        )

    @model
    def sales_cycle(self) -> DataFrame:
        return funnel.sales_cycle(self.deal_timelines, self.clean_accounts, self.as_of)

    @model
    def stage_conversion(self) -> DataFrame:
        history = self.clean_stage_history
        return funnel.stage_conversion(
            history, self.clean_opportunities, self.clean_accounts, self.as_of
        )

    @model
    def rep_scorecard(self) -> DataFrame:
        return funnel.rep_scorecard(
            self.enrich_opportunities, self.clean_users, self.calendar
        )

    @model
    def open_deal_bridge(self) -> DataFrame:
        return reconciliation.open_deal_bridge(
            self.enrich_opportunities, self.calendar.month_ends[1:]
        )

    @model
    def bookings_billing_reconciliation(self) -> DataFrame:
        return reconciliation.reconcile_bookings_to_billing(
            self.enrich_opportunities,
            self.clean_subscriptions,
            self.clean_fx_rates,
            self.as_of,
        )

    # Usage and health

    @model
    def session_days(self) -> DataFrame:
        return usage.session_days(self.event_activity)

    def _activity_to_count(self) -> DataFrame:
        """Adding up sessions first pays only if they are kept for several counts."""
        return (
            self.session_days if "session_days" in self._reuse else self.event_activity
        )

    @model
    def usage_account_monthly(self) -> DataFrame:
        return usage.usage_account_monthly(self._activity_to_count())

    @model
    def usage_run_rate(self) -> DataFrame:
        calendar = self.calendar
        return usage.usage_run_rate(
            self.usage_account_monthly, calendar.baseline_months, calendar.recent_months
        )

    @model
    def engagement_daily(self) -> DataFrame:
        return usage.engagement_daily(self._activity_to_count())

    @model
    def health_monthly(self) -> DataFrame:
        return health.health_monthly(self.clean_health_snapshots)

    @model
    def latest_health(self) -> DataFrame:
        return health.latest_health(
            self.clean_health_snapshots, month_start(self.as_of)
        )

    @model
    def health_coverage_gaps(self) -> DataFrame:
        return health.coverage_gaps(
            self.clean_health_snapshots,
            self.account_arr,
            self.calendar.last_twelve_months,
        )

    @model
    def completeness_monitor(self) -> DataFrame:
        return telemetry.completeness_monitor(self.clean_usage_events, self.as_of)

    @model
    def daily_sketches(self) -> DataFrame:
        return usage.daily_sketches(self.clean_usage_events)

    @model
    def approx_engagement_daily(self) -> DataFrame:
        return usage.estimated_daily(self.daily_sketches)

    # Accounts

    @model
    def account_hierarchy(self) -> DataFrame:
        return families.account_hierarchy(self.clean_accounts)

    @model
    def account_roots(self) -> DataFrame:
        """The hierarchy without its paths."""
        return families.account_hierarchy(self.clean_accounts, with_paths=False)

    @model
    def account_families(self) -> DataFrame:
        """The account dimension without its paths."""
        return families.account_dimension(self.clean_accounts, self.account_roots)

    @model
    def account_dimension(self) -> DataFrame:
        return families.account_dimension(self.clean_accounts, self.account_hierarchy)

    @model
    def parent_child_arr(self) -> DataFrame:
        return families.parent_child_arr(self.clean_accounts, self.account_arr)

    @model
    def account_360(self) -> DataFrame:
        inputs = self.obtain(
            ["account_families", "account_arr", "usage_run_rate", "latest_health"]
        )
        return account_review.account_360(*inputs.values(), self.as_of)

    @model
    def account_signals(self) -> DataFrame:
        """The rows of `account_360` for jobs that need no family, and so no walk of the hierarchy."""
        return account_review.with_account_signals(
            self.clean_accounts,
            self.account_arr,
            self.usage_run_rate,
            self.latest_health,
            self.as_of,
        )

    @model
    def reengagement_shortlist(self) -> DataFrame:
        return account_review.reengagement_shortlist(self.account_signals)

    @model
    def risk_versus_usage(self) -> DataFrame:
        return account_review.risk_versus_usage(self.account_signals)

    @model
    def account_segments(self) -> DataFrame:
        return segments.account_segments(self.account_signals)

    @model
    def segment_profiles(self) -> DataFrame:
        return segments.segment_profiles(self.account_segments)

    @model
    def top_parent_child_pairs(self) -> DataFrame:
        return families.top_parent_child_pairs(self.parent_child_arr)

    @model
    def subtree_arr(self) -> DataFrame:
        return families.subtree_arr(
            self.clean_accounts, self.account_roots, self.account_arr
        )

    @model
    def shared_domain_groups(self) -> DataFrame:
        return families.shared_domain_groups(self.clean_accounts, self.account_arr)

    @model
    def account_identity_clusters(self) -> DataFrame:
        return families.identity_clusters(self.clean_accounts, self.internal_domains)

    # Quality

    @model
    def overlapping_terms(self) -> DataFrame:
        return terms.overlapping_terms(self.effective_terms)

    @model
    def overlap_counts(self) -> DataFrame:
        return terms.overlap_counts(self.effective_terms)

    @model
    def deal_quarantine(self) -> DataFrame:
        return escalations.deal_quarantine(self.deal_timelines, self.clean_accounts)

    @model
    def billing_escalations(self) -> DataFrame:
        fx = self.clean_fx_rates
        return escalations.billing_escalations(
            self.effective_terms, self.clean_accounts, fx, self.as_of
        )

    @model
    def duplicate_delivery_rate(self) -> DataFrame:
        return escalations.duplicate_delivery_rate(self.sources["product_usage_events"])

    @model
    def data_quality_audit(self) -> DataFrame:
        single = None
        others = self.sources["product_usage_events"]
        if self._splits_deliveries():
            single, others = self._split_deliveries
        return audit.data_quality_audit(
            accounts=self.clean_accounts,
            deals=self.clean_opportunities,
            history=self.clean_stage_history,
            subscriptions=self.clean_subscriptions,
            snapshots=self.clean_health_snapshots,
            raw_events=others,
            single_events=single,
            raw_snapshots=self.sources["cs_health_snapshots"],
            requests=self.health_request_log,
            as_of=self.as_of,
        )
