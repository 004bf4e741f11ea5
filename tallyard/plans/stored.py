"""A warehouse that materializes its main models as tables under a folder, and its build manifest."""

import json
from collections.abc import Callable, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tallyard.concurrency import computed_once
from tallyard.functions.money import USD, usd_total
from tallyard.operators.frames import union_by_name
from tallyard.periods import Calendar
from tallyard.plans.staged_events import (
    MONTH_COLUMN,
    STAGED_EVENT_SCHEMA,
    StagedEvents,
    is_in_months,
)
from tallyard.plans.warehouse import Warehouse, model
from tallyard.sources.reports import read_json_summary, write_json_summary
from tallyard.sources.schemas import COUNT, DATE, TEXT, schema_of
from tallyard.sources.tables import Table
from tallyard.transforms import usage
from tallyard.transforms.staging import ARRIVAL_ORDER

# Warehouse layer for each stored model.
LAYERS = {
    "clean_accounts": "staging",
    "clean_users": "staging",
    "clean_opportunities": "staging",
    "clean_stage_history": "staging",
    "clean_subscriptions": "staging",
    "clean_fx_rates": "staging",
    "clean_usage_events": "staging",
    "clean_health_snapshots": "staging",
    "effective_terms": "intermediate",
    "enrich_opportunities": "intermediate",
    "account_hierarchy": "intermediate",
    "account_dimension": "mart",
    "usage_account_monthly": "mart",
    "arr_account_monthly": "mart",
    "retention_metrics": "mart",
    "headline_metrics": "mart",
    "open_deals_by_stage": "mart",
    "account_360": "mart",
    "data_quality_audit": "mart",
}
# Marts exposed as views to avoid storing the data twice: view name -> (source model, excluded columns).
MART_VIEWS = {
    "dim_user": ("clean_users", ()),
    "fct_subscription_terms": ("effective_terms", ()),
    "fct_opportunity": ("enrich_opportunities", ()),
    "fct_cs_health_monthly": (
        "clean_health_snapshots",
        ("source_page", "source_request"),
    ),
}
_EVENTS = "clean_usage_events"
_MONTHLY_USAGE = "usage_account_monthly"
_CONTROL_COLUMNS = ("arr_usd", "amount_usd_asof")
_FINISHED_BUILD_SCHEMA = schema_of(as_of=DATE, last_arrival=COUNT, folders=TEXT)


class FinishedBuild(NamedTuple):
    """Manifest of a finished build: its reporting date and each table's folders, relative to the warehouse root.

    If raw events are append-only, `last_arrival` is the high-water mark of the events the build staged.
    """

    as_of: date
    last_arrival: int | None
    folders: dict[str, list[str]]

    @classmethod
    def last(cls, spark: SparkSession, folder: str) -> "FinishedBuild | None":
        """Return the warehouse's latest finished build, or None if there is none."""
        if not Table(spark, f"{folder}/finished_build").exists():
            return None
        as_of, last_arrival, folders = read_json_summary(
            spark, f"{folder}/finished_build", _FINISHED_BUILD_SCHEMA
        ).first()
        return cls(as_of, last_arrival, json.loads(folders))


class StoredWarehouse(Warehouse):
    """A warehouse that writes each table on first access, so downstream models read the stored rows.

    With `events_only_grow`, raw events must be append-only since the last build that used this option.
    Only new events are then staged, and only the affected months are reaggregated.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sources: Mapping[str, DataFrame],
        events_only_grow: bool = False,
        **options,
    ) -> None:
        super().__init__(sources, **options)
        self.spark = spark
        self.folder = folder
        self._events_only_grow = events_only_grow
        self._staged_events = StagedEvents(spark, self.table(_EVENTS).path)

    @staticmethod
    def open(spark: SparkSession, folder: str) -> "StoredWarehouse":
        """Open the last finished build with its reporting date, ignoring writes from later interrupted runs."""
        build = FinishedBuild.last(spark, folder)
        if build is None:
            raise FileNotFoundError(f"No finished build under {folder}")
        return _BuiltWarehouse(spark, folder, build)

    @staticmethod
    def derivable() -> list[str]:
        """List the models available from a built warehouse without its sources."""
        models = {
            name
            for name, member in vars(Warehouse).items()
            if isinstance(member, property)
        }
        return sorted(
            models
            - {"_split_deliveries", "duplicate_delivery_rate", "health_request_log"}
        )

    @model
    def reported_arr(self) -> DataFrame:
        """Read ARR from the stored headline metrics, so assertions validate the published values."""
        return self.headline_metrics.select(
            "active_arr_usd", "active_customer_accounts"
        )

    @model
    def event_activity(self) -> DataFrame:
        return usage.select_usage_columns(self.clean_usage_events)

    @model
    def account_roots(self) -> DataFrame:
        return self.account_hierarchy.drop("hierarchy_path")

    @model
    def account_families(self) -> DataFrame:
        return self.account_dimension.drop("hierarchy_path")

    @computed_once
    def events_by_month(self) -> DataFrame:
        """Return the staged events. Filtering on `event_month` enables partition pruning."""
        if self._months_touched is None:
            self._staged_events.replace(*self._split_deliveries, self.as_of)
        return self._staged_events.read()

    def table(self, name: str) -> Table:
        """Return the table that stores a model."""
        return Table(self.spark, f"{self.folder}/{LAYERS[name]}/{name}")

    def folders(self, name: str) -> list[str]:
        """Return the Parquet data folders for a stored model."""
        return (
            self._staged_events if name == _EVENTS else self.table(name)
        ).current_folders()

    def record_as_finished(self) -> None:
        """Write the build manifest so that `open` returns this build. All tables must already be written."""
        folder_columns = [
            lit(
                [path.removeprefix(f"{self.folder}/") for path in self.folders(name)]
            ).alias(name)
            for name in LAYERS
        ]
        if self._events_only_grow:
            high_water_mark_df = self.sources["product_usage_events"].agg(
                F.max(ARRIVAL_ORDER).alias("last_arrival")
            )
        else:
            high_water_mark_df = self.spark.range(1, numPartitions=1).select(
                lit(None).cast("long").alias("last_arrival")
            )
        manifest_df = high_water_mark_df.withColumns(
            {"as_of": lit(self.as_of), "folders": struct(*folder_columns)}
        )
        write_json_summary(manifest_df, f"{self.folder}/finished_build")

    def register_views(self) -> None:
        """Register each table as a temporary view named `<layer>_<name>`, such as `mart_account_360`."""
        tables = self.obtain(LAYERS) | {_EVENTS: self.events_by_month}
        for name, layer in LAYERS.items():
            tables[name].createOrReplaceTempView(f"{layer}_{name}")
        for name, (source_model, excluded_columns) in MART_VIEWS.items():
            tables[source_model].drop(*excluded_columns).createOrReplaceTempView(
                f"mart_{name}"
            )

    def inventory(self) -> DataFrame:
        """Return one row per stored table with its row count and USD control total."""
        return union_by_name(
            control_totals(df, control_column(df), table_name=name, layer=LAYERS[name])
            for name, df in self.obtain(LAYERS).items()
        )

    def _splits_deliveries(self) -> bool:
        return self._months_touched is None

    def _obtain(self, name: str, build_model: Callable[[], DataFrame]) -> DataFrame:
        if name == _EVENTS:
            return self.events_by_month.drop(MONTH_COLUMN)
        return (
            self._stored(name, build_model)
            if name in LAYERS
            else super()._obtain(name, build_model)
        )

    def _stored(self, name: str, build_model: Callable[[], DataFrame]) -> DataFrame:
        if name != _MONTHLY_USAGE or self._months_touched is None:
            return self.table(name).replace(build_model())
        previous_df = self.table(name).read_folders(
            self._folders_in(self._last_build, name)
        )
        recomputed_df = usage.usage_account_monthly(
            self.events_by_month.filter(
                is_in_months(MONTH_COLUMN, self._months_touched)
            )
        )
        unaffected_df = previous_df.filter(
            ~is_in_months("usage_month", self._months_touched)
        )
        return self.table(name).replace(unaffected_df.unionByName(recomputed_df))

    @computed_once
    def _months_touched(self) -> list[date | None] | None:
        """Stage new events incrementally and return the affected months, or None if a full rebuild is required."""
        last_build = self._last_build if self._events_only_grow else None
        if (
            last_build is None
            or last_build.last_arrival is None
            or last_build.as_of > self.as_of
        ):
            return None
        if self._folders_in(last_build, _EVENTS) != self.folders(_EVENTS):
            return None
        incoming_df = self.sources["product_usage_events"].filter(
            col(ARRIVAL_ORDER) > last_build.last_arrival
        )
        return self._staged_events.extend(incoming_df, self.as_of)

    @computed_once
    def _last_build(self) -> FinishedBuild | None:
        return FinishedBuild.last(self.spark, self.folder)

    def _folders_in(self, build: FinishedBuild, name: str) -> list[str]:
        return [f"{self.folder}/{path}" for path in build.folders[name]]


class _BuiltWarehouse(StoredWarehouse):
    """Read-only snapshot of a finished build's tables."""

    def __init__(self, spark: SparkSession, folder: str, build: FinishedBuild) -> None:
        super().__init__(spark, folder, {}, calendar=Calendar(build.as_of))
        self._build = build

    @computed_once
    def events_by_month(self) -> DataFrame:
        return self.table(_EVENTS).read_folders(
            self.folders(_EVENTS), STAGED_EVENT_SCHEMA
        )

    def _stored(self, name: str, build_model: Callable[[], DataFrame]) -> DataFrame:
        return self.table(name).read_folders(self.folders(name))

    def folders(self, name: str) -> list[str]:
        return self._folders_in(self._build, name)


def control_column(df: DataFrame) -> str | None:
    """Return the name of the USD column used to reconcile a stored table, if it has one."""
    return next((column for column in _CONTROL_COLUMNS if column in df.columns), None)


def control_totals(df: DataFrame, usd_column: str | None, **labels: str) -> DataFrame:
    """Return a single row with the `labels`, `row_count` and `usd_total` for reconciliation."""
    total = usd_total(usd_column) if usd_column else lit(None).cast(USD)
    return df.agg(
        *(lit(value).alias(name) for name, value in labels.items()),
        count("*").alias("row_count"),
        total.alias("usd_total"),
    )
