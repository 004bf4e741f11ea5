"""Merge jobs that update stored tables incrementally.

Each job is idempotent and safe to rerun after an interruption.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, trim

from tallyard.concurrency import run_concurrently
from tallyard.operators.keyed import (
    get_latest_per_key,
    get_rows_to_insert,
    upsert,
    version_history,
)
from tallyard.scratch import materialize
from tallyard.sources.schemas import LANDED_SOURCES
from tallyard.sources.tables import Table
from tallyard.transforms.merging import (
    EXPORT_ORDER,
    upsert_exports,
    with_baseline_export_order,
    prepare_for_merge,
)
from tallyard.transforms.staging import (
    normalize_health_snapshots,
    normalize_usage_events,
)

_DEALS_SOURCE = "crm_opportunities"


def with_origin(df: DataFrame, origin: str) -> DataFrame:
    """Add an `origin` column: 'landed' for the initial load or 'new' for rows merged later."""
    return df.withColumn("origin", lit(origin))


def merge_usage_events(
    staging_table: Table, source_df: DataFrame, as_of: date
) -> DataFrame:
    """Append new events, keeping the first record per `event_id`, and return the updated staging table."""
    target_df = staging_table.read()
    new_df = get_rows_to_insert(
        target_df,
        prepare_for_merge(source_df, "product_usage_events"),
        ["event_id"],
        ["line_id"],
    )
    staging_table.append(with_origin(normalize_usage_events(new_df, as_of), "new"))
    return staging_table.read(target_df.schema)


def merge_health_snapshots(staging_table: Table, source_df: DataFrame) -> DataFrame:
    """Append new snapshots, keeping the first record per `snapshot_id`, and return the updated staging table."""
    target_df = staging_table.read()
    incoming_df = prepare_for_merge(source_df, "cs_health_snapshots")
    new_df = get_rows_to_insert(
        target_df, incoming_df, ["snapshot_id"], ["walk_id", "arrival_no"]
    )
    staging_table.append(with_origin(normalize_health_snapshots(new_df), "new"))
    return staging_table.read(target_df.schema)


class CurrentDeals:
    """Current state of each deal (SCD Type 1), updated from daily CRM exports."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = Table(spark, folder)

    def start_from(self, landed_df: DataFrame) -> None:
        """Initialize the table from a full extract, overwriting any existing data."""
        self._table.replace(
            with_origin(with_baseline_export_order(landed_df, _DEALS_SOURCE), "landed")
        )

    def apply(self, updates_df: DataFrame) -> None:
        """Upsert the latest record for each deal. The old table stays in place until the write completes."""
        target_df = self._table.read()
        updates_df = materialize(
            get_latest_per_key(
                prepare_for_merge(updates_df, _DEALS_SOURCE),
                ["opportunity_id"],
                EXPORT_ORDER,
            )
        )
        replaced_df = (
            target_df.filter("origin <> 'new'")
            .join(updates_df, "opportunity_id", "left_semi")
            .select("opportunity_id", lit("replaced").alias("origin"))
        )
        changes_df = updates_df.join(replaced_df, "opportunity_id", "left").fillna(
            "new", "origin"
        )
        self._table.replace(upsert_exports(target_df, changes_df, _DEALS_SOURCE))

    def read(self) -> DataFrame:
        """Return the current deals with their `origin` and `exported_on` date."""
        return self._table.read().select(
            *LANDED_SOURCES[_DEALS_SOURCE].names, "origin", "exported_on"
        )


class DealVersions:
    """SCD Type 2 history of the deal fields the CRM overwrites, for backtests without look-ahead bias.

    The last observation per deal and day is also stored, so late-arriving exports can be ordered
    correctly. History is recomputed only for the deals present in an export.
    """

    TRACKED = ("stage_name", "amount", "close_date", "forecast_category")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._observations = Table(spark, f"{folder}/observations")
        self._versions = Table(spark, f"{folder}/versions")

    def start_from(self, landed_df: DataFrame, extracted_on: date) -> None:
        """Create the initial version of each deal from a full extract."""
        observations_df = self._observed(
            with_baseline_export_order(landed_df, _DEALS_SOURCE, extracted_on)
        )
        run_concurrently(
            self._spark,
            lambda: self._observations.replace(observations_df),
            lambda: self._versions.replace(self._versioned(observations_df)),
        )

    def apply(self, updates_df: DataFrame) -> None:
        """Merge updates into the history, closing superseded versions and inserting new ones."""
        changes_df = materialize(self._observed(updates_df))
        affected_ids_df = changes_df.select("opportunity_id").distinct()
        merged_df = upsert(
            self._observations.read(),
            changes_df,
            ["opportunity_id", "exported_on"],
            EXPORT_ORDER[1:],
        )
        affected_df = self._observations.replace(merged_df).join(
            affected_ids_df, "opportunity_id", "left_semi"
        )
        unaffected_df = self.read().join(affected_ids_df, "opportunity_id", "left_anti")
        self._versions.replace(unaffected_df.unionByName(self._versioned(affected_df)))

    def read(self) -> DataFrame:
        """Return one row per deal and version; `valid_to` is null for the current version."""
        return self._versions.read()

    def _observed(self, records_df: DataFrame) -> DataFrame:
        observations_df = prepare_for_merge(records_df, _DEALS_SOURCE).select(
            "opportunity_id", *EXPORT_ORDER, *self.TRACKED
        )
        return observations_df.withColumns(
            {name: trim(name) for name in ("stage_name", "forecast_category")}
        )

    def _versioned(self, observations_df: DataFrame) -> DataFrame:
        return version_history(
            observations_df, "opportunity_id", "exported_on", self.TRACKED
        )
