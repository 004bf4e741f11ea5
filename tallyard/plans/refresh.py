"""Nightly refresh: load new data from an inbox, merge it into the raw tables and update the warehouse.

    <folder>/ledger/<type>          one row per file or API pagination run, applied or in the last started batch
    <folder>/deliveries/<label>     ingestion log and rejected records for one batch
    <folder>/raw                    source tables with all deliveries to date, and the full ingestion log

Only inputs missing from the ledger are parsed, so processed files can stay in the inbox. Each batch
is first recorded under a label as a write-ahead entry, and every write for the batch carries that
label. A retry can therefore tell how far an interrupted run got, even if more files have arrived.
"""

from collections.abc import Callable, Collection, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyard.concurrency import map_concurrently
from tallyard.functions.logic import content_hash
from tallyard.operators.ordering import with_rank
from tallyard.periods import REPORTING_DATE, Calendar
from tallyard.plans import loads
from tallyard.plans.build import Build, rebuild
from tallyard.plans.stored import StoredWarehouse
from tallyard.scratch import materialize_with_metrics
from tallyard.sources.ingestion_log import HEALTH_API
from tallyard.sources.schemas import CSV_SOURCES, LANDED_SOURCES
from tallyard.sources.tables import Table
from tallyard.transforms.merging import (
    upsert_exports,
    with_baseline_export_order,
    prepare_for_merge,
    trimmed_key,
)
from tallyard.transforms.staging import ARRIVAL_ORDER
from tallyard.vocabulary import INTERNAL_DOMAINS


class _DeliveryType(NamedTuple):
    """Configuration for a delivery type: its parsing function, log table and source tables."""

    tables_of: Callable[..., loads.LoadedTables]
    log: str
    sources: Collection[str]


# Keyed by `Deliveries` field name.
_DELIVERY_TYPES = {
    "exports": _DeliveryType(loads.csv_tables, "csv_file_log", CSV_SOURCES),
    "usage": _DeliveryType(
        loads.usage_tables, "usage_file_log", ["product_usage_events"]
    ),
    "pull": _DeliveryType(
        loads.health_tables, "health_request_log", ["cs_health_snapshots"]
    ),
}


def refresh_warehouse(
    spark: SparkSession,
    landed: Mapping[str, DataFrame],
    deliveries: loads.Deliveries,
    folder: str,
    as_of: date = REPORTING_DATE,
    internal_domains: Collection[str] = INTERNAL_DOMAINS,
) -> Build:
    """Apply new deliveries and update all layers. `landed` is only read to initialize missing raw tables."""
    sources = apply_deliveries(spark, landed, deliveries, folder)
    options = {"calendar": Calendar(as_of), "internal_domains": internal_domains}
    return rebuild(
        StoredWarehouse(spark, folder, sources, events_only_grow=True, **options)
    )


def apply_deliveries(
    spark: SparkSession,
    landed: Mapping[str, DataFrame],
    deliveries: loads.Deliveries,
    folder: str,
) -> dict[str, DataFrame]:
    """Merge unprocessed files and pagination runs into the raw tables, and return the tables by source name."""
    loaders = {name: _DeliveryLoader(spark, folder, name) for name in _DELIVERY_TYPES}
    log_table = Table(spark, f"{folder}/raw/ingestion_log")
    for loader in loaders.values():
        loader.settle(log_table)
    merged_by_type = map_concurrently(
        spark,
        loaders,
        lambda name: loaders[name].apply(getattr(deliveries, name), landed),
    )
    for loader in loaders.values():
        loader.settle(log_table)
    requests_df = log_table.read().filter(col("source_name") == HEALTH_API)
    sources = {
        name: df for tables in merged_by_type.values() for name, df in tables.items()
    }
    return sources | {"health_request_log": requests_df}


class _DeliveryLoader:
    """Incrementally loads one delivery type into its raw tables."""

    def __init__(self, spark: SparkSession, folder: str, name: str) -> None:
        self._spark = spark
        self._folder = folder
        self._kind = _DELIVERY_TYPES[name]
        self._ledger = Table(spark, f"{folder}/ledger/{name}/applied")
        self._intent = Table(spark, f"{folder}/ledger/{name}/begun")
        self._raw = {
            source: Table(spark, f"{folder}/raw/{source}")
            for source in self._kind.sources
        }

    def apply(
        self, delivery: loads.Delivery, landed: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Merge unprocessed inputs, record them in the ledger, and return the raw tables."""
        inputs_df = delivery.units()
        if self._ledger.exists():
            inputs_df = inputs_df.join(
                self._ledger.read(inputs_df.schema), inputs_df.columns, "left_anti"
            )
        inputs_df, metrics = materialize_with_metrics(
            inputs_df, count=count("*"), label=content_hash(*inputs_df.columns)
        )
        if not metrics["count"] and self._ledger.exists():
            return map_concurrently(
                self._spark, self._raw, lambda source: self._raw[source].read()
            )

        label = metrics["label"]
        tables = self._kind.tables_of(delivery.only(inputs_df))
        if self._intent.last_label() != label:
            audit_tables = tables.keys() - self._raw.keys()
            map_concurrently(
                self._spark,
                audit_tables,
                lambda name: self._note(label, name).replace(tables[name]),
            )
            self._intent.replace(inputs_df, label)

        def merge_source(source: str) -> DataFrame:
            table = self._raw[source]
            merge_fn = _upsert if source in CSV_SOURCES else _append_records
            return (
                table.read()
                if table.holds(label)
                else merge_fn(table, source, landed, tables[source], label)
            )

        merged_tables = map_concurrently(self._spark, self._raw, merge_source)
        self._ledger.append(inputs_df, label)
        return merged_tables

    def settle(self, log_table: Table) -> None:
        """Write any missing ledger and log entries for the last started batch, if it was fully merged.

        Partially applied upserts need no recovery because they are idempotent.
        """
        label = self._intent.last_label()
        if not label or log_table.holds(label):
            return
        if not self._ledger.holds(label) and all(
            table.holds(label) for table in self._raw.values()
        ):
            self._ledger.append(self._intent.read(), label)
        if self._ledger.holds(label):
            log_table.append(self._note(label, self._kind.log).read(), label)

    def _note(self, label: str, name: str) -> Table:
        return Table(self._spark, f"{self._folder}/deliveries/{label}/{name}")


def _upsert(
    table: Table,
    source: str,
    landed: Mapping[str, DataFrame],
    records: DataFrame,
    label: str,
) -> DataFrame:
    if table.exists() and records.isEmpty():
        return table.read()
    target_df = (
        table.read()
        if table.exists()
        else with_baseline_export_order(landed[source], source)
    )
    return table.replace(upsert_exports(target_df, records, source), label)


def _append_records(
    table: Table,
    source: str,
    landed: Mapping[str, DataFrame],
    records: DataFrame,
    label: str,
) -> DataFrame:
    """Append records, using line numbers offset past existing rows as the arrival order (gaps are allowed)."""
    schema = LANDED_SOURCES[source]
    if not table.exists():
        table.replace(landed[source].withColumns(trimmed_key(source)))
    records = prepare_for_merge(records, source)
    if "line_id" not in records.columns:
        records = with_rank(records, ["walk_id", "arrival_no"], "line_id")
    high_water_mark = table.read(schema).agg(F.max(ARRIVAL_ORDER)).first()[0] or 0
    offset = high_water_mark + 1 - (records.agg(F.min("line_id")).first()[0] or 0)
    table.append(
        records.withColumn(ARRIVAL_ORDER, col("line_id") + offset).select(schema.names),
        label,
    )
    return table.read(schema)
