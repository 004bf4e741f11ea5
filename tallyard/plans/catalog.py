"""Register a built warehouse as a catalog database so SQL users can query it by name."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.concurrency import map_concurrently
from tallyard.operators.frames import union_by_name
from tallyard.plans.stored import (
    LAYERS,
    MART_VIEWS,
    StoredWarehouse,
    control_column,
    control_totals,
)
from tallyard.sources.sql_catalog import Database

# The grain of each table.
GRAINS = {
    "clean_accounts": "One row per account record",
    "clean_users": "One row per employee",
    "clean_opportunities": "One row per deal",
    "clean_stage_history": "One row per recorded stage transition",
    "clean_subscriptions": "One row per billing term, before amendments are resolved",
    "clean_fx_rates": "One row per day and currency that has a rate",
    "clean_usage_events": "One row per product event, from its first delivery",
    "clean_health_snapshots": "One row per health snapshot, from its first copy",
    "effective_terms": "One row per billing term, with the day on which it really ends",
    "enrich_opportunities": "One row per deal of a known account",
    "account_hierarchy": "One row per account that a root reaches",
    "account_dimension": "One row per account record",
    "usage_account_monthly": "One row per account and month with events",
    "arr_account_monthly": "One row per account and month-end with an active term",
    "retention_metrics": "One row per reporting period",
    "headline_metrics": "One row, for the reporting date",
    "open_deals_by_stage": "One row per stage with open growth deals",
    "account_360": "One row per account with an active term",
    "data_quality_audit": "One row per known source defect",
    "dim_user": "One row per employee",
    "fct_subscription_terms": "One row per billing term",
    "fct_opportunity": "One row per deal of a known account",
    "fct_cs_health_monthly": "One row per health snapshot of an account and month",
}


def register_warehouse(spark: SparkSession, folder: str, database: str) -> None:
    """Create persistent views over the last completed build. Other objects in the database are unchanged."""
    warehouse = StoredWarehouse.open(spark, folder)
    db = Database(spark, database)

    def publish_view(name: str) -> None:
        table, excluded_cols = MART_VIEWS.get(name, (name, ()))
        db.publish(
            name,
            warehouse.folders(table),
            getattr(warehouse, table).drop(*excluded_cols).schema,
            GRAINS[name],
        )

    map_concurrently(spark, GRAINS, publish_view)


def catalog_inventory(spark: SparkSession, database: str) -> DataFrame:
    """Return the control totals and stored `grain` of each registered table, resolved by catalog name."""
    db = Database(spark, database)

    def summarize_table(name: str) -> DataFrame:
        df = spark.table(db.qualified(name))
        grain = spark.catalog.getTable(db.qualified(name)).description
        return control_totals(
            df,
            control_column(df),
            table_name=name,
            layer=LAYERS.get(name, "mart"),
            grain=grain,
        )

    inventory = union_by_name(map_concurrently(spark, GRAINS, summarize_table).values())
    return inventory.select("table_name", "layer", "row_count", "usd_total", "grain")
