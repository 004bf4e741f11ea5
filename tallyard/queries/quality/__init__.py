"""Data quality queries: source audits, assertions on curated tables and the rows that fail them."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators.checks import report
from tallyard.operators.frames import union_by_name
from tallyard.plans import assertions
from tallyard.plans.warehouse import Warehouse
from tallyard.scratch import scratch_folder
from tallyard.sources.tables import Table


def data_quality_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write counts of fifteen known source data issues to a table, each with severity, handling and owner."""
    table = Table(spark, output_dir or scratch_folder(spark, "audit"))
    return table.replace(Warehouse.over(spark, data_dir).data_quality_audit)


def assertion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations for all 32 assertions."""
    return assertions.assertion_report(
        Warehouse.over(spark, data_dir, reuse=["effective_terms", "event_keys"])
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of the seven foreign key constraints."""
    return report(assertions.foreign_key_checks(Warehouse.over(spark, data_dir)))


def check_business_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of the ten business and reconciliation rules."""
    return report(
        assertions.business_checks(
            Warehouse.over(spark, data_dir, reuse=["effective_terms"])
        )
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row that violates a foreign key constraint, with its unmatched key."""
    warehouse = Warehouse.over(
        spark, data_dir, reuse=["event_keys", "clean_health_snapshots"]
    )
    return union_by_name(
        foreign_key.orphans() for foreign_key in assertions.foreign_keys(warehouse)
    )


def overlapping_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of overlapping billing terms for the same account and product."""
    return Warehouse.over(spark, data_dir).overlapping_terms


def overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count overlapping term pairs per account and product, even when there are too many to enumerate."""
    return Warehouse.over(spark, data_dir).overlap_counts


def deal_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deals with suspect amounts, dates or accounts to a quarantine table, with the reasons."""
    table = Table(spark, output_dir or scratch_folder(spark, "deal-quarantine"))
    return table.replace(Warehouse.over(spark, data_dir).deal_quarantine)


def billing_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billing terms flagged for finance review, with the reasons."""
    return Warehouse.over(
        spark, data_dir, reuse=["effective_terms"]
    ).billing_escalations


def duplicate_delivery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate event deliveries per day, including how many have conflicting values."""
    return Warehouse.over(spark, data_dir).duplicate_delivery_rate
