"""Staging queries that clean each landed source."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.plans.warehouse import Warehouse


def clean_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all accounts, cleaned and flagged as internal or commercial."""
    return Warehouse.over(spark, data_dir).clean_accounts


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned records for all employees."""
    return Warehouse.over(spark, data_dir).clean_users


def clean_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all opportunities, cleaned and flagged if the amount is eligible for monetary metrics."""
    return Warehouse.over(spark, data_dir).clean_opportunities


def clean_stage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stage transitions, cleaned, with second-precision timestamps."""
    return Warehouse.over(spark, data_dir).clean_stage_history


def clean_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all billing terms, cleaned, without resolving amendments."""
    return Warehouse.over(spark, data_dir).clean_subscriptions


def clean_usage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate product events, keeping the first received and flagging future-dated events."""
    return Warehouse.over(spark, data_dir).clean_usage_events


def clean_health_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate health snapshots, keeping the first received along with its source page."""
    return Warehouse.over(spark, data_dir).clean_health_snapshots
