"""Queries for accounts, account hierarchies and customer success reports."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators.frames import cast_money_to_double
from tallyard.plans.warehouse import Warehouse


def account_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root, depth and path of each account reachable from a root account."""
    return Warehouse.over(spark, data_dir).account_hierarchy


def account_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every account with its flags, hierarchy position, and parent and root names."""
    return Warehouse.over(spark, data_dir).account_dimension


def account_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ARR, contract timing, usage change, health and account family for each paying account."""
    # Materialize usage so Spark can process events concurrently with the hierarchy traversal.
    return cast_money_to_double(
        Warehouse.over(spark, data_dir, reuse=["usage_run_rate"]).account_360
    )


def reengagement_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with declining usage, renewal risk and an upcoming contract event, ranked by ARR."""
    return cast_money_to_double(Warehouse.over(spark, data_dir).reengagement_shortlist)


def risk_versus_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate paying accounts and their ARR by renewal risk and usage trend."""
    return cast_money_to_double(Warehouse.over(spark, data_dir).risk_versus_usage)


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment paying accounts by value, usage and health, with a recommended action for each."""
    return cast_money_to_double(Warehouse.over(spark, data_dir).account_segments)


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, ARR, usage and health of each account segment."""
    return cast_money_to_double(Warehouse.over(spark, data_dir).segment_profiles)


def parent_child_arr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parent-child account pair with the ARR of both accounts."""
    return cast_money_to_double(Warehouse.over(spark, data_dir).parent_child_arr)


def top_parent_child_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten parent-child pairs by combined ARR."""
    return cast_money_to_double(Warehouse.over(spark, data_dir).top_parent_child_pairs)


def subtree_arr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up ARR for each account and all of its descendants."""
    return cast_money_to_double(Warehouse.over(spark, data_dir).subtree_arr)


def shared_domain_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return domains shared by multiple account records, with the associated ARR."""
    return cast_money_to_double(Warehouse.over(spark, data_dir).shared_domain_groups)


def account_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster account records connected by shared domains or parent-child relationships."""
    return Warehouse.over(spark, data_dir).account_identity_clusters
