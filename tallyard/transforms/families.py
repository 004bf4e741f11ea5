"""Account hierarchies and potential duplicates. Accounts are linked but never merged."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    lit,
    reverse,
    row_number,
    when,
)

from tallyard.functions.money import amount_or_zero, usd_total
from tallyard.operators.graphs import connected_components, follow_links, subtree_sums
from tallyard.operators.lookups import look_up, with_lookup_value
from tallyard.scratch import materialize
from tallyard.vocabulary import INTERNAL_DOMAINS, PLACEHOLDER_DOMAIN

_PATH_SEPARATOR = " > "


def account_hierarchy(accounts: DataFrame, with_paths: bool = True) -> DataFrame:
    """Return the root and depth of each account that is reachable from a root.

    Path size grows linearly with depth, so enable `with_paths` only when the path is needed for display.
    """
    ancestry = follow_links(
        materialize(_deduplicated_parent_links(accounts)),
        "account_id",
        "parent_id",
        keep_path=with_paths,
    )
    return ancestry.filter("outcome = 'ended'").select(
        col("node").alias("account_id"),
        col("last").alias("root_account_id"),
        col("hops").cast("int").alias("hierarchy_depth"),
        *(
            [array_join(reverse("path"), _PATH_SEPARATOR).alias("hierarchy_path")]
            if with_paths
            else []
        ),
    )


def account_dimension(accounts: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Return all accounts with their hierarchy columns and parent and root names, where available."""
    dimension = accounts.join(hierarchy, "account_id", "left")
    for key_col, name_col in [
        ("parent_account_id", "parent_account_name"),
        ("root_account_id", "root_account_name"),
    ]:
        dimension = with_lookup_value(
            dimension, key_col, accounts, "account_id", "account_name", name_col
        )
    return dimension


def parent_child_arr(accounts: DataFrame, arr_per_account: DataFrame) -> DataFrame:
    """Return direct parent-child pairs with each account's own ARR."""
    account_details = accounts.select(
        "account_id", "account_name", "parent_account_id", "is_deleted"
    )
    accounts_with_arr = materialize(_with_own_arr(account_details, arr_per_account))
    parents = accounts_with_arr.select(
        col("account_id").alias("parent_id"),
        col("account_name").alias("parent_name"),
        col("own_arr_usd").alias("parent_arr_usd"),
    )
    children = accounts_with_arr.withColumnRenamed(
        "parent_account_id", "parent_id"
    ).dropna(subset="parent_id")
    return look_up(children, parents, "parent_id", "inner", row_id="account_id").select(
        col("account_id").alias("child_id"),
        col("account_name").alias("child_name"),
        *parents.columns,
        col("own_arr_usd").alias("child_arr_usd"),
        col("is_deleted").alias("child_is_deleted"),
    )


def top_parent_child_pairs(pairs: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the pairs with the highest combined ARR. Only each partition's top `top_n` rows are collected."""
    sort_order = [desc("pair_arr_usd"), asc("child_id")]
    return (
        pairs.withColumn("pair_arr_usd", col("parent_arr_usd") + col("child_arr_usd"))
        .orderBy(*sort_order)
        .limit(top_n)
        .select(
            row_number().over(Window.orderBy(*sort_order)).alias("pair_rank"),
            "parent_id",
            "parent_name",
            "child_id",
            "child_name",
            "child_is_deleted",
            "pair_arr_usd",
        )
    )


def subtree_arr(
    accounts: DataFrame, hierarchy: DataFrame, arr_per_account: DataFrame
) -> DataFrame:
    """Roll up ARR for each account in the hierarchy, including the account itself and all its descendants."""
    nodes = hierarchy.select("account_id", "root_account_id").join(
        _deduplicated_parent_links(accounts), "account_id"
    )
    nodes_with_arr = materialize(_with_own_arr(nodes, arr_per_account))
    own_arr = col("own_arr_usd")
    measures = {
        "subtree_arr_usd": own_arr,
        "subtree_accounts": lit(1).cast("long"),
        "paying_accounts": (own_arr > 0).cast("long"),
    }
    subtree_totals = subtree_sums(
        nodes_with_arr.withColumns(measures), "account_id", "parent_id", list(measures)
    )
    return nodes_with_arr.drop("parent_id").join(subtree_totals, "account_id")


def shared_domain_groups(accounts: DataFrame, arr_per_account: DataFrame) -> DataFrame:
    """Return domains shared by multiple accounts, with the ARR an incorrect merge would affect."""
    return (
        _with_own_arr(accounts, arr_per_account)
        .groupBy("domain")
        .agg(
            count("*").alias("accounts"),
            count_if("is_commercial_account").alias("commercial_accounts"),
            count_if(col("own_arr_usd") > 0).alias("paying_accounts"),
            usd_total("own_arr_usd").alias("arr_usd"),
            F.min("account_id").alias("first_account_id"),
        )
        .filter("accounts > 1")
    )


def identity_clusters(
    accounts: DataFrame, internal_domains: Collection[str] = INTERNAL_DOMAINS
) -> DataFrame:
    """Cluster accounts that are transitively connected by parent links or shared identifying domains.

    Blank, placeholder and internal domains are ignored. Accounts that share any other domain collapse
    into a single graph node, which avoids generating pairwise edges.
    """
    has_valid_domain = ~col("domain").isin("", PLACEHOLDER_DOMAIN, *internal_domains)
    node = when(has_valid_domain, concat(lit("domain "), "domain")).otherwise(
        concat(lit("id "), "account_id")
    )
    members = accounts.select("account_id", "parent_account_id", node.alias("node"))
    parents = members.select(
        col("account_id").alias("parent_account_id"), col("node").alias("b")
    )
    parent_links = look_up(
        members.dropna(), parents, "parent_account_id", "inner", row_id="account_id"
    )
    edges = parent_links.select(col("node").alias("a"), "b")

    joined = look_up(
        members,
        materialize(connected_components(edges)),
        "node",
        "left",
        row_id="account_id",
    )
    assignments = materialize(
        joined.select("account_id", coalesce("component", "node").alias("component"))
    )
    clusters = materialize(
        assignments.groupBy("component").agg(
            F.min("account_id").alias("cluster_id"), count("*").alias("cluster_size")
        )
    )
    return look_up(
        assignments, clusters, "component", "inner", row_id="account_id"
    ).drop("component")


def _deduplicated_parent_links(accounts: DataFrame) -> DataFrame:
    """Return one parent link per account.

    Raw files can contain duplicate IDs. The assertions report them, but they would multiply rows at
    every traversal step if left in.
    """
    return accounts.groupBy("account_id").agg(
        F.min("parent_account_id").alias("parent_id")
    )


def _with_own_arr(accounts: DataFrame, arr_per_account: DataFrame) -> DataFrame:
    joined = accounts.join(
        arr_per_account.select("account_id", "arr_usd"), "account_id", "left"
    )
    return joined.select(
        *accounts.columns, amount_or_zero("arr_usd").alias("own_arr_usd")
    )
