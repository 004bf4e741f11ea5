"""Chain traversal, subtree sums and connected components in a logarithmic number of iterations.

Each iteration joins materialized tables to keep the lineage short. Joins on nodes with a very high
in-degree are salted to avoid skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tallyard.operators.frames import union_by_name
from tallyard.operators.lookups import look_up, with_lookup_value
from tallyard.scratch import materialize, materialize_with_metrics

# Four jumps against the same table cover five times the distance and reuse a single shuffle of it.
_JUMPS_PER_PASS = 4


def follow_links(
    rows: DataFrame, node: str, link: str, keep_path: bool = False
) -> DataFrame:
    """Follow each node's link to the end of its chain using pointer jumping. Expects one row per node.

    Returns `node`, `outcome`, `last` (the last existing node reached), `hops` and, if `keep_path` is
    set, the `path` from the node to `last`. The outcome is 'ended' at a node without a link,
    'dangling' at a link to a missing node, and otherwise 'cycle', for which the other columns are null.
    """
    current = rows.select(
        col(node).alias("node"),
        col(node).alias("last"),
        col(link).alias("link"),
        lit(0).cast("long").alias("hops"),
        col(link).isNull().alias("done"),
        *([array(node).alias("path")] if keep_path else []),
    )
    # The missing target of a dangling link counts as one extra node.
    chain_length = col("hops") + 1 + col("link").isNotNull().cast("int")
    resolved_dfs, max_length = [], 1
    while True:
        chains = union_by_name([*resolved_dfs, current])
        pending = current.filter("NOT done")
        resolved_dfs.append(current.filter("done"))
        next_chains = chains.select(
            col("node").alias("target"), struct(*chains.columns).alias("ahead")
        )
        for _ in range(_JUMPS_PER_PASS):
            pending = _extend_chains(pending, next_chains)
        max_length *= _JUMPS_PER_PASS + 1
        current, metrics = materialize_with_metrics(
            pending,
            pending=count_if(~col("done")),
            longest_possible=count_if(col("done") & (chain_length == max_length)),
        )
        # A longer chain would contain one of exactly `max_length`. If there is none, only cycles remain.
        if not metrics["pending"] or not metrics["longest_possible"]:
            break

    done = col("done")
    outcome = (
        when(~done, "cycle").when(col("link").isNull(), "ended").otherwise("dangling")
    )
    result_cols = ["last", "hops", *(["path"] if keep_path else [])]
    return union_by_name([*resolved_dfs, current]).select(
        "node",
        outcome.alias("outcome"),
        *(when(done, col(name)).alias(name) for name in result_cols),
    )


def _extend_chains(chains: DataFrame, next_chains: DataFrame) -> DataFrame:
    """Extend each unresolved chain with the chain in `next_chains` that starts at its `target`."""
    done = col("done")
    # Resolved chains join to themselves to avoid skew on a null join key.
    keyed = chains.withColumn("target", when(done, col("node")).otherwise(col("link")))
    joined = look_up(keyed, next_chains, "target", "left", row_id="node")
    is_terminal = done | col("ahead").isNull()
    updates = {
        "last": col("ahead.last"),
        "link": col("ahead.link"),
        "hops": col("hops") + 1 + col("ahead.hops"),
    }
    if "path" in chains.columns:
        updates["path"] = concat("path", "ahead.path")
    return joined.select(
        "node",
        (is_terminal | col("ahead.done")).alias("done"),
        *(
            when(is_terminal, col(name)).otherwise(value).alias(name)
            for name, value in updates.items()
        ),
    )


def subtree_sums(
    nodes: DataFrame, node: str, parent: str, measures: Sequence[str]
) -> DataFrame:
    """Sum `measures` over each `node` and all its descendants. The input must be a forest (no cycles).

    Each node starts with its own values and a pointer to its parent. Each iteration adds the sums of
    the nodes that point to it, then moves its pointer twice as far up, doubling the depth covered.
    The full set of ancestor-descendant pairs is never generated.
    """
    measure_types = {name: nodes.schema[name].dataType for name in measures}
    sums, metrics = materialize_with_metrics(
        nodes.select(node, parent, *measures), pointing=count(parent)
    )
    while metrics["pointing"]:
        contributions = sums.dropna(subset=parent).select(
            col(parent).alias(node), *measures
        )
        advanced = with_lookup_value(sums, parent, sums, node, parent, "_further").drop(
            parent
        )
        totals = [
            F.sum(name).cast(data_type).alias(name)
            for name, data_type in measure_types.items()
        ]
        merged = (
            union_by_name([advanced, contributions])
            .groupBy(node)
            .agg(F.max("_further").alias(parent), *totals)
        )
        sums, metrics = materialize_with_metrics(merged, pointing=count(parent))
    return sums.drop(parent)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges `(a, b)` with its `component`, the smallest node ID in it.

    Each iteration links every node to its smallest lower neighbour, finds the roots of the resulting
    trees and contracts them. Every two iterations at least halve the number of nodes that still have
    an edge. Nodes that have only self-loops are omitted.
    """
    edges, edge_count = _materialize_without_self_loops(edges)
    contractions = []
    while edge_count:
        symmetric_edges = edges.unionByName(
            edges.select(col("b").alias("a"), col("a").alias("b"))
        )
        min_neighbour = F.min(when(col("b") < col("a"), col("b")))
        parent_links = materialize(
            symmetric_edges.groupBy("a").agg(min_neighbour.alias("b"))
        )
        roots = follow_links(parent_links, "a", "b").select(
            "node", col("last").alias("component")
        )
        contractions.append(roots)
        contracted = edges.withColumn("edge_id", xxhash64("a", "b"))
        for endpoint in ("a", "b"):
            contracted = _relabel(contracted, endpoint, roots, row_id="edge_id")
        edges, edge_count = _materialize_without_self_loops(contracted)

    if not contractions:
        return edges.select(col("a").alias("node"), col("b").alias("component"))
    labels = contractions.pop()
    while contractions:
        labels = _relabel(contractions.pop(), "component", labels, row_id="node")
    return labels


def _materialize_without_self_loops(edges: DataFrame) -> tuple[DataFrame, int]:
    normalized = edges.filter("a <> b").select(
        greatest("a", "b").alias("a"), least("a", "b").alias("b")
    )
    materialized, metrics = materialize_with_metrics(
        normalized.distinct(), edges=count("*")
    )
    return materialized, metrics["edges"]


def _relabel(rows: DataFrame, column: str, labels: DataFrame, row_id: str) -> DataFrame:
    """Replace each node in `column` with its `component` from `labels`, leaving unmatched nodes unchanged."""
    label_lookup = labels.select(
        col("node").alias(column), col("component").alias("_label")
    )
    joined = look_up(rows, label_lookup, column, "left", row_id)
    return joined.withColumn(column, coalesce("_label", column)).select(*rows.columns)
