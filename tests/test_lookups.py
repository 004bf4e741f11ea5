"""Test lookup joins against a table that is too large to broadcast."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallyard.operators import graphs, intervals
from tallyard.operators.lookups import look_up, with_lookup_value
from tests.support import assert_same_rows


@pytest.fixture
def rows(spark, plain_shuffles):
    """Return a skewed DataFrame where a third of the rows have key 1 and a third have a null key."""
    return spark.range(9_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key"
    )


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def lookup_shares(monkeypatch, plain_shuffles) -> list[float]:
    """Record the largest partition's share of rows for each lookup made by the graph and interval operators."""
    shares = []

    def look_up_spy(*args, **kwargs):
        result_df = look_up(*args, **kwargs)
        shares.append(largest_task_share(result_df))
        return result_df

    for module in (graphs, intervals):
        monkeypatch.setattr(module, "look_up", look_up_spy)
    return shares


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_look_up_spreads_hot_keys_and_matches_plain_join(spark, rows, how):
    lookup_df = spark.range(1, 9_000, 2).selectExpr("id AS key", "string(id) AS name")
    result_df = look_up(rows, lookup_df, "key", how, row_id="id")
    assert_same_rows(result_df, rows.join(lookup_df, "key", how))
    assert (
        largest_task_share(result_df)
        < 0.25
        < largest_task_share(rows.join(lookup_df, "key", how))
    )


def test_with_lookup_value_spreads_hot_key_across_partitions(rows):
    named_df = rows.withColumn("name", col("id") * 10)
    result_df = with_lookup_value(
        named_df, "key", named_df, "id", "name", "linked_name"
    )
    assert_same_rows(result_df, named_df.withColumn("linked_name", col("key") * 10))
    assert largest_task_share(result_df) < 0.25


def test_follow_links_spreads_hot_parent_key_in_every_lookup(spark, lookup_shares):
    nodes_df = spark.range(9_000).selectExpr(
        "id", "IF(id IN (1, 2, 3), id - 1, IF(id % 2 = 1, 3, NULL)) AS up"
    )
    assert (
        graphs.follow_links(nodes_df, "id", "up")
        .filter("last = 0 AND hops = 4")
        .count()
        == 4_498
    )
    assert len(lookup_shares) == 4 and max(lookup_shares) < 0.25


def test_find_overlapping_pairs_spreads_hot_key_in_group_size_lookup(
    spark, lookup_shares
):
    intervals_df = spark.range(9_000).selectExpr(
        "id",
        "IF(id % 2 = 0, -1, id DIV 4) AS key",
        "date_from_unix_date(id) AS start",
        "start + 1 AS end",
    )
    assert intervals.find_overlapping_pairs(intervals_df, ["key"]).isEmpty()
    assert max(lookup_shares) < 0.25
