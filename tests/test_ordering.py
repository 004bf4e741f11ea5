"""Test ranks, running totals, lead values and quantiles on groups that span many partitions."""

from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from tallyard.operators.ordering import with_rank, with_running_totals, with_next_value
from tallyard.operators.quantiles import exact_quantile
from tests.support import by_key, frame

RANDOM = Random(5)
ROWS = [
    (n, RANDOM.choice(["hot", "hot", f"g{n % 40}"]), RANDOM.choice([None, 1, 2, 50]))
    for n in range(500)
]
ROWS_BY_KEY = {key: [row for row in ROWS if row[1] == key] for _, key, _ in ROWS}


@pytest.fixture
def rows(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return frame(spark, "id int, key string, size int", RANDOM.sample(ROWS, len(ROWS)))


def test_ranks_have_no_gaps_and_put_nulls_last(rows):
    sorted_rows = sorted(ROWS, key=lambda row: (-(row[2] or 0), row[0]))
    ranks = by_key(with_rank(rows, [desc("size"), "id"], "rank"), "id", "rank")
    assert ranks == {row[0]: rank for rank, row in enumerate(sorted_rows, 1)}


def test_running_totals_accumulate_across_range_partitions(rows):
    totals_df = with_running_totals(
        rows.fillna(0), ["id"], {"so_far": "size"}, within=["key"]
    )
    assert by_key(totals_df, "id", "so_far") == {
        row[0]: total
        for group in ROWS_BY_KEY.values()
        for row, total in zip(group, accumulate(row[2] or 0 for row in group))
    }


def test_next_value_is_found_across_range_partitions(rows):
    result_df = with_next_value(rows, "key", ["id"], col("id"), "next_id")
    assert by_key(result_df, "id", "next_id") == {
        row[0]: next_row[0]
        for group in ROWS_BY_KEY.values()
        for row, next_row in pairwise([*group, (None,)])
    }


@pytest.mark.parametrize(
    ("value", "level"),
    [
        pytest.param("exp(hash(id) / 1e9)", 0.5, id="all distinct"),
        pytest.param(
            "if(id % 2 = 0, 0, id)", 0.5, id="at the edge of a tie of half the rows"
        ),
        pytest.param("if(id % 3 = 0, 30000, id)", 0.5, id="inside a tie"),
        pytest.param(
            "if(id % 5 = 0, null, -id)", 0.9999, id="with nulls, near the end"
        ),
    ],
)
def test_quantile_is_exact_when_input_exceeds_per_task_limit(spark, value, level):
    df = spark.range(60_000).selectExpr(f"cast({value} AS double) AS x")
    expected = np.nanquantile(df.toArrow()["x"].to_numpy(), level)
    assert exact_quantile(df, "x", level, values_per_task=10_000) == pytest.approx(
        expected, rel=1e-10
    )


def test_quantile_of_all_null_column_is_none(spark):
    assert exact_quantile(frame(spark, "x double", [(None,)]), "x", 0.5) is None
