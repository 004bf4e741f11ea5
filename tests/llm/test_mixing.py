import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from tallyard.llm.mixing import SourceMix, cycling_weights, fixed_weights
from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import by_key, values

BUDGETS = [0.1, 0.5, 1.5]


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    sources = rng.choices(["hot", "a", "Z", "é", None], [12, 4, 2, 1, 3], k=12_000)
    return documents(
        spark,
        [
            (doc_id, "w " * rng.randrange(40), source)
            for doc_id, source in enumerate(sources)
        ],
    )


@pytest.fixture(scope="module")
def mix(skewed):
    return SourceMix(skewed, cycling_weights(3, 1, 2), BUDGETS)


def test_weights_cycle_in_code_point_order_with_null_last(mix):
    assert by_key(mix.plan.filter("budget = 0.5"), "source", "weight") == {
        "Z": 3,
        "a": 1,
        "hot": 2,
        "é": 3,
        None: 1,
    }


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    docs = documents(
        spark,
        [
            (1, "w " * 10, "a"),
            (2, "w " * 40, "b"),
            (3, "w " * 150, "c"),
            (4, None, "d"),
        ],
    )
    plan = SourceMix(
        docs, fixed_weights({"a": 3, "b": 1, "c": 2, "d": 5}), [0, 1.5, 9]
    ).plan
    assert by_key(plan.filter("budget = 1.5"), "source", "target") == {
        "a": 20,
        "b": 80,
        "c": 200,
        "d": 0,
    }
    assert by_key(plan.filter("budget = 9"), "source", "target") == {
        "a": 20,
        "b": 80,
        "c": 300,
        "d": 0,
    }
    assert set(values(plan.filter("budget = 0"), "target", "passes", "threshold")) == {
        (0, 0, 0)
    }


@pytest.mark.parametrize("budget", BUDGETS)
def test_sampling_filter_matches_selection_in_hash_order(skewed, mix, budget):
    hash_by_id = by_key(
        skewed.withColumn("hash", xxhash64(lit(0), "doc_id", "text")), "doc_id", "hash"
    )
    decisions = sorted(
        mix.decisions(budget).filter("size > 0").collect(),
        key=lambda row: hash_by_id[row.doc_id] % 2**64,
    )
    for source in {row.source for row in decisions}:
        rows = [row for row in decisions if row.source == source]
        passes, remaining = divmod(rows[0].target, rows[0].source_size)
        for row in rows:
            assert row.copies == passes + (2 * remaining >= row.size)
            remaining -= row.size
        assert abs(sum(row.size * row.copies for row in rows) - rows[0].target) <= 20


def test_mixes_are_nested_and_do_not_depend_on_partitioning(skewed, mix):
    small, medium, large = (
        Counter(values(mix.documents(budget), "doc_id")) for budget in BUDGETS
    )
    assert small < medium < large and max(large.values()) == 2
    repartitioned_mix = SourceMix(
        skewed.repartition(5, "text"), cycling_weights(3, 1, 2), [0.5]
    )
    assert Counter(values(repartitioned_mix.documents(0.5), "doc_id")) == medium


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None, "a b", None),
        (1, "a b c", ""),
        (1, "a b c", ""),
        (2, "w " * 300_000, "true"),
        (3, None, "void"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    mix = SourceMix(docs, cycling_weights(1), [2])
    assert by_key(mix.plan, "source", "source_size") == {
        None: 2,
        "": 6,
        "true": 300_000,
        "void": 0,
    }
    assert values(mix.documents(2)) == values(
        with_conflicting_columns(documents(spark, rows[:4] * 2))
    )
    with pytest.raises(ValueError, match="planned for"):
        mix.documents(1)


def test_handles_empty_input(spark):
    assert (
        SourceMix(documents(spark, []), cycling_weights(1), [1]).decisions(1).collect()
        == []
    )
