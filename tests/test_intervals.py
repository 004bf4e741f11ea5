"""Test interval overlap detection against a brute-force pairwise comparison."""

from collections import Counter
from datetime import date, timedelta
from itertools import combinations
from random import Random

from tallyard.operators import intervals
from tests.support import assert_same_rows, by_key, frame

SCHEMA = "key string, id int, start date, end date"
RANDOM = Random(8)
DAYS = [
    None,
    date(1, 1, 1),
    date.max,
    *(date(2026, 1, 1) + timedelta(RANDOM.randint(0, 400)) for _ in range(25)),
]
ROWS = [
    (RANDOM.choice(["hot", "hot", "cold", None]), n, *RANDOM.choices(DAYS, k=2))
    for n in range(200)
]
EXPECTED_OVERLAPS = [
    (a[0], a[1], b[1], max(a[2], b[2]), min(a[3], b[3]))
    for a, b in combinations(ROWS, 2)
    if None not in a + b and a[0] == b[0] and a[2] < b[3] and b[2] < a[3]
]


def test_salted_groups_return_each_overlapping_pair_once(spark, monkeypatch):
    monkeypatch.setattr(intervals, "_INTERVALS_PER_SALT", 30)
    assert_same_rows(
        intervals.find_overlapping_pairs(frame(spark, SCHEMA, ROWS), ["key"]),
        EXPECTED_OVERLAPS,
    )


def test_overlap_counts_match_expected_pairs(spark):
    counts_df = intervals.count_overlaps(frame(spark, SCHEMA, ROWS), ["key"])
    assert by_key(counts_df, "key", "pairs") == Counter(
        pair[0] for pair in EXPECTED_OVERLAPS
    )


def test_counts_billions_of_overlaps_without_materializing_pairs(spark):
    overlapping_df = spark.range(200_000).selectExpr(
        "'hot' AS key",
        "DATE '2026-01-01' + int(id % 100) AS start",
        "DATE '2027-01-01' + int(id % 7) AS end",
    )
    assert by_key(
        intervals.count_overlaps(overlapping_df, ["key"]), "key", "pairs"
    ) == {"hot": 200_000 * 199_999 // 2}


def test_large_group_of_adjacent_intervals_avoids_pairwise_comparison(spark):
    adjacent_df = spark.range(60_000).selectExpr(
        "'hot' AS key", "id", "DATE '1970-01-01' + int(id) AS start", "start + 1 AS end"
    )
    assert intervals.find_overlapping_pairs(adjacent_df, ["key"]).count() == 0
