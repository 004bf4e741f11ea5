import math

import numpy as np
import pytest

from tallyard.llm import hamming_index
from tallyard.llm.hamming_index import CODE_BITS, MultiIndex
from tallyard.llm.neighbours import NeighbourIndex
from tests.llm.corpora import with_conflicting_columns
from tests.support import frame, values

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def random_vectors(shape: str) -> np.ndarray:
    rng = np.random.default_rng(1)
    if shape == "uneven lengths":
        return rng.normal(size=(3_000, 8)) * rng.lognormal(0, 0.7, (3_000, 1))
    if shape == "clusters off centre":
        return (
            1
            + rng.normal(size=(30, 200))[rng.integers(0, 30, 3_000)]
            + rng.normal(0, 0.5, (3_000, 200))
        )
    return hamming_index.l2_normalize(rng.normal(size=(3_000, 64)))


def test_probing_finds_exactly_the_codes_within_each_radius():
    vectors = random_vectors("uneven lengths")
    codes = hamming_index.encode(vectors, hamming_index.learn_projection(vectors))
    distances = np.array(
        [sum(int(part).bit_count() for part in code ^ codes[0]) for code in codes]
    )
    hamming_ball = MultiIndex(codes).ball_around(codes[0])
    for radius in range(CODE_BITS + 1):
        assert (
            hamming_ball.within(radius).tolist()
            == np.flatnonzero(distances <= radius).tolist()
        )


def test_learned_rotations_quantise_better_than_random_initialisation(monkeypatch):
    unit_vectors = hamming_index.l2_normalize(random_vectors("clusters off centre"))
    learned_score = np.abs(
        unit_vectors @ hamming_index.learn_projection(unit_vectors)
    ).sum()
    monkeypatch.setattr(hamming_index, "_ROTATION_STEPS", 0)
    assert (
        learned_score
        > 1.1
        * np.abs(unit_vectors @ hamming_index.learn_projection(unit_vectors)).sum()
    )


@pytest.mark.parametrize("shape", ["sphere", "uneven lengths", "clusters off centre"])
def test_search_meets_recall_target_and_returns_exact_scores(spark, shape):
    vectors = random_vectors(shape).astype(np.float32)
    vectors_df = frame(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    index = NeighbourIndex(
        vectors_df, sample_rows=1_000, shard_values=vectors.size // 2
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    actual = values(index.search(queries_df))
    scores = vectors[::20].astype(float) @ vectors.astype(float).T
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in range(0, 3_000, 20) for rank in range(1, 21)
    ]
    expected_scores = [
        scores[query_id // 20, vec_id] for query_id, _, vec_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(expected_scores, rel=1e-12)

    scores[range(150), range(0, 3_000, 20)] = -np.inf
    ground_truth = {
        (20 * row, vec_id)
        for row, nearest_ids in enumerate(np.argsort(-scores)[:, :20])
        for vec_id in nearest_ids
    }
    recall = len(
        ground_truth & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) / len(ground_truth)
    assert recall >= 0.95
    assert index.recall(queries_df) == pytest.approx(recall)


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors_df = frame(
        spark, VECTORS_SCHEMA, [(vec_id, [0.1, -0.7, 0.3]) for vec_id in range(200)]
    )
    result_df = NeighbourIndex(vectors_df, shard_values=150).search(
        vectors_df.filter("vec_id = 1"), k=3
    )
    assert values(result_df, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-2.0, 0.0]),
        (2, [3.0, 1.0]),
        (2, [3.0, 1.0]),
        (None, [9.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(
        frame(spark, VECTORS_SCHEMA, [*rows, *enumerate(invalid_vectors, start=10)])
    )
    result_df = NeighbourIndex(vectors_df).search(
        vectors_df.filter("vec_id NOT IN (1, 2)")
    )
    assert values(result_df) == [(0, 1, 2, 3.0), (0, 2, 2, 3.0), (0, 3, 1, -2.0)]


def test_handles_empty_input(spark):
    empty_df = frame(spark, VECTORS_SCHEMA, [])
    assert NeighbourIndex(empty_df).search(empty_df).collect() == []
