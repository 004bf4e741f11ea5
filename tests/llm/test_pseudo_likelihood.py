import math
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tallyard.llm.pseudo_likelihood import train_masked_model
from tallyard.llm.window_network import WindowNetwork
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words_of,
)


def make_bracketed_text(seed: int, num_phrases: int = 60) -> str:
    """Generate text where opening words are predictable only from right context, and closing words only from left context."""
    bracket_types = random.Random(seed).choices(range(12), k=num_phrases)
    return " ".join(
        f"open{bracket_type} and close{bracket_type}" for bracket_type in bracket_types
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(seed, make_bracketed_text(seed)) for seed in range(400)]
    return train_masked_model(
        documents(spark, [*rows, *enumerate(EDGE_CASE_TEXTS)]),
        vocabulary_size=25,
        steps=2,
        epochs=2,
    )


@pytest.fixture
def network() -> WindowNetwork:
    counts = 1_000 // np.arange(1, 41)
    untrained = WindowNetwork(counts, context=2)
    return WindowNetwork(
        counts,
        2,
        untrained.weights
        + np.random.default_rng(1).normal(0, 0.2, len(untrained.weights)),
    )


def test_masked_word_probabilities_sum_to_one(network):
    candidates = [
        np.array([network.edge, 3, word, 7, 0]) for word in range(network.edge)
    ]
    total = sum(
        np.exp(network.log_probabilities(sequence, np.array([2])))
        for sequence in candidates
    )
    assert total == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    sequence = rng.integers(0, network.edge, 60)
    masked_positions = np.arange(2, 58)
    direction = rng.normal(size=len(network.weights))
    derivative = network.gradient(sequence, masked_positions) @ direction
    initial_log_prob = network.log_probabilities(sequence, masked_positions).mean()
    network.weights += 1e-7 * direction
    assert (
        initial_log_prob - network.log_probabilities(sequence, masked_positions).mean()
    ) / 1e-7 == pytest.approx(derivative, rel=1e-3)


def test_predicts_held_out_words_from_bidirectional_context(model):
    sequence, positions, _ = model.encode(pa.array([make_bracketed_text(-1, 300)]))
    probabilities = (
        np.exp(model.network().log_probabilities(sequence, positions))
        .reshape(-1, 3)
        .mean(axis=0)
    )
    assert probabilities.min() > 0.9


def test_shuffling_words_lowers_model_score_but_not_unigram_score(model):
    text = make_bracketed_text(1_000)
    texts = pa.array([text, " ".join(random.Random(1).sample(text.split(), 180))])
    original_score, shuffled_score = model.score_texts(texts)[1]
    assert original_score > shuffled_score + 180
    unigram = replace(model, weights=WindowNetwork(model.counts, model.context).weights)
    assert unigram.score_texts(texts)[1][0] == pytest.approx(
        unigram.score_texts(texts)[1][1]
    )


def test_batch_scores_match_individual_scores_with_edge_case_rows_and_conflicting_columns(
    spark, model
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "and"),
        (1, make_bracketed_text(1)),
        (1, make_bracketed_text(1)),
        (2, make_bracketed_text(2, 50_000)),
    ]
    scored_rows = model.score(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        individual_score = model.score_texts(pa.array([row.text], pa.string()))[1][0]
        assert (row.n_words, row.pseudo_log_likelihood) == (
            len(words_of(row.text)),
            pytest.approx(individual_score, abs=1e-3),
        )
        expected = (
            pytest.approx(math.exp(-individual_score / row.n_words), rel=1e-3)
            if row.n_words
            else None
        )
        assert row.pseudo_perplexity == expected


def test_model_trained_on_empty_corpus_can_score(spark):
    empty_model = train_masked_model(documents(spark, []), steps=1)
    assert empty_model.score(documents(spark, [])).collect() == []
    assert (
        empty_model.score(documents(spark, [(1, "unknown words")]))
        .first()
        .pseudo_perplexity
        == 1
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_scores_out_of_vocabulary_words_by_frequency(spark, request, shuffled):
    if shuffled:
        request.getfixturevalue("plain_shuffles")
    word_counts = {"the": 3_000, "often": 1_200, "seldom": 46, "once": 1}
    corpus = documents(
        spark, [(0, f"{word} " * count) for word, count in word_counts.items()]
    )
    trained_model = train_masked_model(corpus, vocabulary_size=1, steps=1)
    scored_rows = trained_model.score(
        documents(spark, [(0, word) for word in [*word_counts, "never"]])
    ).collect()
    probabilities = {
        row.text: math.exp(row.pseudo_log_likelihood) for row in scored_rows
    }
    assert [
        probabilities[word] / probabilities["once"]
        for word in ("often", "seldom", "never")
    ] == pytest.approx([1_200, 46, 0.5])
    assert sum(probabilities.values()) == pytest.approx(1, abs=1e-5)


def test_distinguishes_out_of_vocabulary_context_words(spark):
    rows = [(n, f"cue{n % 10} {'odd' if n % 2 else 'even'}") for n in range(30_000)]
    trained_model = train_masked_model(
        documents(spark, rows, partitions=1), vocabulary_size=2, steps=1, epochs=2
    )
    texts = pa.array([f"cue{n} {word}" for n in range(10) for word in ("even", "odd")])
    even_scores, odd_scores = trained_model.score_texts(texts)[1].reshape(-1, 2).T
    assert (even_scores - odd_scores)[::2].min() > 1 and (odd_scores - even_scores)[
        1::2
    ].min() > 1
