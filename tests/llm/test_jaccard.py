import random
import re
from functools import cache
from itertools import combinations

import pytest

from tallyard.llm import heavy_light, set_tiles
from tallyard.llm.jaccard import JaccardJoin
from tallyard.operators import frames
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_changed_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, frame, values


@cache
def shingles(text: str | None, width: int) -> frozenset:
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_components(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    shingle_sets = [shingles(text, width) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    eligible_indices = [
        i
        for i, (doc_id, _) in enumerate(rows)
        if doc_id is not None and shingle_sets[i]
    ]
    for a, b in combinations(eligible_indices, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if components[a] is not components[b] and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    return [
        (row[0], len(shingle_set), min(rows[member][0] for member in component))
        for row, shingle_set, component in zip(rows, shingle_sets, components)
    ]


def make_edge_case_corpus() -> list[tuple]:
    """Build a corpus with clusters near the similarity threshold, a long chain, tiny and nested sets, and a shared passage."""
    rng = random.Random(1)
    passage = random_text(99, 60)
    texts = [
        with_changed_words(random_text(1, 120), rng.randrange(1, 7), seed)
        for seed in range(90)
    ]
    for size in (30, 70, 900):
        texts += [
            with_changed_words(random_text(size, size), rng.randrange(4), seed)
            for seed in range(8)
        ]
    texts += [
        " ".join(words_of(random_text(2, 300))[start : start + 44])
        for start in range(0, 200, 5)
    ]
    texts += [
        " ".join(words_of(random_text(3, 14))[:length]) for length in range(1, 15)
    ]
    texts += [
        random_text(seed, rng.randrange(1, 25), vocabulary=2) for seed in range(80)
    ]
    texts += [
        f"{passage} {random_text(seed, rng.randrange(40))}" for seed in range(200, 240)
    ]
    texts += [
        random_text(4, 40_000),
        random_text(4, 39_000),
        "Mixed CASE",
        "mixed\ncase",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-3))
    return [
        *rows,
        *rows[:20],
        (None, passage),
        (5, passage + " more"),
        (2**62, passage),
    ]


@pytest.mark.parametrize(("width", "percent", "boundary"), [(5, 75, None), (2, 55, 12)])
def test_components_match_brute_force(spark, width, percent, boundary):
    rows = make_edge_case_corpus()
    join = JaccardJoin(documents(spark, rows), width, percent, boundary)
    assert_same_rows(join.components(), brute_force_components(rows, width, percent))


def test_links_and_components_are_exact_with_small_tiles_and_broadcast_disabled(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(set_tiles, "SHINGLES_PER_PIECE", 600)
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [row for row in make_edge_case_corpus() if len(row[1] or "") < 10_000]
    join = JaccardJoin(documents(spark, rows), boundary=62)
    assert_same_rows(join.components(), brute_force_components(rows, 5, 75))

    min_id_by_set = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None and words_of(row[1]))
    ):
        min_id_by_set.setdefault(shingles(text, 5), doc_id)
    pairs = (
        (*sorted([min_id_by_set[a], min_id_by_set[b]]), len(a & b), len(a | b))
        for a, b in combinations(min_id_by_set, 2)
    )
    assert_same_rows(
        join.links(), [pair for pair in pairs if 100 * pair[2] >= 75 * pair[3]]
    )
    members = [
        (
            doc_id,
            None if doc_id is None else min_id_by_set.get(shingles(text, 5), doc_id),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(join.membership(), members)

    shingle_sets = [
        frozenset() if doc_id is None else shingles(text, 5) for doc_id, text in rows
    ]
    link_counts = [
        sum(100 * len(a & b) >= 75 * len(a | b) for b in shingle_sets) - 1 if a else 0
        for a in shingle_sets
    ]
    assert_same_rows(
        join.link_counts(), [(row[0], count) for row, count in zip(rows, link_counts)]
    )


def test_sets_with_selective_subsets_are_light_and_near_duplicates_are_heavy(spark):
    rng = random.Random(1)
    random_sets = [rng.sample(range(80), 8) for _ in range(1_500)]
    near_duplicates = [[*range(1_000, 1_098), -i - 1, -i - 500] for i in range(400)]

    def compute_threshold(sets: list[list[int]]) -> int:
        hashed_sets = [
            [random.Random(str(item)).getrandbits(63) for item in items]
            for items in sets
        ]
        rows = [
            (set_id, len(hashes), hashes) for set_id, hashes in enumerate(hashed_sets)
        ]
        sets_df = frame(spark, "set_id long, size long, shingles array<long>", rows)
        return heavy_light.choose_heavy_threshold(
            heavy_light.build_prefixes(sets_df, percent=75)
        )

    assert compute_threshold(random_sets + near_duplicates) == 9
    assert compute_threshold(near_duplicates) == 0


def test_keeps_one_row_per_component_with_all_columns(spark):
    text = random_text(1, 200)
    expected = [(1, text), (1, random_text(2, 50)), (4, None), (5, None), (None, text)]
    docs = with_conflicting_columns(
        documents(spark, [*expected, (1, text), (2, text.upper()), (3, text + " end")])
    )
    assert values(JaccardJoin(docs).survivors()) == values(
        with_conflicting_columns(documents(spark, expected))
    )


def test_handles_empty_input(spark):
    assert JaccardJoin(documents(spark, [])).components().collect() == []


def test_rejects_unsupported_similarity_threshold(spark):
    with pytest.raises(ValueError, match="over 50"):
        JaccardJoin(documents(spark, []), percent=50)
