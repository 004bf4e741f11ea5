import random

import numpy as np
import pyarrow as pa
import pytest

from tallyard.llm import substrings
from tallyard.llm.substrings import remove_repeated_windows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_changed_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, by_key, values


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    """Return each row's ID, original word count, removed word count and deduplicated text."""

    def enumerate_ngrams(text):
        words = words_of(text)
        return enumerate(
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        )

    min_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, ngram in enumerate_ngrams(text):
            min_id_by_ngram.setdefault(ngram, doc_id)
    results = []
    for doc_id, text in rows:
        starts = [
            start
            for start, ngram in enumerate_ngrams(text)
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        remaining_words = [
            word
            for position, word in enumerate(words_of(text))
            if position not in removed_positions
        ]
        results.append(
            (
                doc_id,
                len(remaining_words) + len(removed_positions),
                len(removed_positions),
                " ".join(remaining_words),
            )
        )
    return results


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(1)
    passage = random_text(1, 60)
    long_text = random_text(2, 30_000)
    texts = [
        f"{random_text(seed, rng.randrange(30))}\n{passage}\t {random_text(-seed - 500, 9)}"
        for seed in range(10, 50)
    ]
    texts += [random_text(seed, 150, vocabulary=2) for seed in range(12)]
    texts += [
        long_text,
        with_changed_words(long_text, 40, seed=3),
        "la " * 900,
        "la " * 13,
        "la " * 12,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-5))
    duplicate_id_rows = [
        (900, random_text(7, 20)),
        (900, f"{random_text(7, 20)} {passage}"),
    ]
    return [*rows, *rows[:9], *duplicate_id_rows, (None, passage), (2**62, passage)]


@pytest.mark.parametrize(
    ("window", "bucket_bytes"), [(13, 2**23), (13, 4_000), (2, 2**23)]
)
def test_matches_brute_force_even_when_buckets_overflow(spark, window, bucket_bytes):
    rows = make_edge_case_corpus()
    deduped_rows = remove_repeated_windows(
        documents(spark, rows), window, bucket_bytes
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(words_of(row.text)))
        for row in deduped_rows
    ]
    assert_same_rows(actual, brute_force_dedup(rows, window))
    assert all(
        row.n_removed == sum(span.end - span.start for span in row.removed_spans)
        for row in deduped_rows
    )


def test_preserves_whitespace_outside_removed_spans(spark):
    rows = [
        (1, "a b c"),
        (2, " x\ty\na  b c\n\nz\n"),
        (3, "x a b c \n"),
        (4, " a b\nc "),
        (5, None),
        (6, "A b c"),
    ]
    actual = by_key(
        remove_repeated_windows(documents(spark, rows), window=3),
        "doc_id",
        "text",
        "removed_spans",
    )
    assert actual == {
        1: ("a b c", []),
        2: (" x\ty\nz\n", [(2, 5)]),
        3: ("x", [(1, 4)]),
        4: ("", [(0, 3)]),
        5: (None, []),
        6: ("A b c", []),
    }


def test_super_kmers_replicate_words_about_three_times_and_omit_duplicate_text_in_batch():
    text = random_text(1, 20_000)
    batch = pa.record_batch(
        {
            "doc_id": [1, 2],
            "variant": pa.array([0, 0], pa.int32()),
            "text": [text, text],
        }
    )
    _, (doc_ids, _, _, lengths, strings) = substrings._super_kmers(
        batch, 13, 3, np.array([], np.uint64)
    )
    assert 2.8 < lengths[doc_ids == 1].sum() / 20_000 < 3.2
    assert strings.is_null().to_pylist() == (doc_ids == 2).tolist()


def test_conflicting_columns_are_preserved_or_overwritten(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, random_text(1, 20)), (2, random_text(1, 20))])
    )
    deduped_df = remove_repeated_windows(docs)
    assert sorted(deduped_df.columns) == sorted(docs.columns)
    assert values(deduped_df, "doc_id", "n_removed", "variant") == [
        (1, 0, "variant"),
        (2, 20, "variant"),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, ""), (2, "short")]])
def test_input_without_full_window_is_unchanged(spark, rows):
    assert (
        values(remove_repeated_windows(documents(spark, rows)), "doc_id", "text")
        == rows
    )
