"""Test the vectorized helpers against plain Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.llm import arrays
from tallyard.llm.tasks import limit_batch_size, group_batches_by_key
from tallyard.llm.words import Words, normalize_whitespace, word_count
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, words_of
from tests.support import by_key


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab é\n\x0b\x1c ", max_size=40), max_size=6))
def test_word_splitting_respects_row_boundaries_in_sliced_batch(texts):
    words = Words(pa.array(["left out", *texts], pa.string()).slice(1))
    actual = [
        word.decode()
        for word in words.spelled(np.arange(len(words.starts))).to_pylist()
    ]
    assert [
        actual[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == list(map(words_of, texts))


def test_keys_and_hashes_distinguish_single_byte_differences_at_any_word_length():
    vocab = sorted(
        {
            "a" * left + char + "a" * right
            for left in range(20)
            for char in "a\0b"
            for right in range(20)
        }
    )
    words = Words(pa.array([" ".join(vocab)] * 2))
    first, second = np.split(words.keys(), 2, axis=1)
    assert (first == second).all() and len(set(map(tuple, first.T))) == len(
        set(words.hashes())
    ) == len(vocab)
    assert (
        Words(pa.array(vocab[::-1])).hashes().tolist()
        == words.hashes()[: len(vocab)][::-1].tolist()
    )


def test_column_expressions_use_consistent_word_boundaries(spark):
    docs_df = documents(spark, list(enumerate(EDGE_CASE_TEXTS)))
    result_df = docs_df.withColumns(
        {"count": word_count("text"), "text": normalize_whitespace("text")}
    )
    actual = by_key(result_df, "doc_id", "count", "text")
    assert actual == {
        doc_id: (len(words_of(text)), " ".join(words_of(text)))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }


def test_distinguishes_windows_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(arrays, "scrambled", lambda ids: np.zeros(len(ids), np.uint64))
    ids = np.random.default_rng(1).integers(0, 2, (2, 200), np.uint64)
    labels = arrays.label_equal_windows(ids, np.arange(198), 3)
    windows = [ids[:, start : start + 3].tobytes() for start in range(198)]
    assert len(set(zip(labels, windows))) == len(set(labels)) == len(set(windows))


def test_splits_batches_by_size_and_regroups_by_key():
    batch = pa.record_batch(
        {"text": ["aaaa", None, "b" * 50, "cc", "dd"], "key": [1, 1, 1, 2, 3]}
    )
    split_batches = list(limit_batch_size(iter([batch, batch.slice(0, 0)]), limit=10))
    assert [len(split_batch) for split_batch in split_batches] == [3, 2]
    assert [
        sum(map(len, group))
        for group in group_batches_by_key(iter(split_batches), "key")
    ] == [3, 1, 1]
