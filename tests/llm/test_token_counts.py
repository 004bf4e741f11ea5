import random

import numpy as np
import pytest

from tallyard.llm import token_tree
from tallyard.llm.token_counts import apply_edits, count_tokens
from tallyard.llm.token_tree import TokenTree, build_segment_tree
from tallyard.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, by_key, frame

EDITS_SCHEMA = "doc_id long, start long, end long, replacement string"
FRAGMENTS = [
    "'",
    "r",
    "e",
    "l",
    "s",
    " ",
    " ",
    "  ",
    "\n",
    "the",
    "12",
    "é",
    "東",
    "😀",
    "!",
    " ",
]


@pytest.mark.parametrize("seed", range(30))
def test_token_tree_with_small_leaves_stays_correct_after_random_edits(
    tokenizer, library_ids, monkeypatch, seed
):
    monkeypatch.setattr(token_tree, "LEAF_SIZE", 1)
    rng = random.Random(seed)
    text = "".join(rng.choices(FRAGMENTS, k=rng.randrange(60)))
    pieces = tokenizer.pre_token.findall(text)
    leaves = np.array(
        [(len(piece), tokenizer.count_one(piece)) for piece in pieces]
    ).reshape(-1, 2)
    tree = TokenTree(text, build_segment_tree(leaves), tokenizer)
    for _ in range(150):
        start = rng.randint(0, len(text))
        end = min(len(text), start + rng.choice([0, 0, 1, 1, 2, 5, 400]))
        replacement = "".join(rng.choices(FRAGMENTS, k=rng.choice([0, 1, 1, 2, 40])))
        text = text[:start] + replacement + text[end:]
        tree.replace(start, end, replacement)
        assert (tree.text, tree.tokens, tree.nodes[1, 0]) == (
            text,
            len(library_ids(text)),
            len(text),
        )
        assert (
            tree.nodes == build_segment_tree(tree.nodes[len(tree.nodes) // 2 :])
        ).all()


def test_successive_edit_batches_update_token_counts_incrementally(spark, library_ids):
    text = random_text(1, 100_000)
    counts_df = materialize(count_tokens(documents(spark, [(1, text)])))
    assert counts_df.first().n_tokens == len(library_ids(text))
    for edits in (
        [(1, 300_001, 300_020, "[NAME]"), (1, 5, 5, "'s")],
        [(1, 300_004, 300_900, "")],
    ):
        counts_df = materialize(
            apply_edits(counts_df, frame(spark, EDITS_SCHEMA, edits))
        )
        for _, start, end, replacement in edits:
            text = text[:start] + replacement + text[end:]
        row = counts_df.first()
        assert (row.text, row.n_tokens) == (text, len(library_ids(text)))
        assert 0 < row.reencoded_chars < 1_000


def test_handles_edge_case_edits(spark, library_ids):
    cases = {
        "clipped": ([(-4, 2, "X"), (8, 99, "Y"), (500, 600, "Z")], "X234567YZ"),
        "overlapping": ([(1, 6, "A"), (3, 4, "B"), (5, 8, "C")], "0ABC89"),
        "repeated and tied": ([(2, 2, "b"), (2, 2, "b"), (2, 2, "a")], "01ab23456789"),
        "nulls": (
            [(None, 3, "X"), (1, None, "Y"), (4, 6, None), (9, 7, "Z")],
            "0Y123678Z9",
        ),
        "all": ([(0, 10, "")], ""),
    }
    edits = [
        (doc_id, *edit)
        for doc_id, (doc_edits, _) in enumerate(cases.values())
        for edit in doc_edits
    ]
    counts_df = count_tokens(
        documents(spark, [(doc_id, "0123456789") for doc_id in range(len(cases))])
    )
    edited_df = apply_edits(
        counts_df,
        frame(
            spark, EDITS_SCHEMA, [*edits, (77, 0, 1, "unknown"), (None, 0, 1, "no id")]
        ),
    )
    expected = {
        doc_id: (text, len(library_ids(text)))
        for doc_id, (_, text) in enumerate(cases.values())
    }
    assert by_key(edited_df, "doc_id", "text", "n_tokens") == expected


def test_handles_edge_case_rows_and_conflicting_columns(spark, library_ids):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, "another"),
        (None, "no id"),
        (50, None),
    ]
    edits_df = frame(
        spark,
        EDITS_SCHEMA,
        [(doc_id, 0, 0, "new ") for doc_id in range(len(EDGE_CASE_TEXTS))],
    )
    edited_df = apply_edits(
        count_tokens(with_conflicting_columns(documents(spark, rows))), edits_df
    )
    texts = [*("new " + (text or "") for _, text in rows[:-2]), "no id", None]
    expected = [(text, len(library_ids(text)), "key") for text in texts]
    assert_same_rows(edited_df.select("text", "n_tokens", "key"), expected)


def test_handles_empty_input(spark):
    assert (
        apply_edits(
            count_tokens(documents(spark, [])), frame(spark, EDITS_SCHEMA, [])
        ).collect()
        == []
    )
