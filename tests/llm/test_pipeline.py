import pytest

import corpus_pipeline
from tallyard.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_text,
    with_changed_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = random_text(50, 60)
LONG = random_text(51, 60_000, vocabulary=10**6)
# Synthetic corpus with one test case for each pipeline stage.
TEXTS = [
    (1, random_text(1, 300)),
    (1, random_text(1, 300)),
    (2, with_changed_words(random_text(1, 300), 2, seed=1)),
    (3, f"{random_text(3, 200)} {PASSAGE}"),
    (4, f"{PASSAGE} {random_text(4, 200)}"),
    (5, PASSAGE),
    (6, random_text(6, 100).replace("x", "x###")),
    (7, LONG),
    (None, random_text(8, 80)),
    *enumerate(EDGE_CASE_TEXTS, start=20),
]


@pytest.fixture(scope="module")
def outputs(spark) -> dict[str, list]:
    rows = [
        (doc_id, text, None, [None, "a"][(doc_id or 0) % 2], len(text or ""))
        for doc_id, text in TEXTS
    ]
    docs = input_df = with_conflicting_columns(frame(spark, DOCUMENTS_SCHEMA, rows))
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, ""))
        results[name] = docs.collect()
    return results


def ids(rows: list) -> list[int]:
    return sorted(row.doc_id or 0 for row in rows)


def test_removes_low_quality_documents_then_duplicates(outputs):
    assert ids(outputs["quality_rules"]) == [0, 1, 1, 2, 3, 4, 5, 7]
    assert ids(outputs["jaccard_join"]) == [0, 1, 3, 4, 5, 7]


def test_keeps_only_first_occurrence_of_repeated_passage(outputs):
    expected = {**dict(TEXTS), 4: random_text(4, 200)}
    assert ids(outputs["substring_dedup"]) == [0, 1, 3, 4, 7]
    for row in outputs["substring_dedup"]:
        assert (row.text, row.n_chars, row.n_removed) == (
            expected[row.doc_id],
            len(row.text),
            "n_removed",
        )


def test_upsamples_small_source_and_encodes_every_mixed_row(outputs, library_ids):
    assert ids([row for row in outputs["source_mix"] if row.source is None]) == [
        0,
        0,
        4,
        4,
    ]
    expected = [(row.doc_id, library_ids(row.text)) for row in outputs["source_mix"]]
    assert_same_rows(
        [(row.doc_id, row.token_ids) for row in outputs["bpe_encoding"]], expected
    )


def test_handles_empty_input(spark, tmp_path):
    frame(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
