from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyard.llm.quality import (
    STANDARD_RULES,
    Rule,
    RuleProfile,
    evaluate_quality,
    filter_by_quality,
    profile_rules,
    run_cascade,
)
from tallyard.llm.text_measures import MEASURES
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import by_key, values

# Each synthetic text fails the rule named by its key and passes all earlier rules.
FAILING_TEXTS_BY_RULE = {
    "too_short": random_text(1, 49),
    "repeated_phrases": " ".join([" ".join(words_of(random_text(2, 10)))] * 8),
    "repeated_lines": "Reply\n" * 3
    + "Share\n" * 3
    + " ".join(words_of(random_text(3, 80))),
    "symbols": random_text(4, 60).replace("x", "x#"),
    "word_length": random_text(5, 60).replace("x", "x" * 12),
    "few_letters": random_text(6, 60) + " " + " ".join(map(str, range(1000, 1030))),
}
CLEAN_TEXTS = [random_text(7, 50), random_text(8, 200_000, vocabulary=10**6)]


def plain_measures(text: str | None) -> dict[str, int]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_letter_words": sum(any(map(str.isalpha, word)) for word in words),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
    }


@pytest.mark.parametrize(
    "texts",
    [
        [
            *EDGE_CASE_TEXTS,
            *FAILING_TEXTS_BY_RULE.values(),
            *CLEAN_TEXTS,
            "a b c",
            "a b c",
            "a a a a",
        ],
        [None],
    ],
)
def test_measures_match_reference_implementation(texts):
    expected = list(map(plain_measures, texts))
    for name, measure in MEASURES.items():
        assert measure(pa.array(texts, pa.string())).tolist() == [
            counts[name] for counts in expected
        ], name


def test_each_rule_rejects_its_failing_text_and_rule_order_does_not_affect_filtering(
    spark,
):
    docs = documents(
        spark, list(enumerate([*FAILING_TEXTS_BY_RULE.values(), *CLEAN_TEXTS]))
    )
    reasons = by_key(run_cascade(docs, STANDARD_RULES), "doc_id", "rejected_by")
    assert reasons == dict(enumerate([*FAILING_TEXTS_BY_RULE, None, None]))
    for result_df in (run_cascade(docs, STANDARD_RULES[::-1]), evaluate_quality(docs)):
        assert values(result_df.filter("kept"), "doc_id") == [(6,), (7,)]


def test_cascade_short_circuits_on_rejected_rows(spark):
    def fail_on_short_texts(word_counts):
        if (word_counts < 50).any():
            raise AssertionError("The cascade did not stop early.")
        return word_counts < 0

    rules = [STANDARD_RULES[0], Rule("late", ("n_words",), fail_on_short_texts)]
    docs = documents(spark, [(1, "too short"), (2, CLEAN_TEXTS[0])], partitions=1)
    result_df = run_cascade(docs, rules, report=["word_chars"])
    assert by_key(result_df, "doc_id", "kept", "word_chars")[1] == (False, 8)


def test_orders_rules_by_new_rejections_per_marginal_cost():
    rules = [
        Rule(name, (measure,), np.isnan)
        for name, measure in zip("abcd", ["dear", "cheap", "middling", "cheap"])
    ]
    rejections = np.array(
        [
            [1, 1, 1, 1, 1, 1],
            [1, 1, 0, 0, 0, 0],
            [1, 1, 0, 0, 0, 0],
            [0, 0, 0, 0, 0, 0],
        ],
        bool,
    )
    profile = RuleProfile(
        rules, {"dear": 10.0, "cheap": 1.0, "middling": 2.0}, rejections
    )
    # Once b has run, d reuses its measure at no extra cost and c rejects no additional rows.
    assert [rule.name for rule in profile.cascade()] == ["b", "d", "a", "c"]


def test_profile_orders_cheap_selective_rule_first(spark):
    docs = documents(
        spark,
        [(seed, random_text(seed, 400).replace("x", "x#")) for seed in range(600)],
    )
    profile = profile_rules(docs, STANDARD_RULES, sample_rows=300)
    assert 200 < profile.rejections.shape[1] < 400
    assert profile.cascade()[0].name == "symbols"


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None, CLEAN_TEXTS[0]),
        (1, CLEAN_TEXTS[0]),
        (1, CLEAN_TEXTS[0]),
        (1, None),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert values(filter_by_quality(docs)) == values(
        with_conflicting_columns(documents(spark, rows[:3]))
    )
    result_df = evaluate_quality(docs, report=["n_words"])
    assert sorted(result_df.columns) == sorted([*docs.columns, "rejected_by"])
    assert set(values(result_df.filter("text IS NULL"), "n_words", "kept", "size")) == {
        (0, False, "size")
    }


def test_handles_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
